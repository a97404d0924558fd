"""Chat transcripts with tool calls, linked, ordered, checked and written as canonical JSON.

Calls and results are matched by a hash join on conversation and call id. Every result follows its call
directly, wherever it stood in the transcript; all else keeps the order of turns. That is a topological
order of the calls and results. Arguments are validated against the tools' schemas.
"""

from __future__ import annotations

import json

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Turns of a conversation that are numbered together.
RUN_TURNS = 1000

#: Keywords of JSON schemas that are checked, and those that only describe.
CHECKED = {"type", "enum", "properties", "required", "additionalProperties", "items", "minimum", "maximum", "anyOf"}
DESCRIBING = {"title", "description", "default", "examples", "$schema"}

_TYPES = {"string": str, "boolean": bool, "object": dict, "array": list, "null": type(None)}


def _is(value, kind: str) -> bool:
    if kind in ("integer", "number"):
        return not isinstance(value, bool) and (isinstance(value, int) or isinstance(value, float) and (kind == "number" or value.is_integer()))
    return isinstance(value, _TYPES[kind])


def check_schema(schema: dict) -> None:
    """Refuse a schema with a keyword or type that :func:`violations` would pass over."""
    kinds = schema.get("type", [])
    unknown = set(schema) - CHECKED - DESCRIBING | {k for k in ([kinds] if isinstance(kinds, str) else kinds) if k not in (*_TYPES, "integer", "number")}
    if unknown or not isinstance(schema.get("additionalProperties", True), bool):
        raise ValueError(f"not supported in a schema: {', '.join(sorted(unknown)) or 'additionalProperties with a schema'}")
    for inner in (*schema.get("properties", {}).values(), *schema.get("anyOf", []), *([schema["items"]] if "items" in schema else [])):
        check_schema(inner)


def violations(value, schema: dict, path: str = "arguments") -> list[str]:
    """What in a value breaks a JSON schema; ``CHECKED`` lists the keywords that count."""
    kinds = schema.get("type", [])
    kinds = [kinds] if isinstance(kinds, str) else kinds
    if kinds and not any(_is(value, kind) for kind in kinds):
        return [f"{path}: not of type {' or '.join(kinds)}"]
    out = [f"{path}: not an allowed value"] if "enum" in schema and value not in schema["enum"] else []
    if "anyOf" in schema and all(violations(value, option, path) for option in schema["anyOf"]):
        out.append(f"{path}: fits no alternative")
    if _is(value, "number"):
        out += [f"{path}: below {schema['minimum']}"] if value < schema.get("minimum", value) else []
        out += [f"{path}: above {schema['maximum']}"] if value > schema.get("maximum", value) else []
    if isinstance(value, dict):
        known = schema.get("properties", {})
        out += [f"{path}.{name}: missing" for name in schema.get("required", []) if name not in value]
        for name, item in sorted(value.items()):
            if name in known:
                out += violations(item, known[name], f"{path}.{name}")
            elif schema.get("additionalProperties") is False:
                out.append(f"{path}.{name}: unknown")
    elif isinstance(value, list) and "items" in schema:
        for i, item in enumerate(value):
            out += violations(item, schema["items"], f"{path}[{i}]")
    return out


def _text(value: str) -> str:
    """The value with halves of surrogate pairs, which UTF-8 can't hold, written as JSON escapes."""
    return value.encode("utf-8", "backslashreplace").decode()


def canonical(value) -> str:
    """JSON with sorted keys and no optional white space."""
    return _text(json.dumps(value, sort_keys=True, separators=(",", ":"), ensure_ascii=False, allow_nan=False))


def _no_constant(name: str):
    raise ValueError(f"{name} is not JSON")


def _render(row: dict, tools: dict[str, dict]) -> tuple[str, list[str]]:
    """A message as canonical JSON and what is wrong with it."""
    if row["kind"] == "message":
        message = {"role": row["role"], "content": row["content"]}
        return (canonical(message), []) if row["linked"] else (canonical(message | {"tool_calls": row["name"]}), ["tool calls: not readable"])
    if row["kind"] == "result":
        return canonical({"role": "tool", "tool_call_id": row["call_id"], "content": row["content"]}), [] if row["linked"] else ["no call"]
    problems = [] if row["linked"] else ["no result"]
    try:
        arguments = json.loads(row["content"] or "", parse_constant=_no_constant)
        canonical(arguments)  # numbers beyond the range of a double are read as infinite
    except (ValueError, RecursionError):
        arguments, problems = row["content"], [*problems, "arguments: not JSON"]
    else:
        problems += violations(arguments, tools[row["name"]]) if row["name"] in tools else [f"unknown tool {row['name']}"]
    return canonical({"role": "assistant", "tool_call": {"id": row["call_id"], "name": row["name"], "arguments": arguments}}), [_text(p) for p in problems]


def _serialise(tools: dict[str, dict]):
    def run(batches):
        for batch in batches:
            rendered = [_render(row, tools) for row in batch.select(["kind", "role", "call_id", "name", "content", "linked"]).to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in ("conv_id", "position", "turn", "kind", "call_id")),
                 pa.array([r[0] for r in rendered], pa.string()), pa.array([r[1] for r in rendered], pa.list_(pa.string()))],
                names=["conv_id", "position", "turn", "kind", "call_id", "json", "problems"])
    return run


def link_tool_calls(messages: DataFrame, tools: dict[str, dict]) -> DataFrame:
    """(conv_id, position, turn, kind, call_id, json, problems): one row per message, call and result.

    ``messages`` has conv_id, turn, role, text, tool_calls (JSON list of id, name and arguments) and
    tool_call_id (of results, role ``tool``); further columns are not read. ``tools`` maps tool names to the
    JSON schemas of their arguments. ``position`` orders a conversation's rows from 0. If an id is called
    twice, results belong to its first call. Results without a call keep their turn's place; they, calls
    without a result, unknown tools and invalid arguments are named in ``problems``. Null texts stay null;
    null turns come first; repeated rows are kept. A turn whose ``tool_calls`` can't be read stays a message
    with them as raw text, which ``problems`` names. Schemas with keywords that aren't checked are refused.
    """
    for schema in tools.values():
        check_schema(schema)
    rows = messages.select(F.col("conv_id").cast("long").alias("conv_id"), F.col("turn").cast("long").alias("turn"), "role", "text", "tool_calls", "tool_call_id",
                           F.from_json("tool_calls", "array<struct<id string, name string, arguments string>>").alias("calls"))
    calls = (rows.select("conv_id", "turn", F.posexplode("calls").alias("nth", "call"))
             .select("conv_id", "turn", "nth", F.col("call.id").alias("call_id"), F.col("call.name").alias("name"), F.col("call.arguments").alias("content")))
    results = rows.filter("role = 'tool'").select("conv_id", "turn", F.col("tool_call_id").alias("call_id"), F.col("text").alias("content"))
    first = calls.groupBy("conv_id", "call_id").agg(F.min(F.struct("turn", "nth")).alias("call"))
    answered = results.select("conv_id", "call_id").distinct().withColumn("linked", F.lit(True))
    none = F.lit(None).cast("string")
    linked = F.coalesce("linked", F.lit(False)).alias("linked")
    unread = F.coalesce((F.trim("tool_calls") != "") & F.col("calls").isNull(), F.lit(False))
    # The place of a row: turn, then text (-1) or the call's number, then calls before their results.
    parts = [
        rows.filter("role is null or role <> 'tool'").filter("text is not null or calls is null or size(calls) = 0")
        .select("conv_id", "turn", F.lit("message").alias("kind"), "role", none.alias("call_id"), F.when(unread, F.col("tool_calls")).alias("name"), F.col("text").alias("content"),
                (~unread).alias("linked"), F.struct("turn", F.lit(-1).alias("nth"), F.lit(0).alias("part"), F.col("turn").alias("own")).alias("place")),
        calls.join(answered, ["conv_id", "call_id"], "left")
        .select("conv_id", "turn", F.lit("call").alias("kind"), F.lit("assistant").alias("role"), "call_id", "name", "content", linked,
                F.struct("turn", "nth", F.lit(0).alias("part"), F.col("turn").alias("own")).alias("place")),
        results.join(first, ["conv_id", "call_id"], "left")
        .select("conv_id", "turn", F.lit("result").alias("kind"), F.lit("tool").alias("role"), "call_id", none.alias("name"), "content",
                F.col("call").isNotNull().alias("linked"),
                F.struct(F.coalesce("call.turn", "turn").alias("turn"), F.coalesce("call.nth", F.lit(-1)).alias("nth"), F.lit(1).alias("part"), F.col("turn").alias("own")).alias("place")),
    ]
    placed = parts[0].unionByName(parts[1]).unionByName(parts[2]).withColumn("run", F.coalesce(F.floor(F.col("place.turn") / RUN_TURNS), F.lit(-1 << 40)))
    before = (placed.groupBy("conv_id", "run").agg(F.count(F.lit(1)).alias("n"))
              .withColumn("before", F.sum("n").over(Window.partitionBy("conv_id").orderBy("run")) - F.col("n")).drop("n"))
    in_run = F.row_number().over(Window.partitionBy("conv_id", "run").orderBy("place", "kind", "role", "call_id", "content", "name")) - 1
    same = (F.col("p.run") == F.col("b.run")) & F.col("p.conv_id").eqNullSafe(F.col("b.conv_id"))
    ordered = (placed.withColumn("in_run", in_run).alias("p").join(before.alias("b"), same)
               .select("p.*", (F.col("b.before") + F.col("p.in_run")).alias("position")))
    return (ordered.select("conv_id", "position", "turn", "kind", "role", "call_id", "name", "content", "linked")
            .mapInArrow(_serialise(tools), "conv_id long, position long, turn long, kind string, call_id string, json string, problems array<string>"))

"""Shards of equal row counts along a Hilbert curve through several metadata columns.

Every column is quantised into levels of about equal row counts. Neighbouring cells of the resulting
grid are neighbours on the curve, so a run of rows in curve order spans a narrow range of every column,
and file statistics let readers skip most files for a filter on any of them.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wayfarer.llm.small_tables import small_table
from wayfarer.session import materialize

#: Levels per column are 2 to this power; the grid has at most 2^(LEVEL_BITS * columns) cells.
LEVEL_BITS = 4
#: Rows of one cell that are numbered together.
RUN_ROWS = 10_000


def hilbert_index(cell: tuple[int, ...], bits: int) -> int:
    """Position of a grid cell on the Hilbert curve through a cube of side ``2 ** bits``.

    From the highest bit down, each step takes the sub-cube that holds the cell, then reflects and
    swaps axes so that the curve inside the sub-cube has the standard direction.
    """
    x, n = list(cell), len(cell)
    for level in range(bits - 1, 0, -1):
        low = (1 << level) - 1
        for axis in range(n):
            if x[axis] >> level & 1:
                x[0] ^= low
            else:
                swap = (x[0] ^ x[axis]) & low
                x[0] ^= swap
                x[axis] ^= swap
    index, parity = 0, 0
    for level in range(bits - 1, -1, -1):
        for axis in range(n):
            parity ^= x[axis] >> level & 1
            index = index << 1 | parity
    return index


def _string_cuts(docs: DataFrame, column: str, shares: list[float]) -> list[str]:
    """The values up to which these shares of the column's rows lie, nulls aside, from row counts per distinct value."""
    counted = materialize(docs.select(F.col(column).alias("value")).filter("value is not null").groupBy("value").agg(F.count(F.lit(1)).alias("n"))
                          .repartitionByRange("value").select("value", "n", F.spark_partition_id().alias("part")))
    before, total = [], 0
    for part, n in sorted(counted.groupBy("part").agg(F.sum("n")).collect()):  # one row per partition
        before.append((part, total))
        total += n
    so_far = F.col("before") + F.sum("n").over(Window.partitionBy("part").orderBy("value"))
    placed = counted.join(small_table(docs.sparkSession, before, part=pa.int32(), before=pa.int64()), "part").select("value", so_far.alias("rank"))
    return list(placed.agg(*[F.min(F.when(F.col("rank") >= share * total, F.col("value"))) for share in shares]).first())


def _levels(docs: DataFrame, columns: list[str]) -> list[Column]:
    """Every column's level: how many of its quantiles lie below the value. Nulls are on the lowest."""
    shares = [i / (1 << LEVEL_BITS) for i in range(1, 1 << LEVEL_BITS)]
    texts = {c for c in columns if isinstance(docs.schema[c].dataType, T.StringType)}
    values = {c: F.col(c) if c in texts else F.col(c).cast("double") for c in columns}
    numbers = [c for c in columns if c not in texts]
    cuts = {c: _string_cuts(docs, c, shares) for c in texts}
    if numbers:
        lowest = F.lit(float("-inf"))
        cuts |= zip(numbers, docs.agg(*[F.percentile_approx(F.coalesce(values[c], lowest), shares, 1000) for c in numbers]).first())
    levels = []
    for c in columns:
        level = F.lit(0)
        for cut in sorted({cut for cut in cuts[c] or [] if cut is not None}):
            level = level + F.coalesce((values[c] > F.lit(cut)).cast("int"), F.lit(0))
        levels.append(level)
    return levels


def hilbert_shards(docs: DataFrame, columns: list[str], shards: int = 8, id_column: str = "doc_id") -> DataFrame:
    """All rows with ``curve_index``, ``shard`` and ``slot``; shard sizes differ by one row at most.

    Rows are in order of curve index, then of id; ``slot`` numbers a shard's rows from 0. Every column
    of ``docs`` is kept, but for any of those three names. Nulls take a column's lowest level. Repeated rows take one slot each. An empty
    table gives an empty result.
    """
    names = [f"__level{i}" for i in range(len(columns))]
    docs = docs.withColumnsRenamed({c: f"__own_{c}" for c in ("curve_index", "shard", "slot") if c not in columns})
    placed = docs.select("*", *[level.alias(n) for level, n in zip(_levels(docs, columns), names)])
    cells = placed.groupBy(*names).count().collect()  # bounded by the grid
    order = sorted((hilbert_index(tuple(row[:-1]), LEVEL_BITS), *row) for row in cells)
    total, starts = 0, []
    for index, *cell, count in order:
        starts.append((*cell, index, total, -(-count // RUN_ROWS)))
        total += count
    grid = small_table(docs.sparkSession, starts, **dict.fromkeys(names, pa.int32()),
                       **dict.fromkeys(["curve_index", "__start", "__runs"], pa.int64()))
    # A cell may hold a large share of all rows: its rows are dealt into runs by their id's hash.
    rest = F.xxhash64(*docs.columns)
    dealt = placed.join(grid, names).withColumn("__run", F.pmod(F.xxhash64(F.col(id_column), rest), F.col("__runs")))
    runs = (dealt.groupBy("curve_index", "__run").agg(F.count(F.lit(1)).alias("__n"))
            .withColumn("__before", F.sum("__n").over(Window.partitionBy("curve_index").orderBy("__run")) - F.col("__n"))
            .drop("__n"))
    in_run = F.row_number().over(Window.partitionBy("curve_index", "__run").orderBy(id_column, rest)) - 1
    position = F.col("__start") + F.col("__before") + in_run
    count = max(total, 1)
    return (dealt.join(runs, ["curve_index", "__run"]).withColumn("__at", position)
            .withColumn("shard", F.expr(f"int(__at * {shards} div {count})"))
            .withColumn("slot", F.expr(f"__at - (shard * {count}L + {shards - 1}) div {shards}"))
            .select(*[c for c in docs.columns if c not in ("curve_index", "shard", "slot") and not c.startswith("__own_")], "curve_index", "shard", "slot"))


def write_shards(sharded: DataFrame, path: str) -> None:
    """Write one folder per shard, its files in slot order, so that file statistics stay narrow."""
    (sharded.repartitionByRange("shard", "slot").sortWithinPartitions("shard", "slot")
     .write.partitionBy("shard").parquet(path))

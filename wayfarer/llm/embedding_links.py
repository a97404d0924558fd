"""Near-duplicate embeddings by tiled comparison along principal components.

Vectors are normalised and rotated so that the directions of largest variance come first. A task keeps one tile,
a range of the first component, and reads all vectors past it that this component doesn't rule out. They are compared in
stages: the dot product over the leading components plus the product of the remaining norms bounds the
cosine, and pairs that can no longer reach the threshold are dropped before the next stage. Only links
leave a task, summed per vector, with a spanning forest instead of all pairs.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wayfarer.llm.components import connected_components
from wayfarer.operators.all_pairs import KEPT_STEP, READ_STEP, beside_all, fold_parts, parts_for, slices
from wayfarer.session import materialize

#: Vectors that a task keeps at most.
TILE = 40_000
#: Components that are accumulated before each bound.
STAGES = (32,)
_ROUNDING = 1e-9


def _matrix(column: pa.Array, width: int) -> np.ndarray:
    values = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(-1, width)
    return values / np.linalg.norm(values, axis=1, keepdims=True)


def _moments(width: int):
    """Arrow function: the rows of each partition's sum of outer products."""
    def run(batches):
        total = np.zeros((width, width))
        for batch in batches:
            unit = _matrix(batch.column(0), width)
            total += unit.T @ unit
        i, j = np.indices(total.shape)
        yield pa.RecordBatch.from_arrays([pa.array(i.ravel(), pa.int32()), pa.array(j.ravel(), pa.int32()), pa.array(total.ravel())],
                                         names=["i", "j", "s"])
    return run


def _principal_axes(vectors: DataFrame, width: int) -> np.ndarray:
    """Orthonormal columns in order of falling variance about the origin."""
    moments = np.zeros((width, width))
    for row in (vectors.select("v").mapInArrow(_moments(width), "i int, j int, s double")
                .groupBy("i", "j").agg(F.sum("s").alias("s")).collect()):  # width * width rows
        moments[row.i, row.j] = row.s
    return np.linalg.eigh(moments)[1][:, ::-1]


def _rotated(axes: np.ndarray):
    """Arrow function: (id, w, name, v) with unit vectors along the axes."""
    def run(batches):
        for batch in batches:
            unit = _matrix(batch.column(3), len(axes)) @ axes
            lists = pa.ListArray.from_arrays(np.arange(len(unit) + 1, dtype=np.int32) * len(axes), unit.ravel())
            yield pa.RecordBatch.from_arrays([*batch.columns[:3], lists], names=["id", "w", "name", "v"])
    return run


def close_pairs(x: np.ndarray, y: np.ndarray, threshold: float) -> tuple[np.ndarray, np.ndarray]:
    """Rows (i of x, j of y) whose cosine reaches the threshold; both hold unit vectors."""
    done = STAGES[0]
    rest = [np.linalg.norm(m[:, done:], axis=1) for m in (x, y)]
    bounds = np.column_stack((x[:, :done], rest[0])) @ np.column_stack((y[:, :done], rest[1])).T
    i, j = np.divmod(np.flatnonzero(bounds >= threshold - _ROUNDING), len(y))
    dots = np.einsum("ij,ij->i", x[i, :done], y[j, :done])
    for upto in (*STAGES[1:], x.shape[1]):
        dots = dots + np.einsum("ij,ij->i", x[i, done:upto], y[j, done:upto])
        done = upto
        bound = np.linalg.norm(x[:, done:], axis=1)[i] * np.linalg.norm(y[:, done:], axis=1)[j]
        keep = dots + bound >= threshold - (_ROUNDING if done < x.shape[1] else 1e-15)
        i, j, dots = i[keep], j[keep], dots[keep]
    return i, j


def _roots(i: np.ndarray, j: np.ndarray, nodes: int) -> np.ndarray:
    """The smallest node that every node reaches over the links (i, j)."""
    root = np.arange(nodes)
    while True:
        new = root.copy()
        low = np.minimum(root[i], root[j])
        np.minimum.at(new, i, low)
        np.minimum.at(new, j, low)
        new = new[new]
        if (new == root).all():
            return root
        root = new


def _compare(threshold: float):
    """Arrow function: per vector the weight of its links, and links that join its component."""
    def start(ids, weights, names, vectors):
        return ids, names, vectors, np.zeros(len(ids), np.int64)

    def step(state, ids, weights, names, vectors):
        kept_ids, kept_names, kept_vectors, links = state
        found = []
        for read in slices(len(ids), READ_STEP):
            for kept in slices(len(kept_ids), KEPT_STEP):
                i, j = close_pairs(kept_vectors[kept], vectors[read], threshold)
                i, j = i + kept.start, j + read.start
                others = (kept_ids[i] != ids[j]) | (kept_names[i] != names[j])
                i, j = i[others], j[others]
                np.add.at(links, i, weights[j])
                once = ids[j] < kept_ids[i]  # the same link is found from its other end as well
                found.append((i[once], j[once] + len(kept_ids)))
        i, j = map(np.concatenate, zip(*found))
        if len(i):
            nodes = np.concatenate((kept_ids, ids))
            roots = _roots(i, j, len(nodes))
            linked = np.flatnonzero(roots != np.arange(len(nodes)))
            yield _links(nodes[linked], np.zeros(len(linked), np.int64), nodes[roots[linked]])

    def finish(state):
        ids, _, _, links = state
        linked = np.flatnonzero(links)
        yield _links(ids[linked], links[linked], ids[linked])
    return lambda batches: fold_parts(batches, start, step, finish)


def _links(a: np.ndarray, links: np.ndarray, b: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(c) for c in (a, links, b)], names=["a", "links", "b"])


def embedding_links(vectors: DataFrame, threshold: float = 0.95, id_column: str = "vec_id",
                    vector_column: str = "embedding") -> DataFrame:
    """(id, n_links, component_id, kept) of every row, by cosine in double precision.

    Vectors that are null, empty or zero, or hold null or non-finite components, link with nothing.
    Vectors of different lengths don't link. Equal vectors are compared as one and counted each.
    Ids are whole numbers; groups of equal vectors that share their smallest id count as one vector. All
    vectors are compared unless the first component separates them, so the work grows with the
    square of the rows; what is sent between tasks grows with the rows. Other columns are not read.
    """
    v = F.col(vector_column).cast("array<double>")
    finite = F.forall(v, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    picked = vectors.select(F.col(id_column).cast("long").alias("id"), v.alias("v"), F.coalesce(finite & F.exists(v, lambda x: x != 0), F.lit(False)).alias("ok"))
    known = picked.filter("ok").withColumn("name", F.xxhash64(F.transform("v", lambda x: x + 0.0)))
    classes = materialize(known.groupBy("name", F.transform("v", lambda x: x + 0.0).alias("v"))
                          .agg(F.min("id").alias("id"), F.count(F.lit(1)).alias("w")))
    found = None
    for (width,) in classes.select(F.size("v")).distinct().collect():
        part = _compared(classes.filter(F.size("v") == width), width, threshold)
        found = part if found is None else found.unionAll(part)
    nothing = picked.filter("not ok").select(F.col("id").alias(id_column), F.lit(0).cast("long").alias("n_links"),
                                             F.col("id").alias("component_id"), F.lit(True).alias("kept"))
    if found is None:
        return nothing
    found = materialize(found)
    links = found.groupBy(F.col("a").alias("id")).agg(F.sum("links").alias("links"))
    groups = connected_components(found).withColumnRenamed("node", "id")
    named = (classes.join(links, "id", "left").join(groups, "id", "left")
             .select("v", (F.col("w") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"), F.coalesce("component", "id").alias("component_id")))
    return (known.select("id", F.transform("v", lambda x: x + 0.0).alias("v")).join(named, "v")
            .select(F.col("id").alias(id_column), "n_links", "component_id", (F.col("id") == F.col("component_id")).alias("kept"))
            .unionAll(nothing))


def _compared(classes: DataFrame, width: int, threshold: float) -> DataFrame:
    """(a, links, b) of all pairs of vectors whose first components allow a link."""
    axes = _principal_axes(classes, width)
    vectors = materialize(classes.select("id", "w", "name", "v").mapInArrow(_rotated(axes), "id long, w long, name long, v array<double>"))
    parts = parts_for(vectors.count(), TILE)
    # Unit vectors at this cosine are at most ``reach`` apart, and so are their first components. A small share of
    # the name is added to the component, so that equal ones don't all fall into one tile.
    reach = float(np.sqrt(max(2 - 2 * threshold, 0))) + 1e-5
    place = F.col("v")[0] + F.pmod("name", F.lit(1 << 20)) * 1e-12
    ends = vectors.agg(F.percentile_approx(place, [n / parts for n in range(1, parts)] or [0.5], 10_000)).first()[0] if parts > 1 else []

    def tile(value):
        return sum((F.when(value > end, 1).otherwise(0) for end in ends), F.lit(0))

    return (beside_all(vectors, tile(place), vectors, parts, targets=F.sequence(tile(place - reach), tile(place + reach)))
            .mapInArrow(_compare(threshold), "a long, links long, b long"))

"""Compare rows with all rows of a table, in bounded memory and without a table of pairs.

Rows are dealt into parts. One task keeps the rows of a part in memory and reads all rows past them, so the table
is sent once per part rather than once per pair of tiles, and what a row needs from all others is complete
in one task. The number of parts stays the same until a part would hold too many rows.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Parts of a table that has at least ``SMALL_PART`` rows for each.
PARTS = 24
SMALL_PART = 4_000
#: Rows of a part and rows read past it that are compared at once; their results fit into a core's cache.
KEPT_STEP, READ_STEP = 256, 512


def parts_for(rows: int, most: int, cores: int = PARTS) -> int:
    """Number of parts for a table, none with many more than ``most`` rows.

    The table is sent once per part. Parts beyond the ``cores`` that work at once only add to what is sent.
    """
    return max(1, min(PARTS, cores, -(-rows // SMALL_PART)), -(-rows // most))


def beside_all(kept: DataFrame, part: Column, read: DataFrame, parts: int, order: tuple[str, ...] = (),
               targets: Column | None = None) -> DataFrame:
    """Rows for :func:`fold_parts`: those of ``kept`` in their ``part``, then all of ``read``, in ``order``.

    Both tables have the same columns. ``targets`` names the parts that a row of ``read`` matters to, if not all.
    """
    everywhere = F.sequence(F.lit(0), F.lit(parts - 1)) if targets is None else targets
    rows = (kept.select(part.cast("int").alias("part"), F.lit(False).alias("reading"), *kept.columns)
            .unionAll(read.select(F.explode(everywhere.cast("array<int>")).alias("part"), F.lit(True).alias("reading"), *kept.columns)))
    return rows.repartitionById(parts, "part").sortWithinPartitions("part", "reading", *order)


def _arrays(batch: pa.RecordBatch) -> list[np.ndarray]:
    return [c.flatten().to_numpy(zero_copy_only=False).reshape(len(c), -1) if pa.types.is_list(c.type)
            else c.to_numpy(zero_copy_only=False) for c in batch.columns[2:]]


def fold_parts(batches: Iterator[pa.RecordBatch], start: Callable, step: Callable, finish: Callable) -> Iterator[pa.RecordBatch]:
    """``start(*columns)`` of each part's kept rows, ``step(state, *columns)`` for the rows read past them, ``finish(state)``.

    Array columns arrive as matrices. ``step`` and ``finish`` give the batches to return.
    """
    current, waiting, state = None, [], None
    for batch in batches:
        part, reading = (batch.column(i).to_numpy(zero_copy_only=False) for i in (0, 1))
        cuts = np.flatnonzero((part[1:] != part[:-1]) | (reading[1:] != reading[:-1])) + 1
        for at, end in zip([0, *cuts], [*cuts, len(part)]):
            if at == end:
                continue
            if part[at] != current:
                if state is not None:
                    yield from finish(state)
                current, waiting, state = part[at], [], None
            columns = _arrays(batch.slice(at, end - at))
            if not reading[at]:
                waiting.append(columns)
                continue
            if waiting:
                state, waiting = start(*map(np.concatenate, zip(*waiting))), []
            if state is not None:
                yield from step(state, *columns)
    if state is not None:
        yield from finish(state)


def slices(rows: int, step: int) -> list[slice]:
    return [slice(at, min(at + step, rows)) for at in range(0, rows, step)]


def table(room: np.ndarray, kept: slice, read: slice) -> np.ndarray:
    """A table of ``kept`` by ``read`` rows in the memory of ``room``, which is so used again for every comparison."""
    shape = kept.stop - kept.start, read.stop - read.start
    return room[:shape[0] * shape[1]].reshape(shape)

"""Packing of tokenised documents into fixed-length training sequences by harmonic classes.

A piece of length l belongs to class k when k pieces of that length fill a sequence and k + 1 do not.
Every sequence of class k takes k pieces, whatever their documents, so each Spark partition fills its
own sequences without knowing the others. Documents are cut where their length would leave a class's
share of the sequence unused: first into whole sequences, then into lengths close to capacity / k.
What is left in half-filled classes at a partition's end is joined and cut to size; the last tokens of
a partition form short sequences whose lengths are powers of two, which need no padding.
"""

from __future__ import annotations

from array import array
from collections import defaultdict

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wayfarer.llm.tokens import ID_BYTES, encoder
from wayfarer.llm.words import slices

#: Share of its part of a sequence that a piece may leave empty before it is cut.
SLACK = 1 / 32


def cut_lengths(tokens: int, capacity: int) -> list[tuple[int, int]]:
    """(length, class) of the pieces of a document with this many tokens."""
    out = [(capacity, 1)] * (tokens // capacity)
    rest = tokens % capacity
    while rest:
        k = capacity // rest
        length = rest if capacity // k - rest <= SLACK * (capacity // k) else capacity // (k + 1)
        out.append((length, capacity // length))
        rest -= length
    return out


class _Bins:
    """Half-filled sequences of one partition. A piece: (document's id, start, document's tokens, ids)."""

    def __init__(self, capacity: int, first_id: int):
        self.capacity, self.next_id = capacity, first_id
        self.waiting: dict[int, list] = defaultdict(list)
        self.rows: list[tuple] = []

    def add(self, k: int, piece: tuple) -> None:
        self.waiting[k].append(piece)
        if len(self.waiting[k]) == k:
            self._close(self.waiting.pop(k))

    def _close(self, pieces: list[tuple]) -> None:
        offset = 0
        for doc, start, total, ids in pieces:
            length = len(ids) // ID_BYTES
            self.rows.append((doc, start, length, total, self.next_id, offset, ids))
            offset += length
        self.next_id += 1

    def finish(self) -> None:
        """Join what is left and cut it into full sequences and a tail of powers of two."""
        left = sum(len(p[3]) for pieces in self.waiting.values() for p in pieces) // ID_BYTES
        size, room, filled = 0, 0, []
        for doc, start, total, ids in (p for k in sorted(self.waiting) for p in self.waiting[k]):
            while ids:
                if not room:
                    size = room = min(self.capacity, 1 << (left.bit_length() - 1))
                    left -= size
                taken, ids = ids[:room * ID_BYTES], ids[room * ID_BYTES:]
                filled.append((doc, start, total, taken))
                start += len(taken) // ID_BYTES
                room -= len(taken) // ID_BYTES
                if not room:
                    self._close(filled)
                    filled = []
        self.waiting.clear()


_FIELDS = ["start", "length", "doc_tokens", "sequence_id", "offset", "token_ids"]


def _pack(path: str, ranks_path: str, capacity: int, end_id: int, id_type: pa.DataType):
    end = array("I", [end_id]).tobytes()
    schema = pa.schema([("id", id_type), *((f, pa.int64()) for f in _FIELDS[:-1]), (_FIELDS[-1], pa.binary())])

    def out(bins: _Bins) -> pa.RecordBatch:
        columns = zip(*bins.rows) if bins.rows else [[]] * len(schema)
        bins.rows = []
        return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, schema)], schema=schema)

    def run(batches):
        tokens, bins = encoder(path, ranks_path), _Bins(capacity, TaskContext.get().partitionId() << 36)
        for batch in slices(batches, 256):
            ids = [x + end for x in tokens.encode([t or "" for t in batch.column(1).to_pylist()])]
            for doc, found in zip(batch.column(0).to_pylist(), ids):
                total, start = len(found) // ID_BYTES, 0
                for length, k in cut_lengths(total, capacity):
                    bins.add(k, (doc, start, total, found[start * ID_BYTES:(start + length) * ID_BYTES]))
                    start += length
            yield out(bins)
        bins.finish()
        yield out(bins)
    return run


def pack_documents(docs: DataFrame, tokenizer_file: str, ranks_file: str, capacity: int = 2048, end_id: int = 1,
                   id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per piece of a document: (id, start, length, doc_tokens, sequence_id, offset, token_ids).

    A document is the ids of its text and then ``end_id``; a null or empty text is ``end_id`` alone.
    ``start`` counts the document's ids before the piece, ``offset`` the ids before it in its sequence,
    and ``token_ids`` holds the piece's ids as little-endian unsigned 32-bit integers. Repeated rows are
    packed once each; other columns are not read. No sequence is longer than ``capacity``; ids of
    sequences are unique but not consecutive. ``tokenizer_file`` (JSON of a byte-level BPE) and ``ranks_file`` (its vocabulary by
    rank, which encodes single words faster) must exist on every executor.
    """
    from pyspark.sql.pandas.types import to_arrow_type

    kind = docs.schema[id_column].dataType
    packed = docs.select(id_column, F.col(text_column).cast("string")).mapInArrow(
        _pack(tokenizer_file, ranks_file, capacity, end_id, to_arrow_type(kind)),
        f"id {kind.simpleString()}, " + ", ".join(f"{f} long" for f in _FIELDS[:-1]) + ", token_ids binary")
    return packed.withColumnRenamed("id", id_column)

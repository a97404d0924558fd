"""Token ids of a corpus in binary files, with constant-time access by document id.

Each Spark partition writes one payload file, the raw ids of its documents in ascending order of their
ids, and one index beside it. The index is a minimal perfect hash: it sends every document id to its own
slot among exactly as many slots, where a fingerprint tells whether the id is really there. Its bits form
levels; a level holds the ids that meet no other one in it, and passes the rest on to the next.

Every attempt of a task writes files of its own. Only the list of files, written last, makes them part of
the corpus, so lost or repeated tasks leave nothing wrong behind.
"""

from __future__ import annotations

import io
import re
import uuid

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wayfarer.llm.small_tables import small_table
from wayfarer.llm.tokens import ID_BYTES, encoder
from wayfarer.llm.words import mix, slices

_STEP = np.uint64(0x9E3779B97F4A7C15)


def _fingerprints(ids: np.ndarray) -> np.ndarray:
    """64 well-mixed bits of each id, different for different ids."""
    return mix(ids.astype(np.int64).view(np.uint64) + _STEP)


def _slots(prints: np.ndarray, level: int, size: int) -> np.ndarray:
    return (mix(prints + np.array([level + 1], np.uint64) * _STEP) % np.uint64(size)).astype(np.int64)


class Index:
    """Minimal perfect hash from document ids to the places of their documents in one payload file."""

    def __init__(self, sizes: np.ndarray, bits: np.ndarray, prints: np.ndarray, first: np.ndarray, copies: np.ndarray, offsets: np.ndarray):
        self.sizes, self.bits, self.prints, self.first, self.copies, self.offsets = sizes, bits, prints, first, copies, offsets
        self._flags = np.unpackbits(bits, count=int(sizes.sum())).astype(bool)
        self._ranks = np.cumsum(self._flags) - 1

    @classmethod
    def build(cls, ids: np.ndarray, lengths: np.ndarray) -> Index:
        """Index documents given in ascending order of their ids, with their numbers of tokens."""
        keys, first, copies = np.unique(ids, return_index=True, return_counts=True)
        prints, levels = _fingerprints(keys), []
        left = prints
        while len(left):
            slots = _slots(left, len(levels), 2 * len(left))
            alone = np.bincount(slots, minlength=2 * len(left)) == 1
            levels.append(alone)
            left = left[~alone[slots]]
        flags = np.concatenate(levels) if levels else np.zeros(0, bool)
        empty = np.zeros(len(keys), np.int64)
        index = cls(np.array([len(x) for x in levels], np.int64), np.packbits(flags), empty.view(np.uint64), empty, empty,
                    np.concatenate(([0], np.cumsum(lengths))).astype(np.int64))
        order = np.argsort(index._slot(prints))
        index.prints, index.first, index.copies = prints[order], first[order], copies[order]
        return index

    def _slot(self, prints: np.ndarray) -> np.ndarray:
        """The slot of every fingerprint that was indexed; any slot, or -1, for others."""
        out, start = np.full(len(prints), -1, np.int64), 0
        open_ = np.arange(len(prints))
        for level, size in enumerate(self.sizes.tolist()):
            at = _slots(prints[open_], level, size) + start
            here = self._flags[at]
            out[open_[here]] = self._ranks[at[here]]
            open_, start = open_[~here], start + size
        return out

    def find(self, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(place among ``ids``, document number) of every document that has one of the ids."""
        prints = _fingerprints(ids)
        slots = self._slot(prints)
        known = np.flatnonzero((slots >= 0) & (self.prints[slots] == prints)) if len(self.prints) else np.zeros(0, np.int64)
        copies = self.copies[slots[known]]
        later = np.arange(copies.sum()) - np.repeat(np.cumsum(copies) - copies, copies)
        return np.repeat(known, copies), np.repeat(self.first[slots[known]], copies) + later

    def to_bytes(self) -> bytes:
        out = io.BytesIO()
        np.savez(out, sizes=self.sizes, bits=self.bits, prints=self.prints, first=self.first, copies=self.copies, offsets=self.offsets)
        return out.getvalue()

    @classmethod
    def from_bytes(cls, data: bytes) -> Index:
        with np.load(io.BytesIO(data)) as parts:
            return cls(**parts)


def _write(folder: str, path: str, ranks_path: str, end_id: int):
    """Write one payload file and its index; return the range of document ids in it, its number of tokens and their width."""
    def run(batches):
        name = f"{TaskContext.get().partitionId():06d}-{uuid.uuid4().hex}"
        tokens, end = encoder(path, ranks_path), np.array([end_id], np.uint32).tobytes()
        width = 2 if max(tokens.tokenizer.get_vocab_size(), end_id + 1) <= 1 << 16 else 4
        ids, lengths, payload = [], [], None
        for batch in slices(batches, 256):
            if payload is None:
                store, root = FileSystem.from_uri(folder)
                store.create_dir(root)
                payload = store.open_output_stream(f"{root}/{name}.ids")
            found = [x + end for x in tokens.encode([t or "" for t in batch.column(1).to_pylist()])]
            payload.write(_converted(b"".join(found), ID_BYTES, width))
            ids.append(batch.column(0).to_numpy())
            lengths.append(np.array([len(x) // ID_BYTES for x in found]))
        if payload is not None:
            payload.close()
            ids, lengths = np.concatenate(ids), np.concatenate(lengths)
            with store.open_output_stream(f"{root}/{name}.index") as out:
                out.write(Index.build(ids, lengths).to_bytes())
            yield pa.RecordBatch.from_pylist([{"file": name, "low": int(ids[0]), "high": int(ids[-1]), "tokens": int(lengths.sum()), "width": width}])
    return run


def _converted(ids: bytes, width: int, new_width: int) -> bytes:
    """Little-endian unsigned integers in another number of bytes each."""
    return np.frombuffer(ids, f"<u{width}").astype(f"<u{new_width}").tobytes()


def write_token_files(docs: DataFrame, folder: str, tokenizer_file: str, ranks_file: str, end_id: int = 0,
                      id_column: str = "doc_id", text_column: str = "text") -> None:
    """Write the token ids of whole texts, each followed by ``end_id``, into the new folder ``folder``.

    ``folder`` is a path or URI that all executors reach. Its payload files (``*.ids``) hold little-endian
    unsigned integers without any header, of 16 bits if the vocabulary allows and of 32 bits otherwise. In
    the order of their names, they hold all documents by ascending id. A null or empty text is ``end_id``
    alone. Rows that share an id stay apart, ordered by their texts' hashes; rows without an id have no key
    and are left out. An empty table gives a folder without payload.
    """
    spark = docs.sparkSession
    keyed = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).cast("string").alias("text")).filter("id is not null")
    # The hash lets the rows of a frequent id spread over several partitions.
    order = [F.col("id"), F.xxhash64("text")]
    rows = keyed.repartitionByRange(*order).sortWithinPartitions(*order).mapInArrow(
        _write(_uri(spark, folder), tokenizer_file, ranks_file, end_id), "file string, low long, high long, tokens long, width long").collect()
    start, files = 0, []
    for row in sorted(rows):  # one row per partition
        files.append((*row, start))
        start += row.tokens
    small_table(spark, files, file=pa.string(), low=pa.int64(), high=pa.int64(), tokens=pa.int64(), width=pa.int64(),
                start=pa.int64()).coalesce(1).write.parquet(f"{folder}/files")


def _uri(spark: SparkSession, folder: str) -> str:
    """The folder with its file system's name, as Spark resolves it."""
    path = spark._jvm.org.apache.hadoop.fs.Path(folder)
    return re.sub("^file:/+", "file:///", path.getFileSystem(spark._jsc.hadoopConfiguration()).makeQualified(path).toUri().toString())


def _read(folder: str, files: list[tuple]):
    low, high = np.array([f.low for f in files]), np.array([f.high for f in files])

    def run(batches):
        store, root = FileSystem.from_uri(folder)
        opened, index, payload = None, None, None
        for batch in slices(batches, 4096):
            ids = batch.column(0).to_numpy()
            begin, end = np.searchsorted(high, ids, "left"), np.searchsorted(low, ids, "right")
            for number in range(int(begin.min()), int(end.max())):
                if opened != number:
                    opened, name = number, f"{root}/{files[number].file}"
                    with store.open_input_file(f"{name}.index") as data:
                        index = Index.from_bytes(data.read())
                    payload = store.open_input_file(f"{name}.ids")
                wanted = ids[(begin <= number) & (number < end)]
                place, doc = index.find(wanted)
                width = files[number].width
                for at in range(0, len(doc), 256):
                    start, stop = index.offsets[doc[at:at + 256]], index.offsets[doc[at:at + 256] + 1]
                    found = [_converted(payload.read_at(int(b - a) * width, int(a) * width), width, ID_BYTES) for a, b in zip(start, stop)]
                    yield pa.RecordBatch.from_arrays([
                        pa.array(wanted[place[at:at + 256]]), pa.array(start + files[number].start), pa.array(stop - start),
                        pa.array(found, pa.binary())], ["id", "start", "n_tokens", "token_ids"])
    return run


def read_documents(keys: DataFrame, folder: str, id_column: str = "doc_id") -> DataFrame:
    """(id, start, n_tokens, token_ids) of the documents that have one of the ids in ``keys``.

    ``start`` counts the ids of all documents before it in ``folder``, which :func:`write_token_files` wrote;
    ``token_ids`` are little-endian unsigned 32-bit integers.
    Repeated ids in ``keys`` count once; an id gives a row for each document written with it, and none if
    there is no such document. Each id costs one look into an index and one read of a payload file. Ids are
    sorted first, so that a task opens few files.
    """
    spark = keys.sparkSession
    files = sorted(spark.read.parquet(f"{folder}/files").collect(), key=lambda f: f.start)  # one row per payload file
    ids = keys.select(F.col(id_column).cast("long").alias("id")).filter("id is not null").distinct()
    found = ids.repartitionByRange("id").sortWithinPartitions("id").mapInArrow(
        _read(_uri(spark, folder), files), "id long, start long, n_tokens long, token_ids binary")
    return found.withColumnRenamed("id", id_column)

"""Alignment of two tokenizers' tokens over a corpus, and how often their tokens stand for each other.

Neither tokenizer merges across the single space between two words. So each different word is encoded and aligned
once and remembered. Texts with other white space, and those that a tokenizer may change, are encoded whole. Wherever
both tokenizers start a token with a space at the same byte, such a text can be cut without separating tokens that
belong together; each different piece is aligned once as well.
"""

from __future__ import annotations

from array import array
from collections import Counter
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wayfarer.llm.tokens import ID_BYTES, encoder
from wayfarer.llm.words import slices
from wayfarer.session import materialize

#: Windows that a task remembers before it starts anew.
REMEMBERED = 300_000
#: Links of a group up to which each is counted on its own; larger groups count equal tokens first.
FEW_LINKS = 64
#: Most id pairs whose counts are sent to all tasks; the counts of rarer pairs are joined by a shuffle.
FREQUENT = 100_000

_NUMBERS = ["n_a", "n_b", "n_groups", "n_links"]


class _Vocabulary:
    """The bytes of each token id, their number, and whether they start with a space."""

    def __init__(self, tokens: list[bytes]):
        self.tokens = tokens
        self.sizes = [len(t) for t in tokens]
        self.names = list(map(str, range(len(tokens))))
        self.lengths = np.array(self.sizes, np.int64)
        self.spaced = np.array([t[:1] == b" " for t in tokens])

    def text(self, ids: list[int]) -> bytes:
        return b"".join(map(self.tokens.__getitem__, ids))


class _Aligner:
    """Groups and links of token-id windows, remembered by their ids."""

    def __init__(self, tokenizer_file: str, ranks_file: str, pieces_file: str):
        from sentencepiece import SentencePieceProcessor

        self.encoder = encoder(tokenizer_file, ranks_file, plain=True)
        self.pieces = SentencePieceProcessor(model_file=pieces_file)
        self.a = _Vocabulary(sorted(self.encoder.ranks, key=self.encoder.ranks.get))
        self.b = _Vocabulary([bytes([int(p[1:-1], 16)]) if self.pieces.is_byte(i) else p.replace("▁", " ").encode()
                              for i, p in enumerate(map(self.pieces.id_to_piece, range(self.pieces.get_piece_size())))])
        self.by_word = not any(b" " in t.lstrip(b" ") for t in self.b.tokens)
        self._forget()

    def _forget(self) -> None:
        self.numbers: dict[tuple[bytes, bytes], int] = {}
        self.words: dict[str, int | None] = {}
        self.texts: list[str] = []
        # By window number: tokens, groups, links, and where its id pairs end in the two last arrays.
        self.tokens_a, self.tokens_b = array("q"), array("q")
        self.groups, self.links, self.ends = array("q"), array("q"), array("q", [0])
        self.pairs, self.times = array("q"), array("q")

    def encode(self, texts: list[str]) -> tuple[list[np.ndarray], list[np.ndarray]]:
        """Token ids under both tokenizers; none where either doesn't keep the text's bytes."""
        a = [np.frombuffer(x, np.uint32) for x in self.encoder.encode([" " + t for t in texts])]
        b = [np.array(x, np.uint32) for x in self.pieces.encode(texts, num_threads=1)]
        for i, text in enumerate(texts):
            whole = b" " + text.encode()
            if not text or self.a.text(a[i].tolist()) != whole or self.b.text(b[i].tolist()) != whole:
                a[i] = b[i] = np.zeros(0, np.uint32)
        return a, b

    def number(self, a: list[int], b: list[int]) -> int:
        """Align a window of token ids: cut it wherever tokens of both sides end, and link all within a group."""
        size_a, size_b, width = self.a.sizes, self.b.sizes, len(self.b.tokens)
        names_a, names_b = [self.a.names[x] for x in a], [self.b.names[x] for x in b]
        if [size_a[x] for x in a] == [size_b[y] for y in b]:
            # Both sides cut alike, as they do in most words: each token is linked with its counterpart alone.
            pairs = [x * width + y for x, y in zip(a, b)]
            links = dict.fromkeys(pairs, 1)
            return self._remember(a, b, [f"{x}|{y}" for x, y in zip(names_a, names_b)], links if len(links) == len(pairs) else Counter(pairs))
        groups, links, i, j = [], {}, 0, 0
        while i < len(a):
            k, m, ahead = i + 1, j + 1, size_a[a[i]] - size_b[b[j]]
            while ahead:
                if ahead < 0:
                    ahead += size_a[a[k]]
                    k += 1
                else:
                    ahead -= size_b[b[m]]
                    m += 1
            groups.append(f"{','.join(names_a[i:k])}|{','.join(names_b[j:m])}")
            if (k - i) * (m - j) <= FEW_LINKS:
                for x in a[i:k]:
                    for y in b[j:m]:
                        links[x * width + y] = links.get(x * width + y, 0) + 1
            else:
                right = Counter(b[j:m])
                for x, n in Counter(a[i:k]).items():
                    for y, o in right.items():
                        links[x * width + y] = links.get(x * width + y, 0) + n * o
            i, j = k, m
        return self._remember(a, b, groups, links)

    def _remember(self, a: list[int], b: list[int], groups: list[str], links: dict[int, int]) -> int:
        self.texts.append(";".join(groups))
        self.tokens_a.append(len(a))
        self.tokens_b.append(len(b))
        self.groups.append(len(groups))
        self.links.append(sum(links.values()))
        self.pairs.extend(links)
        self.times.extend(links.values())
        self.ends.append(len(self.pairs))
        return len(self.texts) - 1

    def _learn(self, words: list[str]) -> None:
        """Align new words, each with a space before it; None for those whose bytes the piece model doesn't keep."""
        word_ids, text = self.encoder.word_ids, self.b.text
        for word, b in zip(words, self.pieces.encode(words, num_threads=1)):
            spaced = " " + word
            # Merging bytes by rank keeps them all, so only the other side needs a look.
            self.words[word] = self.number(word_ids(spaced), b) if text(b) == spaced.encode() else None

    def _split(self, text: str) -> list[str] | None:
        """The text's words if both tokenizers encode them apart. The piece model takes U+2581 for a space."""
        if not self.by_word or "  " in text or "\u2581" in text or text[:1] in ("", " ") or text[-1] == " ":
            return None
        words = self.encoder.words(" " + text)
        return words and words[1:]

    def _whole(self, texts: list[str]) -> list[list[int]]:
        """Window numbers of texts that are encoded whole."""
        per_text = self.encode(texts)
        (a, starts_a), (b, starts_b) = (self._joined(x, side) for x, side in zip(per_text, (self.a, self.b)))
        anchors = np.intersect1d(starts_a[self.a.spaced[a]], starts_b[self.b.spaced[b]], assume_unique=True)
        cut_a, cut_b = ((np.append(np.searchsorted(s, anchors), len(s)) * ID_BYTES).tolist() for s in (starts_a, starts_b))
        ids_a, ids_b = a.tobytes(), b.tobytes()
        numbers = []
        for i, j, k, m in zip(cut_a, cut_a[1:], cut_b, cut_b[1:]):
            window = ids_a[i:j], ids_b[k:m]
            if window not in self.numbers:
                self.numbers[window] = self.number(*(memoryview(x).cast("I").tolist() for x in window))
            numbers.append(self.numbers[window])
        lengths = np.array([self.a.lengths[x].sum() for x in per_text[0]], np.int64)
        # A text without tokens begins where the next one does; the window belongs to the last of them.
        owner = np.searchsorted(np.cumsum(lengths) - lengths, anchors, "right") - 1
        at = np.searchsorted(owner, np.arange(len(texts) + 1)).tolist()
        return [numbers[i:j] for i, j in zip(at, at[1:])]

    def align(self, texts: list[str]) -> list[pa.Array]:
        """For each text: numbers of tokens, groups and links, the groups, and how often each id pair is linked."""
        if len(self.texts) > REMEMBERED or len(self.pairs) > 20 * REMEMBERED:
            self._forget()
        split = list(map(self._split, texts))
        self._learn(list(set().union(*filter(None, split)).difference(self.words)))
        numbers = [words and list(map(self.words.__getitem__, words)) for words in split]
        whole = [i for i, found in enumerate(numbers) if found is None or None in found]
        if whole:
            for i, found in zip(whole, self._whole([texts[i] for i in whole])):
                numbers[i] = found

        groups = [";".join(map(self.texts.__getitem__, found)) for found in numbers]
        owner = np.repeat(np.arange(len(texts)), list(map(len, numbers)))
        windows = np.fromiter(chain.from_iterable(numbers), np.int64, len(owner))
        totals = [np.bincount(owner, np.frombuffer(x, np.int64)[windows] if len(x) else None, len(texts)).astype(np.int64)
                  for x in (self.tokens_a, self.tokens_b, self.groups, self.links)]
        return [*map(pa.array, totals), pa.array(groups, pa.string()), self._links(owner, windows, len(texts))]

    @staticmethod
    def _joined(ids: list[np.ndarray], side: _Vocabulary) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts and the byte at which each token starts."""
        ids = np.concatenate(ids)
        lengths = side.lengths[ids]
        return ids, np.cumsum(lengths) - lengths

    def _links(self, owner: np.ndarray, windows: np.ndarray, texts: int) -> pa.Array:
        """For each text, (a, b, times) of its different id pairs."""
        ends = np.frombuffer(self.ends, np.int64)
        sizes = ends[windows + 1] - ends[windows]
        place = np.arange(sizes.sum()) + np.repeat(ends[windows + 1] - np.cumsum(sizes), sizes)
        span = len(self.a.tokens) * len(self.b.tokens)
        keys = np.repeat(owner, sizes) * span
        if len(place):
            keys += np.frombuffer(self.pairs, np.int64)[place]
        order = np.argsort(keys)
        keys = keys[order]
        first = np.flatnonzero(np.append(keys[:1] >= 0, keys[1:] != keys[:-1]))
        times = np.add.reduceat(np.frombuffer(self.times, np.int64)[place[order]], first) if len(first) else keys
        keys = keys[first]
        a, b = np.divmod(keys % span, len(self.b.tokens))
        values = pa.StructArray.from_arrays([pa.array(a.astype(np.int32)), pa.array(b.astype(np.int32)), pa.array(times)], fields=list(_LINKS.value_type))
        return pa.ListArray.from_arrays(pa.array(np.searchsorted(keys, np.arange(texts + 1) * span).astype(np.int32)), values).cast(_LINKS)


_LINKS = pa.list_(pa.struct([("a", pa.int32()), ("b", pa.int32()), ("times", pa.int64())]))


@lru_cache(maxsize=1)
def _aligner(*files: str) -> _Aligner:
    """One aligner per Python worker: tasks that follow each other know the same windows."""
    return _Aligner(*files)


def _align(*files: str):
    def run(batches):
        for batch in slices(batches, 64):
            columns = _aligner(*files).align([t or "" for t in batch.column(1).to_pylist()])
            yield pa.RecordBatch.from_arrays([batch.column(0), *columns], ["id", *_NUMBERS, "groups", "links"])
    return run


def align_tokens(docs: DataFrame, tokenizer_file: str, ranks_file: str, pieces_file: str,
                 id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """(id, n_a, n_b, n_groups, n_links, groups, links) of every row.

    Side a is a byte-level BPE on a space and the text, side b a SentencePiece model on the text; strings of
    special tokens are plain text. Bytes at which tokens of both sides end cut the tokens into groups.
    ``groups`` lists them as ``a1,a2|b1;a3|b2,b3``. Any two tokens of a group's sides are a link, and
    ``links`` holds each different pair of ids with the number of its links. A text that is null or empty,
    or whose bytes a tokenizer doesn't keep, has no tokens. Repeated rows are aligned once each.
    ``tokenizer_file`` and ``ranks_file`` describe the same vocabulary; all files must exist on every executor.
    """
    picked = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).cast("string"))
    aligned = picked.mapInArrow(_align(tokenizer_file, ranks_file, pieces_file), "id long, " + ", ".join(f"{n} long" for n in _NUMBERS)
                                + ", groups string, links array<struct<a:int,b:int,times:bigint>>")
    return aligned.withColumnRenamed("id", id_column)


def with_corpus_counts(aligned: DataFrame) -> DataFrame:
    """``aligned`` with ``n_best`` and ``count_sum`` in place of ``links``.

    The count of an id pair is the number of rows that link it. ``count_sum`` adds the counts of a row's
    links, and ``n_best`` is how many of them have the highest count among all pairs with the same a, ties
    included. Both are 0 without links. Pairs that hold more than a hundred-thousandth of all entries are
    at most that many, so their counts go to every task; the others are too rare to overload one.
    """
    kept = [c for c in aligned.columns if c != "links"]
    # One stored row per link, so that a long text's links never meet in memory; the first has the text's own columns.
    first = F.coalesce("at", F.lit(0)) == 0
    stored = materialize(aligned.withColumn("__row", F.monotonically_increasing_id())
                         .select("__row", *kept, F.posexplode_outer("links").alias("at", "link"))
                         .select("__row", first.alias("first"), "link", *[F.when(first, F.col(c)).alias(c) for c in kept]))
    links = stored.filter("link is not null").select("__row", "link.*")
    rows = F.count(F.lit(1)).alias("rows")
    counts = materialize(links.groupBy("a", "b").agg(rows).withColumn("best", F.col("rows") == F.max("rows").over(Window.partitionBy("a"))))
    entries = counts.agg(F.sum("rows")).first()[0] or 0
    frequent = F.broadcast(counts.filter(F.col("rows") * FREQUENT > entries))
    rare = links.join(frequent, ["a", "b"], "left_anti").join(counts, ["a", "b"])
    counted = links.join(frequent, ["a", "b"]).unionByName(rare)
    totals = counted.groupBy("__row").agg(F.sum(F.when(F.col("best"), F.col("times")).otherwise(0)).alias("n_best"),
                                          F.sum(F.col("times") * F.col("rows")).alias("count_sum"))
    return stored.filter("first").select("__row", *kept).join(totals, "__row", "left").select(
        *kept, *[F.coalesce(c, F.lit(0)).alias(c) for c in ("n_best", "count_sum")])

"""Training passages that copy or paraphrase benchmark items.

Runs of a few words that only few items hold are the seeds. Documents are searched for seeds in one
pass; around each run of hits a passage is cut out, joined to the items that hold its seeds, and aligned
word by word with each (Smith-Waterman), so edited copies score as well as exact ones.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wayfarer.llm.membership import key_bitmap, may_hold
from wayfarer.llm.words import NOT_ALPHANUMERIC, hash_words, shingles, slices
from wayfarer.session import materialize

#: Words of a seed.
SEED_WORDS = 4
#: A seed is rare if at most so many items hold it; an item's rarest seeds always count.
RARE_ITEMS = 5
_CELLS = 1 << 20


def _lists(parts: list[np.ndarray]) -> pa.Array:
    return pa.array([p.view(np.int64) for p in parts], pa.list_(pa.int64()))


def _item_words(batches):
    for batch in batches:
        words, first = hash_words(batch.column(1), NOT_ALPHANUMERIC)
        parts = [words[a:b] for a, b in zip(first[:-1], first[1:])]
        grams = [shingles(p, SEED_WORDS) if len(p) >= SEED_WORDS else p[:0] for p in parts]
        yield pa.RecordBatch.from_arrays([batch.column(0), _lists(parts), _lists(grams)], names=["item", "words", "seeds"])


def _rare_seeds(items: DataFrame) -> DataFrame:
    """(seed, item) without the seeds that many items share, unless an item has no rarer one."""
    pairs = items.select("item", F.explode("seeds").alias("seed")).distinct()
    held = pairs.groupBy("seed").agg(F.count(F.lit(1)).alias("held"))
    least = F.min("held").over(Window.partitionBy("item"))
    return pairs.join(held, "seed").withColumn("least", least).filter(F.col("held") <= F.greatest("least", F.lit(RARE_ITEMS))).select("seed", "item")


def _passages(bitmap: np.ndarray, reach: int):
    """Arrow function: passages around runs of seed hits, with their words and seeds.

    ``reach`` is the length of the longest item: two hits further apart belong to different passages,
    and a passage extends so far beyond its hits that any item with one of these seeds fits in.
    """
    def run(batches):
        for batch in slices(batches):
            words, first = hash_words(batch.column(1), NOT_ALPHANUMERIC)
            grams = shingles(words, SEED_WORDS) if len(words) >= SEED_WORDS else words[:0]
            hits = np.flatnonzero(may_hold(bitmap, grams))
            doc = np.searchsorted(first, hits, side="right") - 1
            inside = hits + SEED_WORDS <= first[doc + 1]
            hits, doc = hits[inside], doc[inside]
            rows, starts, parts, seeds = [], [], [], []
            if len(hits):
                cuts = np.flatnonzero((np.diff(hits) > reach) | (np.diff(doc) > 0)) + 1
                for run_hits, d in zip(np.split(hits, cuts), doc[np.concatenate(([0], cuts))]):
                    low, high = max(run_hits[0] - reach, first[d]), min(run_hits[-1] + SEED_WORDS + reach, first[d + 1])
                    rows.append(d)
                    starts.append(low - first[d])
                    parts.append(words[low:high])
                    seeds.append(np.unique(grams[run_hits]))
            yield pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(rows, pa.int64())), pa.array(starts, pa.int64()), _lists(parts), _lists(seeds)],
                                             names=["id", "at", "passage", "seeds"])
    return run


def align(passages: list[np.ndarray], items: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(score, start, end) of the best local alignment of each passage with its item, for all pairs at once.

    An equal word scores 1; an exchanged, missing or additional word costs 1. The value of a cell holds
    the score in its upper and the alignment's start in its lower half, so one maximum carries both.
    """
    width, one = max(map(len, passages)), np.int64(1 << 32)
    text = np.zeros((len(passages), width), np.int64)
    present = np.zeros(text.shape, bool)
    for row, p in enumerate(passages):
        text[row, :len(p)], present[row, :len(p)] = p, True
    fresh = np.arange(width + 1, dtype=np.int64)
    ramp = fresh * one
    cells = np.tile(fresh, (len(text), 1))
    best, end = np.zeros(len(text), np.int64), np.zeros(len(text), np.int64)
    for i in range(max(map(len, items))):
        word = np.array([x[i] if i < len(x) else 0 for x in items], np.int64)[:, None]
        more = np.array([i < len(x) for x in items])[:, None]
        new = cells - one
        np.maximum(new[:, 1:], cells[:, :-1] + np.where((text == word) & present & more, one, -one), out=new[:, 1:])
        new = np.where(new < one, fresh, new)
        cells = np.maximum.accumulate(new + ramp, axis=1) - ramp
        cells = np.where(cells < one, fresh, cells)
        at = cells.argmax(axis=1)
        top = cells[np.arange(len(text)), at]
        better = top >> 32 > best >> 32
        best, end = np.where(better, top, best), np.where(better, at, end)
    return best >> 32, best & (one - 1), end


def _even_slices(batches):
    """Slices of up to 256 rows, fewer where a passage is long, so that an alignment's tables stay small."""
    for batch in slices(batches, 256):
        longest = pc.max(pc.list_value_length(batch.column(3))).as_py()
        yield from slices([batch], max(1, _CELLS // longest))


def _scores(batches):
    for batch in _even_slices(batches):
        passages, items = ([np.asarray(x.values) for x in batch.column(c)] for c in (3, 4))
        score, start, end = align(passages, items)
        offset = batch.column(2).to_numpy(zero_copy_only=False)
        share = score / np.array([len(x) for x in items])
        yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(share), pa.array(offset + start), pa.array(offset + end)],
                                         names=["id", "item", "score", "first_word", "end_word"])


def benchmark_overlaps(docs: DataFrame, benchmark: DataFrame, min_score: float = 0.5, id_column: str = "doc_id",
                       text_column: str = "text", item_column: str = "item_id") -> DataFrame:
    """(id, item, score, first_word, end_word): passages that align with a benchmark item.

    ``score`` is the alignment's score as a share of the item's words: 1 for an exact copy, less for
    edits and for partial copies. Words are runs of letters and digits, case aside; positions count them
    from 0. Null or empty texts and items shorter than a seed match nothing. Repeated rows repeat their
    result; other columns are not read.
    """
    id_type, item_type = (t.schema[c].dataType.simpleString() for t, c in ((docs, id_column), (benchmark, item_column)))
    items = materialize(benchmark.select(item_column, F.col(text_column).cast("string").alias("text")).distinct()
                        .mapInArrow(_item_words, f"item {item_type}, words array<long>, seeds array<long>").filter(F.size("seeds") > 0))
    seeds = materialize(_rare_seeds(items))
    reach = items.agg(F.max(F.size("words"))).first()[0] or 0
    passages = materialize(docs.select(id_column, F.col(text_column).cast("string").alias("text")).mapInArrow(
        _passages(key_bitmap(seeds, "seed"), reach), f"id {id_type}, at long, passage array<long>, seeds array<long>")
        .withColumn("passage_id", F.monotonically_increasing_id()))
    proposed = (passages.select("passage_id", F.explode("seeds").alias("seed")).join(seeds, "seed").select("passage_id", "item").distinct())
    scored = (proposed.join(passages, "passage_id").join(items.select("item", "words"), "item")
              .select("id", "item", "at", "passage", "words")
              .mapInArrow(_scores, f"id {id_type}, item {item_type}, score double, first_word long, end_word long"))
    return scored.filter(F.col("score") >= min_score).withColumnsRenamed({"id": id_column, "item": item_column})


def without_benchmark(docs: DataFrame, benchmark: DataFrame, id_column: str = "doc_id", **options) -> DataFrame:
    """The rows of ``docs`` that copy no benchmark item; rows without an id stay."""
    leaks = benchmark_overlaps(docs, benchmark, id_column=id_column, **options).select(id_column).distinct()
    return docs.join(leaks, id_column, "left_anti").select(docs.columns)

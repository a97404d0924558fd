"""Language identification: sparse multinomial logistic regression on TF-IDF character n-grams.

N-grams of one to three characters are hashed into buckets. Document frequencies come from all training
texts. The regression is trained on a bounded sample with follow-the-regularised-leader (one learning
rate per weight, L1 and L2 penalties), and its confidence is calibrated by a temperature that is fitted
on a part of the sample that the regression has not seen. Whole texts are scored.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wayfarer.llm.small_tables import small_table
from wayfarer.llm.words import slices

UNDETERMINED = "und"
BUCKET_BITS = 14
_BUCKETS = 1 << BUCKET_BITS
_BLOCK = 1 << 18


@dataclass
class LanguageModel:
    languages: list[str]
    weights: np.ndarray  # (buckets, languages), temperature included
    bias: np.ndarray
    idf: np.ndarray

    def probabilities(self, text: str) -> np.ndarray:
        return softmax(tf_idf(text, self.idf) @ self.weights + self.bias)


def softmax(scores: np.ndarray) -> np.ndarray:
    e = np.exp(scores - scores.max(axis=-1, keepdims=True))
    return e / e.sum(axis=-1, keepdims=True)


def gram_counts(text: str) -> np.ndarray:
    """How often n-grams of each bucket occur in the text, case aside."""
    counts = np.zeros(_BUCKETS)
    for at in range(0, len(text), _BLOCK):
        # A block also reads the two characters before it, for the n-grams that end in it.
        back = min(at, 2)
        chars = np.frombuffer(text[at - back:at + _BLOCK].lower().encode("utf-32-le", "replace"), np.uint32).astype(np.uint64)
        gram = np.zeros(len(chars), np.uint64)
        for n in range(3):
            gram[n:] = gram[n:] << np.uint64(21) | chars[:len(chars) - n]
            buckets = gram[max(n, back):] * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(64 - BUCKET_BITS)
            counts += np.bincount(buckets.astype(np.int64), minlength=_BUCKETS)
    return counts


def tf_idf(text: str, idf: np.ndarray) -> np.ndarray:
    x = np.log1p(gram_counts(text)) * idf
    return x / max(np.linalg.norm(x), 1e-12)


def _document_frequencies(batches):
    total, found = 0, np.zeros(_BUCKETS, np.int64)
    for batch in slices(batches):
        for text in batch.column(0).to_pylist():
            total += 1
            found += gram_counts(text) > 0
    yield pa.RecordBatch.from_arrays([pa.array(np.arange(-1, _BUCKETS)), pa.array(np.concatenate(([total], found)))], names=["bucket", "n"])


def train_ftrl(rows: list[tuple[np.ndarray, np.ndarray]], labels: list[int], features: int, classes: int, passes: int = 3,
               alpha: float = 1.0, beta: float = 1.0, l1: float = 0.02, l2: float = 0.02) -> np.ndarray:
    """Weights (features, classes) after ``passes`` passes over sparse rows of (features, values)."""
    z, n = np.zeros((features, classes)), np.zeros((features, classes))

    def weights(z, n):
        return np.where(np.abs(z) <= l1, 0.0, (np.sign(z) * l1 - z) / ((beta + np.sqrt(n)) / alpha + l2))

    for _ in range(passes):
        for (own, value), label in zip(rows, labels):
            z_own, n_own = z[own], n[own]
            w = weights(z_own, n_own)
            error = softmax(value @ w)
            error[label] -= 1
            g = np.outer(value, error)
            more = n_own + g * g
            z[own] = z_own + g - (np.sqrt(more) - np.sqrt(n_own)) / alpha * w
            n[own] = more
    return weights(z, n)


def best_temperature(scores: np.ndarray, y: np.ndarray) -> float:
    """The temperature at which the scores predict the labels with the least log loss."""
    options = np.exp(np.linspace(-4, 3, 141))
    losses = [-np.log(softmax(scores / t)[np.arange(len(y)), y] + 1e-12).mean() for t in options]
    return float(options[int(np.argmin(losses))])


def _sparse(text: str, idf: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The text's features and, last, a constant one."""
    x = np.append(tf_idf(text, idf), 1.0)
    own = np.flatnonzero(x)
    return own, x[own]


def _train(idf: np.ndarray, languages: list[str]):
    def run(batches):
        sample = sorted((draw, text, lang) for batch in batches for draw, text, lang in zip(*(c.to_pylist() for c in batch.columns)))
        rows, labels = [_sparse(text, idf) for _, text, _ in sample], [languages.index(lang) for *_, lang in sample]
        unseen = len(rows) // 5
        w = train_ftrl(rows[unseen:], labels[unseen:], _BUCKETS + 1, len(languages))
        if unseen:
            w /= best_temperature(np.array([value @ w[own] for own, value in rows[:unseen]]), np.array(labels[:unseen]))
        used = np.flatnonzero(w.any(axis=1))
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(list(w[used]), pa.list_(pa.float64()))], names=["bucket", "w"])
    return run


def train_language_model(labelled: DataFrame, documents_per_language: int = 600, id_column: str = "doc_id",
                         text_column: str = "text", language_column: str = "lang") -> LanguageModel:
    """Fit a model on rows with a text and a language; others are ignored.

    The regression sees about ``documents_per_language`` rows of each language, picked by a hash of their
    id and text, repeated rows once; document frequencies count all rows. Without labelled rows the model knows no language.
    """
    rows = labelled.filter(F.col(text_column).isNotNull() & F.col(language_column).isNotNull()).select(
        F.col(text_column).cast("string").alias("text"), F.col(language_column).cast("string").alias("lang"),
        F.abs(F.xxhash64(F.col(id_column), F.col(text_column)) % 1_000_003).alias("draw"))
    sizes = rows.groupBy("lang").count().orderBy("lang").collect()  # one row per language
    if not sizes:
        return LanguageModel([], np.zeros((_BUCKETS, 0)), np.zeros(0), np.ones(_BUCKETS))
    languages = [r["lang"] for r in sizes]
    found = np.zeros(_BUCKETS + 1)
    for row in rows.select("text").mapInArrow(_document_frequencies, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n")).collect():
        found[row.bucket + 1] = row.n
    idf = np.log((1 + found[0]) / (1 + found[1:])) + 1
    shares = small_table(rows.sparkSession, [(r["lang"], documents_per_language / r["count"] * 1_000_003) for r in sizes],
                         lang=pa.string(), below=pa.float64())
    sample = rows.join(shares, "lang").filter("draw < below").select("draw", "text", "lang").distinct()
    weights = np.zeros((_BUCKETS + 1, len(languages)))
    for row in sample.repartition(1).mapInArrow(_train(idf, languages), "bucket long, w array<double>").collect():
        weights[row.bucket] = row.w
    return LanguageModel(languages, weights[:-1], weights[-1], idf)


def _predict(model: LanguageModel):
    def run(batches):
        for batch in slices(batches):
            names, scores = [], []
            for text in batch.column(1).to_pylist():
                if not text or not model.languages or not any(map(str.isalpha, text)):
                    names.append(UNDETERMINED)
                    scores.append(0.0)
                    continue
                p = model.probabilities(text)
                names.append(model.languages[int(p.argmax())])
                scores.append(float(p.max()))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(names, pa.string()), pa.array(scores, pa.float64())], names=["id", "lang_pred", "score"])
    return run


def identify_languages(docs: DataFrame, model: LanguageModel, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """(id, lang_pred, score) of every row, from its text alone.

    ``score`` is the calibrated probability of the language. A null text or one without a letter is
    ``und`` with score 0. Repeated rows repeat their result; other columns are not read.
    """
    kind = docs.schema[id_column].dataType.simpleString()
    return (docs.select(id_column, F.col(text_column).cast("string")).mapInArrow(_predict(model), f"id {kind}, lang_pred string, score double")
            .withColumnRenamed("id", id_column))

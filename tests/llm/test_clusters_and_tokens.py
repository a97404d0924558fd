"""Clustering on a grid, keyed token files and tokenizer alignment against plain versions; all rows are made up for the tests."""

import hashlib
import os
from collections import Counter, defaultdict

import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from wayfarer.llm.bisector_clusters import Bisectors, bisector_clusters
from wayfarer.llm.jobs import tokenizer_files
from wayfarer.llm.keyed_tokens import Index, read_documents, write_token_files
from wayfarer.llm.token_alignment import _Aligner, align_tokens, with_corpus_counts

TEXTS = [None, "", " ", "one", "One two  three", " leading", "trailing ", "a\nb\tc  \n d", "naïve 北京 　 é́ 🙂🙂", "<|endoftext|> <s> </s>",
         "x" * 700, "12345 67.89, don't", "▁ marked", "nul\x00 inside", "the cat and the dog " * 40, "the cat and the dog", "the cat and the dog",
         "".join(chr(0x4E00 + i * 7 % 900) for i in range(3000))]


def plain_clusters(rows, clusters, rounds, dimensions, scale):
    kept = {i: np.floor(np.array(v, float) * scale).astype(int) for i, v in rows
            if v is not None and len(v) == dimensions and all(x is not None and np.isfinite(x) for x in v)}
    first = sorted(kept, key=lambda i: hashlib.sha256(f"2:{i}".encode()).hexdigest())[:clusters]
    centroids, points = np.array([kept[i] for i in first]), np.array(list(kept.values()))
    for step in range(rounds + 1):
        distances = ((points[:, None] - centroids) ** 2).sum(2)
        nearest = distances.argmin(1)
        if step < rounds:
            for c in set(nearest.tolist()):
                members = points[nearest == c]
                centroids[c] = members.sum(0) // len(members)
    least = distances.min(1)
    return {i: (int(c), int(d), int(least[nearest == c].sum()), int(least.sum()), centroids[c].tolist())
            for i, c, d in zip(kept, nearest, least)}


def test_clusters_equal_all_distances(spark):
    rng = np.random.default_rng(3)
    # A coarse grid gives many ties between centroids.
    rows = [(i, [float(x) for x in rng.integers(-3, 4, 4) / 4]) for i in range(400)]
    odd = [None, [], [1.0], [None] * 4, [float("nan")] * 4, [float("inf"), 0.0, 0.0, 0.0], [1e300] * 4]
    vectors = spark.createDataFrame(rows + [(1000 + i, v) for i, v in enumerate(odd)], "vec_id long, embedding array<double>")
    got = {r.vec_id: tuple(r)[1:] for r in bisector_clusters(vectors, clusters=23, rounds=3, dimensions=4, scale=4).collect()}
    assert got == plain_clusters(rows, 23, 3, 4, 4)
    few = bisector_clusters(vectors.filter("vec_id < 2"), clusters=23, dimensions=4).collect()
    assert sorted(r.distance for r in few) == [0, 0]
    assert bisector_clusters(vectors.limit(0), dimensions=4).collect() == []


def test_largest_coordinates_stay_exact():
    points = np.random.default_rng(1).choice([-(1 << 27), (1 << 27) - 1, 1 << 27, 0], (300, 64))
    centroids = points[:37]
    plain = [min(range(37), key=lambda c: sum((int(x) - int(y)) ** 2 for x, y in zip(p, centroids[c]))) for p in points]
    assert Bisectors(centroids).nearest(points).tolist() == plain


@pytest.mark.parametrize("n", [0, 1, 2, 5000])
def test_index_finds_every_id_and_no_other(n):
    rng = np.random.default_rng(n)
    ids = np.sort(rng.integers(-(1 << 62), 1 << 62, n))
    ids = np.repeat(ids, rng.integers(1, 4, n))
    index = Index.from_bytes(Index.build(ids, np.ones(len(ids), np.int64)).to_bytes())
    assert len(index.prints) == len(np.unique(ids)) == index._flags.sum()
    place, doc = index.find(np.unique(ids))
    assert doc.tolist() == list(range(len(ids))) and (np.unique(ids)[place] == ids).all()
    assert not len(index.find(np.setdiff1d(rng.integers(0, 1 << 62, 1000), ids))[0])


def test_token_files_round_trip(spark, tmp_path):
    rows = [(i * 7 - 20, t) for i, t in enumerate(TEXTS)] + [(1000, "again"), (1000, "again"), (1000, "other"), (None, "no id")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(5)
    folder = str(tmp_path / "tokens")
    write_token_files(docs, folder, *tokenizer_files())
    tokenizer = Tokenizer.from_file(tokenizer_files()[0])
    plain = {}
    for i, t in rows:
        plain.setdefault(i, []).append([*tokenizer.encode(t or "", add_special_tokens=False).ids, 0])
    found = sorted(read_documents(docs.select("doc_id").union(spark.range(5000, 5003)), folder).collect(), key=lambda r: r.start)
    assert [r.doc_id for r in found] == sorted(i for i, _ in rows if i is not None)
    start = 0
    for r in found:
        ids = np.frombuffer(r.token_ids, "<u4").tolist()
        assert ids in plain[r.doc_id] and (r.start, r.n_tokens) == (start, len(ids))
        start += len(ids)
    payload = b"".join(p.read_bytes() for p in sorted((tmp_path / "tokens").glob("*.ids")))
    assert payload == b"".join(np.frombuffer(r.token_ids, "<u4").astype("<u2").tobytes() for r in found)
    write_token_files(docs.limit(0), folder + "-empty", *tokenizer_files())
    assert read_documents(docs, folder + "-empty").collect() == []


def plain_alignment(text, tokenizer, pieces):
    """Groups of both sides' ids, from the tokens' bytes."""
    kept = [*range(33, 127), *range(161, 173), *range(174, 256)]
    letters = {chr(b): b for b in kept} | {chr(256 + i): b for i, b in enumerate(b for b in range(256) if b not in kept)}
    whole = b" " + (text or "").encode()
    a = [(i, bytes(letters[c] for c in tokenizer.id_to_token(i))) for i in tokenizer.encode(" " + (text or ""), add_special_tokens=False).ids]
    b = [(i, bytes([int(pieces.id_to_piece(i)[1:-1], 16)]) if pieces.is_byte(i) else pieces.id_to_piece(i).replace("▁", " ").encode())
         for i in pieces.encode(text or "")]
    if not text or b"".join(x for _, x in a) != whole or b"".join(x for _, x in b) != whole:
        return []
    groups, left, right, done_a, done_b = [], [], [], 0, 0
    while a or b:
        side, out = (a, left) if done_a <= done_b and a else (b, right)
        token, data = side.pop(0)
        out.append(token)
        if side is a:
            done_a += len(data)
        else:
            done_b += len(data)
        if done_a == done_b:
            groups.append((left, right))
            left, right = [], []
    return groups


def test_alignment_equals_a_plain_walk(spark):
    pieces_file = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    docs = spark.createDataFrame(list(enumerate(TEXTS)), "doc_id long, text string")
    got = {r.doc_id: r for r in with_corpus_counts(align_tokens(docs, *tokenizer_files(), pieces_file)).collect()}
    tokenizer, pieces = Tokenizer.from_file(tokenizer_files()[0]), SentencePieceProcessor(model_file=pieces_file)
    tokenizer.encode_special_tokens = True
    groups = [plain_alignment(t, tokenizer, pieces) for t in TEXTS]
    links = [Counter((a, b) for left, right in g for a in left for b in right) for g in groups]
    counts = Counter(p for found in links for p in found)
    best = defaultdict(int)
    for (a, _), n in counts.items():
        best[a] = max(best[a], n)
    for i, (g, found) in enumerate(zip(groups, links)):
        text = ";".join(f"{','.join(map(str, a))}|{','.join(map(str, b))}" for a, b in g)
        assert tuple(got[i])[1:] == (
            sum(len(a) for a, _ in g), sum(len(b) for _, b in g), len(g), found.total(), text,
            sum(n for p, n in found.items() if counts[p] == best[p[0]]), sum(n * counts[p] for p, n in found.items())), TEXTS[i]
    assert with_corpus_counts(align_tokens(docs.limit(0), *tokenizer_files(), pieces_file)).collect() == []


def test_words_are_encoded_once_for_all_texts():
    aligner = _Aligner(*tokenizer_files(), os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    seen, pieces = [], aligner.pieces

    class Counted:
        def encode(self, texts, **options):
            seen.extend(texts)
            return pieces.encode(texts, **options)

    aligner.pieces = Counted()
    apart = [c.to_pylist() for c in aligner.align(["one fish two fish", "two fish", "two  fish"])]
    assert sorted(seen) == ["fish", "one", "two", "two  fish"]
    aligner.by_word = False
    assert apart == [c.to_pylist() for c in aligner.align(["one fish two fish", "two fish", "two  fish"])]

"""Document operators on small tables; all texts are made up for the tests."""

import os
import random
import re
import zlib

import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from wayfarer.llm import decontamination, harmonic_packing, hilbert_shards, jaccard_join, language_id, license_scan, line_templates
from wayfarer.llm.jobs import tokenizer_files
from wayfarer.llm.membership import may_match
from wayfarer.session import checkpoint_root

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, shard string, dropped_lines string"


def words(n, seed, letters="abcdefghij"):
    rng = random.Random(seed)
    return ["".join(rng.choice(letters) for _ in range(rng.randint(3, 8))) for _ in range(n)]


def table(spark, texts, lang="en"):
    return spark.createDataFrame([(i, t, lang, f"s{i % 3}", len(t or ""), "own", "own") for i, t in enumerate(texts)], SCHEMA)


def brute_groups(texts, size, percent):
    sets = []
    for t in texts:
        w = re.findall(r"[^\x20\x09-\x0D]+", (t or "").lower())
        sets.append({tuple(w[i:i + size]) for i in range(max(1, len(w) - size + 1))} if w else set())
    group = list(range(len(texts)))
    for _ in texts:
        for i, a in enumerate(sets):
            for j, b in enumerate(sets[:i]):
                if a and 100 * len(a & b) >= percent * len(a | b):
                    group[i] = group[j] = min(group[i], group[j])
    return [len(s) for s in sets], group


@pytest.mark.parametrize(("size", "percent"), [(3, 90), (5, 80), (2, 60), (1, 50)])
def test_jaccard_groups_equal_all_pairs(spark, size, percent):
    texts = [None, "", " \n", "one", "One", "one two"]
    for seed in range(12):
        base = words(random.Random(seed).choice([4, 12, 40, 150, 400]), seed)
        texts.append(" ".join(base))
        for edits in (0, 1, 2, 4, 9):
            copy = list(base)
            for k in range(edits):
                copy[(k * 37 + seed) % len(copy)] = f"x{seed}{k}"
            texts.append("  ".join(copy).upper())
    docs = table(spark, texts)
    got = {r.doc_id: r for r in jaccard_join.jaccard_groups(docs, shingle_words=size, percent=percent).collect()}
    sizes, groups = brute_groups(texts, size, percent)
    assert [got[i].n_shingles for i in range(len(texts))] == sizes
    assert [got[i].component_id for i in range(len(texts))] == groups
    kept = jaccard_join.first_of_each_group(docs.unionAll(docs), shingle_words=size, percent=percent)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == sorted(set(groups))


def test_packing_round_trip(spark):
    from tokenizers import Tokenizer

    files = [os.path.join(os.environ["TOKENIZER_DIR"], f"byte_bpe_50k.{kind}") for kind in ("json", "tiktoken")]
    texts = [None, "", " ", "a  b   c \n d ", "it's <|endoftext|> here", "été 你好 123", " ".join(words(9000, 1)), *(" ".join(words(n, n)) for n in range(1, 400, 7))]
    tokenizer = Tokenizer.from_file(files[0])
    expected = {i: tokenizer.encode(t or "", add_special_tokens=False).ids + [1] for i, t in enumerate(texts)}
    rows = harmonic_packing.pack_documents(table(spark, texts).repartition(3), *files, capacity=512).collect()
    docs, sequences = {}, {}
    for r in rows:
        ids = [int.from_bytes(r.token_ids[i:i + 4], "little") for i in range(0, len(r.token_ids), 4)]
        assert len(ids) == r.length > 0 and r.doc_tokens == len(expected[r.doc_id])
        docs.setdefault(r.doc_id, []).append((r.start, ids))
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
    assert {i: sum((ids for _, ids in sorted(p)), []) for i, p in docs.items()} == expected
    padding = total = 0
    for parts in sequences.values():
        at = 0
        for offset, length in sorted(parts):
            assert offset == at
            at += length
        assert at <= 512
        total += at
        padding += 0 if at & (at - 1) == 0 else 512 - at
    assert padding < 0.03 * total


def test_hilbert_shards(spark):
    order = sorted((hilbert_shards.hilbert_index((a, b, c), 2), (a, b, c)) for a in range(4) for b in range(4) for c in range(4))
    assert [i for i, _ in order] == list(range(64))
    assert all(sum(abs(x - y) for x, y in zip(a, b)) == 1 for (_, a), (_, b) in zip(order, order[1:]))
    docs = table(spark, [None, "", *(" ".join(words(n % 50, n)) for n in range(101))])
    docs = docs.unionAll(docs.limit(7))
    rows = hilbert_shards.hilbert_shards(docs, ["source", "lang", "n_chars"], shards=8).collect()
    slots = [sorted(r.slot for r in rows if r.shard == s) for s in range(8)]
    assert sum(map(len, slots)) == docs.count() and max(map(len, slots)) - min(map(len, slots)) <= 1
    assert all(s == list(range(len(s))) for s in slots)
    assert hilbert_shards.hilbert_shards(docs.limit(0), ["source"]).count() == 0


def test_recurring_lines_leave_copies_alone(spark):
    notice = "Page 7 of this archive was printed by the town library"
    story = "\n".join(" ".join(words(12, s)) + "." for s in range(50, 60))
    texts = [None, "", *["\n".join([" ".join(words(15, s)) + ".", notice.replace("7", str(s)), " ".join(words(15, s + 500)) + "."]) for s in range(20)], *[story] * 30]
    docs = table(spark, texts)
    rows = {r.doc_id: r for r in line_templates.drop_recurring_lines(docs).collect()}
    assert len(rows) == len(texts)
    for i, text in enumerate(texts):
        lines = [line for line in (text or "").split("\n") if "archive" not in line]
        assert rows[i].text == (text if text is None else "\n".join(lines))
        assert rows[i].dropped_lines == (text or "").count("archive")


def dropped_lines(spark, texts):
    rows = line_templates.drop_recurring_lines(table(spark, texts)).collect()
    return [r.dropped_lines for r in sorted(rows, key=lambda r: r.doc_id)]


def sentences(n, seed):
    return [" ".join(words(9, 1000 * seed + i)) + "." for i in range(n)]


def test_many_copies_do_not_outweigh_unrelated_documents(spark):
    notice = "Printed by the town library"
    story = sentences(12, 1)
    # Every copy has a sentence of its own.
    copies = ["\n".join([*story[:i % 12], *sentences(1, 100 + i), *story[i % 12 + 1:], notice]) for i in range(80)]
    others = ["\n".join([*sentences(4, 200 + i), notice]) for i in range(8)]
    assert dropped_lines(spark, copies + others) == [1] * 88
    assert dropped_lines(spark, copies + others[:3]) == [0] * 83


def test_long_passages_do_not_make_documents_copies(spark):
    for seed in range(6):
        passage = " ".join(sentences(5, 300 + seed))
        texts = ["\n".join([*sentences(5, 400 + 20 * seed + i), passage]) for i in range(7)]
        assert dropped_lines(spark, texts) == [1] * 7


@pytest.mark.parametrize(("own", "own_words", "shared"), [(2, 2, 1), (1, 9, 4), (3, 8, 4)])
def test_pages_of_mostly_boilerplate_lose_it(spark, own, own_words, shared):
    navigation = [" ".join(words(5, 900 + i)) for i in range(shared)]
    texts = ["\n".join([*navigation, *(" ".join(words(own_words, f"{page} {i}", "klmnopqrst")) for i in range(own))]) for page in range(40)]
    rows = line_templates.drop_recurring_lines(table(spark, texts)).collect()
    assert {r.dropped_lines for r in rows} == {shared}
    assert all(r.text == "\n".join(texts[r.doc_id].split("\n")[shared:]) for r in rows)


def test_templates_that_share_their_first_words(spark):
    names = words(24, 7)
    kinds = ["This page was written for {} by our own staff", "This page may be copied from {} without any fee", "This page is kept at the {} archive since spring"]
    texts = ["\n".join([*sentences(4, 600 + i), kinds[i % 3].format(name)]) for i, name in enumerate(names)]
    assert dropped_lines(spark, texts) == [1] * 24


def test_lines_of_every_length_recur(spark):
    long = " ".join(words(40, 8))
    texts = ["\n".join(["Home", *sentences(4, 700 + i), "}", "", "Read more", f"{long} {name} {long}"]) for i, name in enumerate(words(8, 9))]
    assert dropped_lines(spark, texts) == [3] * 8


def test_each_text_is_cut_into_lines_once(spark):
    lines = line_templates._lines(table(spark, ["One line of 5 words", None, ""]), "doc_id", "text")
    assert lines._jdf.queryExecution().optimizedPlan().toString().count("regexp_replace") == 1
    assert [(r.n, r.words) for r in lines.collect()] == [(5, "One line of 0 words")]


def test_rows_without_a_match_are_skipped_before_a_join(spark):
    hashes = spark.range(40_000).select(F.xxhash64("id").alias("key"), "id")
    wanted = hashes.filter("id % 10 = 0").select("key")
    kept = {r.id for r in hashes.filter(may_match("key", wanted)).collect()}
    assert kept >= set(range(0, 40_000, 10))
    assert len(kept) < 4_200
    assert hashes.filter(may_match("key", wanted.limit(0))).count() == 0


def test_licenses(spark):
    notices = dict(license_scan.NOTICES)
    filler = " ".join(words(300, 3))
    texts = [None, "", "all", filler, f"{filler}\n{notices['MIT']}.", f"{notices['CC-BY-NC-4.0'].upper()} {filler} All rights\nreserved", f"({notices['GPL-2.0-only']})"]
    got = {(r.doc_id, r.license_id) for r in license_scan.scan_licenses(table(spark, texts), license_scan.license_notices(spark)).collect()}
    assert got == {(4, "MIT"), (5, "CC-BY-NC-4.0"), (5, "LicenseRef-all-rights-reserved"), (6, "GPL-2.0-only")}


def test_adjacent_licenses(spark):
    texts = ["Released under the MIT License. Licensed under the Apache License, Version 2.0"]
    rows = license_scan.scan_licenses(table(spark, texts), license_scan.license_notices(spark)).collect()
    assert sorted(r.license_id for r in rows) == ["Apache-2.0", "MIT"]


def test_adjacent_and_full_licenses(spark):
    texts = {
        "Released under the MIT License. Licensed under the Apache License, Version 2.0": {"MIT", "Apache-2.0"},
        "Licensed under the GNU General Public License, version 2. This work is licensed under the GNU General Public License, version 3": {"GPL-2.0-only", "GPL-3.0-only"},
        "Licensed under the MIT License": {"MIT"},
        **{f"{' '.join(words(30, 5))} {text} {' '.join(words(30, 6))}": {name} for name, text in license_scan.NOTICES},
    }
    got = {i: set() for i in range(len(texts))}
    for r in license_scan.scan_licenses(table(spark, list(texts)), license_scan.license_notices(spark)).collect():
        got[r.doc_id].add(r.license_id)
    assert list(got.values()) == list(texts.values())


def test_edited_licenses_are_retrieved(spark):
    assert (1 - 0.8 / 4.7) ** license_scan.bands_needed(0.8) <= 1e-4
    notices = [(f"L{i}", " ".join(words(random.Random(i).randint(2, 90), f"notice {i}"))) for i in range(60)]
    texts, expected = [], set()
    for i in range(600):  # copies with words left out and added, next to parts of other notices
        rng, copy = random.Random(i), notices[i % 60][1].split()
        pairs = set(zip(copy, copy[1:]))
        for _ in range(rng.randint(0, len(copy) // 12)):
            at = rng.randrange(len(copy))
            copy[at:at + rng.randint(0, 1)] = words(rng.randint(0, 1), rng.random())
        if len(pairs & set(zip(copy, copy[1:]))) >= 0.8 * len(pairs):
            expected.add((i, f"L{i % 60}"))
        near = [notices[rng.randrange(60)][1].split() for _ in range(2)]
        texts.append(" ".join(near[0][len(near[0]) // 2 + 1:] + copy + near[1][:len(near[1]) // 2]))
    found = license_scan.scan_licenses(table(spark, texts), spark.createDataFrame(notices, "license_id string, text string")).collect()
    assert len(expected) > 400 and {(r.doc_id, r.license_id) for r in found} == expected


def test_edited_benchmark_items_are_found(spark):
    items = [words(40, s) for s in range(100, 110)]
    edited = list(items[3])
    edited[5], edited[17], edited[30] = "changed", "words", "here"
    del edited[25]
    far = words(500, 1)
    texts = [None, "", " ".join(far), " ".join(far[:200] + items[1] + far[200:]), " ".join(far[:9] + edited + far[9:]), " ".join(items[2][:6] + far), ", ".join(items[5]).upper()]
    docs = table(spark, texts)
    benchmark = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(items)] + [(90, None), (91, "short"), (92, " ".join(items[1]))], "item_id long, text string")
    rows = {(r.doc_id, r.item_id): r for r in decontamination.benchmark_overlaps(docs, benchmark).collect()}
    assert set(rows) == {(3, 1), (3, 92), (4, 3), (6, 5)}
    assert (rows[3, 1].first_word, rows[3, 1].end_word, rows[3, 1].score) == (200, 240, 1.0)
    assert [r.doc_id for r in decontamination.without_benchmark(docs, benchmark).orderBy("doc_id").collect()] == [0, 1, 2, 5]
    assert decontamination.benchmark_overlaps(docs, benchmark.limit(0)).count() == 0


def test_language_of_unseen_texts(spark):
    letters = {"xa": "abcde", "xb": "cdefg", "xc": "mnopqe"}
    rows = [(i, " ".join(words(random.Random(i).randint(3, 60), i, letters[lang])), lang) for i, lang in enumerate(list(letters) * 60)]
    train = spark.createDataFrame(rows[:120] + [(900, None, "xa"), (901, "abc", None)], "doc_id long, text string, lang string")
    model = language_id.train_language_model(train)
    test = spark.createDataFrame([r[:2] for r in rows[120:]] + [(1000, None), (1001, ""), (1002, "12 !? \u00b2 \u00bd")], "doc_id long, text string")
    got = {r.doc_id: r for r in language_id.identify_languages(test, model).collect()}
    assert [(got[i].lang_pred, got[i].score) for i in (1000, 1001, 1002)] == [("und", 0.0)] * 3
    hits = [got[i].lang_pred == lang for i, _, lang in rows[120:]]
    scores = [got[i].score for i, *_ in rows[120:]]
    assert sum(hits) / len(hits) > 0.9 and abs(sum(scores) / len(scores) - sum(hits) / len(hits)) < 0.1
    nothing = language_id.train_language_model(train.limit(0))
    assert {r.lang_pred for r in language_id.identify_languages(test, nothing).collect()} == {"und"}


def test_unlabelled_documents_stay(spark):
    docs = table(spark, [None, "", "12 !?", "some words", "\u4f60\u597d"], lang=None)
    assert sorted(r.doc_id for r in corpus_pipeline.known_language(spark, docs, "").collect()) == [3, 4]


def test_every_operator_takes_an_empty_table(spark):
    docs = table(spark, ["x"]).limit(0)
    assert jaccard_join.jaccard_groups(docs).count() == 0
    assert line_templates.drop_recurring_lines(docs).count() == 0
    assert license_scan.scan_licenses(docs, license_scan.license_notices(spark)).count() == 0
    assert zlib.crc32(b"") == 0


def test_language_stage_keeps_chosen_languages_and_labels_the_rest(spark):
    texts = [" ".join(words(30, i, letters)) for i in range(60) for letters in ("abcde", "uvwxyz")] + [None, "123 !"]
    docs = spark.createDataFrame([(i, t, None if i % 10 < 2 else "xy"[i % 2], "s", 1) for i, t in enumerate(texts)],
                                 "doc_id long, text string, lang string, source string, n_chars long")
    kept = corpus_pipeline.known_language(spark, docs, "")
    assert kept.columns == docs.columns
    assert {r.doc_id: r.lang for r in kept.collect()} == {i: "xy"[i % 2] for i in range(120)}
    assert {r.doc_id for r in corpus_pipeline.known_language(spark, docs, "", languages=["x"]).collect()} == set(range(0, 120, 2))


def test_pipeline_leaves_only_its_result(spark, tmp_path):
    notice = " ".join(words(20, 1))
    own = [" ".join(words(60, f"own {i}")) for i in range(12)]
    item = " ".join(words(40, 77))
    texts = [f"{t}\n{notice}" for t in own] + [own[3], own[4] + " more", item, None, "12 34"]
    table(spark, texts).drop("shard", "dropped_lines").write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([(0, item)], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    root = checkpoint_root(spark).removeprefix("file:")
    before = set(os.listdir(root))
    packed = corpus_pipeline.run(spark, str(tmp_path))
    left = set(os.listdir(root)) - before
    assert len(left) == 1 and packed.inputFiles()[0].split("/")[-2] in left
    decode = Tokenizer.from_file(tokenizer_files()[0]).decode
    got = {}
    for r in packed.orderBy("doc_id", "start").collect():
        got.setdefault(r.doc_id, []).extend(memoryview(bytes(r.token_ids)).cast("I").tolist())
    assert {i: decode(ids[:-1]) for i, ids in got.items()} == dict(enumerate(own))


def test_shards_separate_values_with_a_common_beginning(spark):
    rows = [(i, f"https://site-{i % 8}.example/", None if i % 5 else "x") for i in range(160)]
    sharded = hilbert_shards.hilbert_shards(spark.createDataFrame(rows, "doc_id long, source string, lang string"), ["source"], shards=8).collect()
    assert len({(r.shard, r.source) for r in sharded}) == 8 and len({(r.shard, r.slot) for r in sharded}) == 160

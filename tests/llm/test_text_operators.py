"""The text operators against brute force, exact round trips and held-out rows.

All texts are made up for the tests.
"""

from __future__ import annotations

import hashlib
import math
import os
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest
import xxhash
from hypothesis import example, given, settings
from hypothesis import strategies as st

from rowsmith.llm import (
    decontamination, languages, lines, lm_scores, packing, quality, simhash, substrings, tokens, toxicity,
)

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, lang string, range int, block string"


def sample_texts(seed: int = 3) -> list:
    """Texts with copies, near copies, shared passages, repeated lines, blanks and a NULL."""
    rng = random.Random(seed)
    words = [a + b for a in ("ka", "lo", "mi", "tu", "Re") for b in ("n", "rs", "ve,", "é", "x%%")]
    prose = lambda n: "\n".join(" ".join(rng.choices(words, k=rng.randint(3, 25))) for _ in range(n))
    shared = " ".join(rng.choices(words, k=30))
    texts = [prose(rng.randint(1, 8)) for _ in range(25)]
    texts += [texts[0], texts[0], texts[1].replace("kan", "kon", 1), texts[2] + "\n" + shared, shared + " " + texts[3]]
    return texts + [None, "", " \n\t ", "one", "one two", "a  b\r\n\n\n c", "x " * 3000]


@pytest.fixture(scope="module")
def rows():
    texts = sample_texts()
    return [(i * 7 % 101, t, "xx", 1, "clash") for i, t in enumerate(texts)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(4)


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


def by_id(df) -> dict:
    return {r[0]: tuple(r)[1:] for r in df.collect()}


@settings(max_examples=150, deadline=None)
@given(st.lists(st.sampled_from([*"ab'sZ é19 .,\n\t ß中<|>!", "<|endoftext|>"]), max_size=40).map("".join))
@example("end <|endoftext|> start")
def test_encoder_equals_the_tokenizer(text):
    from tokenizers import Tokenizer

    encode = tokens.encoder(tokens.tokenizer_json())
    whole = Tokenizer.from_str(tokens.tokenizer_json())
    assert np.frombuffer(encode(text), "<u4").tolist() == whole.encode(text, add_special_tokens=False).ids


def test_token_store_round_trip(spark, docs, rows, scratch_dir, nothing):
    path = tokens.write_store(docs, scratch_dir + "/store", partitions=3)
    read, start = by_id(tokens.read_store(spark, path)), 0
    encode = tokens.encoder(tokens.tokenizer_json())
    for doc_id, text, *_ in sorted(rows, key=lambda r: r[0]):
        expected = encode(text) + bytes(4)
        assert read[doc_id] == (start, expected)
        start += len(expected) // 4
    assert tokens.read_document(spark, path, rows[4][0]).tobytes() == encode(rows[4][1]) + bytes(4)
    assert tokens.read_document(spark, path, 100_000) is None
    empty = tokens.write_store(nothing, scratch_dir + "/empty", partitions=2)
    assert tokens.read_store(spark, empty).count() == 0


def test_packing_places_every_token_once(docs, rows, nothing):
    packed = packing.pack(docs, tokens=64).toPandas()
    encode = tokens.encoder(tokens.tokenizer_json())
    for doc_id, text, *_ in rows:
        ids, pieces = encode(text) + b"\2\0\0\0", packed[packed.doc_id == doc_id].sort_values("piece")
        assert pieces.length.sum() * 4 == len(ids) and (pieces.length[1:] == 64).all()
        assert [zlib.crc32(ids[4 * a:4 * (a + n)]) for a, n in zip(pieces.start, pieces.length)] == list(pieces.ids_crc32)
    ordered = packed.sort_values(["sequence_id", "offset"])
    sums = ordered.groupby("sequence_id").length
    assert (ordered.offset == sums.cumsum() - ordered.length).all() and sums.sum().max() <= 64
    assert sums.ngroups <= packed.length.sum() / 64 + 2
    assert packing.pack(nothing).count() == 0


@pytest.mark.parametrize("rule", ["norm", "dot"])
def test_packing_keeps_every_capacity(rule):
    lengths = np.random.default_rng(1).integers(1, 101, 500)
    sequence, _ = packing.place(lengths, 100, 3, 10_000, rule, (1.0, 2.0, 0.5))
    assert np.bincount(sequence, lengths).max() <= 100 and np.bincount(sequence).max() <= 3


def test_near_duplicates_equal_brute_force(docs, rows, nothing):
    def bits(text):
        words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        if not words:
            return 0
        hashes = [xxhash.xxh64_intdigest(" ".join(words[i:i + 3]).encode(), 42) for i in range(max(1, len(words) - 2))]
        return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))

    found = {r[0]: bits(r[1]) for r in rows}
    group = {i: i for i in found}
    for _ in found:
        for a in found:
            group[a] = min(group[b] for b in found if (found[a] ^ found[b]).bit_count() <= 3)
    assert by_id(simhash.near_duplicates(docs)) == {i: (f"{found[i]:016x}", group[i]) for i in found}
    assert {r.doc_id for r in simhash.keep_one_of_each(docs).collect()} == set(group.values())
    assert simhash.near_duplicates(nothing).count() == 0


def test_one_row_of_each_group_stays_with_missing_and_repeated_ids(spark):
    rng = random.Random(4)
    a, b, c, d, e = (" ".join(f"word{rng.randrange(500)}" for _ in range(60)) for _ in range(5))
    rows = [(None, a), (None, b), (None, b), (3, c), (3, c), (None, c), (8, c), (5, d), (5, e)]
    kept = simhash.keep_one_of_each(spark.createDataFrame(rows, "doc_id long, text string").repartition(3))
    assert Counter(map(tuple, kept.collect())) == Counter([(None, a), (None, b), (3, c), (5, d), (5, e)])


def test_anchors_cover_all_close_halves():
    rng = np.random.default_rng(0)
    half = rng.integers(0, 2 ** 32, 300, dtype=np.uint32)
    home, _ = simhash.anchors(half)
    assert np.bitwise_count(half ^ home).max() <= 1
    for bit in range(32):
        _, near = simhash.anchors(half ^ np.uint32(1 << bit))
        assert (near == home[:, None]).any(axis=1).all()


@pytest.mark.parametrize("block_chars", [2_000, 10 ** 9])
def test_repeated_passages_equal_brute_force(docs, rows, nothing, block_chars):
    words, first = {r[0]: WORD.findall(r[1] or "") for r in rows}, {}
    runs = lambda w: [tuple(w[i:i + 13]) for i in range(len(w) - 12)]
    for i in sorted(words):
        for run in runs(words[i]):
            first.setdefault(run, i)
    found = by_id(substrings.repeated_spans(docs, block_chars=block_chars))
    for i, w in words.items():
        gone = {k for j, run in enumerate(runs(w)) if first[run] < i for k in range(j, j + 13)}
        n, spans, kept = found[i]
        assert n == len(w) and {k for s in spans for k in range(s.start, s.end)} == gone
        assert kept == " ".join(x for k, x in enumerate(w) if k not in gone)
    assert substrings.repeated_spans(nothing).count() == 0


def test_line_removal_equals_brute_force(docs, rows, nothing):
    seen, expected = [], {}
    for i, text, *_ in sorted(rows, key=lambda r: r[0]):
        kept = []
        for line in (text or "").split("\n"):
            w = WORD.findall(line)
            have = {tuple(w[j:j + 5]) for j in range(max(1, len(w) - 4))} if w else set()
            if not have or not any(len(have & s) >= 0.8 * len(have | s) for s in seen):
                kept.append(line)
            if have:
                seen.append(have)
        expected[i] = None if text is None else "\n".join(kept)
    assert {r.doc_id: r.text for r in lines.without_repeated_lines(docs).collect()} == expected
    assert lines.keep_first_lines(docs).columns == docs.columns
    assert lines.without_repeated_lines(nothing).count() == 0


def test_chosen_lines_are_read_without_shuffling_the_others(spark):
    docs = spark.createDataFrame([(1, "a\n\nb c\nd"), (1, "e\nf"), (None, "g\nh"), (2, None), (3, "a\nb c")], "doc_id long, text string")
    every = lines.split_lines(docs)
    chosen = every.where("line IN ('b c', 'f', 'g')").select("place")
    found = lines.lines_at(docs, chosen)
    assert sorted((r.place.id, r.place.line_no, r.line) for r in found.collect()) == [
        (1, 1, "f"), (1, 2, "b c"), (3, 1, "b c"), ((1 << 63) - 1, 0, "g")]
    assert "hashpartitioning" not in found._jdf.queryExecution().executedPlan().toString()


def test_quality_facts_equal_brute_force(docs, rows, nothing):
    found = by_id(quality.judge(docs, quality.log_ratios(docs, docs.limit(5))))
    for i, text, *_ in rows:
        w, held = WORD.findall(text or ""), {}
        for j in range(len(w) - 4):
            held.setdefault(tuple(w[j:j + 5]), []).append(j)
        again = len({k for v in held.values() if len(v) > 1 for j in v for k in range(j, j + 5)})
        full = [x for x in (text or "").split("\n") if WORD.search(x)]
        failed = len(w) < 10 or 100 * again > 20 * len(w)
        assert found[i][:6] == (len(w), sum(map(len, w)), len(re.findall("[#*$%&|<>]", text or "")),
                                len(full) - len(set(full)), again, failed)
        assert found[i][7] == (not failed and found[i][6] >= quality.KEEP_FROM)
    assert quality.judge(nothing, [0.0]).count() == 0


def test_quality_rejects_junk_that_passes_the_rules(spark):
    rng = random.Random(9)
    prose, junk = [f"word{i}" for i in range(20)], [f"junk{i}" for i in range(40)]
    rows = [(i, " ".join(rng.choices(prose if i < 200 else junk, k=100))) for i in range(212)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = quality.judge(docs, quality.log_ratios(docs, docs.where("doc_id < 100"))).collect()
    assert not any(r.base_failed for r in found)
    assert {r.doc_id for r in found if r.kept} == set(range(200))


def test_contamination_equals_brute_force(spark, docs, rows, nothing):
    cut = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
    items = [(1, rows[0][1]), (12, " ".join(cut(rows[5][1])[2:14]).upper()), (3, "one TWO"), (4, None), (5, "!"),
             (6, "never seen words")]
    found = by_id(decontamination.contamination(docs, spark.createDataFrame(items, "item_id long, text string")))
    for i, text, *_ in rows:
        w, hit, ids = cut(text), set(), set()
        for item, passage in items:
            p = cut(passage)
            n = min(10, len(p))
            known = {tuple(p[j:j + n]) for j in range(len(p) - n + 1)} if n else set()
            for j in range(len(w) - n + 1 if known else 0):
                if tuple(w[j:j + n]) in known:
                    hit |= set(range(j, j + n))
                    ids.add(str(item))
        assert found[i] == (len(w), len(hit), sorted(ids), bool(hit))
    assert decontamination.contamination(nothing, nothing.selectExpr("doc_id AS item_id", "text")).count() == 0


def test_languages_are_told_apart_and_mixtures_seen(spark, nothing):
    rng = random.Random(5)
    kinds = {"aa": ["bada", "gado", "daba", "goda"], "zz": ["ixel", "xile", "elix", "lexi"]}
    text = lambda k, n=30: " ".join(rng.choices(kinds[k], k=n))
    known = [(i, text(k), k) for i, k in enumerate(["aa", "zz"] * 40)]
    docs = spark.createDataFrame(known + [(200, None, "aa"), (201, "12 !?", None)], "doc_id long, text string, lang string")
    model = languages.fit(docs)
    found = by_id(languages.identify(docs, model))
    assert all(found[i][0] == k and 0.5 < found[i][1] <= 1 for i, _, k in known)
    assert found[200] == found[201] == ("und", 0.0, {})
    best, _, shares = languages.Identifier(model)(text("aa", 60) + " " + text("zz", 40))
    assert best == "aa" and shares["zz"] == pytest.approx(0.4, abs=0.05)
    assert languages.identify(nothing, languages.fit(nothing)).count() == 0


def test_lm_scores_prefer_texts_like_the_trusted_ones(spark, nothing):
    rng = random.Random(6)
    text = lambda words: " ".join(rng.choices(words, k=40))
    rows = [(i, text(["sun", "moon", "star"] if i % 2 else ["buy", "now", "cheap"])) for i in range(60)] + [(99, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = by_id(lm_scores.cross_entropy_difference(docs, docs.where("doc_id % 2 = 1 AND doc_id < 30")))
    assert min(found[i][3] for i in range(1, 60, 2)) > max(found[i][3] for i in range(0, 60, 2))
    assert found[99] == (0, 0.0, 0.0, 0.0)
    assert lm_scores.cross_entropy_difference(nothing, nothing).count() == 0


def test_lm_scores_count_every_word_and_pair(spark):
    rng = random.Random(7)
    # Far more distinct words and pairs than a table of 65,536 words or 1,048,576 pairs holds.
    rows = [(i, " ".join(f"w{int(rng.paretovariate(0.1)) % 900_000}" for _ in range(6_000))) for i in range(300)]
    docs = spark.createDataFrame([*rows, (None, "w1 w2 w1")], "doc_id long, text string").repartition(8)
    chosen = [i for i, _ in rows if i % 3 == 0]
    found = by_id(lm_scores.cross_entropy_difference(docs, docs.where("doc_id % 3 = 0"), block_words=300_000))
    assert len(found) == 301
    words, pairs = (Counter(), Counter()), (Counter(), Counter())
    for i, text in [*rows, (None, "w1 w2 w1")]:
        w = text.split()
        for k in (0, 1) if i in chosen else (1,):
            words[k].update(w)
            pairs[k].update(zip(w, w[1:]))
    assert len(words[1]) > 1 << 16 and len(pairs[1]) > 1 << 20
    size = words[0].total()
    for i, text in [*rows[:4], (None, "w1 w2 w1")]:
        w, losses = text.split(), []
        for k, scale in enumerate((1, size / words[1].total())):
            alone = [(words[k][b] * scale + 1) / (size + len(words[1])) for b in w]
            likely = [alone[0]] + [(pairs[k][a, b] * scale + 5 * p) / (words[k][a] * scale + 5)
                                   for a, b, p in zip(w, w[1:], alone[1:])]
            losses.append(-sum(map(math.log, likely)) / len(w))
        assert found[i] == pytest.approx((len(w), *losses, losses[1] - losses[0]))


def test_toxicity_finds_unseen_toxic_texts():
    rng = random.Random(8)
    plain = [a + b for a in "bdgklm" for b in ("ara", "ino", "ute", "eso")]
    make = lambda toxic, n: " ".join(rng.choices(plain, k=n) + ["vilecur"] * toxic + rng.choices(plain, k=n)).encode()
    labels = [i % 2 for i in range(300)]
    network = toxicity.train([make(y, rng.randint(5, 60)) for y in labels], labels)
    scores = toxicity.Scorer(network)([*(make(i % 2, 150) for i in range(40)), None, b" "])
    assert ((scores[:40] >= toxicity.TOXIC_FROM) == np.arange(40) % 2).all() and not scores[40:].any()
    assert toxicity.train([b"a b"], [0]) is None


def test_toxicity_learns_from_long_labelled_texts(spark):
    """Texts made up for the test: all labelled ones are long, and the bad word stands in a few places."""
    rng = random.Random(6)
    words = [a + b for a in "bdfgkl" for b in ("ana", "emo", "iru", "oto")]

    def make(toxic):
        text = rng.choices(words, k=1500)
        for _ in range(toxic * 25):
            text[rng.randrange(1500)] = "vilezzz"
        return " ".join(text)

    made = [(i, make(i % 2), i % 2) for i in range(160)]
    docs = spark.createDataFrame([r[:2] for r in made] + [(None, None), (None, ""), (5, made[5][1])], "doc_id long, text string")
    labels = spark.createDataFrame([(i, y, 1) for i, _, y in made], "doc_id long, toxic int, quality int")
    network = toxicity.fit(docs, labels)
    found = toxicity.score(docs.where("doc_id IS NOT NULL"), network).collect()
    assert len(found) == 161 and all((r.score >= toxicity.TOXIC_FROM) == (r.doc_id % 2 == 1) for r in found)
    assert toxicity.fit(docs.limit(0), labels) is None


def test_stages_with_missing_repeated_and_clashing_columns(spark, sf_dir):
    """Every stage keeps the clean texts, whatever the ids, and drops what it must.  Texts made up for the test."""
    import corpus_pipeline

    rng = random.Random(8)
    words = [a + b for a in "bdfgkl" for b in ("ana", "emo", "iru", "oto")]
    clean = [" ".join(rng.choices(words, k=40)) for _ in range(12)]
    item = spark.read.parquet(f"{sf_dir}/benchmark.parquet").where("length(text) > 100").first().text
    ids = [None, None, 5, 5, 5, 9007199254740993, *range(6)]
    rows = [(i, t, 1, "n", "r") for i, t in zip(ids, clean)] + [(None, item, 1, "n", "r"), (5, item, 1, "n", "r"),
                                                              (None, None, 1, "n", "r"), (5, clean[2], 1, "n", "r")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_removed int, row string, removed string")
    stages = dict(corpus_pipeline.STAGES)
    for name in ("toxicity", "line_dedup", "near_dedup", "decontamination"):
        kept = stages[name](spark, docs, sf_dir)
        texts = [r.text for r in kept.collect()]
        assert kept.columns == docs.columns and set(clean) <= set(texts), name
        assert (item in texts) == (name != "decontamination"), name
    placed = stages["packing"](spark, docs, sf_dir)
    assert {r.doc_id for r in placed.select("doc_id").distinct().collect()} == {None, 9007199254740993, *range(6)}


def test_store_is_checked_without_a_second_python_worker(spark, scratch_dir):
    texts = [(1, "some words"), (2, None), (3, "more words, and more")]
    spark.createDataFrame(texts, "doc_id long, text string").write.parquet(f"{scratch_dir}/documents.parquet")
    checked = tokens.token_store_job(spark, scratch_dir)
    assert checked._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0].count("MapInArrow") == 1
    encode, start, expected = tokens.Encoder(tokens.tokenizer_json()), 0, []
    for doc_id, text in texts:
        ids = encode(text) + bytes(4)
        expected.append((doc_id, start, len(ids) // 4, zlib.crc32(ids)))
        start += len(ids) // 4
    assert sorted(map(tuple, checked.collect())) == expected

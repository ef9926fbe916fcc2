"""Personal data against the plain patterns.  All addresses, numbers and names are made up for the tests."""

from __future__ import annotations

import random
import re

from hypothesis import given, settings
from hypothesis import strategies as st

from rowsmith.llm import personal_data as pd

SCHEMA = "doc_id long, text string, row string, spans int, near string"
PLAIN = {
    "email": re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+"),
    "ip": re.compile(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)"),
    "card": re.compile(r"[0-9]([\x20-]?[0-9])+"),
    "phone": re.compile(r"\+[0-9][\x20().0-9-]+[0-9]"),
}


def valid(kind: str, value: str) -> bool:
    digits = [int(c) for c in value if c in "0123456789"]
    if kind == "ip":
        return all(int(part) <= 255 for part in value.split("."))
    if kind == "card":
        doubled = [d if i % 2 == 0 else (2 * d - 9 if d > 4 else 2 * d) for i, d in enumerate(reversed(digits))]
        return 14 <= len(digits) <= 19 and sum(doubled) % 10 == 0
    return kind == "email" or 10 <= len(digits) <= 15


def plain_spans(text: str) -> list[tuple]:
    found = [(m.start(), rank, kind, m.end()) for rank, (kind, pattern) in enumerate(PLAIN.items())
             for m in pattern.finditer(text) if valid(kind, m[0])]
    return [(start, kind, end) for start, _, kind, end in sorted(found)]


@settings(max_examples=1500, deadline=None)
@given(st.lists(st.sampled_from(
    ["@", ".", "-", "+", " ", "a", "b.c", "_", "%", "é", "٣", "(", ")", "1", "25", "255", "256", "0007", "1.2.3.4",
     "x@y.z", "+1 (017) 555-7713", "4532015112830366", "4532 0151 1283 0366", "4532015112830367", "\n"]), max_size=14))
def test_spans_equal_the_plain_patterns(parts):
    text = "".join(parts)
    assert pd.pattern_spans(text) == plain_spans(text)


def test_long_runs_take_no_long_time():
    assert pd.pattern_spans("a" * 2_000_000 + "@" + "1" * 2_000_000 + " " + "@" * 500_000 + "+" * 500_000) == []


def prose(rng: random.Random, n: int = 40) -> list[str]:
    return [rng.choice("kalomiturebeno") + rng.choice("abcdefgh") * rng.randint(1, 6) for _ in range(n)]


def collection() -> list[tuple]:
    """A name that stands beside one address only, the same in 40 copies of one text, and plain documents."""
    rng = random.Random(4)
    rows = []
    for i in range(12):
        words = prose(rng)
        words[20:20] = ["Mirabel", "writes", "from", "mira@example.com", "often"]
        rows.append(" ".join(words))
    copied = " ".join([*prose(rng), "zanzibarian", "zed@example.com", *prose(rng)])
    rows += [copied + " " * i for i in range(40)]
    rows += [" ".join([*prose(rng), "writes", "from", "often"]) for _ in range(150)]
    return [(i, t, "", 0, "") for i, t in enumerate(rows)] + [
        (None, None, "", 0, ""), (None, "", "", 0, ""), (3, "1.2.3.4 " * 3000, "", 0, ""), (3, "+1 (017) 555-7713", "", 0, "")]


def test_terms_beside_one_entity_only_are_revealing(spark):
    rows = collection()
    docs = spark.createDataFrame(rows, SCHEMA).repartition(5)
    made = pd.personal_data(docs).collect()
    assert len(made) == len(rows)
    texts = {i: t for i, t, *_ in rows[:202]}
    for r in made:
        if r.doc_id is not None and r.doc_id != 3:
            terms = [texts[r.doc_id][s.start:s.end] for s in r.terms]
            assert terms == (["Mirabel"] if r.doc_id < 12 else [])
            assert [(s.start, s.kind, s.end) for s in r.spans] == plain_spans(texts[r.doc_id])
    assert sorted(r.n_ip for r in made)[-2:] == [0, 3000] and [r.n_phone for r in made].count(1) == 1
    clean = {r.doc_id: r.text for r in pd.sanitise(docs).where("doc_id <> 3 OR doc_id IS NULL").collect()}
    assert "[name] writes from [email] often" in clean[0] and "zanzibarian [email]" in clean[20]
    assert clean[100] == texts[100] and pd.sanitise(docs).columns == docs.columns


def test_no_rows(spark):
    assert pd.personal_data(spark.createDataFrame([], SCHEMA)).collect() == []


def test_query_lists_spans_in_order(spark, sf_dir):
    import hashlib

    texts = {r.doc_id: r.text or "" for r in spark.read.parquet(f"{sf_dir}/documents.parquet").collect()}
    for r in pd.personal_data_job(spark, sf_dir).collect():
        spans = plain_spans(texts[r.doc_id])
        listed = ",".join(f"{kind}:{start}:{end}" for start, kind, end in spans)
        assert r.base_sha256 == hashlib.sha256(listed.encode()).hexdigest()
        assert ",".join(s for s in r.spans.split(",") if not s.startswith("term")) == listed
        assert r.n_email == sum(kind == "email" for _, kind, _ in spans)

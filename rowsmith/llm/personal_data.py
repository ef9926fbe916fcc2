"""Personal data in texts: what patterns find, and the terms that would still give it away.

Patterns find e-mail addresses, IP addresses, card numbers and phone numbers.  Each
different value is an entity to protect.  Replacing it isn't enough where other terms,
such as its owner's name, stand beside it throughout the collection: whoever reads
them can tell the entity.  How strongly a term reveals an entity is estimated from
the documents in which they occur together.  It is their pointwise mutual information
as a share of the information of the entity itself: 0 if they are independent, 1 if
the term only ever stands beside this entity.  Terms at or above a threshold are
generalised or removed as well.

A passage that is merely copied proves nothing.  So documents whose smallest hash of
five-word runs is equal, as nearly all copies have it, are one witness together,
whereas every document counts that holds the term without the entity.
"""

from __future__ import annotations

import re
from bisect import bisect_left, bisect_right
from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowsmith.llm.text import documents, hashed, window_hashes, word_hashes
from rowsmith.session import cut_lineage

KINDS = ("email", "ip", "card", "phone")
DISCLOSURE = 0.9
WITNESSES = 5
NEAR_WORDS = 10
COPY_WORDS = 5
FILTER_BITS = 1 << 20

LOCAL_PART = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
# A run of digits is tried from its start only: from within it, the outcome is the same.
IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
NOT_DIGIT = re.compile(r"[^0-9]+")
TERM = re.compile(r"\w+")
SPAN = "struct<kind: string, start: int, end: int>"


def _emails(text: str) -> list[tuple[int, int]]:
    """Matches of a local part and a domain, searched from the domain so that long words cost no more than others."""
    found, free = [], 0
    for domain in DOMAIN.finditer(text):
        before = text[free:domain.start()]
        length = len(before) - len(before.rstrip(LOCAL_PART))
        free = domain.end() if length else domain.start() + 1
        if length:
            found.append((domain.start() - length, domain.end()))
    return found


def _is_ip(value: str) -> bool:
    parts = [part.lstrip("0") for part in value.split(".")]
    return all(len(part) <= 3 and int(part or 0) <= 255 for part in parts)


def _is_card(value: str) -> bool:
    """14 to 19 digits whose last one is right by Luhn's rule."""
    digits = [int(d) for d in NOT_DIGIT.sub("", value)[::-1][:20]]
    return 14 <= len(digits) <= 19 and (
        sum(digits[::2]) + sum(sum(divmod(2 * d, 10)) for d in digits[1::2])) % 10 == 0


def _is_phone(value: str) -> bool:
    return 10 <= len(NOT_DIGIT.sub("", value)) <= 15


def pattern_spans(text: str | None) -> list[tuple[int, str, int]]:
    """``(start, kind, end)`` of all pattern matches by start, then kind in the order of ``KINDS``."""
    if not text:
        return []
    found = [(start, 0, end) for start, end in _emails(text)]
    for kind, pattern, valid in ((1, IP, _is_ip), (2, CARD, _is_card), (3, PHONE, _is_phone)):
        found += [(m.start(), kind, m.end()) for m in pattern.finditer(text) if valid(m[0])]
    return [(start, KINDS[kind], end) for start, kind, end in sorted(found)]


def _entity(kind: str, value: str) -> bytes:
    """One spelling for all ways to write a value."""
    plain = value.lower() if kind in ("email", "ip") else NOT_DIGIT.sub("", value)
    return f"{kind} {plain}".encode()


def _surroundings(text: str, spans: list[tuple[int, str, int]], known) -> tuple[int, list[dict]]:
    """A hash that copies of the text share, and the terms within ``NEAR_WORDS`` words of each entity."""
    terms = [(m.start(), m.end(), m[0].lower().encode()) for m in TERM.finditer(text)]
    hashes = hashed([t for _, _, t in terms], known).view(np.int64)
    runs = window_hashes(hashes.view(np.uint64), min(COPY_WORDS, len(hashes)))
    starts, ends = [t[0] for t in terms], [t[1] for t in terms]
    covered = np.zeros(len(terms), dtype=bool)
    places = [(bisect_right(ends, start), bisect_left(starts, end)) for start, _, end in spans]
    for first, last in places:
        covered[first:last] = True
    near = {}
    for (start, kind, end), (first, last) in zip(spans, places):
        entity = known[_entity(kind, text[start:end])] - (1 << 63)
        for k in (*range(max(0, first - NEAR_WORDS), first), *range(last, min(len(terms), last + NEAR_WORDS))):
            if not covered[k]:
                near[entity, k] = {"entity": entity, "term": int(hashes[k]), "start": starts[k], "end": ends[k]}
    return int(runs.min().view(np.int64)), list(near.values())


def _found(docs: DataFrame) -> DataFrame:
    """Pattern spans of each row, and what surrounds them.  Kept, so that ``row`` stays the same."""

    def run(batches):
        known = word_hashes()
        for batch in batches:
            texts = batch.column(2).to_pylist()
            spans = [pattern_spans(t) for t in texts]
            around = [_surroundings(t, s, known) if s else (None, []) for t, s in zip(texts, spans)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1),
                 pa.array([[{"kind": k, "start": s, "end": e} for s, k, e in found] for found in spans], pa.list_(
                     pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))),
                 pa.array([a[0] for a in around], pa.int64()),
                 pa.array([a[1] for a in around], pa.list_(pa.struct(
                     [("entity", pa.int64()), ("term", pa.int64()), ("start", pa.int32()), ("end", pa.int32())])))],
                names=["row", "doc_id", "spans", "witness", "near"])

    return cut_lineage(docs.select("row", F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        run, f"row long, doc_id long, spans array<{SPAN}>, witness long, "
             "near array<struct<entity: long, term: long, start: int, end: int>>"))


def _holding(docs: DataFrame, terms: DataFrame) -> DataFrame:
    """Rows ``(term, held_by)``: in how many documents each of the terms occurs, and a few others.

    Tasks get a bit for each group of term hashes, which has a fixed size, and leave out most other words.
    """
    groups = terms.select(F.pmod("term", F.lit(FILTER_BITS)).alias("g")).distinct().toArrow().column(0).to_numpy()
    wanted = np.zeros(FILTER_BITS, dtype=bool)
    wanted[groups] = True
    packed = np.packbits(wanted)

    def run(batches):
        known, bits = word_hashes(), np.unpackbits(packed).astype(bool)
        counts: Counter = Counter()
        for batch in batches:
            for text in batch.column(0).to_pylist():
                words = {w.encode() for w in TERM.findall(text.lower())} if text else ()
                h = hashed(list(words), known).view(np.int64)
                counts.update(h[bits[h % FILTER_BITS]].tolist())
            if len(counts) > 200_000:
                yield pa.RecordBatch.from_pydict({"term": list(counts), "n": list(counts.values())})
                counts.clear()
        yield pa.RecordBatch.from_arrays([pa.array(counts.keys(), pa.int64()), pa.array(counts.values(), pa.int64())],
                                         names=["term", "n"])

    return docs.select(F.col("text").cast("string")).mapInArrow(run, "term long, n long").groupBy("term").agg(
        F.sum("n").alias("held_by"))


def revealing_terms(docs: DataFrame, found: DataFrame, disclosure: float = DISCLOSURE,
                    witnesses: int = WITNESSES) -> DataFrame:
    """Rows ``(entity, term, revealed)`` of all terms that reveal an entity to at least ``disclosure``."""
    near = found.select("witness", F.explode("near").alias("near")).select("near.entity", "near.term", "witness")
    together = near.groupBy("entity", "term").agg(F.count_distinct("witness").alias("together")).where(
        F.col("together") >= witnesses)
    together = cut_lineage(together)
    entities = near.groupBy("entity").agg(F.count_distinct("witness").alias("with_entity"))
    n = found.count()
    own = F.log(n / F.col("with_entity"))
    shared = F.log(n * F.col("together") / (F.col("with_entity") * F.col("held_by")))
    return together.join(entities, "entity").join(_holding(docs, together), "term").withColumn(
        "revealed", F.when(own > 0, shared / own)).where(F.col("revealed") >= disclosure).select(
        "entity", "term", "revealed")


def _spans(docs: DataFrame, disclosure: float, witnesses: int) -> DataFrame:
    """Rows ``(row, doc_id, spans, terms)``: pattern spans, and those of revealing terms beside them."""
    found = _found(docs)
    near = found.select("row", F.explode("near").alias("near")).select("row", "near.*")
    terms = near.join(revealing_terms(docs, found, disclosure, witnesses), ["entity", "term"]).groupBy("row").agg(
        F.sort_array(F.collect_set(F.struct(F.lit("term").alias("kind"), "start", "end"))).alias("terms"))
    return found.select("row", "doc_id", "spans").join(terms, "row", "left").withColumn(
        "terms", F.coalesce("terms", F.array().cast(f"array<{SPAN}>")))


def personal_data(docs: DataFrame, disclosure: float = DISCLOSURE, witnesses: int = WITNESSES) -> DataFrame:
    """Rows ``(doc_id, n_email, n_ip, n_card, n_phone, spans, terms)``, one for each document.

    ``spans`` are the pattern matches and ``terms`` the revealing terms within ten
    words of them, as ``(kind, start, end)`` in characters.  NULL and empty texts hold
    none.  Rows without id, or with an id that others have too, are documents of their
    own.  Extra columns don't matter.
    """
    rows = _spans(docs.withColumn("row", F.monotonically_increasing_id()), disclosure, witnesses)
    count = lambda kind: F.size(F.filter("spans", lambda s: s.kind == kind)).cast("long").alias(f"n_{kind}")
    return rows.select("doc_id", *map(count, KINDS), "spans", "terms")


def rewritten(text: str, spans: list) -> str:
    """The text with pattern matches and numbers and names among the terms generalised, other terms removed.

    Of overlapping spans the one that starts first counts.
    """
    parts, done = [], 0
    for kind, start, end in sorted(spans, key=lambda s: (s[1], -s[2])):
        if start >= done:
            term = text[start:end]
            if kind == "term":
                kind = "number" if any(map(str.isdigit, term)) else "name" if term[0].isupper() else ""
            parts += [text[done:start], f"[{kind}]" if kind else ""]
            done = end
    return "".join(parts) + text[done:]


def sanitise(docs: DataFrame, disclosure: float = DISCLOSURE, witnesses: int = WITNESSES) -> DataFrame:
    """The documents with personal data and revealing terms taken out of ``text``; other columns stay."""
    key = "__row_key"
    rows = cut_lineage(docs.withColumn(key, F.monotonically_increasing_id()))
    spans = _spans(rows.select(F.col(key).alias("row"), "doc_id", "text"), disclosure, witnesses).select(
        F.col("row").alias(key), F.concat("spans", "terms").alias("__spans")).where(F.size("__spans") > 0)
    replace = F.udf(lambda text, found: rewritten(text, [tuple(s) for s in found]) if found else text, useArrow=True)
    return rows.join(spans, key, "left").withColumn(
        "text", F.when(F.col("__spans").isNull(), F.col("text")).otherwise(replace("text", "__spans"))).select(docs.columns)


def personal_data_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal data of all documents: counts by kind, a digest of the pattern matches and all spans as text."""
    rows = personal_data(documents(spark, tables_dir))
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start, s.end)), ",")
    rank = lambda s: F.array_position(F.array(*map(F.lit, (*KINDS, "term"))), s.kind)
    every = F.transform(F.array_sort(F.transform(F.concat("spans", "terms"), lambda s: F.struct(
        s.start.alias("start"), rank(s).alias("rank"), s.end.alias("end"), s.kind.alias("kind")))), lambda s: s)
    return rows.select("doc_id", *(f"n_{k}" for k in KINDS), F.sha2(listed("spans"), 256).alias("base_sha256"),
                       listed(every).alias("spans"))

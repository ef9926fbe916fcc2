"""Document quality from simple rules and a hashed n-gram log-likelihood ratio.

Two multinomials over hashed words and word pairs are counted: one of trusted
documents, one of the whole collection.  A document's score is the mean logarithm
of their ratio over its words and pairs, so it doesn't depend on length.  Every document at or above
a fixed threshold is kept, and the same document always gets the same verdict.
Rules that need no model reject texts that are too short or repeat themselves.

Everything runs in native functions.  Words and pairs are read from an exploded
position, which generated code evaluates; only the two tables of
``buckets`` counts reach the driver.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rowsmith.llm.text import BLANKS, documents, sql_words, with_positions
from rowsmith.session import read_table

BUCKETS = 10_000
TARGET_DOCUMENTS = 100_000
WINDOW_WORDS = 5
MIN_WORDS = 10
MAX_REPEATED_PERCENT = 20
SYMBOLS = "[#*$%&|<>]"
# Between labelled good documents that were not among the trusted ones and labelled bad ones.
KEEP_FROM = -0.05


def _hashes(docs: DataFrame) -> DataFrame:
    return docs.withColumn("words", sql_words(F.col("text"))).withColumn(
        "h", F.transform("words", lambda w: F.xxhash64(w)))


def _buckets(buckets: int) -> list[Column]:
    """Bucket of the word at position ``i``, and of the pair of it and the next one (the last word: of it alone)."""
    return [F.pmod(F.expr(h), F.lit(buckets)).cast("int") for h in (
        "try_element_at(h, i)", "xxhash64(try_element_at(h, i), try_element_at(h, i + 1))")]


def log_ratios(docs: DataFrame, trusted: DataFrame, buckets: int = BUCKETS) -> list[float]:
    """Logarithm of target over raw probability for each bucket, the latter from all words and pairs of all documents.

    The target are up to ``TARGET_DOCUMENTS`` trusted documents, chosen by a hash of their
    id, so that the ids always fit in a broadcast and no text is shuffled.
    """
    ids = trusted.select("doc_id").where(F.col("doc_id").isNotNull()).distinct().orderBy(
        F.xxhash64("doc_id"), "doc_id").limit(TARGET_DOCUMENTS).withColumn("trusted", F.lit(1))
    places = with_positions(_hashes(docs.select("doc_id", "text").join(F.broadcast(ids), "doc_id", "left")).select("trusted", "h"), "h")
    counted = places.select("trusted", F.explode(F.array(_buckets(buckets))).alias("bucket")).groupBy("bucket").agg(
        F.count("trusted").alias("target"), F.count(F.lit(1)).alias("raw")).collect()
    # Smoothing has the same weight in both, so it doesn't favour either in small collections.
    total = max(1, sum(r.target for r in counted))
    target, raw = [1.0] * buckets, [max(1.0, sum(r.raw for r in counted) / total)] * buckets
    for r in counted:
        target[r.bucket] += r.target
        raw[r.bucket] += r.raw
    shift = math.log(sum(raw)) - math.log(sum(target))
    return [math.log(t) - math.log(r) + shift for t, r in zip(target, raw)]


def _repeated_words(h: str, width: int) -> list[tuple[str, Column]]:
    """Columns that lead to ``n_repeat_words``: words in windows that occur twice or more in a text.

    Only texts with a repeated window have their windows sorted.
    """
    rest = ", ".join(f"{h}[i + {k}]" for k in range(1, width))
    return [
        ("windows", F.expr(f"transform(slice({h}, 1, greatest(size({h}) - {width - 1}, 0)), "
                           f"(x, i) -> xxhash64(x, {rest}))")),
        ("ranked", F.expr("CASE WHEN size(array_distinct(windows)) < size(windows) "
                          "THEN sort_array(transform(windows, (x, i) -> struct(x, i))) END")),
        ("starts", F.expr("sort_array(transform(filter(ranked, (s, k) -> s.x <=> try_element_at(ranked, k + 2).x "
                          "OR (k > 0 AND s.x <=> ranked[greatest(k - 1, 0)].x)), s -> s.i))")),
        ("n_repeat_words", F.expr(
            f"coalesce(aggregate(starts, struct(-{width} AS last, 0L AS n), "
            f"(a, i) -> struct(i AS last, a.n + least({width}, i - a.last) AS n), a -> a.n), 0L)")),
    ]


def judge(docs: DataFrame, ratios: list[float], keep_from: float = KEEP_FROM) -> DataFrame:
    """Rows ``(doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, base_failed, score, kept)``.

    NULL and blank texts have no words, fail the rules and score 0.  Equal texts
    get equal verdicts.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda x: F.btrim(x, F.lit(BLANKS)) != "")
    rows = _hashes(docs.select(F.col("doc_id").cast("long"), "text").withColumn(
        "row", F.monotonically_increasing_id()).withColumn("lines", lines)).select(
        "row", "doc_id", "h", F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
        F.regexp_count(text, F.lit(SYMBOLS)).cast("long").alias("n_symbols"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"))
    for name, column in _repeated_words("h", WINDOW_WORDS):
        rows = rows.withColumn(name, column)
    facts = ["doc_id", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    # A constant that the optimizer folds into one array.
    table = F.split(F.lit(",".join(f"{r:.6f}" for r in ratios)), ",").cast("array<double>")
    word, pair = (F.element_at(table, b + 1) for b in _buckets(len(ratios)))
    score = F.when(F.size("h") > 0, (word + pair) / 2)
    scored = rows.select("row", *facts, "h", F.explode_outer(F.sequence(F.lit(1), F.greatest(
        F.size("h"), F.lit(1)))).alias("i")).groupBy("row").agg(
        *(F.first(c).alias(c) for c in facts), F.count(score).alias("n_words"),
        F.coalesce(F.avg(score), F.lit(0.0)).alias("score"))
    failed = (F.col("n_words") < MIN_WORDS) | (
        100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"))
    return scored.select("doc_id", "n_words", *facts[1:], failed.alias("base_failed"), "score",
                         (~failed & (F.col("score") >= keep_from)).alias("kept"))


def quality_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality facts and verdict of every document; the target are documents labelled as good."""
    docs = documents(spark, tables_dir)
    good = read_table(spark, tables_dir, "labels").where(F.col("quality") == 1)
    return judge(docs, log_ratios(docs, good))

"""Benchmark passages in documents, found by winnowing.

Texts are cut into lower-case words.  In every window of ``SPAN`` words the
smallest hash of its runs of ``GRAM`` words is a fingerprint.  Two texts that
share ``SPAN`` consecutive words share a fingerprint, so joining fingerprints
finds every such document.  The hits are then extended: in the documents found,
all words of all shared windows are marked.  Items shorter than a window count
as one window of their own length and are looked up directly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rowsmith.llm.text import ascii_lower, documents, row_key, small, with_positions
from rowsmith.session import cut_lineage, read_table

SPAN = 10
GRAM = 8
BETWEEN_WORDS = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"


def plain_words(text: str) -> Column:
    """Words of digits, letters and any character beyond ASCII."""
    return F.filter(F.split(F.coalesce(F.col(text), F.lit("")), BETWEEN_WORDS), lambda w: w != "")


def _hashed(texts: DataFrame) -> DataFrame:
    return texts.withColumn("words", plain_words("text")).withColumn(
        "h", F.transform("words", lambda w: F.xxhash64(ascii_lower(w)))).drop("words", "text")


def _run(start: int, width: int) -> str:
    return "xxhash64(" + ", ".join(f"try_element_at(h, i + {start + k})" for k in range(width)) + ")"


def _windows(hashed: DataFrame, width: int, value: str) -> DataFrame:
    """One row for each window of ``width`` words: its position ``i`` (from 1) and ``value``."""
    return with_positions(hashed, "h", width).withColumn("value", F.expr(value)).drop("h")


def fingerprints(hashed: DataFrame) -> DataFrame:
    """The smallest run hash of every window of ``SPAN`` words."""
    return _windows(hashed, SPAN, "least(" + ", ".join(_run(k, GRAM) for k in range(SPAN - GRAM + 1)) + ")")


def contamination(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Rows ``(doc_id, n_words, n_hit, items, contaminated)``, one per document.

    ``n_hit`` counts the words inside any shared window, ``items`` are the ids of
    the benchmark items they come from, sorted as strings.  NULL and empty texts
    have no words; items without words match nothing.  Rows without id, or with an id
    that others have too, are documents of their own.
    """
    texts = docs.select(row_key().alias("row"), F.col("text").cast("string"))
    items = cut_lineage(_hashed(benchmark.select("item_id", "text")))
    marks = small(cut_lineage(fingerprints(items).select("value").distinct()))
    suspects = cut_lineage(fingerprints(_hashed(texts)).join(marks, "value").select("row").distinct())
    found = _hits(_hashed(texts.join(small(suspects), "row", "left_semi")), items, SPAN)
    lengths = [r[0] for r in items.where(F.size("h").between(1, SPAN - 1)).select(F.size("h")).distinct().collect()]
    for width in sorted(lengths):  # at most SPAN - 1 of them
        found = found.unionByName(_hits(_hashed(texts), items.where(F.size("h") == width), width))
    hits = found.groupBy("row", "i").agg(F.max("width").alias("width"), F.collect_set("item_id").alias("ids"))
    by_doc = hits.groupBy("row").agg(
        F.sort_array(F.collect_list(F.struct("i", "width"))).alias("spans"),
        F.sort_array(F.array_distinct(F.flatten(F.collect_set("ids")))).alias("items"))
    covered = F.expr("""aggregate(spans, struct(1 AS next, 0L AS n), (a, s) -> struct(
        greatest(a.next, s.i + s.width) AS next,
        a.n + greatest(0, s.i + s.width - greatest(a.next, s.i)) AS n), a -> a.n)""")
    return docs.select(F.col("doc_id").cast("long"), row_key().alias("row"), F.size(plain_words("text")).cast("long").alias(
        "n_words")).join(by_doc.select("row", covered.alias("n_hit"), "items"), "row", "left").select(
        "doc_id", "n_words", F.coalesce("n_hit", F.lit(0).cast("long")).alias("n_hit"),
        F.coalesce("items", F.array().cast("array<string>")).alias("items"),
        F.col("n_hit").isNotNull().alias("contaminated"))


def _hits(hashed: DataFrame, items: DataFrame, width: int) -> DataFrame:
    """Rows ``(row, i, width, item_id)``: windows of ``width`` words that an item holds too."""
    known = cut_lineage(_windows(items, width, _run(0, width)).select(
        "value", F.col("item_id").cast("string").alias("item_id")).distinct())
    return _windows(hashed, width, _run(0, width)).join(small(known), "value").select(
        "row", "i", F.lit(width).alias("width"), "item_id")


def decontamination_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of every document stands in the benchmark, and in which items."""
    return contamination(documents(spark, tables_dir), read_table(spark, tables_dir, "benchmark")).select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), "contaminated")

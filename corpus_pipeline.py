"""From raw documents to packed training sequences, in stages that are written one by one.

Each stage takes ``(spark, docs, tables_dir)``, works on all documents that the
stage before it kept and returns those that it keeps, with the same columns.  The
last one returns where each piece of text goes in the training sequences.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowsmith.llm import decontamination, lines, packing, simhash, toxicity
from rowsmith.llm.text import row_key
from rowsmith.session import fresh_run_dir, read_table


def without(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    """The documents whose row key isn't the ``doc_id`` of a rejected one."""
    return docs.join(rejected.select(F.col("doc_id").alias("__row_key")).distinct(), row_key() == F.col("__row_key"), "left_anti")


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Without the documents that the toxicity network rejects."""
    network = toxicity.fit(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "labels"))
    scored = toxicity.score(docs.select(row_key().alias("doc_id"), "text"), network)
    return without(docs, scored.where(F.col("score") >= toxicity.TOXIC_FROM))


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Without lines that are equal or similar to an earlier one."""
    return lines.keep_first_lines(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of near-duplicates: the one with the smallest id."""
    return simhash.keep_one_of_each(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Without documents that hold a passage of the benchmark."""
    found = decontamination.contamination(
        docs.select(row_key().alias("doc_id"), "text"), read_table(spark, tables_dir, "benchmark"))
    return without(docs, found.where("contaminated"))


def pack_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Place every remaining document in sequences of at most 1024 tokens."""
    return packing.pack(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("line_dedup", drop_repeated_lines),
    ("near_dedup", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the folder's documents, each written as Parquet and read again."""
    folder = fresh_run_dir(spark, "corpus")
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        stage(spark, docs, tables_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs

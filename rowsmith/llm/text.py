"""Helpers that the text operators share.

Words are maximal runs of characters other than the six ASCII blanks (space,
tab, line feed, vertical tab, form feed, carriage return).  On UTF-8 bytes that
is exactly what ``bytes.split`` cuts at, so the Python operators work on bytes.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rowsmith.session import read_table

BLANKS = " \t\n\x0b\x0c\r"
# Rows of a few numbers each: up to this count they fit in any executor.
BROADCAST_ROWS = 1_000_000
BLANK_PATTERN = r"[\x20\x09-\x0D]+"


def documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "documents")


def row_key() -> Column:
    """What tells documents apart, missing and repeated ids included.  Rows equal in id and text are one document."""
    return F.xxhash64("doc_id", "text")


def small(side: DataFrame) -> DataFrame:
    """Ask for a broadcast only if the rows were counted and are few; else both sides are shuffled."""
    return F.broadcast(side) if side.count() <= BROADCAST_ROWS else side


def words_of(text: bytes | None) -> list[bytes]:
    """The words of a text given as UTF-8 bytes; none for NULL."""
    return text.split() if text else []


class Remembered(dict):
    """A dictionary that computes missing values and forgets those that went unused when full.

    Frequent words are looked up rather than computed again, and memory stays
    bounded however large the vocabulary of the collection is: when ``limit``
    values are held, they become the older half, of which only what is asked for
    again is taken over.
    """

    def __init__(self, compute: Callable, limit: int = 400_000):
        super().__init__()
        self.compute, self.limit, self.older = compute, limit // 2, {}

    def __missing__(self, key):
        if len(self) >= self.limit:
            self.older = dict(self)
            self.clear()
        value = self.older.get(key)
        if value is None:
            value = self.compute(key)
        self[key] = value
        return value


def word_hashes(limit: int = 400_000, seed: int = 0) -> Remembered:
    return Remembered(lambda word: xxhash.xxh64_intdigest(word, seed), limit)


def hashed(words: list[bytes], known: Remembered) -> np.ndarray:
    """One 64-bit hash for each word."""
    return np.fromiter(map(known.__getitem__, words), dtype=np.uint64, count=len(words))


def mixed(h: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that each bit depends on all others (a finaliser of multiply-xorshift steps)."""
    h = h ^ (h >> np.uint64(32))
    h = h * np.uint64(0x9E3779B97F4A7C15)
    h = h ^ (h >> np.uint64(29))
    h = h * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(32))


def window_hashes(h: np.ndarray, width: int, base: int = 0x9E3779B97F4A7C15) -> np.ndarray:
    """A hash for each run of ``width`` values: a polynomial modulo 2**64, mixed."""
    n = len(h) - width + 1
    if n <= 0:
        return np.zeros(0, dtype=np.uint64)
    out = h[:n].copy()
    for j in range(1, width):
        out *= np.uint64(base | 1)
        out += h[j:n + j]
    return mixed(out)


def sql_words(text: Column) -> Column:
    """The words of a text as an array of strings, in native functions; empty for NULL."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), BLANK_PATTERN), "")


def ascii_lower(word: Column) -> Column:
    """Lower-case A to Z and nothing else.  ``translate`` is slow, so plain ASCII takes the short way."""
    return F.when(F.length(word) == F.octet_length(word), F.lower(word)).otherwise(
        F.translate(word, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"))


def with_positions(rows: DataFrame, array: str, width: int = 1) -> DataFrame:
    """One row for each run of ``width`` elements of an array column, ``i`` being its first position (from 1).

    The outer form keeps the optimizer from moving conditions on the array below
    its computation, which would compute it twice.
    """
    last = F.size(array) - (width - 1)
    return rows.withColumn("i", F.explode_outer(F.sequence(F.lit(1), F.greatest(last, F.lit(1))))).where(
        F.col("i") <= last)


def map_texts(docs: DataFrame, function: Callable, schema: str, as_bytes: bool = False) -> DataFrame:
    """Apply ``function(texts) -> {column: values}`` to batches of whole texts.

    The result has ``doc_id`` and the columns of ``schema``.  Only ``doc_id``
    and ``text`` are read, so extra columns don't matter.  With ``as_bytes``
    the texts arrive as UTF-8 bytes.
    """
    import pyarrow as pa

    def run(batches):
        for batch in batches:
            texts = batch.column(1)
            made = function((texts.cast(pa.binary()) if as_bytes else texts).to_pylist())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *(v if isinstance(v, pa.Array) else pa.array(v) for v in made.values())],
                names=["doc_id", *made])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        run, f"doc_id long, {schema}")

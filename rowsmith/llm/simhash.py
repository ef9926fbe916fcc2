"""Near-duplicate documents by SimHash fingerprints and covering anchors.

A fingerprint has 64 bits; a bit is set if it is set in over half of the hashes
of the document's word shingles.  Two documents are linked if their fingerprints
differ in at most ``distance`` bits.  Links are found by covering:

* The fingerprint is cut into halves of 32 bits.  Of up to 3 differing bits one
  half holds at most 1.
* In a half, the anchors are the codewords of the perfect Hamming code of length
  31 beside one free bit.  Every half lies within 1 bit of exactly one anchor,
  its home (covering radius 1).
* Each fingerprint is replicated to all anchors within radius plus threshold
  (1 + 1 = 2 bits, 17 of them).  If two halves differ in at most one bit, one of
  the fingerprints visits the home of the other, where the two are compared.

Equal fingerprints are one row from the start.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowsmith.llm.text import documents, map_texts, words_of
from rowsmith.operators.graph import connected_components
from rowsmith.session import cut_lineage

SHINGLE_WORDS = 3
MAX_DISTANCE = 3
HASH_SEED = 42


def fingerprint(text: bytes | None, width: int = SHINGLE_WORDS) -> int:
    """SimHash of the word shingles of a UTF-8 text, repeats included; A to Z count as a to z.

    A text of fewer words is one shingle; one without words has fingerprint 0.
    """
    words = words_of(text.lower() if text else None)
    if not words:
        return 0
    shingles = map(b" ".join, zip(*(words[i:] for i in range(min(width, len(words))))))
    digest, seed = xxhash.xxh64_intdigest, HASH_SEED
    hashes = np.fromiter((digest(s, seed) for s in shingles), dtype="<u8")
    ones = np.zeros(64, dtype=np.int64)
    for part in range(0, len(hashes), 1 << 16):
        bits = np.unpackbits(hashes[part:part + (1 << 16)].view(np.uint8).reshape(-1, 8), axis=1,
                             bitorder="little")
        ones += bits.sum(axis=0, dtype=np.uint32)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, width: int = SHINGLE_WORDS) -> DataFrame:
    """Rows ``(doc_id, bits)``, the fingerprint as a signed 64-bit number."""

    def run(texts: list) -> dict:
        found = np.fromiter((fingerprint(t, width) for t in texts), dtype=np.uint64, count=len(texts))
        return {"bits": found.view(np.int64)}

    return map_texts(docs, run, "bits long", as_bytes=True)


def _nearby_codewords() -> list[list[int]]:
    """For each syndrome of the Hamming code of length 31: the error patterns of weight 0 to 2
    that lead to a codeword, the lightest first."""
    patterns = [[0] if s == 0 else [1 << (s - 1)] for s in range(32)]
    for i in range(1, 32):
        for j in range(i + 1, 32):
            patterns[i ^ j].append(1 << (i - 1) | 1 << (j - 1))
    return patterns


def anchors(halves: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Home anchor and all anchors within 2 bits of 32-bit values: shapes ``(n,)`` and ``(n, 17)``.

    An anchor is a Hamming codeword in the low 31 bits with any top bit.  A
    codeword's own neighbourhood holds fewer anchors; its home fills the rest.
    """
    patterns = _nearby_codewords()
    table = np.zeros((32, 16), dtype=np.uint32)
    for s, errors in enumerate(patterns):
        table[s] = (errors + [errors[0]] * 16)[:16]
    low = halves & np.uint32(0x7FFFFFFF)
    syndrome = np.zeros(len(halves), dtype=np.uint32)
    for position in range(1, 32):
        syndrome ^= ((low >> np.uint32(position - 1)) & np.uint32(1)) * np.uint32(position)
    near = halves[:, None] ^ table[syndrome]
    home = near[:, 0]
    return home, np.concatenate([near, (home ^ np.uint32(0x80000000))[:, None]], axis=1)


def _visits(distinct: DataFrame, home_only: bool) -> DataFrame:
    """Rows ``(anchor, bits, first_doc)``: each fingerprint at its home anchors, or at all it visits."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            bits = batch["bits"].to_numpy().view(np.uint64)
            for side in (0, 1):
                half = (bits >> np.uint64(32 * side)).astype(np.uint32)
                home, near = anchors(half)
                keys = home[:, None] if home_only else near
                yield pd.DataFrame({
                    "anchor": (keys.astype(np.int64) << 1 | side).ravel(),
                    "bits": np.repeat(batch["bits"].to_numpy(), keys.shape[1]),
                    "first_doc": np.repeat(batch["first_doc"].to_numpy(), keys.shape[1])})

    return distinct.mapInPandas(run, "anchor long, bits long, first_doc long")


def near_duplicates(docs: DataFrame, width: int = SHINGLE_WORDS, distance: int = MAX_DISTANCE) -> DataFrame:
    """Rows ``(doc_id, fingerprint, component_id)``, one per document.

    ``component_id`` is the smallest ``doc_id`` reachable over links of at most
    ``distance`` (0 to 3) differing bits.  NULL and blank texts share fingerprint
    zero, which links like any other; a document without id keeps a NULL id and
    takes its fingerprint's component.
    """
    if not 0 <= distance <= MAX_DISTANCE:
        raise ValueError("the anchors cover distances from 0 to 3")
    prints = cut_lineage(fingerprints(docs, width))
    distinct = cut_lineage(prints.where(F.col("doc_id").isNotNull()).groupBy("bits").agg(
        F.min("doc_id").alias("first_doc")))
    home = _visits(distinct, True).toDF("anchor", "home_bits", "home_doc")
    visits = _visits(distinct, False)
    links = visits.join(home, "anchor").where(
        (F.col("bits") != F.col("home_bits"))
        & (F.bit_count(F.col("bits").bitwiseXOR(F.col("home_bits"))) <= distance))
    groups = connected_components(links, "first_doc", "home_doc")
    classes = distinct.join(groups, F.col("first_doc") == F.col("node"), "left").select(
        "bits", F.coalesce("component", "first_doc").alias("component_id"))
    return prints.join(classes, "bits", "left").select(
        "doc_id", F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), "component_id")


def keep_one_of_each(docs: DataFrame, width: int = SHINGLE_WORDS, distance: int = MAX_DISTANCE) -> DataFrame:
    """One row of each group of near-duplicates: one with the smallest ``doc_id``.

    Rows are told apart by a key of their own, so of rows that repeat an id or are
    equal one stays, and rows without id take part; they stay only where no row of
    their group has an id.
    """
    key = "__row_key"
    # The checkpoint keeps the keys the same wherever the rows are read again.
    rows = cut_lineage(docs.withColumn(key, F.monotonically_increasing_id()))
    groups = near_duplicates(rows.select(F.col(key).alias("doc_id"), "text"), width, distance).select(
        F.col("doc_id").alias(key), "component_id")
    first = F.min(F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", key))
    leaders = rows.select(key, "doc_id").join(groups, key).groupBy("component_id").agg(first.alias("first"))
    return rows.join(leaders.select(f"first.{key}"), key, "left_semi").select(docs.columns)


def near_duplicate_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate group of every document of the collection."""
    return near_duplicates(documents(spark, tables_dir))

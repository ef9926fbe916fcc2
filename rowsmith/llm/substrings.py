"""Repeated passages by exact matching of word runs against indexed blocks.

The collection is dealt into blocks of bounded size.  Each block is indexed: the
sorted hashes of all its runs of ``width`` words, each with the smallest document
that holds it.  Every run of every document is then looked up in the indexes of
all blocks, its own included.  Runs that also occur in an earlier document are
marked, and marked runs that overlap or touch become one span.  A span may take
its words from several earlier documents, but no word is marked unless a whole
run that covers it was seen before.

To meet all indexes without pairing the blocks, the hash space is cut into
ranges.  A block sends the slice of its index in each range, compressed; a range
merges the slices and answers each block with one bit for each entry: does
another block hold it in a smaller document?  A passage that a third of all
documents share is one entry for each block, not one for each document.
"""

from __future__ import annotations

import hashlib
import math

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowsmith.llm.text import documents, hashed, window_hashes, word_hashes, words_of

WINDOW_WORDS = 13
BLOCK_CHARS = 12_000_000
NO_DOC = np.iinfo(np.int64).max


def _pack(values: np.ndarray) -> bytes:
    """Compress 64-bit values byte by byte: the leading bytes of sorted differences are nearly all zero."""
    planes = np.ascontiguousarray(values.astype("<u8").view(np.uint8).reshape(-1, 8).T)
    return zstandard.compress(planes.tobytes(), 1)


def _unpack(data: bytes) -> np.ndarray:
    planes = np.frombuffer(zstandard.decompress(data), dtype=np.uint8).reshape(8, -1)
    return np.ascontiguousarray(planes.T).view("<u8").ravel()


class BlockIndex:
    """All runs of ``width`` words of a block's documents: distinct hashes and their first document."""

    def __init__(self, table: pa.Table, width: int):
        ids = table.column("doc_id").to_numpy(zero_copy_only=False)
        if ids.dtype.kind == "f":  # NULL ids count as later than all others
            ids = np.array([NO_DOC if x is None else x for x in table.column("doc_id").to_pylist()], dtype=np.int64)
        self.order = np.argsort(ids, kind="stable")
        self.ids = ids[self.order]
        texts = table.column("text").cast(pa.binary())
        known = word_hashes()
        runs = [window_hashes(hashed(words_of(texts[int(i)].as_py()), known), width) for i in self.order]
        self.lengths = np.array([len(r) for r in runs], dtype=np.int64)
        starts = np.concatenate(runs) if runs else np.zeros(0, dtype=np.uint64)
        # The first of equal hashes is the one of the smallest document, as documents are in order.
        self.hashes, self.first, self.entry = np.unique(starts, return_index=True, return_inverse=True)
        self.owner = np.repeat(np.arange(len(runs)), self.lengths)

    def first_docs(self) -> np.ndarray:
        return self.ids[self.owner[self.first]]

    def seen_before(self, elsewhere: np.ndarray) -> np.ndarray:
        """For each run of words in document order: does a smaller document hold it?"""
        here = self.ids[self.owner] > self.first_docs()[self.entry]
        return here | elsewhere[self.entry]


def _slices(hashes: np.ndarray, ranges: int) -> np.ndarray:
    """Bounds of the slices of sorted hashes by range; the hash space is cut evenly."""
    edges = np.array([(r << 64) // ranges for r in range(1, ranges)], dtype=np.uint64)
    return np.concatenate([[0], np.searchsorted(hashes, edges), [len(hashes)]])


def factors(seen: np.ndarray, width: int = WINDOW_WORDS) -> list[tuple[int, int]]:
    """Word spans ``(start, end)`` covered by runs of ``width`` words that were seen before."""
    if not seen.any():
        return []
    steps = np.flatnonzero(seen)
    breaks = np.flatnonzero(np.diff(steps) > width)
    begins, ends = steps[np.r_[0, breaks + 1]], steps[np.r_[breaks, len(steps) - 1]] + width
    return list(zip(begins.tolist(), ends.tolist()))


def repeated_spans(docs: DataFrame, width: int = WINDOW_WORDS, block_chars: int = BLOCK_CHARS) -> DataFrame:
    """Rows ``(doc_id, n_words, spans, kept_text)``, one per document.

    ``spans`` are the word ranges ``[start, end)`` covered by runs of ``width``
    words that also start in a document with a smaller id; ``kept_text`` is what
    remains, joined by single spaces.  All runs are judged on the input.  NULL
    and blank texts have no words and no spans, a text shorter than a run has no
    spans, and rows without id count as later than all others.
    """
    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    size = texts.agg(F.sum(F.length("text"))).first()[0] or 0
    blocks = max(1, math.ceil(size / block_chars))
    dealt = texts.withColumn("block", F.pmod(F.xxhash64("doc_id"), F.lit(blocks)).cast("int"))

    def index(key: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
        block = BlockIndex(table, width)
        first = block.first_docs()
        bounds = _slices(block.hashes, blocks)
        rows = [(r, key[0].as_py(), _pack(np.diff(block.hashes[a:b], prepend=np.uint64(0))),
                 _pack(first[a:b].view(np.uint64)))
                for r, (a, b) in enumerate(zip(bounds[:-1], bounds[1:])) if b > a]
        return pa.table([pa.array(c, t) for c, t in zip(
            zip(*rows) if rows else ([], [], [], []), (pa.int32(), pa.int32(), pa.binary(), pa.binary()))],
            names=["range", "block", "hashes", "first_docs"])

    def merge(table: pa.Table) -> pa.Table:
        hashes = [np.cumsum(_unpack(x.as_py()), dtype=np.uint64) for x in table.column("hashes")]
        first = [_unpack(x.as_py()).view(np.int64) for x in table.column("first_docs")]
        values, entry = np.unique(np.concatenate(hashes), return_inverse=True)
        smallest = np.full(len(values), NO_DOC)
        np.minimum.at(smallest, entry, np.concatenate(first))
        later = np.concatenate(first) > smallest[entry]
        parts = np.split(later, np.cumsum([len(h) for h in hashes])[:-1])
        return pa.table([table.column("block"), table.column("range"),
                         pa.array([zstandard.compress(np.packbits(p).tobytes(), 1) for p in parts], pa.binary())],
                        names=["block", "range", "seen"])

    def parse(table: pa.Table, answers: pa.Table) -> pa.Table:
        block = BlockIndex(table, width)
        bounds = _slices(block.hashes, blocks)
        elsewhere = np.zeros(len(block.hashes), dtype=bool)
        for r, data in zip(answers.column("range").to_pylist(), answers.column("seen")):
            a, b = bounds[r], bounds[r + 1]
            elsewhere[a:b] = np.unpackbits(
                np.frombuffer(zstandard.decompress(data.as_py()), dtype=np.uint8), count=b - a)
        seen = np.split(block.seen_before(elsewhere), np.cumsum(block.lengths)[:-1])
        texts, counts, spans, kept = table.column("text").cast(pa.binary()), [], [], []
        for i, runs in zip(block.order, seen):
            words = words_of(texts[int(i)].as_py())
            counts.append(len(words))
            spans.append([{"start": a, "end": b} for a, b in factors(runs, width)])
            for s in reversed(spans[-1]):
                del words[s["start"]:s["end"]]
            kept.append(b" ".join(words))
        return pa.table([table.column("doc_id").take(pa.array(block.order)), pa.array(counts, pa.int64()),
                         pa.array(spans, pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))),
                         pa.array(kept, pa.binary()).cast(pa.string())],
                        names=["doc_id", "n_words", "spans", "kept_text"])

    answers = dealt.groupBy("block").applyInArrow(
        index, "range int, block int, hashes binary, first_docs binary").groupBy("range").applyInArrow(
        merge, "block int, range int, seen binary")
    return dealt.groupBy("block").cogroup(answers.groupBy("block")).applyInArrow(
        parse, "doc_id long, n_words long, spans array<struct<start: long, end: long>>, kept_text string")


def repeated_passages_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of every document was seen in earlier ones, with a digest of what is left."""
    found = repeated_spans(documents(spark, tables_dir))
    return found.select(
        "doc_id", "n_words",
        F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"]).alias("n_removed"),
        F.sha2("kept_text", 256).alias("kept_sha256"))

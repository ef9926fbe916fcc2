"""Cross-entropy difference of documents under matched target and background language models.

Both models are word bigram models over all words of the collection, with the
same order and smoothing.  The target model counts trusted documents, the
background model all documents; its counts are scaled to the target's number of
words, so that neither is smoothed more than the other.  A document's score is
the mean over its words of background loss minus target loss: above zero, the
document reads more like the trusted ones than like the collection.

Every word and word pair has a count of its own, under a 64-bit key.  The counts
grow with the collection and never meet in one place:

* Documents are dealt into blocks of bounded size.  A block counts its own words
  and pairs and sends each key once, so a frequent word is no larger than others.
* The range of keys is cut into parts, also of bounded size.  A part adds up what
  the blocks sent and answers each block with the totals of its keys.
* The block scores its documents with these totals.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowsmith.llm.text import documents, hashed, map_texts, window_hashes, word_hashes, words_of
from rowsmith.session import read_table

BACKOFF = 5.0
BLOCK_WORDS = 1_000_000
FLUSH_WORDS = 400_000


@dataclass
class Totals:
    """Words of all trusted documents, words of all documents, and how many different ones there are."""

    target: int
    background: int
    distinct: int


def count_totals(texts: DataFrame, ids: DataFrame) -> Totals:
    """Totals of ``texts``; ``ids`` holds each trusted ``doc_id`` once."""

    def different(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen, known = set(), word_hashes()
        for batch in batches:
            for text in batch.column(0).cast(pa.binary()):
                seen.update(words_of(text.as_py()))
                if len(seen) > FLUSH_WORDS:
                    yield pa.RecordBatch.from_arrays([pa.array(hashed(list(seen), known).view(np.int64))], ["word"])
                    seen.clear()
        yield pa.RecordBatch.from_arrays([pa.array(hashed(list(seen), known).view(np.int64))], ["word"])

    sizes = map_texts(texts, lambda found: {"n": np.array([len(words_of(t)) for t in found], np.int64)}, "n long",
                      as_bytes=True)
    n = sizes.join(ids.withColumn("trusted", F.lit(True)), "doc_id", "left").agg(
        F.sum(F.when(F.col("trusted"), F.col("n"))).alias("target"), F.sum("n").alias("background")).first()
    distinct = texts.select("text").mapInArrow(different, "word long").distinct().count()
    return Totals(n.target or 0, n.background or 0, distinct)


class Block:
    """The words and word pairs of some texts as places in one sorted array of distinct keys."""

    def __init__(self, texts: pa.ChunkedArray):
        known = word_hashes()
        found = [hashed(words_of(t.as_py()), known) for t in texts.cast(pa.binary())]
        self.lengths = np.array([len(f) for f in found], np.int64)
        words = np.concatenate([np.zeros(0, np.uint64), *found])
        #: Which words have another one before them in their text.
        self.follows = np.ones(len(words), bool)
        self.follows[(np.cumsum(self.lengths) - self.lengths)[self.lengths > 0]] = False
        pairs = window_hashes(words, 2)[self.follows[1:]]
        self.keys, places = np.unique(np.concatenate([words, pairs]), return_inverse=True)
        self.words, self.pairs = places[:len(words)], places[len(words):]

    def counts(self, chosen: np.ndarray) -> np.ndarray:
        """How often each key occurs in the chosen texts."""
        words = np.repeat(chosen, self.lengths)
        places = np.concatenate([self.words[words], self.pairs[words[self.follows]]])
        return np.bincount(places, minlength=len(self.keys))

    def losses(self, counts: np.ndarray, total: float, distinct: int) -> np.ndarray:
        """Mean negative log-probability of each text's words, given the counts of all keys."""
        alone = (counts[self.words] + 1) / (total + distinct)
        # The first word has no context.
        context, pairs = np.zeros(len(self.words)), np.zeros(len(self.words))
        context[1:] = counts[self.words[:-1]]
        context[~self.follows] = 0
        pairs[self.follows] = counts[self.pairs]
        loss = -np.log((pairs + BACKOFF * alone) / (context + BACKOFF))
        texts = np.repeat(np.arange(len(self.lengths)), self.lengths)
        return np.bincount(texts, loss, len(self.lengths)) / np.maximum(self.lengths, 1)


def packed(values: np.ndarray) -> bytes:
    """All lowest bytes first, then all second ones and so on: small values compress to little."""
    return values.view(np.uint8).reshape(-1, values.itemsize).T.tobytes()


def unpacked(column: pa.ChunkedArray, kind: type) -> list[np.ndarray]:
    planes = (np.frombuffer(v, np.uint8).reshape(np.dtype(kind).itemsize, -1) for v in column.to_pylist())
    return [np.ascontiguousarray(p.T).view(kind).ravel() for p in planes]


def _joined(arrays: list[np.ndarray], kind: type) -> np.ndarray:
    return np.concatenate([np.zeros(0, kind), *arrays])


def key_totals(blocks: DataFrame, ids: DataFrame, parts: int) -> DataFrame:
    """Rows ``(block, part, target, background)``: the collection's counts of a block's keys, in their order.

    ``blocks`` has ``block``, ``doc_id`` and ``text``, ``ids`` the trusted ids with their ``block``.
    """

    def count(docs: pa.Table, ids: pa.Table) -> pa.Table:
        block, trusted = Block(docs["text"]), set(ids["doc_id"].to_pylist())
        chosen = np.array([i in trusted for i in docs["doc_id"].to_pylist()], bool)
        # Keys are sorted, so steps from one to the next are smaller numbers.
        columns = [np.diff(block.keys, prepend=np.uint64(0)), block.counts(chosen).astype(np.uint32),
                   block.counts(np.ones(len(chosen), bool)).astype(np.uint32)]
        starts = np.array([(k << 64) // parts for k in range(parts)], np.uint64)
        edges = [*np.searchsorted(block.keys, starts), len(block.keys)]
        used = [k for k in range(parts) if edges[k] < edges[k + 1]]
        number = docs["block"][0].as_py() if len(docs) else 0
        return pa.table([pa.array([number] * len(used), pa.int32()), pa.array(used, pa.int32()), *(
            pa.array([packed(c[edges[k]:edges[k + 1]]) for k in used], pa.binary()) for c in columns),
            pa.array([int(block.keys[edges[k] - 1]) if edges[k] else 0 for k in used], pa.uint64()).view(pa.int64())],
            names=["block", "part", "steps", "target", "background", "before"])

    def add(sent: pa.Table) -> pa.Table:
        before = sent["before"].to_numpy().view(np.uint64)
        sorted_keys = [b + np.cumsum(s) for b, s in zip(before, unpacked(sent["steps"], np.uint64))]
        keys, places = np.unique(_joined(sorted_keys, np.uint64), return_inverse=True)
        edges = np.cumsum([0, *map(len, sorted_keys)])
        made = [sent["block"], sent["part"]]
        for name in ("target", "background"):
            total = np.bincount(places, _joined(unpacked(sent[name], np.uint32), np.uint32), len(keys)).astype(np.int64)[places]
            made.append(pa.array([packed(total[a:b]) for a, b in zip(edges, edges[1:])], pa.binary()))
        return pa.table(made, names=["block", "part", "target", "background"])

    return blocks.groupBy("block").cogroup(ids.groupBy("block")).applyInArrow(
        count, "block int, part int, steps binary, target binary, background binary, before long").groupBy("part").applyInArrow(
        add, "block int, part int, target binary, background binary")


def cross_entropy_difference(docs: DataFrame, trusted: DataFrame, block_words: int = BLOCK_WORDS) -> DataFrame:
    """Rows ``(doc_id, n_words, target_loss, background_loss, score)``, one per document.

    ``trusted`` names the target documents by ``doc_id``.  Losses are means per
    word in nats; texts without words have losses and score 0.  With no trusted
    documents the target model is uniform.
    """
    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    ids = trusted.select(F.col("doc_id").cast("long")).where(F.col("doc_id").isNotNull()).distinct()
    totals = count_totals(texts, ids)
    n_blocks = max(1, math.ceil(totals.background / block_words))
    number = lambda key: F.pmod(F.xxhash64(key), F.lit(n_blocks)).cast("int").alias("block")
    blocks = texts.select(number(F.coalesce("doc_id", F.xxhash64("text"))), "doc_id", "text")
    # A part gets about as many keys as a block has words and pairs.
    sums = key_totals(blocks, ids.select(number(F.col("doc_id")), "doc_id"), n_blocks)
    size = max(1.0, float(totals.target))
    scale = size / max(1.0, float(totals.background))

    def score(docs: pa.Table, sums: pa.Table) -> pa.Table:
        block, sums = Block(docs["text"]), sums.sort_by("part")
        trusted, every = (_joined(unpacked(sums[c], np.int64), np.int64) for c in ("target", "background"))
        target = block.losses(trusted, totals.target, totals.distinct)
        background = block.losses(every * scale, size, totals.distinct)
        return pa.table([docs["doc_id"], *map(pa.array, (block.lengths, target, background, background - target))],
                        names=["doc_id", "n_words", "target_loss", "background_loss", "score"])

    return blocks.groupBy("block").cogroup(sums.groupBy("block")).applyInArrow(
        score, "doc_id long, n_words long, target_loss double, background_loss double, score double")


def lm_score_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score every document against those that are labelled as good."""
    good = read_table(spark, tables_dir, "labels").where(F.col("quality") == 1)
    return cross_entropy_difference(documents(spark, tables_dir), good)

"""Packing of tokenized documents into training sequences by vector best fit.

A sequence has three capacities: tokens, documents and attention cost (the sum
of squared piece lengths).  Pieces are placed from the longest to the shortest,
each into the open sequence that has room for it in all three and fits best:
either the one whose free room, weighted, points most in the piece's direction
(dot product) or the one that it leaves with the smallest weighted rest (norm).

Pieces are dealt at random into blocks of bounded size that are packed on their
own, so no task sees more than a block.  A block leaves at most a few sequences
partly filled, among thousands.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowsmith.llm.text import documents
from rowsmith.llm.tokens import encoder, tokenizer_json
from rowsmith.session import cut_lineage

SEQUENCE_TOKENS = 1024
END_ID = 2
BLOCK_PIECES = 8192


def cut(n: int, longest: int) -> list[tuple[int, int]]:
    """``(start, length)`` of the pieces of ``n`` tokens: all of full length but perhaps the first."""
    head = n % longest or min(n, longest)
    return [(0, head), *((s, longest) for s in range(head, n, longest))]


def place(lengths: np.ndarray, tokens: int, most_documents: int, cost: int,
          rule: str = "norm", weights: tuple[float, float, float] = (1.0, 1.0, 1.0)) -> tuple[np.ndarray, np.ndarray]:
    """Sequence number and offset of each piece.  ``rule`` is ``norm`` or ``dot``."""
    capacity = np.array([tokens, most_documents, cost], dtype=np.float64)
    scale = np.sqrt(np.array(weights)) / capacity
    sequence, offset = np.empty(len(lengths), np.int64), np.empty(len(lengths), np.int64)
    room = np.empty((3, len(lengths)))  # free room of the open sequences, in shares of the capacity
    names = np.empty(len(lengths), np.int64)
    opened = used = 0
    for i in np.argsort(-lengths, kind="stable"):
        need = np.array([lengths[i], 1.0, float(lengths[i]) ** 2])
        free = room[:, :opened]
        fits = (free >= need[:, None]).all(axis=0) if opened else np.zeros(0, bool)
        if fits.any():
            at = np.flatnonzero(fits)
            if rule == "dot":
                best = at[np.argmax((scale * scale * need) @ free[:, at])]
            else:
                rest = (free[:, at] - need[:, None]) * scale[:, None]
                best = at[np.argmin((rest * rest).sum(axis=0))]
        else:
            best, names[opened], room[:, opened] = opened, used, capacity
            opened, used = opened + 1, used + 1
        sequence[i], offset[i] = names[best], tokens - room[0, best]
        room[:, best] -= need
        if room[:, best].min() < 1:  # nothing fits any more: close it
            opened -= 1
            names[best], room[:, best] = names[opened], room[:, opened]
    return sequence, offset


def pieces(docs: DataFrame, tokens: int = SEQUENCE_TOKENS, end_id: int = END_ID,
           tokenizer: str | None = None) -> DataFrame:
    """Rows ``(doc_id, piece, start, length, ids_crc32)``: each document's ids with the end id, cut to fit."""
    shared = docs.sparkSession.sparkContext.broadcast(tokenizer or tokenizer_json())
    end = np.array([end_id], dtype="<u4").tobytes()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(shared.value)
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                data = encode(text.as_py()) + end
                rows += [(doc_id, k, start, length, zlib.crc32(data[4 * start:4 * (start + length)]))
                         for k, (start, length) in enumerate(cut(len(data) // 4, tokens))]
            if rows:
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, t) for c, t in zip(zip(*rows), (
                        pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64()))],
                    ["doc_id", "piece", "start", "length", "ids_crc32"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        run, "doc_id long, piece int, start long, length long, ids_crc32 long")


def pack(docs: DataFrame, tokens: int = SEQUENCE_TOKENS, most_documents: int | None = None,
         cost: int | None = None, end_id: int = END_ID, rule: str = "norm",
         weights: tuple[float, float, float] = (1.0, 1.0, 1.0), tokenizer: str | None = None) -> DataFrame:
    """Rows ``(doc_id, piece, start, length, ids_crc32, sequence_id, offset)``, one per piece.

    ``most_documents`` and ``cost`` default to what any filling of ``tokens``
    satisfies, so that they don't add sequences.  NULL and empty texts are the
    end id alone; repeated rows are packed as often as they occur; an empty
    table gives no rows.  ``cost`` must admit a piece of full length.
    """
    most_documents, cost = most_documents or tokens, cost or tokens * tokens
    if cost < tokens * tokens:
        raise ValueError("the attention cost of one full piece is over the capacity")
    made = cut_lineage(pieces(docs, tokens, end_id, tokenizer))
    blocks = max(1, math.ceil(made.count() / BLOCK_PIECES))

    def run(block: pa.Table) -> pa.Table:
        number = block["block"][0].as_py()
        block = block.drop_columns(["block"]).sort_by([("doc_id", "ascending"), ("piece", "ascending")])
        sequence, offset = place(block["length"].to_numpy(), tokens, most_documents, cost, rule, weights)
        return block.append_column("sequence_id", pa.array((number << 32) + sequence.astype(np.int64))).append_column(
            "offset", pa.array(offset.astype(np.int64)))

    return made.withColumn("block", F.pmod(F.xxhash64(F.monotonically_increasing_id()), F.lit(blocks)).cast(
        "int")).groupBy("block").applyInArrow(
        run, "doc_id long, piece int, start long, length long, ids_crc32 long, sequence_id long, offset long")


def packing_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pack the whole collection into sequences of at most 1024 tokens."""
    return pack(documents(spark, tables_dir))

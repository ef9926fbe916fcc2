"""Compression of vectors to a few bytes: each part becomes the number of its nearest codebook entry.

Vectors are cut into equal parts, and each part position has a codebook of its own,
learned from all vectors by alternating assignment and averaging.

The nearest entry is searched in the Walsh-Hadamard transform of parts and entries,
filled up with zeros to a power of two.  The transform keeps squared distances apart
from a factor, its length, and needs only additions.  Squared differences are summed
in sequency order, slow changes first.  An entry is out as soon as its sum exceeds
the whole distance of another one, so most entries are never compared in full.
All numbers are integers: results are exact, ties included.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowsmith.llm.vectors import complete, integers, longest
from rowsmith.session import cut_lineage, read_table

SCALE = 1024
PARTS = 4
ENTRIES = 256
ROUNDS = 4
# Coefficients that are compared between two eliminations, and parts compared at a time.
STEP = 4
BATCH = 512
# Share of entries left from which on they are followed one by one.
FEW = 0.1


def transform(parts: np.ndarray) -> np.ndarray:
    """Walsh-Hadamard transform of the rows, filled up with zeros, its coefficients in sequency order."""
    size = 1 << (parts.shape[1] - 1).bit_length()
    out = np.zeros((len(parts), size), dtype=np.int64)
    out[:, :parts.shape[1]] = parts
    half = 1
    while half < size:
        pairs = out.reshape(len(parts), -1, 2, half)
        out = np.stack([pairs[:, :, 0] + pairs[:, :, 1], pairs[:, :, 0] - pairs[:, :, 1]], axis=2)
        half *= 2
    # Coefficient i counts the sign changes given by the Gray code of i's reversed bits.
    places = np.arange(size)
    changes = np.zeros(size, dtype=np.int64)
    for bit in range(size.bit_length() - 1):
        changes = changes << 1 | places >> bit & 1
    shift = 1
    while shift < size:
        changes ^= changes >> shift
        shift *= 2
    return out.reshape(len(parts), size)[:, np.argsort(changes)]


def nearest(rows: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each transformed row its nearest transformed entry, ties to the lower one, and the plain squared distance."""
    size, done = rows.shape[1], 0
    sums = np.zeros((len(rows), len(entries)), dtype=np.int64)
    most = np.full(len(rows), np.iinfo(np.int64).max)
    left = sums == 0
    # While many entries are left, summing all of them at once is cheaper than picking them out.
    while done < size and left.mean() > FEW:
        for k in range(done, min(done + STEP, size)):
            differences = np.subtract.outer(rows[:, k], entries[:, k])
            sums += np.multiply(differences, differences, out=differences)
        done += STEP
        # The whole distance of the entry that leads so far is what the others must not exceed.
        most = np.minimum(most, ((rows - entries[sums.argmin(axis=1)]) ** 2).sum(axis=1))
        left = sums <= most[:, None]
    row, entry = np.nonzero(left)
    sums = sums[row, entry]
    for k in range(done, size, STEP):
        sums = sums + ((rows[row, k:k + STEP] - entries[entry, k:k + STEP]) ** 2).sum(axis=1)
        left = sums <= most[row]
        row, entry, sums = row[left], entry[left], sums[left]
    starts = np.flatnonzero(np.diff(row, prepend=-1))
    least = np.minimum.reduceat(sums, starts)
    ties = np.flatnonzero(sums == least[row])
    chosen = ties[np.flatnonzero(np.diff(row[ties], prepend=-1))]
    return entry[chosen], least // size


def assign(vectors: np.ndarray, codebooks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Codes ``(vector, part)`` and squared distances of vectors given as ``(vector, part, position)``."""
    codes = np.zeros(vectors.shape[:2], dtype=np.int64)
    errors = np.zeros(vectors.shape[:2], dtype=np.int64)
    for part, entries in enumerate(codebooks):
        known = transform(entries)
        for start in range(0, len(vectors), BATCH):
            batch = slice(start, start + BATCH)
            codes[batch, part], errors[batch, part] = nearest(transform(vectors[batch, part]), known)
    return codes, errors


def _averaged(vectors: DataFrame, codebooks: np.ndarray, scale: int) -> np.ndarray:
    """The codebooks with each entry replaced by the mean of its parts, rounded down; unused entries stay."""
    parts, entries, width = codebooks.shape

    def run(batches):
        sums, counts = np.zeros((parts, entries, width), dtype=np.int64), np.zeros((parts, entries), dtype=np.int64)
        for batch in batches:
            cut = integers(batch.column(0), parts * width, scale).reshape(-1, parts, width)
            codes, _ = assign(cut, codebooks)
            for part in range(parts):
                np.add.at(sums[part], codes[:, part], cut[:, part])
                np.add.at(counts[part], codes[:, part], 1)
        used = np.repeat(counts.ravel() > 0, width)
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.flatnonzero(used)), pa.array(sums.ravel()[used]), pa.array(np.repeat(counts.ravel(), width)[used])],
            names=["place", "total", "n"])

    # One row for each component of the codebooks, however many vectors there are.
    found = vectors.select("vector").mapInArrow(run, "place long, total long, n long").groupBy("place").agg(
        F.sum("total").alias("total"), F.sum("n").alias("n")).collect()
    renewed = codebooks.copy()
    for row in found:
        renewed.flat[row.place] = row.total // row.n
    return renewed


def learn(vectors: DataFrame, width: int, parts: int = PARTS, entries: int = ENTRIES, rounds: int = ROUNDS,
          scale: int = SCALE) -> np.ndarray:
    """Codebooks ``(part, entry, position)`` of rows ``(vec_id, vector)``, starting from the smallest ids."""
    first = vectors.orderBy(F.col("vec_id").asc_nulls_last(), "vector").limit(entries).select("vector").toArrow()
    codebooks = integers(first.column(0), parts * width, scale).reshape(-1, parts, width).transpose(1, 0, 2).copy()
    for _ in range(rounds if codebooks.size else 0):
        codebooks = _averaged(vectors, codebooks, scale)
    return codebooks


def digest(codebooks: np.ndarray) -> str:
    """SHA-256 of all components as decimal text, by part, entry and position."""
    return hashlib.sha256(",".join(map(str, codebooks.ravel().tolist())).encode()).hexdigest()


def compress(rows: DataFrame, parts: int = PARTS, entries: int = ENTRIES, rounds: int = ROUNDS,
             scale: int = SCALE) -> DataFrame:
    """Rows ``(vec_id, label, code, error, label_error, codebooks_sha256)`` for ``(vec_id, embedding, label)``.

    ``code`` has two hex digits for each part and ``error`` is the squared distance of
    the vector to what its code stands for; ``label_error`` sums that over all rows of
    the label, rows without label being one group.  Vectors that are NULL or hold a
    missing or infinite component are left out.  Shorter vectors count as filled up
    with zeros, and an empty table gives an empty result.  Rows without id, and rows
    that repeat one, are compressed like any other.  Extra columns don't matter.
    """
    if not 1 <= entries <= 256:
        raise ValueError("a code of two hex digits stands for 1 to 256 entries")
    vectors = rows.where(complete("embedding")).select(
        F.col("vec_id").cast("long"), F.col("label"), F.col("embedding").alias("vector"))
    width = -(-longest(vectors, "vector") // parts)
    codebooks = learn(vectors, width, parts, entries, rounds, scale)

    def run(batches):
        for batch in batches:
            cut = integers(batch.column(2), parts * width, scale).reshape(-1, parts, width)
            codes, errors = assign(cut, codebooks)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array([bytes(c).hex() for c in codes.astype(np.uint8)], pa.string()),
                 pa.array(errors.sum(axis=1))], names=["vec_id", "label", "code", "error"])

    label = vectors.schema["label"].dataType.simpleString()
    coded = cut_lineage(vectors.mapInArrow(run, f"vec_id long, label {label}, code string, error long"))
    totals = coded.groupBy(F.col("label").alias("of_label")).agg(F.sum("error").alias("label_error"))
    return coded.join(totals, F.col("label").eqNullSafe(F.col("of_label"))).select(
        "vec_id", "label", "code", "error", "label_error", F.lit(digest(codebooks)).alias("codebooks_sha256"))


def vector_code_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Codes of all embeddings, their errors and a digest of the codebooks."""
    return compress(read_table(spark, tables_dir, "embeddings")).drop("label")

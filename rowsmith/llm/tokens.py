"""Token ids of texts, and a compressed store of them with access to single documents.

A store is a folder of two Parquet tables:

* ``dictionary``: the shared compression dictionary and its SHA-256.
* ``blocks``: documents in ascending order of id.  ``frames`` is the
  concatenation of one zstandard frame for each document, ``ends`` the offset
  index into it, ``dictionary_hash`` says which dictionary reads the frames.

A reader prunes blocks by ``first_doc`` and ``last_doc``, cuts one frame out by
its offsets and decompresses nothing else.  Parquet gives the store atomic
commits, retries after lost executors and every file system that Spark knows.
"""

from __future__ import annotations

import hashlib
import os
import re
import struct
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import Window

from rowsmith.llm.text import Remembered, documents, row_key
from rowsmith.session import fresh_run_dir

TOKENIZER_FILE = "byte_bpe_50k.json"
# How the byte-level vocabulary cuts a text into pieces that are encoded one by one.
PIECES = regex.compile(
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
# Beyond these scripts, what counts as a letter depends on the Unicode version.
UNUSUAL = re.compile(r"[^\t\n\r\x20-\x7e¡-ԯ]")
ADJACENT_BLANKS = re.compile(r"\s\s")

END_OF_DOCUMENT = 0
DICTIONARY_BYTES = 1 << 16
DICTIONARY_DOCUMENTS = 1000
DICTIONARY_MAX_CHARS = 20_000
BLOCK_DOCUMENTS = 512
BLOCK_BYTES = 4_000_000


def tokenizer_json(path: str | None = None) -> str:
    """The tokenizer file's content; by default ``byte_bpe_50k.json`` in ``TOKENIZER_DIR``."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE), encoding="utf-8") as f:
        return f.read()


class Encoder:
    """Encodes whole texts to token ids as little-endian unsigned 32-bit integers.

    The ids are those of ``Tokenizer.encode(text, add_special_tokens=False)``.
    Byte-level BPE encodes each piece of a text on its own, so pieces seen before
    are looked up: most of a text then costs a dictionary access per word.  Texts
    that hold an added token, such as an end-of-text mark, are encoded whole.
    """

    def __init__(self, tokenizer: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(tokenizer)
        self.added = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.model = self.tokenizer.model
        printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
        others = [b for b in range(256) if b not in printable]
        self.symbols = {b: chr(b) for b in printable} | {b: chr(256 + k) for k, b in enumerate(others)}
        self.piece = Remembered(self._encode_piece, 200_000)
        self.start = Remembered(self._encode_chunk, 100_000)
        self.spaced = Remembered(lambda chunk: self._encode_chunk(" " + chunk), 300_000)

    def _encode_piece(self, piece: str) -> bytes:
        if piece.isascii() and piece.isprintable():
            symbols = piece.replace(" ", self.symbols[32])
        else:
            symbols = piece.encode("utf-8").decode("latin-1").translate(self.symbols)
        ids = [t.id for t in self.model.tokenize(symbols)]
        return struct.pack(f"<{len(ids)}I", *ids)

    def _encode_chunk(self, chunk: str) -> bytes:
        if chunk.isalpha() or chunk[:1] == " " and chunk[1:].isalpha():
            return self._encode_piece(chunk)
        if chunk[-1:] in (",", ".") and chunk[-2:-1].isalpha() and chunk[1:-1].isalpha():
            whole = self.spaced[chunk[1:-1]] if chunk[0] == " " else self.start[chunk[:-1]]
            return whole + self.piece[chunk[-1]]
        return b"".join(map(self.piece.__getitem__, PIECES.findall(chunk)))

    def __call__(self, text: str | None) -> bytes:
        if not text:
            return b""
        if UNUSUAL.search(text) or any(token in text for token in self.added):
            return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, dtype="<u4").tobytes()
        if ADJACENT_BLANKS.search(text):
            return self._encode_chunk(text)
        # Where blanks stand alone, no piece reaches over a line feed or to the left of a space.
        lines = []
        for line in text.split("\n"):
            first, *rest = line.split(" ")
            lines.append(self.start[first] + b"".join(map(self.spaced.__getitem__, rest)))
        return self.piece["\n"].join(lines)


@lru_cache(maxsize=1)
def encoder(tokenizer: str) -> Encoder:
    """The process's encoder: tasks that follow each other in a worker go on with what it remembers."""
    return Encoder(tokenizer)


def _sample_ids(docs: DataFrame, tokenizer, documents_wanted: int) -> list[bytes]:
    """Serialized ids of about so many documents of up to 20,000 characters, chosen by a hash; twice as many at most."""
    total = docs.count()
    if not total:
        return []
    share = min(1.0, documents_wanted / total)
    chosen = docs.where((F.pmod(row_key(), F.lit(1 << 30)) < int(share * (1 << 30)))
                        & (F.length("text") <= DICTIONARY_MAX_CHARS)).limit(2 * documents_wanted)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(tokenizer.value)
        for batch in batches:
            yield pa.RecordBatch.from_arrays(
                [pa.array([encode(t) for t in batch.column(0).to_pylist()], pa.binary())], ["ids"])

    return [bytes(r.ids) for r in chosen.select("text").mapInArrow(run, "ids binary").collect()]


def train_dictionary(samples: list[bytes], size: int = DICTIONARY_BYTES) -> bytes:
    """A zstandard dictionary for serialized ids; of too few samples their own content serves as one."""
    try:
        return zstandard.train_dictionary(size, samples).as_bytes()
    except (zstandard.ZstdError, ValueError):
        return b"".join(samples)[-size:].ljust(8, b"\0")


def write_store(docs: DataFrame, path: str, tokenizer: str | None = None,
                end_id: int = END_OF_DOCUMENT, partitions: int | None = None) -> str:
    """Encode every document, append ``end_id`` and write the store to ``path``.

    The dictionary is trained on a bounded sample (``DICTIONARY_DOCUMENTS``
    documents); it affects sizes only.  NULL and empty texts hold the end id
    alone; documents without id come first.  An empty table gives an empty store.
    """
    spark = docs.sparkSession
    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    shared = spark.sparkContext.broadcast(tokenizer or tokenizer_json())
    dictionary = train_dictionary(_sample_ids(texts, shared, DICTIONARY_DOCUMENTS))
    name = hashlib.sha256(dictionary).hexdigest()
    spark.createDataFrame([(name, bytearray(dictionary))], "dictionary_hash string, dictionary binary").coalesce(
        1).write.parquet(path + "/dictionary")
    end = np.array([end_id], dtype="<u4").tobytes()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, shard = encoder(shared.value), TaskContext.get().partitionId()
        compress = zstandard.ZstdCompressor(
            level=3, dict_data=zstandard.ZstdCompressionDict(dictionary)).compress
        ids, frames, counts, start = [], [], [], 0

        def block() -> pa.RecordBatch:
            present = [i for i in ids if i is not None]
            return pa.RecordBatch.from_pylist([{
                "shard": shard, "start_in_shard": start, "n_tokens": sum(counts), "dictionary_hash": name,
                "first_doc": min(present, default=None), "last_doc": max(present, default=None),
                "doc_ids": ids, "counts": counts, "ends": np.cumsum([len(f) for f in frames]).tolist(),
                "frames": b"".join(frames)}], schema=BLOCKS)

        for batch in batches:
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                data = encode(text.as_py()) + end
                ids.append(doc_id)
                frames.append(compress(data))
                counts.append(len(data) // 4)
                if len(ids) >= BLOCK_DOCUMENTS or 4 * sum(counts) >= BLOCK_BYTES:
                    yield block()
                    start += sum(counts)
                    ids, frames, counts = [], [], []
        if ids:
            yield block()

    partitions = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    (texts.repartitionByRange(partitions, "doc_id").sortWithinPartitions("doc_id")
     .mapInArrow(run, BLOCKS_DDL).write.parquet(path + "/blocks"))
    return path


BLOCKS = pa.schema([
    ("shard", pa.int32()), ("start_in_shard", pa.int64()), ("n_tokens", pa.int64()),
    ("dictionary_hash", pa.string()), ("first_doc", pa.int64()), ("last_doc", pa.int64()),
    ("doc_ids", pa.list_(pa.int64())), ("counts", pa.list_(pa.int64())), ("ends", pa.list_(pa.int64())),
    ("frames", pa.binary())])
BLOCKS_DDL = ("shard int, start_in_shard long, n_tokens long, dictionary_hash string, first_doc long, "
              "last_doc long, doc_ids array<long>, counts array<long>, ends array<long>, frames binary")


def _dictionaries(spark: SparkSession, path: str) -> dict[str, bytes]:
    return {r.dictionary_hash: bytes(r.dictionary) for r in spark.read.parquet(path + "/dictionary").collect()}


def read_store(spark: SparkSession, path: str) -> DataFrame:
    """Rows ``(doc_id, start, ids)``: ``ids`` as serialized, ``start`` the ids of all documents before it."""
    known = _dictionaries(spark, path)
    blocks = spark.read.parquet(path + "/blocks")
    shards = blocks.groupBy("shard").agg(F.sum("n_tokens").alias("held"))
    # One row for each written partition, so a single ordered window is enough.
    before = shards.select("shard", (F.sum("held").over(Window.orderBy("shard")) - F.col("held")).alias("before"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        readers = {}
        for batch in batches:
            # One block at a time: together they may be large.
            for row in (batch.slice(i, 1).to_pylist()[0] for i in range(batch.num_rows)):
                name = row["dictionary_hash"]
                if name not in readers:
                    readers[name] = zstandard.ZstdDecompressor(
                        dict_data=zstandard.ZstdCompressionDict(known[name])).decompress
                ends, counts = row["ends"], row["counts"]
                starts = row["start"] + np.cumsum([0, *counts[:-1]])
                ids = [readers[name](row["frames"][a:b]) for a, b in zip([0, *ends], ends)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(row["doc_ids"], pa.int64()), pa.array(starts, pa.int64()), pa.array(ids, pa.binary())],
                    ["doc_id", "start", "ids"])

    return blocks.join(before, "shard").select(
        (F.col("before") + F.col("start_in_shard")).alias("start"), "dictionary_hash", "doc_ids", "counts", "ends",
        "frames").mapInArrow(run, "doc_id long, start long, ids binary")


def read_document(spark: SparkSession, path: str, doc_id: int) -> np.ndarray | None:
    """The ids of one document; only its own frame is decompressed."""
    found = (spark.read.parquet(path + "/blocks")
             .where((F.col("first_doc") <= doc_id) & (F.col("last_doc") >= doc_id)
                    & F.array_contains("doc_ids", F.lit(doc_id).cast("long")))
             .withColumn("place", F.array_position("doc_ids", F.lit(doc_id).cast("long")).cast("int"))
             .withColumn("begin", F.when(F.col("place") > 1, F.element_at("ends", F.col("place") - 1)).otherwise(0))
             .withColumn("frame", F.expr("substring(frames, int(begin + 1), int(element_at(ends, place) - begin))"))
             .select("dictionary_hash", "frame").first())
    if found is None:
        return None
    data = zstandard.ZstdCompressionDict(_dictionaries(spark, path)[found.dictionary_hash])
    return np.frombuffer(zstandard.ZstdDecompressor(dict_data=data).decompress(bytes(found.frame)), dtype="<u4")


def token_store_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the collection as a token store and check what the files hold, document by document."""
    path = write_store(documents(spark, tables_dir), fresh_run_dir(spark, "token-store"))
    # Native functions: no second Python worker beside the one that decompresses.
    return read_store(spark, path).select(
        "doc_id", "start", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))

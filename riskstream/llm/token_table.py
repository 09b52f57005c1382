"""Token ids of a corpus as Parquet list columns that can be read selectively.

Documents are range-partitioned and sorted by id before they are encoded, so
each file holds an ascending range and the column indexes of its pages let a
reader skip to the documents it wants; metadata columns are read without the
ids.  Ids are dictionary-encoded and the ascending columns delta-encoded.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riskstream.llm.pieces import SIGN_BORDERS, Encoder, read_tokenizer, set_apart, worker_encoder
from riskstream.llm.text_arrays import VISIBLE, slices, split_words
from riskstream.llm.workers import schema_with_id, with_package

PARQUET_LAYOUT = {
    "parquet.writer.version": "PARQUET_2_0",  # delta encoding where a dictionary does not pay
    "parquet.enable.dictionary": "true",
    "parquet.block.size": str(64 << 20),
    "parquet.page.size": str(256 << 10),
    "parquet.page.row.count.limit": "2000",
}


def _encoded(encoder: Encoder, texts: pa.Array, end_id: int) -> tuple[np.ndarray, np.ndarray]:
    """The ids of all texts, each closed by ``end_id``, and the number of ids of each."""
    plain, whole = set_apart(texts)
    words = split_words(plain, VISIBLE, lower=True, borders=SIGN_BORDERS)
    distinct, at, back = np.unique(words.hashes, return_index=True, return_inverse=True)
    begins, sizes = encoder.pieces(distinct, words.data, words.starts[at], words.ends[at])
    own = sizes[back]
    apart = {row: encoder.encode([texts[row].as_py()])[0] for row in whole.tolist()}
    sums = np.concatenate([[0], np.cumsum(own)])
    counts = np.diff(sums[words.first])
    if apart:
        counts[list(apart)] = [len(x) for x in apart.values()]
    ends = np.cumsum(counts + 1)
    out = np.full(int(ends[-1]) if len(ends) else 0, end_id, np.int32)
    # Each word's ids go behind those of the words before it.
    shift = np.repeat(ends - counts - 1, words.counts) - np.repeat(sums[words.first[:-1]], words.counts)
    step = np.arange(int(sums[-1])) - np.repeat(sums[:-1], own)
    out[np.repeat(sums[:-1] + shift, own) + step] = encoder.ids[np.repeat(begins[back], own) + step]
    for row, found in apart.items():
        out[ends[row] - 1 - len(found):ends[row] - 1] = found
    return out, counts + 1


def write_token_table(documents: DataFrame, path: str, tokenizer_file: str, end_id: int,
                      id_column: str = "doc_id", text_column: str = "text") -> None:
    """Write ``id, part, offset, n_tokens, tokens`` in ascending order of id.

    ``part`` numbers the ascending ranges and ``offset`` counts the ids of the
    same part before a document.  A null text counts as empty; every document
    ends with ``end_id``.  Null ids come first; repeated ids stand side by side.
    """
    tokenizer = read_tokenizer(tokenizer_file, "word")
    schema = schema_with_id(documents, id_column, "part int, offset long, n_tokens long, tokens array<int>")

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = worker_encoder(tokenizer)
        part, before = TaskContext.get().partitionId(), 0
        for batch in slices(batches, "text", 1 << 20):
            ids, counts = _encoded(encoder, batch.column("text"), end_id)
            ends = np.cumsum(counts)
            yield pa.RecordBatch.from_arrays([
                batch.column("id"), pa.array(np.full(len(counts), part, np.int32)),
                pa.array(before + ends - counts), pa.array(counts),
                pa.ListArray.from_arrays(pa.array(np.append(0, ends).astype(np.int32)), pa.array(ids))],
                names=["id", "part", "offset", "n_tokens", "tokens"])
            before += int(ends[-1])

    (with_package(documents).select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
     .repartitionByRange(F.col("id"), F.xxhash64("text")).sortWithinPartitions("id", F.xxhash64("text"))
     .mapInArrow(encode, schema)
     .write.options(**PARQUET_LAYOUT).parquet(path))


def read_token_table(spark: SparkSession, path: str) -> DataFrame:
    """The table with ``start``, the number of ids of all documents before each one, for ``offset``."""
    table = spark.read.parquet(path)
    # One row per part.
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = (table.groupBy("part").agg(F.sum("n_tokens").alias("size"))
             .select("part", F.coalesce(F.sum("size").over(earlier), F.lit(0)).alias("base")))
    return (table.join(F.broadcast(parts), "part")
            .select("id", (F.col("base") + F.col("offset")).alias("start"), "n_tokens", "tokens"))


def with_checksum(tokens: DataFrame) -> DataFrame:
    """The rows of a token table with ``ids_crc32`` of the ids (little-endian, 32 bits) for ``tokens``."""

    def check(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column("tokens")
            offsets = lists.offsets.to_numpy()
            ids = memoryview(lists.values.to_numpy().astype("<i4", copy=False)).cast("B")
            sums = [zlib.crc32(ids[4 * a:4 * b]) for a, b in zip(offsets[:-1].tolist(), offsets[1:].tolist())]
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(x) for x in ("id", "start", "n_tokens")), pa.array(sums, pa.int64())],
                names=["id", "start", "n_tokens", "ids_crc32"])

    return with_package(tokens).mapInArrow(check, schema_with_id(tokens, "id", "start long, n_tokens long, ids_crc32 long"))

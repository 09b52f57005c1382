"""Corpus jobs: each applies one operator to the whole ``documents`` table of a folder."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskstream.llm.decontamination import find_contamination, hit_words, is_contaminated
from riskstream.llm.exact_dedup import mark_duplicates
from riskstream.llm.language_id import identify_languages, train_language_model
from riskstream.llm.license_scan import scan_licenses
from riskstream.llm.manifest import build_manifest, path_digest, path_root, row_digest
from riskstream.llm.mixing import interleave, tempered_weights
from riskstream.llm.near_join import join_similar
from riskstream.llm.neighbours import build_index, search_index
from riskstream.llm.repeated_phrases import remove_repeated
from riskstream.llm.resampling import resample
from riskstream.llm.sharding import row_bytes, shard_by_bytes
from riskstream.llm.token_counts import count_tokens
from riskstream.llm.token_table import read_token_table, with_checksum, write_token_table
from riskstream.session import run_folder
from riskstream.sources.tables import table_path

SHARDS = 40
END_OF_TEXT = 2


def read_corpus(spark: SparkSession, table_dir: str, name: str = "documents") -> DataFrame:
    return spark.read.parquet(table_path(table_dir, name))


def tokenizer_path(name: str) -> str:
    """A tokenizer file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def held_out() -> Column:
    """A fifth of the documents, chosen by id, that language models are not trained on."""
    return F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).cast("binary")) % 5 == 0


def document_shards(spark: SparkSession, table_dir: str) -> DataFrame:
    """Which of 40 shards of nearly equal bytes each document goes to, and its slot there."""
    rows = read_corpus(spark, table_dir).select(
        "doc_id", row_bytes().alias("size"), F.crc32(F.coalesce("text", F.lit("")).cast("binary")).alias("text_crc32"))
    return shard_by_bytes(rows, SHARDS, size=F.col("size")).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))


def benchmark_contamination(spark: SparkSession, table_dir: str) -> DataFrame:
    """How much of each document stands in benchmark items, and in which."""
    found = find_contamination(read_corpus(spark, table_dir), read_corpus(spark, table_dir, "benchmark"))
    return found.select(
        F.col("id").alias("doc_id"), "n_words", hit_words(F.col("hits")).alias("n_hit"),
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ",").cast("binary"), 256).alias("items_sha256"),
        is_contaminated(F.col("hits"), F.col("n_words")).alias("contaminated"),
        F.size("near_items").cast("long").alias("n_near_items"))


def document_languages(spark: SparkSession, table_dir: str) -> DataFrame:
    """The language of every document, by a model trained on four fifths of them."""
    documents = read_corpus(spark, table_dir)
    found = identify_languages(documents, train_language_model(documents.where(~held_out())))
    return found.withColumnRenamed("id", "doc_id").select("doc_id", held_out().alias("held_out"), "lang_pred", "score")


def document_token_counts(spark: SparkSession, table_dir: str) -> DataFrame:
    """Tokens of every document under the byte-level vocabulary."""
    return count_tokens(read_corpus(spark, table_dir), tokenizer_path("byte_bpe_50k.json")).withColumnRenamed("id", "doc_id")


def exact_duplicates(spark: SparkSession, table_dir: str) -> DataFrame:
    """Which document stays of those with the same text."""
    return mark_duplicates(read_corpus(spark, table_dir)).withColumnRenamed("id", "doc_id")


def similar_documents(spark: SparkSession, table_dir: str) -> DataFrame:
    """Near-duplicate classes of the documents and their number of links."""
    return join_similar(read_corpus(spark, table_dir)).select(F.col("id").alias("doc_id"), "class_id", "n_links")


def source_mix(spark: SparkSession, table_dir: str) -> DataFrame:
    """The order in which to read the documents so that every source gets its weight: larger ones more, but tempered."""
    documents = read_corpus(spark, table_dir)
    return interleave(documents.select("doc_id", "source"), tempered_weights(documents)).select("doc_id", "source", "mix_block", "mix_position")


def token_table_digest(spark: SparkSession, table_dir: str) -> DataFrame:
    """Write the corpus as token ids and read back each document's place and checksum."""
    path = f"{run_folder(spark, 'token-table')}/tokens"
    write_token_table(read_corpus(spark, table_dir), path, tokenizer_path("word_bpe_49k.json"), END_OF_TEXT)
    return with_checksum(read_token_table(spark, path)).withColumnRenamed("id", "doc_id")


def license_statements(spark: SparkSession, table_dir: str) -> DataFrame:
    """License statements in every document."""
    return scan_licenses(read_corpus(spark, table_dir)).withColumnRenamed("id", "doc_id")


def without_repeated_passages(spark: SparkSession, table_dir: str) -> DataFrame:
    """What is left of each document without passages that stand in an earlier one."""
    return remove_repeated(read_corpus(spark, table_dir)).select(
        F.col("id").alias("doc_id"), "n_words", "n_removed", F.sha2(F.col("text").cast("binary"), 256).alias("kept_sha256"))


def nearest_vectors(spark: SparkSession, table_dir: str) -> DataFrame:
    """The 20 nearest other vectors of every twentieth one."""
    vectors = read_corpus(spark, table_dir, "embeddings")
    found = search_index(build_index(vectors), vectors.where("vec_id % 20 = 0"), 20)
    return found.select("query_id", "rank", F.col("id").alias("vec_id"), "score")


def verified_manifest(spark: SparkSession, table_dir: str) -> DataFrame:
    """Digests and proofs of all documents, and whether a copy that lost line ends in half of them is detected."""
    columns = ["doc_id", "source", "lang", "n_chars", "text"]
    altered = F.when(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 2 == 0, F.replace("text", F.lit("\n"), F.lit(""))) \
        .otherwise(F.col("text"))
    copied = row_digest(*(altered if x == "text" else F.col(x) for x in columns))
    folded = build_manifest(read_corpus(spark, table_dir), columns, presented=copied) \
        .withColumn("folded_root", path_root(F.col("presented"), F.col("path")))
    return folded.select(F.col("id").alias("doc_id"), "leaf", "subroot", "root", path_digest(F.col("path")).alias("proof_sha256"),
                         "folded_root", (F.col("folded_root") == F.col("root")).alias("verified"))


def benchmark_like_documents(spark: SparkSession, table_dir: str) -> DataFrame:
    """A tenth of the documents of 20 words or more, drawn for their likeness to the benchmark."""
    return resample(read_corpus(spark, table_dir), read_corpus(spark, table_dir, "benchmark"), percent=10, seed=2024) \
        .withColumnRenamed("id", "doc_id")

"""From raw documents to training shards.

Documents without a recognisable language, near duplicates and documents full of
benchmark passages go; the rest are put in an order that gives every source its
weight, and cut into shards of equal size in that order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riskstream.llm.decontamination import drop_contaminated
from riskstream.llm.language_id import keep_identified, train_language_model
from riskstream.llm.mixing import interleave, tempered_weights
from riskstream.llm.near_join import drop_similar
from riskstream.llm.queries import SHARDS, read_corpus, tokenizer_path
from riskstream.llm.sharding import reading_order, shard_by_bytes
from riskstream.llm.token_counts import count_tokens
from riskstream.session import removing_copies, run_folder


def known_language(spark: SparkSession, documents: DataFrame, table_dir: str) -> DataFrame:
    """Documents in a language that the labelled ones teach."""
    return keep_identified(documents, train_language_model(documents))


def one_of_similar(spark: SparkSession, documents: DataFrame, table_dir: str) -> DataFrame:
    """One document of each near-duplicate class."""
    return drop_similar(documents)


def without_benchmarks(spark: SparkSession, documents: DataFrame, table_dir: str) -> DataFrame:
    """Documents of whose words less than a twentieth stand in benchmark passages."""
    return drop_contaminated(documents, read_corpus(spark, table_dir, "benchmark"))


def mixed_sources(spark: SparkSession, documents: DataFrame, table_dir: str) -> DataFrame:
    """The same documents, written in an order that gives every source its tempered weight as long as it lasts."""
    return interleave(documents, tempered_weights(documents), stored=True).orderBy("mix_position").select(documents.columns)


def training_shards(spark: SparkSession, documents: DataFrame, table_dir: str) -> DataFrame:
    """Shards of equal bytes that follow the order of the mix, so each has its shares too."""
    return shard_by_bytes(documents, SHARDS, order=reading_order(documents), stored=True)


STAGES = [
    ("language", known_language),
    ("near duplicates", one_of_similar),
    ("decontamination", without_benchmarks),
    ("mixing", mixed_sources),
    ("sharding", training_shards),
]


def run(spark: SparkSession, table_dir: str) -> DataFrame:
    """Apply all stages to the documents; each writes its result for the next one."""
    folder = run_folder(spark, "corpus-pipeline")
    documents = read_corpus(spark, table_dir)
    for number, (_, stage) in enumerate(STAGES):
        with removing_copies(spark):
            stage(spark, documents, table_dir).write.parquet(f"{folder}/{number}")
        documents = spark.read.parquet(f"{folder}/{number}")
    return documents


def token_budget(spark: SparkSession, table_dir: str) -> DataFrame:
    """Documents and tokens of each source and language that are left after all stages, with their share of all tokens."""
    left = run(spark, table_dir).select(F.struct("source", "lang").alias("kind"), "text")
    counted = (count_tokens(left, tokenizer_path("byte_bpe_50k.json"), id_column="kind")
               .groupBy("id.source", "id.lang").agg(F.count("*").alias("documents"), F.sum("n_tokens").alias("tokens")))
    # One row per source and language is left here.
    return counted.withColumn("share", F.try_divide("tokens", F.sum("tokens").over(Window.partitionBy(F.lit(0)))))

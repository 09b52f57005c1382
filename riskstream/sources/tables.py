"""Landed tables: declared schemas and readers.

Each table is a Parquet file or folder named ``<table>.parquet`` below a base
folder.  Readers declare the schema instead of inferring it, so a file with a
drifted schema fails at read time rather than deep inside a job, and the scan
only materialises the columns a plan asks for.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

# Landed Kafka topic: one row per stored message (clicks and payments alike).
MESSAGE_SCHEMA = T.StructType([
    T.StructField("kafka_partition", T.IntegerType()),
    T.StructField("kafka_offset", T.LongType()),
    T.StructField("broker_ts", T.TimestampType()),
    T.StructField("payload", T.StringType()),
])

PRODUCT_SCHEMA = T.StructType([
    T.StructField("product_id", T.IntegerType()),
    T.StructField("name", T.StringType()),
    T.StructField("category", T.StringType()),
    T.StructField("price", T.DoubleType()),
    T.StructField("risk_score", T.DoubleType()),
])

CATALOG_UPDATE_SCHEMA = T.StructType([
    T.StructField("update_id", T.LongType()),
    T.StructField("product_id", T.IntegerType()),
    T.StructField("name", T.StringType()),
    T.StructField("category", T.StringType()),
    T.StructField("price", T.DoubleType()),
    T.StructField("risk_score", T.DoubleType()),
    T.StructField("updated_at", T.TimestampType()),
])

USER_FEATURE_SCHEMA = T.StructType([
    T.StructField("user_id", T.StringType()),
    T.StructField("click_count", T.LongType()),
    T.StructField("ip_address", T.StringType()),
    T.StructField("is_blocked", T.LongType()),
    T.StructField("blocking_reason", T.StringType()),
    T.StructField("event_timestamp", T.TimestampType()),
])

ALERT_SCHEMA = T.StructType([
    T.StructField("transaction_id", T.StringType()),
    T.StructField("user_id", T.StringType()),
    T.StructField("amount", T.DoubleType()),
    T.StructField("product_name", T.StringType()),
    T.StructField("risk_score", T.DoubleType()),
    T.StructField("fraud_reason", T.StringType()),
    T.StructField("alert_timestamp", T.TimestampType()),
])

SCORE_REQUEST_SCHEMA = T.StructType([
    T.StructField("request_id", T.LongType()),
    T.StructField("requested_at", T.TimestampType()),
    T.StructField("user_input", T.StringType()),
])

ALERT_LOG_SCHEMA = T.StructType([
    T.StructField("list_pos", T.LongType()),
    T.StructField("line", T.StringType()),
])

SCHEMAS: dict[str, T.StructType] = {
    "click_messages": MESSAGE_SCHEMA,
    "payment_messages": MESSAGE_SCHEMA,
    "product_catalog": PRODUCT_SCHEMA,
    "catalog_updates": CATALOG_UPDATE_SCHEMA,
    "user_features": USER_FEATURE_SCHEMA,
    "alert_archive": ALERT_SCHEMA,
    "score_requests": SCORE_REQUEST_SCHEMA,
    "alert_log": ALERT_LOG_SCHEMA,
}


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one landed table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(base_dir, name))


MESSAGE_KEY = ["kafka_partition", "kafka_offset"]


def spread_scan(df: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """Spread a scan over every core when it has fewer input splits than cores.

    Parquet splits at row-group boundaries, so a landed topic written as one
    large row group is scanned (and its JSON parsed) by a single task.  A hash
    repartition on the message key then lets all cores parse; unlike a
    round-robin one it needs no sort to stay deterministic on retry, and it
    already clusters copies of a message for deduplication.  A large landed
    topic has many more splits than cores and is left untouched, so no
    shuffle is added where the scan is already parallel.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.isStreaming or df.rdd.getNumPartitions() >= cores:
        return df
    return df.repartition(cores, *(keys or MESSAGE_KEY))


# Finding the copies of a message sorts the messages of a task, at some 300 bytes each.
MESSAGES_PER_TASK = 500_000


def by_message(df: DataFrame, per_task: int = MESSAGES_PER_TASK) -> DataFrame:
    """Deal messages by their key over so many tasks that each gets about ``per_task``, whatever the topic's size.

    Landed files are compressed well, so one input split can hold millions of
    messages.  Copies of a message meet in one task, so removing them needs no
    further shuffle.  Counting reads no column.
    """
    tasks = max(df.sparkSession.sparkContext.defaultParallelism, math.ceil(df.count() / per_task))
    return df.repartition(tasks, *MESSAGE_KEY)


def read_click_messages(spark: SparkSession, base_dir: str) -> DataFrame:
    return by_message(read_table(spark, base_dir, "click_messages"))


def read_payment_messages(spark: SparkSession, base_dir: str) -> DataFrame:
    return spread_scan(read_table(spark, base_dir, "payment_messages"))


def read_products(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "product_catalog")


def read_catalog_updates(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "catalog_updates")


def read_user_features(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "user_features")


def read_alert_archive(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "alert_archive")


def read_score_requests(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "score_requests")


def read_alert_log(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "alert_log")

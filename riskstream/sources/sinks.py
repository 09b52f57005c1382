"""Sinks: canonical JSON messages, text topics and Parquet tables.

Writers never replace or delete what a folder holds.  Every run of a job publishes
its table as a new version, and readers take the newest complete one.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Non-finite doubles that Spark's JSON writer quotes; consumers of the topic
# read them as bare JSON numbers, as producers write them.
_NON_FINITE = ["NaN", "Infinity", "-Infinity"]


def canonical_json(fields: list[Column], doubles: tuple[str, ...] = ()) -> Column:
    """A JSON object with exactly these fields, in order, JSON null for nulls.

    Non-finite values of the fields named in ``doubles`` are written bare
    (``NaN``), not as quoted strings, so decoding the message again yields a number.
    """
    text = F.to_json(F.struct(*fields), {"ignoreNullFields": "false"})
    for name in doubles:
        # Quotes inside string values are escaped, so this can only be the key itself.
        text = F.regexp_replace(text, f'("{name}":)"({"|".join(_NON_FINITE)})"([,}}])', "$1$2$3")
    return text


def publish_text(messages: DataFrame, target: str, value_col: str = "value",
                 kafka_options: dict[str, str] | None = None) -> None:
    """Write messages as keyless UTF-8 text: a Kafka topic when options are given, else a folder.

    The Kafka connector is not part of a plain Spark install; pass
    ``kafka_options`` (``kafka.bootstrap.servers``, ``topic``) only where it is
    on the classpath.
    """
    values = messages.select(F.col(value_col).cast("string").alias("value"))
    if kafka_options:
        values.write.format("kafka").options(**kafka_options).save()
    else:
        values.write.text(target)


def publish_keyed(messages: DataFrame, target: str, value_col: str = "value",
                  kafka_options: dict[str, str] | None = None) -> DataFrame:
    """Publish messages once and return them with their source keys.

    The messages are written a single time as a new version of the table
    ``<target>/messages``; the keyless text is published from that version, to a
    new version of ``<target>/topic``, so the messages are computed once whatever
    reads them next.
    """
    written = publish_table(messages, f"{target}/messages")
    publish_text(written, version_path(f"{target}/topic"), value_col, kafka_options)
    return written


def version_path(table: str) -> str:
    """The folder for a new version of ``table``; the greatest version is the current one."""
    return f"{table}/version={time.time_ns()}"


def publish_table(df: DataFrame, table: str) -> DataFrame:
    """Write ``df`` as a new version of ``table`` and return it as stored.

    Readers see it through ``read_current`` once it is complete; earlier versions
    stay, so a reader that has begun with one can finish.
    """
    version = version_path(table)
    df.write.parquet(version)
    return df.sparkSession.read.schema(df.schema).parquet(version)


def mark_complete(spark: SparkSession, version: str) -> None:
    """Mark a version that consists of several folders, such as a model, as Spark marks the tables it has written."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{version}/_SUCCESS")
    path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).create(path).close()


def current_version(spark: SparkSession, table: str) -> str:
    """The folder of the newest complete version of ``table``: Spark marks a finished write with ``_SUCCESS``."""
    versions = sorted((x for x in child_names(spark, table) if x.startswith("version=")), reverse=True)
    for version in versions:
        if "_SUCCESS" in child_names(spark, f"{table}/{version}"):
            return f"{table}/{version}"
    raise FileNotFoundError(f"no complete version of {table}")


def read_current(spark: SparkSession, table: str) -> DataFrame:
    """The newest complete version of a table that ``publish_table`` writes."""
    return spark.read.parquet(current_version(spark, table))


def child_names(spark: SparkSession, folder: str) -> list[str]:
    """Names of the files and folders directly in ``folder``, on whatever store Spark reads; none if it is absent."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
    store = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return [x.getPath().getName() for x in store.listStatus(path)] if store.exists(path) else []


def append_load(df: DataFrame, table: str) -> DataFrame:
    """Append ``df`` to a table as its own ``load_id=<id>`` folder and return that load.

    Each load is a new folder, so an append never rewrites earlier loads and
    a load can be read back (or removed) on its own.
    """
    load = f"{table}/load_id={uuid.uuid4().hex}"
    df.write.mode("errorifexists").parquet(load)
    return df.sparkSession.read.schema(df.schema).parquet(load)


def ensure_table(spark: SparkSession, path: str, schema: T.StructType) -> None:
    """Create an empty Parquet table at ``path`` unless one is already there."""
    spark.createDataFrame([], schema).write.mode("ignore").parquet(path)

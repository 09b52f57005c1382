"""Streaming readers over landed tables (file streams) and the Kafka topics they mirror."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskstream.sources.tables import MESSAGE_SCHEMA, SCHEMAS, table_path


def _file_source(path: str) -> tuple[str, str | None]:
    """(folder, file-name filter): a file stream reads folders, so a single file is
    read through its folder with a name filter."""
    local = "://" not in path or path.startswith("file:")
    plain = path[len("file:"):] if path.startswith("file:") else path
    if local and os.path.isfile(plain):
        return os.path.dirname(plain), os.path.basename(plain)
    return path, None


def stream_table(spark: SparkSession, base_dir: str, name: str,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Read a landed table as a stream of new files, with its declared schema."""
    folder, name_filter = _file_source(table_path(base_dir, name))
    reader = spark.readStream.schema(SCHEMAS[name])
    if name_filter:
        reader = reader.option("pathGlobFilter", name_filter)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(folder)


def stream_topic(spark: SparkSession, options: dict[str, str]) -> DataFrame:
    """Read a Kafka topic in the landed-message layout (needs the Kafka connector).

    ``startingOffsets`` defaults to ``latest`` for the first start only; a
    restart resumes from the checkpoint, so messages sent while the job was
    down are not skipped.
    """
    opts = {"startingOffsets": "latest", **options}
    raw = spark.readStream.format("kafka").options(**opts).load()
    return raw.select(F.col("partition").cast("int").alias("kafka_partition"),
                      F.col("offset").alias("kafka_offset"),
                      F.col("timestamp").alias("broker_ts"),
                      F.col("value").cast("string").alias("payload")).select(
        *[f.name for f in MESSAGE_SCHEMA.fields])

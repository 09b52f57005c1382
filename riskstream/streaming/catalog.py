"""The product table: a catalog base plus edit loads, shared by batch loads and the live feed.

Layout below one folder:

* ``base``: the catalog the table started from, written only if absent;
* ``loads``: edits added by batch loads, one delta folder per load;
* ``feed``: edits landed by the catalog stream, one delta folder per micro-batch;
* ``current``: versions of the resolved table, written by ``publish_product_table``.

The resolved table applies every edit in (updated_at, update_id) order over
the base, which is the latest edit per product: re-adding the same edits
changes nothing, and edits arriving out of order still resolve correctly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from riskstream.operators import catalog as catalog_ops
from riskstream.sources import sinks, tables
from riskstream.streaming import tables as delta
from riskstream.streaming.schemas import PRODUCT_DELTA_SCHEMA


def _paths(table: str) -> dict[str, str]:
    return {name: f"{table}/{name}" for name in ("base", "loads", "feed", "current")}


def ensure_product_table(spark: SparkSession, table: str, seed: DataFrame | None = None) -> None:
    """Create the product table if it does not exist, from ``seed`` (else empty)."""
    base = _paths(table)["base"]
    if seed is None:
        spark.createDataFrame([], tables.PRODUCT_SCHEMA).write.mode("ignore").parquet(base)
    else:
        seed.select(*tables.PRODUCT_SCHEMA.fieldNames()).write.mode("ignore").parquet(base)


def _edits(df: DataFrame) -> DataFrame:
    return df.select(*PRODUCT_DELTA_SCHEMA.fieldNames())


def load_edits(spark: SparkSession, table: str, edits: DataFrame) -> int:
    """Add a batch of recorded edits as the next load; returns its load id."""
    loads = _paths(table)["loads"]
    last = delta.read_rows(spark, loads, PRODUCT_DELTA_SCHEMA).agg(
        F.max(delta.BATCH_COLUMN)).first()[0]
    load_id = 0 if last is None else int(last) + 1
    delta.write_batch(_edits(edits), loads, load_id)
    return load_id


def _base_and_edits(spark: SparkSession, table: str) -> tuple[DataFrame, DataFrame]:
    paths = _paths(table)
    base = spark.read.schema(tables.PRODUCT_SCHEMA).parquet(paths["base"])
    edits = (delta.read_rows(spark, paths["loads"], PRODUCT_DELTA_SCHEMA)
             .unionByName(delta.read_rows(spark, paths["feed"], PRODUCT_DELTA_SCHEMA))
             .drop(delta.BATCH_COLUMN))
    return base, edits


def read_product_table(spark: SparkSession, table: str) -> DataFrame:
    """The product table as it stands now: the base with every edit applied."""
    return catalog_ops.upsert_products(*_base_and_edits(spark, table))


def read_product_versions(spark: SparkSession, table: str) -> DataFrame:
    """Every version of each product with the time from which it counts."""
    return catalog_ops.catalog_versions(*_base_and_edits(spark, table))


def publish_product_table(spark: SparkSession, table: str) -> DataFrame:
    """Write the resolved table as a new version below ``current`` and return it as written."""
    return sinks.publish_table(read_product_table(spark, table), _paths(table)["current"])


def start_catalog_feed(updates: DataFrame, table: str, checkpoint: str,
                       trigger: dict | None = None) -> StreamingQuery:
    """Land catalog edits as they arrive, so the next payment batch's lookup sees them."""
    feed = _paths(table)["feed"]

    def land(batch: DataFrame, batch_id: int) -> None:
        if delta.time_to_compact(batch_id):
            delta.compact_log(batch.sparkSession, feed, PRODUCT_DELTA_SCHEMA)
        delta.write_batch(_edits(batch), feed, batch_id)

    writer = (updates.writeStream.outputMode("append").foreachBatch(land)
              .option("checkpointLocation", checkpoint))
    return delta.start(writer, updates.sparkSession, trigger, None)


def product_version_loader(table: str):
    """A loader for the fraud alert stream that reads the product versions per micro-batch."""
    return lambda session: read_product_versions(session, table)

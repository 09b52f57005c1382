"""Fraud alert stream: landed payments to alerts upserted by transaction id.

Each micro-batch decodes its messages, sets invalid ones aside, looks the
products up in the catalog as it stands when the batch runs (the catalog is
reread per batch, so edits reach later payments and earlier alerts stay as
they were), and writes the batch's alerts as a delta keyed by transaction id.
The alert table is the stored base plus every delta: per id the alert of the
latest payment (broker_ts, partition, offset) wins, and ``alert_timestamp``
is the base's when the id was stored before, else the time it was first
stored by a batch.
"""

from __future__ import annotations

from typing import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from riskstream.operators import payments as payment_ops
from riskstream.operators import quality
from riskstream.sources import messages, sinks, tables
from riskstream.streaming import tables as delta
from riskstream.streaming.schemas import ALERT_DELTA_SCHEMA, QUALITY_REPORT_SCHEMA

ProductLoader = Callable[[SparkSession], DataFrame]
# The alerts of valid payments, given what the loader returns.
AlertFinder = Callable[[DataFrame, DataFrame], DataFrame]


def alert_table_paths(table: str) -> dict[str, str]:
    return {"base": f"{table}/base", "quarantine": f"{table}/quarantine", "table": table}


def ensure_alert_table(spark: SparkSession, table: str, seed: DataFrame | None = None) -> None:
    """Create the alert table if it does not exist, seeded with stored alerts when given."""
    base = alert_table_paths(table)["base"]
    if seed is None:
        sinks.ensure_table(spark, base, tables.ALERT_SCHEMA)
    else:
        seed.select(*tables.ALERT_SCHEMA.fieldNames()).write.mode("ignore").parquet(base)


def alert_batch(batch: DataFrame, products: DataFrame, batch_id: int, table: str,
                stored_at: Column | None = None,
                find_alerts: AlertFinder = payment_ops.payment_alerts_with_order) -> None:
    """Process one micro-batch of landed payment messages.

    ``stored_at`` is the time at which an alert counts as stored, by default that of the batch.
    """
    paths = alert_table_paths(table)
    # The decoded batch is persisted, so the validity filters below stay above
    # the spreading exchange and every payload is decoded once, in parallel.
    decoded = messages.decode_payments(tables.spread_scan(batch)).persist()
    delta.write_batch(messages.invalid_messages(decoded), paths["quarantine"], batch_id)
    valid = decoded.where(F.col("reason").isNull())
    alerts = find_alerts(valid, products)
    stamped = (alerts.where(F.col("transaction_id").isNotNull())
               .withColumn("stored_at", F.current_timestamp() if stored_at is None else stored_at)
               .withColumn(delta.BATCH_COLUMN, F.lit(batch_id)))
    delta.write_batch(_fold_alerts(stamped).select(*ALERT_DELTA_SCHEMA.fieldNames()), table, batch_id)
    decoded.unpersist()


def start_fraud_alerts(payments: DataFrame, load_products: ProductLoader, table: str,
                       checkpoint: str, trigger: dict | None = None, stored_at: Column | None = None,
                       compact_every: int = delta.COMPACT_EVERY,
                       find_alerts: AlertFinder = payment_ops.payment_alerts_with_order) -> StreamingQuery:
    """Start the alert stream; the returned query exposes ``id`` and ``stop()``.

    Every ``compact_every`` micro-batches the alerts of earlier ones are folded.
    With ``payment_alerts_by_version`` and a loader of product versions, an edit
    counts from its own time, wherever batches are cut.
    """
    def run(batch: DataFrame, batch_id: int) -> None:
        if delta.time_to_compact(batch_id, compact_every):
            compact_alert_table(batch.sparkSession, table)
        alert_batch(batch, load_products(batch.sparkSession), batch_id, table, stored_at, find_alerts)

    writer = (payments.writeStream.outputMode("append").foreachBatch(run)
              .option("checkpointLocation", checkpoint))
    return writer.trigger(**(trigger or {"availableNow": True})).start()


def read_alert_table(spark: SparkSession, table: str) -> DataFrame:
    """The alert table: stored base upserted with the latest alert per id from every batch."""
    paths = alert_table_paths(table)
    base = spark.read.schema(tables.ALERT_SCHEMA).parquet(paths["base"])
    rows = delta.read_rows(spark, table, ALERT_DELTA_SCHEMA)
    incoming = _fold_alerts(rows).withColumnRenamed("stored_at", "first_stored")
    return _upsert_with_first_stored(base, incoming)


def _fold_alerts(rows: DataFrame) -> DataFrame:
    """Per transaction id: the alert of the latest payment, first time stored, last batch."""
    order = F.struct("broker_ts", "kafka_partition", "kafka_offset")
    payload = F.struct(*payment_ops.ALERT_COLUMNS[1:], "broker_ts", "kafka_partition",
                       "kafka_offset")
    return (rows.groupBy("transaction_id")
            .agg(F.max_by(payload, order).alias("a"), F.min("stored_at").alias("stored_at"),
                 F.max(delta.BATCH_COLUMN).alias(delta.BATCH_COLUMN))
            .select("transaction_id", "a.*", "stored_at", delta.BATCH_COLUMN))


def compact_alert_table(spark: SparkSession, table: str) -> None:
    """Fold the alert table's batches up to the latest one, for cheaper reads."""
    delta.compact(spark, table, ALERT_DELTA_SCHEMA, _fold_alerts)


def _upsert_with_first_stored(base: DataFrame, incoming: DataFrame) -> DataFrame:
    s = base.withColumn("_stored", F.lit(True)).alias("s")
    i = incoming.withColumn("_incoming", F.lit(True)).alias("i")
    joined = s.join(i, "transaction_id", "full_outer")
    has_new = F.col("i._incoming").isNotNull()
    cols = [F.col("transaction_id")]
    for c in payment_ops.ALERT_COLUMNS[1:]:
        cols.append(F.when(has_new, F.col(f"i.{c}")).otherwise(F.col(f"s.{c}")).alias(c))
    cols.append(F.when(F.col("s._stored").isNotNull(), F.col("s.alert_timestamp"))
                .otherwise(F.col("i.first_stored")).alias("alert_timestamp"))
    return joined.select(*cols)


def catalog_loader(spark: SparkSession, catalog_path: str) -> ProductLoader:
    """Load a plain catalog table as it stands when each micro-batch runs."""
    def load(session: SparkSession) -> DataFrame:
        return session.read.schema(tables.PRODUCT_SCHEMA).parquet(catalog_path)
    return load


def start_payment_quality(payments: DataFrame, load_products: ProductLoader, reports: str, checkpoint: str,
                          trigger: dict | None = None) -> StreamingQuery:
    """One quality report per micro-batch of payments; a replayed batch replaces its report."""
    def report(batch: DataFrame, batch_id: int) -> None:
        if delta.time_to_compact(batch_id):
            delta.compact_log(batch.sparkSession, reports, QUALITY_REPORT_SCHEMA)
        valid = messages.valid_payments(tables.spread_scan(batch))
        delta.write_batch(quality.validate_payments(valid, load_products(batch.sparkSession)), reports, batch_id)

    writer = (payments.writeStream.outputMode("append").foreachBatch(report)
              .option("checkpointLocation", checkpoint))
    return writer.trigger(**(trigger or {"availableNow": True})).start()


def read_payment_quality(spark: SparkSession, reports: str) -> DataFrame:
    """Every payment report row written, with its batch id."""
    return delta.read_rows(spark, reports, QUALITY_REPORT_SCHEMA)

"""Feature snapshot stream: keep each user's latest features current as rows arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from riskstream.operators import features as feature_ops
from riskstream.streaming import tables as delta
from riskstream.streaming.schemas import FEATURE_SNAPSHOT_SCHEMA


def start_feature_snapshot(feature_rows: DataFrame, snapshot: str, checkpoint: str,
                           trigger: dict | None = None) -> StreamingQuery:
    """Upsert each batch's latest row per user into the snapshot table.

    The snapshot's reader keeps the best row per user across batches by the
    feature order itself (event time, then the feature values), never by
    arrival, so a row arriving after a later one does not replace it and the
    result does not depend on how rows split into batches.
    """
    def upsert(batch: DataFrame, batch_id: int) -> None:
        if delta.time_to_compact(batch_id):
            compact_snapshot(batch.sparkSession, snapshot)
        delta.write_batch(feature_ops.latest_features(batch), snapshot, batch_id)

    writer = (feature_rows.writeStream.outputMode("append").foreachBatch(upsert)
              .option("checkpointLocation", checkpoint))
    return writer.trigger(**(trigger or {"availableNow": True})).start()


def read_snapshot(spark: SparkSession, snapshot: str) -> DataFrame:
    """The online snapshot: best feature row per user over every batch written."""
    rows = delta.read_rows(spark, snapshot, FEATURE_SNAPSHOT_SCHEMA).drop(delta.BATCH_COLUMN)
    return feature_ops.latest_features(rows)


def _best_rows(rows: DataFrame) -> DataFrame:
    best = feature_ops.latest_features(rows.drop(delta.BATCH_COLUMN))
    last = rows.groupBy("user_id").agg(F.max(delta.BATCH_COLUMN).alias(delta.BATCH_COLUMN))
    return best.join(last, "user_id")


def compact_snapshot(spark: SparkSession, snapshot: str) -> None:
    """Fold the snapshot's batches up to the latest one, for cheaper reads."""
    delta.compact(spark, snapshot, FEATURE_SNAPSHOT_SCHEMA, _best_rows)

"""Transaction scoring stream: score requests as they arrive.

Each micro-batch of requests is scored against the live click counters
(maintained by the live feed stream) and the online feature snapshot
(maintained by the feature snapshot stream), both read as they stand when the
batch runs: the live count first, the stored count as the fallback (0 reads as
no activity).  Decisions are written per batch id, keyed by request_id.
"""

from __future__ import annotations

from typing import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from riskstream.functions import rules
from riskstream.operators import features as feature_ops
from riskstream.operators.scoring import SOURCE_LIVE, SOURCE_STORED
from riskstream.streaming import tables as delta
from riskstream.streaming.schemas import DECISION_SCHEMA

TableLoader = Callable[[SparkSession], DataFrame]


def score_batch(requests: DataFrame, counters: DataFrame, snapshot: DataFrame) -> DataFrame:
    """Decisions for cleaned requests against current counters and snapshot.

    Both tables are first restricted to the users of this batch with a
    left-semi join, which the optimizer pushes below their per-user
    aggregation: a micro-batch reduces only the rows of the users it scores.
    """
    users = requests.select("user_id").distinct()
    live = (counters.join(users, "user_id", "left_semi")
            .select("user_id", F.col("click_count").alias("live_count")))
    stored = (snapshot.join(users, "user_id", "left_semi")
              .select("user_id", F.col("click_count").alias("_stored")))
    joined = requests.join(live, "user_id", "left").join(stored, "user_id", "left")
    stored_count = F.when(F.col("_stored") != 0, F.col("_stored"))
    count = F.coalesce(F.col("live_count"), stored_count)
    return joined.select(
        "request_id", "user_id", "requested_at", "live_count",
        stored_count.alias("stored_count"), count.alias("click_count"),
        F.when(F.col("live_count").isNotNull(), F.lit(SOURCE_LIVE))
         .when(stored_count.isNotNull(), F.lit(SOURCE_STORED)).alias("source"),
        rules.transaction_decision(count).alias("decision"))


def start_transaction_scoring(requests: DataFrame, load_counters: TableLoader,
                              load_snapshot: TableLoader, decisions: str, checkpoint: str,
                              trigger: dict | None = None) -> StreamingQuery:
    def run(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        if delta.time_to_compact(batch_id):
            compact_decisions(session, decisions)
        cleaned = feature_ops.clean_requests(batch)
        scored = score_batch(cleaned, load_counters(session), load_snapshot(session))
        delta.write_batch(scored.select(*DECISION_SCHEMA.fieldNames()), decisions, batch_id)

    writer = (requests.writeStream.outputMode("append").foreachBatch(run)
              .option("checkpointLocation", checkpoint))
    return writer.trigger(**(trigger or {"availableNow": True})).start()


def read_decisions(spark: SparkSession, decisions: str) -> DataFrame:
    """Latest decision per request_id."""
    rows = delta.read_rows(spark, decisions, DECISION_SCHEMA)
    return _latest_decisions(rows).drop(delta.BATCH_COLUMN)


def _latest_decisions(rows: DataFrame) -> DataFrame:
    return delta.latest_per_key(rows, ["request_id"], [delta.BATCH_COLUMN])


def compact_decisions(spark: SparkSession, decisions: str) -> None:
    """Fold the decision table up to its latest micro-batch."""
    delta.compact(spark, decisions, DECISION_SCHEMA, _latest_decisions)

"""Alert summary stream: per-user alert counts kept current while the alert list grows.

The stream counts parsed alerts per user in update mode, so each refresh
emits only the users whose count changed.  Those rows are written as a
delta of the per-user table (complete when read: latest count per user), and
the dashboard figures are updated from them: alert counts only grow, so

* total alerts grow by the sum of (new - old) counts of the changed users,
* distinct users grow by the changed users that had no count before,
* the top suspect is the best of the changed users and the previous top
  (an unchanged user cannot overtake it).

A refresh therefore writes and reads only the changed users, not the whole
table; each refresh's figures are stored under its batch id, and a replayed
batch recomputes the same figures from the batches before it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from riskstream.operators import alerts as alert_ops
from riskstream.streaming import tables as delta
from riskstream.streaming.schemas import ALERT_FIGURES_SCHEMA, USER_ALERTS_SCHEMA

REFRESH = {"processingTime": "2 seconds"}


def _before(rows: DataFrame, batch_id: int) -> DataFrame:
    return rows.where(F.col(delta.BATCH_COLUMN) < batch_id)


def refreshed_figures(changed: DataFrame, old_counts: DataFrame, previous) -> tuple:
    """New figures from the changed users' new counts, their old counts and the last figures.

    ``changed``: (user_id, alerts) after the refresh; ``old_counts``:
    (user_id, alerts) before it, for those users; ``previous``: the last
    figures row or None.  One aggregate over the changed users; the figures
    are a single row, finished from it and the previous row.
    """
    prev_user = previous["top_user"] if previous else None
    joined = changed.join(old_counts.withColumnRenamed("alerts", "_old"), "user_id", "left")
    best = F.min_by(F.struct("user_id", "alerts"), F.struct(-F.col("alerts"), F.col("user_id")))
    step = joined.agg(
        F.coalesce(F.sum(F.col("alerts") - F.coalesce(F.col("_old"), F.lit(0))), F.lit(0))
         .alias("added"),
        F.count_if(F.col("_old").isNull()).alias("new_users"),
        best.alias("top"),
        F.count_if(F.col("user_id") == F.lit(prev_user)).alias("prev_changed")).first()
    total = (previous["total_alerts"] if previous else 0) + step["added"]
    unique = (previous["unique_users"] if previous else 0) + step["new_users"]
    candidates = []
    if step["top"] is not None:
        candidates.append((step["top"]["user_id"], step["top"]["alerts"]))
    if prev_user is not None and not step["prev_changed"]:
        candidates.append((prev_user, previous["top_alerts"]))
    if not candidates:
        return (total, unique, None, None, None)
    user, alerts = min(candidates, key=lambda c: (-c[1], c[0]))
    return (total, unique, user, alerts, f"{user} ({alerts}x)")


def start_alert_summary(alert_lines: DataFrame, per_user: str, figures: str, checkpoint: str,
                        trigger: dict | None = None,
                        partitions: int | None = None) -> StreamingQuery:
    """Count parsed alerts per user; on each refresh store the changed counts and the figures.

    The state store holds one count per user; the checkpoint carries the
    counts across restarts.
    """
    counts = alert_ops.alerts_per_user(alert_ops.parse_alert_lines(alert_lines))

    def refresh(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        if delta.time_to_compact(batch_id):
            compact_summary(session, per_user, figures)
        changed = batch.persist()
        users = changed.select("user_id")
        old_rows = _before(delta.read_rows(session, per_user, USER_ALERTS_SCHEMA), batch_id)
        old_counts = (delta.latest_per_key(old_rows.join(users, "user_id", "left_semi"),
                                           ["user_id"], [delta.BATCH_COLUMN])
                      .select("user_id", "alerts"))
        previous = (_before(delta.read_rows(session, figures, ALERT_FIGURES_SCHEMA), batch_id)
                    .orderBy(F.col(delta.BATCH_COLUMN).desc()).limit(1).first())
        row = refreshed_figures(changed, old_counts, previous)
        delta.write_batch(changed, per_user, batch_id)
        delta.write_batch(session.createDataFrame([row], ALERT_FIGURES_SCHEMA), figures, batch_id)
        changed.unpersist()

    writer = (counts.writeStream.outputMode("update").foreachBatch(refresh)
              .option("checkpointLocation", checkpoint))
    return delta.start(writer, alert_lines.sparkSession, trigger, partitions, REFRESH)


def read_per_user(spark: SparkSession, per_user: str) -> DataFrame:
    """The complete per-user table: each user's latest count."""
    rows = delta.read_rows(spark, per_user, USER_ALERTS_SCHEMA)
    return (delta.latest_per_key(rows, ["user_id"], [delta.BATCH_COLUMN])
            .select("user_id", "alerts"))


def read_figures(spark: SparkSession, figures: str) -> DataFrame:
    """The dashboard figures of the latest refresh."""
    rows = delta.read_rows(spark, figures, ALERT_FIGURES_SCHEMA)
    return (rows.orderBy(F.col(delta.BATCH_COLUMN).desc()).limit(1)
            .select(*ALERT_FIGURES_SCHEMA.fieldNames()))


def compact_summary(spark: SparkSession, per_user: str, figures: str) -> None:
    """Fold the refreshes before the latest one: each user's last count, and the last figures."""
    delta.compact(spark, per_user, USER_ALERTS_SCHEMA,
                  lambda rows: delta.latest_per_key(rows, ["user_id"], [delta.BATCH_COLUMN]))
    delta.compact(spark, figures, ALERT_FIGURES_SCHEMA,
                  lambda rows: rows.orderBy(F.col(delta.BATCH_COLUMN).desc()).limit(1))

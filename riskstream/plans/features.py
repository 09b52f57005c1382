"""Feature jobs: materialization, incremental refresh, lookups, profiles and training rows."""

from __future__ import annotations

import uuid
from datetime import datetime, timezone

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from riskstream.operators import clicks as click_ops
from riskstream.operators import features as feature_ops
from riskstream.operators.asof import asof_latest
from riskstream.operators.drift import feature_drift
from riskstream.plans.common import (CLEAN_REQUESTS_SQL, DECODED_CLICKS_SQL, DECODED_PAYMENTS_SQL,
                                     SNAPSHOT_SQL, clicks, payments, prepare, with_ctes)
from riskstream.session import run_folder
from riskstream.sources import sinks, tables

SNAPSHOT_SCHEMA = T.StructType([
    T.StructField("user_id", T.StringType()),
    T.StructField("click_count", T.LongType()),
    T.StructField("is_blocked", T.LongType()),
    T.StructField("blocking_reason", T.StringType()),
    T.StructField("event_timestamp", T.TimestampType()),
])


def history(spark: SparkSession, base_dir: str) -> DataFrame:
    prepare(spark)
    return tables.read_user_features(spark, base_dir)


def requests(spark: SparkSession, base_dir: str) -> DataFrame:
    prepare(spark)
    return feature_ops.clean_requests(tables.read_score_requests(spark, base_dir))


def feature_materialize(spark: SparkSession, base_dir: str, start: datetime | None = None,
                        end: datetime | None = None, target: str | None = None) -> DataFrame:
    """Each user's latest feature row in ``[start, end]``, published as the snapshot table.

    Each run writes a new version of ``target`` (a fresh folder below the checkpoint
    root when not given), which replaces the last one for readers of
    ``sinks.read_current``.  Returns the table as read back.
    """
    snapshot = feature_ops.latest_features(history(spark, base_dir), start=start, end=end)
    return sinks.publish_table(snapshot, target or run_folder(spark, "feature_snapshot"))


def refresh_snapshot(spark: SparkSession, hist: DataFrame, snapshot_path: str | None,
                     since: datetime | None, until: datetime, target: str,
                     start: datetime | None = None) -> None:
    """One incremental step: fold rows in ``(since, until]`` into the stored snapshot.

    The new snapshot, which may be empty, goes to ``target``.
    """
    if snapshot_path is None:
        snap = feature_ops.latest_features(hist, start=start, end=until)
    else:
        previous = spark.read.parquet(snapshot_path).select(*feature_ops.SNAPSHOT_COLUMNS)
        snap = feature_ops.fold_features(previous, hist, since, until)
    snap.write.parquet(target)


CUT_SCHEMA = T.StructType([T.StructField("step", T.IntegerType()),
                           T.StructField("materialized_until", T.TimestampType()),
                           T.StructField("snapshot", T.StringType())])


def record_cut_point(spark: SparkSession, target: str, step: int, until: datetime, snapshot: str) -> None:
    """Note that ``step`` is complete and its ``snapshot`` covers the history up to ``until``.

    Kept apart from the snapshot, which has no row to carry it when it is empty.
    """
    spark.createDataFrame([(step, until, snapshot)], CUT_SCHEMA).write.mode("append").parquet(f"{target}/cut_points")


def latest_step(spark: SparkSession, target: str) -> tuple[int, datetime, str] | None:
    """The newest complete step of an incremental snapshot folder, its cut point and its snapshot, if any."""
    try:
        last = (spark.read.schema(CUT_SCHEMA).parquet(f"{target}/cut_points")
                .orderBy(F.desc("step")).first())
    except AnalysisException as err:
        if err.getCondition() != "PATH_NOT_FOUND":
            raise
        return None
    return None if last is None else (last["step"], last["materialized_until"], last["snapshot"])


def feature_materialize_incremental(spark: SparkSession, base_dir: str,
                                    start: datetime | None = None,
                                    cut_points: list[datetime] | None = None,
                                    target: str | None = None) -> DataFrame:
    """Fold the history into the snapshot in steps; the end state equals one full run.

    Each step writes the snapshot to ``<target>/snapshots`` and then the cut
    point it covers to ``<target>/cut_points``.  When ``target`` already holds steps, the job resumes
    after the last recorded cut point and ignores cut points at or before it.
    Without explicit cut points the history's span is split into four steps
    ending at its latest event time.  Each step reads the stored snapshot of
    the previous one, so lineage never grows across steps.
    """
    hist = history(spark, base_dir)
    if cut_points is None:
        lo, hi = hist.agg(F.min("event_timestamp"), F.max("event_timestamp")).first()
        if hi is None:
            cut_points = []
        else:
            lo = start or lo
            cut_points = [lo + (hi - lo) * i / 4 for i in range(1, 4)] + [hi]
    target = target or run_folder(spark, "feature_snapshot_steps")
    step, since, snapshot = latest_step(spark, target) or (-1, None, None)
    for cut in cut_points:
        if since is not None and cut <= since:
            continue
        step += 1
        previous = snapshot and f"{target}/{snapshot}"
        # A step that was cut off leaves its folder behind and is done again in a new one.
        snapshot = f"snapshots/{step:05d}-{uuid.uuid4().hex}"
        refresh_snapshot(spark, hist, previous, since, cut, f"{target}/{snapshot}", start=start)
        record_cut_point(spark, target, step, cut, snapshot)
        since = cut
    if snapshot is None:
        return spark.createDataFrame([], SNAPSHOT_SCHEMA)
    return spark.read.parquet(f"{target}/{snapshot}").select(*feature_ops.SNAPSHOT_COLUMNS)


def feature_lookup(spark: SparkSession, base_dir: str) -> DataFrame:
    """Chosen features of each requested user from the whole-history snapshot."""
    snapshot = feature_ops.latest_features(history(spark, base_dir))
    reqs = requests(spark, base_dir).select("request_id", "user_id")
    return feature_ops.lookup_features(reqs, snapshot).select(
        "request_id", "user_id", *feature_ops.FEATURE_COLUMNS)


def profile_status(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every snapshot user classified as SUSPECT or HEALTHY, with the reason for suspects."""
    snapshot = feature_ops.latest_features(history(spark, base_dir))
    return feature_ops.with_profile_status(snapshot).select("user_id", "status", "reason")


def feature_refresh_job(spark: SparkSession, base_dir: str, start: datetime | None = None,
                        end: datetime | None = None, target: str | None = None) -> DataFrame:
    """Keep the history file, materialize ``[start, end]``, publish the snapshot, profile requests.

    Steps, each failing the job on error: write the history folder only if
    it does not exist yet; declare the feature view; publish the snapshot
    keyed by user_id; look the requested users up and classify them.
    """
    target = target or run_folder(spark, "feature_refresh")
    view = feature_ops.USER_FRAUD_FEATURES
    hist = history(spark, base_dir)
    view.check(hist)
    feature_ops.register_view(spark, view, f"{target}/registry")
    history_path = f"{target}/history"
    hist.write.mode("ignore").parquet(history_path)
    stored = spark.read.schema(tables.USER_FEATURE_SCHEMA).parquet(history_path)
    snapshot = feature_ops.latest_features(stored, view, start=start, end=end)
    published = sinks.publish_table(snapshot, f"{target}/snapshot")
    reqs = requests(spark, base_dir).select("request_id", "user_id")
    profiled = feature_ops.with_profile_status(feature_ops.lookup_features(reqs, published, view))
    return profiled.select("request_id", "user_id", "click_count", "is_blocked",
                           "blocking_reason", "status", "reason")


# The feature source of alerted users: blocked, with the reason and click count of an alert.
ALERT_FEATURE_QUERY = f"""
SELECT user_id, {feature_ops.ALERT_CLICK_COUNT}L AS click_count, 1L AS is_blocked,
    fraud_reason AS blocking_reason, current_timestamp() AS event_timestamp
FROM {{alerts}} WHERE user_id IS NOT NULL"""


def alert_feature_refresh_job(spark: SparkSession, base_dir: str, target: str | None = None) -> DataFrame:
    """Feed the feature view from the stored payment alerts and profile the requested users.

    The snapshot, one row per alerted user, is published as a new version of ``target``
    (a fresh folder below the checkpoint root when not given) and the requests look it up there.
    """
    prepare(spark)
    source = feature_ops.feature_source(spark, ALERT_FEATURE_QUERY,
                                        alerts=tables.read_alert_archive(spark, base_dir))
    target = target or run_folder(spark, "alert_feature_snapshot")
    published = sinks.publish_table(feature_ops.latest_features(source), target)
    reqs = requests(spark, base_dir).select("request_id", "user_id")
    return feature_ops.with_profile_status(feature_ops.lookup_features(reqs, published)).select(
        "request_id", "user_id", *feature_ops.FEATURE_COLUMNS, "status", "reason")


def point_in_time_features(spark: SparkSession, base_dir: str) -> DataFrame:
    """Training rows: each request's features as they stood at request time, within one day."""
    reqs = requests(spark, base_dir).select("request_id", "user_id", "requested_at")
    return feature_ops.point_in_time_features(reqs, history(spark, base_dir), "requested_at")


# Feature rows from before this time train the model; requests from then on are served.
SERVED_FROM = datetime(2026, 3, 12, tzinfo=timezone.utc)


def feature_drift_job(spark: SparkSession, base_dir: str, cut: datetime = SERVED_FROM) -> DataFrame:
    """How far the features served to requests from ``cut`` on differ from those recorded before it."""
    recorded = history(spark, base_dir)
    asked = requests(spark, base_dir).where(F.col("requested_at") >= F.lit(cut)).select("request_id", "user_id", "requested_at")
    served = asof_latest(asked, recorded, by=["user_id"], left_time="requested_at", right_time="event_timestamp",
                         values=feature_ops.FEATURE_COLUMNS, match_time="feature_time")
    return feature_drift(recorded.where(F.col("event_timestamp") < F.lit(cut)), served, feature_ops.FEATURE_COLUMNS)


def bot_payment_training_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each payment labelled with the user's latest bot window ending in the day before it."""
    pays = payments(spark, base_dir).select("kafka_partition", "kafka_offset",
                                            "transaction_id", "user_id", "event_time",
                                            "amount")
    bots = (click_ops.bot_windows(clicks(spark, base_dir))
            .select("user_id", "window_end", F.col("click_count").alias("bot_click_count")))
    return asof_latest(pays, bots, by=["user_id"], left_time="event_time",
                       right_time="window_end", values=["bot_click_count"],
                       match_time="bot_window_end", ttl_seconds=24 * 3600).select(
        "kafka_partition", "kafka_offset", "transaction_id", "user_id", "event_time", "amount",
        "bot_window_end", "bot_click_count")



# Reference SQL (DuckDB) for the jobs above; see riskstream.plans.common.
FEATURE_MATERIALIZE_SQL = with_ctes(SNAPSHOT_SQL) + """
SELECT user_id, click_count, is_blocked, blocking_reason, event_timestamp FROM snapshot"""

FEATURE_MATERIALIZE_INCREMENTAL_SQL = FEATURE_MATERIALIZE_SQL

FEATURE_LOOKUP_SQL = with_ctes(SNAPSHOT_SQL, CLEAN_REQUESTS_SQL) + """
SELECT r.request_id, r.user_id, s.click_count, s.is_blocked, s.blocking_reason
FROM requests r LEFT JOIN snapshot s ON r.user_id = s.user_id"""

PROFILE_STATUS_CTE = """
profiled AS (
    SELECT *, CASE WHEN coalesce(is_blocked = 1, false) OR coalesce(click_count > 10, false)
                   THEN 'SUSPECT' ELSE 'HEALTHY' END AS status
    FROM snapshot
)"""

PROFILE_STATUS_SQL = with_ctes(SNAPSHOT_SQL, PROFILE_STATUS_CTE) + """
SELECT user_id, status,
    CASE WHEN status = 'SUSPECT' THEN
        CASE WHEN blocking_reason IS NULL OR blocking_reason = '' THEN 'Alerte Clics'
             ELSE blocking_reason END END AS reason
FROM profiled"""

FEATURE_REFRESH_JOB_SQL = with_ctes(SNAPSHOT_SQL, CLEAN_REQUESTS_SQL) + """,
looked_up AS (
    SELECT r.request_id, r.user_id, s.click_count, s.is_blocked, s.blocking_reason,
        CASE WHEN coalesce(s.is_blocked = 1, false) OR coalesce(s.click_count > 10, false)
             THEN 'SUSPECT' ELSE 'HEALTHY' END AS status
    FROM requests r LEFT JOIN snapshot s ON r.user_id = s.user_id
)
SELECT *, CASE WHEN status = 'SUSPECT' THEN
        CASE WHEN blocking_reason IS NULL OR blocking_reason = '' THEN 'Alerte Clics'
             ELSE blocking_reason END END AS reason
FROM looked_up"""

POINT_IN_TIME_FEATURES_SQL = with_ctes(CLEAN_REQUESTS_SQL) + """,
candidates AS (
    SELECT r.request_id, f.click_count, f.is_blocked, f.blocking_reason, f.event_timestamp,
        row_number() OVER (PARTITION BY r.request_id ORDER BY f.event_timestamp DESC,
            f.click_count DESC NULLS LAST, f.is_blocked DESC NULLS LAST,
            f.blocking_reason DESC NULLS LAST) AS rn
    FROM requests r JOIN user_features f ON f.user_id = r.user_id
     AND f.event_timestamp BETWEEN r.requested_at - INTERVAL 1 DAY AND r.requested_at
)
SELECT r.request_id, r.user_id, r.requested_at, c.click_count, c.is_blocked, c.blocking_reason,
    c.event_timestamp AS feature_time
FROM requests r LEFT JOIN (SELECT * FROM candidates WHERE rn = 1) c USING (request_id)"""

BOT_PAYMENT_TRAINING_ROWS_SQL = with_ctes(DECODED_CLICKS_SQL, DECODED_PAYMENTS_SQL) + """,
candidates AS (
    SELECT p.kafka_partition, p.kafka_offset, b.window_end, b.click_count,
        row_number() OVER (PARTITION BY p.kafka_partition, p.kafka_offset
                           ORDER BY b.window_end DESC) AS rn
    FROM valid_payments p JOIN bot_windows b ON b.user_id = p.user_id
     AND b.window_end BETWEEN p.event_time - INTERVAL 1 DAY AND p.event_time
)
SELECT p.kafka_partition, p.kafka_offset, p.transaction_id, p.user_id, p.event_time, p.amount,
    c.window_end AS bot_window_end, c.click_count AS bot_click_count
FROM valid_payments p LEFT JOIN (SELECT * FROM candidates WHERE rn = 1) c
  ON p.kafka_partition = c.kafka_partition AND p.kafka_offset = c.kafka_offset"""

ALERT_FEATURE_REFRESH_JOB_SQL = with_ctes(CLEAN_REQUESTS_SQL) + """,
alerted AS (
    SELECT user_id, max(fraud_reason) AS blocking_reason
    FROM alert_archive WHERE user_id IS NOT NULL GROUP BY user_id
)
SELECT r.request_id, r.user_id, CASE WHEN a.user_id IS NOT NULL THEN 12 END AS click_count,
    CASE WHEN a.user_id IS NOT NULL THEN 1 END AS is_blocked, a.blocking_reason,
    CASE WHEN a.user_id IS NOT NULL THEN 'SUSPECT' ELSE 'HEALTHY' END AS status,
    CASE WHEN a.user_id IS NOT NULL THEN coalesce(nullif(a.blocking_reason, ''), 'Alerte Clics') END AS reason
FROM requests r LEFT JOIN alerted a ON a.user_id = r.user_id"""

FEATURE_DRIFT_JOB_SQL = with_ctes(CLEAN_REQUESTS_SQL) + """,
candidates AS (
    SELECT r.request_id, f.click_count, f.is_blocked, f.blocking_reason,
        row_number() OVER (PARTITION BY r.request_id ORDER BY f.event_timestamp DESC NULLS LAST,
            f.click_count DESC NULLS LAST, f.is_blocked DESC NULLS LAST, f.blocking_reason DESC NULLS LAST) AS rn
    FROM requests r LEFT JOIN user_features f ON f.user_id = r.user_id AND f.event_timestamp <= r.requested_at
    WHERE r.requested_at >= TIMESTAMP '2026-03-12 00:00:00'
),
cells AS (
    SELECT 'training' AS side, unnest([{'feature': 'click_count', 'v': click_count::VARCHAR},
        {'feature': 'is_blocked', 'v': is_blocked::VARCHAR}, {'feature': 'blocking_reason', 'v': blocking_reason}]) AS cell
    FROM user_features WHERE event_timestamp < TIMESTAMP '2026-03-12 00:00:00'
    UNION ALL
    SELECT 'served', unnest([{'feature': 'click_count', 'v': click_count::VARCHAR},
        {'feature': 'is_blocked', 'v': is_blocked::VARCHAR}, {'feature': 'blocking_reason', 'v': blocking_reason}])
    FROM candidates WHERE rn = 1
),
counts AS (
    SELECT cell.feature AS feature, cell.v AS v, count(*) FILTER (WHERE side = 'training') AS t,
        count(*) FILTER (WHERE side = 'served') AS s
    FROM cells GROUP BY ALL
),
totals AS (
    SELECT feature, sum(t)::BIGINT AS training_rows, coalesce(sum(t) FILTER (WHERE v IS NULL), 0)::BIGINT AS training_nulls,
        sum(s)::BIGINT AS served_rows, coalesce(sum(s) FILTER (WHERE v IS NULL), 0)::BIGINT AS served_nulls
    FROM counts GROUP BY feature
)
SELECT totals.*, (SELECT sum(abs(c.t / training_rows - c.s / served_rows)) / 2 FROM counts c WHERE c.feature = totals.feature) AS drift
FROM totals"""

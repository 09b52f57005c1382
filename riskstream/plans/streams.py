"""Named stream jobs: run a stream over a landed table folder and return its final table.

Each job starts its stream under a fresh folder below the checkpoint root,
processes everything available (``availableNow``, or all available data under
the job's own refresh trigger), stops, and reads back the table the stream
maintains.  In production the same ``start_*`` functions run with a
long-lived trigger and are stopped through the returned ``StreamingQuery``.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskstream.operators import payments as payment_ops
from riskstream.operators import quality
from riskstream.plans.common import DECODED_CLICKS_SQL, DECODED_PAYMENTS_SQL, prepare, with_ctes
from riskstream.session import run_folder
from riskstream.sources import messages, tables
from riskstream.streaming import activity
from riskstream.streaming import alerts as alert_stream
from riskstream.streaming import catalog as catalog_stream
from riskstream.streaming import clicks as click_stream
from riskstream.streaming import features as feature_stream
from riskstream.streaming import payments as payment_stream
from riskstream.streaming import scoring as scoring_stream
from riskstream.streaming.schemas import WINDOW_COUNT_SCHEMA
from riskstream.streaming.sources import stream_table


# Landed click files taken per micro-batch: bounds the work and the new state of each.
FILES_PER_BATCH = 16


def _state_partitions(spark: SparkSession) -> int:
    """State partitions for a run over one table folder: one per core."""
    return spark.sparkContext.defaultParallelism


def _finish(query) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def bot_detection_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every bot window the continuous detector emits over the landed click topic."""
    prepare(spark)
    folder = run_folder(spark, "bot_detection")
    q = click_stream.start_bot_detection(stream_table(spark, base_dir, "click_messages", FILES_PER_BATCH),
                                         f"{folder}/bots", f"{folder}/checkpoint",
                                         partitions=_state_partitions(spark))
    _finish(q)
    return spark.read.schema(WINDOW_COUNT_SCHEMA).parquet(f"{folder}/bots")


def live_feed_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    """The live click counter table after the click topic has been streamed."""
    prepare(spark)
    folder = run_folder(spark, "live_feed")
    q = click_stream.start_live_feed(stream_table(spark, base_dir, "click_messages", FILES_PER_BATCH),
                                     f"{folder}/counters", f"{folder}/alert_log",
                                     f"{folder}/checkpoint", partitions=_state_partitions(spark))
    _finish(q)
    return click_stream.read_counters(spark, f"{folder}/counters")


def burst_payment_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    """Payments made within ten seconds of more than ten clicks of their user, after both topics have been streamed."""
    prepare(spark)
    folder = run_folder(spark, "burst_payments")
    _finish(activity.start_burst_payments(
        stream_table(spark, base_dir, "payment_messages", FILES_PER_BATCH), stream_table(spark, base_dir, "click_messages", FILES_PER_BATCH),
        f"{folder}/caught", f"{folder}/checkpoint"))
    return activity.read_burst_payments(spark, f"{folder}/caught")


def visit_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every user's visits, from clicks and payments that are streamed side by side."""
    prepare(spark)
    folder = run_folder(spark, "visits")
    topics = {"clicks": activity.timely_clicks(stream_table(spark, base_dir, "click_messages", FILES_PER_BATCH)),
              "payments": activity.timely_payments(stream_table(spark, base_dir, "payment_messages", FILES_PER_BATCH))}
    running = [activity.start_visit_parts(rows, f"{folder}/{name}", f"{folder}/{name}_checkpoint", partitions=_state_partitions(spark))
               for name, rows in topics.items()]
    for query in running:
        _finish(query)
    return activity.read_visits(spark, *(f"{folder}/{name}" for name in topics))


def click_quality_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every per-batch quality report written while streaming the click topic."""
    prepare(spark)
    folder = run_folder(spark, "click_quality")
    q = click_stream.start_click_quality(stream_table(spark, base_dir, "click_messages", FILES_PER_BATCH),
                                         f"{folder}/reports", f"{folder}/checkpoint",
                                         partitions=_state_partitions(spark))
    _finish(q)
    return click_stream.read_quality_reports(spark, f"{folder}/reports")


def alert_summary_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    """The per-user alert table after the alert list has been streamed."""
    prepare(spark)
    folder = run_folder(spark, "alert_summary")
    q = alert_stream.start_alert_summary(stream_table(spark, base_dir, "alert_log"),
                                         f"{folder}/per_user", f"{folder}/figures",
                                         f"{folder}/checkpoint", partitions=_state_partitions(spark))
    q.processAllAvailable()
    q.stop()
    return alert_stream.read_per_user(spark, f"{folder}/per_user")


def feature_snapshot_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    """The online feature snapshot after the feature history has been streamed."""
    prepare(spark)
    folder = run_folder(spark, "feature_snapshot_stream")
    q = feature_stream.start_feature_snapshot(stream_table(spark, base_dir, "user_features"),
                                              f"{folder}/snapshot", f"{folder}/checkpoint")
    _finish(q)
    return feature_stream.read_snapshot(spark, f"{folder}/snapshot")


def _alert_stream(spark: SparkSession, base_dir: str, folder: str, loader) -> DataFrame:
    table = f"{folder}/alerts"
    payment_stream.ensure_alert_table(spark, table,
                                      seed=tables.read_alert_archive(spark, base_dir))
    q = payment_stream.start_fraud_alerts(stream_table(spark, base_dir, "payment_messages"),
                                          loader, table, f"{folder}/checkpoint")
    _finish(q)
    return payment_stream.read_alert_table(spark, table)


def fraud_alert_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    """The alert table after the payment topic has been streamed into the stored alerts."""
    prepare(spark)
    loader = payment_stream.catalog_loader(spark, tables.table_path(base_dir, "product_catalog"))
    return _alert_stream(spark, base_dir, run_folder(spark, "fraud_alerts"), loader)


def _periods(messages: DataFrame, count: int) -> list[datetime]:
    """``count`` + 1 bounds that cut the topic's broker time into equal periods; none without messages."""
    first, last = messages.agg(F.min("broker_ts"), F.max("broker_ts")).first()
    if first is None:
        return []
    return [first + (last - first) * i / count for i in range(count)] + [last + timedelta(microseconds=1)]


def _between(time: str, start: datetime | None, end: datetime | None) -> Column:
    """``time`` in ``[start, end)``; a bound that is None does not bind."""
    after = F.lit(True) if start is None else F.col(time) >= F.lit(start)
    return after if end is None else after & (F.col(time) < F.lit(end))


def _land(rows: DataFrame, base_dir: str, name: str) -> DataFrame:
    """Append rows to a landed table; returns the table as a stream."""
    rows.write.mode("append").parquet(tables.table_path(base_dir, name))
    return stream_table(rows.sparkSession, base_dir, name)


def fraud_alert_stream_live_catalog(spark: SparkSession, base_dir: str, periods: int = 2) -> DataFrame:
    """The alert table when catalog edits stream into the product table between the payments.

    Payments and edits are replayed period by period, the edits of a period first.
    Each payment is looked up in the product version in effect at its broker time,
    so an edit changes all later alerts and no earlier ones, however few periods there are.
    """
    prepare(spark)
    folder = run_folder(spark, "fraud_alerts_live_catalog")
    landed, products, alerts = f"{folder}/landed", f"{folder}/products", f"{folder}/alerts"
    catalog_stream.ensure_product_table(spark, products, seed=tables.read_products(spark, base_dir))
    payment_stream.ensure_alert_table(spark, alerts, seed=tables.read_alert_archive(spark, base_dir))
    topic = tables.read_table(spark, base_dir, "payment_messages")
    edits = tables.read_catalog_updates(spark, base_dir)
    loader = catalog_stream.product_version_loader(products)
    bounds = _periods(topic, periods)
    for before, start, end in zip([None, *bounds[1:]], bounds, bounds[1:]):
        arrived = _land(edits.where(_between("updated_at", before, end)), landed, "catalog_updates")
        _finish(catalog_stream.start_catalog_feed(arrived, products, f"{folder}/catalog_checkpoint"))
        paid = _land(topic.where(_between("broker_ts", start, end)), landed, "payment_messages")
        _finish(payment_stream.start_fraud_alerts(paid, loader, alerts, f"{folder}/checkpoint",
                                                  find_alerts=payment_ops.payment_alerts_by_version))
    return payment_stream.read_alert_table(spark, alerts)


def alert_table_compaction(spark: SparkSession, base_dir: str, periods: int = 4,
                           compact_every: int = 2) -> DataFrame:
    """The alert table after a stream that folds its earlier batches while it runs.

    Payments are replayed period by period, one micro-batch each, and alerts count
    as stored at their payment's broker time.  Readers see the same table
    wherever batches are cut and however often they are folded.
    """
    prepare(spark)
    folder = run_folder(spark, "alert_table_compaction")
    alerts = f"{folder}/alerts"
    payment_stream.ensure_alert_table(spark, alerts, seed=tables.read_alert_archive(spark, base_dir))
    loader = payment_stream.catalog_loader(spark, tables.table_path(base_dir, "product_catalog"))
    topic = tables.read_table(spark, base_dir, "payment_messages")
    bounds = _periods(topic, periods)
    for start, end in zip(bounds, bounds[1:]):
        paid = _land(topic.where(_between("broker_ts", start, end)), f"{folder}/landed", "payment_messages")
        _finish(payment_stream.start_fraud_alerts(paid, loader, alerts, f"{folder}/checkpoint",
                                                  stored_at=F.col("broker_ts"), compact_every=compact_every))
    return payment_stream.read_alert_table(spark, alerts)


def payment_quality_report(spark: SparkSession, base_dir: str, reports: str | None = None) -> DataFrame:
    """The payment suite over the whole topic, added up from one report per micro-batch.

    The micro-batch reports stay in ``reports`` (a fresh folder below the checkpoint
    root when not given), keyed by batch id.
    """
    prepare(spark)
    folder = run_folder(spark, "payment_quality")
    reports = reports or f"{folder}/reports"
    loader = payment_stream.catalog_loader(spark, tables.table_path(base_dir, "product_catalog"))
    _finish(payment_stream.start_payment_quality(
        stream_table(spark, base_dir, "payment_messages", FILES_PER_BATCH), loader, reports, f"{folder}/checkpoint"))
    # An empty topic has no micro-batch, but still a report.
    nothing = messages.valid_payments(spark.createDataFrame([], tables.MESSAGE_SCHEMA))
    blank = quality.validate_payments(nothing, tables.read_products(spark, base_dir))
    written = payment_stream.read_payment_quality(spark, reports).select(blank.columns)
    return quality.merge_reports(written.unionByName(blank))


def transaction_scoring_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    """Decisions for streamed requests against the live counters and the online snapshot."""
    prepare(spark)
    folder = run_folder(spark, "transaction_scoring")
    counters, snapshot = f"{folder}/counters", f"{folder}/snapshot"
    feed = click_stream.start_live_feed(stream_table(spark, base_dir, "click_messages", FILES_PER_BATCH),
                                        counters, f"{folder}/alert_log",
                                        f"{folder}/feed_checkpoint",
                                        partitions=_state_partitions(spark))
    snap = feature_stream.start_feature_snapshot(stream_table(spark, base_dir, "user_features"),
                                                 snapshot, f"{folder}/snapshot_checkpoint")
    _finish(feed)
    _finish(snap)
    q = scoring_stream.start_transaction_scoring(
        stream_table(spark, base_dir, "score_requests"),
        lambda s: click_stream.read_counters(s, counters),
        lambda s: feature_stream.read_snapshot(s, snapshot),
        f"{folder}/decisions", f"{folder}/checkpoint")
    _finish(q)
    return scoring_stream.read_decisions(spark, f"{folder}/decisions")


# Reference SQL (DuckDB) for the alert table, see riskstream.plans.common; it knows no batches.
ALERT_TABLE_COMPACTION_SQL = with_ctes(DECODED_PAYMENTS_SQL) + """,
incoming AS (
    SELECT *, min(broker_ts) OVER (PARTITION BY transaction_id) AS first_alert
    FROM alerting WHERE transaction_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY transaction_id
        ORDER BY broker_ts DESC, kafka_partition DESC, kafka_offset DESC) = 1
)
SELECT transaction_id, i.user_id, i.amount, i.product_name, i.risk_score, i.fraud_reason,
    CASE WHEN s.transaction_id IS NOT NULL THEN s.alert_timestamp ELSE i.first_alert END AS alert_timestamp
FROM incoming i LEFT JOIN alert_archive s USING (transaction_id)
UNION ALL
SELECT transaction_id, user_id, amount, product_name, risk_score, fraud_reason, alert_timestamp
FROM alert_archive WHERE transaction_id NOT IN (SELECT transaction_id FROM incoming)"""

# Valid messages with a user whose own time lies within ten minutes of the broker's.
TIMELY_CTES = """
timely_clicks AS (
    SELECT * FROM valid_clicks
    WHERE user_id IS NOT NULL AND abs(epoch_us(broker_ts) - epoch_us(row_time)) <= 600000000
),
timely_payments AS (
    SELECT * FROM valid_payments
    WHERE user_id IS NOT NULL AND abs(epoch_us(broker_ts) - epoch_us(event_time)) <= 600000000
)"""

BURST_PAYMENT_STREAM_SQL = with_ctes(DECODED_CLICKS_SQL, DECODED_PAYMENTS_SQL, TIMELY_CTES) + """
SELECT p.kafka_partition, p.kafka_offset, p.transaction_id, p.user_id, p.product_id, p.amount, p.event_time,
    count(*) AS burst_clicks
FROM timely_payments p JOIN timely_clicks c ON c.user_id = p.user_id AND c.action IS NOT NULL
 AND c.row_time > p.event_time - INTERVAL 10 SECOND AND c.row_time <= p.event_time
GROUP BY ALL HAVING count(*) > 10"""

VISIT_STREAM_SQL = with_ctes(DECODED_CLICKS_SQL, DECODED_PAYMENTS_SQL, TIMELY_CTES) + """,
messages AS (
    SELECT user_id, row_time AS sent, 1 AS click FROM timely_clicks
    UNION ALL SELECT user_id, event_time, 0 FROM timely_payments
),
steps AS (
    SELECT *, coalesce(sent - lag(sent) OVER (PARTITION BY user_id ORDER BY sent) >= INTERVAL 30 MINUTE, true) AS opens FROM messages
),
numbered AS (SELECT *, sum(opens::INT) OVER (PARTITION BY user_id ORDER BY sent) AS visit FROM steps)
SELECT user_id, min(sent) AS visit_start, max(sent) AS visit_end, sum(click)::BIGINT AS clicks, sum(1 - click)::BIGINT AS payments
FROM numbered GROUP BY user_id, visit"""

"""Jobs for analysts who review suspects: risk profiles and bot rings."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskstream.operators import bot_model
from riskstream.operators import clicks as click_ops
from riskstream.operators import features as feature_ops
from riskstream.operators import rings, suspicion
from riskstream.plans.common import DECODED_CLICKS_SQL, SNAPSHOT_SQL, clicks, payments, prepare, with_ctes
from riskstream.session import materialize, run_folder
from riskstream.sources import sinks, tables


def user_risk_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each user's bot windows, stored payment alerts and latest features side by side.

    All three sides are first reduced to one row per user, which leaves them
    partitioned alike for the joins.
    """
    prepare(spark)
    known = F.col("user_id").isNotNull()
    windows = (click_ops.bot_windows(clicks(spark, base_dir)).groupBy("user_id")
               .agg(F.count(F.lit(1)).alias("bot_windows"), F.max("window_end").alias("last_bot_window_end")))
    alerts = (tables.read_alert_archive(spark, base_dir).where(known).groupBy("user_id")
              .agg(F.count(F.lit(1)).alias("payment_alerts"),
                   F.max("alert_timestamp").alias("last_alert_timestamp")))
    snapshot = (feature_ops.latest_features(tables.read_user_features(spark, base_dir).where(known))
                .withColumnRenamed("event_timestamp", "feature_timestamp"))
    return (windows.join(alerts, "user_id", "full_outer").join(snapshot, "user_id", "full_outer")
            .fillna(0, ["bot_windows", "payment_alerts"])
            .select("user_id", "bot_windows", "last_bot_window_end", "payment_alerts", "last_alert_timestamp",
                    *feature_ops.FEATURE_COLUMNS, "feature_timestamp"))


def bot_rings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Bot accounts grouped by the addresses they share, directly or through other bots."""
    return rings.bot_rings(clicks(spark, base_dir))


def suspect_risk_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """How suspicious each user is: bots, and whoever shares addresses or products with them."""
    address = F.when(F.col("ip_address") != "", F.concat(F.lit("address "), "ip_address"))
    product = F.concat(F.lit("product "), F.col("product_id").cast("string"))
    # Both the bots and the links come from these counts, so each message is decoded once.
    clicked = click_ops.clicks_by_window(clicks(spark, base_dir), address.alias("link"))
    paid = (payments(spark, base_dir).where(F.col("user_id").isNotNull())
            .groupBy("user_id", product.alias("link")).agg(F.count(F.lit(1)).alias("n")))
    counts = materialize(clicked.unionByName(paid, allowMissingColumns=True), "suspect_links")
    bots = (counts.where(F.col("window").isNotNull()).groupBy("user_id", "window")
            .agg(F.sum("click_count").alias("click_count")).where(F.col("click_count") > click_ops.MAX_CLICKS)
            .select("user_id").distinct().withColumn("is_bot", F.lit(True)))
    uses = counts.select("user_id", "link", "n")
    users = (uses.select("user_id").distinct().join(bots, "user_id", "left")
             .select("user_id", F.coalesce("is_bot", F.lit(False)).alias("is_bot")))
    return suspicion.spread_risk(users, uses)


# Payments received from here on are scored; those before train the model.
MODEL_CUT = datetime(2026, 3, 12, tzinfo=timezone.utc)


def bot_payment_model_job(spark: SparkSession, base_dir: str, cut: datetime = MODEL_CUT,
                          target: str | None = None) -> DataFrame:
    """Train on the payments received before ``cut`` and score the later ones for bot fraud.

    ``target`` (a fresh folder below the checkpoint root when not given) receives new
    versions of the model, which scores later payments without training again
    (``PipelineModel.load``), of the scores, and of a report of how well they separate
    bot payments from others.  Without a payment to learn from all scores are 0.
    """
    labelled = bot_model.label_payments(payments(spark, base_dir), clicks(spark, base_dir), cut)
    rows = materialize(bot_model.with_features(labelled, tables.read_products(spark, base_dir)), "bot_model_rows")
    past, new = rows.where(F.col("broker_ts") < F.lit(cut)), rows.where(F.col("broker_ts") >= F.lit(cut))
    target = target or run_folder(spark, "bot_payment_model")
    if past.isEmpty():
        scored = new.withColumn("score", F.lit(0.0))
    else:
        model = sinks.version_path(f"{target}/model")
        bot_model.train_bot_model(past).write().save(model)
        sinks.mark_complete(spark, model)
        # As stored, the model does not carry its training summary to the executors.
        scored = bot_model.score_payments(new, PipelineModel.load(model))
    scored = scored.select("kafka_partition", "kafka_offset", "transaction_id", "is_bot", "score")
    written = sinks.publish_table(scored, f"{target}/scores")
    report = written.agg(F.count(F.lit(1)).alias("payments"), F.count_if("is_bot").alias("bot_payments"))
    sinks.publish_table(report.withColumn("separation", F.lit(bot_model.separation(written))), f"{target}/report")
    return written


# Reference SQL (DuckDB) for the jobs above; see riskstream.plans.common.
USER_RISK_PROFILE_SQL = with_ctes(DECODED_CLICKS_SQL, SNAPSHOT_SQL) + """,
bots AS (
    SELECT user_id, count(*) AS n, max(window_end) AS last_end FROM bot_windows GROUP BY user_id
),
alerts AS (
    SELECT user_id, count(*) AS n, max(alert_timestamp) AS last_alert
    FROM alert_archive WHERE user_id IS NOT NULL GROUP BY user_id
),
users AS (SELECT user_id FROM bots UNION SELECT user_id FROM alerts UNION SELECT user_id FROM snapshot)
SELECT u.user_id, coalesce(b.n, 0) AS bot_windows, b.last_end AS last_bot_window_end,
    coalesce(a.n, 0) AS payment_alerts, a.last_alert AS last_alert_timestamp,
    s.click_count, s.is_blocked, s.blocking_reason, s.event_timestamp AS feature_timestamp
FROM users u LEFT JOIN bots b USING (user_id) LEFT JOIN alerts a USING (user_id)
LEFT JOIN snapshot s USING (user_id)"""

BOT_RINGS_SQL = with_ctes(DECODED_CLICKS_SQL).replace("WITH", "WITH RECURSIVE", 1) + """,
seen AS (
    SELECT DISTINCT c.user_id, c.ip_address
    FROM valid_clicks c JOIN bot_windows w ON c.user_id = w.user_id
     AND c.row_time >= w.window_start AND c.row_time < w.window_end
    WHERE c.action IS NOT NULL
),
links AS MATERIALIZED (
    SELECT DISTINCT a.user_id AS a, b.user_id AS b
    FROM seen a JOIN seen b ON a.ip_address = b.ip_address AND a.ip_address <> ''
),
reached AS (
    SELECT DISTINCT user_id, user_id AS other FROM seen
    UNION
    SELECT r.user_id, l.b FROM reached r JOIN links l ON r.other = l.a
)
SELECT user_id, min(other) AS ring_id, count(*) AS ring_users FROM reached GROUP BY user_id"""

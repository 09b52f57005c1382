"""Clickstream jobs: decoding, quarantine, conformity, publishing, windows and lateness."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskstream.operators import clicks as click_ops
from riskstream.operators import quality, shifts
from riskstream.plans.common import DECODED_CLICKS_SQL, clicks, prepare, with_ctes
from riskstream.session import run_folder
from riskstream.sources import messages, sinks, tables

EPOCH = datetime.fromtimestamp(0, timezone.utc)


def parse_click_messages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Typed clicks, one per distinct message, strings as sent, with event time."""
    return clicks(spark, base_dir)


def bad_click_messages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Click messages that cannot be decoded, with payload and reason."""
    prepare(spark)
    return messages.bad_click_messages(tables.read_click_messages(spark, base_dir))


def click_type_conformity(spark: SparkSession, base_dir: str) -> DataFrame:
    """Conformity of the landed clicks to the declared types, one row per field.

    ``payload`` counts messages that are not JSON objects; each field counts
    objects whose key holds a non-string (and, for the timestamp, a string
    not laid out as ``yyyy-MM-dd HH:mm:ss``).  Absent keys and JSON nulls
    conform.  One pass, one aggregate.
    """
    prepare(spark)
    decoded = messages.decode_clicks(tables.read_click_messages(spark, base_dir))
    obj = F.col("is_object")
    aggs = [F.count(F.lit(1)).alias("payload_n"), F.count_if(~obj).alias("payload_bad"),
            F.count_if(obj).alias("objects")]
    for name in messages.CLICK_FIELDS:
        bad = obj & ~F.col(f"ok_{name}")
        if name == "timestamp":
            bad = bad | (obj & F.col("event_text").isNotNull() & F.col("row_time").isNull())
        aggs.append(F.count_if(bad).alias(f"{name}_bad"))
    counts = decoded.agg(*aggs)

    def row(field: str, n: str, bad: str):
        return F.struct(F.lit(field).alias("field"), F.col(n).alias("element_count"),
                        F.col(bad).alias("unexpected_count"),
                        (F.col(bad) == 0).alias("success"))

    rows = [row("payload", "payload_n", "payload_bad")]
    rows += [row(name, "objects", f"{name}_bad") for name in messages.CLICK_FIELDS]
    return counts.select(F.inline(F.array(*rows)))


def clean_click_messages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Canonical JSON for every valid click with a user and a readable time."""
    good = clicks(spark, base_dir).where(F.col("user_id").isNotNull()
                                         & F.col("row_time").isNotNull())
    value = sinks.canonical_json(
        [F.col("user_id"), F.col("event_text").alias("timestamp"), F.col("ip_address"),
         F.col("action")])
    return good.select("kafka_partition", "kafka_offset", value.alias("value"))


def publish_clean_clicks(spark: SparkSession, base_dir: str,
                         target: str | None = None) -> DataFrame:
    """Re-publish clean clicks as keyless UTF-8 JSON text; returns the messages with their keys.

    Each run publishes a new version of the target, by default a fresh folder below the checkpoint root.
    """
    return sinks.publish_keyed(clean_click_messages(spark, base_dir),
                               target or run_folder(spark, "clean_clicks"))


def click_window_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Clicks per user and 10-second event-time window."""
    return click_ops.click_window_counts(clicks(spark, base_dir))


def bot_windows(spark: SparkSession, base_dir: str) -> DataFrame:
    """User windows with more than 10 clicks in 10 seconds."""
    return click_ops.bot_windows(clicks(spark, base_dir))


def live_click_counters(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each user's latest window and its click count."""
    return click_ops.live_click_counters(clicks(spark, base_dir))


def bot_alert_log_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Bot windows rendered as ``time|user_id|click_count`` lines."""
    return click_ops.bot_alert_log_lines(click_ops.bot_windows(clicks(spark, base_dir)))


def click_feature_rows(spark: SparkSession, base_dir: str,
                       history_target: str | None = None) -> DataFrame:
    """Feature rows from real click counts, appended to the feature history as one load.

    The history (``history_target``, or a fresh folder below the checkpoint
    root) gains a ``load_id=<id>`` folder; readers of the history see every
    load, and the rows of this load are returned as written.
    """
    rows = click_ops.click_feature_rows(click_ops.click_window_counts(clicks(spark, base_dir)))
    history = history_target or run_folder(spark, "feature_history")
    return sinks.append_load(rows, history)


def late_clicks(spark: SparkSession, base_dir: str) -> DataFrame:
    """Clicks more than one second behind the event time already seen on arrival."""
    return click_ops.late_clicks(clicks(spark, base_dir))


def activity_shift_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Users who suddenly click in far more or far fewer hours than before, and from when: accounts to check for a takeover."""
    prepare(spark)
    # One row reaches the driver: the period that the landed topic covers.
    start, end = tables.read_table(spark, base_dir, "click_messages").agg(F.min("broker_ts"), F.max("broker_ts")).first()
    nothing = start is None
    return shifts.activity_shifts(clicks(spark, base_dir), EPOCH if nothing else start, EPOCH if nothing else end)


def click_quality_report(spark: SparkSession, base_dir: str,
                         target: str | None = None) -> DataFrame:
    """The three clickstream rules over the valid clicks, plus the overall verdict.

    The report is kept with the time of the run (``run_at``) as a new version of
    ``target`` (a fresh folder below the checkpoint root when not given) and
    returned as written, without that column.
    """
    batch = clicks(spark, base_dir).select("user_id", "action")
    report = quality.validate_clickstream(batch).withColumn("run_at", F.current_timestamp())
    return sinks.publish_table(report, target or run_folder(spark, "click_quality_report")).drop("run_at")


# Reference SQL (DuckDB) for the jobs above; see riskstream.plans.common.
PARSE_CLICK_MESSAGES_SQL = with_ctes(DECODED_CLICKS_SQL) + """
SELECT kafka_partition, kafka_offset, broker_ts, user_id, event_text, row_time, ip_address, action
FROM valid_clicks"""

BAD_CLICK_MESSAGES_SQL = with_ctes(DECODED_CLICKS_SQL) + """
SELECT kafka_partition, kafka_offset, broker_ts, payload, reason
FROM decoded_clicks WHERE reason IS NOT NULL"""

CLICK_TYPE_CONFORMITY_SQL = with_ctes(DECODED_CLICKS_SQL) + """,
counts AS (
    SELECT count(*) AS n, count(*) FILTER (WHERE NOT is_object) AS bad_payload,
        count(*) FILTER (WHERE is_object) AS objects,
        count(*) FILTER (WHERE t_user_id NOT IN ('VARCHAR', 'NULL')) AS bad_user_id,
        count(*) FILTER (WHERE t_timestamp NOT IN ('VARCHAR', 'NULL')
            OR (t_timestamp = 'VARCHAR' AND NOT regexp_full_match(event_text,
                '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}'))
            OR (t_timestamp = 'VARCHAR' AND try_strptime(event_text, '%Y-%m-%d %H:%M:%S') IS NULL))
            AS bad_timestamp,
        count(*) FILTER (WHERE t_ip_address NOT IN ('VARCHAR', 'NULL')) AS bad_ip_address,
        count(*) FILTER (WHERE t_action NOT IN ('VARCHAR', 'NULL')) AS bad_action
    FROM decoded_clicks
)
SELECT 'payload' AS field, n AS element_count, bad_payload AS unexpected_count, bad_payload = 0 AS success FROM counts
UNION ALL SELECT 'user_id', objects, bad_user_id, bad_user_id = 0 FROM counts
UNION ALL SELECT 'timestamp', objects, bad_timestamp, bad_timestamp = 0 FROM counts
UNION ALL SELECT 'ip_address', objects, bad_ip_address, bad_ip_address = 0 FROM counts
UNION ALL SELECT 'action', objects, bad_action, bad_action = 0 FROM counts"""

PUBLISH_CLEAN_CLICKS_SQL = with_ctes(DECODED_CLICKS_SQL) + """
SELECT kafka_partition, kafka_offset,
    json_object('user_id', user_id, 'timestamp', event_text, 'ip_address', ip_address,
                'action', action)::VARCHAR AS value
FROM valid_clicks WHERE user_id IS NOT NULL AND row_time IS NOT NULL"""

CLICK_WINDOW_COUNTS_SQL = with_ctes(DECODED_CLICKS_SQL) + """
SELECT user_id, window_start, window_end, click_count FROM click_windows"""

BOT_WINDOWS_SQL = with_ctes(DECODED_CLICKS_SQL) + """
SELECT user_id, window_start, window_end, click_count FROM bot_windows"""

LIVE_CLICK_COUNTERS_SQL = with_ctes(DECODED_CLICKS_SQL) + """
SELECT user_id, max(window_start) AS window_start, max(window_end) AS window_end,
    arg_max(click_count, window_start) AS click_count
FROM click_windows GROUP BY user_id"""

BOT_ALERT_LOG_LINES_SQL = with_ctes(DECODED_CLICKS_SQL) + """
SELECT user_id, window_end, click_count,
    strftime(window_end, '%Y-%m-%d %H:%M:%S') || '|' || user_id || '|' || click_count::VARCHAR AS line
FROM bot_windows"""

CLICK_FEATURE_ROWS_SQL = with_ctes(DECODED_CLICKS_SQL) + """
SELECT user_id, click_count, NULL::BIGINT AS is_blocked, NULL::VARCHAR AS blocking_reason,
    window_end AS event_timestamp
FROM click_windows"""

LATE_CLICKS_SQL = with_ctes(DECODED_CLICKS_SQL) + """,
seen AS (
    SELECT kafka_partition, kafka_offset, broker_ts, user_id, row_time,
        max(row_time) OVER (ORDER BY broker_ts, kafka_partition, kafka_offset
                            ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS seen
    FROM valid_clicks WHERE row_time IS NOT NULL
)
SELECT kafka_partition, kafka_offset, broker_ts, user_id, row_time,
    (epoch_us(seen) - epoch_us(row_time)) / 1e6 AS behind_seconds
FROM seen WHERE row_time < seen - INTERVAL 1 SECOND"""

CLICK_QUALITY_REPORT_SQL = with_ctes(DECODED_CLICKS_SQL) + """,
counts AS (
    SELECT count(*) AS n, count(*) FILTER (WHERE user_id IS NULL) AS null_users,
        count(*) FILTER (WHERE action IS NOT NULL AND action <> 'click') AS other_actions
    FROM valid_clicks
)
SELECT 'user_id_not_null' AS rule, 'user_id' AS "column", n AS element_count,
    null_users AS unexpected_count, null_users = 0 AS success FROM counts
UNION ALL SELECT 'action_in_set', 'action', n, other_actions, other_actions = 0 FROM counts
UNION ALL SELECT 'columns_match_ordered', NULL, NULL, NULL, true FROM counts
UNION ALL SELECT 'overall', NULL, NULL, NULL, null_users = 0 AND other_actions = 0 FROM counts"""

ACTIVITY_SHIFT_JOB_SQL = with_ctes(DECODED_CLICKS_SQL) + """,
period AS (SELECT min(epoch_us(broker_ts)) // 3600000000 AS first, max(epoch_us(broker_ts)) // 3600000000 AS last FROM click_messages),
active AS (
    SELECT DISTINCT user_id, epoch_us(broker_ts) // 3600000000 - first AS hour, last - first + 1 AS hours
    FROM valid_clicks, period WHERE user_id IS NOT NULL
),
-- Every hour of the period is tried as a cut.
cuts AS (
    SELECT user_id, cut, hours - cut AS rest, count(*) FILTER (hour < cut) AS a, count(*) FILTER (hour >= cut) AS b, hours
    FROM active, (SELECT unnest(range(1, last - first + 1)) AS cut FROM period) GROUP BY ALL
),
parts AS (
    SELECT *, unnest([a, cut - a, b, rest - b, a + b, hours - a - b]) AS n, unnest([cut, cut, rest, rest, hours, hours]) AS whole,
        unnest([1, 1, 1, 1, -1, -1]) AS sign
    FROM cuts
),
gains AS (
    SELECT user_id, cut, rest, a, b, round(sum(CASE WHEN n > 0 THEN sign * n * ln(n / whole) ELSE 0 END), 6) AS evidence
    FROM parts GROUP BY user_id, cut, rest, a, b
)
SELECT user_id, make_timestamp((cut + first) * 3600000000) AS shift_at, a AS active_before, cut AS hours_before,
    b AS active_after, rest AS hours_after, evidence
FROM gains, period WHERE evidence >= 10
QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY evidence DESC, cut) = 1"""

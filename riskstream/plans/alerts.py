"""Alert reporting jobs over the live bot-alert list and the stored payment alerts."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskstream.operators import alerts as alert_ops
from riskstream.operators import features as feature_ops
from riskstream.plans.common import WHITE_SPACE_RE2, prepare, with_ctes
from riskstream.session import run_folder
from riskstream.sources import sinks, tables


def parsed_alerts(spark: SparkSession, base_dir: str) -> DataFrame:
    prepare(spark)
    return alert_ops.parse_alert_lines(tables.read_alert_log(spark, base_dir))


def parse_alert_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Typed alerts of the live list; malformed lines dropped."""
    return parsed_alerts(spark, base_dir)


def alerts_per_user(spark: SparkSession, base_dir: str) -> DataFrame:
    """Alerts per user in the live list."""
    return alert_ops.alerts_per_user(parsed_alerts(spark, base_dir))


def top_suspects(spark: SparkSession, base_dir: str, k: int = 1) -> DataFrame:
    """The k most-alerted users, ranked."""
    return alert_ops.top_suspects(alert_ops.alerts_per_user(parsed_alerts(spark, base_dir)), k)


def alert_report_job(spark: SparkSession, base_dir: str, target: str | None = None) -> DataFrame:
    """Dashboard refresh: read the whole list, keep the listing with the headline figures.

    The parsed listing and the figures are published side by side, as new versions of
    ``<target>/listing`` and ``<target>/figures`` (``target`` is a fresh folder below the
    checkpoint root when not given); the figures are returned.
    """
    alerts = parsed_alerts(spark, base_dir).persist()
    try:
        figures = alert_ops.alert_figures(alert_ops.alerts_per_user(alerts))
        target = target or run_folder(spark, "alert_report")
        sinks.publish_table(alert_ops.alert_listing(alerts), f"{target}/listing")
        return sinks.publish_table(figures, f"{target}/figures")
    finally:
        alerts.unpersist()


def alert_unique_users_approx(spark: SparkSession, base_dir: str) -> DataFrame:
    """Estimated distinct alerted users (HyperLogLog++, 1% relative error)."""
    return alert_ops.approx_unique_users(parsed_alerts(spark, base_dir))


def alert_reason_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stored payment alerts and alerted users per day and fraud reason."""
    prepare(spark)
    return alert_ops.alert_reason_counts(tables.read_alert_archive(spark, base_dir))


def alert_reach_job(spark: SparkSession, base_dir: str, target: str | None = None) -> DataFrame:
    """How many different users had payment alerts in the day, week and four weeks up to each day.

    The days' sketches are published as a new version of ``target`` (a fresh folder below the
    checkpoint root when not given); ``reach_of_ranges`` answers any other range from
    them, without the alerts.
    """
    prepare(spark)
    days = alert_ops.daily_reach(tables.read_alert_archive(spark, base_dir))
    return alert_ops.reach_of_ranges(sinks.publish_table(days, target or run_folder(spark, "alert_reach")), [1, 7, 28])


def alert_feature_rows(spark: SparkSession, base_dir: str,
                       run_time: datetime | None = None) -> DataFrame:
    """Feature rows from stored payment alerts, all stamped with the run time.

    Without an explicit ``run_time`` the query's start time is used (one
    value for every row).
    """
    prepare(spark)
    stamp = F.current_timestamp() if run_time is None else run_time
    return feature_ops.alert_feature_rows(tables.read_alert_archive(spark, base_dir), stamp)


# Reference SQL (DuckDB) for the jobs above; see riskstream.plans.common.
PARSED_ALERTS_CTE = r"""
alert_parts AS (
    SELECT list_pos, string_split(line, '|') AS parts FROM alert_log
),
alert_counts AS (
    SELECT list_pos, parts[1] AS alert_time, parts[2] AS user_id,
        regexp_replace(parts[3], '^WS+|WS+$', '', 'g') AS count_text
    FROM alert_parts WHERE len(parts) = 3
),
parsed AS (
    SELECT list_pos, alert_time, user_id, TRY_CAST(count_text AS BIGINT) AS click_count
    FROM alert_counts
    WHERE regexp_full_match(count_text, '[+-]?[0-9]+') AND TRY_CAST(count_text AS BIGINT) IS NOT NULL
),
per_user AS (
    SELECT user_id, count(*) AS alerts FROM parsed GROUP BY user_id
)""".replace("WS", WHITE_SPACE_RE2)

PARSE_ALERT_LINES_SQL = with_ctes(PARSED_ALERTS_CTE) + """
SELECT list_pos, alert_time, user_id, click_count FROM parsed"""

ALERTS_PER_USER_SQL = with_ctes(PARSED_ALERTS_CTE) + """
SELECT user_id, alerts FROM per_user"""

TOP_SUSPECTS_SQL = with_ctes(PARSED_ALERTS_CTE) + """,
ranked AS (
    SELECT CAST(row_number() OVER (ORDER BY alerts DESC, user_id ASC) AS INTEGER) AS rank,
        user_id, alerts
    FROM per_user
)
SELECT rank, user_id, alerts, user_id || ' (' || alerts || 'x)' AS label
FROM ranked WHERE rank <= 1"""

ALERT_REPORT_JOB_SQL = with_ctes(PARSED_ALERTS_CTE) + """,
top AS (SELECT user_id, alerts FROM per_user ORDER BY alerts DESC, user_id ASC LIMIT 1)
SELECT (SELECT count(*) FROM parsed) AS total_alerts,
    (SELECT count(*) FROM per_user) AS unique_users,
    (SELECT user_id FROM top) AS top_user,
    (SELECT alerts FROM top) AS top_alerts,
    (SELECT user_id || ' (' || alerts || 'x)' FROM top) AS top_label"""

ALERT_REASON_COUNTS_SQL = """
SELECT CAST(alert_timestamp AS DATE) AS alert_date, fraud_reason, count(*) AS alerts,
    count(DISTINCT user_id) AS users
FROM alert_archive GROUP BY ALL"""

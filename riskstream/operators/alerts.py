"""Bot-alert list operators: parsing, per-user counts, top suspects and headline figures.

The live alert list holds one ``time|user_id|click_count`` line per element.
Only lines with exactly three fields and an integer count are alerts; the
user field is kept exactly as written (case, spaces, even empty).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riskstream.functions.text import parse_bigint_text

# Relative error asked of the distinct-user sketch (HyperLogLog++).  At 1%
# the sketch has 2^14 registers (16 KB per partial aggregate), and a 5% miss
# would be a five-sigma event.
APPROX_DISTINCT_RSD = 0.01

# Sketches of 2 ** 14 registers: 0.8% relative error, 16 KB at most.
SKETCH_BITS = 14


def parse_alert_lines(alert_log: DataFrame) -> DataFrame:
    """Typed alerts: list_pos, alert_time (text), user_id (text), click_count (bigint)."""
    parts = F.split(F.col("line"), r"\|", -1)
    return (alert_log.select("list_pos", parts.alias("_parts"))
            .where(F.size("_parts") == 3)
            .select("list_pos", F.get("_parts", 0).alias("alert_time"),
                    F.get("_parts", 1).alias("user_id"),
                    parse_bigint_text(F.get("_parts", 2)).alias("click_count"))
            .where(F.col("click_count").isNotNull()))


def alert_listing(alerts: DataFrame, labels: dict[str, str] | None = None) -> DataFrame:
    """Every parsed alert in list order, columns renamed for display."""
    labels = labels or {"alert_time": "time", "click_count": "clicks"}
    return alerts.orderBy("list_pos").withColumnsRenamed(labels)


def alerts_per_user(alerts: DataFrame) -> DataFrame:
    """Number of alerts (parsed lines, duplicates included) per user."""
    return alerts.groupBy("user_id").agg(F.count(F.lit(1)).alias("alerts"))


def suspect_label(user_id: str = "user_id", alerts: str = "alerts"):
    """``user (Nx)`` as shown on the dashboard; null when there is no user."""
    return F.when(F.col(alerts).isNotNull(),
                  F.format_string("%s (%dx)", F.col(user_id), F.col(alerts)))


def top_suspects(per_user: DataFrame, k: int = 1) -> DataFrame:
    """The ``k`` most-alerted users, ties to the smaller user id, ranked from 1.

    ``orderBy(...).limit(k)`` plans as a per-partition top-k followed by one
    merge of at most ``k`` rows per partition; the ranking window then runs
    over those ``k`` rows only.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    top = per_user.orderBy(F.col("alerts").desc(), F.col("user_id").asc()).limit(k)
    rank = F.row_number().over(Window.orderBy(F.col("alerts").desc(), F.col("user_id").asc()))
    return top.select(rank.cast("int").alias("rank"), "user_id", "alerts",
                      suspect_label().alias("label"))


def alert_figures(per_user: DataFrame) -> DataFrame:
    """Headline figures in one row: total alerts, distinct users and the top suspect.

    One global aggregate over the per-user counts: the top suspect is the
    ``min_by`` of (-alerts, user_id), so ties go to the smallest user id.
    With no alert the figures are 0, 0 and nulls.
    """
    top = F.min_by(F.struct("user_id", "alerts"), F.struct(-F.col("alerts"), F.col("user_id")))
    row = per_user.agg(
        F.coalesce(F.sum("alerts"), F.lit(0)).cast("bigint").alias("total_alerts"),
        F.count(F.lit(1)).alias("unique_users"),
        top.alias("top"))
    return row.select("total_alerts", "unique_users",
                      F.col("top.user_id").alias("top_user"),
                      F.col("top.alerts").alias("top_alerts"),
                      suspect_label("top.user_id", "top.alerts").alias("top_label"))


def approx_unique_users(alerts: DataFrame, rsd: float = APPROX_DISTINCT_RSD) -> DataFrame:
    """Estimated number of distinct alerted users from a mergeable sketch (one row)."""
    return alerts.agg(F.approx_count_distinct("user_id", rsd).cast("double")
                      .alias("unique_users_estimate"))


def alert_reason_counts(stored_alerts: DataFrame) -> DataFrame:
    """Stored payment alerts and distinct alerted users per UTC day and fraud reason.

    Distinct users are counted exactly in two aggregation steps (per user,
    then per group), each combined map-side.
    """
    keyed = stored_alerts.select(F.to_date("alert_timestamp").alias("alert_date"),
                                 "fraud_reason", "user_id")
    per_user = keyed.groupBy("alert_date", "fraud_reason", "user_id").agg(
        F.count(F.lit(1)).alias("n"))
    return per_user.groupBy("alert_date", "fraud_reason").agg(
        F.sum("n").cast("bigint").alias("alerts"), F.count("user_id").alias("users"))


def daily_reach(stored_alerts: DataFrame) -> DataFrame:
    """Stored payment alerts per UTC day, with a sketch of the alerted users that can be merged with those of other days."""
    # An empty text would not count, so every id gets a first character.
    user = F.concat(F.lit("="), "user_id")
    return (stored_alerts.where(F.col("alert_timestamp").isNotNull()).groupBy(F.to_date("alert_timestamp").alias("alert_date"))
            .agg(F.count(F.lit(1)).alias("alerts"), F.hll_sketch_agg(user, SKETCH_BITS).alias("users")))


def reach_of_ranges(days: DataFrame, lengths: list[int]) -> DataFrame:
    """Alerts and estimated distinct users in the ``days`` days up to each day with an alert.

    Only the sketches are read, one per day, so a long range costs as little as a short one.
    """
    ends = days.select(F.col("alert_date").alias("last_day"))
    counted = days.select("alerts", "users", "alert_date", F.explode(F.array(*map(F.lit, lengths))).alias("days"))
    inside = counted.withColumn("last_day", F.explode(F.sequence("alert_date", F.date_add("alert_date", F.col("days") - 1))))
    return (inside.join(ends, "last_day", "left_semi").groupBy("last_day", "days")
            .agg(F.sum("alerts").alias("alerts"), F.hll_sketch_estimate(F.hll_union_agg("users")).alias("users_estimate")))

"""Accounts whose habits change at some moment, as those of a stolen or sold account do."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

HOUR = 3600
# Natural logarithm of how much likelier two habits are than one; chance seldom gives as much at any of some hundred hours.
LEAST_EVIDENCE = 10.0


def _log_likelihood(active: Column, hours: Column) -> Column:
    """Of ``active`` out of ``hours`` hours, at the share that fits them best; 0 where all or none are active."""
    def part(n: Column) -> Column:
        return F.when(n > 0, n * F.ln(n / hours)).otherwise(0.0)
    return part(active) + part(hours - active)


def activity_shifts(clicks: DataFrame, start: datetime, end: datetime, least_evidence: float = LEAST_EVIDENCE) -> DataFrame:
    """Users who click in a different share of the hours from some hour on.

    ``start`` and ``end`` are the first and last broker time of the clicks.  Hours with a click
    count, not clicks, so a single burst is no new habit.  Each user's period is cut where
    two shares explain the active hours best, at the earliest such hour; ``evidence`` is the gain
    in log-likelihood over one share for the whole period.  A user has at most one row per
    hour when the cuts are compared, however many clicks there are.  Clicks without a user are left out.
    """
    first, last = int(start.timestamp()) // HOUR, int(end.timestamp()) // HOUR
    hour = F.floor(F.unix_timestamp("broker_ts") / HOUR) - first
    active = clicks.where(F.col("user_id").isNotNull()).select("user_id", hour.alias("hour")).distinct()
    user = Window.partitionBy("user_id")
    ranked = active.select("user_id", "hour", F.row_number().over(user.orderBy("hour")).alias("seen"),
                           F.count(F.lit(1)).over(user).alias("total"))
    # The best cut is always next to an active hour: just before it or just after.
    cuts = ranked.select("user_id", "total", F.explode(F.array(
        F.struct(F.col("hour").alias("hours_before"), (F.col("seen") - 1).alias("active_before")),
        F.struct((F.col("hour") + 1).alias("hours_before"), F.col("seen").alias("active_before")))).alias("cut")) \
        .select("user_id", "total", "cut.*", F.lit(last - first + 1).cast("long").alias("hours"))
    after = cuts.withColumn("hours_after", F.col("hours") - F.col("hours_before")) \
        .withColumn("active_after", F.col("total") - F.col("active_before")).where("hours_before > 0 AND hours_after > 0")
    gain = (_log_likelihood(F.col("active_before"), F.col("hours_before")) + _log_likelihood(F.col("active_after"), F.col("hours_after"))
            - _log_likelihood(F.col("total"), F.col("hours")))
    # Rounded, so that equally good cuts tie.
    best = F.max_by(F.struct("hours_before", "active_before", "hours_after", "active_after", "evidence"),
                    F.struct(F.col("evidence"), -F.col("hours_before")))
    return (after.withColumn("evidence", F.round(gain, 6)).where(F.col("evidence") >= least_evidence)
            .groupBy("user_id").agg(best.alias("best"))
            .select("user_id", F.timestamp_seconds((F.col("best.hours_before") + first) * HOUR).alias("shift_at"),
                    *(F.col(f"best.{x}").cast("long").alias(x) for x in ("active_before", "hours_before", "active_after", "hours_after")),
                    "best.evidence"))

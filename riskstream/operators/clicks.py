"""Click operators: event-time windows, bot detection, live counters and lateness.

All inputs are typed clicks as produced by ``riskstream.sources.messages.valid_clicks``.
Windows are tumbling, aligned to the epoch and half-open ``[start, end)``.
User ids are compared exactly: case and surrounding spaces make other users.
"""

from __future__ import annotations

import math

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from riskstream.functions.text import format_event_time
from riskstream.session import materialize

WINDOW_SECONDS = 10
MAX_CLICKS = 10


def window_duration(seconds: int) -> str:
    return f"{int(seconds)} seconds"


def countable_clicks(clicks: DataFrame) -> DataFrame:
    """Clicks that can be placed in a window: user and event time known."""
    return clicks.where(F.col("user_id").isNotNull() & F.col("row_time").isNotNull())


def click_window_counts(clicks: DataFrame, window_seconds: int = WINDOW_SECONDS) -> DataFrame:
    """One row per (user_id, window) holding a click; ``click_count`` counts non-null actions.

    A window whose clicks all lack an action is kept with a count of 0.  The
    aggregation is combined map-side, so a bot's burst shrinks to one partial
    count per task before the shuffle.
    """
    win = F.window("row_time", window_duration(window_seconds))
    return (countable_clicks(clicks)
            .groupBy("user_id", win.alias("window"))
            .agg(F.count("action").alias("click_count"))
            .select("user_id", F.col("window.start").alias("window_start"),
                    F.col("window.end").alias("window_end"), "click_count"))


def clicks_by_window(clicks: DataFrame, *keys: Column, window_seconds: int = WINDOW_SECONDS) -> DataFrame:
    """Clicks of known users per user, window number and ``keys``: all (``n``) and those with an action (``click_count``).

    Clicks without a time are kept, in a window null.
    """
    window = F.floor(F.unix_micros("row_time") / (window_seconds * 1_000_000))
    return (clicks.where(F.col("user_id").isNotNull()).groupBy("user_id", window.alias("window"), *keys)
            .agg(F.count(F.lit(1)).alias("n"), F.count("action").alias("click_count")))


def bot_windows(clicks: DataFrame, window_seconds: int = WINDOW_SECONDS,
                max_clicks: int = MAX_CLICKS) -> DataFrame:
    """User windows with more than ``max_clicks`` counted clicks (exactly ``max_clicks`` is not a bot)."""
    return (click_window_counts(clicks, window_seconds)
            .where(F.col("click_count") > max_clicks))


def latest_windows(window_counts: DataFrame) -> DataFrame:
    """Per user, the latest window holding a click, with its count (the live counter).

    ``max`` over a struct led by the window start is an aggregate, not a
    window function, so a hot user is reduced map-side like any other.
    """
    latest = F.max(F.struct("window_start", "window_end", "click_count"))
    return (window_counts.groupBy("user_id").agg(latest.alias("w"))
            .select("user_id", "w.window_start", "w.window_end", "w.click_count"))


def live_click_counters(clicks: DataFrame, window_seconds: int = WINDOW_SECONDS) -> DataFrame:
    """Each user's latest 10-second window and its click count."""
    return latest_windows(click_window_counts(clicks, window_seconds))


def alert_line(window_end: str = "window_end", user_id: str = "user_id",
               click_count: str = "click_count"):
    """``time|user_id|click_count`` as written to the live bot-alert list."""
    return F.concat(format_event_time(window_end), F.lit("|"), F.col(user_id),
                    F.lit("|"), F.col(click_count).cast("string"))


def bot_alert_log_lines(bots: DataFrame) -> DataFrame:
    """Render bot windows as pipe-separated alert lines."""
    return bots.select("user_id", "window_end", "click_count", alert_line().alias("line"))


def click_feature_rows(window_counts: DataFrame) -> DataFrame:
    """Feature history rows from real click counts, stamped at each window's end."""
    return window_counts.select(
        "user_id", "click_count",
        F.lit(None).cast(T.LongType()).alias("is_blocked"),
        F.lit(None).cast(T.StringType()).alias("blocking_reason"),
        F.col("window_end").alias("event_timestamp"))


def late_clicks(clicks: DataFrame, allowance_seconds: float = 1.0,
                chunks: int | None = None) -> DataFrame:
    """Clicks that arrive more than ``allowance_seconds`` behind event time already seen.

    Arrival order is (broker_ts, kafka_partition, kafka_offset).  ``seen`` is
    the greatest row_time among earlier arrivals.  A running maximum over the
    whole topic would run in one task, so the arrivals are cut at quantiles of
    their broker time into up to ``chunks`` pieces of about equal size.  A window per
    chunk gives the running maximum inside it, and a running maximum over the
    per-chunk maxima (one row per chunk) carries the earlier chunks in.
    """
    spark = clicks.sparkSession
    n = chunks or int(spark.conf.get("spark.sql.shuffle.partitions"))
    order = ["broker_ts", "kafka_partition", "kafka_offset"]
    # The decoded clicks are written once; the quantiles and both passes read that copy.
    timed = materialize(clicks.where(F.col("row_time").isNotNull())
                        .select("kafka_partition", "kafka_offset", "broker_ts", "user_id",
                                "row_time"), "late_clicks_input")
    arrived = timed.withColumn("_arrived", F.unix_micros("broker_ts").cast("double"))
    cuts = sorted(set(arrived.approxQuantile("_arrived", [i / n for i in range(1, n)], 1 / (4 * n)))) if n > 1 else []
    if cuts:
        chunked = Bucketizer(splits=[-math.inf, *cuts, math.inf], inputCol="_arrived",
                             outputCol="_chunk").transform(arrived)
    else:
        chunked = arrived.withColumn("_chunk", F.lit(0.0))
    arrival = (Window.partitionBy("_chunk").orderBy(*order)
               .rowsBetween(Window.unboundedPreceding, -1))
    within = chunked.withColumn("_seen_here", F.max("row_time").over(arrival))
    earlier_chunks = Window.orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    carry = (chunked.groupBy("_chunk").agg(F.max("row_time").alias("_chunk_max"))
             .withColumn("_seen_before", F.max("_chunk_max").over(earlier_chunks))
             .select("_chunk", "_seen_before"))
    seen = F.greatest("_seen_here", "_seen_before")
    behind = (F.unix_micros(seen) - F.unix_micros("row_time")) / F.lit(1_000_000.0)
    # ``carry`` has one row per chunk, a number fixed by the caller.
    return (within.join(F.broadcast(carry), "_chunk", "left")
            .withColumn("behind_seconds", behind)
            .where(F.col("behind_seconds") > allowance_seconds)
            .select("kafka_partition", "kafka_offset", "broker_ts", "user_id",
                    "row_time", "behind_seconds"))

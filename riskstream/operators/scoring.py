"""Transaction scoring: approve or reject by the user's click count as of request time.

The live counter (clicks in the user's latest 10-second window up to the
request) is preferred; the stored feature is the fallback, and a stored 0
reads as no activity.  Both lookups are as-of joins, so a request never sees
clicks or features from after it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riskstream.functions import rules
from riskstream.operators.asof import AsofSide, asof_latest_many
from riskstream.operators.broadcast import broadcast_if_small
from riskstream.operators.clicks import WINDOW_SECONDS, countable_clicks, window_duration

SOURCE_LIVE = "live"
SOURCE_STORED = "stored"


def click_progress(clicks: DataFrame, window_seconds: int = WINDOW_SECONDS) -> DataFrame:
    """Per user and click second, the running count of actions within its window.

    Clicks are first reduced to one row per (user, second) (an aggregate that
    shrinks bursts map-side); the running sum then covers at most one window
    of seconds per partition.
    """
    win = F.window("row_time", window_duration(window_seconds))
    per_second = (countable_clicks(clicks)
                  .groupBy("user_id", "row_time", win.start.alias("window_start"))
                  .agg(F.count("action").alias("n")))
    so_far = (Window.partitionBy("user_id", "window_start").orderBy("row_time")
              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return per_second.withColumn("live_count", F.sum("n").over(so_far)).drop("n")


def score_transactions(requests: DataFrame, clicks: DataFrame, history: DataFrame,
                       time_col: str = "requested_at", max_clicks: int = rules.MAX_CLICKS,
                       window_seconds: int = WINDOW_SECONDS) -> DataFrame:
    """Score requests (with an exact ``user_id``) as of ``time_col``.

    live_count: actions in the user's latest window holding a click at or
    before the request time, counting only clicks up to that time.
    stored_count: greatest click_count among the user's feature rows at the
    latest event time up to the request; 0 reads as null.
    """
    # Only the requested users' clicks and features are counted and joined.
    users = broadcast_if_small(requests.select("user_id").distinct())
    clicks, history = (side.join(users, "user_id", "left_semi") for side in (clicks, history))
    progress = click_progress(clicks, window_seconds).drop("window_start")
    stored_rows = history.select("user_id", "event_timestamp",
                                 F.col("click_count").alias("_stored"))
    both = asof_latest_many(requests, ["user_id"], time_col, [
        AsofSide(progress, "row_time", ("live_count",), "_live_time"),
        AsofSide(stored_rows, "event_timestamp", ("_stored",), "_stored_time"),
    ])
    stored = F.when(F.col("_stored") != 0, F.col("_stored"))
    count = F.coalesce(F.col("live_count"), stored)
    source = (F.when(F.col("live_count").isNotNull(), F.lit(SOURCE_LIVE))
              .when(stored.isNotNull(), F.lit(SOURCE_STORED)))
    return (both.withColumn("stored_count", stored)
            .withColumn("click_count", count)
            .withColumn("source", source)
            .withColumn("decision", rules.transaction_decision(F.col("click_count"), max_clicks))
            .drop("_live_time", "_stored_time", "_stored"))

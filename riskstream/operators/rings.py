"""Bot rings: accounts whose bursts come from shared addresses."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riskstream.operators.clicks import MAX_CLICKS, WINDOW_SECONDS, countable_clicks, window_duration
from riskstream.operators.components import connected_components
from riskstream.session import materialize


def burst_addresses(clicks: DataFrame, window_seconds: int = WINDOW_SECONDS,
                    max_clicks: int = MAX_CLICKS) -> DataFrame:
    """Distinct ``user_id, ip_address`` of the clicks counted in bot windows.

    Clicks shrink map-side to one row per user, window and address, and the
    total of a window is taken over those, so the clicks are read once.
    """
    start = F.window("row_time", window_duration(window_seconds)).start
    per_address = (countable_clicks(clicks).where(F.col("action").isNotNull())
                   .groupBy("user_id", start.alias("window_start"), "ip_address")
                   .agg(F.count(F.lit(1)).alias("n")))
    total = F.sum("n").over(Window.partitionBy("user_id", "window_start"))
    return (per_address.withColumn("total", total).where(F.col("total") > max_clicks)
            .select("user_id", "ip_address").distinct())


def bot_rings(clicks: DataFrame) -> DataFrame:
    """``user_id, ring_id, ring_users`` for every user with a bot window.

    Users are linked when counted clicks of their bot windows carry the same
    address; null and empty addresses link nobody.  Each user of an address is
    linked to its smallest user only, so an address shared by n users gives n
    links, not n squared.  A ring is named after its smallest user.
    """
    seen = materialize(burst_addresses(clicks), "burst_addresses")
    shared = seen.where(F.col("ip_address") != "")
    first = shared.groupBy("ip_address").agg(F.min("user_id").alias("b"))
    links = shared.join(first, "ip_address").select(F.col("user_id").alias("a"), "b")
    rings = connected_components(links).withColumnsRenamed({"node": "user_id", "component": "ring_id"})
    members = (seen.select("user_id").distinct().join(rings, "user_id", "left")
               .withColumn("ring_id", F.coalesce("ring_id", "user_id")))
    sizes = members.groupBy("ring_id").agg(F.count(F.lit(1)).alias("ring_users"))
    return members.join(sizes, "ring_id").select("user_id", "ring_id", "ring_users")

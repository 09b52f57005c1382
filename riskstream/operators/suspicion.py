"""Risk that spreads from known bots over what accounts share."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskstream.session import materialize

# What a user takes over of the mean risk of its links.
PASSED_ON = 0.5
# Rounds go on until no user's risk has grown by more than this share of it.
TOLERANCE = 0.002


def spread_risk(users: DataFrame, uses: DataFrame) -> DataFrame:
    """``user_id, is_bot, risk`` for every user.

    ``users`` has ``user_id, is_bot``, and ``uses`` has one row per message, ``user_id, link``, or
    messages that are counted already: ``n`` in a row.
    Bots have risk 1.  A link's risk is the mean of its users' risks over all messages
    with the link; another user's risk is half the mean of its links' risks over its
    messages, and 0 without links.

    Messages are first added up per user and link.  What bots contribute to a link never
    changes and is summed once; then risk passes between links and other users in
    rounds.  A round halves what is still missing, so few are needed however
    large the graph is; each is written and its lineage cut.
    """
    users = materialize(users, "suspicion")
    messages = F.sum("n") if "n" in uses.columns else F.count(F.lit(1))
    counted = (uses.where(F.col("user_id").isNotNull() & F.col("link").isNotNull())
               .groupBy("user_id", "link").agg(messages.cast("double").alias("n")))
    edges = materialize(counted.join(users, "user_id"), "suspicion")
    links = materialize(edges.groupBy("link").agg(
        F.sum("n").alias("all"), F.sum(F.when(F.col("is_bot"), F.col("n")).otherwise(0.0)).alias("bots")), "suspicion")
    others = edges.where("NOT is_bot").select("user_id", "link", "n")
    risk = None
    while True:
        if risk is None:
            risky = links.select("link", (F.col("bots") / F.col("all")).alias("of_link"))
        else:
            passed = others.join(risk, "user_id").groupBy("link").agg(F.sum(F.col("n") * F.col("risk")).alias("more"))
            risky = links.join(passed, "link", "left").select(
                "link", ((F.col("bots") + F.coalesce("more", F.lit(0.0))) / F.col("all")).alias("of_link"))
        found = others.join(risky, "link").groupBy("user_id").agg(
            (PASSED_ON * F.sum(F.col("n") * F.col("of_link")) / F.sum("n")).alias("risk"))
        before = F.lit(0.0) if risk is None else F.coalesce("before", F.lit(0.0))
        if risk is not None:
            found = found.join(risk.withColumnRenamed("risk", "before"), "user_id", "left")
        stored = materialize(found.select("user_id", "risk", (F.col("risk") - before).alias("grown")), "suspicion")
        risk = stored.select("user_id", "risk")
        if stored.where(F.col("grown") > TOLERANCE * F.col("risk")).isEmpty():
            break
    return users.join(risk, "user_id", "left").select(
        "user_id", "is_bot", F.when(F.col("is_bot"), 1.0).otherwise(F.coalesce("risk", F.lit(0.0))).alias("risk"))

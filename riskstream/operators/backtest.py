"""What the fraud rules would have found under other thresholds."""

from __future__ import annotations

from functools import reduce
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskstream.functions.rules import exceeds
from riskstream.operators.broadcast import broadcast_if_small

# (extreme amount, elevated amount, least risk) of each setting.
SETTINGS = list(product((2500.0, 5000.0, 10000.0), (500.0, 1000.0, 2000.0), (0.3, 0.5, 0.7)))
NAMES = ("extreme_amount", "elevated_amount", "min_risk")


def _exceeded(value: Column, limits: list[float]) -> Column:
    """How many of the limits a value exceeds."""
    return reduce(Column.__add__, [exceeds(value, x).cast("int") for x in limits])


def backtest_rules(labelled: DataFrame, products: DataFrame,
                   settings: list[tuple[float, float, float]] = SETTINGS) -> DataFrame:
    """Alerts, alerts on bot payments and all bot payments of each setting.

    ``labelled`` has ``product_id, amount, is_bot``.  Payments that exceed the same
    thresholds fare alike under every setting, so they are counted once by what they
    exceed, and only these few counts meet the settings.
    """
    limits = [sorted(set(x)) for x in zip(*settings)]
    risks = broadcast_if_small(products.select("product_id", "risk_score", F.lit(True).alias("known")))
    known = F.coalesce("known", F.lit(False))
    counts = (labelled.join(risks, "product_id", "left").groupBy(
        F.when(known, _exceeded(F.col("amount"), limits[0])).otherwise(0).alias("extreme"),
        F.when(known, _exceeded(F.col("amount"), limits[1])).otherwise(0).alias("elevated"),
        F.when(known, _exceeded(F.col("risk_score"), limits[2])).otherwise(0).alias("risky"), "is_bot")
        .agg(F.count(F.lit(1)).alias("n")))
    # Without any payment every setting still has its row.
    none = labelled.sparkSession.createDataFrame([(0, 0, 0, False, 0)], counts.schema)
    tried = F.explode(F.array(*(F.struct(*(F.lit(x).alias(name) for name, x in zip(NAMES, setting)),
                                         *(F.lit(own.index(x)).alias(f"at_{name}") for name, x, own in zip(NAMES, setting, limits)))
                                for setting in settings)))
    rows = counts.unionByName(none).withColumn("setting", tried).select("*", "setting.*")
    alert = ((F.col("extreme") > F.col("at_extreme_amount"))
             | ((F.col("elevated") > F.col("at_elevated_amount")) & (F.col("risky") > F.col("at_min_risk"))))

    def total(condition: Column) -> Column:
        return F.sum(F.when(condition, F.col("n")).otherwise(0))

    return rows.groupBy(*NAMES).agg(total(alert).alias("alerts"), total(alert & F.col("is_bot")).alias("bot_alerts"),
                                    total(F.col("is_bot")).alias("bot_payments"))

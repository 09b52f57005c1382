"""Bulk purchases: payments far above what their product usually sells for."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# A payment is unusual from so many times its product's usual amount.
LEAST_RATIO = 5.0
# Amounts are first counted in bands, so many for each factor of e.
BANDS = 64


def usual_amounts(payments: DataFrame) -> DataFrame:
    """``product_id, usual_amount``: the median amount of each product, always one really paid.

    ``payments`` has positive finite amounts.  They are counted per product and amount,
    then per band of amounts; only the band that holds a product's median is
    ordered, so a product that makes most of the sales is never sorted as a whole.
    """
    amounts = (payments.groupBy("product_id", "amount").agg(F.count(F.lit(1)).alias("n"))
               .withColumn("band", F.floor(F.log("amount") * BANDS)))
    product = Window.partitionBy("product_id")
    bands = (amounts.groupBy("product_id", "band").agg(F.sum("n").alias("size"))
             .withColumn("total", F.sum("size").over(product))
             .withColumn("upto", F.sum("size").over(product.orderBy("band")))
             .where((2 * F.col("upto") >= F.col("total")) & (2 * (F.col("upto") - F.col("size")) < F.col("total")))
             .select("product_id", "band", "total", (F.col("upto") - F.col("size")).alias("below")))
    upto = F.col("below") + F.sum("n").over(product.orderBy("amount"))
    return (amounts.join(bands, ["product_id", "band"]).withColumn("upto", upto)
            .where(2 * F.col("upto") >= F.col("total"))
            .groupBy("product_id").agg(F.min("amount").alias("usual_amount")))


def bulk_payments(payments: DataFrame, least_ratio: float = LEAST_RATIO) -> DataFrame:
    """The payments at ``least_ratio`` times their product's usual amount or more, with that amount.

    Payments without a product or a positive finite amount neither count nor appear.
    """
    counted = payments.where(F.col("product_id").isNotNull() & (F.col("amount") > 0) & (F.col("amount") < float("inf")))
    return (counted.join(usual_amounts(counted), "product_id")
            .where(F.round(F.col("amount") / F.col("usual_amount"), 2) >= least_ratio))

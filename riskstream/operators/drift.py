"""How far the values that a model is served have moved from those it was trained on."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def feature_drift(training: DataFrame, served: DataFrame, features: list[str]) -> DataFrame:
    """Rows, nulls and drift of each feature.

    ``drift`` is half the sum, over all values and null, of the difference between the
    value's shares of the two sides: 0 if they are distributed alike, 1 if no value is
    common to both, null if a side is empty.
    """
    def values(rows: DataFrame, side: str) -> DataFrame:
        cells = F.explode(F.array(*(F.struct(F.lit(x).alias("feature"), F.col(x).cast("string").alias("value")) for x in features)))
        return (rows.select(cells.alias("cell")).groupBy("cell.feature", "cell.value").agg(F.count(F.lit(1)).alias("n"))
                .withColumn("side", F.lit(side)))

    spark = training.sparkSession
    # A feature without rows on either side is reported as well.
    none = spark.createDataFrame([(x, None, 0, "training") for x in features], "feature string, value string, n long, side string")
    def of(side: str) -> Column:
        return F.sum(F.when(F.col("side") == side, F.col("n")).otherwise(0)).alias(side)
    counts = (values(training, "training").unionByName(values(served, "served")).unionByName(none)
              .groupBy("feature", "value").agg(of("training"), of("served")))
    null = F.col("value").isNull()
    totals = counts.groupBy("feature").agg(
        F.sum("training").alias("training_rows"), F.sum(F.when(null, F.col("training")).otherwise(0)).alias("training_nulls"),
        F.sum("served").alias("served_rows"), F.sum(F.when(null, F.col("served")).otherwise(0)).alias("served_nulls"))
    apart = F.abs(F.try_divide("training", "training_rows") - F.try_divide("served", "served_rows"))
    return (counts.join(totals, "feature").groupBy(*totals.columns).agg((F.sum(apart) / 2).alias("drift")))

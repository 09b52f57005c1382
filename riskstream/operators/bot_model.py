"""Bot payment model: how likely a payment comes from a bot, before its clicks are counted.

Bots pay a multiple of a product's price, so the model is a logistic regression
over the amount and its ratio to the catalog price.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskstream.operators.broadcast import broadcast_if_small
from riskstream.operators.clicks import MAX_CLICKS, WINDOW_SECONDS, countable_clicks, window_duration

# A payment is a bot's when a bot window of its user starts in the minute up to it.
LOOKBACK_WINDOWS = 6
FEATURES = ["log_amount", "log_ratio", "no_amount", "no_price"]


def _slot(time: str) -> Column:
    """Start of the click window that holds ``time``; null for null."""
    micros = F.unix_micros(time)
    return F.timestamp_micros(micros - F.pmod(micros, F.lit(WINDOW_SECONDS * 1_000_000)))


def label_payments(payments: DataFrame, clicks: DataFrame, known_before) -> DataFrame:
    """Add ``is_bot`` and ``was_bot``, the same as told by clicks received before ``known_before`` alone.

    Each bot window is spread over the slots of payments that it marks, so
    payments find theirs by equality; in the last slot only the first instant counts.
    """
    start = F.window("row_time", window_duration(WINDOW_SECONDS)).start
    early = F.when(F.col("broker_ts") < F.lit(known_before), F.col("action"))
    marks = (countable_clicks(clicks).groupBy("user_id", start.alias("start"))
             .agg(F.count("action").alias("n"), F.count(early).alias("n_early")).where(F.col("n") > MAX_CLICKS)
             .select("user_id", "start", (F.col("n_early") > MAX_CLICKS).alias("early"),
                     F.explode(F.sequence(F.lit(0), F.lit(LOOKBACK_WINDOWS))).alias("step"))
             .withColumn("slot", F.timestamp_micros(F.unix_micros("start")
                                                    + F.col("step") * F.lit(WINDOW_SECONDS * 1_000_000)))
             .withColumn("whole", F.col("step") < LOOKBACK_WINDOWS)
             .groupBy("user_id", "slot")
             .agg(F.bool_or("whole").alias("whole"), F.bool_or("early").alias("early"),
                  F.bool_or(F.col("whole") & F.col("early")).alias("whole_early")))
    at_start = F.col("whole").isNotNull() & (F.col("event_time") == F.col("slot"))
    return (payments.withColumn("slot", _slot("event_time")).join(marks, ["user_id", "slot"], "left")
            .withColumn("is_bot", F.coalesce(F.col("whole") | at_start, F.lit(False)))
            .withColumn("was_bot", F.coalesce(F.col("whole_early") | (F.col("early") & at_start), F.lit(False)))
            .drop("slot", "whole", "early", "whole_early"))


def with_features(payments: DataFrame, products: DataFrame) -> DataFrame:
    """Add the model's features; unusable amounts and unknown prices are flagged and read as neutral."""
    prices = broadcast_if_small(products.select("product_id", "price"))
    amount = F.when((F.col("amount") >= 0) & (F.col("amount") < float("inf")), F.col("amount"))
    price = F.when((F.col("price") > 0) & (F.col("price") < float("inf")), F.col("price"))
    zero = F.lit(0.0)
    return (payments.join(prices, "product_id", "left")
            .withColumn("log_amount", F.coalesce(F.log1p(amount), zero))
            .withColumn("log_ratio", F.coalesce(F.log1p(amount / price), zero))
            .withColumn("no_amount", amount.isNull().cast("double"))
            .withColumn("no_price", price.isNull().cast("double"))
            .drop("price"))


def train_bot_model(labelled: DataFrame, label: str = "was_bot") -> PipelineModel:
    """Fit the model on every row of ``labelled`` (at least one), which holds the features and the label."""
    rows = labelled.select(*FEATURES, F.col(label).cast("double").alias("label"))
    return Pipeline(stages=[VectorAssembler(inputCols=FEATURES, outputCol="features"),
                            LogisticRegression(maxIter=50)]).fit(rows)


def score_payments(payments: DataFrame, model: PipelineModel) -> DataFrame:
    """Add ``score``, the probability that the payment is a bot's."""
    return (model.transform(payments).withColumn("score", vector_to_array("probability")[1])
            .drop("features", "rawPrediction", "probability", "prediction"))


def separation(scored: DataFrame) -> float:
    """The share of pairs in which the bot payment outscores the other one (area under the ROC curve)."""
    rows = scored.select("score", F.col("is_bot").cast("double").alias("label"))
    return BinaryClassificationEvaluator(rawPredictionCol="score").evaluate(rows)

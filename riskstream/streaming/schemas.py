"""Schemas of the tables the streaming jobs maintain."""

from __future__ import annotations

from pyspark.sql import types as T

from riskstream.operators.quality import REPORT_SCHEMA
from riskstream.sources.tables import ALERT_SCHEMA

WINDOW_COUNT_SCHEMA = T.StructType([
    T.StructField("user_id", T.StringType()),
    T.StructField("window_start", T.TimestampType()),
    T.StructField("window_end", T.TimestampType()),
    T.StructField("click_count", T.LongType()),
])

ALERT_LINE_SCHEMA = T.StructType([
    T.StructField("user_id", T.StringType()),
    T.StructField("window_end", T.TimestampType()),
    T.StructField("click_count", T.LongType()),
    T.StructField("line", T.StringType()),
])

QUALITY_REPORT_SCHEMA = REPORT_SCHEMA

USER_ALERTS_SCHEMA = T.StructType([
    T.StructField("user_id", T.StringType()),
    T.StructField("alerts", T.LongType()),
])

ALERT_FIGURES_SCHEMA = T.StructType([
    T.StructField("total_alerts", T.LongType()),
    T.StructField("unique_users", T.LongType()),
    T.StructField("top_user", T.StringType()),
    T.StructField("top_alerts", T.LongType()),
    T.StructField("top_label", T.StringType()),
])

FEATURE_SNAPSHOT_SCHEMA = T.StructType([
    T.StructField("user_id", T.StringType()),
    T.StructField("click_count", T.LongType()),
    T.StructField("is_blocked", T.LongType()),
    T.StructField("blocking_reason", T.StringType()),
    T.StructField("event_timestamp", T.TimestampType()),
])

# A stored alert as written by a micro-batch: its payment's position (for
# last-write-wins across batches) and the time the batch stored it.
ALERT_DELTA_SCHEMA = T.StructType(
    [f for f in ALERT_SCHEMA.fields if f.name != "alert_timestamp"]
    + [T.StructField("broker_ts", T.TimestampType()),
       T.StructField("kafka_partition", T.IntegerType()),
       T.StructField("kafka_offset", T.LongType()),
       T.StructField("stored_at", T.TimestampType())])

PRODUCT_DELTA_SCHEMA = T.StructType([
    T.StructField("product_id", T.IntegerType()),
    T.StructField("name", T.StringType()),
    T.StructField("category", T.StringType()),
    T.StructField("price", T.DoubleType()),
    T.StructField("risk_score", T.DoubleType()),
    T.StructField("updated_at", T.TimestampType()),
    T.StructField("update_id", T.LongType()),
])

DECISION_SCHEMA = T.StructType([
    T.StructField("request_id", T.LongType()),
    T.StructField("user_id", T.StringType()),
    T.StructField("requested_at", T.TimestampType()),
    T.StructField("live_count", T.LongType()),
    T.StructField("stored_count", T.LongType()),
    T.StructField("click_count", T.LongType()),
    T.StructField("source", T.StringType()),
    T.StructField("decision", T.StringType()),
])

OFFSET_RANGE_SCHEMA = T.StructType([
    T.StructField("kafka_partition", T.IntegerType()),
    T.StructField("block", T.LongType()),
    T.StructField("first_offset", T.LongType()),
    T.StructField("last_offset", T.LongType()),
])

# A payment with the clicks found for it in one micro-batch.
BURST_PAYMENT_SCHEMA = T.StructType([
    T.StructField("kafka_partition", T.IntegerType()),
    T.StructField("kafka_offset", T.LongType()),
    T.StructField("transaction_id", T.StringType()),
    T.StructField("user_id", T.StringType()),
    T.StructField("product_id", T.IntegerType()),
    T.StructField("amount", T.DoubleType()),
    T.StructField("event_time", T.TimestampType()),
    T.StructField("burst_clicks", T.LongType()),
])

# A click or payment that can be part of a burst; clicks have no transaction, product or amount.
ARRIVAL_SCHEMA = T.StructType([x for x in BURST_PAYMENT_SCHEMA if x.name != "burst_clicks"] + [T.StructField("is_click", T.BooleanType())])

# What a user did within half an hour, as far as one micro-batch tells.
VISIT_PART_SCHEMA = T.StructType([
    T.StructField("user_id", T.StringType()),
    T.StructField("half_hour", T.LongType()),
    T.StructField("first_time", T.TimestampType()),
    T.StructField("last_time", T.TimestampType()),
    T.StructField("clicks", T.LongType()),
    T.StructField("payments", T.LongType()),
])

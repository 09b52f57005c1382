"""Streams over the landed tables agree with the batch jobs where their laws say so."""

import os

import pytest
from pyspark.sql import functions as F

from riskstream.plans import alerts, clickstream, payments, streams


SCALES = ["sf0.01", "odd"]


@pytest.fixture(params=SCALES)
def scale(request):
    return request.param


def base(data_root, scale):
    return os.path.join(data_root, scale)


def rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_live_feed_equals_batch_counters_without_drops(spark, data_root, scale):
    # One micro-batch carries the whole topic, so no click is behind the watermark.
    assert rows(streams.live_feed_stream(spark, base(data_root, scale))) == \
        rows(clickstream.live_click_counters(spark, base(data_root, scale)))


def test_bot_stream_emits_closed_bot_windows_once(spark, data_root, scale):
    emitted = streams.bot_detection_stream(spark, base(data_root, scale))
    assert emitted.groupBy("user_id", "window_start").count().where("count > 1").count() == 0
    batch = clickstream.bot_windows(spark, base(data_root, scale))
    latest = clickstream.parse_click_messages(spark, base(data_root, scale)).agg(F.max("row_time")).first()[0]
    closed = batch.where(F.col("window_end") <= F.lit(latest) - F.expr("INTERVAL 1 SECOND"))
    assert rows(emitted) == rows(closed)


def test_quality_stream_sums_equal_batch_report(spark, data_root, scale):
    reports = streams.click_quality_stream(spark, base(data_root, scale))
    sums = {r.rule: (r.e, r.u) for r in reports.where("element_count IS NOT NULL")
            .groupBy("rule").agg(F.sum("element_count").alias("e"),
                                 F.sum("unexpected_count").alias("u")).collect()}
    batch = {r.rule: (r.element_count, r.unexpected_count)
             for r in clickstream.click_quality_report(spark, base(data_root, scale)).collect()
             if r.element_count is not None}
    assert sums == batch
    assert reports.groupBy("batch_id").count().where("count != 4").count() == 0


def test_alert_stream_equals_backfill_except_new_timestamps(spark, data_root, scale):
    streamed = streams.fraud_alert_stream(spark, base(data_root, scale)).drop("alert_timestamp")
    backfill = payments.fraud_alert_backfill(spark, base(data_root, scale)).drop("alert_timestamp")
    assert rows(streamed) == rows(backfill)


def test_alert_summary_stream_equals_batch(spark, data_root, scale):
    assert rows(streams.alert_summary_stream(spark, base(data_root, scale))) == \
        rows(alerts.alerts_per_user(spark, base(data_root, scale)))

"""Every job that can be stated in SQL equals its reference statement (DuckDB).

Runs on the sf0.01 tables and on the small copy with nulls, repeated rows
and repeated keys.
"""

import os

import pytest

from riskstream.plans import alerts, catalog, clickstream, features, payments, scoring, streams, suspects
from tests.oracle import compare

JOBS = {
    "parse_click_messages": (clickstream.parse_click_messages, clickstream.PARSE_CLICK_MESSAGES_SQL),
    "bad_click_messages": (clickstream.bad_click_messages, clickstream.BAD_CLICK_MESSAGES_SQL),
    "click_quality_report": (clickstream.click_quality_report, clickstream.CLICK_QUALITY_REPORT_SQL),
    "click_type_conformity": (clickstream.click_type_conformity, clickstream.CLICK_TYPE_CONFORMITY_SQL),
    "publish_clean_clicks": (clickstream.publish_clean_clicks, clickstream.PUBLISH_CLEAN_CLICKS_SQL),
    "bot_windows": (clickstream.bot_windows, clickstream.BOT_WINDOWS_SQL),
    "click_window_counts": (clickstream.click_window_counts, clickstream.CLICK_WINDOW_COUNTS_SQL),
    "live_click_counters": (clickstream.live_click_counters, clickstream.LIVE_CLICK_COUNTERS_SQL),
    "bot_alert_log_lines": (clickstream.bot_alert_log_lines, clickstream.BOT_ALERT_LOG_LINES_SQL),
    "late_clicks": (clickstream.late_clicks, clickstream.LATE_CLICKS_SQL),
    "click_feature_rows": (clickstream.click_feature_rows, clickstream.CLICK_FEATURE_ROWS_SQL),
    "parse_payment_messages": (payments.parse_payment_messages, payments.PARSE_PAYMENT_MESSAGES_SQL),
    "bad_payment_messages": (payments.bad_payment_messages, payments.BAD_PAYMENT_MESSAGES_SQL),
    "publish_clean_payments": (payments.publish_clean_payments, payments.PUBLISH_CLEAN_PAYMENTS_SQL),
    "payment_type_conformity": (payments.payment_type_conformity, payments.PAYMENT_TYPE_CONFORMITY_SQL),
    "enrich_transactions": (payments.enrich_transactions, payments.ENRICH_TRANSACTIONS_SQL),
    "fraud_alerts": (payments.fraud_alerts, payments.FRAUD_ALERTS_SQL),
    "orphan_payments": (payments.orphan_payments, payments.ORPHAN_PAYMENTS_SQL),
    "transaction_id_conflicts": (payments.transaction_id_conflicts, payments.TRANSACTION_ID_CONFLICTS_SQL),
    "fraud_alert_backfill": (payments.fraud_alert_backfill, payments.FRAUD_ALERT_BACKFILL_SQL),
    "fraud_alerts_asof_catalog": (payments.fraud_alerts_asof_catalog, payments.FRAUD_ALERTS_ASOF_CATALOG_SQL),
    "catalog_upsert": (catalog.catalog_upsert, catalog.CATALOG_UPSERT_SQL),
    "catalog_versions": (catalog.catalog_versions, catalog.CATALOG_VERSIONS_SQL),
    "parse_alert_lines": (alerts.parse_alert_lines, alerts.PARSE_ALERT_LINES_SQL),
    "alerts_per_user": (alerts.alerts_per_user, alerts.ALERTS_PER_USER_SQL),
    "top_suspects": (alerts.top_suspects, alerts.TOP_SUSPECTS_SQL),
    "alert_report_job": (alerts.alert_report_job, alerts.ALERT_REPORT_JOB_SQL),
    "activity_shift_job": (clickstream.activity_shift_job, clickstream.ACTIVITY_SHIFT_JOB_SQL),
    "alert_reason_counts": (alerts.alert_reason_counts, alerts.ALERT_REASON_COUNTS_SQL),
    "feature_materialize": (features.feature_materialize, features.FEATURE_MATERIALIZE_SQL),
    "feature_materialize_incremental": (features.feature_materialize_incremental,
                                        features.FEATURE_MATERIALIZE_INCREMENTAL_SQL),
    "feature_lookup": (features.feature_lookup, features.FEATURE_LOOKUP_SQL),
    "profile_status": (features.profile_status, features.PROFILE_STATUS_SQL),
    "feature_refresh_job": (features.feature_refresh_job, features.FEATURE_REFRESH_JOB_SQL),
    "point_in_time_features": (features.point_in_time_features, features.POINT_IN_TIME_FEATURES_SQL),
    "bot_payment_training_rows": (features.bot_payment_training_rows,
                                  features.BOT_PAYMENT_TRAINING_ROWS_SQL),
    "transaction_scoring_job": (scoring.transaction_scoring_job, scoring.TRANSACTION_SCORING_JOB_SQL),
    "user_risk_profile": (suspects.user_risk_profile, suspects.USER_RISK_PROFILE_SQL),
    "bot_rings": (suspects.bot_rings, suspects.BOT_RINGS_SQL),
    "alert_feature_refresh_job": (features.alert_feature_refresh_job, features.ALERT_FEATURE_REFRESH_JOB_SQL),
    "alert_reconciliation_job": (payments.alert_reconciliation_job, payments.ALERT_RECONCILIATION_JOB_SQL),
    "payment_quality_report": (streams.payment_quality_report, payments.PAYMENT_QUALITY_REPORT_SQL),
    "alert_table_compaction": (streams.alert_table_compaction, streams.ALERT_TABLE_COMPACTION_SQL),
    "fraud_rule_backtest_job": (payments.fraud_rule_backtest_job, payments.FRAUD_RULE_BACKTEST_JOB_SQL),
    "unusual_payment_job": (payments.unusual_payment_job, payments.UNUSUAL_PAYMENT_JOB_SQL),
    "feature_drift_job": (features.feature_drift_job, features.FEATURE_DRIFT_JOB_SQL),
    "burst_payment_stream": (streams.burst_payment_stream, streams.BURST_PAYMENT_STREAM_SQL),
    "visit_stream": (streams.visit_stream, streams.VISIT_STREAM_SQL),
    "alert_summary_stream": (streams.alert_summary_stream, alerts.ALERTS_PER_USER_SQL),
    "feature_snapshot_stream": (streams.feature_snapshot_stream, features.FEATURE_MATERIALIZE_SQL),
}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(JOBS))
def test_job_equals_reference_sql(spark, data_root, name, scale):
    base = os.path.join(data_root, scale)
    if not os.path.isdir(base):
        pytest.skip(f"no {scale} tables")
    job, sql = JOBS[name]
    diff = compare(job(spark, base), sql, base, json_columns=("value",))
    assert diff is None, diff


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_results_are_not_empty(spark, data_root, scale):
    base = os.path.join(data_root, scale)
    for name in ["fraud_alerts", "bot_windows", "parse_alert_lines", "point_in_time_features",
                 "transaction_scoring_job", "fraud_alerts_asof_catalog"]:
        assert JOBS[name][0](spark, base).count() > 0, name


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_unique_user_estimate_within_five_percent(spark, data_root, scale):
    base = os.path.join(data_root, scale)
    estimate = alerts.alert_unique_users_approx(spark, base).collect()
    exact = alerts.alerts_per_user(spark, base).count()
    assert len(estimate) == 1
    assert abs(estimate[0].unique_users_estimate - exact) <= 0.05 * exact


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_alert_feature_rows_follow_the_archive(spark, data_root, scale):
    from pyspark.sql import functions as F

    from riskstream.sources import tables

    base = os.path.join(data_root, scale)
    rows = alerts.alert_feature_rows(spark, base)
    archive = tables.read_alert_archive(spark, base)
    stats = rows.agg(F.count(F.lit(1)).alias("n"), F.countDistinct("event_timestamp").alias("stamps"),
                     F.min("is_blocked").alias("b0"), F.max("is_blocked").alias("b1"),
                     F.min("click_count").alias("c0"), F.max("click_count").alias("c1")).first()
    assert stats.n == archive.count() and stats.stamps == 1
    assert (stats.b0, stats.b1, stats.c0, stats.c1) == (1, 1, 12, 12)
    got = sorted((r.user_id or "", r.blocking_reason or "") for r in rows.collect())
    want = sorted((r.user_id or "", r.fraud_reason or "") for r in archive.collect())
    assert got == want

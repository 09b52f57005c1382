"""Jobs that publish a table can run again and again into one target."""

import datetime as dt
import json
import os

import pytest

from riskstream.plans import alerts, clickstream, features, payments, scoring, suspects
from riskstream.sources.sinks import current_version, publish_table, read_current
from riskstream.sources.tables import SCHEMAS

T0 = dt.datetime(2026, 3, 5, 9, 30, 0)


def landed(spark, folder, users):
    """Small tables made up for the test, with rows for each of the users."""
    def message(n, hour, **body):
        return 0, n, T0 + dt.timedelta(hours=hour), json.dumps(body)

    rows = {
        "click_messages": [message(20 * n + k, 0, user_id=user, timestamp=f"{T0:%Y-%m-%d %H:%M}:0{k // 2}", action="click")
                           for n, user in enumerate(users) for k in range(14)],
        "payment_messages": [message(n, hour, transaction_id=f"t{n}-{hour}", user_id=user, product_id=1, amount=6000.0 + n,
                                     timestamp=int(T0.timestamp() * 1000))
                             for n, user in enumerate(users) for hour in (0, 24 * 9)],
        "product_catalog": [(1, "lamp", "home", 200.0, 0.9)],
        "user_features": [(user, 3, None, 0, None, T0) for user in users],
        "alert_archive": [(f"old-{user}", user, 9000.0, "lamp", 0.1, "MONTANT_EXTREME", T0) for user in users],
        "score_requests": [(n, T0, user) for n, user in enumerate(users)],
        "alert_log": [(n, f"t|{user}|12") for n, user in enumerate(users)],
    }
    for name, values in rows.items():
        spark.createDataFrame(values, SCHEMAS[name]).coalesce(1).write.parquet(f"{folder}/{name}.parquet")
    return folder


@pytest.fixture(scope="module")
def days(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("days"))
    return landed(spark, f"{folder}/first", ["ann", "bob"]), landed(spark, f"{folder}/second", ["ann", "bob", "cid"])


def files(folder):
    return {os.path.join(top, name): os.path.getmtime(os.path.join(top, name)) for top, _, names in os.walk(folder) for name in names}


# Each job with the tables that it publishes below its target, the one it returns first.
JOBS = [
    (features.feature_materialize, [""]), (features.alert_feature_refresh_job, [""]),
    (payments.fraud_alert_backfill, ["/alerts", "/quarantine"]), (alerts.alert_report_job, ["/figures", "/listing"]),
    (scoring.transaction_scoring_job, [""]), (clickstream.click_quality_report, [""]),
    (clickstream.publish_clean_clicks, ["/messages"]), (payments.publish_clean_payments, ["/messages"]),
    (payments.alert_reconciliation_job, ["/audit", "/missing"]), (suspects.bot_payment_model_job, ["/scores", "/report"]),
]


@pytest.mark.parametrize("job, published", JOBS, ids=[job.__name__ for job, _ in JOBS])
def test_second_run_replaces_what_readers_see(spark, days, scratch, job, published):
    target = f"{scratch}/target"
    first = job(spark, days[0], target=target)
    before, rows = files(target), first.count()
    current = [current_version(spark, target + table) for table in published]
    second = job(spark, days[1], target=target)
    assert before.items() <= files(target).items()              # nothing was replaced or deleted
    assert first.count() == rows                                # nor changed for a reader that has begun
    assert all(current_version(spark, target + table) > old for table, old in zip(published, current))
    if job is not features.alert_feature_refresh_job:           # this one returns what it looked up in its table
        shared = [x for x in second.columns if x in read_current(spark, target + published[0]).columns]
        assert sorted(map(str, read_current(spark, target + published[0]).select(shared).collect())) == \
            sorted(map(str, second.select(shared).collect()))


def test_a_version_cut_off_while_written_is_not_current(spark, scratch):
    table = f"{scratch}/t"
    with pytest.raises(FileNotFoundError):
        current_version(spark, table)
    publish_table(spark.range(3), table)
    os.makedirs(f"{table}/version={10 ** 19}/_temporary")
    assert read_current(spark, table).count() == 3

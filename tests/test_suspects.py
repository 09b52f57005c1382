"""Bot rings and the bot payment model."""

import datetime as dt
import os

import pytest
from pyspark.ml import PipelineModel

from riskstream.operators.bot_model import label_payments
from riskstream.operators.rings import bot_rings
from riskstream.plans import suspects
from riskstream.sources.sinks import current_version, read_current

T0 = dt.datetime(2026, 5, 4, 8, 0, 0)
CLICKS = "user_id string, row_time timestamp, ip_address string, action string, broker_ts timestamp"


def burst(user, addresses, start=0, clicks=12):
    """Made-up clicks of one user within one window, cycling through the addresses."""
    at = T0 + dt.timedelta(seconds=start)
    return [(user, at, addresses[n % len(addresses)], "click", at) for n in range(clicks)]


def test_rings_follow_chains_of_shared_addresses(spark):
    chain = [row for n in range(9) for row in burst(f"bot{n}", [f"ip{n}", f"ip{n + 1}"], start=600 * n)]
    rows = (chain + burst("alone", [None, ""]) + burst("other", ["", None])
            + burst("shopper", ["ip3"], clicks=10))  # not a bot, so it neither appears nor links
    rings = {r.user_id: (r.ring_id, r.ring_users) for r in bot_rings(spark.createDataFrame(rows, CLICKS)).collect()}
    assert rings == {**{f"bot{n}": ("bot0", 9) for n in range(9)}, "alone": ("alone", 1), "other": ("other", 1)}


def test_risk_reads_each_click_once(spark, monkeypatch):
    read = spark.sparkContext.accumulator(0)

    def counted(row):
        read.add(1)
        return row

    rows = burst("bot", ["ip1"]) + burst("friend", ["ip1", None], clicks=10) + [("idle", None, "", None, T0), (None, T0, "ip1", "click", T0)]
    clicks = spark.createDataFrame(spark.sparkContext.parallelize(rows, 2).map(counted), CLICKS)
    monkeypatch.setattr(suspects, "clicks", lambda *_: clicks)
    monkeypatch.setattr(suspects, "payments", lambda *_: spark.createDataFrame([], "user_id string, product_id int"))
    found = {r.user_id: (r.is_bot, r.risk) for r in suspects.suspect_risk_job(spark, "").collect()}
    assert read.value == len(rows)
    # The friend shares ip1: r = (12 + 5 r) / 17 / 2.
    assert found["bot"] == (True, 1.0) and found["idle"] == (False, 0.0)
    assert found["friend"] == (False, pytest.approx(12 / 29, rel=0.01)) and len(found) == 3


def test_no_bots_no_rings(spark):
    assert bot_rings(spark.createDataFrame([], CLICKS)).isEmpty()


def test_label_covers_the_minute_up_to_the_payment(spark):
    clicks = spark.createDataFrame(burst("bot", ["ip"], start=60), CLICKS)
    seconds = {0: 59.999, 1: 60, 2: 119.5, 3: 120, 4: 120.001, 5: None}
    payments = spark.createDataFrame(
        [(n, "bot", None if s is None else T0 + dt.timedelta(seconds=s)) for n, s in seconds.items()]
        + [(6, None, T0 + dt.timedelta(seconds=60)), (7, "shopper", T0 + dt.timedelta(seconds=60))],
        "n int, user_id string, event_time timestamp")
    late = label_payments(payments, clicks, T0).collect()
    assert {r.n for r in late if r.is_bot} == {1, 2, 3} and len(late) == 8
    assert not any(r.was_bot for r in late)
    early = label_payments(payments, clicks, T0 + dt.timedelta(hours=1)).collect()
    assert {r.n for r in early if r.was_bot} == {1, 2, 3}


def test_model_separates_bot_payments_it_has_not_seen(spark, data_root, scratch):
    scored = suspects.bot_payment_model_job(spark, os.path.join(data_root, "sf0.01"), target=scratch)
    report = read_current(spark, f"{scratch}/report").first()
    assert report.payments == scored.count() and report.bot_payments >= 100
    assert report.separation >= 0.9
    assert scored.where("score between 0 and 1").count() == report.payments
    assert PipelineModel.load(current_version(spark, f"{scratch}/model")).stages
    untrained = suspects.bot_payment_model_job(spark, os.path.join(data_root, "sf0.001"), cut=dt.datetime(2000, 1, 1))
    assert untrained.where("score <> 0").isEmpty() and not untrained.isEmpty()

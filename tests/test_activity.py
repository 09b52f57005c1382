"""Jobs that follow users over clicks and payments: bursts, visits and the spread of risk."""

import datetime as dt
import json
import random

import numpy as np
import pytest

from riskstream.operators.suspicion import spread_risk
from riskstream.sources.tables import MESSAGE_SCHEMA
from riskstream.streaming import activity
from riskstream.streaming.sources import stream_table

T0 = dt.datetime(2031, 2, 11, 21, 5, 0)


def messages():
    """Made-up clicks and payments of three users over two hours, in the order of the broker."""
    draw = random.Random(8)
    clicks, payments = [], []
    for user in ("ann", "bob", None):
        at = 0.0
        while at < 7200:
            at += draw.choice([0.4, 0.4, 0.4, 0.4, 1, 200, 1790, 1800, 1900])
            time = T0 + dt.timedelta(seconds=int(at))
            if draw.random() < 0.2:
                body = {"transaction_id": f"t{len(payments)}", "user_id": user, "amount": 5.0, "timestamp": int(time.timestamp()) * 1000}
                payments.append((time, body))
            else:
                clicks.append((time, {"user_id": user, "timestamp": f"{time:%Y-%m-%d %H:%M:%S}", "action": draw.choice(["click", None])}))
    burst = [(T0 + dt.timedelta(hours=3, seconds=k // 3), {"user_id": "ann", "timestamp": f"{T0 + dt.timedelta(hours=3, seconds=k // 3):%Y-%m-%d %H:%M:%S}",
                                                        "action": "buy"}) for k in range(30)]
    paid = [(T0 + dt.timedelta(hours=3, seconds=s), {"transaction_id": f"b{s}", "user_id": "ann", "amount": None,
                                                  "timestamp": int((T0 + dt.timedelta(hours=3, seconds=s)).timestamp()) * 1000}) for s in (2, 3, 9, 19)]
    # Too far from the broker's time to take part.
    paid.append((T0 + dt.timedelta(hours=4), dict(paid[2][1], transaction_id="late")))

    def landed(rows):
        rows = [(n % 2, n, at, json.dumps(body)) for n, (at, body) in enumerate(sorted(rows, key=lambda x: x[0]))]
        return rows[:5] + rows                            # a stretch landed twice

    return landed(clicks + burst), landed(payments + paid)


def test_catches_do_not_depend_on_the_order_of_old_messages(spark, scratch, monkeypatch):
    clicks, payments = messages()
    found = []
    for at_once in (1_000_000, 0):                        # with every micro-batch, and when enough are waiting
        monkeypatch.setattr(activity, "JOINED_AT_ONCE", at_once)
        folder = f"{scratch}/{at_once}"
        for name, rows in (("click_messages", clicks), ("payment_messages", payments)):
            for part in (4, 2, 0, 3, 1):                  # the latest messages land first
                some = rows[len(rows) * part // 5:len(rows) * (part + 1) // 5]
                spark.createDataFrame(some, MESSAGE_SCHEMA).coalesce(1).write.mode("append").parquet(f"{folder}/{name}.parquet")
        activity.start_burst_payments(stream_table(spark, folder, "payment_messages", 1), stream_table(spark, folder, "click_messages", 1),
                                      f"{folder}/caught", f"{folder}/checkpoint").awaitTermination()
        found.append({r.transaction_id: r.burst_clicks for r in activity.read_burst_payments(spark, f"{folder}/caught", 0).collect()})
    sent = {}
    for _, _, _, text in dict.fromkeys(clicks):
        body = json.loads(text)
        if body["action"] and body["user_id"]:
            sent.setdefault(body["user_id"], []).append(dt.datetime.fromisoformat(body["timestamp"]).timestamp())
    expected = {}
    for _, _, _, text in dict.fromkeys(payments):
        body = json.loads(text)
        at = body["timestamp"] / 1000
        if n := sum(at - 10 < x <= at for x in sent.get(body["user_id"], [])):
            expected[body["transaction_id"]] = n
    expected.pop("late")
    assert found == [expected, expected]


def test_catches_and_visits_do_not_depend_on_batches(spark, scratch):
    clicks, payments = messages()
    found = []
    for pieces in ((1, 1), (7, 2)):
        folder = f"{scratch}/{pieces[0]}"
        for name, rows, parts in (("click_messages", clicks, pieces[0]), ("payment_messages", payments, pieces[1])):
            for part in range(parts):
                some = rows[len(rows) * part // parts:len(rows) * (part + 1) // parts]
                spark.createDataFrame(some, MESSAGE_SCHEMA).coalesce(1).write.mode("append").parquet(f"{folder}/{name}.parquet")

        def topic(name):
            return stream_table(spark, folder, f"{name}_messages", 1)

        for _ in range(2):                                # the second start finds nothing new
            activity.start_burst_payments(topic("payment"), topic("click"), f"{folder}/caught", f"{folder}/c0").awaitTermination()
            activity.start_visit_parts(activity.timely_clicks(topic("click")), f"{folder}/a", f"{folder}/c1").awaitTermination()
            activity.start_visit_parts(activity.timely_payments(topic("payment")), f"{folder}/b", f"{folder}/c2").awaitTermination()
        caught = {r.transaction_id: r.burst_clicks for r in activity.read_burst_payments(spark, f"{folder}/caught").collect()}
        visits = sorted(map(tuple, activity.read_visits(spark, f"{folder}/a", f"{folder}/b").collect()))
        found.append((caught, visits))
    assert found[0] == found[1]
    assert {x: n for x, n in found[0][0].items() if x[0] == "b"} == {"b3": 12, "b9": 30}
    # Visits by hand: the distinct messages of each user in order.
    times = {}
    for rows, name in ((clicks, "click"), (payments, "payment")):
        for _, _, broker, text in dict.fromkeys(rows):
            body = json.loads(text)
            at = dt.datetime.fromisoformat(body["timestamp"]) if name == "click" else dt.datetime.fromtimestamp(body["timestamp"] / 1000)
            if body["user_id"] and abs(broker - at) <= dt.timedelta(minutes=10):
                times.setdefault(body["user_id"], []).append((at, name))
    want = []
    for user, own in times.items():
        run = []
        for at, name in [*sorted(own), (dt.datetime.max, "")]:
            if run and at - run[-1][0] >= dt.timedelta(minutes=30):
                want.append((user, run[0][0], run[-1][0], sum(n == "click" for _, n in run), sum(n == "payment" for _, n in run)))
                run = []
            run.append((at, name))
    assert found[0][1] == sorted(want)


@pytest.mark.parametrize("seed", range(3))
def test_risk_solves_its_equations(spark, seed):
    draw = random.Random(seed)
    users = [f"u{n}" for n in range(30)] + ["lonely"]
    bots = set(users[:3])
    # Links form a chain, so that some users are far from every bot.
    uses = [(u, f"l{min(24, max(0, int(u[1:]) + draw.randint(-1, 1)))}") for u in users[:-1] for _ in range(draw.randint(1, 6))]
    uses += [("lonely", None), (None, "l1")]
    got = {r.user_id: r.risk for r in spread_risk(
        spark.createDataFrame([(u, u in bots) for u in users], "user_id string, is_bot boolean"),
        spark.createDataFrame(uses, "user_id string, link string")).collect()}
    real = [x for x in uses if None not in x]
    links = sorted({link for _, link in real})
    counts = np.zeros((len(users), len(links)))
    for user, link in real:
        counts[users.index(user), links.index(link)] += 1
    take = counts / np.maximum(counts.sum(axis=1, keepdims=True), 1) @ (counts / counts.sum(axis=0)).T / 2
    fixed = np.array([float(u in bots) for u in users])
    take[fixed > 0] = 0
    want = np.linalg.solve(np.eye(len(users)) - take, fixed)
    assert np.allclose([got[u] for u in users], want, rtol=0.01, atol=0)


def test_no_users_no_risk(spark):
    assert spread_risk(spark.createDataFrame([], "user_id string, is_bot boolean"),
                       spark.createDataFrame([], "user_id string, link string")).isEmpty()

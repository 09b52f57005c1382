"""Fraud rules at their boundaries, the catalog join and keyed alert upserts."""

import datetime as dt

from riskstream.operators import payments as payment_ops

PAY = "kafka_partition int, kafka_offset bigint, broker_ts timestamp, transaction_id string, user_id string, product_id int, amount double, timestamp bigint"
PROD = "product_id int, name string, category string, price double, risk_score double"
NAN = float("nan")
T0 = dt.datetime(2026, 3, 2, 10, 0)

# (amount, risk_score, expected reason or None)
RULE_CASES = [
    (5000.01, 0.1, "MONTANT_EXTREME"), (5000.01, 0.9, "MONTANT_EXTREME"),
    (5000.01, None, "MONTANT_EXTREME"), (5000.0, 0.51, "SCORE_RISQUE_ELEVE"),
    (5000.0, 0.5, None), (1000.01, 0.51, "SCORE_RISQUE_ELEVE"), (1000.0, 0.9, None),
    (2000.0, None, None), (2000.0, NAN, None), (None, 0.9, None), (NAN, 0.9, None),
]


def test_rule_boundaries(spark):
    pays = [(0, i, T0, f"t{i}", "u", i, amount, 0) for i, (amount, _, _) in enumerate(RULE_CASES)]
    prods = [(i, f"p{i}", "c", 1.0, risk) for i, (_, risk, _) in enumerate(RULE_CASES)]
    alerts = payment_ops.fraud_alerts(spark.createDataFrame(pays, PAY),
                                      spark.createDataFrame(prods, PROD)).collect()
    got = {r.transaction_id: r.fraud_reason for r in alerts}
    want = {f"t{i}": reason for i, (_, _, reason) in enumerate(RULE_CASES) if reason}
    assert got == want
    assert all(r.fraud_reason != "SUSPECT" for r in alerts)


def test_unknown_or_null_product_never_alerts(spark):
    pays = [(0, 1, T0, "t1", "u", 99, 9000.0, 0), (0, 2, T0, "t2", "u", None, 9000.0, 0)]
    prods = [(1, "p", "c", 1.0, 0.9)]
    p, c = spark.createDataFrame(pays, PAY), spark.createDataFrame(prods, PROD)
    assert payment_ops.fraud_alerts(p, c).count() == 0
    orphans = {r.transaction_id: r.over_5000 for r in payment_ops.orphan_payments(p, c).collect()}
    assert orphans == {"t1": True, "t2": True}


def test_retries_repeat_alerts_and_conflicts_group_variants(spark):
    pays = [(0, 1, T0, "t", "u", 1, 9000.0, 5), (0, 2, T0, "t", "u", 1, 9000.0, 5),
            (0, 3, T0, "t", "v", 1, NAN, 5), (0, 4, T0, "t", "v", 1, NAN, 5),
            (0, 5, T0, "s", "u", 1, 1.0, 5), (0, 6, T0, None, "u", 1, 1.0, 6)]
    p = spark.createDataFrame(pays, PAY)
    prods = spark.createDataFrame([(1, "p", "c", 1.0, 0.1)], PROD)
    assert payment_ops.fraud_alerts(p, prods).count() == 2
    conflicts = payment_ops.transaction_id_conflicts(p).collect()
    assert [(r.transaction_id, r.messages, r.variants) for r in conflicts] == [("t", 4, 2)]


ALERT = "transaction_id string, user_id string, amount double, product_name string, risk_score double, fraud_reason string, alert_timestamp timestamp"
INCOMING = "transaction_id string, user_id string, amount double, product_name string, risk_score double, fraud_reason string"


def test_upsert_keeps_first_timestamp_and_is_idempotent(spark):
    stored = spark.createDataFrame([("a", "u", 1.0, "p", 0.1, "X", T0), ("b", "u", 2.0, "p", 0.1, "X", None)], ALERT)
    incoming = spark.createDataFrame([("a", "v", 9.0, "q", 0.9, "Y"), ("b", "w", 3.0, "q", 0.2, "Y"),
                                      ("c", "w", 8.0, "q", 0.2, "Y")], INCOMING)
    run = dt.datetime(2026, 3, 9)
    once = payment_ops.upsert_alerts(stored, incoming, stored_at=run)
    got = {r.transaction_id: (r.user_id, r.alert_timestamp) for r in once.collect()}
    assert got == {"a": ("v", T0), "b": ("w", None), "c": ("w", run)}
    twice = payment_ops.upsert_alerts(once, incoming, stored_at=dt.datetime(2027, 1, 1))
    assert sorted(map(tuple, twice.collect())) == sorted(map(tuple, once.collect()))


def test_latest_alert_per_id_orders_by_position(spark):
    schema = "broker_ts timestamp, kafka_partition int, kafka_offset bigint, " + INCOMING
    rows = [(T0, 0, 5, "a", "u1", 1.0, "p", 0.1, "X"), (T0, 1, 1, "a", "u2", 1.0, "p", 0.1, "X"),
            (T0 - dt.timedelta(1), 9, 9, "a", "u3", 1.0, "p", 0.1, "X")]
    best = payment_ops.latest_alert_per_id(spark.createDataFrame(rows, schema)).collect()
    assert [(r.transaction_id, r.user_id) for r in best] == [("a", "u2")]

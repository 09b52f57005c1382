"""Feature materialization, lookups, verdicts, as-of joins and scoring."""

import datetime as dt
import random

from pyspark.sql import functions as F

from riskstream.functions import rules
from riskstream.operators import features as feature_ops
from riskstream.operators.asof import asof_latest
from riskstream.operators.scoring import score_transactions

HIST = "user_id string, click_count bigint, is_blocked bigint, blocking_reason string, event_timestamp timestamp"
T0 = dt.datetime(2026, 3, 2)


def at(hours):
    return T0 + dt.timedelta(hours=hours)


def test_profile_status_table(spark):
    rows = [("a", 12, 1, "MONTANT_EXTREME"), ("b", 3, 1, None), ("c", 11, None, ""),
            ("d", 10, 0, "INITIALIZATION"), ("e", None, 2, None), ("f", None, None, None),
            ("g", 1, 1, "   ")]
    df = spark.createDataFrame(rows, "user_id string, click_count bigint, is_blocked bigint, blocking_reason string")
    got = {r.user_id: (r.status, r.reason) for r in feature_ops.with_profile_status(df).collect()}
    assert got == {"a": ("SUSPECT", "MONTANT_EXTREME"), "b": ("SUSPECT", "Alerte Clics"),
                   "c": ("SUSPECT", "Alerte Clics"), "d": ("HEALTHY", None),
                   "e": ("HEALTHY", None), "f": ("HEALTHY", None), "g": ("SUSPECT", "   ")}


def test_decision_table(spark):
    cases = [(11, "REJECTED"), (10, "APPROVED"), (0, "APPROVED"), (None, "APPROVED_NO_ACTIVITY")]
    df = spark.createDataFrame([(c,) for c, _ in cases], "n bigint")
    got = [r[0] for r in df.select(rules.transaction_decision(F.col("n"))).collect()]
    assert got == [d for _, d in cases]


def test_materialize_bounds_and_ties(spark):
    hist = spark.createDataFrame([
        ("u", 1, 0, "x", at(0)), ("u", 2, 0, "y", at(10)), ("u", 9, 0, "z", at(11)),
        ("v", 3, 0, None, at(5)), ("v", 3, 0, "r", at(5)), ("v", 3, 0, "r", at(5)),
        ("w", 1, 0, None, None),
    ], HIST)
    snap = feature_ops.latest_features(hist, start=at(0), end=at(10))
    got = {r.user_id: (r.click_count, r.blocking_reason, r.event_timestamp) for r in snap.collect()}
    assert got == {"u": (2, "y", at(10)), "v": (3, "r", at(5))}


def random_history(spark, seed, n=600):
    rng = random.Random(seed)
    rows = []
    for _ in range(n):
        user = "hot" if rng.random() < 0.4 else f"u{rng.randrange(12)}"
        ts = None if rng.random() < 0.03 else at(rng.randrange(0, 96))
        rows.append((user, rng.choice([None, 0, 3, 12, 15]), rng.choice([None, 0, 1, 2]),
                     rng.choice([None, "", "A", "B"]), ts))
    return spark.createDataFrame(rows, HIST), rows


def test_incremental_folds_equal_one_materialization(spark):
    hist, _ = random_history(spark, 1)
    cuts = [at(20), at(21), at(50), at(95)]
    snap = feature_ops.latest_features(hist, start=at(3), end=cuts[0])
    for prev, cut in zip(cuts, cuts[1:]):
        snap = feature_ops.fold_features(snap, hist, prev, cut)
    full = feature_ops.latest_features(hist, start=at(3), end=cuts[-1])
    assert sorted(map(tuple, snap.collect())) == sorted(map(tuple, full.collect()))


def _key(row):
    return tuple((v is None, v) for v in row)


def test_point_in_time_matches_brute_force(spark):
    hist, rows = random_history(spark, 2)
    rng = random.Random(3)
    reqs = [(i, "hot" if i % 3 == 0 else f"u{rng.randrange(14)}",
             at(rng.randrange(0, 100)) + dt.timedelta(minutes=rng.choice([0, 30])))
            for i in range(150)]
    ents = spark.createDataFrame(reqs, "request_id bigint, user_id string, requested_at timestamp")
    got = {r.request_id: (r.click_count, r.is_blocked, r.blocking_reason, r.feature_time)
           for r in feature_ops.point_in_time_features(ents, hist, "requested_at").collect()}

    def order(r):
        return (r[4], *[(v is not None, v) for v in r[1:4]])

    for rid, user, t in reqs:
        cands = [r for r in rows if r[0] == user and r[4] is not None
                 and t - dt.timedelta(days=1) <= r[4] <= t]
        best = max(cands, key=order) if cands else None
        want = (best[1], best[2], best[3], best[4]) if best else (None, None, None, None)
        assert got[rid] == want, (rid, user, t)


def test_asof_never_reads_the_future_and_honours_ttl(spark):
    right = spark.createDataFrame([("u", at(0), 1), ("u", at(24), 2), ("u", at(30), 3)],
                                  "user_id string, ts timestamp, v bigint")
    left = spark.createDataFrame([(1, "u", at(24)), (2, "u", at(29)), (3, "u", at(54)),
                                  (4, "u", at(23)), (5, "x", at(30)), (6, None, at(30)), (7, "u", None),
                                  (8, "u", at(55))],
                                 "id bigint, user_id string, t timestamp")
    got = {r.id: r.v for r in asof_latest(left, right, ["user_id"], "t", "ts", ["v"], "mt",
                                          ttl_seconds=86400, bucket_seconds=3600).collect()}
    assert got == {1: 2, 2: 2, 3: 3, 4: 1, 5: None, 6: None, 7: None, 8: None}


def test_scoring_prefers_live_count(spark):
    clicks = spark.createDataFrame(
        [("a", "click", at(1) + dt.timedelta(seconds=s)) for s in range(11)]
        + [("b", None, at(1))]
        + [("c", "click", at(2) + dt.timedelta(seconds=s)) for s in [0, 1, 2, 3, 4, 5, 6, 7, 8, 9]],
        "user_id string, action string, row_time timestamp")
    hist = spark.createDataFrame([("a", 3, 0, None, at(0)), ("d", 12, 0, None, at(0)),
                                  ("e", 0, 0, None, at(0)), ("f", 10, 0, None, at(0)),
                                  ("f", 12, 0, None, at(0))], HIST)
    reqs = spark.createDataFrame(
        [(1, "a", at(1) + dt.timedelta(seconds=12)), (2, "a", at(1) + dt.timedelta(seconds=5)),
         (3, "b", at(2)), (4, "d", at(3)), (5, "e", at(3)), (6, "z", at(3)), (7, "c", at(2) + dt.timedelta(seconds=4)),
         (8, "a", at(0)), (9, "f", at(3))],
        "request_id bigint, user_id string, requested_at timestamp")
    got = {r.request_id: (r.live_count, r.stored_count, r.source, r.decision)
           for r in score_transactions(reqs, clicks, hist).collect()}
    assert got == {1: (1, 3, "live", "APPROVED"), 2: (6, 3, "live", "APPROVED"),
                   3: (0, None, "live", "APPROVED"), 4: (None, 12, "stored", "REJECTED"),
                   5: (None, None, None, "APPROVED_NO_ACTIVITY"),
                   6: (None, None, None, "APPROVED_NO_ACTIVITY"),
                   7: (5, None, "live", "APPROVED"), 8: (None, 3, "stored", "APPROVED"),
                   9: (None, 12, "stored", "REJECTED")}


def test_request_ids_are_stripped_and_blank_ones_dropped(spark):
    inputs = [(1, " user_1\t"), (2, " user_2 \n"), (3, "   "), (4, ""), (5, None),
              (6, "user 6"), (7, "\tUSER_7")]
    df = spark.createDataFrame([(i, T0, u) for i, u in inputs],
                               "request_id bigint, requested_at timestamp, user_input string")
    got = {r.request_id: r.user_id for r in feature_ops.clean_requests(df).collect()}
    assert got == {1: "user_1", 2: "user_2", 6: "user 6", 7: "USER_7"}


def _brute_asof(rows, reqs, ttl):
    def order(r):
        return (r[4], *[(v is not None, v) for v in r[1:4]])

    want = {}
    for rid, user, t in reqs:
        cands = [r for r in rows if r[0] == user and r[4] is not None and r[4] <= t
                 and (ttl is None or t - dt.timedelta(seconds=ttl) <= r[4])]
        best = max(cands, key=order) if cands else None
        want[rid] = (best[1], best[2], best[3], best[4]) if best else (None, None, None, None)
    return want


def test_hot_groups_are_split_without_changing_results(spark):
    hist, rows = random_history(spark, 5, n=400)
    rng = random.Random(6)
    reqs = [(i, "hot" if i % 2 else f"u{rng.randrange(12)}",
             at(rng.randrange(0, 100)) + dt.timedelta(minutes=rng.randrange(60)))
            for i in range(300)]
    ents = spark.createDataFrame(reqs, "request_id bigint, user_id string, requested_at timestamp")
    right = hist.select("user_id", "click_count", "is_blocked", "blocking_reason", "event_timestamp")
    for ttl in (86400, None):
        out = asof_latest(ents, right, ["user_id"], "requested_at", "event_timestamp",
                          ["click_count", "is_blocked", "blocking_reason"], "feature_time",
                          ttl_seconds=ttl, bucket_seconds=6 * 3600, hot_rows=3)
        got = {r.request_id: (r.click_count, r.is_blocked, r.blocking_reason, r.feature_time)
               for r in out.collect()}
        assert got == _brute_asof(rows, reqs, ttl), ttl


def test_incremental_job_resumes_after_recorded_cut(spark, data_root, scratch):
    import os

    from riskstream.plans import features as feature_jobs

    base = os.path.join(data_root, "sf0.01")
    hist = feature_jobs.history(spark, base)
    lo, hi = hist.agg(F.min("event_timestamp"), F.max("event_timestamp")).first()
    mid = lo + (hi - lo) / 2
    target = f"{scratch}/snapshot"
    feature_jobs.feature_materialize_incremental(spark, base, cut_points=[mid], target=target)
    assert feature_jobs.latest_step(spark, target)[:2] == (0, mid)
    resumed = feature_jobs.feature_materialize_incremental(spark, base, cut_points=[mid, hi],
                                                           target=target)
    assert feature_jobs.latest_step(spark, target)[0] == 1        # only the new cut ran
    full = feature_ops.latest_features(hist)
    assert sorted(map(tuple, resumed.collect())) == sorted(map(tuple, full.collect()))


def test_feature_source_query_and_view_registry(spark, scratch):
    import json as jsonlib

    import pytest

    hist = spark.createDataFrame([("u", 3, 0, "r", at(1))], HIST)
    hist.createOrReplaceTempView("feature_history_for_test")
    rows = feature_ops.feature_source(
        spark, "SELECT * FROM feature_history_for_test WHERE click_count > 1")
    assert rows.count() == 1
    with pytest.raises(ValueError):
        feature_ops.feature_source(spark, "SELECT user_id FROM feature_history_for_test")
    feature_ops.register_view(spark, feature_ops.USER_FRAUD_FEATURES, f"{scratch}/registry")
    stored = spark.read.json(f"{scratch}/registry/user_fraud_features").first()
    definition = jsonlib.loads(stored.definition)
    assert definition["keys"] == ["user_id"] and definition["ttl_seconds"] == 86400
    assert definition["features"] == ["click_count", "is_blocked", "blocking_reason"]


def test_incremental_steps_without_rows_change_nothing(spark, data_root, scratch):
    import os

    from riskstream.plans import features as feature_jobs

    base = os.path.join(data_root, "sf0.001")
    full = sorted(map(str, feature_jobs.feature_materialize(spark, base).collect()))
    low, high = feature_jobs.history(spark, base).selectExpr("min(event_timestamp)", "max(event_timestamp)").first()
    day = dt.timedelta(days=1)
    cuts = [low - 2 * day, low - day, low + (high - low) / 2, high, high + day]
    target = os.path.join(scratch, "steps")
    feature_jobs.feature_materialize_incremental(spark, base, cut_points=cuts[:1], target=target)
    got = feature_jobs.feature_materialize_incremental(spark, base, cut_points=cuts, target=target)
    assert sorted(map(str, got.collect())) == full


def test_unbounded_asof_join_carries_matches_over_buckets_and_salts(spark):
    left = spark.createDataFrame([(n, "hot", at(5 + n / 100)) for n in range(50)]
                                 + [(50, None, at(5)), (51, "hot", None), (52, "hot", at(0.5)), (53, "cold", at(9))],
                                 "n int, user_id string, t timestamp")
    right = spark.createDataFrame([("hot", at(1), 1), ("hot", at(5.255), 2), (None, at(1), 3), ("hot", None, 4)],
                                  "user_id string, r timestamp, v int")
    rows = asof_latest(left, right, ["user_id"], "t", "r", ["v"], "matched", hot_rows=10).collect()
    assert {r.n: r.v for r in rows} == {**{n: 1 if n <= 25 else 2 for n in range(50)},
                                        50: None, 51: None, 52: None, 53: None}
    assert len(rows) == 54

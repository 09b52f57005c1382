"""Click windows, bot detection, live counters and late clicks."""

import datetime as dt

from riskstream.operators import clicks as click_ops
from riskstream.operators import shifts

SCHEMA = "kafka_partition int, kafka_offset bigint, broker_ts timestamp, user_id string, action string, row_time timestamp"


def _at(second):
    return dt.datetime(2031, 11, 3, 7, 45, 0) + dt.timedelta(seconds=second)


def clicks_df(spark, rows):
    data = [(0, i, _at(s), u, a, _at(s) if s is not None else None)
            for i, (u, a, s) in enumerate(rows)]
    return spark.createDataFrame(data, SCHEMA)


# A crawler sends 14 clicks, two a second, inside one window; a shopper clicks once in each of three.
BURST_AND_QUIET_USER = ([("crawler", "click", n // 2) for n in range(14)]
                        + [("shopper", "click", 4 + 10 * n) for n in range(3)])


def test_burst_is_one_bot(spark):
    bots = click_ops.bot_windows(clicks_df(spark, BURST_AND_QUIET_USER)).collect()
    assert [(r.user_id, r.click_count) for r in bots] == [("crawler", 14)]
    assert bots[0].window_start == _at(0) and bots[0].window_end == _at(10)


def test_no_bot_at_exactly_ten_across_edge_or_null_action(spark):
    cases = [
        [("u", "click", 1)] * 10,
        [("u", "click", 4)] * 6 + [("u", "click", 12)] * 6,
        [("u", "click", 1)] * 10 + [("u", None, 2)],
    ]
    for rows in cases:
        assert click_ops.bot_windows(clicks_df(spark, rows)).count() == 0


def test_any_action_counts_and_users_are_exact(spark):
    rows = [("u", "click", 1)] * 10 + [("u", "scroll", 2)] + [(" u", "click", 3)] * 11
    bots = {(r.user_id, r.click_count) for r in click_ops.bot_windows(clicks_df(spark, rows)).collect()}
    assert bots == {("u", 11), (" u", 11)}


def test_window_with_only_null_actions_counts_zero(spark):
    rows = [("u", None, 1), ("u", None, 2)]
    counts = click_ops.click_window_counts(clicks_df(spark, rows)).collect()
    assert [(r.user_id, r.click_count) for r in counts] == [("u", 0)]


def test_live_counter_is_latest_window(spark):
    rows = [("u", "click", 1), ("u", "click", 25), ("u", "click", 26), ("v", "click", 3)]
    got = {r.user_id: (r.window_start, r.click_count)
           for r in click_ops.live_click_counters(clicks_df(spark, rows)).collect()}
    assert got == {"u": (_at(20), 2), "v": (_at(0), 1)}


def test_alert_line_format(spark):
    rows = [("user_7", "click", 1)] * 12
    lines = click_ops.bot_alert_log_lines(click_ops.bot_windows(clicks_df(spark, rows))).collect()
    assert [r.line for r in lines] == ["2031-11-03 07:45:10|user_7|12"]


def test_late_clicks_match_brute_force(spark):
    # Arrival order is broker_ts; event times jump back now and then.
    import random
    rng = random.Random(7)
    data = []
    for i in range(400):
        broker = _at(i)
        event = broker - dt.timedelta(seconds=rng.choice([0, 0, 0, 1, 2, 30, 500]))
        data.append((i % 3, i, broker, f"u{i % 5}", "click", event))
    df = spark.createDataFrame(data, SCHEMA)
    got = {(r.kafka_partition, r.kafka_offset): r.behind_seconds
           for r in click_ops.late_clicks(df, chunks=7).collect()}
    want, seen = {}, None
    for p, o, b, u, a, e in sorted(data, key=lambda r: (r[2], r[0], r[1])):
        if seen is not None and e < seen - dt.timedelta(seconds=1):
            want[(p, o)] = (seen - e).total_seconds()
        seen = e if seen is None else max(seen, e)
    assert got == want and want


def test_late_clicks_with_one_hot_second(spark):
    # Most arrivals share one broker second; chunks still split them.
    data = [(0, i, _at(100), "u", "click", _at(100 - (i % 7) * 3)) for i in range(500)]
    data += [(1, i, _at(200 + i), "v", "click", _at(50)) for i in range(5)]
    df = spark.createDataFrame(data, SCHEMA)
    got = {(r.kafka_partition, r.kafka_offset): r.behind_seconds
           for r in click_ops.late_clicks(df, chunks=9).collect()}
    want, seen = {}, None
    for p, o, b, u, a, e in sorted(data, key=lambda r: (r[2], r[0], r[1])):
        if seen is not None and e < seen - dt.timedelta(seconds=1):
            want[(p, o)] = (seen - e).total_seconds()
        seen = e if seen is None else max(seen, e)
    assert got == want and len(want) > 400


def test_bot_windows_skewed_user(spark):
    # One user holding most rows still aggregates correctly.
    rows = [("hot", "click", s % 50) for s in range(3000)] + [("cold", "click", 1)]
    got = {(r.user_id, r.window_start): r.click_count
           for r in click_ops.click_window_counts(clicks_df(spark, rows)).collect()}
    assert got[("hot", _at(0))] == 600 and got[("cold", _at(0))] == 1
    assert sum(v for (u, _), v in got.items() if u == "hot") == 3000


def test_a_new_habit_is_found_where_it_begins(spark):
    """Made-up clicks of 240 hours: one account wakes up, one falls silent, one is steady and one has a single burst."""
    start = dt.datetime(2026, 5, 1, tzinfo=dt.timezone.utc)
    hours = {"wakes": range(180, 240, 2), "silent": range(0, 90), "steady": range(0, 240, 5), "burst": [100] * 40, None: range(200, 240)}
    rows = [(user, start + dt.timedelta(hours=h, minutes=n % 60)) for user, own in hours.items() for n, h in enumerate(own)]
    clicks = spark.createDataFrame(rows, "user_id string, broker_ts timestamp")
    found = shifts.activity_shifts(clicks, start, start + dt.timedelta(hours=239, minutes=59))
    got = {r.user_id: (r.hours_before, r.active_before, r.hours_after, r.active_after) for r in found.collect()}
    assert got == {"wakes": (180, 0, 60, 30), "silent": (90, 90, 150, 0)}
    assert shifts.activity_shifts(clicks.limit(0), start, start).collect() == []

"""Structured Streaming jobs over a landing folder, one file per micro-batch."""

import datetime as dt
import json
import os

from riskstream.plans import streams
from riskstream.sources.tables import MESSAGE_SCHEMA, SCHEMAS
from riskstream.streaming import alerts as alert_stream
from riskstream.streaming import clicks as click_stream
from riskstream.streaming import features as feature_stream
from riskstream.streaming import payments as payment_stream
from riskstream.streaming import tables as delta
from riskstream.streaming.schemas import ALERT_FIGURES_SCHEMA
from riskstream.streaming.sources import stream_table

T0 = dt.datetime(2033, 4, 19, 18, 20, 0)


class Landing:
    """A landing folder where each appended file becomes one micro-batch."""

    def __init__(self, spark, root, name):
        self.spark, self.root, self.name = spark, root, name
        self.folder = os.path.join(root, f"{name}.parquet")
        self.offset = 0

    def add_clicks(self, clicks):
        rows = []
        for user, action, second in clicks:
            payload = json.dumps({"user_id": user, "timestamp": (T0 + dt.timedelta(seconds=second))
                                  .strftime("%Y-%m-%d %H:%M:%S"), "ip_address": "10.0.0.1",
                                  "action": action})
            rows.append((0, self.offset, T0 + dt.timedelta(seconds=self.offset), payload))
            self.offset += 1
        self.add_rows(rows, MESSAGE_SCHEMA)

    def add_rows(self, rows, schema):
        self.spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(self.folder)

    def stream(self):
        return stream_table(self.spark, self.root, self.name, max_files_per_trigger=1)


# Made up for the tests: 13 clicks, two a second, in the first window.
BURST = [("crawler", "click", n // 2) for n in range(13)]


def run_bots(spark, landing, scratch, tag="run"):
    out, ck = os.path.join(scratch, "bots"), os.path.join(scratch, f"ck")
    q = click_stream.start_bot_detection(landing.stream(), out, ck)
    q.awaitTermination()
    return {(r.user_id, r.click_count) for r in spark.read.schema(
        "user_id string, window_start timestamp, window_end timestamp, click_count bigint").parquet(out).collect()}


# Made up for the tests: 16 clicks, two a second, in the third window (20 to 30 s).
SCRAPE = [("scraper", "click", 20 + n // 2) for n in range(16)]


def test_window_is_emitted_only_after_it_closes(spark, scratch):
    landing = Landing(spark, scratch, "click_messages")
    landing.add_clicks(SCRAPE)
    landing.add_clicks([("reader", "click", 30)])          # one second must pass after the window's end
    assert run_bots(spark, landing, scratch) == set()
    landing.add_clicks([("reader", "click", 31)])
    assert run_bots(spark, landing, scratch) == {("scraper", 16)}


def test_late_click_counts_only_within_one_batch(spark, scratch):
    def bots(folder, *batches):
        os.makedirs(folder)
        landing = Landing(spark, folder, "click_messages")
        for batch in batches:
            landing.add_clicks(batch)
        return run_bots(spark, landing, folder)

    ahead, late = [("reader", "click", 45)], [("scraper", "click", 26)]
    # A batch moves the watermark for those after the next one.
    assert bots(f"{scratch}/next", SCRAPE + ahead, late) == {("scraper", 17)}
    assert bots(f"{scratch}/later", SCRAPE + ahead, ahead, late) == {("scraper", 16)}


def test_click_one_second_behind_counts_two_batches_later(spark, scratch):
    landing = Landing(spark, scratch, "click_messages")
    landing.add_clicks([("crawler", "click", 7)] * 6)
    landing.add_clicks([("shopper", "click", 9)])
    landing.add_clicks([("shopper", "click", 9)])
    landing.add_clicks([("crawler", "click", 8)] * 6)      # the greatest time seen is 9
    landing.add_clicks([("shopper", "click", 11)])         # the window ends exactly one second before
    assert run_bots(spark, landing, scratch) == {("crawler", 12)}


def test_quality_reports_count_messages_hours_behind_once(spark, scratch):
    landing = Landing(spark, scratch, "click_messages")

    def rows(first, last, hours):
        at = T0 + dt.timedelta(hours=hours)
        return [(1, n, at, json.dumps({"user_id": "u", "timestamp": "2033-04-19 18:20:08", "ip_address": "x",
                                       "action": "click"})) for n in range(first, last)]

    landing.add_rows(rows(0, 5, 0), MESSAGE_SCHEMA)
    landing.add_rows(rows(5, 10, 0), MESSAGE_SCHEMA)
    landing.add_rows(rows(10, 18, -2) + rows(3, 7, 0), MESSAGE_SCHEMA)     # late, and landed again
    reports = os.path.join(scratch, "reports")
    click_stream.start_click_quality(landing.stream(), reports, os.path.join(scratch, "ck")).awaitTermination()
    found = click_stream.read_quality_reports(spark, reports).where("rule = 'user_id_not_null'").collect()
    assert sorted(r.element_count for r in found) == [5, 5, 8]


def test_copies_of_a_message_count_once(spark, scratch):
    landing = Landing(spark, scratch, "click_messages")
    landing.add_clicks(BURST[:10] + [("shopper", "click", 12)])
    payload = json.dumps({"user_id": "crawler", "timestamp": "2033-04-19 18:20:08",
                          "ip_address": "x", "action": "click"})
    landing.add_rows([(0, 10_000, T0, payload), (0, 10_000, T0, payload)], MESSAGE_SCHEMA)
    landing.add_clicks([("shopper", "click", 30)])
    assert run_bots(spark, landing, scratch) == {("crawler", 11)}


def test_live_feed_matches_batch_and_survives_restart(spark, scratch):
    landing = Landing(spark, scratch, "click_messages")
    landing.add_clicks(BURST)
    counters, log, ck = (os.path.join(scratch, n) for n in ("counters", "log", "ck"))
    click_stream.start_live_feed(landing.stream(), counters, log, ck).awaitTermination()
    mid = {r.user_id: r.click_count for r in click_stream.read_counters(spark, counters).collect()}
    assert mid == {"crawler": 13}                     # the open window already counts
    landing.add_clicks([("crawler", "click", 9), ("shopper", "click", 15), ("crawler", "click", 21)])
    click_stream.start_live_feed(landing.stream(), counters, log, ck).awaitTermination()
    got = {r.user_id: (r.window_start, r.click_count)
           for r in click_stream.read_counters(spark, counters).collect()}
    assert got == {"crawler": (T0 + dt.timedelta(seconds=20), 1),
                   "shopper": (T0 + dt.timedelta(seconds=10), 1)}
    lines = {r.line for r in click_stream.read_alert_log(spark, log).collect()}
    assert lines == {"2033-04-19 18:20:10|crawler|14"}   # one line per window, rewritten as it grew


def test_quality_reports_sum_to_the_batch_report(spark, scratch):
    landing = Landing(spark, scratch, "click_messages")
    landing.add_clicks([("u", "click", 1), (None, "click", 2), ("u", "Click", 3)])
    landing.add_clicks([("v", None, 4), ("v", "view", 5)])
    reports, ck = os.path.join(scratch, "reports"), os.path.join(scratch, "ck")
    click_stream.start_click_quality(landing.stream(), reports, ck).awaitTermination()
    rows = click_stream.read_quality_reports(spark, reports).collect()
    per_batch = {}
    for r in rows:
        per_batch.setdefault(r.batch_id, []).append(r.rule)
    assert all(len(v) == 4 for v in per_batch.values())
    sums = {}
    for r in rows:
        if r.element_count is not None:
            e, u = sums.get(r.rule, (0, 0))
            sums[r.rule] = (e + r.element_count, u + r.unexpected_count)
    assert sums == {"user_id_not_null": (5, 1), "action_in_set": (5, 2)}


def test_feature_snapshot_does_not_depend_on_arrival_order(spark, scratch):
    rows = [("u", 3, 0, "a", T0), ("u", 5, 1, "b", T0 + dt.timedelta(hours=1)),
            ("u", 9, 0, None, T0 + dt.timedelta(hours=1)), ("v", 1, None, None, None),
            ("w", None, None, "", T0)]
    results = []
    for order in (rows, list(reversed(rows))):
        root = os.path.join(scratch, f"o{len(results)}")
        landing = Landing(spark, root, "user_features")
        for row in order:
            landing.add_rows([row + ("1.2.3.4",)],
                             "user_id string, click_count bigint, is_blocked bigint, "
                             "blocking_reason string, event_timestamp timestamp, ip_address string")
        snap = os.path.join(root, "snapshot")
        stream = stream_table(spark, root, "user_features", max_files_per_trigger=2)
        feature_stream.start_feature_snapshot(stream, snap, os.path.join(root, "ck")).awaitTermination()
        results.append(sorted(map(tuple, feature_stream.read_snapshot(spark, snap).collect())))
    assert results[0] == results[1]
    assert [r[:2] for r in results[0]] == [("u", 9), ("w", None)]


PRODUCTS = "product_id int, name string, category string, price double, risk_score double"


def test_catalog_edit_reaches_later_payments_only(spark, scratch):
    catalog = os.path.join(scratch, "catalog")
    spark.createDataFrame([(1, "p", "c", 10.0, 0.4)], PRODUCTS).write.parquet(catalog)
    landing = Landing(spark, scratch, "payment_messages")
    pay = '{"transaction_id": "%s", "user_id": "u", "product_id": 1, "amount": 2000.0, "timestamp": 1}'
    landing.add_rows([(0, 1, T0, pay % "t1")], MESSAGE_SCHEMA)
    table, ck = os.path.join(scratch, "alerts"), os.path.join(scratch, "ck")
    payment_stream.ensure_alert_table(spark, table)
    loader = payment_stream.catalog_loader(spark, catalog)
    payment_stream.start_fraud_alerts(landing.stream(), loader, table, ck).awaitTermination()
    spark.createDataFrame([(1, "p", "c", 10.0, 0.6)], PRODUCTS).write.mode("overwrite").parquet(catalog)
    # A made-up broken message next to a valid one.
    landing.add_rows([(0, 2, T0, pay % "t2"), (0, 3, T0, "not json")], MESSAGE_SCHEMA)
    payment_stream.start_fraud_alerts(landing.stream(), loader, table, ck).awaitTermination()
    got = {r.transaction_id for r in payment_stream.read_alert_table(spark, table).collect()}
    assert got == {"t2"}
    quarantine = spark.read.parquet(payment_stream.alert_table_paths(table)["quarantine"] + "/deltas")
    assert [r.payload for r in quarantine.collect()] == ["not json"]


def test_alert_stream_upserts_with_first_timestamp(spark, scratch):
    catalog = os.path.join(scratch, "catalog")
    spark.createDataFrame([(1, "p", "c", 10.0, 0.9)], PRODUCTS).write.parquet(catalog)
    stored = spark.createDataFrame([("t1", "old", 1.0, "p", 0.1, "X", T0)],
                                   "transaction_id string, user_id string, amount double, "
                                   "product_name string, risk_score double, fraud_reason string, "
                                   "alert_timestamp timestamp")
    landing = Landing(spark, scratch, "payment_messages")
    pay = '{"transaction_id": "%s", "user_id": "%s", "product_id": 1, "amount": 6000.0, "timestamp": 1}'
    landing.add_rows([(0, 1, T0, pay % ("t1", "new")), (0, 2, T0, pay % ("t2", "a"))], MESSAGE_SCHEMA)
    landing.add_rows([(0, 3, T0 + dt.timedelta(1), pay % ("t2", "b"))], MESSAGE_SCHEMA)
    table, ck = os.path.join(scratch, "alerts"), os.path.join(scratch, "ck")
    payment_stream.ensure_alert_table(spark, table, seed=stored)
    loader = payment_stream.catalog_loader(spark, catalog)
    q = payment_stream.start_fraud_alerts(landing.stream(), loader, table, ck)
    assert q.id is not None
    q.awaitTermination()
    got = {r.transaction_id: (r.user_id, r.alert_timestamp) for r in
           payment_stream.read_alert_table(spark, table).collect()}
    assert got["t1"] == ("new", T0) and got["t2"][0] == "b" and got["t2"][1] is not None
    # A restart with nothing new changes nothing.
    payment_stream.start_fraud_alerts(landing.stream(), loader, table, ck).awaitTermination()
    again = {r.transaction_id: (r.user_id, r.alert_timestamp) for r in
             payment_stream.read_alert_table(spark, table).collect()}
    assert again == got


def test_compaction_keeps_reads_unchanged(spark, scratch):
    landing = Landing(spark, scratch, "click_messages")
    landing.add_clicks(BURST)
    landing.add_clicks([("shopper", "click", 3), ("crawler", "click", 9)])
    counters, log, ck = (os.path.join(scratch, n) for n in ("counters", "log", "ck"))
    click_stream.start_live_feed(landing.stream(), counters, log, ck).awaitTermination()

    def snapshot():
        return (sorted(map(tuple, click_stream.read_counters(spark, counters).collect())),
                sorted(map(tuple, click_stream.read_alert_log(spark, log).collect())))

    before = snapshot()
    click_stream.compact_live_feed(spark, counters, log)
    assert snapshot() == before
    landing.add_clicks([("crawler", "click", 25), ("guest", "click", 26)])
    click_stream.start_live_feed(landing.stream(), counters, log, ck).awaitTermination()
    counts, lines = snapshot()
    assert {(r[0], r[3]) for r in counts} == {("crawler", 1), ("shopper", 1), ("guest", 1)}
    assert [r[3] for r in lines] == ["2033-04-19 18:20:10|crawler|14"]
    click_stream.compact_live_feed(spark, counters, log)
    assert snapshot() == (counts, lines)


def listed_batches(rows):
    """Numbers of the batches whose files a read lists, those of a compaction left out."""
    files = [x for x in rows.inputFiles() if "/deltas/" in x]
    return {int(x.split("batch_id=")[1].split("/")[0]) for x in files}


def test_reads_list_only_batches_after_the_last_compaction(spark, scratch):
    schema = click_stream.OFFSET_RANGE_SCHEMA
    table = f"{scratch}/offsets"
    for batch in [*range(5), 998, 999, 1000, 1001]:
        delta.write_batch(spark.createDataFrame([(0, 0, 10 * batch, 10 * batch + 9)], schema), table, batch)
    before = sorted(map(tuple, delta.read_rows(spark, table, schema).collect()))
    assert delta.compact(spark, table, schema, lambda rows: rows) == 1000
    assert listed_batches(delta.read_rows(spark, table, schema)) == {1001}
    delta.write_batch(spark.createDataFrame([(0, 0, 0, 5)], schema), table, 1_000_000)
    assert listed_batches(delta.read_rows(spark, table, schema)) == {1001, 1_000_000}
    after = list(map(tuple, delta.read_rows(spark, table, schema).collect()))
    assert sorted(after) == sorted([*before, (0, 0, 0, 5, 1_000_000)])


def test_quality_stream_joins_the_offsets_it_has_seen(spark, scratch):
    landing = Landing(spark, scratch, "click_messages")
    for second in range(6):
        landing.add_clicks([("u", "click", second), ("v", "click", second)])
    reports = f"{scratch}/reports"

    def run():
        click_stream.start_click_quality(landing.stream(), reports, f"{scratch}/ck").awaitTermination()
        return sorted((r.batch_id, r.element_count) for r in
                      click_stream.read_quality_reports(spark, reports).where("rule = 'user_id_not_null'").collect())

    counts = run()
    click_stream.compact_click_quality(spark, reports)
    seen = delta.read_rows(spark, f"{reports}_offsets", click_stream.OFFSET_RANGE_SCHEMA)
    assert sorted((r.first_offset, r.last_offset) for r in seen.collect()) == [(0, 9), (10, 11)]
    landing.offset -= 4                                    # two batches land again, with one new message
    landing.add_clicks([("u", "click", 4)] * 4 + [("w", "click", 7)])
    assert run() == counts + [(6, 1)]


def test_summary_goes_on_after_its_tables_are_folded(spark, scratch):
    landing = Landing(spark, scratch, "alert_log")

    def refresh(*lines):
        for line in lines:
            landing.add_rows([(landing.offset, line)], SCHEMAS["alert_log"])
            landing.offset += 1
        alert_stream.start_alert_summary(landing.stream(), f"{scratch}/users", f"{scratch}/figures", f"{scratch}/ck",
                                         {"availableNow": True}).awaitTermination()
        return tuple(alert_stream.read_figures(spark, f"{scratch}/figures").first())

    assert refresh("t|ann|11", "t|bob|12", "t|bob|13", "t|ann|14") == (4, 2, "ann", 2, "ann (2x)")
    alert_stream.compact_summary(spark, f"{scratch}/users", f"{scratch}/figures")
    figures = delta.read_rows(spark, f"{scratch}/figures", ALERT_FIGURES_SCHEMA)
    assert figures.count() == 2 and len(listed_batches(figures)) == 1
    assert refresh("t|bob|15", "t|cid|16") == (6, 3, "bob", 3, "bob (3x)")


def test_alert_table_compaction(spark, scratch):
    catalog = os.path.join(scratch, "catalog")
    spark.createDataFrame([(1, "p", "c", 10.0, 0.9)], PRODUCTS).write.parquet(catalog)
    landing = Landing(spark, scratch, "payment_messages")
    pay = '{"transaction_id": "%s", "user_id": "%s", "product_id": 1, "amount": 6000.0, "timestamp": 1}'
    landing.add_rows([(0, 1, T0, pay % ("t1", "a"))], MESSAGE_SCHEMA)
    table, ck = os.path.join(scratch, "alerts"), os.path.join(scratch, "ck")
    payment_stream.ensure_alert_table(spark, table)
    loader = payment_stream.catalog_loader(spark, catalog)
    payment_stream.start_fraud_alerts(landing.stream(), loader, table, ck).awaitTermination()
    first = {r.transaction_id: tuple(r) for r in payment_stream.read_alert_table(spark, table).collect()}
    payment_stream.compact_alert_table(spark, table)
    landing.add_rows([(0, 2, T0 + dt.timedelta(1), pay % ("t1", "b"))], MESSAGE_SCHEMA)
    payment_stream.start_fraud_alerts(landing.stream(), loader, table, ck).awaitTermination()
    got = {r.transaction_id: tuple(r) for r in payment_stream.read_alert_table(spark, table).collect()}
    assert got["t1"][1] == "b" and got["t1"][-1] == first["t1"][-1]   # first stored time kept


def test_alert_summary_figures_follow_each_refresh(spark, scratch):
    from riskstream.operators import alerts as alert_ops
    from riskstream.streaming import alerts as alert_stream

    landing = Landing(spark, scratch, "alert_log")
    schema = "list_pos bigint, line string"
    batches = [["t|b|1", "t|a|2", "x"], ["t|a|3", "t|c|1", "t|c|1"], ["t|b|1", "t|b|9", "t|d|1"], []]
    per_user, figures, ck = (os.path.join(scratch, n) for n in ("per_user", "figures", "ck"))
    seen = []
    pos = 0
    for lines in batches:
        if lines:
            landing.add_rows([(pos + i, line) for i, line in enumerate(lines)], schema)
            pos += len(lines)
        seen += lines
        q = alert_stream.start_alert_summary(stream_table(spark, scratch, "alert_log", 1),
                                             per_user, figures, ck)
        q.processAllAvailable()
        q.stop()
        expected_users = alert_ops.alerts_per_user(alert_ops.parse_alert_lines(
            spark.createDataFrame(list(enumerate(seen)), schema)))
        assert sorted(map(tuple, alert_stream.read_per_user(spark, per_user).collect())) == \
            sorted(map(tuple, expected_users.collect()))
        expected = [tuple(r) for r in alert_ops.alert_figures(expected_users).collect()]
        assert [tuple(r) for r in alert_stream.read_figures(spark, figures).collect()] == expected


def test_alert_stream_stops_between_batches(spark, scratch):
    from riskstream.streaming.tables import stop_when_idle

    catalog = os.path.join(scratch, "catalog")
    spark.createDataFrame([(1, "p", "c", 10.0, 0.9)], PRODUCTS).write.parquet(catalog)
    landing = Landing(spark, scratch, "payment_messages")
    pay = '{"transaction_id": "t1", "user_id": "u", "product_id": 1, "amount": 6000.0, "timestamp": 1}'
    landing.add_rows([(0, 1, T0, pay)], MESSAGE_SCHEMA)
    table, ck = os.path.join(scratch, "alerts"), os.path.join(scratch, "ck")
    payment_stream.ensure_alert_table(spark, table)
    loader = payment_stream.catalog_loader(spark, catalog)
    q = payment_stream.start_fraud_alerts(landing.stream(), loader, table, ck,
                                          trigger={"processingTime": "1 second"})
    q.processAllAvailable()
    assert stop_when_idle(q, timeout_seconds=30)
    assert not q.isActive
    assert [r.transaction_id for r in payment_stream.read_alert_table(spark, table).collect()] == ["t1"]


def write_tables(spark, folder, **rows):
    """Write rows made up for a test as landed tables."""
    for name, values in rows.items():
        spark.createDataFrame(values, SCHEMAS[name]).coalesce(1).write.parquet(f"{folder}/{name}.parquet")


def test_live_catalog_job_applies_an_edit_between_payments(spark, scratch):
    def payment(n, hour, product=1):
        body = {"transaction_id": f"t{n}", "user_id": "u", "product_id": product, "amount": 2000.0, "timestamp": n}
        return 0, n, T0 + dt.timedelta(hours=hour), json.dumps(body)

    write_tables(
        spark, scratch,
        payment_messages=[payment(0, 0), payment(1, 1), payment(2, 30), payment(3, 40), payment(4, 40, product=2)],
        product_catalog=[(1, "lamp", "home", 200.0, 0.1), (2, "desk", "home", 300.0, 0.9)],
        catalog_updates=[(0, 1, "lamp", "home", 200.0, 0.8, T0 + dt.timedelta(hours=15)),
                         (1, 2, "desk", "home", 300.0, 0.2, T0 - dt.timedelta(days=1))],
        alert_archive=[("old", "u", 9000.0, "lamp", 0.1, "MONTANT_EXTREME", T0)])
    alerts = streams.fraud_alert_stream_live_catalog(spark, scratch).collect()
    assert {(r.transaction_id, r.risk_score) for r in alerts} == {("old", 0.1), ("t2", 0.8), ("t3", 0.8)}


def test_live_catalog_job_applies_every_edit_from_its_own_time(spark, scratch):
    def payment(n):
        body = {"transaction_id": f"t{n}", "user_id": "u", "product_id": 1, "amount": 2000.0, "timestamp": n}
        return 0, n, T0 + dt.timedelta(minutes=n), json.dumps(body)

    write_tables(
        spark, scratch,
        payment_messages=[payment(n) for n in (0, 2, 4, 90, 94, 96, 100)],
        product_catalog=[(1, "lamp", "home", 200.0, 0.1)],
        catalog_updates=[(n, 1, "lamp", "home", 200.0, risk, T0 + dt.timedelta(minutes=minute))
                         for n, (minute, risk) in enumerate([(1, 0.7), (3, 0.2), (93, 0.8), (95, 0.3), (100, 0.9)])],
        alert_archive=[("old", "u", 9000.0, "lamp", 0.1, "MONTANT_EXTREME", T0)])
    alerts = streams.fraud_alert_stream_live_catalog(spark, scratch).collect()
    assert {(r.transaction_id, r.risk_score) for r in alerts} == {("old", 0.1), ("t2", 0.7), ("t94", 0.8), ("t100", 0.9)}


def test_scoring_stream_job_prefers_live_clicks(spark, scratch):
    landing = Landing(spark, scratch, "click_messages")
    landing.add_clicks(BURST + [("shopper", "click", 1)])
    write_tables(spark, scratch,
                 user_features=[("crawler", 2, None, 0, None, T0), ("stored", 11, None, 1, "x", T0),
                                ("idle", 0, None, 0, None, T0)],
                 score_requests=[(n, T0, text) for n, text in
                                 enumerate([" crawler\t", "shopper", "stored", "idle", "nobody", "  ", None])])
    decisions = streams.transaction_scoring_stream(spark, scratch).collect()
    assert {(r.request_id, r.click_count, r.source, r.decision) for r in decisions} == {
        (0, 13, "live", "REJECTED"), (1, 1, "live", "APPROVED"), (2, 11, "stored", "REJECTED"),
        (3, None, None, "APPROVED_NO_ACTIVITY"), (4, None, None, "APPROVED_NO_ACTIVITY")}

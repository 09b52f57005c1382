"""Bot-alert list parsing, per-user counts, top suspects and the headline figures."""

import datetime as dt

from riskstream.operators import alerts as alert_ops
from riskstream.plans import alerts
from riskstream.sources.tables import SCHEMAS

LOG = "list_pos bigint, line string"


def parsed(spark, lines):
    return alert_ops.parse_alert_lines(spark.createDataFrame(list(enumerate(lines)), LOG))


def test_parse_keeps_only_three_fields_and_integer_counts(spark):
    # Made-up alert lines for the test, most deliberately malformed.
    lines = ["10:00:00|user_1|12", "t|user_1|12", "t| user_2| 12 ", "t||13", "t|user_3|+7",
             "t|user_4", "t|user_5|1|2", "t|user_6|x", "t|user_7|", "t|user_8|12.0", "",
             "t|user_9|99999999999999999999", "t|user_10|\t5 "]
    got = [(r.list_pos, r.user_id, r.click_count) for r in parsed(spark, lines).orderBy("list_pos").collect()]
    assert got == [(0, "user_1", 12), (1, "user_1", 12), (2, " user_2", 12), (3, "", 13),
                   (4, "user_3", 7), (12, "user_10", 5)]


def test_counts_top_suspects_and_figures(spark):
    lines = ["t|b|1", "t|b|1", "t|a|1", "t|a|2", "t|c|3", "t|B|1"]
    per_user = alert_ops.alerts_per_user(parsed(spark, lines))
    assert {r.user_id: r.alerts for r in per_user.collect()} == {"a": 2, "b": 2, "c": 1, "B": 1}
    top = alert_ops.top_suspects(per_user, k=3).collect()
    assert [(r.rank, r.user_id, r.alerts, r.label) for r in top] == [
        (1, "a", 2, "a (2x)"), (2, "b", 2, "b (2x)"), (3, "B", 1, "B (1x)")]
    fig = alert_ops.alert_figures(per_user).collect()
    assert [tuple(r) for r in fig] == [(6, 4, "a", 2, "a (2x)")]


def test_empty_list(spark):
    per_user = alert_ops.alerts_per_user(parsed(spark, ["bad", "t|u|x"]))
    assert [tuple(r) for r in alert_ops.alert_figures(per_user).collect()] == [(0, 0, None, None, None)]
    assert alert_ops.top_suspects(per_user, 1).count() == 0
    est = alert_ops.approx_unique_users(parsed(spark, ["bad"])).collect()[0][0]
    assert est == 0.0


def test_approx_distinct_within_five_percent(spark):
    lines = [f"t|user_{i % 20000}|1" for i in range(60000)]
    est = alert_ops.approx_unique_users(parsed(spark, lines)).collect()[0][0]
    assert abs(est - 20000) <= 0.05 * 20000


def test_report_job_writes_the_listing_beside_the_figures(spark, scratch):
    # Made-up alert lines for the test.
    lines = [(3, "2026-05-04 08:00:10|b|12"), (1, "08:00|a|11"), (2, "broken|line"), (4, "08:01|a| 13 ")]
    spark.createDataFrame(lines, "list_pos bigint, line string").write.parquet(f"{scratch}/alert_log.parquet")
    figures = alerts.alert_report_job(spark, scratch, target=f"{scratch}/report").first()
    assert (figures.total_alerts, figures.top_label) == (3, "a (2x)")
    listing = spark.read.parquet(f"{scratch}/report/listing").orderBy("list_pos")
    assert [(r.list_pos, r.time, r.user_id, r.clicks) for r in listing.collect()] == [
        (1, "08:00", "a", 11), (3, "2026-05-04 08:00:10", "b", 12), (4, "08:01", "a", 13)]


def test_distinct_users_of_day_ranges_come_from_the_stored_sketches(spark, scratch):
    """Alerts made up for the test: user n has one on day n % 30, some on the next day too; one user is empty, one null."""
    first = dt.datetime(2026, 4, 1, 12)
    rows = [(f"u{n}", first + dt.timedelta(days=n % 30 + again)) for n in range(3000) for again in range(1 + n % 2)]
    rows += [("", first), (None, first), ("u1", None), ("late", first + dt.timedelta(days=90))]
    spark.createDataFrame([(str(i), user, 6000.0, "lamp", 0.1, "MONTANT_EXTREME", at) for i, (user, at) in enumerate(rows)],
                          SCHEMAS["alert_archive"]).write.parquet(f"{scratch}/alert_archive.parquet")
    for _ in range(2):
        got = {(r.last_day, r.days): (r.alerts, r.users_estimate) for r in
               alerts.alert_reach_job(spark, scratch, f"{scratch}/reach").collect()}
    last_days = {at.date() for _, at in rows if at}
    assert set(got) == {(day, days) for day in last_days for days in (1, 7, 28)}
    for (day, days), (count, estimate) in got.items():
        inside = [user for user, at in rows if at and 0 <= (day - at.date()).days < days]
        exact = len(set(inside) - {None})
        assert count == len(inside) and abs(estimate - exact) <= 0.05 * exact

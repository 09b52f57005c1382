"""Click data-quality rules and the report layout."""

from riskstream.operators import quality


def report(spark, rows, schema="user_id string, action string"):
    df = spark.createDataFrame(rows, schema)
    return {r.rule: r for r in quality.validate_clickstream(df).collect()}


def test_good_batch(spark):
    assert report(spark, [(f"shopper{n}", "click") for n in range(3)])["overall"].success is True


def test_bad_batch(spark):
    got = report(spark, [(None, "click"), (None, "hover"), ("guest", "CLICK"), ("guest", "tap")])
    assert got["overall"].success is False
    assert got["user_id_not_null"].unexpected_count == 2
    assert got["action_in_set"].unexpected_count == 3
    assert got["columns_match_ordered"].success is True


def test_each_rule_fails_alone(spark):
    assert report(spark, [("u", None)])["overall"].success is True        # null action ignored
    got = report(spark, [("u", "Click")])
    assert got["action_in_set"].success is False and got["user_id_not_null"].success is True
    got = report(spark, [("click", "u")], "action string, user_id string")
    assert got["columns_match_ordered"].success is False
    assert got["user_id_not_null"].success is True and got["action_in_set"].success is True
    got = report(spark, [("u", "click", "x")], "user_id string, action string, extra string")
    assert got["columns_match_ordered"].success is False


def test_empty_batch_passes_and_missing_column_fails(spark):
    got = report(spark, [])
    assert got["overall"].success is True and got["user_id_not_null"].element_count == 0
    got = report(spark, [("u",)], "user_id string")
    assert got["action_in_set"].success is False and got["overall"].success is False


def test_report_has_four_rows_in_order(spark):
    df = spark.createDataFrame([("u", "click")], "user_id string, action string")
    rules = [r.rule for r in quality.validate_clickstream(df).collect()]
    assert rules == ["user_id_not_null", "action_in_set", "columns_match_ordered", "overall"]


def test_types_rule(spark):
    from pyspark.sql import types as T

    expected = T.StructType([T.StructField("user_id", T.StringType()),
                             T.StructField("action", T.StringType())])
    good = spark.createDataFrame([("u", "click")], "user_id string, action string")
    bad = spark.createDataFrame([(1, "click")], "user_id bigint, action string")
    for df, want in [(good, True), (bad, False)]:
        rows = {r.rule: r.success for r in quality.validate(df, [quality.types_match(expected)]).collect()}
        assert rows == {"types_match": want, "overall": want}

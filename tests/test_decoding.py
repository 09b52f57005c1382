"""Message decoding: validity, reasons, types and landing copies."""

import datetime as dt
import json

from riskstream.sources import messages
from riskstream.sources.tables import MESSAGE_SCHEMA

T0 = dt.datetime(2026, 3, 2, 10, 0, 0)


def _messages(spark, payloads):
    rows = [(0, i, T0, p) for i, p in enumerate(payloads)]
    return spark.createDataFrame(rows, MESSAGE_SCHEMA)


def _click(**fields):
    return json.dumps(fields)


def test_click_reasons(spark):
    # Made-up payloads for the test, several deliberately broken.
    payloads = [
        _click(user_id="u1", timestamp="2026-03-02 10:00:01", ip_address="1.2.3.4", action="click"),
        _click(user_id=None, timestamp="2026-03-02 10:00:01", action="click"),  # JSON null
        '{"timestamp": "2026-03-02 10:00:01"}',                                  # keys absent
        '{"user_id": "u2", "session_id": 7, "user_agent": "x"}',                 # extra keys
        None, "", "null", "[]", '"click"', '{"user_id": "u3", "ti',               # not objects
        '{"user_id": 42}', '{"action": true}', '{"ip_address": [1]}', '{"timestamp": {"a": 1}}',
    ]
    decoded = messages.decode_messages(_messages(spark, payloads), messages.CLICK_FIELDS)
    got = {r.kafka_offset: r.reason for r in decoded.select("kafka_offset", "reason").collect()}
    assert [got[i] for i in range(4)] == [None] * 4
    assert [got[i] for i in range(4, 10)] == ["not_json"] * 6
    assert [got[i] for i in range(10, 14)] == ["bad_type"] * 4


def test_click_strings_kept_and_event_time_exact(spark):
    texts = ["2026-03-02 10:00:01", "2026-03-02T10:00:01", "2026-03-02 10:00:01Z",
             "02/03/2026 10:00:01", "", "garbage", "2026-02-30 10:00:01", "2026-03-02 10:00:01.5"]
    payloads = [_click(user_id=" User_A\t", timestamp=t, ip_address="::1", action=" Click")
                for t in texts]
    rows = messages.valid_clicks(_messages(spark, payloads)).orderBy("kafka_offset").collect()
    assert [r.row_time for r in rows] == [T0.replace(second=1)] + [None] * 7
    assert {r.user_id for r in rows} == {" User_A\t"}
    assert {r.action for r in rows} == {" Click"}
    assert [r.event_text for r in rows] == texts


def test_copies_collapse_but_retries_count(spark):
    p = _click(user_id="u", timestamp="2026-03-02 10:00:01", action="click")
    rows = [(0, 1, T0, p), (0, 1, T0, p), (0, 2, T0, p), (1, 1, T0, p)]
    df = spark.createDataFrame(rows, MESSAGE_SCHEMA)
    assert messages.valid_clicks(df).count() == 3


def test_payment_types(spark):
    # Made-up payment payloads for the test, several deliberately broken.
    payloads = [
        '{"transaction_id": "t1", "user_id": "u", "product_id": 7, "amount": NaN, "timestamp": 1772445600000}',
        '{"transaction_id": "t2", "product_id": 7, "amount": 5000, "timestamp": null}',
        '{"transaction_id": "t3", "amount": 12.5, "currency": "EUR", "channel": 3}',
        '{"transaction_id": "t4", "product_id": "7"}',            # quoted number
        '{"transaction_id": "t5", "amount": "3559.00"}',          # quoted amount
        '{"transaction_id": "t6", "product_id": 3000000000}',     # outside int range
        '{"transaction_id": "t7", "timestamp": 1.5}',             # fraction
        '{"transaction_id": 8}',
        '{"transaction_id": "t9", "user_id": "u", "pr',            # truncated
    ]
    decoded = messages.decode_payments(_messages(spark, payloads)).orderBy("kafka_offset").collect()
    assert [r.reason for r in decoded] == [None, None, None] + ["bad_type"] * 5 + ["not_json"]
    first = decoded[0]
    assert first.amount != first.amount  # NaN kept
    assert first.product_id == 7
    assert first.event_time == dt.datetime(2026, 3, 2, 10, 0, 0)
    assert decoded[1].amount == 5000.0 and decoded[1].event_time is None
    assert decoded[2].amount == 12.5 and decoded[2].product_id is None


def test_published_payments_decode_to_the_same_values(spark, scratch):
    from pyspark.sql import functions as F

    from riskstream.sources import sinks

    payloads = [
        '{"transaction_id": "t1", "user_id": "u\\u00e9", "product_id": 7, "amount": NaN, "timestamp": 1772445600000, "currency": "EUR"}',
        '{"transaction_id": "t2", "user_id": null, "amount": 5000, "timestamp": 1}',
        '{"transaction_id": "t3 \\"q\\"", "user_id": "u", "product_id": -3, "amount": -1.25, "timestamp": 17}',
        '{"transaction_id": "NaN", "user_id": "Infinity", "amount": -Infinity, "timestamp": 18}',
    ]
    valid = messages.valid_payments(_messages(spark, payloads))
    value = sinks.canonical_json([F.col(c) for c in messages.PAYMENT_FIELDS], doubles=("amount",))
    out = sinks.publish_keyed(valid.select("kafka_partition", "kafka_offset", value.alias("value")),
                              scratch)
    assert out.count() == len(payloads)
    text = spark.read.text(sinks.current_version(spark, f"{scratch}/topic"))
    again = messages.valid_payments(text.select(
        F.lit(0).alias("kafka_partition"), F.monotonically_increasing_id().alias("kafka_offset"),
        F.lit(T0).cast("timestamp").alias("broker_ts"), F.col("value").alias("payload")))
    cols = list(messages.PAYMENT_FIELDS)

    def key(r):
        return tuple("NaN" if isinstance(v, float) and v != v else v for v in r)

    assert sorted(map(key, again.select(*cols).collect())) == \
        sorted(map(key, valid.select(*cols).collect()))


def test_only_one_strict_json_object_is_valid(spark):
    cases = {
        "{'user_id': 'a'}": False,
        '{"user_id": "a"} and more': False,
        '{"user_id": "a"}{"user_id": "b"}': False,
        '{"user_id": "a"}}': False,
        '{"user_id":"a"},0] anything at all': False,
        '{"user_id":"a"},{"user_id":"b"}]': False,
        '{"user_id":"a"},"end":0}': False,
        '{"user_id":"a"},"end":0},0]': False,
        '{"user_id":"a"},0],"end":0}': False,
        '{"user_id":"a"}]': False,
        '{"user_id":"a"},': False,
        '{"user_id": "a"} ': True,
        '{"user_id": "a},0]", "extra": [{}]}': True,
        '{"user_id": "{a}", "extra": {"b": 1}}': True,
    }
    decoded = messages.decode_messages(_messages(spark, list(cases)), messages.CLICK_FIELDS)
    assert {r.payload: r.reason is None for r in decoded.collect()} == cases


def test_plain_payloads_decode_like_all_others(spark, monkeypatch):
    # Made-up payloads on both sides of what counts as plain.
    bodies = ['"user_id": "a"', '"user_id":"a","action":null', '"user_id": "a", "user_id": "b"', '"user_id": "a", "user_id": null',
              '"user_id": "a",', '"user_id": "a\\tb"', '"user_id": "a\tb"', '"user_id": 7', '"user_id": "7"', '"user_id" : "a"', '"user_id": "a" "action": "b"',
              '"other": "{}", "action": "é}"', '"user_id": "a"}, {"action": "b"', '"timestamp": "2031-02-11 21:05:00"', "", '"user_id": nul',
              ", ".join(f'"k{n}": "v"' for n in range(40)), f'"{"k" * 60_000}": "v"']
    payloads = [text for body in bodies for text in (f"{{{body}}}", f"{{{body}}}\n", f"{{{body}}} x", f" {{{body}}}", f"{{{body}")] + [None]
    rows = spark.createDataFrame([(0, n, None, text) for n, text in enumerate(payloads)], MESSAGE_SCHEMA)
    fast = messages.decode_messages(rows, messages.CLICK_FIELDS).collect()
    monkeypatch.setattr(messages, "_PLAIN_STRINGS", "(?!)")
    assert fast == messages.decode_messages(rows, messages.CLICK_FIELDS).collect()

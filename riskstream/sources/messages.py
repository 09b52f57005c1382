"""Decode landed topic messages into typed rows, or set them aside with a reason.

A message is valid when its payload is a JSON object whose known keys hold
values of the declared JSON type, or are absent or JSON null.  Extra keys are
ignored.  Invalid messages get a reason:

* ``not_json``: the payload is null, empty, not parseable, or not an object;
* ``bad_type``: some known key holds a value of another JSON type, for
  example a quoted number where a number is declared.

Each payload is parsed once, inside the JVM, with ``from_json`` into a struct
whose fields are ``VARIANT``: a variant keeps the JSON type of the value, so a
string ``"7"`` and a number ``7`` stay distinguishable, and Spark's JSON reader
accepts the bare ``NaN`` that payment producers write.  Where only strings are
declared, most payloads are flat objects of plain strings; these are recognised
by their text and read as strings, which takes half the time.  No Python runs per row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from riskstream.functions.text import millis_to_timestamp, parse_event_time

# Declared payload fields of each topic and their JSON types.
CLICK_FIELDS: dict[str, str] = {
    "user_id": "string",
    "timestamp": "string",
    "ip_address": "string",
    "action": "string",
}

PAYMENT_FIELDS: dict[str, str] = {
    "transaction_id": "string",
    "user_id": "string",
    "product_id": "int",
    "amount": "double",
    "timestamp": "bigint",
}

MESSAGE_KEY = ["kafka_partition", "kafka_offset"]

NOT_JSON = "not_json"
BAD_TYPE = "bad_type"

_CORRUPT = "_corrupt_record"
_PARSED = "_parsed"
_PLAIN = "_plain"
_STRINGS = "_strings"
_INTEGRAL = ["TINYINT", "SMALLINT", "INT", "BIGINT"]
_INT_MIN, _INT_MAX = -(2 ** 31), 2 ** 31 - 1


def _payload_struct(fields: dict[str, str]) -> T.StructType:
    return T.StructType(
        [T.StructField(name, T.VariantType()) for name in fields]
        + [T.StructField(_CORRUPT, T.StringType())])


def _json_kind(value: Column) -> Column:
    """Type name of one JSON value: STRING, BIGINT, DECIMAL(p,s), DOUBLE, BOOLEAN, VOID, OBJECT<..>, ARRAY<..>."""
    return F.schema_of_variant(value)


def _typed_value(value: Column, declared: str) -> tuple[Column, Column]:
    """(conforms, typed value) for one field; absent and JSON null conform and give null."""
    kind = _json_kind(value)
    missing = value.isNull() | F.is_variant_null(value)
    if declared == "string":
        ok = kind == "STRING"
        typed = F.variant_get(value, "$", "string")
    elif declared == "int":
        as_long = F.try_variant_get(value, "$", "bigint")
        ok = kind.isin(_INTEGRAL) & as_long.between(_INT_MIN, _INT_MAX)
        typed = as_long.cast("int")
    elif declared == "bigint":
        ok = kind.isin(_INTEGRAL)
        typed = F.try_variant_get(value, "$", "bigint")
    elif declared == "double":
        ok = kind.isin(_INTEGRAL + ["DOUBLE", "FLOAT"]) | kind.startswith("DECIMAL")
        typed = F.try_variant_get(value, "$", "double")
    else:
        raise ValueError(f"unsupported declared type {declared!r}")
    conforms = missing | ok
    return conforms, F.when(~missing & ok, typed)


_STRICT = {"allowSingleQuotes": "false"}

# A whole payload that is a JSON object of up to 30 strings and nulls, without escapes.
_PLAIN_STRINGS = (r'^\{(?:"[^"\\\x00-\x1F]{0,200}+": ?+(?:"[^"\\\x00-\x1F]*+"|null)(?:, ?+(?=")|(?=\}))){1,30}+\}\z')


def _nothing_follows(payload: Column) -> Column:
    """Whether a payload that begins with a JSON object ends with it.

    The parser stops after the first object.  Nothing can follow when the first closing
    brace ends the payload; other payloads are parsed again, once as the first of two array elements
    and once as the first of two object members.  Text after the object would have
    to begin like another array element or end the array to pass the first test,
    and like another member to pass the second, so none passes both.
    """
    plain = F.instr(payload, "}") == F.length(payload)
    element = F.from_json(F.concat(F.lit("["), payload, F.lit(",0]")), "array<variant>", _STRICT)
    member = F.from_json(F.concat(F.lit('{"v":'), payload, F.lit(',"end":0}')), f"v variant, end int, {_CORRUPT} string",
                         {**_STRICT, "mode": "PERMISSIVE", "columnNameOfCorruptRecord": _CORRUPT})
    alone = (F.size(element) == 2) & member[_CORRUPT].isNull() & (member["end"] == 0)
    return F.when(plain, True).otherwise(F.coalesce(alone, F.lit(False)))


def decode_messages(messages: DataFrame, fields: dict[str, str]) -> DataFrame:
    """Parse every message once.

    Output columns: the four message columns, ``is_object``, one typed column
    per declared field (null when absent, JSON null or of the wrong type), one
    ``ok_<field>`` flag per field (true when the field conforms), and
    ``reason`` (null for a valid message, else ``not_json`` or ``bad_type``).
    Duplicated landings are kept; see ``distinct_messages``.
    """
    parsed = F.from_json(F.col("payload"), _payload_struct(fields),
                         {**_STRICT, "mode": "PERMISSIVE", "columnNameOfCorruptRecord": _CORRUPT})
    only_strings = set(fields.values()) == {"string"}
    plain = F.coalesce(F.col("payload").rlike(_PLAIN_STRINGS), F.lit(False)) if only_strings else F.lit(False)
    strings = F.from_json(F.col("payload"), ", ".join(f"`{name}` string" for name in fields))
    df = (messages.select(*messages.columns, plain.alias(_PLAIN))
          .select(*messages.columns, _PLAIN, F.when(F.col(_PLAIN), strings).alias(_STRINGS),
                  F.when(~F.col(_PLAIN), parsed).alias(_PARSED)))
    is_object = F.col(_PLAIN) | (F.col(_PARSED).isNotNull() & F.col(f"{_PARSED}.{_CORRUPT}").isNull()
                                 & _nothing_follows(F.col("payload")))
    cols = [F.col(c) for c in messages.columns] + [is_object.alias("is_object")]
    ok_cols = []
    for name, declared in fields.items():
        conforms, typed = _typed_value(F.col(f"{_PARSED}.{name}"), declared)
        conforms = F.col(_PLAIN) | conforms
        cols.append(F.when(F.col(_PLAIN), F.col(f"{_STRINGS}.{name}").cast(declared)).when(is_object, typed).alias(name))
        cols.append(F.when(is_object, conforms).alias(f"ok_{name}"))
        ok_cols.append(conforms)
    all_ok = ok_cols[0]
    for c in ok_cols[1:]:
        all_ok = all_ok & c
    reason = (F.when(~is_object, F.lit(NOT_JSON))
              .when(~all_ok, F.lit(BAD_TYPE)))
    return df.select(*cols, reason.alias("reason"))


def distinct_messages(df: DataFrame) -> DataFrame:
    """One row per (kafka_partition, kafka_offset).

    Rows that share the key are whole copies of one landed message (a stretch
    landed twice), so any one of them stands for the message.  This is a hash
    shuffle on the message key, which spreads evenly whatever the payload.
    """
    return df.dropDuplicates(MESSAGE_KEY)


def _with_event_time(clicks: DataFrame) -> DataFrame:
    return (clicks.withColumnRenamed("timestamp", "event_text")
            .withColumn("row_time", parse_event_time("event_text")))


def decode_clicks(click_messages: DataFrame) -> DataFrame:
    """Every distinct click message, decoded, with ``event_text`` and ``row_time``.

    ``event_text`` is the payload ``timestamp`` as sent; ``row_time`` is that
    text read exactly as ``yyyy-MM-dd HH:mm:ss`` in UTC, else null.
    """
    decoded = distinct_messages(decode_messages(click_messages, CLICK_FIELDS))
    return _with_event_time(decoded)


CLICK_COLUMNS = ["kafka_partition", "kafka_offset", "broker_ts", "user_id",
                 "event_text", "row_time", "ip_address", "action"]


def valid_clicks(click_messages: DataFrame) -> DataFrame:
    """Typed clicks, one per distinct valid message.

    Columns: kafka_partition, kafka_offset, broker_ts, user_id, event_text,
    row_time, ip_address, action.  Strings are kept exactly as sent.

    Only parsed fields cross the deduplication shuffle, never the payload
    text.  Validity is tested after deduplication: a filter on a parsed field
    placed earlier would be pushed below a scan-spreading exchange and parse
    every payload twice.
    """
    decoded = decode_messages(click_messages, CLICK_FIELDS).select(
        "kafka_partition", "kafka_offset", "broker_ts", *CLICK_FIELDS.keys(), "reason")
    valid = distinct_messages(decoded).where(F.col("reason").isNull())
    return _with_event_time(valid).select(*CLICK_COLUMNS)


def decode_payments(payment_messages: DataFrame) -> DataFrame:
    """Every payment message, decoded, with ``event_time`` from epoch milliseconds.

    Payment messages are never landed twice (one row per partition and
    offset), so no deduplication shuffle is needed.
    """
    decoded = decode_messages(payment_messages, PAYMENT_FIELDS)
    return decoded.withColumn("event_time", millis_to_timestamp("timestamp"))


def valid_payments(payment_messages: DataFrame) -> DataFrame:
    """Typed payments, one per valid message.

    Columns: kafka_partition, kafka_offset, broker_ts, transaction_id, user_id,
    product_id, amount, timestamp (epoch ms as sent), event_time.
    """
    return (decode_payments(payment_messages)
            .where(F.col("reason").isNull())
            .select("kafka_partition", "kafka_offset", "broker_ts", "transaction_id",
                    "user_id", "product_id", "amount", "timestamp", "event_time"))


def invalid_messages(decoded: DataFrame) -> DataFrame:
    """The quarantine: messages that failed decoding, with payload and reason."""
    return (decoded.where(F.col("reason").isNotNull())
            .select("kafka_partition", "kafka_offset", "broker_ts", "payload", "reason"))


def bad_click_messages(click_messages: DataFrame) -> DataFrame:
    """Distinct click messages that are not valid clicks, with the reason."""
    decoded = distinct_messages(decode_messages(click_messages, CLICK_FIELDS))
    return invalid_messages(decoded)


def bad_payment_messages(payment_messages: DataFrame) -> DataFrame:
    """Payment messages that are not valid payments, with the reason."""
    return invalid_messages(decode_messages(payment_messages, PAYMENT_FIELDS))

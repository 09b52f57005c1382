"""Shared steps of the named jobs: session set-up and decoded inputs."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskstream.session import use_utc
from riskstream.sources import messages, tables


def prepare(spark: SparkSession) -> None:
    """Pin the session settings the jobs rely on."""
    use_utc(spark)


def clicks(spark: SparkSession, base_dir: str) -> DataFrame:
    """Valid, distinct clicks of the landed click topic."""
    prepare(spark)
    return messages.valid_clicks(tables.read_click_messages(spark, base_dir))


def payments(spark: SparkSession, base_dir: str) -> DataFrame:
    """Valid payments of the landed payment topic."""
    prepare(spark)
    return messages.valid_payments(tables.read_payment_messages(spark, base_dir))


def latest_time(df: DataFrame, column: str) -> datetime | None:
    """The greatest value of a timestamp column (a single value is collected)."""
    return df.agg(F.max(column)).first()[0]


# Reference SQL (DuckDB) over the landed tables registered as views under their
# names.  The fragments below are common table expressions shared by the
# per-job statements; each job module combines them into one statement per job.

# Python's/Unicode white space for RE2, the same set as WHITE_SPACE_CLASS.
WHITE_SPACE_RE2 = (r"[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}"
                   r"\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]")

# Distinct click messages, decoded, with the reason a message is invalid.
DECODED_CLICKS_SQL = r"""
click_msg AS (
    SELECT kafka_partition, kafka_offset, any_value(broker_ts) AS broker_ts,
           any_value(payload) AS payload
    FROM click_messages GROUP BY kafka_partition, kafka_offset
),
click_obj AS (
    SELECT *, coalesce(CASE WHEN json_valid(payload) THEN json_type(payload) END = 'OBJECT',
                       false) AS is_object
    FROM click_msg
),
click_types AS (
    SELECT *,
        CASE WHEN is_object THEN coalesce(json_type(payload, '$.user_id'), 'NULL') END AS t_user_id,
        CASE WHEN is_object THEN coalesce(json_type(payload, '$.timestamp'), 'NULL') END AS t_timestamp,
        CASE WHEN is_object THEN coalesce(json_type(payload, '$.ip_address'), 'NULL') END AS t_ip_address,
        CASE WHEN is_object THEN coalesce(json_type(payload, '$.action'), 'NULL') END AS t_action
    FROM click_obj
),
decoded_clicks AS (
    SELECT *,
        CASE WHEN NOT is_object THEN 'not_json'
             WHEN t_user_id NOT IN ('VARCHAR', 'NULL') OR t_timestamp NOT IN ('VARCHAR', 'NULL')
               OR t_ip_address NOT IN ('VARCHAR', 'NULL') OR t_action NOT IN ('VARCHAR', 'NULL')
             THEN 'bad_type' END AS reason,
        CASE WHEN is_object THEN payload ->> '$.timestamp' END AS event_text
    FROM click_types
),
valid_clicks AS (
    SELECT kafka_partition, kafka_offset, broker_ts,
        payload ->> '$.user_id' AS user_id,
        event_text,
        CASE WHEN regexp_full_match(event_text, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
             THEN try_strptime(event_text, '%Y-%m-%d %H:%M:%S') END AS row_time,
        payload ->> '$.ip_address' AS ip_address,
        payload ->> '$.action' AS action
    FROM decoded_clicks WHERE reason IS NULL
),
click_windows AS (
    SELECT user_id,
        make_timestamp(CAST(floor(epoch_us(row_time) / 10000000) AS BIGINT) * 10000000) AS window_start,
        make_timestamp(CAST(floor(epoch_us(row_time) / 10000000) AS BIGINT) * 10000000 + 10000000) AS window_end,
        count(action) AS click_count
    FROM valid_clicks WHERE user_id IS NOT NULL AND row_time IS NOT NULL
    GROUP BY ALL
),
bot_windows AS (
    SELECT * FROM click_windows WHERE click_count > 10
)"""

# Payment messages, decoded, with the reason a message is invalid.
DECODED_PAYMENTS_SQL = r"""
pay_obj AS (
    SELECT *, coalesce(CASE WHEN json_valid(payload) THEN json_type(payload) END = 'OBJECT',
                       false) AS is_object
    FROM payment_messages
),
pay_types AS (
    SELECT *,
        CASE WHEN is_object THEN coalesce(json_type(payload, '$.transaction_id'), 'NULL') END AS t_tx,
        CASE WHEN is_object THEN coalesce(json_type(payload, '$.user_id'), 'NULL') END AS t_user,
        CASE WHEN is_object THEN coalesce(json_type(payload, '$.product_id'), 'NULL') END AS t_product,
        CASE WHEN is_object THEN coalesce(json_type(payload, '$.amount'), 'NULL') END AS t_amount,
        CASE WHEN is_object THEN coalesce(json_type(payload, '$.timestamp'), 'NULL') END AS t_ts
    FROM pay_obj
),
decoded_payments AS (
    SELECT *,
        CASE WHEN NOT is_object THEN 'not_json'
             WHEN t_tx NOT IN ('VARCHAR', 'NULL') OR t_user NOT IN ('VARCHAR', 'NULL')
               OR NOT (t_product = 'NULL' OR (t_product IN ('BIGINT', 'UBIGINT')
                        AND TRY_CAST(payload ->> '$.product_id' AS HUGEINT)
                            BETWEEN -2147483648 AND 2147483647))
               OR t_amount NOT IN ('NULL', 'BIGINT', 'UBIGINT', 'DOUBLE')
               OR NOT (t_ts = 'NULL' OR (t_ts IN ('BIGINT', 'UBIGINT')
                        AND TRY_CAST(payload ->> '$.timestamp' AS BIGINT) IS NOT NULL))
             THEN 'bad_type' END AS reason
    FROM pay_types
),
valid_payments AS (
    SELECT kafka_partition, kafka_offset, broker_ts,
        payload ->> '$.transaction_id' AS transaction_id,
        payload ->> '$.user_id' AS user_id,
        TRY_CAST(payload ->> '$.product_id' AS INTEGER) AS product_id,
        TRY_CAST(payload ->> '$.amount' AS DOUBLE) AS amount,
        TRY_CAST(payload ->> '$.timestamp' AS BIGINT) AS "timestamp",
        CASE WHEN abs(TRY_CAST(payload ->> '$.timestamp' AS BIGINT)) <= 9223372036854
             THEN make_timestamp(TRY_CAST(payload ->> '$.timestamp' AS BIGINT) * 1000) END AS event_time
    FROM decoded_payments WHERE reason IS NULL
),
enriched AS (
    SELECT p.*, c.name AS product_name, c.category, c.price, c.risk_score
    FROM valid_payments p JOIN product_catalog c ON p.product_id = c.product_id
),
alerting AS (
    SELECT *, CASE WHEN amount > 5000 AND NOT isnan(amount) THEN 'MONTANT_EXTREME'
                   ELSE 'SCORE_RISQUE_ELEVE' END AS fraud_reason
    FROM enriched
    WHERE (amount > 5000 AND NOT isnan(amount))
       OR (amount > 1000 AND NOT isnan(amount) AND risk_score > 0.5 AND NOT isnan(risk_score))
)"""

# Score requests with the typed user id stripped of Unicode white space.
CLEAN_REQUESTS_SQL = r"""
clean_requests AS (
    SELECT request_id, requested_at,
        regexp_replace(user_input, '^WS+|WS+$', '', 'g') AS user_id
    FROM score_requests
),
requests AS (
    SELECT * FROM clean_requests WHERE user_id IS NOT NULL AND user_id <> ''
)""".replace("WS", WHITE_SPACE_RE2)

# Per user, the latest feature row over the whole history (nulls lowest).
SNAPSHOT_SQL = r"""
ranked_features AS (
    SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY event_timestamp DESC,
        click_count DESC NULLS LAST, is_blocked DESC NULLS LAST,
        blocking_reason DESC NULLS LAST) AS rn
    FROM user_features WHERE event_timestamp IS NOT NULL
),
snapshot AS (
    SELECT user_id, click_count, is_blocked, blocking_reason, event_timestamp
    FROM ranked_features WHERE rn = 1
)"""


def with_ctes(*fragments: str) -> str:
    """``WITH`` followed by the given common table expressions."""
    return "WITH " + ",".join(f.strip("\n") for f in fragments) + "\n"

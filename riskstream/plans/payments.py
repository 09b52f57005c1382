"""Payment jobs: decoding, quarantine, publishing, enrichment, alerts and backfill."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskstream.operators import backtest, bot_model, bulk
from riskstream.operators import catalog as catalog_ops
from riskstream.operators import payments as payment_ops
from riskstream.functions import rules
from riskstream.plans.catalog import CATALOG_VERSIONS_CTE
from riskstream.plans.common import (DECODED_CLICKS_SQL, DECODED_PAYMENTS_SQL, clicks, latest_time, payments, prepare,
                                     with_ctes)
from riskstream.session import materialize, run_folder
from riskstream.sources import messages, sinks, tables

PAYMENT_COLUMNS = ["kafka_partition", "kafka_offset", "broker_ts", "transaction_id", "user_id",
                   "product_id", "amount", "event_time"]


def parse_payment_messages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Typed payments, one per message; event_time from epoch milliseconds."""
    return payments(spark, base_dir).select(*PAYMENT_COLUMNS)


def bad_payment_messages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Payment messages that cannot be decoded, with payload and reason."""
    prepare(spark)
    return messages.bad_payment_messages(tables.read_payment_messages(spark, base_dir))


def payment_type_conformity(spark: SparkSession, base_dir: str) -> DataFrame:
    """Conformity of the landed payments to the declared types, one row per field.

    ``payload`` counts messages that are not JSON objects; each field counts
    objects whose key holds a value of another JSON type (a quoted number,
    a fraction for an integer, an integer outside the int range for the
    product).  Absent keys and JSON nulls conform.  One pass, one aggregate.
    """
    prepare(spark)
    decoded = messages.decode_payments(tables.read_payment_messages(spark, base_dir))
    obj = F.col("is_object")
    aggs = [F.count(F.lit(1)).alias("payload_n"), F.count_if(~obj).alias("payload_bad"),
            F.count_if(obj).alias("objects")]
    aggs += [F.count_if(obj & ~F.col(f"ok_{name}")).alias(f"{name}_bad")
             for name in messages.PAYMENT_FIELDS]
    counts = decoded.agg(*aggs)

    def row(field: str, n: str, bad: str):
        return F.struct(F.lit(field).alias("field"), F.col(n).alias("element_count"),
                        F.col(bad).alias("unexpected_count"),
                        (F.col(bad) == 0).alias("success"))

    rows = [row("payload", "payload_n", "payload_bad")]
    rows += [row(name, "objects", f"{name}_bad") for name in messages.PAYMENT_FIELDS]
    return counts.select(F.inline(F.array(*rows)))


def clean_payment_messages(spark: SparkSession, base_dir: str) -> DataFrame:
    value = sinks.canonical_json([F.col(c) for c in messages.PAYMENT_FIELDS], doubles=("amount",))
    return payments(spark, base_dir).select("kafka_partition", "kafka_offset",
                                            value.alias("value"))


def publish_clean_payments(spark: SparkSession, base_dir: str,
                           target: str | None = None) -> DataFrame:
    """Re-publish every valid payment as canonical keyless JSON text; returns the messages."""
    return sinks.publish_keyed(clean_payment_messages(spark, base_dir),
                               target or run_folder(spark, "clean_payments"))


def enrich_transactions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Valid payments with the attributes of their catalog product."""
    enriched = payment_ops.enrich_transactions(payments(spark, base_dir),
                                               tables.read_products(spark, base_dir))
    return enriched.select("kafka_partition", "kafka_offset", "transaction_id", "user_id",
                           "product_id", "amount", "event_time", "product_name", "category",
                           "price", "risk_score")


def fraud_alerts(spark: SparkSession, base_dir: str) -> DataFrame:
    """One alert per alerting payment message."""
    return payment_ops.fraud_alerts(payments(spark, base_dir),
                                    tables.read_products(spark, base_dir))


def orphan_payments(spark: SparkSession, base_dir: str) -> DataFrame:
    """Payments whose product is null or unknown to the catalog."""
    return payment_ops.orphan_payments(payments(spark, base_dir),
                                       tables.read_products(spark, base_dir))


def transaction_id_conflicts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Transaction ids carried by payments with different contents."""
    return payment_ops.transaction_id_conflicts(payments(spark, base_dir))


def fraud_alert_backfill(spark: SparkSession, base_dir: str, run_time: datetime | None = None,
                         target: str | None = None) -> DataFrame:
    """Rebuild the alert table: stored alerts upserted with alerts from every landed payment.

    New ids are stamped ``run_time``, by default the latest broker time of the
    landed payments, so a rerun on the same input writes the same table.
    Invalid messages are set aside next to the table.  Both are new versions of
    ``<target>/quarantine`` and ``<target>/alerts`` (``target`` is a fresh folder below
    the checkpoint root when not given); the table is returned as read back.
    """
    prepare(spark)
    landed = tables.read_payment_messages(spark, base_dir)
    if run_time is None:
        run_time = latest_time(landed, "broker_ts")
    # The quarantine is a pass of its own: sharing one would keep every payload in a cache.
    decoded = messages.decode_payments(landed)
    valid = decoded.where(F.col("reason").isNull())
    alerts = payment_ops.payment_alerts_with_order(valid, tables.read_products(spark, base_dir))
    table = payment_ops.upsert_alerts(tables.read_alert_archive(spark, base_dir),
                                      payment_ops.latest_alert_per_id(alerts), stored_at=run_time)
    target = target or run_folder(spark, "alert_table")
    sinks.publish_table(messages.invalid_messages(decoded), f"{target}/quarantine")
    return sinks.publish_table(table, f"{target}/alerts")


def fraud_rule_backtest_job(spark: SparkSession, base_dir: str,
                            settings: list[tuple[float, float, float]] = backtest.SETTINGS) -> DataFrame:
    """Alerts that each setting of the fraud thresholds would have raised, and the bot payments among them."""
    labelled = bot_model.label_payments(payments(spark, base_dir), clicks(spark, base_dir), None)
    return backtest.backtest_rules(labelled, tables.read_products(spark, base_dir), settings)


def unusual_payment_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Payments at five times the median amount of their product or more.

    The decoded payments are written once: they give the medians and are then compared with them.
    """
    columns = ["kafka_partition", "kafka_offset", "transaction_id", "user_id", "product_id", "amount"]
    paid = materialize(payments(spark, base_dir).select(*columns), "unusual_payments")
    return bulk.bulk_payments(paid).select(*columns, "usual_amount")


def alert_reconciliation_job(spark: SparkSession, base_dir: str, target: str | None = None) -> DataFrame:
    """Audit of the stored alert table against all landed payments.

    The audit goes to ``<target>/audit`` and the missing alerts, in the layout of
    the alert table and stamped with their payment's broker time, to
    ``<target>/missing``: appending those to the alert table repairs it.
    """
    found = payment_ops.reconcile_alerts(payments(spark, base_dir), tables.read_products(spark, base_dir),
                                         tables.read_alert_archive(spark, base_dir))
    target = target or run_folder(spark, "alert_reconciliation")
    audit = sinks.publish_table(found, f"{target}/audit")
    missing = (audit.where(F.col("status") == "MISSING").select("transaction_id", "expected.*")
               .withColumnRenamed("broker_ts", "alert_timestamp"))
    sinks.publish_table(missing, f"{target}/missing")
    return audit.select("transaction_id", "status", F.col("expected.fraud_reason").alias("expected_reason"),
                        F.col("stored.fraud_reason").alias("stored_reason"))


def fraud_alerts_asof_catalog(spark: SparkSession, base_dir: str) -> DataFrame:
    """Alerts against the product values in effect when each payment happened."""
    versions = catalog_ops.catalog_versions(tables.read_products(spark, base_dir),
                                            tables.read_catalog_updates(spark, base_dir))
    rows = payments(spark, base_dir).select("kafka_partition", "kafka_offset",
                                            "transaction_id", "user_id", "product_id",
                                            "event_time", "amount")
    stated = catalog_ops.product_state_at(rows, versions, "event_time", prefix="p_")
    alerting = stated.where(payment_ops.alert_filter("amount", "p_risk_score"))
    return alerting.select(
        "kafka_partition", "kafka_offset", "transaction_id", "user_id", "event_time", "amount",
        F.col("p_name").alias("product_name"), F.col("p_risk_score").alias("risk_score"),
        rules.fraud_reason(F.col("amount"), F.col("p_risk_score")).alias("fraud_reason"))


# Reference SQL (DuckDB) for the jobs above; see riskstream.plans.common.
PARSE_PAYMENT_MESSAGES_SQL = with_ctes(DECODED_PAYMENTS_SQL) + """
SELECT kafka_partition, kafka_offset, broker_ts, transaction_id, user_id, product_id, amount,
    event_time
FROM valid_payments"""

BAD_PAYMENT_MESSAGES_SQL = with_ctes(DECODED_PAYMENTS_SQL) + """
SELECT kafka_partition, kafka_offset, broker_ts, payload, reason
FROM decoded_payments WHERE reason IS NOT NULL"""

PUBLISH_CLEAN_PAYMENTS_SQL = with_ctes(DECODED_PAYMENTS_SQL) + """
SELECT kafka_partition, kafka_offset,
    json_object('transaction_id', transaction_id, 'user_id', user_id, 'product_id', product_id,
                'amount', amount, 'timestamp', "timestamp")::VARCHAR AS value
FROM valid_payments"""

PAYMENT_TYPE_CONFORMITY_SQL = with_ctes(DECODED_PAYMENTS_SQL) + """,
flags AS (
    SELECT is_object,
        CASE WHEN is_object THEN t_tx NOT IN ('VARCHAR', 'NULL') ELSE false END AS bad_tx,
        CASE WHEN is_object THEN t_user NOT IN ('VARCHAR', 'NULL') ELSE false END AS bad_user,
        CASE WHEN NOT is_object THEN false
             WHEN t_product = 'NULL' THEN false
             WHEN t_product NOT IN ('BIGINT', 'UBIGINT') THEN true
             ELSE coalesce(NOT (TRY_CAST(payload ->> '$.product_id' AS HUGEINT)
                                BETWEEN -2147483648 AND 2147483647), true) END AS bad_product,
        CASE WHEN is_object THEN t_amount NOT IN ('NULL', 'BIGINT', 'UBIGINT', 'DOUBLE')
             ELSE false END AS bad_amount,
        CASE WHEN NOT is_object THEN false
             WHEN t_ts = 'NULL' THEN false
             WHEN t_ts NOT IN ('BIGINT', 'UBIGINT') THEN true
             ELSE TRY_CAST(payload ->> '$.timestamp' AS BIGINT) IS NULL END AS bad_ts
    FROM decoded_payments
),
counts AS (
    SELECT count(*) AS n, count(*) FILTER (WHERE NOT is_object) AS bad_payload,
        count(*) FILTER (WHERE is_object) AS objects,
        count(*) FILTER (WHERE bad_tx) AS bad_tx, count(*) FILTER (WHERE bad_user) AS bad_user,
        count(*) FILTER (WHERE bad_product) AS bad_product,
        count(*) FILTER (WHERE bad_amount) AS bad_amount, count(*) FILTER (WHERE bad_ts) AS bad_ts
    FROM flags
)
SELECT 'payload' AS field, n AS element_count, bad_payload AS unexpected_count, bad_payload = 0 AS success FROM counts
UNION ALL SELECT 'transaction_id', objects, bad_tx, bad_tx = 0 FROM counts
UNION ALL SELECT 'user_id', objects, bad_user, bad_user = 0 FROM counts
UNION ALL SELECT 'product_id', objects, bad_product, bad_product = 0 FROM counts
UNION ALL SELECT 'amount', objects, bad_amount, bad_amount = 0 FROM counts
UNION ALL SELECT 'timestamp', objects, bad_ts, bad_ts = 0 FROM counts"""

ENRICH_TRANSACTIONS_SQL = with_ctes(DECODED_PAYMENTS_SQL) + """
SELECT kafka_partition, kafka_offset, transaction_id, user_id, product_id, amount, event_time,
    product_name, category, price, risk_score
FROM enriched"""

FRAUD_ALERTS_SQL = with_ctes(DECODED_PAYMENTS_SQL) + """
SELECT transaction_id, user_id, amount, product_name, risk_score, fraud_reason FROM alerting"""

ORPHAN_PAYMENTS_SQL = with_ctes(DECODED_PAYMENTS_SQL) + """
SELECT kafka_partition, kafka_offset, transaction_id, user_id, product_id, amount,
    coalesce(amount > 5000 AND NOT isnan(amount), false) AS over_5000
FROM valid_payments p
WHERE product_id IS NULL
   OR NOT EXISTS (SELECT 1 FROM product_catalog c WHERE c.product_id = p.product_id)"""

TRANSACTION_ID_CONFLICTS_SQL = with_ctes(DECODED_PAYMENTS_SQL) + """
SELECT transaction_id, count(*) AS messages,
    count(DISTINCT struct_pack(user_id, product_id, amount, "timestamp")) AS variants
FROM valid_payments WHERE transaction_id IS NOT NULL
GROUP BY transaction_id
HAVING count(DISTINCT struct_pack(user_id, product_id, amount, "timestamp")) >= 2"""

FRAUD_ALERT_BACKFILL_SQL = with_ctes(DECODED_PAYMENTS_SQL) + """,
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY transaction_id
        ORDER BY broker_ts DESC, kafka_partition DESC, kafka_offset DESC) AS rn
    FROM alerting WHERE transaction_id IS NOT NULL
),
incoming AS (SELECT * FROM ranked WHERE rn = 1)
SELECT coalesce(i.transaction_id, s.transaction_id) AS transaction_id,
    CASE WHEN i.transaction_id IS NOT NULL THEN i.user_id ELSE s.user_id END AS user_id,
    CASE WHEN i.transaction_id IS NOT NULL THEN i.amount ELSE s.amount END AS amount,
    CASE WHEN i.transaction_id IS NOT NULL THEN i.product_name ELSE s.product_name END AS product_name,
    CASE WHEN i.transaction_id IS NOT NULL THEN i.risk_score ELSE s.risk_score END AS risk_score,
    CASE WHEN i.transaction_id IS NOT NULL THEN i.fraud_reason ELSE s.fraud_reason END AS fraud_reason,
    CASE WHEN s.transaction_id IS NOT NULL THEN s.alert_timestamp
         ELSE (SELECT max(broker_ts) FROM payment_messages) END AS alert_timestamp
FROM alert_archive s FULL OUTER JOIN incoming i ON s.transaction_id = i.transaction_id"""

FRAUD_ALERTS_ASOF_CATALOG_SQL = with_ctes(DECODED_PAYMENTS_SQL, CATALOG_VERSIONS_CTE) + """,
stated AS (
    SELECT p.*, v.name AS product_name, v.risk_score AS v_risk
    FROM valid_payments p JOIN catalog_versions v ON p.product_id = v.product_id
     AND CASE WHEN p.event_time IS NULL THEN v.valid_from IS NULL
              ELSE (v.valid_from IS NULL OR v.valid_from <= p.event_time)
               AND (v.valid_to IS NULL OR p.event_time < v.valid_to) END
)
SELECT kafka_partition, kafka_offset, transaction_id, user_id, event_time, amount, product_name,
    v_risk AS risk_score,
    CASE WHEN amount > 5000 AND NOT isnan(amount) THEN 'MONTANT_EXTREME'
         ELSE 'SCORE_RISQUE_ELEVE' END AS fraud_reason
FROM stated
WHERE (amount > 5000 AND NOT isnan(amount))
   OR (amount > 1000 AND NOT isnan(amount) AND v_risk > 0.5 AND NOT isnan(v_risk))"""

ALERT_RECONCILIATION_JOB_SQL = with_ctes(DECODED_PAYMENTS_SQL) + """,
expected AS (
    SELECT * FROM alerting WHERE transaction_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY transaction_id
        ORDER BY broker_ts DESC, kafka_partition DESC, kafka_offset DESC) = 1
)
SELECT coalesce(e.transaction_id, s.transaction_id) AS transaction_id,
    CASE WHEN s.transaction_id IS NULL THEN 'MISSING'
         WHEN e.transaction_id IS NOT NULL THEN CASE
            WHEN e.user_id IS NOT DISTINCT FROM s.user_id AND e.amount IS NOT DISTINCT FROM s.amount
             AND e.product_name IS NOT DISTINCT FROM s.product_name
             AND e.risk_score IS NOT DISTINCT FROM s.risk_score
             AND e.fraud_reason IS NOT DISTINCT FROM s.fraud_reason THEN 'SAME' ELSE 'DIFFERENT' END
         WHEN s.transaction_id IN (SELECT transaction_id FROM valid_payments WHERE transaction_id IS NOT NULL)
         THEN 'UNFOUNDED' ELSE 'NO_PAYMENT' END AS status,
    e.fraud_reason AS expected_reason, s.fraud_reason AS stored_reason
FROM alert_archive s FULL OUTER JOIN expected e ON s.transaction_id = e.transaction_id"""

PAYMENT_QUALITY_REPORT_SQL = with_ctes(DECODED_PAYMENTS_SQL) + """,
counts AS (
    SELECT count(*) AS n, count(*) FILTER (WHERE transaction_id IS NULL) AS no_id,
        count(*) FILTER (WHERE user_id IS NULL) AS no_user,
        count(*) FILTER (WHERE isnan(amount) OR isinf(amount) OR amount < 0) AS bad_amount,
        count(*) FILTER (WHERE product_id IS NOT NULL
            AND product_id NOT IN (SELECT product_id FROM product_catalog)) AS unknown
    FROM valid_payments
)
SELECT 'transaction_id_not_null' AS rule, 'transaction_id' AS "column", n AS element_count,
    no_id AS unexpected_count, no_id = 0 AS success FROM counts
UNION ALL SELECT 'user_id_not_null', 'user_id', n, no_user, no_user = 0 FROM counts
UNION ALL SELECT 'amount_valid', 'amount', n, bad_amount, bad_amount = 0 FROM counts
UNION ALL SELECT 'product_known', 'product_id', n, unknown, unknown = 0 FROM counts
UNION ALL SELECT 'overall', NULL, NULL, NULL, no_id + no_user + bad_amount + unknown = 0 FROM counts"""

# Payments whose user has a bot window that starts in the minute up to them.
BOT_PAYMENTS_CTE = """
bot_paid AS (
    SELECT DISTINCT p.kafka_partition, p.kafka_offset
    FROM valid_payments p JOIN bot_windows b ON b.user_id = p.user_id
     AND b.window_start BETWEEN p.event_time - INTERVAL 1 MINUTE AND p.event_time
)"""

FRAUD_RULE_BACKTEST_JOB_SQL = with_ctes(DECODED_CLICKS_SQL, DECODED_PAYMENTS_SQL, BOT_PAYMENTS_CTE) + """,
settings AS (
    SELECT * FROM (VALUES (2500.0::DOUBLE), (5000.0), (10000.0)) a(extreme_amount),
        (VALUES (500.0::DOUBLE), (1000.0), (2000.0)) b(elevated_amount), (VALUES (0.3::DOUBLE), (0.5), (0.7)) c(min_risk)
),
paid AS (
    SELECT CASE WHEN NOT isnan(p.amount) THEN p.amount END AS amount, c.product_id IS NOT NULL AS known,
        CASE WHEN NOT isnan(c.risk_score) THEN c.risk_score END AS risk, b.kafka_offset IS NOT NULL AS is_bot
    FROM valid_payments p LEFT JOIN product_catalog c ON c.product_id = p.product_id
    LEFT JOIN bot_paid b ON b.kafka_partition = p.kafka_partition AND b.kafka_offset = p.kafka_offset
),
judged AS (
    SELECT s.*, p.is_bot, p.known AND coalesce(p.amount > s.extreme_amount
        OR (p.amount > s.elevated_amount AND p.risk > s.min_risk), false) AS alert
    FROM settings s, paid p
)
SELECT extreme_amount, elevated_amount, min_risk, count(*) FILTER (WHERE alert) AS alerts,
    count(*) FILTER (WHERE alert AND is_bot) AS bot_alerts, count(*) FILTER (WHERE is_bot) AS bot_payments
FROM judged GROUP BY ALL"""

UNUSUAL_PAYMENT_JOB_SQL = with_ctes(DECODED_PAYMENTS_SQL) + """,
counted AS (
    SELECT *, row_number() OVER (PARTITION BY product_id ORDER BY amount) AS place,
        count(*) OVER (PARTITION BY product_id) AS n
    FROM valid_payments WHERE product_id IS NOT NULL AND amount > 0 AND isfinite(amount)
),
usual AS (SELECT product_id, min(amount) AS usual_amount FROM counted WHERE 2 * place >= n GROUP BY product_id)
SELECT kafka_partition, kafka_offset, transaction_id, user_id, product_id, amount, usual_amount
FROM counted JOIN usual USING (product_id) WHERE round(amount / usual_amount, 2) >= 5"""

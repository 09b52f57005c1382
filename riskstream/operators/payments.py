"""Payment operators: catalog enrichment, fraud alerts, orphans, id conflicts, alert upserts."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskstream.functions import rules
from riskstream.operators.broadcast import broadcast_if_small
from riskstream.operators.catalog import product_state_at

ALERT_COLUMNS = ["transaction_id", "user_id", "amount", "product_name", "risk_score",
                 "fraud_reason"]
STORED_ALERT_COLUMNS = ALERT_COLUMNS + ["alert_timestamp"]


def catalog_lookup(products: DataFrame) -> DataFrame:
    """The product columns a payment needs, renamed for the enriched row."""
    return products.select("product_id", F.col("name").alias("product_name"), "category",
                           "price", "risk_score")


def enrich_transactions(payments: DataFrame, products: DataFrame,
                        broadcast_products: bool = True) -> DataFrame:
    """Inner join of payments to the catalog on product_id.

    A payment with a null or unknown product is dropped whatever its amount
    (see ``orphan_payments``).  The catalog is broadcast when it is proven
    small, so the payment side never shuffles.
    """
    lookup = catalog_lookup(products)
    if broadcast_products:
        lookup = broadcast_if_small(lookup)
    return payments.join(lookup, "product_id", "inner")


def alert_filter(amount: Column | str = "amount", risk: Column | str = "risk_score") -> Column:
    a = F.col(amount) if isinstance(amount, str) else amount
    r = F.col(risk) if isinstance(risk, str) else risk
    return rules.is_suspicious(a, r)


def apply_fraud_rules(enriched: DataFrame) -> DataFrame:
    """Keep alerting rows and add ``fraud_reason``; other columns pass through."""
    return (enriched.where(alert_filter())
            .withColumn("fraud_reason", rules.fraud_reason(F.col("amount"), F.col("risk_score"))))


def fraud_alerts(payments: DataFrame, products: DataFrame) -> DataFrame:
    """One alert per alerting payment message (retries give repeated rows)."""
    return apply_fraud_rules(enrich_transactions(payments, products)).select(*ALERT_COLUMNS)


def orphan_payments(payments: DataFrame, products: DataFrame) -> DataFrame:
    """Payments the catalog join drops; ``over_5000`` flags the large ones that raise no alert."""
    keys = broadcast_if_small(products.select("product_id").distinct())
    return (payments.join(keys, "product_id", "left_anti")
            .select("kafka_partition", "kafka_offset", "transaction_id", "user_id",
                    "product_id", "amount",
                    rules.is_extreme(F.col("amount")).alias("over_5000")))


def transaction_id_conflicts(payments: DataFrame) -> DataFrame:
    """Transaction ids carried by at least two different payment contents.

    A variant is a distinct (user_id, product_id, amount, timestamp); grouping
    treats null as equal to null and NaN as equal to NaN.  Counting variants
    in two aggregation steps keeps a reused id from becoming one huge group.
    """
    content = F.struct("user_id", "product_id", "amount", "timestamp")
    per_variant = (payments.where(F.col("transaction_id").isNotNull())
                   .groupBy("transaction_id", content.alias("variant"))
                   .agg(F.count(F.lit(1)).alias("n")))
    return (per_variant.groupBy("transaction_id")
            .agg(F.sum("n").alias("messages"), F.count(F.lit(1)).alias("variants"))
            .where(F.col("variants") >= 2))


def latest_alert_per_id(alerts: DataFrame) -> DataFrame:
    """Per transaction_id, the alert of the message with the greatest (broker_ts, partition, offset)."""
    order = F.struct("broker_ts", "kafka_partition", "kafka_offset")
    payload = F.struct(*[c for c in ALERT_COLUMNS if c != "transaction_id"])
    best = F.max_by(payload, order)
    return (alerts.where(F.col("transaction_id").isNotNull())
            .groupBy("transaction_id").agg(best.alias("a"))
            .select("transaction_id", *[F.col(f"a.{c}").alias(c) for c in ALERT_COLUMNS
                                        if c != "transaction_id"]))


def upsert_alerts(stored: DataFrame, incoming: DataFrame,
                  stored_at: Column | datetime | None = None) -> DataFrame:
    """Upsert alerts by transaction_id, keeping the first ``alert_timestamp``.

    ``incoming`` holds at most one alert per id (see ``latest_alert_per_id``).
    Ids present in both take the incoming values and the stored timestamp;
    new ids get ``stored_at`` (default: the time the query runs); stored ids
    without an incoming alert stay as they are.  Applying the same incoming
    alerts twice gives the same table.
    """
    if stored_at is None:
        stamp = F.current_timestamp()
    elif isinstance(stored_at, datetime):
        stamp = F.lit(stored_at).cast("timestamp")
    else:
        stamp = stored_at
    s = stored.select(*STORED_ALERT_COLUMNS).withColumn("_stored", F.lit(True)).alias("s")
    i = incoming.select(*ALERT_COLUMNS).withColumn("_incoming", F.lit(True)).alias("i")
    joined = s.join(i, "transaction_id", "full_outer")
    has_new = F.col("i._incoming").isNotNull()
    cols = [F.col("transaction_id")]
    for c in ALERT_COLUMNS[1:]:
        cols.append(F.when(has_new, F.col(f"i.{c}")).otherwise(F.col(f"s.{c}")).alias(c))
    was_stored = F.col("s._stored").isNotNull()
    cols.append(F.when(was_stored, F.col("s.alert_timestamp"))
                .otherwise(stamp).alias("alert_timestamp"))
    return joined.select(*cols)


def payment_alerts_with_order(payments: DataFrame, products: DataFrame) -> DataFrame:
    """Alerts that keep the message position, for keyed upserts."""
    return (apply_fraud_rules(enrich_transactions(payments, products))
            .select("broker_ts", "kafka_partition", "kafka_offset", *ALERT_COLUMNS))


def payment_alerts_by_version(payments: DataFrame, versions: DataFrame) -> DataFrame:
    """The same against the product version in effect at each payment's broker time."""
    stated = product_state_at(payments, versions, "broker_ts", prefix="product_")
    return (apply_fraud_rules(stated.withColumnRenamed("product_risk_score", "risk_score"))
            .select("broker_ts", "kafka_partition", "kafka_offset", *ALERT_COLUMNS))


def reconcile_alerts(payments: DataFrame, products: DataFrame, stored: DataFrame) -> DataFrame:
    """Compare the stored alerts with those that the payments call for, by transaction_id.

    One row per id with an alert on either side: ``status``, ``expected`` and
    ``stored`` (structs of the alert's columns, null where there is none).
    ``expected`` is the alert of the id's latest alerting payment and also holds
    its ``broker_ts``.  MISSING: not stored.  SAME or DIFFERENT: stored with equal
    or other values.  UNFOUNDED: stored, but no payment of the id alerts.
    NO_PAYMENT: stored, and no payment carries the id.
    """
    lookup = broadcast_if_small(catalog_lookup(products).withColumn("_known", F.lit(True)))
    values = ALERT_COLUMNS[1:]
    order = F.when(F.col("_known") & alert_filter(), F.struct("broker_ts", "kafka_partition", "kafka_offset"))
    paid = (payments.where(F.col("transaction_id").isNotNull()).join(lookup, "product_id", "left")
            .withColumn("fraud_reason", rules.fraud_reason(F.col("amount"), F.col("risk_score")))
            # Payments without an alert have no order, and max_by passes over them.
            .groupBy("transaction_id").agg(F.max_by(F.struct(*values, "broker_ts"), order).alias("expected"))
            .withColumn("_paid", F.lit(True)))
    kept = stored.select("transaction_id", F.struct(*values).alias("stored"))
    same = F.lit(True)
    for name in values:
        same = same & F.col(f"expected.{name}").eqNullSafe(F.col(f"stored.{name}"))
    status = (F.when(F.col("stored").isNull(), "MISSING")
              .when(F.col("expected").isNotNull(), F.when(same, "SAME").otherwise("DIFFERENT"))
              .when(F.col("_paid"), "UNFOUNDED").otherwise("NO_PAYMENT"))
    return (paid.join(kept, "transaction_id", "full_outer")
            .where(F.col("expected").isNotNull() | F.col("stored").isNotNull())
            .select("transaction_id", status.alias("status"), "expected", "stored"))

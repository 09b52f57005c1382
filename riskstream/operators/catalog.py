"""Product catalog operators: keyed upserts, version history and point-in-time state.

The catalog and its edit feed are lookup tables of bounded size, while
payments grow with traffic; the point-in-time lookup therefore packs each
product's versions into one array, broadcasts that (after a size check) and
picks the version in effect with array functions, so no payment row is ever
paired with every version of its product.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riskstream.operators.broadcast import broadcast_if_small

PRODUCT_COLUMNS = ["product_id", "name", "category", "price", "risk_score"]
VALUE_COLUMNS = ["name", "category", "price", "risk_score"]


def latest_edits(updates: DataFrame) -> DataFrame:
    """Per product, the edit with the greatest (updated_at, update_id)."""
    best = F.max(F.struct("updated_at", "update_id", *VALUE_COLUMNS))
    return (updates.groupBy("product_id").agg(best.alias("e"))
            .select("product_id", *[F.col(f"e.{c}").alias(c) for c in VALUE_COLUMNS]))


def upsert_products(current: DataFrame, updates: DataFrame) -> DataFrame:
    """Apply edits in (updated_at, update_id) order; insert new ids; never delete.

    Applying a list of edits in order leaves each product with its last edit,
    so the upsert is one aggregate and one join.  An edit replaces all four
    value columns, nulls included.  Re-applying the same edits changes nothing.
    """
    last = latest_edits(updates).withColumn("_edited", F.lit(True)).alias("u")
    base = current.select(*PRODUCT_COLUMNS).alias("c")
    joined = base.join(last, "product_id", "full_outer")
    edited = F.col("u._edited").isNotNull()
    return joined.select(
        "product_id",
        *[F.when(edited, F.col(f"u.{c}")).otherwise(F.col(f"c.{c}")).alias(c)
          for c in VALUE_COLUMNS])


def catalog_versions(products: DataFrame, updates: DataFrame) -> DataFrame:
    """Validity history: one row per product version, ``[valid_from, valid_to)``.

    The catalog row is the base version (valid_from null, open to the past).
    Each edit time starts a version; several edits at the same time keep the
    greatest update_id.  The per-product window is bounded by the size of the
    edit feed, which does not grow with traffic.
    """
    base = products.select(
        "product_id", F.lit(None).cast("timestamp").alias("valid_from"),
        F.lit(None).cast("bigint").alias("update_id"), *VALUE_COLUMNS)
    best = F.max(F.struct("update_id", *VALUE_COLUMNS))
    edits = (updates.groupBy("product_id", F.col("updated_at").alias("valid_from"))
             .agg(best.alias("e"))
             .select("product_id", "valid_from", "e.update_id",
                     *[F.col(f"e.{c}").alias(c) for c in VALUE_COLUMNS]))
    following = Window.partitionBy("product_id").orderBy(F.col("valid_from").asc_nulls_first())
    return (base.unionByName(edits)
            .withColumn("valid_to", F.lead("valid_from").over(following))
            .select("product_id", "valid_from", "valid_to", "update_id", *VALUE_COLUMNS))


def versions_by_product(versions: DataFrame) -> DataFrame:
    """One row per product with its versions sorted by valid_from (base version first)."""
    item = F.struct("valid_from", "update_id", *VALUE_COLUMNS)
    return versions.groupBy("product_id").agg(F.array_sort(F.collect_list(item)).alias("versions"))


def product_state_at(rows: DataFrame, versions: DataFrame, time_col: str,
                     prefix: str = "") -> DataFrame:
    """Attach the product values in effect at ``time_col`` to each row (inner join).

    A row keeps only if its product is known at that time: some version
    started at or before it, or the base catalog row exists.  A null time
    sees the base catalog row alone.  Output adds ``<prefix>name``,
    ``<prefix>category``, ``<prefix>price`` and ``<prefix>risk_score``.
    """
    packed = broadcast_if_small(versions_by_product(versions))
    t = F.col(time_col)
    in_effect = F.filter(
        "versions",
        lambda v: F.when(t.isNull(), v["valid_from"].isNull())
                   .otherwise(v["valid_from"].isNull() | (v["valid_from"] <= t)))
    joined = (rows.join(packed, "product_id", "inner")
              .withColumn("_state", F.try_element_at(in_effect, F.lit(-1))))
    return (joined.where(F.col("_state").isNotNull())
            .select(*rows.columns,
                    *[F.col(f"_state.{c}").alias(f"{prefix}{c}") for c in VALUE_COLUMNS]))

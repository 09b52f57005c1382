"""Catalog jobs: load edits into the product table and build its version history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from riskstream.operators import catalog as catalog_ops
from riskstream.plans.common import prepare, with_ctes
from riskstream.session import run_folder
from riskstream.sources import tables
from riskstream.streaming import catalog as catalog_stream


def catalog_upsert(spark: SparkSession, base_dir: str, target: str | None = None) -> DataFrame:
    """Load recorded product edits into the product table and write the resulting table.

    The product table (``target``, or a fresh folder below the checkpoint
    root) is created from the landed catalog if it does not exist; the edits
    are added as one load, and the resolved table (each product's latest
    edit, or its catalog row) is written to the table's ``current`` folder
    and returned as written.  Loading the same edits again changes nothing.
    """
    prepare(spark)
    table = target or run_folder(spark, "product_table")
    catalog_stream.ensure_product_table(spark, table, seed=tables.read_products(spark, base_dir))
    catalog_stream.load_edits(spark, table, tables.read_catalog_updates(spark, base_dir))
    return catalog_stream.publish_product_table(spark, table)


def catalog_versions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Validity history of every product."""
    prepare(spark)
    return catalog_ops.catalog_versions(tables.read_products(spark, base_dir),
                                        tables.read_catalog_updates(spark, base_dir))


# Reference SQL (DuckDB) for the jobs above; see riskstream.plans.common.
CATALOG_VERSIONS_CTE = """
catalog_edits AS (
    SELECT *, row_number() OVER (PARTITION BY product_id, updated_at ORDER BY update_id DESC) AS rn
    FROM catalog_updates
),
catalog_starts AS (
    SELECT product_id, NULL::TIMESTAMPTZ AS valid_from, NULL::BIGINT AS update_id, name, category,
        price, risk_score
    FROM product_catalog
    UNION ALL
    SELECT product_id, updated_at, update_id, name, category, price, risk_score
    FROM catalog_edits WHERE rn = 1
),
catalog_versions AS (
    SELECT product_id, valid_from,
        lead(valid_from) OVER (PARTITION BY product_id ORDER BY valid_from NULLS FIRST) AS valid_to,
        update_id, name, category, price, risk_score
    FROM catalog_starts
)"""

CATALOG_VERSIONS_SQL = with_ctes(CATALOG_VERSIONS_CTE) + """
SELECT * FROM catalog_versions"""

CATALOG_UPSERT_SQL = """
WITH ranked AS (
    SELECT *, row_number() OVER (PARTITION BY product_id ORDER BY updated_at DESC, update_id DESC) AS rn
    FROM catalog_updates
),
last_edit AS (SELECT * FROM ranked WHERE rn = 1)
SELECT coalesce(e.product_id, c.product_id) AS product_id,
    CASE WHEN e.product_id IS NOT NULL THEN e.name ELSE c.name END AS name,
    CASE WHEN e.product_id IS NOT NULL THEN e.category ELSE c.category END AS category,
    CASE WHEN e.product_id IS NOT NULL THEN e.price ELSE c.price END AS price,
    CASE WHEN e.product_id IS NOT NULL THEN e.risk_score ELSE c.risk_score END AS risk_score
FROM product_catalog c FULL OUTER JOIN last_edit e ON c.product_id = e.product_id"""

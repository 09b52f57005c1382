"""Data-quality rules over a DataFrame, evaluated in one aggregate.

A rule yields one report row (rule, column, element_count, unexpected_count,
success).  Row rules count failing rows; schema rules compare the column
list and read no data.  All row rules of a suite share a single ``agg``, so a
report costs one pass over the data whatever the number of rules, and the
partial counts are combined map-side.  A column that is missing fails its
rule instead of stopping the job.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from riskstream.operators.broadcast import broadcast_if_small

REPORT_SCHEMA = T.StructType([
    T.StructField("rule", T.StringType()),
    T.StructField("column", T.StringType()),
    T.StructField("element_count", T.LongType()),
    T.StructField("unexpected_count", T.LongType()),
    T.StructField("success", T.BooleanType()),
])

OVERALL = "overall"


@dataclass(frozen=True)
class RowRule:
    """Fails on each row where ``unexpected(col)`` is true."""

    name: str
    column: str
    unexpected: Callable[[Column], Column]


@dataclass(frozen=True)
class ColumnsRule:
    """Fails unless the DataFrame's columns are exactly ``columns``, in order."""

    name: str
    columns: tuple[str, ...]


@dataclass(frozen=True)
class SchemaRule:
    """Fails unless every named column exists with the given Spark type."""

    name: str
    types: tuple[tuple[str, T.DataType], ...]


def not_null(column: str, name: str | None = None) -> RowRule:
    return RowRule(name or f"{column}_not_null", column, lambda c: c.isNull())


def in_set(column: str, values: list[str], name: str | None = None) -> RowRule:
    """Non-null values outside ``values`` fail (exact, case-sensitive); nulls are ignored."""
    return RowRule(name or f"{column}_in_set", column,
                   lambda c: c.isNotNull() & ~c.isin(list(values)))


def columns_match(columns: list[str], name: str = "columns_match_ordered") -> ColumnsRule:
    return ColumnsRule(name, tuple(columns))


def types_match(schema: T.StructType, name: str = "types_match") -> SchemaRule:
    return SchemaRule(name, tuple((f.name, f.dataType) for f in schema.fields))


# The clickstream suite: user present, action exactly "click", columns (user_id, action).
CLICK_RULES = [
    not_null("user_id"),
    in_set("action", ["click"]),
    columns_match(["user_id", "action"]),
]


# The payment suite, over payments joined with ``product_known`` (see validate_payments).
PAYMENT_RULES = [
    not_null("transaction_id"),
    not_null("user_id"),
    RowRule("amount_valid", "amount", lambda c: F.isnan(c) | (c < 0) | (c == float("inf"))),
    RowRule("product_known", "product_id", lambda c: c.isNotNull() & F.col("product_known").isNull()),
]


def _rule_row(rule: str, column: str | None, element: Column, unexpected: Column,
              success: Column) -> Column:
    return F.struct(F.lit(rule).alias("rule"), F.lit(column).cast("string").alias("column"),
                    element.cast("bigint").alias("element_count"),
                    unexpected.cast("bigint").alias("unexpected_count"),
                    success.alias("success"))


def validate(df: DataFrame,
             rules: list[RowRule | ColumnsRule | SchemaRule] = CLICK_RULES) -> DataFrame:
    """One report row per rule, then an ``overall`` row true only when every rule passed."""
    present = set(df.columns)
    aggs = [F.count(F.lit(1)).alias("_rows")]
    for i, rule in enumerate(rules):
        if isinstance(rule, RowRule) and rule.column in present:
            aggs.append(F.count_if(rule.unexpected(F.col(rule.column))).alias(f"_bad{i}"))
    counts = df.agg(*aggs)

    rows = []
    for i, rule in enumerate(rules):
        if isinstance(rule, ColumnsRule):
            ok = F.lit(tuple(df.columns) == rule.columns)
            rows.append(_rule_row(rule.name, None, F.lit(None), F.lit(None), ok))
        elif isinstance(rule, SchemaRule):
            actual = {f.name: f.dataType for f in df.schema.fields}
            ok = F.lit(all(actual.get(n) == t for n, t in rule.types))
            rows.append(_rule_row(rule.name, None, F.lit(None), F.lit(None), ok))
        elif rule.column in present:
            bad = F.col(f"_bad{i}")
            rows.append(_rule_row(rule.name, rule.column, F.col("_rows"), bad, bad == 0))
        else:
            rows.append(_rule_row(rule.name, rule.column, F.col("_rows"), F.lit(None),
                                  F.lit(False)))
    overall = F.lit(True)
    for r in rows:
        overall = overall & r["success"]
    rows.append(_rule_row(OVERALL, None, F.lit(None), F.lit(None), overall))
    return counts.select(F.inline(F.array(*rows)))


def validate_clickstream(df: DataFrame) -> DataFrame:
    return validate(df, CLICK_RULES)


def validate_payments(payments: DataFrame, products: DataFrame) -> DataFrame:
    """The payment suite: ids present, amounts finite and not negative, products in the catalog."""
    known = broadcast_if_small(products.select("product_id").distinct().withColumn("product_known", F.lit(True)))
    return validate(payments.join(known, "product_id", "left"), PAYMENT_RULES)


def merge_reports(reports: DataFrame) -> DataFrame:
    """One report from those of separate batches: counts add up, a rule succeeds if it always did."""
    return (reports.groupBy("rule", "column")
            .agg(F.sum("element_count").alias("element_count"), F.sum("unexpected_count").alias("unexpected_count"),
                 F.bool_and("success").alias("success")))

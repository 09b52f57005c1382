"""Compare a Spark result with a DuckDB reference statement over the same tables."""

from __future__ import annotations

import datetime as dt
import json
import math
from collections import Counter

import duckdb

TABLES = ["click_messages", "payment_messages", "product_catalog", "catalog_updates",
          "user_features", "alert_archive", "score_requests", "alert_log"]


def duckdb_rows(sql: str, base_dir: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{base_dir}/{t}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v, json_text: bool):
    if v is None:
        return None
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, bool):
        return v
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return float(f"{v:.10g}")
    if isinstance(v, int):
        return v
    if json_text and isinstance(v, str):
        return json.dumps(json.loads(v), sort_keys=False)
    return v


def normalized(rows, json_cols: set[int]) -> Counter:
    return Counter(tuple(_norm(v, i in json_cols) for i, v in enumerate(r)) for r in rows)


def compare(df, sql: str, base_dir: str, json_columns: tuple[str, ...] = ()) -> str | None:
    """None when the multisets of rows are equal, else a short description of the difference."""
    spark_cols = df.columns
    spark_rows = [tuple(r) for r in df.collect()]
    cols, ref_rows = duckdb_rows(sql, base_dir)
    if [c.lower() for c in cols] != [c.lower() for c in spark_cols]:
        return f"columns differ: {spark_cols} vs {cols}"
    jc = {i for i, c in enumerate(cols) if c in json_columns}
    a, b = normalized(spark_rows, jc), normalized(ref_rows, jc)
    if a == b:
        return None
    only_spark = list((a - b).elements())[:5]
    only_ref = list((b - a).elements())[:5]
    return (f"{sum(a.values())} vs {sum(b.values())} rows; only in Spark: {only_spark}; "
            f"only in reference: {only_ref}")

"""Catalog upserts, version history and point-in-time product state."""

import datetime as dt

from riskstream.operators import catalog as catalog_ops

PROD = "product_id int, name string, category string, price double, risk_score double"
UPD = "update_id bigint, product_id int, name string, category string, price double, risk_score double, updated_at timestamp"
T = [dt.datetime(2026, 3, 2) + dt.timedelta(hours=h) for h in range(10)]


def test_upsert_cases(spark):
    current = spark.createDataFrame([(1, "a", "c", 1.0, 0.1), (2, "b ", "c", 2.0, 0.2), (3, "c", "c", 3.0, 0.3)], PROD)
    updates = spark.createDataFrame([
        (1, 4, "new", "c", 4.0, 0.4, T[1]),          # new key
        (2, 1, "A1", "c", 1.5, 0.6, T[1]),           # changed key
        (3, 2, "B1", "c", 2.5, 0.2, T[2]),           # given twice: the later edit wins
        (4, 2, "B2", None, None, 0.9, T[3]),         # nulls overwrite
        (5, 1, "A0", "c", 1.1, 0.1, T[0]),           # recorded late, effective earlier
    ], UPD)
    once = catalog_ops.upsert_products(current, updates)
    got = {r.product_id: tuple(r)[1:] for r in once.collect()}
    assert got == {1: ("A1", "c", 1.5, 0.6), 2: ("B2", None, None, 0.9),
                   3: ("c", "c", 3.0, 0.3), 4: ("new", "c", 4.0, 0.4)}
    again = catalog_ops.upsert_products(once, updates)
    assert sorted(map(tuple, again.collect())) == sorted(map(tuple, once.collect()))


def test_versions_and_state(spark):
    current = spark.createDataFrame([(1, "a", "c", 1.0, 0.1)], PROD)
    updates = spark.createDataFrame([
        (1, 1, "x", "c", 1.0, 0.7, T[2]), (2, 1, "y", "c", 1.0, 0.8, T[2]),  # same time: id 2 wins
        (3, 1, "z", "c", 1.0, 0.2, T[5]), (4, 9, "n", "c", 1.0, 0.9, T[4]),  # 9 has no base row
    ], UPD)
    versions = catalog_ops.catalog_versions(current, updates)
    got = sorted((r.product_id, r.valid_from, r.valid_to, r.update_id, r.name) for r in versions.collect()
                 if r.valid_from is not None) + [
        (r.product_id, r.valid_to, r.update_id) for r in versions.collect() if r.valid_from is None]
    assert got == [(1, T[2], T[5], 2, "y"), (1, T[5], None, 3, "z"), (9, T[4], None, 4, "n"), (1, T[2], None)]
    rows = spark.createDataFrame([(1, T[1]), (1, T[2]), (1, T[6]), (9, T[3]), (9, T[4]), (1, None), (9, None)],
                                 "product_id int, t timestamp")
    state = {(r.product_id, r.t): r.name for r in catalog_ops.product_state_at(rows, versions, "t").collect()}
    assert state == {(1, T[1]): "a", (1, T[2]): "y", (1, T[6]): "z", (9, T[4]): "n", (1, None): "a"}


def test_product_table_loads_and_feed(spark, scratch):
    from riskstream.streaming import catalog as product_table

    table = f"{scratch}/products"
    product_table.ensure_product_table(spark, table, spark.createDataFrame(
        [(1, "a", "c", 1.0, 0.1), (2, "b", "c", 2.0, 0.2)], PROD))
    edits = spark.createDataFrame([(7, 1, "A", "c", 1.5, 0.6, T[3]), (8, 3, "n", "c", 3.0, 0.3, T[1])], UPD)
    assert product_table.load_edits(spark, table, edits) == 0
    first = sorted(map(tuple, product_table.publish_product_table(spark, table).collect()))
    assert product_table.load_edits(spark, table, edits) == 1       # the same edits again
    assert sorted(map(tuple, product_table.read_product_table(spark, table).collect())) == first
    older = spark.createDataFrame([(9, 1, "old", "c", 1.0, 0.1, T[2])], UPD)   # recorded late
    product_table.load_edits(spark, table, older)
    got = {r.product_id: r.name for r in product_table.read_product_table(spark, table).collect()}
    assert got == {1: "A", 2: "b", 3: "n"}

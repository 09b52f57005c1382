"""Size-checked broadcast and scan spreading."""

from pyspark.sql import functions as F

from riskstream.operators.broadcast import broadcast_if_small
from riskstream.sources.tables import by_message, spread_scan


def _plan(df):
    return df._jdf.queryExecution().optimizedPlan().toString()


def test_broadcast_only_under_the_row_limit(spark):
    small = spark.range(5)
    assert broadcast_if_small(small, max_rows=10) is not small
    assert broadcast_if_small(small, max_rows=4) is small
    joined = spark.range(100).join(broadcast_if_small(small, max_rows=10), "id")
    assert "broadcast" in _plan(joined).lower()


def test_spread_only_when_the_scan_has_fewer_splits_than_cores(spark):
    cores = spark.sparkContext.defaultParallelism
    one = spark.range(0, 1000, numPartitions=1).withColumnRenamed("id", "kafka_offset") \
        .selectExpr("0 AS kafka_partition", "kafka_offset")
    spread = spread_scan(one)
    assert spread.rdd.getNumPartitions() == cores
    assert sorted(r.kafka_offset for r in spread.collect()) == list(range(1000))
    many = spark.range(0, 1000, numPartitions=cores * 2).selectExpr(
        "0 AS kafka_partition", "id AS kafka_offset")
    assert spread_scan(many) is many


def test_a_task_gets_no_more_messages_when_the_topic_grows(spark):
    for size in (1_000, 20_000):
        topic = spark.range(0, size, numPartitions=8).selectExpr("0 AS kafka_partition", "id AS kafka_offset")
        dealt = by_message(topic.unionByName(topic), per_task=500)
        assert dealt.groupBy(F.spark_partition_id()).count().agg(F.max("count")).first()[0] < 1_000
        # Copies are found where they are.
        assert str(dealt.dropDuplicates()._jdf.queryExecution().executedPlan()).count("Exchange") == 1
        assert dealt.dropDuplicates().count() == size


def test_copies_are_removed_with_their_block(spark):
    import os

    from riskstream.session import materialize, removing_copies

    def folder(rows):
        return os.path.dirname(rows.inputFiles()[0].removeprefix("file://"))

    kept = materialize(spark.range(3), "test")
    with removing_copies(spark):
        inner = folder(materialize(spark.range(3), "test"))
        assert os.path.exists(inner)
    assert not os.path.exists(inner) and kept.count() == 3


def test_replayed_batch_replaces_its_rows(spark, scratch):
    from pyspark.sql import types as T

    from riskstream.streaming import tables as delta

    schema = T.StructType([T.StructField("k", T.StringType()), T.StructField("v", T.LongType())])
    table = f"{scratch}/t"
    delta.write_batch(spark.createDataFrame([("a", 1), ("b", 1)], schema), table, 0)
    delta.write_batch(spark.createDataFrame([("a", 2)], schema), table, 1)
    delta.write_batch(spark.createDataFrame([("a", 2)], schema), table, 1)   # the replay
    rows = delta.read_rows(spark, table, schema)
    assert rows.count() == 3
    delta.write_batch(spark.createDataFrame([], schema), table, 0)   # a replay may find nothing
    assert [tuple(r) for r in delta.read_rows(spark, table, schema).collect()] == [("a", 2, 1)]
    delta.write_batch(spark.createDataFrame([("a", 1), ("b", 1)], schema), table, 0)
    rows = delta.read_rows(spark, table, schema)
    latest = delta.latest_per_key(rows, ["k"], [delta.BATCH_COLUMN])
    assert sorted((r.k, r.v) for r in latest.collect()) == [("a", 2), ("b", 1)]

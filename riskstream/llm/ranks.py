"""Gapless ranks inside groups of any size."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskstream.session import materialize


def rank_in_group(rows: DataFrame, group: str, chunk: Column, order: list[Column], name: str,
                  keys: DataFrame | None = None) -> DataFrame:
    """Add the rank (from 0) of each row in its group.

    ``chunk`` cuts a group into ascending parts of bounded size: rows are ordered
    by chunk, then by ``order``.  Only the parts are sorted; their sizes give each
    part its first rank, so a group that holds most of the table is still spread
    over many tasks.  The sizes join where the window has put the rows, so these
    move once, however many groups there are.  ``keys`` are the same rows with fewer
    columns, where these are cheaper to count.
    """
    sizes = (rows if keys is None else keys).withColumn("_chunk", chunk).groupBy(group, "_chunk").agg(F.count("*").alias("_size"))
    earlier = Window.partitionBy(group).orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    before = sizes.select(group, "_chunk", F.coalesce(F.sum("_size").over(earlier), F.lit(0)).alias("_before"))
    inside = F.row_number().over(Window.partitionBy(group, "_chunk").orderBy(*order)) - 1
    return (rows.withColumn("_chunk", chunk).withColumn("_inside", inside).join(before, [group, "_chunk"])
            .withColumn(name, F.col("_before") + F.col("_inside")).drop("_chunk", "_inside", "_before"))


def sorted_places(rows: DataFrame, group: str, order: list[Column], job: str) -> DataFrame:
    """The rows, stored sorted, with ``place`` (from 0) in their group and its number of rows as ``places``.

    For keys of any distribution: Spark deals the rows out by ranges of group and
    order, which splits a large group, and each part is sorted where it lands.  Their
    numbers of rows, one per group and part, turn row numbers into places.  Groups must not be null.
    """
    number = F.monotonically_increasing_id()  # ascends from part to part
    stored = materialize(rows.repartitionByRange(F.col(group), *order).sortWithinPartitions(F.col(group), *order)
                         .withColumn("_number", number), job).withColumn("_part", F.shiftright("_number", 33))
    whole = Window.partitionBy(group)
    earlier = whole.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    parts = (stored.groupBy(group, "_part").agg(F.min("_number").alias("_first"), F.count("*").alias("_size"))
             .select(group, "_part", (F.coalesce(F.sum("_size").over(earlier), F.lit(0)) - F.col("_first")).alias("_shift"),
                     F.sum("_size").over(whole).alias("places")))
    return (stored.join(parts, [group, "_part"]).withColumn("place", F.col("_number") + F.col("_shift"))
            .drop("_number", "_part", "_shift"))

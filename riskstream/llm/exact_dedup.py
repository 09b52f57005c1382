"""Exact deduplication that takes very frequent texts out of the shuffle.

Each partition summarises its text digests with Misra-Gries counters, which
keep every digest that holds more than ``1 / counters`` of the rows.  The
merged candidates are counted exactly, and the survivors of the frequent ones
are broadcast, so their copies (which may be a third of all rows) are decided
where they are read.  All other digests are grouped by an ordinary shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskstream.llm.frequent import merge_counts
from riskstream.llm.workers import with_package
from riskstream.session import materialize


def _frequent(counters: int):
    def summarise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None
        for batch in batches:
            seen = batch.column("value").value_counts()
            held = merge_counts(held, pa.table({"value": seen.field("values"), "count": seen.field("counts")}), counters)
        if held is not None:
            yield from held.combine_chunks().to_batches()

    return summarise


def mark_duplicates(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                    counters: int = 1000) -> DataFrame:
    """Decide for every document whether it stays among those with the same text.

    Returns ``id, keep_id, group_size, kept, text_sha256``, one row per input
    row.  Texts are equal when their bytes are; a null text counts as empty.  The
    row with the largest id stays; of repeated rows with that id, exactly one.
    Null ids are smaller than all others.  Other columns are not read.
    """
    rows = materialize(documents.select(
        F.col(id_column).alias("id"),
        F.monotonically_increasing_id().alias("row"),
        F.unhex(F.sha2(F.coalesce(F.col(text_column), F.lit("")), 256)).alias("digest")), "exact-dedup")

    candidates = (with_package(rows.select(F.col("digest").alias("value")))
                  .mapInArrow(_frequent(counters), "value binary, count long")
                  .groupBy(F.col("value").alias("digest")).agg(F.sum("count").alias("count"))
                  .orderBy(F.desc("count"), "digest").limit(counters).select("digest"))
    survivor = [F.max(F.struct("id", "row")).alias("survivor"), F.count("*").alias("group_size")]
    # At most ``counters`` rows of about 60 bytes.
    frequent = materialize(rows.join(F.broadcast(candidates), "digest").groupBy("digest").agg(*survivor),
                           "exact-dedup")
    rare = rows.join(F.broadcast(frequent), "digest", "left_anti")
    decided = (rows.join(F.broadcast(frequent), "digest")
               .unionByName(rare.join(rare.groupBy("digest").agg(*survivor), "digest")))
    return decided.select(
        "id", F.col("survivor.id").alias("keep_id"), "group_size",
        (F.col("row") == F.col("survivor.row")).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"))

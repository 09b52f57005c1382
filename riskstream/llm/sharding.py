"""Shards of nearly equal size in bytes, cut by a histogram sort.

The rows have a sort key.  The job looks for the keys that cut the sorted table
into equal parts without sorting it: it counts the exact bytes in cells of the
key range, then in finer cells around each cut, until every cut is within the
tolerance.  Only then do the rows move, once, to their shards.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskstream.llm.ranks import rank_in_group
from riskstream.session import materialize

# Each round splits a cell of the key range into 2 ** ROUND_BITS.
ROUND_BITS = 10
# Each row counts for its text and for so many bytes besides.
ROW_BYTES = 16
# Slots are numbered in so many parts of the key range, each sorted by one task.
SLOT_BITS = 14


def row_bytes(text_column: str = "text") -> Column:
    return (F.coalesce(F.octet_length(text_column), F.lit(0)) + ROW_BYTES).cast("long")


def find_cuts(rows: DataFrame, shards: int, bits: int, tolerance: float) -> list[int]:
    """Ascending keys that begin shards 1, 2, ...; ``rows`` has ``_key`` (below ``2 ** bits``) and ``_size``."""
    total = rows.agg(F.sum("_size")).first()[0] or 0
    cuts: dict[int, int] = {}
    # Cells still to refine: their number at the current width, and the bytes below them.
    cells = {0: 0}
    targets = {shard: (0, total * shard / shards) for shard in range(1, shards)}
    width = bits
    while targets and width > 0:
        outer, width = width, max(width - ROUND_BITS, 0)
        wanted = sorted({cell for cell, _ in targets.values()})
        counted = (rows.where(F.shiftright("_key", outer).isin(wanted)) if outer < bits else rows) \
            .groupBy(F.shiftright("_key", width).alias("cell")).agg(F.sum("_size").alias("size")).collect()
        fine: dict[int, list[tuple[int, int]]] = {cell: [] for cell in wanted}
        for cell, size in sorted(map(tuple, counted)):
            fine[cell >> (outer - width)].append((cell, size))
        below_of, open_targets = {}, {}
        for shard, (cell, target) in targets.items():
            below = cells[cell]
            for inner, size in fine[cell]:
                if below + size > target:
                    break
                below += size
            else:
                inner, size = ((cell + 1) << (outer - width)), 0
            nearest = (inner, below) if target - below <= below + size - target else (inner + 1, below + size)
            if abs(nearest[1] - target) <= tolerance * total / shards or width == 0:
                cuts[shard] = nearest[0] << width
            else:
                below_of[inner], open_targets[shard] = below, (inner, target)
        cells, targets = below_of, open_targets
    return sorted(cuts.get(shard, 1 << bits) for shard in range(1, shards))


def _shard_of(key: Column, cuts: list[int], first: int = 0) -> Column:
    """Number of cuts at or below the key, by binary search."""
    if not cuts:
        return F.lit(first)
    middle = len(cuts) // 2
    return F.when(key < cuts[middle], _shard_of(key, cuts[:middle], first)) \
        .otherwise(_shard_of(key, cuts[middle + 1:], first + middle + 1))


def reading_order(documents: DataFrame) -> Column | None:
    """The place of each row in the files a sorted table was written to; None if ``documents`` is no file scan.

    Spark numbers the files of a sorted write in ascending order.
    """
    if not documents.inputFiles():
        return None
    place = documents.metadataColumn("_metadata")
    part = F.regexp_extract(place["file_name"], r"part-(\d+)", 1)
    return F.shiftleft(F.coalesce(part.try_cast("long"), F.lit(0)), 32) + place["row_index"]


def shard_by_bytes(documents: DataFrame, shards: int, size: Column | None = None, order: Column | None = None,
                   tolerance: float = 0.002, stored: bool = False) -> DataFrame:
    """The documents with ``shard`` (from 0) and ``slot`` (gapless from 0 in each shard).

    Shards differ from the mean size by about ``tolerance`` of it, or by one
    document where that is larger.  ``order`` is a non-negative long that shards
    keep: the first rows go to shard 0 and slots ascend with it; equal values
    stay in one shard.  Without it rows are spread evenly.  ``size`` is the bytes a
    row counts for, by default those of ``text`` (none if null) and 16 more.  Columns already named shard or slot are replaced.
    ``stored`` says that the documents are a written table with an ``order`` that is the same at
    every read: then only their keys and sizes are copied, and whole rows move once.
    """
    row = F.monotonically_increasing_id()
    rows = documents.select(
        F.struct(*(documents[f"`{c}`"] for c in documents.columns if c not in ("shard", "slot"))).alias("_row"),
        (F.shiftrightunsigned(F.xxhash64(row), 2) if order is None else order).alias("_key"),
        (row_bytes() if size is None else size).alias("_size"))
    # Written once, so that every count and the exchange see the same keys.
    if not stored or order is None:
        rows = materialize(rows, "shards")
        keys = rows.select("_key", "_size")
    else:
        keys = materialize(rows.select("_key", "_size"), "shards")
    bits = max(int(keys.agg(F.max("_key")).first()[0] or 0).bit_length(), 1)
    shard = _shard_of(F.col("_key"), find_cuts(keys, shards, bits, tolerance)).cast("int")
    ranked = rank_in_group(rows.withColumn("shard", shard), "shard", F.shiftright("_key", max(bits - SLOT_BITS, 0)),
                           [F.col("_key")], "slot", keys=keys.withColumn("shard", shard))
    return ranked.select("_row.*", "shard", "slot")

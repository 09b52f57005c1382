"""Misra-Gries summaries of a column, merged over record batches."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def merge_counts(held: pa.Table | None, counted: pa.Table, counters: int) -> pa.Table:
    """Add ``counted`` (columns ``value`` and ``count``) to a summary of at most ``counters`` values.

    When more values are held, the count of the first one too many is taken off
    all of them.  A value with more than ``1 / counters`` of all rows therefore
    always stays; counts are lower bounds.
    """
    if held is not None:
        counted = pa.concat_tables([held, counted]).group_by("value").aggregate([("count", "sum")])
        counted = counted.rename_columns(["value", "count"])
    if counted.num_rows > counters:
        counts = counted["count"].to_numpy()
        cut = int(np.partition(counts, -counters - 1)[-counters - 1])
        counted = pa.table({"value": counted["value"], "count": pc.subtract(counted["count"], cut)})
        counted = counted.filter(pc.greater(counted["count"], 0))
    return counted

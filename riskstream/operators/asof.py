"""As-of join: for each left row, the latest right row of the same key at or before its time.

Spark has no as-of join operator.  The textbook composition (union both sides,
then a running ``max`` over a window partitioned by the key) sends every row of
one key to one task, and one user may hold a third of all rows.  This version
splits each key's timeline into fixed time buckets:

1. Within a bucket: union both sides and take a running ``max`` over
   ``Window.partitionBy(key, bucket).orderBy(time, side)``; a task holds one
   key's rows for one bucket only.
2. Across buckets: each (key, bucket) keeps its best right row (a plain
   aggregate, combined map-side), and a running ``max`` over the buckets of one
   key carries the best row of all earlier buckets.  That window holds one row
   per bucket, so its size grows with the time span, not with the data.
3. That row enters its bucket as one more right row, ahead of all others, so
   the window of step 1 sees it too.

Both steps read the union, which is therefore written once to the
checkpoint folder.  Several right sides can share one pass over the left side
(``asof_latest_many``).

With a time-to-live the carry step is not needed: with buckets exactly one
TTL wide, a right row can only match left rows in its own bucket or the next
one, so each right row is also placed in the next bucket and one window per
(key, bucket) answers every left row in a single exchange.

"Latest" is decided by comparing structs: the right time first, then the
tie-break columns in the order given, nulls lowest, text by code point.
"""

from __future__ import annotations

from dataclasses import dataclass

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskstream.session import materialize

_SIDE = "_asof_side"
_BUCKET = "_asof_bucket"
_TIME = "_asof_time"
_MATCH = "_asof_match"
_WITHIN = "_asof_within"
_SALT = "_asof_salt"
_SALTS = "_asof_salts"

# Left rows of one (key, bucket) above which the group is split into salts.
HOT_GROUP_ROWS = 1_000_000
NULL_KEY_SALTS = 1000


def _bucket_of(time_col: Column, bucket_seconds: int) -> Column:
    return F.floor(F.unix_micros(time_col) / F.lit(bucket_seconds * 1_000_000))


def asof_latest(left: DataFrame, right: DataFrame, by: list[str], left_time: str,
                right_time: str, values: list[str], match_time: str,
                ttl_seconds: float | None = None, bucket_seconds: int = 3600,
                hot_rows: int = HOT_GROUP_ROWS) -> DataFrame:
    """Attach to every left row the latest right row with the same ``by`` values.

    Parameters
    ----------
    left, right:
        Both must carry the ``by`` columns (compared exactly; nulls never
        match).  ``left_time`` and ``right_time`` are timestamp columns.
    values:
        Right columns to return, in tie-break order: among right rows at the
        same time the greatest ``values`` tuple wins (nulls lowest).
    match_time:
        Name of the output column holding the matched right time.
    ttl_seconds:
        When given, a match older than ``left_time - ttl`` is dropped; the
        window ``[t - ttl, t]`` includes both ends.
    bucket_seconds:
        Without a TTL, the width of the time buckets that bound one task's
        share of a hot key.  With a TTL the buckets are one TTL wide.
    hot_rows:
        A (key, bucket) with more left rows than this is split into salts.

    Every left row is returned once, with nulls when nothing matches (or its
    time or key is null).  Right rows with a null time are never used.
    """
    left_cols = left.columns
    for name in values + [match_time]:
        if name in left_cols:
            raise ValueError(f"column {name!r} exists on the left side")
    if ttl_seconds is not None:
        return _asof_within_ttl(left, right, by, left_time, right_time, values, match_time,
                                ttl_seconds, hot_rows)
    side = AsofSide(right, right_time, tuple(values), match_time)
    return asof_latest_many(left, by, left_time, [side], bucket_seconds, hot_rows)


def _tagged(left: DataFrame, right: DataFrame, by: list[str], left_time: str, right_time: str,
            values: list[str], left_bucket: Column, right_bucket: Column) -> DataFrame:
    """Union of left rows (side 1) and right rows (side 0) with a bucket and a match struct."""
    left_cols = left.columns
    match_struct = F.struct(F.col(right_time).alias(_TIME), *[F.col(v) for v in values])
    # A null key matches nothing.
    right_rows = (right.where(F.col(right_time).isNotNull()).dropna(subset=by)
                  .select(*by, right_bucket.alias(_BUCKET), F.col(right_time).alias(_TIME),
                          match_struct.alias(_MATCH)))
    right_rows = _best_per_time(right_rows, by)
    match_type = right_rows.schema[_MATCH].dataType
    left_tagged = left.select(
        *[F.col(c) for c in left_cols], left_bucket.alias(_BUCKET),
        F.col(left_time).alias(_TIME), F.lit(1).alias(_SIDE),
        F.lit(None).cast(match_type).alias(_MATCH))
    right_tagged = right_rows.select(
        *[F.lit(None).cast(left.schema[c].dataType).alias(c) if c not in by else F.col(c)
          for c in left_cols],
        F.col(_BUCKET), F.col(_TIME), F.lit(0).alias(_SIDE), F.col(_MATCH))
    return left_tagged.unionByName(right_tagged)


def _best_per_time(rows: DataFrame, by: list[str]) -> DataFrame:
    """Keep one right row per (key, bucket, time): only the greatest can ever match.

    An aggregate combined map-side, so rows sharing a time (a feature load
    stamps many rows alike) shrink before the window shuffle.
    """
    return rows.groupBy(*by, _BUCKET, _TIME).agg(F.max(_MATCH).alias(_MATCH))


def _split_hot_groups(both: DataFrame, by: list[str], hot_rows: int) -> DataFrame:
    """Add a salt that splits (key, bucket) groups with more than ``hot_rows`` left rows.

    A hot group is cut into ``ceil(rows / hot_rows)`` salts: each left row
    goes to one salt by hash, and the group's right rows are copied to every
    salt, so each salt still sees all the right rows it needs.  Left rows with a
    null key need none and are spread over ``NULL_KEY_SALTS``.  The list of
    hot groups has at most ``left rows / hot_rows`` entries (a million left
    rows per entry by default), which bounds its broadcast; in most data it is
    empty.
    """
    left_rows = both.where(F.col(_SIDE) == 1)
    hot = (left_rows.groupBy(*by, _BUCKET).agg(F.count(F.lit(1)).alias("_n"))
           .where(F.col("_n") > hot_rows)
           .select(*by, _BUCKET, F.ceil(F.col("_n") / F.lit(hot_rows)).cast("int").alias(_SALTS)))
    salts = F.coalesce(F.col(_SALTS), F.lit(1))
    row_hash = F.xxhash64(*[F.col(c) for c in both.columns])
    keyless = reduce(or_, [F.col(c).isNull() for c in by])
    salt = F.explode(F.when(keyless, F.array(F.pmod(row_hash, F.lit(NULL_KEY_SALTS)).cast("int")))
                     .when(F.col(_SIDE) == 1, F.array(F.pmod(row_hash, salts).cast("int")))
                     .otherwise(F.sequence(F.lit(0), salts - 1)))
    return (both.join(F.broadcast(hot), [*by, _BUCKET], "left")
            .withColumn(_SALT, salt).drop(_SALTS))


def _running_best(both: DataFrame, by: list[str], hot_rows: int = HOT_GROUP_ROWS) -> DataFrame:
    """Left rows with the best right row at or before them in their (key, bucket)."""
    salted = _split_hot_groups(both, by, hot_rows)
    running = (Window.partitionBy(*by, _BUCKET, _SALT).orderBy(_TIME, _SIDE)
               .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return (salted.withColumn(_WITHIN, F.max(_MATCH).over(running))
            .where(F.col(_SIDE) == 1)
            .drop(_SIDE, _MATCH, _SALT))


def _expand(df: DataFrame, left_cols: list[str], best: Column, values: list[str],
            match_time: str) -> DataFrame:
    out = df.withColumn(_MATCH, best)
    return out.select(*[F.col(c) for c in left_cols],
                      *[F.col(_MATCH)[v].alias(v) for v in values],
                      F.col(_MATCH)[_TIME].alias(match_time))


def _asof_within_ttl(left, right, by, left_time, right_time, values, match_time, ttl_seconds,
                     hot_rows=HOT_GROUP_ROWS):
    width = int(ttl_seconds * 1_000_000)
    if width <= 0:
        raise ValueError("ttl_seconds must be positive")
    own = F.floor(F.unix_micros(F.col(right_time)) / F.lit(width))
    # Each right row also serves the next bucket (one TTL later).
    right_twice = right.withColumn("_asof_shift", F.explode(F.array(F.lit(0), F.lit(1))))
    # The union is read twice (hot-group count, window), so it is written once.
    both = materialize(_tagged(left, right_twice, by, left_time, right_time, values,
                               F.floor(F.unix_micros(F.col(left_time)) / F.lit(width)),
                               own + F.col("_asof_shift")), "asof_input")
    within = _running_best(both, by, hot_rows)
    oldest = F.unix_micros(F.col(_TIME)) - F.lit(width)
    best = F.when(F.unix_micros(F.col(_WITHIN)[_TIME]) >= oldest, F.col(_WITHIN))
    return _expand(within, left.columns, best, values, match_time)


@dataclass(frozen=True)
class AsofSide:
    """One right side of ``asof_latest_many``: its rows, time column, values and match-time name."""

    rows: DataFrame
    time: str
    values: tuple[str, ...]
    match_time: str


def asof_latest_many(left: DataFrame, by: list[str], left_time: str, sides: list[AsofSide],
                     bucket_seconds: int = 3600, hot_rows: int = HOT_GROUP_ROWS) -> DataFrame:
    """As-of join of one left side to several right sides in a single pass, without a TTL.

    All sides are unioned into one table (each right side in its own match
    column), written once to the checkpoint folder, and read by one
    within-bucket window and one per-bucket summary that keep a running
    ``max`` per side.  Joining several histories to the same requests thus
    costs one exchange of the requests instead of one per history.
    """
    left_cols = left.columns
    names = [v for side in sides for v in side.values] + [side.match_time for side in sides]
    clash = [n for n in names if n in left_cols] + [n for n in set(names) if names.count(n) > 1]
    if clash:
        raise ValueError(f"output columns clash: {sorted(set(clash))}")
    match_cols = [f"_asof_match{i}" for i in range(len(sides))]
    structs = [side.rows.select(F.struct(F.col(side.time).alias(_TIME),
                                         *[F.col(v) for v in side.values]).alias("m"))
               .schema["m"].dataType for side in sides]

    def null_matches(except_index: int | None = None):
        return [F.lit(None).cast(structs[i]).alias(match_cols[i])
                for i in range(len(sides)) if i != except_index]

    parts = [left.select(*[F.col(c) for c in left_cols],
                         _bucket_of(F.col(left_time), bucket_seconds).alias(_BUCKET),
                         F.col(left_time).alias(_TIME), F.lit(1).alias(_SIDE),
                         *null_matches())]
    for i, side in enumerate(sides):
        # One row per (key, time): only the greatest can ever match.
        best = F.max(F.struct(F.col(side.time).alias(_TIME), *[F.col(v) for v in side.values]))
        rows = (side.rows.where(F.col(side.time).isNotNull()).dropna(subset=by)
                .groupBy(*by, F.col(side.time)).agg(best.alias("_best"))
                .select(*by, side.time, *[F.col(f"_best.{v}").alias(v) for v in side.values]))
        parts.append(rows.select(
            *[F.col(c) if c in by else F.lit(None).cast(left.schema[c].dataType).alias(c)
              for c in left_cols],
            _bucket_of(F.col(side.time), bucket_seconds).alias(_BUCKET),
            F.col(side.time).alias(_TIME), F.lit(0).alias(_SIDE),
            F.struct(F.col(side.time).alias(_TIME), *[F.col(v) for v in side.values])
             .alias(match_cols[i]),
            *null_matches(i)).select(*parts[0].columns))
    union = parts[0]
    for part in parts[1:]:
        union = union.unionByName(part)
    # Both branches below read the union, so it is written once as a table in
    # the shared checkpoint folder rather than computed twice.
    both = materialize(union, "asof_input")

    # Best right row of all earlier buckets of the same key, per side; the
    # summary has one row per (key, bucket) present on any side.  It joins the
    # bucket as one more right row before all others (a null time sorts first),
    # so hot buckets stay split to the end.
    earlier = (Window.partitionBy(*by).orderBy(_BUCKET)
               .rowsBetween(Window.unboundedPreceding, -1))
    summary = both.groupBy(*by, _BUCKET).agg(*[F.max(m).alias(m) for m in match_cols])
    carry = (summary.select(*by, _BUCKET, F.lit(0).alias(_SIDE), *[F.max(m).over(earlier).alias(m) for m in match_cols])
             .dropna(subset=by))

    running = (Window.partitionBy(*by, _BUCKET, _SALT).orderBy(_TIME, _SIDE)
               .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    best = _split_hot_groups(both.unionByName(carry, allowMissingColumns=True), by, hot_rows)
    for m in match_cols:
        best = best.withColumn(f"{m}_best", F.max(m).over(running))
    out = [F.col(c) for c in left_cols]
    for m, side in zip(match_cols, sides):
        found = F.col(f"{m}_best")
        out += [found[v].alias(v) for v in side.values] + [found[_TIME].alias(side.match_time)]
    return best.where(F.col(_SIDE) == 1).select(*out)

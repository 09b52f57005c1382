"""Keyed tables maintained by micro-batches: replay-safe deltas plus a base.

Parquet has no MERGE, and rewriting a whole keyed table per micro-batch would
make each batch cost as much as the table.  Instead each micro-batch writes
its changed rows to a new folder ``batch_id=N``.  When a batch is replayed
after a failure, readers take its newest attempt only, so a replay never
duplicates rows and no earlier file is ever deleted.  A reader unions the base and
all deltas and keeps the best row per key; ``compact`` folds everything into a
new base folder for later readers.

Folders of batches lie in groups of at most 1,000 names, and so do the records of
compactions.  A reader finds the newest compaction from the top and lists only the
groups after it, so a read costs the same however long the stream has run.
"""

from __future__ import annotations

import re
import time
from collections.abc import Iterator
from contextlib import contextmanager
from typing import Callable

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from riskstream.sources.sinks import child_names

BATCH_COLUMN = "batch_id"
ATTEMPT_COLUMN = "attempt"
# Folders above those of the batches, and how many batches each covers.
GROUPS = {"millions": 10 ** 6, "thousands": 10 ** 3}


def delta_path(table: str) -> str:
    return f"{table}/deltas"


def _batch_folder(root: str, batch_id: int) -> str:
    groups = "/".join(f"{name}={batch_id // size}" for name, size in GROUPS.items())
    return f"{root}/{groups}/{BATCH_COLUMN}={batch_id}"


def write_batch(rows: DataFrame, table: str, batch_id: int) -> None:
    """Write one micro-batch's rows; for readers they replace an earlier attempt of the same batch."""
    rows.write.parquet(f"{_batch_folder(delta_path(table), int(batch_id))}/{ATTEMPT_COLUMN}={time.time_ns()}")


def _batches(spark: SparkSession, root: str, after: int = -1, sizes: tuple[int, ...] = (*GROUPS.values(), 1)) -> Iterator[str]:
    """Folders of the batches after ``after``, the latest first; groups are listed as they are reached."""
    numbered = [(int(name.partition("=")[2]), name) for name in child_names(spark, root) if "=" in name]
    for number, name in sorted(numbered, reverse=True):
        if number < (after + 1) // sizes[0]:
            return
        if sizes[1:]:
            yield from _batches(spark, f"{root}/{name}", after, sizes[1:])
        else:
            yield f"{root}/{name}"


def _newest_attempts(rows: DataFrame) -> DataFrame:
    """Without the rows of attempts that a later one of the same batch replaces, by the names of the files."""
    name = re.compile(f"{BATCH_COLUMN}=(\\d+)/{ATTEMPT_COLUMN}=(\\d+)/")
    attempts = {tuple(map(int, name.search(file).groups())) for file in rows.inputFiles()}
    newest = dict(sorted(attempts))
    replaced = [attempt for batch, attempt in attempts if attempt < newest[batch]]
    return (rows.where(~F.col(ATTEMPT_COLUMN).isin(replaced)) if replaced else rows).drop(ATTEMPT_COLUMN)


def read_deltas(spark: SparkSession, table: str, schema: T.StructType, after: int = -1) -> DataFrame:
    """The delta rows of the batches after ``after`` with their batch id (empty when there are none)."""
    full = T.StructType(schema.fields + [T.StructField(BATCH_COLUMN, T.LongType())])
    stored = T.StructType(full.fields + [T.StructField(ATTEMPT_COLUMN, T.LongType())])
    folders = list(_batches(spark, delta_path(table), after))
    if not folders:
        return spark.createDataFrame([], full)
    rows = spark.read.schema(stored).option("basePath", delta_path(table)).parquet(*folders)
    return _newest_attempts(rows.drop(*GROUPS))


def latest_batch(spark: SparkSession, table: str, before: int | None = None) -> int:
    """The newest batch (before batch ``before``) that has written to the table completely, or -1."""
    for folder in _batches(spark, delta_path(table)):
        batch_id = int(folder.rpartition("=")[2])
        if (before is None or batch_id < before) and any("_SUCCESS" in child_names(spark, f"{folder}/{x}") for x in child_names(spark, folder)):
            return batch_id
    return -1


COMPACTION_SCHEMA = "upto long, folder string"


def last_compaction(spark: SparkSession, table: str) -> tuple[int, str] | None:
    """The batch id up to which the table was last compacted and the folder with those rows, if any."""
    for record in _batches(spark, f"{table}/compactions"):
        last = spark.read.schema(COMPACTION_SCHEMA).parquet(record).first()
        # A record that was cut off while it was written holds no row.
        if last is not None:
            return last["upto"], last["folder"]
    return None


def read_rows(spark: SparkSession, table: str, schema: T.StructType) -> DataFrame:
    """Every live row of a delta table: its newest compaction plus the deltas written after it."""
    last = last_compaction(spark, table)
    if last is None:
        return read_deltas(spark, table, schema)
    upto, folder = last
    deltas = read_deltas(spark, table, schema, after=upto)
    return spark.read.schema(deltas.schema).parquet(f"{table}/{folder}").unionByName(deltas)


def compact(spark: SparkSession, table: str, schema: T.StructType,
            reduce: Callable[[DataFrame], DataFrame]) -> int | None:
    """Fold the table's rows before its latest batch into a new compaction folder.

    ``reduce`` maps the rows (with ``batch_id``) to the rows worth keeping,
    in the same layout; readers then read the compaction and only the deltas
    written after it.  Earlier folders are left in place, and the new one counts
    only once its rows are checked and it is recorded.  The latest batch
    is never folded: it may be replayed, and must then find the table as it was
    before it.  Returns the batch id compacted up to.
    """
    rows = read_rows(spark, table, schema)
    latest = rows.agg(F.max(BATCH_COLUMN)).first()[0]
    upto = None if latest is None else rows.where(F.col(BATCH_COLUMN) < latest).agg(F.max(BATCH_COLUMN)).first()[0]
    if upto is None or upto == (last_compaction(spark, table) or [None])[0]:
        return None
    kept = reduce(rows.where(F.col(BATCH_COLUMN) <= upto)).select(*rows.columns)
    folder = f"{_batch_folder('compacted', int(upto))}/{ATTEMPT_COLUMN}={time.time_ns()}"
    # Counted while it is written, and compared with what readers will find.
    written = Observation()
    kept.observe(written, *_digest(kept)).write.parquet(f"{table}/{folder}")
    found = spark.read.schema(rows.schema).parquet(f"{table}/{folder}").agg(*_digest(kept)).first().asDict()
    if found != written.get:
        raise RuntimeError(f"compaction of {table} up to batch {upto} differs from its batches: "
                           f"{found} instead of {written.get}")
    record = f"{_batch_folder(f'{table}/compactions', int(upto))}/{ATTEMPT_COLUMN}={time.time_ns()}"
    spark.createDataFrame([(int(upto), folder)], COMPACTION_SCHEMA).coalesce(1).write.parquet(record)
    return int(upto)


def compact_log(spark: SparkSession, table: str, schema: T.StructType) -> None:
    """Fold a table of which every row stays, so that it is read from few files."""
    compact(spark, table, schema, lambda rows: rows)


def _digest(rows: DataFrame) -> list[Column]:
    """The number of rows and a sum of their hashes, whatever their order."""
    return [F.count(F.lit(1)).alias("rows"),
            F.sum(F.xxhash64(*rows.columns).cast("decimal(20,0)")).alias("hashes")]


# Streams fold their tables once in so many micro-batches.
COMPACT_EVERY = 50


def time_to_compact(batch_id: int, every: int = COMPACT_EVERY) -> bool:
    return batch_id > 0 and batch_id % every == 0


def latest_per_key(rows: DataFrame, keys: list[str], order: list[Column | str]) -> DataFrame:
    """The row with the greatest ``order`` tuple per key (an aggregate, skew-safe)."""
    value_cols = [c for c in rows.columns if c not in keys]
    order_cols = [F.col(o) if isinstance(o, str) else o for o in order]
    best = F.max_by(F.struct(*value_cols), F.struct(*order_cols))
    return rows.groupBy(*keys).agg(best.alias("_row")).select(
        *keys, *[F.col(f"_row.{c}").alias(c) for c in value_cols])


@contextmanager
def state_partitions(spark: SparkSession, partitions: int | None):
    """Start a stateful query with ``partitions`` state-store partitions.

    A streaming query fixes its state partitioning when it first starts (from
    ``spark.sql.shuffle.partitions``) and keeps it in the checkpoint; size it
    for the state the query will hold, not for one micro-batch.  The session
    setting is restored once the query has started.
    """
    if partitions is None:
        yield
        return
    key = "spark.sql.shuffle.partitions"
    previous = spark.conf.get(key)
    spark.conf.set(key, str(int(partitions)))
    try:
        yield
    finally:
        spark.conf.set(key, previous)


def start(writer, spark: SparkSession, trigger: dict | None, partitions: int | None,
          default_trigger: dict | None = None):
    """Apply the trigger and start the query with the given state partitioning."""
    with state_partitions(spark, partitions):
        return writer.trigger(**(trigger or default_trigger or {"availableNow": True})).start()


def stop_when_idle(query, timeout_seconds: float = 60.0, poll_seconds: float = 0.2) -> bool:
    """Stop a streaming query between micro-batches rather than in the middle of one.

    Waits until no trigger is running (or the timeout passes), then stops the
    query.  A batch cut off mid-way is simply rerun after a restart, since its
    outputs are replaced by batch id; waiting only avoids the wasted work.
    Returns True when the query was idle when stopped.
    """
    deadline = time.monotonic() + timeout_seconds
    idle = False
    while query.isActive and time.monotonic() < deadline:
        status = query.status
        if not status.get("isTriggerActive", False) and not status.get("isDataAvailable", False):
            idle = True
            break
        time.sleep(poll_seconds)
    query.stop()
    return idle

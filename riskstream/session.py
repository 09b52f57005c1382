"""Session helpers: time zone, default settings and the shared work folder."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import SparkSession

# Settings every job in this package relies on or benefits from.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str | None = None, app_name: str = "riskstream",
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the package defaults applied."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def use_utc(spark: SparkSession) -> None:
    """Event times in the landed data carry no zone and are read as UTC.

    Text-to-timestamp parsing and timestamp formatting follow the session time
    zone, so every job pins it to UTC before it builds a plan.
    """
    if spark.conf.get("spark.sql.session.timeZone") != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints.

    Streaming checkpoints, lineage cuts and job outputs without an explicit
    location go below it.  The folder must be reachable from every executor, so
    the job refuses to run without one rather than fall back to a local path.
    """
    found = spark.sparkContext.getCheckpointDir()
    if not found:
        found = spark.conf.get("spark.checkpoint.dir", None)
    if not found:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError(
                "no checkpoint folder: set spark.checkpoint.dir (or call "
                "SparkContext.setCheckpointDir) to a folder shared by the cluster")
        # A single-machine session (tests, a laptop) may use a fresh local folder.
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="riskstream-"))
        found = spark.sparkContext.getCheckpointDir()
    return found.rstrip("/")


def run_folder(spark: SparkSession, job: str) -> str:
    """A fresh folder below the checkpoint root for one run of one job."""
    return f"{checkpoint_root(spark)}/riskstream/{job}/{uuid.uuid4().hex}"


# Intermediate tables written inside the innermost ``removing_copies`` block.
_copies: ContextVar[list[str] | None] = ContextVar("copies", default=None)


@contextmanager
def removing_copies(spark: SparkSession) -> Iterator[None]:
    """Delete the intermediate tables that jobs have written in this block when it ends.

    Results read them lazily, so store every result inside the block.  Only
    tables that ``materialize`` made in the block are deleted.
    """
    made: list[str] = []
    outer = _copies.set(made)
    try:
        yield
    finally:
        _copies.reset(outer)
        for name in made:
            path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(name)
            path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)


def materialize(df, job: str):
    """Write ``df`` once as a Parquet table below the checkpoint root and read it back.

    Used where a plan reads one expensive input in two branches: the input is
    computed a single time, the copy lives on the shared checkpoint folder (so
    it survives the loss of an executor), and lineage is cut there.
    """
    path = f"{run_folder(df.sparkSession, job)}/table"
    df.write.parquet(path)
    if (made := _copies.get()) is not None:
        made.append(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)

"""User feature operators: the feature view, materialization, lookups and point-in-time rows.

A feature row is (user_id, click_count, is_blocked, blocking_reason,
event_timestamp).  "Latest" always means the greatest event_timestamp, then
the greatest click_count, is_blocked and blocking_reason, with nulls lowest and
text compared by code point; rows equal in all of these are interchangeable.
"""

from __future__ import annotations

import json
from dataclasses import dataclass, field
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from riskstream.functions import rules
from riskstream.functions.text import blank_to_null
from riskstream.operators.asof import asof_latest
from riskstream.sources.sinks import version_path

FEATURE_COLUMNS = ["click_count", "is_blocked", "blocking_reason"]
SNAPSHOT_COLUMNS = ["user_id", *FEATURE_COLUMNS, "event_timestamp"]

# Click count given to every feature row derived from a payment alert.
ALERT_CLICK_COUNT = 12


@dataclass(frozen=True)
class FeatureView:
    """Declaration of a feature view: entity key, features, event time and time-to-live."""

    name: str
    keys: tuple[str, ...]
    features: tuple[str, ...]
    timestamp_col: str
    ttl_seconds: int
    tags: dict[str, str] = field(default_factory=dict)

    def columns(self) -> list[str]:
        return [*self.keys, *self.features, self.timestamp_col]

    def to_json(self) -> str:
        return json.dumps({"name": self.name, "keys": list(self.keys),
                           "features": list(self.features),
                           "timestamp_col": self.timestamp_col,
                           "ttl_seconds": self.ttl_seconds, "tags": self.tags})

    def check(self, df: DataFrame) -> None:
        """Fail when ``df`` lacks a column of the view."""
        missing = [c for c in self.columns() if c not in df.columns]
        if missing:
            raise ValueError(f"feature view {self.name!r}: missing columns {missing}")


def register_view(spark, view: FeatureView, registry: str) -> None:
    """Record the view's declaration in a registry folder, as a new version of its JSON document."""
    spark.createDataFrame([(view.name, view.to_json())], "name string, definition string") \
        .write.json(version_path(f"{registry}/{view.name}"))


def feature_source(spark, query: str, view: FeatureView = None, **tables: DataFrame) -> DataFrame:
    """Feature history defined by a SQL query over registered tables, views or the given DataFrames.

    The query names a DataFrame passed as ``alerts=...`` by ``{alerts}``.
    """
    view = view or USER_FRAUD_FEATURES
    df = spark.sql(query, **tables)
    view.check(df)
    return df


# The fraud feature view served to the scoring service.
USER_FRAUD_FEATURES = FeatureView(
    name="user_fraud_features",
    keys=("user_id",),
    features=("click_count", "is_blocked", "blocking_reason"),
    timestamp_col="event_timestamp",
    ttl_seconds=24 * 3600,
)


def _ranking(view: FeatureView) -> Column:
    return F.struct(F.col(view.timestamp_col), *[F.col(f) for f in view.features])


def latest_features(history: DataFrame, view: FeatureView = USER_FRAUD_FEATURES,
                    start: datetime | None = None, end: datetime | None = None) -> DataFrame:
    """Per key, the latest row with event time in ``[start, end]`` (bounds optional, inclusive).

    ``max`` over a struct led by the event time is an ordinary aggregate, so
    a user with a third of all rows is combined map-side instead of landing in
    one window partition.
    """
    ts = F.col(view.timestamp_col)
    eligible = ts.isNotNull()
    if start is not None:
        eligible = eligible & (ts >= F.lit(start).cast("timestamp"))
    if end is not None:
        eligible = eligible & (ts <= F.lit(end).cast("timestamp"))
    best = (history.where(eligible)
            .groupBy(*view.keys).agg(F.max(_ranking(view)).alias("_best")))
    return best.select(*view.keys, *[F.col(f"_best.{c}").alias(c) for c in view.features],
                       F.col(f"_best.{view.timestamp_col}").alias(view.timestamp_col))


def fold_features(snapshot: DataFrame, history: DataFrame, since: datetime, until: datetime,
                  view: FeatureView = USER_FRAUD_FEATURES) -> DataFrame:
    """Fold history rows with event time in ``(since, until]`` into an existing snapshot.

    The snapshot holds one latest row per key; the result is again the latest
    row per key among the snapshot and the new rows, so folding steps that
    cover ``[start, t0], (t0, t1], ...`` equals one materialization of
    ``[start, tn]``.  Rows dated at or before ``since`` that arrive later are
    not seen: they need a full materialization.
    """
    ts = F.col(view.timestamp_col)
    fresh = history.where((ts > F.lit(since).cast("timestamp"))
                          & (ts <= F.lit(until).cast("timestamp")))
    both = snapshot.select(*view.columns()).unionByName(fresh.select(*view.columns()))
    return latest_features(both, view)


def clean_requests(requests: DataFrame, input_col: str = "user_input") -> DataFrame:
    """Requests with the typed user id stripped of Unicode white space; blank ones dropped."""
    return (requests.withColumn("user_id", blank_to_null(input_col))
            .where(F.col("user_id").isNotNull()))


def lookup_features(entities: DataFrame, snapshot: DataFrame,
                    view: FeatureView = USER_FRAUD_FEATURES,
                    features: list[str] | None = None) -> DataFrame:
    """Chosen features per requested entity from the snapshot; nulls for unknown keys."""
    chosen = features or list(view.features)
    return entities.join(snapshot.select(*view.keys, *chosen), list(view.keys), "left")


def with_profile_status(rows: DataFrame, max_clicks: int = rules.MAX_CLICKS) -> DataFrame:
    """Add ``status`` (SUSPECT or HEALTHY) and ``reason`` (shown for suspects)."""
    status = rules.profile_status(F.col("is_blocked"), F.col("click_count"), max_clicks)
    return (rows.withColumn("status", status)
            .withColumn("reason", rules.profile_reason(F.col("status"), F.col("blocking_reason"))))


def alert_feature_rows(stored_alerts: DataFrame, run_time: datetime | Column) -> DataFrame:
    """One feature row per stored payment alert: blocked, reason, fixed click count, run time."""
    stamp = run_time if isinstance(run_time, Column) else F.lit(run_time).cast("timestamp")
    return stored_alerts.select(
        "user_id", F.lit(1).cast(T.LongType()).alias("is_blocked"),
        F.col("fraud_reason").alias("blocking_reason"),
        F.lit(ALERT_CLICK_COUNT).cast(T.LongType()).alias("click_count"),
        stamp.alias("event_timestamp"))


def point_in_time_features(entities: DataFrame, history: DataFrame, time_col: str,
                           view: FeatureView = USER_FRAUD_FEATURES,
                           ttl_seconds: float | None = None) -> DataFrame:
    """Feature values as they stood at each entity row's time, within the view's TTL.

    Candidates lie in ``[t - ttl, t]``; nothing later than ``t`` is used.
    Adds the features and ``feature_time`` (the matched event time).
    """
    ttl = view.ttl_seconds if ttl_seconds is None else ttl_seconds
    right = history.select(*view.keys, *view.features, view.timestamp_col)
    return asof_latest(entities, right, by=list(view.keys), left_time=time_col,
                       right_time=view.timestamp_col, values=list(view.features),
                       match_time="feature_time", ttl_seconds=ttl)

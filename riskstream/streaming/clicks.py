"""Click streams: bot detection, the live counter feed and on-the-fly quality reports.

Each job takes a streaming DataFrame of landed click messages (see
``riskstream.streaming.sources``), folders for its output and checkpoint, and
a trigger, and returns the started ``StreamingQuery``.  Restarting with the
same checkpoint resumes where the last committed micro-batch ended.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from riskstream.functions.text import parse_event_time
from riskstream.operators import clicks as click_ops
from riskstream.operators import quality
from riskstream.sources.messages import CLICK_FIELDS, MESSAGE_KEY, decode_messages
from riskstream.streaming import tables as delta
from riskstream.streaming.schemas import (ALERT_LINE_SCHEMA, OFFSET_RANGE_SCHEMA, QUALITY_REPORT_SCHEMA,
                                          WINDOW_COUNT_SCHEMA)

# Event times are whole seconds and may trail the greatest one seen by one second.  Spark
# drops a row whose time equals the watermark, so a click counts from the middle of its second
# and the watermark trails by half a second more: one second behind is kept, two are late, and
# a window closes when a click one second after its end arrives.
MIDDLE_OF_SECOND = "INTERVAL 500 MILLISECONDS"
LATENESS = "1500 milliseconds"
# Offsets are remembered as ranges that do not cross a multiple of this.
OFFSET_BLOCK = 100_000


_EVENT = "_event_time"


def event_time_clicks(messages: DataFrame, lateness: str = LATENESS,
                      spread: int | None = None) -> DataFrame:
    """Valid clicks with an event time, a watermark ``lateness`` behind it, and copies removed.

    Copies of one message share partition, offset and event time, so
    deduplication within the watermark removes every copy that is not
    already too late to count.  ``spread`` hash-partitions each micro-batch on
    the message key first so that decoding runs on that many tasks.  Validity
    is tested after deduplication (invalid messages carry the epoch as event
    time, so they leave the state at once): a filter on decoded fields placed
    before it would be pushed below the exchange and decode every payload in
    the scanning task.

    The event time is the column ``_event_time``; windows must be built on it
    for the watermark to close them.
    """
    if spread:
        messages = messages.repartition(spread, *MESSAGE_KEY)
    decoded = (decode_messages(messages, CLICK_FIELDS)
               .select(*MESSAGE_KEY, "user_id", F.col("timestamp").alias("event_text"),
                       "action", "reason")
               .withColumn("row_time", parse_event_time("event_text")))
    usable = F.col("reason").isNull() & F.col("user_id").isNotNull() & F.col("row_time").isNotNull()
    keyed = decoded.withColumn(
        _EVENT, F.when(usable, F.col("row_time") + F.expr(MIDDLE_OF_SECOND)).otherwise(F.timestamp_seconds(F.lit(0))))
    return (keyed.withWatermark(_EVENT, lateness)
            .dropDuplicatesWithinWatermark(MESSAGE_KEY)
            .where(usable))


def windowed_counts(clicks: DataFrame, window_seconds: int = click_ops.WINDOW_SECONDS) -> DataFrame:
    win = F.window(_EVENT, click_ops.window_duration(window_seconds))
    return (clicks.groupBy("user_id", win.alias("window"))
            .agg(F.count("action").alias("click_count"))
            .select("user_id", F.col("window.start").alias("window_start"),
                    F.col("window.end").alias("window_end"), "click_count"))


def start_bot_detection(messages: DataFrame, output: str, checkpoint: str,
                        trigger: dict | None = None, max_clicks: int = click_ops.MAX_CLICKS,
                        lateness: str = LATENESS,
                        partitions: int | None = None) -> StreamingQuery:
    """Emit each user window with more than ``max_clicks`` clicks once, after it closes.

    Append mode emits a window when the watermark passes its end and never
    revises it; the Parquet file sink commits each batch exactly once.
    """
    bots = (windowed_counts(event_time_clicks(messages, lateness, partitions))
            .where(F.col("click_count") > max_clicks))
    writer = (bots.writeStream.format("parquet").outputMode("append")
              .option("path", output).option("checkpointLocation", checkpoint))
    return delta.start(writer, messages.sparkSession, trigger, partitions)


COUNTER_KEYS = ["user_id"]
ALERT_KEYS = ["user_id", "window_end"]


def start_live_feed(messages: DataFrame, counters: str, alert_log: str, checkpoint: str,
                    trigger: dict | None = None, max_clicks: int = click_ops.MAX_CLICKS,
                    lateness: str = LATENESS, partitions: int | None = None) -> StreamingQuery:
    """Keep per-user live counters and the bot-alert log current, open windows included.

    Update mode emits every window whose count changed in the batch.  The
    counter table keeps, per user, the latest window (and its newest count);
    the alert log keeps one line per (user_id, window_end) above the limit,
    rewritten as the window grows.  Both are delta tables written per batch id,
    so a replayed batch replaces its own rows and never double counts.
    """
    counts = windowed_counts(event_time_clicks(messages, lateness, partitions))

    def publish(batch: DataFrame, batch_id: int) -> None:
        if delta.time_to_compact(batch_id):
            compact_live_feed(batch.sparkSession, counters, alert_log)
        batch.persist()
        delta.write_batch(batch, counters, batch_id)
        alerts = (batch.where(F.col("click_count") > max_clicks)
                  .select("user_id", "window_end", "click_count",
                          click_ops.alert_line().alias("line")))
        delta.write_batch(alerts, alert_log, batch_id)
        batch.unpersist()

    writer = (counts.writeStream.outputMode("update").foreachBatch(publish)
              .option("checkpointLocation", checkpoint))
    return delta.start(writer, messages.sparkSession, trigger, partitions)


def _latest_counters(rows: DataFrame) -> DataFrame:
    return delta.latest_per_key(rows, COUNTER_KEYS, ["window_start", delta.BATCH_COLUMN])


def _latest_lines(rows: DataFrame) -> DataFrame:
    return delta.latest_per_key(rows, ALERT_KEYS, [delta.BATCH_COLUMN])


def read_counters(spark, counters: str) -> DataFrame:
    """The live counter table: each user's latest window and its latest count."""
    rows = delta.read_rows(spark, counters, WINDOW_COUNT_SCHEMA)
    return _latest_counters(rows).drop(delta.BATCH_COLUMN)


def read_alert_log(spark, alert_log: str) -> DataFrame:
    """The bot-alert log: one line per (user_id, window_end), its latest count."""
    rows = delta.read_rows(spark, alert_log, ALERT_LINE_SCHEMA)
    return _latest_lines(rows).drop(delta.BATCH_COLUMN)


def compact_live_feed(spark, counters: str, alert_log: str) -> None:
    """Fold the counter table and the alert log up to their latest micro-batch."""
    delta.compact(spark, counters, WINDOW_COUNT_SCHEMA, _latest_counters)
    delta.compact(spark, alert_log, ALERT_LINE_SCHEMA, _latest_lines)


def _offset_ranges(messages: DataFrame) -> DataFrame:
    """The offsets of distinct messages as ranges without gaps."""
    block = F.floor(F.col("kafka_offset") / OFFSET_BLOCK).alias("block")
    place = F.row_number().over(Window.partitionBy("kafka_partition", "block").orderBy("kafka_offset"))
    return (messages.select("kafka_partition", "kafka_offset", block)
            .withColumn("run", F.col("kafka_offset") - place)
            .groupBy("kafka_partition", "block", "run")
            .agg(F.min("kafka_offset").alias("first_offset"), F.max("kafka_offset").alias("last_offset"))
            .drop("run"))


def _joined_ranges(ranges: DataFrame) -> DataFrame:
    """The same offsets in as few ranges as possible."""
    block = Window.partitionBy("kafka_partition", "block").orderBy("first_offset", "last_offset")
    reach = F.max("last_offset").over(block.rowsBetween(Window.unboundedPreceding, -1))
    opens = F.coalesce(F.col("first_offset") > reach + 1, F.lit(True)).cast("int")
    return (ranges.withColumn("opens", opens).withColumn("run", F.sum("opens").over(block))
            .groupBy("kafka_partition", "block", "run")
            .agg(F.min("first_offset").alias("first_offset"), F.max("last_offset").alias("last_offset"),
                 F.max(delta.BATCH_COLUMN).alias(delta.BATCH_COLUMN)))


def compact_click_quality(spark, reports: str) -> None:
    """Fold the reports and the ranges of offsets seen up to the latest micro-batch."""
    delta.compact(spark, f"{reports}_offsets", OFFSET_RANGE_SCHEMA, _joined_ranges)
    delta.compact_log(spark, reports, QUALITY_REPORT_SCHEMA)


def _unseen(messages: DataFrame, ranges: DataFrame) -> DataFrame:
    """Messages whose offset lies in none of the ranges."""
    block = F.floor(F.col("kafka_offset") / OFFSET_BLOCK)
    seen = ranges.select(F.col("kafka_partition").alias("_partition"), F.col("block").alias("_block"),
                         "first_offset", "last_offset")
    return messages.join(seen, (F.col("kafka_partition") == F.col("_partition")) & (block == F.col("_block"))
                         & F.col("kafka_offset").between(F.col("first_offset"), F.col("last_offset")), "left_anti")


def start_click_quality(messages: DataFrame, reports: str, checkpoint: str, trigger: dict | None = None,
                        partitions: int | None = None) -> StreamingQuery:
    """One quality report (four rows) per micro-batch of distinct valid clicks.

    A message may be landed again at any later time, so the offsets already
    reported are kept, as ranges, in a table beside the reports; ranges that touch are
    joined now and then, so a batch costs the same however long the stream runs.  A batch's report
    and ranges replace the folders of its batch id, and only earlier batches are
    looked up, so a replayed batch gives the same report.
    """
    offsets = f"{reports}_offsets"
    if partitions:
        messages = messages.repartition(partitions, *MESSAGE_KEY)

    def report(batch: DataFrame, batch_id: int) -> None:
        if delta.time_to_compact(batch_id):
            compact_click_quality(batch.sparkSession, reports)
        earlier = (delta.read_rows(batch.sparkSession, offsets, OFFSET_RANGE_SCHEMA)
                   .where(F.col(delta.BATCH_COLUMN) < batch_id))
        # Validity is tested after deduplication so that the decode stays after
        # the exchange (see event_time_clicks).
        clicks = (decode_messages(batch, CLICK_FIELDS).select(*MESSAGE_KEY, "user_id", "action", "reason")
                  .dropDuplicates(MESSAGE_KEY).where(F.col("reason").isNull()))
        clicks = _unseen(clicks, earlier).persist()
        delta.write_batch(_offset_ranges(clicks), offsets, batch_id)
        delta.write_batch(quality.validate_clickstream(clicks.select("user_id", "action")), reports, batch_id)
        clicks.unpersist()

    writer = (messages.writeStream.outputMode("append").foreachBatch(report)
              .option("checkpointLocation", checkpoint))
    return delta.start(writer, messages.sparkSession, trigger, partitions)


def read_quality_reports(spark, reports: str) -> DataFrame:
    """Every report row written, with its batch id."""
    rows = delta.read_rows(spark, reports, QUALITY_REPORT_SCHEMA)
    return rows.select(delta.BATCH_COLUMN, *QUALITY_REPORT_SCHEMA.fieldNames())

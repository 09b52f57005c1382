"""Streams that read clicks and payments together: payments during click bursts, and visits.

Only messages that reach the broker within TIMELY of their own time take part.  For visits, a
watermark of twice that then drops none of a topic that arrives in the broker's order.  Payments
during bursts are found whatever the order, as every message that takes part is stored.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from riskstream.functions.text import millis_to_timestamp, parse_event_time
from riskstream.operators.clicks import MAX_CLICKS
from riskstream.sources.messages import CLICK_FIELDS, MESSAGE_KEY, PAYMENT_FIELDS, decode_messages
from riskstream.streaming import tables as delta
from riskstream.streaming.schemas import ARRIVAL_SCHEMA, BURST_PAYMENT_SCHEMA, VISIT_PART_SCHEMA

TIMELY_SECONDS = 600
WATERMARK = "20 minutes"
BURST_SECONDS = 10
# A visit ends with a pause of so long.
PAUSE_SECONDS = 1800

_TIME = "event_time"


def _timely(decoded: DataFrame, time: Column) -> DataFrame:
    """Valid messages with a user and a time near that of the broker, copies removed."""
    distance = F.abs(F.unix_micros("broker_ts") - F.unix_micros(time))
    usable = (F.col("reason").isNull() & F.col("user_id").isNotNull() & time.isNotNull()
              & (distance <= TIMELY_SECONDS * 1_000_000))
    # Tested after the copies are gone: a filter placed earlier would decode every payload twice.
    return (decoded.withColumn("_usable", F.coalesce(usable, F.lit(False)))
            .withColumn(_TIME, F.when(F.col("_usable"), time).otherwise(F.timestamp_seconds(F.lit(0))))
            .withWatermark(_TIME, WATERMARK).dropDuplicatesWithinWatermark(MESSAGE_KEY).where("_usable"))


def timely_clicks(messages: DataFrame) -> DataFrame:
    decoded = decode_messages(messages, CLICK_FIELDS)
    return _timely(decoded, parse_event_time("timestamp")).select(*MESSAGE_KEY, "user_id", "action", _TIME)


def timely_payments(messages: DataFrame) -> DataFrame:
    decoded = decode_messages(messages, PAYMENT_FIELDS)
    return _timely(decoded, millis_to_timestamp("timestamp")).select(
        *MESSAGE_KEY, "transaction_id", "user_id", "product_id", "amount", _TIME)


def _arrivals(decoded: DataFrame, time: Column, is_click: bool) -> DataFrame:
    """Decoded messages of either topic in one layout, with what tells whether they take part."""
    paid = [F.lit(None).cast(ARRIVAL_SCHEMA[x].dataType).alias(x) if is_click else F.col(x) for x in ("transaction_id", "product_id", "amount")]
    counts = F.col("reason").isNull() & (F.col("action").isNotNull() if is_click else F.lit(True))
    return decoded.select(*MESSAGE_KEY, "user_id", *paid, time.alias(_TIME), F.lit(is_click).alias("is_click"), "broker_ts", counts.alias("counts"))


def start_burst_payments(payments: DataFrame, clicks: DataFrame, caught: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Join each payment with its user's clicks of the ten seconds up to it, as both streams run.

    Each micro-batch stores its messages, however old they are, and adds the payments that
    it completes to the table.  Only stored messages near its own times are read for that.
    """
    spark = payments.sparkSession
    rows = (_arrivals(decode_messages(payments, PAYMENT_FIELDS), millis_to_timestamp("timestamp"), False)
            .unionByName(_arrivals(decode_messages(clicks, CLICK_FIELDS), parse_event_time("timestamp"), True)))
    near = F.abs(F.unix_micros("broker_ts") - F.unix_micros(_TIME)) <= TIMELY_SECONDS * 1_000_000

    def add(batch: DataFrame, batch_id: int) -> None:
        if delta.time_to_compact(batch_id):
            delta.compact_log(spark, _arrived(caught), ARRIVAL_SCHEMA)
            delta.compact(spark, caught, BURST_PAYMENT_SCHEMA, _most_clicks)
        taking_part = batch.where(F.col("counts") & F.col("user_id").isNotNull() & near)
        delta.write_batch(taking_part.select(*ARRIVAL_SCHEMA.fieldNames()), _arrived(caught), batch_id)
        found = _new_catches(spark, caught, batch_id, at_once=JOINED_AT_ONCE)
        if found is not None:
            delta.write_batch(found, caught, batch_id)

    writer = rows.writeStream.outputMode("append").foreachBatch(add).option("checkpointLocation", checkpoint)
    return delta.start(writer, spark, trigger, None)


# So many stored messages are joined with every micro-batch.  When an old topic is replayed out of order, each
# micro-batch lies near all messages before it; they then wait until they make up half of them.
JOINED_AT_ONCE = 5_000_000


def _arrived(caught: str) -> str:
    return f"{caught}/arrived"


def _new_catches(spark: SparkSession, caught: str, before: int | None = None, at_once: int | None = None) -> DataFrame | None:
    """Payments with their clicks, as far as messages that arrived after the last catch (before batch ``before``) touch them.

    None when there are no such messages, or when joining them can wait (see ``JOINED_AT_ONCE``).
    """
    rows = delta.read_rows(spark, _arrived(caught), ARRIVAL_SCHEMA)
    waiting = rows.where(F.col(delta.BATCH_COLUMN) > delta.latest_batch(spark, caught, before))
    sent = F.unix_micros(_TIME)
    *ends, count = waiting.agg(F.min(sent), F.max(sent), F.count(F.lit(1))).first()
    if not count:
        return None
    first, last = (F.timestamp_micros(F.lit(x)) for x in ends)
    burst = F.expr(f"INTERVAL {BURST_SECONDS} SECONDS")
    near = rows.where((F.col(_TIME) >= first - burst) & (F.col(_TIME) <= last + burst))
    if at_once is not None and near.count() > max(at_once, 2 * count):
        return None
    # Besides the user, the sides meet on ten-second slots, which spreads a busy user.
    slot = F.floor(sent / (BURST_SECONDS * 1_000_000))
    made = near.where("is_click").select(F.col("user_id").alias("clicker"), F.col(_TIME).alias("click_time"), slot.alias("click_slot"),
                                         F.struct(*MESSAGE_KEY).alias("click"))
    paid = near.where(~F.col("is_click") & (F.col(_TIME) >= first)).withColumn("slot", F.explode(F.array(slot, slot - 1)))
    pairs = paid.join(made, (F.col("user_id") == F.col("clicker")) & (F.col("slot") == F.col("click_slot"))
                      & (F.col("click_time") > F.col(_TIME) - burst) & (F.col("click_time") <= F.col(_TIME)))
    # A message that landed twice counts once.
    columns = [x for x in BURST_PAYMENT_SCHEMA.fieldNames() if x not in (*MESSAGE_KEY, "burst_clicks")]
    return (pairs.groupBy(*MESSAGE_KEY, "click").agg(F.first(F.struct(*columns)).alias("payment"))
            .groupBy(*MESSAGE_KEY).agg(F.first("payment").alias("payment"), F.count(F.lit(1)).alias("burst_clicks"))
            .select(*MESSAGE_KEY, "payment.*", "burst_clicks"))


def _most_clicks(rows: DataFrame) -> DataFrame:
    """One row per payment: its latest catch counts the most clicks."""
    return delta.latest_per_key(rows, MESSAGE_KEY, ["burst_clicks", delta.BATCH_COLUMN])


def read_burst_payments(spark: SparkSession, caught: str, max_clicks: int = MAX_CLICKS) -> DataFrame:
    """Payments caught so far: those with more than ``max_clicks`` clicks of their user in the ten seconds up to them."""
    rows = delta.read_rows(spark, caught, BURST_PAYMENT_SCHEMA)
    waiting = _new_catches(spark, caught)
    if waiting is not None:
        rows = rows.unionByName(waiting.withColumn(delta.BATCH_COLUMN, F.lit(None).cast("long")))
    return _most_clicks(rows).where(F.col("burst_clicks") > max_clicks).select(*BURST_PAYMENT_SCHEMA.fieldNames())


def start_visit_parts(messages: DataFrame, parts: str, checkpoint: str, trigger: dict | None = None,
                      partitions: int | None = None) -> StreamingQuery:
    """Keep the parts of visits that one topic (``timely_clicks`` or ``timely_payments``) adds to.

    A part is what a user did within one half hour by the clock, which no pause can
    split.  Parts add up whatever batches bring them, so a visit can grow at both ends and two can become one.
    """
    is_payment = F.lit("amount" in messages.columns)

    def add(batch: DataFrame, batch_id: int) -> None:
        if delta.time_to_compact(batch_id):
            delta.compact(batch.sparkSession, parts, VISIT_PART_SCHEMA, _summed_parts)
        rows = batch.groupBy("user_id", F.floor(F.unix_seconds(_TIME) / PAUSE_SECONDS).alias("half_hour")).agg(
            F.min(_TIME).alias("first_time"), F.max(_TIME).alias("last_time"),
            F.count_if(~is_payment).alias("clicks"), F.count_if(is_payment).alias("payments"))
        delta.write_batch(rows, parts, batch_id)

    writer = messages.writeStream.outputMode("append").foreachBatch(add).option("checkpointLocation", checkpoint)
    return delta.start(writer, messages.sparkSession, trigger, partitions)


def _summed_parts(rows: DataFrame) -> DataFrame:
    return rows.groupBy("user_id", "half_hour").agg(
        F.min("first_time").alias("first_time"), F.max("last_time").alias("last_time"), F.sum("clicks").alias("clicks"),
        F.sum("payments").alias("payments"), F.max(delta.BATCH_COLUMN).alias(delta.BATCH_COLUMN))


def read_visits(spark: SparkSession, *parts: str) -> DataFrame:
    """All visits so far, open ones included: runs of a user's messages without a pause of half an hour."""
    tables = [delta.read_rows(spark, x, VISIT_PART_SCHEMA) for x in parts]
    rows = tables[0]
    for more in tables[1:]:
        rows = rows.unionByName(more)
    user = Window.partitionBy("user_id").orderBy("half_hour")
    pause = F.unix_micros("first_time") - F.unix_micros(F.lag("last_time").over(user))
    opens = F.coalesce(pause >= PAUSE_SECONDS * 1_000_000, F.lit(True)).cast("int")
    return (_summed_parts(rows).withColumn("opens", opens).withColumn("visit", F.sum("opens").over(user))
            .groupBy("user_id", "visit").agg(F.min("first_time").alias("visit_start"), F.max("last_time").alias("visit_end"),
                                             F.sum("clicks").alias("clicks"), F.sum("payments").alias("payments"))
            .drop("visit"))

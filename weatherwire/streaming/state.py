"""Stateful streaming jobs over the raw topic: windowed statistics, extremes,
latest values, deduplication, activity, heavy hitters, silver upserts, alerts.

Each ``start_*`` function takes a streaming frame of topic rows and the folders to
write to, and returns the running ``StreamingQuery`` (or waits for a bounded run).
Each ``read_*`` function reads the job's table as it stands.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from weatherwire.functions import decode_utf8, is_finite, utc_date
from weatherwire.operators import messages as M
from weatherwire.operators import readings as R
from weatherwire.operators.activity import sessions
from weatherwire.sources.topic import KafkaTopic
from weatherwire.spec import DEFAULT_SPEC, FeedSpec
from weatherwire.streaming.runs import (
    greatest_version,
    latest_version,
    run_bounded,
    write_batch_version,
)


def _go(writer, bounded: bool, path: str | None = None) -> StreamingQuery:
    if bounded:
        return run_bounded(writer, path=path)
    return writer.start(path) if path else writer.start()


def _timed_values(topic_stream: DataFrame, spec: FeedSpec) -> DataFrame:
    """Keyed, timed messages as (channel_id, ..., Sensor, Value) rows."""
    msgs = M.timed(M.decode_messages(topic_stream, spec))
    return R.sensor_values(
        msgs, spec, keep=["channel_id", "entry_id", "event_time", "timestamp", "partition", "offset"]
    )


# ------------------------------------------------------------ windowed statistics

def windowed_stats(topic_stream: DataFrame, minutes: int = 10, spec: FeedSpec = DEFAULT_SPEC) -> DataFrame:
    """Per channel, Sensor and tumbling event-time window: n, mean and max of finite
    values. Windows align to whole UTC hours."""
    v = _timed_values(topic_stream, spec).where(is_finite(F.col("Value")))
    w = F.window("event_time", f"{minutes} minutes")
    return v.groupBy("channel_id", "Sensor", w.alias("w")).agg(
        F.count(F.lit(1)).alias("n"),
        F.avg(F.col("Value").cast("double")).alias("mean_value"),
        F.max("Value").alias("max_value"),
    ).select(
        "channel_id", "Sensor", F.col("w.start").alias("window_start"),
        F.col("w.end").alias("window_end"), "n", "mean_value", "max_value",
    )


def start_windowed(topic_stream: DataFrame, table: str, checkpoint: str, bounded: bool = False) -> StreamingQuery:
    """Window statistics without a watermark: window state lives in the checkpoint
    and never expires, so a message days late still updates its window. Each
    micro-batch writes the windows it changed as a new version of ``table``."""
    agg = windowed_stats(topic_stream)
    writer = agg.writeStream.outputMode("update").option("checkpointLocation", checkpoint).foreachBatch(
        lambda b, i: write_batch_version(b, table, i)
    )
    return _go(writer, bounded)


def read_windowed(spark: SparkSession, table: str) -> DataFrame:
    return latest_version(spark, table, ["channel_id", "Sensor", "window_start"]).select(
        "channel_id", "Sensor", "window_start", "window_end", "n", "mean_value", "max_value"
    )


def start_watermarked(
    topic_stream: DataFrame, sink: str, checkpoint: str, delay: str = "1 hour", bounded: bool = False
) -> StreamingQuery:
    """Window statistics finalized once the event-time watermark (greatest event time
    seen minus ``delay``) passes the window end; messages later than that are
    dropped. Finalized windows are appended to a Parquet sink exactly once."""
    v = _timed_values(topic_stream, DEFAULT_SPEC).where(is_finite(F.col("Value")))
    v = v.withWatermark("event_time", delay)
    agg = v.groupBy("channel_id", "Sensor", F.window("event_time", "10 minutes").alias("w")).agg(
        F.count(F.lit(1)).alias("n"),
        F.avg(F.col("Value").cast("double")).alias("mean_value"),
        F.max("Value").alias("max_value"),
    ).select(
        "channel_id", "Sensor", F.col("w.start").alias("window_start"),
        F.col("w.end").alias("window_end"), "n", "mean_value", "max_value",
    )
    writer = agg.writeStream.outputMode("append").format("parquet").option("checkpointLocation", checkpoint)
    return _go(writer, bounded, sink)


# ------------------------------------------------------------ daily extremes

def start_daily_extremes(topic_stream: DataFrame, table: str, checkpoint: str, bounded: bool = False) -> StreamingQuery:
    """Per channel and UTC event date, min and max finite temperature; changed rows
    are upserted into ``table`` each micro-batch. Min and max ignore repeats and
    order, so replays and batch sizes do not change the table."""
    msgs = M.timed(M.decode_messages(topic_stream))
    t = R.readings_wide(msgs, keep=["channel_id", "event_time"]).where(is_finite(F.col("Temperature")))
    agg = t.groupBy("channel_id", utc_date(F.col("event_time")).alias("event_date")).agg(
        F.min("Temperature").alias("t_min"), F.max("Temperature").alias("t_max")
    )
    writer = agg.writeStream.outputMode("update").option("checkpointLocation", checkpoint).foreachBatch(
        lambda b, i: write_batch_version(b, table, i)
    )
    return _go(writer, bounded)


def read_daily_extremes(spark: SparkSession, table: str) -> DataFrame:
    return latest_version(spark, table, ["channel_id", "event_date"]).select(
        "channel_id", "event_date", "t_min", "t_max"
    )


# ------------------------------------------------------------ latest state

LATEST_ORDER = ["event_time", "timestamp", "partition", "offset"]


def start_latest_state(topic_stream: DataFrame, table: str, checkpoint: str, bounded: bool = False) -> StreamingQuery:
    """Per channel and Sensor, the latest finite reading by (event time, arrival,
    partition, offset). Each micro-batch reduces its own rows and adds them to
    ``table``; readers keep the greatest version, so an older event time never
    replaces newer state."""
    v = _timed_values(topic_stream, DEFAULT_SPEC).where(is_finite(F.col("Value")))

    def upsert(batch: DataFrame, batch_id: int) -> None:
        best = F.max(F.struct(*LATEST_ORDER, "Value"))
        reduced = batch.groupBy("channel_id", "Sensor").agg(best.alias("_b")).select(
            "channel_id", "Sensor", *[F.col(f"_b.{c}").alias(c) for c in [*LATEST_ORDER, "Value"]]
        )
        write_batch_version(reduced, table, batch_id)

    writer = v.writeStream.option("checkpointLocation", checkpoint).foreachBatch(upsert)
    return _go(writer, bounded)


def read_latest_state(spark: SparkSession, table: str) -> DataFrame:
    return greatest_version(spark, table, ["channel_id", "Sensor"], LATEST_ORDER).select(
        "channel_id", "Sensor", "event_time", "Value"
    )


# ------------------------------------------------------------ dedup

def start_entry_dedup(topic_stream: DataFrame, sink: str, checkpoint: str, bounded: bool = False) -> StreamingQuery:
    """Emit each (channel_id, entry_id) once, at its first arrival. The seen-keys
    state has no watermark, so repeats arriving any time later are still dropped;
    it lives in the checkpoint and survives restarts."""
    msgs = M.keyed(M.decode_messages(topic_stream)).where(F.col("entry_id").isNotNull())
    first = msgs.select("channel_id", "entry_id", "created_at", "partition", "offset", "timestamp")
    first = first.dropDuplicates(["channel_id", "entry_id"])
    writer = first.writeStream.format("parquet").option("checkpointLocation", checkpoint)
    return _go(writer, bounded, sink)


# ------------------------------------------------------------ activity sessions

def start_event_times(topic_stream: DataFrame, sink: str, checkpoint: str, bounded: bool = False) -> StreamingQuery:
    """Collect each distinct (channel_id, event time) once (state without watermark)."""
    msgs = M.timed(M.decode_messages(topic_stream))
    d = msgs.select("channel_id", "event_time").dropDuplicates(["channel_id", "event_time"])
    writer = d.writeStream.format("parquet").option("checkpointLocation", checkpoint)
    return _go(writer, bounded, sink)


def read_sessions(spark: SparkSession, sink: str, gap_s: int = 1800) -> DataFrame:
    """Sessions over every event time collected so far: late rows that fill a gap
    merge the sessions on both sides."""
    return sessions(spark.read.parquet(sink), gap_s)


# ------------------------------------------------------------ heavy hitters

def start_key_counts(topic_stream: DataFrame, table: str, checkpoint: str, bounded: bool = False) -> StreamingQuery:
    """Running row count per key text (NULL key counted as its own key). The state
    holds one counter per distinct key."""
    keyed = topic_stream.select(decode_utf8("key").alias("key_text"))
    counts = keyed.groupBy("key_text").agg(F.count(F.lit(1)).alias("est_count"))
    writer = counts.writeStream.outputMode("update").option("checkpointLocation", checkpoint).foreachBatch(
        lambda b, i: write_batch_version(b, table, i)
    )
    return _go(writer, bounded)


def read_heavy_hitters(spark: SparkSession, table: str, share: float = 0.01) -> DataFrame:
    """Keys holding at least ``share`` of all rows counted so far."""
    counts = latest_version(spark, table, ["key_text"]).select("key_text", "est_count")
    total = counts.agg(F.sum("est_count").alias("_n"))
    return counts.join(F.broadcast(total), F.col("est_count") >= F.col("_n") * share).drop("_n")


# ------------------------------------------------------------ silver upsert

SILVER_KEYS = ["channel_id", "entry_id", "Sensor"]
SILVER_ORDER = ["timestamp", "partition", "offset"]


def silver_versions(messages: DataFrame, spec: FeedSpec = DEFAULT_SPEC) -> DataFrame:
    """Readings of keyed messages with an entry_id: one version per key and message."""
    m = M.keyed(messages).where(F.col(spec.id_field).isNotNull())
    return R.sensor_values(
        m, spec, keep=["channel_id", spec.id_field, "event_time", *SILVER_ORDER]
    ).drop("raw_text")


def merge_silver(batch: DataFrame, table: str, batch_id: int) -> None:
    """Upsert one batch of versions: reduce to the newest version per key and store
    it as this batch's version; replaying the batch rewrites the same version."""
    best = F.max(F.struct(*SILVER_ORDER, "event_time", "Value"))
    reduced = batch.groupBy(*SILVER_KEYS).agg(best.alias("_b")).select(
        *SILVER_KEYS, *[F.col(f"_b.{c}").alias(c) for c in [*SILVER_ORDER, "event_time", "Value"]]
    )
    write_batch_version(reduced, table, batch_id)


def start_silver(topic_stream: DataFrame, table: str, checkpoint: str, bounded: bool = False) -> StreamingQuery:
    v = silver_versions(M.decode_messages(topic_stream))
    writer = v.writeStream.option("checkpointLocation", checkpoint).foreachBatch(
        lambda b, i: merge_silver(b, table, i)
    )
    return _go(writer, bounded)


def read_silver(spark: SparkSession, table: str) -> DataFrame:
    return greatest_version(spark, table, SILVER_KEYS, SILVER_ORDER).select(
        "channel_id", "entry_id", "Sensor", "event_time", "Value", "partition", "offset"
    )


# ------------------------------------------------------------ alerts

ALERT = "channel_id long, entry_id long, event_time timestamp, Sensor string, Value float, alert string"
#: Messages keep the microseconds of an event time.
MICROS = {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"}


def _entries(topic_stream: DataFrame) -> DataFrame:
    """Messages that name a feed entry."""
    return M.keyed(M.decode_messages(topic_stream)).where(F.col("entry_id").isNotNull())


def start_alerts(
    topic_stream: DataFrame, sink: KafkaTopic | str, checkpoint: str, bounded: bool = False
) -> StreamingQuery:
    """Alerts over the raw topic, once per feed entry (first copy processed), published as
    JSON messages to an alerts topic (Kafka, or JSON lines under a folder)."""
    first = _entries(topic_stream).dropDuplicates(["channel_id", "entry_id"])
    alerts = first.select("channel_id", "entry_id", "event_time", F.inline(R.message_alerts()))
    out = alerts.select(F.col("channel_id").cast("string").alias("key"), F.to_json(F.struct("*"), MICROS).alias("value"))
    writer = out.writeStream.option("checkpointLocation", checkpoint)
    if isinstance(sink, KafkaTopic):
        return _go(writer.format("kafka").options(**sink.sink_options()), bounded)
    return _go(writer.format("json"), bounded, sink)


def read_alerts(spark: SparkSession, sink: str) -> DataFrame:
    """Alerts published to a file topic, as columns."""
    return spark.read.schema("key string, value string").json(sink).select(F.from_json("value", ALERT, MICROS).alias("a")).select("a.*")


ARRIVAL = ["timestamp", "partition", "offset"]
VERDICT = "channel_id long, entry_id long, timestamp timestamp, partition int, offset long, event_time timestamp, alerts array<struct<Sensor: string, Value: float, alert: string>>"


def start_entry_alerts(topic_stream: DataFrame, sink: KafkaTopic | str, checkpoint: str, bounded: bool = False) -> StreamingQuery:
    """Alerts over the raw topic that follow each entry's earliest arrival, also when it is
    read after a later copy. A message to the alerts topic (Kafka, or JSON lines under a folder) holds an entry's
    arrival and its list of alerts. If an earlier copy turns up, another message
    replaces it; its list is empty when that copy gives no alert. Entries of which no copy
    gave one are never published."""
    verdict = F.min(F.struct(*ARRIVAL, "event_time", "alerts")).alias("_first")
    judged = _entries(topic_stream).withColumn("alerts", R.message_alerts()).groupBy("channel_id", "entry_id").agg(verdict, F.max(F.size("alerts")).alias("_most"))
    told = judged.where("_most > 0").select("channel_id", "entry_id", "_first.*")
    out = told.select(F.col("channel_id").cast("string").alias("key"), F.to_json(F.struct("*"), MICROS).alias("value"))
    writer = out.writeStream.outputMode("update").option("checkpointLocation", checkpoint)
    if isinstance(sink, KafkaTopic):
        return _go(writer.format("kafka").options(**sink.sink_options()), bounded)
    return _go(writer.foreachBatch(lambda b, i: b.write.mode("overwrite").json(f"{sink}/_batch={i}")), bounded)


def read_entry_alerts(spark: SparkSession, sink: str) -> DataFrame:
    """The alerts that hold, by the earliest copy of each entry on a file topic."""
    told = spark.read.schema("key string, value string, _batch long").json(sink).select(F.from_json("value", VERDICT, MICROS).alias("v")).select("v.*")
    first = told.groupBy("channel_id", "entry_id").agg(F.min(F.struct(*ARRIVAL, "event_time", "alerts")).alias("v"))
    return first.select("channel_id", "entry_id", F.col("v.event_time").alias("event_time"), F.inline("v.alerts"))

"""Streams that watch over the feeds: stations that fall silent, and fetched records that
reach the raw topic too late or not at all.

Both report while a problem lasts and correct themselves when delayed rows disprove it.
What they know lies in checkpointed aggregation state, which never expires. Reports are a log
of changes with a version for each micro-batch, so a batch that is run again after a stop
rewrites its own version: nothing is lost or repeated."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from weatherwire.functions import channel_from_key, is_json_string, parse_feed
from weatherwire.operators.messages import decode_messages
from weatherwire.streaming.runs import adaptive, latest_version, log_changes, read_changes, run_bounded, write_batch_version


def _later(instant: str | Column, seconds: int) -> Column:
    return (F.col(instant) if isinstance(instant, str) else instant) + F.make_dt_interval(secs=F.lit(seconds))


def _start(updates: DataFrame, handle: Callable[[DataFrame, int], None], checkpoint: str, bounded: bool) -> StreamingQuery:
    def adapted(batch: DataFrame, batch_id: int) -> None:
        with adaptive(batch):
            handle(batch, batch_id)

    writer = updates.writeStream.outputMode("update").option("checkpointLocation", checkpoint).foreachBatch(adapted)
    return run_bounded(writer) if bounded else writer.start()


# ------------------------------------------------------------ silent stations

SILENCE = ["channel_id", "silent_since"]


def silences(heard: DataFrame, silence_s: int) -> DataFrame:
    """Every stretch of more than ``silence_s`` seconds in which a channel isn't heard.
    ``heard`` has the ``first`` and ``last`` arrival of each channel and day; rows without
    a channel only count for the present time. A silence that lasts has no ``recovered_at``."""
    next_heard = F.lead("first").over(Window.partitionBy("channel_id").orderBy("first"))
    now = heard.agg(F.max("last").alias("_now"))
    days = heard.where(F.col("channel_id").isNotNull())
    found = days.join(F.broadcast(now)).select("channel_id", F.col("last").alias("silent_since"), _later("last", silence_s).alias("alert_at"), next_heard.alias("recovered_at"), "_now")
    return found.where(F.coalesce("recovered_at", "_now") > F.col("alert_at")).drop("_now")


def start_silence_alerts(topic_stream: DataFrame, job: str, checkpoint: str, silence_s: int = 86_400, bounded: bool = False) -> StreamingQuery:
    """Alerts for channels that aren't heard for ``silence_s`` seconds (a day at least), by
    arrival. The newest arrival on the topic is the present time, so an alert is raised
    without a further message of the silent channel.

    State and table have a row for each channel and day with messages, however many there
    are, and each micro-batch looks for silences in that table."""
    assert silence_s >= 86_400
    arrivals = topic_stream.select(channel_from_key("key").alias("channel_id"), "timestamp")
    heard = arrivals.groupBy("channel_id", F.window("timestamp", "1 day").alias("_day")).agg(F.min("timestamp").alias("first"), F.max("timestamp").alias("last"))

    def report(batch: DataFrame, batch_id: int) -> None:
        write_batch_version(batch.select("channel_id", F.col("_day.start").alias("day"), "first", "last"), f"{job}/heard", batch_id)
        known = latest_version(batch.sparkSession, f"{job}/heard", ["channel_id", "day"])
        log_changes(silences(known, silence_s), f"{job}/alerts", batch_id, SILENCE)

    return _start(heard, report, checkpoint, bounded)


def read_silence_alerts(spark: SparkSession, job: str) -> DataFrame:
    """``(channel_id, silent_since, alert_at, recovered_at)`` for each silence as known now."""
    return read_changes(spark, f"{job}/alerts", SILENCE)


# ------------------------------------------------------------ fetched but not published

RECORD = ["channel_id", "created_at"]


def fetched_records(polls: DataFrame) -> DataFrame:
    """``(channel_id, created_at, fetched_at)`` of polls that hold a record with a textual created_at."""
    found = polls.where((F.col("http_status") == 200) & is_json_string(F.col("body"), "created_at"))
    return found.select("channel_id", parse_feed(F.col("body"))["created_at"].alias("created_at"), F.col("polled_at").alias("fetched_at"))


def start_unpublished_watch(
    polls_stream: DataFrame, topic_stream: DataFrame, job: str, checkpoint: str, grace_s: int = 600, bounded: bool = False
) -> StreamingQuery:
    """Reports fetched records that no topic message has ``grace_s`` seconds later. The
    newest arrival on the topic is the present time, so it doesn't matter which of
    the two streams is read ahead of the other.

    The state has each record's first fetch and first publication. A micro-batch judges
    the records it changed, and those of earlier ones that were still waiting: their
    number is that of the records fetched within the grace period."""
    sent = decode_messages(topic_stream)
    arrived = F.col("timestamp").alias("published_at")
    record = F.when(F.col("channel_id").isNotNull() & F.col("created_at").isNotNull(), F.struct("channel_id", "created_at", arrived))
    present = F.struct(F.lit(None).cast("long").alias("channel_id"), F.lit(None).cast("string").alias("created_at"), arrived)
    sent = sent.select(F.inline(F.array_compact(F.array(record, present))))  # every message tells the time, under a NULL key
    both = fetched_records(polls_stream).unionByName(sent, allowMissingColumns=True)
    records = both.groupBy(*RECORD).agg(F.min("fetched_at").alias("fetched_at"), F.min("published_at").alias("published_at"), F.max("published_at").alias("_newest"))

    def report(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        changed = batch.where(F.col("fetched_at").isNotNull()).drop("_newest")
        newest = batch.where(F.col("channel_id").isNull()).select(F.unix_micros("_newest").alias("_now"))
        if batch_id > 0:  # the records that the batch before left waiting, and its present time
            before = batch.sparkSession.read.parquet(f"{job}/waiting/batch_id={batch_id - 1}")
            newest = newest.unionByName(before.select("_now"))
            changed = changed.unionByName(before.where(F.col("channel_id").isNotNull()).drop("_now").join(changed, RECORD, "left_anti"))
        now = F.lit(newest.agg(F.max("_now")).first()[0]).cast("long")
        deadline = _later("fetched_at", grace_s)
        passed = F.coalesce(now > F.unix_micros(deadline), F.lit(False))
        judged = changed.withColumn("_passed", passed).persist()
        late = judged.where(F.col("_passed") & (F.col("published_at").isNull() | (F.col("published_at") > deadline))).drop("_passed")
        log_changes(late, f"{job}/reports", batch_id, RECORD, within=judged)
        waiting = judged.where(~F.col("_passed") & F.col("published_at").isNull()).drop("_passed")
        clock = batch.sparkSession.range(1).select(now.alias("_now"))
        write_batch_version(waiting.unionByName(clock, allowMissingColumns=True), f"{job}/waiting", batch_id)
        judged.unpersist()
        batch.unpersist()

    return _start(records, report, checkpoint, bounded)


def read_unpublished(spark: SparkSession, job: str) -> DataFrame:
    """``(channel_id, created_at, fetched_at, published_at)`` of the records that came late or never."""
    return read_changes(spark, f"{job}/reports", RECORD)

"""The ingestion side: poll feeds, land records, publish them, archive them.

* ``start_polling``: a tick every period; every registered channel is fetched on
  each tick, in parallel, into a poll log.
* ``start_fanout``: each kept poll goes to the landing table (JSON, partitioned by
  event date), to the raw topic, and to the bronze table (last write wins per
  channel and object key); failed polls go to an error table with a reason.
* ``start_archive``: landed files are discovered incrementally and copied, content
  unchanged, into a bronze archive partitioned by event date; ``start_folder_archive``
  finds them in a folder tree.
* ``start_replay``: landed files are turned into readings, for backfills.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from weatherwire.functions import member, parse_object
from weatherwire.operators import landing as L
from weatherwire.operators import polls as P
from weatherwire.sources.feeds import fetch
from weatherwire.sources.folders import list_tree, read_files
from weatherwire.sources.topic import KafkaTopic
from weatherwire.streaming.runs import adaptive, greatest_version, run_bounded, write_batch_version

POLL_COLUMNS = ["poll_id", "channel_id", "poll_seq", "polled_at", "url", "http_status", "body", "error", "elapsed_ms"]
FOUND_DDL = "path string, modificationTime timestamp, length bigint"
ARCHIVE_DDL = "path string, channel_id bigint, object_key string, length bigint, value string, event_date date, _batch bigint"
LANDED_DDL = "poll_id bigint, channel_id bigint, poll_seq bigint, object_key string, value string"


def _go(writer, bounded: bool, path: str | None = None) -> StreamingQuery:
    if bounded:
        return run_bounded(writer, path=path)
    return writer.start(path) if path else writer.start()


# ------------------------------------------------------------ polling

def start_polling(
    spark: SparkSession,
    channels: DataFrame,
    log_table: str,
    checkpoint: str,
    period_s: int = 120,
    timeout_s: float = 10.0,
    bounded: bool = False,
) -> StreamingQuery:
    """Fetch every channel's URL once per tick. ``channels`` holds (channel_id, url).
    Each tick's polls are written as one version of ``log_table`` (idempotent), with
    poll_seq = tick number, polled_at = fetch time and a poll_id made of channel and tick,
    so that the log can feed ``start_fanout``."""
    def poll(batch: DataFrame, batch_id: int) -> None:
        tick = batch.agg(F.max("value")).first()[0]
        if tick is not None:
            _fetch_due(_every_channel(channels, tick), log_table, batch_id, timeout_s)

    return _on_ticks(spark, poll, checkpoint, period_s, 1, bounded)


def _on_ticks(spark, handle, checkpoint: str, period_s: int, ticks_per_batch: int, bounded: bool) -> StreamingQuery:
    """Call ``handle(ticks, batch_id)`` every period; ticks are numbered from 0."""
    ticks = spark.readStream.format("rate-micro-batch").option("rowsPerBatch", ticks_per_batch).load()
    writer = ticks.writeStream.option("checkpointLocation", checkpoint).foreachBatch(handle)
    if not bounded:
        writer = writer.trigger(processingTime=f"{period_s} seconds")
    return _go(writer, bounded)


def _every_channel(channels: DataFrame, tick: int) -> DataFrame:
    """One fetch of each channel's URL, with a poll_id made of channel and tick."""
    due = channels.select("channel_id", "url").withColumn("poll_seq", F.lit(int(tick)))
    return due.withColumn("poll_id", F.xxhash64("channel_id", "poll_seq")).withColumn("polled_at", F.current_timestamp())


def _fetch_due(due: DataFrame, log_table: str, batch_id: int, timeout_s: float) -> None:
    """Fetch the ``due`` URLs into one version of the poll log."""
    polled = fetch(due, "url", timeout_s).withColumnRenamed("value", "body")
    write_batch_version(polled.select(*POLL_COLUMNS), log_table, batch_id)


def start_feed_ingestion(
    spark: SparkSession,
    due: Callable[[int, int], DataFrame],
    job: str,
    topic: KafkaTopic | str,
    period_s: int = 120,
    timeout_s: float = 10.0,
    ticks_per_batch: int = 1,
    bounded: bool = False,
) -> StreamingQuery:
    """Feeds to landing, raw topic and bronze in one job. On every tick the URLs that
    ``due(first_tick, last_tick)`` lists (poll_id, channel_id, poll_seq, polled_at, url)
    are fetched into a poll log, and the log's new part is fanned out. Tables and the
    checkpoint lie under ``job``. A batch cut short by a stop is fetched again and
    rewrites all that it wrote, so no fetch is landed twice."""
    def ingest(batch: DataFrame, batch_id: int) -> None:
        first, last = batch.agg(F.min("value"), F.max("value")).first()
        if last is None:
            return
        _fetch_due(due(first, last), f"{job}/polls", batch_id, timeout_s)
        fetched = spark.read.parquet(f"{job}/polls/batch_id={batch_id}")
        fanout_batch(fetched, batch_id, f"{job}/landing", topic, f"{job}/bronze", f"{job}/errors")

    return _on_ticks(spark, ingest, f"{job}/checkpoint", period_s, ticks_per_batch, bounded)


def read_ingested(spark: SparkSession, job: str, topic: str) -> DataFrame:
    """Per object in bronze: its text, and how often it was landed and published."""
    keys = ["channel_id", "object_key"]
    landed = read_landed(spark, f"{job}/landing").groupBy(*keys).agg(F.count(F.lit(1)).alias("landed"))
    sent = read_topic_messages(spark, topic).select(
        F.col("key").cast("bigint").alias("channel_id"),
        P.object_key(F.coalesce(member(parse_object(F.col("value")), "created_at")["value"], F.lit("None"))).alias("object_key"),
    ).groupBy(*keys).agg(F.count(F.lit(1)).alias("published"))
    counted = read_bronze(spark, f"{job}/bronze").join(landed, keys, "left").join(sent, keys, "left")
    return counted.select(*keys, "value", *[F.coalesce(c, F.lit(0)).alias(c) for c in ("landed", "published")])


# ------------------------------------------------------------ fan-out

def fanout_batch(
    batch: DataFrame,
    batch_id: int,
    landing: str,
    topic: KafkaTopic | str,
    bronze: str,
    errors: str,
) -> None:
    """One micro-batch of polls, each poll_id once, to the landing table, the raw topic, the bronze table
    and the error table. Every write is keyed by the batch id, so a replayed batch
    rewrites its own output instead of adding to it (Kafka: at-least-once)."""
    judged = P.judged(batch.select("poll_id", "channel_id", "poll_seq", "polled_at", "http_status", "body", "error")).persist()
    kept = P.kept(judged)
    landed = kept.select("poll_id", "channel_id", "poll_seq", "object_key", F.col("body").alias("value"), "event_date")
    # rows are grouped by date, with as many tasks for a date as its volume needs
    with adaptive(batch):
        landed.hint("rebalance", "event_date").write.mode("overwrite").partitionBy("event_date").json(f"{landing}/_batch={batch_id}")
    msgs = kept.select(F.col("channel_id").cast("string").alias("key"), F.col("body").alias("value"))
    if isinstance(topic, KafkaTopic):
        msgs.write.format("kafka").options(**topic.sink_options()).save()
    else:
        msgs.write.mode("overwrite").parquet(f"{topic}/_batch={batch_id}")
    best = F.max(F.struct("poll_seq", "polled_at", "poll_id", F.col("body").alias("value")))
    latest = kept.groupBy("channel_id", "object_key").agg(best.alias("_b")).select(
        "channel_id", "object_key", "_b.poll_seq", "_b.polled_at", "_b.poll_id", "_b.value"
    )
    write_batch_version(latest, bronze, batch_id)
    failed = P.failed(judged).select("poll_id", "channel_id", "poll_seq", "polled_at", "reason")
    failed.write.mode("overwrite").parquet(f"{errors}/_batch={batch_id}")
    judged.unpersist()


def start_fanout(
    polls_stream: DataFrame,
    landing: str,
    topic: KafkaTopic | str,
    bronze: str,
    errors: str,
    checkpoint: str,
    bounded: bool = False,
) -> StreamingQuery:
    """Polls, each poll_id once across all batches and restarts (the seen ids are
    checkpointed state), fanned out by ``fanout_batch``."""
    once = polls_stream.dropDuplicates(["poll_id"])
    writer = once.writeStream.option("checkpointLocation", checkpoint).foreachBatch(
        lambda b, i: fanout_batch(b, i, landing, topic, bronze, errors)
    )
    return _go(writer, bounded)


def read_landed(spark: SparkSession, landing: str) -> DataFrame:
    df = spark.read.schema(LANDED_DDL + ", event_date date, _batch bigint").json(landing)
    return df.select("poll_id", "channel_id", "poll_seq", "object_key", "value", "event_date")


def read_topic_messages(spark: SparkSession, topic: str) -> DataFrame:
    return spark.read.parquet(topic).select("key", "value")


def read_bronze(spark: SparkSession, bronze: str) -> DataFrame:
    """What named-object storage holds: per (channel_id, object_key) the greatest poll."""
    return greatest_version(spark, bronze, ["channel_id", "object_key"], ["poll_seq", "polled_at", "poll_id"]).select(
        "channel_id", "object_key", "poll_seq", "value"
    )


def publish_records(records: DataFrame, topic: KafkaTopic | str, log: str) -> None:
    """Publish landed ``records`` (channel_id, value and more) to the raw topic, keyed by
    channel. They are written to ``log`` first, so what was published can be looked up."""
    records.write.parquet(log)
    messages = records.sparkSession.read.parquet(log).select(
        F.encode(F.col("channel_id").cast("string"), "UTF-8").alias("key"), F.encode("value", "UTF-8").alias("value")
    )
    if isinstance(topic, KafkaTopic):
        messages.write.format("kafka").options(**topic.sink_options()).save()
    else:
        messages.write.parquet(topic)


# ------------------------------------------------------------ archive and replay

def _store_archive(rows: DataFrame, archive: str, batch_id: int) -> None:
    """Write one batch of the archive. Rows are grouped by date, with as many tasks for a
    date as its volume needs."""
    with adaptive(rows):
        grouped = rows.hint("rebalance", "event_date")
        grouped.write.mode("overwrite").partitionBy("event_date").parquet(f"{archive}/_batch={batch_id}")


def start_folder_archive(spark: SparkSession, folder: str, job: str, period_s: int = 120, bounded: bool = False) -> StreamingQuery:
    """Archive the JSON files of a folder tree as ``start_archive`` does, every period those
    that have appeared. Each batch logs the paths that it found under ``job``, beside
    the archive and the checkpoint, and later batches leave them out. The names stay in tables, so
    the tree may hold any number of files. A batch cut short by a stop rewrites what it wrote."""
    def archive_new(batch: DataFrame, batch_id: int) -> None:
        if batch.isEmpty():
            return
        with adaptive(batch):
            session = batch.sparkSession
            new = list_tree(session, folder, f"{job}/listed/{batch_id}")
            if batch_id:
                seen = session.read.parquet(f"{job}/found").where(F.col("batch_id") < batch_id)
                new = new.join(seen, "path", "left_anti")
            write_batch_version(new, f"{job}/found", batch_id)
            files = read_files(session.read.schema(FOUND_DDL).parquet(f"{job}/found/batch_id={batch_id}"), folder)
            _store_archive(L.archive_rows(L.scan(files)), f"{job}/archive", batch_id)

    return _on_ticks(spark, archive_new, f"{job}/checkpoint", period_s, 1, bounded)


def start_archive(listing_stream: DataFrame, archive: str, checkpoint: str, bounded: bool = False) -> StreamingQuery:
    """Archive each landed JSON file once, content unchanged, partitioned by
    event_date (NULL dates in their own partition). A batch that is run again
    after a stop rewrites its own folder, so restarts neither skip nor repeat a file."""
    rows = L.archive_rows(L.scan(listing_stream))
    writer = rows.writeStream.option("checkpointLocation", checkpoint)
    return _go(writer.foreachBatch(lambda batch, batch_id: _store_archive(batch, archive, batch_id)), bounded)


def read_folder_archive(spark: SparkSession, archive: str, folder: str) -> DataFrame:
    """The archive of a landing folder, with paths relative to it and sizes in bytes."""
    relative = F.substr("path", F.lit(len(folder.rstrip("/")) + 2))
    return spark.read.schema(ARCHIVE_DDL).parquet(archive).select(
        relative.alias("relative_path"), "channel_id", "object_key", "event_date", "length", "value"
    )


def read_archive(spark: SparkSession, archive: str) -> DataFrame:
    return spark.read.schema(ARCHIVE_DDL).parquet(archive).select("path", "channel_id", "object_key", "event_date", "value")


def start_replay(listing_stream: DataFrame, readings: str, checkpoint: str, bounded: bool = False) -> StreamingQuery:
    """Append readings of newly landed files to a readings table, each file once."""
    rows = L.archive_rows(L.scan(listing_stream))
    writer = L.replay_readings(rows).writeStream.format("parquet").option("checkpointLocation", checkpoint)
    return _go(writer, bounded, readings)

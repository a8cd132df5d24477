"""Streaming jobs run as bounded runs over the tables: each call starts the job on
a fresh folder under ``spark.checkpoint.dir``, lets it drain its input
(``availableNow``), and returns the job's output table as a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from weatherwire.sources import tables
from weatherwire.spec import TOPIC_SCHEMA
from weatherwire.streaming import ingest as I
from weatherwire.streaming import state as ST
from weatherwire.streaming import transform as TR
from weatherwire.streaming import watch as W
from weatherwire.streaming.runs import new_job_dir, table_stream


def _topic(spark: SparkSession, tables_dir: str) -> DataFrame:
    return table_stream(spark, tables_dir, tables.SENSOR_TOPIC, TOPIC_SCHEMA)


def _schema_of(spark: SparkSession, tables_dir: str, name: str):
    return tables.load_table(spark, tables_dir, name).schema


def sensor_stream_transform(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The continuous transform, run over the whole raw topic into a file topic."""
    job = new_job_dir(spark, "sensor_stream_transform")
    TR.start_transform(_topic(spark, tables_dir), f"{job}/topic", f"{job}/checkpoint", bounded=True)
    return TR.read_transformed(spark, f"{job}/topic")


def sensor_stream_transform_keyed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The continuous transform with each message keyed by its channel."""
    job = new_job_dir(spark, "sensor_stream_transform_keyed")
    TR.start_transform(_topic(spark, tables_dir), f"{job}/topic", f"{job}/checkpoint", bounded=True, keyed=True)
    return TR.read_transformed(spark, f"{job}/topic", keyed=True)


def alerts_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Threshold alerts, each feed entry judged once on its first copy, also when the
    job is stopped and started again: the second run on the checkpoint adds nothing."""
    job = new_job_dir(spark, "alerts_stream")
    for _ in range(2):
        ST.start_alerts(_topic(spark, tables_dir), f"{job}/alerts", f"{job}/checkpoint", bounded=True)
    return ST.read_alerts(spark, f"{job}/alerts")


def stream_preview(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Console preview of each micro-batch; returns the rows that were shown."""
    job = new_job_dir(spark, "stream_preview")
    TR.start_preview(_topic(spark, tables_dir), f"{job}/checkpoint", f"{job}/preview", bounded=True)
    return spark.read.parquet(f"{job}/preview")


def windowed_sensor_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ten-minute window statistics per channel and sensor, no watermark."""
    job = new_job_dir(spark, "windowed_sensor_stream")
    ST.start_windowed(_topic(spark, tables_dir), f"{job}/table", f"{job}/checkpoint", bounded=True)
    return ST.read_windowed(spark, f"{job}/table")


def watermarked_window_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ten-minute window statistics finalized by a one-hour event-time watermark."""
    job = new_job_dir(spark, "watermarked_window_stream")
    ST.start_watermarked(_topic(spark, tables_dir), f"{job}/windows", f"{job}/checkpoint", bounded=True)
    return spark.read.parquet(f"{job}/windows")


def daily_extremes_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily temperature extremes per channel, upserted per micro-batch."""
    job = new_job_dir(spark, "daily_extremes_stream")
    ST.start_daily_extremes(_topic(spark, tables_dir), f"{job}/table", f"{job}/checkpoint", bounded=True)
    return ST.read_daily_extremes(spark, f"{job}/table")


def latest_state_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Latest finite value per channel and sensor, upserted per micro-batch."""
    job = new_job_dir(spark, "latest_state_stream")
    ST.start_latest_state(_topic(spark, tables_dir), f"{job}/table", f"{job}/checkpoint", bounded=True)
    return ST.read_latest_state(spark, f"{job}/table")


def entry_dedup_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each (channel_id, entry_id) once, however late its repeats arrive."""
    job = new_job_dir(spark, "entry_dedup_stream")
    ST.start_entry_dedup(_topic(spark, tables_dir), f"{job}/entries", f"{job}/checkpoint", bounded=True)
    return spark.read.parquet(f"{job}/entries").select("channel_id", "entry_id", "created_at")


def silence_alerts_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Silences of over a day as the running watch reports them, also when it is stopped and
    started again: the second run on the checkpoint adds nothing."""
    job = new_job_dir(spark, "silence_alerts_stream")
    for _ in range(2):
        W.start_silence_alerts(_topic(spark, tables_dir), job, f"{job}/checkpoint", bounded=True)
    return W.read_silence_alerts(spark, job)


def unpublished_fetches_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fetched records that reached the raw topic over ten minutes late or never, watched in
    two runs on one checkpoint."""
    job = new_job_dir(spark, "unpublished_fetches_stream")
    for _ in range(2):
        polls = table_stream(spark, tables_dir, tables.POLLS, _schema_of(spark, tables_dir, tables.POLLS))
        W.start_unpublished_watch(polls, _topic(spark, tables_dir), job, f"{job}/checkpoint", bounded=True)
    return W.read_unpublished(spark, job)


def activity_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sessions of channel activity (gaps up to thirty minutes), late rows merging."""
    job = new_job_dir(spark, "activity_sessions")
    ST.start_event_times(_topic(spark, tables_dir), f"{job}/times", f"{job}/checkpoint", bounded=True)
    return ST.read_sessions(spark, f"{job}/times", 1800)


def heavy_hitter_channels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keys sending at least one percent of all messages, with their counts."""
    job = new_job_dir(spark, "heavy_hitter_channels")
    ST.start_key_counts(_topic(spark, tables_dir), f"{job}/counts", f"{job}/checkpoint", bounded=True)
    return ST.read_heavy_hitters(spark, f"{job}/counts", 0.01)


def silver_readings_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed readings keyed by channel, entry and sensor, newest message winning."""
    job = new_job_dir(spark, "silver_readings_upsert")
    ST.start_silver(_topic(spark, tables_dir), f"{job}/silver", f"{job}/checkpoint", bounded=True)
    return ST.read_silver(spark, f"{job}/silver")


def ingest_fanout(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Polls to landing, raw topic, bronze and errors; returns the landed rows."""
    job = new_job_dir(spark, "ingest_fanout")
    polls = table_stream(spark, tables_dir, tables.POLLS, _schema_of(spark, tables_dir, tables.POLLS))
    I.start_fanout(polls, f"{job}/landing", f"{job}/topic", f"{job}/bronze", f"{job}/errors",
                   f"{job}/checkpoint", bounded=True)
    return I.read_landed(spark, f"{job}/landing")


def bronze_archive(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed JSON files archived unchanged, partitioned by event date."""
    job = new_job_dir(spark, "bronze_archive")
    listing = table_stream(spark, tables_dir, tables.LANDING_FILES,
                           _schema_of(spark, tables_dir, tables.LANDING_FILES))
    I.start_archive(listing, f"{job}/archive", f"{job}/checkpoint", bounded=True)
    return I.read_archive(spark, f"{job}/archive")


def landing_replay_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Readings backfilled from landed files, each file replayed once."""
    job = new_job_dir(spark, "landing_replay_readings")
    listing = table_stream(spark, tables_dir, tables.LANDING_FILES,
                           _schema_of(spark, tables_dir, tables.LANDING_FILES))
    I.start_replay(listing, f"{job}/readings", f"{job}/checkpoint", bounded=True)
    return spark.read.parquet(f"{job}/readings")

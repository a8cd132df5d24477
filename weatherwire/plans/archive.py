"""Jobs over the landing folders and the bronze archive (batch forms)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weatherwire.operators import landing as L
from weatherwire.operators import messages as M
from weatherwire.sources import tables
from weatherwire.sources.topic import read_topic
from weatherwire.streaming.ingest import publish_records
from weatherwire.streaming.runs import new_job_dir


def landing_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every landed file with channel, object name, text, times and event date."""
    return L.scan(tables.landing_files(spark, tables_dir))


def latest_object(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per channel folder, the most recently landed object (arrival, not event time)."""
    return L.latest_per_channel(L.scan(tables.landing_files(spark, tables_dir)))


def object_key_collisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Object names that several channels land under."""
    return L.key_collisions(L.scan(tables.landing_files(spark, tables_dir)))


def bronze_partition_inventory(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Files, bytes and channels per event-date partition of the archive."""
    s = L.archivable(L.scan(tables.landing_files(spark, tables_dir)))
    return L.partition_inventory(s)


def _topic_records(topic: DataFrame) -> DataFrame:
    msgs = M.keyed(M.decode_messages(topic))
    return msgs.where(F.col("created_at").isNotNull()).select("channel_id", "created_at", "partition", "offset")


def topic_landing_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Channel and event-time records present on only one of topic and landing."""
    landed = L.landed_records(L.scan(tables.landing_files(spark, tables_dir)))
    return L.reconcile(_topic_records(tables.sensor_topic(spark, tables_dir)), landed)


def topic_backfill(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed records that never reached the raw topic, published to it. The job runs
    twice; the second run sees the messages of the first and has nothing to add."""
    job = new_job_dir(spark, "topic_backfill")
    topic = tables.sensor_topic(spark, tables_dir)
    landed = L.landed_records(L.scan(tables.landing_files(spark, tables_dir)))
    for run in (1, 2):
        missing = L.missing_from_topic(_topic_records(topic), landed)
        publish_records(missing, f"{job}/topic/run={run}", f"{job}/published/run={run}")
        topic = topic.unionByName(read_topic(spark, f"{job}/topic"), allowMissingColumns=True)
    return spark.read.parquet(f"{job}/published").drop("run")


def landing_replay_readings_batch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Readings backfilled from every archivable landed file."""
    arch = L.archive_rows(L.scan(tables.landing_files(spark, tables_dir)))
    return L.replay_readings(arch)

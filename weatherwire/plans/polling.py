"""Jobs over the feed poll log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weatherwire.operators import polls as P
from weatherwire.sources import tables


def poll_outcome_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily fetch outcomes per channel: ok, no data, bad body, HTTP error, no response."""
    return P.outcome_daily(tables.polls(spark, tables_dir))


def repeated_poll_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How often polling refetches an entry it has, and how often the repeat differs."""
    return P.repeat_rate(P.kept_polls(tables.polls(spark, tables_dir)))


def poll_latency_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily nearest-rank latency percentiles and response rate."""
    return P.latency_daily(tables.polls(spark, tables_dir))


def poll_error_catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Failed fetches grouped by normalized error message."""
    return P.error_catalog(tables.polls(spark, tables_dir))


def bronze_last_write_wins(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What named-file storage holds: per channel and object key, the latest kept poll."""
    return P.last_write_wins(P.kept_polls(tables.polls(spark, tables_dir)))


def landing_overwrite_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed names written by several polls, and whether the payload changed."""
    return P.overwrites(P.kept_polls(tables.polls(spark, tables_dir)))


def landed_polls(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The rows ingestion lands from the poll log, one per kept poll."""
    kept = P.kept_polls(tables.polls(spark, tables_dir))
    return kept.select(
        "poll_id", "channel_id", "poll_seq", "object_key", F.col("body").alias("value"), "event_date"
    )

"""Named Parquet tables under one folder: ``<dir>/<name>.parquet``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

STATIONS = "stations"
SENSOR_TOPIC = "sensor_topic"
POLLS = "polls"
LANDING_FILES = "landing_files"


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def load_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one table; Catalyst prunes columns and pushes filters into the scan."""
    return spark.read.parquet(table_path(tables_dir, name))


def stations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The station registry: small and bounded by the number of stations, so it is
    read as is (its size stays visible to the planner)."""
    return spark.read.parquet(table_path(tables_dir, STATIONS))


def sensor_topic(spark: SparkSession, tables_dir: str) -> DataFrame:
    return load_table(spark, tables_dir, SENSOR_TOPIC)


def polls(spark: SparkSession, tables_dir: str) -> DataFrame:
    return load_table(spark, tables_dir, POLLS)


def landing_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    return load_table(spark, tables_dir, LANDING_FILES)

"""Jobs of the processing side: raw topic -> parsed messages -> typed readings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weatherwire.functions import to_float32
from weatherwire.operators import messages as M
from weatherwire.operators import readings as R
from weatherwire.operators import stations as S
from weatherwire.sources import tables
from weatherwire.spec import DEFAULT_SPEC, TOPIC_SCHEMA
from weatherwire.streaming import quality as Q
from weatherwire.streaming.runs import new_job_dir, run_bounded, table_stream


def payload_parse(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every raw message decoded and parsed into the eight declared feed fields."""
    return M.payload_parse(tables.sensor_topic(spark, tables_dir))


def readings_wide(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One typed row per raw message: local calendar columns and three measures."""
    msgs = M.decode_messages(tables.sensor_topic(spark, tables_dir))
    return R.readings_wide(msgs)


def readings_long(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One typed reading per raw message and sensor, on the Belem wall clock."""
    msgs = M.decode_messages(tables.sensor_topic(spark, tables_dir))
    return R.readings_long(msgs)


def topic_read(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The raw topic read as a stream from its earliest offset: each (topic, partition,
    offset) once, key and value decoded."""
    job = new_job_dir(spark, "topic_read")
    topic = table_stream(spark, tables_dir, tables.SENSOR_TOPIC, TOPIC_SCHEMA)
    writer = M.topic_messages(topic).writeStream.format("parquet").option("checkpointLocation", f"{job}/checkpoint")
    run_bounded(writer, path=f"{job}/messages")
    return spark.read.parquet(f"{job}/messages")


def readings_station_local(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Readings of every message on its own station's wall clock."""
    msgs = M.decode_messages(tables.sensor_topic(spark, tables_dir))
    zoned = S.with_zone(msgs, tables.stations(spark, tables_dir))
    wide = zoned.select(
        "channel_id", "partition", "offset", "zone", "event_time",
        S.local_wall(F.col("event_time"), F.col("zone")).alias("local_time"),
        *[to_float32(F.col(f)).alias(n) for f, n in DEFAULT_SPEC.sensors],
    )
    ids = ["channel_id", "partition", "offset", "zone", "event_time", "local_time"]
    return R.unpivot_sensors(wide, ids)


def readings_by_field_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every payload field unpivoted under the name the registry gives it."""
    msgs = M.keyed(M.decode_messages(tables.sensor_topic(spark, tables_dir)))
    fields = [f"field{i}" for i in range(1, 7)]
    long = msgs.select("channel_id", "partition", "offset", *fields).unpivot(
        ["channel_id", "partition", "offset"], fields, "field", "raw"
    )
    names = S.field_name_rows(tables.stations(spark, tables_dir))
    joined = long.join(names, ["channel_id", "field"], "inner")
    return joined.select(
        "channel_id", "partition", "offset", "field", "sensor",
        to_float32(F.col("raw")).alias("value"),
    )


def measure_validation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every reading with its validity status (missing, unparsable, not_finite,
    out_of_range, ok); those that aren't ok also go to a rejects table."""
    msgs = M.decode_messages(tables.sensor_topic(spark, tables_dir))
    return Q.write_rejects(msgs, f"{new_job_dir(spark, 'measure_validation')}/rejects").select(
        "partition", "offset", "Sensor", "raw_text", "Value", "status"
    )


def message_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw messages that cannot give a timed reading, each with its first reason.
    They are written to a quarantine table, and the other rows, unchanged, to a clean one."""
    job = new_job_dir(spark, "message_quarantine")
    Q.write_quarantine(tables.sensor_topic(spark, tables_dir), f"{job}/quarantine", f"{job}/clean")
    return spark.read.parquet(f"{job}/quarantine").select(
        "partition", "offset", "reason", "value_text"
    )


def entry_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One message per feed entry, the earliest arrival winning."""
    msgs = M.decode_messages(tables.sensor_topic(spark, tables_dir))
    return M.entry_dedup(msgs).select(
        "channel_id", "entry_id", "partition", "offset", "timestamp", "created_at",
        "deliveries",
    )


def station_registry_validation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Registry rows with unusable zones, coordinates, field mappings, names or URLs."""
    return S.registry_issues(tables.stations(spark, tables_dir))


__all__ = [
    "entry_dedup",
    "measure_validation",
    "message_quarantine",
    "payload_parse",
    "readings_by_field_names",
    "readings_long",
    "readings_station_local",
    "readings_wide",
    "station_registry_validation",
    "topic_read",
]

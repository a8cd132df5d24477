"""Jobs that combine topic, polls, landed files and the registry to watch over the stations."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weatherwire.operators import activity as A
from weatherwire.operators import landing as L
from weatherwire.operators import lookups as K
from weatherwire.operators import messages as M
from weatherwire.operators import outages as O
from weatherwire.operators import polls as P
from weatherwire.operators import readings as R
from weatherwire.operators import series as SE
from weatherwire.operators import stations as S
from weatherwire.operators import trends as T
from weatherwire.operators.geo import nearest
from weatherwire.plans.analytics import neighbor_deviation
from weatherwire.sources import tables
from weatherwire.spec import DEFAULT_SPEC
from weatherwire.streaming.runs import log_changes, new_job_dir, read_changes

DAY_S = 86_400


def _messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return M.decode_messages(tables.sensor_topic(spark, tables_dir))


def _plausible(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Readings of kept messages whose status is ok."""
    readings = SE.kept_readings(_messages(spark, tables_dir))
    return readings.where(R.validity_status(F.col("raw_text"), F.col("Value"), F.col("Sensor"), DEFAULT_SPEC.ranges) == "ok")


def _records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The parsed payloads of messages, polls and landed files with their channel and arrival."""
    topic = _messages(spark, tables_dir).withColumnsRenamed({"value_text": "text", "timestamp": "arrived_at"})
    polls = M.parse_payload_column(tables.polls(spark, tables_dir).select("channel_id", F.col("polled_at").alias("arrived_at"), F.col("body").alias("text")), "text")
    files = L.scan(tables.landing_files(spark, tables_dir)).select("channel_id", F.col("modification_time").alias("arrived_at"), F.col("value").alias("text"))
    columns = polls.columns
    parts = {"topic": topic, "polls": polls, "landing": M.parse_payload_column(files, "text")}
    found = [df.select(F.lit(name).alias("source"), *columns) for name, df in parts.items()]
    return found[0].unionByName(found[1]).unionByName(found[2]).where(F.col("channel_id").isNotNull())


def observation_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One history of all feed entries, each in its latest version, kept as a table. The
    second run finds nothing to change."""
    table = f"{new_job_dir(spark, 'observation_history')}/history"
    for run in range(2):
        log_changes(K.entry_history(_records(spark, tables_dir), ["topic", "polls", "landing"]), table, run, ["channel_id", "entry_id"])
    return read_changes(spark, table, ["channel_id", "entry_id"])


def keyless_message_channels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stations behind messages without a key, by records with the same payload."""
    topic = M.decode_messages(tables.sensor_topic(spark, tables_dir).where(F.col("key").isNull()))
    return K.senders(M.distinct_messages(topic.where(F.col("entry_id").isNotNull())).drop("channel_id"), _records(spark, tables_dir))


def last_known_at_poll(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What the topic knew of a station at each poll, and how old that was."""
    return K.last_known(P.unique_polls(tables.polls(spark, tables_dir)), M.timed(_messages(spark, tables_dir)))


def poll_interval_plan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each station, what polling at different intervals would catch, and the one to choose."""
    return A.interval_plan(M.timed(_messages(spark, tables_dir)))


def shared_outages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Times of over a day without messages that a station shares with its neighbours."""
    gaps = A.reporting_gaps(M.timed(_messages(spark, tables_dir)), DAY_S)
    outages = gaps.select("channel_id", F.col("gap_start").alias("start"), F.col("gap_end").alias("end"))
    return O.shared_outages(outages, nearest(tables.stations(spark, tables_dir), 3))


def heat_dry_silence(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stations that fell silent for over a day after heat and then dry air."""
    timed = M.timed(_messages(spark, tables_dir))
    last = timed.groupBy("channel_id").agg(F.max("event_time").alias("last_event"))
    return O.heat_then_dry(O.silences(A.reporting_gaps(timed, DAY_S), last, DAY_S), _plausible(spark, tables_dir))


def sensor_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Thermometers that drift away from their neighbours."""
    return T.drift(neighbor_deviation(spark, tables_dir))


def temperature_cycles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The mean temperature of each station and its daily and yearly cycle."""
    temperatures = _plausible(spark, tables_dir).where(F.col("Sensor") == "Temperature")
    return T.cycles(S.with_zone(temperatures, tables.stations(spark, tables_dir)))

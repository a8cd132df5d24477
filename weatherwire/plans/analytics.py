"""Jobs that turn kept readings into statistics, series features and models."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weatherwire.functions import to_float32
from weatherwire.operators import geo as G
from weatherwire.operators import messages as M
from weatherwire.operators import models as MD
from weatherwire.operators import readings as R
from weatherwire.operators import segments as SG
from weatherwire.operators import series as SE
from weatherwire.operators import stations as S
from weatherwire.operators import stats as ST
from weatherwire.sources import tables
from weatherwire.spec import DEFAULT_SPEC, TOPIC_SCHEMA
from weatherwire.streaming.runs import new_job_dir, table_stream
from weatherwire.streaming.state import read_entry_alerts, start_entry_alerts


def _messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return M.decode_messages(tables.sensor_topic(spark, tables_dir))


def _elements(spark: SparkSession, tables_dir: str) -> DataFrame:
    return SE.series_elements(_messages(spark, tables_dir))


def _hourly(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ST.hourly_stats(SE.kept_readings(_messages(spark, tables_dir)))


def _hourly_temperature(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _hourly(spark, tables_dir).where(F.col("Sensor") == "Temperature").select(
        "channel_id", "hour", "mean_value"
    )


def _zones(spark: SparkSession, tables_dir: str) -> DataFrame:
    return S.station_zones(tables.stations(spark, tables_dir)).select("channel_id", "zone")


def hourly_sensor_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hourly count, min, max and mean per channel and sensor over kept entries."""
    return _hourly(spark, tables_dir)


def _daily_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Kept messages with a readable time, their measures and their station's zone."""
    kept = M.entry_dedup(_messages(spark, tables_dir), carry=DEFAULT_SPEC.sensor_fields)
    kept = kept.where(F.col("event_time").isNotNull()).select(
        "channel_id", "event_time", "timestamp",
        *[to_float32(F.col(f)).alias(n) for f, n in DEFAULT_SPEC.sensors],
    )
    return S.with_zone(kept, tables.stations(spark, tables_dir))


def daily_station_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily temperature range/mean, humidity and pressure means on local calendars."""
    return ST.daily_summary(_daily_messages(spark, tables_dir))


def daily_summary_restatements(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily summaries that late messages changed after their day was closed."""
    return ST.daily_restatements(_daily_messages(spark, tables_dir))


def top_hot_stations_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten hottest channels of each local day by maximum temperature."""
    d = daily_station_summary(spark, tables_dir).where(F.col("t_max").isNotNull())
    top = ST.top_per_group(d, "local_date", "t_max", "channel_id", 10)
    return top.select("local_date", F.col("rank").cast("int").alias("rank"), "channel_id", "t_max")


def sensor_deltas(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Change of each sensor since its previous reading, in event-time order."""
    return SE.sensor_deltas(_elements(spark, tables_dir))


def series_segments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each sensor series as straight lines within a fixed error of every reading, for
    charts and archives of long histories."""
    return SG.segments(_elements(spark, tables_dir))


def rolling_mean_smoothing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Moving average of each reading and its five predecessors."""
    return SE.rolling_mean(_elements(spark, tables_dir), 5)


def stuck_sensor_runs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Runs of ten or more identical consecutive readings."""
    return SE.stuck_runs(_elements(spark, tables_dir), 10)


def spike_detection(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Readings far from the median of their five neighbours on each side."""
    return SE.spikes(_elements(spark, tables_dir))


def regular_grid_resample(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each series on a ten-minute grid, last value carried for at most an hour."""
    return SE.regular_grid(_elements(spark, tables_dir), 600, 3600)


def gap_interpolation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Missing or unusable readings filled linearly between good neighbours."""
    return SE.interpolate_gaps(SE.kept_readings(_messages(spark, tables_dir)), 3600)


def hourly_climatology(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean and spread of each sensor by local hour of day."""
    e = _elements(spark, tables_dir)
    zoned = S.with_zone(e, tables.stations(spark, tables_dir))
    return ST.climatology(zoned)


def temperature_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Temperature distribution per channel in one-degree bins."""
    e = _elements(spark, tables_dir).where(F.col("Sensor") == "Temperature")
    return ST.histogram(e, 1.0)


def approx_sensor_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate median and 95th percentile per series within 1% rank error."""
    return ST.approx_quantiles(_elements(spark, tables_dir))


def exact_sensor_median(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact median per series."""
    return ST.exact_median(_elements(spark, tables_dir))


def threshold_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Low humidity and high/low temperature alerts by the earliest copy of each feed entry,
    as the continuous job publishes them to its alerts topic."""
    job = new_job_dir(spark, "threshold_alerts")
    topic = table_stream(spark, tables_dir, tables.SENSOR_TOPIC, TOPIC_SCHEMA)
    start_entry_alerts(topic, f"{job}/alerts", f"{job}/checkpoint", bounded=True)
    return read_entry_alerts(spark, f"{job}/alerts")


def alert_incidents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dry, hot and cold spells: when each opened, lasted and cleared, with its extreme."""
    r = SE.kept_readings(_messages(spark, tables_dir))
    status = R.validity_status(F.col("raw_text"), F.col("Value"), F.col("Sensor"), DEFAULT_SPEC.ranges)
    ok = r.where(status == "ok").withColumn("alert", R.alert_column(F.col("Sensor"), F.col("Value")))
    return SE.alert_incidents(ok.drop("raw_text"))


def nearest_stations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each station's three nearest other stations by great-circle distance."""
    return G.nearest(tables.stations(spark, tables_dir), 3)


def neighbor_deviation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hourly temperature against the mean of the nearest neighbours."""
    nb = G.nearest(tables.stations(spark, tables_dir), 3)
    return G.neighbor_deviation(_hourly_temperature(spark, tables_dir), nb)


def cross_station_temperature_correlation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pearson correlation of hourly temperature for station pairs with 24+ common hours."""
    return MD.pairwise_correlation(_hourly_temperature(spark, tables_dir), 24)


def station_profile_clustering(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Five k-means clusters of stations by diurnal temperature profile."""
    clim = hourly_climatology(spark, tables_dir).where(F.col("Sensor") == "Temperature")
    return MD.cluster_profiles(clim, 5)


def temperature_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Next-hour mean temperature forecasts over the last fourteen days."""
    return MD.forecast_next_hour(_hourly_temperature(spark, tables_dir), _zones(spark, tables_dir))


def silent_station_estimates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hourly temperatures of the last fourteen days, each station estimated as if it were silent."""
    return MD.silent_estimates(_hourly_temperature(spark, tables_dir))


def reading_anomaly_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every series reading scored against its station's hour-of-day profile."""
    e = _elements(spark, tables_dir)
    zoned = S.with_zone(e, tables.stations(spark, tables_dir))
    return MD.anomaly_scores(zoned)


def latest_reading_per_sensor(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each channel's latest finite value of each sensor by event time (ties: later
    arrival, then partition, then offset)."""
    from weatherwire.functions import is_finite
    from weatherwire.operators.readings import sensor_values

    msgs = M.timed(_messages(spark, tables_dir))
    v = sensor_values(msgs, DEFAULT_SPEC, keep=["channel_id", "event_time", "timestamp", "partition", "offset"])
    v = v.where(is_finite(F.col("Value")))
    best = F.max(F.struct("event_time", "timestamp", "partition", "offset", "Value"))
    return v.groupBy("channel_id", "Sensor").agg(best.alias("_b")).select(
        "channel_id", "Sensor", "_b.event_time", "_b.Value"
    )


# Pressure ranges (inclusive) of readings sent in millibars and in pascals.
MBAR_RANGE = (800.0, 1100.0)
PA_RANGE = (80_000.0, 110_000.0)


def pressure_unit_suspects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Channels whose pressure readings look like pascals rather than millibars:
    per channel, finite pressure readings of kept entries, how many fall in the
    millibar range and in the pascal range, and the pascal share."""
    e = _elements(spark, tables_dir).where(F.col("Sensor") == "Pressure")
    agg = e.groupBy("channel_id").agg(
        F.count(F.lit(1)).alias("readings"),
        F.count_if(F.col("Value").between(*MBAR_RANGE)).alias("in_mbar_range"),
        F.count_if(F.col("Value").between(*PA_RANGE)).alias("in_pa_range"),
    )
    return agg.withColumn("pa_share", F.col("in_pa_range") / F.col("readings")).where(
        F.col("in_pa_range") > 0
    )


def sensor_availability_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per channel, UTC event date and sensor: kept messages with a readable event
    time, how many carried a finite value, and that share."""
    from weatherwire.functions import is_finite, utc_date

    r = SE.kept_readings(_messages(spark, tables_dir))
    agg = r.groupBy("channel_id", utc_date(F.col("event_time")).alias("event_date"), "Sensor").agg(
        F.count(F.lit(1)).alias("messages"),
        F.count_if(is_finite(F.col("Value"))).alias("finite"),
    )
    return agg.withColumn("availability", F.col("finite") / F.col("messages"))

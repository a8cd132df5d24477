"""Typed readings: calendar columns on a wall clock, float measures, unpivot."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from weatherwire.functions import calendar_columns, is_finite, to_float32, wall_clock
from weatherwire.spec import DEFAULT_SPEC, FeedSpec

CALENDAR = ["Year", "Month", "Day", "Time"]


def readings_wide(
    messages: DataFrame, spec: FeedSpec = DEFAULT_SPEC, keep: list[str] = ()
) -> DataFrame:
    """One row per message: ``keep`` columns, Year/Month/Day/Time on the spec's wall
    clock (NULL when the event time is unreadable) and one FLOAT column per sensor."""
    local = wall_clock(F.col("event_time"), spec.zone)
    cal = calendar_columns(local, spec.clock_pattern)
    return messages.select(
        *keep,
        *[cal[c].alias(c) for c in CALENDAR],
        *[to_float32(F.col(f)).alias(name) for f, name in spec.sensors],
    )


def unpivot_sensors(
    wide: DataFrame, ids: list[str], spec: FeedSpec = DEFAULT_SPEC
) -> DataFrame:
    """Wide sensor columns -> (Sensor, Value) rows, NULL values kept. One Expand, no
    shuffle."""
    return wide.unpivot(ids, spec.sensor_names, "Sensor", "Value")


def readings_long(
    messages: DataFrame, spec: FeedSpec = DEFAULT_SPEC, keep: list[str] = ()
) -> DataFrame:
    """Exactly len(spec.sensors) rows per message: ``keep``, calendar columns, Sensor,
    Value."""
    wide = readings_wide(messages, spec, list(keep))
    return unpivot_sensors(wide, [*keep, *CALENDAR], spec)


def sensor_values(
    messages: DataFrame, spec: FeedSpec = DEFAULT_SPEC, keep: list[str] = ()
) -> DataFrame:
    """One row per message and sensor: ``keep``, Sensor, raw_text (the payload field
    behind it) and Value (its FLOAT cast)."""
    pairs = messages.select(
        *keep,
        *[
            F.struct(F.col(f).alias("raw_text"), to_float32(F.col(f)).alias("Value")).alias(name)
            for f, name in spec.sensors
        ],
    )
    long = pairs.unpivot(list(keep), spec.sensor_names, "Sensor", "_rv")
    return long.select(*keep, "Sensor", "_rv.raw_text", "_rv.Value")


def finite_values(values: DataFrame) -> DataFrame:
    """Only rows whose Value is a finite number."""
    return values.where(is_finite(F.col("Value")))


def validity_status(raw_text: Column, value: Column, sensor: Column, ranges: dict) -> Column:
    """missing / unparsable / not_finite / out_of_range / ok, first that applies."""
    in_range = F.lit(False)
    for name, (lo, hi) in ranges.items():
        in_range = in_range | ((sensor == name) & value.between(float(lo), float(hi)))
    return (
        F.when(raw_text.isNull(), F.lit("missing"))
        .when(value.isNull(), F.lit("unparsable"))
        .when(~is_finite(value), F.lit("not_finite"))
        .when(~in_range, F.lit("out_of_range"))
        .otherwise(F.lit("ok"))
    )


def measure_validation(
    messages: DataFrame, spec: FeedSpec = DEFAULT_SPEC, keep: list[str] = ("partition", "offset")
) -> DataFrame:
    """Every reading with its validity status."""
    v = sensor_values(messages, spec, list(keep))
    status = validity_status(F.col("raw_text"), F.col("Value"), F.col("Sensor"), spec.ranges)
    return v.withColumn("status", status)


# Alert rules: (sensor, comparison, threshold, alert name).
DEFAULT_ALERT_RULES = (
    ("Humidity", "<", 30.0, "low_humidity"),
    ("Temperature", ">", 35.0, "high_temperature"),
    ("Temperature", "<", 15.0, "low_temperature"),
)


def message_alerts(spec: FeedSpec = DEFAULT_SPEC) -> Column:
    """The alerts of a parsed message as an array of (Sensor, Value, alert), from plausible
    measures only. Empty without a readable event time."""
    found = []
    for field, name in spec.sensors:
        value, sensor = to_float32(F.col(field)), F.lit(name)
        alert = F.when(validity_status(F.col(field), value, sensor, spec.ranges) == "ok", alert_column(sensor, value))
        found.append(F.when(F.col("event_time").isNotNull() & alert.isNotNull(), F.struct(sensor.alias("Sensor"), value.alias("Value"), alert.alias("alert"))))
    return F.array_compact(F.array(*found))


def alert_column(sensor: Column, value: Column, rules=DEFAULT_ALERT_RULES) -> Column:
    """Name of the first alert rule the reading meets, else NULL."""
    out = None
    for name, op, threshold, alert in rules:
        hit = (sensor == name) & (value < threshold if op == "<" else value > threshold)
        out = F.when(hit, F.lit(alert)) if out is None else out.when(hit, F.lit(alert))
    return out

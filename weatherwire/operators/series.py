"""Per-sensor time series of each channel: ordered operations without hot tasks.

A series element is one finite reading of a kept (deduplicated) feed entry with a
readable event time. Series are ordered by (event_time, entry_id). Operators that look
at neighbours cut a series into parts of equal size (see ``scan``), so a busy channel
spreads over many tasks, even if it sent most of its readings on one day.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from weatherwire.functions import is_finite, seconds_between
from weatherwire.operators.messages import entry_dedup
from weatherwire.operators.readings import finite_values, sensor_values
from weatherwire.operators.scan import PART, cut, equal_runs, with_neighbors
from weatherwire.spec import DEFAULT_SPEC, FeedSpec

SERIES = ["channel_id", "Sensor"]
ORDER = ["event_time", "entry_id"]


def kept_readings(messages: DataFrame, spec: FeedSpec = DEFAULT_SPEC) -> DataFrame:
    """Readings (channel_id, Sensor, entry_id, event_time, raw_text, Value) of the
    messages entry_dedup keeps whose event time is readable; Values may be NULL."""
    kept = entry_dedup(messages, spec, carry=spec.sensor_fields)
    timed = kept.where(F.col("event_time").isNotNull())
    return sensor_values(timed, spec, keep=["channel_id", spec.id_field, "event_time"])


def series_elements(messages: DataFrame, spec: FeedSpec = DEFAULT_SPEC) -> DataFrame:
    """Finite kept readings: (channel_id, Sensor, entry_id, event_time, Value)."""
    return finite_values(kept_readings(messages, spec)).select(
        "channel_id", "Sensor", spec.id_field, "event_time", "Value"
    )


def sensor_deltas(elements: DataFrame) -> DataFrame:
    """Each element with the previous element's value, the change and the seconds
    since it."""
    n = with_neighbors(cut(elements, SERIES, ORDER), SERIES, PART, ORDER, ["event_time", "Value"], before=1)
    prev = F.try_element_at(F.col("_before"), F.lit(-1))
    return n.select(
        "channel_id", "Sensor", "entry_id", "event_time", "Value",
        prev["Value"].alias("prev_value"),
        (F.col("Value").cast("double") - prev["Value"].cast("double")).alias("delta"),
        seconds_between(F.col("event_time"), prev["event_time"]).alias("dt_s"),
    )


def rolling_mean(elements: DataFrame, preceding: int = 5) -> DataFrame:
    """Mean of each element and up to ``preceding`` earlier elements (count-based,
    gaps in time do not reset it)."""
    n = with_neighbors(cut(elements, SERIES, ORDER), SERIES, PART, ORDER, ["Value"], before=preceding)
    total = F.aggregate(
        F.col("_before"), F.col("Value").cast("double"), lambda acc, x: acc + x["Value"].cast("double")
    )
    size = F.size("_before") + F.lit(1)
    return n.select(
        "channel_id", "Sensor", "entry_id", "event_time",
        size.cast("int").alias("window_n"),
        (total / size).alias("smoothed"),
    )


def stuck_runs(elements: DataFrame, min_length: int = 10) -> DataFrame:
    """Maximal runs of consecutive equal values at least ``min_length`` long."""
    runs = equal_runs(cut(elements, SERIES, ORDER), SERIES, PART, ORDER, "Value", "Value")
    return runs.where(F.col("length") >= min_length).select(
        *SERIES, F.col("first.event_time").alias("run_start"), F.col("last.event_time").alias("run_end"),
        F.col("length").alias("run_length"), "Value",
    )


def alert_incidents(readings: DataFrame) -> DataFrame:
    """Spells of an alert: maximal runs of consecutive ``readings`` (series columns,
    entry_id, event_time, Value, and ``alert``, NULL for none) with the same alert. An
    incident clears at the next reading without it and is open while there is none."""
    runs = equal_runs(cut(readings, SERIES, ORDER), SERIES, PART, ORDER, "alert", "Value")
    return runs.where(F.col("alert").isNotNull()).select(
        "channel_id", "alert",
        F.col("first.entry_id").alias("first_entry_id"),
        F.col("first.event_time").alias("opened_at"),
        F.col("last.event_time").alias("last_alert_at"),
        F.col("next.event_time").alias("cleared_at"),
        F.col("length").alias("readings"),
        F.when(F.col("alert").startswith("low"), F.col("low")).otherwise(F.col("high")).alias("extreme"),
    )


# Spike thresholds per sensor: |value - neighbour median| above this is a spike.
DEFAULT_SPIKE_THRESHOLDS = {"Temperature": 8.0, "Humidity": 25.0, "Pressure": 15.0}


def spikes(
    elements: DataFrame,
    thresholds: dict | None = None,
    half_window: int = 5,
    min_neighbors: int = 4,
) -> DataFrame:
    """Elements far from the median of up to ``half_window`` neighbours on each side."""
    thresholds = thresholds or DEFAULT_SPIKE_THRESHOLDS
    n = with_neighbors(
        cut(elements, SERIES, ORDER), SERIES, PART, ORDER, ["Value"], before=half_window, after=half_window
    )
    vals = F.array_sort(
        F.transform(F.concat("_before", "_after"), lambda x: x["Value"].cast("double"))
    )
    k = F.size(vals)
    mid_hi = F.element_at(vals, (k / 2).cast("int") + 1)
    mid_lo = F.element_at(vals, ((k + 1) / 2).cast("int"))
    median = F.when(k % 2 == 1, mid_lo).otherwise((mid_lo + mid_hi) / 2.0)
    limit = None
    for sensor, t in thresholds.items():
        cond = F.col("Sensor") == sensor
        limit = F.when(cond, F.lit(float(t))) if limit is None else limit.when(cond, F.lit(float(t)))
    scored = n.select(
        "channel_id", "Sensor", "entry_id", "event_time", "Value",
        k.alias("_k"), median.alias("neighbour_median"),
    ).withColumn("deviation", F.col("Value").cast("double") - F.col("neighbour_median"))
    return scored.where(
        (F.col("_k") >= min_neighbors) & (F.abs("deviation") > limit)
    ).drop("_k")


def regular_grid(elements: DataFrame, step_s: int = 600, max_age_s: int = 3600) -> DataFrame:
    """Each series on a grid of ``step_s`` seconds aligned to UTC hours, from the first
    element's grid point to the last one's, carrying the latest element at or before
    each point forward for at most ``max_age_s`` seconds.

    Only the last element between two grid points can be carried, so elements are first
    reduced to one a step, before any shuffle by series. A series then has a row a step at
    most, whatever it sends, so one window holds it. Each row stands for the grid points up
    to the next one. The points can be far more than the elements, so they are made last,
    after every shuffle."""
    assert 86400 % step_s == 0
    step, day = F.lit(step_s * 1_000_000).cast("long"), F.lit(86_400_000_000)
    down, up = (lambda us: us - F.pmod(us, step)), (lambda us: us + F.pmod(-us, step))
    at = F.unix_micros("event_time")
    newest = F.max(F.struct("event_time", "entry_id", "Value"))
    e = elements.groupBy(*SERIES, up(at).alias("_step")).agg(newest.alias("_e"), F.min(at).alias("_first"))

    along = Window.partitionBy(*SERIES).orderBy("_first")
    opens, following = F.lag("_first").over(along).isNull(), F.lead("_first").over(along)
    spans = e.select(*SERIES, "_first", "_e.event_time", "_e.Value").select(
        *SERIES, "event_time", "Value",
        F.when(opens, down(F.col("_first"))).otherwise(up(at)).alias("_from"),
        F.coalesce(up(following) - step, down(at)).alias("_to"),
    ).where(F.col("_from") <= F.col("_to"))

    # A silence may last for years, so a list holds only its days or the points of one day.
    midnight = lambda us: us - F.pmod(us, day)
    days = spans.select("*", F.explode(F.sequence(midnight(F.col("_from")), midnight(F.col("_to")), day)).alias("_day"))
    points = F.sequence(F.greatest("_from", "_day"), F.least("_to", F.col("_day") + day - step), step)
    grid = days.select(*SERIES, "event_time", "Value", F.explode(points).alias("_us")).withColumn("t", F.timestamp_micros("_us"))
    fresh = seconds_between(F.col("t"), F.col("event_time")).between(0, max_age_s)
    return grid.select(
        *SERIES, "t", F.when(fresh, F.col("event_time")).alias("source_time"), F.when(fresh, F.col("Value")).alias("value")
    )


def interpolate_gaps(readings: DataFrame, max_gap_s: int = 3600) -> DataFrame:
    """Linear interpolation for readings whose Value is NULL or not finite, between the
    nearest finite ones of the series strictly before and after, each at most
    ``max_gap_s`` away."""
    good = F.when(is_finite(F.col("Value")), F.struct("event_time", "entry_id", "Value"))
    rows = readings.select(*SERIES, "entry_id", "event_time", F.unix_micros("event_time").alias("_us"), good.alias("_el"))
    rows = cut(rows, SERIES, ["_us"])  # equal times share a part, so other parts lie strictly before or after
    part = Window.partitionBy(*SERIES, PART)
    before = part.orderBy("_us").rangeBetween(Window.unboundedPreceding, -1)
    after = part.orderBy(F.col("_us").desc()).rangeBetween(Window.unboundedPreceding, -1)
    scanned = rows.withColumn("_prev", F.max("_el").over(before)).withColumn(
        "_next", F.min("_el").over(after)
    ).where(F.col("_el").isNull())
    parts = Window.partitionBy(*SERIES).orderBy(PART)
    carried = rows.groupBy(*SERIES, PART).agg(F.max("_el").alias("_hi"), F.min("_el").alias("_lo")).select(
        *SERIES, PART,
        F.max("_hi").over(parts.rowsBetween(Window.unboundedPreceding, -1)).alias("_pd"),
        F.min("_lo").over(parts.rowsBetween(1, Window.unboundedFollowing)).alias("_nd"),
    )
    j = scanned.join(carried, [*SERIES, PART], "left")
    p = F.coalesce("_prev", "_pd")
    nx = F.coalesce("_next", "_nd")
    t = F.unix_micros("event_time").cast("double")
    tp = F.unix_micros(p["event_time"]).cast("double")
    tn = F.unix_micros(nx["event_time"]).cast("double")
    vp = p["Value"].cast("double")
    vn = nx["Value"].cast("double")
    ok = (
        p.isNotNull() & nx.isNotNull()
        & (seconds_between(F.col("event_time"), p["event_time"]) <= max_gap_s)
        & (seconds_between(nx["event_time"], F.col("event_time")) <= max_gap_s)
    )
    filled = F.when(ok, vp + (vn - vp) * (t - tp) / (tn - tp))
    return j.select(*SERIES, "entry_id", "event_time", filled.alias("filled"))

"""Aggregate statistics of readings: hourly and daily summaries, profiles,
distributions, quantiles, distinct counts and samples. All are mergeable
aggregations (partial aggregation before the shuffle), so a busy channel is
combined map-side instead of landing whole in one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from weatherwire.functions import is_finite, utc_date, utc_hour
from weatherwire.operators.stations import local_wall


def hourly_stats(readings: DataFrame) -> DataFrame:
    """(channel_id, Sensor, UTC hour): n, min, max and mean of the finite values."""
    finite = readings.where(is_finite(F.col("Value")))
    return finite.groupBy("channel_id", "Sensor", utc_hour(F.col("event_time")).alias("hour")).agg(
        F.count(F.lit(1)).alias("n"),
        F.min("Value").alias("min_value"),
        F.max("Value").alias("max_value"),
        F.avg(F.col("Value").cast("double")).alias("mean_value"),
    )


def daily_summary(kept_zoned: DataFrame) -> DataFrame:
    """Per channel and local date (in the row's ``zone``): kept messages and the
    temperature range/mean, humidity and pressure means over finite values."""
    local_date = F.to_date(local_wall(F.col("event_time"), F.col("zone")))
    return kept_zoned.groupBy("channel_id", local_date.alias("local_date")).agg(
        F.count(F.lit(1)).alias("messages"), *[f.alias(name) for name, f in _day_figures(F.lit(True))]
    )


def _day_figures(counted: Column) -> list[tuple[str, Column]]:
    """Named figures of a day over the ``counted`` messages with a finite value."""
    def fin(c):
        return F.when(counted & is_finite(F.col(c)), F.col(c))

    return [
        ("t_min", F.min(fin("Temperature"))),
        ("t_max", F.max(fin("Temperature"))),
        ("t_mean", F.avg(fin("Temperature").cast("double"))),
        ("h_mean", F.avg(fin("Humidity").cast("double"))),
        ("p_mean", F.avg(fin("Pressure").cast("double"))),
    ]


def daily_restatements(kept_zoned: DataFrame, grace_s: int = 3600) -> DataFrame:
    """Days of ``daily_summary`` that got messages after they were closed, ``grace_s``
    seconds after the station's local midnight: each figure as it stood then
    (``_closed``) and over all messages (``_final``). ``timestamp`` is the arrival."""
    days = kept_zoned.withColumn("local_date", F.to_date(local_wall(F.col("event_time"), F.col("zone"))))
    midnight = F.timestamp_seconds((F.unix_date("local_date") + 1).cast("bigint") * 86400)
    closing = F.unix_micros(F.to_utc_timestamp(midnight, F.col("zone"))) + grace_s * 1_000_000
    on_time = F.unix_micros("timestamp") <= closing
    figures = [
        column
        for (name, closed), (_, final) in zip(_day_figures(F.col("_on_time")), _day_figures(F.lit(True)))
        for column in (closed.alias(f"{name}_closed"), final.alias(f"{name}_final"))
    ]
    return days.withColumn("_on_time", on_time).groupBy("channel_id", "local_date").agg(
        F.count_if("_on_time").alias("messages_closed"), F.count(F.lit(1)).alias("messages_final"), *figures
    ).where("messages_closed < messages_final")


def top_per_group(df: DataFrame, group: str, value: str, tiebreak: str, k: int) -> DataFrame:
    """Ranks 1..k per ``group`` by ``value`` descending, ``tiebreak`` ascending."""
    w = Window.partitionBy(group).orderBy(F.col(value).desc(), F.col(tiebreak).asc())
    return df.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)


def climatology(elements_zoned: DataFrame) -> DataFrame:
    """Per channel, Sensor and local hour of day: n, mean and sample stddev."""
    hour = F.hour(local_wall(F.col("event_time"), F.col("zone")))
    v = F.col("Value").cast("double")
    return elements_zoned.groupBy("channel_id", "Sensor", hour.alias("local_hour")).agg(
        F.count(F.lit(1)).alias("n"),
        F.avg(v).alias("mean_value"),
        F.stddev_samp(v).alias("stddev"),
    )


def histogram(values: DataFrame, width: float = 1.0) -> DataFrame:
    """Counts per channel and bin = floor(Value / width)."""
    b = F.floor(F.col("Value") / F.lit(width)).cast("bigint")
    return values.groupBy("channel_id", b.alias("bin")).agg(F.count(F.lit(1)).alias("n"))


def approx_quantiles(elements: DataFrame, probs=(0.5, 0.95), accuracy: int = 10_000) -> DataFrame:
    """n and approximate quantiles per series; rank error at most 1/accuracy of n.
    The sketch merges across partitions, so no group is gathered in one place."""
    q = F.percentile_approx("Value", list(probs), accuracy)
    out = elements.groupBy("channel_id", "Sensor").agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
    names = [f"p{int(round(p * 100))}" for p in probs]
    return out.select("channel_id", "Sensor", "n", *[F.col("_q")[i].alias(n) for i, n in enumerate(names)])


def exact_median(elements: DataFrame) -> DataFrame:
    """Exact median per series (mean of the two middle values for even n). The
    aggregate keeps one counter per distinct value, merged across partitions, so
    its memory follows the value resolution, not the row count."""
    return elements.groupBy("channel_id", "Sensor").agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile(F.col("Value").cast("double"), 0.5).alias("median"),
    )


def approx_distinct_daily(keyed_entries: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per UTC event date, the approximate number of distinct (channel_id, entry_id)."""
    return keyed_entries.groupBy(utc_date(F.col("event_time")).alias("event_date")).agg(
        F.approx_count_distinct(F.struct("channel_id", "entry_id"), rsd).alias("approx_entries")
    )


def seeded_sample(df: DataFrame, fraction: float, seed: int, cols: list[str]) -> DataFrame:
    """Bernoulli draw per row decided by a seeded hash of ``cols``: the same seed gives
    the same rows, independent of partitioning or order."""
    h = F.xxhash64(F.lit(seed), *[F.col(c) for c in cols])
    u = F.pmod(h, F.lit(1 << 53)).cast("double") / float(1 << 53)
    return df.where(u < F.lit(fraction))

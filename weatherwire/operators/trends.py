"""Slow changes of a station: thermometers that drift, and the cycles of its climate."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations_with_replacement

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from weatherwire.operators.stations import local_wall


def drift(deviations: DataFrame, least_hours: int = 10, limit: float = 3.0, slack: float = 0.5, threshold: float = 8.0) -> DataFrame:
    """CUSUM alarms, up and down, over each channel's hourly ``deviation`` from its neighbours.

    Differences from the channel's median, limited to ±``limit`` and less ``slack``, are added
    up; a negative sum starts again at 0. That sum is the prefix sum above its running
    minimum. A channel has a row an hour at most, whatever it sends, so one window
    holds it, and all steps share one shuffle by channel."""
    series = Window.partitionBy("channel_id")
    known = deviations.where(F.col("channel_id").isNotNull()).select(
        "channel_id", "hour", "deviation", F.count("*").over(series).alias("hours"), F.median("deviation").over(series).alias("_median")
    ).where(F.col("hours") >= least_hours)
    off = F.greatest(F.lit(-limit), F.least(F.lit(limit), F.col("deviation") - F.col("_median")))
    toward = lambda name, step: F.struct(F.lit(name).alias("direction"), (step - slack).alias("_step"))
    steps = known.select("channel_id", "hour", "hours", F.inline(F.array(toward("up", off), toward("down", -off))))

    along = Window.partitionBy("channel_id", "direction").orderBy("hour")
    sums = steps.withColumn("_prefix", F.sum("_step").over(along))
    sums = sums.withColumn("_sum", F.col("_prefix") - F.least(F.lit(0.0), F.min("_prefix").over(along)))
    lifted = (F.col("_sum") > 0) & (F.lag("_sum", 1, 0.0).over(along) <= 0)
    sums = sums.withColumn("_since", F.last(F.when(lifted, F.col("hour")), ignorenulls=True).over(along))
    alarm = F.min(F.when(F.col("_sum") > threshold, F.struct("hour", "_since")))
    return sums.groupBy("channel_id", "direction", "hours").agg(F.max("_sum").alias("peak"), alarm.alias("_alarm")).select(
        "channel_id", "direction", "hours", "peak", F.col("_alarm.hour").alias("alarm_at"), F.col("_alarm._since").alias("drift_since")
    )


YEAR_DAYS = 365.2425


def _wave(days: Column, period: float) -> list[Column]:
    angle = days * (2 * np.pi / period)
    return [F.cos(angle), F.sin(angle)]


def cycles(zoned: DataFrame) -> DataFrame:
    """Mean level and the daily and yearly wave of each channel, by least squares over its
    readings (event_time, zone, Value). Channels need readings in all 24 hours and all 12
    months of the local clock.

    Readings are reduced to sums of products, which merge in any order. Only those, a row for
    each channel, reach the solver."""
    wall = local_wall(F.col("event_time"), F.col("zone"))
    clock = (F.hour("_wall") * 3600 + F.minute("_wall") * 60 + F.date_part(F.lit("SECOND"), F.col("_wall")).cast("double")) / 86_400
    days = zoned.select("channel_id", wall.alias("_wall"), F.col("Value").cast("double").alias("y"))
    days = days.select("*", (F.datediff(F.to_date("_wall"), F.lit("2024-01-01").cast("date")) + clock).alias("_days"))
    terms = days.select(
        "channel_id", "y", F.expr("shiftleft(1, hour(_wall))").alias("_hours"),
        F.expr("shiftleft(1, month(_wall) - 1)").alias("_months"), F.lit(1.0).alias("x0"),
        *[c.alias(f"x{i}") for i, c in enumerate([*_wave(F.col("_days"), 1.0), *_wave(F.col("_days"), YEAR_DAYS)], 1)],
    )
    names = [f"x{i}" for i in range(5)]
    products = list(combinations_with_replacement([*names, "y"], 2))
    sums = terms.groupBy("channel_id").agg(
        F.count("*").alias("n"), F.bit_or("_hours").alias("_hours"), F.bit_or("_months").alias("_months"),
        *[F.sum(F.col(a) * F.col(b)).alias(f"{a}{b}") for a, b in products],
    ).where((F.col("_hours") == (1 << 24) - 1) & (F.col("_months") == (1 << 12) - 1))

    def solve(batches) -> Iterator:
        import pandas as pd

        for rows in batches:
            of = lambda a, b: rows[f"{a}{b}" if f"{a}{b}" in rows else f"{b}{a}"].to_numpy()
            square = np.array([[of(a, b) for b in names] for a in names]).reshape(5, 5, len(rows)).transpose(2, 0, 1)
            right = np.array([of(a, "y") for a in names]).reshape(5, len(rows)).T
            fitted = np.array([np.linalg.lstsq(m, r, rcond=None)[0] for m, r in zip(square, right, strict=True)]).reshape(-1, 5)
            rest = of("y", "y") - 2 * (fitted * right).sum(1) + np.einsum("ni,nij,nj->n", fitted, square, fitted)
            peak = lambda cos, sin, period: np.mod(np.arctan2(sin, cos) / (2 * np.pi) * period, period) % period
            yield pd.DataFrame({
                "channel_id": rows["channel_id"], "n": rows["n"], "level": fitted[:, 0],
                "daily_amplitude": np.hypot(fitted[:, 1], fitted[:, 2]), "daily_peak_hour": peak(fitted[:, 1], fitted[:, 2], 24.0),
                "yearly_amplitude": np.hypot(fitted[:, 3], fitted[:, 4]), "yearly_peak_day": peak(fitted[:, 3], fitted[:, 4], YEAR_DAYS),
                "residual_sd": np.sqrt(np.maximum(rest, 0) / rows["n"].to_numpy()),
            })

    return sums.mapInPandas(solve, "channel_id long, n long, level double, daily_amplitude double, daily_peak_hour double, yearly_amplitude double, yearly_peak_day double, residual_sd double")

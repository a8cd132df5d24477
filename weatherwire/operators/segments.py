"""Sensor series reduced to straight lines that stay within a fixed error of every reading."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from weatherwire.operators.scan import PART, cut
from weatherwire.operators.series import ORDER, SERIES

#: Allowed error of each sensor, and the share of a value allowed on top for rounding.
ALLOWED_ERROR = {"Humidity": 5.0, "Temperature": 1.0, "Pressure": 2.0}
ROUNDING = 9e-7
#: Runs that lie between two borders of a long series, so that borders add at most 2 %.
RUNS_A_BORDER = 50


class _Bound:
    """The flattest line above the lower ends and below the upper ends seen so far.

    It touches an upper end and, after it, a lower end. Only upper ends on their lower
    convex chain, from the touched one on, can be touched by a later flattest line."""

    __slots__ = ("chain", "slope", "t", "touched", "y")

    def __init__(self, t: float, upper: float, then: float, lower: float, next_upper: float):
        self.chain, self.touched = [(t, upper)], 0
        self.t, self.y, self.slope = t, upper, (lower - upper) / (then - t)
        self.push(then, next_upper)

    def at(self, t: float) -> float:
        return self.y + self.slope * (t - self.t)

    def raise_to(self, t: float, lower: float) -> None:
        """Turn the line up until it reaches a lower end that lies above it."""
        chain, best = self.chain, self.touched
        slope = (lower - chain[best][1]) / (t - chain[best][0])
        for i in range(best + 1, len(chain)):
            at, upper = chain[i]
            if at == t or (other := (lower - upper) / (t - at)) < slope:
                break
            best, slope = i, other
        self.touched, self.slope = best, slope
        self.t, self.y = chain[best]

    def push(self, t: float, upper: float) -> None:
        chain = self.chain
        while len(chain) > self.touched + 1:
            (t0, y0), (t1, y1) = chain[-2:]
            if (t1 - t0) * (upper - y0) > (y1 - y0) * (t - t0):
                break
            chain.pop()
        chain.append((t, upper))


class Corridor:
    """The straight lines that pass through every interval added so far, in order of time.

    The flattest and the steepest of them bound all others at any later time. The steepest
    is the flattest of the mirrored intervals."""

    def __init__(self, t: float, low: float, high: float):
        self.start, self.low, self.high = t, low, high
        self.flat = self.steep = None

    def add(self, t: float, low: float, high: float) -> bool:
        """Narrow the corridor; false, and no change, if no line is left."""
        if self.flat is None:
            if t == self.start:
                low, high = max(low, self.low), min(high, self.high)
                if low > high:
                    return False
                self.low, self.high = low, high
                return True
            self.flat = _Bound(self.start, self.high, t, low, high)
            self.steep = _Bound(self.start, -self.low, t, -high, -low)
            return True
        floor, ceiling = self.flat.at(t), -self.steep.at(t)
        if high < floor or low > ceiling:
            return False
        if low > floor:
            self.flat.raise_to(t, low)
        if high < ceiling:
            self.steep.raise_to(t, -high)
            self.flat.push(t, high)
        if low > floor:
            self.steep.push(t, -low)
        return True

    def value(self, t: float) -> float:
        """Height at ``t`` of the line halfway between the flattest and the steepest."""
        if self.flat is None:
            return (self.low + self.high) / 2
        return (self.flat.at(t) - self.steep.at(t)) / 2


RUN = "channel_id long, Sensor string, {by} int, first_entry_id long, start_us long, end_us long, readings long, start_value double, end_value double"


def _fit(elements: DataFrame, by: str, allowed: dict[str, float]) -> DataFrame:
    """The longest possible runs, one after the other, within each series and value of
    ``by``. That many runs are the fewest possible there. Elements stream through in
    order, and only the open run's corridor is held."""

    def runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key = corridor = None
        first = last = count = 0
        done: list[tuple] = []

        def close() -> None:
            if corridor is not None:
                ends = corridor.value(0.0), corridor.value((last - first[1]) / 1e6)
                done.append((*key, first[0], first[1], last, count, *ends))

        def table() -> pa.RecordBatch:
            types = [pa.int64(), pa.string(), pa.int32(), *[pa.int64()] * 4, *[pa.float64()] * 2]
            columns = list(zip(*done, strict=True)) or [()] * len(types)
            names = [field.split()[0] for field in RUN.format(by=by).split(", ")]
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)], names=names)

        for batch in batches:
            for *own, entry, at, value, error in zip(*[c.to_pylist() for c in batch.columns], strict=True):
                if own != key or not corridor.add((at - first[1]) / 1e6, value - error, value + error):
                    close()
                    key, first, count, corridor = own, (entry, at), 0, Corridor(0.0, value - error, value + error)
                last, count = at, count + 1
            yield table()
            done.clear()
        close()
        yield table()

    value = F.col("Value").cast("double")
    own_error = F.create_map(*[F.lit(x) for pair in allowed.items() for x in pair])[F.col("Sensor")]
    error = F.coalesce(own_error, F.lit(0.0)) + F.abs(value) * ROUNDING
    placed = elements.repartition(*SERIES, by).sortWithinPartitions(*SERIES, by, *ORDER)
    columns = [*SERIES, F.col(by).cast("int"), "entry_id", F.unix_micros("event_time").alias("at"), value.alias("value"), error.alias("error")]
    return placed.select(*columns).mapInArrow(runs, RUN.format(by=by))


def segments(elements: DataFrame, allowed: dict[str, float] | None = None) -> DataFrame:
    """Runs of consecutive elements of each series, each with the line that replaces it.
    Every element is within its sensor's ``allowed`` error of its run's line; sensors that
    ``allowed`` doesn't name are met exactly, but for rounding.

    A long series is cut into parts that are fitted on their own. Each border may cost a
    run, which doesn't matter where a part has many. Parts with few runs are joined
    until ``RUNS_A_BORDER`` lie between two borders, and fitted again: the result has at
    most 2 % more runs than the fewest possible, however the parts fell."""
    allowed = allowed or ALLOWED_ERROR
    parts = cut(elements, SERIES, ORDER)
    runs = _fit(parts, PART, allowed).checkpoint()
    before = Window.partitionBy(*SERIES).orderBy(PART).rowsBetween(Window.unboundedPreceding, -1)
    stretch = F.floor(F.coalesce(F.sum("_more").over(before), F.lit(0)) / RUNS_A_BORDER).alias("_stretch")
    stretches = runs.groupBy(*SERIES, PART).agg((F.count("*") - 1).alias("_more")).select(*SERIES, PART, stretch)
    joined = stretches.withColumn("_parts", F.count("*").over(Window.partitionBy(*SERIES, "_stretch"))).where("_parts > 1")
    again = _fit(parts.join(joined, [*SERIES, PART]), "_stretch", allowed)
    kept = runs.join(joined, [*SERIES, PART], "left_anti")
    return kept.drop(PART).unionByName(again.drop("_stretch")).select(
        *SERIES, "first_entry_id", F.timestamp_micros("start_us").alias("start_time"), F.timestamp_micros("end_us").alias("end_time"),
        "readings", "start_value", "end_value",
    )

"""Silences of stations and what explains them: neighbours that are silent too, or the
weather before."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Outages are joined by stretches of so many days, which most of them don't cross.
STRETCH_DAYS = 30


def _stretch(instant: Column) -> Column:
    return F.floor(F.unix_micros(instant) / F.lit(STRETCH_DAYS * 86_400_000_000)).cast("long")


def _in_stretches(outages: DataFrame) -> DataFrame:
    return outages.select("*", F.explode(F.sequence(_stretch(F.col("start")), _stretch(F.col("end")))).alias("_stretch"))


def overlaps(outages: DataFrame, neighbors: DataFrame) -> DataFrame:
    """``(channel_id, own, start, end)``: each time that a neighbour is out within an outage
    of the channel, which began at ``own``. ``outages`` has ``channel_id``, ``start`` and ``end``."""
    own = _in_stretches(outages).join(neighbors.select("channel_id", "neighbor_id"), "channel_id")
    theirs = _in_stretches(outages).select(F.col("channel_id").alias("neighbor_id"), F.col("start").alias("_start"), F.col("end").alias("_end"), "_stretch")
    first, last = F.greatest("start", "_start"), F.least("end", "_end")
    met = own.join(theirs, ["neighbor_id", "_stretch"]).where((first < last) & (F.col("_stretch") == _stretch(first)))  # once, where the overlap begins
    return met.select("channel_id", F.col("start").alias("own"), first.alias("start"), last.alias("end"))


def shared_outages(outages: DataFrame, neighbors: DataFrame, least: int = 2) -> DataFrame:
    """Maximal stretches in which a station and at least ``least`` of its neighbours are out.

    Inside each outage, the ends and beginnings of the neighbours' outages are counted along
    time. An outage that ends at the moment the next one begins still interrupts: at that
    moment a message came."""
    met = overlaps(outages, neighbors)
    moment = lambda at, begun: F.struct(F.col(at).alias("at"), F.lit(begun).alias("_begun"), F.lit(1 - begun).alias("_ended"))
    moments = met.select("channel_id", "own", F.inline(F.array(moment("start", 1), moment("end", 0)))).groupBy("channel_id", "own", "at").agg(F.sum("_begun").alias("_begun"), F.sum("_ended").alias("_ended"))
    along = Window.partitionBy("channel_id", "own").orderBy("at")
    counted = moments.withColumn("_out", F.sum(F.col("_begun") - F.col("_ended")).over(along)).withColumn("_until", F.lead("at").over(along))
    both = counted.where(F.col("_out") >= least)
    opens = (F.col("_out") - F.col("_begun") < least).cast("int")  # too few at the moment itself
    return both.withColumn("_number", F.sum(opens).over(along)).groupBy("channel_id", "own", "_number").agg(
        F.min("at").alias("shared_start"), F.max("_until").alias("shared_end"), F.max("_out").cast("int").alias("neighbors_out")
    ).drop("own", "_number")


def silences(gaps: DataFrame, last_times: DataFrame, gap_s: int) -> DataFrame:
    """``(channel_id, silent_since, silent_until)``: the ``gaps`` of a channel and, without an
    end, its silence since ``last_event`` if the newest event of all channels is over ``gap_s`` later."""
    now = last_times.agg(F.max("last_event").alias("_now"))
    lasting = last_times.join(F.broadcast(now)).where(F.col("_now") > F.col("last_event") + F.make_dt_interval(secs=F.lit(gap_s)))
    ended = gaps.select("channel_id", F.col("gap_start").alias("silent_since"), F.col("gap_end").alias("silent_until"))
    return ended.unionByName(lasting.select("channel_id", F.col("last_event").alias("silent_since"), F.lit(None).cast("timestamp").alias("silent_until")))


def heat_then_dry(silent: DataFrame, readings: DataFrame, hot: float = 33.0, dry: float = 60.0) -> DataFrame:
    """Silences that follow a hot and, then or later, a dry reading of the same channel
    within the last 24 hours: the first hot one and the last dry one. ``readings`` are
    plausible ones (channel_id, Sensor, event_time, Value)."""
    is_hot, is_dry = (F.col("Sensor") == "Temperature") & (F.col("Value") > hot), (F.col("Sensor") == "Humidity") & (F.col("Value") < dry)
    day = lambda instant: F.floor(F.unix_micros(instant) / F.lit(86_400_000_000)).cast("long")
    signs = readings.where(is_hot | is_dry).select("channel_id", "event_time", is_hot.alias("_hot"), day(F.col("event_time")).alias("_day"))
    since = F.col("silent_since")
    before = since - F.make_dt_interval(days=F.lit(1))
    watched = silent.select("*", F.explode(F.sequence(day(before), day(since))).alias("_day"))
    found = watched.join(signs, ["channel_id", "_day"]).where((F.col("event_time") > before) & (F.col("event_time") <= since))
    both = found.groupBy("channel_id", "silent_since", "silent_until").agg(
        F.min(F.when(F.col("_hot"), F.col("event_time"))).alias("hot_at"), F.max(F.when(~F.col("_hot"), F.col("event_time"))).alias("dry_at")
    )
    return both.where(F.col("dry_at") >= F.col("hot_at"))

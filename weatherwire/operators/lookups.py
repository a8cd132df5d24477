"""Looking up what else is known of a record: the state of a station at some time, the
sender of a message without a key, and the history of an entry over all sources."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from weatherwire.functions import seconds_between, to_float32
from weatherwire.operators.scan import PART, cut, prefix_aggregate
from weatherwire.spec import DEFAULT_SPEC, FeedSpec


def _measures(spec: FeedSpec) -> list:
    return [to_float32(F.col(f)).alias(name) for f, name in spec.sensors]


def last_known(polls: DataFrame, timed: DataFrame, spec: FeedSpec = DEFAULT_SPEC) -> DataFrame:
    """For each poll, the message with the newest event time among those that had reached the
    topic by then (ties: later arrival, partition, offset), its measures and its age.

    Polls and messages are merged along time, and a running maximum gives what was known. A
    busy channel is cut into parts, so nothing is compared pairwise or held in one task."""
    best = F.struct("event_time", "timestamp", "partition", "offset", *_measures(spec))
    known = timed.select("channel_id", F.col("timestamp").alias("_at"), F.lit(0).alias("_kind"), best.alias("_known"))
    asked = polls.select("channel_id", F.col("polled_at").alias("_at"), F.lit(1).alias("_kind"), "poll_id", "polled_at")
    rows = cut(known.unionByName(asked, allowMissingColumns=True), ["channel_id"], ["_at", "_kind"])
    found = prefix_aggregate(rows, ["channel_id"], PART, ["_at", "_kind"], "_known", how="max", out="_best").where("_kind = 1")
    return found.select(
        "poll_id", "channel_id", "polled_at", "_best.event_time", *[F.col(f"_best.{n}").alias(n) for n in spec.sensor_names],
        seconds_between(F.col("polled_at"), F.col("_best.event_time")).alias("age_s"),
    )


def senders(keyless: DataFrame, evidence: DataFrame, spec: FeedSpec = DEFAULT_SPEC) -> DataFrame:
    """For each message without a key, the number of channels that have a record with the
    same payload fields, and the channel if there is only one. ``evidence`` has the
    fields and a ``channel_id``; repeated records count once."""
    fields = [f.name for f in spec.schema.fields]
    known = evidence.where(F.col(spec.id_field).isNotNull() & F.col("channel_id").isNotNull()).select("channel_id", *fields).distinct()
    found = known.groupBy(*[F.col(f).alias(f"_{f}") for f in fields]).agg(F.count("*").alias("_n"), F.min("channel_id").alias("_channel"))
    same = [F.col(f).eqNullSafe(F.col(f"_{f}")) for f in fields]
    return keyless.join(found, same, "left").select(
        "partition", "offset", spec.id_field, F.coalesce("_n", F.lit(0)).alias("candidates"), F.when(F.col("_n") == 1, F.col("_channel")).alias("channel_id")
    )


def entry_history(records: DataFrame, sources: list[str], spec: FeedSpec = DEFAULT_SPEC) -> DataFrame:
    """Each feed entry once, in the version that arrived last (ties: the greatest text), with
    the sources that hold it and its number of different versions. ``records`` has parsed
    payloads of all ``sources`` with ``channel_id``, ``source``, ``arrived_at`` and ``text``."""
    compared, held = [spec.time_field, *spec.sensor_fields], [f"in_{s}" for s in sources]
    known = records.where(F.col("channel_id").isNotNull() & F.col(spec.id_field).isNotNull())
    # Records are first merged by version, so that a version's fields are shuffled once and an
    # entry that is fetched over and over is merged before the shuffle.
    versions = known.groupBy("channel_id", spec.id_field, *compared).agg(
        F.max(F.struct("arrived_at", "text", "event_time")).alias("_v"), *[F.bool_or(F.col("source") == s).alias(f"in_{s}") for s in sources]
    )
    newest = F.max(F.struct("_v.arrived_at", "_v.text", spec.time_field, "_v.event_time", *_measures(spec)))
    entries = versions.groupBy("channel_id", spec.id_field).agg(newest.alias("_v"), *[F.bool_or(h).alias(h) for h in held], F.count("*").alias("versions"))
    return entries.select("channel_id", spec.id_field, "_v.*", *held, "versions").drop("arrived_at", "text")

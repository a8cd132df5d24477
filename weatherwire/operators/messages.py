"""Raw topic messages: decoding, permissive parsing, keys, dedup and quarantine.

Every function takes and returns a DataFrame and works on batch and streaming
frames alike, unless it says it needs a shuffle-based reduction.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from weatherwire.functions import (
    channel_from_key,
    decode_utf8,
    feed_records,
    is_valid_utf8,
    parse_instant,
)
from weatherwire.sources.topic import distinct_offsets
from weatherwire.spec import DEFAULT_SPEC, FeedSpec

COORDINATES = ["topic", "partition", "offset"]


def decode_messages(
    topic: DataFrame, spec: FeedSpec = DEFAULT_SPEC, keep_value_bytes: bool = False
) -> DataFrame:
    """Topic rows -> one row per row with ``key_text``, ``channel_id``, ``value_text``,
    ``is_object`` (whether the payload is a JSON object), the declared payload fields
    flattened, and ``event_time`` (NULL when unreadable).

    The payload is parsed exactly once per row: the struct is expanded through a
    generator, so Catalyst cannot clone ``from_json`` into every field access.
    """
    fields = [f.name for f in spec.schema.fields]
    base = topic.select(
        "topic",
        "partition",
        "offset",
        "timestamp",
        decode_utf8("key").alias("key_text"),
        channel_from_key("key").alias("channel_id"),
        decode_utf8("value").alias("value_text"),
        *([F.col("value").alias("value_bytes")] if keep_value_bytes else []),
    )
    parsed = base.select("*", F.inline(feed_records(F.col("value_text"), spec.schema)))
    return parsed.select(
        "topic", "partition", "offset", "timestamp", "key_text", "channel_id", "value_text",
        *(["value_bytes"] if keep_value_bytes else []),
        "is_object", *fields,
        parse_instant(F.col(spec.time_field)).alias("event_time"),
    )


def parse_payload_column(df: DataFrame, text: str, spec: FeedSpec = DEFAULT_SPEC) -> DataFrame:
    """Any frame with a payload text column -> its columns plus the declared fields
    (parsed once) and ``event_time``."""
    fields = [f.name for f in spec.schema.fields]
    parsed = df.select("*", F.inline(feed_records(F.col(text), spec.schema)))
    return parsed.withColumn("event_time", parse_instant(F.col(spec.time_field))).select(
        *df.columns, *fields, "event_time"
    )


def payload_parse(topic: DataFrame, spec: FeedSpec = DEFAULT_SPEC) -> DataFrame:
    """partition, offset and the declared payload fields of every topic row."""
    fields = [f.name for f in spec.schema.fields]
    return decode_messages(topic, spec).select("partition", "offset", *fields)


def topic_messages(topic: DataFrame) -> DataFrame:
    """One decoded row per (topic, partition, offset): key and value as text."""
    return distinct_offsets(topic).select(
        "topic",
        "partition",
        "offset",
        decode_utf8("key").alias("key_text"),
        decode_utf8("value").alias("value_text"),
        "timestamp",
    )


def keyed(messages: DataFrame) -> DataFrame:
    """Messages whose key names a channel (all ASCII digits)."""
    return messages.where(F.col("channel_id").isNotNull())


def timed(messages: DataFrame) -> DataFrame:
    """Keyed messages with a readable event time."""
    return keyed(messages).where(F.col("event_time").isNotNull())


def distinct_messages(messages: DataFrame) -> DataFrame:
    """Decoded messages, one per (topic, partition, offset)."""
    return messages.dropDuplicates(COORDINATES)


def entry_dedup(
    messages: DataFrame, spec: FeedSpec = DEFAULT_SPEC, carry: list[str] | None = None
) -> DataFrame:
    """One message per (channel_id, entry_id): the earliest arrival (timestamp, then
    partition, then offset), with ``deliveries`` = distinct offsets of the entry.

    ``carry`` names extra decoded columns to keep from the chosen message.

    One shuffle: rows are hash-partitioned on the entry key once; the offset dedup
    and the reduction both run inside those partitions. The key is an entry, so a
    busy channel spreads over many partitions."""
    idf = spec.id_field
    extra = [c for c in (carry or []) if c not in {"timestamp", "partition", "offset"}]
    eligible = messages.where(F.col("channel_id").isNotNull() & F.col(idf).isNotNull())
    per_offset = eligible.repartition("channel_id", idf).dropDuplicates(
        ["channel_id", idf, "topic", "partition", "offset"]
    )
    first = F.min(
        F.struct(
            "timestamp", "partition", "offset",
            F.col(spec.time_field).alias("_t"), F.col("event_time").alias("_e"),
            *[F.col(c).alias(f"_c_{c}") for c in extra],
        )
    )
    return per_offset.groupBy("channel_id", idf).agg(
        first.alias("m"), F.count(F.lit(1)).alias("deliveries")
    ).select(
        "channel_id",
        F.col(idf),
        F.col("m.partition").alias("partition"),
        F.col("m.offset").alias("offset"),
        F.col("m.timestamp").alias("timestamp"),
        F.col("m._t").alias(spec.time_field),
        "deliveries",
        F.col("m._e").alias("event_time"),
        *[F.col(f"m._c_{c}").alias(c) for c in extra],
    )


QUARANTINE_REASONS = (
    "null_value",
    "invalid_utf8",
    "not_json_object",
    "missing_created_at",
    "bad_created_at",
    "bad_entry_id",
)


def quarantine_reason(
    value: Column, is_object: Column, created_at: Column, event_time: Column, entry_id: Column
) -> Column:
    """First reason a raw message cannot give a timed reading, NULL when it can."""
    return (
        F.when(value.isNull(), F.lit("null_value"))
        .when(~is_valid_utf8(value), F.lit("invalid_utf8"))
        .when(~is_object, F.lit("not_json_object"))
        .when(created_at.isNull(), F.lit("missing_created_at"))
        .when(event_time.isNull(), F.lit("bad_created_at"))
        .when(entry_id.isNull(), F.lit("bad_entry_id"))
    )


def quarantine_split(topic: DataFrame, spec: FeedSpec = DEFAULT_SPEC) -> DataFrame:
    """Every topic row, decoded, with its quarantine ``reason`` (NULL for a clean row).
    Clean and quarantined rows together are exactly the input."""
    d = decode_messages(topic, spec, keep_value_bytes=True)
    reason = quarantine_reason(
        F.col("value_bytes"), F.col("is_object"), F.col(spec.time_field),
        F.col("event_time"), F.col(spec.id_field),
    )
    return d.withColumn("reason", reason).drop("value_bytes")

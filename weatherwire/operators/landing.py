"""Landing folders and the bronze archive: file listings in, archived payloads,
reports and replayed readings out."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from weatherwire.functions import decode_utf8, digits_to_long, is_json_object, is_json_string, parse_feed, parse_instant, utc_date
from weatherwire.spec import FEED_SCHEMA


def folder_channel(path) -> F.Column:
    """Channel id = name of the folder directly holding the file, when all digits."""
    return digits_to_long(F.regexp_extract(path, r"([^/]*)/[^/]*$", 1))


def file_name(path) -> F.Column:
    """Text after the last '/'."""
    return F.substring_index(path, "/", -1)


def scan(listing: DataFrame) -> DataFrame:
    """A binary-file listing (path, modificationTime, length, content) as landed
    records: channel, object name, text, times and the UTC event date."""
    text = decode_utf8("content")
    rec = parse_feed(text, FEED_SCHEMA)
    return listing.select(
        "path",
        folder_channel(F.col("path")).alias("channel_id"),
        file_name(F.col("path")).alias("object_name"),
        text.alias("value"),
        "length",
        F.col("modificationTime").alias("modification_time"),
        utc_date(parse_instant(rec["created_at"])).alias("event_date"),
    )


def archivable(scanned: DataFrame) -> DataFrame:
    """Landed files the archive takes: a '.json' name and a JSON-object content."""
    return scanned.where(F.col("object_name").endswith(".json") & is_json_object(F.col("value")))


def archive_rows(scanned: DataFrame) -> DataFrame:
    return archivable(scanned).select(
        "path", "channel_id", F.col("object_name").alias("object_key"), "event_date", "length", "value"
    )


def latest_per_channel(scanned: DataFrame) -> DataFrame:
    """Per channel folder, the file landed last (modification time, then path)."""
    best = F.max(F.struct("modification_time", "path", "object_name"))
    return scanned.where(F.col("channel_id").isNotNull()).groupBy("channel_id").agg(
        best.alias("_b")
    ).select("channel_id", "_b.path", "_b.object_name", "_b.modification_time")


def key_collisions(scanned: DataFrame) -> DataFrame:
    """Object names held by files of two or more channels."""
    s = scanned.where(F.col("channel_id").isNotNull())
    agg = s.groupBy("object_name").agg(
        F.count_distinct("channel_id").alias("channels"), F.count(F.lit(1)).alias("files")
    )
    return agg.where(F.col("channels") >= 2)


def partition_inventory(archived: DataFrame) -> DataFrame:
    """Per event_date partition (NULL its own): files, bytes and channels."""
    return archived.groupBy("event_date").agg(
        F.count(F.lit(1)).alias("files"),
        F.sum("length").alias("bytes"),
        F.count_distinct("channel_id").alias("channels"),
    )


def landed_records(scanned: DataFrame) -> DataFrame:
    """Landing side of a reconciliation: files with a channel and a string created_at."""
    rec = F.from_json(F.col("value"), "created_at string")
    s = scanned.where(F.col("channel_id").isNotNull() & is_json_string(F.col("value"), "created_at"))
    return s.select("channel_id", rec["created_at"].alias("created_at"), "path", "modification_time", "value")


def missing_from_topic(topic_records: DataFrame, landed: DataFrame) -> DataFrame:
    """Landed records whose (channel_id, created_at text) no topic message has, one a pair:
    that of the file landed last (ties: the greater path)."""
    newest = F.max_by(F.struct("path", "value"), F.struct("modification_time", "path"))
    latest = landed.groupBy("channel_id", "created_at").agg(newest.alias("_f"))
    return latest.join(topic_records, ["channel_id", "created_at"], "left_anti").select(
        "channel_id", "created_at", "_f.path", "_f.value"
    )


def reconcile(topic_records: DataFrame, landed: DataFrame) -> DataFrame:
    """Full outer match on (channel_id, created_at text) with counts on each side."""
    t = topic_records.groupBy("channel_id", "created_at").agg(
        F.count_distinct("partition", "offset").alias("topic_messages")
    )
    lnd = landed.groupBy("channel_id", "created_at").agg(F.count(F.lit(1)).alias("landing_files"))
    j = t.join(lnd, ["channel_id", "created_at"], "full")
    return j.select(
        "channel_id", "created_at",
        F.col("topic_messages").isNotNull().alias("in_topic"),
        F.col("landing_files").isNotNull().alias("in_landing"),
        F.coalesce("topic_messages", F.lit(0)).alias("topic_messages"),
        F.coalesce("landing_files", F.lit(0)).alias("landing_files"),
    )


def replay_readings(archived: DataFrame) -> DataFrame:
    """Readings of archived files, parsed and typed exactly as topic payloads are:
    (path, channel_id, Year, Month, Day, Time, Sensor, Value)."""
    from weatherwire.operators.messages import parse_payload_column
    from weatherwire.operators.readings import readings_long

    msgs = parse_payload_column(archived, "value")
    return readings_long(msgs, keep=["path", "channel_id"])

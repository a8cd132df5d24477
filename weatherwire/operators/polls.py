"""Feed poll log: fetch outcomes, latency, errors, repeats and the landing rows that
kept polls produce (object keys, last write wins)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from weatherwire.functions import (
    member,
    parse_instant,
    parse_object,
    trim_ws,
    utc_date,
)
from weatherwire.operators.scan import PART, cut, with_neighbors
from weatherwire.spec import OBJECT_PREFIX, OBJECT_SUFFIX


def unique_polls(polls: DataFrame) -> DataFrame:
    """One row per poll_id (duplicate log lines are identical)."""
    return polls.dropDuplicates(["poll_id"])


def judged(polls: DataFrame) -> DataFrame:
    """``polls`` with ``is_object``, whether the body is a JSON object, and ``created``, a
    struct with its created_at (NULL if it has none). A body is parsed once, and only that
    of an HTTP 200 answer. These are what all verdicts on a poll are taken from."""
    body = F.when(F.col("http_status") == 200, F.col("body"))
    found = F.transform(F.array(parse_object(body)), lambda r: F.struct(r.isNotNull().alias("is_object"), member(r, "created_at").alias("created")))
    return polls.select("*", F.inline(found))


def outcome() -> Column:
    """ok / no_data / bad_body / http_error / no_response, of a judged poll."""
    return (
        F.when(F.col("http_status").isNull(), F.lit("no_response"))
        .when(F.col("http_status") != 200, F.lit("http_error"))
        .when(F.col("created").isNotNull(), F.lit("ok"))
        .when(F.coalesce(trim_ws(F.col("body")) == "-1", F.lit(False)), F.lit("no_data"))
        .otherwise(F.lit("bad_body"))
    )


def object_key(created_at_text: Column) -> Column:
    """Landing object name of a record: prefix + created_at text + '.json'."""
    return F.concat(F.lit(OBJECT_PREFIX), created_at_text, F.lit(OBJECT_SUFFIX))


def kept(polls: DataFrame) -> DataFrame:
    """Judged polls that hold a record: HTTP 200 and a JSON object with a created_at key.
    They get ``created_at_text`` ('None' for JSON null), ``object_key`` and the UTC
    ``event_date`` of the record."""
    text = F.coalesce(F.col("created")["value"], F.lit("None"))
    found = polls.where(F.col("created").isNotNull()).withColumns({
        "created_at_text": text, "object_key": object_key(text), "event_date": utc_date(parse_instant(F.col("created")["value"])),
    })
    return found.drop("created", "is_object")


def kept_polls(polls: DataFrame) -> DataFrame:
    """The ``kept`` polls, one per poll_id."""
    return kept(judged(unique_polls(polls)))


def failed(polls: DataFrame) -> DataFrame:
    """Judged polls that aren't kept, each with a ``reason``."""
    reason = (
        F.when(F.col("error").isNotNull(), F.col("error"))
        .when(F.col("http_status").isNull(), F.lit("no response"))
        .when(F.col("http_status") != 200, F.concat(F.lit("HTTP "), F.col("http_status").cast("string")))
        .when(~F.col("is_object"), F.lit("body is not a JSON object"))
        .otherwise(F.lit("record has no created_at"))
    )
    return polls.where(F.col("created").isNull()).withColumn("reason", reason).drop("created", "is_object")


def outcome_daily(polls: DataFrame) -> DataFrame:
    p = judged(unique_polls(polls)).withColumn("_o", outcome())
    return p.groupBy("channel_id", utc_date(F.col("polled_at")).alias("poll_date")).agg(
        F.count(F.lit(1)).alias("polls"),
        *[F.count_if(F.col("_o") == o).alias(o) for o in ("ok", "no_data", "bad_body", "http_error", "no_response")],
    )


def repeat_rate(kept: DataFrame) -> DataFrame:
    """Per channel: kept polls, distinct created_at texts, repeats of the previous
    kept poll's created_at, and repeats whose body changed."""
    order = ["poll_seq", "polled_at", "poll_id"]
    parts = cut(kept.select("channel_id", *order, "created_at_text", "body"), ["channel_id"], order)
    n = with_neighbors(parts, ["channel_id"], PART, order, ["created_at_text", "body"], before=1)
    prev = F.try_element_at(F.col("_before"), F.lit(-1))
    rep = F.coalesce(prev["created_at_text"] == F.col("created_at_text"), F.lit(False))
    changed = rep & (prev["body"] != F.col("body"))
    return n.groupBy("channel_id").agg(
        F.count(F.lit(1)).alias("kept"),
        F.count_distinct("created_at_text").alias("distinct_created_at"),
        F.count_if(rep).alias("repeats"),
        F.count_if(changed).alias("changed_payload"),
    )


def latency_daily(polls: DataFrame) -> DataFrame:
    """Per UTC poll date: polls, responded, nearest-rank p50/p95/p99 and max of the
    elapsed time of responded polls."""
    p = unique_polls(polls).withColumn(
        "_ms", F.when(F.col("http_status").isNotNull(), F.col("elapsed_ms"))
    )

    def disc(q):
        return F.expr(f"percentile_disc({q}) WITHIN GROUP (ORDER BY _ms)").cast("int")

    return p.groupBy(utc_date(F.col("polled_at")).alias("poll_date")).agg(
        F.count(F.lit(1)).alias("polls"),
        F.count("_ms").alias("responded"),
        disc(0.5).alias("p50_ms"),
        disc(0.95).alias("p95_ms"),
        disc(0.99).alias("p99_ms"),
        F.max("_ms").alias("max_ms"),
    )


def error_kind(error: Column) -> Column:
    """First line, trimmed, with every run of ASCII digits replaced by '#'."""
    first = F.substring_index(error, "\n", 1)
    return F.regexp_replace(trim_ws(first), "[0-9]+", "#")


def error_catalog(polls: DataFrame) -> DataFrame:
    p = unique_polls(polls).where(F.col("error").isNotNull())
    return p.groupBy(error_kind(F.col("error")).alias("error_kind")).agg(
        F.count(F.lit(1)).alias("polls"),
        F.count_distinct("channel_id").alias("channels"),
        F.min("polled_at").alias("first_seen"),
        F.max("polled_at").alias("last_seen"),
    )


def last_write_wins(kept: DataFrame) -> DataFrame:
    """One row per (channel_id, object_key): the kept poll with the greatest
    (poll_seq, polled_at, poll_id) and the number of kept polls under the key."""
    best = F.max(F.struct("poll_seq", "polled_at", "poll_id", F.col("body").alias("value")))
    return kept.groupBy("channel_id", "object_key").agg(
        best.alias("_w"), F.count(F.lit(1)).alias("polls")
    ).select("channel_id", "object_key", "_w.poll_seq", "_w.value", "polls")


def overwrites(kept: DataFrame) -> DataFrame:
    """Keys written by two or more kept polls, and whether their bodies differ."""
    agg = kept.groupBy("channel_id", "object_key").agg(
        F.count(F.lit(1)).alias("writes"),
        F.count_distinct("body").alias("distinct_bodies"),
        F.min("poll_seq").alias("first_poll_seq"),
        F.max("poll_seq").alias("last_poll_seq"),
    )
    return agg.where(F.col("writes") >= 2).withColumn("conflicting", F.col("distinct_bodies") > 1)

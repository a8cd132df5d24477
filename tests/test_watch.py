"""Watching streams against plain statements of their rules, over rows made up for the
test that come in several micro-batches, out of order and with a restart."""

import datetime as dt
import json
import random

import pytest
from pyspark.sql import functions as F

from tests.compare import assert_same_rows
from weatherwire.sources import tables
from weatherwire.spec import TOPIC_SCHEMA
from weatherwire.streaming import watch as W
from weatherwire.streaming.runs import new_job_dir

START, DAY = dt.datetime(2024, 1, 1), dt.timedelta(days=1)
POLLS = "poll_id long, channel_id long, polled_at timestamp, http_status int, body string"


def message(key, value, at, offset):
    return (key and key.encode(), value and value.encode(), "t", 0, offset, at, 0)


def run_in_parts(spark, job, parts, start):
    """Every part becomes a file of the folder it names; the stream runs after each."""
    for number, frames in enumerate(parts):
        for name, frame in frames.items():
            frame.coalesce(1).write.parquet(f"{job}/{name}/part={number}")
        start()


def plain_silences(rows):
    newest, found = max(r[5] for r in rows), []
    heard = {}
    for r in rows:
        if r[0] and r[0].isdigit():
            heard.setdefault(int(r[0]), set()).add(r[5])
    for channel, times in heard.items():
        times = sorted(times)
        for last, following in zip(times, [*times[1:], None]):
            if (following or newest) - last > DAY:
                found.append((channel, last, last + DAY, following))
    return found


@pytest.mark.parametrize("ordered", [True, False])
def test_silences_equal_the_rule(spark, ordered):
    rnd, rows = random.Random(7), []
    for key in ("1", "02", "3", None, "x"):
        at = START
        while at < START + 30 * DAY:
            rows.append(message(key, "anything", at, len(rows)))
            at += DAY if rnd.random() < 0.2 else dt.timedelta(hours=rnd.choice([1, 5, 24.001, 80]))
    rows.append(message("4", None, START, len(rows)))  # heard once, silent since
    rows += rows[:5]
    rows.sort(key=(lambda r: r[5]) if ordered else (lambda r: r[4] * 7919 % 101))
    job = new_job_dir(spark, "silence")
    cuts = [0, len(rows) // 3, len(rows) // 2, len(rows)]
    seen = []

    def start():
        topic = spark.readStream.schema(TOPIC_SCHEMA).parquet(f"{job}/topic")
        W.start_silence_alerts(topic, job, f"{job}/checkpoint", bounded=True)
        seen.append([tuple(r) for r in W.read_silence_alerts(spark, job).collect()])

    run_in_parts(spark, job, [{"topic": spark.createDataFrame(rows[a:b], TOPIC_SCHEMA)} for a, b in zip(cuts, cuts[1:])], start)
    for end, alerts in zip(cuts[1:], seen):  # right at any time, so lasting silences are reported before they end
        assert_same_rows(alerts, plain_silences(rows[:end]))
    assert any(r[3] is None for r in seen[0])
    start()  # nothing new
    assert_same_rows(seen[-1], seen[-2])


def plain_unpublished(polls, topic):
    newest, found = max(r[5] for r in topic), []
    fetched, published = {}, {}
    for _, channel, at, status, body in polls:
        created = json.loads(body).get("created_at") if status == 200 and body.startswith("{") else None
        if isinstance(created, str):
            fetched[channel, created] = min(at, fetched.get((channel, created), at))
    for r in topic:
        if r[0] and r[1] and r[1].startswith(b"{"):
            key = int(r[0]), json.loads(r[1])["created_at"]
            published[key] = min(r[5], published.get(key, r[5]))
    for key, at in fetched.items():
        deadline, sent = at + dt.timedelta(minutes=10), published.get(key)
        if newest > deadline and (sent is None or sent > deadline):
            found.append((*key, at, sent))
    return found


@pytest.mark.parametrize("order", ["together", "polls first", "topic first", "shuffled"])
def test_unpublished_fetches_equal_the_rule(spark, order):
    rnd, polls, topic = random.Random(3), [], []
    for i in range(300):
        at, channel = START + dt.timedelta(minutes=i), i % 3
        body = json.dumps({"created_at": f"c{i // 2}" if i % 11 else i, "entry_id": i})
        polls.append((i, channel, at, 200 if i % 7 else 500, body if i % 13 else "-1"))
        delay = rnd.choice([None, -3, 1, 10, 10.01, 50, 2000])
        if delay is not None:
            topic.append(message(str(channel), body, at + dt.timedelta(minutes=delay), i))
    topic += [message(None, None, START + dt.timedelta(minutes=306), 999), message("1", "junk", START, 1000)]
    if order == "shuffled":
        rnd.shuffle(polls)
        rnd.shuffle(topic)
    half = lambda rows: (rows[: len(rows) // 2], rows[len(rows) // 2 :])
    (p1, p2), (t1, t2) = half(polls), half(topic)
    parts = {"polls first": [(p1, []), (p2, []), ([], t1), ([], t2)], "topic first": [([], t1), ([], t2), (p1, []), (p2, [])]}.get(order, [(p1, t1), (p2, t2)])
    job, read = new_job_dir(spark, "unpublished"), []

    def start():
        polled = spark.readStream.schema(POLLS).parquet(f"{job}/polls")
        W.start_unpublished_watch(polled, spark.readStream.schema(TOPIC_SCHEMA).parquet(f"{job}/topic"), job, f"{job}/checkpoint", bounded=True)
        read.append([tuple(r) for r in W.read_unpublished(spark, job).collect()])

    frames = [{"polls": spark.createDataFrame(p, POLLS), "topic": spark.createDataFrame(t, TOPIC_SCHEMA)} for p, t in parts]
    run_in_parts(spark, job, frames, start)
    so_far = [([], [])]
    for (p, t), reports in zip(parts, read):
        so_far.append((so_far[-1][0] + p, so_far[-1][1] + t))
        assert_same_rows(reports, plain_unpublished(*so_far[-1]) if so_far[-1][1] else [])
    assert read[-1]


def test_watches_of_the_tables(spark, data_root):
    from weatherwire.plans import streams

    for folder in ("sf0.001", "odd"):
        d = f"{data_root}/{folder}"
        topic = [tuple(r) for r in tables.sensor_topic(spark, d).collect()]
        assert_same_rows([tuple(r) for r in streams.silence_alerts_stream(spark, d).collect()], plain_silences([(r[0] and bytes(r[0]), *r[1:]) for r in topic]))
        got = streams.unpublished_fetches_stream(spark, d)
        assert got.where(F.col("published_at") <= F.col("fetched_at")).count() == 0
        assert got.count() == got.select("channel_id", "created_at").distinct().count()

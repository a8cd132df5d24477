"""Streaming jobs: stream equals batch, restarts neither lose nor repeat input,
upserts are idempotent, and the fetcher isolates failures."""

import base64
import datetime as dt
import json
import random
from pathlib import Path

from pyspark.sql import functions as F

from tests.compare import assert_same_rows
from tests.jobs import job
from weatherwire.operators import messages as M
from weatherwire.operators import readings as R
from weatherwire.sources import tables
from weatherwire.sources.feeds import fetch
from weatherwire.sources.topic import stream_topic
from weatherwire.spec import TOPIC_SCHEMA
from weatherwire.streaming import ingest as I
from weatherwire.streaming import state as ST
from weatherwire.streaming.runs import new_job_dir, run_bounded, table_stream, write_batch_version


def _rows(df):
    return [tuple(r) for r in df.collect()]


def _split_topic(spark, d, job_dir):
    """The topic in two parts: part 2 holds old and new offsets alike."""
    src = tables.sensor_topic(spark, d)
    h = F.pmod(F.xxhash64("partition", "offset"), F.lit(2))
    src.where(h == 0).write.parquet(f"{job_dir}/raw/part=1")
    return src.where(h == 1)


def _stream(spark, job_dir):
    return spark.readStream.schema(TOPIC_SCHEMA).option("maxFilesPerTrigger", 1).parquet(f"{job_dir}/raw")


def test_dedup_stream_emits_each_entry_once_across_restarts(spark, data_root):
    d = f"{data_root}/sf0.001"
    j = new_job_dir(spark, "dedup-test")
    rest = _split_topic(spark, d, j)
    ST.start_entry_dedup(_stream(spark, j), f"{j}/out", f"{j}/ck", bounded=True)
    rest.write.parquet(f"{j}/raw/part=2")
    ST.start_entry_dedup(_stream(spark, j), f"{j}/out", f"{j}/ck", bounded=True)
    out = spark.read.parquet(f"{j}/out")
    keys = job("entry_dedup")(spark, d).select("channel_id", "entry_id")
    assert out.count() == out.select("channel_id", "entry_id").distinct().count() == keys.count()


def test_batch_version_rewrite_is_idempotent(spark):
    j = new_job_dir(spark, "upsert-test")
    rows = spark.createDataFrame([(1, "Humidity", 5.0)], "channel_id long, Sensor string, Value double")
    write_batch_version(rows, f"{j}/t", 3)
    write_batch_version(rows, f"{j}/t", 3)
    assert spark.read.parquet(f"{j}/t").count() == 1


def test_fetch_isolates_failures(spark):
    body = '{"created_at": "2024-01-01T00:00:00Z", "note": "made up for the test, ç"}'
    ok = "data:application/json;base64," + base64.b64encode(body.encode()).decode()
    urls = spark.createDataFrame(
        [(1, ok), (2, "file:///nonexistent/made-up.json"), (3, "data:text/plain;base64,LTE=")], "id long, url string"
    )
    got = {r.id: (r.value, r.error) for r in fetch(urls, per_task=2).collect()}
    assert got[1] == (body, None)
    assert got[2][0] is None and got[2][1]
    assert got[3] == ("-1", None)


def test_quarantine_split_is_exact_and_streams(spark, data_root):
    from weatherwire.streaming import quality as Q

    d = f"{data_root}/odd"
    topic = tables.sensor_topic(spark, d)
    clean, bad = Q.split_quarantine(topic)
    assert clean.count() + bad.count() == topic.count()
    assert_same_rows(_rows(bad.select("partition", "offset", "reason", "value_text")),
                     _rows(job("message_quarantine")(spark, d)))
    assert clean.exceptAll(topic).count() == 0
    j = new_job_dir(spark, "quarantine-test")
    stream = spark.readStream.schema(TOPIC_SCHEMA).option("pathGlobFilter", "sensor_topic.parquet").parquet(d)
    Q.start_quarantine(stream, f"{j}/q", f"{j}/c", f"{j}/ck", bounded=True)
    assert spark.read.parquet(f"{j}/q").count() == bad.count()
    assert spark.read.parquet(f"{j}/c").count() == clean.count()


def test_rejects_hold_every_non_ok_reading(spark, data_root):
    from weatherwire.operators import messages as M
    from weatherwire.streaming import quality as Q

    d = f"{data_root}/sf0.001"
    j = new_job_dir(spark, "rejects-test")
    validated = Q.write_rejects(M.decode_messages(tables.sensor_topic(spark, d)), f"{j}/rejects")
    rejects = spark.read.parquet(f"{j}/rejects")
    assert rejects.count() == validated.where(F.col("status") != "ok").count() > 0
    assert rejects.where(F.col("status") == "ok").count() == 0


def test_alert_stream_publishes_each_entry_once(spark, data_root):
    d = f"{data_root}/sf0.001"
    j = new_job_dir(spark, "alerts-test")
    rest = _split_topic(spark, d, j)
    ST.start_alerts(_stream(spark, j), f"{j}/alerts", f"{j}/ck", bounded=True)
    rest.write.parquet(f"{j}/raw/part=2")
    ST.start_alerts(_stream(spark, j), f"{j}/alerts", f"{j}/ck", bounded=True)
    raw = spark.read.json(f"{j}/alerts")
    out = raw.select(F.from_json("value", "channel_id long, entry_id long, Sensor string, alert string").alias("a"))
    keys = out.select("a.channel_id", "a.entry_id", "a.Sensor")
    assert out.count() == keys.distinct().count() > 0
    assert raw.where(F.col("key").isNull()).count() == 0


def test_compaction_leaves_the_stream_its_batch_numbers(spark, data_root):
    """Fold, remove what the fold covers, run another batch: the table equals one that never was folded."""
    import shutil

    from weatherwire.streaming.runs import compact

    j = new_job_dir(spark, "compact-test")
    rest = _split_topic(spark, f"{data_root}/sf0.001", j)
    tables_at = (f"{j}/latest", f"{j}/plain")
    for table in tables_at:
        ST.start_latest_state(_stream(spark, j), table, f"{table}-ck", bounded=True)
    merged = ST.greatest_version(spark, tables_at[0], ["channel_id", "Sensor"], ST.LATEST_ORDER)
    through = compact(spark, tables_at[0], merged.select("channel_id", "Sensor", *ST.LATEST_ORDER, "Value"))
    rest.write.parquet(f"{j}/raw/part=2")
    for table in tables_at:
        ST.start_latest_state(_stream(spark, j), table, f"{table}-ck", bounded=True)
    for batch in range(through + 1):
        shutil.rmtree(f"{tables_at[0]}/batch_id={batch}".removeprefix("file:"))
    assert_same_rows(*(_rows(ST.read_latest_state(spark, table)) for table in tables_at))


def test_polling_feeds_the_fanout(spark):
    """Polled bodies, made up for the test, reach landing, topic and bronze alike."""
    j = new_job_dir(spark, "poll-fanout-test")
    bodies = [f'{{"created_at":"2024-01-0{i}T00:00:00Z","entry_id":{i}}}' for i in range(1, 6)]
    urls = [(i, "data:application/json;base64," + base64.b64encode(b.encode()).decode()) for i, b in enumerate(bodies)]
    channels = spark.createDataFrame([*urls, (9, "file:///nonexistent/made-up.json")], "channel_id long, url string")
    I.start_polling(spark, channels, f"{j}/log", f"{j}/ck", bounded=True)
    log = spark.read.parquet(f"{j}/log")
    assert log.select("poll_id").distinct().count() == log.count()
    stream = spark.readStream.schema(log.schema).parquet(f"{j}/log")
    I.start_fanout(stream, f"{j}/landing", f"{j}/topic", f"{j}/bronze", f"{j}/errors", f"{j}/ck2", bounded=True)
    for found in (I.read_landed(spark, f"{j}/landing"), I.read_topic_messages(spark, f"{j}/topic"), I.read_bronze(spark, f"{j}/bronze")):
        assert {r.value for r in found.select("value").collect()} == set(bodies)
    assert {r.channel_id for r in spark.read.parquet(f"{j}/errors").collect()} == {9}


def test_trailing_line_feeds_are_not_read_over(spark):
    from weatherwire.functions.instants import parse_instant
    from weatherwire.functions.text import digits_to_long

    rows = spark.createDataFrame([("2024-01-01T00:00:00Z\n", "12\n"), ("2024-01-01T00:00:00Z", "12")], "t string, k string")
    got = rows.select(parse_instant(F.col("t")).isNull(), digits_to_long(F.col("k"))).collect()
    assert [tuple(r) for r in got] == [(True, None), (False, 12)]


def test_dated_folders_get_few_files(spark, data_root):
    """A micro-batch writes each date with as many files as its volume needs, not one a task."""
    job = new_job_dir(spark, "files")
    polls = table_stream(spark, f"{data_root}/sf0.001", tables.POLLS, tables.polls(spark, f"{data_root}/sf0.001").schema)
    I.start_fanout(polls, f"{job}/landing", f"{job}/topic", f"{job}/bronze", f"{job}/errors", f"{job}/checkpoint", bounded=True)
    folders = [p for p in Path(job.removeprefix("file:")).glob("landing/*/event_date=*")]
    assert len(folders) > 50
    assert all(len(list(p.glob("*.json"))) == 1 for p in folders)


def test_alerts_follow_the_earliest_copy(spark):
    """Copies of an entry that differ, made up for the test, in one and in several micro-batches."""
    rnd, rows = random.Random(5), []
    for i in range(400):
        at = dt.datetime(2024, 1, 1, 0, 0, rnd.randrange(60), rnd.randrange(1_000_000))
        created = rnd.choice(["2024-01-01T00:00:00.123456Z", "2024-01-01T01:00:00Z", "bad"])
        value = json.dumps({"created_at": created, "entry_id": i % 90, "field3": str(rnd.choice([20, 50, 200])), "field4": str(rnd.choice([10, 20, 40, 85]))})
        rows.append((str(i % 2).encode(), value.encode(), "t", i % 3, i, at, 0))
    topic = spark.createDataFrame(rows, TOPIC_SCHEMA)
    kept = M.entry_dedup(M.decode_messages(topic), carry=["field3", "field4", "field6"])
    want = _rows(kept.select("channel_id", "entry_id", "event_time", F.inline(R.message_alerts())))
    assert any(r[2].microsecond for r in want)
    for parts in (1, 5):
        job_dir = new_job_dir(spark, "copies")
        for part in range(parts):
            topic.where(F.col("offset") % parts == part).coalesce(1).write.parquet(f"{job_dir}/raw/part={part}")
        ST.start_entry_alerts(_stream(spark, job_dir), f"{job_dir}/alerts", f"{job_dir}/checkpoint", bounded=True)
        assert_same_rows(_rows(ST.read_entry_alerts(spark, f"{job_dir}/alerts")), want)


def test_folder_archive_takes_new_files_only(spark, tmp_path):
    """Files of a tree, made up for the test, archived in two runs with new ones in between."""
    texts = {"a/12/at 10:00:00Z.json": '{"created_at": "2024-01-01T10:00:00Z"}', "a/12/None.json": '{"created_at": null}', "b/c/7/x.json": "-1", "top.txt": "{}"}
    later = {"b/c/7/50%20.json": '{"created_at": "2024-01-02", "note": "é"}', "new/8/y.json": "{}"}
    folder, job_dir, want = tmp_path / "landing", new_job_dir(spark, "folder-archive"), set()
    for files in (texts, later, {}):
        for name, text in files.items():
            (folder / name).parent.mkdir(parents=True, exist_ok=True)
            (folder / name).write_text(text, encoding="utf-8")
            if name.endswith(".json") and text.startswith("{"):
                want.add((name, int(name.split("/")[-2]), len(text.encode()), text))
        I.start_folder_archive(spark, folder.as_uri(), job_dir, bounded=True)
        got = I.read_folder_archive(spark, f"{job_dir}/archive", folder.as_uri()).collect()
        assert sorted((r.relative_path, r.channel_id, r.length, r.value) for r in got) == sorted(want)


def test_small_topic_files_share_a_micro_batch(spark, data_root):
    topic, j = tables.sensor_topic(spark, f"{data_root}/sf0.001"), new_job_dir(spark, "topic-bytes")
    topic.repartition(5).write.parquet(f"{j}/topic")
    for most, batches in ((1 << 30, 1), (1, 5)):
        writer = stream_topic(spark, f"{j}/topic", max_bytes=most).writeStream.format("parquet")
        query = run_bounded(writer.option("checkpointLocation", f"{j}/ck{most}"), path=f"{j}/copy{most}")
        assert len([p for p in query.recentProgress if p["numInputRows"]]) == batches
        assert spark.read.parquet(f"{j}/copy{most}").count() == topic.count()

"""Monitoring jobs against plain statements of their rules, over rows made up for the test."""

import datetime as dt
import json
import math
import random
import statistics
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.compare import assert_same_rows
from weatherwire.operators import lookups as K
from weatherwire.operators import messages as M
from weatherwire.operators import outages as O
from weatherwire.operators import trends as T
from weatherwire.plans import monitoring
from weatherwire.spec import TOPIC_SCHEMA
from weatherwire.streaming import runs

START, HOUR, DAY = dt.datetime(2024, 1, 1), dt.timedelta(hours=1), dt.timedelta(days=1)


def rows_of(df):
    return [tuple(r) for r in df.collect()]


def test_last_known_equals_the_rule(spark):
    rnd, topic, polls = random.Random(1), [], []
    for i in range(600):
        arrived = START + HOUR * rnd.randint(0, 200)
        created = (START + HOUR * rnd.randint(0, 200)).isoformat() + "Z" if rnd.random() < 0.9 else "bad"
        body = {"created_at": created, "entry_id": i, "field4": rnd.choice(["20.5", "x", None])}
        topic.append((rnd.choice([b"1", b"2", b"3", None]), json.dumps(body).encode(), "t", i % 2, i, arrived, 0))
        polls.append((i, rnd.randint(1, 4), START + HOUR * rnd.randint(-2, 200)))
    messages = M.timed(M.decode_messages(spark.createDataFrame(topic + topic[:50], TOPIC_SCHEMA)))
    want = []
    for poll, channel, at in polls:
        known = [
            (dt.datetime.fromisoformat(e["created_at"][:-1]), r[5], r[3], r[4], e["field4"])
            for r in topic if r[0] == str(channel).encode() and r[5] <= at and (e := json.loads(r[1]))["created_at"] != "bad"
        ]
        best = max(known, key=lambda k: k[:4], default=None)
        value = 20.5 if best and best[4] == "20.5" else None
        want.append((poll, channel, at, best and best[0], None, value, None, best and (at - best[0]).total_seconds()))
    assert_same_rows(rows_of(K.last_known(spark.createDataFrame(polls, "poll_id long, channel_id long, polled_at timestamp"), messages)), want)


def test_senders_need_an_equal_payload_of_one_channel(spark):
    fields = "created_at string, entry_id long, field1 string, field2 string, field3 string, field4 string, field5 string, field6 string"
    payload = lambda i, value: (f"c{i}", i, None, None, "50", value, None, None)
    keyless = spark.createDataFrame([(0, i, *payload(i, "20")) for i in range(4)], f"partition int, offset long, {fields}")
    known = [(7, *payload(0, "20")), (7, *payload(0, "20")), (7, *payload(1, "20")), (8, *payload(1, "20")), (9, *payload(2, None)), (None, *payload(3, "20"))]
    got = K.senders(keyless, spark.createDataFrame(known, f"channel_id long, {fields}"))
    assert sorted(rows_of(got)) == [(0, 0, 0, 1, 7), (0, 1, 1, 2, None), (0, 2, 2, 0, None), (0, 3, 3, 0, None)]


def plain_history(records):
    found = defaultdict(list)
    for r in records:
        if r["channel_id"] is not None and r["entry_id"] is not None:
            found[r["channel_id"], r["entry_id"]].append(r)
    for key, group in found.items():
        best = max(group, key=lambda r: (r["arrived_at"], r["text"].encode()))
        held = [any(r["source"] == s for r in group) for s in ("topic", "polls", "landing")]
        yield (*key, best["created_at"], *held, len({(r["created_at"], r["field3"], r["field4"], r["field6"]) for r in group}))


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_history_and_senders_of_the_tables(spark, data_root, folder):
    d = f"{data_root}/{folder}"
    history = monitoring.observation_history(spark, d)
    got = history.select("channel_id", "entry_id", "created_at", "in_topic", "in_polls", "in_landing", "versions")
    assert_same_rows(rows_of(got), plain_history(monitoring._records(spark, d).collect()))
    keyless = monitoring.keyless_message_channels(spark, d)
    assert keyless.count() == keyless.select("partition", "offset").distinct().count() > 0
    assert keyless.where("(candidates = 1) != (channel_id IS NOT NULL)").count() == 0


def test_changes_are_found_in_one_reading(spark, tmp_path, monkeypatch):
    """Rows with a null key never match an earlier report."""
    log, fields = str(tmp_path / "log"), "k long, v string"
    runs.log_changes(spark.createDataFrame([(1, "a"), (2, "b"), (3, None), (None, "n")], fields), log, 0, ["k"])
    written = []
    monkeypatch.setattr(runs, "write_batch_version", lambda rows, log, batch_id: written.append(rows))
    current = spark.createDataFrame([(1, "a"), (2, "x"), (4, None), (None, "n")], fields)
    runs.log_changes(current, log, 1, ["k"])
    runs.log_changes(current, log, 1, ["k"], within=current)
    changed = [(2, "x", False), (4, None, False), (None, "n", False)]
    assert_same_rows(rows_of(written[0]), [*changed, (3, None, True), (None, "n", True)])
    assert_same_rows(rows_of(written[1]), changed)
    assert written[0]._jdf.queryExecution().optimizedPlan().toString().count("LogicalRDD") == 1


def plain_shared(outages, neighbors):
    """Looks at every moment at which something begins or ends, and between them."""
    out = lambda c, low, high: any(o[0] == c and o[1] < high and low < o[2] for o in outages)
    at = lambda c, t: any(o[0] == c and o[1] < t < o[2] for o in outages)
    moments = sorted({t for _, *both in outages for t in both})
    for station, near in neighbors.items():
        running, most = None, 0
        for low, high in zip(moments, moments[1:]):
            count = sum(out(n, low, high) for n in near) if out(station, low, high) else 0
            if running is not None and (count < 2 or not at(station, low) or sum(at(n, low) for n in near) < 2):
                yield station, running, low, most
                running, most = None, 0
            if count >= 2:
                running, most = running or low, max(most, count)
        if running is not None:
            yield station, running, moments[-1], most


def test_shared_outages_equal_the_rule(spark):
    rnd, outages = random.Random(3), []
    for channel in range(8):
        at = START + DAY * rnd.randint(0, 5)
        for _ in range(25):
            end = at + DAY * rnd.choice([2, 3, 4, 70])
            outages.append((channel, at, end))
            at = end if rnd.random() < 0.4 else end + DAY * rnd.randint(1, 3)
    neighbors = {c: rnd.sample([x for x in range(8) if x != c], 3 if c else 1) for c in range(8)}
    pairs = spark.createDataFrame([(c, n) for c, near in neighbors.items() for n in near], "channel_id long, neighbor_id long")
    got = O.shared_outages(spark.createDataFrame(outages, "channel_id long, start timestamp, end timestamp"), pairs)
    want = list(plain_shared(outages, neighbors))
    assert len(want) > 20 and {w[3] for w in want} == {2, 3}
    assert_same_rows(rows_of(got), want)


def test_heat_then_dry_equals_the_rule(spark):
    rnd = random.Random(4)
    silent = [(c, START + DAY * (5 * i), None if i % 2 else START + DAY * (5 * i + 2)) for c in range(4) for i in range(1, 9)]
    readings = [(rnd.randint(0, 3), rnd.choice(["Temperature", "Humidity"]), START + HOUR * rnd.randint(0, 1_000), float(rnd.choice([20, 33, 34, 60, 80]))) for _ in range(2_500)]
    want = []
    for channel, since, until in silent:
        near = [r for r in readings if r[0] == channel and since - DAY < r[2] <= since]
        hot = [r[2] for r in near if r[1] == "Temperature" and r[3] > 33]
        dry = [r[2] for r in near if r[1] == "Humidity" and r[3] < 60]
        if hot and dry and max(dry) >= min(hot):
            want.append((channel, since, until, min(hot), max(dry)))
    found = O.heat_then_dry(
        spark.createDataFrame(silent, "channel_id long, silent_since timestamp, silent_until timestamp"),
        spark.createDataFrame(readings, "channel_id long, Sensor string, event_time timestamp, Value float"),
    )
    assert 3 < len(want) < len(silent)
    assert_same_rows(rows_of(found), want)


def test_drift_equals_running_sums(spark):
    rnd, rows = random.Random(5), []
    for channel in range(12):
        for i in range(9 if channel == 0 else rnd.choice([10, 11, 200])):
            rows.append((channel, START + HOUR * i * 3, rnd.gauss(0, 1) + channel % 4 * i / 100 + 40 * (i == 5)))
    want = []
    for channel in range(1, 12):
        own = [(hour, x) for c, hour, x in rows if c == channel]
        middle = statistics.median(x for _, x in own)
        for direction, sign in (("up", 1), ("down", -1)):
            total = peak = 0.0
            since = alarm = begun = None
            for hour, x in own:
                before, total = total, max(0.0, total + sign * max(-3.0, min(3.0, x - middle)) - 0.5)
                since = hour if total > 0 and before == 0 else since
                peak = max(peak, total)
                if alarm is None and total > 8:
                    alarm, begun = hour, since
            want.append((channel, direction, len(own), peak, alarm, begun))
    assert any(w[4] for w in want) and not all(w[4] for w in want)
    assert_same_rows(rows_of(T.drift(spark.createDataFrame(rows, "channel_id long, hour timestamp, deviation double"))), want)


def test_cycles_are_found_again(spark):
    hours = np.arange(0, 366 * 24, 5)  # in Belem, 3 hours behind UTC
    days = hours / 24
    value = 27 + 4 * np.cos(2 * np.pi * (days - 14 / 24)) + 1.5 * np.cos(2 * np.pi * (days - 300) / 365.2425)
    rows = [(1, START + HOUR * (int(h) + 3), "America/Belem", float(v)) for h, v in zip(hours, value)]
    rows += [(2, *r[1:]) for r in rows[:800]]  # not all months
    found = T.cycles(spark.createDataFrame(rows, "channel_id long, event_time timestamp, zone string, Value float"))
    (channel, n, level, day, hour, year, peak, rest), = rows_of(found)
    assert (channel, n) == (1, len(hours)) and rest < 1e-4
    for got, want in ((level, 27), (day, 4), (hour, 14), (year, 1.5), (peak, 300)):
        assert math.isclose(got, want, abs_tol=1e-3), (got, want)


def test_jobs_of_the_odd_tables(spark, data_root):
    d = f"{data_root}/odd"
    for job in ("last_known_at_poll", "poll_interval_plan", "shared_outages", "heat_dry_silence", "sensor_drift", "temperature_cycles"):
        found = getattr(monitoring, job)(spark, d)
        keys = {"last_known_at_poll": ["poll_id"], "poll_interval_plan": ["channel_id", "interval_s"], "sensor_drift": ["channel_id", "direction"]}.get(job, found.columns[:2])
        assert found.count() == found.select(*keys).distinct().count(), job
    assert monitoring.poll_interval_plan(spark, d).where("recommended").groupBy("channel_id").count().where(F.col("count") != 1).count() == 0

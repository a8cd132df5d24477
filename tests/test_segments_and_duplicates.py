"""Line segments and duplicate stations against brute force, over rows made up for the test."""

import datetime as dt
import random
import unicodedata
from itertools import combinations, product

import numpy as np
import pytest
from pyspark.sql import functions as F

from weatherwire.operators import duplicates, segments
from weatherwire.operators import messages as M
from weatherwire.operators import series as SE
from weatherwire.operators.geo import EARTH_RADIUS_KM
from weatherwire.sources import tables

START = dt.datetime(2024, 1, 1)


def one_line_fits(points, error):
    """Whether a line meets every interval: if so, one through two of their ends does, or a level one."""
    t, y = np.array(points, float).T
    slack = 1e-7 * np.abs(y) + 1e-9
    low, high = y - error - slack, y + error + slack
    if len(set(t)) == 1:
        return low.max() <= high.min()
    for (i, j), (a, b) in product(combinations(range(len(t)), 2), product((-error, error), repeat=2)):
        if t[i] != t[j]:
            line = y[i] + a + (y[j] + b - y[i] - a) / (t[j] - t[i]) * (t - t[i])
            if ((line >= low) & (line <= high)).all():
                return True
    return False


def fewest(points, error):
    runs, start = 0, 0
    while start < len(points):
        end = start + 1
        while end < len(points) and one_line_fits(points[start : end + 1], error):
            end += 1
        runs, start = runs + 1, end
    return runs


def made_up_series(seed, length):
    """A wandering series with jumps, ties in time and stretches on one value."""
    rnd, t, y, out = random.Random(seed), 0, 20.0, []
    for _ in range(length):
        t += rnd.choice([0, 1, 60, 60, 60, 3600])
        y += rnd.choice([0, 0, 0, 0.5, -0.5, 0.25, rnd.uniform(-3, 3)])
        out.append((t, float(np.float32(y))))
    return out


def check_lines(rows, series, error):
    """Runs follow each other without a gap and stay within the error; returns their number."""
    at = 0
    for r in sorted(rows, key=lambda r: r.first_entry_id):
        assert r.first_entry_id == at
        own = series[at : at + r.readings]
        begin, end = (r.start_time - START).total_seconds(), (r.end_time - START).total_seconds()
        assert (begin, end) == (own[0][0], own[-1][0])
        for t, y in own:
            line = r.start_value + (r.end_value - r.start_value) * ((t - begin) / (end - begin) if end > begin else 0)
            assert abs(line - y) <= error + 1e-6 * abs(y)
        if begin == end:
            assert r.start_value == r.end_value
        at += r.readings
    assert at == len(series)
    return len(rows)


def elements_of(spark, series):
    rows = [(c, "Temperature", i, START + dt.timedelta(seconds=t), y) for c, s in series.items() for i, (t, y) in enumerate(s)]
    return spark.createDataFrame(rows, "channel_id long, Sensor string, entry_id long, event_time timestamp, Value float")


@pytest.mark.parametrize("parts", [1, 7])
def test_segments_are_the_fewest(spark, monkeypatch, parts):
    """However the series are cut into parts, short ones have the fewest runs."""
    monkeypatch.setattr(segments, "cut", lambda df, keys, order: df.repartitionByRange(parts, *keys, *order).withColumn("_part", F.spark_partition_id()).checkpoint())
    series = {seed: made_up_series(seed, 60) for seed in range(12)} | {99: [(i, 5.0) for i in range(300)], 100: [(0, 1.0)]}
    got = segments.segments(elements_of(spark, series)).collect()
    for channel, own in series.items():
        assert check_lines([r for r in got if r.channel_id == channel], own, 1.0) == (fewest(own, 1.0) if len(own) < 100 else 1)


def test_borders_cost_few_segments(spark, monkeypatch):
    """A long series over many parts has at most 2 % more runs, plus one, than in one piece."""
    series = {1: made_up_series(5, 20_000)}
    count = []
    for parts in (1, 40):
        monkeypatch.setattr(segments, "cut", lambda df, keys, order, n=parts: df.repartitionByRange(n, *keys, *order).withColumn("_part", F.spark_partition_id()).checkpoint())
        count.append(check_lines(segments.segments(elements_of(spark, series)).collect(), series[1], 1.0))
    assert count[0] <= count[1] <= 1.02 * count[0] + 1


def test_sensors_without_an_allowed_error_are_met_exactly(spark):
    elements = elements_of(spark, {1: [(0, 1.0), (60, 1.5), (120, 2.0), (180, 2.25)]}).withColumn("Sensor", F.lit("Wind"))
    got = segments.segments(elements).orderBy("start_time").collect()
    assert [(r.readings, round(r.start_value, 5), round(r.end_value, 5)) for r in got] == [(3, 1.0, 2.0), (1, 2.25, 2.25)]


def test_segments_of_a_topic_hold_every_reading(spark, data_root):
    elements = SE.series_elements(M.decode_messages(tables.sensor_topic(spark, f"{data_root}/sf0.001"))).checkpoint()
    runs = segments.segments(elements).checkpoint()
    total = lambda df, n: {(r[0], r[1]): r[2] for r in df.groupBy("channel_id", "Sensor").agg(n).collect()}
    assert total(runs, F.sum("readings")) == total(elements, F.count("*"))
    assert runs.count() == runs.select("channel_id", "Sensor", "first_entry_id").distinct().count() < elements.count()


def edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        row, above = [i], row
        for j, y in enumerate(b, 1):
            row.append(min(above[j] + 1, row[-1] + 1, above[j - 1] + (x != y)))
    return row[-1]


def test_duplicate_stations_equal_brute_force(spark):
    rnd = random.Random(3)
    names = ["São  João", "sao joao", "SAO JOÃO 2", "Belém", "belem ", "Belem-1", "Be", "", "B", "Ana", None, "Estação Norte", "Estacao Nort", "stacao norte"]
    spots = [(-1.45, -48.5), (0.0, 0.0), (0.0, 179.999), (0.0, -179.999), (89.999, 10.0), (None, None), (float("nan"), 1.0)]
    rows = []
    for i in rnd.sample(range(1000), 260):
        lat, lon = rnd.choice(spots)
        rows.append((i, lat and lat + rnd.choice([0, 0, 0.004, 0.008, 0.016]), lon, rnd.choice(names)))
    plain = lambda s: " ".join("".join(c for c in unicodedata.normalize("NFD", s) if not unicodedata.combining(c)).lower().split())

    def near(a, b):
        if None in (*a, *b):
            return False
        (p, q), dl = np.radians([a[1], b[1]]), np.radians(b[2] - a[2])
        h = np.sin((q - p) / 2) ** 2 + np.cos(p) * np.cos(q) * np.sin(dl / 2) ** 2
        return 2 * EARTH_RADIUS_KM * np.arcsin(np.sqrt(min(h, 1))) <= 1 and edits(plain(a[3]), plain(b[3])) <= 2

    links = [(a[0], b[0]) for a, b in combinations(rows, 2) if near(a, b)]
    least = {r[0]: r[0] for r in rows}
    while any(least[a] != least[b] for a, b in links):
        for a, b in links:
            least[a] = least[b] = min(least[a], least[b])
    sizes = list(least.values())
    got = duplicates.same_stations(spark.createDataFrame(rows, "listing_id long, latitude double, longitude double, name string")).collect()
    assert {r.listing_id: (r.station_id, r.listings) for r in got} == {i: (c, sizes.count(c)) for i, c in least.items()}
    assert len(got) == len(rows)


def test_links_along_a_chain_reach_the_smallest(spark):
    ids = random.Random(4).sample(range(200), 200)
    links = spark.createDataFrame(list(zip(ids, ids[1:], strict=False)), "a long, b long")
    assert {tuple(r) for r in duplicates.smallest_linked(links).collect()} == {(i, 0) for i in ids}


def test_no_rows(spark):
    assert duplicates.same_stations(spark.createDataFrame([], "listing_id long, latitude double, longitude double, name string")).count() == 0
    assert segments.segments(elements_of(spark, {})).count() == 0

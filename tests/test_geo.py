"""Nearest stations against all pairs, and stations against their neighbours, made up for the test."""

import datetime as dt

import numpy as np

from tests.compare import assert_same_rows
from weatherwire.operators import geo
from weatherwire.operators.trends import drift


def test_a_crowded_city_is_searched_in_small_cells(spark):
    rnd = np.random.default_rng(1)
    city = np.column_stack([-1.45 + rnd.normal(0, 0.01, 900), -48.5 + rnd.normal(0, 0.01, 900)])
    country = np.column_stack([rnd.uniform(-80, 80, 60), rnd.uniform(-180, 180, 60)])
    places = np.radians(np.concatenate([city, country]))
    rows = [(i, *map(float, np.degrees(p))) for i, p in enumerate(places)] + [(960, None, None)]
    stations = spark.createDataFrame(rows, "channel_id long, latitude double, longitude double")

    lat, lon = places.T
    part = np.sin((lat[:, None] - lat) / 2) ** 2 + np.cos(lat)[:, None] * np.cos(lat) * np.sin((lon[:, None] - lon) / 2) ** 2
    away = 2 * geo.EARTH_RADIUS_KM * np.arcsin(np.sqrt(np.minimum(part, 1)))
    np.fill_diagonal(away, np.inf)
    got = {(r["channel_id"], r["rank"]): (r["neighbor_id"], r["distance_km"]) for r in geo.nearest(stations, 3).collect()}
    assert len(got) == 3 * 960
    for i, own in enumerate(np.argsort(away, axis=1)[:, :3]):
        for rank, j in enumerate(own, 1):
            assert got[i, rank][0] == j and abs(got[i, rank][1] - away[i, j]) < 1e-6

    points = geo._unit_vector(stations.where("latitude IS NOT NULL"), "latitude", "longitude", "")
    size = geo._first_cell(points, 0.01, 30)
    assert geo.SMALLEST_CELL < size < 0.001
    assert geo._cells(points, size, "").groupBy("cell").count().where("count > 60").count() == 0


def test_neighbor_deviation_equals_the_rule_in_one_reading(spark):
    """A neighbour listed twice counts twice; hours that only one side has are left out."""
    hour = lambda h: dt.datetime(2024, 1, 1, h)
    means = {(1, 0): 10.0, (1, 1): 11.0, (2, 0): 12.0, (3, 0): 18.0, (3, 1): 5.0, (3, 2): 7.0, (4, 0): 1.0, (4, 2): 2.0}
    near = [(1, 2), (1, 3), (2, 1), (2, 1), (2, 3), (3, 4), (5, 1)]
    hourly = spark.createDataFrame([(c, hour(h), m) for (c, h), m in means.items()], "channel_id long, hour timestamp, mean_value double")
    found = geo.neighbor_deviation(hourly, spark.createDataFrame(near, "channel_id long, neighbor_id long"))
    want = []
    for (c, h), m in means.items():
        theirs = [means[n, h] for own, n in near if own == c and (n, h) in means]
        if theirs:
            want.append((c, hour(h), m, sum(theirs) / len(theirs), len(theirs), m - sum(theirs) / len(theirs)))
    assert_same_rows([tuple(r) for r in found.collect()], want)
    scans = [line for line in found._jdf.queryExecution().optimizedPlan().toString().splitlines() if "LogicalRDD" in line and "mean_value" in line]
    assert len(scans) == 1


def test_drift_shuffles_once_by_channel(spark):
    plan = drift(spark.createDataFrame([], "channel_id long, hour timestamp, deviation double"))._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") == 1

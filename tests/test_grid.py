"""The regular grid against a plain statement of its rule, over series made up for the test."""

import datetime as dt
import random

from tests.compare import assert_same_rows
from weatherwire.operators.series import regular_grid

START, STEP = dt.datetime(2024, 1, 1), dt.timedelta(minutes=10)
ELEMENTS = "channel_id long, Sensor string, entry_id long, event_time timestamp, Value float"


def plain_grid(elements):
    down = lambda t: t - (t - START) % STEP
    for series in {e[:2] for e in elements}:
        own = sorted((e[3], e[2], e[4]) for e in elements if e[:2] == series)
        t = down(own[0][0])
        while t <= down(own[-1][0]):
            best = max((e for e in own if e[0] <= t), default=None)
            fresh = best is not None and t - best[0] <= dt.timedelta(hours=1)
            yield (*series, t, best[0] if fresh else None, best[2] if fresh else None)
            t += STEP


def test_grid_equals_the_rule(spark):
    rnd, rows = random.Random(4), []
    for channel, gaps in ((1, [0, 20, 300]), (2, [600, 1200, 4200]), (3, [3600, 86_400, 700_000])):
        at = START - dt.timedelta(seconds=rnd.choice([0, 1, 599]))
        for i in range(80):
            rows.append((channel, "Temperature", i % 50, at, float(i)))
            at += dt.timedelta(seconds=rnd.choice(gaps), microseconds=rnd.choice([0, 0, 1]))
    rows += [(4, "Humidity", 1, START, 1.0), (5, "Humidity", 1, START + STEP / 3, 1.0)]  # one element, on the grid and beside it
    rows += [(6, "Humidity", i, START - dt.timedelta(days=60 * 365) + STEP * i / 3, 1.0) for i in range(9)]  # before 1970
    rows += [(7, "Humidity", i, START + STEP * (i > 1), float(i)) for i in (1, 0, 2, 3)]  # equal times
    got = regular_grid(spark.createDataFrame(rows + rows[:40], ELEMENTS))
    assert_same_rows([tuple(r) for r in got.collect()], plain_grid(rows))
    assert regular_grid(spark.createDataFrame([], ELEMENTS)).count() == 0


def test_grid_points_are_made_after_the_last_shuffle(spark):
    """The grid has far more rows than the elements."""
    plan = regular_grid(spark.createDataFrame([], ELEMENTS))._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") == 2
    assert plan.rindex("explode(sequence(") < plan.index("Exchange")

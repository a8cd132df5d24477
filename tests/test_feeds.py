"""Fetching feeds: requests of a task overlap, and failures stay in their rows."""

import datetime as dt
import time
from base64 import b64encode
from urllib.request import urlopen

import pytest
from weatherwire.sources.feeds import fetch, get


def slow(url: str, timeout_s: float) -> tuple[int, bytes]:
    """A made-up request that takes half a second and fails for some URLs."""
    time.sleep(0.5)
    if url.endswith("3"):
        raise TimeoutError("no answer")
    return 200, url.encode() + b"\xff"


def test_requests_of_a_task_overlap(spark):
    urls = spark.createDataFrame([(i, f"feed:{i}") for i in range(50)], "id int, url string")
    got = fetch(urls, request=slow)
    assert got.rdd.getNumPartitions() == 1
    start = time.monotonic()
    rows = {r["id"]: r for r in got.collect()}
    assert time.monotonic() - start < 10  # one after another, they take 25 s
    assert len(rows) == 50
    for i, row in rows.items():
        if i % 10 == 3:
            assert (row["value"], row["error"], row["http_status"]) == (None, "TimeoutError: no answer", None)
        else:
            assert (row["value"], row["error"], row["http_status"]) == (f"feed:{i}\ufffd", None, 200)
        assert 400 < row["elapsed_ms"] < 5_000


def test_tasks_do_not_grow_with_the_urls(spark):
    urls = spark.range(5000).selectExpr("id", "concat('feed:', id) url")
    got = fetch(urls, per_task=10, request=lambda url, timeout_s: (200, url.encode()))
    assert got.rdd.getNumPartitions() == int(spark.conf.get("spark.sql.shuffle.partitions"))
    assert sorted((r["id"], r["value"]) for r in got.collect()) == [(i, f"feed:{i}") for i in range(5000)]


def test_data_urls_are_read_as_urllib_reads_them():
    """Texts made up for the test, in every form that such a URL can have."""
    packed = b64encode('{"note": "ç, 50%"}'.encode()).decode()
    for url in (f"data:application/json;base64,{packed}", f"data:;base64,{packed.replace('=', '%3D')}", "data:,a%20b,c", "data:text/plain;charset=utf-8,%C3%A7+1 ", "data:,"):
        assert get(url, 1.0) == (200, urlopen(url).read())
    for url in ("data:no-comma", "data:;base64,abcde"):
        with pytest.raises(ValueError):
            urlopen(url)
        with pytest.raises(ValueError):
            get(url, 1.0)


def test_data_urls_cost_no_response():
    """Nothing is sent for them, so reading one takes a fraction of a request's time."""
    url = "data:application/json;base64," + b64encode(b'{"created_at": null}' * 10).decode()

    def seconds(read) -> float:
        start = time.perf_counter()
        for _ in range(2000):
            read(url)
        return time.perf_counter() - start

    assert min(seconds(lambda u: get(u, 1.0)) for _ in range(3)) < min(seconds(lambda u: urlopen(u).read()) for _ in range(3)) / 3


def test_columns_beside_the_url_stay_as_they_are(spark):
    at = dt.datetime(2024, 1, 1, 0, 0, 0, 123456)
    rows = [(1, at, None, [1, None], "data:,a"), (None, None, 2**60 + 1, None, "data:,")]
    got = fetch(spark.createDataFrame(rows, "id int, at timestamp, n long, parts array<int>, url string")).collect()
    assert sorted((tuple(r)[:7] for r in got), key=str) == sorted(((*rows[0], "a", None), (*rows[1], "", None)), key=str)


def test_no_urls(spark):
    assert fetch(spark.createDataFrame([], "url string")).collect() == []

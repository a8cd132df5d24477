"""HTTP feeds: fetch many latest-entry URLs in parallel on the executors.

Each executor task keeps many requests going at once and turns every failure into an
``error`` value for that row only. Any scheme ``urllib`` handles works (``https:``,
``http:``, ``file:``, ``data:``).
"""

from __future__ import annotations

import time
from base64 import b64decode
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from urllib.parse import unquote_to_bytes

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

RESULT = [T.StructField("value", T.StringType()), T.StructField("error", T.StringType()), T.StructField("http_status", T.IntegerType()), T.StructField("elapsed_ms", T.IntegerType())]


def get(url: str, timeout_s: float) -> tuple[int, bytes]:
    """Status and body of one URL. The whole answer has to arrive within the timeout, so a
    server that sends a byte now and then can't hold up the others. A ``data:`` URL holds its
    answer, so it is decoded without the headers and streams of a response."""
    if url.startswith("data:"):
        return 200, _data_in(url)
    import urllib.request

    end, parts = time.monotonic() + timeout_s, []
    with urllib.request.urlopen(url, timeout=timeout_s) as response:
        while part := response.read1(1 << 16):
            parts.append(part)
            if time.monotonic() > end:
                raise TimeoutError(f"no complete answer within {timeout_s:g} s")
        return response.status or 200, b"".join(parts)  # schemes without a status have answered


def _data_in(url: str) -> bytes:
    """What a ``data:`` URL holds."""
    media_type, data = url.strip().removeprefix("data:").split(",", 1)
    content = unquote_to_bytes(data)
    return b64decode(content) if media_type.endswith(";base64") else content


def _timed(request: Callable[[str, float], tuple[int, bytes]], url: str, timeout_s: float) -> tuple[str | None, str | None, int | None, int]:
    """The columns of ``RESULT`` for one URL."""
    start = time.monotonic()
    try:
        status, body = request(url, timeout_s)
        value, error = body.decode("utf-8", errors="replace"), None
    except Exception as problem:  # every failure becomes this row's error
        value, error, status = None, f"{type(problem).__name__}: {problem}", getattr(problem, "code", None)
    return value, error, status, int((time.monotonic() - start) * 1000)


def fetch(
    urls: DataFrame, url_col: str = "url", timeout_s: float = 10.0, per_task: int = 100, request: Callable[[str, float], tuple[int, bytes]] = get
) -> DataFrame:
    """Add ``value`` (response text), ``error``, ``http_status`` and ``elapsed_ms`` to every
    row. A task makes ``per_task`` requests at the same time. There is a task for every
    ``per_task`` URLs, so that it takes about one timeout at most, however many feeds are
    down, but no more tasks than a shuffle has partitions: with more URLs, each task takes more of them.
    ``request`` makes one request, for feeds that need headers or another client."""

    def requests(batches):
        import pyarrow as pa

        def take_turns(waiting, found):
            for i, url in waiting:
                found[i] = _timed(request, url, timeout_s)

        with ThreadPoolExecutor(per_task) as pool:
            for rows in batches:
                # All threads draw from one iterator: a future for each URL takes longer than a quick answer.
                waiting, found = enumerate(rows.column(url_col).to_pylist()), [None] * rows.num_rows
                for thread in [pool.submit(take_turns, waiting, found) for _ in range(min(per_task, rows.num_rows))]:
                    thread.result()
                kinds = (pa.string(), pa.string(), pa.int32(), pa.int32())
                columns = [pa.array([answer[i] for answer in found], kind) for i, kind in enumerate(kinds)]
                yield pa.RecordBatch.from_arrays([*rows.columns, *columns], names=[*rows.schema.names, *[f.name for f in RESULT]])

    most = int(urls.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    spread = urls.repartition(min(-(-urls.count() // per_task) or 1, most))
    return spread.mapInArrow(requests, T.StructType([*urls.schema.fields, *RESULT]))


def data_url(body) -> F.Column:
    """A ``data:`` URL carrying the UTF-8 bytes of a text column."""
    return F.concat(F.lit("data:application/json;base64,"), F.base64(F.encode(body, "UTF-8")))

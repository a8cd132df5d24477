"""Stretches of text that repeat the same words over and over.

A run is a stretch of words in which each equals the word one period before. The words of a
text are read once, in order; a word that occurred before lies on the diagonal of that lag
and adds one to the diagonal's match length. Where a diagonal ends, its run is emitted if it
is long enough.

Common words have far too many earlier occurrences to follow. So a word counts together
with those behind it, in groups of 1, 2, 4, 8 ... words, and periods of up to a group's
length (and over half of it) are looked for there. A run that holds its period four times
has the group again exactly one period later and nowhere nearer, so the nearest earlier
occurrence is the only one that matters, and a single diagonal is active for each length."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from weatherwire.llm.tables import free_name, quoted

#: A run has so many words and holds its period so many times. The periods can't be fewer.
SHORTEST, TIMES = 6, 4


def recurrences(words: list[bytes]) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For groups of 1, 2, 4 ... words: their size, the places where a group starts that
    occurred before, and the distance to its nearest earlier occurrence. Only distances
    over half the size and up to it are listed."""
    numbers: dict[bytes, int] = {}
    group = np.fromiter((numbers.setdefault(w, len(numbers)) for w in words), np.int64, len(words))
    at, size = np.arange(len(words)), 1
    while TIMES * (size // 2 + 1) <= len(words) and len(at):
        order = np.argsort(group, kind="stable")
        ordered, places = group[order], at[order]
        again = ordered[1:] == ordered[:-1]
        lag = np.where(again, places[1:] - places[:-1], 0)
        near = (lag > size // 2) & (lag <= size)
        found = np.argsort(places[1:][near])
        yield size, places[1:][near][found], lag[near][found]
        # A group of twice the size recurs only if both its halves do.
        number = np.full(len(words) + size, -1)
        recurs = np.append(again, False) | np.append(False, again)
        number[places[recurs]] = np.cumsum(np.append(True, ~again))[recurs]
        at = np.sort(places[recurs])
        at = at[number[at + size] >= 0]
        group = number[at] * (len(words) + 1) + number[at + size]
        size *= 2


def find_runs(words: list[bytes]) -> list[tuple[int, int, int]]:
    """``(start, length, period)`` of each run in a list of words, by start and period. No
    word beside a run could extend it, and its period is the smallest that it has."""
    runs = []
    for size, places, lags in recurrences(words):
        active = matches = last = 0
        for place, lag in zip([*places.tolist(), len(words)], [*lags.tolist(), 0], strict=True):
            if lag == active and place == last + 1:
                matches += 1
            else:
                length = matches + size - 1 + active
                if active and length >= max(SHORTEST, TIMES * active):
                    runs.append((last - matches + 1 - active, length, active))
                active, matches = lag, 1
            last = place
    return sorted(runs, key=lambda run: (run[0], run[2]))


def collapse(words: list[bytes], runs: list[tuple[int, int, int]]) -> list[bytes]:
    """The words without those that repeat a run's first period."""
    if not runs:
        return words
    edges = np.zeros(len(words) + 1, np.int64)
    for start, length, period in runs:
        edges[start + period] += 1
        edges[start + length] -= 1
    return [words[i] for i in np.flatnonzero(np.cumsum(edges[:-1]) == 0)]


def collapse_runs(documents: DataFrame, text: str = "text") -> DataFrame:
    """``documents`` with ``runs``, an array of ``(start, length, period)`` in words, and
    ``collapsed_text``, the words joined by one space without those that repeat a run's
    first period. Words are separated by ASCII white space. Null texts have no words: their
    runs and text are empty. Columns of these names are replaced."""

    @F.arrow_udf("struct<runs: array<struct<start: long, length: long, period: long>>, text: string>")
    def of(texts: pa.Array) -> pa.Array:
        found, ends, kept = [], [0], []
        for t in texts.cast(pa.binary()):
            words = (t.as_py() or b"").split()
            runs = find_runs(words)
            found += runs
            ends.append(len(found))
            kept.append(b" ".join(collapse(words, runs)))
        parts = np.array(found, np.int64).reshape(-1, 3)
        runs = pa.StructArray.from_arrays([pa.array(parts[:, i]) for i in range(3)], names=["start", "length", "period"])
        listed = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), runs)
        return pa.StructArray.from_arrays([listed, pa.array(kept, pa.binary()).cast(pa.string())], names=["runs", "text"])

    found = free_name(documents, "found")
    kept = [c for c in documents.columns if c not in ("runs", "collapsed_text")]
    return documents.withColumn(found, of(text)).select(*map(quoted, kept), F.col(found)["runs"].alias("runs"), F.col(found)["text"].alias("collapsed_text"))

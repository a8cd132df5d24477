"""Removing passages that an earlier document has, by Rabin-Karp hashes of word windows.

Every window of ``window`` words has a rolling hash. To count only those that can
repeat, each window is first represented by the smallest hash of the half-length windows
inside it: equal windows have equal representatives, neighbours mostly share theirs, and
a representative that a single document has rules out all its windows. The hashes of
the others are counted in Spark. A window whose hash an earlier document has is removed,
and overlapping ones merge into one maximal interval."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from weatherwire.llm.tables import free_name, materialize, quoted

BASE = 0x9E3779B97F4A7C15
INVERSE = pow(BASE, -1, 1 << 64)


class _Powers:
    """Powers of the base and of its inverse modulo 2**64, as many as were needed so far."""

    up = down = np.ones(1, np.uint64)

    @classmethod
    def first(cls, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(cls.up) < n:
            size = max(n, 2 * len(cls.up))
            cls.up, cls.down = (
                np.cumprod(np.concatenate([np.ones(1, np.uint64), np.full(size - 1, b)]), dtype=np.uint64) for b in (np.uint64(BASE), np.uint64(INVERSE))
            )
        return cls.up[:n], cls.down[:n]


def rolling_hashes(words: np.ndarray, window: int) -> np.ndarray:
    """The hash of each run of ``window`` word hashes; none if there are fewer words."""
    if len(words) < window:
        return np.zeros(0, np.uint64)
    up, down = _Powers.first(len(words))
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(words * up, dtype=np.uint64)])
    return (sums[window:] - sums[:-window]) * down[: len(words) - window + 1]


def word_hashes(words: list[bytes]) -> np.ndarray:
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))


def representatives(words: np.ndarray, window: int) -> np.ndarray:
    """For each window, the smallest hash of the half-length windows in it."""
    half = (window + 1) // 2
    inner = rolling_hashes(words, half)
    if len(words) < window:
        return np.zeros(0, np.uint64)
    width = window - half + 1
    least = inner
    reach = 1
    while 2 * reach <= width:
        least = np.minimum(least[: len(least) - reach], least[reach:])
        reach *= 2
    return np.minimum(least[: len(inner) - width + 1], least[width - reach :]) if reach < width else least


def _lists(arrays: list[np.ndarray]) -> pa.Array:
    ends = np.concatenate([[0], np.cumsum([len(x) for x in arrays])]).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate([*arrays, np.zeros(0, np.uint64)]).view(np.int64)))


def _unlist(column: pa.Array) -> list[np.ndarray]:
    return [np.zeros(0, np.uint64) if x is None else x for x in (None if not v.is_valid else v.values.to_numpy().view(np.uint64) for v in column)]


def _shared(hashes: DataFrame) -> DataFrame:
    """``(doc_id, hash, first)`` for each of a document's ``hashes`` that other documents have too."""
    hashed = hashes.select("doc_id", F.explode("hashes").alias("hash"))
    firsts = hashed.groupBy("hash").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last")).where("first < last")
    return hashed.join(firsts.select("hash", "first"), "hash")


def remove_repeats(documents: DataFrame, window: int = 50, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``documents`` with ``n_words``, ``n_removed`` and ``kept_text``: each row's words, joined
    by one space, without those covered by a window of ``window`` words that also starts
    in a document with a smaller id. Windows are judged on the texts as given.

    Words are separated by ASCII white space. Null texts have no words. Rows that share
    an id are one document and don't repeat one another; rows without an id stay whole."""

    @F.arrow_udf("array<long>")
    def candidates(texts: pa.Array) -> pa.Array:
        words = (word_hashes((t or b"").split()) for t in texts.cast(pa.binary()).to_pylist())
        return _lists([np.unique(representatives(w, window)) for w in words])

    @F.arrow_udf("array<long>")
    def hashes(texts: pa.Array, shared: pa.Array) -> pa.Array:
        found = []
        for t, own in zip(texts.cast(pa.binary()).to_pylist(), _unlist(shared), strict=True):
            words = word_hashes((t or b"").split())
            found.append(np.unique(rolling_hashes(words, window)[np.isin(representatives(words, window), own)]))
        return _lists(found)

    @F.arrow_udf("struct<n_words: long, n_removed: long, kept_text: string>")
    def cut(texts: pa.Array, repeated: pa.Array) -> pa.Array:
        total, removed, kept = [], [], []
        for t, own in zip(texts.cast(pa.binary()).to_pylist(), _unlist(repeated), strict=True):
            words = (t or b"").split()
            total.append(len(words))
            if len(own):
                starts = np.isin(rolling_hashes(word_hashes(words), window), own)
                edges = np.zeros(len(words) + 1, np.int64)
                edges[: len(starts)] += starts
                edges[window:] -= starts
                words = [words[i] for i in np.flatnonzero(np.cumsum(edges[:-1]) == 0)]
            removed.append(total[-1] - len(words))
            kept.append(b" ".join(words))
        return pa.StructArray.from_arrays(
            [pa.array(total, pa.int64()), pa.array(removed, pa.int64()), pa.array(kept, pa.binary()).cast(pa.string())], names=["n_words", "n_removed", "kept_text"]
        )

    key, content = F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text")
    gather = lambda found: materialize(found.groupBy("doc_id").agg(F.collect_set("hash").alias("hashes")))

    halves = materialize(documents.where(key.isNotNull()).select(key, candidates(content).alias("hashes")))
    suspects = gather(_shared(halves))
    texts = documents.select(key, content).join(suspects, "doc_id")
    windows = materialize(texts.select("doc_id", hashes("text", "hashes").alias("hashes")))
    own, found, result = (free_name(documents, name) for name in ("own_id", "repeated", "cut"))
    repeated = gather(_shared(windows).where("first < doc_id")).select(F.col("doc_id").alias(own), F.col("hashes").alias(found))
    joined = documents.join(repeated, documents[doc_id].cast("long") == F.col(own), "left")
    added = joined.withColumn(result, cut(F.col(text), F.col(found)))
    kept = [quoted(c) for c in documents.columns if c not in ("n_words", "n_removed", "kept_text")]
    return added.select(*kept, f"{result}.n_words", f"{result}.n_removed", f"{result}.kept_text")

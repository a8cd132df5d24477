"""Exact top-k inner-product search by an impact-ordered, score-at-a-time index.

Components are quantised to integers, and a block of vectors is indexed as posting
segments by the power of two of their impact. Segments are added to the scores in
descending order of impact, for many queries at once. What is left of a vector can change a score by at
most the product of two norms, so each score has a lower and an upper bound at any time.
Once the rows whose upper bound reaches the k-th lower bound are few, no other row can
be a member, and these are scored exactly."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from weatherwire.llm.tables import materialize

#: The fewest vectors in an indexed block, the most components of a block or of the queries
#: sent to it together, and the queries scored at once.
BLOCK, HELD, STRIP = 4_096, 1 << 21, 256
#: Share of rows that may stay possible members when the scan of segments ends, and the
#: share of the squared impacts left from which on that is looked at.
MEMBERS, CHECK = 1 / 32, 1 / 8


def quantise(vector: Column, scale: int) -> Column:
    """Integer impacts ``floor(scale * x)``; null if a component is null or not finite."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.when(finite, F.transform(vector, lambda x: F.floor(x.cast("double") * scale).cast("long")))


class ImpactIndex:
    """Posting segments of a block of integer vectors, in descending order of impact. A
    segment holds the components between two powers of two, by the rows that have any."""

    def __init__(self, ids: np.ndarray, rows: np.ndarray):
        order = np.argsort(ids)
        self.ids, self.rows = ids[order], rows[order]
        bands = np.frexp(np.abs(self.rows).astype(float))[1]
        self.largest = largest = int(np.abs(self.rows).max(initial=0))
        held_in = np.float32 if largest < 1 << 24 else np.float64
        self.segments = []
        for band in range(largest.bit_length(), 0, -1):
            held = np.where(bands == band, self.rows, 0)
            own = np.flatnonzero(held.any(axis=1))
            self.segments.append((own, held[own].astype(held_in), np.square(held[own].astype(float)).sum(axis=1)))

    def top(self, query_ids: np.ndarray, queries: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Query position, row id and exact score of the ``k`` best rows of each query, itself excluded."""
        # Single precision holds every score only if the queries' impacts are small too; they come from all blocks.
        highest = self.largest * int(np.abs(queries).max(initial=0)) * self.rows.shape[1]
        exact_in = np.float32 if highest < 1 << 24 else np.float64
        scores, asked = np.zeros((len(self.ids), len(queries)), exact_in), queries.T.astype(exact_in)
        own_row = np.minimum(np.searchsorted(self.ids, query_ids), len(self.ids) - 1)
        own = self.ids[own_row] == query_ids
        energy = np.square(self.rows.astype(float)).sum(axis=1)
        size, total = np.linalg.norm(queries.astype(float), axis=1), energy.sum()
        member = None
        for rows, impacts, squares in self.segments:
            scores[rows] += impacts.astype(exact_in, copy=False) @ asked
            energy[rows] -= squares
            if energy.sum() < CHECK * total:
                member = self._possible(scores, energy, size, own_row, own, k)
                if member.sum() <= MEMBERS * member.size:
                    break
        if member is None:
            member = self._possible(scores, energy, size, own_row, own, k)
        query, row = np.nonzero(member.T)
        exact = np.concatenate([
            np.einsum("ij,ij->i", queries[query[s : s + 65536]], self.rows[row[s : s + 65536]]) for s in range(0, len(row), 65536)
        ] or [np.zeros(0, np.int64)])
        order = np.lexsort((self.ids[row], -exact, query))
        query, row, exact = query[order], row[order], exact[order]
        place = np.arange(len(query)) - np.searchsorted(query, query)
        best = place < k
        return query[best], self.ids[row[best]], exact[best]

    def _possible(self, scores, energy, size, own_row, own, k: int) -> np.ndarray:
        """The rows that may still be among the ``k`` best of each query."""
        slack = (np.sqrt(np.maximum(energy, 0))[:, None] * size).astype(scores.dtype) * scores.dtype.type(1 + 1e-6)
        low = scores - slack
        low[own_row[own], np.flatnonzero(own)] = -np.inf
        bar = np.partition(low, len(low) - k, axis=0)[len(low) - k] if len(low) > k else np.full(len(size), -np.inf)
        possible = scores + slack >= bar
        possible[own_row[own], np.flatnonzero(own)] = False
        return possible


def top_k(
    vectors: DataFrame, queries: Column, k: int = 20, scale: int = 64, vec_id: str = "vec_id", vector: str = "embedding"
) -> DataFrame:
    """``(query_id, rank, vec_id, score)``: for each row where ``queries`` holds, the ``k``
    other rows with the highest integer inner products, ties to the smaller id.

    Vectors that are null or hold null or non-finite components take no part, nor do
    rows without an id. Rows that repeat an id count once, with the smallest of their
    vectors. Only vectors of one length are compared. Scores should stay below 2**53."""
    impacts = (
        vectors.select(F.col(vec_id).cast("long").alias("id"), quantise(F.col(vector), scale).alias("v"), queries.alias("asks"))
        .where("id is not null and v is not null").groupBy("id").agg(F.min("v").alias("v"), F.max("asks").alias("asks"))
        .withColumn("length", F.size("v"))
    )
    impacts = materialize(impacts)
    # Each vector is sent once for every batch of queries, and each query once for every block:
    # that is least, for blocks that fit in memory, if both are as large as can be.
    most = F.greatest(F.lit(1), F.floor(HELD / F.greatest("length", F.lit(1))))
    asking = F.greatest(F.lit(1), F.col("asking"))
    sizes = (
        impacts.groupBy("length").agg(F.count("*").alias("rows"), F.count_if("asks").alias("asking"))
        .withColumn("batches", F.ceil(asking / most).cast("int"))
        .withColumn("blocks", F.ceil(F.col("rows") / F.least(most, F.greatest(F.lit(BLOCK), asking / F.col("batches")))).cast("int"))
        .select("length", "blocks", "batches")
    )
    sized = impacts.join(sizes, "length")
    split = lambda n: F.pmod(F.xxhash64("id"), n).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.col(n) - 1))
    indexed = sized.select("length", split("blocks").alias("block"), every("batches").alias("batch"), "id", "v")
    asked = sized.where("asks").select(
        F.col("length").alias("length"), every("blocks").alias("block"), split("batches").alias("batch"), F.col("id").alias("id"), F.col("v").alias("v")
    )

    def search(rows: pa.Table, asks: pa.Table) -> pa.Table:
        found = [[np.zeros(0, np.int64)] * 3]
        if rows.num_rows and asks.num_rows:
            unpack = lambda t: (t.column("id").to_numpy(), t.column("v").combine_chunks().flatten().to_numpy().reshape(t.num_rows, -1))
            index, (ids, queries) = ImpactIndex(*unpack(rows)), unpack(asks)
            for s in range(0, len(ids), STRIP):
                query, row, exact = index.top(ids[s : s + STRIP], queries[s : s + STRIP], k)
                found.append([ids[s + query], row, exact])
        return pa.table({n: np.concatenate([x[i] for x in found]) for i, n in enumerate(("query_id", "vec_id", "score"))})

    keys = ["length", "block", "batch"]
    tasks = int(sizes.agg(F.sum(F.col("blocks") * F.col("batches"))).first()[0] or 1)
    spread = lambda side: side.repartition(tasks, *keys).groupBy(*keys)
    found = spread(indexed).cogroup(spread(asked)).applyInArrow(search, "query_id long, vec_id long, score long")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")

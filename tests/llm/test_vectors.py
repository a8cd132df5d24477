"""Vector operators against comparisons of all pairs."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from weatherwire.llm import search, vectors
from weatherwire.llm.tables import read


@pytest.fixture(scope="module")
def odd():
    """Copies, near copies in chains, zero, null, empty and non-finite vectors, one of another length, and a null id."""
    rnd = np.random.default_rng(1)
    base = rnd.normal(size=(120, 8))
    chain = [base[0] + 0.12 * i * base[1] for i in range(12)]
    rows = [[float(np.float32(x)) for x in v] for v in [*base, *chain, *base[:5], *base[:3] * 4]]
    rows += [None, [], [0.0] * 8, [None] * 8, [1.0] * 7 + [float("nan")], [float("inf")] + [0.0] * 7, [1.0, 2.0], [2.0, 4.0]]
    return [((i * 37) % 1009, v, 0) for i, v in enumerate(rows)] + [(None, rows[0], 0)]


def links(rows, threshold):
    own = {i: np.array(v, float) for i, v, _ in rows if i is not None and v and None not in v and np.isfinite(v).all() and any(v)}
    near = {
        i: [j for j, y in own.items() if j != i and len(x) == len(y) and x @ y / np.linalg.norm(x) / np.linalg.norm(y) >= threshold] for i, x in own.items()
    }
    component = {i: i for i, *_ in rows if i is not None}
    for _ in rows:
        for i, js in near.items():
            component[i] = min([component[i], *(component[j] for j in js)])
    return {i: (len(near.get(i, [])), c, c == i) for i, c in component.items()}


@pytest.mark.parametrize(("cells", "block"), [(4, 8_192), (12, 8), (1, 8)])
def test_near_vectors_equal_brute_force(spark, odd, monkeypatch, cells, block):
    monkeypatch.setattr(vectors, "LEAST_CELLS", cells)
    monkeypatch.setattr(vectors, "BLOCK", block)
    frame = spark.createDataFrame(odd, "vec_id long, embedding array<float>, node int")
    got = {r.vec_id: (r.n_links, r.component_id, r.kept) for r in vectors.near_duplicates(frame).collect()}
    assert got.pop(None)[0] == 0
    assert got == links(odd, 0.95)


@pytest.mark.parametrize("block", [8_192, 8])
def test_chains_hold_together_in_any_order(spark, monkeypatch, block):
    """Only neighbours on an arc are near, and neither ids nor rows follow it."""
    monkeypatch.setattr(vectors, "BLOCK", block)
    rnd = np.random.default_rng(3)
    arcs = [[0.0] * p + [float(np.cos(np.pi / 12 * i)), float(np.sin(np.pi / 12 * i))] + [0.0] * (6 - p) for p in (0, 2, 4, 6) for i in range(20)]
    ids = rnd.permutation(len(arcs)).tolist()
    rows = [(ids[i], arcs[i], 0) for i in rnd.permutation(len(arcs))]
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<double>, node int")
    got = {r.vec_id: (r.n_links, r.component_id, r.kept) for r in vectors.near_duplicates(frame).collect()}
    assert got == links(rows, 0.95)
    assert sum(kept for *_, kept in got.values()) == 4


def test_near_vectors_of_a_table(spark, data_root):
    frame = read(spark, f"{data_root}/sf0.01", "embeddings")
    rows = [(r.vec_id, r.embedding, 0) for r in frame.collect()]
    got = {r.vec_id: (r.n_links, r.component_id, r.kept) for r in vectors.near_duplicates(frame).collect()}
    assert got == links(rows, 0.95)


def best(rows, k):
    own = {i: np.floor(64 * np.array(v, float)).astype(int) for i, v, _ in rows if i is not None and v is not None and None not in v and np.isfinite(v).all()}
    out = []
    for q, x in own.items():
        if q % 20 == 0:
            scored = sorted((-int(x @ y), i) for i, y in own.items() if i != q and len(x) == len(y))
            out += [(q, rank, i, -s) for rank, (s, i) in enumerate(scored[:k], 1)]
    return sorted(out)


@pytest.mark.parametrize(("block", "held"), [(4_096, 1 << 21), (30, 1 << 11), (5, 40)])
def test_top_k_equals_brute_force(spark, odd, data_root, monkeypatch, block, held):
    monkeypatch.setattr(search, "BLOCK", block)
    monkeypatch.setattr(search, "HELD", held)
    frame = spark.createDataFrame(odd, "vec_id long, embedding array<float>, id int")
    asks = F.col("vec_id") % 20 == 0
    assert sorted(map(tuple, search.top_k(frame, asks, 20).collect())) == best(odd, 20)
    if held < 1 << 11:  # a block for nearly every vector of the table
        return
    frame = read(spark, f"{data_root}/sf0.01", "embeddings")
    rows = [(r.vec_id, r.embedding, 0) for r in frame.collect()]
    assert sorted(map(tuple, search.top_k(frame, asks, 20).collect())) == best(rows, 20)


def test_scan_stops_early_on_proof():
    """Near copies of the query leave no other row a chance before the smallest impacts are read."""
    rnd = np.random.default_rng(2)
    rows = np.floor(64 * rnd.normal(size=(2000, 64)) / 8).astype(int)
    rows[:30] = rows[0] + rnd.integers(-1, 2, (30, 64))
    index = search.ImpactIndex(np.arange(2000), rows)
    read_all = len(index.segments)

    class Counted(list):
        seen = 0

        def __iter__(self):
            for x in super().__iter__():
                Counted.seen += 1
                yield x

    index.segments = Counted(index.segments)
    _, found, exact = index.top(np.array([0]), rows[:1], 20)
    want = sorted((-int(rows[0] @ r), i) for i, r in enumerate(rows) if i)[:20]
    assert list(zip((-exact).tolist(), found.tolist(), strict=True)) == want
    assert Counted.seen < read_all


def test_huge_queries_tell_small_rows_apart():
    """The rows share the component that dominates the queries and differ in the last digits of their scores."""
    rnd = np.random.default_rng(4)
    rows = rnd.integers(-20, 21, (500, 8))
    rows[:, 0] = 64
    queries = rnd.integers(-20, 21, (50, 8))
    queries[:, 0] += 1 << 24
    query, found, exact = search.ImpactIndex(np.arange(500), rows).top(np.arange(1000, 1050), queries, 20)
    want = [(q, *x) for q, scores in enumerate(queries @ rows.T) for x in sorted(zip((-scores).tolist(), range(500), strict=True))[:20]]
    assert list(zip(query.tolist(), (-exact).tolist(), found.tolist(), strict=True)) == want


def test_tables_without_vectors(spark):
    empty = spark.createDataFrame([], "vec_id long, embedding array<float>")
    assert vectors.near_duplicates(empty).count() == 0
    assert search.top_k(empty, F.col("vec_id") % 20 == 0).count() == 0

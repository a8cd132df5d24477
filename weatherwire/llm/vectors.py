"""Near-duplicate vectors: spherical k-means cells with exact borders, compared in
blocks of cosine products.

Cells grow in number with the square root of the table, as does the sample they come from.
If two unit vectors are at most a chord ``c`` apart and lie in different cells, the one
in the later cell is at most ``c`` beyond the plane halfway between the two centres. It
visits every earlier cell for which that holds, so each near pair meets in exactly one
cell, wherever the borders run. A cell's own vectors are compared with one another and
with its visitors, and visitors not among themselves. So vectors without any structure,
which visit many cells, cost what comparing all pairs of blocks would; clustered ones
stay at home."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from weatherwire.llm.components import connected_components
from weatherwire.llm.tables import materialize

#: The fewest cells, and the vectors for each that the centres are fitted on.
LEAST_CELLS, SAMPLE = 4, 64
#: Vectors of a block; two blocks are compared at once, and so many rows of their product held.
BLOCK, STRIP = 8_192, 256


def usable(vector: Column) -> Column:
    """Holds finite components only, one that isn't zero among them."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(vector.isNotNull() & finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def unit(rows: np.ndarray) -> np.ndarray:
    rows = rows / np.abs(rows).max(axis=1, keepdims=True)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def spherical_kmeans(rows: np.ndarray, cells: int, rounds: int = 8) -> np.ndarray:
    """Unit centres of unit ``rows``; a cell that runs empty keeps its centre."""
    centres = rows[np.linspace(0, len(rows) - 1, min(cells, len(rows))).astype(int)]
    for _ in range(rounds if len(centres) > 1 else 0):
        home = np.argmax(rows @ centres.T, axis=1)
        sums = np.zeros_like(centres)
        np.add.at(sums, home, rows)
        size = np.linalg.norm(sums, axis=1, keepdims=True)
        centres = np.where(size > 1e-9, sums / np.maximum(size, 1e-9), centres)
    return centres


def fit_cells(distinct: DataFrame, count: int) -> dict[int, np.ndarray]:
    """Centres for each vector length, from ``SAMPLE`` vectors a cell, drawn by hash. Cells
    that don't fill a block would only send their visitors about more often."""
    cells = max(LEAST_CELLS, round(min(count**0.5 / 16, count / BLOCK)))
    drawn = distinct.orderBy(F.xxhash64("vector"), "node").limit(SAMPLE * cells).select("vector").toArrow().column(0).to_pylist()
    by_length: dict[int, list] = {}
    for v in drawn:
        by_length.setdefault(len(v), []).append(v)
    return {n: spherical_kmeans(unit(np.array(vs, float)), cells) for n, vs in by_length.items()}


def visits(x: np.ndarray, centres: np.ndarray, chord: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row, cell and whether it is the row's own cell, for each cell where the row is compared."""
    near = x @ centres.T
    home = near.argmax(axis=1)
    apart = np.sqrt(np.maximum(0, 2 - 2 * centres @ centres.T))
    over = near[np.arange(len(x)), home][:, None] - near <= chord * apart[home] + 1e-9
    row, cell = np.nonzero(over & (np.arange(len(centres)) <= home[:, None]))
    return row, cell, cell == home[row]


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).astype(float).reshape(len(column), -1)


def near_pairs(x: np.ndarray, y: np.ndarray, threshold: float, same: bool) -> tuple[np.ndarray, np.ndarray]:
    """Rows of ``x`` and ``y`` whose product reaches the threshold in double precision; of one
    block with itself, each pair once. Single precision settles all but the closest calls: its
    error in a product of unit vectors is below 2**-24 for each dimension and rounded input."""
    doubt = (x.shape[1] + 8) * 2.0**-23
    rows, columns, short = [], [], (x.astype(np.float32), y.astype(np.float32))
    for s in range(0, len(x), STRIP):
        first = s if same else 0
        product = short[0][s : s + STRIP] @ short[1][first:].T
        r, c = np.nonzero(product >= threshold - doubt)
        close = np.flatnonzero(product[r, c] < threshold + doubt)
        sure = np.ones(len(r), bool)
        sure[close] = np.einsum("ij,ij->i", x[s + r[close]], y[first + c[close]]) >= threshold
        if same:
            sure &= c > r
        rows.append(s + r[sure])
        columns.append(first + c[sure])
    return np.concatenate(rows), np.concatenate(columns)


def roots(a: np.ndarray, b: np.ndarray, count: int) -> np.ndarray:
    """For each of ``count`` rows, the first row that the pairs ``a``, ``b`` lead to."""
    root = np.arange(count)
    while (root[a] != root[b]).any():
        np.minimum.at(root, np.maximum(root[a], root[b]), np.minimum(root[a], root[b]))
        while (root != root[root]).any():
            root = root[root]
    return root


def near_duplicates(vectors: DataFrame, threshold: float = 0.95, vec_id: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """``(vec_id, n_links, component_id, kept)`` for every row. Rows whose cosine in
    double precision is at least ``threshold`` are linked; a component is named after the
    smallest id that links lead to, and that row is kept.

    Equal vectors are compared once and count as many links as they have rows. Vectors
    that are null, empty, zero or hold null or non-finite components link with nothing,
    nor do vectors of different lengths or rows without an id."""
    rows = vectors.select(F.col(vec_id).cast("long").alias("vec_id"), F.col(vector).alias("vector"))
    fit = usable(F.col("vector")) & F.col("vec_id").isNotNull()
    distinct = materialize(rows.where(fit).groupBy("vector").agg(F.min("vec_id").alias("node"), F.count("*").alias("copies")))
    centres = fit_cells(distinct, distinct.count())
    chord = float(np.sqrt(2 - 2 * threshold))
    item = dict(distinct.dtypes)["vector"]

    def place(batches):
        for batch in batches:
            lengths = batch.column("vector").value_lengths().to_numpy()
            for n in np.unique(lengths):
                own = batch.filter(pa.array(lengths == n))
                near = centres.get(int(n), np.zeros((1, int(n))))
                row, cell, home = visits(unit(_matrix(own.column("vector"))), near, chord)
                own = own.take(pa.array(row))
                yield pa.RecordBatch.from_arrays(
                    [own.column("node"), own.column("copies"), own.column("vector"), pa.array(np.full(len(row), n), pa.int32()), pa.array(cell, pa.int32()), pa.array(home)],
                    names=["node", "copies", "vector", "length", "cell", "home"],
                )

    placed = materialize(distinct.select("node", "copies", "vector").mapInArrow(place, f"node long, copies long, vector {item}, length int, cell int, home boolean"))
    # Blocks of a cell's own vectors are numbered first, then those of its visitors.
    blocks = lambda which: F.ceil(F.count_if(which) / BLOCK).cast("int")
    sizes = placed.groupBy("length", "cell").agg(blocks(F.col("home")).alias("own"), blocks(~F.col("home")).alias("guests")).where("own > 0")
    drawn = lambda n: F.pmod(F.xxhash64("node"), F.greatest(n, F.lit(1))).cast("int")
    mine = F.when(F.col("home"), drawn(F.col("own"))).otherwise(F.col("own") + drawn(F.col("guests")))
    others = F.when(F.col("home"), F.col("own") + F.col("guests")).otherwise(F.col("own"))
    pairs = placed.join(sizes, ["length", "cell"]).select(
        "node", "copies", "vector", "length", "cell", mine.alias("i"), F.explode(F.sequence(F.lit(0), others - 1)).alias("j")
    )

    tasks = sizes.agg(F.sum(F.col("own") * (F.col("own") + 1) / 2 + F.col("own") * F.col("guests"))).first()[0]

    def compare(group: pa.Table) -> pa.Table:
        i, j, ids, copies = (group.column(c).to_numpy() for c in ("i", "j", "node", "copies"))
        x = unit(_matrix(group.column("vector").combine_chunks()))
        left, right = np.flatnonzero(i <= j), np.flatnonzero(i >= j)
        a, b = near_pairs(x[left], x[right], threshold, same=len(left) == len(right) == len(i))
        a, b = left[a], right[b]
        links = sum(np.bincount(at, copies[other], len(ids)) for at, other in ((a, b), (b, a))).astype(np.int64)
        hit = np.flatnonzero(links)
        return pa.table({"node": ids[hit], "links": links[hit], "other": ids[roots(a, b, len(ids))[hit]]})

    keys = ["length", "cell", "p", "q"]
    met = pairs.withColumns({"p": F.least("i", "j"), "q": F.greatest("i", "j")}).repartition(int(tasks or 1), *keys)
    found = materialize(met.groupBy(*keys).applyInArrow(compare, "node long, links long, other long"))
    links = found.groupBy("node").agg(F.sum("links").alias("links"))
    components = connected_components(found, "node", "other")
    classes = (
        distinct.join(links, "node", "left").join(components, "node", "left")
        .select("vector", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n"), F.coalesce("component", "node").alias("c"))
    )
    known = rows.where(fit).join(classes, "vector", "left").select("vec_id", "n", "c")
    joined = known.unionByName(rows.where(~fit).select("vec_id", F.lit(0).cast("long").alias("n"), F.col("vec_id").alias("c")))
    return joined.select("vec_id", F.col("n").alias("n_links"), F.col("c").alias("component_id"), F.col("vec_id").eqNullSafe(F.col("c")).alias("kept"))

"""A signed-off list of a dataset's rows: Merkle trees whose witnesses grow as rows are appended.

Every row is a leaf. A part of the dataset (such as a language) has a tree over its leaves,
and one more tree joins the roots of the parts. ``ARITY`` consecutive nodes have a parent;
the last one may have fewer. Anyone who holds a row and its witness, the siblings on the way
up, can recompute the root and so prove that the row belongs to the dataset unchanged.

Leaves are appended in blocks of ``ARITY ** HEIGHT``, each by one task. An appended node
starts an open subtree; when its later siblings complete their run, they extend the
witnesses of all leaves below. The blocks' roots are appended in the same way one level up,
and what they find extends the witnesses of their leaves in turn."""

from __future__ import annotations

from collections.abc import Iterable
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from weatherwire.llm.tables import materialize, quoted
from weatherwire.operators.scan import PART, cut, prefix_aggregate

ARITY, HEIGHT = 8, 4
BLOCK = ARITY**HEIGHT
#: The siblings before and after a node on one level.
STEP = "struct<before: string, after: string>"


def digest(*values: Column | str) -> Column:
    """SHA-256 (lowercase hex) of values, each as its length in bytes, a colon and its text; ``-`` if null."""
    texts = [F.col(v).cast("string") if isinstance(v, str) else v.cast("string") for v in values]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


def fold(leaf: Column | str, witness: Column | str) -> Column:
    """The root that a leaf and its witness give."""
    start = F.col(leaf) if isinstance(leaf, str) else leaf
    return F.aggregate(witness, start, lambda node, step: F.sha2(F.concat(step["before"], node, step["after"]), 256))


def height(size: int) -> int:
    """The levels above so many leaves."""
    levels = 0
    while ARITY**levels < size:
        levels += 1
    return levels


class Tree:
    """A tree that grows by appending. ``witnesses`` has a list of steps for each leaf."""

    def __init__(self):
        self.open: list[list[tuple[str, list[int]]]] = [[]]
        self.witnesses: list[list[tuple[str, str]]] = []

    def append(self, leaf: str) -> None:
        self.witnesses.append([])
        self._add(0, leaf, [len(self.witnesses) - 1])

    def close(self, levels: int) -> str:
        """The root, once runs that are still open have completed on so many levels."""
        for level in range(levels):
            if self.open[level]:
                self._complete(level)
        return self.open[levels][0][0]

    def _add(self, level: int, node: str, leaves: list[int]) -> None:
        if level == len(self.open):
            self.open.append([])
        self.open[level].append((node, leaves))
        if len(self.open[level]) == ARITY:
            self._complete(level)

    def _complete(self, level: int) -> None:
        run, self.open[level] = self.open[level], []
        nodes = [node for node, _ in run]
        for place, (_, leaves) in enumerate(run):
            step = "".join(nodes[:place]), "".join(nodes[place + 1 :])
            for leaf in leaves:
                self.witnesses[leaf].append(step)
        self._add(level + 1, sha256("".join(nodes).encode()).hexdigest(), [leaf for _, leaves in run for leaf in leaves])


def grow(leaves: Iterable[str], size: int) -> tuple[str, Tree]:
    """The root of a block of leaves and its tree, in a part that has ``size`` leaves."""
    tree = Tree()
    for leaf in leaves:
        tree.append(leaf)
    return tree.close(HEIGHT if size > BLOCK else height(size)), tree


def _numbered(rows: DataFrame, order: list[str]) -> DataFrame:
    """``rows`` with their place in their part ``_tree``, from 0, and its ``_size``. A large
    part is numbered by many tasks."""
    placed = prefix_aggregate(cut(rows.withColumn("_one", F.lit(1)), ["_tree"], order), ["_tree"], PART, order, "_one", out="_place")
    sizes = placed.groupBy("_tree").agg(F.count("*").alias("_size"))
    return placed.withColumn("_place", F.col("_place") - 1).join(sizes, "_tree").drop(PART, "_one")


def _block() -> Column:
    return F.floor(F.col("_place") / BLOCK).cast("long").alias("_block")


def _roots(nodes: DataFrame) -> DataFrame:
    """The root of each block, as the nodes of the next level."""

    def root(block: pa.Table) -> pa.Table:
        block = block.sort_by("_place")
        tree, place, size = (block[c][0].as_py() for c in ("_tree", "_place", "_size"))
        found, _ = grow(block["_node"].to_pylist(), size)
        return pa.table({"_tree": [tree], "_place": [place // BLOCK], "_size": [-(-size // BLOCK)], "_node": [found]})

    blocks = nodes.select("_tree", "_place", "_size", "_node").groupBy("_tree", _block())
    return materialize(blocks.applyInArrow(root, "_tree string, _place long, _size long, _node string"))


def _levels(nodes: DataFrame) -> list[DataFrame]:
    """The numbered nodes and the block roots above them, up to one node for each part."""
    levels = [nodes, _roots(nodes)]
    while (levels[-1].agg(F.max("_size")).first()[0] or 0) > 1:
        levels.append(_roots(levels[-1]))
    return levels


def _extended(nodes: DataFrame, above: DataFrame) -> DataFrame:
    """``nodes`` with the ``witness`` inside their block, extended by that of the block's root,
    and with the ``_above`` of that root."""
    names = nodes.columns
    schema = T.StructType([*nodes.schema.fields, *above.select("_above", "witness").schema.fields])

    def extend(block: pa.Table, upper: pa.Table) -> pa.Table:
        block = block.sort_by("_place")
        _, tree = grow(block["_node"].to_pylist(), block["_size"][0].as_py())
        later = [(s["before"], s["after"]) for s in upper["witness"][0].as_py()]
        steps = [[{"before": b, "after": a} for b, a in [*own, *later]] for own in tree.witnesses]
        kind = pa.list_(pa.struct([("before", pa.string()), ("after", pa.string())]))
        top = pa.array([upper["_above"][0].as_py()] * len(block), pa.string())
        return pa.table({**{c: block[c] for c in names}, "_above": top, "witness": pa.array(steps, kind)})

    upper = above.select("_tree", F.col("_place").alias("_block"), "_above", "witness")
    return nodes.groupBy("_tree", _block()).cogroup(upper.groupBy("_tree", "_block")).applyInArrow(extend, schema)


def _down(levels: list[DataFrame], above: DataFrame) -> DataFrame:
    """The lowest level with its witnesses, ``above`` having those of the highest."""
    for nodes in reversed(levels[:-1]):
        above = _extended(nodes, above)
    return above


def witnesses(rows: DataFrame, part: str, order: str, leaf: str = "leaf") -> DataFrame:
    """``rows`` with ``subroot``, ``root`` and ``witness``, an array of the siblings before and
    after the leaf's node on each level, from the leaf up to the root.

    ``leaf`` holds a digest (see ``digest``), ``part`` the rows' part and ``order`` their
    order in it. Parts are in the bytewise order of their text, null first; so are null
    order values. Rows equal in ``order`` follow their leaves. Columns named ``subroot``,
    ``root`` and ``witness`` are replaced."""
    own = [quoted(c) for c in rows.columns if c not in ("subroot", "root", "witness")]
    tree = F.coalesce(F.concat(F.lit("="), F.col(quoted(part)).cast("string")), F.lit(""))
    packed = rows.select(tree.alias("_tree"), F.col(quoted(leaf)).alias("_node"), F.col(quoted(order)).alias("_order"), F.struct(*own).alias("_row"))
    parts = _levels(_numbered(packed, ["_order", "_node"]))
    joined = _levels(_numbered(parts[-1].select(F.lit("").alias("_tree"), F.col("_tree").alias("_name"), "_node"), ["_name"]))

    root = joined[-1].select("*", F.col("_node").alias("_above"), F.array().cast(f"array<{STEP}>").alias("witness"))
    subroots = _down(joined, root).select(
        F.col("_name").alias("_tree"), F.lit(0).cast("long").alias("_place"), F.concat_ws(" ", "_node", "_above").alias("_above"), "witness"
    )
    above = F.split("_above", " ")
    return _down(parts, materialize(subroots)).select("_row.*", above[0].alias("subroot"), above[1].alias("root"), "witness")

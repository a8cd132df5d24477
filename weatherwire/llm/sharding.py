"""Shards by a hierarchical weighted hash tree: region, rack, shard.

At each level a row draws a number for every branch, weighted by the shards below it,
and follows the best draw. A draw depends on the row's key and the branch alone. When a
weight grows, only that branch's draws improve, so rows move into the subtrees whose
weights changed and nowhere else; a shard that gets a region of its own takes rows only
into itself."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from weatherwire.llm.tables import materialize

#: region -> rack -> shard -> weight
Tree = dict[str, dict[str, dict[int, float]]]

EIGHT: Tree = {
    "a": {"a1": {0: 1, 1: 1}, "a2": {2: 1, 3: 1}},
    "b": {"b1": {4: 1, 5: 1}, "b2": {6: 1, 7: 1}},
}
NINE: Tree = EIGHT | {"c": {"c1": {8: 1}}}


def _weight(branch: dict | float) -> float:
    return sum(map(_weight, branch.values())) if isinstance(branch, dict) else branch


def _draw(key: Column, name: object, weight: float) -> Column:
    """The smallest wins, with a chance in proportion to its weight."""
    uniform = (F.shiftrightunsigned(F.xxhash64(key, F.lit(str(name))), 11) + F.lit(0.5)) / F.lit(float(1 << 53))
    return -F.log(uniform) / F.lit(float(weight))


def shard(key: Column, tree: dict) -> Column:
    """The shard of a key; null keys are a key like any other."""
    branches = {name: below for name, below in tree.items() if _weight(below) > 0}
    reached = {name: shard(key, below) if isinstance(below, dict) else F.lit(name) for name, below in branches.items()}
    if len(branches) == 1:
        return next(iter(reached.values()))
    names = list(branches)
    draws = [F.struct(_draw(key, name, _weight(branches[name])).alias("draw"), F.lit(i).alias("i")) for i, name in enumerate(names)]
    best = F.array_min(F.array(*draws))["i"]
    chosen = F.when(best == 0, reached[names[0]])
    for i, name in enumerate(names[1:], 1):
        chosen = chosen.when(best == i, reached[name])
    return chosen


def assign_shards(
    documents: DataFrame, tree: Tree = EIGHT, grown: Tree = NINE, doc_id: str = "doc_id", text: str = "text"
) -> DataFrame:
    """``(doc_id, size, text_crc32, shard, slot, grown_shard)`` for every row: its shard by
    ``tree`` and by ``grown``, its UTF-8 bytes plus one, and its place in the shard,
    counted from 0 without gaps. Null texts have no bytes; rows that share an id share
    a shard.

    Places are counted within each split of the input and then moved past the splits
    before it, so no task sees a whole shard."""
    content = F.coalesce(F.col(text), F.lit(""))
    rows = materialize(documents.select(
        F.col(doc_id).alias("doc_id"),
        (F.octet_length(content) + F.lit(1)).cast("long").alias("size"),
        F.crc32(content.cast("binary")).alias("text_crc32"),
        shard(F.col(doc_id), tree).alias("shard"),
        shard(F.col(doc_id), grown).alias("grown_shard"),
        F.spark_partition_id().alias("split"),
        F.monotonically_increasing_id().alias("at"),
    ))
    counts = rows.groupBy("shard", "split").agg(F.count("*").alias("n"))
    before = Window.partitionBy("shard").orderBy("split").rowsBetween(Window.unboundedPreceding, -1)
    starts = counts.select("shard", "split", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("start"))
    place = F.row_number().over(Window.partitionBy("shard", "split").orderBy("at"))
    return (
        rows.withColumn("place", place).join(starts, ["shard", "split"])
        .select("doc_id", "size", "text_crc32", "shard", (F.col("start") + F.col("place") - 1).alias("slot"), "grown_shard")
    )

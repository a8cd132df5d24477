"""Near-duplicate documents: SimHash fingerprints linked by covering
locality-sensitive hashing.

Bit ``i`` of a fingerprint gets a non-zero label in the vectors of ``radius + 1``
bits. Each non-zero vector ``v`` of that space gives one table, keyed by the
fingerprint's bits whose label has odd overlap with ``v``. Any ``radius`` differing
bits span too little to meet every ``v``, so some table leaves all of them out of its
key: every pair within the radius collides there, with certainty."""

from __future__ import annotations

from itertools import accumulate, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from weatherwire.llm.components import connected_components
from weatherwire.llm.tables import materialize

SEED = 42
#: Fingerprints compared at once; larger buckets are split into blocks of this size.
BLOCK = 4096


def simhash(text: bytes, shingle_words: int) -> int:
    """64 bits, each set if it is set in over half the hashes of the word shingles."""
    words = text.lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = list(accumulate(len(w) + 1 for w in words))
    starts = [0, *ends[:-1]]
    spans = zip(starts, ends[shingle_words - 1 :] or ends[-1:], strict=False)
    shingles = (joined[s : e - 1] for s, e in spans)
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(SEED)), np.uint64)
    ones = np.zeros(64, np.int64)
    for part in range(0, len(hashes), 1 << 16):
        bits = np.unpackbits(hashes[part : part + (1 << 16)].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        ones += bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view(np.int64)[0])


def fingerprint(text: Column | str, shingle_words: int) -> Column:
    """The SimHash of a text column as a long; null and wordless texts give 0."""

    @F.arrow_udf("long")
    def of(texts: pa.Array) -> pa.Array:
        return pa.array([simhash(t or b"", shingle_words) for t in texts.cast(pa.binary()).to_pylist()], pa.int64())

    return of(text)


def covering_masks(radius: int, bits: int = 64) -> list[int]:
    """One mask for each table, as signed longs."""
    space = (1 << (radius + 1)) - 1
    labels = [i % space + 1 for i in range(bits)]
    masks = (sum(1 << i for i, x in enumerate(labels) if (x & v).bit_count() % 2) for v in range(1, space + 1))
    return [m - (1 << 64) if m >> 63 else m for m in masks]


def linked(nodes: np.ndarray, prints: np.ndarray, radius: int) -> list[tuple[int, int]]:
    """Links between near fingerprints that connect all of them: a forest, not every pair."""
    found = []
    while len(nodes):
        reached = [(nodes[0], prints[0])]
        nodes, prints = nodes[1:], prints[1:]
        while reached and len(nodes):
            node, at = reached.pop()
            near = np.bitwise_count(prints ^ at) <= radius
            if near.any():
                found += [(int(node), int(x)) for x in nodes[near]]
                reached += zip(nodes[near], prints[near], strict=True)
                nodes, prints = nodes[~near], prints[~near]
    return found


def near_links(prints: DataFrame, radius: int) -> DataFrame:
    """Links ``(a, b)`` that connect the rows of ``prints(node, print)`` within
    ``radius`` bits; the prints must be distinct."""
    tables = F.array(*[
        F.struct(F.lit(i).alias("t"), F.col("print").bitwiseAND(F.lit(m)).alias("k"))
        for i, m in enumerate(covering_masks(radius))
    ])
    members = prints.select("node", "print", F.explode(tables).alias("b")).select("node", "print", "b.t", "b.k")
    sizes = members.groupBy("t", "k").agg(F.count("*").alias("n")).where("n > 1")
    blocks = F.ceil(F.col("n") / BLOCK).cast("int")
    mine = F.pmod(F.xxhash64("print"), blocks).cast("int")
    placed = (
        members.join(sizes, ["t", "k"])
        .select("t", "k", "node", "print", mine.alias("i"), F.explode(F.sequence(F.lit(0), blocks - 1)).alias("j"))
        .groupBy("t", "k", F.least("i", "j").alias("p"), F.greatest("i", "j").alias("q"))
        .agg(F.collect_list(F.struct("node", "print")).alias("members"))
        .where(F.size("members") > 1)
        .select("members")
    )

    def compare(batches):
        for batch in batches:
            groups = batch.column(0)
            nodes, prints = (x.to_numpy() for x in groups.flatten().flatten())
            at = np.concatenate([[0], np.cumsum(groups.value_lengths().to_numpy())])
            links = [x for s, e in zip(at, at[1:], strict=False) for x in linked(nodes[s:e], prints[s:e], radius)]
            yield pa.RecordBatch.from_arrays(
                [pa.array([x[i] for x in links], pa.int64()) for i in (0, 1)], names=["a", "b"]
            )

    return placed.mapInArrow(compare, "a long, b long")


def near_duplicates(
    documents: DataFrame, shingle_words: int = 3, radius: int = 3, doc_id: str = "doc_id", text: str = "text"
) -> DataFrame:
    """``(doc_id, fingerprint, component_id)`` for every row: documents whose
    fingerprints differ in at most ``radius`` bits are linked, and the component is the
    smallest id that links lead to.

    Copies share a fingerprint and are compared once. Null and wordless texts have
    fingerprint 0 and link like any other. A row without an id gets its fingerprint,
    links nothing and has no component. Rows that share an id each get a row."""
    rows = materialize(documents.select(F.col(doc_id).cast("long").alias("doc_id"), fingerprint(text, shingle_words).alias("print")))
    prints = materialize(rows.where("doc_id is not null").groupBy("print").agg(F.min("doc_id").alias("node")))
    components = connected_components(near_links(prints, radius))
    classes = prints.join(components, "node", "left").select(
        "print", F.coalesce("component", "node").alias("component_id")
    )
    joined = rows.join(classes, "print", "left")
    return joined.select(
        "doc_id",
        F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"),
        F.when(F.col("doc_id").isNotNull(), F.col("component_id")).alias("component_id"),
    )

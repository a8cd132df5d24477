"""Named jobs over the corpus tables of a folder, each ``(spark, tables_dir) -> DataFrame``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weatherwire.llm import (
    main_text, manifest, packing, passages, periodic_runs, personal_data, quality, search, sentencepiece_codec, sharding, simhash, token_counts, vectors
)
from weatherwire.llm.tables import read

#: Score from which a document counts as good.
GOOD = 0.3
BASE_KINDS = ("email", "ip", "card", "phone")


def personal_data_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal data in every document: counts by kind, a digest of the basic kinds and all spans."""
    found = read(spark, tables_dir, "documents").select("doc_id", personal_data.spans("text").alias("spans"))
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    of_kind = lambda *kinds: F.filter("spans", lambda s: s["kind"].isin(*kinds))
    counts = [F.size(of_kind(kind)).cast("long").alias(f"n_{kind}") for kind in BASE_KINDS]
    return found.select("doc_id", *counts, F.sha2(listed(of_kind(*BASE_KINDS)), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"))


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 best inner products of every 20th vector with all the others."""
    return search.top_k(read(spark, tables_dir, "embeddings"), F.col("vec_id") % 20 == 0)


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents in training sequences of 1024 tokens."""
    return packing.pack(read(spark, tables_dir, "documents"), packing.tokenizer_path())


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of each document an earlier one has in passages of 50 words or more, and a digest of the rest."""
    kept = passages.remove_repeats(read(spark, tables_dir, "documents").select("doc_id", "text"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The shard and place of each document among 8 shards, and its shard among 9."""
    placed = sharding.assign_shards(read(spark, tables_dir, "documents"))
    return placed.select("doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard", "slot", "grown_shard")


def sentencepiece_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """SentencePiece ids of each document and whether they decode to its text."""
    return sentencepiece_codec.round_trip(read(spark, tables_dir, "documents"), packing.tokenizer_path("piece_bpe_32k.model"))


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """SimHash fingerprints of all documents and the groups of near copies."""
    return simhash.near_duplicates(read(spark, tables_dir, "documents"))


def near_duplicate_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of vectors with a cosine of 0.95 or more and the one kept of each."""
    return vectors.near_duplicates(read(spark, tables_dir, "embeddings"))


def quality_model(spark: SparkSession, tables_dir: str, documents: DataFrame) -> quality.Discriminant:
    """A model of ``labels.quality``, fitted without the fifth of the documents that is held out."""
    labels = read(spark, tables_dir, "labels").select("doc_id", F.col("quality").alias("label"))
    return quality.fit(documents, labels.where(~held_out(F.col("doc_id"))))


def held_out(doc_id):
    return F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The quality of each document from 0 to 1, and whether it is good enough."""
    documents = read(spark, tables_dir, "documents")
    scored = documents.select("doc_id", quality.score("text", quality_model(spark, tables_dir, documents)).alias("score"))
    return scored.select(
        "doc_id", F.coalesce(held_out(F.col("doc_id")), F.lit(False)).alias("held_out"), "score", (F.col("score") >= GOOD).cast("int").alias("predicted")
    )


def page_main_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of each web page and its length."""
    pages = read(spark, tables_dir, "pages").select("page_id", "url", main_text.main_text("html").alias("text"))
    return pages.withColumn("n_chars", F.length("text").cast("long"))


def document_token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The length of each document in bytes and SentencePiece tokens, and whether it exceeds 4096 tokens."""
    return token_counts.count_tokens(read(spark, tables_dir, "documents"), packing.tokenizer_path("piece_bpe_32k.model"))


def repeated_word_runs(documents: DataFrame) -> DataFrame:
    """How many runs of repeated words each document has, the one that repeats most often, and
    digests of all runs and of the text without the repeats."""
    found = periodic_runs.collapse_runs(documents.select("doc_id", "text"))
    listed = F.array_join(F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n"))), "")
    ranked = F.transform("runs", lambda r: F.struct((r["length"] / r["period"]).alias("times"), (-r["start"]).alias("a"), (-r["period"]).alias("b"), r.alias("run")))
    most = found.select("*", F.array_max(ranked)["run"].alias("most"))
    return most.select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), "most.start", "most.length", "most.period",
        F.expr("1000 * most.length div most.period").alias("exponent_milli"),
        F.sha2(listed, 256).alias("runs_sha256"), F.sha2("collapsed_text", 256).alias("collapsed_sha256"),
    )


#: What a document's leaf in the manifest covers.
LEAF = ("doc_id", "source", "lang", "n_chars", "text")


def verified_manifest(documents: DataFrame, copies: str = "copy") -> DataFrame:
    """Each document's place in a manifest with a tree for each language, and whether the copy
    of its text in the column ``copies`` is the one in the manifest."""
    copied = manifest.digest(*[copies if c == "text" else c for c in LEAF])
    leaves = documents.select("doc_id", "lang", manifest.digest(*LEAF).alias("leaf"), copied.alias("copied"))
    proven = manifest.witnesses(leaves, "lang", "doc_id")
    siblings = F.array_join(F.transform("witness", lambda step: F.concat(step["before"], step["after"])), "")
    return proven.select(
        "doc_id", "leaf", "subroot", "root", F.sha2(siblings, 256).alias("proof_sha256"), manifest.fold("copied", "witness").alias("folded_root")
    ).withColumn("verified", F.col("folded_root") == F.col("root"))

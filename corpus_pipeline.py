"""From raw documents to packed training sequences.

Low-quality documents go, one document of each group of near copies stays, passages that
an earlier document has are cut, personal data is hidden, and the rest is packed. Each
stage takes ``(spark, documents, tables_dir)``; all but the last return documents.

Null texts count as empty ones for scores, fingerprints and tokens, and stay null while they
are kept. Rows that repeat a kept row stay as well. Empty tables stay empty."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weatherwire.llm import jobs, packing, passages, personal_data, quality, simhash
from weatherwire.llm.tables import read
from weatherwire.streaming.runs import new_job_dir


def _with_text(documents: DataFrame, text: str) -> DataFrame:
    """``documents`` with another text, and its length where the table has one."""
    changed = documents.withColumn("text", F.expr(text))
    return changed.withColumn("n_chars", F.length("text").cast(documents.schema["n_chars"].dataType)) if "n_chars" in documents.columns else changed


def keep_good(spark: SparkSession, documents: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that the quality classifier accepts."""
    return documents.where(quality.score("text", jobs.quality_model(spark, tables_dir, documents)) >= jobs.GOOD)


def keep_distinct(spark: SparkSession, documents: DataFrame, tables_dir: str) -> DataFrame:
    """The document with the smallest id of each group of near copies. Documents without an id stay."""
    copies = simhash.near_duplicates(documents).where("doc_id != component_id").select("doc_id").distinct()
    return documents.join(copies, "doc_id", "left_anti").select(documents.columns)


def cut_repeats(spark: SparkSession, documents: DataFrame, tables_dir: str) -> DataFrame:
    """Documents without the passages that an earlier one has; untouched texts keep their white space."""
    columns = documents.columns
    cut = passages.remove_repeats(documents)
    return _with_text(cut, "if(n_removed > 0, kept_text, text)").select(columns)


def hide_personal_data(spark: SparkSession, documents: DataFrame, tables_dir: str) -> DataFrame:
    """Documents with personal data replaced by its kind."""
    return _with_text(personal_data.redact(documents), "text")


def pack_sequences(spark: SparkSession, documents: DataFrame, tables_dir: str) -> DataFrame:
    """The place of every document's tokens in sequences of 1024."""
    return packing.pack(documents, packing.tokenizer_path())


STAGES = [
    ("quality classifier", keep_good),
    ("near duplicates", keep_distinct),
    ("repeated passages", cut_repeats),
    ("personal data", hide_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table; each result is written to the shared
    folder and read again, so that a lost executor never costs more than a stage."""
    folder = new_job_dir(spark, "corpus")
    documents = read(spark, tables_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, documents, tables_dir).write.parquet(f"{folder}/{number}")
        documents = spark.read.parquet(f"{folder}/{number}")
    return documents

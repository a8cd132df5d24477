"""Corpus tables in a folder and the cut of long lineages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from weatherwire.sources.tables import table_path
from weatherwire.streaming.runs import shared_root


def read(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """One table, as Spark splits it."""
    return spark.read.parquet(table_path(tables_dir, name))


def free_name(df: DataFrame, name: str) -> str:
    """A column name that ``df`` doesn't have, also not in other letter case."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name


def quoted(name: str) -> str:
    """A column name as ``select`` takes it, whatever characters it holds."""
    return "`" + name.replace("`", "``") + "`"


#: Removes a query's shuffle files when it ends, not when the driver next collects garbage.
CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to the shared checkpoint folder and go on from there, so that a
    lost executor costs a re-read and not the whole history, and shuffle files of past
    steps don't add up."""
    context = df.sparkSession.sparkContext
    if context.getCheckpointDir() is None:
        context.setCheckpointDir(shared_root(df.sparkSession))
    conf = df.sparkSession.conf
    before = conf.get(CLEANUP)
    conf.set(CLEANUP, "true")
    try:
        return df.select("*").checkpoint()  # the setting holds for frames made after it
    finally:
        conf.set(CLEANUP, before)

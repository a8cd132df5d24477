"""Running checkpointed streams: where state lives, bounded runs and upsert tables.

Checkpoints and job outputs live under the shared folder the session names in
``spark.checkpoint.dir``; each run of a job takes a fresh sub-folder so runs never
share state by accident. Restarting a job means passing the same folders again.
"""

from __future__ import annotations

import re
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery


def shared_root(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder (``spark.checkpoint.dir``). A session on one
    machine that names none gets a new temporary folder."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        try:
            root = spark.sparkContext.getCheckpointDir()
        except Exception:  # sessions without a SparkContext (Spark Connect)
            root = None
    if not root and re.fullmatch(r"local(\[[^\]]*\])?", spark.conf.get("spark.master", "")):
        root = tempfile.mkdtemp(prefix="weatherwire-")
        spark.sparkContext.setCheckpointDir(root)
    if not root:
        raise RuntimeError("set spark.checkpoint.dir to a folder every executor can reach")
    return root.rstrip("/")


def new_job_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder for one run of a job: ``<root>/<name>-<uuid>``."""
    return f"{shared_root(spark)}/{name}-{uuid.uuid4().hex}"


def table_stream(spark: SparkSession, tables_dir: str, name: str, schema, max_files: int | None = None) -> DataFrame:
    """Stream one table of a folder, new files included as they appear. The table is one
    file or a folder of files: a pattern matches either, where a plain path must be a
    folder. ``max_files`` bounds a micro-batch."""
    reader = spark.readStream.schema(schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(f"{tables_dir.rstrip('/')}/{name}.parque[t]")


def run_bounded(writer: DataStreamWriter, timeout_s: int = 1800, path: str | None = None) -> StreamingQuery:
    """Run a stream until its input is drained (``availableNow``), then stop.
    Raises if the query fails or does not finish in ``timeout_s``."""
    w = writer.trigger(availableNow=True)
    q = w.start(path) if path else w.start()
    finished = q.awaitTermination(timeout_s)
    if not finished:
        q.stop()
        raise TimeoutError(f"stream did not drain in {timeout_s}s")
    if q.exception() is not None:
        raise q.exception()
    return q


@contextmanager
def adaptive(batch: DataFrame) -> Iterator[None]:
    """Lets what is computed from a micro-batch adapt to its volume. Streams turn adaptive
    execution off for their own plan, and then ``rebalance`` hints have no effect: each
    task would write a file to every date folder."""
    conf = batch.sparkSession.conf
    before = conf.get("spark.sql.adaptive.enabled")
    conf.set("spark.sql.adaptive.enabled", "true")
    try:
        yield
    finally:
        conf.set("spark.sql.adaptive.enabled", before)


# ---------------------------------------------------------------- upsert tables
#
# A keyed table updated by micro-batches is kept as a log of per-batch versions,
# ``<table>/batch_id=<n>/``. A batch rewrites only its own folder, so replaying a
# batch after a failure changes nothing; readers merge the versions per key. The
# merge is a partial aggregation, so reading stays distributed however large the
# table grows; ``compact`` folds the log into one version when it gets long.


def write_batch_version(batch: DataFrame, table: str, batch_id: int) -> None:
    """Store one micro-batch's rows as version ``batch_id`` (idempotent)."""
    batch.write.mode("overwrite").parquet(f"{table}/batch_id={batch_id}")


def latest_version(spark: SparkSession, table: str, keys: list[str], before: int | None = None) -> DataFrame:
    """Merge a version log by taking, per key, the row of the newest batch (``before``: of
    those with a smaller number)."""
    log = _versions(spark, table)
    if before is not None:
        log = log.where(F.col("batch_id") < before)
    cols = [c for c in log.columns if c not in keys and c != "batch_id"]
    best = F.max(F.struct(F.col("batch_id"), *[F.col(c) for c in cols]))
    return log.groupBy(*keys).agg(best.alias("_v")).select(*keys, *[F.col(f"_v.{c}").alias(c) for c in cols])


def greatest_version(spark: SparkSession, table: str, keys: list[str], order: list[str]) -> DataFrame:
    """Merge a version log by taking, per key, the row greatest in ``order``: an older
    version never replaces a newer one, whatever order batches came in."""
    log = _versions(spark, table)
    cols = [c for c in log.columns if c not in keys and c not in order and c != "batch_id"]
    best = F.max(F.struct(*[F.col(c) for c in order], *[F.col(c) for c in cols]))
    return log.groupBy(*keys).agg(best.alias("_v")).select(
        *keys, *[F.col(f"_v.{c}").alias(c) for c in order + cols]
    )


def log_changes(current: DataFrame, log: str, batch_id: int, keys: list[str], within: DataFrame | None = None) -> None:
    """Write to ``log`` what differs between ``current`` and the reports of earlier batches:
    new and changed ones, and those that no longer hold, marked ``withdrawn``. With ``within``,
    only reports under its keys can be withdrawn."""
    values = [c for c in current.columns if c not in keys]
    now = current.withColumn("withdrawn", F.lit(False))
    if batch_id > 0:
        before = latest_version(current.sparkSession, log, keys, before=batch_id).where(~F.col("withdrawn")).select(*keys, F.struct(*values).alias("_before"))
        both = current.select(*keys, F.struct(*values).alias("_now")).join(before, keys, "full").where(~F.col("_now").eqNullSafe(F.col("_before")))
        now = both.select(*keys, F.coalesce("_now", "_before").alias("_v"), F.col("_now").isNull().alias("withdrawn")).select(*keys, "_v.*", "withdrawn")
        if within is not None:
            gone = now.where(F.col("withdrawn")).join(within.select(*keys), keys, "left_semi")
            now = now.where(~F.col("withdrawn")).unionByName(gone)
    write_batch_version(now, log, batch_id)


def read_changes(spark: SparkSession, log: str, keys: list[str]) -> DataFrame:
    """What holds by a log of changes."""
    return latest_version(spark, log, keys).where(~F.col("withdrawn")).drop("withdrawn")


def _folded(table: str) -> str:
    """Where ``compact`` keeps its folds, beside the log that the stream writes."""
    return f"{table.rstrip('/')}-folded"


def _versions(spark: SparkSession, table: str) -> DataFrame:
    """The newest fold of a version log and the versions after it."""
    log = spark.read.parquet(table)
    try:
        folds = spark.read.parquet(_folded(table))
    except AnalysisException:  # never compacted
        return log
    through = folds.agg(F.max("through")).first()[0]
    fold = folds.where(F.col("through") == through).withColumnRenamed("through", "batch_id")
    return fold.unionByName(log.where(F.col("batch_id") > through))


def compact(spark: SparkSession, table: str, merged: DataFrame) -> int:
    """Fold the version log: ``merged`` (the table as a reader sees it, e.g.
    ``latest_version(...)``) is written beside the log, marked with the last batch that
    it covers, which is returned. Readers take it and the batches after it, so covered
    versions can be removed, and the stream's own batch numbers stay free. Run it
    between micro-batches of the writer."""
    through = int(_versions(spark, table).agg(F.max("batch_id")).first()[0])
    merged.write.mode("overwrite").parquet(f"{_folded(table)}/through={through}")
    return through

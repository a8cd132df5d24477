"""Order-dependent computations that stay parallel when one series is huge.

A window partitioned by a series key alone sends the whole series to one task; a
channel holding a third of all rows would become one task. These helpers cut each
series into buckets (parts of equal size, a block of offsets), run the window
inside every (series, bucket) partition, and carry across bucket borders through
a small per-bucket table whose size grows with the number of buckets, not with
the rows. Results are exact.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from weatherwire.streaming.runs import new_job_dir


#: Column that ``cut`` adds: the number of the part a row is in.
PART = "_part"


def cut(df: DataFrame, keys: list[str], order: list[str]) -> DataFrame:
    """``df`` cut into parts of about equal size, numbered in ``PART``, along ``keys`` and
    ``order``. A series lies in one part or in several that follow each other, as many
    as its rows need, even if they fall on one day; rows equal in ``keys`` and ``order``
    share a part. The rows are written to the shared folder: the borders come from a
    sample, and everything computed from them has to see the same ones."""
    folder = new_job_dir(df.sparkSession, "series")
    df.repartitionByRange(*keys, *order).withColumn(PART, F.spark_partition_id()).write.parquet(folder)
    return df.sparkSession.read.parquet(folder)


def with_neighbors(
    df: DataFrame,
    keys: list[str],
    bucket: str,
    order: list[str],
    cols: list[str],
    before: int = 1,
    after: int = 0,
) -> DataFrame:
    """Add ``_before`` (up to ``before`` preceding elements of the same series, oldest
    first) and ``_after`` (up to ``after`` following elements, nearest first), each an
    array of structs of ``cols``. Series = ``keys``; ``order`` must be a total order
    inside a series; ``bucket`` must be non-decreasing along ``order``.

    Each bucket gets copies of the few rows just outside its borders, so one window per
    bucket sees all neighbours."""
    part = [*keys, bucket]
    within = Window.partitionBy(*part)
    series = Window.partitionBy(*keys).orderBy(bucket)
    rows = df.withColumn("_el", F.struct(*cols)).withColumn("_copy", F.lit(False))
    edge = F.struct(*order, "_el")

    def copies(count: int, ascending: bool) -> DataFrame:
        """For every bucket, the ``count`` rows nearest to it in earlier or later buckets.
        No bucket is empty, so that many buckets on that side hold them all."""
        nearest = [F.col(c).asc() if ascending else F.col(c).desc() for c in order]
        ends = rows.select(*part, *order, "_el").withColumn("_rn", F.row_number().over(within.orderBy(*nearest)))
        ends = ends.where(F.col("_rn") <= count).groupBy(*part).agg(F.collect_list(edge).alias("_ends"))
        beside = series.rowsBetween(1, count) if ascending else series.rowsBetween(-count, -1)
        ends = ends.withColumn("_outside", F.flatten(F.collect_list("_ends").over(beside)))
        outside = F.slice(F.sort_array("_outside", ascending), 1, count)
        return ends.select(*part, F.inline(outside)).withColumn("_copy", F.lit(True))

    out = rows
    if before:
        out = out.unionByName(copies(before, False), allowMissingColumns=True)
    if after:
        out = out.unionByName(copies(after, True), allowMissingColumns=True)
    w = within.orderBy(*order)
    if before:
        out = out.withColumn("_before", F.collect_list("_el").over(w.rowsBetween(-before, -1)))
    if after:
        out = out.withColumn("_after", F.collect_list("_el").over(w.rowsBetween(1, after)))
    return out.where(~F.col("_copy")).drop("_el", "_copy")


def equal_runs(df: DataFrame, keys: list[str], bucket: str, order: list[str], state: str, value: str) -> DataFrame:
    """Maximal stretches of consecutive rows of a series with an equal ``state`` (NULL
    equals NULL): ``keys``, ``state``, ``first`` and ``last`` (structs of ``order``),
    ``length``, ``low`` and ``high`` of ``value``, and ``next``, the row after the run
    (NULL at the end of the series).

    Runs are found inside each bucket; only those at a bucket's border, two a bucket at
    most, are compared with their neighbours and merged."""
    part = [*keys, bucket]
    w = Window.partitionBy(*part).orderBy(*order)
    changes = (~F.lag(state).over(w).eqNullSafe(F.col(state))).cast("long")
    at = F.struct(*order)
    found = df.withColumn("_new", changes).withColumn("_run", F.sum("_new").over(w)).groupBy(*part, "_run").agg(
        F.min_by(state, at).alias(state), F.min(at).alias("first"), F.max(at).alias("last"),
        F.count(F.lit(1)).alias("length"), F.min(value).alias("low"), F.max(value).alias("high"),
    )
    runs = Window.partitionBy(*part).orderBy("_run")
    found = found.withColumn("next", F.lead("first").over(runs)).withColumn("_opens", F.lag("_run").over(runs).isNull())
    at_border = F.col("_opens") | F.col("next").isNull()

    along = Window.partitionBy(*keys).orderBy(bucket, "_run")
    continues = (F.lag(bucket).over(along) != F.col(bucket)) & F.lag(state).over(along).eqNullSafe(F.col(state))
    border = found.where(at_border).withColumn("_new", (~F.coalesce(continues, F.lit(False))).cast("long"))
    merged = border.withColumn("_group", F.sum("_new").over(along)).groupBy(*keys, "_group").agg(
        F.min_by(state, "first").alias(state), F.min("first").alias("first"), F.max("last").alias("last"),
        F.sum("length").alias("length"), F.min("low").alias("low"), F.max("high").alias("high"),
        F.max_by("next", "last").alias("next"),
    )
    following = F.lead("first").over(Window.partitionBy(*keys).orderBy("_group"))
    merged = merged.withColumn("next", F.coalesce("next", following)).drop("_group")
    return found.where(~at_border).select(merged.columns).unionByName(merged)


def prefix_aggregate(
    df: DataFrame,
    keys: list[str],
    bucket: str,
    order: list[str],
    value: str,
    how: str = "sum",
    inclusive: bool = True,
    out: str = "_prefix",
) -> DataFrame:
    """Running ``sum`` or ``max`` of ``value`` along ``order`` within each series, in
    two phases: inside each (series, bucket), then a carry-in from earlier buckets
    computed over per-bucket totals."""
    agg = {"sum": F.sum, "max": F.max}[how]
    part = [*keys, bucket]
    w = Window.partitionBy(*part).orderBy(*order).rowsBetween(
        Window.unboundedPreceding, 0 if inclusive else -1
    )
    local = df.withColumn("_local", agg(F.col(value)).over(w))
    totals = df.groupBy(*part).agg(agg(F.col(value)).alias("_tot"))
    carry = totals.withColumn(
        "_carry",
        agg("_tot").over(
            Window.partitionBy(*keys).orderBy(bucket).rowsBetween(Window.unboundedPreceding, -1)
        ),
    ).select(*part, "_carry")
    joined = local.join(carry, part, "left")
    if how == "sum":
        combined = F.coalesce("_carry", F.lit(0)) + F.coalesce("_local", F.lit(0))
    else:
        combined = F.greatest("_carry", "_local")
    return joined.withColumn(out, combined).drop("_local", "_carry")


def day_bucket(instant: Column) -> Column:
    """Whole UTC days since the epoch: a series bucket for event-time ordered data."""
    return F.floor(F.unix_micros(instant) / F.lit(86_400_000_000)).cast("bigint")


def offset_bucket(offset: Column, width: int = 1 << 16) -> Column:
    """Blocks of ``width`` consecutive offsets: a series bucket for offset-ordered data."""
    return F.floor(offset / F.lit(width)).cast("bigint")

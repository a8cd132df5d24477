"""Side outputs of data quality: the quarantine of raw messages that cannot give a
timed reading, and the rejects table of readings that are not plausible.

Both work on batch frames (``write_*``) and on streams (``start_*``, one
``foreachBatch`` per micro-batch, each batch writing its own folder so a replay
rewrites instead of adding)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from weatherwire.operators import messages as M
from weatherwire.operators import readings as R
from weatherwire.streaming.runs import run_bounded

def split_quarantine(topic: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(clean, quarantined): clean rows are the input rows unchanged; quarantined rows
    carry their coordinates, arrival time, first reason and decoded text. Together
    they are exactly the input, and the payload is parsed once for both."""
    with_reason = _with_reason(topic)
    clean = with_reason.where(F.col("_reason").isNull()).select("_row.*")
    bad = with_reason.where(F.col("_reason").isNotNull()).select(
        "_row.topic", "_row.partition", "_row.offset", "_row.timestamp",
        F.col("_reason").alias("reason"), F.col("_value_text").alias("value_text"),
    )
    return clean, bad


def _with_reason(topic: DataFrame) -> DataFrame:
    """Every input row kept whole in ``_row``, with its quarantine reason."""
    from weatherwire.functions import decode_utf8, feed_records, parse_instant

    base = topic.select(F.struct(*topic.columns).alias("_row"), decode_utf8("value").alias("_value_text"))
    parsed = base.select("*", F.inline(feed_records(F.col("_value_text"))))
    reason = M.quarantine_reason(
        F.col("_row.value"), F.col("is_object"), F.col("created_at"),
        parse_instant(F.col("created_at")), F.col("entry_id"),
    )
    return parsed.select("_row", "_value_text", reason.alias("_reason"))


def write_quarantine(topic: DataFrame, quarantine: str, clean: str) -> None:
    """Write both sides of the split as Parquet."""
    good, bad = split_quarantine(topic)
    bad.write.mode("overwrite").parquet(quarantine)
    good.write.mode("overwrite").parquet(clean)


def start_quarantine(topic_stream: DataFrame, quarantine: str, clean: str, checkpoint: str,
                     bounded: bool = False) -> StreamingQuery:
    def split_batch(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        write_quarantine(batch, f"{quarantine}/batch_id={batch_id}", f"{clean}/batch_id={batch_id}")
        batch.unpersist()

    writer = topic_stream.writeStream.option("checkpointLocation", checkpoint).foreachBatch(split_batch)
    return run_bounded(writer) if bounded else writer.start()


def write_rejects(messages: DataFrame, rejects: str) -> DataFrame:
    """Write every reading whose status is not ok to ``rejects``; return the
    validated readings (all statuses)."""
    validated = R.measure_validation(messages)
    validated.where(F.col("status") != "ok").write.mode("overwrite").parquet(rejects)
    return validated

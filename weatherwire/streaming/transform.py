"""The continuous processing job: raw topic -> typed readings -> transformed topic.

The same DataFrame chain runs in batch (``readings_long``) and here, between
``readStream`` and ``writeStream``. It is stateless: every message yields one
JSON message per sensor, nothing is filtered or deduplicated, and late messages
pass like any other. Progress lives only in the writer's checkpoint.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from weatherwire.functions import to_reading_message
from weatherwire.functions.text import is_digits
from weatherwire.operators import messages as M
from weatherwire.operators import readings as R
from weatherwire.sources.topic import KafkaTopic
from weatherwire.spec import DEFAULT_SPEC, FeedSpec
from weatherwire.streaming.runs import run_bounded

READING_COLUMNS = ["Year", "Month", "Day", "Time", "Sensor", "Value"]
READING_DDL = "Year int, Month string, Day int, Time string, Sensor string, Value float"


def transform(topic: DataFrame, spec: FeedSpec = DEFAULT_SPEC, keyed: bool = False) -> DataFrame:
    """Topic rows (batch or stream) -> ``value`` JSON messages, one per sensor. ``keyed``
    puts the channel's digits before them as ``key``, NULL where a row's key has none."""
    value = to_reading_message(*READING_COLUMNS[:-1], value=READING_COLUMNS[-1]).alias("value")
    if not keyed:
        return R.readings_long(M.decode_messages(topic, spec), spec).select(value)
    long = R.readings_long(M.decode_messages(topic, spec), spec, ["key_text"])
    return long.select(F.when(is_digits(F.col("key_text")), F.col("key_text")).alias("key"), value)


def start_transform(
    topic_stream: DataFrame,
    sink: KafkaTopic | str,
    checkpoint: str,
    bounded: bool = False,
    spec: FeedSpec = DEFAULT_SPEC,
    timeout_s: int = 1800,
    partitions: int | None = None,
    keyed: bool = False,
) -> StreamingQuery:
    """Publish the transformed messages to a Kafka topic or a file topic (JSON lines
    under ``sink``). One checkpoint per writer; restarting on the same checkpoint
    continues from the saved offsets. A file topic commits each micro-batch once;
    Kafka delivery is at-least-once.

    ``partitions`` spreads each micro-batch over that many tasks before parsing, for
    file topics made of a few large files; Kafka sources split with
    ``minPartitions`` instead, without a shuffle. ``keyed`` messages carry their channel,
    for consumers that partition by station."""
    src = topic_stream.repartition(partitions) if partitions else topic_stream
    out = transform(src, spec, keyed)
    writer = out.writeStream.option("checkpointLocation", checkpoint).outputMode("append")
    if isinstance(sink, KafkaTopic):
        writer = writer.format("kafka").options(**sink.sink_options())
        path = None
    else:
        writer = writer.format("json" if keyed else "text")
        path = sink
    if bounded:
        return run_bounded(writer, timeout_s, path)
    return writer.start(path) if path else writer.start()


def read_transformed(spark: SparkSession, sink: str, keyed: bool = False) -> DataFrame:
    """A file topic written by the transform."""
    return spark.read.schema("key string, value string").json(sink) if keyed else spark.read.text(sink)


def parse_transformed(messages: DataFrame) -> DataFrame:
    """Transformed JSON messages back to reading columns."""
    return messages.select(F.from_json("value", READING_DDL).alias("r")).select("r.*")


def start_preview(
    topic_stream: DataFrame,
    checkpoint: str,
    preview_table: str | None = None,
    rows: int = 20,
    bounded: bool = False,
    spec: FeedSpec = DEFAULT_SPEC,
) -> StreamingQuery:
    """Print the first ``rows`` readings of each micro-batch on the console, for
    manual inspection; optionally keep those rows in ``preview_table``."""
    long = R.readings_long(M.decode_messages(topic_stream, spec), spec)

    def show(batch: DataFrame, batch_id: int) -> None:
        head = batch.limit(rows).persist()  # one choice of rows for both outputs
        head.show(rows, truncate=False)
        if preview_table:
            head.write.mode("overwrite").parquet(f"{preview_table}/batch_id={batch_id}")
        head.unpersist()

    writer = long.writeStream.option("checkpointLocation", checkpoint).foreachBatch(show)
    return run_bounded(writer) if bounded else writer.start()

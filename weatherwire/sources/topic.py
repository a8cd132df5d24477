"""Message topics: Kafka, or a "file topic" (a folder of Parquet or text files).

A Kafka topic is the production transport. A file topic carries the same columns
(``key``, ``value``, ``topic``, ``partition``, ``offset``, ``timestamp``) and is what
a topic dump, a replay or a test uses. Both are read from the earliest message.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weatherwire.spec import TOPIC_SCHEMA


@dataclass(frozen=True)
class KafkaTopic:
    """A Kafka topic. ``options`` are extra ``kafka.*`` / source options."""

    bootstrap_servers: str
    topic: str
    options: dict = field(default_factory=dict)

    def source_options(
        self, max_offsets_per_trigger: int | None = None, min_partitions: int | None = None
    ) -> dict:
        """Reader options. ``min_partitions`` splits large topic partitions into more
        Spark tasks than the topic has partitions."""
        opts = {
            "kafka.bootstrap.servers": self.bootstrap_servers,
            "subscribe": self.topic,
            "startingOffsets": "earliest",
            "failOnDataLoss": "false",
        }
        if max_offsets_per_trigger:
            opts["maxOffsetsPerTrigger"] = str(max_offsets_per_trigger)
        if min_partitions:
            opts["minPartitions"] = str(min_partitions)
        opts.update(self.options)
        return opts

    def sink_options(self) -> dict:
        opts = {"kafka.bootstrap.servers": self.bootstrap_servers, "topic": self.topic}
        opts.update(self.options)
        return opts


def read_topic(spark: SparkSession, source: KafkaTopic | str) -> DataFrame:
    """Batch read of a whole topic from its earliest offset."""
    if isinstance(source, KafkaTopic):
        return spark.read.format("kafka").options(**source.source_options()).load()
    return spark.read.schema(TOPIC_SCHEMA).parquet(source)


def stream_topic(
    spark: SparkSession,
    source: KafkaTopic | str,
    max_per_trigger: int | None = None,
    max_bytes: int | None = None,
) -> DataFrame:
    """Streaming read of a topic from its earliest offset. A file topic discovers new
    files incrementally; the checkpoint of the writer remembers what was read. Its
    micro-batches are bounded by ``max_bytes``, so that each has work for all cores
    however small the files are, or by ``max_per_trigger`` files."""
    if isinstance(source, KafkaTopic):
        return (
            spark.readStream.format("kafka")
            .options(**source.source_options(max_per_trigger))
            .load()
        )
    reader = spark.readStream.schema(TOPIC_SCHEMA)
    if max_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_per_trigger))
    if max_bytes:
        reader = reader.option("maxBytesPerTrigger", str(max_bytes))
    return reader.parquet(source)


def distinct_offsets(messages: DataFrame) -> DataFrame:
    """One row per (topic, partition, offset), as a topic reader delivers them.
    Replayed copies of a message are identical, so any copy serves."""
    return messages.dropDuplicates(["topic", "partition", "offset"])

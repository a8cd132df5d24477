"""Sensor telemetry on Spark: raw topic messages and feed polls in, typed readings,
archives, reports and streaming state tables out.

Subpackages:

* ``functions`` - column expressions (decoding, JSON, instants, float casts, encoding).
* ``sources`` - readers and writers for topics, landing folders, polls and HTTP feeds.
* ``operators`` - DataFrame -> DataFrame transforms; they work in batch and streaming.
* ``streaming`` - checkpointed Structured Streaming jobs built from the operators.
* ``plans`` - one function per named job, taking ``(spark, tables_dir)``.
"""

from weatherwire.spec import DEFAULT_SPEC, FeedSpec

__all__ = ["DEFAULT_SPEC", "FeedSpec"]

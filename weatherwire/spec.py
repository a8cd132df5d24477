"""Feed description: payload schema, time field, station zone and sensor mapping."""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import types as T

# Declared payload of one feed entry, in declared order.
FEED_FIELDS = (
    ("created_at", T.StringType()),
    ("entry_id", T.LongType()),
    ("field1", T.StringType()),
    ("field2", T.StringType()),
    ("field3", T.StringType()),
    ("field4", T.StringType()),
    ("field5", T.StringType()),
    ("field6", T.StringType()),
)

FEED_SCHEMA = T.StructType([T.StructField(n, t, True) for n, t in FEED_FIELDS])

# Schema a Kafka source (and a dump of a topic) delivers.
TOPIC_SCHEMA = T.StructType(
    [
        T.StructField("key", T.BinaryType(), True),
        T.StructField("value", T.BinaryType(), True),
        T.StructField("topic", T.StringType(), True),
        T.StructField("partition", T.IntegerType(), True),
        T.StructField("offset", T.LongType(), True),
        T.StructField("timestamp", T.TimestampType(), True),
        T.StructField("timestampType", T.IntegerType(), True),
    ]
)

# Payload field -> sensor name; the order is the output order of the unpivot.
DEFAULT_SENSORS = (
    ("field3", "Humidity"),
    ("field4", "Temperature"),
    ("field6", "Pressure"),
)

# Plausible value ranges per sensor, inclusive (units as sent: %rH, degC, mBar).
DEFAULT_RANGES = {
    "Humidity": (0.0, 100.0),
    "Temperature": (-40.0, 60.0),
    "Pressure": (800.0, 1100.0),
}

DEFAULT_ZONE = "America/Belem"

# Time of day with only the minutes padded, e.g. 9:05:7.
DEFAULT_CLOCK_PATTERN = "H:mm:s"

OBJECT_PREFIX = "data-sensor-"
OBJECT_SUFFIX = ".json"


@dataclass(frozen=True)
class FeedSpec:
    """How a feed is read: which field holds the event time, the wall-clock zone
    readings are shown in, the clock pattern and the field-to-sensor mapping."""

    schema: T.StructType = FEED_SCHEMA
    time_field: str = "created_at"
    id_field: str = "entry_id"
    zone: str = DEFAULT_ZONE
    clock_pattern: str = DEFAULT_CLOCK_PATTERN
    sensors: tuple = DEFAULT_SENSORS
    ranges: dict = field(default_factory=lambda: dict(DEFAULT_RANGES))

    @property
    def sensor_names(self) -> list[str]:
        return [name for _, name in self.sensors]

    @property
    def sensor_fields(self) -> list[str]:
        return [f for f, _ in self.sensors]


DEFAULT_SPEC = FeedSpec()

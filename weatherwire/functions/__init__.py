"""Column expressions shared by every job."""

from weatherwire.functions.encode import shortest_float, to_json_message, to_reading_message
from weatherwire.functions.instants import (
    INSTANT_PATTERN,
    calendar_columns,
    floor_instant,
    parse_instant,
    seconds_between,
    utc_date,
    utc_hour,
    wall_clock,
)
from weatherwire.functions.measures import MEASURE_PATTERN, is_finite, to_float32
from weatherwire.functions.payload import (
    feed_records,
    is_json_object,
    is_json_string,
    member,
    parse_feed,
    parse_object,
)
from weatherwire.functions.text import (
    channel_from_key,
    decode_utf8,
    digits_to_long,
    is_valid_utf8,
    trim_ws,
)

__all__ = [
    "INSTANT_PATTERN",
    "MEASURE_PATTERN",
    "calendar_columns",
    "channel_from_key",
    "decode_utf8",
    "digits_to_long",
    "floor_instant",
    "feed_records",
    "is_finite",
    "is_json_object",
    "is_json_string",
    "is_valid_utf8",
    "member",
    "parse_feed",
    "parse_instant",
    "parse_object",
    "seconds_between",
    "to_float32",
    "shortest_float",
    "to_json_message",
    "to_reading_message",
    "trim_ws",
    "utc_date",
    "utc_hour",
    "wall_clock",
]

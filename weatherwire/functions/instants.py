"""Event-time parsing and wall-clock calendar columns.

All expressions here give the same result whatever the session time zone is:
zoneless text is read as UTC explicitly, and wall clocks come from
``convert_timezone``, which takes the instant's own zone into account.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# ISO date, or date-time with 'T' or space, seconds, optional fraction and
# optional Z / +hh:mm / -hh:mm offset.
INSTANT_PATTERN = (
    r"^([0-9]{4}-[0-9]{2}-[0-9]{2})"
    r"(?:[T ]([0-9]{2}:[0-9]{2}:[0-9]{2}(?:\.[0-9]+)?)(Z|[+-][0-9]{2}:[0-9]{2})?)?\z"
)

_MICROS_PER_HOUR = 3_600_000_000


def parse_instant(text: Column) -> Column:
    """Feed time text -> TIMESTAMP (an instant). No offset means UTC, a bare date
    means 00:00 UTC; anything outside the pattern or an impossible date is NULL."""
    date = F.regexp_extract(text, INSTANT_PATTERN, 1)
    clock = F.regexp_extract(text, INSTANT_PATTERN, 2)
    offset = F.regexp_extract(text, INSTANT_PATTERN, 3)
    normalized = F.when(
        text.rlike(INSTANT_PATTERN),
        F.when(clock == "", F.concat(date, F.lit("T00:00:00Z"))).otherwise(
            F.concat(date, F.lit("T"), clock, F.when(offset == "", F.lit("Z")).otherwise(offset))
        ),
    )
    return normalized.try_cast("timestamp")


def wall_clock(instant: Column, zone: Column | str) -> Column:
    """Instant -> TIMESTAMP_NTZ wall clock in ``zone`` (historical rules included)."""
    z = F.lit(zone) if isinstance(zone, str) else zone
    return F.convert_timezone(None, z, instant)


def utc_date(instant: Column) -> Column:
    """Calendar date of the instant in UTC."""
    return F.to_date(wall_clock(instant, "UTC"))


def utc_hour(instant: Column) -> Column:
    """Instant truncated to the whole UTC hour (still a TIMESTAMP)."""
    micros = F.unix_micros(instant)
    return F.timestamp_micros(micros - F.pmod(micros, F.lit(_MICROS_PER_HOUR)))


def floor_instant(instant: Column, seconds: int) -> Column:
    """Instant rounded down to a multiple of ``seconds`` since the epoch (UTC-aligned)."""
    micros = F.unix_micros(instant)
    step = F.lit(int(seconds) * 1_000_000)
    return F.timestamp_micros(micros - F.pmod(micros, step))


def seconds_between(later: Column, earlier: Column) -> Column:
    """later - earlier in seconds, as DOUBLE with microseconds."""
    return (F.unix_micros(later) - F.unix_micros(earlier)) / F.lit(1_000_000.0)


def calendar_columns(local: Column, clock_pattern: str = "H:mm:s") -> dict[str, Column]:
    """Year, Month (English three letters), Day and Time of a wall clock."""
    return {
        "Year": F.year(local),
        "Month": F.date_format(local, "MMM"),
        "Day": F.dayofmonth(local),
        "Time": F.date_format(local, clock_pattern),
    }

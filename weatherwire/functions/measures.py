"""Measure text -> 32-bit float."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from weatherwire.functions.text import trim_ws

# Decimal or exponent notation, or nan / inf / infinity in any case, with
# optional surrounding white space.
MEASURE_PATTERN = (
    r"^\s*(?:[+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?"
    r"|(?i:nan)|[+-]?(?i:inf|infinity))\s*$"
)


def to_float32(text: Column) -> Column:
    """Measure text as FLOAT: out of range gives Infinity, other text gives NULL."""
    return F.when(text.rlike(MEASURE_PATTERN), trim_ws(text).try_cast("float"))


def is_finite(value: Column) -> Column:
    """True for a number that is neither NaN nor infinite; NULL input gives False."""
    return F.coalesce(
        ~F.isnan(value) & (F.abs(value) != F.lit(float("inf"))), F.lit(False)
    )

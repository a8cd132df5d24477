"""Row -> JSON message text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def to_json_message(*cols: str | Column, keep_nulls: bool = False) -> Column:
    """Compact JSON object of the columns, in order. NULL fields are left out unless
    ``keep_nulls``; floats print as Java does (81.0, 1.0E7, "NaN", "Infinity")."""
    options = {"ignoreNullFields": "false"} if keep_nulls else {}
    return F.to_json(F.struct(*cols), options)


def shortest_float(value: Column) -> Column:
    """A 32-bit float in exponent form (5.402E9), with the fewest digits that read back as
    the same float; nine always do. The runtime's own text may have more."""
    def digits(count: int) -> Column:
        text = F.format_string(f"%.{count - 1}E", value.cast("double"))
        return F.regexp_replace(text, r"E\+?(-?)0*([0-9])", "E$1$2")

    return F.coalesce(*[F.when(digits(n).cast("float") == value, digits(n)) for n in range(2, 9)], digits(9))


def to_reading_message(*cols: str, value: str) -> Column:
    """``to_json_message`` of ``cols`` and the float column ``value`` behind them, printed
    as the shortest decimal. Some of ``cols`` must not be NULL. Only numbers in exponent
    form (from 1e7 up or below 1e-3) need more than the plain encoding."""
    size = F.abs(F.col(value))
    exponent = size.between(1e7, 3.5e38) | ((size > 0) & (size < 1e-3))
    start = F.regexp_replace(to_json_message(*cols), r"\}$", "")
    long = F.concat(start, F.lit(f',"{value}":'), shortest_float(F.col(value)), F.lit("}"))
    return F.when(exponent, long).otherwise(to_json_message(*cols, value))

"""Text decoding and key parsing."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_DIGITS = r"^[0-9]+\z"

# UTF-8 sequences of two bytes, and the first two bytes of those of three and four.
_TWO = r"[\xC2-\xDF][\x80-\xBF]"
_THREE = r"(?:\xE0[\xA0-\xBF]|[\xE1-\xEC\xEE\xEF][\x80-\xBF]|\xED[\x80-\x9F])"
_FOUR = r"(?:\xF0[\x90-\xBF]|[\xF1-\xF3][\x80-\xBF]|\xF4[\x80-\x8F])"
_NEXT = r"[\x80-\xBF]"
_WHOLE = f"{_TWO}|{_THREE}{_NEXT}|{_FOUR}{_NEXT}{_NEXT}"
# A byte outside every sequence: it starts none, or continues none.
_INVALID = (
    rf"(?!{_WHOLE})[\xC0-\xFF]"
    rf"|{_NEXT}(?<!{_WHOLE})(?!(?<={_THREE}){_NEXT}|(?<={_FOUR}){_NEXT}{_NEXT}|(?<={_FOUR}{_NEXT}){_NEXT})"
)


def decode_utf8(col: Column | str) -> Column:
    """Binary -> string, each invalid UTF-8 byte replaced by U+FFFD; NULL stays NULL. So a
    sequence of three bytes whose last one is missing gives two of them."""
    c = F.col(col) if isinstance(col, str) else col
    text = c.cast("string")
    # Bytes shown as characters of the same number, so that a pattern can tell them apart.
    repaired = F.regexp_replace(F.decode(c.cast("binary"), "ISO-8859-1"), _INVALID, "\u00ef\u00bf\u00bd")
    return F.when(F.is_valid_utf8(text), text).otherwise(F.encode(repaired, "ISO-8859-1").cast("string"))


def is_valid_utf8(col: Column | str) -> Column:
    """True when the bytes are valid UTF-8 (NULL for NULL)."""
    c = F.col(col) if isinstance(col, str) else col
    return F.is_valid_utf8(c.cast("string"))


def is_digits(text: Column) -> Column:
    """True when the text is one or more ASCII digits and nothing else."""
    return text.rlike(_DIGITS)


def digits_to_long(text: Column) -> Column:
    """The text as a BIGINT when it is all ASCII digits, else NULL."""
    return F.when(is_digits(text), text.try_cast("bigint"))


def channel_from_key(key: Column | str = "key") -> Column:
    """Channel id of a topic message: the key bytes, decoded, when all ASCII digits."""
    return digits_to_long(decode_utf8(key))


def trim_ws(text: Column) -> Column:
    """Strip surrounding white space (spaces, tabs, CR, LF, ...)."""
    return F.regexp_replace(text, r"^\s+|\s+$", "")

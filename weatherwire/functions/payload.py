"""Feed payload parsing.

A payload has to be one complete JSON object. The JSON functions stop reading after the
first value, so a payload is read as the first of two elements of a list, the second being
an object that holds the payload's own hash. If anything else stands behind the first value
(text, another value, a bracket), the hash isn't found in its place. So one parse gives both
the fields and the verdict on the whole text. A key that occurs twice has its last value."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from weatherwire.spec import FEED_SCHEMA

#: JSON as it is defined; by default, the parser also takes single quotes and NaN.
STRICT = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def _read(text: Column, kind: T.StructType | T.MapType, mark: str) -> Column:
    """A list of one element: the text's object read as ``kind``, or NULL if it is no object.
    ``mark`` is the key that holds the hash in the second element of the pair."""
    own = F.xxhash64(text).cast("string")
    pair = F.concat(F.lit('{"pair":['), text, F.lit(f',{{"{mark}":"'), own, F.lit('"}]}'))
    read = F.from_json(pair, T.StructType([T.StructField("pair", T.ArrayType(kind))]), STRICT)["pair"]
    # A lambda's argument is computed once, however often it is used.
    return F.transform(F.array(read), lambda p: F.when((F.size(p) == 2) & (F.get(p, F.lit(1))[mark] == own), F.get(p, F.lit(0))))


def feed_records(text: Column, schema: T.StructType = FEED_SCHEMA) -> Column:
    """A list of one struct for ``inline``: ``is_object`` and the fields of ``schema``.

    The parse is permissive. Keys match case-sensitively; unknown keys are ignored; a
    non-string value of a string field keeps its compact JSON text; a value of the wrong
    type nulls only its own field; text that is not one JSON object nulls every field."""
    mark = next(f.name for f in schema.fields if isinstance(f.dataType, T.StringType))
    fields = lambda r: F.struct(r.isNotNull().alias("is_object"), *[r[f.name].alias(f.name) for f in schema.fields])
    return F.transform(_read(text, schema, mark), fields)


def parse_feed(text: Column, schema: T.StructType = FEED_SCHEMA) -> Column:
    """The struct of ``feed_records``."""
    return F.get(feed_records(text, schema), F.lit(0))


def parse_object(text: Column) -> Column:
    """The top-level values of a JSON object by key: a string's value, other values' compact
    JSON text, NULL for JSON null. NULL when the text is not one JSON object."""
    return F.get(_read(text, T.MapType(T.StringType(), T.StringType()), ""), F.lit(0))


def is_json_object(text: Column) -> Column:
    """True when the text is one JSON object (NULL/empty/truncated/array/scalar: False)."""
    return parse_object(text).isNotNull()


def member(record: Column, key: str) -> Column:
    """A struct with the ``value`` of a key in a ``parse_object`` result, NULL when it has no such key."""
    return F.try_element_at(F.filter(F.map_entries(record), lambda e: e["key"] == key), F.lit(-1))


def is_json_string(text: Column, key: str) -> Column:
    """True when the text is one JSON object and its top-level value under ``key`` is a string."""
    value = parse_feed(text, T.StructType([T.StructField("", T.StringType()), T.StructField(key, T.VariantType())]))[key]
    return F.coalesce(F.schema_of_variant(value) == F.lit("STRING"), F.lit(False))

"""Strict parsing of files that contain a single JSON array."""

from __future__ import annotations

import uuid
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    IntegerType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

# ISO 8601 without a time zone. Spark's cast alone would accept a bare year or drop a time zone.
LOCAL_TIME_FORMAT = r"\A(?!0000)\d{4}-\d\d-\d\d([T ]\d\d:\d\d(:\d\d(\.\d+)?)?)?\z"
# Matches a numeric field value that exceeds double precision. In valid JSON, an opening quote
# never directly follows a letter, so this cannot match inside a string.
LONG_NUMBER = (
    r'("(?<=\w")\s*+:\s*+)(?=[-\d.]{16})'
    r"(-?(?:0|[1-9]\d*+)(?:\.\d++)?(?:[eE][-+]?\d++)?)(?=\s*+[,}])"
)


def parse_object_array(text: Column, fields: Iterable[str]) -> Column:
    """Parse a JSON array of objects with `fields` as strings; return null for any other input.

    By default, `from_json` accepts a single object as an array, ignores trailing content and
    tolerates some syntax errors. To detect all three, the input is wrapped in an envelope object
    as the first element of a two-element array. A random sentinel serves as the array's key and
    is stored in its second element, so the input cannot close the envelope and inject another.
    Fields remain strings so that a type mismatch cannot corrupt the whole record and long numbers
    keep their precision; see `cast_json_field`.
    """
    record_schema = StructType([StructField(name, StringType()) for name in fields])
    sentinel = f"seal{uuid.uuid4().hex}"
    sentinel_field = record_schema.names[0]
    schema = (
        StructType()
        .add(sentinel, ArrayType(ArrayType(record_schema)))
        .add("broken", "string")
    )
    quoted = F.regexp_replace(text, LONG_NUMBER, '$1"$2"')
    envelope = F.concat(
        F.lit(f'{{"{sentinel}":['),
        quoted,
        F.lit(f',[{{"{sentinel_field}":"{sentinel}"}}]]}}'),
    )
    options = {"allowSingleQuotes": "false", "columnNameOfCorruptRecord": "broken"}

    def extract_objects(parsed: Column) -> Column:
        objects = F.get(parsed[sentinel], 0)
        trailer = F.get(F.get(parsed[sentinel], 1), 0)
        is_well_formed = parsed.broken.isNull() & (trailer[sentinel_field] == sentinel)
        return F.when(is_well_formed & F.forall(objects, F.isnotnull), objects)

    # Bind the parsed value to a lambda variable so that Spark does not reparse it on each use.
    return F.transform(
        F.array(F.from_json(envelope, schema, options)), extract_objects
    )[0]


def cast_json_field(raw: Column, data_type: DataType) -> Column:
    """Cast a raw JSON field to `data_type`, returning null for invalid values."""
    if isinstance(data_type, ArrayType):
        return F.from_json(raw, data_type)
    if isinstance(data_type, BooleanType):
        return F.when(raw.isin("true", "false"), raw == "true")
    if isinstance(data_type, TimestampNTZType):
        return F.when(raw.rlike(LOCAL_TIME_FORMAT), raw.try_cast(data_type))
    if isinstance(data_type, IntegerType):
        number = raw.try_cast("decimal(38,27)")
        return F.when(number % 1 == 0, number.try_cast(data_type))
    return raw.try_cast(data_type)

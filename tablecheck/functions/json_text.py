"""Serialization and parsing of the JSON stored in audit records."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from tablecheck.functions.columns import column
from tablecheck.functions.text import is_full_match

# Spark's JSON reader accepts single quotes and NaN by default.
STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

_LOSSLESS_JSON_OPTIONS = {
    "ignoreNullFields": "false",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}

_JSON_STRING_PATTERN = r'[ \t\r\n]*"(?:[^"\\]++|\\.)*+"[ \t\r\n]*'


def row_json(column_names: Iterable[str], upper_keys: bool = False) -> Column:
    """Serialize the given columns as a JSON object, including null fields."""
    fields = [
        column(name).alias(name.upper() if upper_keys else name)
        for name in column_names
    ]
    return F.to_json(F.struct(*fields), _LOSSLESS_JSON_OPTIONS)


def decode_json_string(text: Column) -> Column:
    """Decode ``text`` if it is exactly one JSON string literal, otherwise return null."""
    return F.when(
        is_full_match(text, _JSON_STRING_PATTERN), F.try_parse_json(text).cast("string")
    )


def parse_json_strict(text: Column, data_type: str) -> Column:
    """Parse ``text`` as exactly one JSON value of ``data_type``, returning null for any other input.

    ``from_json`` ignores content after the first value and returns partial results for malformed input.
    Wrapping the text in an outer object makes both cases detectable.
    """
    wrapped = F.concat(F.lit('{"value":'), text, F.lit(',"ended":true}'))
    wrapper_schema = f"value {data_type}, ended BOOLEAN, malformed STRING"
    parsed = F.from_json(
        wrapped,
        wrapper_schema,
        {**STRICT_JSON_OPTIONS, "columnNameOfCorruptRecord": "malformed"},
    )
    # Bind the result to a lambda variable so the JSON is parsed once rather than once per field access.
    return F.transform(
        F.array(parsed),
        lambda result: F.when(
            result["ended"] & result["malformed"].isNull(), result["value"]
        ),
    )[0]


def extract_member_values(text: Column, key: Column) -> Column:
    """Extract the value of ``key`` from each object in a JSON array, skipping objects without it.

    Strings are decoded, JSON null stays null and other values keep their JSON text. The result
    is null if ``text`` is not an array of objects.
    """

    def extract_values(objects: Column) -> Column:
        objects_with_key = F.filter(objects, lambda obj: F.map_contains_key(obj, key))
        all_are_objects = F.forall(objects, lambda obj: obj.isNotNull())
        return F.when(
            all_are_objects, F.transform(objects_with_key, lambda obj: obj[key])
        )

    return F.transform(
        F.array(parse_json_strict(text, "ARRAY<MAP<STRING, STRING>>")), extract_values
    )[0]

"""Strict, type-preserving parsing of untrusted JSON, built on ``from_json``.

By default, ``from_json`` does not distinguish ``"12"`` from ``12`` or ``null`` from a missing key,
parses nested numbers as doubles, and ignores trailing content. To avoid this, each scalar
is first rewritten as a *tagged* string, where the position of a colon encodes the JSON type:

    "text" -> ":text"        12.50 -> "12.50:"        null -> "null:"

Object keys are strings and are also tagged. Nested objects and arrays are returned as tagged JSON
text, to be parsed with ``parse_fields`` or ``array_elements``; ``true`` and ``false`` are not tagged.
"""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from barhouse.schemas import to_ddl

NULL = "null:"

# An unterminated string consumes the remaining input, so a truncated document stays invalid.
_STRING = r'"((?:[^"\\]++|\\.)*+)"?'
_NUMBER = r"-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?+(?:[eE][-+]?[0-9]++)?+"
_SCALAR = rf"(?s){_STRING}|({_NUMBER}|null)(?!\s*+:)"
_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "corrupt",
}


def record_type(field_names: Iterable[str]) -> str:
    """Build a DDL schema that selects the given fields of an object. Duplicate keys resolve to the last value."""
    return (
        f"struct<{to_ddl({f':{name}': 'string' for name in field_names})}, end string>"
    )


def parse_body(body: Column, schema: str = "map<string,string>") -> Column:
    """Parse a complete JSON document. Store the result in a column and read it with ``get_root_object``.

    The input is wrapped in an array and followed by a sentinel that cannot occur in tagged text. The input
    is exactly one JSON value only if the sentinel is parsed as the second element.
    """
    wrapped = F.concat(
        F.lit('{"values":['),
        F.regexp_replace(body, _SCALAR, '"$2:$1"'),
        F.lit(',{"end":""}]}'),
    )
    return F.from_json(wrapped, f"values array<{schema}>, corrupt string", _OPTIONS)


def get_root_object(parsed: Column) -> Column:
    """Return the object parsed by ``parse_body``, or null if the input was not a single valid JSON object."""
    values = parsed["values"]
    return F.when(
        parsed["corrupt"].isNull() & F.get(values, 1)["end"].isNotNull(),
        F.get(values, 0),
    )


def object_entries(mapping: Column) -> Column:
    """Return an object's (key, value) entries, keeping the last occurrence of each key."""
    keys, count = F.map_keys(mapping), F.size(mapping)
    entries = F.map_entries(mapping)
    deduplicated = F.filter(
        entries,
        lambda entry, i: F.array_position(F.reverse(keys), entry["key"]) == count - i,
    )
    return F.when(F.size(F.array_distinct(keys)) == count, entries).otherwise(
        deduplicated
    )


def parse_fields(value: Column, field_names: Iterable[str]) -> Column:
    """Parse the given fields of a nested object for use with ``get_field``. Return null for other types."""
    return F.from_json(F.when(value.startswith("{"), value), record_type(field_names))


def get_field(record: Column, name: str) -> Column:
    """Return a field's tagged value. The result is null only if the field is missing."""
    return record[f":{name}"]


def array_elements(value: Column) -> Column:
    """Return the tagged elements of a nested array, or null for other types."""
    return F.from_json(F.when(value.startswith("["), value), "array<string>")


def string_value(value: Column) -> Column:
    """Return the decoded value of a JSON string, or null for other types."""
    return F.when(value.startswith(":"), F.substr(value, F.lit(2)))


def number_text(value: Column) -> Column:
    """Return the original text of a JSON number, or null for other types."""
    return F.when(
        value.endswith(":") & ~value.startswith(":") & (value != NULL),
        F.substring_index(value, ":", 1),
    )

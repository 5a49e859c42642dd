"""Strict JSON parsing that avoids the lenient defaults of Spark's parser."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
# Matches a single- or double-quoted string. Group 1 is the opening quote; group 2 is the rest.
_STRING_LITERAL = r"""(["'])((?:[^"'\\]++|\\.|(?!\1)["'])*+\1)"""
_STRING_MARKER = "s"


def is_json(text: Column | str) -> Column:
    """Return whether `text` is exactly one standard JSON value. Duplicate keys are allowed.

    Spark's parsers stop after the first value and ignore trailing content. To detect it, the text
    is wrapped in an array whose only other element must be a sentinel. The sentinel is a hash of
    the text, so the input cannot spoof it.
    """
    sentinel = F.xxhash64(text).cast("string")
    wrapped = F.concat(F.lit("["), text, F.lit(","), sentinel, F.lit("]"))
    items = F.from_json(wrapped, "array<string>", _STRICT_JSON_OPTIONS)
    return F.slice(items, 2, 2).eqNullSafe(F.array(sentinel))


def starts_with_json_object(text: Column | str) -> Column:
    """Return whether the first character after any JSON whitespace is an opening brace."""
    return F.startswith(F.ltrim(text, F.lit(" \t\r\n")), F.lit("{"))


def parse_json_strict(
    text: Column | str, schema: StructType | str, fail_on_error: bool = False
) -> Column:
    """Parse `text` as exactly one standard JSON object.

    Invalid non-null input returns null or, with `fail_on_error`, fails the query.
    """
    parsed = F.when(
        starts_with_json_object(text) & is_json(text),
        F.from_json(text, schema, _STRICT_JSON_OPTIONS),
    )
    if fail_on_error:
        message = F.concat(F.lit("not a JSON object: "), text)
        return parsed.when(F.isnotnull(text), F.raise_error(message))
    return parsed


def to_json_with_nulls(value: Column | str, pretty: bool = False) -> Column:
    """Serialize to JSON, keeping null fields and leaving non-ASCII characters unescaped."""
    return F.to_json(
        value, {"ignoreNullFields": "false", "pretty": str(pretty).lower()}
    )


def parse_json_members(text: Column | str, keys: Sequence[str]) -> Column:
    """Return `extract_last_values` if `text` is exactly one standard JSON object, else null."""
    return F.when(is_json(text), extract_last_values(text, keys))


def extract_last_values(text: Column | str, keys: Sequence[str]) -> Column:
    """Extract the last value of each key from the leading JSON object, preserving its JSON type.

    Spark skips values that do not match the declared type, which would keep an earlier value of a
    duplicate key. Parsing as strings avoids this but makes 3 and "3" indistinguishable, so each
    JSON string is first prefixed with a marker. Decode the values with `json_string`,
    `json_boolean`, `json_strings` and `json_members`.
    """
    return json_members(
        F.regexp_replace(text, _STRING_LITERAL, f"$1{_STRING_MARKER}$2"), keys
    )


def json_members(value: Column, keys: Sequence[str]) -> Column:
    """Extract `keys` from an object with marker-prefixed keys as a struct; null for other types."""
    members = F.from_json(
        value, ", ".join(f"`{_STRING_MARKER}{key}` string" for key in keys)
    )
    renamed = members.cast(f"struct<{', '.join(f'`{key}`: string' for key in keys)}>")
    return F.when(starts_with_json_object(value), renamed)


def json_string(value: Column) -> Column:
    """Decode a marker-prefixed JSON string; return null for other types."""
    return F.when(value.startswith(_STRING_MARKER), F.substr(value, F.lit(2)))


def json_boolean(value: Column) -> Column:
    """Decode a JSON boolean; return null for other types."""
    return F.when(value.isin("true", "false"), value == "true")


def json_strings(value: Column) -> Column:
    """Decode a JSON array of marker-prefixed strings; non-string elements become null."""
    items = F.transform(F.from_json(value, "array<string>"), json_string)
    return F.when(value.startswith("["), items)

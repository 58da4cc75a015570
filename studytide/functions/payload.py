"""Strict parsing and typed field access for schemaless JSON payloads.

``from_json`` ignores trailing text after the first value, and parses ``5`` and ``"5"`` as the same
string. Two preprocessing steps work around this: appending a checksum sentinel, which the parser reaches
only if the input is exactly one complete value, and prefixing every JSON string with a type tag.
"""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from studytide.functions.numeric import as_column

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "damaged",
}
_STRING_TOKEN = r'"([^"\\]*+(?:\\.[^"\\]*+)*+"?)'
_TAG = "_"


def _fields(field_names: Sequence[str]) -> str:
    return ", ".join(f"`{_TAG}{field_name}`: string" for field_name in field_names)


def parse_object(text: Column | str, field_names: Sequence[str]) -> Column:
    """Parse the given fields from ``text``, returning null unless it is exactly one well-formed JSON object.

    Read the result with ``string_member``, ``number_member`` and ``object_member``. For duplicate
    keys, the last value is used.
    """
    checksum = F.xxhash64(text).cast("string")
    tagged_json = F.regexp_replace(text, _STRING_TOKEN, f'"{_TAG}$1')
    wrapped_json = F.concat(
        F.lit('{"items":['), tagged_json, F.lit(',{"seal":'), checksum, F.lit("}]}")
    )
    parsed = F.from_json(
        wrapped_json,
        f"items array<struct<{_fields(field_names)}, seal: string>>, damaged string",
        _STRICT_JSON_OPTIONS,
    )

    def unwrap_if_valid(result: Column) -> Column:
        is_valid = result["damaged"].isNull() & (
            F.get(result["items"], 1)["seal"] == checksum
        )
        return F.when(is_valid, F.get(result["items"], 0))

    # transform() binds the result to a lambda variable, so the JSON is parsed only once.
    return F.transform(F.array(parsed), unwrap_if_valid)[0]


def string_member(parsed: Column | str, field_name: str) -> Column:
    """Return the decoded field if it is a JSON string, otherwise null."""
    value = as_column(parsed)[_TAG + field_name]
    return F.when(value.startswith(_TAG), F.substr(value, F.lit(len(_TAG) + 1)))


def number_member(parsed: Column | str, field_name: str) -> Column:
    """Return the field as a double if it is a JSON number, otherwise null."""
    return as_column(parsed)[_TAG + field_name].try_cast("double")


def object_member(
    parsed: Column | str, field_name: str, nested_fields: Sequence[str]
) -> Column:
    """Parse a nested object into the same format as ``parse_object``; return null if it is not an object."""
    value = as_column(parsed)[_TAG + field_name]
    return F.from_json(
        F.when(value.startswith("{"), value),
        f"struct<{_fields(nested_fields)}>",
        _STRICT_JSON_OPTIONS,
    )

"""Strict parsing of JSON objects with Spark's built-in parser.

`from_json` alone is too permissive for external messages: it ignores input after the first value
and parses `5` and `"5"` to the same string. This module first prefixes every JSON string with a
marker, so each member is returned as a *token*: a string that preserves its JSON type.
"""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    btrim,
    concat,
    from_json,
    get,
    lit,
    map_entries,
    regexp_replace,
    struct,
    substr,
    transform,
    when,
)
from pyspark.sql.types import ArrayType, DataType, MapType

from clickledger.schemas import DOUBLE, TEXT, make_schema

# With the options below, the parser stores malformed input in this column.
CORRUPT_RECORD_COLUMN = "_damaged"
STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": CORRUPT_RECORD_COLUMN,
}

_STRING_MARKER = "~"
_STRING = r'(?s)"((?:[^"\\]++|\\.)*+"?)'

_NAME = r'[{,][ \t\r\n]*+"\w++":[ \t\r\n]*+'
_PLAIN_TEXT = r'(")[^"\\\x00-\x1f]*+"'
_PLAIN_NUMBER = r"-?(?:0|[1-9]\d{0,18}+)(?:\.\d{1,18}+)?+"
# Each match begins where the last one ended, so none can begin inside a string.
_PLAIN_MEMBER = (
    rf"\G((?:{_NAME}null)*+{_NAME})(?:{_PLAIN_TEXT}|{_PLAIN_NUMBER})(?=[,}}])"
)


def parse_json_tokens(text: Column, field_names: Iterable[str]) -> Column:
    """Parse the given fields into a struct of tokens; null unless `text` is one complete object.

    Access the tokens with `member_token`. For duplicate keys, the last value is used.
    """
    return _parse_single_object(
        text,
        make_schema(**{_STRING_MARKER + name: TEXT for name in field_names}, end=TEXT),
    )


def member_token(tokens: Column, field_name: str) -> Column:
    """Get a token from a `parse_json_tokens` result; null if the member is missing or JSON null."""
    return tokens[_STRING_MARKER + field_name]


def member_types(text: Column) -> Column:
    """Return (field_name, json_type) per top-level member, or null unless `text` is one object."""
    members = map_entries(_parse_single_object(text, MapType(TEXT, TEXT)))
    return transform(
        members,
        lambda member: struct(
            cast_token(member["key"], TEXT).alias("field_name"),
            token_type(member["value"]).alias("json_type"),
        ),
    )


def mask_plain_values(text: Column) -> Column:
    """Replace leading plain values with 1 or "1", so messages with the same structure are equal.

    Preserves field names, JSON types and whether the text is valid JSON.
    """
    return regexp_replace(text, _PLAIN_MEMBER, r"$1$2\1$2")


def token_type(token: Column) -> Column:
    """Return the JSON type of a token."""
    return (
        when(token.isNull(), "null")
        .when(token.startswith(_STRING_MARKER), "string")
        .when(token.startswith("{"), "object")
        .when(token.startswith("["), "array")
        .when(token.isin("true", "false"), "boolean")
        .otherwise("number")
    )


def cast_token(token: Column, data_type: DataType) -> Column:
    """Cast a token to a string, integer type or double; null if its JSON type does not match."""
    if data_type == TEXT:
        return when(
            token.startswith(_STRING_MARKER),
            substr(token, lit(len(_STRING_MARKER) + 1)),
        )
    if data_type == DOUBLE:
        # The parser returns a number that overflows a double as a quoted "Infinity".
        return btrim(token, lit('"')).try_cast(data_type)
    return token.try_cast(data_type)


def _parse_single_object(text: Column, element_type: DataType) -> Column:
    """Parse `text` as the first of two array elements to detect trailing input.

    The second element is a sentinel. Its key has no string marker, so input cannot forge it.
    """
    marked_text = regexp_replace(text, _STRING, f'"{_STRING_MARKER}$1')
    document = concat(lit('{"parts":['), marked_text, lit(',{"end":""}]}'))
    parsed = from_json(
        document,
        make_schema(parts=ArrayType(element_type), **{CORRUPT_RECORD_COLUMN: TEXT}),
        STRICT_JSON_OPTIONS,
    )

    def extract_object(result: Column) -> Column:
        is_valid = (
            result[CORRUPT_RECORD_COLUMN].isNull()
            & get(result["parts"], 1)["end"].isNotNull()
        )
        return when(is_valid, get(result["parts"], 0))

    # Bind the result to a lambda argument so multiple references parse the JSON only once.
    return transform(array(parsed), extract_object)[0]

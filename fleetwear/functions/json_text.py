"""Strict parsing of untrusted JSON strings."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from fleetwear.functions.values import DECIMAL_PATTERN

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "_flaw",
}
_WHITESPACE = " \t\r\n"


def starts_with_bracket(text: Column, bracket: str) -> Column:
    """Check whether the text starts with ``bracket``, ignoring leading JSON whitespace."""
    return F.ltrim(text, F.lit(_WHITESPACE)).startswith(bracket)


def parse_json_strict(text: Column, schema: str) -> Column:
    """Call ``from_json`` with Spark's non-standard JSON extensions disabled."""
    return F.from_json(text, schema, _STRICT_JSON_OPTIONS)


def json_objects(text: Column, fields: str) -> Column:
    """Parse a JSON array of objects, or a single object, into an array of structs with the given fields.

    Returns null unless the text is exactly one complete JSON value that matches the schema.
    Each struct has an extra sentinel field, ``_seal``, which callers should ignore.
    """
    return _parse_complete_json(
        text,
        f"struct<{fields}, _seal bigint>",
        lambda item: item["_seal"] == F.xxhash64(text),
    )


def json_items(text: Column) -> Column:
    """Parse a JSON array, or any other single JSON value, into an array of strings.

    Returns null unless the text is exactly one complete JSON value. An item starts with '{'
    if and only if it is an object: strings starting with '{' are prefixed with a space.
    """
    escaped = F.regexp_replace(text, r'"(?=\{|\\u007[bB])', '" ')
    return _parse_complete_json(
        escaped, "string", lambda item: item == _sentinel(escaped)
    )


def json_number(text: Column) -> Column:
    """Parse a field holding a quoted or unquoted decimal number; return null for anything else."""
    return F.when(
        text.rlike(rf"\A\s*+{DECIMAL_PATTERN}\s*+\z"), text.try_cast("double")
    )


def _parse_complete_json(
    text: Column, item_type: str, is_sentinel: Callable[[Column], Column]
) -> Column:
    """Parse text as an array of items or a single item; return null if it is invalid or has trailing content.

    ``from_json`` ignores everything after the first value, so the text is wrapped in an envelope
    ending in a sentinel (the text's hash), which the parser only reaches if the input is valid.
    """
    is_array = starts_with_bracket(text, "[")
    array_text = F.when(is_array, text).otherwise(
        F.concat(F.lit("["), text, F.lit("]"))
    )
    envelope = F.concat(
        F.lit('{"parts":['), array_text, F.lit(",["), _sentinel(text), F.lit("]]}")
    )

    def extract_items(parsed: Column) -> Column:
        items = F.get(parsed["parts"], 0)
        trailer = F.get(parsed["parts"], 1)
        is_valid = parsed["_flaw"].isNull() & is_sentinel(F.get(trailer, 0))
        return F.when(is_valid & (is_array | (F.size(items) == 1)), items)

    # Bind the result to a lambda argument so the JSON is parsed once, however often it is referenced.
    parsed_envelope = parse_json_strict(
        envelope, f"parts array<array<{item_type}>>, _flaw string"
    )
    return F.transform(F.array(parsed_envelope), extract_items)[0]


def _sentinel(text: Column) -> Column:
    return F.concat(F.lit('{"_seal":'), F.xxhash64(text).cast("string"), F.lit("}"))

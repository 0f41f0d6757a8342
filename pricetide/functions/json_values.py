"""Strict text-based JSON parsing that preserves numeric precision and has no size or nesting limit.

A JSON value is represented by its raw text, and a missing value by null. A single regex pass both validates and
splits the input. A regex cannot balance brackets, so rejected input goes through a fallback that tracks nesting.
No pattern backtracks: matching takes linear time and constant stack space.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from pricetide.functions import csv_text

_SPACE = r"[ \t\n\r]*+"
# Java matches a greedy class of single characters several times faster than a possessive one or one with a range.
_CONTROLS = "".join(rf"\0{code:o}" for code in range(0x20))
_STRING = rf'"(?:[^{_CONTROLS}"\\]+|\\["\\/bfnrt]|\\u\p{{XDigit}}{{4}})*+"'
_NUMBER = r"-?+(?:0|[1-9]\d*+)(?:\.\d++)?+(?:[eE][+-]?+\d++)?+"
_KEY = f"{_STRING}{_SPACE}:{_SPACE}"
# These control characters never occur in valid JSON. The first delimits a value that has already been validated.
_FENCE, _DIVIDER = "\x01", "\x02"
_DELIMITED_VALUE = f"{_FENCE}[^{_FENCE}]++{_FENCE}"
# Up to a million characters of a string, never ending inside an escape or between the halves of a surrogate pair.
_STRING_PIECE = r"((?:[^\\]{1,1000}+|\\u[dD][89abAB]..\\u....|\\u....|\\.){1,1000}+)"
_TYPES = {
    '"': "string",
    "t": "boolean",
    "f": "boolean",
    "{": "object",
    "[": "array",
    "n": "json_null",
}


def split_array_elements(text: Column) -> Column:
    """Split a JSON array into its raw elements. Return null unless the text is exactly one array."""
    return _extract_items(text, "[]", 3, lambda value: f"({value})")


def members(text: Column, keys: Sequence[str]) -> Column:
    """Return an array of the last value for each plain key ("" if missing), or null unless the text is one object."""
    value = f"{_value_pattern(2)}|{_DELIMITED_VALUE}"
    key_patterns = (
        "".join(rf"(?:{char}|\\u(?i:{ord(char):04x}))" for char in key) for key in keys
    )
    member_pattern = "|".join(
        f'{key_pattern}"{_SPACE}:{_SPACE}({value})' for key_pattern in key_patterns
    )
    object_pattern = _container_pattern(
        "{}", f'(?>"(?:{member_pattern})|{_KEY}(?:{value}))'
    )
    # The last group captures only if the text does not match the object pattern.
    pattern = rf"\A(?:{_SPACE}{object_pattern}{_SPACE}\z|(?s:(.).*+))"
    replacement = _DIVIDER.join(f"${group}" for group in range(1, len(keys) + 2))

    def parse(text: Column) -> Column:
        return _items_if_complete(
            F.split(F.regexp_replace(text, pattern, replacement), _DIVIDER)
        )

    return _parse_any_depth(F.when(text != "", text), 2, parse)


def member_types(text: Column) -> Column:
    """Return each decoded `field` of a JSON object with the `json_type` of its last value, or null for other text."""

    def to_field_type(member: Column) -> Column:
        key = F.regexp_extract(member, _STRING, 0)
        first_char = F.regexp_extract(member, f"{_KEY}{_FENCE}?(.)", 1)
        return F.struct(
            decode_string(key).alias("field"), json_type(first_char).alias("json_type")
        )

    def deduplicate_fields(fields: Column) -> Column:
        reversed_fields = F.reverse(fields)
        deduplicated = F.filter(
            reversed_fields,
            lambda x, i: F.array_position(reversed_fields.field, x.field) == i + 1,
        )
        return F.when(
            F.size(F.array_distinct(fields.field)) == F.size(fields), fields
        ).otherwise(deduplicated)

    return _bind_once(
        F.transform(
            _extract_items(text, "{}", 2, lambda value: f"({_KEY}(?:{value}))"),
            to_field_type,
        ),
        deduplicate_fields,
    )


def is_scalar(text: Column) -> Column:
    """Check whether the text is exactly one JSON string, number, boolean or null."""
    return text.rlike(rf"\A{_SPACE}{_value_pattern(0)}{_SPACE}\z")


def json_type(value: Column) -> Column:
    """Return the JSON type of a value: string, number, boolean, object, array or json_null."""
    type_by_first_char = F.create_map(
        *(F.lit(text) for pair in _TYPES.items() for text in pair)
    )
    return F.coalesce(
        F.try_element_at(type_by_first_char, F.substring(value, 1, 1)), F.lit("number")
    )


def is_object(value: Column) -> Column:
    """Check whether a value is a JSON object."""
    return value.startswith("{")


def is_string(value: Column) -> Column:
    """Check whether a value is a JSON string."""
    return value.startswith('"')


def is_number(value: Column) -> Column:
    """Check whether a value is a JSON number; booleans and quoted digits are not."""
    return F.ascii(value).between(ord("-"), ord("9"))


def is_integer(value: Column) -> Column:
    """Check whether a value is an integer in any notation (2, 2.0 or 1e2), based on its exact digits."""
    digits = F.rtrim(
        F.translate(F.regexp_extract(value, r"[\d.]++", 0), ".", ""), F.lit("0")
    )
    decimal_places = F.length(digits) - F.length(F.regexp_extract(value, r"\d++", 0))
    exponent = F.coalesce(
        F.regexp_extract(value, "[eE](.++)", 1).try_cast("double"), F.lit(0)
    )
    return value.rlike(r"\A\d++\z") | (
        is_number(value) & ((digits == "") | (decimal_places <= exponent))
    )


def decode_string(value: Column) -> Column:
    """Unquote and unescape a JSON string. Other values are returned unchanged."""
    content = F.substr(value, F.lit(2), F.length(value) - 2)
    chunks_json = F.concat(
        F.lit("["), F.regexp_replace(content, _STRING_PIECE, '"$1",'), F.lit('""]')
    )
    unescaped = F.array_join(F.from_json(chunks_json, "array<string>"), "")
    return (
        F.when(~is_string(value), value)
        .when(value.contains("\\"), unescaped)
        .otherwise(F.btrim(value, F.lit('"')))
    )


def unquote_number(value: Column) -> Column:
    """Unquote a JSON string that consists of exactly one number. Other values are returned unchanged."""
    return F.coalesce(
        F.regexp_substr(decode_string(value), F.lit(rf"\A{_NUMBER}\z")), value
    )


def cast_value(value: Column, data_type: str) -> Column:
    """Cast a value to a SQL type. Numbers round half away from zero from their exact digits; overflow yields null."""
    return (
        decode_string(value)
        if data_type == "string"
        else csv_text.cast_text(value, data_type)
    )


def _value_pattern(depth: int) -> str:
    """Build a regex for JSON values nested at most `depth` levels deep."""
    nested = (
        [
            _container_pattern("[]", _value_pattern(depth - 1)),
            _container_pattern("{}", _KEY + _value_pattern(depth - 1)),
        ]
        if depth
        else []
    )
    return f"(?>{'|'.join([_STRING, _NUMBER, *nested, 'true', 'false', 'null'])})"


def _container_pattern(brackets: str, item_pattern: str) -> str:
    opening, closing = (f"\\{bracket}" for bracket in brackets)
    return f"{opening}{_SPACE}(?:{item_pattern}{_SPACE}(?:,{_SPACE}(?!{closing})|(?={closing})))*+{closing}"


def _extract_items(
    text: Column, brackets: str, depth: int, build_item_pattern: Callable[[str], str]
) -> Column:
    """Extract the comma-separated items inside the outer brackets. Only the final bracket matches as an empty item."""
    opening, closing = (f"\\{bracket}" for bracket in brackets)
    start = rf"\A{_SPACE}{opening}{_SPACE}"
    next_item = rf"(?:{start}|(?!\A),{_SPACE}){build_item_pattern(f'{_value_pattern(depth)}|{_DELIMITED_VALUE}')}{_SPACE}"
    pattern = rf"\G(?:{next_item}|(?:{start}|(?!\A)){closing}{_SPACE}\z)"
    return _parse_any_depth(
        text,
        depth,
        lambda text: _items_if_complete(F.regexp_extract_all(text, F.lit(pattern), 1)),
    )


def _items_if_complete(parts: Column) -> Column:
    """Drop the trailing empty string that marks a complete parse, or return null if it is missing."""
    return _bind_once(
        parts,
        lambda items: F.when(
            F.try_element_at(items, F.lit(-1)) == "",
            F.slice(items, 1, F.size(items) - 1),
        ),
    )


def _parse_any_depth(
    text: Column, depth: int, parse: Callable[[Column], Column]
) -> Column:
    """Apply `parse` to the text. If that fails, delimit the values nested deeper than `depth` and retry."""
    fallback = F.transform(
        parse(_delimit_deep_values(text, depth)),
        lambda part: F.replace(part, F.lit(_FENCE)),
    )
    return F.when(~text.contains(_FENCE), F.coalesce(parse(text), fallback))


def _delimit_deep_values(text: Column, depth: int) -> Column:
    """Delimit each value of an array or object that is nested deeper than `depth`. Return null for invalid JSON.

    The text is split after each bracket that the shallow value pattern does not consume. A stack of open brackets
    tracks each segment's enclosing container, and the segment is validated by completing it to a value of that type.
    """

    def consume_segment(state: Column, segment: Column) -> Column:
        bracket = F.right(segment, F.lit(1))
        stack_top = F.left(state.open, F.lit(1))
        is_opening = bracket.isin("[", "{")
        suffix = F.when(
            is_opening, F.translate(F.concat(bracket, stack_top), "[{", "]}")
        ).otherwise("")
        next_stack = F.when(is_opening, F.concat(bracket, state.open)).otherwise(
            F.substr(state.open, F.lit(2))
        )
        next_prefix = (
            F.when(is_opening, bracket)
            .when(next_stack.startswith("{"), '{"":[]')
            .when(next_stack != "", "[[]")
        )
        marker = F.when(
            F.octet_length(F.when(is_opening, next_stack).otherwise(state.open)) == 2,
            bracket,
        ).otherwise(" ")
        next_state = F.struct(
            next_stack.alias("open"),
            next_prefix.alias("lead"),
            F.concat(state.marks, marker).alias("marks"),
        )
        return F.when(
            F.concat(state.lead, segment, suffix).rlike(
                rf"\A{_value_pattern(depth + 1)}\z"
            ),
            next_state,
        )

    def delimit_segment(segment: Column, marker: Column) -> Column:
        delimiter = F.lit(_FENCE)
        opened = F.concat(F.left(segment, F.length(segment) - 1), delimiter, marker)
        closed = F.concat(segment, delimiter)
        return (
            F.when(marker == " ", segment)
            .when(marker.isin("[", "{"), opened)
            .otherwise(closed)
        )

    def reassemble(segments: Column) -> Column:
        initial_state = F.struct(
            root_bracket.alias("open"),
            root_bracket.alias("lead"),
            F.lit("").alias("marks"),
        )
        markers = F.aggregate(
            segments,
            initial_state,
            consume_segment,
            lambda state: F.when(state.open == "", F.split(state.marks, "")),
        )
        return F.when(
            F.array_join(segments, "") == rest,
            F.array_join(F.zip_with(segments, markers, delimit_segment), ""),
        )

    trimmed = F.btrim(text, F.lit(" \t\n\r"))
    root_bracket = F.regexp_substr(trimmed, F.lit(r"\A[\[{]"))
    rest = F.substr(trimmed, F.lit(2))
    segment_pattern = rf"\G(?:{_value_pattern(depth)}|[ \t\n\r,:])*+[\[\]{{}}]"
    return F.concat(
        root_bracket,
        _bind_once(F.regexp_extract_all(rest, F.lit(segment_pattern), 0), reassemble),
    )


def _bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(value)`, evaluating `value` once no matter how often `func` references it."""
    return F.transform(F.array(value), func)[0]

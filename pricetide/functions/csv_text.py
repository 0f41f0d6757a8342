"""Expressions that parse CSV text stored in a column and cast its fields.

`from_csv` parses a single row and does not report its field count, so rows and fields are split with regexes. All
quantifiers are possessive: matching takes linear time and constant stack space, regardless of field length.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# A field is an optional quoted part, whose closing quote may be missing, and then anything up to a comma or line end.
_FIELD = r'(?:"(?:[^"]++|"")*+"?+)?+(?:[^,\r\n]++|\r(?!\n))*+'
_ROW = rf"({_FIELD}(?:,{_FIELD})*+)(?:\r?\n|\z)"
# A quoted field is a sequence of quoted segments. The two quotes between adjacent segments form an escaped quote.
_QUOTED_PIECE = r'\G"([^"]*+)(?:(")(?=")|"?+)'
_PLAIN_NUMBER = r"\A-?+\d{1,20}+(?:\.\d{1,15}+)?+\z"
_NUMBER = r"\A[+-]?+(?:\d++\.?+\d*+|\.\d++)(?:[eE][+-]?+\d++)?+\z"
_TIME = r"\A(?!0000)\d{4}-\d\d-\d\d \d\d:\d\d:\d\d\z"


def split_rows(content: Column) -> Column:
    """Split file content into non-empty rows. Quoted line breaks are preserved; an unclosed quote extends to EOF."""
    return F.array_remove(F.regexp_extract_all(content, F.lit(_ROW), 1), "")


def split_fields(row: Column) -> Column:
    """Split a row into fields, preserving their quotes."""
    quoted_fields = F.regexp_extract_all(
        F.concat(F.lit(","), row), F.lit(f",({_FIELD})"), 1
    )
    return F.when(row.contains('"'), quoted_fields).otherwise(F.split(row, ","))


def unquote(field: Column) -> Column:
    """Unquote and unescape a field. Return null if it is empty, whether quoted or not."""
    unquoted = F.regexp_replace(field, _QUOTED_PIECE, "$1$2")
    return (
        F.when(field.isin("", '"', '""'), None)
        .when(field.startswith('"'), unquoted)
        .otherwise(field)
    )


def is_parseable(text: Column, data_type: str) -> Column:
    """Check for a number in decimal or scientific notation, or a valid `yyyy-MM-dd HH:mm:ss` for `timestamp_ntz`."""
    return (
        cast_text(text, data_type).isNotNull()
        if data_type == "timestamp_ntz"
        else text.rlike(_NUMBER)
    )


def cast_text(text: Column, data_type: str) -> Column:
    """Cast text to a SQL type, rounding numbers half away from zero. Return null if malformed or out of range."""
    if data_type == "string":
        return text
    if data_type == "timestamp_ntz":
        return F.when(text.rlike(_TIME), text.try_cast(data_type))
    # Check the magnitude of non-plain numbers as a double, so exponents like 1e-999999999 never reach a decimal cast.
    magnitude = F.abs(F.when(text.rlike(_NUMBER), text).try_cast("double"))
    numeric_text = (
        F.when(text.rlike(_PLAIN_NUMBER), text)
        .when(magnitude < 1e-9, "0")
        .when(magnitude < 1e20, text)
    )
    return numeric_text.try_cast(
        data_type if data_type.startswith("decimal") else "decimal(21,0)"
    ).try_cast(data_type)

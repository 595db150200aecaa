"""Expressions for parsing and formatting the fields of text lines."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    concat,
    concat_ws,
    greatest,
    left,
    length,
    lit,
    regexp_replace,
    repeat,
    rpad,
    substr,
    substring_index,
    when,
)

TupleLayout = str | tuple["TupleLayout", ...]


def fully_matches(text: Column, pattern: str) -> Column:
    """Check whether the entire text matches. Unlike ``$``, this won't ignore a trailing newline."""
    return text.rlike(rf"\A(?:{pattern})\z")


def unquote(field: Column) -> Column:
    """Strip one pair of enclosing double quotes from a field, if present."""
    is_quoted = field.startswith('"') & field.endswith('"') & (field != '"')
    return when(is_quoted, field.substr(lit(2), length(field) - 2)).otherwise(field)


def tuple_text(layout: TupleLayout) -> Column:
    """Format columns as nested tuples: ``(("a", "b"), "c")`` gives text such as ``((1,2),0.5)``.

    Doubles are formatted with enough precision to round-trip.
    """
    if isinstance(layout, str):
        return col(layout).cast("string")
    return concat(lit("("), concat_ws(",", *map(tuple_text, layout)), lit(")"))


def format_plain_decimal(value: Column) -> Column:
    """Format a finite double without scientific notation, with enough precision to round-trip."""
    text = value.cast("string")
    digits = regexp_replace(text, "[-.]|E.*", "")
    point_pos = substring_index(text, "E", -1).cast("int") + 1
    padded = rpad(digits, greatest(length(digits), point_pos + 1), "0")
    small_text = concat(lit("0."), repeat(lit("0"), -point_pos), digits)
    large_text = concat(
        left(padded, point_pos), lit("."), substr(padded, point_pos + 1)
    )
    sign = when(value < 0, "-").otherwise("")
    plain_text = concat(sign, when(point_pos > 0, large_text).otherwise(small_text))
    return when(text.contains("E"), plain_text).otherwise(text)

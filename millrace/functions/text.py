"""Column expressions for tokenizing, strict number parsing and string formatting."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from millrace.functions import ColumnOrName, to_column

_INTEGER_PATTERN = r"^[+-]?[0-9]+\z"


def tokens(line: ColumnOrName) -> Column:
    """Split a line on commas, without handling quotes or trimming whitespace.

    Trailing empty tokens are dropped: ``a,,b,,`` has three tokens and ``,,`` has none. An
    empty line has one empty token.
    """
    trimmed = F.rtrim(line, F.lit(","))
    only_commas = (trimmed == "") & (to_column(line) != "")
    return F.when(only_commas, F.array()).otherwise(F.split(trimmed, ","))


def integer(text: ColumnOrName) -> Column:
    """Parse optionally signed ASCII digits as a 64-bit integer, or return null if invalid."""
    return F.when(
        to_column(text).rlike(_INTEGER_PATTERN), to_column(text).try_cast("bigint")
    )


def character_at(text: ColumnOrName, index: int) -> Column:
    """Return the character (code point) at a 0-based index, or null if the text is too short."""
    return F.nullif(F.substring(text, index + 1, 1), F.lit(""))


def format_tuple(*cols: ColumnOrName) -> Column:
    """Format values as ``(a,b)`` without quoting or escaping, rendering nulls as ``null``."""
    string_cols = [
        F.coalesce(to_column(col).cast("string"), F.lit("null")) for col in cols
    ]
    return F.concat(F.lit("("), F.concat_ws(",", *string_cols), F.lit(")"))


def prefix_with_label(label: ColumnOrName, text: ColumnOrName) -> Column:
    """Format text as ``label> text`` to distinguish outputs that share a log."""
    return F.concat(label, F.lit("> "), text)

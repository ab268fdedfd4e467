"""Helpers for topic record headers, stored as an array of ``(name, content)`` structs."""

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

from millrace.functions import ColumnOrName, to_column

HEADERS_TYPE = "array<struct<name: string, content: binary>>"


def headers_to_map(headers: ColumnOrName) -> Column:
    """Convert headers to a map, skipping null names and keeping the last value for each name."""
    newest_first = F.reverse(F.filter(headers, lambda entry: entry["name"].isNotNull()))
    names = newest_first["name"]
    return F.map_from_entries(
        F.filter(
            newest_first,
            lambda entry, i: F.array_position(names, entry["name"]) == i + 1,
        )
    )


def get_header_text(headers: ColumnOrName, name: str) -> Column:
    """Return the value of the last header matching ``name`` (case-insensitive) as a string."""
    matches = F.filter(
        headers, lambda entry: entry["name"].rlike(rf"(?iu)^{re.escape(name)}\z")
    )
    return F.try_element_at(matches, F.lit(-1))["content"].cast("string")


def build_text_headers(**values: ColumnOrName) -> Column:
    """Build a headers array from keyword arguments, encoding each value as a string."""
    entries = [
        F.struct(F.lit(name), to_column(value).cast("string"))
        for name, value in values.items()
    ]
    return F.array(*entries).cast(HEADERS_TYPE)

"""Parse JSON payloads into typed rows, tolerating malformed records and invalid fields."""

import re
from collections.abc import Mapping
from dataclasses import dataclass
from uuid import uuid4

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millrace.frames import with_column_computed_once
from millrace.functions.text import integer
from millrace.sources.delimited import Field

_STANDARD_JSON = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "_malformed",
}
# Patterns for a JSON string without escapes and for a JSON integer.
_PLAIN_STRING = r'"[^"\\\x00-\x1f]*+"'
_PLAIN_INTEGER = r"-?(?:0|[1-9][0-9]*+)"
# Captures a string's content (group 1) or a number (group 2) in well-formed JSON.
_STRING_OR_NUMBER = r'"((?:[^"\\]++|\\.)*+)"|(-?[0-9][0-9.eE+-]*+)'
# Matches a number that the parser has rounded to a double, standalone or in a nested value.
_ROUNDED_NUMBER = r'(^|[\[,:])(-?[0-9]++\.[0-9]++(E-?[0-9]++)?|"-?Infinity")([\],}]|\z)'
# Random marker key, to avoid collisions with payload keys.
_MARKER = f"_{uuid4().hex}"


@dataclass(frozen=True)
class JsonFormat:
    """Parser for top-level fields of JSON objects in column ``source``. Names are case-sensitive.

    Text fields return a string's content, or the JSON text of any other value. Integer fields
    accept a JSON integer or a string containing one, and are null otherwise. For duplicate keys,
    the last value wins. Declare fields in the order producers write them: matching payloads use
    a substring fast path, which takes about half the time of full parsing.
    """

    fields: Mapping[str, Field]
    source: str = "payload"

    def parse(self, records: DataFrame) -> DataFrame:
        """Add a column per field and ``decodable``, true for a single well-formed JSON object."""
        payload = F.col(self.source)
        is_plain = F.col("_plain")
        flagged_df = records.withColumn("_plain", payload.rlike(self._plain_layout()))
        json_df = flagged_df.withColumn(
            "_list", F.when(~is_plain, self._parsed_in_list(payload))
        )
        raw_values = F.when(is_plain, self._cut(payload)).otherwise(
            _extract_single_object("_list")
        )
        parsed_df = with_column_computed_once(json_df, "_texts", raw_values)
        columns = {"decodable": F.col("_texts").isNotNull()}
        for name, field_type in self.fields.items():
            text = F.col("_texts")[name]
            columns[name] = (
                self._as_written(text, name)
                if field_type is Field.TEXT
                else integer(text)
            )
        return parsed_df.withColumns(columns).drop("_plain", "_list", "_texts")

    def decode(self, records: DataFrame) -> DataFrame:
        """Return the decodable records with a column per field."""
        return self.parse(records).filter("decodable").drop("decodable")

    def _as_written(self, text: Column, name: str) -> Column:
        """Return a field's text, re-parsing with numbers quoted if any were rounded to doubles."""
        marked = F.regexp_replace(self.source, _STRING_OR_NUMBER, f'"$1{_MARKER}$2"')
        # Strip the marker suffix from strings; numbers keep it as a prefix.
        quoted = F.replace(marked, F.lit(f'{_MARKER}"'), F.lit('"'))
        value = F.from_json(quoted, f"`{name}` string")[name]
        original_text = F.regexp_replace(value, f'"?{_MARKER}([0-9.eE+-]++)"?', "$1")
        return F.when(
            ~F.col("_plain") & text.rlike(_ROUNDED_NUMBER), original_text
        ).otherwise(text)

    def _parsed_in_list(self, payload: Column) -> Column:
        # from_json ignores anything after the first value. Wrap the payload in an array ending
        # with a marker, so trailing content causes a syntax error or shifts the marker.
        wrapped = F.concat(
            F.lit('{"_items":['), payload, F.lit(f',{{"{_MARKER}":""}}]}}')
        )
        fields = ", ".join(f"`{name}` string" for name in [*self.fields, _MARKER])
        schema = f"_items array<struct<{fields}>>, _malformed string"
        return F.from_json(wrapped, schema, _STANDARD_JSON)

    def _plain_layout(self) -> str:
        field_patterns = [
            f'"{re.escape(name)}":{_PLAIN_STRING if field_type is Field.TEXT else _PLAIN_INTEGER}'
            for name, field_type in self.fields.items()
        ]
        return rf"^\{{{','.join(field_patterns)}\}}\z"

    def _cut(self, payload: Column) -> Column:
        # Fast-path values never contain quotes, so each key occurs only once.
        raw_values = []
        for position, (name, field_type) in enumerate(self.fields.items(), start=1):
            quote = '"' if field_type is Field.TEXT else ""
            terminator = quote or ("}" if position == len(self.fields) else ",")
            remainder = F.substring_index(payload, f'"{name}":{quote}', -1)
            raw_values.append(F.substring_index(remainder, terminator, 1).alias(name))
        return F.struct(*raw_values)


def _extract_single_object(parsed_col: str) -> Column:
    is_well_formed = (
        f"{parsed_col}._malformed IS NULL AND array_size({parsed_col}._items) = 2 "
        f"AND get({parsed_col}._items, 1).{_MARKER} IS NOT NULL"
    )
    return F.expr(
        f"if({is_well_formed}, get({parsed_col}._items, 0), NULL)"
    ).dropFields(_MARKER)

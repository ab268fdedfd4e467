"""Parse comma-separated lines into typed rows."""

from collections.abc import Mapping
from dataclasses import dataclass
from enum import Enum, auto

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millrace.frames import with_column_computed_once
from millrace.functions.text import integer, tokens

# The last millisecond of the year 2099.
LATEST_TIME_MS = 4_102_444_799_999


class Field(Enum):
    """The data type of a field. ``TIME`` is an integer in epoch milliseconds."""

    TEXT = auto()
    INTEGER = auto()
    TIME = auto()


@dataclass(frozen=True)
class LineFormat:
    """Parser for the leading fields of each line in column ``source``. Extra fields are ignored."""

    fields: Mapping[str, Field]
    source: str = "line"

    def parse(self, lines: DataFrame) -> DataFrame:
        """Add a column per field and an ``error`` column with the rejection reason.

        The error is the first match among ``null_payload``, ``missing_field``,
        ``not_integer`` and ``bad_time``. All fields of a rejected line are null.
        """
        tokenized_df = lines.withColumn("_pieces", tokens(self.source))
        typed_df = with_column_computed_once(
            tokenized_df, "_line", self._typed("_pieces")
        )
        is_valid = F.col("error").isNull()
        return (
            typed_df.withColumn("error", self._error(F.col("_line")))
            .withColumns(
                {name: F.when(is_valid, F.col("_line")[name]) for name in self.fields}
            )
            .drop("_pieces", "_line")
        )

    def valid(self, lines: DataFrame) -> DataFrame:
        """Parse lines into typed rows, dropping invalid lines."""
        return self.accepted(self.parse(lines))

    def strict(self, lines: DataFrame) -> DataFrame:
        """Parse lines into typed rows, failing the job on any invalid line."""
        error_message = F.concat_ws(": ", "error", self.source)
        assertion = F.assert_true(F.col("error").isNull(), error_message).isNull()
        return self.parse(lines).filter(assertion).drop("error", self.source)

    def accepted(self, parsed_df: DataFrame) -> DataFrame:
        """Return the valid parsed lines, without their raw text."""
        return parsed_df.filter("error IS NULL").drop("error", self.source)

    def refused(self, parsed_df: DataFrame) -> DataFrame:
        """Return the rejected lines with their raw text and error."""
        return parsed_df.filter("error IS NOT NULL").drop(*self.fields)

    def _typed(self, tokens_col: str) -> Column:
        values = []
        for i, (name, field_type) in enumerate(self.fields.items()):
            token = F.get(tokens_col, i)
            values.append(
                (token if field_type is Field.TEXT else integer(token)).alias(name)
            )
        return F.struct(F.array_size(tokens_col).alias("_width"), *values)

    def _error(self, line: Column) -> Column:
        error = F.when(line["_width"].isNull(), "null_payload")
        error = error.when(line["_width"] < len(self.fields), "missing_field")
        for name in self._named(Field.INTEGER, Field.TIME):
            error = error.when(line[name].isNull(), "not_integer")
        for name in self._named(Field.TIME):
            error = error.when(~line[name].between(0, LATEST_TIME_MS), "bad_time")
        return error

    def _named(self, *field_types: Field) -> list[str]:
        return [
            name
            for name, field_type in self.fields.items()
            if field_type in field_types
        ]

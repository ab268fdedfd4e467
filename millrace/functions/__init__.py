"""Column expressions for text, time and record headers. All of them run in the JVM."""

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def to_column(col: ColumnOrName) -> Column:
    """Convert a column name to a ``Column``, or return an existing ``Column`` unchanged."""
    return F.col(col) if isinstance(col, str) else col

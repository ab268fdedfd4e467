"""Format rows as labelled text for printing."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from millrace.functions.text import prefix_with_label, format_tuple


def format_change_message(label: str, *values: str) -> Column:
    """Format a change as ``label> (true,(7,Kipo))``, with ``false`` if ``diff`` marks a retract."""
    return prefix_with_label(
        F.lit(label), format_tuple(F.col("diff") > 0, format_tuple(*values))
    )

"""Input validation and dimension helpers for the vector operators."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def valid_vector_or_null() -> Column:
    """Return ``embedding`` as doubles, or null if it is zero or has a null or non-finite element."""
    return F.expr("""if(
            forall(embedding, x -> nvl(abs(x) < double('inf'), false))
                AND exists(embedding, x -> x != 0),
            CAST(embedding AS array<double>),
            NULL
        )""")


def get_max_dimension(vectors_df: DataFrame) -> int:
    """Return the maximum ``vector`` length, to which shorter vectors are zero-padded."""
    return vectors_df.agg(F.max(F.size("vector"))).first()[0] or 1

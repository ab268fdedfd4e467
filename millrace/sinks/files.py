"""Writers for plain text and CSV files."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millrace.sources.files import CSV_DIALECT

_BYTE_ORDER_MARK = "\N{ZERO WIDTH NO-BREAK SPACE}"


def write_csv(df: DataFrame, path: str) -> None:
    """Write CSV files that round-trip losslessly through ``read_csv``."""
    df.write.options(**CSV_DIALECT).csv(path)


def add_text_files(df: DataFrame, path: str) -> None:
    """Append the ``line`` column as new UTF-8 text files. Values must not contain line breaks."""
    # Readers strip a byte order mark at the start of a file, so double it if it is part of the data.
    is_first_line = F.monotonically_increasing_id() % 2**33 == 0
    bom_prefix = F.when(
        is_first_line & F.col("line").startswith(_BYTE_ORDER_MARK), _BYTE_ORDER_MARK
    )
    repartitioned_df = df.select("line").repartition(
        df.sparkSession.sparkContext.defaultParallelism
    )
    repartitioned_df.select(F.concat_ws("", bom_prefix, "line")).write.mode(
        "append"
    ).text(path)

"""Readers for plain text and CSV files."""

from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

# RFC 4180 with a header row and LF line endings. An unquoted empty field is null and "" is an
# empty string. Whitespace and line breaks inside a field are preserved.
CSV_DIALECT = {
    "header": "true",
    "encoding": "UTF-8",
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timeZone": "UTC",
}


def read_text(spark: SparkSession, path: str) -> DataFrame:
    """Read UTF-8 text files into a ``line`` column."""
    return spark.read.text(path).toDF("line")


def stream_text(
    spark: SparkSession, folder: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream lines from a folder of text files. Checkpointed queries read each exactly once."""
    options = {"maxFilesPerTrigger": files_per_batch} if files_per_batch else {}
    return (
        spark.readStream.options(**options)
        .text(folder, recursiveFileLookup=True)
        .toDF("line")
    )


def read_csv(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """Read CSV files with an explicit schema, failing on a header mismatch or malformed row."""
    # Spark reads any field equal to nullValue as null. A random sentinel ensures that only
    # unquoted empty fields become null.
    return spark.read.options(**CSV_DIALECT).csv(
        path,
        schema,
        multiLine=True,
        nullValue=uuid4().hex,
        enforceSchema=False,
        mode="FAILFAST",
    )

"""Read a corpus: a directory of the Parquet tables ``documents``, ``labels`` and ``embeddings``."""

from pyspark.sql import DataFrame, SparkSession

from millrace.session import estimate_task_count
from millrace.storage import Location

# A file up to this size may contain a single row group, which Spark would process in one task.
_ROW_GROUP_BYTES = 128 * 1024 * 1024


def read_table(spark: SparkSession, corpus_path: str, table_name: str) -> DataFrame:
    """Read one Parquet table from the corpus directory."""
    return spark.read.parquet(f"{corpus_path}/{table_name}.parquet")


def read_documents(spark: SparkSession, corpus_path: str) -> DataFrame:
    """Read the documents, repartitioning for parallelism if they are stored in one small file."""
    documents = read_table(spark, corpus_path, "documents")
    location = Location(spark, f"{corpus_path}/documents.parquet")
    if location.is_file() and (n_bytes := location.size().n_bytes) <= _ROW_GROUP_BYTES:
        return documents.repartition(estimate_task_count(spark, n_bytes))
    return documents


def read_labels(spark: SparkSession, corpus_path: str, label_column: str) -> DataFrame:
    """Read ``doc_id`` and the given column, aliased to ``label``, from the labels table."""
    return read_table(spark, corpus_path, "labels").selectExpr(
        "doc_id", f"{label_column} AS label"
    )

"""Predefined queries over an archive of the shop's feeds.

Each query takes a Spark session and the archive path, runs a job or operator on the full tables,
and returns the result, read back from the job's outputs if it has any. Streaming queries
also take ``batches``, the number of micro-batches in which the archive is replayed; the result
does not depend on it.

If a query can be expressed in SQL, a ``.sql`` file of the same name holds a DuckDB reference
query as an independent check. Those files build on the decoded feeds in ``feeds.sql``.
"""

import inspect
from collections.abc import Callable
from importlib import import_module
from importlib.resources import files
from pkgutil import iter_modules

from pyspark.sql import DataFrame, SparkSession


def all_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return all predefined queries, keyed by name."""
    packages = [
        module_info.name for module_info in iter_modules(__path__) if module_info.ispkg
    ]
    modules = [import_module(f"{__name__}.{package}.queries") for package in packages]
    return {
        name: query
        for module in modules
        for name, query in inspect.getmembers(module, inspect.isfunction)
        if query.__module__ == module.__name__ and not name.startswith("_")
    }


def write_query(spark: SparkSession, name: str, archive: str, output: str) -> None:
    """Run a predefined query over an archive and write the result to a new Parquet table."""
    queries = all_queries()
    if name not in queries:
        raise LookupError(
            f"no query is named {name}; there are {', '.join(sorted(queries))}"
        )
    queries[name](spark, archive).write.parquet(output)


def expected_sql(query_name: str) -> str | None:
    """Return a query's DuckDB reference SQL, if any. It reads views named after archive tables."""
    plans_dir = files(__name__)
    sql_paths = (
        entry / f"{query_name}.sql" for entry in plans_dir.iterdir() if entry.is_dir()
    )
    for sql_path in sql_paths:
        if sql_path.is_file():
            return with_decoded_feed_ctes(sql_path.read_text("utf-8"))
    return None


def with_decoded_feed_ctes(statement: str) -> str:
    """Prepend the decoded feed CTEs to make a DuckDB statement self-contained."""
    feed_ctes = (files(__name__) / "feeds.sql").read_text("utf-8")
    return f"{feed_ctes}SELECT * FROM (\n{statement})"

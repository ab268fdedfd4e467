"""Command-line interface with one subcommand per job and an option for each job parameter.

A source or topic is a path or ``kafka://<brokers>/<topic>``; add ``?start=latest`` to skip a
Kafka source's existing records. A user directory is a path or ``<JDBC address>#<table>``. A view
is ``<name>(<field>,...)=<format>@<source>``; the field list is optional. Durations are in seconds.
"""

import argparse
import inspect
import logging
import re
from collections.abc import Callable, Mapping, Sequence
from datetime import timedelta
from typing import Any, get_origin
from urllib.parse import parse_qsl, urlsplit

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from millrace.jobs import (
    audience,
    behavior_ingest,
    device_sums,
    fact_buffers,
    fact_enrichment,
    order_exports,
    order_windows,
    stream_sql,
    text_lines,
    time_joins,
    user_changes,
    user_directory,
    user_orders,
    word_match,
)
from millrace.plans import write_query
from millrace.session import get_session
from millrace.sinks.database import DatabaseTable
from millrace.sinks.hourly_table import DEFAULT_TARGET_FILE_BYTES, HourlyTable
from millrace.sinks.topics import FolderTopic, KafkaTopic, Topic
from millrace.sources.database import CapturedTable, Database
from millrace.sources.feeds import Feed, ParquetFeed, Source
from millrace.sources.topics import KafkaFeed
from millrace.streaming.runs import Run

JOBS: dict[str, Callable[..., object]] = {
    "ingest-behavior": behavior_ingest.ingest_behavior,
    "rebuild-behavior": behavior_ingest.rebuild_behavior_table,
    "compact-behavior": behavior_ingest.compact_table,
    "log-commits": behavior_ingest.log_commits,
    "sketch-users": audience.sketch_users,
    "join-user-orders": user_orders.maintain_join,
    "count-orders-per-name": user_orders.count_orders_per_name,
    "enrich-facts": fact_enrichment.enrich_facts,
    "join-in-time": time_joins.join_in_time,
    "buffer-facts": fact_buffers.buffer_facts,
    "append-sql": stream_sql.append_sql,
    "maintain-sql": stream_sql.maintain_sql,
    "window-orders": order_windows.window_orders,
    "merge-order-lines": order_windows.merge_order_lines,
    "publish-orders": order_exports.publish_orders,
    "archive-orders": order_exports.archive_orders,
    "route-orders": order_exports.route_orders,
    "match-words": word_match.match_words,
    "total-words": word_match.total_words,
    "track-hot-words": word_match.track_hot_words,
    "match-device-sums": device_sums.match_device_sums,
    "upsert-behavior": user_directory.upsert_behavior,
    "apply-user-changes": user_directory.apply_user_changes,
    "capture-users": user_directory.capture_users,
    "write-messages": user_changes.write_messages,
    "print-messages": user_changes.print_messages,
    "replicate-users": user_changes.replicate_users,
    "write-name-history": user_changes.write_name_history,
    "capture-lines": text_lines.capture_lines,
    "query": write_query,
}

_VIEW_PATTERN = re.compile(r"(\w+)(?:\(([\w,]+)\))?=([\w-]+)@(.+)")
# Schema of a database-backed user directory. A name over the length limit fails its batch.
_DIRECTORY_COLUMNS = {"name": "VARCHAR(16000)", "id": "BIGINT"}


def main(argv: Sequence[str] | None = None) -> None:
    """Run the job specified by the command-line arguments."""
    run_job(JOBS, argv, prog="millrace", description=__doc__)


def run_job(
    jobs: Mapping[str, Callable], argv: Sequence[str] | None, **parser_kwargs: str
) -> None:
    """Run one of ``jobs``, deriving its options from its signature.

    ``parser_kwargs`` are passed to ``ArgumentParser``.
    """
    options = _build_parser(jobs, parser_kwargs).parse_args(argv)
    logging.basicConfig()
    logging.getLogger("millrace").setLevel(logging.INFO)
    spark = get_session(f"millrace {options.job}")
    job = jobs[options.job]
    job_kwargs = {}
    for name, parameter in inspect.signature(job).parameters.items():
        if builder := _COMPOSITE_BUILDERS.get(parameter.annotation):
            job_kwargs[name] = builder(spark, options)
        elif (raw_value := getattr(options, name, None)) is not None:
            job_kwargs[name] = _CONVERTERS[parameter.annotation](raw_value)
    job(**job_kwargs)


def parse_source(address: str) -> Feed:
    """Parse a source address into a feed. Query parameters set feed fields or connector options."""
    parts = urlsplit(address)
    options = dict(parse_qsl(parts.query))
    if parts.scheme == "kafka":
        feed_kwargs = {
            name: options.pop(name) for name in ("start", "clock") if name in options
        }
        num_partitions = int(options.pop("partitions", 0)) or None
        return KafkaFeed(
            parts.netloc,
            parts.path[1:],
            options=options,
            partitions=num_partitions,
            **feed_kwargs,
        )
    return ParquetFeed(
        address.partition("?")[0], **{k: int(v) for k, v in options.items()}
    )


def parse_topic(address: str) -> Topic:
    """Parse an address into an output topic."""
    parts = urlsplit(address)
    if parts.scheme == "kafka":
        return KafkaTopic(parts.netloc, parts.path[1:], dict(parse_qsl(parts.query)))
    return FolderTopic(address)


def parse_view(text: str) -> stream_sql.View:
    """Parse a ``<name>(<field>,...)=<format>@<source>`` view definition."""
    if (
        not (match := _VIEW_PATTERN.fullmatch(text))
        or match[3] not in stream_sql.FORMATS
    ):
        raise ValueError(
            f"{text} is no view of one of the formats {', '.join(stream_sql.FORMATS)}"
        )
    name, fields, format_name, address = match.groups()
    field_names = fields.split(",") if fields else ()
    return stream_sql.View(
        name, parse_source(address), stream_sql.FORMATS[format_name], field_names
    )


def _parse_directory(address: str) -> user_directory.Directory | str:
    if not address.startswith("jdbc:"):
        return address
    url, _, table = address.rpartition("#")
    return DatabaseTable(
        SparkSession.active(), Database(url), table, _DIRECTORY_COLUMNS, ["name"]
    )


def _build_captured_table(
    _spark: SparkSession, options: argparse.Namespace
) -> CapturedTable:
    url, _, table = options.users.rpartition("#")
    return CapturedTable(
        Database(url), table, "id bigint, name string", "id", options.position_sql
    )


def _parse_seconds(text: str) -> timedelta:
    return timedelta(seconds=float(text))


def _run(_spark: SparkSession, options: argparse.Namespace) -> Run:
    return Run(
        options.checkpoint,
        every=options.every,
        input_ends=options.input_ends,
        max_lag=options.max_lag,
        wall_clock=options.wall_clock,
        restarts=options.restarts,
    )


def _table(spark: SparkSession, options: argparse.Namespace) -> HourlyTable:
    return behavior_ingest.behavior_table(
        spark,
        options.table,
        options.location,
        target_file_bytes=options.target_file_bytes,
    )


_CONVERTERS: dict[Any, Callable[[str], Any]] = {
    Source: parse_source,
    Topic: parse_topic,
    Column: F.expr,
    timedelta: _parse_seconds,
    timedelta | None: _parse_seconds,
    int: int,
    float: float,
    bool: bool,
    str: str,
    str | None: str,
    Sequence[str]: list,
    Sequence[stream_sql.View]: lambda definitions: list(map(parse_view, definitions)),
    user_directory.Directory | str: _parse_directory,
}
_COMPOSITE_BUILDERS = {
    SparkSession: lambda spark, _: spark,
    Run: _run,
    HourlyTable: _table,
    CapturedTable: _build_captured_table,
}


def _build_parser(
    jobs: Mapping[str, Callable], parser_kwargs: Mapping[str, str]
) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(**parser_kwargs)
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="job")
    for name, job in jobs.items():
        doc = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name, help=doc.partition("\n")[0], description=doc
        )
        for parameter in inspect.signature(job).parameters.values():
            _add_options(subparser, parameter)
    return parser


def _add_options(parser: argparse.ArgumentParser, parameter: inspect.Parameter) -> None:
    add = parser.add_argument
    flag = "--" + parameter.name.replace("_", "-")
    if parameter.annotation is Run:
        add(
            "--checkpoint",
            required=True,
            help="shared folder for the job's progress and state",
        )
        add(
            "--every", type=_parse_seconds, help="keep running, with a batch this often"
        )
        add(
            "--input-ends",
            action="store_true",
            help="flush everything at the end, for good",
        )
        add(
            "--max-lag",
            type=_parse_seconds,
            help="stop waiting for an input that is this far behind",
        )
        add(
            "--wall-clock",
            action="store_true",
            help="run expiry and timers on the real clock",
        )
        add("--restarts", type=int, help="how often to restart after a failure")
    elif parameter.annotation is HourlyTable:
        add("--table", required=True, help="the table's name in the catalog")
        add("--location", required=True, help="the folder of the table's files")
        add("--target-file-bytes", type=int, default=DEFAULT_TARGET_FILE_BYTES)
    elif parameter.annotation is CapturedTable:
        add("--users", required=True, help="the live table, as <JDBC address>#<table>")
        add(
            "--position-sql",
            required=True,
            help="SQL for the id of its last committed change",
        )
    elif get_origin(parameter.annotation) is Sequence:
        add(flag, nargs="+", required=parameter.default is parameter.empty)
    elif parameter.annotation is bool:
        add(flag, action="store_true")
    elif parameter.annotation in _CONVERTERS:
        required = parameter.default is parameter.empty
        add(
            flag,
            required=required,
            help=None if required else f"default: {parameter.default}",
        )

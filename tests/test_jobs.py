"""End-to-end tests that run jobs through the CLI and check all of their outputs."""

import inspect

import pandas as pd
import pytest
from pyspark.sql import functions as F

from millrace import cli
from millrace.jobs.device_sums import timer_table
from millrace.jobs.user_changes import read_replica
from millrace.operators.transforms import flat_map_rows
from millrace.sinks.folders import read_rows
from millrace.sinks.topics import FolderTopic, KafkaTopic
from millrace.sources.feeds import (
    LINE_SCHEMA,
    TOPIC_RECORD_SCHEMA,
    USER_CHANGE_SCHEMA,
    ParquetFeed,
)
from millrace.sources.topics import KafkaFeed
from tests.support import MicroBatchFeed, at, collect_rows, topic_record


@pytest.fixture
def start(spark, tmp_path):
    """Return a job runner that sets each path option to the same-named directory in tmp_path."""

    def start_job(job, path_options, *flags):
        options = [
            f"--{name}={tmp_path / name}"
            for name in [*path_options.split(), "checkpoint"]
        ]
        cli.main([job, *options, *flags])

    return start_job


@pytest.fixture
def output(spark, tmp_path):
    def read_output(name, *columns):
        return sorted(
            collect_rows(read_rows(spark, str(tmp_path / name)).select(*columns))
        )

    return read_output


def test_order_window_is_written_once_on_close(start, output, tmp_path):
    source = MicroBatchFeed(tmp_path / "source", TOPIC_RECORD_SCHEMA)

    def run_batch(lines, *flags):
        source.deliver([topic_record(*line) for line in lines.items()])
        start("window-orders", "source main side quarantine late-output", *flags)
        return output("main", "order_id", "good_ids"), output(
            "side", "result", "n_rows"
        )

    assert run_batch({1: "7,2000,5", 2: "123,5999,1", 3: "7,1000,6", 4: "7,x"}) == (
        [],
        [],
    )
    assert run_batch({5: "123,6000,1", 6: "7,4999,9"}) == ([(7, (6, 5))], [])
    assert run_batch({7: "123,5000,1"}, "--input-ends") == ([(7, (6, 5))], [("123", 3)])
    assert output("late-output", "record_id", "watermark_ms") == [(6, 5000)]
    assert output("quarantine", "payload", "error") == [("7,x", "missing_field")]


def test_word_counts_are_routed_to_labelled_outputs_and_set_timers(
    start, output, tmp_path
):
    MicroBatchFeed(tmp_path / "left", LINE_SCHEMA).deliver(
        [(1, at(0), "a,a"), (2, at(2), "a")]
    )
    MicroBatchFeed(tmp_path / "right", LINE_SCHEMA).deliver(
        [(1, at(1), "a"), (2, at(3), "a"), (3, at(61), ",")]
    )

    start("match-words", "left right main side timers", "--input-ends")

    assert output("side", "printed") == [("side> (a,1)",), ("side> (a,2)",)]
    assert output("main", "printed") == [
        ("main> (a,4)",),
        ("main> (a,7)",),
        ("main> (a,9)",),
    ]
    assert output("timers", "*") == [("a", at(60), 2, True), ("a", at(62), 1, False)]


def test_device_timers_use_minimum_input_watermark(spark, start, output, tmp_path):
    MicroBatchFeed(tmp_path / "left", LINE_SCHEMA).deliver(
        [(1, at(0), "a,1000"), (2, at(2), "a,6000")]
    )
    MicroBatchFeed(tmp_path / "right", LINE_SCHEMA).deliver(
        [(1, at(1), "a,2000"), (2, at(3), "a,70000"), (3, at(4), "a,-1")]
    )

    start("match-device-sums", "left right main side timers quarantine", "--input-ends")

    assert output("side", "device", "ms") == [("a", 1000)]
    assert output("main", "own_sum", "other_sum") == [
        (2000, 1000),
        (7000, 2000),
        (72000, 7000),
    ]
    assert output("quarantine", "side", "line", "error") == [
        ("right", "a,-1", "bad_time")
    ]
    timers = collect_rows(timer_table(spark, str(tmp_path / "timers")).read())
    assert sorted(timers) == [("a", 3000, 1, at(3)), ("a", 8000, 1, None)]


def test_enrichment_uses_configured_ttl(start, output, tmp_path):
    facts = [(1, at(4), "7,click"), (2, at(5), "7,click"), (3, at(5), "7")]
    MicroBatchFeed(tmp_path / "facts", LINE_SCHEMA).deliver(facts)
    MicroBatchFeed(tmp_path / "users", USER_CHANGE_SCHEMA).deliver(
        [(1, at(0), "c", None, (7, "Ann"), None)]
    )

    start("enrich-facts", "facts users output quarantine", "--ttl=5", "--input-ends")

    assert output("output", "*") == [("fact", 1, 7, "Ann", at(0), 1)]
    assert output("quarantine", "line_id") == [(3,)]


def test_replica_applies_snapshot_rows_and_changes_exactly_once(spark, start, tmp_path):
    snapshot = [(n, at(0), "r", None, (7, "Ann"), None) for n in (1, 2, 3)]
    name_update = (4, at(1), "u", (7, "Ann"), (7, "Bo"), None)
    source = MicroBatchFeed(tmp_path / "source", USER_CHANGE_SCHEMA)
    for changes in ([*snapshot[:2], name_update], [*snapshot[1:], name_update]):
        source.deliver(changes)
        start("replicate-users", "source replica")

    replica_df = read_replica(spark, str(tmp_path / "replica"))
    assert sorted(collect_rows(replica_df)) == [(7, "Ann", 2), (7, "Bo", 1)]


def test_messages_are_printed_to_text_files(start, tmp_path):
    update = (1, at(0), "u", (None, None), (7, "Kipo"), None)
    MicroBatchFeed(tmp_path / "source", USER_CHANGE_SCHEMA).deliver([update])

    start("print-messages", "source text-output index", "--label=users")

    output_text = "".join(
        file.read_text() for file in tmp_path.glob("text-output/*/*.txt")
    )
    assert sorted(output_text.splitlines()) == [
        "users> (false,(null,null))",
        "users> (true,(7,Kipo))",
    ]


def test_null_predicate_routes_to_main_output(start, output, tmp_path):
    records = [topic_record(good_id, f"7,0,{good_id}") for good_id in range(3)]
    MicroBatchFeed(tmp_path / "source", TOPIC_RECORD_SCHEMA).deliver(records)

    start("route-orders", "source main side", "--to-side=nullif(good_id, 0) = 1")

    assert (output("main", "good_id"), output("side", "good_id")) == (
        [(0,), (2,)],
        [(1,)],
    )


def test_flat_map_rows_supports_pandas_udf(spark):
    @F.pandas_udf("array<struct<n: bigint>>")
    def generate_ranges(pdf: pd.DataFrame) -> pd.Series:
        return pdf["id"].map(lambda limit: [{"n": n} for n in range(limit)])

    assert sorted(collect_rows(flat_map_rows(spark.range(3), generate_ranges))) == [
        (0,),
        (0,),
        (1,),
    ]


@pytest.mark.parametrize("keys", [["--keys=o"], []])
def test_sql_result_changes_emit_retractions_and_inserts(
    spark, start, output, tmp_path, keys
):
    source = MicroBatchFeed(tmp_path / "links", LINE_SCHEMA)
    view = f"--views=linked(n,u,o)=links@{tmp_path / 'links'}"
    statement = "--statement=SELECT o, max(u) AS u FROM linked GROUP BY o"
    for lines in ({1: "5,10", 2: "5,20", 3: "5;30"}, {4: "6,10", 5: "4,20"}):
        source.deliver([(n, at(n), line) for n, line in lines.items()])
        start("maintain-sql", "output quarantine", view, statement, *keys)

    assert output("output", "*") == [(10, 5, -1), (10, 5, 1), (10, 6, 1), (20, 5, 1)]
    assert output("quarantine/linked", "line") == [("5;30",)]


def test_append_sql_writes_view_query_results(spark, start, tmp_path):
    MicroBatchFeed(tmp_path / "orders", TOPIC_RECORD_SCHEMA).deliver(
        [topic_record(1, '{"id":7}')]
    )
    view = f"--views=placed=orders@{tmp_path / 'orders'}"

    start("append-sql", "output", view, "--statement=SELECT * FROM placed")

    assert collect_rows(spark.read.parquet(str(tmp_path / "output"))) == [(1, None, 7)]


def test_time_joins_deduplicate_redelivered_changes_and_evict_expired_state(
    spark, start, output, tmp_path
):
    def make_insert(change_id, seconds):
        return change_id, at(seconds), "c", None, (7, "Ann"), None

    MicroBatchFeed(tmp_path / "users", USER_CHANGE_SCHEMA).deliver(
        [make_insert(1, 0)],
        [make_insert(1, 99_000)],
        [make_insert(2, 7200), make_insert(3, 99_000)],
        [],
    )
    MicroBatchFeed(tmp_path / "facts", LINE_SCHEMA).deliver(
        [(1, at(3600), "7,a")], [(2, at(99_000), "7,b")]
    )

    source_args = (
        f"--{name}={tmp_path / name}?files_per_batch=1" for name in ("facts", "users")
    )
    start(
        "join-in-time",
        "quarantine window-output interval-output",
        *source_args,
        "--upper=60",
    )

    assert output("window-output", "change_id", "line_id") == [(1, 1), (2, 1), (3, 2)]
    assert output("interval-output", "change_id", "line_id") == [(2, 1), (3, 2)]
    state_df = spark.read.parquet(str(tmp_path / "checkpoint/kept/rows_by_fact_at/*"))
    assert collect_rows(state_df.select("line_id")) == [(2,)]


def test_parses_directory_and_kafka_topic_uris():
    assert cli.parse_source("hdfs://nn/feed?files_per_batch=4") == ParquetFeed(
        "hdfs://nn/feed", 4
    )
    assert cli.parse_source(
        "kafka://a:1,b:2/raw?start=latest&minPartitions=9"
    ) == KafkaFeed("a:1,b:2", "raw", "latest", {"minPartitions": "9"})
    assert cli.parse_source("kafka://a:1/raw?partitions=8") == KafkaFeed(
        "a:1", "raw", partitions=8
    )
    assert cli.parse_source("kafka://a:1/t?clock=broker") == KafkaFeed(
        "a:1", "t", clock="broker"
    )
    assert cli.parse_source("/feed?bytes_per_batch=9") == ParquetFeed(
        "/feed", bytes_per_batch=9
    )
    assert cli.parse_topic("kafka://a:1/clean") == KafkaTopic("a:1", "clean")
    assert cli.parse_topic("/topics/clean") == FolderTopic("/topics/clean")


@pytest.mark.parametrize("job", cli.JOBS)
def test_job_exposes_cli_option_for_each_required_parameter(job, capsys):
    with pytest.raises(SystemExit):
        cli.main([job, "--help"])

    usage = capsys.readouterr().out
    for name, parameter in inspect.signature(cli.JOBS[job]).parameters.items():
        if parameter.default is parameter.empty and name != "spark":
            assert (
                f"--{'checkpoint' if name == 'run' else name.replace('_', '-')}"
                in usage
            )

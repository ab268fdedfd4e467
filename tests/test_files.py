"""Tests that text and CSV files round-trip losslessly. Edge-case strings are synthetic."""

import itertools
import os

from millrace.frames import create_local_df
from millrace.jobs.text_lines import (
    capture_lines,
    count_lines_by_character,
    parse_line_folder,
)
from millrace.sinks.files import add_text_files, write_csv
from millrace.sources.feeds import LINE_SCHEMA, ParquetFeed
from millrace.sources.files import read_csv, read_text
from millrace.sources.formats import FACT
from millrace.streaming.runs import Run, append_stream
from tests.support import at, row_multiset, collect_rows

EDGE_CASE_CHARS = [
    "",
    "a",
    " ",
    "\t",
    ",",
    '"',
    "\\",
    "\n",
    "\r",
    "#",
    "\0",
    "\ufeff",
    "\u2028",
    "😀",
]


def test_csv_round_trips_strings_and_distinguishes_null_from_empty(spark, tmp_path):
    texts = ["".join(chars) for chars in itertools.product(EDGE_CASE_CHARS, repeat=3)]
    texts += [None, "null", "\\N", "007", "first", "x" * 100_000]
    rows = [
        (text, index - 1 or None, at(index * 1e-6), text)
        for index, text in enumerate(texts)
    ]
    schema = "first string, id bigint, time timestamp, last string"
    input_df = create_local_df(spark, rows, schema)

    write_csv(input_df, str(tmp_path / "csv"))

    assert row_multiset(read_csv(spark, str(tmp_path / "csv"), schema)) == row_multiset(
        input_df
    )


def test_text_files_preserve_empty_lines_and_leading_bom(spark, tmp_path):
    texts = ["\ufeffa", "", "\ufeffb", " ", ""] * 5
    lines_df = create_local_df(spark, [(text,) for text in texts], "line string")

    add_text_files(lines_df, str(tmp_path))

    assert row_multiset(read_text(spark, str(tmp_path))) == row_multiset(lines_df)


def test_lines_are_keyed_by_second_character(spark, tmp_path):
    (tmp_path / "lines.txt").write_text("ab\n😀bc\na\n\naB\n", "utf-8")

    result = collect_rows(count_lines_by_character(spark, str(tmp_path)))

    assert set(result) == {("b", 2, 5), ("B", 1, 2), (None, 2, 1)}


def test_incremental_read_processes_each_file_exactly_once(spark, tmp_path):
    input_dir = tmp_path / "text"
    output_path = str(tmp_path / "facts")
    input_dir.mkdir()
    for name, content in (("1", "1,a\n\n"), ("2", "1,a\nx,b\n"), ("3", "")):
        (input_dir / name).write_text(content)
        parse_line_folder(
            spark, str(input_dir), FACT, output_path, Run(str(tmp_path / "checkpoint"))
        )

    result = row_multiset(spark.read.parquet(output_path))

    assert result == {("1,a", 1, "a"): 2, ("", None, None): 1, ("x,b", None, None): 1}


def test_captured_feed_orders_lines_by_file_modification_time(spark, tmp_path):
    input_dir = tmp_path / "text"
    feed_path = str(tmp_path / "feed")
    copy_path = str(tmp_path / "copy")
    input_dir.mkdir()
    lines = [f"line {number}" for number in range(90)]
    for index, name in enumerate("cba"):
        (input_dir / name).write_text("\n".join(lines[30 * index : 30 * index + 30]))
        os.utime(input_dir / name, (index + 1, index + 1))
        if index:
            capture_lines(
                spark, str(input_dir), feed_path, Run(str(tmp_path / "capture"))
            )

    append_stream(
        ParquetFeed(feed_path).stream(spark, LINE_SCHEMA),
        copy_path,
        Run(str(tmp_path / "reader")),
    )

    captured = collect_rows(
        spark.read.parquet(copy_path).orderBy("arrived_at", "line_id")
    )
    assert [(line_id, line) for line_id, _, line in captured] == list(
        enumerate(lines, start=1)
    )

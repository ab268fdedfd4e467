"""Tests for parsing lines, JSON, timestamps and headers. Malformed inputs are synthetic."""

import json
import random
import re
from datetime import UTC, datetime

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql import functions as F

from millrace.frames import create_local_df
from millrace.functions import text, times
from millrace.functions.headers import HEADERS_TYPE, headers_to_map, get_header_text
from millrace.sources.formats import BEHAVIOR, ORDER_LINE
from tests.support import at, collect_rows


def evaluate_column_function(spark, column_fn, inputs, data_type="string"):
    """Apply a column function and return a dict mapping each input to its result."""
    df = create_local_df(spark, [(value,) for value in inputs], f"value {data_type}")
    return dict(
        collect_rows(df.select("value", column_fn(F.col("value")).alias("result")))
    )


def test_tokenizer_drops_only_trailing_empty_tokens(spark):
    expected = {
        "a,,b,,": ("a", "", "b"),
        ",a": ("", "a"),
        ",,": (),
        "": ("",),
        ' a,"b, ': (" a", '"b', " "),
        "a,\n": ("a", "\n"),
        None: None,
    }
    assert evaluate_column_function(spark, text.tokens, expected) == expected


def test_integer_parser_accepts_only_signed_64_bit_ascii_integers(spark):
    expected = {"+007": 7, "-0": 0, "0" * 30 + "1": 1, str(-(2**63)): -(2**63)}
    invalid = [
        "",
        "+",
        " 1",
        "1 ",
        "1\n",
        "1.0",
        "1e3",
        "1L",
        "0x1",
        "١",
        "１",
        str(2**63),
        None,
    ]
    expected |= dict.fromkeys(invalid)
    assert evaluate_column_function(spark, text.integer, expected) == expected


def test_character_at_indexes_by_code_point(spark):
    expected = {
        "ab": "b",
        "😀😁": "😁",
        "e\u0301": "\u0301",
        "a ": " ",
        "a": None,
        "": None,
    }
    assert (
        evaluate_column_function(
            spark, lambda value: text.character_at(value, 1), expected
        )
        == expected
    )


def test_invalid_line_reports_first_applicable_error(spark):
    expected = {
        "7,1000,42,extra": (7, 1000, 42, None),
        "-7,4102444799999,+042,,": (-7, 4102444799999, 42, None),
        None: (None, None, None, "null_payload"),
        "x,1000,,": (None, None, None, "missing_field"),
        "7,1000,,x": (None, None, None, "not_integer"),
        "7,-1,x": (None, None, None, "not_integer"),
        "7,-1,42": (None, None, None, "bad_time"),
        "7,4102444800000,42": (None, None, None, "bad_time"),
    }
    parsed_df = ORDER_LINE.parse(
        create_local_df(spark, [(line,) for line in expected], "payload string")
    )
    result = parsed_df.select(
        "payload", F.struct(*ORDER_LINE.fields, "error").alias("parsed")
    )
    assert dict(collect_rows(result)) == expected


def test_strict_parsing_raises_on_invalid_line(spark):
    def parse_strict(*lines):
        df = create_local_df(spark, [(line,) for line in lines], "payload string")
        return ORDER_LINE.strict(df).collect()

    assert parse_strict("7,1000,42") == [(7, 1000, 42)]
    with pytest.raises(SparkRuntimeException, match="missing_field: 7,1000"):
        parse_strict("7,1000,42", "7,1000")


def reference_decode(payload):
    def reject_constant(constant):
        raise ValueError(constant)

    try:
        record = json.loads(payload, parse_constant=reject_constant)
    except (TypeError, ValueError):
        return None
    if not isinstance(record, dict):
        return None
    name, raw_id, aptime = (
        (
            value
            if value is None or isinstance(value, str)
            else json.dumps(value, separators=(",", ":"))
        )
        for value in map(record.get, ("name", "id", "aptime"))
    )
    is_integer = (
        re.fullmatch("[+-]?[0-9]+", raw_id or "") and -(2**63) <= int(raw_id) < 2**63
    )
    return name, int(raw_id) if is_integer else None, aptime


def test_json_decoding_matches_standard_library(spark):
    seed_payloads = [
        '{"name":"Ann","id":7,"aptime":"2024-02-28 08:00:07"}',
        '{"name":"id","id":-0,"aptime":":name"}',
        '{"name":"a\\"b\\u00e9\\n","id":"+007","aptime":null}',
        ' {"id":9223372036854775807,"name":true,"ctx":{"id":9,"name":"inner"}}\n',
        '{"name":"a","id":9223372036854775808,"aptime":"b"}',
        '{"name":{"a":[1,2]},"id":1,"id":2,"Name":"x","aptime":4711}',
        '{"name":"a","name":null,"id":7.5}',
        '{"id":NaN}',
        '{"id":1,}',
        '{"id":1}{"id":2}',
        '{"id":1},{"id":2}',
        '{"id":1}]}',
        '{"name":"x","id":1},{"_marker":""}]}',
        '[{"id":1}]',
        "{'id':1}",
        "{}",
        "null",
    ]
    rng = random.Random(0)
    payloads = {None, "", *seed_payloads}
    for seed in seed_payloads * 200:
        start = rng.randrange(len(seed) + 1)
        insertion = rng.choice(["", *'{}[]",:\\ \t01x-'])
        payloads.add(seed[:start] + insertion + seed[start + rng.choice([0, 1, 99]) :])

    parsed_df = BEHAVIOR.parse(
        create_local_df(spark, [(payload,) for payload in payloads], "payload string")
    )

    result = parsed_df.selectExpr(
        "payload", "if(decodable, struct(name, id, aptime), NULL) AS fields"
    )
    assert dict(collect_rows(result)) == {
        payload: reference_decode(payload) for payload in payloads
    }


def test_number_in_string_field_is_preserved_verbatim(spark):
    numbers = ["12345678901234567890.123", "1e400", "-1E-400", "1.50", "7"]
    numbers += ["[1.50]", '{"a":[1e400,7,"2.50",""],"b":{"c":-0.10}}']
    expected = {
        f'{{"a":{{"name":2.5}},"name":0.5,"b":"\\"1", "name":{n} }}': n for n in numbers
    }
    expected |= {f'{{"name":"{text}"}}': text for text in ("1.50", "[1.50,2.0]")}

    decoded_df = BEHAVIOR.decode(
        create_local_df(spark, [(payload,) for payload in expected], "payload string")
    )

    assert dict(collect_rows(decoded_df.select("payload", "name"))) == expected


def test_timestamp_parser_requires_exact_format_and_valid_datetime(spark):
    expected = {"2024-02-29 08:00:07": datetime(2024, 2, 29, 0, 0, 7, tzinfo=UTC)}
    expected |= dict.fromkeys(
        [
            "2023-02-29 08:00:07",
            "2024-02-28 24:00:00",
            "2024-02-28 08:00:60",
            "2024-2-28 08:00:07",
            "2024-02-28T08:00:07",
            "2024-02-28 08:00:07\n",
            " 2024-02-28 08:00:07",
            "0000-00-00 00:00:00",
            "2024-02-28",
            None,
        ]
    )
    result = evaluate_column_function(
        spark, lambda col: times.parse_local_timestamp(col, "Asia/Shanghai"), expected
    )
    assert result == expected


def test_partition_values_use_utc_and_round_trip_to_hour_start(spark):
    before_epoch = datetime(1969, 12, 31, 23, 59, 59, tzinfo=UTC)
    expected = {
        at(7 * 3600 + 1): ("2024-02-28", "07", at(7 * 3600)),
        at(-1e-6): ("2024-02-27", "23", at(-3600)),
        before_epoch: ("1969-12-31", "23", before_epoch.replace(minute=0, second=0)),
    }

    def round_trip(timestamp):
        values = times.hourly_partition_values(timestamp).values()
        return F.struct(*values, times.partition_time(*values))

    assert (
        evaluate_column_function(spark, round_trip, expected, "timestamp") == expected
    )


def test_duplicate_header_names_use_last_value(spark):
    headers = [("a", b"1"), None, (None, b"2"), ("A", b"3"), ("b", b""), ("a", None)]
    df = create_local_df(spark, [(headers,), ([],)], f"headers {HEADERS_TYPE}")

    populated, empty = df.select(
        headers_to_map("headers"), get_header_text("headers", "B")
    ).collect()

    assert tuple(populated) == ({"a": None, "A": b"3", "b": b""}, "")
    assert tuple(empty) == ({}, None)

"""Tests for file-backed and database-backed keyed tables."""

import pytest
from pyspark.sql import functions as F
from millrace.frames import create_local_df
from millrace.sinks import keyed_tables
from millrace.sinks.keyed_tables import RollupTable, UpsertTable, multiset_table
from tests.support import at, collect_rows

DIRECTORY_SCHEMA = "name string, id bigint"


@pytest.fixture
def in_files(spark, tmp_path):
    return UpsertTable(
        spark,
        str(tmp_path / "table"),
        DIRECTORY_SCHEMA,
        ["name"],
        folders_per_snapshot=3,
    )


def change(change_id, op, before=None, after=None):
    return change_id, at(change_id), op, before, after, None


def test_snapshots_limit_table_directory_count(spark, in_files, tmp_path):
    for version in range(9):
        in_files.upsert(
            create_local_df(spark, [(str(version % 4), version)], DIRECTORY_SCHEMA),
            str(version),
        )

    assert dict(collect_rows(in_files.read())) == {"0": 8, "1": 5, "2": 6, "3": 7}
    assert len(list((tmp_path / "table").iterdir())) <= 6


def test_replace_deletes_keys_missing_from_source(spark, in_files):
    in_files.replace(
        create_local_df(spark, [("a", 1), ("b", 2)], DIRECTORY_SCHEMA), "one"
    )
    in_files.replace(
        create_local_df(spark, [("b", 3), ("c", 4)], DIRECTORY_SCHEMA), "two"
    )

    assert dict(collect_rows(in_files.read())) == {"b": 3, "c": 4}


def test_batch_retry_is_idempotent_and_reads_previous_totals(spark, tmp_path):
    schema = "name string, diff bigint"
    first_df = create_local_df(spark, [(None, 2), ("a", 1), ("b", 1)], schema)
    second_df = create_local_df(spark, [(None, 1), ("a", -1), ("c", -1)], schema)
    for batch_df, tag in ((first_df, "one"), (second_df, "two"), (second_df, "two")):
        table = multiset_table(spark, str(tmp_path), schema)
        table.add(batch_df, tag)

    assert dict(collect_rows(table.read())) == {None: 3, "b": 1, "c": -1}
    assert dict(collect_rows(table.lookup(second_df, before="two"))) == {
        None: 2,
        "a": 1,
    }


@pytest.mark.parametrize("index, n_found", [((), 2), (["user_id"], 4)])
def test_small_batch_lookup_avoids_full_table_scan(
    spark, tmp_path, monkeypatch, index, n_found
):
    monkeypatch.setattr(keyed_tables, "LARGE_TABLE_BYTES", 0)
    links_df = spark.range(1_000_000).selectExpr(
        "id DIV 2 AS user_id", "id AS order_id", "1L AS diff"
    )
    table = RollupTable(
        spark, str(tmp_path), links_df.schema, {"diff": F.sum}, index=index
    )
    table.add(links_df.coalesce(1), "history")

    matched_df = table.entries_for(
        links_df.filter("order_id IN (7, 900001)"), before="batch"
    )

    assert len(matched_df.collect()) == n_found
    scan = matched_df._jdf.queryExecution().executedPlan().collectLeaves().head()
    assert 0 < scan.metrics().apply("numOutputRows").value() <= 50_000

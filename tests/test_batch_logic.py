"""Tests that keyed logic over Arrow batches matches equivalent row-by-row logic."""

from collections import Counter

import numpy as np
import pytest
from pyspark.errors import PythonException

from millrace.frames import create_local_df
from millrace.functions.times import MINUTE, to_micros
from millrace.jobs.fact_buffers import TimedBuffer, process_facts
from millrace.operators.batch_logic import BatchLogic, process_batched
from millrace.operators.process import TwoInputLogic, process_keyed
from millrace.plans.keyed_state.logic import AwaitOrder
from millrace.streaming.runs import Run
from tests import models
from tests.models import ARRIVAL_SCHEMA, ARRIVAL_ORDER
from tests.support import (
    at,
    row_multiset,
    carried,
    collect_rows,
    setting,
    run_streaming_operator,
)

ARROW_BATCH_SIZE_KEY = "spark.sql.execution.arrow.maxRecordsPerBatch"


class AwaitOrderByRow(TwoInputLogic):
    output_schema = AwaitOrder.output_schema

    def on_first(self, row, context):
        for link_id, _ in context.state["links"] if context.state else ():
            context.emit(link_id, "waited", row.id, row.order_name, context.now)
        context.state = {"record": [row.id, row.order_name, context.now], "links": []}

    def on_second(self, row, context):
        context.state = context.state or {"record": None, "links": []}
        record = context.state["record"]
        if record and context.now - record[2] < to_micros(MINUTE):
            context.emit(row.id, "known", *record[:2], context.now)
        else:
            context.state["links"].append([row.id, context.now + to_micros(MINUTE)])
            context.set_timer(context.now + to_micros(MINUTE))

    def on_timer(self, context):
        links = context.state["links"]
        while links and links[0][1] <= context.now:
            context.emit(links.pop(0)[0], "timeout", None, None, context.now)


class CountCalls(BatchLogic):
    output_schema = "n_rows bigint"

    def __init__(self, column="n_rows"):
        self._column = column

    def on_rows(self, rows):
        rows.emit(np.array([0]), **{self._column: np.array([len(rows)])})

    def on_timers(self, due_rows):
        raise AssertionError("nothing was held")


def served_links(rows, *state, process=process_batched, logic=AwaitOrder(MINUTE)):
    input_df = rows.selectExpr("*", "if(value < 10, NULL, string(value)) AS order_name")
    return process(input_df, ["key"], ARRIVAL_ORDER, logic, *state)


def serve_links_row_by_row(spark, arrivals):
    arrivals_df = create_local_df(spark, arrivals, ARRIVAL_SCHEMA)
    return row_multiset(
        served_links(arrivals_df, process=process_keyed, logic=AwaitOrderByRow())
    )


@pytest.mark.parametrize("batch_rows", [1, 7, 10_000])
def test_results_are_independent_of_arrow_batch_size(spark, split_hot_keys, batch_rows):
    arrivals = models.random_arrivals(1500)
    arrivals_df = create_local_df(spark, arrivals, ARRIVAL_SCHEMA)
    facts_df = arrivals_df.selectExpr(
        "*", "1L AS n", "string(id) AS first", "string(id) AS last"
    )

    with setting(spark, ARROW_BATCH_SIZE_KEY, batch_rows):
        links = row_multiset(served_links(arrivals_df))
        buffers = row_multiset(
            process_batched(facts_df, ["key"], ARRIVAL_ORDER, TimedBuffer(MINUTE))
        )

    assert {status for _, _, status, *_ in links} == {"known", "waited", "timeout"}
    assert links == serve_links_row_by_row(spark, arrivals)
    assert buffers == Counter(models.timed_buffers(arrivals))


def test_buffered_rows_persist_across_micro_batches(spark, tmp_path):
    arrivals = models.random_arrivals(200, seed=1)
    batches = [arrivals[:61], [], arrivals[61:62], arrivals[62:]]

    result = run_streaming_operator(
        spark, tmp_path, ARRIVAL_SCHEMA, batches, served_links
    )

    assert row_multiset(result) == serve_links_row_by_row(spark, arrivals)


def test_state_retains_only_rows_with_pending_timers(spark, tmp_path):
    arrivals = [("a", at(0), 0, 1, 0), ("b", at(0), 1, 2, 0)]
    arrivals += [("c", at(50), 0, 3, 0), ("c", at(70), 0, 4, 0), ("d", at(90), 1, 5, 0)]

    run_streaming_operator(
        spark, tmp_path, ARRIVAL_SCHEMA, [arrivals, []], served_links
    )

    state_df = carried(spark, tmp_path, 1, "held_by_logic")
    assert sorted(collect_rows(state_df.select("id"))) == [(4,), (5,)]


def test_logic_is_called_once_per_arrow_batch(spark):
    df = spark.range(4000).selectExpr(
        "id AS key", "timestamp_seconds(id) AS arrived_at"
    )

    calls = collect_rows(process_batched(df, ["key"], ["arrived_at"], CountCalls()))

    assert len(calls) <= 8 and sum(n_rows for _, n_rows in calls) == 4000


def test_rejects_undeclared_output_column(spark):
    df = create_local_df(spark, [("a", at(0), 0, 1, 0)], ARRIVAL_SCHEMA)

    with pytest.raises(PythonException, match="output_schema lacks"):
        process_batched(df, ["key"], ARRIVAL_ORDER, CountCalls("misspelt")).collect()


def test_wall_clock_mode_rejects_batch_only_logic(spark, tmp_path):
    run = Run(str(tmp_path), every=MINUTE, wall_clock=True)

    with pytest.raises(TypeError, match="real clock"):
        process_facts(spark, str(tmp_path), str(tmp_path), run, CountCalls())

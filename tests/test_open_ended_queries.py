"""Tests for queries with no SQL equivalent, against error bounds or brute-force results."""

import json
import math
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from datetime import UTC, datetime, timedelta
from statistics import fmean

import pytest

from millrace.plans import with_decoded_feed_ctes
from millrace.plans.connectors.queries import live_topic_read_and_publish
from millrace.plans.reports import queries as reports
from millrace.plans.rows.queries import stamp_processing_time
from tests.models import bfs_connected_components
from tests.support import row_multiset, collect_rows, run_duckdb_query


def query_decoded_feeds(archive, statement):
    return run_duckdb_query(archive, with_decoded_feed_ctes(statement))[1]


@pytest.fixture(scope="module")
def larger_archive(data_dir):
    return str(data_dir / "sf0.01")


@pytest.fixture(params=["larger_archive", "tricky_archive"])
def archive(request):
    return request.getfixturevalue(request.param)


def test_approx_delay_quantiles_are_observed_values_within_rank_error(spark, archive):
    delays = defaultdict(list)
    for topic in ("user_behavior", "order_info", "order_feed"):
        for rowtime, arrived_at in query_decoded_feeds(
            archive, f"SELECT rowtime, arrived_at FROM {topic}"
        ):
            hour = arrived_at.replace(minute=0, second=0, microsecond=0)
            delays[topic, hour].append(
                (arrived_at - rowtime) // timedelta(milliseconds=1)
            )

    result = collect_rows(reports.approx_delay_quantiles(spark, archive))

    assert len(result) == len(delays)
    for topic, hour, n, max_delay, *estimates in result:
        exact_delays = sorted(delays[topic, hour])
        assert (n, max_delay) == (len(exact_delays), exact_delays[-1])
        assert estimates == sorted(estimates)
        for quantile, estimate in zip((0.5, 0.95, 0.99), estimates, strict=True):
            ranks = range(
                bisect_left(exact_delays, estimate) + 1,
                bisect_right(exact_delays, estimate) + 1,
            )
            assert any(abs(rank - quantile * n) <= 0.005 * n + 1 for rank in ranks)


def test_approx_distinct_users_are_within_five_percent(spark, archive):
    statement = """SELECT dt, coalesce(tim, 'all'), count(*), count(DISTINCT id)
                   FROM behavior GROUP BY GROUPING SETS ((dt, tim), (dt))"""
    exact_counts = sorted(query_decoded_feeds(archive, statement))

    result = sorted(
        collect_rows(reports.approx_distinct_users(spark, archive, batches=3))
    )

    for (*group, estimate), (*expected_group, n_users) in zip(
        result, exact_counts, strict=True
    ):
        assert group == expected_group
        assert abs(estimate - n_users) <= max(2, 0.05 * n_users)


def test_linked_user_groups_match_bfs_connected_components(spark, archive):
    links = query_decoded_feeds(archive, "SELECT user_id, order_id FROM links")
    expected = []
    for component in bfs_connected_components(
        (("user", user), ("order", order)) for user, order in links
    ):
        users = sorted(
            node_id for node_type, node_id in component if node_type == "user"
        )
        expected += [(user, users[0], len(users)) for user in users]

    assert row_multiset(reports.linked_user_groups(spark, archive)) == Counter(expected)


def test_learned_watermark_delay_outperforms_fixed_baseline_on_holdout(
    spark, larger_archive
):
    statement = """SELECT record_id, epoch_us(rowtime) AS sent,
                          greatest(0, (epoch_us(arrived_at) - sent) // 1000) FROM user_behavior"""
    records = query_decoded_feeds(larger_archive, statement)
    min_time, max_time = (
        agg(event_time for _, event_time, _ in records) for agg in (min, max)
    )
    holdout_delays = {
        key: delay
        for key, event_time, delay in records
        if 3 * event_time > min_time + 2 * max_time
    }
    train_delays = sorted(
        delay for key, _, delay in records if key not in holdout_delays
    )
    baseline_delay = train_delays[int(0.9 * len(train_delays))]

    def quantile_loss(delay, prediction):
        error = math.log1p(delay) - math.log1p(prediction)
        return max(0.9 * error, -0.1 * error)

    result = collect_rows(reports.learned_watermark_delay(spark, larger_archive))

    assert sorted(row[:2] for row in result) == sorted(holdout_delays.items())
    assert 0.85 <= fmean(delay <= prediction for _, delay, prediction in result) <= 0.95
    model_loss = fmean(
        quantile_loss(delay, prediction) for _, delay, prediction in result
    )
    assert model_loss <= 0.95 * fmean(
        quantile_loss(delay, baseline_delay) for delay in holdout_delays.values()
    )


def test_processing_time_uses_wall_clock(spark, tricky_archive):
    start_time = datetime.now(UTC)
    result = collect_rows(stamp_processing_time(spark, tricky_archive, batches=2))
    end_time = datetime.now(UTC)

    expected = query_decoded_feeds(
        tricky_archive, "SELECT change_id, diff, id, name FROM messages"
    )
    assert Counter(row[:-1] for row in result) == Counter(expected)
    assert all(start_time <= row[-1] <= end_time for row in result)


def test_republishing_from_latest_offsets_skips_existing_records(spark, tricky_archive):
    assert live_topic_read_and_publish(spark, tricky_archive, start="latest").isEmpty()


def test_republished_records_decode_to_source_values(spark, tricky_archive):
    statements = {
        "user_behavior": "SELECT record_id, id::TEXT, name, id, aptime FROM behavior",
        "order_info": "SELECT record_id, order_id::TEXT, order_name, order_id FROM order_records",
        "order_feed": (
            "SELECT record_id, order_id::TEXT, order_id, order_time, good_id FROM order_lines"
        ),
    }
    expected = [
        (topic, *row)
        for topic, sql in statements.items()
        for row in query_decoded_feeds(tricky_archive, sql)
    ]

    result = collect_rows(live_topic_read_and_publish(spark, tricky_archive, batches=2))

    decoded_records = [
        (*metadata, *json.loads(payload).values()) for *metadata, payload in result
    ]
    assert Counter(decoded_records) == Counter(expected)

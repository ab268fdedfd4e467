"""Tests for connected components, chain traversal and sketches on adversarial inputs."""

import random
from collections import Counter
from itertools import pairwise

from millrace.frames import create_local_df
from millrace.operators.graphs import connected_components, follow_chains
from millrace.operators.summaries import QuantileModel, frequent_items
from tests.models import bfs_connected_components
from tests.support import (
    row_multiset,
    carried,
    collect_rows,
    setting,
    run_streaming_operator,
)


def test_finds_connected_components_spanning_partitions(spark, split_hot_keys):
    rng = random.Random(0)
    path_edges = list(pairwise(range(400)))
    star_edges = [(-1, leaf) for leaf in range(1000, 1300)]
    random_edges = [tuple(rng.sample(range(2000, 2400), 2)) for _ in range(180)]
    edges = [
        *path_edges,
        *star_edges,
        *random_edges,
        (2**63 - 1, -(2**63)),
        (1, 0),
        (5, 5),
    ]

    with setting(spark, "spark.sql.adaptive.coalescePartitions.enabled", "false"):
        result = collect_rows(
            connected_components(create_local_df(spark, edges, "a bigint, b bigint"))
        )

    labels = dict(result)
    assert len(labels) == len(result)
    components = {
        frozenset(n for n in labels if labels[n] == label)
        for label in set(labels.values())
    }
    assert components == set(map(frozenset, bfs_connected_components(edges)))
    assert set(labels.values()) == set(map(min, components))


def test_long_and_merging_chains_resolve_to_terminal_nodes(spark):
    successors = {**dict(pairwise(range(21))), 20: None, 30: 7, 31: 7, 32: 31, 40: None}
    rows = [(node, successor, -node) for node, successor in successors.items()]

    def traverse(node):
        return (
            [node] if successors[node] is None else [node, *traverse(successors[node])]
        )

    result = follow_chains(
        create_local_df(spark, rows, "step bigint, next bigint, value bigint")
    )

    assert row_multiset(result) == Counter(
        (node, -traverse(node)[-1], len(traverse(node))) for node in successors
    )


def test_frequent_items_meet_error_bound_with_limited_counters(spark, tmp_path):
    # "steady" is the least frequent item in every batch except the last, but is frequent overall.
    batches = [
        [(f"{batch}-{n}",) for n in range(25)] * 4 + [("steady",)] * 3
        for batch in range(2)
    ]
    batches.append([("steady",)] * 26 + [("burst",)] * 60)
    exact_counts = Counter(item for batch in batches for (item,) in batch)

    def emit_final_estimates(df, state):
        return frequent_items(df, "item", 0.1, 0.05, state).filter(str(state.final))

    result = collect_rows(
        run_streaming_operator(
            spark, tmp_path, "item string", batches, emit_final_estimates
        )
    )

    assert {item for item, _, _ in result} == {"steady", "burst"}
    for item, estimate, n_rows in result:
        assert n_rows == exact_counts.total()
        assert 0 <= exact_counts[item] - estimate <= 0.05 * n_rows
    assert carried(spark, tmp_path, 2, "counters").count() <= 20


def test_quantile_model_falls_back_to_coarser_groups(spark):
    schema = "kind string, hour int, value double"
    train_rows = (
        [("slow", 1, 9.0)] * 3000 + [(None, 1, 5.0)] * 3000 + [("fast", 1, 1.0)] * 9000
    )
    test_rows = [("slow", 1, 9.0), ("slow", 2, 9.0), (None, 1, 5.0), ("unseen", 1, 1.0)]
    model = QuantileModel(
        create_local_df(spark, train_rows, schema), ["kind", "hour"], "value", 0.5
    )

    predictions = collect_rows(
        model.predict(create_local_df(spark, test_rows, schema), "estimate")
    )

    assert len(predictions) == len(test_rows)
    assert all(abs(estimate - value) < 0.1 for *_, value, estimate in predictions)

from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from millrace.llm.jobs import measure_recall
from millrace.llm.lattice import E8_ROOTS, LatticeHash, nearest_points
from millrace.llm.neighbours import PermutationIndex
from millrace.llm.queries import nearest_embeddings
from millrace.llm.vector_duplicates import near_duplicates
from tests.llm.support import (
    EDGE_CASE_EMBEDDINGS,
    embeddings,
    reference_component_labels,
    read_stored_rows,
)
from tests.support import row_multiset, collect_rows


def unit(vectors):
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def recall(results, ids, vectors, k):
    """Return recall@k against an exact search, and assert that ranks and distances are correct."""
    hits = []
    for query_id in {row[0] for row in results}:
        distances = np.linalg.norm(vectors - vectors[ids.index(query_id)], axis=1)
        exact = {
            key: dist
            for key, dist in zip(ids, distances, strict=True)
            if key != query_id
        }
        rows = sorted(row[1:] for row in results if row[0] == query_id)
        assert [rank for rank, _, _ in rows] == list(range(1, k + 1))
        assert [dist for *_, dist in rows] == pytest.approx(
            sorted(exact[key] for _, key, _ in rows)
        )
        nearest = sorted(exact, key=lambda key: (exact[key], key))[:k]
        hits += [key in nearest for _, key, _ in rows]
    return np.mean(hits)


def test_decoding_returns_nearest_lattice_point():
    points = np.random.default_rng(0).normal(scale=3, size=(500, 8))

    decoded = nearest_points(points)

    assert len(E8_ROOTS) == 240
    assert not (decoded.sum(axis=1) % 2).any() and not np.ptp(decoded % 1, axis=1).any()
    neighbour_distances = np.linalg.norm((points - decoded)[:, None] - E8_ROOTS, axis=2)
    assert (
        np.linalg.norm(points - decoded, axis=1) <= neighbour_distances.min(axis=1)
    ).all()


def test_pairs_at_similarity_threshold_share_a_hash_cell():
    rng = np.random.default_rng(1)
    base = unit(rng.normal(size=(1000, 64)))
    orthogonal = rng.normal(size=(1000, 64))
    orthogonal = unit(
        orthogonal - base * (orthogonal * base).sum(axis=1, keepdims=True)
    )
    lattice = LatticeHash(64, 0.98)

    cells = [
        *lattice.cells(base),
        *lattice.cells(0.98 * base + np.sqrt(1 - 0.98**2) * orthogonal),
    ]

    collisions = [
        np.isin(left, [*right, *right_probes]).any()
        or np.isin(right, left_probes).any()
        for left, left_probes, right, right_probes in zip(*cells, strict=True)
    ]
    assert np.mean(collisions) >= 0.99


@pytest.mark.parametrize("block_vectors", [1024, 16])
def test_links_and_components_match_brute_force(spark, block_vectors):
    rng = np.random.default_rng(2)
    centres = unit(rng.normal(size=(60, 32)))[[0] * 100 + [*range(60)] * 3]
    vectors = centres + rng.normal(size=centres.shape) * rng.choice(
        [0, 0.01, 0.03], (280, 1)
    )
    labels = rng.integers(2, size=280)
    is_link = (unit(vectors) @ unit(vectors).T >= 0.98) & (labels[:, None] == labels)
    components = reference_component_labels(map(tuple, np.argwhere(is_link).tolist()))
    df = embeddings(
        spark, list(zip(range(280), vectors.tolist(), labels.tolist(), strict=True))
    )

    result = near_duplicates(df, scope=F.col("label"), block_vectors=block_vectors)

    assert sorted(collect_rows(result)) == [
        (n, is_link[n].sum() - 1, components[n], components[n] == n) for n in range(280)
    ]


def test_dense_cluster_links_respect_similarity_threshold(spark):
    # On an arc, the triangle inequality bound is tight for the two ends of a cluster core.
    rng = np.random.default_rng(5)
    angles = 1 + np.concatenate(
        [rng.normal(size=80) / 1000, rng.uniform(-0.3, 0.3, 120)]
    )
    vectors = np.column_stack([np.cos(angles), np.sin(angles)])[
        [*range(200), 0, 0, 150]
    ]
    df = embeddings(
        spark, [(n, vector, 0) for n, vector in enumerate(vectors.tolist())]
    )

    result = near_duplicates(df, block_vectors=32).select("vec_id", "n_links")

    assert dict(collect_rows(result)) == dict(
        enumerate((vectors @ vectors.T >= 0.98).sum(axis=1) - 1)
    )


def test_large_cluster_is_linked_without_pairwise_comparison(spark):
    # At this block size, comparing all pairs would require three million tiles.
    embedding_expr = (
        "transform(sequence(1, 8), axis -> axis + sin(id * axis) / 1e5) AS embedding"
    )
    df = spark.range(40_000).selectExpr("id AS vec_id", embedding_expr)

    result = near_duplicates(df, block_vectors=16).select("n_links", "component_id")

    assert row_multiset(result) == {(39_999, 0): 40_000}


def test_edge_case_vectors_are_singletons_and_duplicates_are_linked(spark):
    singletons = [*EDGE_CASE_EMBEDDINGS, (7, [1.0, 2.0], None), (8, [1.0, 2.0], None)]
    duplicates = [
        (1, [1e300, 2e300], 0),
        (2, [1e-300, 2e-300, 0.0], 0),
        *[(3, [1.0, 2.0], 0)] * 2,
    ]

    result = near_duplicates(
        embeddings(spark, singletons + duplicates), scope=F.col("label")
    )

    expected = [(key, 0, key, True) for key, *_ in singletons]
    assert row_multiset(result) == Counter(
        expected + [(key, 3, 1, key == 1) for key, *_ in duplicates]
    )


def test_search_has_high_recall_across_shards(spark):
    vectors = np.random.default_rng(3).normal(size=(9000, 24))
    df = embeddings(
        spark, [(n, vector, 0) for n, vector in enumerate(vectors.tolist())]
    )

    result = PermutationIndex.build(df).search(
        df.filter("vec_id % 200 = 0"), shard_rows=4000, block_queries=20
    )

    assert result.count() == 450
    assert recall(collect_rows(result), list(range(9000)), vectors, 10) >= 0.9


def test_measured_recall_of_coarse_index_matches_brute_force(spark, tmp_path):
    vectors = np.random.default_rng(6).normal(size=(2000, 48))
    df = embeddings(
        spark, [(n, vector, 0) for n, vector in enumerate(vectors.tolist())]
    )
    coarse_index = PermutationIndex.build(df, n_pivots=8, depth=4)
    query_df = df.filter("vec_id < 40")
    index_dir, query_dir, output_dir = (
        str(tmp_path / name) for name in ("index", "queries", "output")
    )
    coarse_index.write(index_dir)
    query_df.write.parquet(query_dir)

    measure_recall(spark, index_dir, query_dir, output_dir, k=2)

    expected = recall(
        collect_rows(coarse_index.search(query_df, k=2)), list(range(2000)), vectors, 2
    )
    recall_by_query = dict(collect_rows(spark.read.parquet(output_dir)))
    assert expected < 1 and recall_by_query.keys() == set(range(40))
    assert np.mean(list(recall_by_query.values())) == pytest.approx(expected)


def test_search_skips_invalid_vectors_and_breaks_ties_by_lowest_id(spark):
    valid_rows = [
        (1, [1.0], 0),
        (5, [1.0, 1.0], 0),
        (5, [1.0, 1.0], 0),
        (4, [1.0, -1.0], None),
    ]
    df = embeddings(spark, [*valid_rows, *EDGE_CASE_EMBEDDINGS, (None, [1.0], 0)])

    result = PermutationIndex.build(df).search(df.filter("vec_id NOT IN (4, 5)"))

    assert sorted(collect_rows(result)) == [(1, 1, 4, 1.0), (1, 2, 5, 1.0)]


def test_duplicates_of_query_vector_are_ranked_by_id(spark):
    vectors = np.random.default_rng(4).normal(size=(900, 8))
    vectors[::3] = vectors[0]
    df = embeddings(
        spark, [(n, vector, 0) for n, vector in enumerate(vectors.tolist())]
    )

    result = PermutationIndex.build(df).search(df.filter("vec_id = 6"), k=3)

    assert sorted(collect_rows(result)) == [
        (6, 1, 0, 0.0),
        (6, 2, 3, 0.0),
        (6, 3, 9, 0.0),
    ]


def test_search_has_high_recall_on_corpus(spark, larger_corpus):
    ids, vectors = zip(
        *read_stored_rows(larger_corpus, "embeddings", "vec_id", "embedding")
    )

    results = collect_rows(nearest_embeddings(spark, larger_corpus))

    assert {row[0] for row in results} == {key for key in ids if key % 100 == 0}
    assert recall(results, ids, np.array(vectors), 10) >= 0.9

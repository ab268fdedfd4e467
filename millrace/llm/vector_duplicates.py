"""Find near-duplicate embeddings with lattice hashing and verify them by exact cosine similarity.

Each distinct vector is indexed under its cell in every hash table, and probes those cells and their
nearest neighbours (see ``lattice``). Colliding vectors are verified one tile at a time (see
``tiles``). Each pair belongs to only one tile, so links are counted without being materialized.

Dense clusters of near-duplicates are verified against their centroid instead. Vectors within half
the threshold angle of it form a *core*, where the triangle inequality guarantees all pairs match.
"""

import math
from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millrace.llm import arrays, tiles
from millrace.llm.frames import with_row_index
from millrace.llm.lattice import LatticeHash
from millrace.llm.vectors import valid_vector_or_null, get_max_dimension
from millrace.operators.graphs import connected_components, min_component_labels
from millrace.storage import saved, saved_briefly

_CELL_SCHEMA = (
    "member bigint, scope_hash bigint, own array<bigint>, nearby array<bigint>"
)
_VERIFIED_SCHEMA = "member bigint, n_links bigint, root bigint"
_HASH_BATCH_SIZE = 64
# Well above cosine rounding error, so that no pair in a core falls below the threshold.
_CORE_MARGIN = 1e-9


def near_duplicates(
    embeddings_df: DataFrame,
    threshold: float = 0.98,
    *,
    scope: Column | None = None,
    block_vectors: int = 1024,
    **hash_options: int,
) -> DataFrame:
    """Link vectors in the same ``scope`` with cosine >= ``threshold``, with no false positives.

    Returns each row's ``vec_id``, ``n_links`` (number of directly linked rows), ``component_id``
    (minimum id in its connected component) and ``kept`` (whether the two ids are equal).
    ``hash_options`` are passed to ``LatticeHash``. Each task verifies two blocks of
    ``block_vectors`` vectors at a time.

    A row has no links if its scope is null, or its vector is null, empty, zero or has a null or
    non-finite element. Shorter vectors are zero-padded. Rows with null or duplicate ids are still
    included, so duplicate rows link to each other. Other columns are ignored.
    """
    if not 0 < threshold < 1:
        raise ValueError("the threshold must lie between 0 and 1")
    vectors_df = embeddings_df.select(
        F.col("vec_id").cast("bigint").alias("vec_id"),
        (F.lit(0) if scope is None else scope).alias("scope"),
        valid_vector_or_null().alias("vector"),
    )
    digest = F.array(*(F.xxhash64(F.lit(salt), "scope", "vector") for salt in range(2)))
    is_valid = F.expr("scope IS NOT NULL AND vector IS NOT NULL")
    vectors_df = saved(vectors_df.withColumn("digest", F.when(is_valid, digest)))
    members_df = saved(
        vectors_df.filter("digest IS NOT NULL")
        .groupBy("digest", "scope")
        .agg(
            F.expr("first(vector) AS vector"),
            F.expr("count(*) AS n_rows"),
            F.expr("min(vec_id) AS first_id"),
        )
        .withColumn("member", F.monotonically_increasing_id())
    )

    width = get_max_dimension(members_df)
    collisions_df = _find_cell_collisions(
        members_df, width, LatticeHash(width, threshold, **hash_options)
    )
    candidates_df = saved(
        members_df.join(tiles.assign_families(collisions_df), "member")
    )
    cores_df = _find_cores(
        candidates_df,
        _find_dense_centres(candidates_df, collisions_df, block_vectors // 4),
        width,
        threshold,
    )
    verified_df = saved(
        _assign_tiles(candidates_df, cores_df, collisions_df, block_vectors)
        .groupBy("tile")
        .applyInArrow(
            lambda tile: _verify_candidates(tile, width, threshold), _VERIFIED_SCHEMA
        )
        .unionByName(cores_df)
    )
    components_df = connected_components(
        verified_df.selectExpr("member AS a", "root AS b")
    )
    linked_df = saved(
        members_df.select("member", "digest", "n_rows", "first_id")
        .join(components_df.toDF("member", "component"), "member", "left")
        .join(
            verified_df.groupBy("member").agg(F.expr("sum(n_links) AS n_links")),
            "member",
            "left",
        )
        .withColumn("component", F.coalesce("component", "member"))
    )
    min_ids_df = saved(
        linked_df.groupBy("component").agg(F.expr("min(first_id) AS least_id"))
    )
    return vectors_df.join(
        linked_df.join(min_ids_df, "component"), "digest", "left"
    ).selectExpr(
        "vec_id",
        "nvl(n_rows - 1, 0) + nvl(n_links, 0) AS n_links",
        "nvl(least_id, vec_id) AS component_id",
        "nvl(least_id, vec_id) <=> vec_id AS kept",
    )


def _find_cell_collisions(
    members_df: DataFrame, width: int, lattice: LatticeHash
) -> DataFrame:
    scoped_df = members_df.selectExpr(
        "member", "xxhash64(scope) AS scope_hash", "vector"
    )
    with saved_briefly(
        scoped_df.mapInArrow(partial(_hash_to_cells, lattice, width), _CELL_SCHEMA)
    ) as cells_df:
        keys_df = cells_df.selectExpr(
            "*",
            "size(own) AS n_own",
            "posexplode(concat(own, nearby)) AS (place, cell)",
        )
        role_exprs = "true AS probes", "place < n_own AS posts"
        return tiles.find_collisions(
            keys_df.selectExpr("member", "cell ^ scope_hash AS key", *role_exprs)
        )


def _find_dense_centres(
    candidates_df: DataFrame, collisions_df: DataFrame, size_threshold: int
) -> DataFrame:
    """Return the centroid of each family's largest cell, if its size exceeds ``size_threshold``."""
    postings_df = collisions_df.filter("posts")
    largest_cells_df = saved(
        postings_df.groupBy("key", F.col("hub").alias("member"))
        .agg(F.expr("count(*) AS n_members"))
        .filter(F.col("n_members") > size_threshold)
        .join(candidates_df.select("member", "family"), "member")
        .groupBy("family")
        .agg(F.expr("max_by(key, struct(n_members, key)) AS key"))
    )
    return saved(
        candidates_df.join(
            postings_df.join(largest_cells_df.select("key"), "key"), "member"
        )
        .selectExpr("*", "greatest(array_max(vector), -array_min(vector)) AS scale")
        .selectExpr("family", "scope", "scale", "posexplode(vector) AS (axis, part)")
        .groupBy("family", "scope", "axis")
        .agg(F.expr("avg(part / scale) AS part"))
        .groupBy("family", "scope")
        .agg(F.expr("sort_array(collect_list(struct(axis, part))).part AS centre"))
        .withColumn("core", F.monotonically_increasing_id())
    )


def _find_cores(
    candidates_df: DataFrame, centroids_df: DataFrame, width: int, threshold: float
) -> DataFrame:
    """Return core members with their in-core link counts and the minimum member as ``root``."""
    min_cosine = math.cos(math.acos(threshold) / 2) + _CORE_MARGIN

    def is_in_core(vectors: pa.Array, centroids: pa.Array) -> pa.Array:
        cosines = (
            _normalize_vectors(vectors, width) * _normalize_vectors(centroids, width)
        ).sum(axis=1)
        return pa.array(cosines >= min_cosine)

    core_members_df = saved(
        candidates_df.join(centroids_df, ["family", "scope"])
        .filter(F.arrow_udf(is_in_core, "boolean")("vector", "centre"))
        .select("core", "member", "n_rows")
    )
    totals_df = core_members_df.groupBy("core").agg(
        F.expr("sum(n_rows) AS n"), F.expr("min(member) AS root")
    )
    return core_members_df.join(saved(totals_df), "core").selectExpr(
        "member", "n - n_rows AS n_links", "root"
    )


def _assign_tiles(
    candidates_df: DataFrame,
    cores_df: DataFrame,
    collisions_df: DataFrame,
    block_vectors: int,
) -> DataFrame:
    """Assign each member to its own block's tile and to one tile per block with candidates."""
    parties_df = candidates_df.join(cores_df, "member", "left").selectExpr(
        "member", "family", "nvl(root, member) AS party"
    )
    indexed_df = with_row_index(
        saved(parties_df), ["family", "party", "member"], "number"
    )
    blocks_df = indexed_df.selectExpr(
        "member", "party", f"number DIV {block_vectors} AS block"
    )
    cross_block_df = blocks_df.join(
        tiles.find_candidate_block_pairs(collisions_df.join(blocks_df, "member")),
        ["block", "party"],
    )
    assignments_df = cross_block_df.unionByName(
        blocks_df.withColumn("other_block", F.col("block"))
    )
    return (
        candidates_df.select("member", "family", "scope", "n_rows", "vector")
        .join(assignments_df, "member")
        .withColumn("tile", F.expr("sort_array(array(block, other_block))"))
    )


def _normalize_vectors(vectors: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    matrix = arrays.to_matrix(vectors, width)
    matrix /= np.abs(matrix).max(axis=1, keepdims=True)
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def _hash_to_cells(
    lattice: LatticeHash, width: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start in range(0, len(batch), _HASH_BATCH_SIZE):
            chunk = batch.slice(start, _HASH_BATCH_SIZE)
            own_cells, neighbour_cells = map(
                arrays.listed_rows,
                lattice.cells(_normalize_vectors(chunk["vector"], width)),
            )
            members = chunk.drop_columns("vector")
            yield members.append_column("own", own_cells).append_column(
                "nearby", neighbour_cells
            )


def _verify_candidates(tile: pa.Table, width: int, threshold: float) -> pa.Table:
    """Return each linked member's link count and connected component root within the tile."""
    members, blocks, families, parties = (
        tile[name].to_numpy() for name in ("member", "block", "family", "party")
    )
    scopes = tile["scope"].combine_chunks().dictionary_encode().indices.to_numpy()
    unit_vectors = _normalize_vectors(tile["vector"], width)
    is_candidate = (
        (blocks[:, None] == tile["other_block"].to_numpy())
        & (families[:, None] == families)
        & (scopes[:, None] == scopes)
        & (parties[:, None] != parties)
    )
    left, right = np.nonzero(
        np.triu(is_candidate & (unit_vectors @ unit_vectors.T >= threshold), 1)
    )
    n_rows = tile["n_rows"].to_numpy()
    n_links = np.zeros(len(tile), np.int64)
    np.add.at(n_links, left, n_rows[right])
    np.add.at(n_links, right, n_rows[left])
    roots = members[min_component_labels(len(tile), left, right)]
    return pa.table({"member": members, "n_links": n_links, "root": roots}).filter(
        n_links > 0
    )

import random
from collections import Counter, defaultdict
from fractions import Fraction
from itertools import combinations

import pytest

from millrace import storage
from millrace.llm.jaccard import JaccardJoin
from millrace.llm.queries import similar_documents
from tests.llm.support import (
    LONG_TEXT,
    EDGE_CASE_DOCUMENTS,
    documents,
    reference_component_labels,
    random_text,
    read_stored_rows,
)
from tests.support import row_multiset, collect_rows


def shingles(text, width):
    words = (text or "").encode().lower().split()
    starts = range(max(len(words) - width + 1, bool(words)))
    return frozenset(tuple(words[start : start + width]) for start in starts)


def brute_force_similar_pairs(shingle_sets, threshold):
    """Compare all sets and return the ID pairs whose Jaccard similarity meets the threshold."""
    numerator, denominator = Fraction(str(threshold)).as_integer_ratio()
    pairs = set()
    for (a, set_a), (b, set_b) in combinations(sorted(shingle_sets.items()), 2):
        if set_a and denominator * min(len(set_a), len(set_b)) >= numerator * max(
            len(set_a), len(set_b)
        ):
            n_shared = len(set_a & set_b)
            if denominator * n_shared >= numerator * (
                len(set_a) + len(set_b) - n_shared
            ):
                pairs.add((a, b))
    return pairs


def make_near_duplicate_chains(rng):
    """Generate near-duplicate chains that straddle any threshold, some sharing a passage."""
    shared_passage, texts = random_text(rng, 60), []
    for n_words in [1, 3, 6, 9, 14, 20, 30, 45, 70, 100, 160, 250, 700]:
        words = f"{random_text(rng, n_words)} {shared_passage * (n_words % 2)}".split()
        for _ in range(14):
            texts.append(rng.choice([" ", "\n", " \t"]).join(words))
            position = rng.choice([0, len(words), rng.randrange(len(words) + 1)])
            new_words = (
                random_text(rng, rng.randrange(2 + n_words // 20)).upper().split()
            )
            words[position : position + rng.randrange(2 + n_words // 20)] = new_words
    rng.shuffle(texts)
    return texts


def apply_random_edits(rng, text, n_edits):
    words = text.split()
    for position in rng.sample(range(len(words)), n_edits):
        words[position] = random_text(rng, 1)
    return " ".join(words)


@pytest.mark.parametrize("width, threshold, block_sets", [(5, 0.8, 512), (2, 0.6, 4)])
def test_join_matches_brute_force(spark, width, threshold, block_sets):
    rows = list(enumerate(make_near_duplicate_chains(random.Random(width))))
    shingle_sets = {doc_id: shingles(text, width) for doc_id, text in rows}
    pairs = brute_force_similar_pairs(shingle_sets, threshold)
    component_ids = reference_component_labels(pairs)
    duplicate_groups = defaultdict(list)
    for doc_id, doc_shingles in shingle_sets.items():
        duplicate_groups[doc_shingles or doc_id].append(doc_id)
    canonical_ids = {
        doc_id: ids[0] for ids in duplicate_groups.values() for doc_id in ids
    }

    join = JaccardJoin(
        documents(spark, rows), width, threshold, block_sets, 1000 * block_sets
    )

    assert sorted(collect_rows(join.components())) == [
        (
            doc_id,
            len(doc_shingles),
            component_ids.get(doc_id, doc_id),
            canonical_ids[doc_id],
        )
        for doc_id, doc_shingles in shingle_sets.items()
    ]
    assert sorted(collect_rows(join.pairs())) == [
        (
            a,
            b,
            pytest.approx(
                len(shingle_sets[a] & shingle_sets[b])
                / len(shingle_sets[a] | shingle_sets[b])
            ),
        )
        for a, b in sorted(pairs)
        if (canonical_ids[a], canonical_ids[b]) == (a, b)
    ]


def test_near_duplicates_below_threshold_are_not_compared_with_every_block(
    spark, monkeypatch
):
    rng = random.Random(3)
    text = random_text(rng, 150)
    texts = [
        apply_random_edits(rng, text, rng.choice([1, 1, 4, 5, 6])) for _ in range(800)
    ]
    rows = list(enumerate([*texts, " ".join(text.split()[:125])]))
    component_ids = reference_component_labels(
        brute_force_similar_pairs({n: shingles(text, 5) for n, text in rows}, 0.8)
    )
    original_verified = JaccardJoin._verified
    candidate_counts = []

    def spy_verified(join, in_tiles, spanning):
        candidate_counts.append(in_tiles.count())
        return original_verified(join, in_tiles, spanning)

    monkeypatch.setattr(JaccardJoin, "_verified", spy_verified)

    result = JaccardJoin(documents(spark, rows), block_sets=16).components()

    expected = [(doc_id, component_ids.get(doc_id, doc_id)) for doc_id, _ in rows]
    assert sorted(collect_rows(result.select("doc_id", "component_id"))) == expected
    # The near-duplicates span 50 blocks.
    assert sum(candidate_counts) < 10 * len(rows)


def test_resolved_duplicates_in_large_cluster_are_not_indexed_under_every_key(
    spark, monkeypatch
):
    rng = random.Random(5)
    text = random_text(rng, 200)
    variants = [apply_random_edits(rng, text, 7) for _ in range(40)]
    rows = list(enumerate(f"{variant} {n}" for variant in variants for n in range(5)))
    component_ids = reference_component_labels(
        brute_force_similar_pairs({n: shingles(text, 5) for n, text in rows}, 0.8)
    )
    # The variants share segments, but their similarity is below the threshold.
    assert len(set(component_ids.values())) == len(variants)
    join = JaccardJoin(documents(spark, rows), block_sets=16)
    original_stored_at = storage._stored_at
    stored_row_counts = []

    def spy_stored_at(location, df):
        stored_df = original_stored_at(location, df)
        stored_row_counts.append(stored_df.count())
        return stored_df

    monkeypatch.setattr(storage, "_stored_at", spy_stored_at)

    result = join.components()

    expected = [(doc_id, component_ids.get(doc_id, doc_id)) for doc_id, _ in rows]
    assert sorted(collect_rows(result.select("doc_id", "component_id"))) == expected
    assert max(stored_row_counts) < 10 * len(rows)


@pytest.mark.parametrize("width, threshold", [(1, 0.8), (3, 0.5)])
def test_finds_all_pairs_in_large_cluster_near_threshold(spark, width, threshold):
    rng = random.Random(width)
    words = random_text(rng, 48).split()
    truncated_texts = [
        " ".join(words[rng.randrange(6) : rng.randrange(34, 49)]) for _ in range(250)
    ]
    rows = list(
        enumerate(
            apply_random_edits(rng, text, rng.randrange(1, 9))
            for text in truncated_texts
        )
    )
    pairs = brute_force_similar_pairs(
        {doc_id: shingles(text, width) for doc_id, text in rows}, threshold
    )
    component_ids = reference_component_labels(pairs)

    join = JaccardJoin(documents(spark, rows), width, threshold, 8, 2000)

    assert sorted(collect_rows(join.pairs().select("class_id", "other_id"))) == sorted(
        pairs
    )
    assert sorted(collect_rows(join.components().select("doc_id", "component_id"))) == [
        (doc_id, component_ids.get(doc_id, doc_id)) for doc_id, _ in rows
    ]


def test_large_cluster_resolved_by_adjacent_blocks_forms_one_component(spark):
    text = random_text(random.Random(4), 200)
    rows = [(doc_id, f"{text} {doc_id}") for doc_id in range(40)]

    result = JaccardJoin(documents(spark, rows), block_sets=4).components()

    assert row_multiset(result.select("component_id")) == Counter({(0,): len(rows)})


def test_deduplication_keeps_one_row_per_component_and_all_empty_documents(spark):
    duplicates = [
        (9010, LONG_TEXT + " more"),
        (9011, "A row  that comes TWICE"),
        (9002, ""),
    ]
    docs_df = documents(
        spark, EDGE_CASE_DOCUMENTS + duplicates + [(9012, "a text without an id")]
    )

    deduplicated_df = JaccardJoin(docs_df).survivors()

    expected = Counter(
        EDGE_CASE_DOCUMENTS + [(9002, ""), (9012, "a text without an id")]
    )
    expected -= Counter(
        [(9005, "a row that comes twice"), (None, "a text without an id")]
    )
    assert deduplicated_df.columns == docs_df.columns
    assert row_multiset(deduplicated_df.select("doc_id", "text")) == expected


def test_corpus_components_match_brute_force(spark, corpus):
    rows = read_stored_rows(corpus, "documents", "doc_id", "text")
    shingle_sets = {doc_id: shingles(text, 4) for doc_id, text in sorted(rows)}
    component_ids = reference_component_labels(
        brute_force_similar_pairs(shingle_sets, 0.85)
    )

    result = similar_documents(spark, corpus).select(
        "doc_id", "n_shingles", "component_id"
    )

    expected = [
        (doc_id, len(doc_shingles), component_ids.get(doc_id, doc_id))
        for doc_id, doc_shingles in shingle_sets.items()
    ]
    assert sorted(collect_rows(result)) == expected

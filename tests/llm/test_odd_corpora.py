"""Test all queries and the pipeline on nulls, duplicates, conflicting columns and empty tables."""

from collections import Counter
from concurrent.futures import ThreadPoolExecutor

import pytest

import corpus_pipeline
from millrace.llm import queries
from tests.llm.support import read_stored_rows
from tests.support import collect_rows

PER_DOCUMENT_QUERIES = [
    queries.shard_manifest,
    queries.mixing_rates,
    queries.personal_data_report,
    queries.toxicity_scores,
    queries.license_report,
    queries.similar_documents,
    queries.quality_scores,
]
ALL_QUERIES = [
    corpus_pipeline.run,
    *PER_DOCUMENT_QUERIES,
    queries.embedding_duplicates,
    queries.nearest_embeddings,
    queries.packing_manifest,
]


@pytest.fixture(scope="module")
def results(spark, odd_corpus, empty_corpus):
    """Yield a future per query and corpus, run concurrently as each leaves most cores idle."""

    def run_query(query, corpus):
        return collect_rows(query(spark, corpus))

    corpora = {"odd": odd_corpus, "empty": empty_corpus}
    with ThreadPoolExecutor(6) as pool:
        yield {
            (query, name): pool.submit(run_query, query, corpus)
            for query in ALL_QUERIES
            for name, corpus in corpora.items()
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("query", ALL_QUERIES)
def test_empty_corpus_returns_no_rows(results, query):
    assert results[query, "empty"].result() == []


@pytest.mark.parametrize("query", PER_DOCUMENT_QUERIES)
def test_returns_one_row_per_edge_case_document(results, odd_corpus, query):
    ids = Counter(row[:1] for row in results[query, "odd"].result())

    assert ids == Counter(read_stored_rows(odd_corpus, "documents", "doc_id"))


@pytest.mark.parametrize("query", [queries.toxicity_scores, queries.quality_scores])
def test_edge_case_documents_get_valid_scores(results, query):
    assert all(0 <= score <= 1 for _, _, score, _ in results[query, "odd"].result())


@pytest.mark.parametrize("query", [queries.packing_manifest, corpus_pipeline.run])
def test_edge_case_documents_are_packed_without_gaps(results, query):
    sequence_lengths = Counter()
    pieces = sorted(results[query, "odd"].result(), key=lambda piece: piece[-1])
    for _, _, length, _, _, sequence_id, offset in pieces:
        assert offset == sequence_lengths[sequence_id]
        sequence_lengths[sequence_id] += length
    assert 0 < max(sequence_lengths.values()) <= 2048


def test_deduplication_and_search_match_only_valid_vectors(results):
    linked = [
        row for row in results[queries.embedding_duplicates, "odd"].result() if row[1]
    ]

    assert Counter(linked) == {(100, 2, 100, True): 2, (None, 2, 100, False): 1}
    assert results[queries.nearest_embeddings, "odd"].result() == [(100, 1, 1, 2.0)]

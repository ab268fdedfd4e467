from collections import Counter
from statistics import fmean

import pytest

from corpus_pipeline import MIX_BUDGET, STAGES
from millrace.llm.corpus import read_documents
from millrace.storage import saved
from tests.llm.support import reference_component_labels, read_stored_rows
from tests.llm.test_jaccard import brute_force_similar_pairs, shingles
from tests.llm.test_pii import plain_spans
from tests.support import collect_rows


@pytest.fixture(scope="module")
def outputs(spark, corpus):
    stage_outputs = {"raw": (docs := read_documents(spark, corpus))}
    for name, stage in STAGES:
        stage_outputs[name] = docs = saved(stage(spark, docs, corpus))
    return stage_outputs


def collect_texts(docs):
    return dict(collect_rows(docs.select("doc_id", "text")))


def test_intermediate_stages_preserve_document_schema(outputs):
    assert all(outputs[name].dtypes == outputs["raw"].dtypes for name, _ in STAGES[:-1])


def test_drops_toxic_documents_and_keeps_clean_ones(outputs, corpus):
    retained = collect_texts(outputs["toxicity"])
    labels = read_stored_rows(corpus, "labels", "doc_id", "toxic")

    assert fmean(doc_id in retained for doc_id, toxic in labels if toxic) <= 0.1
    assert fmean(doc_id in retained for doc_id, toxic in labels if not toxic) >= 0.98


def test_deduplication_keeps_min_id_per_component(outputs):
    shingle_sets = {
        doc_id: shingles(text, 5)
        for doc_id, text in collect_texts(outputs["toxicity"]).items()
    }
    components = reference_component_labels(
        brute_force_similar_pairs(shingle_sets, 0.8)
    )

    assert set(collect_texts(outputs["near_duplicates"])) == {
        components.get(key, key) for key in shingle_sets
    }


def test_redacts_all_formatted_pii(outputs):
    before = collect_texts(outputs["near_duplicates"])
    after = collect_texts(outputs["personal_data"])

    assert after.keys() == before.keys()
    assert any(map(plain_spans, before.values())) and not any(
        map(plain_spans, after.values())
    )
    assert outputs["personal_data"].filter("n_chars != length(text)").isEmpty()


def test_mix_matches_token_budget_and_is_fully_packed(outputs):
    before = collect_texts(outputs["personal_data"])
    mixed = collect_texts(outputs["mixing"])
    n_before, n_mixed = (
        sum(len(text.split()) for text in texts.values()) for texts in (before, mixed)
    )

    assert mixed.items() <= before.items()
    assert n_mixed == pytest.approx(MIX_BUDGET * n_before, rel=0.2)
    first_pieces = collect_rows(outputs["packing"].filter("start = 0").select("doc_id"))
    assert Counter(doc_id for (doc_id,) in first_pieces) == Counter(list(mixed))

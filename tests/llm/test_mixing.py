import random
from collections import Counter

import numpy as np
import pytest

from millrace.frames import create_local_df
from millrace.llm.mixing import DomainClassifier, Mixture
from tests.llm.support import (
    EDGE_CASE_DOCUMENTS,
    documents,
    executed_plan,
    random_text,
    make_vocabulary,
)
from tests.support import row_multiset, collect_rows

WORDS = {
    "north": make_vocabulary(1, 60, "abcdef"),
    "south": make_vocabulary(2, 60, "uvwxyz"),
}
WORDS["both"] = WORDS["north"] + WORDS["south"]
KINDS = ["north"] * 300 + ["south"] * 100 + ["both"] * 40
LABEL_SCHEMA = "doc_id bigint, label string"


@pytest.fixture(scope="module")
def docs(spark):
    rng = random.Random(3)
    texts = [random_text(rng, rng.randint(20, 80), WORDS[domain]) for domain in KINDS]
    return documents(spark, list(enumerate(texts)))


@pytest.fixture(scope="module")
def classifier(spark, docs):
    labels = create_local_df(spark, list(enumerate(KINDS))[::3], LABEL_SCHEMA)
    return DomainClassifier.fit(docs, labels, ["north", "south", "unseen"])


def reference_north_posteriors(texts):
    """Yield naive Bayes posteriors for "north", using the classifier's smoothing and damping."""
    counts = [
        Counter(
            " ".join(texts[n] for n in range(0, 400, 3) if KINDS[n] == domain).split()
        )
        for domain in ("north", "south")
    ]
    overall = counts[0] + counts[1]
    sizes = np.array([freqs.total() for freqs in counts])
    for words in map(str.split, texts):
        background = [[1000 * overall[word] / overall.total()] for word in words]
        smoothed = (
            np.array([[freqs[word] for freqs in counts] for word in words]) + background
        )
        odds = sizes * np.exp(12 * np.log(smoothed / (sizes + 1000)).mean(axis=0))
        yield odds[0] / odds.sum()


def test_posteriors_match_reference_naive_bayes(docs, classifier):
    memberships = classifier.memberships(docs)
    north_posteriors = dict(
        collect_rows(memberships.selectExpr("key.doc_id", "posteriors[0]"))
    )

    assert classifier.domains == ["north", "south"]
    assert all(north_posteriors[n] > 0.99 for n in range(300))
    assert all(north_posteriors[n] < 0.01 for n in range(300, 400))
    texts = [text for _, text in sorted(collect_rows(docs.select("doc_id", "text")))]
    assert north_posteriors == pytest.approx(
        dict(enumerate(reference_north_posteriors(texts)))
    )
    assert not any(
        node in executed_plan(memberships) for node in ("Python", "Arrow", "Pandas")
    )


def test_expected_token_counts_match_targets(docs, classifier):
    mixture = Mixture.fit(docs, classifier, {"north": 2, "south": 3}, budget=0.8)

    rates = mixture.rates.collect()
    token_budget = 0.8 * sum(
        len(text.split()) for (text,) in collect_rows(docs.select("text"))
    )
    for domain, share in (("north", 0.4), ("south", 0.6)):
        expected = sum(row.rate * row.tokens * row.posteriors[domain] for row in rates)
        assert expected == pytest.approx(share * token_budget, rel=1e-3)
    assert all(0 <= row.rate <= 4 for row in rates)

    sampled_df = mixture.resample(docs)
    assert sampled_df.columns == docs.columns
    assert row_multiset(sampled_df) == row_multiset(
        mixture.resample(docs.repartition(3))
    )
    sampled_tokens = sum(
        len(text.split()) for (text,) in collect_rows(sampled_df.select("text"))
    )
    assert sampled_tokens == pytest.approx(token_budget, rel=0.1)


def test_unreachable_target_is_capped_at_max_rate(docs, classifier):
    mixture = Mixture.fit(docs, classifier, {"south": 1}, max_rate=1.5, tolerance=1e-3)

    rates = dict(collect_rows(mixture.rates.select("key.doc_id", "rate")))
    assert {rates[n] for n in range(300, 400)} == {1.5}
    assert max(rates[n] for n in range(300)) < 0.01
    assert mixture.expected["south"] < mixture.wanted["south"]


def test_edge_case_documents_get_token_counts_and_rates(spark, classifier):
    mixture = Mixture.fit(
        documents(spark, EDGE_CASE_DOCUMENTS), classifier, {"north": 1, "south": 1}
    )

    rates = mixture.rates.collect()
    assert sum(row.n_rows for row in rates) == len(EDGE_CASE_DOCUMENTS)
    assert sorted(row.tokens for row in rates) == [0, 0, 0, 0, 4, 5, 5, 6, 120_000]
    for row in (row for row in rates if not row.tokens):
        assert row.posteriors["north"] == pytest.approx(classifier.priors[0])


def test_sampling_rate_is_uniform_without_labels(spark):
    df = documents(spark, EDGE_CASE_DOCUMENTS)
    untrained = DomainClassifier.fit(
        df, create_local_df(spark, [], LABEL_SCHEMA), ["north"]
    )

    assert row_multiset(
        Mixture.fit(df, untrained, {"north": 1}).resample(df)
    ) == row_multiset(df)

"""The abusive and spammy texts here are made up for the tests."""

import random
from statistics import fmean

import numpy as np
import pytest

from millrace.frames import create_local_df
from millrace.llm.boosting import CalibratedTrees, fit_isotonic
from millrace.llm.quality import QualityModel, statistics
from millrace.llm.queries import quality_scores, toxicity_scores
from millrace.llm.toxicity import ToxicityModel
from tests.llm.support import (
    LONG_TEXT,
    EDGE_CASE_DOCUMENTS,
    documents,
    random_text,
    read_stored_rows,
)
from tests.support import row_multiset, collect_rows

LABEL_SCHEMA = "doc_id bigint, label int"
TOXIC_TEXT = "you grobnak, you vile grobnak and snarfle"


def test_isotonic_calibration_matches_minimax_formula():
    rng = np.random.default_rng(0)
    scores = np.arange(30.0)
    labels = (rng.random(30) < scores / 30).astype(int)

    fitted = np.interp(scores, *fit_isotonic(scores, labels))

    expected = [
        max(
            min(labels[low : high + 1].mean() for high in range(i, 30))
            for low in range(i + 1)
        )
        for i in range(30)
    ]
    assert fitted == pytest.approx(expected)


def test_trees_learn_feature_interaction_with_calibrated_probabilities():
    rng = np.random.default_rng(1)
    features = rng.random((4000, 3))
    true_probs = np.where((features[:, 0] > 0.4) & (features[:, 1] < 0.6), 0.9, 0.1)
    labels = (rng.random(4000) < true_probs).astype(int)

    model = CalibratedTrees.fit(features[:3000], labels[:3000])

    assert np.abs(model.predict(features[3000:]) - true_probs[3000:]).mean() < 0.05


@pytest.fixture(scope="module")
def toxicity(spark):
    rng = random.Random(8)
    labels = [(n, int(n % 6 == 0)) for n in range(360)]
    rows = [
        (n, f"{random_text(rng, rng.randrange(400))} {TOXIC_TEXT * toxic}")
        for n, toxic in labels
    ]
    edge_case_labels = [(None, 1), (1, None), (2, 7), (9001, 0), (9005, 0), (9005, 0)]
    return ToxicityModel.fit(
        documents(spark, rows + EDGE_CASE_DOCUMENTS),
        create_local_df(spark, labels + edge_case_labels, LABEL_SCHEMA),
    )


def test_detects_toxicity_when_obfuscated_or_at_end_of_long_text(spark, toxicity):
    filler = random_text(random.Random(9), 50)
    toxic_texts = [
        f"{filler} {TOXIC_TEXT}",
        f"{filler} {TOXIC_TEXT.replace('o', '0')}",
        f"{LONG_TEXT} {TOXIC_TEXT}",
    ]
    clean_df = documents(spark, [(3, filler), *EDGE_CASE_DOCUMENTS])

    filtered_df = toxicity.without_toxic(
        clean_df.union(documents(spark, list(enumerate(toxic_texts))))
    )

    assert row_multiset(filtered_df) == row_multiset(clean_df)


def test_toxicity_score_is_near_zero_without_labels(spark):
    edge_case_df = documents(spark, EDGE_CASE_DOCUMENTS)
    model = ToxicityModel.fit(edge_case_df, create_local_df(spark, [], LABEL_SCHEMA))

    assert all(
        0 <= score < 0.01
        for (score,) in collect_rows(edge_case_df.select(model.score()))
    )


@pytest.fixture(scope="module")
def described(spark):
    rng = random.Random(10)
    spam_words = ["BUY", "NOW!!!", "$$$", "100%", "click"]
    texts = [
        random_text(rng, 40 + n) if n % 2 else random_text(rng, 9 + n, spam_words)
        for n in range(120)
    ]
    rows = [*enumerate(texts), *EDGE_CASE_DOCUMENTS]
    return documents(spark, rows).withColumn("statistics", statistics())


def test_quality_score_matches_regularized_discriminant_analysis(spark, described):
    labels = [(n, n % 2) for n in range(80)] + [(None, 1), (81, None), (1, 0)]
    model = QualityModel.fit(
        described, create_local_df(spark, labels, LABEL_SCHEMA), 0.3, 0.4
    )

    result = described.select(
        "doc_id", "statistics", model.score().alias("score")
    ).collect()

    features = np.array([row.statistics for row in result])
    train_features, log_densities = features[:80], []
    covariances = [np.cov(train_features[label::2].T, bias=True) for label in (0, 1)]
    for label, class_cov in enumerate(covariances):
        blended_cov = 0.7 * class_cov + 0.3 * sum(covariances) / 2
        shrunk_cov = 0.6 * blended_cov + 0.4 * np.diag(
            np.maximum(train_features.var(axis=0), 1e-3)
        )
        centered = features - train_features[label::2].mean(axis=0)
        sq_distances = np.einsum(
            "ij,jk,ik->i", centered, np.linalg.inv(shrunk_cov), centered
        )
        log_densities.append(-(sq_distances + np.linalg.slogdet(shrunk_cov)[1]) / 2)
    expected = np.exp(log_densities[1] - np.logaddexp(*log_densities))
    assert [row.score for row in result] == pytest.approx(
        expected, rel=1e-6, abs=1e-300
    )
    filtered_holdout_df = model.good_documents(
        described.filter("doc_id BETWEEN 80 AND 119")
    )
    assert sorted(collect_rows(filtered_holdout_df.select("doc_id"))) == [
        (n,) for n in range(81, 120, 2)
    ]


@pytest.mark.parametrize("labels, score", [([], 0.5), ([(1, 1), (3, 1)], 0.75)])
def test_quality_score_uses_smoothed_prior_when_class_is_missing(
    spark, described, labels, score
):
    model = QualityModel.fit(described, create_local_df(spark, labels, LABEL_SCHEMA))

    assert set(collect_rows(described.select(model.score()))) == {(score,)}


@pytest.mark.parametrize(
    "query, label", [(toxicity_scores, "toxic"), (quality_scores, "quality")]
)
def test_holdout_recall_meets_threshold_for_both_classes(
    spark, larger_corpus, query, label
):
    labels = dict(read_stored_rows(larger_corpus, "labels", "doc_id", label))

    result = query(spark, larger_corpus).collect()

    assert len(result) == len(read_stored_rows(larger_corpus, "documents", "doc_id"))
    for true_label in (0, 1):
        holdout_rows = [
            row
            for row in result
            if row.held_out and labels.get(row.doc_id) == true_label
        ]
        assert fmean(row.predicted == true_label for row in holdout_rows) >= 0.85

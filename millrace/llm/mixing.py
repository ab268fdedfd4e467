"""Resampling a corpus to target domain weights, with soft assignment of documents to domains.

A naive Bayes classifier, trained on labelled documents, gives every document a posterior over the
domains. Sampling document ``i`` at rate ``r[i]`` then yields ``sum(r[i] * tokens[i] * p[i, d])``
tokens of domain ``d`` in expectation. Projected gradient descent finds the rates, between 0 and a
maximum, that bring those totals closest to the targets in the least-squares sense.

Implemented entirely with DataFrame expressions. Tokens are whitespace-delimited.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millrace.llm.frames import (
    collection_literal,
    document_key,
    sample_labelled_documents,
)
from millrace.storage import saved

# Words are hashed into this many buckets, which bounds the size of the broadcast model.
_N_HASH_BUCKETS = 2**16
# Each domain's word counts are smoothed with this many words from the pooled distribution.
_SMOOTHING_WORDS = 1000
# Words are not independent, so a text's evidence is capped at this many words. Otherwise, length
# alone would saturate the posterior.
_EVIDENCE_WORDS = 12
_STEPS_PER_CHECKPOINT = 8


@dataclass(frozen=True)
class DomainClassifier:
    """Multinomial naive Bayes over hashed words. ``weights`` has a column per domain."""

    domains: Sequence[str]
    priors: Sequence[float]
    weights: DataFrame

    @classmethod
    def fit(
        cls,
        documents: DataFrame,
        labels: DataFrame,
        domains: Iterable[str],
        max_examples: int = 20_000,
    ) -> DomainClassifier:
        """Train on at most ``max_examples`` rows of ``labels`` (``doc_id``, ``label``).

        Labels outside ``domains`` are ignored, and domains with no labelled words are dropped.
        """
        domains = list(domains)
        domain_labels = labels.filter(F.col("label").isin(domains))
        examples = sample_labelled_documents(documents, domain_labels, max_examples)
        per_domain = [
            F.count_if(F.col("label") == d).alias(f"n{i}")
            for i, d in enumerate(domains)
        ]
        counts = saved(
            examples.select("label", F.explode(_words()).alias("word"))
            .filter("word != ''")
            .groupBy(_word_bucket().alias("bucket"))
            .agg(*per_domain, F.count("*").alias("n"))
        )
        totals = counts.agg(*(F.sum(f"n{i}") for i in range(len(domains)))).first()
        nonzero_totals = {i: total for i, total in enumerate(totals) if total}
        pooled_freq = F.col("n") / sum(nonzero_totals.values())
        weights = (
            F.log(
                (F.col(f"n{i}") / pooled_freq + _SMOOTHING_WORDS)
                / (total + _SMOOTHING_WORDS)
            )
            for i, total in nonzero_totals.items()
        )
        return cls(
            [domains[i] for i in nonzero_totals],
            [total / sum(nonzero_totals.values()) for total in nonzero_totals.values()],
            counts.select(
                "bucket", *(weight.alias(f"w{d}") for d, weight in enumerate(weights))
            ),
        )

    def memberships(self, documents: DataFrame) -> DataFrame:
        """Return ``key``, ``n_rows``, ``tokens`` and ``posteriors`` for each distinct document."""
        domain_ids = range(len(self.domains))
        words = (
            documents.select(document_key().alias("key"), "text")
            .select("key.*", "text")
            .select(
                "doc_id", "text_hash", F.posexplode(_words()).alias("position", "word")
            )
            .withColumn("bucket", F.when(F.col("word") != "", _word_bucket()))
        )
        sums = (
            words.join(F.broadcast(self.weights), "bucket", "left")
            .groupBy("doc_id", "text_hash")
            .agg(
                F.expr("count_if(position = 0) AS n_rows"),
                F.count("bucket").alias("n_words"),
                *(F.expr(f"coalesce(sum(w{d}), 0) AS w{d}") for d in domain_ids),
            )
        )
        tokens = F.expr("n_words DIV n_rows")
        damping = F.least(tokens, F.lit(_EVIDENCE_WORDS)) / F.expr(
            "greatest(n_words, 1)"
        )
        odds = [
            F.exp(math.log(self.priors[d]) + F.col(f"w{d}") * damping)
            for d in domain_ids
        ]
        return sums.select(
            F.struct("doc_id", "text_hash").alias("key"),
            "n_rows",
            tokens.alias("tokens"),
            F.array(*odds).cast("array<double>").alias("odds"),
            sum(odds, F.lit(0.0)).alias("total"),
        ).selectExpr(
            "key", "n_rows", "tokens", "transform(odds, x -> x / total) AS posteriors"
        )


@dataclass(frozen=True)
class Mixture:
    """Fitted sampling rates, with target (``wanted``) and ``expected`` token counts per domain."""

    rates: DataFrame
    wanted: Mapping[str, float]
    expected: Mapping[str, float]

    @classmethod
    def fit(
        cls,
        documents: DataFrame,
        classifier: DomainClassifier,
        targets: Mapping[str, float],
        *,
        budget: float = 1.0,
        max_rate: float = 4.0,
        tolerance: float = 1e-4,
        max_steps: int = 100,
    ) -> Mixture:
        """Fit rates that allocate ``budget`` times the corpus tokens in proportion to ``targets``.

        Domains unknown to the classifier are ignored, and if none remain every document gets
        the same rate. If ``max_rate`` makes a target infeasible, the closest feasible totals
        are fitted. Gradient descent stops once a step changes no total by more than
        ``tolerance`` times the token budget.

        A null or empty text has no tokens, and its posteriors equal the priors. Duplicate rows
        are all counted and share one rate. Ids may be null. Other columns are ignored.
        """
        if (
            budget <= 0
            or max_rate <= 0
            or any(weight < 0 for weight in targets.values())
        ):
            raise ValueError(
                "the budget and highest rate must be positive, and no target negative"
            )
        domains = classifier.domains
        rates = saved(classifier.memberships(documents).withColumn("rate", F.lit(1.0)))
        available = _expected_tokens(rates, len(domains))
        weights = [targets.get(domain, 0.0) for domain in domains]
        weights = weights if any(weights) else available
        token_budget = budget * sum(available)
        target_tokens = [
            token_budget * weight / (sum(weights) or 1) for weight in weights
        ]

        initial_rate = float(min(budget, max_rate))
        rates = rates.withColumn("rate", F.lit(initial_rate))
        expected = [initial_rate * total for total in available]
        for step in range(1, max_steps + 1 if token_budget else 0):
            # Weighting each squared error by its domain's tokens, and each rate by its document's,
            # makes the gradient 1-Lipschitz, so a step size of 1 guarantees descent.
            residuals = [
                (t - e) / a
                for t, e, a in zip(target_tokens, expected, available, strict=True)
            ]
            rates = rates.withColumn(
                "rate", _projected_gradient_step(residuals, max_rate)
            )
            rates = rates if step % _STEPS_PER_CHECKPOINT else saved(rates)
            previous, expected = expected, _expected_tokens(rates, len(domains))
            if (
                max(abs(p - e) for p, e in zip(previous, expected, strict=True))
                <= tolerance * token_budget
            ):
                break

        posterior_map = F.map_from_arrays(
            collection_literal(domains, "array<string>"), "posteriors"
        )
        totals = (
            dict(zip(domains, values, strict=True))
            for values in (target_tokens, expected)
        )
        return cls(rates.withColumn("posteriors", posterior_map), *totals)

    def draws(self, seed: int = 0) -> DataFrame:
        """Add ``copies`` to the rates by stochastic rounding, deterministic for a given seed."""
        uniform = F.shiftrightunsigned(F.xxhash64(F.lit(seed), "key"), 11) / 2.0**53
        return self.rates.withColumn(
            "copies", F.floor(F.col("rate") + uniform).cast("int")
        )

    def resample(self, documents: DataFrame, seed: int = 0) -> DataFrame:
        """Repeat each row of the fitted documents by its sampled count, keeping all columns."""
        rows = documents.select(document_key().alias("key"), F.struct("*").alias("row"))
        sampled = rows.join(
            self.draws(seed).filter("copies > 0").select("key", "copies"), "key"
        )
        return sampled.select(F.inline(F.array_repeat("row", F.col("copies"))))


def _words() -> Column:
    """Split ``text`` on whitespace into at least one element; elements may be empty."""
    return F.split(F.coalesce("text", F.lit("")), r"\s+")


def _word_bucket() -> Column:
    return F.pmod(F.hash("word"), F.lit(_N_HASH_BUCKETS))


def _expected_tokens(rates: DataFrame, n_domains: int) -> list[float]:
    totals = [
        f"nvl(sum(rate * n_rows * tokens * posteriors[{d}]), 0)"
        for d in range(n_domains)
    ]
    return list(rates.selectExpr(*totals).first()) if totals else []


def _projected_gradient_step(residuals: Sequence[float], max_rate: float) -> Column:
    """Return the rate after one gradient step, clipped to ``[0, max_rate]``."""
    # An array literal keeps the residuals out of the generated code, so later steps can reuse it.
    deltas = F.zip_with(
        "posteriors", collection_literal(residuals, "array<double>"), lambda p, r: p * r
    )
    updated_rate = F.aggregate(deltas, F.col("rate"), lambda acc, delta: acc + delta)
    return F.least(F.greatest(updated_rate, F.lit(0.0)), F.lit(float(max_rate)))

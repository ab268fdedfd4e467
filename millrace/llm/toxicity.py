"""Toxicity scoring with gradient-boosted trees over a few dense document-level features.

The features measure lexicon match density, proximity of matches to second-person pronouns,
capitalization, punctuation and word obfuscation. Isotonic calibration converts the trees' margin
to a probability.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millrace.llm import arrays
from millrace.llm.boosting import CalibratedTrees
from millrace.llm.frames import sample_labelled_documents
from millrace.llm.lexicon import (
    SEED_WORDS,
    STRENGTH_THRESHOLDS,
    Lexicon,
    deobfuscate_words,
)
from millrace.llm.words import (
    CAPITALS,
    LETTERS,
    HashIndex,
    TextBytes,
    Words,
    extract_words,
)
from millrace.storage import saved_briefly

# Second-person pronouns of English, German, French and Spanish.
SECOND_PERSON_WORDS = """
    you your yours yourself u ur
    du dich dir dein deine euch
    tu toi ton tes vous votre
    tú tus usted ustedes vosotros
"""

_PROXIMITY_WORDS = 4
_PASSAGE_WORDS = 200
_N_FEATURES = 2 * len(STRENGTH_THRESHOLDS) + 10


@dataclass(frozen=True)
class ToxicityModel:
    """Text-only toxicity classifier. Nulls are scored as empty, and texts are never truncated."""

    lexicon: Lexicon
    trees: CalibratedTrees

    @classmethod
    def fit(
        cls,
        documents_df: DataFrame,
        labels_df: DataFrame,
        *,
        max_examples: int = 40_000,
        max_terms: int = 100_000,
        seed_words: Sequence[str] = SEED_WORDS,
    ) -> ToxicityModel:
        """Train on up to ``max_examples`` rows of ``labels_df`` (``doc_id``, ``label``; 1 is toxic).

        Labels other than 0 and 1 are ignored. Texts are deduplicated and labelled toxic if any
        copy is. With a single class, all scores are close to that label; with no labels, to 0.
        """
        deduplicated_df = (
            sample_labelled_documents(
                documents_df, labels_df.filter("label IN (0, 1)"), max_examples
            )
            .groupBy("text")
            .agg(F.expr("int(max(label)) AS label"))
        )
        with saved_briefly(deduplicated_df) as examples_df:
            lexicon = Lexicon.fit(examples_df, seed_words, max_terms)
            features_df = examples_df.withColumn(
                "order", F.xxhash64("text")
            ).mapInArrow(
                partial(_featurize_batches, lexicon),
                "label int, order bigint, features array<double>",
            )
            table = features_df.orderBy("order").limit(max_examples).toArrow()
        features = arrays.to_matrix(table["features"], _N_FEATURES)
        return cls(lexicon, CalibratedTrees.fit(features, table["label"].to_numpy()))

    def score(self, text: Column | str = "text") -> Column:
        """Return the probability that each text is toxic."""

        def toxicity(texts: pa.Array) -> pa.Array:
            scores = np.zeros(len(texts))
            for chunk in arrays.iter_text_slices(texts):
                scores[chunk] = self.trees.predict(
                    _features(texts[chunk], self.lexicon)
                )
            return pa.array(scores)

        return F.arrow_udf(toxicity, "double")(text)

    def without_toxic(
        self, documents_df: DataFrame, threshold: float = 0.5
    ) -> DataFrame:
        """Keep rows scoring below ``threshold``, preserving all columns and duplicates."""
        return documents_df.filter(self.score() < threshold)


def _featurize_batches(
    lexicon: Lexicon, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in arrays.split_batches(batches):
        features = _features(batch["text"], lexicon, batch["label"].to_numpy())
        yield batch.drop_columns("text").append_column(
            "features", arrays.listed_rows(features)
        )


def _features(
    texts: pa.Array, lexicon: Lexicon, training_labels: np.ndarray | None = None
) -> np.ndarray:
    words, n_substitutions = deobfuscate_words(texts)
    strengths = lexicon.strengths(words, training_labels)
    lexicon_hits = [
        np.flatnonzero(strengths >= threshold) for threshold in STRENGTH_THRESHOLDS
    ]
    pronouns, _ = HashIndex(extract_words([SECOND_PERSON_WORDS]).hashes).find(
        words.hashes
    )
    targeted_hits = [
        hits[_count_nearby_words(hits, pronouns, _PROXIMITY_WORDS, words) > 0]
        for hits in lexicon_hits[::3]
    ]
    single_letters = np.flatnonzero(words.lengths == 1)
    word_counts = [
        np.diff(np.searchsorted(positions, words.bounds))
        for positions in (*lexicon_hits, *targeted_hits, pronouns, single_letters)
    ]
    # A long text dilutes a single abusive passage, so also include the maximum hits per passage.
    # These features come first because trees break ties between splits by feature order.
    max_passage_hits = [_max_hits_per_passage(hits, words) for hits in lexicon_hits]

    text_bytes = TextBytes.of(texts)
    is_letter, mask_positions = text_bytes.among(LETTERS), np.flatnonzero(
        text_bytes.among(b"*#%._")
    )
    n_masked = text_bytes.count_at(
        mask_positions[is_letter[mask_positions - 1] & is_letter[mask_positions + 1]]
    )
    byte_counts = [
        text_bytes.count(b"!?"),
        text_bytes.count(b".,;:"),
        n_masked,
        n_substitutions,
    ]
    rates = np.array([*word_counts, *byte_counts]) / np.maximum(words.counts, 1)
    uppercase_ratio = text_bytes.count(CAPITALS) / np.maximum(text_bytes.lengths, 1)
    return np.column_stack([*max_passage_hits, *rates, uppercase_ratio, words.counts])


def _max_hits_per_passage(hits: np.ndarray, words: Words) -> np.ndarray:
    """Return the maximum number of hits in a single passage of each text."""
    nearby_counts = _count_nearby_words(hits, hits, _PASSAGE_WORDS // 2, words)
    return arrays.row_maxima(nearby_counts, np.searchsorted(hits, words.bounds))


def _count_nearby_words(
    centres: np.ndarray, targets: np.ndarray, radius: int, words: Words
) -> np.ndarray:
    """Count the ``targets`` within ``radius`` words of each centre in the same text."""
    next_text = np.searchsorted(words.bounds, centres, "right")
    start = np.maximum(centres - radius, words.bounds[next_text - 1])
    stop = np.minimum(centres + radius + 1, words.bounds[next_text])
    return np.searchsorted(targets, stop) - np.searchsorted(targets, start)

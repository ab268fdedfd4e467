"""A lexicon of abusive words and stems, built from seed words and labelled examples."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millrace.llm import arrays
from millrace.llm.words import ALPHANUMERIC, LETTERS, HashIndex, TextBytes, Words

# Common English insults and swear words.
SEED_WORDS = """
    asshole bastard bitch bullshit clown cretin cunt dickhead disgusting dumb dumbass fuck fucking
    idiot idiots imbecile jerk loser losers moron morons pathetic prick scum scumbag shit slut
    stupid trash twat wanker worthless
""".split()

# Leetspeak characters used to evade filters, and the letters they replace.
_STAND_INS = b"013457@$!"
_STOOD_FOR = b"oieastasi"

# A term's strength is the smoothed fraction of its occurrences that are in toxic texts. Each
# distinct word in a text counts as one occurrence of that word and of its stems.
STRENGTH_THRESHOLDS = (0.5, 0.6, 0.75, 0.9, 0.97)
_SMOOTHING_COUNT = 2
_SEED_PSEUDOCOUNT = 1e9
# Clean texts are upweighted to at least this clean-to-toxic ratio, regardless of class balance.
_CLEAN_PER_TOXIC = 8
_STEM_BYTES = (4, 5, 6, 7)


def deobfuscate_words(texts: pa.Array) -> tuple[Words, np.ndarray]:
    """Return lowercased words with leetspeak decoded, and the substitution count per text."""
    lowered = TextBytes.of(pc.utf8_lower(texts))
    is_leet = lowered.among(_STAND_INS)
    is_letter = lowered.among(LETTERS)
    offsets = np.flatnonzero(is_leet)
    offsets = offsets[is_letter[offsets + 1 + is_leet[offsets + 1]]]
    data = np.frombuffer(lowered.data, np.uint8).copy()
    data[offsets] = np.frombuffer(bytes.maketrans(_STAND_INS, _STOOD_FOR), np.uint8)[
        data[offsets]
    ]
    return Words(
        TextBytes(data.tobytes(), lowered.bounds), ALPHANUMERIC
    ), lowered.count_at(offsets)


class Lexicon:
    """Hashed terms with their occurrence counts in toxic and clean examples."""

    def __init__(self, counts: dict[int, tuple[float, float]], clean_weight: float):
        self._index = HashIndex(np.array(list(counts), np.int64).view(np.uint64))
        self._toxic, self._clean = (
            np.array(list(counts.values()), float).reshape(-1, 2).T
        )
        self._clean_weight = clean_weight

    @classmethod
    def fit(
        cls, examples: DataFrame, seed_words: Sequence[str], max_terms: int
    ) -> Lexicon:
        """Count terms in the examples (``text``, ``label``); keep the ``max_terms`` strongest."""
        n_toxic, n_clean = examples.selectExpr(
            "count_if(label = 1)", "count_if(label = 0)"
        ).first()
        clean_weight = max(1.0, _CLEAN_PER_TOXIC * n_toxic / max(n_clean, 1))
        # Also keep terms that only reach the threshold in leave-one-out scoring of a clean example.
        strength = _term_strength(
            F.col("toxic"), F.expr("greatest(clean - 1, 0)"), clean_weight
        )
        top_terms = (
            examples.mapInArrow(_count_terms, "term bigint, toxic bigint, clean bigint")
            .groupBy("term")
            .agg(F.expr("sum(toxic) AS toxic"), F.expr("sum(clean) AS clean"))
            .filter(strength >= STRENGTH_THRESHOLDS[0])
            .orderBy(strength.desc(), "term")
            .limit(max_terms)
        )
        counts = {term: (toxic, clean) for term, toxic, clean in top_terms.collect()}
        seeds, _ = deobfuscate_words(pa.array(seed_words, pa.string()))
        seed_counts = dict.fromkeys(
            seeds.hashes.view(np.int64).tolist(), (_SEED_PSEUDOCOUNT, 0)
        )
        return cls(counts | seed_counts, clean_weight)

    def strengths(self, words: Words, labels: np.ndarray | None = None) -> np.ndarray:
        """Return the maximum term strength for each word.

        Pass ``labels`` for training examples to score them leave-one-out. Excluding an example's
        own counts prevents target leakage, so it is scored like an unseen text.
        """
        strengths = np.zeros(len(words.starts))
        is_first = None if labels is None else _first_occurrence_mask(words)
        for terms in _extract_terms(words):
            positions, term_ids = self._index.find(terms)
            toxic = self._toxic[term_ids]
            clean = self._clean[term_ids]
            if labels is not None:
                rows = np.searchsorted(words.bounds, positions, "right") - 1
                _, pair_ids = np.unique(
                    rows * len(self._toxic) + term_ids, return_inverse=True
                )
                held_out_counts = np.bincount(pair_ids, is_first[positions])[pair_ids]
                toxic = toxic - held_out_counts * labels[rows]
                clean = np.maximum(clean - held_out_counts * (1 - labels[rows]), 0)
            term_strengths = _term_strength(toxic, clean, self._clean_weight)
            strengths[positions] = np.maximum(strengths[positions], term_strengths)
        return strengths


def _term_strength[T](toxic: T, clean: T, clean_weight: float) -> T:
    return toxic / (toxic + clean * clean_weight + _SMOOTHING_COUNT)


def _extract_terms(words: Words) -> list[np.ndarray]:
    return [words.hashes, *map(words.stems, _STEM_BYTES)]


def _first_occurrence_mask(words: Words) -> np.ndarray:
    """Return a mask of the first occurrence of each word within its text."""
    keys = pa.array(words.hashes + arrays.row_indices(words.bounds).view(np.uint64))
    running_max = np.maximum.accumulate(keys.dictionary_encode().indices.to_numpy())
    return np.diff(running_max, prepend=-1) > 0


def _count_terms(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in arrays.split_batches(batches):
        words, _ = deobfuscate_words(batch["text"])
        is_first = _first_occurrence_mask(words)
        is_toxic = np.repeat(batch["label"].to_numpy() == 1, words.counts)[is_first]
        for terms in _extract_terms(words):
            encoded = pa.array(terms[is_first].view(np.int64)).dictionary_encode()
            toxic, clean = (
                np.bincount(
                    encoded.indices.to_numpy()[mask], minlength=len(encoded.dictionary)
                )
                for mask in (is_toxic, ~is_toxic)
            )
            yield pa.record_batch(
                {"term": encoded.dictionary, "toxic": toxic, "clean": clean}
            )

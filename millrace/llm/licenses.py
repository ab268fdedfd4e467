"""Licence notice detection using a positional index of each notice's rarest words.

One pass computes the document frequency of each licence word. Each notice is then indexed by its
anchors: the words with the highest inverse document frequency (IDF), with their positions. An
anchor found in a text gives a candidate start for the notice. The text's other licence words are
matched to the notice by their position relative to that start, and the key phrases are verified.
The rarest word of each key phrase is always indexed, so no candidate containing them is missed.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from millrace.frames import to_struct_type
from millrace.llm import arrays
from millrace.llm.license_notices import NOTICES, Notice
from millrace.llm.words import ALPHANUMERIC, HashIndex, TextBytes, Words, extract_words

_SCAN_SCHEMA = "n_words bigint, matches array<struct<word bigint, notice int, label string, score double>>"
# Maximum shift, in words, from the expected position. Allows for insertions and deletions.
_MAX_DRIFT = 3


class LicenseIndex:
    """An index of licence notices, with IDF word weights computed from a corpus.

    Words are runs of ASCII letters, digits and non-ASCII characters, with A to Z lowercased.
    A null text has no words, and long texts are never truncated. A scan depends only on the text,
    so duplicate rows get the same result. Duplicate rows all count towards the weights, which
    are uniform for an empty corpus.
    """

    def __init__(
        self,
        documents: DataFrame,
        notices: Sequence[Notice] = NOTICES,
        min_score: float = 0.7,
    ):
        vocabulary = np.unique(
            extract_words([notice.wording for notice in notices]).hashes
        )
        self._vocabulary = HashIndex(vocabulary)
        count_fn = partial(
            _count_document_frequencies, self._vocabulary, len(vocabulary)
        )
        partial_counts = documents.select("text").mapInArrow(
            count_fn, "word bigint, n bigint"
        )
        counts = np.zeros(len(vocabulary) + 1)
        for word_id, n_documents in partial_counts.groupBy("word").sum("n").collect():
            counts[word_id] = n_documents
        weights = np.log((counts[-1] + 2) / (counts[:-1] + 1))
        self._templates = [
            _Template(notice, self._vocabulary, weights) for notice in notices
        ]
        self._min_score = min_score

    def scan(self, text: Column | str = "text") -> Column:
        """Return a struct of ``n_words`` and ``matches``, in text order and including overlaps.

        Each match has ``word`` (the position of its first key phrase), the ``notice`` index, its
        ``label``, and ``score`` (the matched fraction of the notice's total weight).
        """
        scan_type = to_arrow_type(to_struct_type(_SCAN_SCHEMA))

        def license_scan(texts: pa.Array) -> pa.Array:
            chunks = (
                texts[text_slice] for text_slice in arrays.iter_text_slices(texts)
            )
            return pa.array(
                [scan for chunk in chunks for scan in self._scans(chunk)], scan_type
            )

        return F.arrow_udf(license_scan, _SCAN_SCHEMA)(text)

    def _scans(self, texts: pa.Array) -> Iterator[tuple[int, list[tuple]]]:
        words = Words(TextBytes.of(texts), ALPHANUMERIC)
        postings = _Postings(words, self._vocabulary)
        matches = [[] for _ in range(len(texts))]
        for notice_index, template in enumerate(self._templates):
            for row, position, score in template.matches(postings):
                if score >= self._min_score:
                    matches[row].append((position, notice_index, template.label, score))
        return zip(words.counts, map(sorted, matches), strict=True)


class _Postings:
    """Positional index of the licence words in a batch of texts."""

    def __init__(self, words: Words, vocabulary: HashIndex):
        self.bounds = words.bounds
        self._places, self._found = vocabulary.find(words.hashes)
        self._words = np.full(len(words.hashes) + 1, -1)
        self._words[self._places] = self._found

    def places_of(self, word_id: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the row index and in-text position of each occurrence of a word."""
        indices = self._places[self._found == word_id]
        rows = np.searchsorted(self.bounds, indices, "right") - 1
        return rows, indices - self.bounds[rows]

    def words_at(self, rows: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Return the word ids at each row's positions; -1 if out of vocabulary or out of bounds."""
        indices = self.bounds[rows, None] + positions
        in_bounds = (positions >= 0) & (indices < self.bounds[rows + 1, None])
        return self._words[np.where(in_bounds, indices, -1)]


class _Template:
    """A notice encoded as word ids, with the positions of its anchor words."""

    def __init__(self, notice: Notice, vocabulary: HashIndex, weights: np.ndarray):
        self.label = notice.label
        notice_hashes = extract_words([notice.wording]).hashes
        required_phrases = notice.key_phrases or [notice.wording]
        self._phrases = [
            _locate_phrase(phrase, notice_hashes) for phrase in required_phrases
        ]
        _, self._words = vocabulary.find(notice_hashes)
        self._weights = weights[self._words]
        self._anchors = [
            phrase.start + self._weights[phrase].argmax() for phrase in self._phrases
        ]

    def matches(self, postings: _Postings) -> Iterator[tuple[int, int, float]]:
        """Return (row, first key phrase position, score) for each match of all the key phrases."""
        rows, starts = self._starts(postings)
        if not len(rows):
            return iter(())
        offsets = np.arange(-_MAX_DRIFT, len(self._words) + _MAX_DRIFT)
        context = postings.words_at(rows, starts[:, None] + offsets)
        # Axes: (candidate, shift within the allowed drift, notice word).
        is_match = sliding_window_view(context, len(self._words), axis=1) == self._words
        first, *others = self._phrases
        is_verified = is_match[:, _MAX_DRIFT, first].all(axis=1)
        for phrase in others:
            is_verified &= is_match[:, :, phrase].all(axis=2).any(axis=1)
        scores = (
            1 - ~is_match[is_verified].any(axis=1) @ self._weights / self._weights.sum()
        )
        return zip(
            rows[is_verified], starts[is_verified] + first.start, scores, strict=True
        )

    def _starts(self, postings: _Postings) -> tuple[np.ndarray, np.ndarray]:
        """Find candidate starts by the first anchor, requiring the rest within ``_MAX_DRIFT``."""
        first, *others = self._anchors
        rows, positions = postings.places_of(self._words[first])
        starts = positions - first
        for anchor in others:
            anchor_rows, anchor_positions = postings.places_of(self._words[anchor])
            keys = (anchor_rows << 32) + anchor_positions - anchor
            expected = (rows << 32) + starts
            lower_bound = np.searchsorted(keys, expected - _MAX_DRIFT)
            has_anchor = (
                np.searchsorted(keys, expected + _MAX_DRIFT, "right") > lower_bound
            )
            rows = rows[has_anchor]
            starts = starts[has_anchor]
        return rows, starts


def _locate_phrase(phrase: str, notice_hashes: np.ndarray) -> slice:
    phrase_hashes = extract_words([phrase]).hashes
    for start in range(len(notice_hashes) if len(phrase_hashes) else 0):
        if np.array_equal(
            notice_hashes[start : start + len(phrase_hashes)], phrase_hashes
        ):
            return slice(start, start + len(phrase_hashes))
    raise ValueError(f"{phrase!r} has no words, or is no part of its notice")


def _count_document_frequencies(
    vocabulary: HashIndex, n_words: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield each licence word's document frequency, plus a final row with the document count."""
    counts = np.zeros(n_words + 1, np.int64)
    for batch in arrays.split_batches(batches):
        words = Words(TextBytes.of(batch["text"]), ALPHANUMERIC)
        indices, word_ids = vocabulary.find(words.hashes)
        unique_ids, _, _ = arrays.row_value_counts(
            word_ids, np.searchsorted(indices, words.bounds)
        )
        counts += np.bincount(unique_ids, minlength=len(counts))
        counts[-1] += len(batch)
    yield pa.record_batch({"word": np.arange(len(counts)), "n": counts})

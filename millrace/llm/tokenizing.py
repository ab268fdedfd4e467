"""Encode whole documents as token ids using a ``tokenizers`` tokenizer file."""

import json
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from millrace.llm.arrays import (
    lengths_to_bounds,
    pack_binary,
    concat_ranges,
    iter_text_slices,
    unpack_binary,
)

# The UTF-8 lead bytes of all whitespace characters.
_WHITESPACE_LEAD_BYTES = bytes(
    [*range(0x09, 0x0E), *range(0x1C, 0x21), 0xC2, 0xE1, 0xE2, 0xE3]
)
_WORDS_PER_CALL = 1000
# An encoder caches the first words it sees, which include all frequent ones, up to this size.
# Uncached words are encoded once per column.
_CACHE_BYTES = 16 * 1024 * 1024


class _Vocabulary(NamedTuple):
    """Distinct words, their concatenated token ids, and each word's offsets into those ids."""

    words: pa.Array
    ids: np.ndarray
    bounds: np.ndarray

    def within(self, max_bytes: int) -> "_Vocabulary":
        """Return the longest prefix of the vocabulary whose words fit in ``max_bytes``."""
        n = np.searchsorted(unpack_binary(self.words)[1], max_bytes, "right") - 1
        return _Vocabulary(
            self.words[:n], self.ids[: self.bounds[n]], self.bounds[: n + 1]
        )


class Encoder:
    """Tokenizes text columns, encoding each distinct word once when the tokenizer allows it.

    A byte-level tokenizer never merges across the space or newline before a word. Texts are split
    there, and each distinct word's token ids are reused for every occurrence. Other tokenizers
    fall back to encoding whole texts. Both paths produce the same ids.
    """

    def __init__(self, tokenizer_json: str, cache_bytes: int = _CACHE_BYTES):
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        config = json.loads(tokenizer_json)
        self._by_word = _preserves_word_boundaries(config)
        self._remembered_bytes = cache_bytes
        self._known = _Vocabulary(
            pa.array([], pa.binary()), np.zeros(0, "<u4"), lengths_to_bounds([])
        )
        if self._by_word:
            added_tokens = {
                token["content"].encode(): token["id"]
                for token in config["added_tokens"]
            }
            vocab = config["model"]["vocab"] | added_tokens
            self._token_bytes = np.zeros(max(vocab.values()) + 1, np.int64)
            self._token_bytes[list(vocab.values())] = [len(token) for token in vocab]
            self._starts_word = np.ones(256, bool)
            self._starts_word[
                [*_WHITESPACE_LEAD_BYTES, *(token[0] for token in added_tokens)]
            ] = False

    def encode(self, texts: pa.Array) -> Iterator[tuple[slice, np.ndarray, np.ndarray]]:
        """Yield the input slice, token ids and per-text offsets for each chunk of texts."""
        texts = texts.fill_null("")
        chunks = list(iter_text_slices(texts))
        if not self._by_word:
            yield from ((chunk, *self._encode_whole(texts[chunk])) for chunk in chunks)
        elif chunks:
            words, word_bounds = zip(
                *(self._split(texts[chunk]) for chunk in chunks), strict=True
            )
            # Dictionary codes follow first appearance, so cached words keep their codes.
            word_arrays = self._known.words, *words
            dict_array = (
                pa.chunked_array(word_arrays).dictionary_encode().combine_chunks()
            )
            _, ids, id_bounds = self._learn(dict_array.dictionary)
            id_counts = np.diff(id_bounds)
            codes = np.split(
                dict_array.indices.to_numpy(),
                np.cumsum([len(array) for array in word_arrays]),
            )[1:-1]
            for chunk, chunk_codes, bounds in zip(
                chunks, codes, word_bounds, strict=True
            ):
                counts = id_counts[chunk_codes]
                yield chunk, ids[
                    concat_ranges(id_bounds[chunk_codes], counts)
                ], lengths_to_bounds(counts)[bounds]

    def _split(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        data, bounds = unpack_binary(texts)
        is_boundary = np.zeros(len(data) + 1, bool)
        separators = np.flatnonzero((data[:-1] == ord(" ")) | (data[:-1] == ord("\n")))
        is_boundary[separators] = self._starts_word[data[separators + 1]]
        is_boundary[bounds[1:] - 1] = False
        is_boundary[bounds] = True
        split_offsets = np.flatnonzero(is_boundary)
        return pack_binary(data, split_offsets), np.searchsorted(split_offsets, bounds)

    def _learn(self, words: pa.Array) -> _Vocabulary:
        """Encode new words and cache as many as fit.

        ``words`` must be distinct and start with the already cached words.
        """
        cached = self._known
        ids, bounds = self._encode_words(words[len(cached.words) :])
        extended = _Vocabulary(
            words,
            np.append(cached.ids, ids),
            np.append(cached.bounds, len(cached.ids) + bounds[1:]),
        )
        self._known = extended.within(self._remembered_bytes)
        return extended

    def _encode_words(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        id_arrays = [np.zeros(0, "<u4")]
        for start in range(0, len(words), _WORDS_PER_CALL):
            batch = (
                words.slice(start, _WORDS_PER_CALL)
                .cast(pa.string())
                .to_numpy(False)
                .tolist()
            )
            id_arrays.append(self._ids(batch))
        ids = np.concatenate(id_arrays)
        return ids, np.searchsorted(
            lengths_to_bounds(self._token_bytes[ids]), unpack_binary(words)[1]
        )

    def _encode_whole(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        id_arrays = [self._ids(text) for text in texts.to_pylist()]
        return np.concatenate(id_arrays), lengths_to_bounds(
            np.array([len(ids) for ids in id_arrays])
        )

    def _ids(self, text: str | list[str]) -> np.ndarray:
        [encoding] = self._tokenizer.encode_batch_fast(
            [text], is_pretokenized=isinstance(text, list), add_special_tokens=False
        )
        return np.array(encoding.ids, "<u4")


def _preserves_word_boundaries(config: dict) -> bool:
    pre_tokenizer = config["pre_tokenizer"] or {}
    model = config["model"]
    unsupported_token_options = ("lstrip", "rstrip", "single_word")
    unsupported_model_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
    )
    return (
        config["normalizer"] is None
        and (pre_tokenizer.get("type"), model.get("type")) == ("ByteLevel", "BPE")
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and not any(model.get(option) for option in unsupported_model_options)
        and not any(
            token[option]
            for token in config["added_tokens"]
            for option in unsupported_token_options
        )
        and sum(len(token) == 1 for token in model["vocab"]) == 256
    )

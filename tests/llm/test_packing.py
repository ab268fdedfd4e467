import os
import random
import zlib
from collections import Counter, defaultdict
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st
from tokenizers import Tokenizer

from millrace.frames import create_local_df
from millrace.llm.packing import (
    pack_pieces,
    build_sequences,
    shortest_pack_first,
    tokenize_into_pieces,
)
from millrace.llm.queries import TOKENIZER, packing_manifest
from millrace.llm.tokenizing import Encoder
from tests.llm.support import (
    EDGE_CASE_DOCUMENTS,
    documents,
    random_text,
    read_stored_rows,
    with_conflicting_columns,
)

PAD = 2**31


def tokenizer_file(name=TOKENIZER):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def encode_texts(texts, name=TOKENIZER):
    tokenizer = Tokenizer.from_file(tokenizer_file(name))
    inputs = [text or "" for text in texts]
    return [
        encoding.ids
        for encoding in tokenizer.encode_batch(inputs, add_special_tokens=False)
    ]


@pytest.mark.parametrize("name", [TOKENIZER, "word_bpe_49k.json"])
def test_encoder_matches_reference_tokenizer(name):
    rng = random.Random(4)
    parts = [
        *"ab Z9'.\n\r\t\x0b\x1c\x85\xa0é€ 　🙂",
        "  ",
        " the",
        "'s",
        "<|endoftext|>",
    ]
    texts = ["".join(rng.choices(parts, k=rng.randrange(14))) for _ in range(5000)] + [
        None
    ]

    encoded = Encoder(Path(tokenizer_file(name)).read_text("utf-8")).encode(
        pa.array(texts)
    )

    actual = [
        row.tolist()
        for _, ids, bounds in encoded
        for row in np.split(ids, bounds[1:-1])
    ]
    assert actual == encode_texts(texts, name)


@pytest.mark.parametrize("remembered_bytes", [0, 100, 10**6])
def test_word_cache_preserves_token_ids_across_batches(remembered_bytes):
    rng = random.Random(5)
    texts = [random_text(rng, 40) + " naïve 🙂" for _ in range(30)]
    encoder = Encoder(Path(tokenizer_file()).read_text("utf-8"), remembered_bytes)

    for batch in (texts[:10], ["", None], texts[:10], [], texts[5:]):
        encoded = encoder.encode(pa.array(batch, pa.string()))
        actual = [
            row.tolist()
            for _, ids, bounds in encoded
            for row in np.split(ids, bounds[1:-1])
        ]
        assert actual == encode_texts(batch)


@given(st.dictionaries(st.integers(1, 32), st.integers(1, 10**9), max_size=32))
def test_packing_patterns_match_length_histogram(histogram):
    packed_counts = Counter()
    for pattern in shortest_pack_first(histogram, 32):
        assert (
            sum(length * repeats for length, repeats in pattern.runs)
            == pattern.used
            <= 32
        )
        packed_counts.update(
            {length: repeats * pattern.count for length, repeats in pattern.runs}
        )
    assert packed_counts == histogram


def test_piece_is_assigned_to_shortest_sequence():
    patterns = shortest_pack_first({8: 1, 6: 1, 2: 1}, 10)

    assert sorted(pattern.runs for pattern in patterns) == [((6, 1), (2, 1)), ((8, 1),)]


def test_packed_sequences_round_trip_all_documents(spark):
    rng = random.Random(5)
    rows = [
        (n, random_text(rng, rng.randrange(150))) for n in range(200)
    ] + EDGE_CASE_DOCUMENTS
    expected = Counter()
    for (doc_id, _), ids in zip(
        rows, encode_texts(text for _, text in rows), strict=True
    ):
        tokens = (*ids, 1)
        expected.update(
            (doc_id, tokens[i : i + 256]) for i in range(0, len(tokens), 256)
        )

    pieces = tokenize_into_pieces(
        documents(spark, rows), tokenizer_file(), 256, end_id=1
    )
    packed = build_sequences(
        pack_pieces(with_conflicting_columns(pieces), 256), 256, PAD
    ).collect()

    actual = Counter()
    for row in packed:
        ids = np.frombuffer(row.ids, "<u4")
        assert len(ids) == 256
        parts = np.split(ids[ids != PAD], row.offsets[1:])
        actual.update(
            zip(row.doc_ids, (tuple(part.tolist()) for part in parts), strict=True)
        )
    assert actual == expected
    assert sorted(row.sequence_id for row in packed) == list(range(len(packed)))


@pytest.mark.parametrize("length", [None, 0, 9])
def test_rejects_invalid_piece_length(spark, length):
    with pytest.raises(ValueError, match="no length from 1 to 8"):
        pack_pieces(
            create_local_df(
                spark, [(1, 0, length)], "doc_id int, start int, length int"
            ),
            8,
        )


def test_manifest_covers_all_tokens_with_little_padding(spark, corpus):
    doc_ids, texts = zip(
        *read_stored_rows(corpus, "documents", "doc_id", "text"), strict=True
    )
    tokens_by_doc = {
        key: np.array([*tokens, 1], "<u4")
        for key, tokens in zip(doc_ids, encode_texts(texts), strict=True)
    }

    pieces = packing_manifest(spark, corpus).orderBy("offset").collect()

    sequence_lengths = defaultdict(int)
    doc_lengths = Counter()
    for piece in pieces:
        tokens = tokens_by_doc[piece.doc_id]
        assert piece.ids_crc32 == zlib.crc32(
            tokens[piece.start :][: piece.length].tobytes()
        )
        assert (piece.doc_tokens, piece.offset) == (
            len(tokens),
            sequence_lengths[piece.sequence_id],
        )
        sequence_lengths[piece.sequence_id] += piece.length
        doc_lengths[piece.doc_id] += piece.length
    assert doc_lengths == {key: len(tokens) for key, tokens in tokens_by_doc.items()}
    assert max(sequence_lengths.values()) <= 2048
    assert doc_lengths.total() >= 0.98 * 2048 * len(sequence_lengths)

"""Test that Viterbi segmentation is optimal and that decoding restores the original text."""

import os
from functools import cache

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers.models import Unigram

from codeassay.llm.double_array import STOP, DoubleArrayTrie
from codeassay.llm.pieces import (
    DEFAULT_MODEL_FILE,
    PieceModel,
    decode_tokens,
    encode_texts,
    load_piece_model,
)
from codeassay.llm.queries import piece_tokens
from codeassay.sources.tables import create_local_df
from tests.llm.support import (
    EDGE_CASE_DOCUMENTS,
    assert_extra_columns_preserved,
    documents,
    with_colliding_columns,
)
from tests.support import records, read_parquet_records, to_sorted_tuples

BYTE_PIECES = [f"<0x{byte:02X}>" for byte in range(256)]


@pytest.fixture(scope="module")
def model():
    return load_piece_model()


@pytest.fixture(scope="module")
def library():
    path = os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL_FILE)
    return sentencepiece.SentencePieceProcessor(model_file=path)


@given(st.sets(st.text("\0aé", min_size=1, max_size=4)), st.text("\0aé", max_size=10))
def test_trie_finds_all_key_occurrences(keys, text):
    entries = {key.encode(): value for value, key in enumerate(keys)}
    data = text.encode()
    matches = DoubleArrayTrie.build(entries).matches(
        np.array([*data, STOP]), np.arange(len(data))
    )
    actual = [
        (*hit, length) for length, *hits in matches for hit in zip(*map(list, hits))
    ]
    assert sorted(actual) == sorted(
        (start, value, len(key))
        for key, value in entries.items()
        for start in range(len(data))
        if data.startswith(key, start)
    )


@settings(deadline=None, max_examples=300)
@given(
    st.dictionaries(
        st.text("abé▁", min_size=1, max_size=4), st.integers(-9, -1), max_size=12
    ),
    st.lists(st.text("abé 😀", max_size=12), max_size=4),
)
def test_segmentation_is_optimal(vocabulary, texts):
    model = PieceModel([*BYTE_PIECES, *vocabulary], [0] * 256 + [*vocabulary.values()])
    scores = {piece.replace("▁", " "): score for piece, score in vocabulary.items()}
    fallback_score = min(scores.values(), default=0) - 10

    @cache
    def compute_best_score(suffix):
        candidates = {suffix[:1]: fallback_score} | {
            p: s for p, s in scores.items() if suffix.startswith(p)
        }
        return (
            max(s + compute_best_score(suffix[len(p) :]) for p, s in candidates.items())
            if suffix
            else 0
        )

    encoded = model.encode(pa.array(texts, pa.string()))
    assert [data.decode() for data in model.decode(encoded).to_pylist()] == texts
    for text, ids in zip(texts, encoded.to_pylist()):
        fallback_chars = bytes(token_id for token_id in ids if token_id < 256).decode()
        assert model.scores[ids].sum() + fallback_score * len(
            fallback_chars
        ) == compute_best_score(text and f" {text}")


def test_tokens_agree_with_sentencepiece_and_huggingface(
    spark, data_dir, model, library
):
    pieces = [
        library.id_to_piece(token_id) for token_id in range(library.get_piece_size())
    ]
    unigram = Unigram(list(zip(pieces, model.scores.tolist())), library.unk_id(), True)
    texts = {
        row["doc_id"]: row["text"]
        for row in read_parquet_records(data_dir, "documents")
    }
    actual = records(piece_tokens(spark, data_dir))
    assert len(actual) == len(texts)
    for row in actual:
        text, ids = texts[row["doc_id"]], row["token_ids"]
        assert row["round_trip"] and row["n_tokens"] == len(ids)
        assert library.decode(ids) == text
        reference_ids = [
            token.id for token in unigram.tokenize(f" {text}".replace(" ", "▁"))
        ]
        assert sorted(ids) == sorted(reference_ids) or model.scores[
            ids
        ].sum() == pytest.approx(model.scores[reference_ids].sum(), abs=1e-7)


def test_handles_edge_case_rows(spark, model, library):
    rows = [
        *EDGE_CASE_DOCUMENTS,
        (20, "<s>▁</s><unk><0x41>"),
        (21, " " * 3_000),
        (22, "\U0010ffff"),
    ]
    encoded_df = encode_texts(with_colliding_columns(documents(spark, rows)), model)
    actual = records(decode_tokens(encoded_df, model))
    assert len(actual) == len(rows)
    assert all(
        row["decoded"] == (row["text"] or "") and row["round_trip"] for row in actual
    )
    assert all((row["n_tokens"] > 0) == bool(row["text"]) for row in actual)
    assert min(min(row["token_ids"], default=9) for row in actual) > library.eos_id()
    assert_extra_columns_preserved(actual, "token_ids")


def test_decodes_invalid_and_special_ids_without_error(spark, model, library):
    # Synthetic token IDs: null, special, out of range, and an incomplete UTF-8 sequence.
    word_id = library.piece_to_id("▁the")
    lead_byte_id = library.piece_to_id("<0xC3>")
    id_sequences = [None, [], [1, word_id, None, -1, 10**9, word_id, 2], [lead_byte_id]]
    tokens_df = create_local_df(
        spark, list(enumerate(id_sequences)), "place int, token_ids array<int>"
    )
    actual = to_sorted_tuples(decode_tokens(tokens_df, model), "place", "decoded")
    assert actual == list(enumerate(["", "", "the the", "�"]))


def test_handles_empty_input(spark, model):
    assert (
        decode_tokens(encode_texts(documents(spark, []), model), model).collect() == []
    )


def test_rejects_model_without_byte_pieces():
    with pytest.raises(ValueError, match="byte"):
        PieceModel(["a"], [-1.0])

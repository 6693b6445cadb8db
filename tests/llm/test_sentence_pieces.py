import random
import struct

import numpy as np
import pyarrow as pa
import pytest
from sentencepiece import SentencePieceProcessor

from musterroll.llm import piece_lattice
from musterroll.llm.jobs import PIECE_VOCABULARY, document_pieces, vocabulary_path
from musterroll.llm.piece_lattice import build_suffix_array
from musterroll.llm.sentence_pieces import (
    PieceModel,
    decode_documents,
    encode_documents,
)
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    make_documents_df,
    get_executed_plan,
    table,
    with_conflicting_columns,
)
from tests.support import sort_rows, read_rows, collect_sorted_rows


@pytest.fixture(scope="module")
def model():
    return PieceModel.load(vocabulary_path(PIECE_VOCABULARY))


@pytest.fixture(scope="module")
def library(model):
    return SentencePieceProcessor(model_proto=model.content)


def serialize_unigram_model(scores):
    """Build a PieceModel by serializing `<unk>`, then the given pieces, in protobuf wire format."""

    def serialize_piece(piece, score, piece_type):
        fields = (
            bytes([0x0A, len(piece.encode())])
            + piece.encode()
            + b"\x15"
            + struct.pack("<f", score)
        )
        return bytes([0x0A, len(fields) + 2]) + fields + bytes([0x18, piece_type])

    return PieceModel(
        serialize_piece("<unk>", 0, 2)
        + b"".join(serialize_piece(piece, score, 1) for piece, score in scores.items())
    )


def test_suffix_array_is_sorted_up_to_given_depth():
    symbols = np.array([*random.Random(0).choices([0, 1, 2, 40_000], k=3000), 0])
    prefixes = [
        tuple(np.pad(symbols, (0, 16))[start : start + 16])
        for start in build_suffix_array(symbols, 16)
    ]
    assert prefixes == sorted(prefixes) and len(prefixes) == len(symbols)


def test_encoding_matches_sentencepiece_on_random_pieces_and_repeated_spaces(
    model, library
):
    rng = random.Random(0)
    pieces = [
        library.id_to_piece(piece_id).replace("▁", " ")
        for piece_id in range(259, library.vocab_size())
    ]
    texts = ["".join(rng.choices(pieces, k=12)) for _ in range(1500)]
    texts += ["".join(rng.choices("  ab=-\n🦜", k=40)) for _ in range(500)]
    texts += [
        f"{char * count}{suffix}"
        for char in " a=."
        for count in range(70)
        for suffix in ("", "the")
    ]
    encoded = model.encode(pa.array(texts))
    assert encoded.to_pylist() == library.encode(texts)
    assert model.decode(encoded).to_pylist() == texts


def test_encodes_words_longer_than_index_window(model, library, monkeypatch):
    monkeypatch.setattr(piece_lattice, "WINDOW_SYMBOLS", 50)
    texts = ["internationalization" * 20 + " " * 130 + "=" * 170]
    assert model.encode(pa.array(texts)).to_pylist() == library.encode(texts)


def test_unigram_model_selects_highest_scoring_path():
    rng = random.Random(1)
    pieces = ["▁", "a", "b", "c", "▁a", "ab", "bc", "abc", "ca", "▁abca", "cab"]
    model = serialize_unigram_model({piece: -rng.uniform(1, 6) for piece in pieces})
    processor = SentencePieceProcessor(model_proto=model.content)
    texts = ["".join(rng.choices("aabbcc z", k=20)) for _ in range(300)]
    encoded = model.encode(pa.array(texts))
    assert encoded.to_pylist() == processor.encode(texts)
    assert model.decode(encoded).to_pylist() == processor.decode(encoded.to_pylist())


def test_edge_case_rows_match_sentencepiece_and_round_trip(spark, model, library):
    encoded_df = encode_documents(
        with_conflicting_columns(
            make_documents_df(spark, [*EDGE_CASE_ROWS, (20, "a▁b")])
        ),
        model,
    )
    expected = [
        (doc_id, library.encode(text or ""), True) for doc_id, text in EDGE_CASE_ROWS
    ]
    expected.append((20, library.encode("a b"), False))
    assert collect_sorted_rows(
        encoded_df, "doc_id", "token_ids", "round_trip"
    ) == sort_rows(expected)
    expected_texts = [
        *((doc_id, text or "") for doc_id, text in EDGE_CASE_ROWS),
        (20, "a b"),
    ]
    assert collect_sorted_rows(decode_documents(encoded_df, model)) == sort_rows(
        expected_texts
    )
    assert get_executed_plan(encoded_df).count("MapInArrow") == 1


def test_decodes_edge_case_token_ids(spark, model, library):
    rows = [
        (1, None),
        (2, []),
        (3, [1, *library.encode("hi"), 2]),
        (4, [None, 99_999]),
        (5, [3 + 0xFF]),
    ]
    encoded_df = table(
        spark,
        rows,
        pa.schema({"doc_id": pa.int64(), "token_ids": pa.list_(pa.int32())}),
    )
    assert collect_sorted_rows(decode_documents(encoded_df, model)) == [
        (1, ""),
        (2, ""),
        (3, "hi"),
        (4, "⁇  ⁇ "),
        (5, "�"),
    ]


def test_job_matches_sentencepiece(spark, small_dir, library):
    expected = [
        (row["doc_id"], library.encode(row["text"]))
        for row in read_rows(small_dir, "documents")
    ]
    assert collect_sorted_rows(document_pieces(spark, small_dir)) == sort_rows(
        (*row, len(row[1]), True) for row in expected
    )


def test_handles_empty_input_and_all_null_text(spark, model):
    assert encode_documents(make_documents_df(spark, []), model).collect() == []
    assert collect_sorted_rows(
        encode_documents(make_documents_df(spark, [(1, None)]), model)
    ) == [(1, [], 0, True)]

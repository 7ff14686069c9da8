"""Tests for encoding and decoding, using the SentencePiece library as the reference."""

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from sentencepiece.sentencepiece_model_pb2 import ModelProto, TrainerSpec

from nextcover.llm import jobs, word_memo
from nextcover.llm.sentence_pieces import (
    SentencePieceCodec,
    decode_pieces,
    encode_pieces,
)
from tests.llm.corpus import DOCUMENT_SCHEMA, EDGE_CASE_TEXTS


@pytest.fixture(scope="module")
def model_path() -> str:
    return jobs.get_tokenizer_path(jobs.SENTENCEPIECE_MODEL)


@pytest.fixture(scope="module")
def library(model_path) -> SentencePieceProcessor:
    return SentencePieceProcessor(model_file=model_path)


@pytest.fixture(scope="module")
def codec(library) -> SentencePieceCodec:
    return SentencePieceCodec(library.serialized_model_proto())


def make_unigram_model(scores: dict[str, float]) -> bytes:
    model = ModelProto(trainer_spec=TrainerSpec(model_type=TrainerSpec.UNIGRAM))
    model.pieces.add(piece="<unk>", type=ModelProto.SentencePiece.UNKNOWN)
    for piece, score in scores.items():
        model.pieces.add(piece=piece, score=score)
    return model.SerializeToString()


@settings(max_examples=300, deadline=None)
@given(st.lists(st.text() | st.text(" \n▁aeinth.é梦😀", max_size=60), max_size=5))
def test_encode_matches_sentencepiece(codec, library, texts):
    assert codec.encode_texts([text.encode() for text in texts]).to_pylist() == [
        library.encode(text) for text in texts
    ]


@settings(max_examples=300, deadline=None)
@given(st.lists(st.integers(3, 400) | st.integers(3, 31_999) | st.just(0), max_size=8))
def test_decode_matches_sentencepiece(codec, library, ids):
    ids_with_bos_eos = [library.bos_id(), *ids, library.eos_id()]
    assert codec.decode(
        pa.array([ids_with_bos_eos], word_memo.TOKEN_IDS_TYPE)
    ).to_pylist() == [library.decode(ids_with_bos_eos)]


def test_unigram_viterbi_path_and_tie_breaking_match_sentencepiece(choose):
    pieces = {"▁", *"abc"} | {
        choose.choice(["▁", ""]) + "".join(choose.choices("abc", k=3))[: n % 3 + 1]
        for n in range(60)
    }
    model = make_unigram_model(
        {piece: -choose.randint(1, 4) for piece in sorted(pieces)}
    )
    texts = [
        "".join(choose.choices("aaabbbccc  xé", k=choose.randint(0, 30)))
        for _ in range(500)
    ]
    actual = SentencePieceCodec(model).encode_texts([text.encode() for text in texts])
    assert actual.to_pylist() == SentencePieceProcessor(model_proto=model).encode(texts)


def test_each_prefix_is_scored_once(library, monkeypatch):
    codec = SentencePieceCodec(library.serialized_model_proto())
    scored_prefixes = []
    original_best_step = codec._best_step
    monkeypatch.setattr(
        codec,
        "_best_step",
        lambda word, end, forward: scored_prefixes.append(word[:end])
        or original_best_step(word, end, forward),
    )
    words = ["▁interest", "▁other", "▁internal", "▁inter", "▁interested"]
    codec.encode_words(words)
    assert scored_prefixes == sorted(
        {word[:end] for word in words for end in range(1, len(word) + 1)}
    )


def test_cache_eviction_preserves_token_ids(library, monkeypatch):
    monkeypatch.setattr(word_memo, "MEMO_BYTES", 200)
    codec = SentencePieceCodec(library.serialized_model_proto())
    for text in [
        "the quick brown fox jumps over the lazy dog and runs far away from here",
        "a lazy fox runs here",
    ] * 2:
        assert codec.encode_texts([text.encode()]).to_pylist() == [library.encode(text)]


def test_rejects_model_with_pieces_spanning_words():
    with pytest.raises(ValueError, match="span words"):
        SentencePieceCodec(make_unigram_model({"▁": -1, "a▁b": -1}))


def test_round_trips_edge_cases_and_duplicate_rows_and_overwrites_output_columns(
    table, model_path, library
):
    rows = [(None, text, "old", "kept") for text in EDGE_CASE_TEXTS * 2]
    encoded_df = encode_pieces(
        table(rows, f"{DOCUMENT_SCHEMA}, ids string, model string"), model_path
    )
    actual = decode_pieces(encoded_df, model_path).collect()
    assert [tuple(row) for row in actual] == [
        (None, text or "", library.encode(text or ""), "kept")
        for text in EDGE_CASE_TEXTS * 2
    ]


def test_null_and_out_of_range_ids_decode_as_unknown(table, model_path, library):
    ids_df = table([(None,), ([],), ([None, -1, 32_000, 2**40],)], "ids array<long>")
    assert [row.text for row in decode_pieces(ids_df, model_path).collect()] == [
        "",
        "",
        library.decode([0] * 4),
    ]


def test_empty_input(table, model_path):
    assert (
        decode_pieces(
            encode_pieces(table([], DOCUMENT_SCHEMA), model_path), model_path
        ).collect()
        == []
    )


def test_sample_corpus_matches_sentencepiece_and_round_trips(
    spark, sample_tables, library
):
    texts = dict(
        jobs.read_table(spark, sample_tables, "documents")
        .select("doc_id", "text")
        .collect()
    )
    actual = jobs.sentence_piece_ids(spark, sample_tables).toArrow().to_pylist()
    assert {row["doc_id"]: row["ids"] for row in actual} == {
        doc_id: library.encode(text) for doc_id, text in texts.items()
    }
    assert all(
        row["round_trip"] and row["decoded"] == texts[row["doc_id"]] for row in actual
    )

"""Tests for sequence packing: token IDs, layout invariants and sequence count relative to the lower bound."""

import zlib
from collections import Counter, defaultdict
from math import ceil
from pathlib import Path

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from nextcover.llm import jobs
from nextcover.llm.complements import PackingLayout, choose_layouts
from nextcover.llm.packing import assemble_sequences, pack_documents
from nextcover.llm.token_pieces import TOKEN_DTYPE, TokenEncoder
from tests.llm.corpus import DOCUMENT_SCHEMA, EDGE_CASE_TEXTS, make_random_text


@pytest.fixture(scope="module")
def tokenizer_path() -> str:
    return jobs.get_tokenizer_path(jobs.PACKING_TOKENIZER)


@pytest.fixture(scope="module")
def tokenizer(tokenizer_path) -> Tokenizer:
    return Tokenizer.from_file(tokenizer_path)


@pytest.fixture(scope="module")
def encoder(tokenizer_path) -> TokenEncoder:
    return TokenEncoder(Path(tokenizer_path).read_bytes())


def expected_pieces(rows, tokenizer, capacity):
    for doc_id, text in rows:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        ends = sorted(range(len(ids), 0, -capacity))
        for piece_index, (start, end) in enumerate(zip([0, *ends], ends)):
            yield doc_id, piece_index, start, end - start, np.array(
                ids[start:end], TOKEN_DTYPE
            ).tobytes()


def check_sequence_lengths(pieces) -> list[int]:
    """Assert that each sequence's pieces are contiguous and return the sequence lengths."""
    lengths = defaultdict(int)
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert piece.offset == lengths[piece.sequence_id]
        lengths[piece.sequence_id] += piece.length
    return list(lengths.values())


@settings(max_examples=500, deadline=None)
@given(
    st.lists(
        st.lists(
            st.sampled_from([*" \n\n\t\xa0\x85\x1c 　aé1.'s<", "<|endoftext|>"])
        ).map("".join)
        | st.text()
    )
)
def test_word_splitting_preserves_token_ids(encoder, tokenizer, texts):
    expected = [tokenizer.encode(text, add_special_tokens=False).ids for text in texts]
    assert encoder.encode([text.encode() for text in texts]).to_pylist() == expected


def test_other_tokenizer_types_encode_unsplit_text():
    path = jobs.get_tokenizer_path("word_bpe_49k.json")
    text = "Some  Words,\n and more"
    actual = TokenEncoder(Path(path).read_bytes()).encode([text.encode()])
    assert actual.to_pylist() == [
        Tokenizer.from_file(path).encode(text, add_special_tokens=False).ids
    ]


@settings(max_examples=300, deadline=None)
@given(st.dictionaries(st.integers(1, 40), st.integers(1, 5) | st.integers(1, 10**12)))
def test_layouts_place_every_piece_once_within_capacity(counts):
    placed_counts = Counter()
    for pieces, n_sequences in choose_layouts(counts, 40):
        assert n_sequences > 0 and 0 < sum(pieces.elements()) <= 40
        placed_counts.update(
            {length: count * n_sequences for length, count in pieces.items()}
        )
    assert placed_counts == counts


def brute_force_min_sequences(
    lengths: list[int], free_space: tuple[int, ...], capacity: int
) -> int:
    """Return the minimum sequence count by trying each piece in every open sequence and in a new one."""
    if not lengths:
        return len(free_space)
    first, *rest = lengths
    candidates = [
        (*free_space[:i], free - first, *free_space[i + 1 :])
        for i, free in enumerate((*free_space, capacity))
    ]
    return min(
        brute_force_min_sequences(rest, state, capacity)
        for state in {tuple(sorted(state)) for state in candidates}
        if state[0] >= 0
    )


def test_layouts_are_near_optimal(choose):
    excess_counts = Counter()
    for _ in range(300):
        lengths = [
            choose.randint(1, choose.choice([15, 25, 40]))
            for _ in range(choose.randint(1, 8))
        ]
        n_sequences = sum(
            layout.sequences for layout in choose_layouts(Counter(lengths), 40)
        )
        excess_counts[n_sequences - brute_force_min_sequences(lengths, (), 40)] += 1
    assert set(excess_counts) <= {0, 1} and excess_counts[0] >= 294


def test_fills_gaps_with_up_to_three_available_pieces():
    layouts = choose_layouts({70: 3, 30: 1, 15: 3, 10: 3, 4: 1}, 100)
    exact_fits = [{70: 1, 30: 1}, {70: 1, 15: 2}, {70: 1, 10: 3}]
    assert layouts == [
        PackingLayout(Counter(pieces), 1) for pieces in [*exact_fits, {15: 1, 4: 1}]
    ]


def test_exact_complements_need_fewer_sequences_than_best_fit_alone():
    # Best fit would put 5 with 4 and then need two more sequences for 3, 3, 3 and 2.
    assert (
        sum(layout.sequences for layout in choose_layouts({5: 1, 4: 1, 3: 3, 2: 1}, 10))
        == 2
    )


def test_packs_edge_cases_and_duplicate_rows_without_token_loss(
    table, choose, tokenizer_path, tokenizer, as_if_huge
):
    boundary_texts = [" a" * count for count in (62, 63, 64, 127, 128)]
    texts = [
        *EDGE_CASE_TEXTS,
        *boundary_texts,
        *(make_random_text(choose, choose.randint(1, 30)) for _ in range(100)),
        *["a copy"] * 80,
    ]
    rows = [*enumerate(texts), (3, "one"), (3, "another"), (None, "no id")]
    docs_df = table(
        [(*row, 1, 2) for row in rows], f"{DOCUMENT_SCHEMA}, length int, ids int"
    )
    packed_df = pack_documents(docs_df, tokenizer_path, capacity=64)
    pieces = packed_df.collect()
    assert Counter(piece[:5] for piece in pieces) == Counter(
        expected_pieces(rows, tokenizer, 64)
    )
    assert max(check_sequence_lengths(pieces)) <= 64
    sequences = {
        row.sequence_id: row for row in assemble_sequences(packed_df).collect()
    }
    for piece in pieces:
        sequence = sequences[piece.sequence_id]
        assert (
            sequence.ids[4 * piece.offset : 4 * (piece.offset + piece.length)]
            == piece.ids
        )
        assert sequence.doc_ids[sequence.offsets.index(piece.offset)] == piece.doc_id


def test_empty_input(table, tokenizer_path):
    assert pack_documents(table([], DOCUMENT_SCHEMA), tokenizer_path).collect() == []


def test_sample_corpus_packs_within_one_percent_of_lower_bound(
    spark, sample_tables, tokenizer
):
    rows = (
        jobs.read_table(spark, sample_tables, "documents")
        .select("doc_id", "text")
        .collect()
    )
    pieces = jobs.packed_pieces(spark, sample_tables).collect()
    expected = [
        (*metadata, zlib.crc32(ids))
        for *metadata, ids in expected_pieces(rows, tokenizer, 1024)
    ]
    assert sorted(piece[:5] for piece in pieces) == sorted(expected)
    lengths = check_sequence_lengths(pieces)
    lower_bound = max(
        ceil(sum(lengths) / 1024), sum(piece.length > 512 for piece in pieces)
    )
    assert max(lengths) <= 1024 and len(lengths) <= 1.01 * lower_bound

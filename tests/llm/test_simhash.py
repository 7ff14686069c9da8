"""Tests for SimHash clustering against a brute-force pairwise comparison of fingerprints."""

from itertools import combinations

import pytest
from xxhash import xxh64_intdigest

from nextcover.llm import jobs
from nextcover.llm.frames import workspace
from nextcover.llm.simhash import (
    find_hamming_pairs,
    drop_near_duplicates,
    group_near_duplicates,
)
from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_TEXTS,
    find_connected_components,
    make_random_words,
    split_words,
)


def reference_simhash(text: str | None) -> int:
    words = [
        "".join(char.lower() if char.isascii() else char for char in word)
        for word in split_words(text)
    ]
    shingles = [
        " ".join(words[start : start + 3])
        for start in range(max(len(words) - 2, bool(words)))
    ]
    hash_bits = [
        f"{xxh64_intdigest(shingle.encode(), 42):064b}" for shingle in shingles
    ]
    return int(
        "0"
        + "".join(
            str(int(2 * bits.count("1") > len(hash_bits))) for bits in zip(*hash_bits)
        ),
        2,
    )


def brute_force_clusters(rows: list[tuple[int, str]]) -> dict[int, tuple[int, int]]:
    fingerprints = {doc_id: reference_simhash(text) for doc_id, text in rows}
    components = find_connected_components(
        fingerprints,
        [
            (a, b)
            for a, b in combinations(fingerprints, 2)
            if (fingerprints[a] ^ fingerprints[b]).bit_count() <= 2
        ],
    )
    return {
        doc_id: (fingerprints[doc_id], min(components[doc_id]))
        for doc_id in fingerprints
    }


@pytest.mark.parametrize("max_distance", [0, 2, 4])
def test_pivot_table_finds_all_hamming_pairs_with_skewed_cells(
    spark, table, choose, max_distance
):
    centers = [0, 2**64 - 1, choose.getrandbits(64)]
    flip_masks = (
        sum(1 << bit for bit in choose.sample(range(64), choose.randint(0, 3)))
        for _ in range(900)
    )
    unsigned = {choose.choice(centers) ^ mask for mask in flip_masks} | {
        choose.getrandbits(64) for _ in range(100)
    }
    signed = sorted(value - (value >> 63 << 64) for value in unsigned)
    with workspace(spark) as stage:
        actual = find_hamming_pairs(
            table([(value,) for value in signed], "fingerprint long"),
            max_distance,
            stage,
            16,
        ).collect()
    assert set(map(tuple, actual)) == {
        (a, b)
        for a, b in combinations(signed, 2)
        if ((a ^ b) % 2**64).bit_count() <= max_distance
    }


def test_clusters_match_brute_force_for_incremental_edits_and_edge_cases(
    table, choose, as_if_huge
):
    words = make_random_words(choose, 900)
    revisions = []
    for _ in range(60):
        words[choose.randrange(900)] = "edit"
        revisions.append(" ".join(words))
    rows = list(
        enumerate([*EDGE_CASE_TEXTS, "TWO words", *revisions, *["a hot copy"] * 50])
    )
    actual = group_near_duplicates(table(rows, DOCUMENT_SCHEMA)).collect()
    assert {
        row.doc_id: (row.fingerprint % 2**64, row.component_id) for row in actual
    } == brute_force_clusters(rows)
    assert (
        len({row.component_id for row in actual})
        < len({row.fingerprint for row in actual}) - 20
    )


def test_handles_duplicate_rows_null_ids_and_column_name_collisions(table):
    rows = [
        (2, "a b", 1),
        (2, "a b", 1),
        (2, "A  b", 1),
        (5, "a B", 1),
        (None, "a b", 1),
    ]
    rows += [(None, "alone", 1), (9, None, 1), (8, "", 1)]
    docs_df = table(rows, f"{DOCUMENT_SCHEMA}, fingerprint int").selectExpr(
        "*", "'x' AS place", "'y' AS doc"
    )
    grouped_df = group_near_duplicates(docs_df)
    assert sorted((row.component_id for row in grouped_df.collect()), key=str) == [
        2
    ] * 5 + [8, 8, None]
    deduped_df = drop_near_duplicates(docs_df)
    assert deduped_df.columns == docs_df.columns
    assert sorted(
        ((row.doc_id, *row[2:]) for row in deduped_df.collect()), key=str
    ) == [(doc_id, 1, "x", "y") for doc_id in (2, 8, None)]


def test_empty_input(table):
    assert group_near_duplicates(table([], DOCUMENT_SCHEMA)).collect() == []


def test_sample_corpus_matches_brute_force(spark, sample_tables):
    expected = brute_force_clusters(
        jobs.read_table(spark, sample_tables, "documents")
        .select("doc_id", "text")
        .collect()
    )
    actual = jobs.near_duplicate_groups(spark, sample_tables).collect()
    assert sorted(map(tuple, actual)) == [
        (doc_id, f"{fingerprint:016x}", component_id)
        for doc_id, (fingerprint, component_id) in sorted(expected.items())
    ]

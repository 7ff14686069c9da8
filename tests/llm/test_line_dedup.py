"""Tests for line deduplication against a brute-force pairwise comparison."""

from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pytest

from nextcover.llm import line_dedup
from nextcover.llm.crowded_buckets import split_skewed_buckets
from nextcover.llm.frames import workspace
from nextcover.llm.jobs import deduplicated_lines
from nextcover.llm.line_dedup import remove_duplicate_lines
from nextcover.llm.minhash import (
    PACKED_ENTRIES_SCHEMA,
    MinHashLSH,
    pack_entries,
    find_shared_buckets,
)
from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_TEXTS,
    find_connected_components,
    make_random_text,
)

HIGH_RECALL_BANDING = MinHashLSH(recall=1 - 1e-9)


def brute_force_dedup(texts: list[str]) -> list[str]:
    def shingles(line: str) -> set[str]:
        return {line[start : start + 5] for start in range(len(line) - 4)} or {line}

    shingle_sets = {
        line: shingles(line)
        for text in texts
        for line in text.split("\n")
        if line.strip(" \t\r\v\f")
    }
    similar_pairs = [
        (a, b)
        for a, b in combinations(shingle_sets, 2)
        if 5 * len(shingle_sets[a] & shingle_sets[b])
        >= 4 * len(shingle_sets[a] | shingle_sets[b])
    ]
    components = find_connected_components(shingle_sets, similar_pairs)
    seen = set()
    results = []
    for text in texts:
        kept_lines = []
        for line in text.split("\n"):
            if line not in components or components[line] not in seen:
                kept_lines.append(line)
            seen.add(components.get(line))
        results.append("\n".join(kept_lines))
    return results


def apply_random_edits(rng, line: str, n_edits: int) -> str:
    # Simulate typos with random character substitutions.
    chars = list(line)
    for _ in range(n_edits):
        chars[rng.randrange(len(chars))] = rng.choice("qxzü")
    return "".join(chars)


def make_templated_notices(rng, count: int, code_length: int = 16) -> list[str]:
    """Generate synthetic notices from one template. With 16-character codes, their similarity is about 0.73."""
    codes = (
        "".join(rng.choices("0123456789abcdefghijklmnopqrstuvwxyz", k=code_length))
        for _ in range(count)
    )
    suffix = "whenever you write to our office about this delivery."
    return [
        f"Thank you for your order; please quote the reference number {code} {suffix}"
        for code in codes
    ]


@pytest.mark.parametrize("crowd", [2, 1000])
def test_clusters_near_threshold_match_brute_force(table, choose, as_if_huge, crowd):
    base_lines = [make_random_text(choose, count) for count in (3, 8, 14, 14, 20, 40)]
    edit_chain = [make_random_text(choose, 16)]
    for _ in range(25):
        edit_chain.append(apply_random_edits(choose, edit_chain[-1], 1))
    lines = [
        apply_random_edits(choose, base, choose.randint(0, 4))
        for base in base_lines
        for _ in range(60)
    ]
    lines += (
        edit_chain
        + ["", " ", "ab"] * 5
        + [make_random_text(choose, 10) for _ in range(100)]
    )
    choose.shuffle(lines)
    texts = ["\n".join(lines[start : start + 4]) for start in range(0, len(lines), 4)]
    deduped_df = remove_duplicate_lines(
        table(enumerate(texts), DOCUMENT_SCHEMA),
        HIGH_RECALL_BANDING,
        tile_bytes=12_000,
        crowd=crowd,
    )
    assert [
        row.text for row in deduped_df.orderBy("doc_id").collect()
    ] == brute_force_dedup(texts)


def test_job_removes_near_duplicates_among_templated_lines(
    spark, table, choose, tmp_path
):
    lines = make_templated_notices(choose, 500)
    lines += (
        [apply_random_edits(choose, line, 1) for line in lines[:60]]
        + [line[:-9] for line in lines[40:100]]
        + lines[90:110]
    )
    choose.shuffle(lines)
    texts = ["\n".join(lines[start : start + 4]) for start in range(0, len(lines), 4)]
    table(enumerate(texts), DOCUMENT_SCHEMA).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    actual = deduplicated_lines(spark, str(tmp_path)).orderBy("doc_id").collect()
    assert [row.text for row in actual] == brute_force_dedup(texts)
    assert sum(row.n_removed_lines for row in actual) == 140


def test_splitting_skewed_bucket_limits_comparisons_for_templated_lines(
    spark, table, choose
):
    contents_df = table(
        enumerate(line.encode() for line in make_templated_notices(choose, 8000)),
        "line long, content binary",
    )
    members_df = contents_df.selectExpr(
        "-1L AS bucket", "line", "line AS component", "1 AS bytes", "true AS is_early"
    )
    with workspace(spark) as stage:
        _, bucket_sizes_df = split_skewed_buckets(
            members_df, contents_df, MinHashLSH(), stage
        )
        assert (
            sum(row.probe_bytes * row.all_bytes for row in bucket_sizes_df.collect())
            < 8000
        )


def test_skewed_buckets_repeated_across_bands_are_deduplicated(spark, table, choose):
    contents_df = table(
        enumerate(line.encode() for line in make_templated_notices(choose, 1200)),
        "line long, content binary",
    )
    singletons = range(9)
    clusters = (range(9, 600), range(600, 1200))
    rows = [
        (100 * cluster[0] + band, line, min(line, cluster[0]), 1, True)
        for cluster in clusters
        for band in range(23)
        for line in (*singletons, *cluster)
    ]
    members_df = table(
        rows, "bucket long, line long, component long, bytes int, is_early boolean"
    )
    with workspace(spark) as stage:
        rebucketed_df, bucket_sizes_df = split_skewed_buckets(
            members_df, contents_df, MinHashLSH(), stage
        )
        candidates = rebucketed_df.join(bucket_sizes_df, "bucket").toPandas()
    assert sorted(candidates.groupby("bucket").line.apply(sorted)) == [
        [*singletons, *cluster] for cluster in clusters
    ]
    assert set(candidates.probe_bytes) == {len(singletons)}


@pytest.mark.parametrize("n_firsts", [0, 1, 40])
def test_batched_similarity_matches_pairwise_comparison(choose, n_firsts):
    lsh = MinHashLSH()
    long_line = "".join(choose.choices("abcdefghijklmnopqrstuvwxyz", k=9000))
    lines = [
        apply_random_edits(choose, line, choose.randint(0, 3))
        for line in [make_random_text(choose, 16)] * 70
    ]
    lines += [
        apply_random_edits(choose, long_line, n_edits) for n_edits in range(0, 200, 10)
    ] + ["abcdefgh", "abcdefghi"] * 5
    choose.shuffle(lines)
    shingle_sets = [lsh.shingles(line.encode()) for line in lines]
    left_sets = shingle_sets[:n_firsts]
    right_sets = shingle_sets[n_firsts:]
    expected = np.argwhere(
        [[lsh.are_alike(left, right) for right in right_sets] for left in left_sets]
    )
    assert lsh.alike_pairs(left_sets, right_sets) == expected.tolist()


def test_long_unrelated_lines_share_no_band_key(choose):
    lines = [
        "".join(choose.choices("abcdefghijklmnopqrstuvwxyz ", k=100_000))
        for _ in range(20)
    ]
    keys = MinHashLSH().band_keys(lines)
    assert len(np.unique(keys)) == keys.size


def test_handles_edge_cases_duplicate_rows_and_column_name_collisions(table):
    long_line = EDGE_CASE_TEXTS[-1]
    cases = [
        (1, "é first\n\nsame\nsame\n", "é first\n\nsame\n", 1),
        (1, "é first\n\nsame\nsame\n", "é first\n\nsame\n", 1),
        (2, "same\nnew ü\né first", "new ü", 2),
        (3, "same\né first", "", 2),
        (4, "\nsame\n \nnew ü\nend", "\n \nend", 2),
        (5, None, None, 0),
        (6, "", "", 0),
        (7, long_line, long_line, 0),
        (8, f"{long_line} and more\ntail", "tail", 1),
        (None, "tail\nown", "own", 1),
    ]
    docs_df = table(
        [(doc_id, text, "d", "c") for doc_id, text, *_ in cases],
        f"{DOCUMENT_SCHEMA}, doc string, cuts string",
    )
    expected = [
        (doc_id, deduped_text, "d", "c", n_removed)
        for doc_id, _, deduped_text, n_removed in cases
    ]
    assert Counter(map(tuple, remove_duplicate_lines(docs_df).collect())) == Counter(
        expected
    )


def test_deduplicates_shared_line_across_texts_with_same_id(table):
    deduped_df = remove_duplicate_lines(
        table([(1, "shared\nleft"), (1, "right\nshared")], DOCUMENT_SCHEMA)
    )
    assert sorted(
        line for row in deduped_df.collect() for line in row.text.split("\n")
    ) == ["left", "right", "shared"]


def test_empty_input(table):
    assert remove_duplicate_lines(table([], DOCUMENT_SCHEMA)).collect() == []


@pytest.mark.parametrize("words", [8, 40, 400])
def test_band_keys_collide_just_above_threshold_but_not_for_unrelated_lines(
    choose, words
):
    lsh = MinHashLSH()
    lines = [make_random_text(choose, words) for _ in range(2000)]
    truncated = [line[: 4 + int(np.ceil(0.8 * (len(line) - 4)))] for line in lines]
    keys = lsh.band_keys(lines)
    assert (keys == lsh.band_keys(truncated)).any(axis=1).mean() >= 0.99
    assert len(np.unique(keys)) == keys.size


def test_band_keys_depend_only_on_shingle_set(choose):
    lsh = MinHashLSH()
    text = make_random_text(choose, 40)
    lines = [
        EDGE_CASE_TEXTS[-1],
        "é" * 300_000,
        *(text[:length] for length in range(100, 0, -1)),
    ]
    assert (lsh.band_keys(lines) == [lsh.band_keys([line])[0] for line in lines]).all()
    assert (
        len(
            np.unique(
                lsh.band_keys(["abc" * repeats for repeats in range(3, 60)]), axis=0
            )
        )
        == 1
    )


def test_shared_buckets_are_complete_with_hot_keys(table, choose):
    line_ids = np.array([choose.getrandbits(63) for _ in range(600)])
    skewed_keys = [-5 if row % 3 == 0 else choose.getrandbits(62) for row in range(600)]
    keys = np.array(
        [
            (skewed_keys[row], choose.randrange(1, 250) << 55, row // 2, -10 - row // 2)
            for row in range(600)
        ]
    )
    batches = [
        pack_entries(keys[start : start + 200], line_ids[start : start + 200], 12)
        for start in (0, 150, 300, 400)
    ]
    actual = defaultdict(list)
    expected = defaultdict(list)
    packed_df = table(
        [row.values() for batch in batches for row in batch.to_pylist()],
        PACKED_ENTRIES_SCHEMA,
    )
    for bucket, line_id in sorted(find_shared_buckets(packed_df).collect()):
        actual[bucket].append(line_id)
    for key, line_id in sorted(
        zip(keys.ravel().tolist(), line_ids.repeat(4).tolist(), strict=True)
    ):
        expected[key].append(line_id)
    assert sorted(map(tuple, actual.values())) == sorted(
        {tuple(group) for group in expected.values() if len(group) > 1}
    )


def test_finds_all_similar_pairs_when_bucket_leaders_span_shards(spark, table, choose):
    first, second, third, unrelated = (make_random_text(choose, 30) for _ in range(4))
    lines = [unrelated, first, second, f"{first}!", third, f"{second}!", f"{third}!"]
    contents_df = table(
        enumerate(line.encode() for line in lines), "line long, content binary"
    )
    leaders = [0, 1, 2, 0, 0, 1, 2]
    rows = [(9, line, leader, False) for line, leader in enumerate(leaders)]
    members_df = table(rows, "bucket long, line long, leader long, is_pair boolean")
    with workspace(spark) as stage:
        clusters = line_dedup._cluster_similar_lines(
            members_df, contents_df, MinHashLSH(), line_dedup.TILE_BYTES, 64, stage
        ).toPandas()
    assert sorted(clusters.groupby("component").line.apply(sorted)) == [
        [1, 3],
        [2, 5],
        [4, 6],
    ]

"""Tests for spelling variant grouping against a brute-force pairwise comparison of words."""

from collections import Counter
from os.path import commonprefix

import pytest

from nextcover.llm import spellings
from nextcover.llm.spellings import group_spellings, extract_words
from tests.comparing import collect_tuples
from tests.llm.corpus import DOCUMENT_SCHEMA


def is_one_edit_apart(first, second):
    shorter, longer = sorted((first, second), key=len)
    prefix_len = len(commonprefix([shorter, longer]))
    return (
        first != second
        and shorter[prefix_len + (len(shorter) == len(longer)) :]
        == longer[prefix_len + 1 :]
    )


def reference_spelling_groups(words, min_length=7, min_count=2, ratio=10):
    counts = {
        word: n
        for word, n in Counter(words).items()
        if word and len(word) >= min_length and n >= min_count
    }
    neighbors = {
        word: [other for other in counts if is_one_edit_apart(word, other)]
        for word in counts
    }
    top_neighbor = {
        word: min(others, key=lambda other: (-counts[other], other))
        for word, others in neighbors.items()
        if others
    }
    preferred_forms = {
        word: form
        for word, form in top_neighbor.items()
        if counts[form] >= ratio * counts[word]
    }

    def find_root(word):
        return find_root(preferred_forms[word]) if word in preferred_forms else word

    return sorted(
        (
            word,
            preferred_forms.get(word),
            find_root(word),
            n,
            len(neighbors[word]),
            counts.get(preferred_forms.get(word)),
        )
        for word, n in counts.items()
    )


@pytest.fixture
def grouped(table):
    return lambda words, **kwargs: sorted(
        collect_tuples(
            group_spellings(table([(word,) for word in words], "word string"), **kwargs)
        )
    )


def test_extracts_maximal_letter_runs_and_lowercases_only_ascii(table):
    docs_df = table(
        [(1, "ÉcoleNormale×x2abc ĀBCDE, no"), (2, None), (3, ""), (None, "Straße")],
        DOCUMENT_SCHEMA,
    )
    assert collect_tuples(extract_words(docs_df, 3)) == [
        (1, "Écolenormale×x"),
        (1, "abc"),
        (1, "bcde"),
        (None, "straße"),
    ]


def test_resolves_preferred_forms_with_ties_and_chains(grouped):
    counts = {
        "separate": 2000,
        "seperate": 200,
        "seperat": 20,
        "seperet": 2,
        "separatè": 2000,
        "separati": 201,
    }
    counts |= {
        "separatf": 3,
        "unrelated": 2,
        "separated": 1,
        "separe": 50,
        None: 3,
        "": 2,
    }
    assert grouped(Counter(counts).elements()) == [
        ("separate", None, "separate", 2000, 4, None),
        ("separatf", "separate", "separate", 3, 3, 2000),
        ("separati", None, "separati", 201, 3, None),
        ("separatè", None, "separatè", 2000, 3, None),
        ("seperat", "seperate", "separate", 20, 2, 200),
        ("seperate", "separate", "separate", 200, 2, 2000),
        ("seperet", "seperat", "separate", 2, 1, 20),
        ("unrelated", None, "unrelated", 2, 0, None),
    ]


@pytest.mark.parametrize("bucket_words", [1, 10, 10_000])
def test_counts_each_pair_exactly_once_in_dense_vocabulary(
    grouped, choose, bucket_words
):
    vocabulary = [
        "".join(choose.choices("aaé😀", k=choose.randint(1, 9))) for _ in range(900)
    ]
    words = [
        word for word in vocabulary for _ in range(choose.choice([1, 2, 3, 9, 30]))
    ]
    actual = grouped(words, min_length=2, form_ratio=3, bucket_words=bucket_words)
    assert actual == reference_spelling_groups(words, min_length=2, ratio=3)


def test_very_long_words(grouped, choose):
    word = "".join(choose.choices("abc", k=6000))
    words = [word] * 20 + [
        word[:4321] + word[4322:],
        "z" + word[1:],
        word[::-1],
        "a" * 3000,
        "a" * 3001,
    ] * 2
    assert grouped(words) == reference_spelling_groups(words)


def test_splits_oversized_shared_prefix_bucket_before_pairing(
    grouped, choose, as_if_huge, monkeypatch
):
    bucket_sizes = []
    original_verify = spellings._verified

    def verify_spy(signatures):
        bucket_sizes.extend(
            row["count"] for row in signatures.groupBy("bucket").count().collect()
        )
        return original_verify(signatures)

    monkeypatch.setattr(spellings, "_verified", verify_spy)
    words = [
        "insurance" + "".join(choose.choices("abcd", k=choose.randint(4, 6)))
        for _ in range(1200)
    ] * 2
    assert grouped(words, bucket_words=30) == reference_spelling_groups(words)
    assert max(bucket_sizes) <= 30


def test_handles_column_name_collisions_empty_input_and_invalid_ratio(table):
    tokens_df = table(
        [("spelling", 5, "x", 1)] * 2, "token string, word int, n string, id int"
    )
    assert collect_tuples(group_spellings(tokens_df, word_col="token")) == [
        ("spelling", None, "spelling", 2, 0, None)
    ]
    assert group_spellings(tokens_df.limit(0), word_col="token").isEmpty()
    with pytest.raises(ValueError, match="more frequent"):
        group_spellings(tokens_df, form_ratio=1)

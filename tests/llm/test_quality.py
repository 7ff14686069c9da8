"""Tests for text quality metrics against hand-computed values, and for host classification on synthetic data."""

from collections import Counter

import numpy as np
import pandas as pd
import pytest

from nextcover.llm.quality import (
    PRIOR_STRENGTH_BOUNDS,
    QualityRules,
    fit_beta_prior,
    classify_hosts,
    evaluate_quality,
    with_text_metrics,
)
from tests.llm.corpus import EDGE_CASE_TEXTS, make_random_text, split_words

SOURCE_TEXT_SCHEMA = "source string, text string"
COUNTS_SCHEMA = "n_docs long, n_failed long"


def test_text_metrics_match_hand_computed_values(table):
    expected = {
        None: (0, 0, 0, 0, 0),
        " \n \n": (0, 0, 0, 0, 0),
        "é😀 a\xa0b\x0b<#|>": (3, 9, 4, 0, 0),
        "x\ny\nx\n\n\nx\nx\r": (5, 5, 0, 2, 0),
        "a b c d e f g h 1 a b c d e f g h": (17, 17, 0, 0, 16),
        "a b c d e f g 1 a b c d e f g 2": (16, 16, 0, 0, 0),
        "x " + "a " * 9: (10, 10, 0, 0, 9),
    }
    metrics_df = with_text_metrics(table([(text,) for text in expected], "text string"))
    assert {row.text: row[1:] for row in metrics_df.collect()} == expected


def test_base_rules_at_threshold_boundaries(table, choose):
    repeated = make_random_text(choose, 15)
    texts = [
        make_random_text(choose, 19),
        make_random_text(choose, 20),
        *(f"{repeated} {make_random_text(choose, gap)} {repeated}" for gap in (69, 70)),
    ]
    result_df = evaluate_quality(
        table([(None, text) for text in texts], SOURCE_TEXT_SCHEMA)
    )
    outcomes = {
        row.text: (row.base_failed, row.kept, row.host_verdict)
        for row in result_df.collect()
    }
    assert [outcomes[text] for text in texts] == [
        (True, False, None),
        (False, True, None),
    ] * 2


def test_host_verdict_controls_filtering_and_small_host_stays_trusted(
    table, choose, as_if_huge
):
    def make_host_rows(name: str, n_clean: int, n_short: int) -> list[tuple[str, str]]:
        texts = [make_random_text(choose, 30) for _ in range(n_clean)] + [
            make_random_text(choose, 5) for _ in range(n_short)
        ]
        return [
            (name, text)
            for text in [*texts, make_random_text(choose, 30).replace(" ", " | ")]
        ]

    baseline_rows = [
        row for i in range(100) for row in make_host_rows(f"usual{i}", 18, 1)
    ]
    rows = [
        *baseline_rows,
        *make_host_rows("spam", 10, 89),
        *make_host_rows("mixed", 60, 39),
        *make_host_rows("tiny", 1, 1),
    ]
    results = (
        evaluate_quality(
            table(rows, SOURCE_TEXT_SCHEMA), QualityRules(tolerated_rate=0.1)
        )
        .where("NOT base_failed")
        .collect()
    )
    outcomes = {
        (row.source.rstrip("0123456789"), row.host_verdict, row.strict_failed, row.kept)
        for row in results
    }
    assert outcomes == {
        *(
            (name, "trusted", strict_failed, True)
            for name in ("usual", "tiny")
            for strict_failed in (False, True)
        ),
        ("mixed", "suspect", False, True),
        ("mixed", "suspect", True, False),
        ("spam", "blocked", False, False),
        ("spam", "blocked", True, False),
    }


def test_enforces_frequently_violated_rule_on_trusted_host(table, choose):
    # One synthetic low-quality text generator per strict rule.
    generators = {
        "symbols": lambda: make_random_text(choose, 30).replace(" ", "&&& "),
        "lines": lambda: make_random_text(choose, 30) + "\nmenu" * 4,
        "lengths": lambda: " ".join(
            make_random_text(choose, 9).replace(" ", "") for _ in range(30)
        ),
    }
    rows = [
        (host, make_random_text(choose, 30), "clean")
        for host in generators
        for _ in range(90)
    ]
    rows += [
        (host, generators[kind](), kind)
        for host in generators
        for kind in generators
        for _ in range(8 if kind == host else 1)
    ]
    results = evaluate_quality(
        table(rows, f"{SOURCE_TEXT_SCHEMA}, kind string")
    ).collect()
    assert {row.host_verdict for row in results} == {"trusted"} and not any(
        row.base_failed for row in results
    )
    assert all(row.kept == (row.kind != row.source) for row in results)


def test_enforcement_depends_on_failure_rate_not_count(table, choose):
    clean_text = make_random_text(choose, 30)
    noisy_text = make_random_text(choose, 30).replace(" ", "&&& ")
    rows = (
        [("large", clean_text)] * 20_000
        + [("large", noisy_text)] * 60
        + [("small", clean_text)] * 40
        + [("small", noisy_text)] * 3
    )
    result_df = (
        evaluate_quality(table(rows, SOURCE_TEXT_SCHEMA))
        .where("strict_failed")
        .select("source", "kept")
        .distinct()
    )
    assert dict(result_df.collect()) == {"large": True, "small": False}


def test_all_columns_match_reference_implementation(table, choose):
    def make_text(noise_rate):
        clean_text = make_random_text(choose, 30)
        noisy_texts = [
            None,
            "short",
            f"{clean_text} {clean_text}",
            clean_text.replace(" ", " # "),
            clean_text + "\nx" * 5,
            " ".join(clean_text),
        ]
        return (
            choose.choice(noisy_texts) if choose.random() < noise_rate else clean_text
        )

    def compute_metrics(text):
        words = split_words(text)
        lines = [line for line in (text or "").split("\n") if split_words(line)]
        ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
        ngram_counts = Counter(ngrams)
        chars = "".join(words)
        repeated_positions = {
            start + offset
            for start, ngram in enumerate(ngrams)
            if ngram_counts[ngram] > 1
            for offset in range(8)
        }
        n_symbols = sum(map(chars.count, "#*$%&|<>"))
        return (
            len(words),
            len(chars),
            n_symbols,
            len(lines) - len(set(lines)),
            len(repeated_positions),
        )

    rows = [
        (f"h{host}", make_text((host / 24) ** 4))
        for host in range(24)
        for _ in range(choose.randint(2, 90))
    ]
    hosts = pd.Series(host for host, _ in rows)
    n_words, n_chars, n_symbols, n_duplicate_lines, n_repeated_words = np.transpose(
        [compute_metrics(text) for _, text in rows]
    )

    def estimate_host_rates(failed):
        observed = pd.Series(failed).groupby(hosts).mean()
        n_docs = hosts.value_counts()
        bernoulli_var = observed.mean() * (1 - observed.mean())
        mean_inverse_n = (1 / n_docs).mean()
        strength = np.clip(
            bernoulli_var
            * (1 - mean_inverse_n)
            / max(observed.var(ddof=0) - bernoulli_var * mean_inverse_n, 1e-12)
            - 1,
            *PRIOR_STRENGTH_BOUNDS,
        )
        smoothed = (observed * n_docs + observed.mean() * strength) / (
            n_docs + strength
        )
        return (
            smoothed[hosts].to_numpy(),
            np.minimum(smoothed, observed)[hosts].to_numpy(),
        )

    base_failed = (n_words < 20) | (10 * n_repeated_words > 3 * n_words)
    strict_failures = np.array(
        [
            10 * n_symbols > n_words,
            100 * n_duplicate_lines > 3 * n_words,
            (n_chars < 2 * n_words) | (n_chars > 15 * n_words),
        ]
    )
    smoothed_rate, capped_rate = estimate_host_rates(
        base_failed | strict_failures.any(axis=0)
    )
    verdicts = np.select(
        [capped_rate > 0.5, capped_rate > 0.25], ["blocked", "suspect"], "trusted"
    )
    fails_enforced_rule = np.any(
        [
            failed & ((estimate_host_rates(failed)[1] > 0.02) | (capped_rate > 0.25))
            for failed in strict_failures
        ],
        axis=0,
    )
    kept = ~(base_failed | fails_enforced_rule | (capped_rate > 0.5))
    expected = [
        n_words,
        n_chars,
        n_symbols,
        n_duplicate_lines,
        n_repeated_words,
        base_failed,
        strict_failures.any(axis=0),
        smoothed_rate,
        kept,
    ]
    indexed_df = table(
        [(n, *row) for n, row in enumerate(rows)], f"n int, {SOURCE_TEXT_SCHEMA}"
    )
    actual = evaluate_quality(indexed_df).orderBy("n").toPandas()
    assert (
        list(actual.pop("host_verdict")) == list(verdicts) and len(set(verdicts)) == 3
    )
    np.testing.assert_allclose(
        actual.iloc[:, 3:].to_numpy(float), np.transpose(expected)
    )


def test_fit_beta_prior_recovers_distribution_parameters(table):
    rng = np.random.default_rng(5)
    sizes = rng.integers(1, 200, 4000)
    counts = zip(
        sizes.tolist(), rng.binomial(sizes, rng.beta(2, 8, 4000)).tolist(), strict=True
    )
    assert fit_beta_prior(table(counts, COUNTS_SCHEMA)) == pytest.approx(
        (2, 8), rel=0.1
    )
    assert sum(fit_beta_prior(table([(10, 1)] * 3, COUNTS_SCHEMA))) == pytest.approx(
        PRIOR_STRENGTH_BOUNDS[1]
    )


def test_clean_host_stays_trusted_in_low_quality_corpus(table):
    clean_host = (
        classify_hosts(table([(100, 90)] * 300 + [(1, 0)], COUNTS_SCHEMA))
        .where("n_docs = 1")
        .first()
    )
    assert clean_host.host_rate > 0.5 and clean_host.host_verdict == "trusted"


def test_duplicate_documents_count_toward_host_rate(table, choose):
    rows = [("a", make_random_text(choose, 30)) for _ in range(100)] + [
        ("a", "one short page")
    ] * 5000
    ((rate, verdict),) = (
        evaluate_quality(table(rows, SOURCE_TEXT_SCHEMA))
        .select("host_rate", "host_verdict")
        .distinct()
        .collect()
    )
    assert rate == pytest.approx(5000 / 5100) and verdict == "blocked"


@pytest.mark.parametrize(("hot_host", "keeps_good"), [("a", False), ("b", True)])
def test_handles_edge_cases_duplicate_rows_and_column_name_collisions(
    table, choose, hot_host, keeps_good
):
    clean_texts = [make_random_text(choose, count) for count in [*[30] * 40, 50_000]]
    rows = [
        ("a", text, "h", "k")
        for text in [*EDGE_CASE_TEXTS, *clean_texts, clean_texts[0]]
    ]
    rows += [(hot_host, "a hot short copy", "h", "k")] * 100
    results = evaluate_quality(
        table(rows, f"{SOURCE_TEXT_SCHEMA}, host string, kept string")
    ).collect()
    assert len(results) == len(rows) and {row.host for row in results} == {"h"}
    assert sorted(row.text for row in results if row.kept) == (
        sorted([*clean_texts, clean_texts[0]]) if keeps_good else []
    )


def test_empty_input(table):
    assert evaluate_quality(table([], SOURCE_TEXT_SCHEMA)).collect() == []

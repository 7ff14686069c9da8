"""Document quality rules and host-level quality classification."""

from collections import Counter
from dataclasses import dataclass
from functools import reduce
from operator import or_

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nextcover.llm.frames import (
    enrich_with_lookup,
    make_struct,
    to_utf8_bytes,
    with_struct_fields,
    workspace,
)
from nextcover.llm.workers import make_row_udf
from nextcover.runtime import materialize

TEXT_METRICS_SCHEMA = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long"
REPEAT_WINDOW = 8
PRIOR_STRENGTH_BOUNDS = (2.0, 1000.0)
"""Lower and upper bounds on the prior's effective sample size, in documents."""

_SYMBOLS = b"#*$%&|<>"
_WHITESPACE_AND_CONTINUATION_BYTES = b" \t\n\v\f\r" + bytes(range(0x80, 0xC0))


@dataclass(frozen=True)
class QualityRules:
    """Quality thresholds. Base rules apply to every document; strict rules only to hosts with high failure rates."""

    min_words: int = 20
    max_repeat_percent: int = 30
    max_symbol_percent: int = 10
    max_dup_lines_per_100_words: int = 3
    mean_word_lengths: tuple[int, int] = (2, 15)
    tolerated_rate: float = 0.02
    suspect_rate: float = 0.25
    blocked_rate: float = 0.5

    def base_failed(self) -> Column:
        """Return a predicate on the text metrics that is true if the text is too short or too repetitive."""
        n_words = F.col("n_words")
        return (n_words < self.min_words) | (
            100 * F.col("n_repeat_words") > self.max_repeat_percent * n_words
        )

    def strict_failures(self) -> dict[str, Column]:
        """Return a failure predicate for each strict rule: symbol ratio, duplicate lines and mean word length."""
        n_words, (min_length, max_length) = F.col("n_words"), self.mean_word_lengths
        return {
            "symbols": 100 * F.col("n_symbols") > self.max_symbol_percent * n_words,
            "dup_lines": 100 * F.col("n_dup_lines")
            > self.max_dup_lines_per_100_words * n_words,
            "word_length": ~F.col("word_chars").between(
                min_length * n_words, max_length * n_words
            ),
        }

    def strict_failed(self) -> Column:
        """Return a predicate on the text metrics that is true if any strict rule fails."""
        return reduce(or_, self.strict_failures().values())


def evaluate_quality(
    docs: DataFrame,
    rules: QualityRules = QualityRules(),
    host: str | Column = "source",
    text_col: str = "text",
) -> DataFrame:
    """Add the text metrics, ``base_failed``, ``strict_failed``, ``host_rate``, ``host_verdict`` and ``kept``.

    A document that fails a base rule is always rejected. Otherwise the result depends on its host's verdict from
    :func:`classify_hosts`: ``blocked`` rejects every document, ``suspect`` enforces all strict rules, and ``trusted``
    enforces each strict rule for which both the smoothed and the observed failure rate exceed ``tolerated_rate``.

    Null and empty texts have all-zero metrics and fail. A null host has no rate or verdict, so only the base rules
    apply. Duplicate texts all count towards their host's rates, and duplicates on the same host get the same result.
    """
    host_key = (F.col(host) if isinstance(host, str) else host).cast("string")
    strict_failures = rules.strict_failures()
    count_conditions = {
        "n_docs": F.lit(True),
        "n_failed": rules.base_failed() | rules.strict_failed(),
        **strict_failures,
    }
    metrics_df = with_text_metrics(
        docs.select(host_key.alias("host"), F.col(text_col).alias("text")).filter(
            "host IS NOT NULL"
        )
    )
    with workspace(docs.sparkSession) as stage:
        host_counts = stage(
            metrics_df.groupBy("host").agg(
                *(
                    F.count_if(cond).alias(name)
                    for name, cond in count_conditions.items()
                )
            )
        )
        enforced_flags = [
            (
                _smoothed_failure_rates(host_counts, rule)[1] > rules.tolerated_rate
            ).alias(rule)
            for rule in strict_failures
        ]
        host_lookup = materialize(
            classify_hosts(host_counts, rules).select(
                "host", "host_rate", "host_verdict", *enforced_flags
            )
        )

    def build_result(host_row: Column) -> Column:
        verdict = host_row["host_verdict"]
        violations = (
            failed & (host_row[rule] | (verdict == "suspect"))
            for rule, failed in strict_failures.items()
        )
        is_rejected = rules.base_failed() | reduce(
            or_, violations, verdict == "blocked"
        ).eqNullSafe(True)
        failure_flags = {
            "base_failed": rules.base_failed(),
            "strict_failed": rules.strict_failed(),
        }
        return make_struct(
            **failure_flags,
            host_rate=host_row["host_rate"],
            host_verdict=verdict,
            kept=~is_rejected
        )

    # Recompute the metrics, because joining the earlier ones back would shuffle all the text.
    return enrich_with_lookup(
        with_text_metrics(docs, text_col),
        host_key,
        host_lookup,
        build_result,
        hot_keys=True,
    )


def classify_hosts(
    host_counts: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Add ``host_rate`` and ``host_verdict``, computed from each host's ``n_docs`` and ``n_failed``.

    The rate is the posterior mean under a beta prior fitted to all hosts, so a few failures do not flag a small host.
    The prior alone cannot flag a host either: its observed rate must also exceed the threshold.
    """
    smoothed_rate, conservative_rate = _smoothed_failure_rates(host_counts, "n_failed")
    verdict = F.when(conservative_rate > rules.blocked_rate, "blocked").when(
        conservative_rate > rules.suspect_rate, "suspect"
    )
    return host_counts.withColumns(
        {"host_rate": smoothed_rate, "host_verdict": verdict.otherwise("trusted")}
    )


def _smoothed_failure_rates(
    host_counts: DataFrame, failures_col: str
) -> tuple[Column, Column]:
    """Return each host's smoothed rate for ``failures_col``, and the minimum of the smoothed and observed rates."""
    alpha, beta = fit_beta_prior(
        host_counts.select("n_docs", F.col(failures_col).alias("n_failed"))
    )
    smoothed_rate = (F.col(failures_col) + alpha) / (F.col("n_docs") + alpha + beta)
    return smoothed_rate, F.least(smoothed_rate, F.col(failures_col) / F.col("n_docs"))


def fit_beta_prior(host_counts: DataFrame) -> tuple[float, float]:
    """Estimate alpha and beta by the method of moments, from the between-host variance in excess of sampling noise.

    Hosts are weighted equally so that the largest does not dominate the prior. With no excess variance, the prior
    strength is set to its upper bound.
    """
    moment_exprs = [
        "avg(n_failed / n_docs)",
        "var_pop(n_failed / n_docs)",
        "avg(1 / n_docs)",
    ]
    mean, variance, mean_inverse_size = (
        value or 0.0 for value in host_counts.selectExpr(*moment_exprs).first()
    )
    bernoulli_variance = mean * (1 - mean)
    excess_variance = variance - bernoulli_variance * mean_inverse_size
    strength = (
        bernoulli_variance * (1 - mean_inverse_size) / excess_variance - 1
        if excess_variance > 1e-12
        else np.inf
    )
    strength = float(np.clip(strength, *PRIOR_STRENGTH_BOUNDS))
    return mean * strength, (1 - mean) * strength


def with_text_metrics(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """Add the text metrics used by the quality rules. Words are split on ASCII whitespace.

    ``word_chars`` counts the code points in words and ``n_symbols`` the characters ``#*$%&|<>``. ``n_dup_lines`` counts
    non-blank lines that duplicate an earlier line, and ``n_repeat_words`` the words covered by a repeated word 8-gram.
    """
    return with_struct_fields(
        docs,
        make_row_udf(_compute_text_metrics, TEXT_METRICS_SCHEMA)(
            to_utf8_bytes(text_col)
        ),
    )


def _compute_text_metrics(text: bytes) -> tuple[int, int, int, int, int]:
    words = text.split()
    lines = [line for line in text.split(b"\n") if line.strip()]
    word_chars = len(text.translate(None, _WHITESPACE_AND_CONTINUATION_BYTES))
    n_symbols = len(text) - len(text.translate(None, _SYMBOLS))
    return (
        len(words),
        word_chars,
        n_symbols,
        len(lines) - len(set(lines)),
        _count_repeated_words(words),
    )


def _count_repeated_words(words: list[bytes]) -> int:
    ngrams = list(zip(*(words[offset:] for offset in range(REPEAT_WINDOW))))
    if len(set(ngrams)) == len(ngrams):
        return 0
    ngram_counts = Counter(ngrams)
    repeat_starts = [
        start for start, ngram in enumerate(ngrams) if ngram_counts[ngram] > 1
    ]
    return REPEAT_WINDOW + int(np.minimum(np.diff(repeat_starts), REPEAT_WINDOW).sum())

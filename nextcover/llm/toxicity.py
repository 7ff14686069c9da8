"""Toxicity scoring with a positive-unlabelled (PU) classifier trained on confirmed toxic examples and unlabelled text.

No document is assumed to be non-toxic. The features are the distinct words of the full text, their prefixes and their
character n-grams. A term is therefore recognised with unseen suffixes, and can also be learned from compound words and
from scripts that are written without spaces.
"""

import re
from collections import Counter
from collections.abc import Collection, Iterator, Mapping
from dataclasses import dataclass
from math import fsum, inf

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nextcover.llm.frames import Stage, text_or_empty, to_utf8_bytes, workspace
from nextcover.llm.positive_unlabelled import (
    SparseExamples,
    fit_non_negative_risk,
    sigmoid,
)
from nextcover.llm.workers import iter_bounded_slices, make_row_udf
from nextcover.operators.skew import scalar_aggregate
from nextcover.runtime import distribute_package

MAX_EXAMPLES = 20_000
STEM_LENGTHS = range(3, 8)
MIN_EVIDENCE = 6.0
"""Feature selection threshold on the log-likelihood ratio that a feature is more frequent in toxic text. Half the best
feature's ratio is used if that is lower, so that a model can still be trained on very few examples."""

_WORD_PATTERN = re.compile(r"\w+")
# Characters from U+2E80 up represent syllables or whole words, so a bigram is as informative as five letters.
_CHAR_NGRAM_PATTERN = re.compile(r"(?=([\u2e80-\U0010ffff]{2}|\w{5}))")


@dataclass(frozen=True)
class ToxicityModel:
    """Linear model with per-feature weights and a bias. Both are plain, JSON-serializable values."""

    weights: Mapping[str, float]
    bias: float

    def score(
        self, docs: DataFrame, text_col: str = "text", score_col: str = "score"
    ) -> DataFrame:
        """Add each row's probability of being toxic. Null and empty texts get the model's lowest score."""
        matcher = FeatureMatcher(self.weights)
        weights = list(self.weights.values())
        bias = self.bias

        def predict_probability(text: bytes) -> float:
            return float(
                sigmoid(
                    bias + fsum(weights[index] for index in matcher.numbers_in(text))
                )
            )

        return docs.withColumn(
            score_col,
            make_row_udf(predict_probability, "double")(to_utf8_bytes(text_col)),
        )


class FeatureMatcher:
    """Matches a fixed feature vocabulary in one Aho-Corasick pass, without extracting all of a text's features."""

    def __init__(self, features: Collection[str]):
        self._automaton = ahocorasick.Automaton()
        for index, feature in enumerate(features):
            self._automaton.add_word(feature, index)
        self._automaton.make_automaton()

    def numbers_in(self, text: bytes) -> list[int]:
        """Return the sorted indices of the vocabulary features that :func:`text_features` would extract."""
        matches = (
            self._automaton.iter(f" {' '.join(_words(text))} ")
            if len(self._automaton)
            else ()
        )
        return sorted({index for _, index in matches})


def fit_toxicity(
    toxic: DataFrame,
    unlabelled: DataFrame,
    prior: float,
    max_examples: int = MAX_EXAMPLES,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> ToxicityModel:
    """Train a model from the ids of confirmed ``toxic`` documents and the ``unlabelled`` corpus with their texts.

    ``prior`` is the fraction of toxic documents in the corpus. Training uses at most ``max_examples`` documents from
    each input, sampled by id hash, and every feature that passes the likelihood-ratio test on them. Only those features
    are collected to the driver; if they exceed ``spark.driver.maxResultSize``, training fails rather than dropping any.

    Rows with a null id are ignored, and duplicate ids keep only the first text in alphabetical order. The model
    predicts the prior for every text if the prior is 0 or 1, if there are no toxic examples, or if none of their
    features is at least twice as frequent as in the corpus.
    """
    if not 0 <= prior <= 1:
        raise ValueError("prior must be from 0 to 1")
    if prior in (0, 1):
        return ToxicityModel({}, inf if prior else -inf)
    distribute_package()

    def sample_ids(df: DataFrame, is_positive: bool) -> DataFrame:
        ids = df.select(F.col(id_col).cast("long").alias("id")).dropna().distinct()
        return (
            ids.orderBy(F.xxhash64("id"))
            .limit(max_examples)
            .withColumn("is_positive", F.lit(is_positive))
        )

    sampled_ids = F.broadcast(
        sample_ids(toxic, True).union(sample_ids(unlabelled, False))
    )
    texts = unlabelled.select(
        F.col(id_col).cast("long").alias("id"), text_or_empty(text_col).alias("text")
    )
    with workspace(unlabelled.sparkSession) as stage:
        examples = stage(
            texts.join(sampled_ids, "id")
            .groupBy("id", "is_positive")
            .agg(F.expr("binary(min(text)) AS text"))
        )
        features = _select_features(examples, stage)
        if not features:
            return ToxicityModel({}, float(np.log(prior / (1 - prior))))
        weights, bias = fit_non_negative_risk(
            _encode_examples(examples, features), len(features), prior
        )
    return ToxicityModel(
        {
            name: weight
            for name, weight in zip(features, weights.tolist(), strict=True)
            if weight
        },
        bias,
    )


def text_features(text: bytes) -> set[str]:
    """Extract lowercase words (space-padded), their prefixes (with a leading space) and their character n-grams."""
    words = {f" {word} " for word in _words(text)}
    prefixes = (word[: length + 1] for word in words for length in STEM_LENGTHS)
    return words.union(prefixes, _CHAR_NGRAM_PATTERN.findall("".join(words)))


def _words(text: bytes) -> set[str]:
    return set(_WORD_PATTERN.findall(text.decode(errors="replace").lower()))


def _select_features(examples: DataFrame, stage: Stage) -> list[str]:
    """Return the features that are at least twice as frequent in toxic examples and pass the likelihood-ratio test."""
    n_toxic, n_total = examples.selectExpr("count_if(is_positive)", "count(*)").first()
    if not 0 < n_toxic < n_total:
        return []
    counts = examples.mapInArrow(
        _count_features, "feature string, toxic long, other long"
    ).groupBy("feature")
    counts = counts.agg(F.sum("toxic").alias("toxic"), F.sum("other").alias("other"))
    toxic = F.col("toxic")
    other = F.col("other") + 0.5
    toxic_fraction = n_toxic / n_total
    log_likelihood_ratio = toxic * F.log(
        toxic / (toxic + other) / toxic_fraction
    ) + other * F.log(other / (toxic + other) / (1 - toxic_fraction))
    candidates = stage(
        counts.filter(toxic / toxic_fraction >= 2 * other / (1 - toxic_fraction))
    )
    selected = candidates.filter(
        log_likelihood_ratio
        >= scalar_aggregate(
            candidates, F.least(F.lit(MIN_EVIDENCE), F.max(log_likelihood_ratio) / 2)
        )
    )
    return [
        row.feature
        for row in selected.orderBy(log_likelihood_ratio.desc(), "feature")
        .select("feature")
        .collect()
    ]


def _count_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for texts, labels in iter_bounded_slices(batch["text"], batch["is_positive"]):
            counts_by_label = other_counts, toxic_counts = Counter(), Counter()
            for text, is_positive in zip(
                texts.to_pylist(), labels.to_pylist(), strict=True
            ):
                counts_by_label[is_positive].update(text_features(text))
            if names := list(other_counts.keys() | toxic_counts.keys()):
                columns = [
                    names,
                    [toxic_counts[name] for name in names],
                    [other_counts[name] for name in names],
                ]
                yield pa.record_batch(columns, names=["feature", "toxic", "other"])


def _encode_examples(examples: DataFrame, features: list[str]) -> SparseExamples:
    encode_udf = make_row_udf(FeatureMatcher(features).numbers_in, "array<int>")
    table = examples.select(
        "id", "is_positive", encode_udf("text").alias("features")
    ).toArrow()
    table = table.sort_by([("id", "ascending"), ("is_positive", "ascending")])
    feature_indices = table["features"].combine_chunks()
    return SparseExamples(
        feature_indices.value_parent_indices().to_numpy(),
        feature_indices.flatten().to_numpy(),
        table["is_positive"].to_numpy(),
    )

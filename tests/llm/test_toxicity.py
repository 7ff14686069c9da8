"""Tests for positive-unlabelled learning, evaluated by accuracy on unseen documents."""

import numpy as np
import pyarrow.parquet as pq
import pytest

from nextcover.llm import jobs, positive_unlabelled
from nextcover.llm.positive_unlabelled import (
    SparseExamples,
    fit_non_negative_risk,
    sigmoid,
)
from nextcover.llm.toxicity import (
    FeatureMatcher,
    ToxicityModel,
    fit_toxicity,
    text_features,
)
from tests.llm.corpus import DOCUMENT_SCHEMA, EDGE_CASE_TEXTS, make_random_text

# Synthetic words used as placeholders for toxic terms.
TOXIC_STEMS = ["grobnik", "zarvug", "plixot"]


def make_toxic_text(rng) -> str:
    return f"{make_random_text(rng, 20)} {rng.choice(TOXIC_STEMS)}{rng.choice(['', 's', 'ish'])}! {make_random_text(rng, 9)}"


@pytest.mark.parametrize("max_examples", [300, 20_000])
def test_detects_toxic_documents_from_positive_and_unlabelled_examples(
    table, choose, max_examples
):
    rows = [
        (
            doc_id,
            make_random_text(choose, 30) if doc_id % 5 else make_toxic_text(choose),
        )
        for doc_id in range(800)
    ]
    edge_case_rows = [(None, "x"), *rows[:20], *enumerate(EDGE_CASE_TEXTS, start=900)]
    positives_df = table(
        [(None,), (0,), (7000,), *((doc_id,) for doc_id in range(0, 800, 15))],
        "doc_id long",
    )
    model = fit_toxicity(
        positives_df,
        table(rows + edge_case_rows, DOCUMENT_SCHEMA),
        prior=0.2,
        max_examples=max_examples,
    )
    toxic_texts = [make_toxic_text(choose) for _ in range(50)] + [
        f"{make_random_text(choose, 5000)} GROBNIKERY"
    ]
    clean_texts = [make_random_text(choose, 30) for _ in range(50)] + EDGE_CASE_TEXTS
    scores = [
        row.score
        for row in model.score(
            table(enumerate(toxic_texts + clean_texts), DOCUMENT_SCHEMA)
        ).collect()
    ]
    assert (
        min(scores[: len(toxic_texts)]) > 0.5 and max(scores[len(toxic_texts) :]) < 0.3
    )


@pytest.mark.parametrize("n_insults", [400, 1200])
def test_learns_every_term_in_large_toxic_vocabulary(table, choose, n_insults):
    # Random strings act as placeholders for unrelated insults.
    insults = [
        "".join(choose.choices("abcdefghijklmnopqrstuvwxyz", k=8))
        for _ in range(n_insults)
    ]
    toxic_texts = [f"some {insult} words" for insult in insults]
    texts = toxic_texts * 15 + ["some plain words"] * (135 * n_insults)
    positives_df = table([(doc_id,) for doc_id in range(15 * n_insults)], "doc_id long")
    model = fit_toxicity(
        positives_df,
        table(enumerate(texts), DOCUMENT_SCHEMA),
        prior=0.1,
        max_examples=len(texts),
    )
    test_texts = [f"{make_random_text(choose, 5)} {insult}" for insult in insults]
    scores = [
        row.score
        for row in model.score(
            table(enumerate([*test_texts, "other plain words"]), DOCUMENT_SCHEMA)
        ).collect()
    ]
    assert min(scores[:-1]) > 0.5 and scores[-1] < 0.3


@pytest.mark.parametrize(
    ("letters", "term"),
    [(range(0x4E00, 0x5A00), "\u9f98\u9f99"), (range(97, 123), TOXIC_STEMS[0])],
)
def test_detects_term_in_text_without_whitespace(table, choose, letters, term):
    # Surround a synthetic toxic term with random characters.
    def make_sentence(infix):
        return infix.join(
            "".join(map(chr, choose.choices(letters, k=20))) for _ in range(2)
        )

    rows = [
        (doc_id, make_sentence("" if doc_id % 5 else term)) for doc_id in range(500)
    ]
    positives_df = table([(doc_id,) for doc_id in range(0, 500, 10)], "doc_id long")
    test_df = table(enumerate(map(make_sentence, ["", term] * 50)), DOCUMENT_SCHEMA)
    scored_rows = (
        fit_toxicity(positives_df, table(rows, DOCUMENT_SCHEMA), prior=0.2)
        .score(test_df)
        .collect()
    )
    assert [row.score >= 0.3 for row in scored_rows] == [False, True] * 50


def test_feature_matcher_agrees_with_text_features(choose):
    texts = [make_random_text(choose, 300).encode() for _ in range(5)]
    vocabulary = sorted(set().union(*map(text_features, texts)))
    for text in texts:
        assert {
            vocabulary[index] for index in FeatureMatcher(vocabulary).numbers_in(text)
        } == text_features(text)


def test_small_training_set_predicts_both_classes(spark, small_tables):
    assert {
        row.predicted for row in jobs.toxicity_scores(spark, small_tables).collect()
    } == {0, 1}


def test_fit_minimises_reference_risk():
    rng = np.random.default_rng(1)
    is_toxic = np.arange(600) < 200
    is_positive = np.arange(600) < 100
    features = rng.random((600, 2)) < np.where(
        is_toxic[:, None], [0.8, 0.3], [0.05, 0.3]
    )

    def compute_risk(*parameters):
        scores = sigmoid(features @ parameters[:2] + parameters[2])
        negative_risk = scores[~is_positive].mean() - 0.2 * scores[is_positive].mean()
        penalty = 0.2 * positive_unlabelled.L1_PENALTY * sum(parameters[:2])
        return 0.2 * (1 - scores[is_positive].mean()) + max(0, negative_risk) + penalty

    weights, bias = fit_non_negative_risk(
        SparseExamples(*np.nonzero(features), is_positive), 2, prior=0.2
    )
    grid_search_risk = min(
        compute_risk(w1, w2, -offset)
        for w1 in range(20)
        for w2 in range(6)
        for offset in range(12)
    )
    assert compute_risk(*weights, bias) < grid_search_risk + 1e-3


def test_overfitting_positives_does_not_push_negative_risk_below_zero():
    # Each of the 20 positives has a unique feature; the unlabelled examples have no features.
    examples = SparseExamples(np.arange(20), np.arange(20), np.arange(120) < 20)
    weights, bias = fit_non_negative_risk(examples, 20, prior=0.4)
    assert sigmoid(bias) - 0.4 * sigmoid(weights + bias).mean() > -0.01


@pytest.mark.parametrize("prior", [0.0, 0.1, 1.0])
def test_empty_training_set_falls_back_to_prior(table, prior):
    model = fit_toxicity(table([], "doc_id long"), table([], DOCUMENT_SCHEMA), prior)
    assert model.score(
        table([(1, "any")], DOCUMENT_SCHEMA)
    ).first().score == pytest.approx(prior)
    assert model.score(table([], DOCUMENT_SCHEMA)).collect() == []


def test_score_depends_only_on_text_and_overwrites_existing_column(table):
    rows = [(1, "Bad bad", "x"), (None, "Bad bad", "y"), (2, None, "z")]
    scored_df = ToxicityModel({"bad ": 2.0}, -2.0).score(
        table(rows, f"{DOCUMENT_SCHEMA}, score string")
    )
    assert scored_df.columns == ["doc_id", "text", "score"]
    assert [row.score for row in scored_df.collect()] == pytest.approx(
        [0.5, 0.5, 1 / (1 + np.e**2)]
    )


def test_classifies_holdout_documents_without_label_leakage(
    spark, sample_tables, tmp_path
):
    scored = jobs.toxicity_scores(spark, sample_tables).toPandas().set_index("doc_id")
    labels = pq.read_table(f"{sample_tables}/labels.parquet").to_pandas()
    holdout = labels.join(scored, "doc_id").query("held_out")
    assert (
        holdout.query("toxic == 1").predicted.mean() > 0.6
        and holdout.query("toxic == 0").predicted.mean() < 0.05
    )

    labels.loc[holdout.index, "toxic"] = 1 - holdout.toxic
    labels.to_parquet(tmp_path / "labels.parquet")
    (tmp_path / "documents.parquet").symlink_to(f"{sample_tables}/documents.parquet")
    rescored = jobs.toxicity_scores(spark, str(tmp_path)).toPandas().set_index("doc_id")
    assert rescored.score.to_dict() == scored.score.to_dict()

"""Tests for the trained cross-sell recommenders, on data where gender determines the preferred half of the catalogue."""

from pathlib import Path

import numpy as np
import pandas as pd
import pytest

from nextcover.models import ownership, propensity
from nextcover.models import propensity
from nextcover.models.factors import (
    EpochState,
    FactorModel,
    FactorSettings,
    factor_scores,
    compute_loss_gradient,
)
from nextcover.models.forests import ForestSettings
from nextcover.models.propensity import Propensity, labelled, get_trainable_products
from nextcover.plans.recommendation import cross_sell
from tests.comparing import (
    assert_ranked,
    assert_same_rows,
    run_sql_statement,
    collect_tuples,
)

N_PRODUCTS = 8


@pytest.fixture(scope="module")
def owned(planted_book):
    return {
        row["client_id"]: set(row["portfolio"])
        for row in run_sql_statement("portfolios", planted_book).to_pylist()
    }


def read_exported_csv(store, name):
    return pd.concat(map(pd.read_csv, sorted(Path(store.current(name)).glob("*.csv"))))


def assert_top_k_unowned(recs, portfolios, k):
    """Assert that each client gets ``k`` ranked unowned products, or all of them if fewer than ``k`` remain."""
    assert_ranked(recs, ["client_id"])
    assert not any(
        product in portfolios[client]
        for client, product in zip(recs.client_id, recs.product_id, strict=True)
    )
    expected = {
        client: min(k, N_PRODUCTS - len(products))
        for client, products in portfolios.items()
    }
    assert recs.groupby("client_id").product_id.nunique().to_dict() == expected


def compute_in_segment_share(recs):
    top_recs = recs[recs["rank"] == 1]
    return ((top_recs.product_id > 4) == (top_recs.client_id % 2 == 1)).mean()


def test_joint_fit_matches_per_product_fit(table, store):
    rows = (
        [(["young"], [1, 9])] * 30
        + [(["young"], [2, 9])] * 5
        + [(["old"], [2, 3, 9])] * 2
        + [(["old"], [1, 2, 9])] * 13
    )
    examples_df = table(rows, "traits ARRAY<STRING>, targets ARRAY<BIGINT>")
    assert get_trainable_products(examples_df, min_positives=3) == [1, 2]

    def fit(products):
        return Propensity.fit(labelled(examples_df, products), products)

    test_df = table(
        [([age], product) for age in ("young", "old", "new") for product in (2, 3)],
        "traits ARRAY<STRING>, product_id BIGINT",
    )
    joint_model = fit([1, 2])
    scores = [score for _, _, score in collect_tuples(joint_model.score(test_df))]
    assert scores == pytest.approx(
        [score for _, _, score in collect_tuples(fit([2]).score(test_df))], abs=1e-3
    )
    assert scores[0] < 0.5 < scores[2] and scores[1::2] == [None] * 3

    joint_model.save(store, "classifiers")
    assert_same_rows(
        Propensity.load(store, "classifiers").score(test_df), joint_model.score(test_df)
    )


def test_profile_recommender_predicts_ownership_for_holdout_buyers(
    spark, planted_book, owned, store
):
    recs = cross_sell.recommend_by_profile(spark, planted_book, store.root).toPandas()
    assert_top_k_unowned(recs, owned, 5)
    assert recs.product_auc.min() > 0.65 and recs.score.between(0, 1).all()
    assert compute_in_segment_share(recs) > 0.8
    assert len(read_exported_csv(store, "recommendations/profile")) == len(recs)
    assert store.latest("profile_classifiers")

    review_sheet = read_exported_csv(store, "review_sheet")
    assert (
        len(review_sheet.merge(recs[recs["rank"] == 1], on=["client_id", "product_id"]))
        == len(review_sheet)
        == 30
    )
    assert review_sheet.score.is_monotonic_decreasing and {
        "age",
        "gender",
        "holdings",
    } <= set(review_sheet.columns)


def test_hybrid_recommender_covers_buyers_and_cold_start_clients(
    spark, planted_book, owned, store
):
    recs = cross_sell.recommend_hybrid(spark, planted_book, store.root).toPandas()
    cold_start_clients = {len(owned): set(), len(owned) + 1: set()}
    assert_top_k_unowned(
        recs,
        {client: products for client, products in owned.items() if client >= 2}
        | cold_start_clients,
        5,
    )
    assert len(read_exported_csv(store, "recommendations/hybrid")) == len(recs)

    content_recs = recs[recs.method == "content"]
    assert (
        set(content_recs.client_id) == set(cold_start_clients)
        and content_recs.neighbour_score.isna().all()
    )
    assert content_recs.score.equals(content_recs.content_score)
    assert set(
        content_recs.query(f"client_id == {len(owned)} and rank <= 4").product_id
    ) == {1, 2, 3, 4}

    expected = (
        run_sql_statement("neighbour_product_scores", planted_book)
        .to_pandas()
        .rename(columns={"score": "expected"})
    )
    hybrid_recs = recs[recs.method == "hybrid"].merge(expected, how="left")
    np.testing.assert_allclose(
        hybrid_recs.neighbour_score, hybrid_recs.expected, atol=1e-9
    )
    np.testing.assert_allclose(
        hybrid_recs.score,
        0.7 * hybrid_recs.expected + 0.3 * hybrid_recs.content_score,
        atol=1e-9,
    )


def test_sequence_recommender_predicts_last_purchase_from_history(
    spark, planted_book, owned, store
):
    recs = cross_sell.recommend_by_sequence(spark, planted_book, store.root).toPandas()
    repeat_clients = (
        run_sql_statement("stream_client_state", planted_book)
        .to_pandas()
        .query("n_purchases >= 2")
        .client_id
    )
    assert_top_k_unowned(recs, {client: owned[client] for client in repeat_clients}, 5)
    assert len(read_exported_csv(store, "recommendations/sequence")) == len(recs)
    # 20% of the targets are random, so an AUC near 1 would indicate target leakage.
    metrics = store.read_log("logs/recommend_by_sequence").first()
    assert 0.7 < metrics.mean_auc < 0.95 and metrics.hr5 > 0.85
    assert metrics.n_queries == round(len(repeat_clients) / 5)


def test_factor_recommender_predicts_future_purchases(
    spark, planted_book, owned, store
):
    recs = cross_sell.recommend_by_factors(spark, planted_book, store.root).toPandas()
    assert_top_k_unowned(recs, owned, 3)
    assert set(recs.test_auc) == {
        store.read_log("logs/recommend_by_factors").first().mean_auc
    }
    assert recs.test_auc.min() > 0.7 and compute_in_segment_share(recs) > 0.8
    assert len(read_exported_csv(store, "recommendations/factors")) == len(recs)


@pytest.mark.parametrize("dimensions", [2, 64])
def test_factor_scores_match_for_identical_clients_and_use_traits_for_cold_start(
    table, dimensions
):
    def make_client(client_id):
        segment = client_id % 2
        return (
            client_id,
            [] if client_id < 20 else [10 * segment + 1, 10 * segment + 2],
            [f"side={segment}"],
        )

    clients_df = table(
        map(make_client, range(600)),
        "client_id BIGINT, portfolio ARRAY<BIGINT>, traits ARRAY<STRING>",
    )
    scores = factor_scores(
        clients_df, [1, 2, 11, 12, 99], FactorSettings(dimensions)
    ).toPandas()
    by_product = scores.pivot(
        index="client_id", columns="product_id", values="factor_score"
    )
    assert list(by_product[11] > by_product[1]) == [
        client_id % 2 == 1 for client_id in range(600)
    ]
    assert len(by_product.drop_duplicates()) == 4 and set(by_product[99]) == {0}


def test_ranking_loss_gradient_matches_finite_differences(table):
    # Items 0 to 3 are products. The last client owns every product in its negative sampling pool.
    clients = [
        ([0, 4], 3, 0),
        ([0, 2, 3, 5], 1, 1),
        ([4, 5], 2, 0),
        ([1, 3, 4], 1, -1),
        ([0, 2, 4], 1, 0),
    ]
    embeddings = np.random.default_rng(1).normal(size=(10, 2))
    negative_pools = [np.array([0, 2]), np.array([1, 3])]

    def compute_loss(embeddings):
        total = 0
        for items, count, pool_selector in clients:
            negatives = [
                negative
                for negative in negative_pools[pool_selector % 2]
                if negative not in items
            ]
            for positive, negative in (
                (item, negative) for item in items if item < 4 for negative in negatives
            ):
                client_vector = sum(
                    embeddings[item] for item in items if item != positive
                )
                total += (
                    count
                    / len(negatives)
                    * np.log1p(
                        np.exp(
                            client_vector
                            @ (embeddings[6 + negative] - embeddings[6 + positive])
                        )
                    )
                )
        return total

    perturbations = 1e-6 * np.eye(embeddings.size).reshape(-1, *embeddings.shape)
    expected = [
        (compute_loss(embeddings + delta) - compute_loss(embeddings - delta)) / 2e-6
        for delta in perturbations
    ]
    actual = compute_loss_gradient(
        table(clients, "numbers ARRAY<INT>, count BIGINT, draw BIGINT"),
        EpochState(embeddings, 4, negative_pools),
    )
    np.testing.assert_allclose(actual.ravel(), expected, atol=1e-7)


def test_factor_model_scales_to_six_thousand_products(spark):
    bundles_df = spark.range(30_000).selectExpr(
        "id AS client_id", "id % 3000 * 2 AS first", "array_repeat('', 0) traits"
    )
    clients_df = bundles_df.selectExpr("*", "array(first, first + 1) AS portfolio")
    model = FactorModel.fit(
        clients_df, FactorSettings(dimensions=32, regularization=0.1, epochs=5)
    )
    query_df = bundles_df.where("client_id < 20").selectExpr(
        "*", "array(first) AS portfolio"
    )
    scores = model.score(query_df, range(200)).toPandas()
    top_recs = scores.loc[scores.groupby("client_id").factor_score.idxmax()]
    assert (
        len(model.of_products) == 6000
        and (top_recs.product_id == top_recs["first"] + 1).mean() >= 0.9
    )


def test_all_recommenders_are_evaluated_on_same_clients_and_candidates(
    spark, planted_book, store
):
    settings = {
        "forests": ForestSettings(trees=5, depth=3),
        "factors": FactorSettings(epochs=6),
    }
    evaluation_df = cross_sell.compare_recommenders(
        spark, planted_book, store.root, **settings
    )
    baselines_df = evaluation_df.where("recommender IN ('popularity', 'neighbours')")
    assert_same_rows(
        baselines_df, run_sql_statement("unlearned_rankings", planted_book)
    )
    results = evaluation_df.toPandas().assign(
        candidates=lambda pdf: pdf.ranking.map(lambda ranking: tuple(sorted(ranking)))
    )
    assert set(
        results.groupby(
            ["client_id", "n_positives", "candidates"]
        ).recommender.nunique()
    ) == {7}
    logged_metrics = (
        store.read_log("logs/compare_recommenders")
        .toPandas()
        .set_index("recommender")
        .sort_index()
    )
    means = results.groupby("recommender")[["precision3", "is_hit", "auc"]].mean()
    np.testing.assert_allclose(logged_metrics[["precision3", "hr5", "mean_auc"]], means)
    assert means.auc.drop(["popularity", "neighbours"]).min() > max(
        0.65, means.auc.popularity + 0.1
    )


def test_exceeding_max_coefficients_raises_instead_of_truncating(table, monkeypatch):
    examples_df = table(
        [(["a"], [1]), (["b"], []), (["c"], [])],
        "traits ARRAY<STRING>, targets ARRAY<BIGINT>",
    )
    monkeypatch.setattr(propensity, "MAX_COEFFICIENTS", 3)
    assert (
        len(Propensity.fit(labelled(examples_df, [1]), [1]).model.stages[0].vocabulary)
        == 3
    )
    monkeypatch.setattr(propensity, "MAX_COEFFICIENTS", 2)
    with pytest.raises(ValueError, match="at most 2 combinations"):
        Propensity.fit(labelled(examples_df, [1]), [1])


def test_ownership_forests_are_evaluated_on_one_holdout_per_product(
    spark, sample_tables, store
):
    settings = ownership.OwnershipSettings(min_owners=400, trees=10)
    report = cross_sell.compare_ownership_models(
        spark, sample_tables, store.root, settings=settings
    ).toPandas()
    portfolios = run_sql_statement("portfolios", sample_tables).to_pandas().portfolio
    owner_counts = portfolios.explode().value_counts()
    n_buyers = len(portfolios)
    expected = {
        (product, feature_set, n_buyers, n, round(n / 5) + round((n_buyers - n) / 5))
        for product, n in owner_counts[owner_counts >= 400].items()
        for feature_set in ownership.FEATURE_SETS
    }
    assert expected and {row[:5] for row in report.itertuples(index=False)} == expected
    by_feature_set = report.pivot(
        index="product_id", columns="feature_set", values=["test_auc", "gain"]
    )
    np.testing.assert_allclose(
        by_feature_set.gain,
        by_feature_set.test_auc.sub(by_feature_set.test_auc.demographic, axis=0),
    )
    assert (
        report.train_auc > report.test_auc
    ).mean() > 0.8 and by_feature_set.gain.tenure.mean() > 0.05
    for (_, feature_set), features in (
        store.read_table("ownership_models/features")
        .toPandas()
        .groupby(["product_id", "feature_set"])
    ):
        assert sorted(features.feature) == sorted(ownership.FEATURE_SETS[feature_set])
        assert features.sort_values("rank").importance.is_monotonic_decreasing


def test_ensemble_score_is_weighted_average_of_normalised_scores(
    spark, planted_book, owned, store
):
    recs = cross_sell.recommend_ensemble(spark, planted_book, store.root).toPandas()
    assert_top_k_unowned(recs, owned, 3)
    assert (
        recs.factor_score.between(0, 1).all()
        and recs.classifier_score.between(0, 1).all()
    )
    np.testing.assert_allclose(
        recs.score, 0.4 * recs.factor_score + 0.6 * recs.classifier_score
    )
    assert compute_in_segment_share(recs) > 0.8
    assert len(read_exported_csv(store, "recommendations/ensemble")) == len(recs)
    logged_metrics = store.read_log("logs/recommend_ensemble").toPandas()
    assert len(logged_metrics) == N_PRODUCTS and logged_metrics.product_auc.min() > 0.7


def test_large_input_training_matches_mllib_without_exploding_rows_per_product(
    spark, store, monkeypatch
):
    examples_df = spark.range(3000).selectExpr(
        "id",
        "array_compact(array('age=' || id % 5, 'town=' || INT(sqrt(id)), IF(id % 3 = 0, 'mail', NULL))) AS traits",
        "array(pmod(hash(id), 2 + id % 5), IF(id % 3 = 0 AND id % 7 = 0, 9, 1)) AS targets",
    )
    products = [0, 2, 5, 9]
    labelled_df = labelled(examples_df, products)
    expected_df = Propensity.fit(labelled_df, products).score(labelled_df, "expected")
    monkeypatch.setattr(propensity, "SMALL_ROWS", 0)
    monkeypatch.setattr(
        propensity,
        "labelled",
        lambda *_: pytest.fail("the examples were repeated per product"),
    )
    Propensity.learn(examples_df, products).save(store, "classifiers")
    scored = Propensity.load(store, "classifiers").score(expected_df).toPandas()
    np.testing.assert_allclose(scored.score, scored.expected, atol=1e-3)

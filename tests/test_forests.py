"""Tests for batched training and scoring of per-product random forests."""

import numpy as np
import pytest

from nextcover.models import forests
from nextcover.models.forests import ForestSettings, ProductExamples, ProductForests
from nextcover.operators.metrics import compute_roc_auc
from tests.comparing import assert_same_rows


def test_batched_training_fits_each_product_on_its_own_labels_across_all_blocks(
    spark, monkeypatch
):
    monkeypatch.setattr(forests, "_CLIENTS_PER_BLOCK", 1500)
    monkeypatch.setattr(forests, "_FORESTS_PER_PLAN", 2)
    df = spark.range(12_000).selectExpr(
        "id DIV 3 AS client_id",
        "id % 3 - 1 AS product_id",
        "client_id % 4 AS town",
        "INT(town = product_id + 1) AS label",
        "false AS is_test",
    )
    model = ProductForests.fit(
        ProductExamples.prepare(df, ["town"]),
        ["town"],
        ForestSettings(trees=4, depth=2),
    )
    for root in (tree[1] for trees in model.trees.values() for tree in trees):
        assert (root.rows, root.value) == pytest.approx((4000, 0.5), rel=0.1)
    scored_df = model.score(df).join(df, ["client_id", "product_id"])
    assert scored_df.filter("abs(score - label) < 1e-9").count() == 12_000


def test_prebinned_examples_give_same_forests_aucs_and_importances(spark, monkeypatch):
    monkeypatch.setattr(forests, "_CLIENTS_PER_BLOCK", 700)
    df = spark.range(3000).selectExpr(
        "id DIV 2 AS client_id",
        "id % 2 AS product_id",
        "client_id % 7 AS town",
        "client_id % 61 AS age",
        "client_id % 11 AS unused",
        "INT(pmod(hash(id), 100) < age + 5 * town * product_id) AS label",
        "client_id % 5 = 0 AS is_test",
    )
    examples = ProductExamples.prepare(df, ["town"])
    settings = ForestSettings(trees=3, depth=3)
    expected_model = ProductForests.fit(examples, ["age", "town"], settings)
    group_cols = ["product_id", "is_test"]
    binned_examples = examples.binned_once(["town", "unused", "age"])
    monkeypatch.setattr(
        forests, "with_bins", lambda *_: pytest.fail("the rows were binned again")
    )
    model = ProductForests.fit(binned_examples, ["age", "town"], settings)
    assert model.trees == expected_model.trees
    assert_same_rows(
        compute_roc_auc(
            model.score_counts(binned_examples), "score", group_cols, copies="n_clients"
        ),
        compute_roc_auc(
            model.score_encoded(examples.rows, "is_test", "label"), "score", group_cols
        ),
    )
    for product, _, feature, importance in model.importances():
        assert importance == pytest.approx(
            model.forests[product].featureImportances[model.features.index(feature)]
        )

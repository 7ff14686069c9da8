"""Test that rankers learn a synthetic pattern from training data only and score identically after save and load."""

from dataclasses import replace
from math import ceil

import numpy as np
import pytest
from pyspark.sql import functions as F
from nextcover.models.lookups import FeatureLookups, TrainingPeriod
from nextcover.operators.folds import FoldSettings
from nextcover.operators.metrics import compute_intent_metrics, compute_ranking_metrics
from nextcover.plans.evaluation.jobs import fuse_ranks
from nextcover.settings import TRAIN_CUTOFF
from nextcover.sources.store import Store
from tests import books
from tests.comparing import collect_tuples

CANDIDATE_KEY = ["client_id", "offer_id", "candidate_id"]
STORED_DATASET = f"ranking_dataset/fold_{TRAIN_CUTOFF}"
THREE_FOLD_SETTINGS = FoldSettings(min_train_months=12)


@pytest.fixture(scope="module")
def outputs(spark, tmp_path_factory):
    return Store(spark, str(tmp_path_factory.mktemp("rankers")))


def test_single_basket_meeting_min_support_produces_rule_feature(table):
    portfolios = (
        {0: (3, 4)}
        | dict.fromkeys(range(1, 7), (1, 2))
        | dict.fromkeys(range(7, 20), (50,))
    )
    rows = [
        (client, 100 * client + product, product, books.day(0))
        for client in portfolios
        for product in portfolios[client]
    ]
    purchases_df = table(rows, books.PURCHASE_SCHEMA).withColumn(
        "previous_product_id", F.lit(None).cast("bigint")
    )
    lookups = FeatureLookups.fit(
        TrainingPeriod(purchases_df, purchases_df.select("client_id"), TRAIN_CUTOFF),
        ["rules"],
    )
    rules_df = lookups.tables["rules"].table.select("antecedent", "consequent")
    assert sorted(collect_tuples(rules_df)) == [
        ([1], [2]),
        ([2], [1]),
        ([3], [4]),
        ([4], [3]),
    ]

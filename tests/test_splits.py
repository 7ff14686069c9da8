"""Test temporal folds, holdout splits and training data sampling."""

from collections import Counter
from datetime import date, timedelta

import pytest
from pyspark.sql import functions as F

from nextcover.operators import folds, sampling
from nextcover.plans.splits import jobs
from tests.books import PURCHASE_SCHEMA, day
from tests.comparing import (
    assert_same_rows,
    collect_column,
    run_sql_statement,
    collect_tuples,
)


def make_daily_purchases(table, start_date, end_date):
    return table(
        [
            (i, i, 7, start_date + timedelta(i))
            for i in range((end_date - start_date).days + 1)
        ],
        PURCHASE_SCHEMA,
    )


def test_cutoffs_are_month_starts_and_last_fold_is_holdout(table):
    purchases_df = make_daily_purchases(table, date(2024, 1, 15), date(2025, 6, 20))
    folds_df = folds.build_temporal_folds(
        purchases_df, folds.FoldSettings(min_train=200, min_val=1, min_sessions=1)
    )
    assert sorted(collect_tuples(folds_df.select("cutoff", "fold", "gate"))) == [
        (date(2024, 8, 1), None, "too_small"),
        (date(2024, 11, 1), 1, "tune"),
        (date(2025, 2, 1), 2, "holdout"),
    ]


def test_single_fold_is_not_holdout_and_can_fail_drift_check(table):
    purchases_df = make_daily_purchases(
        table, date(2024, 1, 1), date(2024, 10, 1)
    ).withColumn(
        "product_id",
        F.expr("IF((offer_id % 5 = 0) = (issue_date < '2024-07-01'), 7L, 8L)"),
    )
    folds_df = folds.build_temporal_folds(
        purchases_df, folds.FoldSettings(min_train=1, min_val=1, min_sessions=1)
    )
    assert collect_tuples(folds_df.select("cutoff", "is_holdout", "gate")) == [
        (date(2024, 7, 1), False, "drift")
    ]


def test_short_history_produces_no_folds(table):
    assert folds.build_temporal_folds(
        make_daily_purchases(table, day(0), day(200))
    ).isEmpty()


def test_quantile_cutoff_keeps_same_date_rows_together(table):
    purchases_df = table(
        [
            (1, offer, 7, day(offset))
            for offer, offset in enumerate((0, 1, 2, 5, 5, 5, 5, 5, 5, 9))
        ],
        PURCHASE_SCHEMA,
    )
    assert [
        folds.compute_quantile_cutoff(purchases_df, percent)
        for percent in (0, 30, 34, 80, 100)
    ] == [day(n) for n in (1, 3, 6, 6, 10)]
    assert folds.compute_quantile_cutoff(purchases_df.limit(0)) is None


def test_stratified_sample_is_exact_and_independent_of_order_and_partitioning(
    spark, as_if_huge
):
    df = spark.range(1000).selectExpr(
        "id", "IF(id < 990, 0, IF(id < 998, 1, 2)) AS stratum"
    )

    def collect_sample(source_df, seed=42):
        return sorted(
            collect_tuples(
                sampling.mark_stratified_sample(
                    source_df, ["id"], 0.2, ["stratum"], seed=seed
                )
                .where("is_picked")
                .select("id", "stratum")
            )
        )

    sample = collect_sample(df)
    assert Counter(stratum for _, stratum in sample) == {0: 198, 1: 2}
    assert 70 < sum(row_id < 500 for row_id, _ in sample) < 130
    assert collect_sample(df.orderBy(F.desc("id")).repartition(3)) == sample
    assert collect_sample(df, seed=1) != sample


def test_holdout_samples_20_percent_stratified_by_last_product(spark, awkward_book):
    clients_pdf = jobs.stratified_holdout(spark, awkward_book).toPandas()
    state_pdf = run_sql_statement("stream_client_state", awkward_book).to_pandas()
    assert dict(zip(clients_pdf.client_id, clients_pdf.stratum, strict=True)) == dict(
        zip(state_pdf.client_id, state_pdf.last_product_id, strict=True)
    )
    for _, stratum in clients_pdf.groupby("stratum"):
        assert set(stratum.n_stratum) == {len(stratum)}
        assert (
            set(stratum.n_test) == {stratum.is_test.sum()} == {round(len(stratum) / 5)}
        )


def test_negative_sampling_keeps_positives_and_hard_negatives(
    spark, awkward_book, store
):
    flagged_df = jobs.sample_negatives(spark, awkward_book, store.root)
    key_columns = ["query_id", "candidate_id"]
    scores_pdf = run_sql_statement("scores", awkward_book).to_pandas()
    joined_pdf = flagged_df.toPandas().merge(
        scores_pdf[[*key_columns, "transition_score"]], on=key_columns, validate="1:1"
    )
    assert len(joined_pdf) == len(scores_pdf)
    for _, query in joined_pdf.groupby("query_id"):
        negatives = query[query.label == 0].sort_values(
            ["transition_score", "candidate_id"], ascending=[False, True]
        )
        assert set(query[query.is_hard].candidate_id) == set(negatives.candidate_id[:3])
        assert (
            query.is_random.sum() == negatives.is_random.sum() == min(2, len(negatives))
        )
    assert joined_pdf.is_kept.equals(
        (joined_pdf.label == 1) | joined_pdf.is_hard | joined_pdf.is_random
    )
    assert (
        joined_pdf[joined_pdf.label == 0]
        .groupby("candidate_id")
        .is_random.mean()
        .between(0.4, 0.75)
        .all()
    )
    assert_same_rows(
        store.read_table("negative_sample").select(*key_columns),
        flagged_df.where("is_kept").select(*key_columns),
    )


def test_rebalancing_keeps_whole_queries_and_downsamples_renewals_to_40_percent(
    spark, awkward_book, store
):
    queries_pdf = (
        jobs.rebalance_renewals(spark, awkward_book, store.root)
        .toPandas()
        .set_index("query_id")
        .sort_index()
    )
    scores_pdf = run_sql_statement("scores", awkward_book).to_pandas().query("fold < 4")
    scores_pdf["renews"] = (scores_pdf.label == 1) & (
        scores_pdf.candidate_id == scores_pdf.current_product_id
    )
    expected = scores_pdf.groupby("query_id").agg(
        n_candidates=("label", "size"),
        n_positives=("label", "sum"),
        is_renewal=("renews", "any"),
    )
    expected = expected.query("n_candidates >= 2 and n_positives >= 1")

    assert queries_pdf[expected.columns].equals(expected)
    assert (
        queries_pdf[queries_pdf.is_renewal].is_kept.sum()
        == 2 * queries_pdf.is_renewal.sum() // 5
    )
    assert queries_pdf[~queries_pdf.is_renewal].is_kept.all()
    assert queries_pdf.weight.equals(
        queries_pdf.is_renewal.map({True: 0.3, False: 1.0})
    )
    assert queries_pdf.positive_weight.unique() == pytest.approx(
        [expected.n_candidates.sum() / expected.n_positives.sum() - 1]
    )
    written_row_counts = Counter(
        collect_column(store.read_table("rebalanced_training_rows"), "query_id")
    )
    assert written_row_counts == queries_pdf[queries_pdf.is_kept].n_candidates.to_dict()

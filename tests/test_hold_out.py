"""Tests for selecting an exact holdout fraction without sorting the full dataset."""

import pytest

from nextcover.operators import sampling
from tests.comparing import assert_same_rows


@pytest.mark.parametrize("strata", [[], ["kind"]])
def test_holdout_matches_stratified_sample_without_full_sort(
    spark, monkeypatch, strata
):
    df = spark.range(50_000).selectExpr(
        "id", "CASE WHEN id < 2 THEN 0 WHEN id < 5 THEN 1 ELSE 2 + id % 2 END kind"
    )
    expected = (
        sampling.mark_stratified_sample(df, ["id"], 0.2, strata)
        .filter("is_picked")
        .select("id")
        .toArrow()
    )
    original_over_ordered = sampling.over_ordered
    sorted_row_counts = []

    def spy_over_ordered(input_df, *args, **kwargs):
        sorted_row_counts.append(input_df.count())
        return original_over_ordered(input_df, *args, **kwargs)

    monkeypatch.setattr(sampling, "over_ordered", spy_over_ordered)
    assert_same_rows(
        sampling.mark_holdout(df, ["id"], strata).filter("is_test").select("id"),
        expected,
    )
    assert sum(sorted_row_counts) < 2500

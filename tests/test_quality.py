"""Test data validation, column profiling and drift detection on synthetic columns."""

from datetime import date

import numpy as np
import pyarrow.parquet as pq
import pytest

from nextcover.operators import profiling
from nextcover.plans.quality.jobs import approx_column_profile, write_validation_report
from tests.books import OTHER_SCHEMAS
from tests.comparing import collect_tuples


def test_validation_flags_expected_violations_and_writes_report(table, store):
    # Column name -> (Spark type, declared type, five values).
    columns = {
        "whole": ("DOUBLE", "integer", [5.0, None, 5.0, 5.0, 5.0]),
        "fraction": ("DOUBLE", "integer", [5.5, 1.0, 1.0, 1.0, 1.0]),
        "digits": ("STRING", "integer", ["007", "-1", "1 ", "", "1\n"]),
        "price": ("STRING", "float", ["1.5", "12,50", "NULL", None, "2"]),
        "born": (
            "STRING",
            "datetime",
            ["0001-01-01", "NULL", "2024-02-29", "NULL", None],
        ),
        "died": ("STRING", "datetime", ["abc", "2023-02-29", None, None, None]),
        "sparse": (
            "DATE",
            "datetime",
            [date(2024, 1, 1), date(2024, 1, 2), None, None, None],
        ),
        "amount": ("INT", "float", [1, 2, 3, 4, 100]),
        "ratio": ("DOUBLE", "float", [1.0, 1.0, 2.0, 2.0, float("inf")]),
        "untyped": ("INT", None, [1, 1, 1, 1, 1]),
    }
    schema = ", ".join(
        f"{name} {spark_type}" for name, (spark_type, _, _) in columns.items()
    )
    tables = {
        "wide": table(
            zip(*(values for _, _, values in columns.values()), strict=True), schema
        ),
        "long": table([(0, "a")] * 200 + [(0, "b")], "extra INT, mostly STRING"),
    }
    specs = [
        ("wide", name, declared_type, True, None)
        for name, (_, declared_type, _) in columns.items()
    ] + [
        ("long", "mostly", "string", None, None),
        ("long", "needed", "string", False, None),
        ("long", "retired", "string", None, False),
        ("other", "ignored", "string", True, True),
    ]
    findings_df = write_validation_report(
        tables, table(specs, OTHER_SCHEMAS["column_specs"]), store
    )

    assert set(collect_tuples(findings_df.drop("table_name"))) == {
        ("whole", "constant", "warning", 1),
        ("fraction", "wrong_type", "error", 1),
        ("digits", "wrong_type", "error", 4),
        ("price", "wrong_type", "error", 1),
        ("died", "wrong_type", "error", 2),
        ("sparse", "low_fill", "warning", 2),
        ("amount", "id_like", "warning", 5),
        ("amount", "outliers", "warning", 1),
        ("ratio", "infinite_values", "warning", 1),
        ("ratio", "outliers", "warning", 1),
        ("untyped", "untyped_column", "warning", 0),
        ("*", "duplicate_rows", "warning", 199),
        ("extra", "undeclared_column", "warning", 0),
        ("mostly", "near_constant", "warning", 200),
        ("needed", "missing_column", "error", 0),
        ("retired", "missing_column", "warning", 0),
    }
    assert collect_tuples(store.read_table("validation/verdict")) == [(False, 5, 11)]
    profile = {
        name: stats
        for _, name, *stats in collect_tuples(store.read_table("validation/profile"))
    }
    assert profile.keys() == {"whole", "born", "sparse", "amount", "ratio", "mostly"}
    assert profile["sparse"] == [40.0, 2]


def test_profile_rounds_fill_rate_half_to_even_and_includes_empty_tables(spark):
    tables = {
        "rows": spark.range(800).selectExpr(
            "IF(id < 1, 0D, NULL) AS one", "IF(id < 3, 0D * (id - 1), NULL) AS three"
        ),
        "none": spark.range(0),
    }
    profile_df = profiling.column_profile(tables, profiling.value_counts(tables))
    assert sorted(
        collect_tuples(profile_df.select("column_name", "fill_rate", "n_distinct"))
    ) == [("id", None, 0), ("one", 0.12, 1), ("three", 0.38, 1)]


def test_counts_duplicate_keys(table):
    keys_df = table([(key,) for key in ("a", "a", "a", None, None, "c")], "key STRING")
    assert collect_tuples(profiling.count_duplicate_keys(keys_df, ["key"])) == [
        (6, 3, 2, 5, 0.5)
    ]


def test_approximate_profile_is_within_error_bounds(spark, sample_tables):
    offers = pq.read_table(f"{sample_tables}/offers.parquet")
    profile = approx_column_profile(spark, sample_tables).collect()
    assert sorted(row.column_name for row in profile) == sorted(offers.column_names)
    for row in profile:
        values = offers[row.column_name].drop_null()
        assert row.n_values == len(values)
        assert row.n_distinct == pytest.approx(len(values.unique()), rel=0.05, abs=2)
        sorted_values = np.sort(values.to_numpy())
        if not len(values) or sorted_values.dtype.kind not in "if":
            assert set(row[3:]) == {None}
            continue
        for quantile, estimate in (
            (0.25, row.q1),
            (0.5, row.median),
            (0.75, row.q3),
            (0.99, row.p99),
        ):
            ranks = np.flatnonzero(sorted_values == estimate)
            assert (
                np.abs(ranks - quantile * (len(sorted_values) - 1)).min()
                <= 0.001 * len(sorted_values) + 1
            )
        iqr_margin = 1.5 * (row.q3 - row.q1)
        assert (
            row.n_outliers
            == (
                (sorted_values < row.q1 - iqr_margin)
                | (sorted_values > row.q3 + iqr_margin)
            ).sum()
        )


@pytest.fixture
def two_periods(spark):
    return spark.range(400).selectExpr(
        "id >= 200 AS is_later",
        "id % 200 AS same",
        "id AS shifted",
        "IF(id < 200, id, NULL) AS stopped",
        "INT(NULL) AS never",
    )

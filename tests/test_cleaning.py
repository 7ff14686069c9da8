"""Tests for flags, ID decoding, deduplication, imputation and encoders on small, hand-checkable inputs."""

from datetime import date

import pytest
from pyspark.sql import functions as F

from nextcover.functions import codes
from nextcover.functions.identity import decode_national_id
from nextcover.operators import cleaning
from nextcover.operators.encoding import OutlierCapper, Scaler, encode_categories
from nextcover.operators.purchases import extract_policies
from nextcover.plans.preparation.jobs import reconcile_client_attributes
from tests.books import day
from tests.comparing import collect_column, collect_tuples


def test_decode_national_id_requires_thirteen_ascii_digits(table):
    # These IDs are synthetic.
    ids = [
        "0000985001230",
        "0000005076000",
        "0000799004990",
        "123",
        "0000985001230\n",
        "000098500123x",
        "٠" * 13,
        None,
    ]
    decoded = collect_column(
        table([(value,) for value in ids], "id STRING"), decode_national_id(F.col("id"))
    )
    assert decoded == [
        (1985, "00", 1),
        (2005, "07", 0),
        (2799, "00", 1),
        None,
        None,
        None,
        None,
        None,
    ]


def test_bucketize_respects_closed_side(table):
    ages_df = table([(age,) for age in (0, 25, 26, 100, 101, None)], "age INT")
    assert collect_column(ages_df, codes.bucketize("age", codes.AGE_EDGES)) == [
        None,
        0,
        1,
        4,
        None,
        None,
    ]
    assert collect_column(
        ages_df, codes.bucketize("age", codes.AGE_EDGES, closed="left")
    ) == [0, 1, 1, None, None, None]


def test_assign_band_labels_every_value(table):
    counts_df = table([(n,) for n in (1, 2, 3, 4, None)], "n INT")
    bands = collect_column(
        counts_df,
        codes.assign_band("n", codes.ACTIVITY_THRESHOLDS, codes.ACTIVITY_BANDS),
    )
    assert bands == ["single", "occasional", "occasional", "frequent", "unknown"]


def test_invalid_replacement_flag_falls_back_to_number_column(table):
    df = table(
        [("D", None), ("N", 5), ("d", 5), (None, 5), (None, 0), ("D ", None)],
        "flag STRING, number INT",
    )
    assert collect_column(df, codes.replacement_flag("flag", "number")) == [
        True,
        False,
        True,
        True,
        False,
        False,
    ]


def test_drops_policy_with_incomplete_first_offer_without_fallback(table):
    offers_df = table(
        [
            (1, 10, None, day(0)),
            (2, 10, 7, day(0)),
            (4, 11, 8, day(1)),
            (3, 11, 9, day(5)),
            (5, 0, 7, day(0)),
            (6, None, 7, day(0)),
        ],
        "offer_id BIGINT, policy_id BIGINT, product_id BIGINT, issue_date DATE",
    )
    assert collect_tuples(extract_policies(offers_df)) == [(11, 3, 9, day(5))]


def test_deduplicate_keeps_whole_row_while_golden_record_merges_non_null_values(table):
    df = table(
        [(1, 2, 5, "y"), (1, 1, None, "x"), (1, 3, 6, None), (None, 1, 7, "z")],
        "id INT, at INT, a INT, b STRING",
    )
    valid_df = df.dropna(subset=["id"])
    assert collect_tuples(cleaning.deduplicate(valid_df, ["id"], ["at"])) == [
        (1, 1, None, "x")
    ]
    assert collect_tuples(cleaning.deduplicate(valid_df, ["id"], ["at"], "last")) == [
        (1, 3, 6, None)
    ]
    assert collect_tuples(
        cleaning.build_golden_records(df, "id", ["a", "b"], ["at"])
    ) == [(1, 5, "x")]
    assert collect_tuples(
        cleaning.build_golden_records(df, "id", ["a", "b"], ["at"], "last")
    ) == [(1, 6, "y")]


def test_union_by_key_respects_dataframe_precedence(table):
    dfs = [
        table(rows, "id INT, text STRING")
        for rows in ([(1, "old"), (2, "old")], [(2, None), (3, "new")])
    ]
    assert dict(collect_tuples(cleaning.union_by_key(dfs, ["id"]))) == {
        1: "old",
        2: "old",
        3: "new",
    }
    assert dict(collect_tuples(cleaning.union_by_key(dfs, ["id"], "last"))) == {
        1: "old",
        2: None,
        3: "new",
    }


def test_impute_out_of_range_includes_invalid_values_in_median(table):
    df = table(
        [
            (1, "a", 30),
            (2, "a", 40),
            (3, "a", 200),
            (4, None, 5),
            (5, "a", None),
            (6, None, 90),
        ],
        "id INT, g STRING, age INT",
    )
    imputed_df = cleaning.impute_out_of_range(df, "age", 18, 90, ["g"])
    assert collect_column(imputed_df.orderBy("id"), "age") == [
        30,
        40,
        40,
        None,
        None,
        90,
    ]


def test_impute_falls_back_from_group_to_global_statistics(table):
    df = table(
        [
            (1, "a", 1, 9),
            (2, "a", 2, 4),
            (3, "a", None, None),
            (4, "b", None, None),
            (5, None, 30, 9),
            (6, None, None, None),
        ],
        "id INT, g STRING, years INT, code INT",
    )
    imputed_df = cleaning.impute(df, ["g"], median=["years"], mode=["code"]).orderBy(
        "id"
    )
    assert collect_tuples(imputed_df.select("years", "code")) == [
        (1, 9),
        (2, 4),
        (1.5, 4),
        (2, 9),
        (30, 9),
        (2, 9),
    ]


def test_feature_array_has_finite_numbers_or_nulls_in_requested_order(table):
    df = table(
        [("2.5", float("inf"), True), ("abc", float("nan"), None), (None, -1.0, False)],
        "a STRING, b DOUBLE, c BOOLEAN",
    )
    feature_array = cleaning.build_feature_array(
        df, ["c", "absent", "b", "a", "segment"], {"segment": -1}
    )
    assert list(map(tuple, collect_column(df, feature_array))) == [
        (1, 0, None, 2.5, -1),
        (None, 0, None, None, -1),
        (0, 0, -1, None, -1),
    ]


def test_category_encoding_is_fitted_on_training_rows_only(table):
    df = table(
        [(1, "b"), (2, ""), (3, "B"), (4, None), (5, "a")], "id INT, town STRING"
    )
    encoded_df = encode_categories(df, df.filter("id < 5"), {"town": "code"})
    assert collect_column(encoded_df.orderBy("id"), "code") == [2, 0, 1, -1, 3]


def test_capper_and_scaler_apply_training_statistics_to_new_rows(table):
    schema = "x DOUBLE, constant DOUBLE, unknown DOUBLE"
    train_df = table([(float(x), 0.1, None) for x in range(101)], schema)
    test_df = table([(500.0, 1.1, 7.0), (None, 0.1, None)], schema)
    assert collect_tuples(
        OutlierCapper.fit(train_df, ["x", "unknown"]).apply(test_df)
    ) == [(99.0, 1.1, 7.0), (None, 0.1, None)]
    scaler = Scaler.fit(train_df, ["x", "constant"])
    assert test_df.select(
        scaler.z_score("x"), scaler.z_score("constant")
    ).first() == pytest.approx((450 / 850**0.5, 1.0))


def test_ages_use_as_of_date_instead_of_current_date(spark, small_tables):
    def collect_ages(year):
        clients_df = reconcile_client_attributes(
            spark, small_tables, as_of=date(year, 6, 1)
        )
        return collect_column(
            clients_df.dropna(subset=["age"]).orderBy("client_id"), "age"
        )

    assert [age + 4 for age in collect_ages(2026)] == collect_ages(2030)

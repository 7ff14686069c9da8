"""Tests for point-in-time features, labels and product transitions, using hand-computed examples."""

import pytest
from pyspark.sql import functions as F

from nextcover.functions.dates import renewal_features
from nextcover.operators import history, labels, transitions
from nextcover.operators.profiles import AMOUNT_COLUMNS
from nextcover.plans.book import Book
from nextcover.plans.insights.jobs import ownership_matrix
from tests.books import PURCHASE_SCHEMA, day
from tests.comparing import (
    assert_same_rows,
    collect_column,
    run_sql_statement,
    collect_tuples,
)


@pytest.fixture
def three_visits(table):
    """Return one client's purchases on three dates: offers 1-3, offers 4-5 and offer 6. Offer n is for product n."""
    return table(
        [
            (1, offer, offer, day(offset))
            for offer, offset in enumerate((9, 9, 9, 135, 135, 324), start=1)
        ],
        PURCHASE_SCHEMA,
    )


def positives(labels_df):
    return dict(
        collect_tuples(
            labels_df.groupBy("offer_id").agg(
                F.sort_array(F.collect_list("candidate_id"))
            )
        )
    )


@pytest.mark.parametrize(
    ("strategy", "expected"),
    [
        ("next", {1: [2], 2: [3], 3: [4], 4: [5], 5: [6]}),
        ("next_date", {1: [4, 5], 2: [4, 5], 3: [4, 5], 4: [6], 5: [6]}),
        ("same_day_else_next", {1: [2, 3], 2: [3], 3: [4], 4: [5], 5: [6]}),
        ("same_day_else_next_date", {1: [2, 3], 2: [3], 3: [4, 5], 4: [5], 5: [6]}),
    ],
)
def test_next_purchase_strategies(three_visits, strategy, expected):
    assert (
        positives(labels.build_next_purchase_labels(three_visits, [strategy]))
        == expected
    )


def test_session_labels_include_earlier_and_later_same_day_purchases(three_visits):
    labels_df = labels.build_session_labels(three_visits)
    assert positives(labels_df) == {1: [2, 3], 2: [1, 3], 3: [1, 2], 4: [5], 5: [4]}
    assert positives(labels_df.where("is_anchor")) == {1: [2, 3], 4: [5]}


def test_candidate_history_counts_prior_purchases(table):
    purchases_df = table(
        [
            (1, offer, product, day(10 * offer))
            for offer, product in enumerate((1, 2, 1, 3))
        ],
        PURCHASE_SCHEMA,
    )
    counts = collect_column(
        history.candidate_history(purchases_df).orderBy("offer_id", "candidate_id"),
        "n_before",
    )
    assert counts == [0, 0, 0, 1, 0, 0, 1, 1, 0, 2, 1, 0]


def test_candidate_history_counts_purchases_beyond_per_session_limit(table):
    purchases_df = table(
        [(1, offer, 7, day(0)) for offer in range(5)] + [(1, 9, 7, day(3))],
        PURCHASE_SCHEMA,
    )
    history_df = history.candidate_history(purchases_df, per_session=2).orderBy(
        "offer_id"
    )
    assert collect_tuples(history_df.select("offer_id", "n_before", "days_since")) == [
        (0, 0, 0),
        (1, 1, 0),
        (9, 5, 3),
    ]


def test_null_amount_counts_towards_rolling_window_size(table):
    amounts = (100.0, 200.0, None, 400.0, 500.0)
    purchases_df = table(
        [(1, offer, 7, day(offer), amount) for offer, amount in enumerate(amounts)],
        f"{PURCHASE_SCHEMA}, paid DOUBLE",
    )
    means_df = history.with_rolling_means(purchases_df, {"paid": "paid"}).orderBy(
        "offer_id"
    )
    assert collect_column(means_df, "paid_prev3") == [None, 100, 150, 150, 300]
    assert collect_column(means_df, "paid_last3") == [100, 150, 150, 300, 450]


def test_renewal_window_bounds_are_inclusive(table):
    gaps_df = table(
        [(gap,) for gap in (329, 330, 400, 401, 150, None)], "gap INT"
    ).withColumns(renewal_features(F.col("gap")))
    assert collect_column(gaps_df, "is_annual") == [
        False,
        True,
        True,
        False,
        False,
        False,
    ]
    assert collect_column(gaps_df, "is_semi_annual") == [
        False,
        False,
        False,
        False,
        True,
        False,
    ]
    assert collect_column(gaps_df, "days_since_same")[-1] == 9999


def test_transition_weights_decay_with_one_year_half_life(table):
    purchases_df = table(
        [
            (1, 1, 10, day(0)),
            (1, 2, 20, day(400)),
            (2, 3, 10, day(0)),
            (2, 4, 30, day(35)),
        ],
        PURCHASE_SCHEMA,
    )
    transitions_df = transitions.compute_product_transitions(purchases_df).orderBy(
        "to_product_id"
    )
    assert collect_column(transitions_df, "decayed_prob") == pytest.approx(
        [2 / 3, 1 / 3]
    )
    assert collect_column(transitions_df, "switch_prob") == [0.5, 0.5]


def test_filter_keeps_only_repeat_clients(table):
    purchases_df = table(
        [(client, offer, 7, day(0)) for offer, client in enumerate((1, 2, 2, 3, 3, 3))],
        PURCHASE_SCHEMA,
    )
    assert sorted(
        collect_column(history.filter_repeat_clients(purchases_df), "client_id")
    ) == [2, 2, 3, 3, 3]
    assert sorted(
        collect_column(
            history.filter_repeat_clients(purchases_df, at_least=3), "client_id"
        )
    ) == [3, 3, 3]


@pytest.mark.parametrize(
    "features",
    [
        history.sequence_features,
        history.candidate_history,
        history.prefix_examples,
        lambda purchases_df: history.with_rolling_means(purchases_df, AMOUNT_COLUMNS),
    ],
)
def test_future_purchases_do_not_leak_into_features(spark, small_tables, features):
    purchases_df = Book.open(spark, small_tables).purchases(*AMOUNT_COLUMNS.values())
    point_in_time_df = features(purchases_df.where(F.col("issue_date") < day(400)))
    join_keys = [
        name
        for name in ("client_id", "offer_id", "candidate_id")
        if name in point_in_time_df.columns
    ]
    recomputed_df = features(purchases_df).join(
        point_in_time_df.select(*join_keys), join_keys, "left_semi"
    )
    assert_same_rows(recomputed_df, point_in_time_df)


def test_wide_ownership_matrix_matches_pivoted_sparse_matrix(spark, awkward_book):
    sparse = run_sql_statement("interaction_matrix", awkward_book).to_pandas()
    expected = (
        sparse.pivot(index="client_id", columns="product_id", values="n_purchases")
        .fillna(0)
        .add_prefix("product_")
    )
    for measure, values in (("n_purchases", expected), ("is_owned", expected > 0)):
        wide = (
            ownership_matrix(spark, awkward_book, measure=measure)
            .toPandas()
            .set_index("client_id")
        )
        assert wide.to_dict() == values.to_dict()

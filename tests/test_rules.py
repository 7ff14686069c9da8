"""Test frequent itemset and association rule mining at the support and confidence thresholds."""

from itertools import combinations

from nextcover.operators.rules import (
    RuleSettings,
    association_rules,
    mine_frequent_itemsets,
)
from tests.books import PORTFOLIO_SCHEMA
from tests.comparing import collect_column, collect_tuples


def make_baskets(table, portfolios):
    return table(enumerate(portfolios), PORTFOLIO_SCHEMA)


def test_dominant_product_is_excluded_but_its_baskets_are_counted(table):
    rules_df = association_rules(make_baskets(table, [[1, 2, 9], [1, 2, 9], [9], [3]]))
    assert sorted(collect_tuples(rules_df)) == [
        ([1], [2], 0.5, 1.0, 2.0, True),
        ([2], [1], 0.5, 1.0, 2.0, True),
    ]


def test_support_is_compared_as_an_exact_fraction(table):
    baskets_df = make_baskets(table, [[1]] * 7 + [[2]] * 6 + [[9]] * 687)
    assert collect_column(mine_frequent_itemsets(baskets_df), "itemset") == [[1]]


def test_confidence_is_compared_as_an_exact_fraction(table):
    baskets_df = make_baskets(table, [[1, 2]] * 3 + [[1]] * 27 + [[9]] * 70)
    assert sorted(collect_column(association_rules(baskets_df), "antecedent")) == [
        [1],
        [2],
    ]
    assert collect_column(
        association_rules(baskets_df, RuleSettings(min_confidence=0.11)), "antecedent"
    ) == [[2]]


def test_consequent_can_contain_multiple_products(table):
    rules = collect_tuples(
        association_rules(make_baskets(table, [[1, 2, 3], [4]])).select(
            "antecedent", "consequent"
        )
    )
    assert len(rules) == 12
    assert ([2], [1, 3]) in rules


def test_returns_empty_when_fewer_than_two_products_remain(table):
    assert mine_frequent_itemsets(make_baskets(table, [[1, 9], [9], [9]])).isEmpty()
    assert association_rules(make_baskets(table, [])).isEmpty()


def test_consequent_expansion_finds_all_rules_meeting_min_confidence(table):
    baskets = [[1, 2, 3, 4, 5]] + [[1, 2]] * 12 + [[2, 3, 4]] * 3 + [[9]] * 30

    def count_support(products):
        return sum(set(products) <= set(basket) for basket in baskets)

    itemsets = [
        subset for size in range(1, 6) for subset in combinations(range(1, 6), size)
    ]
    candidate_rules = [
        (lhs, rhs) for lhs in itemsets for rhs in itemsets if not set(lhs) & set(rhs)
    ]
    expected = [
        (list(lhs), list(rhs))
        for lhs, rhs in candidate_rules
        if 10 * count_support(lhs + rhs) >= count_support(lhs)
    ]
    assert 0 < len(expected) < len(candidate_rules)
    assert sorted(
        collect_tuples(
            association_rules(make_baskets(table, baskets)).select(
                "antecedent", "consequent"
            )
        )
    ) == sorted(expected)

"""Frequent itemset and association rule mining, with rule-based scores and explanations."""

import math
from dataclasses import dataclass
from fractions import Fraction

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nextcover.functions.portfolios import format_portfolio, id_array, is_subset
from nextcover.operators.catalogue import MAX_PRODUCTS
from nextcover.operators.cleaning import union_all
from nextcover.operators.skew import LookupTable, collect_bounded
from nextcover.runtime import materialize

STRONG_LIFT = 1.2
STRONG_CONFIDENCE = 0.3


@dataclass(frozen=True)
class RuleSettings:
    """Rule mining thresholds. They are compared as exact fractions, so 7 of 700 baskets meets a support of 0.01.

    Products with support above ``max_item_support`` are excluded because they would appear in nearly every rule.
    """

    min_support: float = 0.01
    max_item_support: float = 0.5
    min_confidence: float = 0.1
    min_lift: float = 0.0


STRONG_RULES = RuleSettings(
    min_support=0.03,
    max_item_support=1.0,
    min_confidence=STRONG_CONFIDENCE,
    min_lift=STRONG_LIFT,
)


def _to_fraction(threshold: float) -> Fraction:
    return Fraction(threshold).limit_denominator(10**6)


def mine_frequent_itemsets(
    portfolios: DataFrame, settings: RuleSettings = RuleSettings()
) -> DataFrame:
    """Return each frequent ``itemset`` with its support count ``n_baskets`` and the total basket count ``n_all``.

    Baskets left empty after excluding products above ``max_item_support`` still count towards the total. The result
    is empty if fewer than two products remain after that exclusion.
    """
    n_total = portfolios.count()
    item_counts = (
        portfolios.selectExpr("explode(portfolio) AS product_id")
        .groupBy("product_id")
        .count()
    )
    min_baskets = math.ceil(_to_fraction(settings.min_support) * n_total)
    eligible = item_counts.filter(
        F.col("count") <= math.floor(_to_fraction(settings.max_item_support) * n_total)
    )
    # Infrequent products cannot be in a frequent itemset, so group them under a null key and collect only their count.
    frequent_id = F.when(F.col("count") >= min_baskets, F.col("product_id"))
    counts_by_id = dict(
        collect_bounded(
            eligible.groupBy(frequent_id).count(), MAX_PRODUCTS, "frequent products"
        )
    )
    frequent_products = [product for product in counts_by_id if product is not None]
    if sum(counts_by_id.values()) < 2:
        return portfolios.limit(0).selectExpr(
            "portfolio AS itemset", "0L AS n_baskets", "0L AS n_all"
        )
    baskets = portfolios.select(
        F.array_intersect("portfolio", id_array(frequent_products)).alias("items")
    )
    # FPGrowth computes ceil(minSupport * count) in floating point; subtracting 0.5 makes that exactly min_baskets.
    itemsets = (
        FPGrowth(minSupport=(min_baskets - 0.5) / n_total).fit(baskets).freqItemsets
    )
    return itemsets.selectExpr(
        "sort_array(items) AS itemset", "freq AS n_baskets", f"{n_total}L AS n_all"
    )


def _meets_min_confidence(min_confidence: float) -> Column:
    numer, denom = _to_fraction(min_confidence).as_integer_ratio()
    return (
        F.col("n_baskets").cast("decimal(38,0)") * denom
        >= F.col("n_antecedent").cast("decimal(38,0)") * numer
    )


def _meets_min_lift(min_lift: float) -> Column:
    numer, denom = _to_fraction(min_lift).as_integer_ratio()
    n_baskets = F.col("n_baskets").cast("decimal(38,0)")
    n_antecedent = F.col("n_antecedent").cast("decimal(38,0)")
    return (
        n_baskets * F.col("n_all") * denom
        >= n_antecedent * F.col("n_consequent") * numer
    )


def association_rules(
    portfolios: DataFrame, settings: RuleSettings = RuleSettings()
) -> DataFrame:
    """Generate all ``antecedent`` -> ``consequent`` rules from the frequent itemsets that meet the thresholds.

    Unlike in MLlib, a consequent may contain multiple products. Consequents are extended one product at a time.
    Extending one can never raise confidence, so rules below the minimum confidence are pruned at each level.
    """
    itemsets = materialize(mine_frequent_itemsets(portfolios, settings))

    def with_support_count(rules: DataFrame, side: str) -> DataFrame:
        return rules.join(
            itemsets.selectExpr(f"itemset AS {side}", f"n_baskets AS n_{side}"), side
        )

    def extend_consequents(rules: DataFrame) -> DataFrame:
        movable_sql = "filter(antecedent, product -> coalesce(product > array_max(consequent), true))"
        exploded = rules.filter("size(antecedent) > 1").selectExpr(
            "*", f"explode({movable_sql}) AS moved"
        )
        side_exprs = (
            "array_remove(antecedent, moved) AS antecedent",
            "array_append(consequent, moved) AS consequent",
        )
        candidates = with_support_count(
            exploded.selectExpr(*side_exprs, "n_baskets", "n_all"), "antecedent"
        )
        return candidates.filter(_meets_min_confidence(settings.min_confidence))

    levels = [
        extend_consequents(
            itemsets.withColumns(
                {"antecedent": F.col("itemset"), "consequent": id_array([])}
            )
        )
    ]
    for _ in range(
        2, itemsets.selectExpr("coalesce(max(size(itemset)), 0)").first()[0]
    ):
        levels[-1] = materialize(levels[-1])
        levels.append(extend_consequents(levels[-1]))
    filtered_rules = with_support_count(union_all(levels), "consequent").filter(
        _meets_min_lift(settings.min_lift)
    )
    return filtered_rules.select(
        "antecedent",
        "consequent",
        F.expr("n_baskets / n_all AS support"),
        F.expr("n_baskets / n_antecedent AS confidence"),
        F.expr("(n_baskets / n_antecedent) / (n_consequent / n_all) AS lift"),
        (_meets_min_confidence(STRONG_CONFIDENCE) & _meets_min_lift(STRONG_LIFT)).alias(
            "is_strong"
        ),
    )


def index_rules(rules: DataFrame) -> DataFrame:
    """Add the join key ``held_id``: one antecedent product, which a portfolio must contain to match the rule."""
    return rules.withColumn("held_id", F.array_max("antecedent"))


def _match_rules(portfolios: DataFrame, indexed_rules: LookupTable) -> DataFrame:
    portfolio_items = (
        portfolios.select("portfolio")
        .distinct()
        .withColumn("held_id", F.explode("portfolio"))
    )
    return (
        indexed_rules.attach(portfolio_items, ["held_id"], "inner")
        .filter(is_subset("antecedent", "portfolio"))
        .withColumn("candidate_id", F.explode("consequent"))
    )


def rule_scores(portfolios: DataFrame, indexed_rules: LookupTable) -> DataFrame:
    """Compute the count, total score and best score of the matching rules per distinct portfolio and candidate."""
    return (
        _match_rules(portfolios, indexed_rules)
        .groupBy("portfolio", "candidate_id")
        .agg(
            F.expr("count(*) AS n_rules"),
            F.expr(
                "sum(10 * confidence * lift * lift * log1p(1000 * support)) AS score"
            ),
            F.expr("max(confidence * log1p(lift)) AS best_score"),
        )
    )


def select_strongest_rules(
    portfolios: DataFrame, indexed_rules: LookupTable
) -> DataFrame:
    """Select the matching ``rule`` with the highest lift per distinct portfolio and candidate.

    The antecedent and consequent are formatted as strings.
    """
    sort_key = F.expr("struct(-round(lift, 9), -confidence, antecedent, consequent)")
    return (
        _match_rules(portfolios, indexed_rules)
        .withColumns(
            {side: format_portfolio(side) for side in ("antecedent", "consequent")}
        )
        .groupBy("portfolio", "candidate_id")
        .agg(
            F.min_by(
                F.struct("antecedent", "consequent", "confidence", "lift"), sort_key
            ).alias("rule")
        )
    )

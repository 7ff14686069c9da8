"""Next-product transition probabilities by product, segment and portfolio."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from nextcover.functions.dates import HALF_LIFE_DAYS, time_decay
from nextcover.functions.portfolios import collect_portfolio
from nextcover.operators.distributions import compute_shares
from nextcover.operators.ordered import Lag
from nextcover.operators.purchases import PURCHASE_ORDER, with_history_measures
from nextcover.operators.sessions import build_sessions, with_holdings
from nextcover.operators.skew import LookupTable, scalar_aggregate

SEGMENT_COLUMNS = ("age_bucket", "owner_type", "municipality")


def build_consecutive_pairs(purchases: DataFrame) -> DataFrame:
    """Return a ``from_product_id`` to ``to_product_id`` transition for each purchase after a client's first."""
    lagged = with_history_measures(purchases, from_product_id=Lag("product_id"))
    return lagged.filter("from_product_id IS NOT NULL").withColumnRenamed(
        "product_id", "to_product_id"
    )


def compute_decayed_transitions(
    pairs: DataFrame,
    reference_date: Column,
    half_life: float = HALF_LIFE_DAYS,
    by: Sequence[str] = (),
) -> DataFrame:
    """Compute transition probabilities from the output of :func:`build_consecutive_pairs`, grouped by ``by``.

    ``decayed_prob`` includes repeat purchases and halves a pair's weight for every ``half_life`` days before
    ``reference_date``. ``switch_prob`` is unweighted and excludes repeat purchases.
    """
    from_product_window = Window.partitionBy(*by, "from_product_id")
    switch_count = F.expr("IF(from_product_id != to_product_id, n_pairs, NULL)")
    return (
        pairs.withColumn("weight", time_decay("issue_date", reference_date, half_life))
        .groupBy(*by, "from_product_id", "to_product_id")
        .agg(F.expr("count(*) AS n_pairs"), F.expr("sum(weight) AS weight"))
        .withColumns(
            {
                "decayed_prob": F.try_divide(
                    "weight", F.sum("weight").over(from_product_window)
                ),
                "switch_prob": F.try_divide(
                    switch_count, F.sum(switch_count).over(from_product_window)
                ),
            }
        )
    )


def compute_product_transitions(
    purchases: DataFrame, half_life: float = HALF_LIFE_DAYS
) -> DataFrame:
    """Apply :func:`compute_decayed_transitions` to a purchase log, using its latest date as the reference date."""
    return compute_decayed_transitions(
        build_consecutive_pairs(purchases),
        scalar_aggregate(purchases, F.max("issue_date")),
        half_life,
    )


def compute_segment_transitions(
    pairs: DataFrame, segment_columns: Sequence[str] = SEGMENT_COLUMNS
) -> DataFrame:
    """Compute unweighted transition probabilities per segment. Null is treated as a regular segment value."""
    return compute_shares(
        pairs, [*segment_columns, "from_product_id"], "to_product_id", "n_pairs", "prob"
    )


def get_last_transitions(purchases: DataFrame) -> DataFrame:
    """Return each repeat client's last product as ``next_product_id``, with the ``portfolio`` held before it."""
    return (
        purchases.groupBy("client_id", "product_id")
        .agg(F.expr("count(*) AS n"), F.max(F.struct(*PURCHASE_ORDER)).alias("latest"))
        .groupBy("client_id")
        .agg(
            collect_portfolio().alias("owned"),
            F.expr("max_by(struct(product_id, n), latest) AS last"),
        )
        .selectExpr(
            "IF(last.n > 1, owned, array_remove(owned, last.product_id)) AS portfolio",
            "last.product_id AS next_product_id",
        )
        .filter("size(portfolio) > 0")
    )


def compute_portfolio_transitions(purchases: DataFrame) -> DataFrame:
    """Compute the probability of a client's last product given the exact portfolio held before it."""
    return compute_shares(
        get_last_transitions(purchases),
        ["portfolio"],
        "next_product_id",
        "n_clients",
        "prob",
    )


def compute_owned_to_next(purchases: DataFrame) -> DataFrame:
    """Compute the probability that a client's last purchase is ``candidate_id``, given that they held ``held_id``."""
    pairs = get_last_transitions(purchases).selectExpr(
        "explode(portfolio) AS held_id", "next_product_id AS candidate_id"
    )
    return compute_shares(pairs, ["held_id"], "candidate_id", share="prob").drop("n")


def owned_to_next_scores(
    portfolios: DataFrame, probabilities: LookupTable, by: Sequence[str] = ()
) -> DataFrame:
    """Score candidates per distinct portfolio as the maximum :func:`compute_owned_to_next` value over its products.

    The ``by`` columns are added to the join key, so each group of portfolios uses its own probabilities.
    """
    held_products = (
        portfolios.select(*by, "portfolio")
        .distinct()
        .withColumn("held_id", F.explode("portfolio"))
    )
    candidates = probabilities.attach(held_products, [*by, "held_id"], "inner")
    return candidates.groupBy(*by, "portfolio", "candidate_id").agg(
        F.expr("max(prob) AS score")
    )


def count_prior_cooccurrence(purchases: DataFrame) -> DataFrame:
    """Count same-client purchase pairs for each product and each other product bought on or before the same date.

    Multiplies each session's counts by the cumulative counts to avoid generating the individual pairs.
    """
    prior_counts_sql = """concat(
        transform(map_entries(holdings), held -> struct(held.key AS prior_product_id, held.value.n AS n_prior)),
        transform(basket, bought -> struct(bought.product_id AS prior_product_id, bought.n AS n_prior)))"""
    return (
        with_holdings(build_sessions(purchases))
        .selectExpr("basket", f"inline({prior_counts_sql})")
        .selectExpr("prior_product_id", "n_prior", "inline(basket)")
        .filter("product_id != prior_product_id")
        .groupBy("product_id", "prior_product_id")
        .agg(F.expr("sum(n * n_prior) AS n_pairs"))
        .withColumn(
            "prob",
            F.expr("n_pairs / sum(DOUBLE(n_pairs)) OVER (PARTITION BY product_id)"),
        )
    )

"""Next-purchase labels under different strategies for handling same-day purchases."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nextcover.operators.ordered import Lead
from nextcover.operators.purchases import PURCHASE_KEY, with_history_measures
from nextcover.operators.sessions import SESSION_KEY, build_sessions
from nextcover.operators.skew import salted_join

_LATER_SAME_DAY_PRODUCTS_SQL = (
    "filter(basket, bought -> bought.last_offer_id > offer_id).product_id"
)

# SQL expression for a purchase's positive labels under each strategy.
LABEL_STRATEGIES = {
    "next": "array(next_product_id)",
    "next_if_different": "array(nullif(next_product_id, product_id))",
    "next_date": "next_products",
    "same_day_else_next": "IF(size(later_today) > 0, later_today, array(next_product_id))",
    "same_day_else_next_date": "IF(size(later_today) > 0, later_today, next_products)",
}


def session_positives(end_date: Column | None = None) -> Column:
    """Return the products of the session's other purchases, falling back to the next session's if there are none.

    The fallback is null if there is no next session, or none before ``end_date``.
    """
    other_products = F.expr(
        "filter(basket, bought -> bought.product_id != product_id OR bought.n > 1).product_id"
    )
    is_before_end = F.lit(True) if end_date is None else F.col("next_date") < end_date
    return F.when(F.col("n_purchases") > 1, other_products).when(
        is_before_end, F.col("next_products")
    )


def _join_session_summaries(df: DataFrame, purchases: DataFrame) -> DataFrame:
    sessions_df = (
        build_sessions(purchases)
        .withColumnRenamed("offer_id", "anchor_offer_id")
        .drop("product_id")
    )
    return salted_join(df, sessions_df, SESSION_KEY)


def build_session_labels(purchases: DataFrame) -> DataFrame:
    """Label each purchase with the products of other same-day purchases, falling back to the next session's.

    Only ``is_anchor`` rows are safe for training: for other rows, some labels leak into their own history.
    """
    return (
        _join_session_summaries(purchases, purchases)
        .withColumn("candidate_id", F.explode(session_positives()))
        .selectExpr(
            *PURCHASE_KEY,
            "candidate_id",
            "candidate_id = product_id AS is_renewal",
            "offer_id = anchor_offer_id AS is_anchor",
        )
    )


def build_next_purchase_labels(
    purchases: DataFrame, strategies: Sequence[str] = tuple(LABEL_STRATEGIES)
) -> DataFrame:
    """Build each purchase's distinct positive labels for the selected ``LABEL_STRATEGIES`` in a single pass."""
    with_next_df = with_history_measures(purchases, next_product_id=Lead("product_id"))
    map_entries_sql = ", ".join(
        f"'{name}', {LABEL_STRATEGIES[name]}" for name in strategies
    )
    return (
        _join_session_summaries(with_next_df, purchases)
        .withColumn("later_today", F.expr(_LATER_SAME_DAY_PRODUCTS_SQL))
        .selectExpr(
            *PURCHASE_KEY,
            "product_id",
            f"explode(map({map_entries_sql})) AS (strategy, positives)",
        )
        .withColumn("candidate_id", F.explode("positives"))
        .filter("candidate_id IS NOT NULL")
        .selectExpr(
            "strategy",
            *PURCHASE_KEY,
            "candidate_id",
            "candidate_id = product_id AS is_renewal",
        )
    )


def build_any_future_labels(purchases: DataFrame) -> DataFrame:
    """Label each client and product with the candidates bought after that product's first purchase date.

    Only each product's first and last purchase dates are needed, which avoids a self-join on purchases.
    """
    return (
        purchases.groupBy("client_id", "product_id")
        .agg(
            F.expr("min(issue_date) AS first_date"),
            F.expr("max(issue_date) AS last_date"),
        )
        .selectExpr(
            "*",
            "collect_list(struct(product_id, last_date)) OVER (PARTITION BY client_id) AS owned",
        )
        .withColumn(
            "candidate_id",
            F.expr(
                "explode(filter(owned, other -> other.last_date > first_date).product_id)"
            ),
        )
        .selectExpr(
            "client_id",
            "product_id",
            "candidate_id",
            "candidate_id = product_id AS is_renewal",
        )
    )

"""Sessionization of purchases. A session is all of a client's purchases on one date.

Purchases are pre-aggregated to one row per client, date and product before being partitioned by client. This caps
even the largest account at days times products rows, so regular window functions over sessions are safe from skew.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from nextcover.operators.ordered import preceding_rows_frame

SESSION_KEY = ("client_id", "issue_date")


def _aggregate_daily_products(purchases: DataFrame) -> DataFrame:
    """Aggregate to one row per client, date and product, and repartition by client."""
    daily_products = purchases.groupBy(*SESSION_KEY, "product_id").agg(
        F.expr("count(*) AS n"),
        F.expr("min(offer_id) AS first_offer_id"),
        F.expr("max(offer_id) AS last_offer_id"),
    )
    return daily_products.repartition("client_id")


def build_sessions(purchases: DataFrame) -> DataFrame:
    """Aggregate purchases to one row per session.

    ``offer_id`` and ``product_id`` come from the session's first purchase, its *anchor*. ``basket`` lists the products
    in ascending order, each with its count ``n`` and ``last_offer_id``. ``next_date`` and ``next_products`` describe
    the client's next session and are null for the last one.
    """
    client_window = Window.partitionBy("client_id").orderBy("issue_date")
    return (
        _aggregate_daily_products(purchases)
        .groupBy(*SESSION_KEY)
        .agg(
            F.expr("min(first_offer_id) AS offer_id"),
            F.expr("min_by(product_id, first_offer_id) AS product_id"),
            F.expr("sum(n) AS n_purchases"),
            F.expr(
                "sort_array(collect_list(struct(product_id, n, last_offer_id))) AS basket"
            ),
        )
        .withColumns(
            {
                "next_date": F.lead("issue_date").over(client_window),
                "next_products": F.lead("basket.product_id").over(client_window),
            }
        )
    )


def with_holdings(sessions: DataFrame) -> DataFrame:
    """Add ``holdings``, a map from each product purchased on an earlier date to its count ``n`` and ``last_date``.

    Running totals cover only the client's own products and reuse the sessions' partitioning, so no shuffle is added.
    """
    client_products = F.array_distinct(
        F.flatten(
            F.collect_set("basket.product_id").over(Window.partitionBy("client_id"))
        )
    )
    history_window = preceding_rows_frame(
        Window.partitionBy("client_id", "_product").orderBy("issue_date")
    )
    session_count = F.expr(
        "try_element_at(map_from_arrays(basket.product_id, basket.n), _product)"
    )
    holding = F.struct(
        F.sum(session_count).over(history_window).alias("n"),
        F.max(F.when(session_count > 0, F.col("issue_date")))
        .over(history_window)
        .alias("last_date"),
    )
    return (
        sessions.withColumn("_products", client_products)
        .withColumn("_product", F.explode("_products"))
        .withColumn("_holding", holding)
        .groupBy(*SESSION_KEY)
        .agg(
            *[
                F.expr(f"any_value({name}) AS {name}")
                for name in sessions.columns
                if name not in SESSION_KEY
            ],
            F.expr(
                "map_from_entries(collect_list(IF(_holding.n > 0, struct(_product, _holding), NULL))) AS holdings"
            ),
        )
    )


def holdings_to_portfolio(holdings_col: str = "holdings") -> Column:
    """Convert a holdings map to a portfolio (a sorted array of product IDs)."""
    return F.sort_array(F.map_keys(holdings_col))


def times_held(product_col: str, holdings_col: str = "holdings") -> Column:
    """Return the product's purchase count from a holdings map, or 0 if it is absent."""
    return F.expr(f"coalesce(try_element_at({holdings_col}, {product_col}).n, 0)")


def days_since_held(product_col: str) -> Column:
    """Return the days from the product's last purchase in ``holdings`` to ``issue_date``, or null if it is absent."""
    return F.expr(
        f"datediff(issue_date, try_element_at(holdings, {product_col}).last_date)"
    )


def build_anchor_portfolios(purchases: DataFrame) -> DataFrame:
    """Return each session's anchor with the ``portfolio`` of products the client purchased on earlier dates."""
    client_window = Window.partitionBy("client_id").orderBy(
        "issue_date", "first_offer_id"
    )
    with_portfolio = _aggregate_daily_products(purchases).select(
        "client_id",
        F.col("first_offer_id").alias("offer_id"),
        F.sort_array(
            F.collect_set("product_id").over(preceding_rows_frame(client_window))
        ).alias("portfolio"),
        F.lag("issue_date")
        .over(client_window)
        .eqNullSafe(F.col("issue_date"))
        .alias("is_later_that_day"),
    )
    return with_portfolio.filter("NOT is_later_that_day").drop("is_later_that_day")

"""Product-level statistics: popularity, business value, owner profiles and co-ownership."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nextcover.functions.codes import OWNER_PERSON
from nextcover.functions.portfolios import collect_portfolio
from nextcover.operators.catalogue import collect_product_ids, explode_candidates
from nextcover.operators.distributions import compute_percentiles, compute_shares
from nextcover.operators.labels import session_positives
from nextcover.operators.ordered import CountBefore, over_ordered
from nextcover.operators.sessions import build_sessions
from nextcover.operators.skew import join_lookup, scalar_aggregate, disable_broadcast
from nextcover.runtime import materialize


def popularity(
    purchases: DataFrame, by: Sequence[str] = (), name: str = "share"
) -> DataFrame:
    """Compute each product's purchase count ``n`` and share, overall or within each non-null group."""
    return compute_shares(
        purchases.dropna(subset=[*by, "product_id"]), by, "product_id", share=name
    )


def compute_regional_popularity(
    train: DataFrame, regions: DataFrame, product_ids: Sequence[int]
) -> DataFrame:
    """Compute the global and regional share of every product for every ``municipality`` in ``regions``.

    Pairs missing from the training data fall back to the product's global share, which defaults to 0.
    """
    grid = explode_candidates(
        regions.select("municipality").dropna().distinct(), product_ids, "product_id"
    )
    return (
        join_lookup(
            grid, popularity(train, name="global_share").drop("n"), ["product_id"]
        )
        .join(
            popularity(train, ["municipality"]), ["municipality", "product_id"], "left"
        )
        .selectExpr(
            "municipality",
            "product_id",
            "coalesce(n, 0) AS n_train",
            "coalesce(global_share, 0) AS global_share",
            "coalesce(share, global_share, 0) AS regional_share",
        )
    )


def compute_business_values(purchases: DataFrame) -> DataFrame:
    """Compute each product's exact ``median_premium`` and min-max scale it to a ``business_value`` in [0, 1]."""
    medians = materialize(
        compute_percentiles(
            purchases, ["product_id"], "total_premium", {"median_premium": 50}
        )
    )
    premium_range = scalar_aggregate(
        medians,
        F.expr("struct(min(median_premium) AS low, max(median_premium) AS high)"),
    )
    return (
        purchases.select("product_id")
        .distinct()
        .join(medians, "product_id", "left")
        .withColumn("range", premium_range)
        .selectExpr(
            "product_id",
            "median_premium",
            "coalesce(try_divide(median_premium - range.low, range.high - range.low), 0) AS business_value",
        )
    )


def build_owner_profiles(purchases: DataFrame, client_master: DataFrame) -> DataFrame:
    """Compute each product's owner count, mean owner attributes and distinct broker count. Each owner counts once."""
    buyer_stats = purchases.groupBy("client_id").agg(
        collect_portfolio().alias("portfolio"),
        F.expr("count(*) AS n_purchases"),
        F.expr("avg(total_premium) AS premium"),
    )
    owner_stats = (
        buyer_stats.join(
            disable_broadcast(
                client_master.select("client_id", "owner_type", "licence_date")
            ),
            "client_id",
            "left",
        )
        .withColumn("product_id", F.explode("portfolio"))
        .groupBy("product_id")
        .agg(
            F.expr("count(*) AS n_owners"),
            F.expr("avg(n_purchases) AS mean_purchases"),
            F.expr("avg(premium) AS mean_premium"),
            F.expr(f"avg(INT(owner_type <=> {OWNER_PERSON})) AS person_share"),
            F.expr("avg(INT(licence_date IS NOT NULL)) AS licence_share"),
        )
    )
    broker_counts = purchases.groupBy("product_id").agg(
        F.expr("count(DISTINCT broker_id) AS n_brokers")
    )
    return owner_stats.join(broker_counts, "product_id").select(
        "product_id",
        "n_owners",
        "n_brokers",
        "mean_purchases",
        "mean_premium",
        "person_share",
        "licence_share",
    )


def compute_renewal_rates(purchases: DataFrame) -> DataFrame:
    """Compute the share of renewal queries and the positives per query, by anchor product of each labelled session."""
    return (
        build_sessions(purchases)
        .select("product_id", session_positives().alias("positives"))
        .dropna()
        .groupBy("product_id")
        .agg(
            F.expr("count(*) AS n_queries"),
            F.expr("avg(INT(array_contains(positives, product_id))) AS renewal_share"),
            F.expr("avg(size(positives)) AS mean_positives"),
            F.expr("BIGINT(max(size(positives))) AS max_positives"),
        )
    )


def count_co_ownership(portfolios: DataFrame) -> DataFrame:
    """Count the clients who own both products (``n_both``) for each pair ``product_a`` <= ``product_b``.

    Pairs with no common owner are omitted, and the diagonal holds each product's total owner count. Identical
    portfolios are aggregated first, so product pairs are generated once per distinct portfolio.
    """
    return (
        portfolios.groupBy("portfolio")
        .count()
        .selectExpr(
            "count", "portfolio", "posexplode(portfolio) AS (position, product_a)"
        )
        .selectExpr(
            "count",
            "product_a",
            "explode(slice(portfolio, position + 1, size(portfolio))) AS product_b",
        )
        .groupBy("product_a", "product_b")
        .agg(F.expr("sum(count) AS n_both"))
    )


def compute_ownership_correlations(portfolios: DataFrame) -> DataFrame:
    """Compute the Pearson correlation of the ownership flags for every pair of owned products, ranked descending."""
    co_ownership = materialize(count_co_ownership(portfolios))
    owner_counts = co_ownership.filter("product_a = product_b").selectExpr(
        "product_a AS product_id", "DOUBLE(n_both) AS n"
    )
    pairs = (
        explode_candidates(
            owner_counts.toDF("product_a", "n_a"),
            collect_product_ids(owner_counts),
            "product_b",
        )
        .filter("product_a < product_b")
        .join(owner_counts.toDF("product_b", "n_b"), "product_b")
        .join(co_ownership, ["product_a", "product_b"], "left")
        .withColumns(
            {"n_both": F.zeroifnull("n_both"), "n": F.lit(float(portfolios.count()))}
        )
        .selectExpr(
            "product_a",
            "product_b",
            "n_both",
            "log1p(n_both) AS log_count",
            "try_divide(n * n_both - n_a * n_b, sqrt(n_a * (n - n_a) * n_b * (n - n_b))) AS correlation",
        )
    )
    sort_order = [F.round("correlation", 9).desc_nulls_last(), "product_a", "product_b"]
    return over_ordered(pairs, [], sort_order, ahead=CountBefore()).selectExpr(
        *pairs.columns, "INT(ahead + 1) AS rank"
    )

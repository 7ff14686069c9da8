"""Purchase log aggregations by client and by period."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from nextcover.operators.cleaning import pick_non_null
from nextcover.operators.ordered import SumBefore, GroupSum, over_ordered
from nextcover.operators.purchases import PURCHASE_ORDER
from nextcover.operators.skew import scalar_aggregate, disable_broadcast
from nextcover.runtime import materialize

AMOUNT_COLUMNS = {"premium": "total_premium", "cover": "sum_insured"}
TENURE_DETAIL_COLUMNS = ("valid_from", "valid_to", "broker_id", "branch_id")


def count_distinct_products() -> Column:
    """Return an aggregate expression that counts distinct products.

    ``collect_set`` is bounded by the catalogue size and avoids the extra shuffle of a distinct count.
    """
    return F.expr("BIGINT(size(collect_set(product_id)))")


def years_active() -> Column:
    """Return an aggregate expression for the years between the first and last purchase."""
    return F.expr("datediff(max(issue_date), min(issue_date)) / 365")


def build_client_profiles(purchases: DataFrame) -> DataFrame:
    """Aggregate per buyer: counts, claims, debt, and the sum, mean, maximum and last non-null premium and cover."""
    amount_aggs = [
        agg
        for prefix, column in AMOUNT_COLUMNS.items()
        for agg in (
            F.expr(f"coalesce(sum({column}), 0) AS {prefix}_sum"),
            F.expr(f"avg({column}) AS {prefix}_mean"),
            F.expr(f"max({column}) AS {prefix}_max"),
            pick_non_null(column, PURCHASE_ORDER, "last").alias(f"{prefix}_last"),
        )
    ]
    return purchases.groupBy("client_id").agg(
        F.expr("count(*) AS n_purchases"),
        count_distinct_products().alias("n_products"),
        *amount_aggs,
        F.expr("count_if(has_claim) AS n_claims"),
        F.expr("count_if(is_replacement) AS n_replacements"),
        F.expr("bool_or(has_debt) AS any_debt"),
    )


def compute_modes(df: DataFrame, key: str, columns: Sequence[str]) -> DataFrame:
    """Compute the most frequent non-null value of each column per key, as ``usual_<column>``.

    Ties are broken by lowest value. Values are counted before the final aggregation, so no single task holds all the
    values for one key.
    """
    unpivoted = df.unpivot(key, list(columns), "column_name", "value").dropna()
    value_counts = unpivoted.groupBy(key, "column_name", "value").count()
    return value_counts.groupBy(key).agg(
        *[
            F.expr(
                f"min_by(value, struct(-count, value)) FILTER (WHERE column_name = '{name}') AS usual_{name}"
            )
            for name in columns
        ]
    )


def compute_client_tenures(purchases: DataFrame, as_of: date) -> DataFrame:
    """Compute each buyer's contract durations, tenure, and most frequent broker and branch."""
    tenures = purchases.groupBy("client_id").agg(
        F.expr("avg(datediff(valid_to, valid_from)) AS mean_duration"),
        F.expr("max(datediff(valid_to, valid_from)) AS max_duration"),
        F.datediff(F.lit(as_of), F.min("issue_date")).alias("days_since_first"),
        years_active().alias("years_active"),
    )
    return tenures.join(
        disable_broadcast(
            compute_modes(purchases, "client_id", ["broker_id", "branch_id"])
        ),
        "client_id",
        "left",
    )


def build_interactions(
    purchases: DataFrame, client_cols: Sequence[str] = ("client_id",)
) -> DataFrame:
    """Build the sparse client-product matrix with ``n_purchases``, their ``share`` and the client's ``n_products``."""
    client_window = Window.partitionBy(*client_cols)
    return (
        purchases.groupBy(*client_cols, "product_id")
        .agg(F.expr("count(*) AS n_purchases"))
        .withColumns(
            {
                "share": F.col("n_purchases")
                / F.sum("n_purchases").over(client_window),
                "n_products": F.count("*").over(client_window),
            }
        )
    )


def with_density(interactions: DataFrame) -> DataFrame:
    """Add ``density``, the fraction of the client-product matrix that is populated."""
    materialized = materialize(interactions)
    n_clients = scalar_aggregate(materialized, F.count_distinct("client_id"))
    return materialized.withColumn(
        "density",
        scalar_aggregate(
            materialized, F.try_divide(F.count("*"), count_distinct_products())
        )
        / n_clients,
    )


def pivot_by_product(
    df: DataFrame, value_col: str, product_ids: Sequence[int], prefix: str
) -> DataFrame:
    """Pivot ``value_col`` into one ``<prefix>_<product_id>`` column per product, filling missing values with 0."""
    pivoted = (
        df.groupBy("client_id")
        .pivot("product_id", list(product_ids))
        .max(value_col)
        .fillna(0)
    )
    return pivoted.toDF(
        "client_id", *[f"{prefix}_{product_id}" for product_id in product_ids]
    )


def compute_purchase_count_distribution(purchases: DataFrame) -> DataFrame:
    """Count the buyers with exactly, and at least, each number of purchases, with client and purchase shares."""
    histogram = (
        purchases.groupBy("client_id")
        .agg(F.expr("count(*) AS n_purchases"))
        .groupBy("n_purchases")
        .agg(
            F.expr("count(*) AS n_clients"),
            F.expr("min(client_id) AS lowest_client_id"),
        )
    )
    totals = over_ordered(
        histogram,
        [],
        ["n_purchases"],
        with_fewer=SumBefore("n_clients"),
        all_clients=GroupSum("n_clients"),
        all_purchases=GroupSum(F.expr("n_clients * n_purchases")),
    )
    return totals.selectExpr(
        "n_purchases",
        "n_clients",
        "n_clients / all_clients AS client_share",
        "all_clients - with_fewer AS n_at_least",
        "n_clients * n_purchases / all_purchases AS purchase_share",
        "lowest_client_id",
    )


def compute_volume_by_period(
    purchases: DataFrame, units: Sequence[str] = ("month", "year")
) -> DataFrame:
    """Count purchases and distinct buyers per calendar period for each unit (week, month, quarter or year)."""
    stack_args = ", ".join(f"'{unit}', trunc(issue_date, '{unit}')" for unit in units)
    return (
        purchases.selectExpr(
            "client_id", f"stack({len(units)}, {stack_args}) AS (unit, period_start)"
        )
        .groupBy("unit", "period_start")
        .agg(
            F.expr("count(*) AS n_purchases"),
            F.expr("count(DISTINCT client_id) AS n_clients"),
        )
    )


def compute_group_means(
    df: DataFrame, by: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Compute ``n_clients`` and a ``mean_<column>`` for each column per group. Expects one row per client."""
    mean_aggs = [F.expr(f"avg(DOUBLE({name})) AS mean_{name}") for name in columns]
    return df.groupBy(*by).agg(F.expr("count(*) AS n_clients"), *mean_aggs)

"""Product catalogue helpers: bounded collection of product ids, candidate generation and display names."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nextcover.functions.codes import is_yes
from nextcover.functions.portfolios import id_array
from nextcover.operators.skew import collect_bounded

MAX_PRODUCTS = 10_000


def collect_product_ids(
    df: DataFrame, product_col: Column | str = "product_id"
) -> list[int]:
    """Collect the distinct product ids in ascending order.

    Raises if there are more than ``MAX_PRODUCTS``, the limit for jobs that score every product.
    """
    return sorted(
        row[0]
        for row in collect_bounded(
            df.select(product_col).distinct(), MAX_PRODUCTS, "products"
        )
    )


def collect_owned_product_ids(portfolios: DataFrame) -> list[int]:
    """Collect the ids of the products that appear in at least one portfolio."""
    return collect_product_ids(portfolios, F.explode("portfolio"))


def explode_candidates(
    df: DataFrame, products: Sequence[int], output_col: str = "candidate_id"
) -> DataFrame:
    """Explode each row into one row per product, without a join or shuffle."""
    return df.withColumn(output_col, F.explode(id_array(products)))


def explode_unowned_products(df: DataFrame, products: Sequence[int]) -> DataFrame:
    """Explode each row into one row per ``product_id`` that is not in its ``portfolio``."""
    return df.withColumn(
        "product_id", F.explode(F.array_except(id_array(products), "portfolio"))
    )


def build_product_map(
    df: DataFrame,
    key: str | list[str],
    product_col: str,
    value_col: Column | str,
    output_col: str,
) -> DataFrame:
    """Return one row per ``key``, with a product-to-value map in ``output_col``.

    Joining these maps before exploding rows per product avoids shuffling the exploded rows.
    """
    return df.groupBy(key).agg(
        F.map_from_entries(F.collect_list(F.struct(product_col, value_col))).alias(
            output_col
        )
    )


def with_product_names(
    df: DataFrame, product_types: DataFrame, product_col: str = "product_id"
) -> DataFrame:
    """Add ``product_name`` from the catalogue for policy products, falling back to the id as a string."""
    names_df = product_types.filter(is_yes("is_policy")).selectExpr(
        f"product_id AS {product_col}", "product_name"
    )
    joined_df = df.join(names_df, product_col, "left")
    return joined_df.withColumn(
        "product_name", F.expr(f"coalesce(product_name, STRING({product_col}))")
    )

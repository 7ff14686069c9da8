"""Deduplication, out-of-range value handling and null imputation."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nextcover.operators.skew import join_lookup, scalar_aggregate

MISSING_VALUE_SENTINEL = -1e9
"""Tree models do not accept nulls. A sentinel below all real values lets a split isolate the missing ones."""

KeepStrategy = Literal["first", "last"]
_KEEP_AGGREGATES = {"first": "min_by", "last": "max_by"}


def _sort_key_sql(order_by: Sequence[str]) -> str:
    return (
        f"`{order_by[0]}`"
        if len(order_by) == 1
        else f"struct({', '.join(f'`{name}`' for name in order_by)})"
    )


def deduplicate(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    keep: KeepStrategy = "first",
) -> DataFrame:
    """Keep the first or last row per key. Rows that tie on ``order_by`` must be exact duplicates.

    Uses an aggregate rather than a window, so rows are partially aggregated before the shuffle.
    """
    value_columns = [name for name in df.columns if name not in keys]
    return df.groupBy(*keys).agg(
        *[
            F.expr(
                f"{_KEEP_AGGREGATES[keep]}(`{name}`, {_sort_key_sql(order_by)}) AS `{name}`"
            )
            for name in value_columns
        ]
    )


def pick_non_null(
    column: str, order_by: Sequence[str], keep: KeepStrategy = "first"
) -> Column:
    """Return an aggregate expression for the first or last non-null value of a column in each group."""
    return F.expr(
        f"{_KEEP_AGGREGATES[keep]}(`{column}`, {_sort_key_sql(order_by)}) FILTER (WHERE `{column}` IS NOT NULL)"
    )


def build_golden_records(
    df: DataFrame,
    key: str,
    columns: Sequence[str],
    order_by: Sequence[str],
    keep: KeepStrategy = "first",
) -> DataFrame:
    """Return one row per non-null key, taking the first or last non-null value of each column independently."""
    agg_exprs = [pick_non_null(name, order_by, keep).alias(name) for name in columns]
    return df.filter(F.isnotnull(key)).groupBy(key).agg(*agg_exprs)


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def union_by_key(
    dfs: Sequence[DataFrame], keys: Sequence[str], keep: KeepStrategy = "first"
) -> DataFrame:
    """Union DataFrames that are each unique on ``keys``, keeping the row from the first or last one with the key."""
    unioned_df = union_all(
        df.withColumn("_frame", F.lit(index)) for index, df in enumerate(dfs)
    )
    return deduplicate(unioned_df, keys, ["_frame"], keep).drop("_frame")


def impute_out_of_range(
    df: DataFrame, column: str, lower: float, upper: float, by: Sequence[str]
) -> DataFrame:
    """Replace values outside ``lower..upper`` with the group median, or with null if a grouping column is null.

    The median includes the out-of-range values. It keeps one counter per distinct value, so it suits
    low-cardinality columns such as ages and years.
    """
    medians_df = df.groupBy(*by).agg(F.median(column).alias("_median"))
    imputed_value = F.when(
        ~F.col(column).between(lower, upper), F.col("_median")
    ).otherwise(F.col(column))
    return (
        join_lookup(df, medians_df, by)
        .withColumn(column, imputed_value)
        .select(*df.columns)
    )


def impute(
    df: DataFrame,
    by: Sequence[str],
    median: Sequence[str] = (),
    mode: Sequence[str] = (),
) -> DataFrame:
    """Fill nulls with the group median or mode, falling back to the global median or mode.

    Rows with a null grouping column belong to no group. Mode ties resolve to the smallest value. Both statistics
    keep one counter per distinct value, so they suit low-cardinality columns such as codes and years.
    """
    statistics = {name: F.median(name) for name in median} | {
        name: F.mode(name, True) for name in mode
    }
    fill_values = F.struct(
        *[statistic.alias(name) for name, statistic in statistics.items()]
    )
    return (
        join_lookup(df, df.groupBy(*by).agg(fill_values.alias("_in_group")), by)
        .withColumn("_overall", scalar_aggregate(df, fill_values))
        .withColumns(
            {
                name: F.coalesce(name, f"_in_group.{name}", f"_overall.{name}")
                for name in statistics
            }
        )
        .select(*df.columns)
    )


def build_feature_array(
    df: DataFrame,
    features: Sequence[str],
    defaults: Mapping[str, float] | None = None,
    if_null: float | None = None,
    single_precision: bool = False,
) -> Column:
    """Assemble the features into an array of doubles. A missing column takes its default, or 0.

    Null, infinite and NaN values become ``if_null``. ``single_precision`` rounds the others to float precision.
    """
    existing_columns = set(df.columns)
    values = [
        (
            f"`{name}`"
            if name in existing_columns
            else float((defaults or {}).get(name, 0))
        )
        for name in features
    ]
    cast_exprs = [f"try_cast({value} AS DOUBLE)" for value in values]
    fallback_sql = "NULL" if if_null is None else f"{float(if_null)!r}D"
    value_template = "DOUBLE(FLOAT({0}))" if single_precision else "{0}"
    sanitize = (
        f"IF(abs({{0}}) < DOUBLE('inf'), {value_template}, {fallback_sql})".format
    )
    # SQL lambdas are interpreted, so only the first feature goes through one. That excludes the wide projection from
    # whole-stage codegen, whose single generated method would be too large for the JVM to compile.
    head_sql = (
        f"transform(array({', '.join(cast_exprs[:1])}), number -> {sanitize('number')})"
    )
    return F.expr(
        f"concat({head_sql}, array({', '.join(map(sanitize, cast_exprs[1:]))}))"
    )

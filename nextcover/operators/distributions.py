"""Exact percentiles, summary statistics and histograms of numeric columns.

Spark's ``percentile`` collects all distinct values of a group in a single task. This module computes value counts
first and accumulates them across range partitions, so a group can be as large as the table.
"""

from collections.abc import Mapping, Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nextcover.operators.ordered import SumBefore, GroupSum, over_ordered
from nextcover.operators.skew import LookupTable
from nextcover.runtime import materialize

QUARTILES = {"q1": 25, "median": 50, "q3": 75}
IQR_MULTIPLIER = 1.5

PercentileSpec = Mapping[str, int | Fraction]


def melt(
    df: DataFrame,
    id_columns: Sequence[str],
    value_columns: Sequence[str],
    var_name: str,
) -> DataFrame:
    """Unpivot to long format, with each column's name in ``var_name`` and its value, as a double, in ``value``."""
    numeric_df = df.selectExpr(
        *id_columns,
        *[f"CAST(`{column}` AS DOUBLE) AS `{column}`" for column in value_columns],
    )
    return numeric_df.unpivot(list(id_columns), list(value_columns), var_name, "value")


def compute_percentiles_from_counts(
    counts_df: DataFrame, by: Sequence[str], percents: PercentileSpec
) -> DataFrame:
    """Compute one percentile column per entry of ``percents`` from materialized rows of ``value`` and its count ``n``.

    Positions use integer arithmetic, so a percentile that falls on a value returns exactly that value. Percentiles
    between two values are linearly interpolated.
    """
    cumulative_df = over_ordered(
        counts_df, by, ["value"], below=SumBefore("n"), total=GroupSum("n")
    )

    def percentile_sql(percent: int | Fraction) -> str:
        numerator, denominator = (Fraction(percent) / 100).as_integer_ratio()
        scaled_position = f"({numerator} * (total - 1))"
        lower = (
            f"max(value) FILTER (WHERE below <= {scaled_position} DIV {denominator})"
        )
        upper = f"max(value) FILTER (WHERE below <= ({scaled_position} + {denominator - 1}) DIV {denominator})"
        return f"{lower} + ({upper} - {lower}) * (max({scaled_position} % {denominator}) / {denominator})"

    return cumulative_df.groupBy(*by).agg(
        *[
            F.expr(f"{percentile_sql(percent)} AS {name}")
            for name, percent in percents.items()
        ]
    )


def compute_percentiles(
    df: DataFrame, by: Sequence[str], column: str, percents: PercentileSpec
) -> DataFrame:
    """Compute exact percentiles per group, ignoring nulls. Groups with only nulls are omitted."""
    counts_df = (
        df.dropna(subset=[column])
        .groupBy(*by, F.col(column).alias("value"))
        .agg(F.count("*").alias("n"))
    )
    return compute_percentiles_from_counts(materialize(counts_df), by, percents)


def outlier_bounds(iqr_multiplier: float = IQR_MULTIPLIER) -> dict[str, Column]:
    """Return the bounds ``iqr_multiplier`` interquartile ranges below ``q1`` and above ``q3``."""
    margin = (F.col("q3") - F.col("q1")) * iqr_multiplier
    return {"lower_bound": F.col("q1") - margin, "upper_bound": F.col("q3") + margin}


def is_outlier(iqr_multiplier: float = IQR_MULTIPLIER) -> Column:
    """Return whether ``value`` lies strictly outside the :func:`outlier_bounds`."""
    return ~F.col("value").between(*outlier_bounds(iqr_multiplier).values())


def sample_variance(column: str) -> Column:
    """Return the sample variance: exactly 0 for constant values and null for fewer than two values."""
    return F.when(
        F.count(column) > 1,
        F.when(F.min(column) == F.max(column), 0.0).otherwise(F.var_samp(column)),
    )


def correlation(left: Column, right: Column) -> Column:
    """Return the Pearson correlation over rows where both columns are non-null, or null if either is constant there."""
    x = F.when(right.isNotNull(), left)
    y = F.when(left.isNotNull(), right)
    has_variance = (F.min(x) < F.max(x)) & (F.min(y) < F.max(y))
    return F.when(
        has_variance, F.try_divide(F.covar_pop(x, y), F.stddev_pop(x) * F.stddev_pop(y))
    )


def describe_columns(
    df: DataFrame, columns: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Compute count, mean, variance, stddev, min, max, exact quartiles and non-zero share per group and ``feature``."""
    keys = [*by, "feature"]
    long_df = melt(df, by, columns, "feature")
    stats_df = long_df.groupBy(*keys).agg(
        F.count("value").alias("n_values"),
        F.avg("value").alias("mean"),
        sample_variance("value").alias("variance"),
        F.min("value").alias("min_value"),
        F.max("value").alias("max_value"),
        F.expr("avg(INT(value != 0)) AS nonzero_share"),
    )
    quartiles_df = compute_percentiles(long_df, keys, "value", QUARTILES).select(
        F.struct(*keys).alias("_group"), *QUARTILES
    )
    return stats_df.join(
        quartiles_df, F.struct(*keys) == F.col("_group"), "left"
    ).select(
        *keys,
        "n_values",
        "mean",
        "variance",
        F.sqrt("variance").alias("stddev"),
        "min_value",
        *QUARTILES,
        "max_value",
        "nonzero_share",
    )


def compute_histogram(
    df: DataFrame, columns: Sequence[str], by: Sequence[str] = (), bins: int = 50
) -> DataFrame:
    """Compute an equal-width density histogram per ``feature`` and non-null group, including empty bins.

    Bins span each group's own min and max; a constant value gets a range of width 1 centred on it.
    """
    keys = ["feature", *by]
    long_df = melt(df, by, columns, "feature").dropna()
    padding = F.when(F.min("value") == F.max("value"), 0.5).otherwise(0.0)
    ranges_df = materialize(
        long_df.groupBy(*keys).agg(
            (F.min("value") - padding).alias("low"),
            (F.max("value") + padding).alias("high"),
            F.count("*").alias("total"),
        )
    )
    # Round before flooring so floating-point error cannot put a value on a bin edge into the previous bin.
    bin_index = F.expr(
        f"INT(least(floor(round({bins} * (value - low) / (high - low), 9)), {bins - 1})) AS bin"
    )
    counts_df = (
        LookupTable(ranges_df)
        .attach(long_df, keys, "inner")
        .groupBy(*keys, bin_index)
        .count()
    )
    return (
        ranges_df.withColumn("bin", F.explode(F.sequence(F.lit(0), F.lit(bins - 1))))
        .join(counts_df, [*keys, "bin"], "left")
        .withColumns(
            {
                "width": F.expr(f"(high - low) / {bins}"),
                "n_values": F.zeroifnull("count"),
            }
        )
        .selectExpr(
            *keys,
            "bin",
            "low AS range_start",
            "width",
            "n_values",
            "n_values / (width * total) AS density",
        )
    )


def compute_shares(
    df: DataFrame,
    by: Sequence[str],
    item_col: str,
    count_col: str = "n",
    share: str = "share",
) -> DataFrame:
    """Compute the count and share of rows for each ``item_col`` value per group. Assumes low cardinality."""
    counts_df = df.groupBy(*by, item_col).agg(F.count("*").alias(count_col))
    total = (
        F.expr(f"sum({count_col}) OVER (PARTITION BY {', '.join(by)})")
        if by
        else df.groupBy().count().scalar()
    )
    return counts_df.withColumn(share, F.col(count_col) / total)

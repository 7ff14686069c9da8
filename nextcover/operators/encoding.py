"""Encoders and scalers that are fitted on training data and can then be applied to any DataFrame."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nextcover.operators.distributions import melt, compute_percentiles
from nextcover.operators.ordered import CountBefore, over_ordered
from nextcover.operators.skew import LookupTable
from nextcover.runtime import parallel_map

MISSING_CODE = -1
CAP_PERCENTILE = 99


def build_category_index(
    train_df: DataFrame, column: str, output_col: str
) -> DataFrame:
    """Assign each distinct non-null value of a column a zero-based index in ``output_col``, in ascending order."""
    categories_df = train_df.select(column).dropna().distinct()
    return over_ordered(categories_df, [], [column], _ahead=CountBefore()).selectExpr(
        column, f"INT(_ahead) AS {output_col}"
    )


def encode_categories(
    df: DataFrame, train_df: DataFrame, output_cols: Mapping[str, str]
) -> DataFrame:
    """Ordinal-encode columns using the training categories. ``output_cols`` maps input to output column names.

    Nulls are encoded as -1, and unseen values as the number of training categories.
    """

    def fit_index(column: str) -> LookupTable:
        return LookupTable.of(
            build_category_index(train_df, column, output_cols[column])
        )

    for (column, output_col), lookup in zip(
        output_cols.items(),
        parallel_map(df.sparkSession, fit_index, output_cols),
        strict=True,
    ):
        encoded = F.when(F.isnull(column), MISSING_CODE).otherwise(
            F.coalesce(output_col, F.lit(lookup.n_rows))
        )
        df = lookup.attach(df, [column]).withColumn(output_col, encoded)
    return df


@dataclass(frozen=True)
class OutlierCapper:
    """Cap columns at an upper limit so that outliers do not dominate a mean or a distance."""

    limits: dict[str, float]

    @classmethod
    def fit(
        cls,
        train_df: DataFrame,
        columns: Sequence[str],
        percentile: int = CAP_PERCENTILE,
    ) -> Self:
        """Use each column's exact percentile as its limit. All-null columns get no limit."""
        caps_df = compute_percentiles(
            melt(train_df, [], columns, "column_name"),
            ["column_name"],
            "value",
            {"cap": percentile},
        )
        return cls(dict(caps_df.take(len(columns))))

    def apply(self, df: DataFrame) -> DataFrame:
        """Clip values to their column's upper limit, preserving nulls."""
        return df.withColumns(
            {
                name: F.when(F.col(name) > limit, limit).otherwise(F.col(name))
                for name, limit in self.limits.items()
            }
        )


@dataclass(frozen=True)
class Scaler:
    """Standardise with the training mean and population standard deviation. Constant columns are only centred."""

    means: dict[str, float]
    deviations: dict[str, float]

    @classmethod
    def fit(cls, train_df: DataFrame, columns: Sequence[str]) -> Self:
        """Compute the mean and standard deviation of all columns in a single pass."""
        stats_template = "IF(min({0}) < max({0}), array(avg({0}), stddev_pop({0})), array(coalesce(min({0}), 0), 1))"
        stats_row = train_df.selectExpr(*map(stats_template.format, columns)).first()
        means, deviations = zip(*stats_row, strict=True)
        return cls(
            dict(zip(columns, means, strict=True)),
            dict(zip(columns, deviations, strict=True)),
        )

    def z_score(self, column: str) -> Column:
        """Return the column's standardised value."""
        return (F.col(column) - self.means[column]) / self.deviations[column]

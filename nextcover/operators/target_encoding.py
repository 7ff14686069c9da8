"""Smoothed, out-of-fold target encoding of categorical columns (Micci-Barreca, 2001).

Each column becomes a single numeric feature, so tree models can use high-cardinality columns such as broker or town
without dropping any categories.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nextcover.operators.sampling import draw
from nextcover.operators.skew import LookupTable, join_lookup
from nextcover.runtime import materialize

N_FOLDS = 5
SMOOTHING = 20.0

_ALL_FOLDS = N_FOLDS


def assign_fold(keys: Sequence[str]) -> Column:
    """Assign a training row to a fold deterministically, based only on its key."""
    return F.pmod(draw([*keys, F.lit("fold")]), F.lit(N_FOLDS)).cast("int")


def _null_safe_category(name: str) -> Column:
    """Wrap a category in a struct to get a null-safe join key, so null is treated as a regular category."""
    return F.struct(
        F.lit(name).alias("column"), F.col(name).cast("string").alias("value")
    )


@dataclass(frozen=True)
class TargetEncoder:
    """Target encoder holding the per-category ``effects`` of ``columns``, fitted separately for each ``by`` group.

    An effect is the category's positive rate minus the group's prior, smoothed by adding ``smoothing`` pseudo-counts
    at the prior rate. Rare categories therefore shrink towards 0, and unseen categories are encoded as 0.
    """

    columns: list[str]
    by: list[str]
    effects: LookupTable

    @classmethod
    def fit(
        cls,
        df: DataFrame,
        columns: Sequence[str],
        by: Sequence[str],
        fold: Column,
        smoothing: float = SMOOTHING,
    ) -> Self:
        """Fit the effects on ``label`` in a single pass, both with each ``fold`` held out and on all rows."""
        categories = F.explode(F.array(*map(_null_safe_category, columns))).alias(
            "_category"
        )
        counts = materialize(
            df.select(*by, fold.alias("fold"), "label", categories)
            .groupBy(*by, "_category", "fold")
            .agg(F.expr("count(*) AS n"), F.expr("sum(label) AS positives"))
        )

        def sum_out_of_fold(column: str) -> Column:
            return F.array(
                *(
                    F.expr(f"sum(IF(fold = {held_out}, 0, {column}))")
                    for held_out in range(_ALL_FOLDS + 1)
                )
            )

        positives = sum_out_of_fold("positives")
        n = sum_out_of_fold("n")
        priors = counts.groupBy(*by).agg(
            F.zip_with(positives, n, F.try_divide).alias("share")
        )
        category_totals = counts.groupBy(*by, "_category").agg(
            positives.alias("positives"), n.alias("n")
        )
        effect_sql = f"coalesce(try_divide(positives[i] - n[i] * usual, n[i] + {float(smoothing)!r}D), 0)"
        effects = join_lookup(category_totals, priors, by).selectExpr(
            *by,
            "_category",
            f"transform(share, (usual, i) -> {effect_sql}) AS _effects",
            f"n[{_ALL_FOLDS}] AS _rows",
        )
        return cls(list(columns), list(by), LookupTable.of(effects))

    def encode(self, df: DataFrame, fold: Column | None = None) -> DataFrame:
        """Replace the categorical columns with their effects.

        Rows with a non-null ``fold`` get out-of-fold effects, which prevents target leakage. If the effects table is
        too large to broadcast, the most frequent categories are still broadcast, and only rows with other categories
        are shuffled.
        """
        fold_index = (
            F.lit(_ALL_FOLDS) if fold is None else F.coalesce(fold, F.lit(_ALL_FOLDS))
        )
        effect_cols = {
            name: F.col(f"_effect_{i}") for i, name in enumerate(self.columns)
        }

        def with_effects(result: DataFrame, lookup: LookupTable) -> DataFrame:
            for i, name in enumerate(self.columns):
                joined = lookup.attach(
                    result.withColumn("_category", _null_safe_category(name)),
                    [*self.by, "_category"],
                )
                result = joined.select(
                    *result.columns, F.get("_effects", fold_index).alias(f"_effect_{i}")
                )
            return result

        if self.effects.is_small:
            encoded = with_effects(df, self.effects)
        else:
            partially_encoded = with_effects(df, self._commonest)
            is_unmatched = F.isnull(sum(effect_cols.values(), F.lit(0)))
            unmatched = materialize(
                partially_encoded.filter(is_unmatched).select(*df.columns)
            )
            encoded = partially_encoded.filter(~is_unmatched).unionByName(
                with_effects(unmatched, self.effects)
            )
        filled_effects = {
            name: F.zeroifnull(effect) for name, effect in effect_cols.items()
        }
        return encoded.withColumns(filled_effects).select(*df.columns)

    @cached_property
    def _commonest(self) -> LookupTable:
        """Broadcastable effects of the most frequent categories. Falls back to key order if saved without ``_rows``."""
        frequency_order = (
            [F.desc("_rows")] if "_rows" in self.effects.table.columns else []
        )
        return self.effects.small_part(*frequency_order, "_category", *self.by)

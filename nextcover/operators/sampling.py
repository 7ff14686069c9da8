"""Deterministic sampling and training weights.

All sampling orders rows by a seeded hash of their key. Results are independent of row order and partitioning, so a
task retried after executor loss selects the same rows.
"""

from collections.abc import Sequence
from fractions import Fraction
from typing import Literal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from nextcover.operators.ordered import (
    CountBefore,
    GroupSize,
    SumBefore,
    GroupSum,
    over_ordered,
)
from nextcover.operators.skew import join_lookup, scalar_aggregate
from nextcover.runtime import checkpoint, materialize
from nextcover.settings import SEED

HOLDOUT_SHARE = 0.2
RENEWAL_SHARE = 0.4
RENEWAL_WEIGHT = 0.3

_RANGE_BITS = 10


def draw(keys: Sequence[str], seed: int = SEED) -> Column:
    """Return a pseudo-random 64-bit hash that depends only on the key and the seed."""
    return F.xxhash64(F.lit(seed), *keys)


def mark_stratified_sample(
    rows: DataFrame,
    keys: Sequence[str],
    share: float,
    strata: Sequence[str] = (),
    rounding: Literal["nearest", "down", "up"] = "nearest",
    seed: int = SEED,
) -> DataFrame:
    """Flag an exact fraction of each stratum as sampled. Adds ``n_stratum``, ``n_picked`` and ``is_picked``."""
    order_by = [draw([*strata, *keys], seed), *keys]
    return (
        over_ordered(
            rows, strata, order_by, _ahead=CountBefore(), n_stratum=GroupSize()
        )
        .withColumn("n_picked", _stratum_sample_size(share, rounding))
        .withColumn("is_picked", F.expr("_ahead < n_picked"))
        .drop("_ahead")
    )


def _stratum_sample_size(share: float, rounding: str) -> Column:
    numer, denom = Fraction(share).limit_denominator(10**6).as_integer_ratio()
    rounding_offset = {"down": 0, "nearest": denom, "up": 2 * denom - 1}[rounding]
    return F.expr(f"({2 * numer} * n_stratum + {rounding_offset}) DIV {2 * denom}")


def mark_holdout(
    rows: DataFrame,
    keys: Sequence[str],
    strata: Sequence[str] = (),
    share: float = HOLDOUT_SHARE,
) -> DataFrame:
    """Add ``is_test``, true for the rows that :func:`mark_stratified_sample` would select. Strata must not be null.

    Rows are counted per stratum and hash bucket, and only the keys in the bucket containing the cutoff are sorted.
    This avoids shuffling wide rows.
    """
    sort_key = F.struct(draw([*strata, *keys]).alias("draw"), *keys)
    bucketed = rows.select(
        *strata,
        sort_key.alias("_place"),
        F.shiftright(sort_key["draw"], 64 - _RANGE_BITS).alias("_draws"),
    )
    bucket_counts = materialize(
        bucketed.groupBy(*strata, "_draws").agg(F.count("*").alias("_n"))
    )
    cutoff_buckets = (
        over_ordered(
            bucket_counts,
            strata,
            ["_draws"],
            _before=SumBefore("_n"),
            n_stratum=GroupSum("_n"),
        )
        .withColumn(
            "_wanted", _stratum_sample_size(share, "nearest") - F.col("_before")
        )
        .filter("_wanted BETWEEN 1 AND _n")
    )
    boundary_keys = materialize(
        join_lookup(
            bucketed,
            cutoff_buckets.select(*strata, "_draws", "_wanted"),
            [*strata, "_draws"],
            "inner",
        )
    )
    sampled_keys = over_ordered(
        boundary_keys, strata, ["_place"], _ahead=CountBefore()
    ).filter("_ahead < _wanted")
    cutoffs = sampled_keys.groupBy(*strata).agg(F.max("_place").alias("_last"))
    joined = (
        join_lookup(rows, cutoffs, strata)
        if strata
        else rows.withColumn("_last", checkpoint(cutoffs).scalar())
    )
    return joined.withColumn(
        "is_test", F.coalesce(sort_key <= F.col("_last"), F.lit(False))
    ).drop("_last")


def sample_rows(
    rows: DataFrame, keys: Sequence[str], n: int, seed: int = SEED
) -> DataFrame:
    """Sample exactly ``n`` rows, or return all rows if there are fewer."""
    return rows.orderBy(draw(keys, seed), *keys).limit(n)


def mark_negatives(
    rows: DataFrame,
    query: Sequence[str],
    hardness_col: str,
    n_hard: int = 3,
    n_random: int = 2,
    seed: int = SEED,
) -> DataFrame:
    """Flag hard negatives (``is_hard``) and random negatives (``is_random``) per query; the two may overlap.

    ``is_kept`` is true for the flagged negatives and for all positives.
    """
    query_window = Window.partitionBy(*query)
    is_negative = F.col("label") == 0

    def is_top_n_negative(n: int, order_by: Column) -> Column:
        return is_negative & (
            F.row_number().over(query_window.orderBy("label", order_by, "candidate_id"))
            <= n
        )

    return rows.withColumns(
        {
            "is_hard": is_top_n_negative(n_hard, F.desc_nulls_last(hardness_col)),
            "is_random": is_top_n_negative(
                n_random, draw([*query, "candidate_id"], seed)
            ),
        }
    ).withColumn("is_kept", F.expr("label = 1 OR is_hard OR is_random"))


def query_weight(renewal_weight: float = RENEWAL_WEIGHT) -> Column:
    """Return a query's training weight: ``renewal_weight`` if ``is_renewal``, otherwise 1."""
    return F.when(F.col("is_renewal"), float(renewal_weight)).otherwise(1.0)


def rebalance_queries(
    rows: DataFrame,
    query: Sequence[str],
    renewal_share: float = RENEWAL_SHARE,
    renewal_weight: float = RENEWAL_WEIGHT,
    seed: int = SEED,
) -> DataFrame:
    """Return one row per rankable query, with its training ``weight`` and an ``is_kept`` flag.

    Renewals are common and easy to predict, so they are downsampled and downweighted. A query is rankable if it has
    at least two candidates and one positive. ``positive_weight`` corrects class imbalance for a classifier.
    """
    rankable = materialize(
        rows.groupBy(*query)
        .agg(
            F.expr("count(*) AS n_candidates"),
            F.expr("count_if(label = 1) AS n_positives"),
            F.expr("bool_or(label = 1 AND same_as_current) AS is_renewal"),
        )
        .filter("n_candidates >= 2 AND n_positives >= 1")
    )
    imbalance_ratio = scalar_aggregate(
        rankable, F.expr("sum(n_candidates - n_positives) / sum(n_positives)")
    )
    return mark_stratified_sample(
        rankable, query, renewal_share, ["is_renewal"], "down", seed
    ).select(
        *rankable.columns,
        query_weight(renewal_weight).alias("weight"),
        imbalance_ratio.alias("positive_weight"),
        F.expr("is_picked OR NOT is_renewal AS is_kept"),
    )


def filter_sampled_queries(
    rows: DataFrame, queries: DataFrame, query: Sequence[str]
) -> DataFrame:
    """Keep all rows of the queries sampled by :func:`rebalance_queries`, adding ``is_renewal`` and ``weight``."""
    sampled_queries = queries.filter("is_kept").select(*query, "is_renewal", "weight")
    return join_lookup(rows, sampled_queries, query, "inner", may_be_hot=False)

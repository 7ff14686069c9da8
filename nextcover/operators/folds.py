"""Temporal splits of purchases: walk-forward folds, quality gates and train/validation overlap."""

from bisect import bisect_right
from collections.abc import Mapping
from dataclasses import dataclass
from datetime import date, timedelta
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nextcover.operators.drift import category_drift
from nextcover.operators.ordered import CountBefore, GroupSum, over_ordered
from nextcover.operators.skew import collect_bounded, join_lookup, scalar_aggregate
from nextcover.runtime import materialize
from nextcover.settings import TRAIN_CUTOFF, VALIDATION_END

MAX_FOLDS = 1_000
MAX_DATES = 100_000


@dataclass(frozen=True)
class Fold:
    """A split that trains on purchases before ``cutoff`` and validates on those in ``[cutoff, val_end)``.

    Statistics fitted on the training purchases leak the training labels. Set ``lookups_until`` to prevent this:
    statistics then use only purchases before that date, and models use only queries on or after it.
    """

    cutoff: date = TRAIN_CUTOFF
    val_end: date = VALIDATION_END
    number: int = 1
    is_holdout: bool = False
    lookups_until: date | None = None

    def __post_init__(self):
        if not (self.lookups_until or self.cutoff) <= self.cutoff <= self.val_end:
            raise ValueError(
                "a fold's dates must be in the order lookups_until, cutoff, val_end"
            )


@dataclass(frozen=True)
class FoldSettings:
    """Walk-forward window lengths, minimum fold sizes and the quality gates that exclude a fold from tuning."""

    min_train_months: int = 6
    val_months: int = 3
    step_months: int = 3
    min_train: int = 500
    min_val: int = 100
    min_sessions: int = 300
    max_drift: float = 0.10

    def is_large_enough(self) -> Column:
        """Return whether a row's ``n_train`` and ``n_val`` meet the minimum fold sizes."""
        return (F.col("n_train") >= self.min_train) & (F.col("n_val") >= self.min_val)


def _train_val_counts(count_sql: str, date_col: str) -> list[Column]:
    return [
        F.expr(f"sum(IF({date_col} < cutoff, {count_sql}, 0)) AS n_train"),
        F.expr(
            f"sum(IF({date_col} >= cutoff AND {date_col} < val_end, {count_sql}, 0)) AS n_val"
        ),
    ]


def build_temporal_folds(
    purchases: DataFrame, settings: FoldSettings = FoldSettings()
) -> DataFrame:
    """Return one row per candidate cutoff with its split sizes, product drift, ``fold`` number and ``gate``.

    Cutoffs are month starts, so purchases are pre-aggregated by month and only those counts are expanded per cutoff.
    With two or more folds, the last is the holdout. Only folds whose gate is ``'tune'`` should be used for tuning.
    """
    month = F.expr("trunc(issue_date, 'month') AS month")
    monthly_df = materialize(
        purchases.groupBy(month, "product_id")
        .agg(
            F.expr("count(*) AS n"),
            F.expr("min(issue_date) AS first_date"),
            F.expr("max(issue_date) AS last_date"),
        )
        .unionByName(
            purchases.groupBy(month).agg(
                F.expr("count(DISTINCT client_id, issue_date) AS n_sessions")
            ),
            allowMissingColumns=True,
        )
    )
    min_cutoff = (
        f"last_day(add_months(min(first_date), {settings.min_train_months:d}) - 1) + 1"
    )
    max_cutoff = f"add_months(max(last_date), -{settings.val_months:d})"
    cutoffs = F.expr(
        f"IF({min_cutoff} <= {max_cutoff}, sequence({min_cutoff}, {max_cutoff}, INTERVAL {settings.step_months:d} MONTHS), NULL)"
    )
    periods_df = (
        monthly_df.withColumn("cutoffs", scalar_aggregate(monthly_df, cutoffs))
        .withColumn("cutoff", F.explode("cutoffs"))
        .withColumn("val_end", F.add_months("cutoff", settings.val_months))
    )
    product_counts_df = periods_df.groupBy("cutoff", "val_end", "product_id").agg(
        *_train_val_counts("n", "month")
    )
    session_counts_df = periods_df.groupBy("cutoff").agg(
        F.expr(
            "coalesce(sum(n_sessions) FILTER (WHERE month >= cutoff AND month < val_end), 0) AS n_sessions"
        )
    )
    cutoff_stats_df = category_drift(product_counts_df, ["cutoff", "val_end"]).join(
        session_counts_df, "cutoff"
    )
    is_fold = settings.is_large_enough()
    gate = (
        F.when(~is_fold, "too_small")
        .when(F.col("is_holdout"), "holdout")
        .when(F.col("n_sessions") < settings.min_sessions, "few_sessions")
        .when(F.col("drift") > settings.max_drift, "drift")
        .otherwise("tune")
    )
    return (
        over_ordered(
            cutoff_stats_df,
            [],
            ["cutoff"],
            earlier=CountBefore(is_fold),
            n_folds=GroupSum(is_fold.cast("int")),
        )
        .withColumn("fold", F.when(is_fold, F.col("earlier") + 1).cast("int"))
        .withColumn("is_holdout", F.expr("n_folds >= 2 AND fold <=> n_folds"))
        .select(
            "cutoff",
            "val_end",
            "fold",
            "n_train",
            "n_val",
            "n_sessions",
            "is_holdout",
            "drift",
            gate.alias("gate"),
        )
    )


def parse_folds(folds_df: DataFrame) -> list[Fold]:
    """Collect the numbered folds from the output of :func:`build_temporal_folds`, in chronological order."""
    valid_df = folds_df.filter("fold IS NOT NULL").select(
        "cutoff", "val_end", "fold", "is_holdout"
    )
    return [Fold(*row) for row in sorted(collect_bounded(valid_df, MAX_FOLDS, "folds"))]


def build_equal_span_folds(
    purchases: DataFrame, n_folds: int = 4, settings: FoldSettings = FoldSettings()
) -> DataFrame:
    """Build expanding-window folds with equal-length validation periods, counting the clients seen in training."""
    span = F.expr(
        f"struct(min(issue_date) AS start, INT(datediff(max(issue_date), min(issue_date)) DIV {n_folds + 1:d}) AS step)"
    )
    return (
        purchases.withColumn("span", scalar_aggregate(purchases, span))
        .selectExpr(
            "client_id",
            "issue_date",
            "span.*",
            f"explode(sequence(1, {n_folds:d})) AS fold",
        )
        .selectExpr(
            "*", "start + fold * step AS cutoff", "start + (fold + 1) * step AS val_end"
        )
        .groupBy("fold", "cutoff", "val_end", "client_id")
        .agg(*_train_val_counts("1", "issue_date"))
        .groupBy("fold", "cutoff", "val_end")
        .agg(
            F.expr("sum(n_train) AS n_train"),
            F.expr("sum(n_val) AS n_val"),
            F.expr("count_if(n_val > 0) AS n_val_clients"),
            F.expr("count_if(n_val > 0 AND n_train > 0) AS n_known_clients"),
            F.expr(
                "try_divide(sum(IF(n_train > 0, n_val, 0)), sum(n_val)) AS known_share"
            ),
        )
        .withColumn("is_usable", settings.is_large_enough())
    )


def compute_quantile_cutoff(purchases: DataFrame, percentile: int = 80) -> date | None:
    """Return the day after the given percentile of purchase dates, so no date is split, or None for empty input."""
    daily_counts = sorted(
        collect_bounded(purchases.groupBy("issue_date").count(), MAX_DATES, "dates")
    )
    if not daily_counts:
        return None
    cumulative_counts = list(accumulate(count for _, count in daily_counts))
    return daily_counts[
        bisect_right(cumulative_counts, percentile * (cumulative_counts[-1] - 1) // 100)
    ].issue_date + timedelta(days=1)


def compute_split_overlap(
    purchases: DataFrame, cutoffs: Mapping[str, date | None]
) -> DataFrame:
    """Count train and validation purchases per named cutoff and client or product, and flag which splits contain it."""
    cutoff_map = F.create_map(
        *[
            expr
            for rule, cutoff in cutoffs.items()
            for expr in (F.lit(rule), F.lit(cutoff).cast("date"))
        ]
    )
    split_df = purchases.select(
        "*", F.explode(cutoff_map).alias("split_rule", "cutoff")
    ).withColumn("is_val", F.expr("issue_date >= cutoff"))
    counts_df = (
        split_df.selectExpr(
            "split_rule",
            "is_val",
            "stack(2, 'client', client_id, 'product', product_id) AS (entity, entity_id)",
        )
        .groupBy("split_rule", "entity", "entity_id")
        .agg(
            F.expr("count_if(NOT is_val) AS n_train"),
            F.expr("count_if(is_val) AS n_val"),
        )
    )
    totals_df = split_df.groupBy("split_rule").agg(
        F.expr("count_if(is_val) AS all_val")
    )
    return join_lookup(counts_df, totals_df, ["split_rule"]).selectExpr(
        *counts_df.columns,
        "CASE WHEN n_val = 0 THEN 'train_only' WHEN n_train = 0 THEN 'val_only' ELSE 'both' END AS presence",
        "try_divide(n_val, all_val) AS val_share",
    )

"""Point-in-time features, computed only from the client history available at each purchase."""

from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from nextcover.functions.dates import recency_weights, renewal_features
from nextcover.operators.catalogue import collect_product_ids, explode_candidates
from nextcover.operators.ordered import (
    CountBefore,
    FirstValue,
    Lead,
    GroupSize,
    WindowMeasure,
    Lag,
    CollectSetBefore,
    SumBefore,
    preceding_rows_frame,
    top_n_per_group,
    over_ordered,
)
from nextcover.operators.purchases import (
    PURCHASE_KEY,
    PURCHASE_ORDER,
    with_history_measures,
)
from nextcover.operators.sessions import (
    SESSION_KEY,
    days_since_held,
    build_sessions,
    times_held,
    with_holdings,
)
from nextcover.operators.skew import salted_join, disable_broadcast
from nextcover.runtime import materialize

ROLLING_WINDOW = 3
ANCHORS_PER_SESSION = 7


def filter_repeat_clients(purchases: DataFrame, at_least: int = 2) -> DataFrame:
    """Keep the purchases of clients with ``at_least`` purchases or more."""
    repeat_clients_df = (
        purchases.groupBy("client_id")
        .count()
        .filter(f"count >= {at_least:d}")
        .select("client_id")
    )
    return salted_join(purchases, repeat_clients_df, ["client_id"])


def sequence_features(purchases: DataFrame) -> DataFrame:
    """Compute position, diversity, affinity and renewal gap features for every purchase of a repeat client."""
    history_df = with_history_measures(
        purchases,
        n_before=CountBefore(),
        n_total=GroupSize(),
        portfolio=CollectSetBefore("product_id"),
        previous_date=Lag("issue_date"),
    )
    repeat_purchases_df = history_df.filter("n_total >= 2").selectExpr(
        *PURCHASE_KEY,
        "product_id",
        "issue_date",
        "n_before",
        "BIGINT(size(portfolio)) AS n_products_before",
        "datediff(issue_date, previous_date) AS days_since_last",
    )
    product_history_df = over_ordered(
        materialize(repeat_purchases_df),
        ["client_id", "product_id"],
        PURCHASE_ORDER,
        n_same_before=CountBefore(),
        same_date=Lag("issue_date"),
    )
    return product_history_df.select(
        *PURCHASE_KEY,
        "n_before",
        "n_same_before",
        "n_products_before",
        "days_since_last",
        F.expr("n_products_before / (n_before + 1) AS cross_sell_ratio"),
        F.expr("(n_same_before + 1) / (n_before + 1) AS affinity"),
        *[
            expr.alias(name)
            for name, expr in renewal_features(
                F.datediff("issue_date", "same_date")
            ).items()
        ],
    )


def _mean_ignoring_nulls(columns: Sequence[str]) -> Column:
    sum_sql = " + ".join(f"coalesce({name}, 0)" for name in columns)
    count_sql = " + ".join(f"INT({name} IS NOT NULL)" for name in columns)
    return F.expr(f"try_divide({sum_sql}, {count_sql})")


def with_rolling_means(
    purchases: DataFrame,
    amount_cols: Mapping[str, str],
    n: int = ROLLING_WINDOW,
    **extra_measures: WindowMeasure,
) -> DataFrame:
    """Add ``<name>_prev<n>``, ``<name>_last<n>`` and ``<name>_all_before`` for each name and amount column.

    These average the previous ``n`` purchases, the last ``n`` including the current one, and all earlier purchases.
    Null amounts occupy a window position but are excluded from the mean. ``extra_measures`` are evaluated in the
    same pass.
    """
    temp_measures: dict[str, WindowMeasure] = {}
    means: dict[str, Column] = {}
    for name, column in amount_cols.items():
        lags = {f"_{name}_{offset}": Lag(column, offset) for offset in range(1, n + 1)}
        temp_measures |= lags | {
            f"_{name}_sum": SumBefore(column),
            f"_{name}_known": CountBefore(F.isnotnull(column)),
        }
        means[f"{name}_prev{n}"] = _mean_ignoring_nulls(list(lags))
        means[f"{name}_last{n}"] = _mean_ignoring_nulls([column, *lags][:n])
        means[f"{name}_all_before"] = F.try_divide(f"_{name}_sum", f"_{name}_known")
    return (
        with_history_measures(purchases, **temp_measures, **extra_measures)
        .withColumns(means)
        .drop(*temp_measures)
    )


def build_lag_features(purchases: DataFrame) -> DataFrame:
    """Compute the previous three products, first product and recency weights for each purchase with a successor."""
    product_lags = {
        f"prev_product_{offset}": Lag("product_id", offset) for offset in (1, 2, 3)
    }
    history_df = with_history_measures(
        purchases,
        **product_lags,
        first_product_id=FirstValue("product_id"),
        previous_date=Lag("issue_date"),
        next_offer_id=Lead("offer_id"),
    )
    return history_df.filter("next_offer_id IS NOT NULL").select(
        *PURCHASE_KEY,
        *product_lags,
        F.expr("product_id <=> prev_product_1 AS match_1"),
        F.expr("product_id <=> prev_product_2 AS match_2"),
        "first_product_id",
        *[
            expr.alias(name)
            for name, expr in recency_weights(
                F.datediff("issue_date", "previous_date")
            ).items()
        ],
    )


def candidate_history(
    purchases: DataFrame, per_session: int = ANCHORS_PER_SESSION
) -> DataFrame:
    """Compute every product's purchase count and recency as of each of a session's first ``per_session`` purchases.

    All purchases count as history: earlier dates come from the session's holdings, and same-day history from the
    few preceding anchors. Candidates are exploded last, after all shuffles.
    """
    same_day_window = preceding_rows_frame(
        Window.partitionBy(*SESSION_KEY).orderBy("offer_id")
    )
    anchors_df = top_n_per_group(
        purchases, SESSION_KEY, ["offer_id"], per_session
    ).withColumn("earlier_today", F.collect_list("product_id").over(same_day_window))
    holdings_df = with_holdings(build_sessions(purchases)).select(
        *SESSION_KEY, "holdings"
    )
    n_same_day = F.expr(
        "size(earlier_today) - size(array_remove(earlier_today, candidate_id))"
    )
    return (
        explode_candidates(
            anchors_df.join(disable_broadcast(holdings_df), list(SESSION_KEY)),
            collect_product_ids(purchases),
        )
        .withColumns(
            {
                "same_as_current": F.expr("candidate_id = product_id"),
                "n_before": times_held("candidate_id") + n_same_day,
                "days_since": F.when(n_same_day == 0, days_since_held("candidate_id")),
            }
        )
        .selectExpr(
            *PURCHASE_KEY,
            "candidate_id",
            "same_as_current",
            "n_before",
            "n_before + INT(same_as_current) AS n_including",
            "n_before = 0 AS never_had",
            "coalesce(days_since, 0) AS days_since",
        )
    )


def compute_history_at_cutoff(
    purchases: DataFrame, cutoff: date, val_end: date
) -> DataFrame:
    """For each validation purchase and training product, count the client's purchases of it before the cutoff."""
    train_df = purchases.filter(F.col("issue_date") < cutoff)
    val_df = purchases.filter(
        (F.col("issue_date") >= cutoff) & (F.col("issue_date") < val_end)
    )
    train_counts_df = (
        train_df.groupBy("client_id", "product_id")
        .count()
        .groupBy("client_id")
        .agg(
            F.expr(
                "map_from_entries(collect_list(struct(product_id, count))) AS counts"
            )
        )
    )
    joined_df = salted_join(
        val_df.select(*PURCHASE_KEY), train_counts_df, ["client_id"], "left"
    )
    return explode_candidates(
        joined_df, collect_product_ids(train_df), "product_id"
    ).selectExpr(
        *PURCHASE_KEY,
        "product_id",
        "coalesce(try_element_at(counts, product_id), 0) AS n_train",
        "counts IS NULL AS is_new_client",
    )


def get_purchases_around_anchors(
    purchases: DataFrame, condition: Column, max_offset: int = 2
) -> DataFrame:
    """Return the purchases up to ``max_offset`` rows before and after each session anchor matching ``condition``."""
    purchase = F.struct("offer_id", "issue_date", "product_id")
    lags = {
        f"before_{offset}": Lag(purchase, offset) for offset in range(max_offset, 0, -1)
    }
    leads = {
        f"after_{offset}": Lead(purchase, offset) for offset in range(1, max_offset + 1)
    }
    anchors_df = with_history_measures(purchases, **lags, **leads).filter(
        "NOT before_1.issue_date <=> issue_date"
    )
    return (
        anchors_df.filter(condition)
        .select(
            "client_id",
            F.col("offer_id").alias("anchor_offer_id"),
            F.posexplode(F.array(*lags, purchase, *leads)).alias("place", "near"),
        )
        .filter("near IS NOT NULL")
        .selectExpr(
            "client_id", "anchor_offer_id", f"place - {max_offset:d} AS step", "near.*"
        )
    )


def prefix_examples(purchases: DataFrame) -> DataFrame:
    """Use each purchase after a client's first as a target, with the count and ``portfolio`` of prior purchases."""
    history_df = with_history_measures(
        purchases, n_before=CountBefore(), portfolio=CollectSetBefore("product_id")
    )
    return history_df.filter("n_before > 0").selectExpr(
        *PURCHASE_KEY, "product_id AS target_product_id", "n_before", "portfolio"
    )


def hold_out_last_purchase(purchases: DataFrame) -> DataFrame:
    """Drop each client's last purchase and add its product to the remaining rows as ``target_product_id``."""
    last_purchase_df = purchases.groupBy("client_id").agg(
        F.max(F.struct(*PURCHASE_ORDER, "product_id")).alias("_last")
    )
    return (
        salted_join(purchases, last_purchase_df, ["client_id"])
        .filter("offer_id != _last.offer_id")
        .selectExpr(*purchases.columns, "_last.product_id AS target_product_id")
    )


def compute_holding_totals(purchases: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Aggregate count, premium and cover per client and product, and add the client's totals across all products.

    ``keep`` lists pass-through columns, which must be constant per client.
    """
    client_window = Window.partitionBy("client_id")
    return (
        purchases.groupBy("client_id", "product_id", *keep)
        .agg(
            F.expr("count(*) AS n_held"),
            F.expr("coalesce(sum(final_premium), 0) AS premium"),
            F.expr("coalesce(sum(sum_insured), 0) AS cover"),
            F.expr("bool_or(has_claim) AS has_claim"),
        )
        .withColumns(
            {
                "n_history": F.sum("n_held").over(client_window),
                "n_products": F.count("*").over(client_window),
                "premium_all": F.sum("premium").over(client_window),
                "cover_all": F.sum("cover").over(client_window),
                "any_claim": F.bool_or("has_claim").over(client_window),
            }
        )
        .drop("has_claim")
    )

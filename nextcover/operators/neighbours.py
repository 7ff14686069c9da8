"""Nearest-neighbour search over buyers by portfolio cosine similarity, without comparing individual buyers.

Buyers with identical portfolios form a *group* and share the same neighbours. Ties are broken by lowest client id, so
only the ``k + 1`` lowest ids in a group can be returned as neighbours. The search operates on groups:

1. Groups are sorted by several MinHash orderings, and each is compared with the groups within a sliding window. This
   gives the approximate result, whose lowest similarity is a lower bound for the exact result.
2. For the exact result, each group probes an inverted index, skipping entries where product frequency and portfolio
   size rule out reaching that bound (positional filtering; Xiao et al., "Efficient Similarity Joins", WWW 2008).

A group with more than ``k`` members already contains all its neighbours and skips the search. Intermediate results are
*matches*: rows of ``group_id``, ``other_id``, the other group's ``n_members``, and their ``similarity``.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from nextcover.functions.portfolios import to_bitset, cosine_similarity, id_array
from nextcover.operators.catalogue import MAX_PRODUCTS, collect_owned_product_ids
from nextcover.operators.cleaning import union_all
from nextcover.operators.ordered import (
    CountBefore,
    preceding_rows_frame,
    top_n_per_group,
    over_ordered,
)
from nextcover.operators.skew import (
    LookupTable,
    collect_bounded,
    join_lookup,
    scalar_aggregate,
    resize_partitions,
    disable_broadcast,
)
from nextcover.runtime import materialize

N_NEIGHBOURS = 50
SIMILARITY_DECIMALS = 9

# MinHash orderings used in each pass of the approximate search. Every pass after the first doubles the total.
_SEARCH_PASSES = (
    range(0, 4),
    range(4, 8),
    range(8, 16),
    range(16, 32),
    range(32, 64),
    range(64, 128),
)
CONVERGENCE_GAIN_THRESHOLD = 0.02
"""A group has converged once a pass increases its total similarity by less than this fraction."""

_REACH = 12
_TILE_GROUPS = 512
_POSTING_BUCKET_KEY = ("product_id", "other_size", "other_left")


def nearest_clients(portfolios: DataFrame, k: int = N_NEIGHBOURS) -> DataFrame:
    """Find the exact ``k + 1`` most similar buyers for each distinct portfolio, with its own members ranked first.

    Columns: ``portfolio``, ``place`` (1-based), ``neighbour_id``, ``neighbour_portfolio`` and ``similarity``.
    """
    groups = _group_by_portfolio(portfolios, k)
    approx_matches = materialize(
        _select_top_matches(
            _nearby(groups, range(2), reach=k // 2 + 1).union(
                _build_fallback_matches(groups, k)
            ),
            k,
        )
    )
    return _expand_matches_to_clients(
        materialize(_complete(approx_matches, groups, k)), groups, k
    )


def approx_nearest_clients(portfolios: DataFrame, k: int = N_NEIGHBOURS) -> DataFrame:
    """Approximate :func:`nearest_clients` using a bounded number of comparisons per distinct portfolio.

    The similarities are exact, but a closer buyer may be missed. Each pass keeps the previous matches and tries
    additional orderings, only for the groups that have not yet converged.
    """
    groups = _group_by_portfolio(portfolios, k)
    top_matches = materialize(
        _select_top_matches(
            _nearby(groups, _SEARCH_PASSES[0], _REACH).union(
                _build_fallback_matches(groups, k)
            ),
            k,
        )
    )
    active_groups = groups.filter("searches").select("group_id")
    converged_dfs = []
    for orders in _SEARCH_PASSES[1:]:
        if active_groups.isEmpty():
            break
        converged_dfs.append(
            top_matches.join(disable_broadcast(active_groups), "group_id", "left_anti")
        )
        previous_matches = top_matches.join(
            disable_broadcast(active_groups), "group_id", "left_semi"
        )
        active_flags = disable_broadcast(
            active_groups.selectExpr("group_id", "true AS searches")
        )
        new_matches = _nearby(
            groups.drop("searches").join(active_flags, "group_id", "left"),
            orders,
            _REACH,
        )
        top_matches = materialize(
            _select_top_matches(
                new_matches.union(previous_matches.select(*new_matches.columns)), k
            )
        )
        totals = _sum_similarities(top_matches, "after").join(
            _sum_similarities(previous_matches, "before"), "group_id"
        )
        active_groups = materialize(
            totals.filter(f"after > before * {1 + CONVERGENCE_GAIN_THRESHOLD}").select(
                "group_id"
            )
        )
    return _expand_matches_to_clients(
        union_all([*converged_dfs, top_matches]), groups, k
    )


def rank_similar_clients(
    portfolios: DataFrame, nearest: DataFrame, k: int = N_NEIGHBOURS
) -> DataFrame:
    """Join each buyer to their portfolio's neighbours, excluding self-matches, and rank them from 1."""
    neighbour_lists = nearest.groupBy("portfolio").agg(
        F.expr("collect_list(struct(place, neighbour_id, similarity)) AS nearest")
    )
    return (
        join_lookup(portfolios, neighbour_lists, ["portfolio"], "inner")
        .selectExpr("client_id", "inline(nearest)")
        .filter("neighbour_id != client_id")
        .selectExpr(
            "client_id",
            "place - INT(similarity < 1 OR neighbour_id > client_id) AS rank",
            "neighbour_id",
            "similarity",
        )
        .filter(f"rank <= {k:d}")
    )


def compute_neighbour_scores(nearest: DataFrame) -> DataFrame:
    """Score products for each portfolio by the total similarity of the neighbours who own them.

    ``raw_score`` is that total, and ``score`` normalises it by the portfolio's maximum. A buyer owns the same products
    as the first entry in their neighbour list, so dropping that entry is equivalent to excluding the buyer.
    """
    return (
        nearest.filter("place > 1")
        .withColumn("product_id", F.explode("neighbour_portfolio"))
        .groupBy("portfolio", "product_id")
        .agg(F.expr("sum(similarity) AS raw_score"))
        .withColumn(
            "score",
            F.expr(
                "coalesce(try_divide(raw_score, max(raw_score) OVER (PARTITION BY portfolio)), 0)"
            ),
        )
    )


def _group_by_portfolio(portfolios: DataFrame, k: int) -> DataFrame:
    """Return one row per distinct portfolio. The ``other`` struct holds the fields for the candidate side of a pair."""
    groups = (
        top_n_per_group(portfolios, ["portfolio"], ["client_id"], k + 1)
        .groupBy("portfolio")
        .agg(
            F.expr("min(client_id) AS group_id"),
            F.expr("collect_list(client_id) AS members"),
            F.expr("count(*) AS n_members"),
        )
    )
    return materialize(
        groups.withColumn(
            "bits", to_bitset("portfolio", collect_owned_product_ids(portfolios))
        )
    ).selectExpr(
        "*",
        f"n_members <= {k:d} AS searches",
        "struct(group_id, bits, n_members) AS other",
    )


def _score_pairs(pairs: DataFrame, *keep: str) -> DataFrame:
    _, *word_fields = pairs.schema["bits"].dataType.names
    similarity = cosine_similarity("bits", "other.bits", word_fields).alias(
        "similarity"
    )
    return pairs.select(
        "group_id",
        F.col("other.group_id").alias("other_id"),
        "other.n_members",
        similarity,
        *keep,
    )


def _select_top_matches(matches: DataFrame, k: int) -> DataFrame:
    """Keep the matches that may contain one of a group's top ``k + 1`` buyers.

    ``places`` is the number of neighbour slots each match fills. Similarity ties are later broken by client id across
    groups, so a tied match may be kept even though its ``places`` is 0.
    """
    group_window = Window.partitionBy("group_id")
    n_preceding = F.zeroifnull(
        F.sum("n_members").over(
            preceding_rows_frame(group_window.orderBy("distance", "other_id"))
        )
    )
    unique_matches = (
        matches.repartition("group_id")
        .distinct()
        .withColumn("distance", -F.round("similarity", SIMILARITY_DECIMALS))
    )
    return (
        top_n_per_group(unique_matches, ["group_id"], ["distance", "other_id"], k + 1)
        .withColumn(
            "places", F.greatest(F.lit(0), F.least("n_members", k + 1 - n_preceding))
        )
        .withColumn(
            "farthest",
            F.max(F.when(F.col("places") > 0, F.col("distance"))).over(group_window),
        )
        .filter("distance <= farthest")
        .drop("place", "farthest")
    )


def _nearby(groups: DataFrame, orders: range, reach: int) -> DataFrame:
    """Match each group flagged ``searches`` with the groups within ``reach`` positions in any MinHash ordering."""
    signatures = groups.selectExpr(
        "*", f"explode(sequence({orders[0]}, {orders[-1]})) AS ordering"
    ).withColumn(
        "signature",
        F.expr(
            "sort_array(transform(portfolio, product -> xxhash64(ordering, product)))"
        ),
    )
    ordered = over_ordered(
        signatures, ["ordering"], ["signature", "group_id"], spot=CountBefore()
    )
    positions = materialize(
        ordered.select("group_id", "bits", "searches", "other", "ordering", "spot")
    )
    probes = resize_partitions(
        positions.filter("searches").drop("other"), ["group_id"], rows_per_task=2_000
    ).withColumn(
        "spot", F.expr(f"explode(sequence(spot - {reach:d}, spot + {reach:d}))")
    )
    return _score_pairs(
        probes.join(positions.select("ordering", "spot", "other"), ["ordering", "spot"])
    )


def _build_fallback_matches(groups: DataFrame, k: int) -> DataFrame:
    """Match each group with itself and with the lowest-id groups, which pad lists that have too few similar buyers."""
    lowest_id_groups = scalar_aggregate(
        groups.orderBy("group_id").limit(k + 1), F.collect_list("other")
    )
    candidates = F.expr(
        "explode(IF(searches, array_append(lowest, other), array(other)))"
    )
    return _score_pairs(
        groups.withColumn("lowest", lowest_id_groups).withColumn("other", candidates)
    )


def _build_postings(rows: DataFrame, products_by_rarity: Column) -> DataFrame:
    """Explode portfolios to one row per product, rarest first. ``left`` is the suffix length, including that product."""
    products = F.posexplode(F.array_intersect(products_by_rarity, "portfolio")).alias(
        "position", "product_id"
    )
    return rows.select("*", products).selectExpr(
        "*", "bits.size", "bits.size - position AS left"
    )


def _complete(approx_matches: DataFrame, groups: DataFrame, k: int) -> DataFrame:
    """Refine materialized approximate matches into the exact top matches of the same groups.

    The overlap of two portfolios cannot exceed the shorter of their suffixes starting at the rarest shared product.
    The inverted index is salted into tiles to spread the owners of a common product across many tasks.
    """
    product_counts_df = (
        groups.selectExpr("explode(portfolio) AS product_id")
        .groupBy("product_id")
        .count()
    )
    product_counts = collect_bounded(
        product_counts_df.select("count", "product_id"), MAX_PRODUCTS, "products"
    )
    products_by_rarity = id_array(product for _, product in sorted(product_counts))

    inverted_index = _build_postings(groups, products_by_rarity).selectExpr(
        "product_id", "size AS other_size", "left AS other_left", "other"
    )
    buckets = LookupTable.of(
        inverted_index.groupBy(*_POSTING_BUCKET_KEY).agg(
            F.expr(f"ceil(count(*) / {_TILE_GROUPS}) AS n_tiles")
        )
    )
    salted_index = buckets.attach(
        inverted_index, _POSTING_BUCKET_KEY, "inner"
    ).selectExpr(
        *_POSTING_BUCKET_KEY, "pmod(xxhash64(other.group_id), n_tiles) AS tile", "other"
    )

    # Lower the threshold slightly to include similarities that tie with it after rounding.
    thresholds = approx_matches.groupBy("group_id").agg(
        (F.min("similarity") - 2 * 10**-SIMILARITY_DECIMALS).alias("floor")
    )
    active_groups = groups.filter("searches").select("group_id", "portfolio", "bits")
    postings = _build_postings(
        resize_partitions(active_groups, ["group_id"], rows_per_task=200).join(
            thresholds, "group_id"
        ),
        products_by_rarity,
    )
    candidate_pairs = (
        buckets.attach(postings, ["product_id"], "inner")
        .filter("least(left, other_left) / sqrt(size * other_size) >= floor")
        .withColumn("tile", F.expr("explode(sequence(0L, n_tiles - 1))"))
        .join(salted_index, [*_POSTING_BUCKET_KEY, "tile"])
    )
    new_matches = (
        _score_pairs(candidate_pairs, "floor")
        .filter("similarity >= floor")
        .drop("floor")
    )
    return _select_top_matches(
        new_matches.union(approx_matches.select(*new_matches.columns)), k
    )


def _sum_similarities(top_matches: DataFrame, name: str) -> DataFrame:
    """Sum the similarities in each group's neighbour list, excluding the self-match."""
    return top_matches.groupBy("group_id").agg(
        F.expr(f"sum(places * similarity) - 1 AS {name}")
    )


def _expand_matches_to_clients(
    top_matches: DataFrame, groups: DataFrame, k: int
) -> DataFrame:
    """Expand each group's materialized top matches into its top ``k + 1`` buyers."""
    member_lookup = LookupTable(
        groups.selectExpr(
            "group_id AS other_id", "portfolio AS neighbour_portfolio", "members"
        )
    )
    neighbours = member_lookup.attach(top_matches, ["other_id"], "inner").withColumn(
        "neighbour_id", F.explode("members")
    )
    return top_n_per_group(
        neighbours, ["group_id"], ["distance", "neighbour_id"], k + 1
    ).selectExpr(
        "first(neighbour_portfolio) OVER (PARTITION BY group_id ORDER BY distance, neighbour_id) AS portfolio",
        "place",
        "neighbour_id",
        "neighbour_portfolio",
        "similarity",
    )

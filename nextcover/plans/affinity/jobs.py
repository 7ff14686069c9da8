"""Jobs for product transitions, co-occurrence, association rules and client similarity."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nextcover.functions.portfolios import format_portfolio
from nextcover.operators import neighbours, rules, transitions
from nextcover.operators.catalogue import (
    build_product_map,
    collect_owned_product_ids,
    collect_product_ids,
    explode_candidates,
    explode_unowned_products,
)
from nextcover.operators.purchases import PURCHASE_KEY, portfolios
from nextcover.operators.rules import RuleSettings
from nextcover.operators.sessions import build_anchor_portfolios
from nextcover.operators.skew import LookupTable, join_lookup
from nextcover.plans.book import Book
from nextcover.runtime import materialize
from nextcover.settings import AS_OF, TRAIN_CUTOFF
from nextcover.sources.store import Store


def product_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit time-decayed next-product probabilities and unweighted switching rates from consecutive purchases."""
    return transitions.compute_product_transitions(
        Book.open(spark, data_dir).purchases()
    )


def compute_transitions_by_segment(book: Book, as_of: date) -> DataFrame:
    """Compute next-product probabilities for clients in the client master, segmented by their cleaned attributes."""
    purchases, clients = book.purchases_and_clients(as_of=as_of)
    segments = LookupTable(clients.select("client_id", *transitions.SEGMENT_COLUMNS))
    pairs = materialize(transitions.build_consecutive_pairs(purchases))
    return transitions.compute_segment_transitions(
        segments.attach(pairs, ["client_id"], "inner")
    )


def segment_transitions(
    spark: SparkSession, data_dir: str, *, as_of: date = AS_OF
) -> DataFrame:
    """Fit next-product probabilities per age bucket, owner type and municipality."""
    return compute_transitions_by_segment(Book.open(spark, data_dir), as_of)


def portfolio_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the probability of a client's last product given the exact set of products held before it."""
    probabilities = transitions.compute_portfolio_transitions(
        Book.open(spark, data_dir).purchase_plan()
    )
    return probabilities.withColumn("portfolio", format_portfolio("portfolio"))


def owned_to_next_scores(
    spark: SparkSession, data_dir: str, *, cutoff: date = TRAIN_CUTOFF
) -> DataFrame:
    """Score each query's candidates by their highest transition probability from any product the client holds."""
    purchases = Book.open(spark, data_dir).purchases()
    anchors = materialize(build_anchor_portfolios(purchases))
    probabilities = LookupTable.of(
        transitions.compute_owned_to_next(
            purchases.filter(F.col("issue_date") < cutoff)
        )
    )
    scores = transitions.owned_to_next_scores(anchors, probabilities)
    scored_anchors = join_lookup(
        anchors,
        build_product_map(scores, "portfolio", "candidate_id", "score", "scores"),
        ["portfolio"],
    )
    return explode_candidates(
        scored_anchors, collect_product_ids(purchases)
    ).selectExpr(
        *PURCHASE_KEY,
        "candidate_id",
        "coalesce(try_element_at(scores, candidate_id), 0) AS score"
    )


def prior_cooccurrence(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each product, count how often the same client bought each other product on or before its purchase date."""
    return transitions.count_prior_cooccurrence(
        Book.open(spark, data_dir).purchase_plan()
    )


def frequent_itemsets(
    spark: SparkSession, data_dir: str, *, settings: RuleSettings = RuleSettings()
) -> DataFrame:
    """Mine frequent product itemsets (at least 1% support by default), excluding dominant products."""
    return rules.mine_frequent_itemsets(
        Book.open(spark, data_dir).portfolios(), settings
    ).select(
        format_portfolio("itemset").alias("itemset"),
        F.size("itemset").alias("n_items"),
        "n_baskets",
        F.expr("n_baskets / n_all AS support"),
    )


def build_readable_rules(
    book: Book, settings: RuleSettings = RuleSettings()
) -> DataFrame:
    """Mine association rules from all portfolios and format the antecedent and consequent as strings."""
    mined_rules = rules.association_rules(book.portfolios(), settings)
    return mined_rules.withColumns(
        {column: format_portfolio(column) for column in ("antecedent", "consequent")}
    )


def association_rules(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    settings: RuleSettings = RuleSettings()
) -> DataFrame:
    """Mine and export cross-sell rules with support, confidence and lift, including multi-product consequents."""
    return Store(spark, output_dir).export_csv(
        "association_rules", build_readable_rules(Book.open(spark, data_dir), settings)
    )


def rule_scores(
    spark: SparkSession, data_dir: str, *, cutoff: date = TRAIN_CUTOFF
) -> DataFrame:
    """Score each query's candidates using the training-period rules that match the client's prior holdings."""
    purchases = Book.open(spark, data_dir).purchases()
    anchors = materialize(build_anchor_portfolios(purchases))
    mined_rules = rules.association_rules(
        materialize(portfolios(purchases.filter(F.col("issue_date") < cutoff)))
    )
    scores = rules.rule_scores(anchors, LookupTable.of(rules.index_rules(mined_rules)))
    return join_lookup(anchors, scores, ["portfolio"], "inner").drop("portfolio")


def explain_with_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the strongest rule for each product a client does not own, to explain recommendations to agents."""
    client_portfolios = Book.open(spark, data_dir).portfolios()
    strong_rules = LookupTable.of(
        rules.index_rules(
            rules.association_rules(client_portfolios, rules.STRONG_RULES)
        )
    )
    best_rules = build_product_map(
        rules.select_strongest_rules(client_portfolios, strong_rules),
        "portfolio",
        "candidate_id",
        "rule",
        "rules",
    )
    return (
        explode_unowned_products(
            join_lookup(client_portfolios, best_rules, ["portfolio"]),
            collect_owned_product_ids(client_portfolios),
        )
        .withColumn("rule", F.try_element_at("rules", "product_id"))
        .selectExpr(
            "client_id",
            "product_id",
            "IF(rule IS NULL, 'generic', 'rule') AS reason",
            "rule.*",
        )
    )


def similar_clients(
    spark: SparkSession, data_dir: str, *, k: int = neighbours.N_NEIGHBOURS
) -> DataFrame:
    """Find each buyer's exact k nearest neighbours by product ownership."""
    client_portfolios = Book.open(spark, data_dir).portfolios()
    return neighbours.rank_similar_clients(
        client_portfolios, neighbours.nearest_clients(client_portfolios, k), k
    )


def approx_similar_clients(
    spark: SparkSession, data_dir: str, *, k: int = neighbours.N_NEIGHBOURS
) -> DataFrame:
    """Find each buyer's approximate nearest neighbours, for data with too many distinct portfolios for exact search."""
    client_portfolios = Book.open(spark, data_dir).portfolios()
    return neighbours.rank_similar_clients(
        client_portfolios, neighbours.approx_nearest_clients(client_portfolios, k), k
    )

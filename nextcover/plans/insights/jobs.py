"""Reporting jobs for clients, products and purchase volume."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nextcover.operators import products, profiles
from nextcover.operators.catalogue import collect_product_ids, with_product_names
from nextcover.operators.cleaning import build_golden_records
from nextcover.operators.clients import PARTY_ORDER
from nextcover.operators.skew import salted_join, disable_broadcast
from nextcover.plans.book import Book
from nextcover.runtime import materialize
from nextcover.settings import AS_OF, TRAIN_CUTOFF
from nextcover.sources.store import Store


def build_buyer_profiles(book: Book) -> DataFrame:
    """Return one row per buyer with purchase aggregates and demographics from the client master."""
    purchases = book.purchase_plan(
        "total_premium", "sum_insured", "has_claim", "has_debt", "is_replacement"
    )
    demographics = book["client_master"].select("client_id", "owner_type", "gender")
    return profiles.build_client_profiles(purchases).join(
        disable_broadcast(demographics), "client_id", "left"
    )


def client_profile(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export one row per buyer summarising premiums, sum insured, products, claims and demographics."""
    return Store(spark, output_dir).export_csv(
        "client_profiles", build_buyer_profiles(Book.open(spark, data_dir))
    )


def client_tenure(
    spark: SparkSession, data_dir: str, *, as_of: date = AS_OF
) -> DataFrame:
    """Compute each buyer's tenure, contract lengths and most frequent broker and branch."""
    purchases = Book.open(spark, data_dir).purchases(*profiles.TENURE_DETAIL_COLUMNS)
    return profiles.compute_client_tenures(purchases, as_of)


def interaction_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the sparse client-by-product matrix of purchase counts and shares, with its density."""
    return profiles.with_density(
        profiles.build_interactions(Book.open(spark, data_dir).purchase_plan())
    )


def ownership_matrix(
    spark: SparkSession, data_dir: str, *, measure: str = "is_owned"
) -> DataFrame:
    """Pivot ``is_owned``, ``n_purchases`` or ``share`` to one row per buyer and one column per product."""
    interactions = materialize(
        profiles.build_interactions(Book.open(spark, data_dir).purchase_plan())
    )
    return profiles.pivot_by_product(
        interactions.withColumn("is_owned", F.lit(1)),
        measure,
        collect_product_ids(interactions),
        "product",
    )


def renewal_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each product's renewal rate and the number of products that follow it."""
    return products.compute_renewal_rates(Book.open(spark, data_dir).purchase_plan())


def product_popularity(
    spark: SparkSession, data_dir: str, *, cutoff: date = TRAIN_CUTOFF
) -> DataFrame:
    """Fit each product's overall and regional share of training purchases, with a fallback for unseen pairs."""
    book = Book.open(spark, data_dir)
    client_municipalities = build_golden_records(
        book["offer_parties"], "client_id", ["municipality"], PARTY_ORDER
    )
    purchases = materialize(
        salted_join(book.purchases(), client_municipalities, ["client_id"], "left")
    )
    return products.compute_regional_popularity(
        purchases.filter(F.col("issue_date") < cutoff),
        purchases,
        collect_product_ids(purchases),
    )


def product_business_value(
    spark: SparkSession, data_dir: str, *, cutoff: date = TRAIN_CUTOFF
) -> DataFrame:
    """Score each product's business value from its median training premium and add its catalogue name."""
    book = Book.open(spark, data_dir)
    train_purchases = book.purchases("total_premium").filter(
        F.col("issue_date") < cutoff
    )
    business_values = with_product_names(
        products.compute_business_values(train_purchases), book["product_types"]
    )
    return business_values.select(
        "product_id", "product_name", "median_premium", "business_value"
    )


def purchases_per_client(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the distribution of purchases per client: one-time buyers, repeat buyers and the largest accounts."""
    return profiles.compute_purchase_count_distribution(
        Book.open(spark, data_dir).purchase_plan()
    )


def purchase_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count purchases and buyers per month and per year."""
    return profiles.compute_volume_by_period(Book.open(spark, data_dir).purchase_plan())


def product_owner_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the owners of each product and count the brokers who sell it."""
    book = Book.open(spark, data_dir)
    return products.build_owner_profiles(
        book.purchases("total_premium", "broker_id"), book["client_master"]
    )


def product_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the co-ownership of each product pair and rank the pairs by correlation."""
    return products.compute_ownership_correlations(
        Book.open(spark, data_dir).portfolios()
    )

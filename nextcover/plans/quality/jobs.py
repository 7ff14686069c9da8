"""Data quality jobs for the raw tables."""

from collections.abc import Mapping
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nextcover.operators import drift, profiling, validation
from nextcover.operators.cleaning import union_all
from nextcover.operators.distributions import IQR_MULTIPLIER, melt
from nextcover.operators.purchases import extract_policies
from nextcover.plans.book import Book
from nextcover.runtime import materialize
from nextcover.settings import TRAIN_CUTOFF
from nextcover.sources.store import Store

AMOUNT_COLUMNS = ("total_premium", "final_premium", "sum_insured")
CODE_COLUMNS = (
    "product_id",
    "branch_id",
    "holder_canton",
    "holder_owner_type",
    "payment_method",
)

# Keys whose duplicates would cause join fan-out; "*" means all columns.
AUDITED_KEYS = (
    ("offers", "policy_id"),
    ("offers", "holder_national_id,product_id,issue_date"),
    ("offer_parties", "offer_id"),
    ("offer_parties", "client_id,offer_id,role_id"),
    ("offer_parties", "*"),
    ("client_master", "national_id"),
)


def write_validation_report(
    tables: Mapping[str, DataFrame], specs: DataFrame, store: Store
) -> DataFrame:
    """Validate the tables, write the findings, the profile of valid columns and the verdict, and return the findings."""
    result = validation.validate(tables, specs)
    findings = store.write_table("validation/findings", result.findings)
    store.write_table("validation/profile", result.profile)
    store.write_table("validation/verdict", validation.verdict(findings))
    return findings


def validate_raw_tables(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Validate the five raw tables against their declared schemas and write a report of errors and warnings."""
    book = Book.open(spark, data_dir)
    return write_validation_report(
        book.raw_tables(), book["column_specs"], Store(spark, output_dir)
    )


def profile_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute an exact profile of every raw column: fill rate, distinct count, and ID-like and constant flags."""
    tables = Book.open(spark, data_dir).raw_tables()
    return profiling.column_profile(tables, profiling.value_counts(tables)).select(
        "table_name",
        "column_name",
        "n_rows",
        "n_null",
        "n_distinct",
        "top_count",
        "fill_rate",
        "is_id_like",
        "is_constant",
        "is_near_constant",
    )


def approx_column_profile(
    spark: SparkSession, data_dir: str, *, table: str = "offers"
) -> DataFrame:
    """Profile a wide table cheaply with approximate distinct counts, quartiles and upper caps, plus outlier counts."""
    return profiling.approx_profile_columns(Book.open(spark, data_dir)[table])


def count_outliers(
    spark: SparkSession, data_dir: str, *, iqr_multiplier: float = IQR_MULTIPLIER
) -> DataFrame:
    """Compute per-product IQR bounds for premiums and sum insured, and count the policies outside them."""
    group_columns = ["product_id", "column_name"]
    policies = extract_policies(Book.open(spark, data_dir)["offers"], AMOUNT_COLUMNS)
    amounts = melt(policies, ["product_id"], AMOUNT_COLUMNS, "column_name").dropna()
    return profiling.count_outliers(
        materialize(
            amounts.groupBy(*group_columns, "value").agg(F.count("*").alias("n"))
        ),
        group_columns,
        iqr_multiplier,
    )


def audit_duplicate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the duplicate rows and duplicate business keys that would cause join fan-out."""
    book = Book.open(spark, data_dir)
    return union_all(
        profiling.count_duplicate_keys(
            book[table], book[table].columns if key == "*" else key.split(",")
        ).select(F.lit(table).alias("table_name"), F.lit(key).alias("key_columns"), "*")
        for table, key in AUDITED_KEYS
    )


def audit_join_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report, per product, the offers that joins to parties, roles and the client master would drop or duplicate."""
    book = Book.open(spark, data_dir)
    return profiling.compute_join_coverage(
        book["offers"],
        book["offer_parties"],
        book["party_roles"],
        book["client_master"],
    )


def population_stability(
    spark: SparkSession, data_dir: str, *, cutoff: date = TRAIN_CUTOFF
) -> DataFrame:
    """Measure drift in premiums and sum insured since the training period with the population stability index."""
    offers = Book.open(spark, data_dir)["offers"]
    return drift.population_stability(
        offers, AMOUNT_COLUMNS, F.col("issue_date") >= cutoff
    )


def ks_two_sample(
    spark: SparkSession, data_dir: str, *, cutoff: date = TRAIN_CUTOFF
) -> DataFrame:
    """Test premiums and sum insured for drift since the training period with the Kolmogorov-Smirnov statistic."""
    return drift.ks_two_sample(
        Book.open(spark, data_dir)["offers"],
        AMOUNT_COLUMNS,
        F.col("issue_date") >= cutoff,
    )


def category_drift(
    spark: SparkSession, data_dir: str, *, cutoff: date = TRAIN_CUTOFF
) -> DataFrame:
    """Measure drift in the product, branch, canton, owner type and payment method distributions since training."""
    policies = extract_policies(
        Book.open(spark, data_dir)["offers"],
        [name for name in CODE_COLUMNS if name != "product_id"],
    )
    is_train = F.col("issue_date") < cutoff
    counts = (
        policies.unpivot("issue_date", list(CODE_COLUMNS), "column_name", "category")
        .dropna()
        .groupBy("column_name", "category")
        .agg(
            F.count_if(is_train).alias("n_train"), F.count_if(~is_train).alias("n_val")
        )
    )
    return drift.category_drift(counts, ["column_name"])

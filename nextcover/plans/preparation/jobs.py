"""Jobs that transform the raw exports into cleaned clients, policies and purchases."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nextcover.functions import codes, dates
from nextcover.functions.identity import pseudonymize
from nextcover.operators import encoding
from nextcover.operators.cleaning import build_golden_records, union_all
from nextcover.operators.clients import PARTY_ORDER, contact_flags, reconcile_clients
from nextcover.operators.purchases import extract_policies
from nextcover.operators.skew import LookupTable, join_lookup, disable_broadcast
from nextcover.plans.book import Book
from nextcover.runtime import materialize
from nextcover.settings import AS_OF, TRAIN_CUTOFF
from nextcover.sources.store import Store

GOLDEN_RECORD_COLUMNS = (
    "town",
    "municipality",
    "phone",
    "mail",
    "marital_status",
    "licence_date",
)

# Allowlist of client columns for the purchase log. Excludes PII: names, IDs, passports, streets and contact details.
PURCHASE_LOG_ATTRIBUTES = (
    "is_foreign",
    "owner_type",
    "gender",
    "municipality",
    "age",
    "age_bucket",
    "marital_status",
    "driving_years",
)


def write_purchase_log(book: Book, store: Store, as_of: date) -> DataFrame:
    """Overwrite the purchase log with the purchases of clients in the client master, and return it."""
    detail_columns = (
        "total_premium",
        "sum_insured",
        "role_id",
        "has_claim",
        "has_debt",
    )
    purchases, clients = book.purchases_and_clients(*detail_columns, as_of=as_of)
    purchases_with_age = purchases.withColumn(
        "days_old", dates.age_features("issue_date", as_of)["days_old"]
    )
    client_lookup = LookupTable(clients.select("client_id", *PURCHASE_LOG_ATTRIBUTES))
    return store.write_table(
        "purchases", client_lookup.attach(purchases_with_age, ["client_id"], "inner")
    )


def prepare_purchases(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    as_of: date = AS_OF
) -> DataFrame:
    """Build and write the cleaned policyholder purchase log from raw offers, parties, roles and the client master."""
    return write_purchase_log(
        Book.open(spark, data_dir), Store(spark, output_dir), as_of
    )


def client_bridge(
    spark: SparkSession, data_dir: str, *, as_of: date = AS_OF
) -> DataFrame:
    """Build a bridge table with one row per master client, offer and role (all roles), plus cleaned client attributes."""
    book = Book.open(spark, data_dir)
    roles = materialize(
        book["offer_parties"].select("client_id", "offer_id", "role_id").distinct()
    )
    return join_lookup(
        roles,
        book.clients(as_of).select("client_id", *PURCHASE_LOG_ATTRIBUTES),
        ["client_id"],
        "inner",
    )


def golden_party_record(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge each client's party rows into two golden records: the first and the latest non-null values."""
    book = Book.open(spark, data_dir)
    parties = book["offer_parties"].select(
        "client_id", *PARTY_ORDER, *GOLDEN_RECORD_COLUMNS
    )
    dated_parties = parties.distinct().join(
        disable_broadcast(book["offers"].select("offer_id", "issue_date")),
        "offer_id",
        "left",
    )
    records_by_strategy = {
        "first": build_golden_records(
            parties, "client_id", GOLDEN_RECORD_COLUMNS, PARTY_ORDER
        ),
        "last": build_golden_records(
            dated_parties,
            "client_id",
            GOLDEN_RECORD_COLUMNS,
            ["issue_date", *PARTY_ORDER],
            "last",
        ),
    }
    tagged_dfs = (
        df.select("client_id", F.lit(strategy).alias("pick"), *GOLDEN_RECORD_COLUMNS)
        for strategy, df in records_by_strategy.items()
    )
    return union_all(tagged_dfs).withColumns(contact_flags())


def reconcile_client_attributes(
    spark: SparkSession, data_dir: str, *, as_of: date = AS_OF
) -> DataFrame:
    """Decode national IDs and resolve conflicts between the client master and the party rows."""
    book = Book.open(spark, data_dir)
    clients = reconcile_clients(book["client_master"], book["offer_parties"], as_of)
    return clients.drop("town_code", "postcode", "has_phone", "has_mail")


def impute_client_attributes(
    spark: SparkSession, data_dir: str, *, as_of: date = AS_OF
) -> DataFrame:
    """Correct invalid ages and impute missing driving experience and marital status from similar clients."""
    clients = Book.open(spark, data_dir).clients(as_of)
    return clients.select(
        "client_id", "age", "age_bucket", "driving_years", "marital_status"
    )


def encode_policy_features(
    spark: SparkSession, data_dir: str, *, as_of: date = AS_OF
) -> DataFrame:
    """Deduplicate offers to one per issued policy and encode its flags, premium band, age, duration and seasonality."""
    flags = {
        "has_claim": codes.is_yes("has_claim"),
        "has_debt": codes.is_yes("has_debt"),
        "is_replacement": codes.replacement_flag(
            "is_replacement", "replaced_policy_no"
        ),
    }
    features = {
        "premium_band": codes.assign_band(
            "total_premium", codes.PREMIUM_THRESHOLDS, codes.PREMIUM_BANDS
        ),
        "owner_label": codes.map_code_to_label("holder_owner_type", codes.OWNER_LABELS),
        **dates.age_features("issue_date", as_of),
        "contract_days": dates.contract_days(),
        "issue_year": F.year("issue_date"),
        **dates.seasonal_features("issue_date"),
    }
    flag_columns = [flag.cast("int").alias(name) for name, flag in flags.items()]
    policies = extract_policies(
        Book.open(spark, data_dir)["offers"],
        [*flag_columns, "total_premium", "holder_owner_type", "valid_from", "valid_to"],
    )
    return policies.withColumns(features).select(
        "offer_id", "policy_id", *flags, *features
    )


def pseudonymize_parties(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a modelling extract of paid offers, replacing each party's identity with a hashed key."""
    book = Book.open(spark, data_dir)
    paid_offers = book["offers"].filter("product_id != 0 AND final_premium > 0")
    parties = book["offer_parties"].filter("national_id IS NOT NULL")
    pseudonymized = parties.select(
        *PARTY_ORDER, pseudonymize("national_id").alias("client_key")
    ).distinct()
    return pseudonymized.join(
        disable_broadcast(
            paid_offers.select("offer_id", "product_id", "issue_date", "final_premium")
        ),
        "offer_id",
    )


def encode_categories(
    spark: SparkSession, data_dir: str, *, cutoff: date = TRAIN_CUTOFF
) -> DataFrame:
    """Label-encode tariff, town and branch using sorted vocabularies fitted on the training policies."""
    index_columns = {
        "tariff": "tariff_index",
        "holder_town": "town_index",
        "branch_id": "branch_index",
    }
    policies = extract_policies(
        Book.open(spark, data_dir)["offers"], list(index_columns)
    )
    split_df = materialize(
        policies.select(
            "offer_id", dates.split_label(cutoff, "val").alias("split"), *index_columns
        )
    )
    encoded = encoding.encode_categories(
        split_df, split_df.filter("split = 'train'"), index_columns
    )
    return encoded.select("offer_id", "split", *index_columns.values())

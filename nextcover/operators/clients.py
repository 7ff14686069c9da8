"""Reconciliation of client master data and party records into one golden record per client."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nextcover.functions.codes import AGE_EDGES, OWNER_PERSON, bucketize
from nextcover.functions.identity import decode_national_id
from nextcover.operators.cleaning import (
    build_golden_records,
    impute,
    impute_out_of_range,
)
from nextcover.operators.skew import disable_broadcast

PARTY_ORDER = ("offer_id", "party_no")
VALID_AGE_RANGE = (18, 90)
CONTACT_FLAGS = {
    "has_phone": "phone",
    "has_mail": "mail",
    "has_licence": "licence_date",
}
_PARTY_DETAIL_COLUMNS = (
    "passport_no",
    "owner_type",
    "birth_date",
    "gender",
    "marital_status",
    "licence_date",
    "activity_code",
    "municipality",
    "canton",
    "town_code",
    "postcode",
    "phone",
    "mail",
)


def contact_flags() -> dict[str, Column]:
    """Return flags for whether a row has a phone number, a mail address and a driving licence."""
    return {flag: F.isnotnull(column) for flag, column in CONTACT_FLAGS.items()}


def reconcile_clients(
    master_df: DataFrame, parties_df: DataFrame, as_of: date, how: str = "inner"
) -> DataFrame:
    """Resolve each attribute by source precedence, after decoding the national IDs of domestic persons.

    Age and gender prefer the national ID, then the master, then the party records. Owner type and marital status
    prefer the master; licence date and activity code prefer the party records. Code 2 is mapped to 0, so binary
    codes become 0/1. ``how`` is the master-to-party join type: ``'full'`` also keeps clients found in only one source.
    """
    golden_df = build_golden_records(
        parties_df, "client_id", _PARTY_DETAIL_COLUMNS, PARTY_ORDER
    )
    prefixed_df = golden_df.withColumnsRenamed(
        {name: f"party_{name}" for name in _PARTY_DETAIL_COLUMNS}
    )
    joined_df = master_df.join(disable_broadcast(prefixed_df), "client_id", how)
    is_domestic_person = F.expr(f"owner_type = {OWNER_PERSON} AND NOT is_foreign")
    return (
        joined_df.withColumns(
            {
                "is_foreign": F.expr("coalesce(trim(party_passport_no) != '', false)"),
                "owner_type": F.expr(
                    "coalesce(owner_type, CASE party_owner_type WHEN '1' THEN 1 WHEN '2' THEN 2 END)"
                ),
            }
        )
        .withColumn(
            "decoded",
            F.when(is_domestic_person, decode_national_id(F.col("national_id"))),
        )
        .selectExpr(
            "client_id",
            "is_foreign",
            "owner_type",
            f"{as_of.year} - coalesce(decoded.birth_year, year(birth_date), year(party_birth_date)) AS age",
            "decoded.birth_region",
            "coalesce(decoded.gender, gender, party_gender) AS gender",
            "coalesce(marital_status, party_marital_status) AS marital_status",
            "coalesce(party_licence_date, licence_date) AS licence_date",
            "coalesce(party_activity_code, activity_code) AS activity_code",
            "party_municipality AS municipality",
            "party_canton AS canton",
            "party_town_code AS town_code",
            "party_postcode AS postcode",
            "party_phone IS NOT NULL AS has_phone",
            "party_mail IS NOT NULL AS has_mail",
        )
        .replace(2, 0, ["owner_type", "gender", "marital_status"])
    )


def impute_clients(clients_df: DataFrame, as_of: date) -> DataFrame:
    """Replace out-of-range ages of reconciled clients, add ``age_bucket`` and ``driving_years``, and impute nulls.

    Driving experience and marital status are imputed within each age bucket and apply to persons only.
    """
    bucketed_df = impute_out_of_range(
        clients_df, "age", *VALID_AGE_RANGE, by=["marital_status", "municipality"]
    ).withColumns(
        {
            "age_bucket": bucketize("age", AGE_EDGES),
            "driving_years": as_of.year - F.year("licence_date"),
        }
    )
    imputed_df = impute(
        bucketed_df, ["age_bucket"], median=["driving_years"], mode=["marital_status"]
    )
    is_person = F.col("owner_type") == OWNER_PERSON
    return imputed_df.withColumns(
        {
            name: F.when(is_person, F.col(name))
            for name in ("driving_years", "marital_status")
        }
    )

"""Declared schemas of the five source exports."""

from pyspark.sql.types import StructType

# The offer form captures these fields for both the policyholder and the insured.
_PERSON_COLUMNS = (
    "national_id STRING",
    "owner_type INT",
    "family_name STRING",
    "given_name STRING",
    "street STRING",
    "house_no STRING",
    "town STRING",
    "town_code INT",
    "postcode INT",
    "municipality INT",
    "canton INT",
    "phone STRING",
    "phone2 STRING",
    "mail STRING",
    "passport_no STRING",
    "document STRING",
)

_RAW_TABLE_DDL = {
    "offers": f"""
        offer_id BIGINT, policy_id BIGINT, product_id BIGINT, issue_date DATE, entered_at TIMESTAMP_NTZ,
        total_premium DOUBLE, final_premium DOUBLE, sum_insured DOUBLE,
        broker_id BIGINT, branch_id BIGINT, operator_id BIGINT, policy_no BIGINT, replaced_policy_no BIGINT,
        is_replacement STRING, has_claim STRING, has_debt STRING,
        {", ".join(f"{person}_{field}" for person in ("holder", "insured") for field in _PERSON_COLUMNS)},
        term_code INT, contract_from DATE, contract_to DATE, valid_from DATE, valid_to DATE,
        time_from STRING, time_to STRING, n_days INT,
        payment_method INT, instalments INT, first_instalment_date DATE, due_day_code INT, bank_account_code INT,
        tariff STRING, campaign_code INT, takeover_code INT, takeover_no INT, takeover_ref INT,
        linked_policy STRING, registry_no STRING, ledger_no BIGINT,
        renewal_notice STRING, renewal_lock STRING, underwriting_flag STRING, underwriting_check STRING,
        irregular_plan STRING, note_code INT, note STRING, insurer_remark STRING, note2 STRING, vehicle_note STRING,
        issue_place STRING, issue_place2 STRING, settlement_flag STRING, holder_activity STRING,
        session_no INT, old_policy_no INT, issue_canton INT, issue_municipality INT""",
    "offer_parties": """
        offer_id BIGINT, party_no INT, role_id BIGINT, client_id BIGINT, national_id STRING, owner_type STRING,
        family_name STRING, given_name STRING, street STRING, house_no STRING, town STRING,
        town_code INT, postcode INT, municipality INT, canton INT, phone STRING, phone2 STRING, mail STRING,
        passport_no STRING, country_code INT, birth_date DATE, birth_place STRING, gender INT, licence_date DATE,
        marital_status INT, activity_code INT, activity_text STRING, ledger_no BIGINT,
        info_only STRING, share_pct DOUBLE, unit_code INT""",
    "client_master": """
        client_id BIGINT, national_id STRING, family_name STRING, given_name STRING, owner_type INT,
        is_resident STRING, is_foreigner STRING, passport_no STRING, country_code INT,
        birth_date DATE, birth_place STRING, gender INT, licence_date DATE, marital_status INT,
        activity_code INT, activity_text STRING, ledger_no BIGINT""",
    "product_types": """
        product_id BIGINT, product_name STRING, short_name STRING, is_policy STRING, is_active STRING,
        is_blocked STRING, needs_photo STRING, number_length INT, first_policy_no INT, ledger_mask STRING""",
    "party_roles": "role_id BIGINT, description STRING, ledger_no BIGINT",
}

RAW_TABLES = tuple(_RAW_TABLE_DDL)


def get_raw_schema(table: str) -> StructType:
    """Return the declared schema of a table in ``RAW_TABLES``."""
    return StructType.fromDDL(_RAW_TABLE_DDL[table])

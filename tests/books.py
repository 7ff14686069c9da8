"""Small insurance datasets (books of business) for tests. All names, IDs and contact details are synthetic."""

import random
from collections.abc import Mapping, Sequence
from datetime import date, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from nextcover.sources.schemas import RAW_TABLES, get_raw_schema

Tables = Mapping[str, Sequence[dict]]

PURCHASE_SCHEMA = (
    "client_id BIGINT, offer_id BIGINT, product_id BIGINT, issue_date DATE"
)
PORTFOLIO_SCHEMA = "client_id BIGINT, portfolio ARRAY<BIGINT>"
OTHER_SCHEMAS = {
    "column_specs": "table_name STRING, column_name STRING, declared_type STRING, is_required BOOLEAN, is_used BOOLEAN",
    "offer_lines": "line_id BIGINT, file_name STRING, received_at TIMESTAMP_NTZ, line STRING",
    "client_payloads": "payload_id BIGINT, received_at TIMESTAMP_NTZ, body STRING",
    "ranker_scores": """query_id BIGINT, candidate_id BIGINT, fold INT, client_id BIGINT, current_product_id BIGINT,
        n_policies INT, times_held INT, days_since_held INT, score_a DOUBLE, score_b DOUBLE, transition_score DOUBLE,
        label INT""",
}
HOLDER, JOINT_HOLDER = 1, 2
ROLES = [
    {"role_id": HOLDER, "description": "Policyholder"},
    {"role_id": JOINT_HOLDER, "description": "Joint Policyholder"},
    {"role_id": 3, "description": "Former policyholder"},
    {"role_id": 4, "description": None},
]


def day(offset: int) -> date:
    """Return the date ``offset`` days after 2024-01-01."""
    return date(2024, 1, 1) + timedelta(days=offset)


def write_book(output_dir: Path, tables: Tables) -> str:
    """Write every table of a dataset as Parquet. Missing tables are written empty, and missing columns as null."""
    schemas = {name: get_raw_schema(name) for name in RAW_TABLES}
    schemas |= {name: StructType.fromDDL(ddl) for name, ddl in OTHER_SCHEMAS.items()}
    output_dir.mkdir(exist_ok=True)
    for name, schema in schemas.items():
        arrow_table = pa.Table.from_pylist(
            list(tables.get(name, [])), to_arrow_schema(schema)
        )
        pq.write_table(arrow_table, output_dir / f"{name}.parquet")
    return str(output_dir)


def make_purchase_tables(purchases: Sequence[tuple[int, int, int]]) -> Tables:
    """Build the offer, party and role tables from (client ID, product ID, day offset) tuples."""
    offers = [
        {
            "offer_id": offer_id,
            "policy_id": offer_id,
            "product_id": product_id,
            "issue_date": day(day_offset),
        }
        for offer_id, (_, product_id, day_offset) in enumerate(purchases, start=1)
    ]
    parties = [
        {"offer_id": offer_id, "party_no": 1, "role_id": HOLDER, "client_id": client_id}
        for offer_id, (client_id, _, _) in enumerate(purchases, start=1)
    ]
    return {"offers": offers, "offer_parties": parties, "party_roles": ROLES}


def make_edge_case_tables() -> Tables:
    """Build skewed tables with ties, nulls, duplicates and unmatched IDs.

    A third of the rows belong to one client, and many share one date.
    Product IDs vary in length so that their numeric and lexicographic orders differ.
    """
    rng = random.Random(7)

    def one_of(*values):
        return rng.choice(values)

    def make_person() -> dict:
        return {
            "national_id": one_of(
                None,
                "123",
                "0101985001230 ",
                *[f"0101{rng.randrange(10**9):09d}"] * 2,
                "0101975017771",
            ),
            "passport_no": one_of(None, None, None, "", "  ", "X1"),
            "birth_date": one_of(
                None, date(1900, 1, 1), date(rng.randint(1940, 2010), 5, 5)
            ),
            "gender": one_of(None, 1, 2),
            "licence_date": one_of(None, None, date(rng.randint(1970, 2024), 1, 1)),
            "marital_status": one_of(None, None, 1, 2, 3),
            "activity_code": one_of(None, 5, 6),
        }

    product_ids = (7, 7, 7, 7, 7, 20, 20, 100, 100, 101, 1000, 0)
    offers = [
        {
            "offer_id": offer_id,
            "policy_id": one_of(None, 0, 5, *[1000 + offer_id] * 12),
            "product_id": (
                one_of(None, *product_ids)
                if offer_id % 10 == 0
                else one_of(*product_ids)
            ),
            "issue_date": one_of(
                None, day(547), day(547), day(546), *[day(rng.randrange(730))] * 12
            ),
            "total_premium": one_of(
                None,
                0.0,
                -50.0,
                100.0,
                500.0,
                1e9,
                rng.randrange(4000) / 4,
                rng.randrange(99),
            ),
            "final_premium": one_of(None, 0.0, 80.0, rng.randrange(4000) / 4),
            "sum_insured": one_of(None, 1000.0, 1000.0, 1000.0, 5000.0),
            "broker_id": one_of(None, 1, 2, 3),
            "branch_id": one_of(None, 9, 10, rng.randrange(400)),
            "replaced_policy_no": one_of(None, 0, 12),
            "valid_from": one_of(None, day(10), day(400)),
            "valid_to": one_of(None, day(375), date(2099, 1, 1)),
            "tariff": one_of(None, "", "a", "B", " a", "Ａ", "\U0001f697"),
            "holder_town": one_of(None, f"Town {rng.randrange(300)}"),
            "holder_owner_type": one_of(None, 1, 2, 3),
            "holder_canton": one_of(None, 1, 2),
            "payment_method": one_of(1, 2),
        }
        | {
            flag: one_of(None, "D", "N", "d", "D ")
            for flag in ("has_claim", "has_debt", "is_replacement")
        }
        for offer_id in range(1500)
    ]
    parties = [
        {
            "offer_id": offer_id,
            "party_no": party_no,
            "role_id": one_of(None, 3, 4, 99, JOINT_HOLDER, *[HOLDER] * 12),
            "client_id": one_of(None, *[1] * 7, *[rng.randrange(2, 380)] * 12),
            "owner_type": one_of(None, "1", "2", " 1", "x"),
            "town": one_of(None, "", "Upper Mill ", "Lower Mill"),
            "municipality": one_of(None, 1, 2, 3),
            "canton": one_of(None, 1, 2),
            "phone": one_of(None, "", "000"),
            "mail": one_of(None, "nobody@example.invalid"),
        }
        | make_person()
        for offer_id in range(1510)
        for party_no in range(one_of(0, 1, 1, 1, 1, 1, 2))
    ]
    scores = [
        {
            "query_id": query_id,
            "candidate_id": candidate_id,
            "fold": query_id % 4 + 1,
            "client_id": query_id % 5,
            "current_product_id": product_ids[query_id % len(product_ids)],
            "n_policies": 3,
            "times_held": one_of(0, 0, 1, 2),
            "days_since_held": one_of(None, 0, 365),
            "score_a": (
                None
                if query_id % 17 == 0
                else one_of(None, 1.5, 1.5, 900.0, rng.randrange(-400, 400) / 8)
            ),
            "score_b": one_of(None, 2.0),
            "transition_score": (
                0.25
                if query_id % 13 == 0
                else one_of(None, 0.0, rng.randrange(16) / 16)
            ),
            "label": one_of(0, 0, 0, 1),
        }
        for query_id in range(160)
        for candidate_id in rng.sample(
            [0, 7, 20, 21, 100, 101, 1000], rng.randint(1, 7)
        )
    ]
    return {
        "offers": offers,
        "offer_parties": parties + rng.sample(parties, 60) + [parties[5]] * 200,
        "client_master": [
            {"client_id": client_id, "owner_type": one_of(None, 1, 1, 1, 2)}
            | make_person()
            for client_id in range(360)
        ],
        "party_roles": ROLES,
        "product_types": [
            {"product_id": 7, "product_name": 'Motor, "plus" ', "is_policy": "D"},
            {"product_id": 20, "product_name": None, "is_policy": "D"},
            {"product_id": 100, "product_name": "Voucher", "is_policy": "N"},
            {"product_id": 101, "product_name": "Unflagged", "is_policy": None},
        ],
        "ranker_scores": scores + rng.sample(scores, 40),
    }


def make_learnable_tables(n_clients: int = 2000) -> Tables:
    """Build tables with a purchase pattern that a model can learn.

    With 80% probability, clients with gender code 1 cycle through products 1 to 4, and the others through 5 to 8.
    Otherwise they buy one of the eight at random.
    """
    rng = random.Random(11)
    offers, parties, client_master = [], [], []
    for client_id in range(n_clients):
        gender = client_id % 2 + 1
        product_cycle = (1, 2, 3, 4) if gender == 1 else (5, 6, 7, 8)
        client_master.append(
            {
                "client_id": client_id,
                "owner_type": 1,
                "gender": gender,
                "birth_date": date(1950 + client_id % 50, 1, 1),
            }
        )
        product_id = rng.choice(product_cycle)
        for day_offset in sorted(
            rng.sample(range(730), rng.choice((1, 2, 2, 3, 3, 6)))
        ):
            offer_id = len(offers) + 1
            premium = product_id * 100.0 + rng.randrange(50)
            amounts = {
                "total_premium": premium,
                "final_premium": premium,
                "sum_insured": rng.choice((None, 1e4)),
            }
            offers.append(
                {
                    "offer_id": offer_id,
                    "policy_id": offer_id,
                    "product_id": product_id,
                    "issue_date": day(day_offset),
                }
                | amounts
            )
            address = {
                "municipality": client_id % 3,
                "town_code": client_id % 9,
                "postcode": 70_000 + client_id % 27,
            }
            parties.append(
                {
                    "offer_id": offer_id,
                    "party_no": 1,
                    "role_id": HOLDER,
                    "client_id": client_id,
                }
                | address
            )
            product_id = (
                product_cycle[product_id % 4]
                if rng.random() < 0.8
                else rng.randint(1, 8)
            )
    # The first two buyers are missing from client_master, and its last two clients have no purchases.
    client_master = [
        *client_master[2:],
        {"client_id": n_clients, "gender": 1},
        {"client_id": n_clients + 1},
    ]
    return {
        "offers": offers,
        "offer_parties": parties,
        "client_master": client_master,
        "party_roles": ROLES,
    }

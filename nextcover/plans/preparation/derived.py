"""Job that persists the purchases and clients once and builds the commonly used derived tables from them."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from nextcover.operators.cleaning import union_all
from nextcover.operators.history import sequence_features
from nextcover.operators.recommendations import likeliest_next_products
from nextcover.plans.affinity.jobs import (
    build_readable_rules,
    compute_transitions_by_segment,
)
from nextcover.plans.book import STORED_DETAIL_COLUMNS, Book
from nextcover.plans.insights.jobs import build_buyer_profiles
from nextcover.runtime import parallel_map, releasing_scratch
from nextcover.settings import AS_OF
from nextcover.sources.store import Store

# The column summed to compute each table's control total.
CONTROL_TOTAL_COLUMNS = {
    "purchases": "total_premium",
    "clients": "age",
    "client_profile": "premium_last",
    "sequence_features": "days_since_last",
    "segment_transitions": "n_pairs",
    "association_rules": "lift",
    "recommend_next_products": "prob",
}


def refresh_purchase_tables(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    as_of: date = AS_OF,
) -> DataFrame:
    """Persist all purchases and cleaned clients, build five derived tables, and return each table's control totals.

    Each table is fully overwritten at ``tables/<name>``. Purchases and clients are rewritten only if one of their
    input files has changed, and the derived tables never read the offers or offer parties.
    """
    store = Store(spark, output_dir)
    book = Book.prepared(store, data_dir, as_of)
    table_builders = {
        "client_profile": lambda: build_buyer_profiles(book),
        "sequence_features": lambda: sequence_features(book.purchases()),
        "segment_transitions": lambda: compute_transitions_by_segment(book, as_of),
        "association_rules": lambda: build_readable_rules(book),
        "recommend_next_products": lambda: likeliest_next_products(
            book.purchases(), book["product_types"]
        ),
    }
    with releasing_scratch():
        derived_tables = parallel_map(
            spark,
            lambda name: (
                name,
                store.write_table(f"tables/{name}", table_builders[name]()),
            ),
            table_builders,
        )
    tables = {
        "purchases": book.purchases(*STORED_DETAIL_COLUMNS),
        "clients": book.clients(as_of),
    } | dict(derived_tables)
    return union_all(_compute_control_totals(name, df) for name, df in tables.items())


def _compute_control_totals(table_name: str, df: DataFrame) -> DataFrame:
    n_clients_expr = (
        "count(DISTINCT client_id)" if "client_id" in df.columns else "BIGINT(NULL)"
    )
    total_expr = f"coalesce(DOUBLE(sum({CONTROL_TOTAL_COLUMNS[table_name]})), 0)"
    return df.selectExpr(
        f"'{table_name}' AS table_name",
        "count(*) AS n_rows",
        f"{n_clients_expr} AS n_clients",
        f"{total_expr} AS total",
    )

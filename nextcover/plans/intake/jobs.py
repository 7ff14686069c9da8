"""Jobs that ingest exports and feeds into typed tables."""

from datetime import date
from itertools import chain

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from nextcover.operators.profiling import compute_control_totals
from nextcover.plans.book import Book
from nextcover.plans.intake.run import (
    export_sources,
    in_stage,
    land_sources,
    run_intake,
)
from nextcover.runtime import parallel_map, local_table, materialize
from nextcover.settings import AS_OF
from nextcover.sources import client_feed, offer_feed
from nextcover.sources.csv_files import read_inferred_csv
from nextcover.sources.schemas import RAW_TABLES, get_raw_schema
from nextcover.sources.store import Store


def ingest_validate_transform(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    source_dir: str | None = None,
    as_of: date = AS_OF,
) -> DataFrame:
    """Ingest the five CSV exports, validate them and build the purchase log; return the run's manifest.

    The exports are read from ``source_dir``. If it is not set, they are first generated from the tables in
    ``data_dir``. ``column_specs`` is always read from ``data_dir``.
    """
    book = Book.open(spark, data_dir)
    store = Store(spark, output_dir)
    with in_stage("ingest"):
        csv_dir = source_dir or export_sources(book.raw_tables(), store)
        specs = book["column_specs"]
    return run_intake(csv_dir, specs, store, as_of)


def ingest_raw_tables(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    source_dir: str | None = None,
) -> DataFrame:
    """Load the five CSV exports into a typed raw zone; return control totals to verify that no value changed.

    The exports are read from ``source_dir``. If it is not set, they are first generated from the tables in
    ``data_dir``.
    """
    store = Store(spark, output_dir)
    csv_dir = source_dir or export_sources(
        Book.open(spark, data_dir).raw_tables(), store
    )
    return compute_control_totals(land_sources(csv_dir, store))


def infer_source_types(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    source_dir: str | None = None,
) -> DataFrame:
    """Infer each column's type from a full scan of the CSV exports and return it alongside the declared type.

    National ids are read as strings to preserve leading zeros. If ``source_dir`` is not set, the exports are first
    generated from the tables in ``data_dir``.
    """
    csv_dir = source_dir or export_sources(
        Book.open(spark, data_dir).raw_tables(), Store(spark, output_dir)
    )

    def compare_types(table_name: str) -> list[tuple[str, str, str | None, str]]:
        declared_types = {
            field.name: field.dataType.simpleString()
            for field in get_raw_schema(table_name)
        }
        type_overrides = {
            name: StringType()
            for name in declared_types
            if name.endswith("national_id")
        }
        inferred_df = read_inferred_csv(
            spark, f"{csv_dir}/{table_name}.csv", type_overrides
        )
        return [
            (table_name, name, declared_types.get(name), dtype)
            for name, dtype in inferred_df.dtypes
        ]

    schema = "table_name STRING, column_name STRING, declared_type STRING, inferred_type STRING"
    return local_table(
        spark,
        chain.from_iterable(parallel_map(spark, compare_types, RAW_TABLES)),
        schema,
    )


def load_offer_csv(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Parse the raw offer lines, write the valid rows and quarantine the invalid ones with their ``problem``."""
    store = Store(spark, output_dir)
    lines = (
        Book.open(spark, data_dir)["offer_lines"]
        .select("line_id", "file_name", "line")
        .distinct()
    )
    parsed = materialize(offer_feed.parse_offer_lines(lines))
    store.write_table(
        "offer_changes",
        parsed.filter("problem IS NULL").select("line_id", *offer_feed.FIELD_PARSERS),
    )
    store.write_table(
        "quarantine/offer_lines", offer_feed.get_quarantined_lines(parsed)
    )
    return parsed.select("line_id", "problem", *offer_feed.FIELD_PARSERS)


def check_csv_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each field of the offer feed against its declared type, and infer a type from its values."""
    book = Book.open(spark, data_dir)
    specs = book["column_specs"].filter(F.col("table_name") == "offer_lines")
    return offer_feed.check_field_types(
        book["offer_lines"].select("line_id", "line").distinct(), specs
    )


def load_client_payloads(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Parse the client API's JSON responses, write the typed records and quarantine the corrupt responses."""
    store = Store(spark, output_dir)
    parsed = materialize(
        client_feed.parse_payloads(
            Book.open(spark, data_dir)["client_payloads"].distinct()
        )
    )
    store.write_table(
        "client_records", parsed.filter("NOT is_corrupt").drop("is_corrupt", "body")
    )
    store.write_table(
        "quarantine/client_payloads",
        parsed.filter("is_corrupt").select("payload_id", "received_at", "body"),
    )
    return parsed.drop("received_at", "body")


def upsert_client_master(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert the API's changes into the stored client master, keeping each attribute's latest known value."""
    book = Book.open(spark, data_dir)
    records = client_feed.parse_payloads(book["client_payloads"].distinct())
    return client_feed.merge_client_changes(
        Store(spark, output_dir), book["client_master"], records
    )

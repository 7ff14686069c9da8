"""Test that the purchase and client tables are materialized once and reused only until their input changes."""

import os

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrameReader

from nextcover.plans.book import PREPARED_DIR_CONF, PURCHASES, Book
from nextcover.plans.insights.jobs import client_tenure
from nextcover.plans.preparation.derived import (
    CONTROL_TOTAL_COLUMNS,
    refresh_purchase_tables,
)
from nextcover.sources import listing
from tests import books
from tests.comparing import assert_same_rows, run_sql_statement


def test_derived_tables_and_jobs_reuse_cached_purchases_until_input_changes(
    spark, store, tmp_path, monkeypatch
):
    tables = books.make_edge_case_tables()
    book = books.write_book(tmp_path / "book", tables)
    totals = {
        row.table_name: row
        for row in refresh_purchase_tables(spark, book, store.root).collect()
    }
    assert totals.keys() == CONTROL_TOTAL_COLUMNS.keys()
    for name in CONTROL_TOTAL_COLUMNS.keys() - {"purchases", "clients"}:
        expected = run_sql_statement(name, book)
        assert_same_rows(store.read_table(f"tables/{name}"), expected)
        assert totals[name].n_rows == expected.num_rows
        assert totals[name].total == pytest.approx(
            expected.to_pandas()[CONTROL_TOTAL_COLUMNS[name]].sum()
        )
    assert totals["purchases"].n_clients == totals["client_profile"].n_rows
    assert totals["association_rules"].n_clients is None

    read_parquet = DataFrameReader.parquet
    read_paths = []
    monkeypatch.setattr(
        DataFrameReader,
        "parquet",
        lambda reader, path: read_paths.append(path) or read_parquet(reader, path),
    )
    spark.conf.set(PREPARED_DIR_CONF, store.root)
    try:
        assert_same_rows(
            client_tenure(spark, book), run_sql_statement("client_tenure", book)
        )
        refresh_purchase_tables(spark, book, store.root)
        assert not [
            path
            for path in read_paths
            if path.endswith(("offers.parquet", "offer_parties.parquet"))
        ]
        assert len(store.versions(PURCHASES)) == 1

        for offer in tables["offers"]:
            offer |= {"total_premium": 1.0, "broker_id": 77}
        books.write_book(tmp_path / "book", tables)
        assert {
            row.usual_broker_id for row in client_tenure(spark, book).collect()
        } == {77}
    finally:
        spark.conf.unset(PREPARED_DIR_CONF)
    purchase_totals = (
        refresh_purchase_tables(spark, book, store.root)
        .where("table_name = 'purchases'")
        .first()
    )
    assert purchase_totals.total == purchase_totals.n_rows == totals["purchases"].n_rows


def rewrite_preserving_size_and_mtime(path, arrow_table):
    """Overwrite a Parquet file, restore its modification time and assert that its size is unchanged."""
    original_stat = path.stat()
    pq.write_table(arrow_table, path, compression="none")
    os.utime(path, ns=(original_stat.st_atime_ns, original_stat.st_mtime_ns))
    assert path.stat().st_size == original_stat.st_size


def test_cache_invalidation_depends_on_content_not_size_or_mtime(store, tmp_path):
    book = books.write_book(tmp_path / "book", books.make_purchase_tables([(1, 5, 0)]))
    path = tmp_path / "book/offers.parquet"
    offers = pq.read_table(path)

    def with_premium(amount):
        return offers.set_column(
            offers.schema.get_field_index("total_premium"), "total_premium", [[amount]]
        )

    def read_stored_premium():
        return (
            Book.prepared(store, book).purchases("total_premium").first().total_premium
        )

    pq.write_table(with_premium(12.5), path, compression="none")
    assert read_stored_premium() == 12.5
    os.utime(path, (1e9, 1e9))
    assert read_stored_premium() == 12.5 and len(store.versions(PURCHASES)) == 1
    rewrite_preserving_size_and_mtime(path, with_premium(-12.5))
    assert read_stored_premium() == -12.5


def test_large_file_content_hash_depends_on_rows_not_partitioning(
    spark, tmp_path, monkeypatch, small_splits
):
    monkeypatch.setattr(listing, "WHOLE_FILE_BYTES", 10)
    path = tmp_path / "table.parquet"
    columns = {"a": [1, None] * 50, "b": [None, 1] * 50}
    pq.write_table(pa.table(columns), path, compression="none")
    original_version = listing.compute_content_version(spark, str(path))
    with small_splits():
        assert listing.compute_content_version(spark, str(path)) == original_version
    rewrite_preserving_size_and_mtime(
        path, pa.table({"a": columns["b"], "b": columns["a"]})
    )
    assert listing.compute_content_version(spark, str(path)) != original_version

"""Jobs that replay a stored table as a stream of micro-batches and return the sink table.

Rerunning a job with the same ``output_dir`` resumes from its checkpoint.
"""

from pyspark.sql import DataFrame, SparkSession

from nextcover.functions.portfolios import format_portfolio
from nextcover.plans.book import Book
from nextcover.sources.store import Store
from nextcover.streaming import offers, purchases
from nextcover.streaming.files import create_backfill_stream, run_available_now


def stream_offer_upserts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert a stream of raw CSV change records into the current offers table."""
    book = Book.open(spark, data_dir)
    store = Store(spark, output_dir)
    run_available_now(
        offers.build_offer_upsert_writer(
            create_backfill_stream(store, "offer_lines", book["offer_lines"]),
            book["offers"],
            store,
        )
    )
    return offers.current_offers(store).read()


def stream_monthly_volume(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Incrementally update monthly offer, conversion and premium totals per product, including back-dated offers."""
    store = Store(spark, output_dir)
    offers_df = Book.open(spark, data_dir)["offers"].select(
        "policy_id", "product_id", "issue_date", "total_premium"
    )
    run_available_now(
        offers.build_monthly_volume_writer(
            create_backfill_stream(store, "offers", offers_df), store
        )
    )
    return store.read_table(offers.MONTHLY_VOLUME_TABLE)


def _party_stream(book: Book, store: Store) -> DataFrame:
    return create_backfill_stream(
        store,
        "offer_parties",
        book["offer_parties"].select("offer_id", "role_id", "client_id"),
    )


def stream_client_state(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Update each client's portfolio and latest purchase (the scoring inputs) as party rows arrive."""
    book = Book.open(spark, data_dir)
    store = Store(spark, output_dir)
    run_available_now(
        purchases.keep_client_states(
            _party_stream(book, store), book["offers"], book["party_roles"], store
        )
    )
    return (
        purchases.client_states(store)
        .read()
        .withColumn("portfolio", format_portfolio("portfolio"))
        .drop("batch_id")
    )


def stream_transitions(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Update product transition counts, correcting them when a late-arriving purchase falls between two known ones."""
    book = Book.open(spark, data_dir)
    store = Store(spark, output_dir)
    run_available_now(
        purchases.keep_transition_counts(
            _party_stream(book, store), book["offers"], book["party_roles"], store
        )
    )
    return store.read_table(purchases.TRANSITION_COUNTS_TABLE).drop("batch_id")

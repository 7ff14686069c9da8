"""Maintain current offers and monthly totals from streams of offers and their corrections."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from nextcover.operators.cleaning import deduplicate
from nextcover.operators.purchases import is_converted
from nextcover.runtime import checkpoint, empty_like
from nextcover.sources.keyed_table import KeyedTable
from nextcover.sources.offer_feed import parse_offer_lines, get_quarantined_lines
from nextcover.sources.store import Store
from nextcover.streaming.files import create_batch_writer

OFFER_COLUMNS = (
    "offer_id",
    "policy_id",
    "product_id",
    "issue_date",
    "valid_to",
    "total_premium",
    "sum_insured",
)
MONTHLY_VOLUME_TABLE = "monthly_volume"


def current_offers(store: Store) -> KeyedTable:
    """Return the table of current offers maintained by :func:`build_offer_upsert_writer`."""
    return KeyedTable(store, "current_offers", ["offer_id"])


def get_rejected_lines_table(store: Store) -> KeyedTable:
    """Return the table of invalid lines quarantined by :func:`build_offer_upsert_writer`, one row per ``line_id``."""
    return KeyedTable(store, "rejected_lines", ["line_id"])


def build_offer_upsert_writer(
    lines: DataFrame, offers: DataFrame, store: Store
) -> DataStreamWriter:
    """Build a writer that upserts a stream of raw CSV lines into a table initialized from ``offers``.

    A valid line replaces all of an offer's values unless a higher ``line_id`` has already been applied. Duplicate
    rows, late files and replayed batches therefore never overwrite newer data.
    """
    changes = parse_offer_lines(lines)
    offers_table = current_offers(store)
    rejected_table = get_rejected_lines_table(store)
    offers_table.create_if_absent(
        offers.selectExpr(*OFFER_COLUMNS, "BIGINT(NULL) AS source_line_id")
    )
    rejected_table.create_if_absent(empty_like(get_quarantined_lines(changes)))

    def upsert_batch(batch: DataFrame, _: int) -> None:
        parsed = checkpoint(batch)
        rejected_table.upsert(get_quarantined_lines(parsed).distinct())
        valid_lines = parsed.filter("problem IS NULL").select(*OFFER_COLUMNS, "line_id")
        latest_lines = deduplicate(valid_lines, ["offer_id"], ["line_id"], "last")
        applied = (
            offers_table.read(near=valid_lines)
            .filter("source_line_id IS NOT NULL")
            .select("offer_id", "source_line_id")
        )
        updates = applied.join(latest_lines, "offer_id", "right").filter(
            "source_line_id IS NULL OR line_id > source_line_id"
        )
        offers_table.upsert(
            updates.selectExpr(*OFFER_COLUMNS, "line_id AS source_line_id")
        )

    return create_batch_writer(changes, store, offers_table.name, upsert_batch)


def build_monthly_volume_writer(offers: DataFrame, store: Store) -> DataStreamWriter:
    """Build a writer that aggregates offers, conversions and converted premium into ``MONTHLY_VOLUME_TABLE``.

    The state is only one row per issue month and product, so each batch can write the complete totals.
    """
    totals = (
        offers.dropna(subset=["issue_date", "product_id"])
        .groupBy(F.trunc("issue_date", "month").alias("month_start"), "product_id")
        .agg(
            F.count("*").alias("n_offers"),
            F.count_if(is_converted()).alias("n_converted"),
            F.coalesce(
                F.sum(F.when(is_converted(), F.col("total_premium"))), F.lit(0.0)
            ).alias("premium"),
        )
    )
    if store.latest(MONTHLY_VOLUME_TABLE) is None:
        store.write_table(MONTHLY_VOLUME_TABLE, empty_like(totals))

    def write_batch(batch: DataFrame, _: int) -> None:
        store.write_table(MONTHLY_VOLUME_TABLE, batch)

    return create_batch_writer(
        totals, store, MONTHLY_VOLUME_TABLE, write_batch
    ).outputMode("complete")

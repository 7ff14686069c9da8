"""Maintain client states and transition counts from a stream of party rows.

Offers and roles are read once at stream startup. Party rows whose offer is not yet a policy at that point are ignored.
Policies, processed purchases and client states are range-partitioned by key, so a batch reads only the ranges it needs.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from nextcover.operators.ordered import Lag, over_ordered
from nextcover.operators.purchases import (
    PURCHASE_KEY,
    PURCHASE_ORDER,
    filter_policyholders,
    extract_policies,
)
from nextcover.operators.skew import LookupTable, join_lookup, disable_broadcast
from nextcover.runtime import checkpoint, local_table, new_scratch_path
from nextcover.sources.keyed_table import KeyedTable
from nextcover.sources.store import Store
from nextcover.streaming.files import create_batch_writer

TRANSITION_COUNTS_TABLE = "transition_counts"
_TRANSITION_KEY = ("from_product_id", "to_product_id")


class PurchaseLedger:
    """Deduplication state: every purchase a stream has processed, with the ID of the batch it arrived in.

    Rows can arrive arbitrarily late, so state is never evicted. A persisted table keeps it out of executor memory
    and, unlike ``dropDuplicates``, lets each batch collapse duplicate rows before the shuffle.
    ``keys`` are the client and offer ID columns, starting with the one the table is partitioned by.
    """

    def __init__(
        self, store: Store, name: str, offers: DataFrame, keys: tuple[str, str]
    ):
        self.issued = KeyedTable(
            Store(store.spark, new_scratch_path(store.spark)), "policies", ["offer_id"]
        )
        self.issued.create_if_absent(extract_policies(offers).drop("policy_id"))
        self.table = KeyedTable(store, f"ledgers/{name}", keys)
        schema = "client_id BIGINT, offer_id BIGINT, product_id BIGINT, issue_date DATE, batch_id BIGINT"
        self.table.create_if_absent(local_table(store.spark, [], schema))

    def admit(
        self, policyholders: DataFrame, batch_id: int
    ) -> tuple[DataFrame, DataFrame]:
        """Record a batch of policyholder rows. Return the existing purchases in its key ranges, and the new ones.

        Idempotent: a batch replayed after a restart returns the same result.
        """
        batch_keys = LookupTable.of(policyholders.select(*PURCHASE_KEY).distinct())
        existing = (
            self.table.read(near=batch_keys.table)
            .filter(F.col("batch_id") < batch_id)
            .drop("batch_id")
        )
        duplicate_keys = batch_keys.attach(
            existing.select(*PURCHASE_KEY), PURCHASE_KEY, "inner"
        )
        purchases = batch_keys.attach(
            self.issued.read(near=batch_keys.table), ["offer_id"], "inner"
        )
        new_purchases = checkpoint(
            purchases.join(
                disable_broadcast(duplicate_keys), list(PURCHASE_KEY), "left_anti"
            )
        )
        self.table.upsert(_with_batch_id(new_purchases, batch_id))
        return existing, new_purchases


def _with_batch_id(df: DataFrame, batch_id: int) -> DataFrame:
    return df.withColumn("batch_id", F.lit(batch_id).cast("bigint"))


def client_states(store: Store) -> KeyedTable:
    """Return the table maintained by :func:`keep_client_states`."""
    return KeyedTable(store, "client_states", ["client_id"])


def keep_client_states(
    parties: DataFrame, offers: DataFrame, roles: DataFrame, store: Store
) -> DataStreamWriter:
    """Incrementally update each client's purchase count, first purchase date, latest purchase and portfolio.

    Each batch merges its new purchases into the rows of the affected clients. Every row stores the ID of the batch
    that wrote it, so a batch replayed after a restart is applied only once.
    """
    table = client_states(store)
    schema = """client_id BIGINT, n_purchases BIGINT, first_date DATE, last_offer_id BIGINT, last_date DATE,
        last_product_id BIGINT, portfolio ARRAY<BIGINT>, batch_id BIGINT"""
    table.create_if_absent(local_table(store.spark, [], schema))
    ledger = PurchaseLedger(store, table.name, offers, ("offer_id", "client_id"))

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        _, new_purchases = ledger.admit(batch, batch_id)
        current_states = table.read(near=new_purchases)
        if _has_batch(current_states, batch_id):
            return
        affected = join_lookup(
            current_states,
            new_purchases.select("client_id").distinct(),
            ["client_id"],
            "inner",
        )
        table.upsert(
            _with_batch_id(
                _merge_client_states(affected.drop("batch_id"), new_purchases), batch_id
            )
        )

    return create_batch_writer(
        filter_policyholders(parties, roles), store, table.name, process_batch
    )


def _has_batch(df: DataFrame, batch_id: int) -> bool:
    return not df.filter(F.col("batch_id") >= batch_id).isEmpty()


def _merge_client_states(states: DataFrame, purchases: DataFrame) -> DataFrame:
    partial_states = purchases.selectExpr(
        "client_id",
        "1L AS n_purchases",
        "issue_date AS first_date",
        "offer_id AS last_offer_id",
        "issue_date AS last_date",
        "product_id AS last_product_id",
        "array(product_id) AS portfolio",
    )
    sort_key = F.struct("last_date", "last_offer_id")
    return (
        states.unionByName(partial_states)
        .groupBy("client_id")
        .agg(
            F.sum("n_purchases").alias("n_purchases"),
            F.min("first_date").alias("first_date"),
            *[
                F.max_by(name, sort_key).alias(name)
                for name in ("last_offer_id", "last_date", "last_product_id")
            ],
            F.sort_array(F.array_distinct(F.flatten(F.collect_set("portfolio")))).alias(
                "portfolio"
            ),
        )
    )


def _get_adjacent_purchases(existing: DataFrame, new_purchases: DataFrame) -> DataFrame:
    """Return existing purchases that may be adjacent to a new one: all on its date, the first and last on others."""
    new_dates = new_purchases.groupBy("client_id").agg(
        F.collect_set("issue_date").alias("dates")
    )
    history = join_lookup(existing, new_dates, ["client_id"], "inner")
    on_affected_date = F.expr("array_contains(dates, issue_date)")
    purchase = F.struct("offer_id", "product_id")
    boundary_purchases = (
        history.filter(~on_affected_date)
        .groupBy("client_id", "issue_date")
        .agg(F.array_distinct(F.array(F.min(purchase), F.max(purchase))).alias("ends"))
        .select("client_id", "issue_date", F.inline("ends"))
    )
    return (
        history.filter(on_affected_date).drop("dates").unionByName(boundary_purchases)
    )


def _compute_transition_deltas(
    existing: DataFrame, new_purchases: DataFrame
) -> DataFrame:
    """Return ``n_pairs`` deltas: +1 per transition after adding the new purchases, -1 per transition before.

    Keeping only the first and last purchase of unaffected dates creates spurious transitions, but they appear
    with both signs and cancel out.
    """
    before_and_after = _get_adjacent_purchases(existing, new_purchases).withColumn(
        "n_pairs", F.expr("explode(array(-1L, 1L))")
    )
    histories = checkpoint(
        before_and_after.unionByName(new_purchases.withColumn("n_pairs", F.lit(1)))
    )
    transitions = over_ordered(
        histories,
        ["client_id", "n_pairs"],
        PURCHASE_ORDER,
        from_product_id=Lag("product_id"),
    )
    return transitions.dropna().selectExpr(
        "from_product_id", "product_id AS to_product_id", "n_pairs"
    )


def keep_transition_counts(
    parties: DataFrame, offers: DataFrame, roles: DataFrame, store: Store
) -> DataStreamWriter:
    """Incrementally update the product transition counts and probabilities in ``TRANSITION_COUNTS_TABLE``.

    A late-arriving purchase retracts the transition it splits and adds two new ones. The counts store the ID of the
    batch that wrote them, so a batch replayed after a restart is applied only once.
    """
    if store.latest(TRANSITION_COUNTS_TABLE) is None:
        schema = "from_product_id BIGINT, to_product_id BIGINT, n_pairs BIGINT, prob DOUBLE, batch_id BIGINT"
        store.write_table(TRANSITION_COUNTS_TABLE, local_table(store.spark, [], schema))
    ledger = PurchaseLedger(
        store, TRANSITION_COUNTS_TABLE, offers, ("client_id", "offer_id")
    )

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        counts = store.read_table(TRANSITION_COUNTS_TABLE)
        if _has_batch(counts, batch_id):
            return
        updated_counts = (
            counts.select(*_TRANSITION_KEY, "n_pairs")
            .unionByName(_compute_transition_deltas(*ledger.admit(batch, batch_id)))
            .groupBy(*_TRANSITION_KEY)
            .agg(F.expr("sum(n_pairs) AS n_pairs"))
            .filter("n_pairs > 0")
            .withColumn(
                "prob",
                F.expr("n_pairs / sum(n_pairs) OVER (PARTITION BY from_product_id)"),
            )
        )
        store.write_table(
            TRANSITION_COUNTS_TABLE, _with_batch_id(updated_counts, batch_id)
        )

    return create_batch_writer(
        filter_policyholders(parties, roles),
        store,
        TRANSITION_COUNTS_TABLE,
        process_batch,
    )

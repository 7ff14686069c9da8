"""Access to the insurer's tables and the derived views that most jobs use as input.

The purchase log and cleaned clients are expensive to compute, so :meth:`Book.prepared` persists them to an output
directory. If the session config ``spark.nextcover.preparedDir`` points to that directory, jobs read them from there
instead of recomputing them, as long as the content of the source files is unchanged.
"""

from collections.abc import Callable
from datetime import date
from functools import cache
from typing import NamedTuple, Self

from pyspark.sql import DataFrame, SparkSession

from nextcover.operators.clients import impute_clients, reconcile_clients
from nextcover.operators.purchases import YES_NO_FLAGS, portfolios, build_purchase_log
from nextcover.runtime import materialize, releasing_scratch, run_concurrently
from nextcover.settings import AS_OF
from nextcover.sources.listing import compute_content_version
from nextcover.sources.schemas import RAW_TABLES
from nextcover.sources.store import Store

PREPARED_DIR_CONF = "spark.nextcover.preparedDir"
PURCHASES = "tables/purchases"
CLIENTS = "tables/clients"

# The purchase details required by the jobs. Excludes PII: names, national ids, addresses and contact details.
STORED_DETAIL_COLUMNS = (
    "total_premium",
    "final_premium",
    "sum_insured",
    "valid_from",
    "valid_to",
    "broker_id",
    "branch_id",
    "role_id",
    *YES_NO_FLAGS,
)

_MANIFEST_PATH = "tables/prepared_from"
_SOURCE_TABLES = ("offers", "offer_parties", "party_roles", "client_master")


class PreparationManifest(NamedTuple):
    """Paths of the persisted purchases and clients, with the input version and as-of date used to build them."""

    purchases: str
    clients: str
    input_version: str
    as_of: str


def input_version(spark: SparkSession, data_dir: str) -> str:
    """Return a content fingerprint of the source files for the purchases and clients views."""
    return compute_content_version(
        spark, *(f"{data_dir}/{name}.parquet" for name in _SOURCE_TABLES)
    )


def _read_manifest(store: Store) -> PreparationManifest | None:
    return (
        PreparationManifest(**store.read_document(_MANIFEST_PATH))
        if store.latest(_MANIFEST_PATH)
        else None
    )


def _make_table_reader(
    spark: SparkSession, data_dir: str
) -> Callable[[str], DataFrame]:
    return lambda name: spark.read.parquet(f"{data_dir}/{name}.parquet")


class Book:
    """An insurer's book of business. ``read_table`` loads a table by name, so ``Book(spark.table)`` uses a catalog."""

    def __init__(
        self,
        read_table: Callable[[str], DataFrame],
        manifest: PreparationManifest | None = None,
    ):
        self._read = cache(read_table)
        self._preparation = manifest

    @classmethod
    def open(
        cls, spark: SparkSession, data_dir: str, prepared_dir: str | None = None
    ) -> Self:
        """Open the tables at ``<data_dir>/<name>.parquet``, reusing any up-to-date views in ``prepared_dir``."""
        store_dir = prepared_dir or spark.conf.get(PREPARED_DIR_CONF, None)
        manifest = _read_manifest(Store(spark, store_dir)) if store_dir else None
        is_current = manifest and manifest.input_version == input_version(
            spark, data_dir
        )
        return cls(
            _make_table_reader(spark, data_dir), manifest if is_current else None
        )

    @classmethod
    def prepared(cls, store: Store, data_dir: str, as_of: date = AS_OF) -> Self:
        """Return a book backed by persisted purchases and clients, writing them first if missing or stale."""
        manifest = _read_manifest(store)
        version = input_version(store.spark, data_dir)
        book = cls(
            _make_table_reader(store.spark, data_dir),
            manifest if manifest and manifest.input_version == version else None,
        )
        if not book._has_clients(as_of):
            with releasing_scratch():
                run_concurrently(
                    store.spark,
                    lambda: store.write_table(
                        PURCHASES, book.purchase_plan(*STORED_DETAIL_COLUMNS)
                    ),
                    lambda: store.write_table(CLIENTS, book.clients(as_of)),
                )
            book._preparation = PreparationManifest(
                store.current(PURCHASES), store.current(CLIENTS), version, str(as_of)
            )
            store.write_document(_MANIFEST_PATH, book._preparation._asdict())
        return book

    @property
    def prepared_version(self) -> str | None:
        """The :func:`input_version` that the persisted views were validated against, or None if there are none."""
        return self._preparation and self._preparation.input_version

    def __getitem__(self, name: str) -> DataFrame:
        return self._read(name)

    def raw_tables(self) -> dict[str, DataFrame]:
        """Return the five raw source tables, keyed by name."""
        return {name: self[name] for name in RAW_TABLES}

    def purchase_plan(self, *detail_columns: str) -> DataFrame:
        """Return the unmaterialized purchase log with the given offer columns, for jobs that read it only once."""
        if self._has_purchases(detail_columns):
            stored_purchases = SparkSession.active().read.parquet(
                self._preparation.purchases
            )
            return stored_purchases.select(
                *stored_purchases.drop(*STORED_DETAIL_COLUMNS).columns, *detail_columns
            )
        return build_purchase_log(
            self["offers"], self["offer_parties"], self["party_roles"], detail_columns
        )

    def purchases(self, *detail_columns: str) -> DataFrame:
        """Return the materialized purchase log with the given offer columns."""
        plan = self.purchase_plan(*detail_columns)
        return plan if self._has_purchases(detail_columns) else materialize(plan)

    def portfolios(self) -> DataFrame:
        """Return the materialized portfolios, one row per buyer."""
        return materialize(portfolios(self.purchase_plan()))

    def clients(self, as_of: date = AS_OF) -> DataFrame:
        """Return the reconciled, cleaned and imputed attributes of each master client who appears on an offer."""
        if self._has_clients(as_of):
            return SparkSession.active().read.parquet(self._preparation.clients)
        reconciled = reconcile_clients(
            self["client_master"], self["offer_parties"], as_of
        )
        return impute_clients(
            materialize(reconciled.drop("has_phone", "has_mail")), as_of
        )

    def purchases_and_clients(
        self, *detail_columns: str, as_of: date = AS_OF
    ) -> list[DataFrame]:
        """Return :meth:`purchases` and :meth:`clients`, materializing them concurrently unless already persisted."""
        if self._has_clients(as_of):
            return [self.purchases(*detail_columns), self.clients(as_of)]
        return run_concurrently(
            SparkSession.active(),
            lambda: self.purchases(*detail_columns),
            lambda: materialize(self.clients(as_of)),
        )

    def scores(self, *columns: str) -> DataFrame:
        """Return deduplicated evaluation log rows with ``query_id``, ``candidate_id`` and the given columns.

        ``columns`` may include the derived column ``same_as_current``.
        """
        evaluation_log = self["ranker_scores"].selectExpr(
            "*", "candidate_id = current_product_id AS same_as_current"
        )
        return evaluation_log.select("query_id", "candidate_id", *columns).distinct()

    def _has_purchases(self, detail_columns: tuple[str, ...]) -> bool:
        return self._preparation is not None and set(detail_columns) <= set(
            STORED_DETAIL_COLUMNS
        )

    def _has_clients(self, as_of: date) -> bool:
        return self._preparation is not None and self._preparation.as_of == str(as_of)

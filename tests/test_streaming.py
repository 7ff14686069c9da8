"""The streams give the batch answer whatever arrives late or twice, and wherever they stop."""

from contextlib import contextmanager
from itertools import count
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrameReader
from pyspark.sql.types import StructType

from nextcover.plans.streams import jobs
from nextcover.sources.keyed_table import KEYS_PER_PARTITION_CONF
from nextcover.sources.store import Store
from nextcover.streaming import offers, purchases
from nextcover.streaming.files import run_available_now, read_parquet_stream
from tests.books import day
from tests.comparing import assert_same_rows, run_sql_statement, collect_tuples


@pytest.fixture
def deliver(spark, table, store, tmp_path):
    """Land some rows, then start the stream anew on the same store and let it catch up."""

    def run(keep_current, rows, columns):
        landing = str(tmp_path / "landing")
        table(rows, columns).coalesce(1).write.mode("append").parquet(landing)
        run_available_now(
            keep_current(
                read_parquet_stream(spark, landing, StructType.fromDDL(columns), 1),
                store,
            )
        )

    return run


@pytest.fixture
def deliver_holders(table, deliver):
    """Deliver (client, offer) pairs as policyholder rows of five known offers."""
    known = [
        (1, 10, day(0)),
        (2, 20, day(9)),
        (3, 30, day(9)),
        (4, 10, day(1)),
        (7, 100, day(2)),
    ]
    issued = table(
        known, "offer_id BIGINT, product_id BIGINT, issue_date DATE"
    ).selectExpr("*", "offer_id policy_id")
    roles = table([(1, "Policyholder")], "role_id BIGINT, description STRING")

    def run(keep_current, *holders):
        rows = [(*holder, 1) for holder in holders]
        columns = "client_id BIGINT, offer_id BIGINT, role_id BIGINT"
        deliver(
            lambda parties, store: keep_current(parties, issued, roles, store),
            rows,
            columns,
        )

    return run


def test_a_late_purchase_splits_the_pair_that_it_falls_into(deliver_holders, store):
    def counts():
        return sorted(
            collect_tuples(
                store.read_table(purchases.TRANSITION_COUNTS_TABLE).drop("batch_id")
            )
        )

    deliver_holders(purchases.keep_transition_counts, (1, 1), (1, 3))
    assert counts() == [(10, 30, 1, 1.0)]
    deliver_holders(purchases.keep_transition_counts, (1, 2), (1, 2), (1, 3), (1, 99))
    assert counts() == [(10, 20, 1, 1.0), (20, 30, 1, 1.0)]


def test_client_state_follows_purchase_order_and_not_arrival(deliver_holders, store):
    deliver_holders(purchases.keep_client_states, (1, 3), (2, 4))
    deliver_holders(purchases.keep_client_states, (1, 3), (1, 7))
    assert sorted(
        collect_tuples(purchases.client_states(store).read().drop("batch_id"))
    ) == [
        (1, 2, day(2), 3, day(9), 30, [30, 100]),
        (2, 1, day(1), 4, day(1), 10, [10]),
    ]


@pytest.mark.parametrize(
    "keep_current", [purchases.keep_client_states, purchases.keep_transition_counts]
)
def test_a_small_batch_reads_and_writes_only_its_own_parts(
    spark, deliver_holders, store, monkeypatch, keep_current
):
    read, folders = DataFrameReader.parquet, []
    spark.conf.set(KEYS_PER_PARTITION_CONF, "2")
    try:
        deliver_holders(keep_current, (1, 1), (2, 2), (4, 4), (7, 7))
        before = set(Path(store.root).rglob("part=*"))
        monkeypatch.setattr(
            DataFrameReader,
            "parquet",
            lambda reader, *paths: folders.extend(paths) or read(reader, *paths),
        )
        deliver_holders(keep_current, (2, 3))
    finally:
        spark.conf.unset(KEYS_PER_PARTITION_CONF)
    assert {folder.name for folder in before} == {
        "part=0",
        "part=1",
        "part=2",
        "part=3",
    }
    assert {Path(folder).name for folder in folders if "part=" in folder} == {"part=1"}
    assert {
        folder.name for folder in set(Path(store.root).rglob("part=*")) - before
    } == {"part=1"}


def test_the_highest_line_wins_and_bad_lines_are_set_aside_once(deliver, table, store):
    layout = "offer_id BIGINT, policy_id BIGINT, product_id BIGINT, issue_date DATE, valid_to DATE"
    start = table(
        [(n, 5, 7, day(0), day(365), 1.0, 2.0) for n in (1, 2)],
        f"{layout}, total_premium DOUBLE, sum_insured DOUBLE",
    )
    columns = "line_id BIGINT, file_name STRING, line STRING"
    bad = (30, "b.csv", "2,x,,,,,,,,")

    def keep_current(lines, target):
        return offers.build_offer_upsert_writer(lines, start, target)

    deliver(keep_current, [(20, "b.csv", "1,,8,,,,,,,"), bad], columns)
    deliver(
        keep_current,
        [(10, "a.csv", "1,6,9,,,,,,,"), (11, "a.csv", "3,6,9,,,,,,,"), bad],
        columns,
    )
    current = (
        offers.current_offers(store)
        .read()
        .select("offer_id", "policy_id", "product_id", "source_line_id")
    )
    assert sorted(collect_tuples(current)) == [
        (1, None, 8, 20),
        (2, 5, 7, None),
        (3, 6, 9, 11),
    ]
    assert collect_tuples(offers.get_rejected_lines_table(store).read()) == [
        (*bad, "policy_id")
    ]


@pytest.mark.parametrize(
    ("job", "written"),
    [
        (jobs.stream_offer_upserts, "current_offers"),
        (jobs.stream_monthly_volume, offers.MONTHLY_VOLUME_TABLE),
        (jobs.stream_client_state, "client_states"),
        (jobs.stream_transitions, "ledgers/transition_counts"),
        (jobs.stream_transitions, purchases.TRANSITION_COUNTS_TABLE),
    ],
)
def test_a_batch_that_stopped_after_writing_is_not_counted_twice(
    spark, small_tables, store, monkeypatch, job, written
):
    new_version, writes = Store.new_version, count(1)

    @contextmanager
    def write_then_stop(self, name):
        with new_version(self, name) as folder:
            yield folder
        if name == written and next(writes) == 2:
            raise InterruptedError

    monkeypatch.setattr(Store, "new_version", write_then_stop)
    with pytest.raises(StreamingQueryException, match="InterruptedError"):
        job(spark, small_tables, store.root)
    assert_same_rows(
        job(spark, small_tables, store.root),
        run_sql_statement(job.__name__, small_tables),
    )

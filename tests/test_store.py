"""Test that stored outputs are overwritten atomically and that an interrupted write keeps the previous version."""

from datetime import date
from pathlib import Path
from types import SimpleNamespace

import pytest

from nextcover.runtime import (
    parallel_map,
    materialize,
    releasing_scratch,
    get_shared_dir,
)
from nextcover.sources.keyed_table import KeyedTable
from nextcover.sources.store import Store
from tests.comparing import collect_column, collect_tuples


def test_table_overwrite_is_atomic(spark, store):
    store.write_table("numbers", spark.range(3))
    with pytest.raises(InterruptedError), store.new_version("numbers") as version_dir:
        spark.range(100).write.parquet(version_dir)
        raise InterruptedError
    assert store.read_table("numbers").count() == 3
    store.write_table("numbers", store.read_table("numbers").filter("id > 0"))
    assert store.read_table("numbers").count() == 2


def test_reading_missing_table_raises(store):
    with pytest.raises(FileNotFoundError):
        store.read_table("absent")


def test_append_log_records_each_run_with_its_parameters(spark, store):
    store.append_log("log", spark.range(2), depth=3)
    store.append_log("log", spark.range(1), cutoff=date(2025, 7, 1))
    runs_df = (
        store.read_log("log").groupBy("run_id", "parameters").count().drop("run_id")
    )
    assert sorted(collect_tuples(runs_df)) == [
        ('{"cutoff": "2025-07-01"}', 1),
        ('{"depth": 3}', 2),
    ]


def test_documents_and_csv_exports_round_trip(spark, store):
    store.write_document("settings", {"names": ["Ž"], "rate": 0.1})
    assert store.read_document("settings") == {"names": ["Ž"], "rate": 0.1}
    store.export_csv("export", spark.range(2).coalesce(1))
    assert [
        path.read_text() for path in Path(store.current("export")).glob("*.csv")
    ] == ["id\n0\n1\n"]


@pytest.mark.parametrize("max_change_sets", [1, 2, 16])
def test_upsert_keeps_latest_row_per_key(table, store, max_change_sets):
    def make_df(*rows):
        return table(rows, "id INT, text STRING")

    keyed_table = KeyedTable(store, "texts", ["id"], max_change_sets)
    keyed_table.create_if_absent(make_df((1, "start"), (2, "start"), (3, "start")))
    for changes_df in (
        make_df((2, "first"), (4, "first")),
        make_df(),
        make_df((2, None), (3, "second")),
        make_df((3, "second")),
        make_df((5, "third")),
    ):
        keyed_table.upsert(changes_df)
    keyed_table.create_if_absent(make_df((9, "ignored")))
    assert sorted(collect_tuples(keyed_table.read())) == [
        (1, "start"),
        (2, None),
        (3, "second"),
        (4, "first"),
        (5, "third"),
    ]


def test_compaction_rewrites_only_partitions_at_change_set_limit(spark, table, store):
    keyed_table = KeyedTable(store, "counts", ["id"], max_change_sets=2)
    distant_id = 5_000_000
    keyed_table.create_if_absent(
        table([(1, 0), (2, 0), (distant_id, 0), (-distant_id, 0)], "id INT, n INT")
    )
    for n in (1, 2):
        keyed_table.upsert(table([(1, n)], "id INT, n INT"))
    assert sorted(
        collect_tuples(spark.read.parquet(store.current("counts")).drop("part"))
    ) == [(1, 2), (2, 0)]
    assert collect_tuples(
        keyed_table.read(near=table([(distant_id + 1,)], "id INT"))
    ) == [(distant_id, 0)]
    assert sorted(collect_tuples(keyed_table.read())) == [
        (-distant_id, 0),
        (1, 2),
        (2, 0),
        (distant_id, 0),
    ]


def test_scratch_tables_are_deleted_on_context_exit_across_threads(spark):
    def exists(df):
        return Path(df.inputFiles()[0].removeprefix("file://")).exists()

    outer_df = materialize(spark.range(1))
    with releasing_scratch():
        inner_dfs = [
            materialize(outer_df),
            *parallel_map(spark, materialize, [outer_df]),
        ]
        assert all(map(exists, inner_dfs))
    assert exists(outer_df) and not any(map(exists, inner_dfs))


def test_intermediate_and_default_outputs_use_shared_dir(spark):
    materialized_df = materialize(spark.range(3))
    assert sorted(collect_column(materialized_df, "id")) == [0, 1, 2]
    assert all(
        get_shared_dir(spark).removeprefix("file:") in path
        for path in materialized_df.inputFiles()
    )
    assert Store(spark).root.startswith(get_shared_dir(spark))


def test_shared_dir_must_be_configured_on_a_cluster():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_dir(cluster_session)

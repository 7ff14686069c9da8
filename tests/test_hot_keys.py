"""Tests that windows, joins and percentiles stay correct when a skewed key is split across partitions."""

import random
from collections import Counter
from itertools import groupby

import numpy as np
import pytest
from pyspark.sql import functions as F

from nextcover.operators import skew
from nextcover.operators.distributions import (
    describe_columns,
    compute_histogram,
    compute_percentiles,
)
from nextcover.operators.ordered import (
    CountBefore,
    FirstValue,
    Lead,
    GroupSize,
    Lag,
    CollectSetBefore,
    SumBefore,
    over_ordered,
)
from nextcover.plans.features.jobs import sequence_features
from tests.comparing import assert_same_rows, collect_tuples


def test_window_functions_match_python_reference(table, as_if_huge):
    rng = random.Random(1)
    # The 21-row group is split into ranges shorter than the largest lag offset.
    group_sizes = {"hot": 90, "warm": 21, None: 30, "cold": 3, "single": 1}
    rows = [
        (key, position, rng.choice([None, 1, 2, 30]))
        for key, size in group_sizes.items()
        for position in range(size)
    ]
    result_df = over_ordered(
        table(rng.sample(rows, len(rows)), "key STRING, place INT, value INT"),
        ["key"],
        ["place"],
        n=CountBefore(),
        total=SumBefore("value"),
        size=GroupSize(),
        first=FirstValue("value"),
        seen=CollectSetBefore("value"),
        back=Lag("value"),
        far_back=Lag("value", 25),
        ahead=Lead("value", 2),
    )

    expected = []
    for key, group in groupby(rows, lambda row: row[0]):
        values = [value for _, _, value in group]
        value_at = dict(enumerate(values)).get
        for position, value in enumerate(values):
            preceding = [
                previous for previous in values[:position] if previous is not None
            ]
            group_stats = (len(values), values[0])
            shifted = (
                value_at(position - 1),
                value_at(position - 25),
                value_at(position + 2),
            )
            expected.append(
                (
                    key,
                    position,
                    value,
                    position,
                    sum(preceding),
                    *group_stats,
                    sorted(set(preceding)),
                    *shifted,
                )
            )
    assert sorted(collect_tuples(result_df), key=str) == sorted(expected, key=str)


def test_global_row_numbering_supports_descending_order(spark, as_if_huge):
    numbered_df = over_ordered(
        spark.range(200), [], [F.desc("id")], ahead=CountBefore()
    )
    assert sorted(collect_tuples(numbered_df)) == [
        (row_id, 199 - row_id) for row_id in range(200)
    ]


def test_hot_key_is_spread_across_partitions(spark, as_if_huge):
    skewed_df = spark.range(4000).selectExpr("0 AS key", "id")
    lookup_df = spark.range(1).selectExpr("0 AS key", "'fleet' AS kind")
    for result_df in (
        over_ordered(skewed_df, ["key"], ["id"], n=CountBefore()),
        skew.salted_join(skewed_df, lookup_df, ["key"]),
    ):
        partition_sizes = Counter(
            partition_id
            for (partition_id,) in collect_tuples(
                result_df.select(F.spark_partition_id())
            )
        )
        assert partition_sizes.total() == 4000
        assert max(partition_sizes.values()) < 1400


def test_result_survives_loss_of_shuffle_output_and_cached_blocks(
    spark, awkward_book, as_if_huge
):
    result_df = sequence_features(spark, awkward_book)
    expected = result_df.toArrow()
    spark_env = spark.sparkContext._jvm.org.apache.spark.SparkEnv.get()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    for rdd_id in spark.sparkContext._jsc.getPersistentRDDs().keySet():
        spark_env.blockManager().removeRdd(rdd_id)
    assert_same_rows(result_df, expected)


@pytest.mark.parametrize("how", ["inner", "left"])
def test_salted_join_matches_regular_join(table, as_if_huge, how):
    keys = [1] * 100 + [2] * 50 + [None] * 40 + [3, 4]
    skewed_df = table(
        list(zip(keys, range(len(keys)), strict=True)), "key INT, number INT"
    )
    lookup_df = table(
        [(1, "a"), (1, "b"), (3, "c"), (None, "d"), (9, "e")], "key INT, detail STRING"
    )
    assert_same_rows(
        skew.salted_join(skewed_df, lookup_df, ["key"], how),
        skewed_df.join(lookup_df, "key", how),
    )


def test_lookup_table_is_broadcast_only_within_row_threshold(spark, capsys, as_if_huge):
    df = spark.range(10)
    lookup = skew.LookupTable(spark.range(5).withColumn("detail", F.lit("x")))
    for threshold, is_broadcast in ((5, True), (4, False)):
        spark.conf.set(skew.BROADCAST_ROWS_CONF, threshold)
        lookup.attach(df, ["id"]).explain()
        assert ("BroadcastHashJoin" in capsys.readouterr().out) == is_broadcast


def test_collect_bounded_raises_above_row_limit(spark):
    assert len(skew.collect_bounded(spark.range(3), 3, "rows")) == 3
    with pytest.raises(ValueError, match="at most 2 rows"):
        skew.collect_bounded(spark.range(3), 2, "rows")


def test_percentiles_match_numpy(table, as_if_huge):
    rng = random.Random(2)
    groups = {
        "spread": [rng.gauss(0, 1e6) for _ in range(301)],
        "one_hot_value": [5.0] * 100 + [float(i) for i in range(50)],
        "single": [-3.5],
        "pair": [1.0, 2.0],
    }
    rows = [
        (name, value) for name, values in groups.items() for value in [*values, None]
    ] + [("only_nulls", None)]
    percentiles = {
        f"p{percentile}": percentile for percentile in (0, 1, 25, 50, 99, 100)
    }
    actual = {
        name: values
        for name, *values in collect_tuples(
            compute_percentiles(
                table(rows, "name STRING, x DOUBLE"), ["name"], "x", percentiles
            )
        )
    }
    assert actual == {
        name: pytest.approx(list(np.percentile(values, list(percentiles.values()))))
        for name, values in groups.items()
    }


def test_percentile_is_exact_when_no_interpolation_is_needed(table):
    df = table([("a", 0.1 * i) for i in range(11)], "name STRING, x DOUBLE")
    assert collect_tuples(
        compute_percentiles(df, ["name"], "x", {"p30": 30, "p70": 70})
    ) == [("a", 0.1 * 3, 0.1 * 7)]


def test_describe_keeps_null_groups_and_all_null_columns(table):
    df = table(
        [(None, 2.0, None), (None, 2.0, None), (1, 0.0, None)],
        "label INT, x DOUBLE, y DOUBLE",
    )
    stats = {
        (row.label, row.feature): row
        for row in describe_columns(df, ["x", "y"], ["label"]).collect()
    }
    assert (stats[None, "x"].median, stats[None, "x"].stddev) == (2.0, 0.0)
    assert (stats[1, "x"].variance, stats[1, "x"].nonzero_share) == (None, 0.0)
    assert set(stats[1, "y"][2:]) == {0, None}


def test_histogram_of_constant_column_has_unit_range(table):
    histogram_df = compute_histogram(
        table([(3.0,), (3.0,), (None,)], "x DOUBLE"), ["x"], bins=4
    ).orderBy("bin")
    assert collect_tuples(
        histogram_df.select("range_start", "width", "n_values", "density")
    ) == [(2.5, 0.25, n_values, 2.0 * n_values) for n_values in (0, 0, 2, 0)]

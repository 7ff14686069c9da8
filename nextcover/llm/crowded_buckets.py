"""Rebucket skewed MinHash buckets, such as those caused by near duplicates or lines generated from one template.

Such lines collide in most bands. Merging them into one bucket lists each line once and compares each pair once.

Skewed buckets can also be split by prefix filtering. With each line's shingles sorted by ascending frequency, the
first shingle shared by two similar lines falls in the first fifth of the larger set and in the first ninth of the
smaller one, its *indexing prefix* (at a threshold of 0.8; Xiao et al., "Efficient similarity joins for near duplicate
detection", 2008). Creating one bucket per prefix shingle therefore loses no pairs. A template's own shingles are the
most frequent, so they generate no candidate pairs.

*Members* are rows of ``bucket``, ``line``, ``component``, ``bytes`` and ``is_early``, which marks the indexing prefix.
Two members of a bucket must be compared if their components differ and at least one has ``is_early`` set. In LSH band
buckets, it is set for every member.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nextcover.llm.components import connected_components
from nextcover.llm.frames import Stage
from nextcover.llm.minhash import MinHashLSH
from nextcover.operators.skew import LookupTable, disable_broadcast

SKEW_COMPONENT_THRESHOLD = 64
"""A bucket is considered skewed if it has more lines, and so potentially more components, than this."""

# The unit of cost is one comparison of two lines within a tile.
_SHUFFLE_COST = 100
_REBUCKET_COST = 32

_BLOCK_BYTES = 1 << 20
_REBUCKETED_SCHEMA = (
    "family long, bucket long, is_early boolean, line long, component long, bytes int"
)
_EPSILON = 1e-6


def compute_bucket_loads(members: DataFrame) -> DataFrame:
    """Compute ``lines``, ``all_bytes``, ``probe_bytes`` and ``cost`` for each ``bucket`` that has candidate pairs.

    The *probes* are a subset of lines that covers all those pairs: the ``is_early`` lines if ``probes_are_early``,
    otherwise the lines outside the ``largest`` component.
    """
    by_component = members.groupBy("bucket", "component").agg(
        F.expr("count(*) AS lines"),
        F.expr("sum(bytes) AS bytes"),
        F.expr("sum(if(is_early, bytes, 0)) AS early"),
    )
    loads = by_component.groupBy("bucket").agg(
        F.expr("sum(lines) AS lines"),
        F.expr("max_by(component, bytes) AS largest"),
        F.expr("sum(early) < sum(bytes) - max(bytes) AS probes_are_early"),
        F.expr("least(sum(early), sum(bytes) - max(bytes)) AS probe_bytes"),
        F.expr("sum(bytes) AS all_bytes"),
    )
    cost = F.expr(f"lines * ({_SHUFFLE_COST} + lines * (probe_bytes / all_bytes))")
    return loads.filter("probe_bytes > 0").withColumn("cost", cost)


def split_skewed_buckets(
    members: DataFrame,
    contents: DataFrame,
    banding: MinHashLSH,
    stage: Stage,
    skew_threshold: int = SKEW_COMPONENT_THRESHOLD,
) -> tuple[DataFrame, DataFrame]:
    """Rebucket skewed buckets without losing any similar pairs.

    Returns the members and the loads (see :func:`compute_bucket_loads`) of the buckets to search.

    Skewed buckets that share a component form a *family*. Each family uses the cheapest of four strategies: its
    original band buckets, one bucket per component that is the largest in some skewed bucket, a single bucket for the
    whole family, or one bucket per rare shingle. Rebucketing by shingle is itself expensive, so it is only tried when
    the other strategies cost more than ``_REBUCKET_COST * skew_threshold`` per line.
    """
    loads = stage(compute_bucket_loads(members))
    is_skewed = F.col("lines") > skew_threshold
    if loads.filter(is_skewed).isEmpty():
        return members, loads
    skewed_loads = loads.filter(is_skewed)
    line_cols = ("line", "component", "bytes")
    skewed_members = LookupTable(skewed_loads.select("bucket", "largest")).attach(
        members, ["bucket"], "inner"
    )
    minority_lines = stage(
        skewed_members.filter("component != largest")
        .select("largest", *line_cols)
        .distinct()
    )
    family_labels = connected_components(
        minority_lines.select("largest", "component"), stage
    )
    families = LookupTable(family_labels.toDF("component", "family"))
    largest_components = skewed_loads.selectExpr("largest AS component", "largest")
    lines = stage(
        families.attach(members.select(*line_cols).distinct(), ["component"], "inner")
    )
    lines_by_largest = LookupTable(largest_components.distinct()).attach(
        lines, ["component"], "inner"
    )
    lines_by_largest = lines_by_largest.unionByName(
        families.attach(minority_lines, ["component"], "inner")
    )
    rebucketed = _rebucket_by_column(lines, "family", "whole").union(
        _rebucket_by_column(lines_by_largest, "largest", "around")
    )

    band_loads = families.attach(
        skewed_loads.withColumn("component", F.col("largest")), ["component"], "inner"
    )
    strategy_loads = stage(
        band_loads.drop("component")
        .withColumn("way", F.lit("bands"))
        .unionByName(_compute_loads_by_strategy(rebucketed))
    )
    cheapest = stage(_select_cheapest_strategy(strategy_loads))
    expensive_families = LookupTable(
        cheapest.filter(
            F.col("cost") > F.col("lines") * _REBUCKET_COST * skew_threshold
        ).select("family")
    )
    if expensive_families.n_rows:
        shingle_members = _rebucket_by_rare_shingles(
            stage(expensive_families.attach(lines, ["family"], "inner")),
            contents,
            banding,
            stage,
        )
        shingle_members = stage(shingle_members).withColumn("way", F.lit("shingles"))
        rebucketed = rebucketed.unionByName(shingle_members)
        strategy_loads = stage(
            strategy_loads.unionByName(_compute_loads_by_strategy(shingle_members))
        )
        cheapest = stage(_select_cheapest_strategy(strategy_loads))
    selected_loads = (
        LookupTable(cheapest.select("family", "way"))
        .attach(strategy_loads, ["family", "way"], "inner")
        .select(loads.columns)
    )
    return members.unionByName(rebucketed.drop("family", "way")), stage(
        loads.filter(~is_skewed).union(selected_loads)
    )


def _rebucket_by_column(lines: DataFrame, by: str, strategy: str) -> DataFrame:
    """Return members with one bucket per value of column ``by``, tagged with ``family`` and strategy (``way``)."""
    bucket_exprs = (
        f"xxhash64('{strategy}', {by}) AS bucket",
        f"'{strategy}' AS way",
        "true AS is_early",
    )
    return lines.selectExpr("family", "line", "component", "bytes", *bucket_exprs)


def _compute_loads_by_strategy(members: DataFrame) -> DataFrame:
    """Apply :func:`compute_bucket_loads` per ``family`` and strategy (``way``), keeping both columns."""
    loads = compute_bucket_loads(
        members.withColumn("bucket", F.struct("family", "way", "bucket"))
    )
    return loads.select("bucket.*", *loads.drop("bucket").columns)


def _select_cheapest_strategy(strategy_loads: DataFrame) -> DataFrame:
    """Return each ``family`` with its count of distinct ``lines``, its cheapest strategy (``way``) and its ``cost``."""
    totals = strategy_loads.groupBy("family", "way").agg(
        F.expr("round(sum(cost)) AS cost"), F.expr("sum(lines) AS lines")
    )
    return totals.groupBy("family").agg(
        F.expr("max(lines) FILTER (WHERE way = 'whole') AS lines"),
        F.expr("min_by(way, struct(cost, way)) AS way"),
        F.expr("min(cost) AS cost"),
    )


def _rebucket_by_rare_shingles(
    lines: DataFrame, contents: DataFrame, banding: MinHashLSH, stage: Stage
) -> DataFrame:
    """Return members with one bucket per rare shingle, tagged with their ``family``.

    Each family is split into blocks. Shingle counts are pre-aggregated per block and the family totals are joined
    back, so a template's shingle is shuffled once per block instead of once per line.
    """
    block_counts = stage(
        lines.groupBy("family").agg(
            F.ceil(F.sum("bytes") / _BLOCK_BYTES).alias("blocks")
        )
    )
    with_contents = (
        LookupTable(block_counts)
        .attach(lines, ["family"])
        .join(disable_broadcast(contents), "line")
    )
    block_key = F.expr("xxhash64(family, pmod(xxhash64(line), blocks)) AS block")
    lines_agg = F.expr("collect_list(struct(line, component, bytes, content)) AS lines")
    blocks = stage(with_contents.groupBy("family", block_key).agg(lines_agg))
    partial_counts = stage(
        blocks.mapInArrow(
            partial(_count_shingles, banding=banding),
            "block long, bucket long, holders long",
        )
    )
    totals = stage(
        partial_counts.groupBy("bucket")
        .agg(F.sum("holders").alias("holders"))
        .filter("holders > 1")
    )
    shared_shingles = LookupTable(totals).attach(
        partial_counts.drop("holders"), ["bucket"], "inner"
    )
    shared_shingles = shared_shingles.groupBy("block").agg(
        F.expr("sort_array(collect_list(struct(bucket, holders))) AS shared")
    )
    return blocks.join(disable_broadcast(shared_shingles), "block").mapInArrow(
        partial(_emit_rare_shingles, banding=banding), _REBUCKETED_SCHEMA
    )


def _iter_block_shingles(
    batches: Iterator[pa.RecordBatch], banding: MinHashLSH
) -> Iterator[tuple[pa.Scalar, np.ndarray, np.ndarray]]:
    """Yield each block with the concatenated bucket ids of its lines' shingles and the shingle count per line."""
    for block in (block for batch in batches for block in batch.to_struct_array()):
        shingle_sets = [
            banding.shingles(line)
            for line in block["lines"].values.field("content").to_pylist()
        ]
        yield block, np.concatenate(shingle_sets).view(np.int64) ^ block[
            "family"
        ].as_py(), np.array(list(map(len, shingle_sets)))


def _count_shingles(
    batches: Iterator[pa.RecordBatch], banding: MinHashLSH
) -> Iterator[pa.RecordBatch]:
    for block, buckets, _ in _iter_block_shingles(batches, banding):
        buckets, counts = np.unique(buckets, return_counts=True)
        yield pa.record_batch(
            {
                "block": pa.repeat(block["block"], len(buckets)),
                "bucket": buckets,
                "holders": counts,
            }
        )


def _emit_rare_shingles(
    batches: Iterator[pa.RecordBatch], banding: MinHashLSH
) -> Iterator[pa.RecordBatch]:
    """Yield a member row for each of a line's rarest shingles, skipping shingles that are unique to that line."""
    for block, buckets, set_sizes in _iter_block_shingles(batches, banding):
        shared_buckets, totals = (
            column.to_numpy() for column in block["shared"].values.flatten()
        )
        lookup_idx, line_idx = np.searchsorted(shared_buckets, buckets).clip(
            max=len(shared_buckets) - 1
        ), np.arange(len(set_sizes)).repeat(set_sizes)
        frequencies = np.where(
            shared_buckets[lookup_idx] == buckets, totals[lookup_idx], 1
        )
        order = np.lexsort((buckets, frequencies, line_idx))
        # Upper bound on the fraction of a line's shingles shared with a line that it first collides with in this bucket.
        max_overlap = (
            np.cumsum(set_sizes)[line_idx] - np.arange(len(order)) + _EPSILON
        ) / set_sizes[line_idx]
        prefix_idx = np.flatnonzero(
            (max_overlap >= banding.threshold) & (frequencies[order] > 1)
        )
        bucket_cols = {
            "family": pa.repeat(block["family"], len(prefix_idx)),
            "bucket": buckets[order[prefix_idx]],
            "is_early": max_overlap[prefix_idx]
            >= 2 * banding.threshold / (1 + banding.threshold),
        }
        line_cols = {
            name: block["lines"].values.field(name).take(line_idx[prefix_idx])
            for name in ("line", "component", "bytes")
        }
        yield pa.record_batch(bucket_cols | line_cols)

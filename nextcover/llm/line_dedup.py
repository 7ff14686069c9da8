"""Remove exact and near-duplicate lines across a corpus, keeping the first occurrence.

Exact duplicates are collapsed first, then MinHash LSH assigns the distinct lines to buckets. An all-pairs comparison
within a bucket would be quadratic for a large cluster of near-duplicates. Each line is therefore first verified against
a single line, the bucket's leader, which connects such a cluster. After that, only pairs in different connected
components can affect the result. Skewed buckets are merged across bands or split by their lines' rarest shingles,
neither of which loses a similar pair, and all remaining pairs are verified tile by tile.
"""

from collections.abc import Iterable, Iterator
from functools import lru_cache, partial
from itertools import compress, groupby
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from nextcover.llm.components import connected_components
from nextcover.llm.crowded_buckets import SKEW_COMPONENT_THRESHOLD, split_skewed_buckets
from nextcover.llm.frames import (
    Stage,
    enrich_with_lookup,
    document_key,
    to_utf8_bytes,
    workspace,
)
from nextcover.llm.minhash import (
    ENTRIES_PER_SHARD,
    PACKED_ENTRIES_SCHEMA,
    MinHashLSH,
    pack_entries,
    find_shared_buckets,
)
from nextcover.llm.workers import iter_bounded_slices, make_batch_udf
from nextcover.operators.skew import LookupTable, disable_broadcast
from nextcover.runtime import materialize, distribute_package

TILE_BYTES = 256 << 10
"""Target size in bytes of one side of a tile, including 1 KiB of overhead per line."""

_OCCURRENCES_SCHEMA = (
    "doc struct<id: long, digest: long>, start int, length int, line long, proof long"
)
_DIGEST_COLUMNS = ("line", "proof")
_TILE_COLUMNS = ("bucket", "row", "column")


def remove_duplicate_lines(
    docs: DataFrame,
    banding: MinHashLSH = MinHashLSH(),
    id_col: str = "doc_id",
    text_col: str = "text",
    tile_bytes: int = TILE_BYTES,
    crowd: int = SKEW_COMPONENT_THRESHOLD,
) -> DataFrame:
    """Keep only the first line in each connected component of similar lines, and add ``n_removed_lines``.

    Lines are split on line feeds and compared without normalization; :class:`MinHashLSH` defines similarity, which is
    applied transitively. The first line is the earliest one in the document with the smallest id. Ties between
    different texts with the same id are broken by a hash of the text.

    Blank lines are never removed. No rows are dropped: a text with all its lines removed becomes empty, and a null
    text stays null.
    """
    key = document_key(id_col, text_col)
    removals = _find_removals(
        docs.select(key.alias("doc"), to_utf8_bytes(text_col).alias("text")),
        banding,
        tile_bytes,
        crowd,
    )

    def build_result(row: Column) -> Column:
        ranges = row["cuts"]
        text = F.col(text_col).cast("string")
        deduped = F.when(ranges.isNull(), text).otherwise(
            _remove_line_ranges(text.cast("binary"), ranges)
        )
        return F.struct(
            deduped.alias(text_col),
            F.coalesce(F.array_size(ranges), F.lit(0)).alias("n_removed_lines"),
        )

    return enrich_with_lookup(docs, key, removals, build_result)


def _remove_line_ranges(text: Column, ranges: Column) -> Column:
    """Remove the lines at the given sorted byte ``ranges``, which exclude line feeds, and rejoin the rest."""
    starts = F.array_prepend(
        F.transform(ranges, lambda span: span["start"] + span["length"] + 1), 0
    )
    stops = F.array_append(
        F.transform(ranges, lambda span: span["start"] - 1), F.length(text)
    )

    def extract_segment(start: Column, stop: Column) -> Column:
        return F.when(
            start <= stop, F.substring(text, start + 1, stop - start).cast("string")
        )

    return F.array_join(F.zip_with(starts, stops, extract_segment), "\n")


def _find_removals(
    texts: DataFrame, banding: MinHashLSH, tile_bytes: int, crowd: int
) -> DataFrame:
    """Return the byte ranges to remove (``cuts``) for each ``doc`` that has duplicate lines."""
    distribute_package()
    with workspace(texts.sparkSession) as stage:
        raw_occurrences = texts.mapInArrow(_emit_line_occurrences, _OCCURRENCES_SCHEMA)
        occurrences = stage(
            raw_occurrences.selectExpr(
                *_DIGEST_COLUMNS, "struct(doc, start, length) AS place"
            )
        )
        shards = max(1, ceil(occurrences.count() * banding.bands / ENTRIES_PER_SHARD))
        packed = texts.select("text").mapInArrow(
            partial(_emit_band_entries, banding=banding, shards=shards),
            PACKED_ENTRIES_SCHEMA,
        )
        members = stage(find_shared_buckets(packed, "leader", "is_pair"))

        # Most lines are neither repeated nor in a shared bucket, so filter them out early. AQE splits skewed keys.
        line_refs = occurrences.selectExpr("line", "false AS is_member").union(
            members.selectExpr("line", "true")
        )
        ref_counts = line_refs.groupBy("line").agg(
            F.count("*").alias("mentions"), F.bool_or("is_member").alias("is_member")
        )
        candidate_occurrences = stage(
            occurrences.join(
                disable_broadcast(
                    stage(ref_counts.filter("mentions > 1").drop("mentions"))
                ),
                "line",
            )
        )
        first_occurrences = stage(
            candidate_occurrences.groupBy(*_DIGEST_COLUMNS, "is_member").agg(
                F.min("place").alias("first")
            )
        )
        exact_duplicates = (
            candidate_occurrences.join(
                disable_broadcast(first_occurrences), list(_DIGEST_COLUMNS)
            )
            .filter("place != first")
            .select("place.*")
        )

        candidates = (
            first_occurrences.filter("is_member")
            .groupBy("line")
            .agg(F.min("first").alias("first"))
        )
        candidates = stage(_with_content(texts, candidates))
        components = _cluster_similar_lines(
            members, candidates.drop("first"), banding, tile_bytes, crowd, stage
        )
        clustered = candidates.select("line", "first").join(
            disable_broadcast(components), "line"
        )
        canonical_lines = stage(
            clustered.groupBy("component").agg(F.min("first").alias("winner"))
        )
        near_duplicates = (
            LookupTable(canonical_lines)
            .attach(clustered, ["component"])
            .filter("first != winner")
            .select("first.*")
        )

        ranges_agg = F.expr("sort_array(collect_set(struct(start, length))) AS cuts")
        return materialize(
            exact_duplicates.unionByName(near_duplicates).groupBy("doc").agg(ranges_agg)
        )


def _split_lines(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, list[bytes]]:
    """Split texts into non-blank lines and return their row indices, byte offsets within the text, and contents."""
    text_values = texts.to_pylist()
    lines = b"\n".join(text_values).split(b"\n")
    is_non_blank = [bool(line) and not line.isspace() for line in lines]
    text_starts = _start_offsets(text_values)
    line_starts = _start_offsets(lines)[is_non_blank]
    row_indices = np.searchsorted(text_starts, line_starts, "right") - 1
    return (
        row_indices,
        line_starts - text_starts[row_indices],
        list(compress(lines, is_non_blank)),
    )


def _start_offsets(parts: list[bytes]) -> np.ndarray:
    """Return the start offset of each part after joining the parts with line feeds."""
    strides = np.fromiter(map(len, parts), np.int64, len(parts)) + 1
    return np.cumsum(strides) - strides


def _hash_lines(lines: Iterable[bytes]) -> np.ndarray:
    """Return each line's 128-bit hash as two halves. Near-duplicate search uses only the first as the ``line`` id."""
    return (
        np.frombuffer(b"".join(map(xxh3_128_digest, lines)), np.int64).reshape(-1, 2).T
    )


def _emit_line_occurrences(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for docs, texts in (
        columns for batch in batches for columns in iter_bounded_slices(*batch.columns)
    ):
        row_indices, starts, lines = _split_lines(texts)
        if lines:
            ranges = np.array([starts, list(map(len, lines))], np.int32)
            yield pa.record_batch(
                [docs.take(row_indices), *ranges, *_hash_lines(lines)],
                ["doc", "start", "length", *_DIGEST_COLUMNS],
            )


def _emit_band_entries(
    batches: Iterator[pa.RecordBatch], banding: MinHashLSH, shards: int
) -> Iterator[pa.RecordBatch]:
    for (texts,) in (
        columns for batch in batches for columns in iter_bounded_slices(*batch.columns)
    ):
        if lines := dict.fromkeys(_split_lines(texts)[-1]):
            keys = banding.band_keys([line.decode(errors="replace") for line in lines])
            yield pack_entries(keys, _hash_lines(lines)[0], shards)


def _with_content(texts: DataFrame, lines: DataFrame) -> DataFrame:
    """Add the ``content`` of each ``line``, extracted from its ``first`` occurrence."""
    lines_by_doc = lines.groupBy(F.col("first.doc").alias("doc")).agg(
        F.expr("collect_list(struct(line, first)) AS wanted")
    )
    joined = texts.join(disable_broadcast(lines_by_doc), "doc").select(
        "doc", "text", F.inline("wanted")
    )
    extracted = joined.selectExpr(
        "doc",
        "line",
        "first",
        "substring(text, first.start + 1, first.length) AS content",
    )
    return extracted.distinct().drop("doc")


def _cluster_similar_lines(
    members: DataFrame,
    contents: DataFrame,
    banding: MinHashLSH,
    tile_bytes: int,
    crowd: int,
    stage: Stage,
) -> DataFrame:
    """Return the connected ``component`` of each ``line`` that is similar to another line in one of its buckets.

    Each row of ``members`` includes its leader. A skewed bucket spans several shards with one leader each, and those
    leaders are compared with the smallest of them. AQE splits the skewed join when a leader has many followers.
    """
    bucket_window = Window.partitionBy("bucket")
    followers = members.filter("line != leader")
    cross_shard_cols = {
        "leader": F.min("line").over(bucket_window),
        "n_leaders": F.count("*").over(bucket_window),
    }
    leaders = stage(
        members.filter("line = leader AND NOT is_pair")
        .withColumns(cross_shard_cols)
        .filter("n_leaders > 1")
    )
    # A single leader is compared with its entire bucket here. If there are several, each still has to be compared
    # with the lines in the other shards.
    followers = followers.unionByName(leaders.drop("n_leaders"))
    leader_pairs = (
        followers.filter("line != leader").select("line", "leader").distinct()
    )
    leader_pairs = leader_pairs.join(
        disable_broadcast(contents.toDF("leader", "led")), "leader"
    )
    pairs = leader_pairs.join(disable_broadcast(contents), "line")
    is_similar = make_batch_udf(partial(_are_similar, banding=banding), "boolean")(
        "led", "content"
    )
    components = connected_components(
        pairs.filter(is_similar).select("line", "leader"), stage
    ).toDF("line", "component")

    unresolved = followers.filter("NOT is_pair").select("bucket", "line").distinct()
    labelled = unresolved.join(disable_broadcast(components), "line", "left")
    labelled = labelled.selectExpr(
        "bucket", "line", "coalesce(component, line) AS component", "true AS is_early"
    )
    with_sizes = stage(
        labelled.join(
            disable_broadcast(
                contents.selectExpr("line", "length(content) + 1024 AS bytes")
            ),
            "line",
        )
    )
    tiles = _build_tiles(
        *split_skewed_buckets(with_sizes, contents, banding, stage, crowd),
        contents,
        tile_bytes,
    )
    tiles = tiles.repartition(*_TILE_COLUMNS).sortWithinPartitions(*_TILE_COLUMNS)
    new_edges = stage(
        tiles.mapInArrow(
            partial(_emit_tile_edges, banding=banding), "line long, component long"
        )
    )
    return (
        components
        if new_edges.isEmpty()
        else connected_components(components.union(new_edges), stage).toDF(
            "line", "component"
        )
    )


def _build_tiles(
    members: DataFrame, bucket_stats: DataFrame, contents: DataFrame, tile_bytes: int
) -> DataFrame:
    """Partition each bucket in ``bucket_stats`` into a tile grid, with probes by row and all lines by column."""
    grid_cols = {
        "rows": F.ceil(F.col("probe_bytes") / tile_bytes),
        "columns": F.ceil(F.col("all_bytes") / tile_bytes),
        "is_passive": F.expr("if(probes_are_early, NOT is_early, component = largest)"),
    }
    with_grid = (
        LookupTable(bucket_stats)
        .attach(members, ["bucket"], "inner")
        .withColumns(grid_cols)
        .join(disable_broadcast(contents), "line")
    )
    target_tiles_sql = "transform(sequence(0L, rows - 1), row -> struct(row, pmod(xxhash64(line), columns), false))"
    probe_tiles_sql = "transform(sequence(0L, columns - 1), column -> struct(pmod(xxhash64(line), rows), column, true))"
    assignments_type = "array<struct<row: long, column: long, is_probe: boolean>>"
    assignments = F.concat(
        F.expr(target_tiles_sql).cast(assignments_type),
        F.expr(f"if(is_passive, array(), {probe_tiles_sql})").cast(assignments_type),
    )
    return with_grid.select("bucket", F.inline(assignments), "component", "content")


def _are_similar(firsts: pa.Array, seconds: pa.Array, banding: MinHashLSH) -> pa.Array:
    get_shingles = lru_cache(8)(banding.shingles)
    pairs = zip(firsts.to_pylist(), seconds.to_pylist(), strict=True)
    return pa.array(
        [
            banding.are_alike(get_shingles(left), get_shingles(right))
            for left, right in pairs
        ],
        pa.bool_(),
    )


def _emit_tile_edges(
    batches: Iterator[pa.RecordBatch], banding: MinHashLSH
) -> Iterator[pa.RecordBatch]:
    """Yield the similarity edges found in the output of :func:`_build_tiles`, which must be grouped by tile."""
    rows = (
        row
        for batch in batches
        for row in zip(*(column.to_numpy(False).tolist() for column in batch.columns))
    )
    get_shingles = lru_cache(256)(banding.shingles)
    edges = set()
    for _, tile in groupby(rows, lambda row: row[: len(_TILE_COLUMNS)]):
        targets, probes = sides = [], []
        for *_, is_probe, component, content in tile:
            sides[is_probe].append((component, get_shingles(content)))
        edges.update(_find_tile_edges(probes, targets, banding))
    yield pa.record_batch(
        list(np.array(list(edges), np.int64).reshape(-1, 2).T),
        names=["line", "component"],
    )


def _find_tile_edges(
    probes: list[tuple], targets: list[tuple], banding: MinHashLSH
) -> Iterator[tuple[int, int]]:
    """Yield an edge for each similar probe-target pair that merges two components, tracked with union-find."""
    parent = {component: component for component, *_ in probes + targets}

    def find_root(node: int) -> int:
        while parent[node] != node:
            parent[node] = node = parent[parent[node]]
        return node

    for probe_idx, target_idx in banding.alike_pairs(
        *([shingles for _, shingles in side] for side in (probes, targets))
    ):
        (probe, _), (target, _) = probes[probe_idx], targets[target_idx]
        if find_root(probe) != find_root(target):
            parent[find_root(probe)] = find_root(target)
            yield probe, target

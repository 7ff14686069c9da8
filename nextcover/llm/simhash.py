"""Near-duplicate detection using SimHash and a pivot distance table.

A fingerprint's *coordinates* are its Hamming distances to fixed reference fingerprints, the pivots. By the triangle
inequality, the difference in any coordinate is a lower bound on the distance between two fingerprints, so pairs with a
difference above the threshold can be pruned.

The pivots are chosen so that the table can also be partitioned. Besides a base pivot and some independent ones, there
are 32 correlated pivots, each differing from the base in its own disjoint pair of bits. Flipping one fingerprint bit
changes the offset from the base coordinate for only one correlated pivot. If these pivots are split into ``g`` groups,
near-duplicates therefore agree on all but at most ``max_distance`` groups, and share a *cell* (a blocking key) derived
from the remaining groups.
"""

import random
from functools import partial
from itertools import combinations, repeat
from math import comb

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from nextcover.llm.components import connected_components
from nextcover.llm.frames import (
    MAX_ID,
    Stage,
    enrich_with_lookup,
    document_key,
    make_struct,
    to_utf8_bytes,
    workspace,
)
from nextcover.llm.workers import make_row_udf
from nextcover.operators.ordered import top_n_per_group
from nextcover.operators.skew import LookupTable, disable_broadcast
from nextcover.runtime import materialize

HASH_SEED = 42
TILE_ROWS = 256
"""Cells with more fingerprints than this are split into tiles to spread their comparisons across tasks."""

_N_CORRELATED_PIVOTS = 32
_CORRELATED_PIVOT_AGREEMENT = 3 / 8
_PAIRS_PER_SHUFFLED_ROW = 8


def _generate_pivots(n_independent: int = 15) -> list[int]:
    """Return the correlated pivots, the base pivot and the independent pivots, in that order, as signed longs."""
    base, *independent = map(
        random.Random(HASH_SEED).getrandbits, repeat(64, 1 + n_independent)
    )
    unsigned = [
        *(base ^ (0b11 << 2 * index) for index in range(_N_CORRELATED_PIVOTS)),
        base,
        *independent,
    ]
    return [value - (value >> 63 << 64) for value in unsigned]


PIVOTS = _generate_pivots()


def fingerprint(text_col: str = "text", shingle_words: int = 3) -> Column:
    """Compute a text's SimHash as a long. A bit is set if it is set in over half of the shingles' XXH64 hashes.

    Words are split on ASCII whitespace, with A-Z lower-cased. Shingles are space-joined and are not deduplicated.
    A text with fewer than ``shingle_words`` words is a single shingle, and a text with no words has fingerprint zero.
    """
    return make_row_udf(partial(_simhash, shingle_words=shingle_words), "long")(
        to_utf8_bytes(text_col)
    )


def group_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 2,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Add each document's ``fingerprint`` and ``component_id``, the smallest id in its connected component.

    Fingerprints are connected if they differ in at most ``max_distance`` bits. The search is exact, so no pair is
    missed. Null and empty texts are matched like any other text. A component with only null ids gets a null id.
    """

    def build_result(lookup_row: Column) -> Column:
        return make_struct(
            fingerprint=lookup_row["fingerprint"],
            component_id=F.nullif(lookup_row["first"]["id"], F.lit(MAX_ID)),
        )

    representatives = _find_group_representatives(
        docs, shingle_words, max_distance, id_col, text_col
    )
    return enrich_with_lookup(
        docs, document_key(id_col, text_col), representatives, build_result
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 2,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Keep exactly one row per :func:`group_near_duplicates` group: the one with the smallest id.

    Ties are broken by a hash of the text, then by a hash of the whole row.
    """
    representatives = _find_group_representatives(
        docs, shingle_words, max_distance, id_col, text_col
    )
    keyed_df = docs.select(
        document_key(id_col, text_col).alias("doc"), F.struct("*").alias("row")
    )
    deduped_df = top_n_per_group(
        keyed_df, ["doc"], [F.xxhash64(F.col("row").cast("string"))], 1
    )
    return deduped_df.join(
        disable_broadcast(representatives.filter("doc = first")), "doc", "left_semi"
    ).select("row.*")


def find_hamming_pairs(
    fingerprints: DataFrame, max_distance: int, stage: Stage, tile_rows: int = TILE_ROWS
) -> DataFrame:
    """Return the fingerprint pairs ``a < b`` whose Hamming distance is at most ``max_distance``.

    The input must be materialized and have distinct ``fingerprint`` values. A pair is returned once per shared cell.
    """
    if not 0 <= max_distance < _N_CORRELATED_PIVOTS:
        raise ValueError(f"max_distance must be from 0 to {_N_CORRELATED_PIVOTS - 1}")
    distances_sql = ", ".join(
        f"tinyint(bit_count(fingerprint ^ {pivot}L))" for pivot in PIVOTS
    )
    coordinates_df = stage(
        fingerprints.selectExpr("fingerprint", f"array({distances_sql}) AS coordinates")
    )
    cells = coordinates_df.withColumn(
        "cell", F.explode(_cell_keys(coordinates_df.count(), max_distance))
    )
    oversized_cells = (
        cells.groupBy("cell")
        .agg(F.ceil(F.count("*") / tile_rows).alias("tiles"))
        .filter("tiles > 1")
    )
    tiled_df = (
        LookupTable(stage(oversized_cells))
        .attach(cells, ["cell"])
        .withColumn("own", F.expr("pmod(xxhash64(fingerprint), coalesce(tiles, 1))"))
        .withColumn("other", F.explode(F.expr("sequence(0L, coalesce(tiles, 1) - 1)")))
    )
    left = tiled_df.filter("own <= other").selectExpr(
        "cell", "own AS i", "other AS j", "fingerprint a", "coordinates x"
    )
    right = tiled_df.filter("own >= other").selectExpr(
        "cell", "other AS i", "own AS j", "fingerprint b", "coordinates y"
    )
    lower_bound = F.greatest(
        *(F.expr(f"abs(x[{index}] - y[{index}])") for index in range(len(PIVOTS)))
    )
    is_match = F.when(
        lower_bound <= max_distance, F.expr(f"bit_count(a ^ b) <= {max_distance:d}")
    )
    pairs = left.join(disable_broadcast(right), ["cell", "i", "j"]).filter(
        F.expr("i < j OR a < b") & is_match
    )
    return pairs.selectExpr("least(a, b) AS a", "greatest(a, b) AS b")


def _cell_keys(n_fingerprints: int, max_distance: int) -> Column:
    """Build a row's array of cell keys. More groups mean more cells per row but fewer collisions per cell."""

    def estimate_cost(n_groups: int) -> float:
        expected_collisions = n_fingerprints * _CORRELATED_PIVOT_AGREEMENT ** (
            _N_CORRELATED_PIVOTS * (1 - max_distance / n_groups)
        )
        return comb(n_groups, max_distance) * (
            1 + expected_collisions / _PAIRS_PER_SHUFFLED_ROW
        )

    n_groups = min(range(max_distance + 1, _N_CORRELATED_PIVOTS + 1), key=estimate_cost)
    keys = []
    for key_index, skipped_groups in enumerate(
        combinations(range(n_groups), max_distance)
    ):
        pivot_indices = (
            index
            for index in range(_N_CORRELATED_PIVOTS)
            if index % n_groups not in skipped_groups
        )
        offsets_sql = ", ".join(
            f"coordinates[{index}] - coordinates[{_N_CORRELATED_PIVOTS}]"
            for index in pivot_indices
        )
        keys.append(F.expr(f"xxhash64({key_index}, {offsets_sql})"))
    return F.array(*keys)


def _find_group_representatives(
    docs: DataFrame, shingle_words: int, max_distance: int, id_col: str, text_col: str
) -> DataFrame:
    """Return each ``doc`` key with its ``fingerprint`` and ``first``, the smallest document key in its component."""
    with workspace(docs.sparkSession) as stage:
        keyed_df = docs.select(
            document_key(id_col, text_col).alias("doc"), F.col(text_col).alias("text")
        )
        doc_fingerprints = stage(
            keyed_df.select(
                "doc", fingerprint("text", shingle_words).alias("fingerprint")
            )
        )
        distinct_fingerprints = stage(
            doc_fingerprints.groupBy("fingerprint").agg(F.min("doc").alias("first"))
        )
        components = connected_components(
            find_hamming_pairs(distinct_fingerprints, max_distance, stage), stage
        )
        labelled_df = distinct_fingerprints.join(
            disable_broadcast(components.toDF("fingerprint", "component")),
            "fingerprint",
            "left",
        )
        labelled_df = stage(
            labelled_df.withColumn("component", F.coalesce("component", "fingerprint"))
        )
        representatives = stage(
            labelled_df.groupBy("component").agg(F.min("first").alias("first"))
        )
        fingerprint_lookup = stage(
            LookupTable(representatives)
            .attach(labelled_df.drop("first"), ["component"])
            .drop("component")
        )
        return materialize(
            LookupTable(fingerprint_lookup)
            .attach(doc_fingerprints, ["fingerprint"])
            .select("doc", "fingerprint", "first")
            .distinct()
        )


def _simhash(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    shingles = map(
        b" ".join,
        zip(*(words[offset:] for offset in range(min(shingle_words, len(words))))),
    )
    hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(HASH_SEED)), "<u8")
    bit_counts = (
        np.unpackbits(hashes.view(np.uint8))
        .reshape(-1, 64)
        .sum(axis=0, dtype=np.uint32)
    )
    return int.from_bytes(
        np.packbits(bit_counts > len(hashes) // 2).tobytes(), "little", signed=True
    )

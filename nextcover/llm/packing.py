"""Bin-pack documents into as few training sequences as possible, without splitting any that fit in one sequence."""

from collections import Counter
from collections.abc import Iterator

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from nextcover.llm.complements import PackingLayout, choose_layouts
from nextcover.llm.token_pieces import tokenize_into_pieces
from nextcover.operators.skew import LookupTable
from nextcover.runtime import local_table, materialize

_SLOTS_SCHEMA = "length long, from_rank long, to_rank long, each long, first_sequence long, first_offset long"


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str,
    capacity: int = 1024,
    end_id: int = 2,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Assign each piece from :func:`tokenize_into_pieces` a ``sequence_id`` and an ``offset`` in that sequence.

    Sequences are numbered from 0, hold at most ``capacity`` token ids and have no gaps. Pieces of equal length are
    interchangeable, so :func:`choose_layouts` packs the whole corpus from a length histogram of at most ``capacity``
    counts. Each piece is then assigned a slot by its rank among pieces of the same length. Ranks combine per-partition
    row numbers with a running total across partitions, which avoids shuffling all pieces of one length to a single
    task. Tie-breaking therefore depends on the input partitioning.
    """
    if capacity < 1:
        raise ValueError("capacity must be at least 1")
    tokenized = tokenize_into_pieces(
        docs, tokenizer_path, capacity, end_id, id_col, text_col
    )
    index_cols = {
        "task": F.spark_partition_id(),
        "number": F.monotonically_increasing_id(),
    }
    pieces = materialize(
        tokenized.sortWithinPartitions("length", "doc_id", "piece").withColumns(
            index_cols
        )
    )
    partition_stats = pieces.groupBy("length", "task").agg(
        F.expr("count(*) AS pieces"), F.expr("min(number) AS first_number")
    )
    preceding_count = F.sum("pieces").over(
        Window.partitionBy("length").orderBy("task")
    ) - F.col("pieces")
    partition_stats = materialize(
        partition_stats.withColumn("shift", preceding_count - F.col("first_number"))
    )
    layouts = choose_layouts(
        dict(partition_stats.groupBy("length").sum("pieces").collect()), capacity
    )
    # Safe to broadcast: there are at most a few layouts per length, regardless of corpus size.
    slots = F.broadcast(
        local_table(docs.sparkSession, _iter_slots(layouts), _SLOTS_SCHEMA)
    )
    ranked = LookupTable(partition_stats.select("length", "task", "shift")).attach(
        pieces, ["length", "task"], "inner"
    )
    assigned = ranked.join(slots, "length").filter(
        "number + shift BETWEEN from_rank AND to_rank"
    )
    return assigned.withColumn("turn", F.expr("number + shift - from_rank")).selectExpr(
        *tokenized.columns,
        "first_sequence + turn DIV each AS sequence_id",
        "first_offset + turn % each * length AS offset"
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per ``sequence_id`` with its concatenated token ``ids``, ``doc_ids`` and their ``offsets``."""
    grouped = packed.groupBy("sequence_id").agg(
        F.expr("sort_array(collect_list(struct(offset, doc_id, ids))) AS parts")
    )
    return grouped.selectExpr(
        "sequence_id",
        "aggregate(parts.ids, binary(''), (joined, part) -> concat(joined, part)) AS ids",
        "parts.doc_id AS doc_ids",
        "parts.offset AS offsets",
    )


def _iter_slots(layouts: list[PackingLayout]) -> Iterator[tuple[int, ...]]:
    """Yield a ``_SLOTS_SCHEMA`` row per layout and piece length, with its rank range and starting position."""
    next_rank, first_sequence = Counter(), 0
    for length_counts, n_sequences in layouts:
        offset = 0
        for length, count in length_counts.items():
            yield length, next_rank[length], next_rank[
                length
            ] + count * n_sequences - 1, count, first_sequence, offset
            next_rank[length] += count * n_sequences
            offset += count * length
        first_sequence += n_sequences

"""Detect faults in conversations and repair each into an optional system turn followed by complete exchanges.

Each conversation is split into blocks of bounded size; nearly all fit in a single block. Blocks are parsed
independently, from every parser stack that the preceding blocks could leave. Only a small summary of each block is
then sent to a single task, which selects the minimum-cost sequence of compatible candidate repairs.
"""

import hashlib
from collections.abc import Iterator
from functools import lru_cache, partial
from itertools import batched, groupby
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from nextcover.llm.frames import Stage, text_or_empty, workspace
from nextcover.llm.role_grammar import (
    DELETE,
    INSERT,
    KEEP,
    NEW_ROLES,
    STACKS,
    EditCosts,
    Repair,
    Turn,
    find_min_cost_repairs,
)
from nextcover.llm.workers import make_row_udf
from nextcover.operators.ordered import (
    CountBefore,
    Lag,
    SumBefore,
    GroupSum,
    over_ordered,
)
from nextcover.operators.skew import hot_keys, disable_broadcast
from nextcover.runtime import materialize, distribute_package

BLOCK_BYTES = 1 << 20
TURN_BYTES = 1 << 10
"""Fixed overhead added to each turn's text size, which also bounds the number of turns per block."""

FAULT_TYPES = ("blank", "duplicate", "truncated")

_NON_WHITESPACE_PATTERN = r"[^\x20\x09-\x0D]"
_SENTENCE_END_PATTERN = r"[.!?][\x20\x09-\x0D]*+\z"
_VALID_ROLE_PAIRS = ("su", "ua", "au")
_CANDIDATE_REPAIRS_SCHEMA = """array<struct<entry int, exit int, cost long, audit string,
    turns array<struct<edit string, source int, role string>>>>"""
_MAX_CACHED_TURNS = 32
_DIGESTS_PER_BATCH = 10_000


class RepairedConversations(NamedTuple):
    """The repaired ``turns`` and a ``report`` with one row per conversation."""

    turns: DataFrame
    report: DataFrame


def repair_conversations(
    rows: DataFrame,
    costs: EditCosts = EditCosts(),
    id_col: str = "conv_id",
    turn_col: str = "turn",
    role_col: str = "role",
    text_col: str = "text",
    block_bytes: int = BLOCK_BYTES,
) -> RepairedConversations:
    """Apply the minimum-cost edits that make each conversation's role initials match ``(s?(ua)+)?``.

    Each row gets at most one fault, checked in this order: *blank* (only ASCII whitespace), *duplicate* (same role and
    text as an earlier row) and *truncated* (does not end in ``.``, ``!`` or ``?``). Blank and duplicate rows are
    deleted. Other rows are kept, relabelled as user or assistant, or deleted, and empty user or assistant turns may be
    inserted.

    ``turns`` contains ``conv_id``, the new zero-based ``turn``, ``role``, ``text``, ``edit`` (K, R or I) and
    ``source_turn``. ``report`` contains ``conv_id``, ``gaps`` (missing turn numbers between the first and last turn),
    a row count per fault type, ``illegal`` (adjacent rows whose initials are not su, ua or au), ``cost`` and ``audit``
    (the edit sequence, as the letters K, R, D and I). Cost ties are broken by the smallest audit in ASCII order.

    Rows are ordered by turn (nulls first), then by role and text; a repeated row counts as a duplicate. Null roles and
    texts are treated as empty, and rows with a null id form a single conversation. Other columns are ignored. If the
    cheapest repair deletes a whole conversation, it appears in the report but has no turns. Texts and conversations
    may be of any length, and ``block_bytes`` does not affect the result.
    """
    string_cols = map(text_or_empty, (role_col, text_col))
    turns = rows.select(id_col, F.col(turn_col).cast("long"), *string_cols).toDF(
        "conv_id", "turn", "role", "text"
    )
    with workspace(rows.sparkSession) as stage:
        parse_udf = make_row_udf(
            partial(_get_candidate_repairs, costs), _CANDIDATE_REPAIRS_SCHEMA
        )
        grouped = _group_into_blocks(_detect_faults(turns, stage), block_bytes)
        blocks = materialize(
            grouped.withColumn(
                "ways", parse_udf("initials", "faults", F.expr("block = 0"), "is_last")
            )
        )
    resolved_blocks = _with_best_repair(blocks)
    return RepairedConversations(
        _apply_edits(resolved_blocks), _build_report(resolved_blocks)
    )


def transcript_digests(turns: DataFrame) -> DataFrame:
    """Return the hex ``sha256`` of each ``conv_id``'s repaired turns, formatted as newline-separated ``role:text``.

    SHA-256 is sequential, so each conversation is streamed through a single task, with one batch in memory at a time.
    """

    def hash_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lines = (
            line
            for batch in batches
            for line in zip(batch["conv_id"].to_pylist(), batch["line"], strict=True)
        )
        digests = (
            (key, _sha256(line for _, line in group))
            for key, group in groupby(lines, itemgetter(0))
        )
        for digest_batch in batched(digests, _DIGESTS_PER_BATCH):
            yield pa.record_batch(list(zip(*digest_batch, strict=True)), arrow_schema)

    distribute_package()
    schema = turns.selectExpr("conv_id", "text AS sha256").schema
    arrow_schema = to_arrow_schema(schema)
    sorted_turns = turns.repartition("conv_id").sortWithinPartitions("conv_id", "turn")
    return sorted_turns.selectExpr(
        "conv_id", "binary(concat(role, ':', text)) AS line"
    ).mapInArrow(hash_partition, schema)


def _sha256(lines: Iterator[pa.BinaryScalar]) -> str:
    digest = hashlib.sha256(next(lines).as_py())
    for line in lines:
        digest.update(b"\n" + line.as_py())
    return digest.hexdigest()


def _detect_faults(turns: DataFrame, stage: Stage) -> DataFrame:
    """Add each row's byte ``offset`` in its conversation, its ``fault``, and the previous row's initial and turn."""
    order_cols = ["turn", "role", "text"]
    if hot_keys(turns, ["conv_id"]) is not None:
        # Materialize a unique id as a tiebreaker so that even identical rows can be spread across tasks.
        turns = stage(turns.withColumn("copy", F.monotonically_increasing_id()))
        order_cols = [*order_cols, "copy"]
    with_sizes = turns.selectExpr(
        "*",
        f"octet_length(text) + {TURN_BYTES}L AS size",
        "rpad(role, 1, ' ') AS initial",
    )
    with_offsets = over_ordered(
        with_sizes,
        ["conv_id"],
        order_cols,
        offset=SumBefore("size"),
        total=GroupSum("size"),
        previous_initial=Lag("initial"),
        previous_turn=Lag("turn"),
    ).withColumn("content", F.unhex(F.sha2("text", 256)))
    fault = (
        F.when(~F.col("text").rlike(_NON_WHITESPACE_PATTERN), "blank")
        .when(F.col("times_seen") > 0, "duplicate")
        .when(~F.col("text").rlike(_SENTENCE_END_PATTERN), "truncated")
        .otherwise("none")
    )
    with_counts = over_ordered(
        with_offsets,
        ["conv_id", "role", "content"],
        ["offset"],
        times_seen=CountBefore(),
    )
    return with_counts.withColumn("fault", fault)


def _group_into_blocks(flagged_turns: DataFrame, block_bytes: int) -> DataFrame:
    """Return one row per block with its sorted ``members``, their one-letter role and fault codes, and its counts."""
    is_valid_pair = F.concat("previous_initial", "initial").isin(*_VALID_ROLE_PAIRS)
    return (
        flagged_turns.groupBy("conv_id", F.expr(f"offset DIV {block_bytes:d} AS block"))
        .agg(
            F.expr(
                "sort_array(collect_list(struct(offset, turn, role, text, initial, fault))) AS members"
            ),
            F.expr("bool_or(offset + size = total) AS is_last"),
            F.expr("min(turn) AS min_turn"),
            F.expr("max(turn) AS max_turn"),
            F.expr("count_if(NOT turn <=> previous_turn) AS n_numbers"),
            F.count_if(~is_valid_pair).alias("illegal"),
            *(
                F.count_if(F.col("fault") == fault).alias(fault)
                for fault in FAULT_TYPES
            ),
        )
        .withColumn("initials", F.array_join("members.initial", ""))
        .withColumn(
            "faults",
            F.expr("array_join(transform(members.fault, fault -> left(fault, 1)), '')"),
        )
    )


def _get_candidate_repairs(
    costs: EditCosts, initials: str, faults: str, is_first: bool, is_last: bool
) -> list[tuple]:
    """Return a block's minimum-cost repair for each possible pair of entry and exit stacks, sorted by audit."""
    parse = _parse_block if len(initials) > _MAX_CACHED_TURNS else _parse_block_cached
    return parse(costs, initials, faults, is_first, is_last)


def _parse_block(
    costs: EditCosts, initials: str, faults: str, is_first: bool, is_last: bool
) -> list[tuple]:
    turns = [
        Turn(initial, fault in "bd", fault == "t")
        for initial, fault in zip(initials, faults, strict=True)
    ]
    candidates = [
        (
            entry_idx,
            STACKS.index(exit_stack),
            repair.cost,
            repair.audit,
            list(_iter_repaired_turns(repair)),
        )
        for entry_idx, entry_stack in enumerate(STACKS[:1] if is_first else STACKS)
        for exit_stack, repair in find_min_cost_repairs(
            entry_stack, turns, is_last, costs
        ).items()
    ]
    return sorted(candidates, key=itemgetter(3))


# Cache short conversations, which tend to repeat the same few role and fault patterns.
_parse_block_cached = lru_cache(maxsize=1 << 14)(_parse_block)


def _iter_repaired_turns(
    repair: Repair,
) -> Iterator[tuple[str, int | None, str | None]]:
    """Yield each output turn's edit, source row index in the block (None if inserted) and new role (None if kept)."""
    roles, source_idx = iter(repair.roles), 0
    for edit in repair.audit:
        if edit != DELETE:
            role = next(roles)
            yield edit, None if edit == INSERT else source_idx, (
                None if edit == KEEP else NEW_ROLES[role]
            )
        source_idx += edit != INSERT


def _with_best_repair(blocks: DataFrame) -> DataFrame:
    """Add each block's part of the optimal repair as ``way``, and its first output turn number as ``first_turn``."""
    is_single_block = F.expr("block = 0 AND is_last")
    single_block = blocks.where(is_single_block).selectExpr(
        "*", "0 AS choice", "0L AS first_turn"
    )
    multi_block = blocks.where(~is_single_block)
    summary_expr = "transform(ways, way -> struct(way.entry, way.exit, way.cost, size(way.turns))) AS ways"
    schema = single_block.select("conv_id", "block", "choice", "first_turn").schema
    choices = (
        multi_block.selectExpr("conv_id", "block", summary_expr)
        .groupBy("conv_id")
        .applyInArrow(_select_best_repairs, schema)
    )
    join_key = F.struct("conv_id", "block").alias("key")
    resolved = multi_block.select("*", join_key).join(
        disable_broadcast(
            materialize(choices.select(join_key, "choice", "first_turn"))
        ),
        "key",
    )
    return single_block.unionByName(resolved.drop("key")).withColumn(
        "way", F.expr("ways[choice]")
    )


def _select_best_repairs(blocks: pa.Table) -> pa.Table:
    """Select one candidate repair per block by dynamic programming.

    A backward pass computes the minimum remaining cost from each block and entry stack, and a forward pass follows
    the first candidate that achieves it. No audit of a block is a prefix of another, so taking the smallest audit
    block by block gives the smallest audit overall.
    """
    blocks = blocks.sort_by("block")
    best = np.zeros((len(blocks), len(STACKS), 3), np.int32)
    cost_to_end = [0] * len(STACKS)
    for block_idx in reversed(range(len(blocks))):
        min_costs = [np.inf] * len(STACKS)
        for choice, candidate in enumerate(blocks["ways"][block_idx].as_py()):
            entry_idx, exit_idx, cost, n_turns = candidate.values()
            if cost + cost_to_end[exit_idx] < min_costs[entry_idx]:
                min_costs[entry_idx], best[block_idx, entry_idx] = cost + cost_to_end[
                    exit_idx
                ], (choice, exit_idx, n_turns)
        cost_to_end = min_costs
    choices = np.zeros(len(blocks), np.int32)
    turn_counts = np.zeros(len(blocks), np.int64)
    stack_idx = 0
    for block_idx in range(len(blocks)):
        choices[block_idx], stack_idx, turn_counts[block_idx] = best[
            block_idx, stack_idx
        ]
    result = blocks.select(["conv_id", "block"]).append_column("choice", [choices])
    return result.append_column("first_turn", [turn_counts.cumsum() - turn_counts])


def _apply_edits(resolved_blocks: DataFrame) -> DataFrame:
    edited_turns_expr = """transform(way.turns, new -> named_struct(
        'role', coalesce(new.role, members[new.source].role),
        'text', coalesce(members[new.source].text, ''),
        'edit', new.edit,
        'source_turn', members[new.source].turn))"""
    exploded = resolved_blocks.selectExpr(
        "conv_id", "first_turn", f"posexplode({edited_turns_expr}) AS (place, new)"
    )
    return exploded.selectExpr("conv_id", "first_turn + place AS turn", "new.*")


def _build_report(resolved_blocks: DataFrame) -> DataFrame:
    return resolved_blocks.groupBy("conv_id").agg(
        F.expr(
            "IF(sum(n_numbers) = 0, 0, try_subtract(max(max_turn) - sum(n_numbers) + 1, min(min_turn))) AS gaps"
        ),
        *(F.sum(name).alias(name) for name in (*FAULT_TYPES, "illegal")),
        F.expr("sum(way.cost) AS cost"),
        F.expr(
            "array_join(sort_array(collect_list(struct(block, way.audit))).audit, '') AS audit"
        ),
    )

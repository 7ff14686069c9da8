"""Tests for conversation repair, checked against a brute-force alignment. All chat turns are synthetic."""

from itertools import product

import pytest

from nextcover.llm.conversations import (
    TURN_BYTES,
    repair_conversations,
    transcript_digests,
)
from nextcover.llm.role_grammar import STACKS, EditCosts, Turn, find_min_cost_repairs
from tests.comparing import collect_tuples
from tests.llm.corpus import EDGE_CASE_TEXTS
from tests.llm.plain_repair import find_best_alignment, reference_repair

CONVERSATION_SCHEMA = "conv_id long, turn long, role string, text string"
ROLES = ["user", "assistant"] * 4 + [
    "system",
    "system",
    "tool",
    "User",
    "usher",
    "",
    None,
]


def make_conversations(rng, turn_counts):
    def random_text():
        endings = [".", "!", "?", ". \n", "", ",", ".\xa0"]
        return rng.choice(
            [f"Line {rng.randrange(12)}{rng.choice(endings)}"] * 12 + [None, "", " \t"]
        )

    return [
        (
            conv_id,
            rng.choice([*range(n_turns + 2), None]),
            rng.choice(ROLES),
            random_text(),
        )
        for conv_id, n_turns in turn_counts.items()
        for _ in range(n_turns)
    ]


def assert_matches_reference(result, rows):
    expected = {
        key: reference_repair([row[1:] for row in rows if row[0] == key])
        for key in {row[0] for row in rows}
    }
    assert {row[0]: row[1:] for row in collect_tuples(result.report)} == {
        key: repair[0] for key, repair in expected.items()
    }
    actual_turns = collect_tuples(
        result.turns.select("conv_id", "turn", "role", "text")
    )
    expected_turns = [
        (key, index, *turn)
        for key, repair in expected.items()
        for index, turn in enumerate(repair[1])
    ]
    assert sorted(actual_turns, key=repr) == sorted(expected_turns, key=repr)
    expected_digests = {
        key: digest for key, (_, turns, digest) in expected.items() if turns
    }
    assert dict(collect_tuples(transcript_digests(result.turns))) == expected_digests


def test_parser_finds_min_cost_repair_for_all_short_conversations():
    turn_types = [(role, fault) for role in "suat" for fault in (None, "truncated")] + [
        ("u", "blank")
    ]
    for length in range(5):
        for rows in product(turn_types, repeat=length):
            turns = [
                Turn(role, fault == "blank", fault == "truncated")
                for role, fault in rows
            ]
            (repair,) = find_min_cost_repairs(
                STACKS[0], turns, True, EditCosts()
            ).values()
            cost, audit, repaired = find_best_alignment(
                [(role, "") for role, _ in rows], [fault for _, fault in rows]
            )
            assert repair == (cost, audit, "".join(role[0] for role, _ in repaired))


def test_repair_returns_expected_turns_and_report(table):
    rows = [
        (1, 0, "system", "Be brief."),
        (1, 1, "user", "Hello?"),
        (1, 1, "user", "Hello?"),
        (1, 2, "user", "Good day."),
        (1, 5, "user", " "),
        (1, 6, "user", "And then"),
        (2, 0, "system", "Be kind."),
        (2, 1, "user", "Hello?"),
    ]
    turns, report = repair_conversations(table(rows, CONVERSATION_SCHEMA))
    assert sorted(collect_tuples(report)) == [
        (1, 2, 1, 1, 1, 4, 7, "KKDRDD"),
        (2, 0, 0, 0, 0, 0, 2, "RR"),
    ]
    assert sorted(collect_tuples(turns.filter("conv_id = 1"))) == [
        (1, 0, "system", "Be brief.", "K", 0),
        (1, 1, "user", "Hello?", "K", 1),
        (1, 2, "assistant", "Good day.", "R", 2),
    ]


def test_low_insert_cost_fills_missing_turns_across_block_boundaries(table):
    df = table(
        [(1, turn, "assistant", f"Answer {turn}.") for turn in range(3)],
        CONVERSATION_SCHEMA,
    )
    turns, report = repair_conversations(
        df, EditCosts(rerole=9, delete=9, insert=1), block_bytes=1
    )
    assert collect_tuples(report.select("cost", "audit")) == [(3, "IKIKIK")]
    assert sorted(collect_tuples(turns))[2:4] == [
        (1, 2, "user", "", "I", None),
        (1, 3, "assistant", "Answer 1.", "K", 1),
    ]


def test_repair_matches_reference_on_edge_cases(table, choose):
    rows = make_conversations(
        choose, {None: 5} | {conv_id: choose.randint(1, 14) for conv_id in range(300)}
    )
    rows += rows[:40] + [
        (-1, turn, "user", text)
        for turn, text in enumerate([*EDGE_CASE_TEXTS, EDGE_CASE_TEXTS[-1] * 3 + "."])
    ]
    assert_matches_reference(
        repair_conversations(table(rows, CONVERSATION_SCHEMA)), rows
    )


@pytest.mark.parametrize("turns_per_block", [1, 7])
def test_large_conversations_parsed_in_blocks_match_reference(
    table, choose, as_if_huge, staged, turns_per_block
):
    rows = (
        make_conversations(choose, {None: 30, 1: 120} | dict.fromkeys(range(2, 40), 9))
        + [(1, 3, "user", "Again.")] * 60
    )
    result = repair_conversations(
        table(rows, CONVERSATION_SCHEMA), block_bytes=turns_per_block * TURN_BYTES
    )
    assert_matches_reference(result, rows)
    assert any("_range" in df.columns for df in staged)


def test_handles_custom_column_names_name_collisions_and_empty_input(table):
    schema = "chat string, n int, who string, said string, text int, offset string, audit int"
    df = table(
        [("a", 1, "user", "Why?", 0, "x", 0), ("a", 2, "assistant", "So.", 0, "x", 0)],
        schema,
    )
    column_args = {
        "id_col": "chat",
        "turn_col": "n",
        "role_col": "who",
        "text_col": "said",
    }
    assert collect_tuples(repair_conversations(df, **column_args).report) == [
        ("a", 0, 0, 0, 0, 0, 0, "KK")
    ]
    turns, report = repair_conversations(df.limit(0), **column_args)
    assert turns.isEmpty() and report.isEmpty() and transcript_digests(turns).isEmpty()


def test_rejects_zero_edit_cost():
    with pytest.raises(ValueError, match="at least 1"):
        EditCosts(insert=0)

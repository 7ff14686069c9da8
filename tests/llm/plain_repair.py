"""Brute-force reference for conversation repair: align the turns with every role sequence the grammar allows."""

import re
from functools import cache
from hashlib import sha256

ROLES = {"u": "user", "a": "assistant"}
WHITESPACE = " \t\n\x0b\x0c\r"


def find_faults(turns: list[tuple[str, str]]) -> list[str | None]:
    faults = []
    for index, (role, text) in enumerate(turns):
        if not text.strip(WHITESPACE):
            faults.append("blank")
        elif (role, text) in turns[:index]:
            faults.append("duplicate")
        else:
            faults.append(None if text.rstrip(WHITESPACE)[-1] in ".!?" else "truncated")
    return faults


def find_best_alignment(
    turns: list[tuple[str, str]], faults: list[str | None]
) -> tuple[int, str, tuple]:
    """Return the cost, audit string and repaired turns of the minimum-cost alignment, breaking ties by audit string."""

    @cache
    def align(index: int, target_roles: str) -> tuple[int, str, tuple]:
        if index == len(turns) and not target_roles:
            return 0, "", ()
        edits = []
        if target_roles[:1] in ROLES:
            edits.append(
                (
                    5,
                    "I",
                    ((ROLES[target_roles[0]], ""),),
                    align(index, target_roles[1:]),
                )
            )
        if index < len(turns):
            (role, text), penalty = turns[index], 5 * (faults[index] == "truncated")
            edits.append((2, "D", (), align(index + 1, target_roles)))
            if target_roles and faults[index] not in ("blank", "duplicate"):
                if role[:1] == target_roles[0]:
                    edits.append(
                        (
                            penalty,
                            "K",
                            ((role, text),),
                            align(index + 1, target_roles[1:]),
                        )
                    )
                if target_roles[0] in ROLES:
                    edits.append(
                        (
                            1 + penalty,
                            "R",
                            ((ROLES[target_roles[0]], text),),
                            align(index + 1, target_roles[1:]),
                        )
                    )
        alignments = (
            (cost + rest[0], op + rest[1], emitted + rest[2])
            for cost, op, emitted, rest in edits
        )
        return min(alignments, default=(10**9, "", ()))

    role_sequences = [
        "",
        *(
            prefix + "ua" * count
            for prefix in ("", "s")
            for count in range(1, len(turns) + 1)
        ),
    ]
    return min(align(0, target_roles) for target_roles in role_sequences)


def reference_repair(rows: list[tuple]) -> tuple[tuple, tuple, str]:
    """Repair one conversation's (turn, role, text) rows. Return its report, repaired (role, text) turns and digest."""
    sorted_rows = sorted(
        (turn is not None, turn or 0, role or "", text or "")
        for turn, role, text in rows
    )
    turns = [row[2:] for row in sorted_rows]
    turn_numbers = {turn for turn, _, _ in rows if turn is not None}
    faults = find_faults(turns)
    role_codes = [role[:1] for role, _ in turns]
    cost, audit, repaired = find_best_alignment(turns, faults)
    assert re.fullmatch("(s?(ua)+)?", "".join(role[0] for role, _ in repaired))
    n_missing_turns = (
        max(turn_numbers) - min(turn_numbers) + 1 - len(turn_numbers)
        if turn_numbers
        else 0
    )
    n_invalid_transitions = sum(
        prev + curr not in ("su", "ua", "au")
        for prev, curr in zip(role_codes, role_codes[1:])
    )
    report = (
        n_missing_turns,
        *map(faults.count, ("blank", "duplicate", "truncated")),
        n_invalid_transitions,
        cost,
        audit,
    )
    return (
        report,
        repaired,
        sha256("\n".join(map(":".join, repaired)).encode()).hexdigest(),
    )

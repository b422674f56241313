"""Synthetic test conversations and a reference repair implementation that searches all edit sequences."""

from __future__ import annotations

import random
import re
from collections import defaultdict
from functools import cache
from itertools import pairwise, product

from tests.llm.texts import VERY_LONG_TEXT

TURNS_SCHEMA = "conv_id long, turn long, role string, text string"

CLASHING_NAMES = "conversation stretch segment whole nth parts part rows said lowest at kind start audit entry".split()

EDGE_CASE_TURNS = [
    (1, 0, "user", None),
    (1, 1, None, "Who said this?"),
    (1, None, "assistant", "No number."),
    (1, None, "assistant", "No number."),
    (1, 1, "assistant", " \t\n"),
    (1, 1, "assistant", "🙂 é\x00 fine!\r\n"),
    (2, None, None, None),
    (3, -(2**62), "user", VERY_LONG_TEXT),
    (3, 7, "assistant", VERY_LONG_TEXT + "."),
    (4, 0, "tool\n<|im_sep|>", "<"),
    (4, 5, "agent", "|im_end|>\n?"),
    (None, 0, "user", "Anyone?"),
    (None, 1, "", ""),
]


def group_by_conversation(rows: list[tuple]) -> dict[int | None, list[tuple]]:
    """Group rows by conversation ID into sorted lists of (turn, role, text)."""
    grouped = defaultdict(list)
    for conv_id, turn, role, text in rows:
        grouped[conv_id].append((turn, role or "", text or ""))
    return {
        key: sorted(turns, key=lambda row: (row[0] is not None, *row))
        for key, turns in grouped.items()
    }


def make_random_turns(seed: int, conversations: int, most_turns: int) -> list[tuple]:
    rng = random.Random(seed)
    roles = ["user", "assistant"] * 3 + ["system", "tool"]
    texts = [
        " ",
        *(
            f"Text {n}{suffix}"
            for n in range(most_turns)
            for suffix in (".", "? ", "!", "")
        ),
    ]
    return [
        (
            conv_id,
            rng.choice([None, *range(2 * most_turns)]),
            rng.choice(roles),
            rng.choice(texts),
        )
        for conv_id in range(conversations)
        for _ in range(rng.randint(1, most_turns))
    ]


def find_optimal_repair(turns: list[tuple]) -> tuple:
    """Return the five defect counts, then the cost, audit string and turns of the minimum-cost repair."""
    defects = []
    for i, (_, role, text) in enumerate(turns):
        stripped = text.strip(" \t\n\v\f\r")
        is_duplicate = (role, text) in [prev[1:] for prev in turns[:i]]
        defects.append(
            "blank"
            if not stripped
            else (
                "duplicate"
                if is_duplicate
                else "" if stripped[-1] in ".!?" else "truncated"
            )
        )

    @cache
    def repair_suffix(i: int, prev_role: str, num_inserted: int) -> tuple:
        candidates = (
            [(0, "", ())]
            if i == len(turns) and prev_role in ("", "a")
            else [(10**9, "", ())]
        )

        def try_edit(cost: int, action: str, row: tuple) -> None:
            if re.fullmatch("s|u|su|ua|au", prev_role + (row[1][:1] or "?")):
                suffix = (
                    repair_suffix(i, row[1][0], num_inserted + 1)
                    if action == "I"
                    else repair_suffix(i + 1, row[1][0], 0)
                )
                candidates.append(
                    (cost + suffix[0], action + suffix[1], (row, *suffix[2]))
                )

        for role in ("user", "assistant") * (num_inserted < 3):
            try_edit(5, "I", (None, role, ""))
        if i < len(turns):
            cost, audit, rows = repair_suffix(i + 1, prev_role, 0)
            candidates.append((cost + 2, "D" + audit, rows))
        if i < len(turns) and defects[i] in ("", "truncated"):
            try_edit(5 * bool(defects[i]), "K", turns[i])
            for role in ("user", "assistant"):
                try_edit(
                    5 * bool(defects[i]) + 1, "R", (turns[i][0], role, turns[i][2])
                )
        return min(candidates, key=lambda candidate: candidate[:2])

    # Populate the cache from the last turn backwards to limit recursion depth.
    for i, prev_role in product(reversed(range(len(turns))), ["", *"sua"]):
        repair_suffix(i, prev_role, 0)
    turn_numbers = {turn for turn, _, _ in turns} - {None}
    missing_turns = (
        max(turn_numbers) - min(turn_numbers) + 1 - len(turn_numbers)
        if turn_numbers
        else 0
    )
    invalid_transitions = sum(
        prev[1][:1] + curr[1][:1] not in ("su", "ua", "au")
        for prev, curr in pairwise(turns)
    )
    return (
        missing_turns,
        *map(defects.count, ("blank", "duplicate", "truncated")),
        invalid_transitions,
        *repair_suffix(0, "", 0),
    )

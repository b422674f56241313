"""Tests for conversation repair. All conversations are synthetic."""

from __future__ import annotations

from collections import defaultdict

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from citeshelf.llm.chat_repair import repair_conversations, build_repair_report
from citeshelf.llm.role_grammar import END, cheapest_repairs, crossings, joined
from citeshelf.sources.scratch import materialize
from tests.llm.chats import (
    CLASHING_NAMES,
    EDGE_CASE_TURNS,
    TURNS_SCHEMA,
    find_optimal_repair,
    group_by_conversation,
    make_random_turns,
)
from tests.llm.texts import read_table_rows


def assert_optimal_repair(segments_df, rows: list[tuple]) -> None:
    segments_df, repaired = materialize(segments_df), defaultdict(tuple)
    for segment in segments_df.orderBy("segment").collect():
        repaired[segment.conv_id] += tuple(map(tuple, segment.repaired))
    actual = {
        conv_id: (*stats, repaired[conv_id])
        for conv_id, *stats in build_repair_report(segments_df).collect()
    }
    assert actual == {
        conv_id: find_optimal_repair(turns)
        for conv_id, turns in group_by_conversation(rows).items()
    }


@pytest.mark.parametrize(
    ("initials", "faults", "repair"),
    [
        ("", "", (0, "", "")),
        ("suaua", "-----", (0, "KKKKK", "suaua")),
        ("uu", "--", (1, "KR", "ua")),
        ("su", "--", (2, "RR", "ua")),
        ("u", "-", (2, "D", "")),
        ("uua", "---", (2, "DKK", "ua")),
        ("uua", "-d-", (2, "KDK", "ua")),
        ("ua", "-t", (4, "DD", "")),
        ("uauauauauaua", "-----b------", (4, "KKKKDDKKKKKK", "uauauauaua")),
    ],
)
def test_repairs_match_hand_computed_results(initials, faults, repair):
    assert cheapest_repairs(initials, faults)[END] == repair


RUNS = st.lists(
    st.tuples(st.sampled_from("suax"), st.sampled_from("--bdt")), min_size=1, max_size=8
)


@settings(max_examples=300, deadline=None, database=None)
@given(RUNS, RUNS)
def test_composed_transitions_match_single_pass_costs_and_order(left, right):
    def compute_transitions(rows: list[tuple]) -> list[tuple]:
        return crossings(*map("".join, zip(*rows)))

    def sort_by_entry_state(transitions: list[tuple]) -> list[tuple]:
        return sorted(
            transitions, key=lambda transition: (transition[0], transition[1] == END)
        )

    assert sort_by_entry_state(
        joined(compute_transitions(left), compute_transitions(right))
    ) == sort_by_entry_state(compute_transitions(left + right))


@pytest.mark.parametrize(
    ("segment_turns", "block_segments"), [(1, 3), (4, 256), (256, 256)]
)
def test_repair_is_optimal_regardless_of_segmentation(
    frame, segment_turns, block_segments
):
    rows = make_random_turns(seed=segment_turns, conversations=150, most_turns=18)
    assert_optimal_repair(
        repair_conversations(
            frame(TURNS_SCHEMA, rows).repartition(3), segment_turns, block_segments
        ),
        rows,
    )


@pytest.mark.parametrize(
    "turn", ["1000 * id", "CAST(NULL AS long)"], ids=["sparse numbers", "no numbers"]
)
def test_long_conversation_is_repaired_in_bounded_segments(spark, turn):
    columns = [
        "0L AS conv_id",
        f"{turn} AS turn",
        "'user' AS role",
        "format_string('%05d.', id) AS text",
    ]
    segments_df = materialize(
        repair_conversations(spark.range(10_000).selectExpr(*columns))
    )
    assert segments_df.agg(F.max(F.size("repaired")) <= 256, F.count("*")).first() == (
        True,
        40,
    )
    assert build_repair_report(segments_df).select("cost", "audit").first() == (
        5000,
        "KR" * 5000,
    )


@pytest.mark.parametrize("segment_turns", [1, 256])
def test_handles_edge_case_rows_and_empty_input(frame, segment_turns):
    turns_df = frame(TURNS_SCHEMA, EDGE_CASE_TURNS).withColumns(
        dict.fromkeys(CLASHING_NAMES, F.lit("theirs"))
    )
    assert_optimal_repair(
        repair_conversations(turns_df, segment_turns, block_segments=4), EDGE_CASE_TURNS
    )
    assert build_repair_report(
        repair_conversations(frame(TURNS_SCHEMA, []), segment_turns)
    ).isEmpty()

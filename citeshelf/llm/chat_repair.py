"""Repair conversations so that user and assistant turns alternate after an optional system turn.

Spark detects each row's fault and applies the edits; `role_grammar` selects the edits without reading any text. Each
segment of a long conversation is parsed from every possible stack top. Only the few resulting costs are then merged,
block by block in a tree reduction, and a top-down pass assigns each segment its entry and exit states in the
minimum-cost repair.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from itertools import count

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from citeshelf.functions.columns import named, struct_of
from citeshelf.functions.numbers import coalesce_zero
from citeshelf.llm import role_grammar
from citeshelf.llm.batches import vectorized
from citeshelf.llm.conversations import (
    PARTITION_KEYS,
    SEGMENT_KEYS,
    SEGMENT_TURNS,
    with_turn_positions,
    with_segments,
)
from citeshelf.llm.documents import materialize_for_join, sanitize_text
from citeshelf.llm.role_grammar import (
    ASSIGNABLE_ROLES,
    BLANK,
    DUPLICATE,
    END,
    SOUND,
    START,
    TRUNCATED,
    Transition,
)
from citeshelf.sources.scratch import materialize

FAULTS = {"blank": BLANK, "duplicate": DUPLICATE, "truncated": TRUNCATED}
BLOCK_SEGMENTS = 256

_TRANSITIONS_SCHEMA = "ways array<struct<entry: string, exit: string, cost: long>>"
_NON_WHITESPACE_PATTERN = r"[^\x20\x09-\x0D]"
_TERMINAL_PUNCTUATION_PATTERN = r"[.!?][\x20\x09-\x0D]*+\z"
_INVALID_TRANSITION_PATTERN = "(?!su|ua|au).(?=.)"


def repair_conversations(
    turns_df: DataFrame,
    segment_turns: int = SEGMENT_TURNS,
    block_segments: int = BLOCK_SEGMENTS,
) -> DataFrame:
    """Return `conv_id`, `segment`, `whole`, diagnostics, `cost`, `audit` and the `repaired` turns for each segment.

    The diagnostics are the role `initials`, the `faults` and the distinct turn `numbers`. A row's fault is the first
    that applies: blank, duplicate (same role and text as an earlier row) or truncated (does not end in . ! or ?). Blank
    and duplicate rows are always deleted. The repair minimizes cost over the whole conversation, with ties broken by
    the smallest audit string. A repaired turn has `turn`, `role` and `text`; inserted turns have a null turn number
    and empty text.

    Rows are ordered by turn number, nulls first, with ties broken by role and text. A null role or text is treated as
    empty, repeated rows count as duplicates, and long texts are compared in full. Other columns are ignored, and empty
    input returns no rows.
    """
    if block_segments < 2:
        raise ValueError("A block must join at least two segments.")
    df = turns_df.select(
        "conv_id", "turn", *named(role=sanitize_text("role"), text=sanitize_text())
    )
    df = _with_first_segment(with_segments(df, "text", F.col("text"), segment_turns))
    routes_df = materialize_for_join(
        _find_best_routes(
            _parse_segments(_diagnose_segments(df.filter("NOT whole"))), block_segments
        )
    )
    routed_df = _diagnose_segments(df).join(routes_df, PARTITION_KEYS, "left")

    def apply_edit(step: Column) -> Column:
        row = F.get("rows", step["row"])
        role = F.coalesce(step["role"], row["role"])
        text = F.coalesce(row["text"], F.lit(""))
        return struct_of(turn=row["turn"], role=role, text=text)

    edits_udf = vectorized(
        _compute_edits,
        "cost long, audit string, steps array<struct<row: int, role: string>>",
    )
    stack_tops = F.coalesce("entry", F.lit(START)), F.coalesce("exit", F.lit(END))
    edits_df = routed_df.withColumn(
        "edits", edits_udf("initials", "faults", *stack_tops)
    )
    repair_cols = named(
        cost="edits.cost",
        audit="edits.audit",
        repaired=F.transform("edits.steps", apply_edit),
    )
    return edits_df.select(
        "conversation.conv_id",
        "segment",
        "whole",
        "initials",
        "faults",
        "numbers",
        *repair_cols,
    )


def build_repair_report(segments_df: DataFrame, *aggregates: Column) -> DataFrame:
    """Summarize `repair_conversations` output by `conv_id`: counts, `cost`, `audit` and any additional `aggregates`.

    The counts are `gaps` (missing turn numbers between the first and last turn; null if the count overflows a long),
    rows with each of the FAULTS, and `illegal` role transitions.
    """

    def collect_sorted(value: Column) -> Column:
        return F.sort_array(F.collect_list(struct_of(segment="segment", value=value)))[
            "value"
        ]

    min_turn = F.array_min("numbers")
    max_turn = F.array_max("numbers")
    # Segments can share a turn number only at their boundaries, so only those numbers need deduplicating.
    boundary_turns = F.array_compact(F.array_distinct(F.array(min_turn, max_turn)))
    interior_count = F.sum(F.size("numbers") - F.size(boundary_turns))
    distinct_count = interior_count + F.size(
        F.array_distinct(F.flatten(F.collect_list(boundary_turns)))
    )
    gap_count = coalesce_zero(
        F.max(max_turn).cast("decimal(20)") - F.min(min_turn) + 1 - distinct_count
    ).try_cast("long")
    fault_counts = {
        name: F.sum(F.regexp_count("faults", F.lit(code)))
        for name, code in FAULTS.items()
    }
    illegal_count = F.regexp_count(
        F.array_join(collect_sorted(F.col("initials")), ""),
        F.lit(_INVALID_TRANSITION_PATTERN),
    ).cast("long")
    totals = named(
        illegal=illegal_count,
        cost=F.sum("cost"),
        audit=F.array_join(collect_sorted(F.col("audit")), ""),
    )
    return segments_df.groupBy("conv_id").agg(
        *named(gaps=gap_count, **fault_counts), *totals, *aggregates
    )


def _with_first_segment(df: DataFrame) -> DataFrame:
    """Add `first_segment`, the earliest segment with the row's role and text, for duplicates that span segments."""
    digest = F.when(
        ~F.col("whole"), F.sha2(F.concat_ws(":", F.length("role"), "role", "text"), 256)
    )
    df = df.withColumn("said", F.struct("conversation", digest.alias("digest")))
    segment_ranges_df = (
        df.filter("NOT whole")
        .groupBy("said")
        .agg(*named(first_segment=F.min("segment"), last=F.max("segment")))
    )
    return df.join(
        materialize_for_join(
            segment_ranges_df.filter("first_segment < last").drop("last")
        ),
        "said",
        "left",
    ).drop("said")


def _diagnose_segments(df: DataFrame) -> DataFrame:
    """Collect each segment's `rows` in order, with their role `initials`, `faults` and turn `numbers`."""
    is_duplicate = (
        F.row_number().over(
            Window.partitionBy(*PARTITION_KEYS, "role", "text").orderBy("nth")
        )
        > 1
    )
    fault = (
        F.when(~F.col("text").rlike(_NON_WHITESPACE_PATTERN), BLANK)
        .when(is_duplicate | (F.col("first_segment") < F.col("segment")), DUPLICATE)
        .when(~F.col("text").rlike(_TERMINAL_PUNCTUATION_PATTERN), TRUNCATED)
        .otherwise(SOUND)
    )
    role_initial = F.when(
        F.substring("role", 1, 1).isin(*"sua"), F.substring("role", 1, 1)
    ).otherwise("x")
    flagged_df = with_turn_positions(df, "text", F.col("text")).withColumns(
        {"initial": role_initial, "fault": fault}
    )
    row = F.struct("nth", "turn", "role", "text", "initial", "fault")
    diagnostic_cols = {
        "initials": F.array_join("rows.initial", ""),
        "faults": F.array_join("rows.fault", ""),
        "numbers": F.array_compact(F.array_distinct("rows.turn")),
    }
    return (
        flagged_df.groupBy(*SEGMENT_KEYS)
        .agg(F.sort_array(F.collect_list(row)).alias("rows"))
        .withColumns(diagnostic_cols)
    )


def _parse_segments(segments_df: DataFrame) -> DataFrame:
    """Compute the possible entry-to-exit transitions (`ways`) for each segment."""

    def parse(initials: pa.Array, faults: pa.Array) -> list:
        return [
            list(map(role_grammar.crossings, initials.to_pylist(), faults.to_pylist()))
        ]

    return segments_df.select(
        *PARTITION_KEYS,
        *named(
            ways=vectorized(parse, _TRANSITIONS_SCHEMA)("initials", "faults")["ways"]
        ),
    )


def _find_best_routes(transitions_df: DataFrame, block_segments: int) -> DataFrame:
    """Find each segment's `entry` and `exit` stack tops in the minimum-cost repair of its conversation.

    Consecutive segments are grouped into blocks. If a conversation has multiple blocks, they are routed recursively
    first, with each block treated as one longer segment.
    """
    transitions_df = materialize(transitions_df)
    block_id = F.call_function("div", F.col("segment"), F.lit(block_segments))
    members_df = transitions_df.select(
        "conversation", *named(segment=block_id, member=F.struct("segment", "ways"))
    )
    blocks_df = members_df.groupBy(*PARTITION_KEYS).agg(
        F.sort_array(F.collect_list("member")).alias("members")
    )
    if transitions_df.filter(block_id > 0).isEmpty():
        routed_blocks_df = blocks_df.withColumns(
            {"entry": F.lit(START), "exit": F.lit(END)}
        )
    else:
        block_transitions_df = blocks_df.select(
            *PARTITION_KEYS,
            *named(
                ways=vectorized(_compose_block_transitions, _TRANSITIONS_SCHEMA)(
                    "members.ways"
                )["ways"]
            ),
        )
        routed_blocks_df = blocks_df.join(
            materialize_for_join(
                _find_best_routes(block_transitions_df, block_segments)
            ),
            PARTITION_KEYS,
        )

    def build_segment_route(segment: Column, index: Column) -> Column:
        return struct_of(
            segment=segment, entry=F.get("tops", index), exit=F.get("tops", index + 1)
        )

    stack_tops = vectorized(_resolve_stack_tops, "tops array<string>")(
        "members.ways", "entry", "exit"
    )["tops"]
    return routed_blocks_df.withColumn("tops", stack_tops).select(
        "conversation", F.inline(F.transform("members.segment", build_segment_route))
    )


def _unpack_blocks(blocks: pa.Array) -> Iterator[list[list[Transition]]]:
    return (
        [
            [tuple(transition.values()) for transition in transitions]
            for transitions in block.as_py()
        ]
        for block in blocks
    )


def _compose_block_transitions(blocks: pa.Array) -> list:
    return [[reduce(role_grammar.joined, block) for block in _unpack_blocks(blocks)]]


def _resolve_stack_tops(blocks: pa.Array, entries: pa.Array, exits: pa.Array) -> list:
    return [
        list(
            map(
                role_grammar.cheapest_route,
                _unpack_blocks(blocks),
                entries.to_pylist(),
                exits.to_pylist(),
            )
        )
    ]


def _compute_edits(*columns: pa.Array) -> list:
    results = []
    for initials, faults, entry_state, exit_state in zip(
        *(column.to_pylist() for column in columns)
    ):
        repair = role_grammar.cheapest_repairs(initials, faults, entry_state)[
            exit_state
        ]
        row_indices = count()
        roles = iter(repair.roles)
        steps = []
        for action in repair.audit:
            row_index = None if action == "I" else next(row_indices)
            if action != "D":
                role_initial = next(roles)
                steps.append(
                    (
                        row_index,
                        None if action == "K" else ASSIGNABLE_ROLES[role_initial],
                    )
                )
        results.append((repair.cost, repair.audit, steps))
    return [list(column) for column in zip(*results)]

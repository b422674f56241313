"""Tests for conversation segmentation. All conversations are synthetic."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from citeshelf.llm.conversations import PREFIX_CHARS, with_turn_positions, with_segments
from tests.llm.chats import TURNS_SCHEMA, group_by_conversation, make_random_turns


def segment_and_number_turns(turns_df, segment_turns: int):
    return with_turn_positions(
        with_segments(turns_df, "text", F.col("text"), segment_turns),
        "text",
        F.col("text"),
    )


def test_segments_are_contiguous_ranges_of_sorted_turns(frame):
    shared_prefix_rows = [
        (0, 3, "user", "x" * PREFIX_CHARS + suffix) for suffix in "cabbbbbbba"
    ]
    rows = (
        make_random_turns(seed=0, conversations=30, most_turns=12) + shared_prefix_rows
    )
    result_df = segment_and_number_turns(
        frame(TURNS_SCHEMA, rows).repartition(3), 4
    ).select("conv_id", "segment", "nth", "turn", "role", "text")
    conversations = group_by_conversation(rows)
    expected = [
        (key, *divmod(i, 4), *row)
        for key, turns in conversations.items()
        for i, row in enumerate(turns)
    ]
    assert sorted(result_df.collect()) == expected


@pytest.mark.parametrize(
    ("turn", "text"),
    [
        ("if(id = 0, 1000000000000, id)", "string(id)"),
        ("7L", "string(id)"),
        ("7L", "'Again.'"),
    ],
    ids=["one outlying number", "one number", "one row repeated"],
)
def test_long_conversation_does_not_cause_partition_skew(spark, configure, turn, text):
    configure("spark.sql.adaptive.coalescePartitions.enabled", False)
    turns_df = spark.range(20_000).selectExpr(
        "0L AS conv_id", f"{turn} AS turn", "'user' AS role", f"{text} AS text"
    )
    partition_sizes = dict(
        segment_and_number_turns(turns_df, 100)
        .groupBy(F.spark_partition_id())
        .agg(F.count_if(F.col("nth") < 100))
        .collect()
    )
    assert (
        sum(partition_sizes.values()) == 20_000
        and max(partition_sizes.values()) < 4_000
    )


def test_rejects_zero_segment_size(frame):
    with pytest.raises(ValueError, match="at least one turn"):
        segment_and_number_turns(frame(TURNS_SCHEMA, []), 0)

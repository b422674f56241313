"""Shared table layout for the chat operators: one row per turn, with `conv_id`, `turn`, `role` and its content.

The operators process segments of at most SEGMENT_TURNS consecutive turns, so a very long conversation is distributed
across many tasks. Nearly all conversations fit in a single segment, and those are flagged as `whole`. Rows with a null
ID are grouped into one conversation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from citeshelf.llm.documents import materialize_for_join
from citeshelf.operators.ranking import with_running_total

SEGMENT_TURNS = 256

# Length of the text prefix used to spread rows with the same turn number and role across partitions.
PREFIX_CHARS = 256

PARTITION_KEYS = ["conversation", "segment"]
SEGMENT_KEYS = [*PARTITION_KEYS, "whole"]


def with_segments(
    turns_df: DataFrame, content_col: str, text: Column, segment_turns: int
) -> DataFrame:
    """Add a non-null `conversation` key, a `whole` flag for unsplit conversations, and a zero-based `segment` index.

    Rows are ordered by turn, role, the `text` prefix (`opening`), then `content_col`. Every segment of a conversation
    except the last is full, regardless of turn numbering. A row may represent multiple `copies`; see
    `with_turn_positions`.
    """
    if segment_turns < 1:
        raise ValueError("A segment must hold at least one turn.")
    keyed_df = turns_df.withColumn("conversation", F.struct("conv_id"))
    long_conversations_df = materialize_for_join(
        keyed_df.groupBy("conversation").count().filter(F.col("count") > segment_turns)
    )
    keyed_df = keyed_df.withColumn("opening", F.substring(text, 1, PREFIX_CHARS))
    single_segment_cols = {
        "segment": F.lit(0).cast("long"),
        "copies": F.lit(1),
        "whole": F.lit(True),
    }
    unsplit_df = (
        keyed_df.join(long_conversations_df, "conversation", "left_anti")
        .withColumns(single_segment_cols)
        .drop("opening")
    )
    split_df = _split_into_segments(
        keyed_df.join(long_conversations_df, "conversation", "left_semi"),
        content_col,
        segment_turns,
    )
    return unsplit_df.union(
        split_df.withColumn("whole", F.lit(False)).select(*unsplit_df.columns)
    )


def _split_into_segments(
    df: DataFrame, content_col: str, segment_turns: int
) -> DataFrame:
    """Assign segments by counting duplicates, then ranking in range partitions, so no task sorts a whole conversation."""
    counts_df = df.groupBy(*df.columns).count()
    ranked_df = with_running_total(
        counts_df,
        "count",
        ["turn", "role", "opening"],
        ["conversation"],
        ties=[content_col],
    )
    start = F.col("running_total") - F.col("count")
    end = F.col("running_total")
    segment_size = F.lit(segment_turns)
    segment_ids = F.sequence(
        F.call_function("div", start, segment_size),
        F.call_function("div", end - 1, segment_size),
    )
    copies = F.least(end, (F.col("segment") + 1) * segment_size) - F.greatest(
        start, F.col("segment") * segment_size
    )
    return ranked_df.withColumn("segment", F.explode(segment_ids)).withColumn(
        "copies", copies.cast("int")
    )


def with_turn_positions(
    segmented_df: DataFrame, content_col: str, text: Column
) -> DataFrame:
    """Expand `with_segments` output to one row per turn and add `nth`, its zero-based position within the segment.

    The result is partitioned by PARTITION_KEYS, so grouping by SEGMENT_KEYS needs no further shuffle.
    """
    exploded_copies = F.explode(F.array_repeat(F.lit(0), "copies"))
    turns_df = (
        segmented_df.repartition(*PARTITION_KEYS)
        .withColumn("copy", exploded_copies)
        .drop("copy", "copies")
    )
    sort_cols = ["turn", "role", F.substring(text, 1, PREFIX_CHARS), content_col]
    return turns_df.withColumn(
        "nth",
        F.row_number().over(Window.partitionBy(*PARTITION_KEYS).orderBy(*sort_cols))
        - 1,
    )

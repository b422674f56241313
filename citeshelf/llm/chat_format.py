"""Format conversations as training text and parse that text back, using only native Spark expressions.

A turn is `<|im_start|>role<|im_sep|>content<|im_end|>` followed by a newline. Each content part goes on its own line,
with attachments rendered as numbered placeholders such as `<|image:2|>`. Every special token starts with `<|`, so roles
and texts are escaped by inserting a backslash between those two characters, in addition to any already there.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from citeshelf.functions.columns import ColumnOrName, as_column, named, struct_of
from citeshelf.functions.lists import size_or_zero
from citeshelf.llm.chat_parts import Flattener, text_to_parts
from citeshelf.llm.conversations import (
    SEGMENT_KEYS,
    SEGMENT_TURNS,
    with_turn_positions,
    with_segments,
)
from citeshelf.llm.documents import sanitize_text

TURN_START = "<|im_start|>"
ROLE_END = "<|im_sep|>"
TURN_END = "<|im_end|>\n"
PART_SEPARATOR = "\n"
TRAINED_ROLE = "assistant"

# Three special tokens, the role and the newline.
TOKENS_PER_TURN = 5

DEFAULT_FLATTENER = Flattener()


def escape_special_tokens(text: ColumnOrName) -> Column:
    return F.regexp_replace(text, r"<(?=\\*+\|)", r"<\\")


def unescaped(text: ColumnOrName) -> Column:
    return F.regexp_replace(text, r"<\\(?=\\*+\|)", "<")


def format_conversations(
    turns_df: DataFrame,
    parts: ColumnOrName | None = None,
    flattener: Flattener = DEFAULT_FLATTENER,
    segment_turns: int = SEGMENT_TURNS,
) -> DataFrame:
    """Return `conv_id`, `segment`, `whole`, `formatted`, `loss_spans`, `attachments` and `n_tokens` for each segment.

    Turn content comes from the `parts` column (of type `chat_parts.PARTS_SCHEMA`) if given, otherwise from `text`. Loss
    spans cover only the assistant's text parts, from `start` (inclusive) to `end` (exclusive). Each attachment has its
    placeholder's `start` and `number`, its `kind`, its `uri` and the number of `tokens` it expands to. Offsets are
    zero-based and measured in code points.

    Turns are ordered by turn number, nulls first, with ties broken by role and content. A null role, text or parts list
    is treated as empty, duplicate rows are kept, and long texts are not truncated. Other columns are ignored, and empty
    input returns no rows. Texts of single-segment conversations are shuffled once; those of longer conversations are
    ranked first.
    """
    content_cols = named(
        role=sanitize_text("role"), parts=text_to_parts() if parts is None else parts
    )
    sort_cols = "parts", F.get("parts", 0)["text"]
    positioned_df = with_turn_positions(
        with_segments(
            turns_df.select("conv_id", "turn", *content_cols), *sort_cols, segment_turns
        ),
        *sort_cols,
    )
    exploded_parts = F.posexplode_outer("parts").alias("at", "part")
    parts_df = positioned_df.select(
        *SEGMENT_KEYS,
        "nth",
        "role",
        size_or_zero("parts").alias("n_parts"),
        exploded_parts,
    ).fillna({"at": 0})
    parts_df = parts_df.select(
        *parts_df.drop("part").columns,
        F.inline(F.array(flattener.visit(F.col("part")))),
    )

    running_window = (
        Window.partitionBy(*SEGMENT_KEYS)
        .orderBy("nth", "at")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    is_first_part = F.col("at") == 0
    is_last_part = F.col("at") + 1 >= F.col("n_parts")
    prefix = F.when(
        is_first_part,
        F.concat(F.lit(TURN_START), escape_special_tokens("role"), F.lit(ROLE_END)),
    ).otherwise(PART_SEPARATOR)
    body = F.coalesce(
        escape_special_tokens("text"), F.format_string("<|%s:%d|>", "kind", "number")
    )
    rendered_df = (
        parts_df.withColumn("number", F.count("kind").over(running_window))
        .withColumns(
            {
                "before": prefix,
                "body": body,
                "after": F.when(is_last_part, TURN_END).otherwise(""),
            }
        )
        .withColumn(
            "end",
            F.sum(F.length(F.concat("before", "body", "after"))).over(running_window)
            - F.length("after"),
        )
        .withColumn("start", F.col("end") - F.length("body"))
    )

    def collect_sorted(condition: Column, *fields: ColumnOrName) -> Column:
        return F.sort_array(
            F.collect_list(F.when(condition, F.struct("start", *fields)))
        )

    rendered_parts = collect_sorted(
        F.lit(True), F.concat("before", "body", "after").alias("piece")
    )
    aggregates = named(
        formatted=F.array_join(rendered_parts["piece"], ""),
        loss_spans=collect_sorted(
            F.isnull("kind") & (F.col("role") == TRAINED_ROLE), "end"
        ),
        attachments=collect_sorted(
            F.isnotnull("kind"), "number", "kind", "uri", "tokens"
        ),
        n_tokens=F.sum("tokens") + TOKENS_PER_TURN * F.count_if(is_first_part),
    )
    return (
        rendered_df.groupBy(*SEGMENT_KEYS)
        .agg(*aggregates)
        .select("conversation.conv_id", "*")
        .drop("conversation")
    )


def parse_turns(formatted: ColumnOrName = "formatted") -> Column:
    """Parse formatted text into turns, each with its `role` and the `texts` before, between and after placeholders."""

    def parse_turn(turn: Column) -> Column:
        role = F.substr(
            F.substring_index(turn, ROLE_END, 1), F.lit(len(TURN_START) + 1)
        )
        texts = F.split(F.substring_index(turn, ROLE_END, -1), r"<\|\w+:\d+\|>")
        return struct_of(role=unescaped(role), texts=F.transform(texts, unescaped))

    return F.transform(
        F.array_remove(F.split(formatted, re.escape(TURN_END)), ""), parse_turn
    )


def extract_loss_texts(
    formatted: ColumnOrName = "formatted", spans: ColumnOrName = "loss_spans"
) -> Column:
    """Return the unescaped text covered by each span of the loss mask."""
    text = as_column(formatted)
    return F.transform(
        spans,
        lambda span: unescaped(
            text.substr(span["start"] + 1, span["end"] - span["start"])
        ),
    )

"""License detection using an exact set-similarity join of text blocks and templates, in native Spark expressions.

Blocks are sliding windows two strides long, starting at every stride, so any passage of up to one stride of words is
fully contained in some block, regardless of line wrapping or punctuation. Containment is the fraction of a template's
distinct words found in the block. Words are sorted by ascending document frequency, and the prefix, length and
positional filters (Xiao et al., "Efficient Similarity Joins for Near Duplicate Detection", 2008) prune only pairs that
cannot reach the threshold.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from citeshelf.functions.columns import typed_literal
from citeshelf.llm.documents import (
    ascii_lower,
    select_with_barrier,
    document_key,
    sanitize_text,
)
from citeshelf.llm.license_templates import TEMPLATES, WORD, LicenseTemplate
from citeshelf.operators.joins import prefilter_by_keys
from citeshelf.sources.scratch import materialize

CONTAINMENT_THRESHOLD = 0.85
MIN_STRIDE = 32

_PREFIXES_SCHEMA = """array<struct<word: string, words_from_here: int, needed: int, template: string, label: string,
    phrase: boolean, wording: array<string>, word_set: array<string>>>"""


def scan_licenses(
    documents: DataFrame,
    templates: Sequence[LicenseTemplate] = TEMPLATES,
    threshold: float = CONTAINMENT_THRESHOLD,
) -> DataFrame:
    """Return `doc_id`, `n_words` and the license `matches`, sorted by position, for each row.

    A match has `block_start`, `label`, `template`, `containment` and `places`, the 0-based word offsets where exact
    template matches start. Only offsets in the block's first stride are included, to avoid duplicates. Null or empty
    text has no words and no matches, and duplicate rows get the same result. Word frequency ties are broken
    alphabetically; the order never affects the result. Long text is not truncated, other columns are ignored, and
    empty input produces empty output.
    """
    if not 0 < threshold <= 1 or not all(template.words for template in templates):
        raise ValueError(
            "The threshold must lie in (0, 1] and every template needs a word."
        )
    vocabulary = sorted({word for template in templates for word in template.words})
    stride = max([MIN_STRIDE, *(len(template.words) for template in templates)])
    words = F.regexp_extract_all(ascii_lower(sanitize_text()), F.lit(WORD), 0)
    texts = documents.select(document_key().alias("key"), "text")
    tokenized = select_with_barrier(texts, key="key", words=words)

    present_words = F.array_intersect(
        "words", typed_literal(vocabulary, "array<string>")
    ).alias("present")
    profiles = materialize(
        tokenized.select(
            "key", F.size("words").cast("long").alias("n_words"), present_words
        )
    )
    doc_frequency = dict(
        profiles.select(F.explode("present").alias("word"))
        .groupBy("word")
        .count()
        .collect()
    )
    word_order = sorted(vocabulary, key=lambda word: doc_frequency.get(word, 0))

    def is_candidate(prefix: Column) -> Column:
        has_min_overlap = (
            F.size(F.array_intersect(prefix["word_set"], "present")) >= prefix["needed"]
        )
        return F.array_contains("present", prefix["word"]) & has_min_overlap

    # A document's overlap with a template is an upper bound for its blocks, so most texts skip the second tokenization.
    prefixes = _build_prefix_index(templates, word_order, threshold)
    candidates = prefilter_by_keys(
        texts,
        materialize(profiles.filter(F.exists(prefixes, is_candidate)).select("key")),
    )
    matches = _find_matching_blocks(
        select_with_barrier(candidates, key="key", words=words),
        prefixes,
        word_order,
        stride,
    )
    matches_by_key = matches.groupBy("key").agg(
        F.array_sort(F.collect_set("match")).alias("matches")
    )
    scanned = profiles.join(matches_by_key, "key", "left")
    return scanned.select(
        "key.doc_id", "n_words", F.coalesce("matches", F.array()).alias("matches")
    )


def _build_prefix_index(
    templates: Sequence[LicenseTemplate], word_order: list[str], threshold: float
) -> Column:
    """Index each template by enough of its rarest words that any matching block must contain at least one of them."""
    rank = {word: i for i, word in enumerate(word_order)}
    rows = []
    for template in templates:
        word_set = sorted(set(template.words), key=rank.get)
        min_overlap = (
            len(word_set)
            if template.phrase
            else math.ceil(round(threshold * len(word_set), 9))
        )
        fields = {
            "template": template.text,
            "label": template.label,
            "phrase": template.phrase,
        }
        fields |= {
            "wording": template.words,
            "word_set": word_set,
            "needed": min_overlap,
        }
        for i, word in enumerate(word_set[: len(word_set) - min_overlap + 1]):
            rows.append(fields | {"word": word, "words_from_here": len(word_set) - i})
    return typed_literal(rows, _PREFIXES_SCHEMA)


def _find_matching_blocks(
    tokenized: DataFrame, prefixes: Column, word_order: list[str], stride: int
) -> DataFrame:
    """Return `key` and `match` for matching blocks. A match appears once per prefix word that produced it."""
    starts = F.sequence(
        F.lit(0), F.greatest(F.size("words") - 1, F.lit(0)), F.lit(stride)
    )
    blocks = tokenized.withColumn("block_start", F.explode(starts))
    block = F.slice("words", F.col("block_start") + 1, 2 * stride)
    blocks = select_with_barrier(
        blocks, key="key", block_start="block_start", block=block
    )
    prefix_index = F.broadcast(
        tokenized.sparkSession.range(1).select(F.inline(prefixes))
    )
    candidates = blocks.withColumn("word", F.explode("block")).join(
        prefix_index, "word"
    )

    # Only template words contribute to containment. array_intersect preserves the order of its first argument.
    block_set = F.array_intersect(typed_literal(word_order, "array<string>"), "block")
    candidates = select_with_barrier(
        candidates, block_set=block_set, **{name: name for name in candidates.columns}
    )
    length_filter = F.size("block_set") >= F.col("needed")
    max_overlap = F.least(
        "words_from_here",
        F.size("block_set") - F.array_position("block_set", F.col("word")) + 1,
    )
    overlap = F.size(F.array_intersect("word_set", "block_set"))
    filtered = candidates.filter(
        length_filter & (max_overlap >= F.col("needed")) & (overlap >= F.col("needed"))
    )

    offsets = F.filter(
        F.sequence(F.lit(0), F.lit(stride - 1)),
        lambda offset: F.slice("block", offset + 1, F.size("wording"))
        == F.col("wording"),
    )
    positions = F.transform(
        offsets, lambda offset: (F.col("block_start") + offset).cast("long")
    )
    scored = filtered.withColumns(
        {"containment": overlap / F.size("word_set"), "places": positions}
    )
    matches = scored.filter(~F.col("phrase") | (F.size("places") > 0))
    return matches.select(
        "key",
        F.struct("block_start", "label", "template", "containment", "places").alias(
            "match"
        ),
    )

"""Literal, case-insensitive, whole-word matching of known phrases in free text."""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, MapType, StringType, StructType

from citeshelf.functions.columns import ColumnOrName, typed_literal
from citeshelf.functions.lists import or_empty
from citeshelf.functions.text import WORD_CHARACTERS, fold_case, has_text
from citeshelf.operators.joins import lookup_join, collect_if_small
from citeshelf.sources.scratch import materialize

MAX_INLINE_PHRASES = 2_000

# Java lookbehind uses whole code points only if the pattern contains a supplementary character, hence U+20000.
_WORD_START = f"(?<![{WORD_CHARACTERS}\U00020000])"
_WORD_END = f"(?![{WORD_CHARACTERS}])"


def with_phrases(
    rows: DataFrame, keys: Sequence[str], texts: str, phrases: DataFrame
) -> DataFrame:
    """Add a `found` column with an array of phrase payloads for each element of the `texts` array that has matches.

    `phrases` has a `phrase` column, and its other columns form the payload. `keys` uniquely identify a row. A small
    vocabulary is compiled into one expression to avoid a shuffle; a large one is joined instead.
    """
    payload = F.struct(*phrases.drop("phrase").columns).alias("meaning")
    vocabulary = phrases.filter(has_text("phrase")).select(
        fold_case("phrase").alias("phrase"), payload
    )
    entries = collect_if_small(vocabulary, MAX_INLINE_PHRASES)
    if entries is None:
        return _match_by_join(materialize(rows), keys, texts, vocabulary)
    return rows.withColumn(
        "found", _match_inline(texts, entries, vocabulary.schema["meaning"].dataType)
    )


def _match_inline(
    texts: str, entries: Sequence[Row], payload_type: StructType
) -> Column:
    by_phrase: dict[str, list[dict]] = {}
    for phrase, payload in entries:
        by_phrase.setdefault(phrase, []).append(payload.asDict(recursive=True))

    # The regex captures only the longest phrase at each position, so include the payloads of its whole-word prefixes.
    def expand_prefixes(phrase: str) -> list[dict]:
        boundaries = [
            i for i, character in enumerate(phrase + " ") if not character.isalnum()
        ]
        return [
            payload for end in boundaries for payload in by_phrase.get(phrase[:end], [])
        ]

    payloads = typed_literal(
        {phrase: expand_prefixes(phrase) for phrase in by_phrase},
        MapType(StringType(), ArrayType(payload_type)),
    )
    alternation = (
        "|".join(
            re.escape(phrase) for phrase in sorted(by_phrase, key=len, reverse=True)
        )
        or "(?!)"
    )
    pattern = F.lit(f"{_WORD_START}(?=({alternation}){_WORD_END})")

    def match_text(text: Column) -> Column:
        matches = F.regexp_extract_all(
            fold_case(text, into=set("".join(by_phrase))), pattern, 1
        )
        return F.flatten(F.transform(matches, lambda match: payloads[match]))

    return F.filter(
        F.transform(or_empty(texts), match_text),
        lambda text_payloads: F.size(text_payloads) > 0,
    )


def _tokenize(text: ColumnOrName) -> Column:
    """Split text after every non-word character, so that a phrase is always a sequence of whole tokens."""
    token_pattern = f"[{WORD_CHARACTERS}]*+[^{WORD_CHARACTERS}]"
    return F.regexp_extract_all(F.concat(text, F.lit(" ")), F.lit(token_pattern), 0)


def _match_by_join(
    rows: DataFrame, keys: Sequence[str], texts: str, vocabulary: DataFrame
) -> DataFrame:
    (ngram_sizes,) = vocabulary.agg(F.collect_set(F.size(_tokenize("phrase")))).first()

    def build_ngrams(_: Column, start: Column) -> Column:
        return F.transform(
            typed_literal(ngram_sizes, "array<int>"),
            lambda size: F.regexp_replace(
                F.array_join(F.slice("pieces", start + 1, size), ""), r"(?s).\z", ""
            ),
        )

    ngrams = (
        rows.select(*keys, F.posexplode(texts).alias("_text_pos", "_text"))
        .withColumn("pieces", _tokenize(fold_case("_text")))
        .select(
            *keys,
            "_text_pos",
            F.explode(F.flatten(F.transform("pieces", build_ngrams))).alias("phrase"),
        )
    )
    payloads = vocabulary.groupBy("phrase").agg(
        F.collect_set("meaning").alias("meanings")
    )
    matches = (
        lookup_join(ngrams, payloads, "phrase")
        .groupBy(*keys, "_text_pos")
        .agg(F.flatten(F.collect_set("meanings")).alias("in_text"))
        .groupBy(*keys)
        .agg(F.collect_list("in_text").alias("found"))
    )
    return rows.join(matches, list(keys), "left").withColumn("found", or_empty("found"))

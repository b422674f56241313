from __future__ import annotations

import math
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from citeshelf.functions.json_text import from_json_strict
from citeshelf.functions.numbers import ratio_half_even, ratio_half_up
from citeshelf.functions.text import fold_case, truncate_text, strip, words
from citeshelf.settings import Settings, YearRange


@pytest.fixture
def evaluate(frame):
    def run(column_fn, texts):
        result_df = frame("text string", [(text,) for text in texts]).select(
            "text", column_fn(F.col("text"))
        )
        return dict(result_df.collect())

    return run


def test_ratios_round_the_exact_quotient(frame):
    pairs = [(num, denom) for num in range(130) for denom in (3, 8, 40, 200)] + [
        (10**15 + 1, 8 * 10**15)
    ]
    ratios_df = frame("a bigint, b bigint", pairs).select(
        "*", ratio_half_even("a", "b", 2), ratio_half_up("a", "b", 2)
    )
    for num, denom, half_even, half_up in ratios_df.collect():
        assert half_even == float(round(Fraction(num, denom), 2))
        assert half_up == math.floor(Fraction(100 * num, denom) + Fraction(1, 2)) / 100


def test_ratio_is_null_for_zero_denominator(frame):
    assert (
        frame("a bigint, b bigint", [(1, 0)])
        .select(ratio_half_even("a", "b", 2))
        .first()[0]
        is None
    )


def test_from_json_strict_requires_one_complete_value_matching_schema(evaluate):
    invalid = [
        '["a"',
        '["a"] x',
        '["a"]["b"]',
        '["a"],["b"]',
        '["a"]]',
        "['a']",
        '{"a": 1}',
        "null",
        "",
        " ",
        None,
    ]
    parsed = evaluate(
        lambda text: from_json_strict(text, "array<string>"),
        [' [\n"a", null] ', *invalid],
    )
    assert parsed == {' [\n"a", null] ': ["a", None]} | dict.fromkeys(invalid)


def test_strip_removes_leading_and_trailing_whitespace(evaluate):
    expected = {"\t a\tb\r\n": "a\tb", "\xa0x ": "x", " ": "", None: None}
    assert evaluate(strip, expected) == expected


def test_case_folding_preserves_length(evaluate):
    expected = {
        "İZMİR": "izmir",
        "ΟΔΟΣ": "οδοσ",
        "οδος": "οδοσ",
        "THÉÂTRE": "théâtre",
        "GROẞ groß 𐐀": "groß groß 𐐨",
    }
    assert evaluate(fold_case, expected) == expected


def test_words_are_case_folded_and_deduplicated(evaluate):
    expected = {"Knots, KNOTS & 3 cafés": ["knots", "3", "cafés"], "": [], None: None}
    assert evaluate(words, expected) == expected


def test_truncate_text_counts_code_points(evaluate):
    expected = {"📚" * 5: "📚" * 5, "📚" * 6: "📚📚…"}
    assert (
        evaluate(lambda text: truncate_text(text, longest=5, keep=2), expected)
        == expected
    )


def test_settings_are_read_from_json():
    settings = Settings.from_json(
        """{"home_ids": ["I9"], "links": {"id_prefix": "a", "page_prefix": "b"}, "report_year": 2030, "window_years": 3,
            "fallbacks": [{"institution_id": "I8", "school": "law", "label": "Clinic"}]}"""
    )
    assert (settings.window(), settings.window(2000)) == (
        YearRange(2028, 2030),
        YearRange(1998, 2000),
    )
    assert settings.fallbacks[0].school == "law"


def test_year_range_rejects_start_after_end():
    with pytest.raises(ValueError, match="after"):
        YearRange(2025, 2024)

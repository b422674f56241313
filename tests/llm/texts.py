"""Text data and helpers for the corpus tests. All texts, including toxic examples and credentials, are synthetic."""

from __future__ import annotations

import random
import re
from pathlib import Path

import pyarrow.parquet as pq

SYLLABLES = ["ka", "lo", "mi", "ne", "pu", "ra", "si", "to", "vé", "zü"]

CLASHING_NAMES = (
    "key row words word block count first size position seed item chunk removed content digest found findings score "
    "fingerprint component_id ids text_hash n_tokens overlaps matches toxic label suspects virtual_slot lane"
).split()


def make_text(seed: int, n_words: int) -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(n_words)
    )


def make_lines(seed: int, n_lines: int) -> list[str]:
    return [make_text(1000 * seed + i, 9) for i in range(n_lines)]


def tokenize_ascii(text: str | None) -> list[str]:
    """Split text on ASCII whitespace, lowercasing only A-Z."""
    return re.findall(r"[^\x20\x09-\x0D]+", (text or "").encode().lower().decode())


def read_table_rows(data_dir: Path, table_name: str, *columns: str) -> list[tuple]:
    return list(
        zip(
            *pq.read_table(data_dir / f"{table_name}.parquet", columns=list(columns))
            .to_pydict()
            .values()
        )
    )


PLAIN_TEXT = "\n".join(make_lines(1, 8))
VERY_LONG_TEXT = "\n".join(make_lines(2, 4000))

EDGE_CASE_ROWS = [
    (1, None),
    (2, ""),
    (3, " \t\r\n\n"),
    (4, "Word"),
    (5, PLAIN_TEXT),
    (5, PLAIN_TEXT),
    (6, PLAIN_TEXT),
    (7, make_text(3, 40)),
    (7, make_text(4, 40)),
    (None, make_text(5, 40)),
    (None, None),
    (-8, "ÀÉ Straße İ K 漢字かな 🙂🙂 a\x00b   x y \x0b\x0c é"),
    (2**62, VERY_LONG_TEXT),
    (9, "x" * 50_000),
]

"""Tests for secret scanning. All credentials are fake."""

from __future__ import annotations

import base64
import bz2
import gzip
import hashlib
import lzma
import random
import re
import zlib
from urllib.parse import quote, unquote

import pytest
import zstandard

from citeshelf.llm import secret_layers, secret_scans
from citeshelf.llm.secret_layers import Layer
from citeshelf.llm.secret_scans import RULES, find_secrets, scan_secrets
from tests.comparing import in_order, rows_of
from tests.llm.texts import EDGE_CASE_ROWS, make_text, read_table_rows

SECRET = b'token = "made.up.value"'

BASE_PATTERNS = [
    (
        "assign",
        r"""(?i)(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        8,
    ),
    ("access", r"(AKIA[A-Z0-9]+)", 16),
    ("hex", r"([0-9a-f]+)", 32),
]

ENCODERS = {
    "url": lambda data: quote(data, safe="").encode(),
    "unicode": lambda data: "".join(f"\\u{byte:04x}" for byte in data).encode(),
    "base64": base64.b64encode,
    "utf-16": lambda data: data.decode().encode("utf-16-le"),
    "gzip": lambda data: gzip.compress(data + bytes(99), mtime=0),
    "zlib": lambda data: zlib.compress(data + bytes(99)),
    "bzip2": bz2.compress,
    "xz": lambda data: lzma.compress(data + bytes(999)),
    "zstd": lambda data: zstandard.compress(data[:12] + b"\n" + data + bytes(999)),
}


@pytest.mark.parametrize(
    "layers",
    [
        "url",
        "unicode",
        "base64",
        "url url url",
        "base64 base64 base64 base64",
        "base64 utf-16",
        "base64 bzip2",
        "base64 xz",
        "base64 zstd",
        "url zlib",
        "unicode base64 gzip base64 url",
    ],
)
def test_decodes_nested_encodings(layers):
    encoded = SECRET
    for layer in reversed(layers.split()):
        encoded = ENCODERS[layer](encoded)
    (finding,) = find_secrets(f"é🙂 {encoded.decode()}\nand so on")
    assert (finding.kind, finding.layers) == ("assign", layers.split())
    assert 3 <= finding.start < finding.end <= 3 + len(encoded)


def test_spans_map_to_secret_in_source_text():
    def get_matched_substrings(text: str) -> list[str]:
        return [text[finding.start : finding.end] for finding in find_secrets(text)]

    assert get_matched_substrings("🙂 a%20b?token%3Dmade%2Eup%2Evalue&c=%41") == [
        "made%2Eup%2Evalue"
    ]
    assert get_matched_substrings("secret&#61;\\x6dade.up.valu\\u{65} x") == [
        "\\x6dade.up.valu\\u{65}"
    ]
    prefix, value, suffix = (
        base64.b64encode(part).decode()
        for part in (b"my token=", b"made.up.1", b" and more")
    )
    assert get_matched_substrings(f"see path/{prefix}{value}{suffix}") == [value]
    line_wrapped = base64.encodebytes(
        b"." * 45 + b"my token=made.up.1 and more"
    ).decode()
    assert get_matched_substrings(line_wrapped) == [f"{value[:4]}\n{value[4:]}"]


def test_stops_decoding_at_cycle(monkeypatch):
    def swap_case(layer: Layer) -> list[Layer]:
        return [Layer(("swap",), layer.text.swapcase(), lambda *span: span)]

    monkeypatch.setattr(secret_scans, "unwrapped", swap_case)
    assert find_secrets("akia0123456789ab") == [("access", 0, 16, ["swap"])]


@pytest.fixture
def scanned(monkeypatch) -> list[int]:
    """Record the text length of each scanned layer."""
    lengths, find_matches = [], secret_scans._matches
    monkeypatch.setattr(
        secret_scans,
        "_matches",
        lambda layer: lengths.append(len(layer.text)) or find_matches(layer),
    )
    return lengths


def test_scans_entire_large_archive_in_windows_without_skipping_next_archive(scanned):
    large, small = (
        base64.b64encode(gzip.compress(bytes(padding) + SECRET)).decode()
        for padding in (33 << 20, 99)
    )
    findings = find_secrets(f"{large} {small}")
    assert [(finding.kind, finding.start) for finding in findings] == [
        ("assign", 0),
        ("assign", len(large) + 1),
    ]
    assert max(scanned) < 3 << 20


@pytest.mark.parametrize(
    "inner", ["zstd", "base64 xz", "url bzip2", "unicode gzip", "utf-16 base64 zlib"]
)
def test_decodes_nested_archive_across_window_boundaries(monkeypatch, inner):
    for name, size in {
        "WINDOW_BYTES": 500,
        "OVERLAP_BYTES": 100,
        "PIECE_BYTES": 101,
    }.items():
        monkeypatch.setattr(secret_layers, name, size)
    encoded = make_text(0, 2000).encode() + b" " + SECRET
    for layer in reversed(layers := ["base64", "gzip", *inner.split()]):
        encoded = ENCODERS[layer](encoded)
    assert [
        finding.layers
        for finding in find_secrets(encoded.decode())
        if finding.kind == "assign"
    ] == [layers]


@pytest.mark.parametrize(
    ("padding", "escape"),
    [
        ("x" * 200_000, "%" + "25" * 249 + "3D"),
        ("word " * 40_000, "\\" + "x5c" * 249 + "x3d"),
    ],
    ids=["url", "unicode"],
)
def test_deep_nesting_does_not_rescan_a_long_line(scanned, padding, escape):
    (finding,) = [
        match
        for match in find_secrets(f"{padding}token{escape}made.up.value")
        if match.kind == "assign"
    ]
    assert len(finding.layers) == 250 and sum(scanned) < 6 * len(padding)


def test_spans_match_unescaping_full_text_to_fixed_point():
    parts = [
        "token",
        "%74oken",
        "=",
        "%3D",
        "%253d",
        " ",
        " " * 60,
        "\n",
        "%20",
        "made.up.",
        "made%2Eup%252E",
    ]
    parts += ["x. " * 30]
    rng = random.Random(0)
    for _ in range(2000):
        text = "".join(rng.choices(parts, k=20))
        char_spans, previous_layer = [
            (char, i, i + 1) for i, char in enumerate(text)
        ], None
        leftmost, overlapping = set(), set()
        while (layer := "".join(char for char, _, _ in char_spans)) != previous_layer:
            for spans, pattern in (
                (leftmost, RULES[0].pattern),
                (overlapping, f"(?={RULES[0].pattern})"),
            ):
                value_spans = [
                    match.span(1)
                    for match in re.finditer(pattern, layer)
                    if len(match[1]) >= 8
                ]
                spans |= {
                    (char_spans[start][1], char_spans[end - 1][2])
                    for start, end in value_spans
                }
            units = re.finditer("(?s)%[0-9A-Fa-f]{2}|.", layer)
            char_spans = [
                (
                    unquote(unit[0]),
                    char_spans[unit.start()][1],
                    char_spans[unit.end() - 1][2],
                )
                for unit in units
            ]
            previous_layer = layer
        assert (
            leftmost
            <= {(finding.start, finding.end) for finding in find_secrets(text)}
            <= overlapping
        ), repr(text)


def reference_digest(doc_id: int, text: str | None) -> tuple:
    findings = sorted(
        (match.start(), rule_index, f"{kind}:{match.start()}:{match.end()}")
        for rule_index, (kind, pattern, min_length) in enumerate(BASE_PATTERNS)
        for match in re.finditer(pattern, text or "", re.ASCII)
        if len(match[1]) >= min_length
    )
    counts = [sum(rule_index == i for _, rule_index, _ in findings) for i in range(3)]
    return (
        doc_id,
        *counts,
        hashlib.sha256(",".join(span for *_, span in findings).encode()).hexdigest(),
    )


def test_edge_case_rows_and_empty_tables(documents, odd_documents):
    assert rows_of(scan_secrets(odd_documents)) == in_order(
        (doc_id, []) for doc_id, _ in EDGE_CASE_ROWS
    )
    assert scan_secrets(documents([])).isEmpty()

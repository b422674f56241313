"""Detect credentials in plaintext or in arbitrarily nested URL, Unicode, base64 and compression layers."""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame

from citeshelf.llm.batches import vectorized
from citeshelf.llm.documents import sanitize_text
from citeshelf.llm.secret_layers import ANY_ENCODING, Layer, Span, unwrapped


class Rule(NamedTuple):
    """Detection rule whose single capture group is the secret, provided it has at least `min_length` characters.

    Patterns must be compatible with both Python and RE2.
    """

    kind: str
    pattern: str
    min_length: int = 1


RULES = (
    Rule(
        "assign",
        r"""(?i:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        8,
    ),
    Rule("access", r"(AKIA[A-Z0-9]{12,})"),
    Rule("hex", r"([0-9a-f]{32,})"),
    Rule("private_key", r"(-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----)"),
    Rule("url_password", r"://[A-Za-z0-9._~-]+:([A-Za-z0-9._~!$&*+=-]+)@", 6),
)
KINDS = tuple(rule.kind for rule in RULES)

_PREFILTER_PATTERN = "|".join([*(rule.pattern for rule in RULES), ANY_ENCODING])


class Finding(NamedTuple):
    kind: str
    start: int
    end: int
    layers: list[str]


def scan_secrets(documents: DataFrame, with_keywords: bool = False) -> DataFrame:
    """Scan each row with `find_secrets` and return `doc_id` and `findings`, without a shuffle.

    Null or empty text yields no findings, and duplicate rows get identical findings. Long texts are scanned in full,
    other columns are ignored, and empty input returns no rows. Secret values are not returned.
    """

    def scan_batch(texts: pa.Array) -> list:
        findings = [[] for _ in range(len(texts))]
        for i in np.flatnonzero(
            pc.match_substring_regex(texts, _PREFILTER_PATTERN).to_numpy(
                zero_copy_only=False
            )
        ):
            findings[i] = find_secrets(texts[i].as_py(), with_keywords)
        return [findings]

    scan_udf = vectorized(
        scan_batch,
        "findings array<struct<kind: string, start: long, end: long, layers: array<string>>>",
    )
    return documents.select(
        "doc_id", scan_udf(sanitize_text())["findings"].alias("findings")
    )


def find_secrets(text: str, with_keywords: bool = False) -> list[Finding]:
    """Find the secrets in a text, sorted by start, kind and end.

    Each finding's `layers` is the shortest encoding chain that exposes it, outermost first. Spans are end-exclusive
    code point offsets into `text`.

    Layers are decoded until no new ones appear. Cycles (same text as an ancestor) and duplicates (same content and
    source span as an earlier layer) are skipped. The worklist holds one layer per depth, so large archives take time
    but little memory.

    An assignment's span covers only its value, or the whole match including the keyword if `with_keywords` is set.
    """
    findings: dict[tuple[int, int, int], list[str]] = {}
    worklist = [((), iter([Layer((), text, lambda *span: span)]), {})]
    while worklist:
        ancestors, layers, depths_seen = worklist[-1]
        layer = next(layers, None)
        if layer is None:
            worklist.pop()
            continue
        if not layer.text or any(layer.text == outer.text for outer in ancestors):
            continue
        layer_chain = (*ancestors, layer)
        encodings = [encoding for outer in layer_chain for encoding in outer.encodings]
        digest = xxhash.xxh128_digest(layer.text.encode(errors="surrogatepass"))
        dedup_key = _to_original_span((0, len(layer.text)), layer_chain), digest
        if layer.sequel:
            # Scope deduplication to this window: identical windows may have different continuations, and a window's
            # child layers need not be tracked once it has been scanned.
            depths_seen = {}
        if depths_seen.get(dedup_key, math.inf) > len(encodings):
            depths_seen[dedup_key] = len(encodings)
            for kind, match in _matches(layer):
                span = (
                    match.span()
                    if with_keywords and kind == "assign"
                    else match.span(1)
                )
                start, end = _to_original_span(span, layer_chain)
                finding_key = start, KINDS.index(kind), end
                findings[finding_key] = min(
                    findings.get(finding_key, encodings), encodings, key=len
                )
            worklist.append((layer_chain, iter(unwrapped(layer)), depths_seen))
    return [
        Finding(KINDS[kind], start, end, layers)
        for (start, kind, end), layers in sorted(findings.items())
    ]


def _matches(layer: Layer) -> Iterator[tuple[str, re.Match]]:
    for rule in RULES:
        for match in re.finditer(rule.pattern, layer.text, re.ASCII):
            if len(match[1]) >= rule.min_length and layer.is_new(*match.span()):
                yield rule.kind, match


def _to_original_span(span: Span, layer_chain: tuple[Layer, ...]) -> Span:
    for layer in reversed(layer_chain):
        span = layer.origin(*span)
    return span

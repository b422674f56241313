"""Decoders that each remove one encoding layer from parts of a text and map the result back to source offsets.

Decoded bytes are stored as Latin-1 text, one character per byte, so binary layers can be scanned like text. Compressed
streams are decompressed in overlapping windows, so they are read in full with bounded memory. A nested stream that
extends past the end of a window continues reading from that window's `sequel`.
"""

from __future__ import annotations

import base64
import bz2
import lzma
import re
import sys
import zlib
from array import array
from bisect import bisect_left, bisect_right
from collections import deque
from collections.abc import Callable, Iterator, Sequence
from contextlib import suppress
from dataclasses import dataclass
from functools import partial
from itertools import accumulate, islice

import zstandard

Span = tuple[int, int]

URL_ESCAPE = r"%([0-9A-Fa-f]{2})"
UNICODE_ESCAPE = (
    r"[\\%]u([0-9A-Fa-f]{4})|\\u\{([0-9A-Fa-f]{1,6})\}|\\U([0-9A-Fa-f]{8})|\\x([0-9A-Fa-f]{2})"
    r"|&#[xX]([0-9A-Fa-f]{1,6});|&#(?P<decimal>[0-9]{1,7});"
)
# The shortest secret is 14 bytes including its keyword, or 19 base64 characters.
UTF16_RUN = r"[\x20-\x7E](?:\x00[\x20-\x7E]){13,}"
BASE64_RUN = r"(?=[A-Za-z0-9+/_-]{19})(?:(?:[A-Za-z0-9+/]{60,}\r?\n)+[A-Za-z0-9+/]*|[A-Za-z0-9+/_-]+)"

# Prefilter that matches any text containing an encoded layer. Compatible with both Python and RE2.
ANY_ENCODING = "|".join([URL_ESCAPE, UNICODE_ESCAPE, UTF16_RUN, "[A-Za-z0-9+/_-]{19}"])

WINDOW_BYTES = 2 << 20
OVERLAP_BYTES = PIECE_BYTES = 64 << 10

# Enough context to include a plaintext keyword or private key header next to an escape sequence.
CONTEXT_CHARS = 48

_BETWEEN_KEYWORD_AND_VALUE = " :=\"'"
_REST_OF_WORD_AND_VALUE = re.compile(f"([^ \n]*)[{_BETWEEN_KEYWORD_AND_VALUE}]*[^ \n]*")
_LONGEST_ESCAPE = len(r"\U0010FFFF")

# Magic bytes for each compression format.
_MAGIC = re.compile(
    r"(?P<gzip>\x1f\x8b\x08)|(?P<zlib>\x78[\x01\x5e\x9c\xda])|(?P<bzip2>BZh[1-9]1AY&SY)"
    r"|(?P<xz>\xfd7zXZ\x00)|(?P<zstd>\x28\xb5\x2f\xfd)"
)


class _ZstdDecompressor:
    """Zstandard decompressor with a zlib-style interface.

    The underlying decompressor has no output limit, so input is fed in slices that expand to at most one megabyte.
    """

    STEP = 32

    def __init__(self) -> None:
        self._frame = zstandard.ZstdDecompressor().decompressobj()
        self.eof = False
        self.unconsumed_tail = b""
        self.unused_data = b""

    def decompress(self, data: bytes, limit: int) -> bytearray:
        content, offset = bytearray(), 0
        while offset < len(data) and len(content) < limit and not self.eof:
            content += self._frame.decompress(data[offset : offset + self.STEP])
            offset, self.eof = offset + self.STEP, self._frame.eof
        self.unconsumed_tail = data[offset:]
        if self.eof:
            self.unused_data = self._frame.unused_data + self.unconsumed_tail
        return content


_DECOMPRESSORS = {
    "gzip": lambda: zlib.decompressobj(zlib.MAX_WBITS | 16),
    "zlib": zlib.decompressobj,
    "bzip2": bz2.BZ2Decompressor,
    "xz": lzma.LZMADecompressor,
    "zstd": _ZstdDecompressor,
}


@dataclass(frozen=True)
class Layer:
    """The `text` produced by decoding `encodings`. `origin` maps a decoded span to its span in the parent layer.

    If only some characters were decoded, `changed` lists their positions. If the text is truncated at a window
    boundary, `sequel` yields the remainder in chunks.
    """

    encodings: tuple[str, ...]
    text: str
    origin: Callable[[int, int], Span]
    changed: Sequence[int] | None = None
    sequel: Callable[[], Iterator[str]] | None = None

    def is_new(self, start: int, end: int) -> bool:
        """Return whether the span contains any characters decoded by this layer."""
        return self.changed is None or bisect_left(self.changed, start) < bisect_left(
            self.changed, end
        )

    def read_from(self, start: int) -> Iterator[str]:
        for offset in range(start, len(self.text), PIECE_BYTES):
            yield self.text[offset : offset + PIECE_BYTES]
        if self.sequel:
            yield from self.sequel()

    def continued(
        self, end: int, decode: Callable[..., Iterator[str]]
    ) -> Callable[[], Iterator[str]] | None:
        """Return a continuation for a child layer decoded up to `end`, if the window boundary may have truncated it."""
        maybe_truncated = self.sequel and end + _LONGEST_ESCAPE >= len(self.text)
        return (lambda: decode(self.read_from(end))) if maybe_truncated else None


def unwrapped(layer: Layer) -> Iterator[Layer]:
    """Lazily yield child layers by decoding escape sequences, UTF-16, base64 and compressed streams."""
    for encoding, escape in (("url", URL_ESCAPE), ("unicode", UNICODE_ESCAPE)):
        spans = _find_escaped_spans(layer, re.compile(escape))
        yield from (
            _decode_escaped_layer(layer, *span, encoding, escape)
            for span in spans
            if layer.is_new(*span)
        )
    if "\x00" in layer.text:
        yield from (
            _decode_utf16_layer(layer, run)
            for run in re.finditer(UTF16_RUN, layer.text)
            if layer.is_new(*run.span())
        )
    for run in re.finditer(BASE64_RUN, layer.text):
        if layer.is_new(*run.span()):
            # Try every alignment, since unrelated leading characters shift the four-character base64 groups.
            yield from (_decode_base64_layer(layer, run, offset) for offset in range(4))
    if layer.encodings:
        for magic in _MAGIC.finditer(layer.text):
            yield from _iter_decompressed_windows(layer, magic.start(), magic.lastgroup)


def _decompress_stream(
    layer: Layer, start: int, kind: str
) -> Iterator[tuple[str, int]]:
    """Yield decompressed chunks with the end offset of the input consumed so far. Stop silently on corrupt data."""
    decompressor, end = _DECOMPRESSORS[kind](), start
    with suppress(zlib.error, lzma.LZMAError, zstandard.ZstdError, OSError):
        for chunk in layer.read_from(start):
            data, end, has_output = (
                chunk.encode("latin-1", "replace"),
                end + len(chunk),
                True,
            )
            while has_output:
                content = decompressor.decompress(data, PIECE_BYTES)
                yield content.decode("latin-1"), end - len(decompressor.unused_data)
                if decompressor.eof:
                    return
                data, has_output = getattr(decompressor, "unconsumed_tail", b""), bool(
                    content
                )


def _iter_decompressed_windows(layer: Layer, start: int, kind: str) -> Iterator[Layer]:
    """Yield overlapping windows of a decompressed stream.

    Every decoded span maps to the entire compressed input, whose end offset is found in an initial pass.
    """

    def iter_chunks(start_index: int) -> Iterator[str]:
        return (
            content
            for content, _ in islice(
                _decompress_stream(layer, start, kind), start_index, None
            )
        )

    def to_source_span(*_: int) -> Span:
        return start, min(last_chunk[0][1], len(layer.text))

    last_chunk = deque(_decompress_stream(layer, start, kind), maxlen=1)
    window = ""
    for index, chunk in enumerate(iter_chunks(0)):
        if len(window) >= WINDOW_BYTES:
            yield Layer(
                (kind,), window, to_source_span, sequel=partial(iter_chunks, index)
            )
            window = window[-OVERLAP_BYTES:]
        window += chunk
    yield Layer((kind,), window, to_source_span)


def _find_safe_split(text: str) -> int:
    """Return an offset at which streamed text can be split without breaking an escape sequence."""
    escape_start = max(text.rfind(prefix, -_LONGEST_ESCAPE) for prefix in "%\\&")
    return len(text) if escape_start < 0 else escape_start


def _find_escaped_spans(layer: Layer, escape: re.Pattern) -> list[Span]:
    """Return spans of words containing escapes, with enough context to cover a secret. Spans that touch are merged."""
    text, spans, cursor = layer.text, [], 0
    limit = _find_safe_split(text) if layer.sequel else len(text)
    while match := escape.search(text, cursor, limit):
        word_start = max(
            cursor,
            *(text.rfind(separator, cursor, match.start()) + 1 for separator in " \n"),
        )
        while (
            word_start > cursor and text[word_start - 1] in _BETWEEN_KEYWORD_AND_VALUE
        ):
            word_start -= 1
        start = (
            spans.pop()[0]
            if spans and spans[-1][1] >= word_start - CONTEXT_CHARS
            else max(word_start - CONTEXT_CHARS, 0)
        )
        suffix_match = _REST_OF_WORD_AND_VALUE.match(text, match.end())
        cursor = suffix_match.end(1)
        spans.append(
            (start, min(max(cursor + CONTEXT_CHARS, suffix_match.end()), limit))
        )
    return spans


def _decode_escape(found: re.Match) -> str:
    return chr(
        min(
            int(found[found.lastindex], 10 if found.lastgroup == "decimal" else 16),
            sys.maxunicode,
        )
    )


def _decode_escaped_layer(
    layer: Layer, start: int, end: int, encoding: str, escape: str
) -> Layer:
    segment = layer.text[start:end]
    positions = array("q")
    shifts = array("q", [0])
    extra_layers = 0
    if encoding == "url" and not layer.sequel:
        # Layers that only turn %25 into the % of the next escape expose no secrets, so decode them in one pass.
        extra_layers = min(
            len(match[1]) // 2
            for match in re.finditer("%((?:25)*)[0-9A-Fa-f]{2}", segment)
        )
        escape = escape.replace("%", f"%(?:25){{{extra_layers}}}")

    def decode_and_track(found: re.Match) -> str:
        positions.append(found.start() - shifts[-1])
        shifts.append(shifts[-1] + len(found[0]) - 1)
        return _decode_escape(found)

    def to_source_span(*span: int) -> Span:
        return tuple(
            start + offset + shifts[bisect_left(positions, offset)] for offset in span
        )

    def decode(chunks: Iterator[str]) -> Iterator[str]:
        buffer = ""
        for chunk in chunks:
            buffer += chunk
            split_offset = _find_safe_split(buffer)
            yield re.sub(escape, _decode_escape, buffer[:split_offset])
            buffer = buffer[split_offset:]
        yield re.sub(escape, _decode_escape, buffer)

    encodings = (encoding,) * (extra_layers + 1)
    return Layer(
        encodings,
        re.sub(escape, decode_and_track, segment),
        to_source_span,
        positions,
        layer.continued(end, decode),
    )


def _decode_utf16_layer(layer: Layer, run: re.Match) -> Layer:
    def to_source_span(start: int, end: int) -> Span:
        return run.start() + 2 * start, run.start() + 2 * end - 1

    def decode(chunks: Iterator[str]) -> Iterator[str]:
        offset = 1
        for chunk in chunks:
            yield chunk[offset::2]
            offset = (offset + len(chunk)) % 2

    return Layer(
        ("utf-16",),
        run[0][::2],
        to_source_span,
        sequel=layer.continued(run.end(), decode),
    )


def _from_base64(digits: str) -> str:
    return base64.urlsafe_b64decode(
        digits[: len(digits) - (len(digits) % 4 == 1)] + "=="
    ).decode("latin-1")


def _decode_base64_layer(layer: Layer, run: re.Match, offset: int) -> Layer:
    lines = list(re.finditer(r"[^\r\n]+", run[0]))
    line_offsets = [0, *accumulate(len(line[0]) for line in lines[:-1])]
    digits = "".join(line[0] for line in lines)[offset:]

    def to_source_offset(digit_index: int) -> int:
        line = bisect_right(line_offsets, offset + digit_index) - 1
        return (
            run.start()
            + lines[line].start()
            + offset
            + digit_index
            - line_offsets[line]
        )

    def to_source_span(start: int, end: int) -> Span:
        return (
            to_source_offset(8 * start // 6),
            to_source_offset((8 * end - 1) // 6) + 1,
        )

    def decode(chunks: Iterator[str]) -> Iterator[str]:
        buffer = digits
        for chunk in chunks:
            valid_prefix = re.match(r"[A-Za-z0-9+/_\r\n-]*", chunk)[0]
            partial_group = buffer[len(buffer) // 4 * 4 :]
            buffer = partial_group + "".join(valid_prefix.split())
            yield _from_base64(buffer)[len(_from_base64(partial_group)) :]
            if len(valid_prefix) < len(chunk):
                return

    return Layer(
        ("base64",),
        _from_base64(digits),
        to_source_span,
        sequel=layer.continued(run.end(), decode),
    )

"""Schema for the typed content parts of a turn, and a visitor that flattens them."""

from __future__ import annotations

from abc import ABC, abstractmethod
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from citeshelf.functions.columns import ColumnOrName, struct_of
from citeshelf.llm.documents import sanitize_text

PART_FIELDS = {
    "type": "string",
    "text": "string",
    "uri": "string",
    "width": "int",
    "height": "int",
    "seconds": "double",
    "pages": "int",
}
PARTS_SCHEMA = f"array<struct<{', '.join(map(': '.join, PART_FIELDS.items()))}>>"


def text_to_parts(text: ColumnOrName = "text") -> Column:
    """Wrap plain text in a single-element array matching PARTS_SCHEMA."""
    null_fields = {
        name: F.lit(None).cast(data_type) for name, data_type in PART_FIELDS.items()
    }
    return F.array(
        struct_of(**null_fields | {"type": F.lit("text"), "text": sanitize_text(text)})
    )


class PartVisitor(ABC):
    """Builds a single expression that dispatches on part type. Null and untyped parts are treated as text."""

    def visit(self, part: Column) -> Column:
        return (
            F.when(part["type"].isNull() | (part["type"] == "text"), self.text(part))
            .when(part["type"] == "image", self.image(part))
            .when(part["type"] == "audio", self.audio(part))
            .when(part["type"] == "document", self.document(part))
            .otherwise(self.other(part))
        )

    @abstractmethod
    def text(self, part: Column) -> Column: ...

    @abstractmethod
    def image(self, part: Column) -> Column: ...

    @abstractmethod
    def audio(self, part: Column) -> Column: ...

    @abstractmethod
    def document(self, part: Column) -> Column: ...

    @abstractmethod
    def other(self, part: Column) -> Column: ...


@dataclass(frozen=True)
class Flattener(PartVisitor):
    """Flattens a part to its `text`, or to its placeholder `kind` and `uri`, along with an estimate of its `tokens`.

    An attachment counts as the tokens its placeholder expands to, or as `unmeasured_tokens` if its type is unknown or
    its size is missing or non-positive. Text counts as one token per word or punctuation mark; override `text` for a
    more accurate count.
    """

    patch_pixels: int = 28
    tokens_per_second: float = 25.0
    tokens_per_page: int = 768
    unmeasured_tokens: int = 256

    def text(self, part: Column) -> Column:
        text = sanitize_text(part["text"])
        null_string = F.lit(None).cast("string")
        token_count = F.regexp_count(text, F.lit(r"[\p{L}\p{M}\p{N}]++|\S")).cast(
            "long"
        )
        return struct_of(
            text=text, kind=null_string, uri=null_string, tokens=token_count
        )

    def image(self, part: Column) -> Column:
        patches_x, patches_y = (
            F.greatest(F.ceil(part[dimension] / self.patch_pixels), F.lit(0))
            for dimension in ("width", "height")
        )
        return self._attachment("image", part, patches_x * patches_y)

    def audio(self, part: Column) -> Column:
        return self._attachment(
            "audio",
            part,
            F.ceil(part["seconds"] * self.tokens_per_second).try_cast("int"),
        )

    def document(self, part: Column) -> Column:
        return self._attachment(
            "document", part, part["pages"].cast("long") * self.tokens_per_page
        )

    def other(self, part: Column) -> Column:
        return self._attachment("file", part, F.lit(0))

    def _attachment(self, kind: str, part: Column, estimated_tokens: Column) -> Column:
        token_count = (
            F.when(estimated_tokens > 0, estimated_tokens)
            .otherwise(self.unmeasured_tokens)
            .cast("long")
        )
        return struct_of(
            text=F.lit(None).cast("string"),
            kind=F.lit(kind),
            uri=part["uri"],
            tokens=token_count,
        )

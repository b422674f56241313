"""JSON parsing for string columns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from citeshelf.functions.columns import ColumnOrName, let

STANDARD_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def from_json_strict(text: ColumnOrName, data_type: str) -> Column:
    """Parse `text` as exactly one complete JSON value of the given type, or return null.

    Plain `from_json` ignores content after the first value, accepts a single object as a one-element array and
    may return a partial result for truncated input. Wrapping the text in an envelope makes each of these a parse
    error, unless the trailing content closes the envelope's array. The same content cannot also close an object,
    so a second check wraps the text in one.
    """
    envelope = F.concat(F.lit('{"values":['), text, F.lit('],"complete":true}'))
    parsed = F.from_json(
        envelope, f"values array<{data_type}>, complete boolean", STANDARD_JSON
    )
    is_single = (
        F.array_size(F.json_object_keys(F.concat(F.lit('{"value":'), text, F.lit("}"))))
        == 1
    )
    return let(
        parsed,
        lambda x: F.when(
            x["complete"] & (F.size(x["values"]) == 1) & is_single,
            F.get(x["values"], 0),
        ),
    )

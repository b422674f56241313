"""Utilities for running NumPy code on text columns inside Spark tasks, in batches of bounded byte size."""

from __future__ import annotations

import ctypes
import itertools
import sys
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from citeshelf.workers import lengths_to_offsets, ship_library

# Intermediate arrays are tens of times larger than the input text.
SLICE_BYTES = 2 << 20

SEPARATOR, LETTER, MARK = range(3)
WHITESPACE_SEPARATED = bytes(
    SEPARATOR if byte in b" \t\n\v\f\r" else LETTER for byte in range(256)
)
END_OF_TEXT = "\n"


def to_utf8_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated UTF-8 bytes of the texts and their boundary offsets."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_code_points(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated code points of the texts and their boundary offsets."""
    code_points = np.frombuffer(
        to_utf8_bytes(texts)[0].tobytes().decode().encode("utf-32-le"), np.int32
    )
    return code_points, lengths_to_offsets(pc.utf8_length(texts).to_numpy())


def from_utf8_bytes(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a string array from UTF-8 bytes and offsets. Inverse of `to_utf8_bytes`."""
    return pa.LargeStringArray.from_buffers(
        len(offsets) - 1, pa.py_buffer(offsets), pa.py_buffer(data)
    )


def append_suffix(texts: pa.Array, suffix: str) -> pa.Array:
    return pc.binary_join_element_wise(
        texts, pa.scalar("", texts.type), pa.scalar(suffix, texts.type)
    )


def distinct(strings: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Dictionary-encode the strings, returning the distinct values and each input's index into them."""
    encoded = pc.dictionary_encode(strings)
    return encoded.dictionary, encoded.indices.to_numpy()


@dataclass(frozen=True)
class Tokens:
    """Tokens for a batch of texts. Text i has the tokens `strings[bounds[i]:bounds[i + 1]]`, ending in END_OF_TEXT."""

    strings: pa.Array
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, byte_kinds: bytes = WHITESPACE_SEPARATED) -> Tokens:
        """Tokenize texts into runs of LETTER bytes and single MARK bytes, using the 256-entry table `byte_kinds`."""
        data, offsets = to_utf8_bytes(append_suffix(texts, END_OF_TEXT))
        kinds = np.frombuffer(bytearray(data).translate(byte_kinds), np.uint8)
        kinds[offsets[1:] - 1] = MARK
        is_token_byte = kinds != SEPARATOR
        is_token_start = is_token_byte & (
            (kinds == MARK) | (np.roll(kinds, 1) != LETTER)
        )
        strings = from_utf8_bytes(
            data[is_token_byte],
            np.flatnonzero(np.append(is_token_start[is_token_byte], True)),
        )
        return cls(strings, np.searchsorted(np.flatnonzero(is_token_start), offsets))

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.bounds)

    @property
    def owners(self) -> np.ndarray:
        """The index of the text that each token belongs to."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    def sums(self, values: np.ndarray) -> np.ndarray:
        """Sum per-token values for each text."""
        return np.add.reduceat(values, self.bounds[:-1])


def _row_bytes(column: pa.Array) -> np.ndarray:
    if pa.types.is_list(column.type):
        return 8 * pc.list_value_length(column).fill_null(0).to_numpy().astype(np.int64)
    if column.type in (pa.string(), pa.large_string()):
        return pc.binary_length(column).fill_null(0).to_numpy().astype(np.int64)
    return np.full(len(column), 8)


def _slice_by_bytes(
    columns: Sequence[pa.Array], max_bytes: int
) -> Iterator[list[pa.Array]]:
    """Split columns at row boundaries into slices that exceed `max_bytes` by less than one row."""
    slice_ids = lengths_to_offsets(sum(map(_row_bytes, columns)))[:-1] // max_bytes
    boundaries = [*np.flatnonzero(np.diff(slice_ids, prepend=-1)), len(slice_ids)]
    return (
        [column[start:stop] for column in columns]
        for start, stop in itertools.pairwise(boundaries)
    )


def _to_record_batch(columns: Sequence, schema: pa.Schema) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays(list(columns), schema=schema)


def release_memory() -> None:
    """Release freed memory to the OS. Workers are reused across tasks and would otherwise retain their peak usage."""
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux" and (
        malloc_trim := getattr(ctypes.CDLL(None), "malloc_trim", None)
    ):
        malloc_trim(0)


def vectorized(
    func: Callable[..., Sequence], schema_ddl: str, max_bytes: int = SLICE_BYTES
) -> Callable[..., Column]:
    """Create an Arrow UDF that returns a struct. `func` maps Arrow arrays to one array per field of `schema_ddl`."""
    ship_library(SparkSession.active())
    spark_schema = StructType.fromDDL(schema_ddl)
    arrow_schema = to_arrow_schema(spark_schema)

    def apply_in_slices(*columns):
        results = [
            _to_record_batch(func(*chunk), arrow_schema).to_struct_array()
            for chunk in _slice_by_bytes(columns, max_bytes)
        ]
        release_memory()
        return pa.chunked_array(results, pa.struct(arrow_schema)).combine_chunks()

    return F.arrow_udf(apply_in_slices, spark_schema)


def map_partitions(
    df: DataFrame,
    func: Callable[[Iterator[list[pa.Array]]], Iterable[Sequence]],
    schema_ddl: str,
    max_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Apply `mapInArrow` with a function that consumes and yields lists of columns."""
    ship_library(df.sparkSession)
    spark_schema = StructType.fromDDL(schema_ddl)
    arrow_schema = to_arrow_schema(spark_schema)

    def apply_in_slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunks = (
            chunk
            for batch in batches
            for chunk in _slice_by_bytes(batch.columns, max_bytes)
        )
        yield from (_to_record_batch(columns, arrow_schema) for columns in func(chunks))
        release_memory()

    return df.mapInArrow(apply_in_slices, spark_schema)

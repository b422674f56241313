"""Distributed SentencePiece encoding and decoding. Encoding runs as a max-plus parallel scan.

Large documents are split into chunks at arbitrary character offsets. Tasks reduce each chunk to a transfer matrix
between the pieces that may span its two boundaries. Multiplying a document's matrices resolves the boundary pieces,
and each chunk is then encoded independently. Documents that fit in one chunk are encoded directly, without a shuffle.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from citeshelf.functions.columns import ColumnOrName, as_column
from citeshelf.llm.batches import (
    map_partitions,
    lengths_to_offsets,
    to_utf8_bytes,
    vectorized,
)
from citeshelf.llm.documents import materialize_for_join, sanitize_text
from citeshelf.llm.piece_lattice import (
    find_boundary_states,
    encode_normalized,
    transfer_matrix,
)
from citeshelf.llm.piece_model import PieceModel
from citeshelf.sources.files import Location
from citeshelf.sources.scratch import materialize

DEFAULT_MODEL = "piece_bpe_32k.model"
CHUNK_CHARS = 32_768
TASK_CHARS = 64 << 20

# A lattice has several edges per character, so it uses about 100 times the memory of its input text.
LATTICE_BYTES = 512 << 10


def load_model(spark: SparkSession, path: str | None = None) -> Broadcast[PieceModel]:
    """Load and broadcast a model from any Spark-readable path. Defaults to DEFAULT_MODEL in the local TOKENIZER_DIR."""
    if not path and "TOKENIZER_DIR" not in os.environ:
        raise ValueError(
            f"Name a SentencePiece model, or set TOKENIZER_DIR to a folder that holds {DEFAULT_MODEL}."
        )
    path = (
        path or f"file://{os.path.abspath(os.environ['TOKENIZER_DIR'])}/{DEFAULT_MODEL}"
    )
    return spark.sparkContext.broadcast(
        _load_validated_model(Location(spark, path).read_bytes())
    )


@lru_cache(maxsize=1)
def _load_validated_model(serialized: bytes) -> PieceModel:
    model = PieceModel(serialized)
    samples = list(model.pieces)
    if _encode_texts(model, samples).to_pylist() != model.processor.encode(
        samples, num_threads=1
    ):
        raise ValueError(
            "The model has rules beyond its pieces' scores, such as user-defined symbols."
        )
    return model


def _encode_texts(model: PieceModel, texts: list[str]) -> pa.Array:
    return encode_normalized(
        model, pa.array([model.normalize(text) for text in texts], pa.large_string())
    )


def encode(
    documents: DataFrame, model: Broadcast[PieceModel], chunk_chars: int = CHUNK_CHARS
) -> DataFrame:
    """Tokenize each row, returning `doc_id`, piece `ids` and `round_trip` (whether the ids decode back to the text).

    Chunk size does not affect the result. Null or empty text yields no ids, and duplicate rows get identical ids.
    If unigram encodings tie, any one of them may be returned; a BPE encoding is unique. Other columns are ignored,
    and empty input returns no rows.
    """
    if chunk_chars < 4 * model.value.longest:
        raise ValueError(
            f"A chunk must have room for four pieces of {model.value.longest} letters."
        )

    def encode_batches(batches: Iterator[list[pa.Array]]) -> Iterator[list]:
        for doc_ids, batch in batches:
            ids = _encode_texts(model.value, batch.to_pylist())
            yield [doc_ids, ids, pc.equal(_decode_ids(model.value, ids), batch)]

    texts = documents.select("doc_id", sanitize_text().alias("text"))
    needs_chunking = F.length("text") > chunk_chars
    schema = f"doc_id {texts.schema['doc_id'].dataType.simpleString()}, ids array<int>, round_trip boolean"
    encoded_small_docs = map_partitions(
        texts.filter(~needs_chunking), encode_batches, schema, LATTICE_BYTES
    )
    return encoded_small_docs.union(
        _encode_in_chunks(texts.filter(needs_chunking), model, chunk_chars)
    )


def _encode_in_chunks(
    texts: DataFrame, model: Broadcast[PieceModel], chunk_chars: int
) -> DataFrame:
    def split_batch(batch: pa.Array) -> list:
        return [
            [
                list(_split_into_chunks(model.value, text, chunk_chars))
                for text in batch.to_pylist()
            ]
        ]

    def compute_matrices(batches: Iterator[list[pa.Array]]) -> Iterator[list]:
        for row_ids, chunk_ids, *chunk_cols in batches:
            results = [
                transfer_matrix(model.value, *chunk)
                for chunk in zip(*(col.to_pylist() for col in chunk_cols))
            ]
            yield [
                row_ids,
                chunk_ids,
                [matrix.ravel() for matrix, _ in results],
                [leads.tolist() for _, leads in results],
            ]

    def encode_batches(batches: Iterator[list[pa.Array]]) -> Iterator[list]:
        return (
            [*keys, encode_normalized(model.value, batch)] for *keys, batch in batches
        )

    chunk_array = vectorized(
        split_batch,
        "chunks array<struct<chunk: int, text: string, begin: int, end: int>>",
    )("text")["chunks"]
    indexed_texts = texts.withColumns(
        {"row": F.monotonically_increasing_id(), "text_hash": F.xxhash64("text")}
    )
    chunks = materialize(
        indexed_texts.select("row", "doc_id", "text_hash", F.inline(chunk_array))
    )
    repartitioned = _dealt(chunks, chunk_chars)
    schema = "row long, chunk int, matrix array<double>, leads array<int>"
    matrices = map_partitions(
        repartitioned.select("row", "chunk", "text", "begin", "end"),
        compute_matrices,
        schema,
    )
    boundaries = matrices.groupBy("row").applyInArrow(
        _resolve_chunk_boundaries, "row long, chunk int, lead int, next_lead int"
    )

    start = F.col("begin") - F.col("lead")
    end = F.col("end") - F.col("next_lead")
    resolved_chunks = repartitioned.join(
        materialize_for_join(boundaries), ["row", "chunk"]
    )
    key_cols = ["row", "doc_id", "text_hash", "chunk"]
    aligned_chunks = resolved_chunks.select(
        *key_cols, F.substring("text", start + 1, end - start).alias("text")
    )
    encoded_chunks = map_partitions(
        aligned_chunks,
        encode_batches,
        f"{chunks.select(*key_cols).schema.toDDL()}, ids array<int>",
        LATTICE_BYTES,
    )
    ids = F.flatten(F.array_sort(F.collect_list(F.struct("chunk", "ids")))["ids"])
    encoded_docs = (
        encoded_chunks.repartition("row")
        .groupBy("row", "doc_id", "text_hash")
        .agg(ids.alias("ids"))
    )
    return encoded_docs.select(
        "doc_id",
        "ids",
        (F.xxhash64(decode("ids", model)) == F.col("text_hash")).alias("round_trip"),
    )


def _dealt(chunks: DataFrame, chunk_chars: int) -> DataFrame:
    """Repartition materialized chunks based on their count, using all cores and adding partitions for large inputs.

    Adaptive query execution would size partitions by compressed bytes and assign repetitive text, which is the slowest
    to search, to a single task.
    """
    num_chunks = chunks.count()
    cores = chunks.sparkSession.sparkContext.defaultParallelism
    return chunks.repartition(
        max(min(num_chunks, cores), num_chunks * chunk_chars // TASK_CHARS + 1),
        "row",
        "chunk",
    )


def _split_into_chunks(
    model: PieceModel, text: str, chunk_chars: int
) -> Iterator[tuple[int, str, int, int]]:
    """Normalize text and split it into evenly sized chunks, each with a margin of the maximum piece length.

    Yields the chunk index, the text including margins, and the chunk's begin and end offsets within that text.
    """
    text = model.normalize(text)
    num_chunks = len(text) // chunk_chars + 1
    for index in range(num_chunks):
        begin = index * len(text) // num_chunks
        end = (index + 1) * len(text) // num_chunks
        margin = min(begin, model.longest)
        yield index, text[
            begin - margin : end + model.longest
        ], margin, margin + end - begin


def _resolve_chunk_boundaries(chunks: pa.Table) -> pa.Table:
    """For each chunk of one document, return how many characters before its begin and end the boundary pieces start."""
    chunks = chunks.sort_by("chunk")
    candidates = chunks["leads"].to_pylist()
    matrices = [
        matrix.values.to_numpy().reshape(-1, len(leads))
        for matrix, leads in zip(chunks["matrix"], candidates)
    ]
    best_leads = [
        0,
        *(
            leads[state]
            for leads, state in zip(candidates, find_boundary_states(matrices)[1:])
        ),
    ]
    leads = pa.array(best_leads, pa.int32())
    return (
        chunks.select(["row", "chunk"])
        .append_column("lead", leads[:-1])
        .append_column("next_lead", leads[1:])
    )


def decode(ids: ColumnOrName, model: Broadcast[PieceModel]) -> Column:
    """Decode an array of piece ids to text. Return null if the array is null or has a null or out-of-range id.

    Control pieces produce no text, and invalid UTF-8 bytes become U+FFFD. Encoding and then decoding preserves the text
    apart from the model's normalization: a literal U+2581 always decodes to a space.
    """
    return vectorized(
        lambda id_lists: [_decode_ids(model.value, id_lists)], "text string"
    )(as_column(ids))["text"]


def _decode_ids(model: PieceModel, id_lists: pa.Array) -> pa.Array:
    pieces = id_lists.flatten().fill_null(-1).to_numpy()
    list_offsets = lengths_to_offsets(
        pc.list_value_length(id_lists).fill_null(0).to_numpy()
    )
    is_invalid = (pieces < 0) | (pieces >= model.size)
    null_mask = id_lists.is_null().to_numpy(zero_copy_only=False)
    null_mask[
        np.searchsorted(list_offsets, np.flatnonzero(is_invalid), "right") - 1
    ] = True
    data, offsets = to_utf8_bytes(model.surfaces.take(np.where(is_invalid, 0, pieces)))
    dummy_prefix = " " if model.adds_space else ""
    spans = zip(offsets[list_offsets[:-1]], offsets[list_offsets[1:]])
    texts = [
        str(data[start:end].data, errors="replace").removeprefix(dummy_prefix)
        for start, end in spans
    ]
    return pa.array(texts, pa.string(), mask=null_mask)

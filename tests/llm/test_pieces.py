from __future__ import annotations

import itertools
import random
import struct
from functools import reduce

import numpy as np
import pytest
from pyspark.sql import functions as F

from citeshelf.llm import pieces
from citeshelf.llm.piece_lattice import find_boundary_states, max_plus
from tests.comparing import in_order, rows_of
from tests.llm.texts import EDGE_CASE_ROWS, make_text, read_table_rows

NORMAL, UNKNOWN, BYTE = 1, 2, 6


@pytest.fixture(scope="module")
def model(spark):
    return pieces.load_model(spark)


def make_edge_case_texts(vocabulary: list[str]) -> list[str]:
    """Generate texts with no word boundaries, long single-character runs, and out-of-vocabulary characters."""
    rng = random.Random(0)
    random_texts = [
        "".join(rng.choices(vocabulary, k=rng.randrange(150))) for _ in range(60)
    ]
    unspaced_texts = [text.replace(" ", "") for text in random_texts]
    random_chars = [
        "".join(rng.choices(alphabet, k=300))
        for alphabet in ("ab", "ers ", "=- ", "a🙂\n\U0010ffff", " \t")
    ]
    repeated_chars = [
        char * count + "x" for char in " =a0" for count in (64, 65, 127, 333)
    ]
    return [
        *random_texts,
        *unspaced_texts,
        *random_chars,
        *repeated_chars,
        make_text(0, 400),
        "<s> <0x41> </s>",
    ]


def encode_with_sentencepiece(model, rows: list[tuple]) -> list[tuple]:
    return in_order(
        (doc_id, model.value.processor.encode(text or ""), True)
        for doc_id, text in rows
    )


@pytest.mark.parametrize("chunk_chars", [64, 101, pieces.CHUNK_CHARS])
def test_token_ids_match_sentencepiece_for_any_chunk_size(
    documents, model, chunk_chars
):
    rows = list(enumerate(make_edge_case_texts(list(model.value.pieces))))
    assert rows_of(
        pieces.encode(documents(rows), model, chunk_chars)
    ) == encode_with_sentencepiece(model, rows)


def test_distributes_chunks_of_repetitive_text_across_partitions(
    documents, model, monkeypatch
):
    partition_ids = []
    repartition_chunks = pieces._dealt

    def record_partition_ids(*args):
        partitioned_df = repartition_chunks(*args)
        partition_ids.extend(
            partition_id
            for (partition_id,) in partitioned_df.select(
                F.spark_partition_id()
            ).collect()
        )
        return partitioned_df

    monkeypatch.setattr(pieces, "_dealt", record_partition_ids)
    rows = [(0, "a" * 40_000)]
    assert rows_of(
        pieces.encode(documents(rows), model, chunk_chars=500)
    ) == encode_with_sentencepiece(model, rows)
    assert max(map(partition_ids.count, partition_ids)) < len(partition_ids) / 3


def make_unigram_model(scores: dict[str, float]) -> bytes:
    """Build the protobuf for a synthetic unigram model that uses byte fallback and preserves all spaces."""

    def encode_field(field_number: int, payload: bytes) -> bytes:
        return bytes([field_number << 3 | 2, len(payload)]) + payload

    def encode_piece(text: str, score: float, piece_type: int) -> bytes:
        return encode_field(
            1,
            encode_field(1, text.encode())
            + b"\x15"
            + struct.pack("<f", score)
            + bytes([0x18, piece_type]),
        )

    entries = [
        encode_piece("<unk>", 0, UNKNOWN),
        *(encode_piece(f"<0x{byte:02X}>", 0, BYTE) for byte in range(256)),
    ]
    entries += [encode_piece(text, score, NORMAL) for text, score in scores.items()]
    return (
        b"".join(entries)
        + encode_field(2, b"\x18\x01\x98\x02\x01")
        + encode_field(3, b"\x20\x00")
    )


def test_unigram_encoding_finds_highest_scoring_path(spark, documents, tmp_path):
    rng = random.Random(0)
    subwords = [
        "".join(chars)
        for size in range(4)
        for chars in itertools.product("abers", repeat=size)
    ]
    scores = {
        prefix + text: -rng.uniform(1, 9)
        for text in subwords
        for prefix in ("", "▁")
        if prefix + text
    }
    (tmp_path / "unigram.model").write_bytes(make_unigram_model(scores))
    unigram = pieces.load_model(spark, str(tmp_path / "unigram.model"))
    processor = unigram.value.processor
    texts = make_edge_case_texts(list(unigram.value.pieces))
    for doc_id, ids, round_trip in pieces.encode(
        documents(texts), unigram, chunk_chars=20
    ).collect():
        best_score = sum(map(processor.get_score, processor.encode(texts[doc_id])))
        assert round_trip and sum(map(processor.get_score, ids)) == pytest.approx(
            best_score
        )


def test_rejects_model_with_multi_word_pieces(spark, tmp_path):
    (tmp_path / "phrases.model").write_bytes(
        make_unigram_model({"▁": -1, "a": -1, "a▁a": -1})
    )
    with pytest.raises(ValueError, match="several words"):
        pieces.load_model(spark, str(tmp_path / "phrases.model"))


@pytest.mark.parametrize("n_chunks", [1, 2, 5, 8])
def test_finds_boundary_states_of_best_path(n_chunks):
    rng = np.random.default_rng(n_chunks)
    matrices = [
        rng.normal(size=shape)
        for shape in itertools.pairwise(rng.integers(1, 5, n_chunks + 1))
    ]
    steps = itertools.pairwise(find_boundary_states(matrices))
    assert sum(matrix[step] for matrix, step in zip(matrices, steps)) == pytest.approx(
        reduce(max_plus, matrices).max()
    )


def test_decode_handles_special_empty_and_invalid_ids(frame, model):
    hello_ids = model.value.processor.encode(" Hello")
    partial_utf8_ids = [int(model.value.byte_pieces[0xC3])]
    id_lists = [
        [1, *hello_ids, 2],
        [],
        None,
        [5, None],
        [32_000],
        [-1],
        partial_utf8_ids,
    ]
    decoded_df = frame("n int, ids array<int>", list(enumerate(id_lists))).select(
        "n", pieces.decode("ids", model)
    )
    assert [text for _, text in rows_of(decoded_df)] == [
        " Hello",
        "",
        None,
        None,
        None,
        None,
        "�",
    ]


def test_edge_case_rows_and_empty_tables(documents, odd_documents, model):
    assert rows_of(pieces.encode(odd_documents, model)) == encode_with_sentencepiece(
        model, EDGE_CASE_ROWS
    )
    assert rows_of(
        pieces.encode(documents(["a▁b", "a▁b " * 40]), model, 64), "round_trip"
    ) == [(False,), (False,)]
    assert pieces.encode(documents([]), model).isEmpty()


def test_lattice_size_is_bounded_for_large_batches(documents, model, monkeypatch):
    original_encode = pieces.encode_normalized

    def encode_with_size_limit(piece_model, texts):
        if texts.nbytes > 600_000:
            raise MemoryError(f"One lattice over {texts.nbytes} bytes")
        return original_encode(piece_model, texts)

    monkeypatch.setattr(pieces, "encode_normalized", encode_with_size_limit)
    monkeypatch.setattr(pieces, "_dealt", lambda chunks, _: chunks.repartition(1))
    rows = [(0, "many words " * 100_000)]
    assert rows_of(pieces.encode(documents(rows), model)) == encode_with_sentencepiece(
        model, rows
    )

from __future__ import annotations

import random
from itertools import pairwise

import xxhash
from pyspark.sql import functions as F

from citeshelf.llm import line_dedup
from citeshelf.llm.line_dedup import (
    STRETCH_LINES,
    deduplicate_lines,
    remove_repeated_chunks,
)
from tests.comparing import in_order, rows_of
from tests.llm.texts import EDGE_CASE_ROWS, make_lines, read_table_rows


def get_chunk_bounds(lines: list[str]) -> list[tuple[int, int]]:
    hashes = [0, *(xxhash.xxh64_intdigest(line.encode(), 42) for line in lines)]
    rolling = [
        (current ^ (previous << 1 | previous >> 63) ^ 2**63) % 2**64
        for previous, current in pairwise(hashes)
    ]
    boundaries = [0]
    for i in range(1, len(lines) - 2):
        minima = [
            rolling[n - 1] > rolling[n] <= rolling[n + 1]
            for n in (i, i + 1)
            if n < len(lines) - 2
        ]
        if minima[0] or (i + 1 - boundaries[-1] == STRETCH_LINES and not any(minima)):
            boundaries.append(i + 1)
    return (
        sorted(
            {*pairwise([*boundaries, len(lines)]), (0, 2), (len(lines) - 2, len(lines))}
        )
        if len(lines) > 1
        else []
    )


def reference_line_dedup(rows: list[tuple]) -> list[tuple]:
    seen, cleaned = set(), []
    for doc_id, text in sorted(rows):
        lines, removed = text.split("\n"), set()
        for start, end in get_chunk_bounds(lines):
            content = "\n".join(lines[start:end]).encode()
            if content in seen:
                removed.update(range(start, end))
            seen.add(content)
        cleaned.append(
            (
                doc_id,
                "\n".join(line for i, line in enumerate(lines) if i not in removed),
                len(removed),
            )
        )
    return cleaned


def make_docs_with_shared_passages() -> list[tuple]:
    rng = random.Random(0)
    passages = [
        *(make_lines(size, size) for size in range(1, 15)),
        [""],
        ["}", ""],
        ["same"] * 9,
    ]
    return [
        (doc_id, "\n".join(sum(rng.choices(passages, k=4), []))) for doc_id in range(60)
    ]


def test_removes_only_duplicate_passage_at_any_offset(documents):
    passage = make_lines(0, 60)
    texts = [
        "\n".join(
            [*make_lines(10 + offset, offset), *passage, *make_lines(30 + offset, 3)]
        )
        for offset in range(12)
    ]
    first, *rest = remove_repeated_chunks(documents(texts)).orderBy("doc_id").collect()
    assert first.text == texts[0]
    for row in rest:
        assert set(texts[row.doc_id].split("\n")) - set(row.text.split("\n")) <= set(
            passage
        )
        assert row.n_removed_lines >= 50


def test_removes_short_duplicate_header_and_footer_regardless_of_body(documents):
    header = make_lines(100, 2)
    footer = make_lines(101, 2)
    bodies = [make_lines(size, size) for size in range(1, 20)]
    texts = ["\n".join([*header, *body, *footer]) for body in bodies]
    first, *rest = remove_repeated_chunks(documents(texts)).orderBy("doc_id").collect()
    assert first.text == texts[0]
    for row, body in zip(rest, bodies[1:], strict=True):
        assert (row.text, row.removed) == (
            "\n".join(body),
            [(0, 2), (2 + len(body), 2)],
        )


def test_merges_overlapping_chunks_into_one_range(documents):
    lines = make_lines(0, 3)
    cleaned_df = remove_repeated_chunks(
        documents(map("\n".join, [lines[:2], lines[1:], lines, lines]))
    )
    assert rows_of(cleaned_df, "doc_id", "n_removed_lines", "removed")[2:] == [
        (2, 3, [(0, 3)]),
        (3, 3, [(0, 3)]),
    ]


def test_deduplicates_a_million_identical_lines(documents):
    (row,) = remove_repeated_chunks(
        documents(["\n".join(["start", *["buy now"] * 1_000_000, "end"])])
    ).collect()
    assert set(row.text.split("\n")) == {"start", "buy now", "end"}
    assert (
        row.n_lines - row.n_removed_lines
        == row.text.count("\n") + 1
        < 4 * STRETCH_LINES
    )


def test_keeps_first_occurrence_of_every_line(documents):
    def get_first_doc_id_by_line(rows: list[tuple]) -> dict[str, int]:
        return {
            line: doc_id
            for doc_id, text in reversed(rows)
            for line in text.split("\n")
            if line
        }

    cleaned = rows_of(
        remove_repeated_chunks(documents(make_docs_with_shared_passages())),
        "doc_id",
        "text",
    )
    assert get_first_doc_id_by_line(cleaned) == get_first_doc_id_by_line(
        make_docs_with_shared_passages()
    )


def test_hash_collisions_do_not_remove_distinct_chunks(documents, monkeypatch):
    hash_chunks = line_dedup._hashed_chunks
    monkeypatch.setattr(
        line_dedup,
        "_hashed_chunks",
        lambda *args: hash_chunks(*args).withColumn("digest", F.lit(0)),
    )
    cleaned_df = remove_repeated_chunks(documents(make_docs_with_shared_passages()))
    assert rows_of(
        cleaned_df, "doc_id", "text", "n_removed_lines"
    ) == reference_line_dedup(make_docs_with_shared_passages())


def test_edge_case_rows_and_empty_tables(documents, odd_documents):
    expected = in_order(
        (doc_id, "" if doc_id == 6 else text) for doc_id, text in EDGE_CASE_ROWS
    )
    assert rows_of(remove_repeated_chunks(odd_documents), "doc_id", "text") == expected
    assert rows_of(deduplicate_lines(odd_documents)) == rows_of(
        odd_documents.filter("NOT doc_id <=> 6")
    )
    assert remove_repeated_chunks(documents([])).isEmpty()

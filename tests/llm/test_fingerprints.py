from __future__ import annotations

import random
import tracemalloc
from itertools import count
from os.path import commonprefix

import pyarrow as pa

from citeshelf.llm import fingerprints
from citeshelf.llm.__main__ import main
from citeshelf.llm.fingerprints import (
    BASES,
    PRIMES,
    longest_common_extension,
    compare_texts,
    fingerprint_documents,
    spans_equal,
)
from tests.comparing import in_order, rows_of
from tests.llm.texts import EDGE_CASE_ROWS, VERY_LONG_TEXT, make_text, read_table_rows


def compute_stride(text: str) -> int:
    return next(2**bits for bits in count() if 32 * 2**bits >= len(text))


def reference_fingerprint(text: str) -> str:
    def polynomial_hash(prefix: str, hash_index: int) -> int:
        value = 0
        for char in reversed(prefix):
            value = (value * BASES[hash_index] + ord(char) + 1) % PRIMES[hash_index]
        return value

    prefix_hashes = [
        polynomial_hash(text[: i * compute_stride(text)], 0) for i in range(1, 33)
    ]
    return "".join(
        f"{number:08x}"
        for number in (
            len(text),
            polynomial_hash(text, 0),
            polynomial_hash(text, 1),
            *prefix_hashes,
        )
    )


def matching_span_ratio(text: str, other: str) -> float:
    longer = max(text, other, key=len)
    spans = [
        slice(start, start + compute_stride(longer))
        for start in range(0, len(longer), compute_stride(longer))
    ]
    return (
        sum(len(text[span]) for span in spans if text[span] == other[span])
        / len(longer)
        if longer
        else 1.0
    )


def test_fingerprint_matches_polynomial_hash_of_full_text(documents, odd_documents):
    expected = in_order(
        (doc_id, len(text or ""), reference_fingerprint(text or ""))
        for doc_id, text in EDGE_CASE_ROWS
    )
    assert rows_of(fingerprint_documents(odd_documents)) == expected
    assert fingerprint_documents(documents([])).isEmpty()


def test_cli_saves_unique_fingerprint_per_distinct_text(spark, sample_folder, tmp_path):
    main(
        ["document_fingerprints", f"--data={sample_folder}", f"--save={tmp_path}/saved"]
    )
    fingerprints_by_id = dict(
        rows_of(spark.read.parquet(f"{tmp_path}/saved"), "doc_id", "fingerprint")
    )
    pairs = {
        (text, fingerprints_by_id[doc_id])
        for doc_id, text in read_table_rows(
            sample_folder, "documents", "doc_id", "text"
        )
    }
    assert len(pairs) == len(dict(pairs)) == len(set(fingerprints_by_id.values()))


def test_span_equality_and_common_extension_match_character_comparison(frame):
    rng = random.Random(0)

    def make_random_text() -> str:
        return "".join(rng.choices("a\x00🙂", [12, 1, 1], k=rng.randrange(40)))

    rows = [
        (
            n,
            make_random_text(),
            rng.randrange(-1, 25),
            make_random_text(),
            rng.randrange(25),
            rng.randrange(9),
        )
        for n in range(600)
    ]
    rows += [
        (600, None, 0, "", 0, 0),
        (601, "a", None, "a", 0, 1),
        (602, "a", 0, "a", 0, None),
    ]
    expected = []
    for n, a, i, b, j, size in rows:
        a = a or ""
        extension = (
            len(commonprefix([a[i:], b[j:]]))
            if i is not None and 0 <= i <= len(a) and j <= len(b)
            else None
        )
        expected.append(
            (n, extension, None not in (extension, size) and size <= extension)
        )
    pairs_df = frame("n int, a string, i int, b string, j int, size int", rows)
    result_df = pairs_df.select(
        "n",
        longest_common_extension("a", "i", "b", "j"),
        spans_equal("a", "i", "b", "j", "size"),
    )
    assert rows_of(result_df) == expected


def test_compare_texts_matches_character_comparison(frame):
    rng = random.Random(0)
    cases = [
        ("same", "same"),
        (None, ""),
        ("", "new"),
        ("aaa", "aaaa"),
        ("é-cat-z", "é-mouse-z"),
    ]
    cases.append(
        (VERY_LONG_TEXT, f"{VERY_LONG_TEXT[:70_000]}#{VERY_LONG_TEXT[70_001:]}")
    )
    for text in (make_text(n, n) for n in range(1, 200)):
        edit_pos = rng.randrange(len(text))
        cases.append(
            (
                text,
                text[:edit_pos] + "🙂" + text[edit_pos + rng.choice([0, 1, 1, 999]) :],
            )
        )
    pairs_df = frame(
        "n int, a string, b string", [(n, *case) for n, case in enumerate(cases)]
    )
    result_df = pairs_df.select("n", compare_texts("a", "b").alias("found")).select(
        "n", "found.*"
    )
    expected = []
    for n, (a, b) in enumerate((a or "", b) for a, b in cases):
        prefix_len = len(commonprefix([a, b]))
        suffix_len = len(commonprefix([a[prefix_len:][::-1], b[prefix_len:][::-1]]))
        expected.append(
            (
                n,
                reference_fingerprint(a),
                reference_fingerprint(b),
                prefix_len,
                suffix_len,
                *[matching_span_ratio(a, b)] * 2,
            )
        )
    assert (
        rows_of(
            result_df.select(
                "*",
                fingerprints.fingerprint_similarity("fingerprint", "other_fingerprint"),
            )
        )
        == expected
    )


def test_similarity_is_null_for_null_fingerprint(frame):
    pairs_df = frame(
        "a string, b string",
        [
            (None, reference_fingerprint("x")),
            (reference_fingerprint("x"), reference_fingerprint("x")),
        ],
    )
    assert rows_of(pairs_df.select(fingerprints.fingerprint_similarity("a", "b"))) == [
        (None,),
        (1.0,),
    ]


def test_prefix_hashes_peak_memory_is_under_eight_bytes_per_char():
    texts = [pa.array([char * 20_000_000]) for char in "aé"]
    tracemalloc.start()
    hashes = [fingerprints.PrefixHashes(text) for text in texts]
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert (
        peak_bytes < 8 * 40_000_000
        and hashes[0].fingerprints() != hashes[1].fingerprints()
    )

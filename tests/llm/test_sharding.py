from __future__ import annotations

import zlib
from collections import Counter, defaultdict

import pytest
import xxhash
from citeshelf.llm.sharding import SlotMapStore, assign_shards, write_shards
from citeshelf.sources.files import Location
from tests.comparing import in_order, rows_of
from tests.llm.texts import EDGE_CASE_ROWS, make_text, read_table_rows


@pytest.fixture
def maps(spark, tmp_path) -> SlotMapStore:
    return SlotMapStore(Location(spark, str(tmp_path / "maps")))


@pytest.fixture(scope="module")
def texts() -> list[str]:
    return [make_text(seed, 5 + seed % 30) for seed in range(6000)]


def compute_shard_skew(rows: list, n_shards: int) -> float:
    shard_sizes = Counter()
    for row in rows:
        shard_sizes[row.shard] += row.size
    return max(
        abs(shard_sizes[shard] * n_shards / shard_sizes.total() - 1)
        for shard in range(n_shards)
    )


def assert_contiguous_positions(rows: list, column: str = "position") -> None:
    positions_by_shard = defaultdict(list)
    for row in rows:
        positions_by_shard[row.shard].append(row[column])
    assert all(
        sorted(positions) == list(range(len(positions)))
        for positions in positions_by_shard.values()
    )


def test_resharding_limits_data_movement_and_keeps_old_maps_readable(
    documents, maps, texts
):
    def collect_assignments(n_shards: int) -> list:
        return sorted(assign_shards(documents(texts), n_shards, maps).collect())

    initial = collect_assignments(8)
    rerun = collect_assignments(8)
    scaled_up = collect_assignments(9)
    scaled_down = collect_assignments(6)
    assert rerun == initial and [
        rows[0].map_version for rows in (initial, scaled_up, scaled_down)
    ] == [1, 2, 3]
    assert (
        compute_shard_skew(scaled_up, 9) < 0.01
        and compute_shard_skew(scaled_down, 6) < 0.01
    )
    moved_bytes = sum(
        old.size for old, new in zip(initial, scaled_up) if old.shard != new.shard
    )
    assert moved_bytes < 0.115 * sum(row.size for row in initial)
    initial_map = maps.read(1)
    assert all(initial_map.shards[row.virtual_slot] == row.shard for row in initial)


def test_initial_map_matches_greedy_largest_first_assignment(documents, maps, texts):
    ids_by_slot = {slot: [] for slot in range(64)}
    for doc_id, text in enumerate(texts):
        ids_by_slot[xxhash.xxh64_intdigest(text.encode(), 42) % 64].append(doc_id)
    weights = {
        slot: sum(len(texts[doc_id].encode()) + 1 for doc_id in ids) + 1 / 64
        for slot, ids in ids_by_slot.items()
    }
    shards = [[] for _ in range(5)]
    for slot in sorted(ids_by_slot, key=weights.get, reverse=True):
        min(shards, key=lambda slots: sum(map(weights.get, slots))).append(slot)
    expected = [
        (doc_id, slot, shard)
        for shard, slots in enumerate(shards)
        for slot in slots
        for doc_id in ids_by_slot[slot]
    ]
    assigned_df = assign_shards(documents(texts), 5, maps, n_slots=64)
    assert rows_of(assigned_df, "doc_id", "virtual_slot", "shard") == sorted(expected)


@pytest.mark.parametrize("hashed", ["text", "doc_id"])
@pytest.mark.parametrize(
    "copied",
    [make_text(0, 20), None],
    ids=["a third of the bytes", "a third of the rows"],
)
def test_large_duplicate_group_is_sharded_by_hash_key(
    spark, documents, maps, texts, tmp_path, copied, hashed
):
    docs = documents([*texts, *[copied] * 3000])
    assigned_df = assign_shards(docs, 8, maps, hashed=hashed)
    rows = assigned_df.collect()
    shards_with_duplicates = {row.shard for row in rows if row.doc_id >= len(texts)}
    assert len(shards_with_duplicates) == (1 if hashed == "text" else 8)
    if copied and hashed == "text":
        assert (
            len(
                {
                    row.virtual_slot
                    for row in rows
                    if row.shard in shards_with_duplicates
                }
            )
            == 1
        )
    else:
        assert compute_shard_skew(rows, 8) < 0.01
    assert_contiguous_positions(rows)
    write_shards(docs, maps.read(), Location(spark, str(tmp_path / "shards")))
    written_df = spark.read.parquet(str(tmp_path / "shards"))
    assert rows_of(written_df, "doc_id", "shard") == rows_of(
        assigned_df, "doc_id", "shard"
    )


def test_edge_case_rows_and_empty_tables(documents, odd_documents, maps):
    assert assign_shards(documents([]), 3, maps).isEmpty()
    assert set(maps.read().shards) == {0, 1, 2}
    rows = assign_shards(odd_documents, 3, maps).collect()
    contents = [(doc_id, (text or "").encode()) for doc_id, text in EDGE_CASE_ROWS]
    assert in_order(row[:3] for row in rows) == in_order(
        (doc_id, len(data) + 1, zlib.crc32(data)) for doc_id, data in contents
    )
    assert_contiguous_positions(rows)
    with pytest.raises(ValueError, match="number of shards"):
        assign_shards(odd_documents, 0, maps)

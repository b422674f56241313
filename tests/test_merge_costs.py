"""Tests that merging works shuffles each wide row at most once per write."""

from __future__ import annotations

from citeshelf.jobs import incremental
from citeshelf.operators import deltas
from citeshelf.operators.joins import split_by_keys
from tests.building import day, work
from tests.comparing import in_order, rows_of
from tests.costs import measured, make_wide_works


def test_split_by_keys_isolates_all_matches_without_losing_rows(frame):
    rows = [
        (name, number) for name in ("a", "", None) for number in (*range(50), None)
    ] * 2
    keys = [("a", 1), (None, 2), ("", None)]
    candidates, unmatched = map(
        rows_of,
        split_by_keys(
            frame("name string, n int", rows), frame("name string, n long", keys)
        ),
    )
    assert in_order(candidates + unmatched) == in_order(rows)
    assert set(keys) <= set(candidates) - set(unmatched) and len(candidates) < 20


def test_stored_works_are_shuffled_once_per_write(spark, frame, workspace, configure):
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    rows, size_bytes = make_wide_works()
    with measured(spark) as init_cost:
        incremental.initialize_works(
            workspace, frame("works", [*rows, work("W0", retrieved_at=day(1))])
        )
    with measured(spark) as delete_cost:
        workspace.works.apply(deltas.with_sign(frame("works", rows[1:2]), -1))
    expected = [
        ("W0", work("W0").get("display_name")),
        *((row["id"], row["display_name"]) for row in rows[2:]),
    ]
    assert rows_of(workspace.works.read(), "id", "display_name") == in_order(expected)
    assert (
        init_cost.bytes_shuffled < 1.5 * size_bytes
        and delete_cost.bytes_shuffled < 1.5 * size_bytes
    )

from __future__ import annotations

from citeshelf.operators import readers
from tests.building import make_authored_work, work
from tests.comparing import rows_of
from tests.costs import measured


def test_task_count_scales_with_title_author_pairs(spark, frame, monkeypatch):
    monkeypatch.setattr(readers, "PAIRS_PER_TASK", 2_000, raising=False)
    ids = [f"R{i:02d}" for i in range(30)]
    teams = [
        [(f"A{team:02d}-{member:02d}", "") for member in range(30)]
        for team in range(50)
    ]
    works = frame(
        "works",
        [
            make_authored_work(f"W{i}", *team, referenced_works=ids)
            for i, team in enumerate(teams)
        ],
    )
    catalog = frame("referenced_works", [work(id, issn_l=id) for id in ids])
    summary = frame(
        "issn_l string, source_name string", [(id, f"Annals {id}") for id in ids]
    )
    with measured(spark) as cost:
        result = rows_of(readers.citing_authors(works, catalog, summary))
    assert result == [(id, f"Annals {id}", 50, 1500, "A00-00", 1 / 50) for id in ids]
    assert 0 < cost.most_rows_shuffled_per_task <= 2_000

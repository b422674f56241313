from __future__ import annotations

from citeshelf.jobs import maintained
from citeshelf.operators import deltas
from citeshelf.sources import schemas
from tests.building import work
from tests.comparing import in_order, rows_of


def test_only_changed_years_are_reaggregated(frame, workspace, watch):
    def make_works_df(prefix: str, *years: int | None):
        return frame(
            schemas.CORPUS,
            [
                work(f"{prefix}{year}", issn_l="j", publication_year=year)
                for year in years
            ],
        )

    workspace.corpus.replace(make_works_df("W", None, 2018, 2019, 2020))
    maintained.update_publication_counts(workspace)
    workspace.corpus.append(make_works_df("X", None, 2020))
    compared_years = watch(deltas, "difference", "publication_year")
    maintained.update_publication_counts(workspace)
    yearly_counts = rows_of(
        maintained.VIEWS["works_by_journal_year"].read(workspace),
        "publication_year",
        "works_total",
    )
    assert yearly_counts == in_order([(None, 2), (2018, 1), (2019, 1), (2020, 2)])
    assert compared_years == {None, 2020}

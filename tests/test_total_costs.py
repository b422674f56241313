from __future__ import annotations

from citeshelf.operators import deltas
from tests.comparing import rows_of
from tests.costs import measured


def test_counts_by_title_and_their_totals_share_one_shuffle(spark, frame):
    rows = [("j", title, year, 1) for title in "AB" for year in range(100)]
    counts_df = frame(
        "issn_l string, source_name string, year int, n long", rows
    ).selectExpr("*", "n AS m")
    with measured(spark) as metrics:
        result = rows_of(
            deltas.sum_with_totals(counts_df, ["year"], ["n", "m"]),
            "is_total",
            "source_name",
            "n",
        )
    assert result == sorted([(False, "A", 1), (False, "B", 1), (True, "A", 2)] * 100)
    assert metrics.rows_shuffled == len(rows)

"""Test unit reports on a small synthetic university dataset against hand-calculated results."""

from __future__ import annotations

import pytest

from citeshelf.plans.index import REPORTS
from tests.building import (
    CHART,
    PATTERNS,
    make_authored_work,
    day,
    work,
    write_data_folder,
)
from tests.comparing import rows_of

SURGEONS = [("one", "Surgery"), ("other", "Surgery")]

WORKS = [
    # Three articles confidently attributed to Surgery. W1 has two Surgery authors and a superseded record.
    make_authored_work(
        "W1", *SURGEONS, issn_l="gone", referenced_works=["R3"], retrieved_at=day(-1)
    ),
    make_authored_work(
        "W1",
        *SURGEONS,
        display_name="Cuts",
        issn_l="a1",
        oa_status="gold",
        is_oa=True,
        cited_by_count=5,
        funder_names=["Trust", "Trust", None],
        referenced_works=["R1", "R1", "R2", "R4", "R5", "unknown", None],
    ),
    make_authored_work(
        "W2",
        ("both", "Surgery"),
        issn_l="a2",
        cited_by_count=5,
        funder_names=["Agency"],
        type="review",
    ),
    make_authored_work(
        "W3",
        ("one", "no unit"),
        issn_l="store",
        publication_year=2025,
        referenced_works=["R3"],
    ),
    # A work footnoted for Surgery and Robotics, a dataset, a book, and a work redated outside the reporting window.
    make_authored_work(
        "W4",
        ("both", "no unit"),
        issn_l="b",
        cited_by_count=99,
        referenced_works=["R3", "R3"],
    ),
    make_authored_work(
        "W5", ("one", "Surgery"), type="dataset", issn_l="b", referenced_works=["R3"]
    ),
    make_authored_work("W6", ("one", "Surgery"), type="book"),
    make_authored_work("W7", ("both", "Robotics"), referenced_works=["R1"]),
    make_authored_work(
        "W7", ("both", "Robotics"), publication_year=2015, retrieved_at=day(1)
    ),
]
CITED = {
    "R1": ("a1", "Annals"),
    "R2": ("a2", "Annals"),
    "R3": ("b", None),
    "R4": ("store", "Store"),
    "R5": ("", "X"),
}
SOURCES = {
    "a1": ("journal", "House"),
    "a2": ("journal", "Imprint"),
    "store": ("repository", "Host"),
}

SURGERY = {
    "unit_stats": [(3, 1, 5, 2, 1)],
    "unit_trends": [(2020, 2), (2025, 1)],
    "unit_oa_breakdown": [(1, "closed", 2), (2, "gold", 1)],
    "unit_top_funders": [(1, "Trust", 2), (2, "Agency", 1)],
    "unit_top_publishers": [(1, "House", 2), (2, "Host", 1)],
    "unit_top_journals_published": [(1, "a1; a2", "Annals", 2)],
    "unit_top_journals_cited": [(1, "a1; a2", "Annals", 3), (2, "b", "b", 1)],
    "unit_top_cited_works": [
        (1, "W1", "Cuts", 2020, True, 5, "W1"),
        (2, "W2", "Untitled", 2020, False, 5, "W2"),
    ],
}
ROBOTICS = {"unit_stats": [(0, 1, 0, 2, 0)]}


@pytest.fixture(scope="module")
def university(tmp_path_factory):
    return write_data_folder(
        tmp_path_factory.mktemp("university"),
        org_chart=CHART,
        school_patterns=PATTERNS,
        works=WORKS,
        referenced_works=[
            work(work_id, issn_l=issn, source_name=title)
            for work_id, (issn, title) in CITED.items()
        ],
        raw_sources=[
            work(issn, issn_l=issn, type=source_type, host_organization_name=publisher)
            for issn, (source_type, publisher) in SOURCES.items()
        ],
        publisher_aliases=[("Imprint", "House")],
    )


@pytest.mark.parametrize("name", SURGERY)
def test_unit_report(spark, university, name):
    expected_by_unit = {
        ("department", "Robotics"): ROBOTICS,
        ("department", "Surgery"): SURGERY,
        ("school", "engineering"): ROBOTICS,
        ("school", "medicine"): SURGERY,
    }
    expected = [
        (*unit, *row)
        for unit, reports in expected_by_unit.items()
        for row in reports.get(name, [])
    ]
    assert rows_of(REPORTS[name](spark, university)) == expected

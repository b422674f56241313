"""Test reports on small synthetic datasets against hand-calculated results."""

from __future__ import annotations

import json
from datetime import date
from decimal import Decimal

import pytest

from citeshelf.plans.index import REPORTS
from tests.building import (
    CHART,
    PATTERNS,
    UNIVERSITY,
    make_authored_work,
    day,
    make_page,
    work,
    write_data_folder,
)
from tests.comparing import rows_of

HOME_AUTHORSHIPS = [
    {"institutions": [{"id": UNIVERSITY, "ror": "https://registry.example/r1"}]}
]


@pytest.fixture
def reports_on(spark, tmp_path):
    def make_report_runner(**tables):
        data = write_data_folder(
            tmp_path, org_chart=CHART, school_patterns=PATTERNS, **tables
        )
        return lambda report_name, *columns, **params: rows_of(
            REPORTS[report_name](spark, data, **params), *columns
        )

    return make_report_runner


def make_journal(
    issn: str, publisher: str | None = None, title: str | None = None
) -> dict:
    return work(
        f"S{issn}",
        issn_l=issn,
        type="journal",
        host_organization_name=publisher,
        display_name=title,
    )


def test_top_publishers_includes_cited_only_publisher_with_zero_works(reports_on):
    run_report = reports_on(
        works=[
            work("W1", issn_l="1", referenced_works=["R", "R"]),
            work("W2", issn_l="2"),
        ],
        referenced_works=[work("R", issn_l="3")],
        raw_sources=[
            make_journal("1", "Imprint"),
            make_journal("2", "House"),
            make_journal("3", "Cited"),
            make_journal("4", "Unused"),
        ],
        publisher_aliases=[(" Imprint", "House\t")],
    )
    assert run_report("top_publishers") == [(1, "House", 2), (2, "Cited", 0)]


def test_venue_labels_follow_fallback_order(reports_on):
    source = {"id": "https://catalog.example/" + "S" * 30, "display_name": ""}
    run_report = reports_on(
        raw_works=[
            work(
                "1",
                host_venue={"display_name": "Host"},
                primary_location={"source": {"display_name": "Source"}},
            ),
            work(
                "2",
                host_venue={"display_name": ""},
                primary_location={"source": {"display_name": "Source"}},
            ),
            work("3", primary_location={"source": source}, issn=["1"]),
            work("4", issn=["12", "34"], concepts=[{"display_name": "Art"}]),
            work("5", issn=[], concepts=[{"display_name": "Comparative palaeobotany"}]),
            work("6"),
            work("7", concepts=[]),
        ]
    )
    labels = [
        "Host",
        "Source",
        "S" * 25,
        "ISSN:12",
        "Topic:Comparative palaeobo",
        "Unknown Journal",
    ]
    assert run_report("label_venues", "rule", "venue") == [
        *enumerate(labels, start=1),
        (6, "Unknown Journal"),
    ]
    assert run_report("top_venues", n=2) == [(1, "Unknown Journal", 2), (2, "Host", 1)]


def test_concepts_and_funders_count_every_occurrence(reports_on):
    concepts = [
        {"display_name": name, "level": level}
        for name, level in [("B", 0), ("B", 2), ("A", 1), ("C", 3)]
    ]
    grants = [
        {"funder": "F1", "funder_display_name": "Trust"},
        {"funder": "F2", "funder_display_name": ""},
        {},
        {},
    ]
    funders = [
        {"name": "Trust", "display_name": "Other"},
        {"id": "https://catalog.example/F9"},
        {},
    ]
    run_report = reports_on(
        raw_works=[
            work("1", concepts=[*concepts, {"display_name": "D"}], grants=grants),
            work("2"),
        ],
        work_pages=[
            make_page(
                1,
                {"id": "1", "funders": funders},
                {"funders": {"awards": [{"display_name": "Trust"}]}},
            )
        ],
    )
    assert run_report("top_concepts") == [(1, "B", 2), (2, "A", 1)]
    assert run_report("top_grant_funders") == [
        (1, "Unknown", 2),
        (2, "F2", 1),
        (3, "Trust", 1),
    ]
    assert run_report("top_page_funders") == [
        (1, "Trust", 2),
        (2, "F9", 1),
        (3, "Unknown Funder", 1),
    ]


def test_deduplicates_to_latest_record_before_date_filter(reports_on):
    def make_dated_work(
        work_id: str,
        year: int,
        retrieved_day: int,
        citation_count: int | None,
        **fields: object,
    ) -> dict:
        fields |= {
            "publication_date": date(year, 12, 31),
            "publication_year": year,
            "retrieved_at": day(retrieved_day),
        }
        return work(
            work_id,
            cited_by_count=citation_count,
            authorships=HOME_AUTHORSHIPS,
            **fields,
        )

    rows = [
        make_dated_work("left", 2024, 0, 99),
        make_dated_work("left", 2020, 1, 99),
        make_dated_work("came", 2020, 0, 1),
        *[
            make_dated_work(
                "came", 2024, 1, 4, display_name="x" * 71, open_access={"is_oa": True}
            )
        ]
        * 2,
        make_dated_work("stayed", 2024, 0, 3, apc_list={"value_usd": Decimal(10)}),
        make_dated_work("uncited", 2024, 0, None),
    ]
    run_report = reports_on(works=rows, raw_works=rows)
    assert run_report("fiscal_year_report", "id", "citations") == [
        ("came", 4),
        ("stayed", 3),
        ("uncited", None),
    ]
    stats = {
        "total_works": 2,
        "oa_works": 1,
        "oa_pct": 50,
        "total_citations": 7,
        "avg_citations": 3.5,
    }
    assert run_report("live_explorer_report", limit=2) == [
        ("oa", 1, "closed", 1),
        ("oa", 2, "green", 1),
        *[
            ("stats", pos, *metric)
            for pos, metric in enumerate(
                [*stats.items(), ("apc_total_usd", 10)], start=1
            )
        ],
        ("trends", 1, "2024", 2),
        ("venues", 1, "Unknown Journal", 2),
        ("works", 1, "x" * 67 + "…", 4),
        ("works", 2, "Untitled", 3),
    ]


def test_book_classification_funnel_and_unit_reports(reports_on):
    def make_book(work_id: str, *authorships: tuple, **fields: object) -> dict:
        return make_authored_work(
            work_id, *authorships, type="book", display_name=work_id, **fields
        )

    law_authorship = ("A1", "Faculty of Law")
    run_report = reports_on(
        works=[
            make_book(
                "alone",
                law_authorship,
                is_oa=True,
                source_name="Series",
                cited_by_count=5,
            ),
            make_book("together", law_authorship, ("A2", "Faculty of Law")),
            make_book("old", law_authorship, publication_year=1990),
            make_book("deposited", law_authorship, source_name="Dump"),
            make_book("no unit", ("A3", "Somewhere")),
            make_book("no text", ("A4", "")),
            make_book("no author"),
        ],
        excluded_book_sources=[(" Dump ",)],
    )
    assert run_report("book_classification_funnel") == [
        ("all", 7, 6, 5, 4, 3, 0),
        ("window", 6, 5, 4, 3, 2, 0),
    ]
    assert run_report("unit_books", "unit", "section", "rank", "name", "value") == [
        ("law", "cited", 1, "alone", 5),
        ("law", "series", 1, "Series", 1),
        ("law", "stats", 1, "count", 2),
        ("law", "stats", 2, "oa_count", 1),
        ("law", "stats", 3, "oa_pct", 50),
    ]
    assert run_report("spot_check_worklist") == [
        ("school", "law", 2, "alone", "alone", "A1")
    ]


def test_footnote_citation_skew_reports_share_from_joint_appointments(reports_on):
    run_report = reports_on(
        works=[
            make_authored_work(
                "in law", ("A", "Faculty of Law"), referenced_works=["R"]
            ),
            make_authored_work("in medicine", ("A", "Medical School")),
            make_authored_work(
                "in either",
                ("A", "Somewhere"),
                referenced_works=["R", "R", "R", "unknown"],
            ),
        ],
        referenced_works=[work("R", issn_l="1")],
    )
    assert run_report("footnote_citation_skew") == [
        ("school", "law", 1, "in either", 3, 0.5, 0.75),
        ("school", "medicine", 1, "in either", 3, 0.5, 1.0),
    ]


def test_publisher_switches_detects_transfers_and_ignores_aliases(reports_on):
    publications = [
        ("1", "Moved", 1999),
        ("1", "Moved", 0),
        ("1", "Moved", 2004),
        ("2", "Moved", 2010),
    ]
    publications += [("3", "Stayed", 2000), ("4", "Stayed", 2001)]
    run_report = reports_on(
        works=[
            work(f"W{year}", issn_l=issn, source_name=title, publication_year=year)
            for issn, title, year in publications
        ],
        raw_sources=[
            make_journal("1", "First"),
            make_journal("2", "Imprint"),
            make_journal("3", "Imprint"),
            make_journal("4", "House"),
        ],
        publisher_aliases=[("Imprint", "House")],
    )
    switches = run_report(
        "publisher_switches",
        "source_name",
        "publisher",
        "works_total",
        "first_year",
        "last_year",
    )
    assert switches == [
        ("Moved", "First", 3, 1999, 2004),
        ("Moved", "House", 1, 2010, 2010),
    ]


def test_backfile_use_and_journal_demand_forecast(reports_on):
    publication_years = {"future": 2026, "five": 2020, "thirty": 1995, "undated": None}
    trend_works = [
        work(f"W{n}", publication_year=2015 + n, referenced_works=["rising"] * n)
        for n in range(1, 11)
    ]
    run_report = reports_on(
        works=[
            *trend_works,
            work("W", publication_year=2025, referenced_works=list(publication_years)),
        ],
        referenced_works=[
            work("rising", issn_l="line", publication_year=None),
            *[
                work(work_id, issn_l="spike", publication_year=year)
                for work_id, year in publication_years.items()
            ],
        ],
    )
    assert run_report("backfile_use") == [
        ("line", 55, 0, 0, 0, 0, 55, None),
        ("spike", 4, 1, 1, 0, 1, 1, 5),
    ]
    assert run_report("forecast_journal_demand") == [
        ("line", 55, 1.0, 11.0),
        ("spike", 4, 0.2182, 1.6),
    ]


def test_charge_totals_merge_raw_works_and_pages_and_count_unknown_apcs(reports_on):
    def make_apc_record(
        work_id: str,
        apc_usd: object,
        issn: str = "1",
        authorships: list = HOME_AUTHORSHIPS,
    ) -> dict:
        base_record = {
            "id": work_id,
            "primary_location": {"source": {"issn_l": issn}},
            "authorships": authorships,
        }
        return base_record | {
            "publication_year": 2020,
            "open_access": {"is_oa": True},
            "apc_list": {"value_usd": apc_usd},
        }

    records = [
        make_apc_record("free", Decimal(0)),
        make_apc_record("repriced", Decimal(1)),
        make_apc_record("moved", Decimal(7), "2"),
    ]
    records += [
        make_apc_record("seen again", Decimal(20)),
        make_apc_record("not ours", Decimal(4000), authorships=[]),
    ]
    oa_work_ids = ["never priced", "moved", "seen again"]
    run_report = reports_on(
        works=[
            work("closed", issn_l="1"),
            *[
                work(work_id, issn_l="1", is_oa=True, retrieved_at=day(2))
                for work_id in oa_work_ids
            ],
        ],
        raw_works=[record | {"retrieved_at": day(1)} for record in records],
        work_pages=[
            make_page(
                1,
                make_apc_record("repriced", 300),
                make_apc_record("only on a page", 0.5, "9"),
                retrieved=3,
            )
        ],
        raw_sources=[make_journal("1", "House")],
    )
    assert run_report("publisher_charge_totals") == [
        (None, 2020, 1, 1, 0, 0.5),
        ("House", 2020, 5, 2, 2, 320),
    ]


def test_suggests_title_fixes_and_flags_invalid_corrections(reports_on):
    run_report = reports_on(
        works=[
            make_authored_work("W", ("A", ""), issn_l="1", source_name="√âtudes"),
            work("W2", issn_l="2"),
        ],
        referenced_works=[
            work(f"R{n}", issn_l="1", source_name=name)
            for n, name in enumerate(["Études ", "Other"])
        ],
        raw_sources=[make_journal("1", "House", "Études")],
        title_overrides=[("2", "A"), ("2", "B"), ("9", "C"), ("9", "C")],
        author_overrides=[("A", "Alchemy"), ("A", "law")],
        publisher_aliases=[("House", " ")],
    )
    assert run_report("suggest_title_fixes") == [
        ("1", "√âtudes", "garbled", 1, "Études", 2)
    ]
    assert run_report("audit_corrections") == [
        ("author_overrides", "A", "Alchemy", "unknown_value", 1),
        ("publisher_aliases", "House", None, "blank", 1),
        ("title_overrides", "2", "B", "outvoted", 1),
        ("title_overrides", "9", "C", "unknown_key", 2),
    ]


def test_cocited_journals_require_at_least_two_citing_works(reports_on):
    reference_lists = ["abc", "aab", "ab", "a", "cb", "d"]
    works = [
        work(f"W{n}", referenced_works=list(cited_ids))
        for n, cited_ids in enumerate(reference_lists)
    ]
    run_report = reports_on(
        works=[*works, work("W5", referenced_works=list("acd"), retrieved_at=day(-1))],
        referenced_works=[work(work_id, issn_l=work_id.upper()) for work_id in "abcd"],
    )
    assert run_report("cocited_journals") == [
        ("A", 1, "B", 3, 0.6),
        ("B", 1, "A", 3, 0.6),
        ("B", 2, "C", 2, 0.5),
        ("C", 1, "B", 2, 0.5),
    ]


def test_recurring_unmatched_phrases_suggest_school_from_authors(reports_on):
    unclassified = [
        ("A1", "Moot  Court.; moot court"),
        ("A2", " MOOT\tCourt, Annex"),
        ("A2", "Annex"),
        (None, "Annex"),
    ]
    unclassified += [("A3", "Moot Court, Town"), ("A4", "Town"), (None, "moot court")]
    classified = [
        ("A1", "Faculty of Law, Town"),
        ("A2", "Faculty of Law"),
        ("A2", "Medical School"),
    ]
    run_report = reports_on(
        works=[
            make_authored_work("W1", *unclassified),
            make_authored_work("W2", *classified),
        ]
    )
    assert run_report("unmatched_affiliation_phrases") == [
        ("moot court", 4, 3, 2, "law", 1.0),
        ("town", 2, 2, 0, None, None),
    ]


def test_finds_institution_ids_by_name(reports_on):
    def make_authorship(affiliation: str | None, *institutions: tuple) -> dict:
        return {
            "raw_affiliation_strings": [affiliation],
            "institutions": [
                {"id": inst_id, "ror": ror} for inst_id, ror in institutions
            ],
        }

    authorships = [
        make_authorship("ÉCOLE du Nord", ("I1", ""), ("I1", "r9")),
        make_authorship("L'école du nord", ("I1", None), ("I2", None)),
    ]
    authorships += [
        make_authorship(None, ("I1", "r1"), ("I3", "r3")),
        make_authorship("Ecole du Nord", ("I2", None)),
        None,
    ]
    superseded_record = work(
        "W",
        authorships=[make_authorship("École du Nord", ("I4", None))],
        retrieved_at=day(-1),
    )
    run_report = reports_on(
        raw_works=[work("W", authorships=authorships), superseded_record]
    )
    candidates = run_report("find_institution_ids", name="École du Nord")
    assert candidates == [(1, "I1", "r1", 3, 2, 2 / 3), (2, "I2", None, 2, 1, 0.5)]


def test_is_oa_takes_precedence_over_oa_status(reports_on):
    oa_states = [
        (True, "gold"),
        (True, ""),
        (True, None),
        (False, "gold"),
        (None, "gold"),
    ]
    records = [
        work("W", open_access={"is_oa": is_oa, "oa_status": status})
        for is_oa, status in oa_states
    ]
    run_report = reports_on(raw_works=[*records, work("W")])
    assert run_report("live_oa_breakdown") == [("closed", 3), ("gold", 1), ("green", 2)]


def test_top_topic_fields_keeps_empty_strings_and_drops_nulls(reports_on):
    run_report = reports_on(
        works=[
            work("W", topic_field=field)
            for field in ("Law", "Law", "Art", "", None, None, None)
        ]
    )
    assert run_report("top_topic_fields") == [(1, "Law", 2), (2, "", 1), (3, "Art", 1)]


def test_read_not_published_requires_20_citations_and_50_per_published_work(reports_on):
    citation_counts = {
        "just": 20,
        "short": 19,
        "used": 50,
        "home": 49,
        "half1": 12,
        "half2": 12,
        "store": 99,
    }
    works = [work(issn, issn_l=issn) for issn in ("used", "home")]
    run_report = reports_on(
        works=[
            *works,
            work(
                "W",
                referenced_works=[
                    issn
                    for issn, count in citation_counts.items()
                    for _ in range(count)
                ],
            ),
        ],
        referenced_works=[
            work(issn, issn_l=issn, source_name=issn[:4]) for issn in citation_counts
        ],
        raw_sources=[
            make_journal("half1", "Old"),
            make_journal("half2", "New"),
            make_journal("store") | {"type": "repository"},
        ],
    )
    assert run_report("read_not_published_journals") == [
        (1, "used", "used", None, 1, 50),
        (2, "half", "half1; half2", "Old; New", 0, 24),
        (3, "just", "just", None, 0, 20),
    ]


def test_citation_ages_skip_unknown_years_and_are_never_negative(reports_on):
    years = [2025, 2019, 2018, 2017, 2016, 2015, 2014, 2013, 2000, 1920, 0, None]
    references_by_field = {"Law": list(map(str, years)), None: ["2025"]}
    run_report = reports_on(
        works=[
            work("W", topic_field=field, referenced_works=cited_ids)
            for field, cited_ids in references_by_field.items()
        ],
        referenced_works=[work(str(year), publication_year=year) for year in years],
    )
    assert run_report("approx_citation_age") == [(None, 1, 0, 0), ("Law", 10, 4, 20)]


def test_title_fix_worklist_lists_only_missing_or_garbled_titles_without_overrides(
    reports_on,
):
    titles = {
        "1": None,
        "2": "Revue √©conomique",
        "3": "Women‚Äôs Law",
        "4": "Économie",
        "5": "NA",
        "6": "¬ mended",
    }
    run_report = reports_on(
        works=[work(issn, issn_l=issn, source_name=titles[issn]) for issn in "1233456"],
        title_overrides=[("6", "¬ on purpose")],
    )
    expected = [
        (1, "3", titles["3"], "garbled", 2),
        (2, "1", None, "missing", 1),
        (3, "2", titles["2"], "garbled", 1),
    ]
    assert run_report("title_fix_worklist") == expected


def test_journal_citing_authors_counts_work_once_per_title_with_full_author_credit(
    reports_on,
):
    run_report = reports_on(
        works=[
            make_authored_work(
                "W1",
                ("B", ""),
                ("B", ""),
                ("C", ""),
                referenced_works=["R2", "R2", "R3"],
            ),
            make_authored_work(
                "W2",
                ("A", ""),
                ("C", ""),
                ("B", ""),
                referenced_works=["R3"],
                type="dataset",
            ),
            make_authored_work(
                "W3", (None, ""), ("", ""), referenced_works=["R2", "R4"]
            ),
            work("W4", issn_l="1", source_name="Annals", referenced_works=["R3"]),
            make_authored_work("W5", ("C", ""), referenced_works=["R2"]),
            make_authored_work(
                "W5",
                ("C", ""),
                referenced_works=["R2"],
                publication_year=2015,
                retrieved_at=day(1),
            ),
        ],
        referenced_works=[
            work(f"R{n}", issn_l=str(n), source_name="Annals" if n < 4 else None)
            for n in (2, 3, 4)
        ],
    )
    assert run_report("journal_citing_authors") == [
        ("1", "Annals", 4, 3, "B", 0.5),
        ("4", None, 1, 0, None, None),
    ]


def test_propagation_backtest_holds_out_entire_work_and_can_restore_dropped_school(
    reports_on,
):
    affiliations_by_author = {
        "steady": ["Surgery", "Surgery"],
        "vague": ["Surgery", "Medical School"],
        "moved": ["Surgery", "History"],
        "torn": ["Robotics", "Medical School", "Faculty of Law"],
    }
    works = [
        make_authored_work(f"{author}{n}", (author, text))
        for author, texts in affiliations_by_author.items()
        for n, text in enumerate(texts)
    ]
    run_report = reports_on(
        works=[
            *works,
            make_authored_work(
                "W", ("twice", "Surgery"), ("twice", "Surgery"), (None, "Surgery")
            ),
        ]
    )
    assert run_report("propagation_backtest") == [
        ("History", 1, 0, 0, 0, 0, 1, 1.0),
        ("Robotics", 1, 0, 1, 0, 0, 0, None),
        ("Surgery", 6, 2, 0, 2, 1, 1, 0.25),
    ]

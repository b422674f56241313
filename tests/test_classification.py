"""Tests for affiliation classification and unit credit, using hand-computed examples."""

from __future__ import annotations

import random

import pytest

from citeshelf.operators import affiliations, authors, phrases, units
from citeshelf.operators.org_chart import OrgChart, department_lookup
from citeshelf.settings import EXAMPLE_SETTINGS, YearRange
from tests.brute_force import occurs_as_whole_phrase
from tests.building import (
    CHART,
    CHART_SCHEMA,
    HEALTH_NETWORK,
    PATTERNS,
    make_authored_work,
)
from tests.comparing import rows_of

UNIVERSITY_ONLY_AFFILIATION = "Example University"


@pytest.fixture(scope="module")
def org(frame):
    return OrgChart(frame(CHART_SCHEMA, CHART), frame("school_patterns", PATTERNS))


@pytest.fixture
def assign(frame, org):
    def run(works, overrides=()):
        classified_df = affiliations.classify_works(frame("works", works), org)
        return authors.assign_units(
            classified_df, frame("author_overrides", overrides), org
        )

    return run


@pytest.mark.parametrize("inline_limit", [0, 1000], ids=["joined", "inline"])
def test_phrase_matching_agrees_with_brute_force(frame, monkeypatch, inline_limit):
    monkeypatch.setattr(phrases, "MAX_INLINE_PHRASES", inline_limit)
    rng = random.Random(0)

    def make_text(max_tokens: int) -> str:
        return "".join(
            rng.choices([*"aAaÉé1  .(\\&\n📚", "\\E"], k=rng.randint(0, max_tokens))
        )

    vocabulary = [make_text(3) for _ in range(150)]
    texts = [make_text(14) for _ in range(400)]
    df = frame(
        "id int, texts array<string>",
        [(i, [None, text]) for i, text in enumerate(texts)],
    )
    matched_df = phrases.with_phrases(
        df, ["id"], "texts", frame("n int, phrase string", list(enumerate(vocabulary)))
    )
    assert {
        row.id: {match.n for matches in row.found for match in matches}
        for row in matched_df.collect()
    } == {
        i: {
            n
            for n, phrase in enumerate(vocabulary)
            if occurs_as_whole_phrase(phrase, text)
        }
        for i, text in enumerate(texts)
    }


def test_joint_department_flag_requires_a_note(org):
    lookup_df = department_lookup(org.chart).filter(
        "department_name IN ('Bionics', 'Marketing', 'Operations (Applied)')"
    )
    assert rows_of(lookup_df) == [
        ("Bionics", "engineering", True),
        ("Bionics", "medicine", True),
        ("Marketing", "commerce", False),
        ("Marketing", "management", False),
        ("Operations (Applied)", "management", False),
    ]


def test_classifies_authorship_by_most_specific_match(frame, org):
    cases = [
        (
            ["dept. of PLASTIC SURGERY"],
            ("department", ["Plastic Surgery"], ["medicine"], False),
        ),
        (["Surgery and History"], ("department", ["History"], ["humanities"], False)),
        (["Bionics"], ("department", ["Bionics"], ["engineering", "medicine"], False)),
        (["Marketing, G.S.M."], ("department", ["Marketing"], ["management"], False)),
        (["Marketing", "G.S.M."], ("department", ["Marketing"], [], True)),
        (["Faculty of Law and Commerce"], ("school", [], ["commerce", "law"], False)),
        (["Neurosurgery", None], ("institution", [], ["medicine"], False)),
        (
            ["𠀀History", "History𠀀", "٣History"],
            ("institution", [], ["medicine"], False),
        ),
        (
            [f"{UNIVERSITY_ONLY_AFFILIATION}, " * 5_000 + "Robotics"],
            ("department", ["Robotics"], ["engineering"], False),
        ),
    ]
    authorships_df = frame(
        "work_id string, pos int, raw_affiliations array<string>, institution_ids array<string>",
        [("W", pos, texts, [HEALTH_NETWORK]) for pos, (texts, _) in enumerate(cases)],
    )
    classified_df = affiliations.classify_authorships(
        authorships_df, org, EXAMPLE_SETTINGS.fallbacks
    )
    result = rows_of(
        classified_df, "pos", "status", "departments", "schools", "school_ambiguous"
    )
    assert [row[1:] for row in result] == [expected for _, expected in cases]


def test_unclassified_authorships_inherit_author_units(assign):
    history = [
        make_authored_work(
            "W1",
            ("one", "Surgery"),
            ("two", "Surgery"),
            ("fixed", "Surgery"),
            (None, "Surgery"),
        ),
        make_authored_work("W2", ("one", "Medical School"), ("two", "Faculty of Law")),
    ]
    target_work = make_authored_work(
        "W3",
        ("one", UNIVERSITY_ONLY_AFFILIATION),
        ("two", UNIVERSITY_ONLY_AFFILIATION),
        ("fixed", "History"),
        ("new", UNIVERSITY_ONLY_AFFILIATION),
        (None, UNIVERSITY_ONLY_AFFILIATION),
    )
    assigned_df = assign(
        [*history, target_work],
        [(" fixed\t", "Marketing"), ("fixed", "law"), ("new", "Astrology")],
    )
    assert rows_of(
        assigned_df.filter("work_id = 'W3'"), "pos", "status", "departments", "schools"
    ) == [
        (0, "propagated", ["Surgery"], ["medicine"]),
        (1, "shared_appointment_unresolved", ["Surgery"], ["law", "medicine"]),
        (2, "override", ["Marketing"], []),
        (3, "needs_review", [], []),
        (4, "needs_review", [], []),
    ]


def test_shared_boundary_year_counts_as_interleaved(assign):
    years_by_author = {
        "moved": (2010, 2012, 2013),
        "touching": (2010, 2012, 2012),
        "inside": (2010, 2015, 2012),
        "undated": (1, 9, 0),
    }
    works = [
        make_authored_work(f"{author}{i}", (author, department), publication_year=year)
        for author, years in years_by_author.items()
        for i, (department, year) in enumerate(
            zip(["Surgery", "Surgery", "History"], years)
        )
    ]
    assert rows_of(
        authors.multi_department_authors(assign(works)),
        "author_id",
        "n_works",
        "pattern",
    ) == [
        ("inside", 3, "interleaved"),
        ("moved", 3, "split"),
        ("touching", 3, "interleaved"),
        ("undated", 3, "split"),
    ]


def test_each_unit_gets_full_credit_once_per_work(assign):
    works = [
        make_authored_work(
            "old", ("both", "Surgery"), ("both", "History"), publication_year=2015
        ),
        make_authored_work(
            "new",
            ("a", "Plastic Surgery"),
            ("b", "Plastic Surgery"),
            ("both", UNIVERSITY_ONLY_AFFILIATION),
            publication_year=2016,
        ),
    ]
    credits_df = units.credit_units(
        assign(works), YearRange(2016, 2025), {"college": ["humanities"]}
    )
    assert rows_of(credits_df, "unit", "credit") == [
        ("History", "footnote"),
        ("Plastic Surgery", "confident"),
        ("Surgery", "footnote"),
        ("college", "footnote"),
        ("humanities", "footnote"),
        ("medicine", "confident"),
    ]


def test_colleges_are_optional(assign):
    credits_df = units.credit_units(
        assign([make_authored_work("W", ("a", "History"))]), YearRange(2016, 2025), {}
    )
    assert rows_of(credits_df, "unit") == [("History",), ("humanities",)]

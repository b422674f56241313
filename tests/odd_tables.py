"""Random low-cardinality test tables with frequent ties, duplicates and nulls at every nesting level.

The mojibake titles, malformed JSON and invalid bytes are intentional.
"""

from __future__ import annotations

import json
import random
from datetime import date

from tests.building import CHART, HEALTH_NETWORK, HOSPITAL, PATTERNS, UNIVERSITY, day

WORK_IDS = [f"https://catalog.example/W{number}" for number in range(150)]
AUTHORS = [f"A{number}" for number in range(45)] + [""]
ISSNS = [f"0000-{number:04d}" for number in range(0, 175, 7)] + [""]
TITLES = [
    "Review of Knots",
    "review of knots ",
    "NA",
    "null",
    "",
    " padded ",
    'Says "no", twice\\',
    "Two\r\nlines",
    "Caf√© Letters",
    "Éditions 100% 📚",
    "￮ Wide",
    "0000-0007",
    "A title that goes on for a good deal longer than seventy characters ever would allow 📚",
]
PUBLISHERS = ["Ash Press", "Birch", "Cedar", "Éditions Dogwood", "Elm", "Fir", ""]
DATES = [
    date(1, 1, 1),
    date(2023, 12, 31),
    date(2024, 7, 1),
    date(2025, 6, 30),
    date(2025, 12, 31),
]
LEVELS = [0, 2, 3]
FIELDS = ["Knots", "Bones", "Maps", ""]
AFFILIATIONS = [
    "Example University",
    "Example University, Neurosurgery Wing",
    "",
    "DEPT. OF PLASTIC SURGERY",
    "Surgery; Medical School",
    "Art  History",
    "Robotics and History",
    "THÉÂTRE",
    "Marketing",
    "Marketing, g.s.m.",
    "Marketing, Faculty of Law and Commerce",
    "Marketing, Medical School",
    "Bionics\nLab",
    "Operations (Applied)",
    "1Medical School",
    "Medical School",
    "Faculty of Law and Commerce",
    "Trade, Tax & Tariffs",
]


class _RandomDataGenerator(random.Random):
    def pick(self, values):
        return None if self.random() < 0.12 else self.choice(values)

    def several(self, factory, max_size: int):
        return self.pick([[factory() for _ in range(self.randint(0, max_size))]])

    def struct(self, **fields):
        return self.pick([fields])

    def named(self, names):
        return self.struct(display_name=self.pick(names))

    def padded(self, values):
        value = self.pick(values)
        return value and self.choice(["", " ", "\t"]) + value + self.choice(
            ["", " ", "\r"]
        )

    def retrievals(self, ids, factory) -> list[dict]:
        """Generate one to three versions of each id, with some exact duplicates, in random order."""
        rows = [
            factory() | {"id": id_, "retrieved_at": day(20 * version)}
            for id_ in ids
            for version in self.sample(range(4), self.choice([1, 1, 2, 3]))
        ]
        rows += self.sample(rows, len(rows) // 10)
        return self.sample(rows, len(rows))

    def common(self) -> dict:
        return {
            "display_name": self.pick(TITLES),
            "publication_year": self.pick(
                [0, 1990, 2015, 2016, 2020, 2023, 2024, 2025, 2026]
            ),
            "publication_date": self.pick(DATES),
            "type": self.pick(
                [
                    "article",
                    "article",
                    "review",
                    "book-chapter",
                    "book",
                    "book",
                    "Book",
                    "dataset",
                ]
            ),
            "cited_by_count": self.pick([0, 1, 5, 40]),
            "referenced_works": self.several(
                lambda: self.pick([*WORK_IDS, *WORK_IDS[60:62] * 30, "", "gone"]), 9
            ),
        }

    def work(self) -> dict:
        def make_authorship():
            affiliations = self.several(lambda: self.pick(AFFILIATIONS), 2)
            ids = self.several(
                lambda: self.pick([UNIVERSITY, UNIVERSITY, HEALTH_NETWORK]), 1
            )
            return self.struct(
                author_id=self.pick(AUTHORS),
                raw_affiliations=affiliations,
                institution_ids=ids,
            )

        text = json.dumps(self.several(make_authorship, 5))
        return self.common() | {
            "issn_l": self.pick(ISSNS[8:]),
            "source_name": self.pick(TITLES),
            "is_oa": self.pick([True, False]),
            "oa_status": self.pick(["gold", "Gold", "closed", ""]),
            "topic_field": self.pick(FIELDS),
            "funder_names": self.several(lambda: self.pick(PUBLISHERS), 3),
            "authorships_json": self.pick(
                [text] * 12 + [text[:-1], text + "]", "", '{"author_id": "A1"}']
            ),
        }

    def cited(self) -> dict:
        year = self.pick([0, 1960, 1995, 2011, 2016, 2026])
        return {
            "issn_l": self.pick(ISSNS),
            "source_name": self.pick([*TITLES, *[None] * 20]),
            "publication_year": year,
        }

    def record(self) -> dict:
        def make_institution():
            ror = self.pick(
                [f"https://registry.example/r{number}" for number in (1, 1, 2, 3, 4)]
            )
            return self.struct(
                id=self.pick([UNIVERSITY, HEALTH_NETWORK, HOSPITAL]), ror=ror
            )

        def make_authorship():
            return self.struct(
                author=self.struct(id=self.pick(AUTHORS)),
                raw_affiliation_strings=self.several(
                    lambda: self.pick(AFFILIATIONS), 2
                ),
                institutions=self.several(make_institution, 3),
            )

        def pick_name():
            return self.pick(["", "", "Fund"])

        url = self.pick(["", "x/", "bare", "x/" + "📚" * 30])
        source = self.struct(id=url, display_name=pick_name(), issn_l=self.pick(ISSNS))
        return self.common() | {
            "open_access": self.struct(
                is_oa=self.pick([True, False]),
                oa_status=self.pick(["gold", "closed", ""]),
            ),
            "primary_location": self.struct(source=source),
            "primary_topic": self.struct(field=self.named(FIELDS)),
            "funders": self.several(
                lambda: self.struct(id=url, name=pick_name(), display_name=pick_name()),
                3,
            ),
            "authorships": self.several(make_authorship, 4),
            "apc_list": self.struct(value_usd=self.pick([0, 1500])),
            "concepts": self.several(
                lambda: self.struct(
                    display_name=self.pick(TITLES), level=self.pick(LEVELS)
                ),
                3,
            ),
            "grants": self.several(
                lambda: self.struct(funder=url, funder_display_name=pick_name()), 2
            ),
            "host_venue": self.struct(display_name=pick_name()),
            "issn": self.several(lambda: self.pick(["", ISSNS[0]]), 2),
        }

    def source(self) -> dict:
        def make_topic():
            levels = {
                level: self.named(FIELDS) for level in ("domain", "field", "subfield")
            }
            return self.struct(count=self.pick([0, 7, 7]), **levels)

        return {
            "issn_l": self.pick(ISSNS[2:]),
            "display_name": self.pick([*TITLES, *[None] * 20]),
            "host_organization_name": self.pick(PUBLISHERS),
            "type": self.pick(["journal", "journal", "journal", "repository", ""]),
            "topics": self.several(make_topic, 3),
        }

    def page_body(self) -> str | None:
        def make_api_record():
            record = self.record() | {
                "id": self.pick([*WORK_IDS[80:130], ""]),
                "unknown": [{}],
            }
            record["funders"] = self.choice(
                [record["funders"], {"awards": record["funders"]}, {}]
            )
            return self.pick(
                [{key: value for key, value in record.items() if self.random() > 0.1}]
            )

        page = {
            "meta": self.struct(next_cursor=self.pick(["c1"])),
            "results": self.several(make_api_record, 4),
        }
        text = json.dumps(
            page,
            default=str,
            indent=self.choice([None, 1]),
            ensure_ascii=self.random() < 0.5,
        )
        return self.pick(
            [text] * 10
            + [
                text[:-1],
                text + text,
                f"[{text}]",
                '{"results": {"a": 1}}',
                "<html>",
                "",
            ]
        )

    def target_list(self) -> bytes:
        header = self.sample([b" issn_l", b"title", b"note"], self.randint(1, 3))

        def make_cell(column: bytes) -> bytes:
            if b"issn" in column:
                return (self.padded(ISSNS) or "").encode()
            return self.choice([b'"a, ""b""\nc"', b"\x83tudes", b""])

        lines = [b",".join(map(make_cell, header)) for _ in range(self.randint(0, 9))]
        return self.choice([b"", b"\xef\xbb\xbf"]) + self.choice([b"\n", b"\r\n"]).join(
            [b",".join(header), *lines]
        )


def make_edge_case_tables(seed: int) -> dict[str, list]:
    rng = _RandomDataGenerator(seed)
    units = ["Surgery", "Bionics", "Marketing", "law", "humanities", "Astrology", ""]
    return {
        "works": rng.retrievals(WORK_IDS[:100], rng.work),
        "referenced_works": rng.retrievals(WORK_IDS[50:], rng.cited),
        "raw_works": rng.retrievals(WORK_IDS[60:120], rng.record),
        "raw_sources": rng.retrievals(
            [f"S{number}" for number in range(40)], rng.source
        ),
        "work_pages": [
            (number, rng.page_body(), day(20 * rng.randrange(5)))
            for number in range(50)
        ],
        "target_lists": [
            (f"list_{number}.csv", rng.target_list()) for number in range(10)
        ],
        "title_overrides": [
            (rng.padded(ISSNS), rng.padded(TITLES[:5])) for _ in range(12)
        ],
        "author_overrides": [
            (rng.padded([*AUTHORS[-12:], "nobody"]), rng.padded(units))
            for _ in range(16)
        ],
        "publisher_aliases": [
            (rng.padded(PUBLISHERS), rng.padded(PUBLISHERS)) for _ in range(9)
        ],
        "excluded_book_sources": [
            ("padded\t",),
            ("NA",),
            ("NA",),
            ("NULL",),
            ("",),
            (None,),
        ],
        "org_chart": CHART,
        "school_patterns": [*PATTERNS, ("", "law")],
    }

"""Institution-specific configuration."""

from __future__ import annotations

import json
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column
from pyspark.sql import functions as F


@dataclass(frozen=True)
class YearRange:
    """An inclusive range of calendar years."""

    first: int
    last: int

    def __post_init__(self) -> None:
        if self.first > self.last:
            raise ValueError(
                f"The first year ({self.first}) lies after the last ({self.last})."
            )

    def __len__(self) -> int:
        return self.last - self.first + 1

    def hold_year(self, column: str) -> Column:
        return F.col(column).between(self.first, self.last)

    def hold_date(self, column: str) -> Column:
        start = F.make_date(F.lit(self.first), F.lit(1), F.lit(1))
        end = F.make_date(F.lit(self.last), F.lit(12), F.lit(31))
        return F.col(column).between(start, end)


@dataclass(frozen=True)
class LinkBuilder:
    """The prefix replacement that converts a catalog ID to its web page URL."""

    id_prefix: str
    page_prefix: str


@dataclass(frozen=True)
class SchoolFallback:
    """The default school for an authorship that is tagged with this institution but names no unit."""

    institution_id: str
    school: str
    label: str


@dataclass(frozen=True)
class Settings:
    """An institution's catalog IDs and the reporting period for its unit reports.

    `colleges` maps a college to the org chart columns that roll up into it.
    """

    home_ids: Sequence[str]
    links: LinkBuilder
    report_year: int
    window_years: int = 10
    fallbacks: Sequence[SchoolFallback] = ()
    colleges: Mapping[str, Sequence[str]] = field(default_factory=dict)

    @classmethod
    def from_json(cls, text: str) -> Settings:
        config = json.loads(text)
        config["links"] = LinkBuilder(**config["links"])
        config["fallbacks"] = [
            SchoolFallback(**entry) for entry in config.get("fallbacks", [])
        ]
        return cls(**config)

    def window(self, end_year: int | None = None) -> YearRange:
        """Returns the rolling window ending in `end_year`, which defaults to the report year."""
        last_year = self.report_year if end_year is None else end_year
        return YearRange(last_year - self.window_years + 1, last_year)


# Default for a data directory without a settings.json: a university and its health network.
EXAMPLE_SETTINGS = Settings(
    home_ids=["https://catalog.example/I1", "https://catalog.example/I2"],
    links=LinkBuilder(
        "https://catalog.example/", "https://explore.catalog.example/works/"
    ),
    report_year=2025,
    fallbacks=[
        SchoolFallback(
            "https://catalog.example/I2", "medicine", "Medicine (unspecified)"
        )
    ],
    colleges={
        "arts_and_sciences": ["humanities", "natural_sciences", "social_sciences"]
    },
)

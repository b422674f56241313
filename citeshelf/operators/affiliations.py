"""Classify authorships by department and school using their own affiliation data."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import asdict

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from citeshelf.functions.columns import typed_literal, let, named, struct_of
from citeshelf.functions.json_text import from_json_strict
from citeshelf.functions.lists import format_list, or_empty, sorted_union
from citeshelf.functions.text import has_text
from citeshelf.operators.joins import union_tables
from citeshelf.operators.org_chart import OrgChart
from citeshelf.operators.phrases import with_phrases
from citeshelf.settings import SchoolFallback
from citeshelf.sources import schemas

_FALLBACKS_SCHEMA = (
    "array<struct<institution_id: string, school: string, label: string>>"
)


def parse_authorships() -> Column:
    """Parse a work's home-institution authorships into an array, or null if the JSON is malformed."""
    return from_json_strict(
        "authorships_json", schemas.STORED_AUTHORSHIPS.simpleString()
    )


def stored_authorships(works: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Explode works to one row per home-institution authorship, with the `keep` columns. Skips malformed JSON."""
    entries = F.posexplode(parse_authorships()).alias("pos", "entry")
    return works.select(F.col("id").alias("work_id"), *keep, entries).select(
        "work_id",
        "pos",
        "entry.author_id",
        or_empty("entry.raw_affiliations").alias("raw_affiliations"),
        or_empty("entry.institution_ids").alias("institution_ids"),
        *keep,
    )


def _unit_phrases(org: OrgChart) -> DataFrame:
    """Build a lookup table of department names and school keywords. `order` ranks the longest department first."""
    longest_first = -F.length("department")
    names = org.departments.select(
        *named(phrase="department", order=longest_first),
        "department",
        "schools",
        "settled",
    )
    keywords = org.school_patterns.select(
        *named(phrase="pattern", schools=F.array("school_or_division"))
    )
    return union_tables([names, keywords])


def _resolve_phrase_matches(found: Column) -> Column:
    """Resolve one string's phrase matches to `department`, `charted` (its org chart schools) and `schools`."""
    keyword_schools = F.flatten(
        F.filter(found, lambda match: match["department"].isNull())["schools"]
    )

    def resolve_schools(best_match: Column) -> Column:
        schools = (
            F.when(best_match.isNull(), keyword_schools)
            .when(best_match["settled"], best_match["schools"])
            .otherwise(F.array_intersect(best_match["schools"], keyword_schools))
        )
        return struct_of(
            department=best_match["department"],
            charted=best_match["schools"],
            schools=schools,
        )

    return let(
        F.array_min(F.filter(found, lambda match: match["department"].isNotNull())),
        resolve_schools,
    )


def _is_ambiguous(match: Column) -> Column:
    return match["department"].isNotNull() & (F.size(match["schools"]) == 0)


def match_affiliations(authorships: DataFrame, org: OrgChart) -> DataFrame:
    """Match each distinct affiliation string to a department and schools.

    The longest department name takes precedence. If several schools have a department of that name, the string must
    also name the school; otherwise the department is kept and flagged `school_ambiguous`. Keywords match schools only.
    """
    affiliations = (
        authorships.select(F.explode("raw_affiliations").alias("affiliation"))
        .dropna()
        .distinct()
    )
    with_texts = affiliations.withColumn("texts", F.array("affiliation"))
    matched = with_phrases(with_texts, ["affiliation"], "texts", _unit_phrases(org))
    return matched.withColumn(
        "match", let(F.flatten("found"), _resolve_phrase_matches)
    ).select(
        "affiliation",
        "match.department",
        F.sort_array(F.array_distinct("match.schools")).alias("schools"),
        _is_ambiguous(F.col("match")).alias("school_ambiguous"),
    )


def classify_authorships(
    authorships: DataFrame, org: OrgChart, fallbacks: Sequence[SchoolFallback] = ()
) -> DataFrame:
    """Add `departments`, `schools` and `status` (the most specific match type) to each authorship.

    In order of precedence, `status` is `department` (a department name in any affiliation string), `school` (a school
    keyword), `institution` (an institution id with a fallback) or `unclassified`. `matches` holds the details for
    strings that matched a department.
    """
    fallback_lookup = typed_literal(
        [asdict(fallback) for fallback in fallbacks], _FALLBACKS_SCHEMA
    )
    fallback_matches = F.filter(
        fallback_lookup,
        lambda fallback: F.array_contains(
            "institution_ids", fallback["institution_id"]
        ),
    )
    status = (
        F.when(F.size("matches") > 0, "department")
        .when(F.size("found") > 0, "school")
        .when(F.size("tagged") > 0, "institution")
        .otherwise("unclassified")
    )
    school_lists = (
        F.when(F.col("status") == "department", F.col("matches.schools"))
        .when(F.col("status") == "school", F.col("found.schools"))
        .otherwise(F.array("tagged.school"))
    )
    sample_affiliation = F.array_min(F.array_remove("raw_affiliations", ""))
    return (
        with_phrases(
            authorships, ["work_id", "pos"], "raw_affiliations", _unit_phrases(org)
        )
        .withColumns(
            {
                "found": F.transform("found", _resolve_phrase_matches),
                "tagged": fallback_matches,
            }
        )
        .withColumn(
            "matches", F.filter("found", lambda match: match["department"].isNotNull())
        )
        .withColumn("status", status)
        .select(
            *authorships.drop("raw_affiliations", "institution_ids").columns,
            "status",
            F.sort_array(F.array_distinct("matches.department")).alias("departments"),
            sorted_union(school_lists).alias("schools"),
            F.exists("matches", _is_ambiguous).alias("school_ambiguous"),
            F.when(F.col("status") == "institution", F.get("tagged.label", 0)).alias(
                "label"
            ),
            "matches",
            F.exists("raw_affiliations", has_text).alias("has_text"),
            F.when(F.col("status") == "unclassified", sample_affiliation).alias(
                "sample_affiliation"
            ),
        )
    )


def classify_works(
    works: DataFrame, org: OrgChart, fallbacks: Sequence[SchoolFallback] = ()
) -> DataFrame:
    """Run `classify_authorships` on each work's authorships, keeping `publication_year`. Work ids must be unique."""
    return classify_authorships(
        stored_authorships(works, keep=["publication_year"]), org, fallbacks
    )


def with_units_as_text(rows: DataFrame) -> DataFrame:
    """Format the `departments` and `schools` arrays, where present, as delimited strings for reports or CSV output."""
    return rows.withColumns(
        {
            name: format_list(name)
            for name in ("departments", "schools")
            if name in rows.columns
        }
    )

"""Build ad-hoc reports directly from nested catalog records, for any institutions and years."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from citeshelf.functions.lists import size_or_zero, string_array_literal
from citeshelf.functions.numbers import coalesce_zero, ratio_half_up, total
from citeshelf.functions.text import (
    first_non_empty,
    last_segment,
    non_empty,
    truncate_text,
)
from citeshelf.operators import works
from citeshelf.operators.joins import union_with_source
from citeshelf.operators.ranking import top_counts, top_n
from citeshelf.operators.versions import filter_latest, top_n_latest
from citeshelf.settings import YearRange
from citeshelf.sources.pages import decode_funders, record_texts
from citeshelf.sources.scratch import materialize

PANEL_SIZE = 10
DEFAULT_LIMIT = 10_000
BROAD_CONCEPT_LEVELS = (0, 1, 2)


def select_works(
    raw_works: DataFrame, rors: Sequence[str], years: YearRange
) -> DataFrame:
    """Return the latest records published within `years` that have an author at any of the given institutions."""
    if not rors or isinstance(rors, str):
        raise ValueError("Choose a list of at least one institution.")
    target_rors = string_array_literal(rors)
    matches = F.filter(
        "authorships.institutions",
        lambda institutions: F.arrays_overlap(institutions["ror"], target_rors),
    )
    with_match_count = raw_works.withColumn(
        "matching_authorships", size_or_zero(matches)
    )
    return filter_latest(
        with_match_count,
        years.hold_date("publication_date") & (F.col("matching_authorships") > 0),
    )


def stats(raw_works: DataFrame) -> DataFrame:
    """Compute summary metrics. The APC total is an estimate, as it uses list prices and includes closed works."""
    work_count = F.count("*")
    oa_count = F.count_if("open_access.is_oa")
    citation_count = total("cited_by_count")
    return raw_works.agg(
        work_count.alias("total_works"),
        oa_count.alias("oa_works"),
        coalesce_zero(ratio_half_up(100 * oa_count, work_count, 1)).alias("oa_pct"),
        citation_count.alias("total_citations"),
        coalesce_zero(ratio_half_up(citation_count, work_count, 1)).alias(
            "avg_citations"
        ),
        total("apc_list.value_usd").alias("apc_total_usd"),
    )


def oa_status() -> Column:
    """Return the open access status: closed unless `is_oa` is true, and green for open works with no status."""
    status = first_non_empty("open_access.oa_status", default="green")
    return F.when(F.col("open_access.is_oa"), status).otherwise("closed")


def oa_breakdown(raw_works: DataFrame) -> DataFrame:
    return raw_works.groupBy(oa_status().alias("name")).count()


def top_concepts(raw_works: DataFrame, n: int = PANEL_SIZE) -> DataFrame:
    broad_concepts = raw_works.select(F.inline("concepts")).filter(
        F.col("level").isin(*BROAD_CONCEPT_LEVELS)
    )
    return top_counts(broad_concepts, "display_name", n)


def with_venue(raw_works: DataFrame) -> DataFrame:
    """Add the best available `venue` label and `rule`, the 1-based index of the fallback rule that supplied it."""
    labels = [
        non_empty("host_venue.display_name"),
        non_empty("primary_location.source.display_name"),
        F.substring(non_empty(last_segment("primary_location.source.id")), 1, 25),
        F.concat(F.lit("ISSN:"), non_empty(F.get("issn", 0))),
        F.concat(
            F.lit("Topic:"),
            F.substring(non_empty(F.get("concepts.display_name", 0)), 1, 20),
        ),
        F.lit("Unknown Journal"),
    ]
    rules = [
        F.when(label.isNotNull(), index) for index, label in enumerate(labels, start=1)
    ]
    return raw_works.withColumns(
        {"venue": F.coalesce(*labels), "rule": F.coalesce(*rules)}
    )


def top_venues(raw_works: DataFrame, n: int = PANEL_SIZE) -> DataFrame:
    return top_counts(with_venue(raw_works), "venue", n)


def _funder_labels(funders: Column) -> Column:
    def get_label(funder: Column) -> Column:
        candidates = funder["name"], funder["display_name"], last_segment(funder["id"])
        return first_non_empty(*candidates, default="Unknown Funder")

    return F.explode(F.transform(funders, get_label))


def top_funders(raw_works: DataFrame, n: int = PANEL_SIZE) -> DataFrame:
    return top_counts(raw_works, _funder_labels(F.col("funders")), n)


def top_page_funders(pages: DataFrame, n: int = PANEL_SIZE) -> DataFrame:
    """Compute `top_funders` over every record in `pages`, parsing only the funders field."""
    return top_counts(record_texts(pages), _funder_labels(decode_funders("text")), n)


def top_grant_funders(raw_works: DataFrame, n: int = PANEL_SIZE) -> DataFrame:
    """Return the most frequent funders in `grants`, the legacy field that older records have instead of `funders`."""
    grants = raw_works.select(F.inline("grants"))
    return top_counts(
        grants, first_non_empty("funder_display_name", "funder", default="Unknown"), n
    )


def report(
    raw_works: DataFrame,
    rors: Sequence[str],
    years: YearRange,
    limit: int = DEFAULT_LIMIT,
) -> DataFrame:
    """Build all panels for the `limit` most cited matching works, as rows of `section`, `pos`, `name` and `value`."""
    most_cited_first = [coalesce_zero("cited_by_count").desc(), F.asc("id")]
    projected = raw_works.drop("authorships", "referenced_works", "grants")
    selected = materialize(
        top_n_latest(
            projected, select_works(raw_works, rors, years), most_cited_first, limit
        )
    )

    trends = works.publication_trends(selected.filter("publication_year != 0"))
    top_works = top_n(selected, most_cited_first, PANEL_SIZE)
    panels = {
        "stats": works.unpivot_metrics(stats(selected).filter("total_works > 0")),
        "trends": top_n(trends, ["year"], limit).select(
            "rank", F.col("year").cast("string"), "count"
        ),
        "oa": top_counts(selected, oa_status(), limit),
        "concepts": top_concepts(selected),
        "venues": top_venues(selected),
        "funders": top_funders(selected),
        "works": top_works.select(
            "rank",
            truncate_text(works.title(), longest=70, keep=67),
            coalesce_zero("cited_by_count"),
        ),
    }
    return union_with_source(
        {name: panel.toDF("pos", "name", "value") for name, panel in panels.items()},
        "section",
    )

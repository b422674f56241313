"""Flatten nested catalog records and landed pages into rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from citeshelf.functions.lists import size_or_zero, or_empty, string_array_literal
from citeshelf.functions.text import has_text
from citeshelf.operators.versions import VERSION_KEY, latest
from citeshelf.sources import schemas
from citeshelf.sources.pages import decode_page, decode_work

STORED = "stored"
QUARANTINED = "quarantined"
EMPTY = "empty"


def _home_authorships(home_ids: Sequence[str]) -> Column:
    def flatten_authorship(authorship: Column, pos: Column) -> Column:
        matched_ids = F.array_intersect(
            string_array_literal(sorted(home_ids)), authorship["institutions"]["id"]
        )
        return F.struct(
            pos.alias("pos"),
            authorship["author"]["id"].alias("author_id"),
            or_empty(authorship["raw_affiliation_strings"]).alias("raw_affiliations"),
            matched_ids.alias("institution_ids"),
        )

    return F.filter(
        F.transform(or_empty("authorships"), flatten_authorship),
        lambda entry: size_or_zero(entry["institution_ids"]) > 0,
    )


def has_home_author(home_ids: Sequence[str]) -> Column:
    home_id_array = string_array_literal(home_ids)
    return F.exists(
        "authorships.institutions",
        lambda institutions: F.arrays_overlap(institutions["id"], home_id_array),
    )


def home_authorships(raw_works: DataFrame, home_ids: Sequence[str]) -> DataFrame:
    """Return one row per home-institution authorship in the latest version of each record.

    `pos` is the index in the full author list. External co-authors are dropped before the deduplication shuffle.
    """
    work_versions = raw_works.select(
        *VERSION_KEY, _home_authorships(home_ids).alias("home")
    )
    return latest(work_versions).select(F.col("id").alias("work_id"), F.inline("home"))


def flatten_works(
    raw_works: DataFrame, home_ids: Sequence[str], keep: Sequence[str] = ()
) -> DataFrame:
    """Flatten each work record into one row, with the `keep` columns first. External co-authors are dropped."""
    authorships = F.transform(
        _home_authorships(home_ids), lambda entry: entry.dropFields("pos")
    )
    return raw_works.withColumn("home", authorships).select(
        *keep,
        "id",
        "display_name",
        "publication_year",
        "publication_date",
        "type",
        "primary_location.source.issn_l",
        F.col("primary_location.source.display_name").alias("source_name"),
        "cited_by_count",
        "open_access.is_oa",
        "open_access.oa_status",
        F.col("primary_topic.field.display_name").alias("topic_field"),
        F.array_compact(or_empty("funders.display_name")).alias("funder_names"),
        or_empty("referenced_works").alias("referenced_works"),
        F.to_json("home", {"ignoreNullFields": "false"}).alias("authorships_json"),
        F.size("home").alias("n_home_authorships"),
        "retrieved_at",
    )


def flatten_sources(raw_sources: DataFrame) -> DataFrame:
    """Extract each source's publisher, type and the subjects of its most frequent topic (the first on a tie)."""
    topic_counts = F.transform(
        "topics.count", lambda count: F.coalesce(count, F.lit(0))
    )
    main_topic = F.get(
        "topics",
        (F.array_position(topic_counts, F.array_max(topic_counts)) - 1).cast("int"),
    )
    return raw_sources.withColumn("topic", main_topic).select(
        "id",
        "issn_l",
        F.col("host_organization_name").alias("publisher"),
        F.col("type").alias("source_type"),
        *[
            F.col(f"topic.{level}.display_name").alias(f"subject_{level}")
            for level in schemas.SUBJECT_LEVELS
        ],
        "retrieved_at",
    )


def audit_pages(pages: DataFrame) -> DataFrame:
    """Report each page's status (`ok`, `empty` or `malformed`), record count and number of records without an id."""
    records = F.col("page.results")
    ids = F.transform(records, lambda text: F.get_json_object(text, "$.id"))
    missing_ids = F.filter(ids, lambda id_: ~has_text(id_))
    status = (
        F.when(F.col("page").isNull(), "malformed")
        .when(size_or_zero(records) == 0, "empty")
        .otherwise("ok")
    )
    return pages.select("page_id", decode_page("body").alias("page")).select(
        "page_id",
        status.alias("status"),
        size_or_zero(records).alias("n_records"),
        size_or_zero(missing_ids).alias("n_without_id"),
        "page.meta.next_cursor",
    )


def page_rows(pages: DataFrame, home_ids: Sequence[str]) -> DataFrame:
    """Parse pages in a single pass into rows classified by `outcome`. Every page yields at least one row.

    `stored` rows are flattened works. `quarantined` rows keep the raw text of a malformed page, or of a record
    without an id, in `unread_text`. An `empty` row marks a page with no records.
    """
    decoded = pages.withColumn("page", decode_page("body")).select(
        "page_id",
        "retrieved_at",
        "page.results",
        F.col("page").isNull().alias("malformed"),
        F.when(F.col("page").isNull(), F.col("body")).alias("body"),
    )
    records = decoded.select("*", F.posexplode_outer("results").alias("pos", "text"))
    works = records.select("*", F.inline_outer(F.array(decode_work("text"))))
    has_payload = F.col("malformed") | F.col("pos").isNotNull()
    classified = works.withColumns(
        {
            "outcome": F.when(has_text("id"), STORED)
            .when(has_payload, QUARANTINED)
            .otherwise(EMPTY),
            "unread_text": F.when(~has_text("id"), F.coalesce("text", "body")),
        }
    )
    return flatten_works(
        classified, home_ids, keep=["page_id", "pos", "outcome", "unread_text"]
    )


def select_flat_works(df: DataFrame) -> DataFrame:
    """Select the flattened works from the output of `page_rows`."""
    work_columns = [name for name in schemas.WORKS.names if name != "retrieved_at"]
    stored = df.filter(F.col("outcome") == STORED)
    return stored.select(
        "page_id", "pos", *work_columns, "n_home_authorships", "retrieved_at"
    )


def select_quarantined(df: DataFrame) -> DataFrame:
    """Select the quarantined rows from the output of `page_rows`, with a `reason` for each."""
    reason = F.when(F.col("pos").isNull(), "malformed_page").otherwise(
        "record_without_id"
    )
    quarantined = df.filter(F.col("outcome") == QUARANTINED)
    return quarantined.select(
        "page_id", "pos", reason.alias("reason"), "unread_text", "retrieved_at"
    )

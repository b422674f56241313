"""Per-journal metrics on the institution's citing authors."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from citeshelf.functions.columns import named
from citeshelf.functions.lists import size_or_zero, or_empty
from citeshelf.functions.numbers import total
from citeshelf.functions.text import has_text
from citeshelf.operators.affiliations import parse_authorships
from citeshelf.operators.citations import resolve_references
from citeshelf.operators.joins import skew_aware_join
from citeshelf.operators.journals import title_key
from citeshelf.operators.ranking import most_frequent
from citeshelf.sources.scratch import materialize

PAIRS_PER_TASK = 1_000_000


def citing_authors(
    works: DataFrame,
    catalog: DataFrame,
    summary: DataFrame,
    hot: Mapping[str, int] | None = None,
) -> DataFrame:
    """Count citing works and distinct authors per consolidated title, and find the author with the most citing works.

    Each title is identified by its smallest ISSN. A work counts once per title and in full for each of its authors.
    `works` must have one row per id. `summary` must have one row per ISSN with its corrected title, and is read twice.

    Each reference fans out to every author of its work. Spark sizes tasks by their input, not their exploded output,
    so the partition count is derived from an up-front estimate of the number of reference-author pairs.
    """
    author_ids = F.array_distinct(
        F.filter(or_empty(parse_authorships()["author_id"]), has_text)
    )
    works = materialize(
        works.select("id", "referenced_works", author_ids.alias("author_ids"))
    )
    (num_pairs,) = works.agg(
        total(
            size_or_zero("referenced_works").cast("long") * (F.size("author_ids") + 1)
        )
    ).first()
    num_partitions = max(
        works.sparkSession.sparkContext.defaultParallelism,
        num_pairs // PAIRS_PER_TASK + 1,
    )

    title_lookup = summary.select("issn_l", "source_name", title_key("issn_l"))
    citations = (
        resolve_references(works, catalog, "id", hot=hot)
        .filter(has_text("issn_l"))
        .select("id", "issn_l")
    )
    cited_titles = skew_aware_join(
        citations, title_lookup.drop("source_name"), "issn_l"
    ).drop("issn_l")
    cited_titles = cited_titles.repartition(num_partitions, "id").distinct()

    # Append a null sentinel author to every work, so its count equals the number of citing works.
    author_id = F.explode(
        F.array_append("author_ids", F.lit(None).cast("string"))
    ).alias("author_id")
    authors = (
        works.select("id", "author_ids").repartition(num_partitions, "id").hint("merge")
    )
    title_authors = cited_titles.join(authors, "id").select("title_key", author_id)
    counts = title_authors.groupBy("title_key", "author_id").count()
    metrics = named(
        citing_works=F.max("count"),
        citing_authors=F.count("author_id"),
        top_author_id=most_frequent("author_id", "count"),
        top_author_share=F.max(F.when(F.isnotnull("author_id"), F.col("count")))
        / F.max("count"),
    )
    titles = title_lookup.groupBy("title_key").agg(
        *named(issn_l=F.min("issn_l"), source_name=F.min("source_name"))
    )
    return titles.join(counts.groupBy("title_key").agg(*metrics), "title_key").drop(
        "title_key"
    )

"""Graph analyses of journals linked by shared titles and by citations."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from citeshelf.functions.columns import named
from citeshelf.functions.numbers import total
from citeshelf.functions.text import has_text, strip
from citeshelf.operators.citations import resolve_references
from citeshelf.operators.cooccurrence import find_similar_items
from citeshelf.operators.graphs import connected_components, page_rank
from citeshelf.operators.joins import (
    hot_keys_from_frequencies,
    hot_keys,
    lookup_join,
    shuffled,
    union_tables,
)
from citeshelf.operators.ranking import top_n, with_rank
from citeshelf.sources.scratch import materialize

# Maximum number of journals for which a task counts co-occurrences at a time.
TILE = 64


def journal_families(raw_sources: DataFrame, title_overrides: DataFrame) -> DataFrame:
    """Group ISSNs into families: connected components over shared current, former or corrected titles.

    Each ISSN is linked only to the smallest ISSN with the same title, so a generic title adds one edge per
    journal rather than one per pair. `family_id` is the smallest ISSN in the family.
    """
    sources = raw_sources.filter(has_text("issn_l")).select(
        "issn_l", F.col("display_name").alias("title")
    )
    issns = sources.select("issn_l").distinct()
    overrides = (
        title_overrides.select(strip("issn_l").alias("issn_l"), "title")
        .distinct()
        .join(issns, "issn_l")
    )
    titles = (
        union_tables([sources, overrides])
        .withColumn("title", F.lower(strip("title")))
        .filter(has_text("title"))
    )
    titles = materialize(titles.distinct())
    min_issn_by_title = titles.groupBy("title").agg(F.min("issn_l").alias("other"))
    edges = lookup_join(titles, min_issn_by_title, "title").select(
        F.col("issn_l").alias("node"), "other"
    )

    components = connected_components(edges).toDF("issn_l", "family_id")
    sizes = components.groupBy("family_id").agg((F.count("*") + 1).alias("family_size"))
    members = issns.join(components, "issn_l", "left").withColumn(
        "family_id", F.coalesce("family_id", "issn_l")
    )
    with_sizes = lookup_join(
        members, sizes, "family_id", "left", hot=hot_keys(components, "family_id")
    )
    return with_sizes.select(
        "issn_l", "family_id", F.coalesce("family_size", F.lit(1)).alias("family_size")
    )


def journal_influence(works: DataFrame, catalog: DataFrame) -> DataFrame:
    """Run PageRank on the journal citation graph, so that citations from influential journals weigh more.

    Journal self-citations are ignored. Every journal that the works are published in or cite gets a `score`.
    """
    cited = resolve_references(works, catalog, F.col("issn_l").alias("node")).filter(
        has_text("issn_l")
    )
    edges = materialize(
        cited.groupBy("node", F.col("issn_l").alias("target")).agg(
            F.count("*").alias("weight")
        )
    )
    is_cross_journal = has_text("node") & (F.col("node") != F.col("target"))
    published_in = works.filter(has_text("issn_l")).select(
        F.col("issn_l").alias("target")
    )
    in_degrees = (
        union_tables([edges, published_in])
        .groupBy("target")
        .agg(total("weight", is_cross_journal))
    )
    nodes = materialize(in_degrees.toDF("node", "citations_in"))
    return page_rank(nodes, edges.filter(is_cross_journal)).withColumnRenamed(
        "node", "issn_l"
    )


def cocited_journals(cited: DataFrame, n: int, min_shared: int) -> DataFrame:
    """Return the top `n` co-cited journals per journal (`issn_l`), by Jaccard `similarity` of citing works (`id`).

    Exact counts require the sparse product of the work-journal matrix with itself. Its pairs far outnumber the
    references, so they are counted and ranked within tasks, and only per-work arrays of journal indices are shuffled.
    """
    by_work = (
        cited.filter(has_text("issn_l"))
        .groupBy("id")
        .agg(F.collect_set("issn_l").alias("journals"))
    )
    by_work = materialize(
        by_work.select(F.monotonically_increasing_id().alias("work"), "journals")
    )
    edges = by_work.select("work", F.explode("journals").alias("issn_l"))
    frequencies = edges.groupBy("issn_l").count().filter(F.col("count") >= min_shared)
    frequencies = with_rank(frequencies, ["count", "issn_l"]).withColumnRenamed(
        "rank", "item"
    )
    item_ids = frequencies.select("item", "issn_l")
    hot_issns = hot_keys_from_frequencies(frequencies, "issn_l", F.sum("count"))
    indexed = lookup_join(
        edges, shuffled(item_ids, item_ids.count()), "issn_l", hot=hot_issns
    )
    itemsets = (
        indexed.groupBy("work")
        .agg(F.collect_list(F.col("item").cast("int")).alias("items"))
        .select("items")
    )

    neighbors = materialize(
        find_similar_items(
            itemsets.filter(F.size("items") > 1), frequencies, n, min_shared, TILE
        )
    )
    related = lookup_join(
        neighbors, item_ids.toDF("partner", "related_issn_l"), "partner"
    )
    ranked = top_n(
        related, [F.desc("similarity"), "related_issn_l"], n, by=["item"]
    ).join(item_ids, "item")
    return ranked.select(
        "issn_l", "rank", "related_issn_l", *named(shared_works="shared"), "similarity"
    )

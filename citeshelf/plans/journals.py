"""Journal tables and the reports built on them.

Steps that depend on a stored table read it from `output_dir`, computing it first if it is missing or was built
from different input files.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

from citeshelf.jobs import dashboards, journal_tables, loading
from citeshelf.operators import citations, journals, publishers
from citeshelf.operators.joins import union_with_source
from citeshelf.operators.ranking import TOP_N
from citeshelf.plans.corpus import open_corpus, open_with_workspace
from citeshelf.sources.scratch import materialize

EXAMPLE_SEARCHES = (" REVIEW of ", "ÉDITIONS", "%", "repository", "-00")
EXAMPLE_VIEWS = {
    "default": {},
    "by_title": {"query": "press", "sort_by": "source_name", "descending": False},
    "by_ratio": {"query": "journal", "sort_by": "works_to_citations_ratio"},
}


def citation_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode reference lists into one row per citation, with the cited journal, citing year and cited year."""
    corpus = open_corpus(spark, data_dir)
    return citations.citation_edges(corpus.works, corpus.catalog)


def works_by_journal_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count open-access and non-open-access works per journal and year."""
    return citations.works_by_journal_year(open_corpus(spark, data_dir).works)


def citation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count outgoing citations per journal, citing year and cited year."""
    corpus = open_corpus(spark, data_dir)
    return citations.citation_matrix(corpus.works, corpus.catalog)


def aggregate_journal_counts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    with_target_slices: bool = False,
) -> DataFrame:
    """Rebuild all count tables as CSV and return the summary comparing publications with citations."""
    corpus, workspace = open_with_workspace(spark, data_dir, output_dir)
    targets = corpus.targets if with_target_slices else None
    journal_tables.aggregate_counts(workspace, corpus.works, corpus.catalog, targets)
    return workspace.summary.read()


def collapse_citation_matrix(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Roll up the stored citation matrix at two levels: per journal and cited year, and per journal."""
    corpus, workspace = open_with_workspace(spark, data_dir, output_dir)
    workspace.citation_matrix.ensure(
        lambda: citations.citation_matrix(corpus.works, corpus.catalog)
    )
    journal_tables.roll_up_citation_matrix(workspace)
    rollups = {
        "cited_year": workspace.citations_by_cited_year.read(),
        "journal": workspace.citations_by_journal.read(),
    }
    return union_with_source(rollups, "level")


def recombine_subscription_summary(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Rebuild the summary from the stored publication and citation count tables."""
    corpus, workspace = open_with_workspace(spark, data_dir, output_dir)
    workspace.works_by_journal_year.ensure(
        lambda: citations.works_by_journal_year(corpus.works)
    )
    workspace.citations_by_journal.ensure(
        lambda: citations.citations_by_journal(corpus.citation_tallies)
    )
    journal_tables.rebuild_summary(workspace)
    return workspace.summary.read()


def merge_journal_metadata(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    portions: int | None = None,
) -> DataFrame:
    """Enrich the stored summary with publisher, type and subjects."""
    corpus, workspace = open_with_workspace(spark, data_dir, output_dir)
    workspace.summary.ensure(lambda: corpus.summary)
    portions = loading.get_batch_count(corpus, "raw_sources", portions)
    loading.collect_journal_metadata(
        workspace, corpus["raw_sources"], portions=portions
    )
    journal_tables.merge_metadata(workspace)
    return workspace.summary.read()


def apply_title_overrides(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Apply the manual title overrides to the stored summary."""
    corpus, workspace = open_with_workspace(spark, data_dir, output_dir)
    workspace.summary.ensure(lambda: corpus.enriched_summary)
    journal_tables.apply_title_overrides(workspace, corpus["title_overrides"])
    return workspace.summary.read()


def consolidate_by_title(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge ISSNs that share a title into one ranked row per journal."""
    corpus, workspace = open_with_workspace(spark, data_dir, output_dir)
    workspace.summary.ensure(lambda: corpus.corrected_summary)
    journal_tables.consolidate_titles(workspace)
    return workspace.summary_by_title.read()


def target_journal_slice(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Filter the summary to the journals on each target list."""
    corpus, workspace = open_with_workspace(spark, data_dir, output_dir)
    workspace.summary.ensure(lambda: corpus.summary)
    journal_tables.write_target_summaries(workspace, corpus.targets)
    return workspace.target_slices.read()


def top_journals(spark: SparkSession, data_dir: str, n: int = TOP_N) -> DataFrame:
    """Rank consolidated journal titles by publication count and by citation count."""
    return journals.top_titles(open_corpus(spark, data_dir).stored_summary, n)


def top_journals_fallback(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, n: int = TOP_N
) -> DataFrame:
    """Rank journals from the stored tables, falling back to per-ISSN rows if titles are not yet consolidated."""
    corpus, workspace = open_with_workspace(spark, data_dir, output_dir)
    workspace.summary.ensure(lambda: corpus.enriched_summary)
    return journals.top_journals(dashboards.load_journal_table(workspace), n)


def top_publishers(spark: SparkSession, data_dir: str, n: int = TOP_N) -> DataFrame:
    """Rank publishers by work count after resolving one level of aliases. Publishers that are only cited count as 0."""
    corpus = open_corpus(spark, data_dir)
    return publishers.top_publishers(
        corpus.enriched_summary, corpus["publisher_aliases"], n
    )


def top_subjects(spark: SparkSession, data_dir: str, n: int = TOP_N) -> DataFrame:
    """Rank the domains, fields and subfields of the journals that published the works."""
    return journals.top_subjects(
        journals.title_groups(open_corpus(spark, data_dir).corrected_summary), n
    )


def search_journals(
    spark: SparkSession, data_dir: str, queries: str | Sequence[str] = EXAMPLE_SEARCHES
) -> DataFrame:
    """Search journals by substring match on title, ISSNs, publishers, type or subjects."""
    by_title = open_corpus(spark, data_dir).by_title
    matches = journals.search_journals(
        by_title, [queries] if isinstance(queries, str) else queries
    )
    return matches.select(
        "search_text", "issn_ls", "source_name", "works_total", "citations_total"
    )


def browse_journals(
    spark: SparkSession, data_dir: str, views: Mapping[str, Mapping] = EXAMPLE_VIEWS
) -> DataFrame:
    """Return a page of the journal table per view. A view may set `query`, `sort_by`, `descending` and `limit`."""
    by_title = materialize(open_corpus(spark, data_dir).by_title)
    pages = union_with_source(
        {
            name: journals.browse_journals(by_title, **view)
            for name, view in views.items()
        },
        "view_name",
    )
    output_columns = [
        name for name in journals.SORT_COLUMNS if not name.startswith("subject_")
    ]
    return pages.select("view_name", "pos", *output_columns, "total_matches")

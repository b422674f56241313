"""Journal table pipeline. Each step reads the previous step's stored output, so it can be rerun independently."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from citeshelf.jobs.overlap import run_concurrently
from citeshelf.jobs.workspace import Workspace
from citeshelf.operators import citations, journals, quality
from citeshelf.sources import hand_kept

log = logging.getLogger(__name__)


def aggregate_counts(
    workspace: Workspace,
    works: DataFrame,
    catalog: DataFrame,
    targets: DataFrame | None = None,
) -> None:
    """Rebuild the four count tables, the summary and, if `targets` is given, its slices. Scans references once."""
    write_count_tables(
        workspace,
        citations.works_by_journal_year(works),
        citations.citation_matrix(works, catalog),
    )
    if targets is not None:
        write_target_summaries(workspace, targets)


def write_count_tables(
    workspace: Workspace, works_by_journal_year: DataFrame, citation_matrix: DataFrame
) -> None:
    """Write the two yearly count tables, the two citation rollups and the summary."""
    run_concurrently(
        workspace.root.spark,
        lambda: workspace.works_by_journal_year.replace(works_by_journal_year),
        lambda: workspace.citation_matrix.replace(citation_matrix),
    )
    roll_up_citation_matrix(workspace)
    rebuild_summary(workspace)


def roll_up_citation_matrix(workspace: Workspace) -> None:
    """Roll up the stored citation matrix by journal and cited year, then roll up that result by journal."""
    by_cited_year = workspace.citations_by_cited_year
    by_cited_year.replace(
        citations.citations_by_journal(workspace.citation_matrix.read(), ["cited_year"])
    )
    workspace.citations_by_journal.replace(
        citations.citations_by_journal(by_cited_year.read())
    )


def rebuild_summary(workspace: Workspace) -> None:
    """Rebuild the summary using only the stored publication and citation counts."""
    published = workspace.works_by_journal_year.read()
    cited = workspace.citations_by_journal.read()
    workspace.summary.replace(citations.journal_summary(published, cited))


def load_targets(workspace: Workspace, files: DataFrame) -> DataFrame:
    """Load `issn_l` and `title` from the target lists. Lists with no `issn_l` column are recorded in `unusable_lists`."""
    workspace.unusable_lists.replace(hand_kept.files_without_column(files, "issn_l"))
    unusable_count = workspace.unusable_lists.read().count()
    if unusable_count:
        log.warning(
            "%d target list(s) have no issn_l column; see %s.",
            unusable_count,
            workspace.unusable_lists.location,
        )
    return hand_kept.target_entries(files)


def write_target_summaries(workspace: Workspace, targets: DataFrame) -> None:
    """Write the summary rows for each target list to a separate table."""
    workspace.target_slices.replace(
        citations.target_slices(workspace.summary.read(), targets)
    )


def merge_metadata(workspace: Workspace) -> None:
    """Enrich the stored summary with the collected publisher, type and subject metadata."""
    merged = journals.merge_metadata(
        workspace.summary.read(), workspace.journal_metadata.read()
    )
    coverage = Observation()
    workspace.summary.replace(merged.observe(coverage, *quality.coverage_metrics()))
    log.info(
        "The summary has %(journals)d journals, %(with_publisher)d of them with a publisher.",
        coverage.get,
    )


def apply_title_overrides(workspace: Workspace, title_overrides: DataFrame) -> None:
    """Apply manual title overrides to the stored summary."""
    workspace.summary.replace(
        journals.apply_title_overrides(workspace.summary.read(), title_overrides)
    )


def reapply_title_overrides(workspace: Workspace, title_overrides: DataFrame) -> None:
    """Restore titles from the stored count tables before applying overrides, so removed overrides are reverted."""
    base_summary = citations.journal_summary(
        workspace.works_by_journal_year.read(), workspace.citations_by_journal.read()
    )
    summary = workspace.summary.read().drop("overridden")
    restored = summary.drop("source_name").join(
        base_summary.select("issn_l", "source_name"), "issn_l"
    )
    workspace.summary.replace(
        journals.apply_title_overrides(
            restored.select(*summary.columns), title_overrides
        )
    )


def consolidate_titles(workspace: Workspace) -> None:
    """Write `summary_by_title`, globally sorted by rank across part files. The summary is not modified."""
    summary = workspace.summary.read()
    metrics = Observation()
    ranked = journals.rank_titles(journals.consolidate_by_title(summary)).orderBy(
        "rank"
    )
    unidentified_metric = F.count_if(
        F.isnull("source_name") & F.isnull("issn_ls")
    ).alias("nameless")
    workspace.summary_by_title.replace(
        ranked.observe(metrics, unidentified_metric, *quality.consolidation_metrics())
    )
    log.info(
        "There are %(title_groups)d titles; %(merged_groups)d of them combine several ISSNs.",
        metrics.get,
    )
    if metrics.get["nameless"]:
        unidentified_count = quality.metadata_coverage(summary).first().unidentified
        log.warning(
            "%d row(s) have neither a title nor an ISSN and end up in one nameless journal.",
            unidentified_count,
        )

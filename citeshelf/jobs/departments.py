"""Jobs that assign authorships to departments and schools and store the results."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from citeshelf.jobs.overlap import run_concurrently
from citeshelf.jobs.workspace import Workspace
from citeshelf.operators import affiliations, authors
from citeshelf.operators.org_chart import OrgChart
from citeshelf.settings import SchoolFallback
from citeshelf.sources import schemas


def classify_corpus(
    workspace: Workspace,
    works: DataFrame,
    org: OrgChart,
    author_overrides: DataFrame,
    fallbacks: Sequence[SchoolFallback],
) -> None:
    """Assign authorships to units and write both worklists. `works` must have one row per id.

    The `classification` CSV is for human readers. Downstream jobs read `assignments`, which keeps units as arrays.
    """
    classified = affiliations.classify_works(works, org, fallbacks)
    workspace.assignments.replace(
        authors.assign_units(classified, author_overrides, org)
    )
    write_worklists(workspace, workspace.assignments.read())


def write_worklists(workspace: Workspace, assignments: DataFrame) -> None:
    """Export stored assignments to the `classification` CSV and write the two worklists derived from them."""
    classification = affiliations.with_units_as_text(assignments).select(
        *schemas.CLASSIFICATION.names
    )
    run_concurrently(
        workspace.root.spark,
        lambda: workspace.classification.replace(classification),
        lambda: workspace.review_worklist.replace(authors.review_worklist(assignments)),
        lambda: workspace.multi_department_authors.replace(
            authors.multi_department_authors(assignments)
        ),
    )

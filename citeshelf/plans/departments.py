"""Reports that map affiliation text to departments and schools."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from citeshelf.jobs.departments import classify_corpus
from citeshelf.jobs.workspace import Workspace
from citeshelf.operators import affiliations, authors, org_chart
from citeshelf.operators.affiliations import with_units_as_text
from citeshelf.plans.corpus import open_corpus, open_with_workspace
from citeshelf.sources import schemas


def org_chart_to_lookup(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the org chart as a lookup table with one row per department and school."""
    table = Workspace(spark, output_dir).department_lookup
    table.replace(
        org_chart.department_lookup(open_corpus(spark, data_dir)["org_chart"])
    )
    return table.read()


def stored_authorships(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the authorships stored on the latest version of each work."""
    return affiliations.stored_authorships(open_corpus(spark, data_dir).current_works)


def match_affiliations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each distinct affiliation string to the department and schools it mentions."""
    corpus = open_corpus(spark, data_dir)
    authorships = affiliations.stored_authorships(corpus.current_works)
    return with_units_as_text(affiliations.match_affiliations(authorships, corpus.org))


def classify_authorships(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each authorship using only its own affiliation data."""
    classified = open_corpus(spark, data_dir).classified
    return with_units_as_text(
        classified.select(*schemas.CLASSIFICATION.names, "school_ambiguous", "label")
    )


def author_standing(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the units that each author is known to belong to."""
    return with_units_as_text(
        authors.author_standing(open_corpus(spark, data_dir).classified)
    )


def apply_department_classification(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Assign authorships to units using overrides, affiliation text and author history, and write the worklists."""
    corpus, workspace = open_with_workspace(spark, data_dir, output_dir)
    classify_corpus(
        workspace,
        corpus.current_works,
        corpus.org,
        corpus["author_overrides"],
        corpus.settings.fallbacks,
    )
    return workspace.classification.read()


def review_worklist(spark: SparkSession, data_dir: str) -> DataFrame:
    """List unclassified authors who need a manual override."""
    return authors.review_worklist(open_corpus(spark, data_dir).assignments)


def multi_department_authors(spark: SparkSession, data_dir: str) -> DataFrame:
    """List authors in multiple departments, and whether each looks like a transfer or two people sharing an ID."""
    return authors.multi_department_authors(open_corpus(spark, data_dir).assignments)

"""The output directory shared by all jobs."""

from __future__ import annotations

from pyspark.sql import SparkSession
from pyspark.sql.types import StructType

from citeshelf.sources import schemas
from citeshelf.sources.bucketed import BucketedTable
from citeshelf.sources.files import VISIBLE_FILES_GLOB, Location
from citeshelf.sources.keyed import KeyedTable
from citeshelf.sources.scratch import create_scratch_dir
from citeshelf.sources.tables import (
    CsvTable,
    JsonDocument,
    ParquetTable,
    VersionedFolder,
)


class Workspace:
    """A registry of stored outputs. Without an `output_dir`, they last only for the lifetime of the application."""

    def __init__(self, spark: SparkSession, output_dir: str | None = None) -> None:
        self.root = root = (
            create_scratch_dir(spark)
            if output_dir is None
            else Location(spark, str(output_dir))
        )

        self.page_rows = ParquetTable(
            root / "page_rows",
            schemas.PAGE_ROWS,
            partition_by=["outcome"],
            stamped=True,
        )
        self.work_files = ParquetTable(root / "work_files", schemas.INPUT_FILES)
        self.catalog_files = ParquetTable(root / "catalog_files", schemas.INPUT_FILES)
        self.source_files = ParquetTable(root / "source_files", schemas.INPUT_FILES)
        self.cited_works = BucketedTable(
            root / "cited_works", schemas.REFERENCED_WORKS, "id"
        )
        self.journal_metadata = ParquetTable(
            root / "journal_metadata", schemas.JOURNAL_METADATA
        )

        def make_count_table(name: str, schema: StructType, key: str) -> KeyedTable:
            grain = [field.name for field in schema if field.dataType != schemas.LONG]
            return KeyedTable(root / name, schema, key, identity=grain)

        self.corpus = KeyedTable(
            root / "corpus",
            schemas.CORPUS,
            "id",
            partition_by=["publication_year"],
            stamped=True,
        )
        overrides_schema = schemas.INPUT_SCHEMAS["author_overrides"]
        self.override_entries = KeyedTable(
            root / "override_entries",
            overrides_schema,
            "author_id",
            overrides_schema.names,
        )
        self.authorships = KeyedTable(
            root / "authorships",
            schemas.ASSIGNED_AUTHORSHIPS,
            "owner",
            ["work_id", "pos"],
        )
        self.publication_counts = make_count_table(
            "publication_counts", schemas.PUBLICATIONS_BY_TITLE, "issn_l"
        )
        self.citation_counts = make_count_table(
            "citation_counts", schemas.CITATIONS_BY_TITLE, "issn_l"
        )
        self.credits = make_count_table("credits", schemas.CREDITS, "work_id")
        self.unit_citations = make_count_table(
            "unit_citations", schemas.UNIT_CITATIONS, "issn_l"
        )
        self.change_log = ParquetTable(root / "change_log", schemas.CHANGE_LOG)

        self.works = KeyedTable(root / "works", schemas.WORKS, "id")
        self.work_changes = ParquetTable(root / "work_changes", schemas.WORK_CHANGES)
        self.journal_totals = ParquetTable(
            root / "journal_totals", schemas.JOURNAL_TOTALS
        )

        self.works_by_journal_year = CsvTable(
            root / "works_by_journal_year", schemas.WORKS_BY_JOURNAL_YEAR
        )
        self.citation_matrix = CsvTable(
            root / "citation_matrix", schemas.CITATION_MATRIX
        )
        self.citations_by_cited_year = CsvTable(
            root / "citations_by_cited_year", schemas.CITATIONS_BY_CITED_YEAR
        )
        self.citations_by_journal = CsvTable(
            root / "citations_by_journal", schemas.CITATIONS_BY_JOURNAL
        )
        self.summary = CsvTable(root / "summary", schemas.SUMMARY)
        self.summary_by_title = CsvTable(
            root / "summary_by_title", schemas.SUMMARY_BY_TITLE
        )
        self.target_slices = CsvTable(root / "target_slices", schemas.SUMMARY)
        self.unusable_lists = CsvTable(
            root / "unusable_lists", schemas.record(file_name=schemas.TEXT)
        )
        self.fiscal_year_listing = CsvTable(
            root / "fiscal_year_listing", schemas.FISCAL_YEAR_LISTING
        )

        self.department_lookup = CsvTable(
            root / "department_lookup", schemas.DEPARTMENT_LOOKUP
        )
        self.assignments = ParquetTable(root / "assignments", schemas.ASSIGNMENTS)
        self.classification = CsvTable(root / "classification", schemas.CLASSIFICATION)
        self.review_worklist = CsvTable(
            root / "review_worklist", schemas.REVIEW_WORKLIST
        )
        self.multi_department_authors = CsvTable(
            root / "multi_department_authors", schemas.MULTI_DEPARTMENT_AUTHORS
        )

        self.overview = JsonDocument(root / "overview")
        self.unit_pages = JsonDocument(root / "unit_pages")

    def set_origins(self, counts_origin: str, assignments_origin: str) -> None:
        """Set the input lineage of journal counts and assignments, so downstream jobs do not use stale versions."""
        self.assignments.origin = assignments_origin
        yearly_tables = [
            self.works_by_journal_year,
            self.citation_matrix,
            self.citations_by_cited_year,
        ]
        for table in (
            *yearly_tables,
            self.citations_by_journal,
            self.summary,
            self.summary_by_title,
        ):
            table.origin = counts_origin

    def outputs(self) -> list[VersionedFolder]:
        """Return all outputs written so far, including streaming outputs."""
        tables_by_name = {
            table.location.name: table
            for table in vars(self).values()
            if isinstance(table, VersionedFolder)
        }
        return [
            tables_by_name.get(folder.name) or VersionedFolder(folder)
            for folder in self.root.glob(VISIBLE_FILES_GLOB)
        ]

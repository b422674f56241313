"""Tables maintained by streaming queries. Results are independent of arrival order, batch size and restarts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from citeshelf.functions.columns import named
from citeshelf.functions.text import has_text
from citeshelf.operators import citations, journals, records
from citeshelf.operators.joins import prefilter_by_keys
from citeshelf.operators.versions import latest
from citeshelf.sources import schemas
from citeshelf.sources.files import Location
from citeshelf.sources.formats import empty_dataframe
from citeshelf.sources.inputs import InputReader
from citeshelf.sources.scratch import materialize
from citeshelf.streaming.lookups import MaterializedLookup
from citeshelf.streaming.sinks import UpsertTable, with_checkpoint_and_trigger

# Process a backlog in micro-batches of this many files, so an interruption loses at most one batch of progress.
FILES_PER_BATCH = 1_000


def _get_latest_works(works: DataFrame) -> DataFrame:
    latest_values = [
        F.max_by(name, "retrieved_at").alias(name)
        for name in schemas.WORKS.names
        if name != "id"
    ]
    return works.groupBy("id").agg(
        *latest_values, F.min("first_retrieved_at").alias("first_retrieved_at")
    )


def _sum_by_citing_year(counts: DataFrame) -> DataFrame:
    return counts.groupBy("issn_l", "citing_year").agg(
        *[F.sum(name).alias(name) for name in citations.CITATION_COUNTS]
    )


def _get_known_ids(works: DataFrame, referenced_works: DataFrame) -> DataFrame:
    """Return one row per `id` that is cited by a stored work (`already_cited`) or in the catalog (`already_known`)."""
    cited_df = citations.references(works).select(
        F.col("cited_id").alias("id"), F.lit(False).alias("in_catalog")
    )
    grouped = cited_df.union(referenced_works.select("id", F.lit(True))).groupBy("id")
    return grouped.agg(
        *named(
            already_known=F.bool_or("in_catalog"),
            already_cited=F.bool_or(~F.col("in_catalog")),
        )
    )


class LiveTables:
    """The streaming tables under `root`.

    `every` is the trigger interval (such as "1 minute"). Without it, a stream processes all available files and
    stops. Lookup tables for joins are materialized once and rebuilt whenever their input files change.
    """

    STREAMS = ("pages", "works", "journals", "citations", "queue")

    def __init__(
        self,
        inputs: InputReader,
        root: Location,
        every: str | None = None,
        files_per_batch: int = FILES_PER_BATCH,
    ) -> None:
        self.inputs = inputs
        self.every = every
        self.files_per_batch = files_per_batch
        self.pages = root / "live_page_rows"
        self.works = UpsertTable(
            root / "live_works", schemas.CURRENT_WORKS, _get_latest_works
        )
        self.journals = UpsertTable(
            root / "live_journals", schemas.JOURNAL_METADATA, journals.first_metadata
        )
        self.citations = UpsertTable(
            root / "live_citations",
            schemas.CITATIONS_BY_CITING_YEAR,
            _sum_by_citing_year,
        )
        self.queue = UpsertTable(
            root / "lookup_queue",
            schemas.LOOKUP_QUEUE,
            lambda deduplicated_df: deduplicated_df,
        )
        self.catalog = MaterializedLookup(
            root / "live_catalog",
            schemas.REFERENCED_WORKS,
            ["referenced_works"],
            latest,
        )
        self.known_ids = MaterializedLookup(
            root / "known_ids",
            schemas.KNOWN_IDS,
            ["works", "referenced_works"],
            _get_known_ids,
        )

    def start(self, stream_name: str) -> StreamingQuery:
        """Start one of `STREAMS`, or resume it from its checkpoint."""
        return getattr(self, f"_follow_{stream_name}")()

    def page_rows(self) -> DataFrame:
        spark = self.pages.spark
        if not self.pages.glob("outcome=*"):
            return empty_dataframe(spark, schemas.PAGE_ROWS)
        return spark.read.schema(schemas.PAGE_ROWS).parquet(self.pages.path)

    def _stream(self, name: str) -> DataFrame:
        return self.inputs.stream(name, self.files_per_batch)

    def _follow_pages(self) -> StreamingQuery:
        """Start a stream that appends each page's flattened works and rejected records to a Parquet folder."""
        home_ids = sorted(set(self.inputs.settings.home_ids))
        home_ids_file = self.pages / "_HOME_IDS"
        if not home_ids_file.exists():
            home_ids_file.create("\n".join(home_ids))
        if home_ids_file.read_text().splitlines() != home_ids:
            raise ValueError(
                f"{self.pages} holds the authorships of other home ids. Stream into a new folder."
            )
        rows = records.page_rows(self._stream("work_pages"), home_ids)
        writer = rows.writeStream.format("parquet").partitionBy("outcome")
        return with_checkpoint_and_trigger(writer, self.pages, self.every).start(
            self.pages.path
        )

    def _follow_works(self) -> StreamingQuery:
        """Start a stream that maintains the latest record and first retrieval time of each work."""

        def add_first_retrieved_at(batch: DataFrame) -> DataFrame:
            return batch.withColumn("first_retrieved_at", F.col("retrieved_at"))

        return self.works.follow(
            self._stream("works"), add_first_retrieved_at, self.every
        )

    def _follow_journals(self) -> StreamingQuery:
        """Start a stream that maintains journal metadata from the earliest record for each ISSN."""
        return self.journals.follow(
            self._stream("raw_sources"), records.flatten_sources, self.every
        )

    def _follow_citations(self) -> StreamingQuery:
        """Start a stream that maintains citation counts by journal and citing year."""

        def count_citations(batch: DataFrame) -> DataFrame:
            catalog = self.catalog.rows_for(
                materialize(citations.cited_ids(batch)), self.inputs
            ).hint("merge")
            return citations.yearly_citation_counts(batch, catalog).filter(
                has_text("issn_l")
            )

        return self.citations.follow(self._stream("works"), count_citations, self.every)

    def _follow_queue(self) -> StreamingQuery:
        """Start a stream that enqueues, without duplicates, ids cited by incoming records but not by any stored work."""

        def get_new_ids(batch: DataFrame) -> DataFrame:
            cited_df = materialize(citations.cited_ids(batch).filter(has_text("id")))
            joined_df = cited_df.join(
                self.known_ids.rows_for(cited_df, self.inputs), "id", "left"
            ).fillna(False)
            new_df = joined_df.filter("NOT already_cited").select(
                F.col("id").alias("cited_id"), "already_known"
            )
            return new_df.join(
                prefilter_by_keys(self.queue.read(), cited_df.toDF("cited_id")),
                "cited_id",
                "left_anti",
            )

        return self.queue.follow(self._stream("raw_works"), get_new_ids, self.every)

"""Schema definitions for the jobs' input and output tables."""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

TEXT = StringType()
TEXT_ARRAY = ArrayType(TEXT)
INT = IntegerType()
LONG = LongType()
BOOLEAN = BooleanType()
TIMESTAMP = TimestampType()


def record(*bases: StructType, **fields: DataType) -> StructType:
    """Build a schema from `bases` followed by `fields`. A duplicate name keeps its position and takes the later type."""
    types = {field.name: field.dataType for base in bases for field in base} | fields
    return StructType(
        [StructField(name, data_type) for name, data_type in types.items()]
    )


def record_array(**fields: DataType) -> ArrayType:
    return ArrayType(record(**fields))


NAMED_ENTITY = record(display_name=TEXT)
SUBJECT_LEVELS = ("domain", "field", "subfield")

WORKS = record(
    id=TEXT,
    display_name=TEXT,
    publication_year=INT,
    publication_date=DateType(),
    type=TEXT,
    issn_l=TEXT,
    source_name=TEXT,
    cited_by_count=LONG,
    is_oa=BOOLEAN,
    oa_status=TEXT,
    topic_field=TEXT,
    funder_names=TEXT_ARRAY,
    referenced_works=TEXT_ARRAY,
    authorships_json=TEXT,
    retrieved_at=TIMESTAMP,
)

STORED_AUTHORSHIPS = record_array(
    author_id=TEXT, raw_affiliations=TEXT_ARRAY, institution_ids=TEXT_ARRAY
)

REFERENCED_WORKS = record(
    id=TEXT, issn_l=TEXT, source_name=TEXT, publication_year=INT, retrieved_at=TIMESTAMP
)

FUNDERS = record_array(id=TEXT, name=TEXT, display_name=TEXT)

WORK_RECORD = record(
    id=TEXT,
    display_name=TEXT,
    publication_year=INT,
    publication_date=DateType(),
    type=TEXT,
    cited_by_count=LONG,
    referenced_works=TEXT_ARRAY,
    open_access=record(is_oa=BOOLEAN, oa_status=TEXT),
    primary_location=record(source=record(id=TEXT, display_name=TEXT, issn_l=TEXT)),
    primary_topic=record(field=NAMED_ENTITY),
    funders=FUNDERS,
    authorships=record_array(
        author=record(id=TEXT),
        raw_affiliation_strings=TEXT_ARRAY,
        institutions=record_array(id=TEXT, ror=TEXT),
    ),
    apc_list=record(value_usd=DecimalType(18, 2)),
    concepts=record_array(display_name=TEXT, level=INT),
    grants=record_array(funder=TEXT, funder_display_name=TEXT),
    host_venue=NAMED_ENTITY,
    issn=TEXT_ARRAY,
)

SOURCE_RECORD = record(
    id=TEXT,
    issn_l=TEXT,
    display_name=TEXT,
    host_organization_name=TEXT,
    type=TEXT,
    topics=record_array(
        count=LONG, domain=NAMED_ENTITY, field=NAMED_ENTITY, subfield=NAMED_ENTITY
    ),
)

# The org chart has no fixed schema because its columns are the institution's schools.
INPUT_SCHEMAS = {
    "works": WORKS,
    "referenced_works": REFERENCED_WORKS,
    "raw_works": record(WORK_RECORD, retrieved_at=TIMESTAMP),
    "raw_sources": record(SOURCE_RECORD, retrieved_at=TIMESTAMP),
    "work_pages": record(page_id=LONG, body=TEXT, retrieved_at=TIMESTAMP),
    "target_lists": record(file_name=TEXT, content=BinaryType()),
    "title_overrides": record(issn_l=TEXT, title=TEXT),
    "author_overrides": record(author_id=TEXT, department_or_school=TEXT),
    "school_patterns": record(pattern=TEXT, school_or_division=TEXT),
    "publisher_aliases": record(source_publisher=TEXT, canonical_publisher=TEXT),
    "excluded_book_sources": record(source_name=TEXT),
}

JOURNAL = record(issn_l=TEXT, source_name=TEXT)
WORK_COUNTS = record(works_total=LONG, works_oa=LONG, works_non_oa=LONG)
CITATION_COUNTS = record(citations_total=LONG, citations_oa=LONG, citations_non_oa=LONG)
RATIO = record(works_to_citations_ratio=DoubleType())
JOURNAL_PROFILE = record(
    source_type=TEXT, subject_domain=TEXT, subject_field=TEXT, subject_subfield=TEXT
)
JOURNAL_DETAILS = record(record(publisher=TEXT), JOURNAL_PROFILE)

INPUT_FILES = record(file_name=TEXT, fingerprint=LONG)
PAGE_ROWS = record(
    record(page_id=LONG, pos=INT),
    WORKS,
    n_home_authorships=INT,
    unread_text=TEXT,
    outcome=TEXT,
)
CORPUS = record(WORKS, page_id=LONG, pos=INT)
WORK_CHANGES = record(
    WORKS, action=TEXT, previous_issn_l=TEXT, previous_referenced_works=TEXT_ARRAY
)
JOURNAL_METADATA = record(
    record(id=TEXT, issn_l=TEXT), JOURNAL_DETAILS, retrieved_at=TIMESTAMP
)
JOURNAL_TOTALS = record(issn_l=TEXT, works_total=LONG, citations_total=LONG)
WORKS_BY_JOURNAL_YEAR = record(JOURNAL, WORK_COUNTS, publication_year=INT)
CITATIONS_BY_JOURNAL = record(JOURNAL, CITATION_COUNTS)
CITATIONS_BY_CITED_YEAR = record(CITATIONS_BY_JOURNAL, cited_year=INT)
CITATION_MATRIX = record(CITATIONS_BY_CITED_YEAR, citing_year=INT)
PUBLICATIONS_BY_TITLE = record(WORKS_BY_JOURNAL_YEAR, is_total=BOOLEAN)
CITATIONS_BY_TITLE = record(CITATION_MATRIX, pending=BOOLEAN, is_total=BOOLEAN)
SUMMARY = record(
    JOURNAL, WORK_COUNTS, CITATION_COUNTS, RATIO, JOURNAL_DETAILS, overridden=BOOLEAN
)
SUMMARY_BY_TITLE = record(
    record(rank=LONG, source_name=TEXT, issn_ls=TEXT, publishers=TEXT),
    JOURNAL_PROFILE,
    record(n_issns_merged=LONG),
    WORK_COUNTS,
    CITATION_COUNTS,
    RATIO,
)
FISCAL_YEAR_LISTING = record(
    record(
        id=TEXT,
        title=TEXT,
        year=INT,
        is_oa=BOOLEAN,
        citations=LONG,
        url=TEXT,
        publication_date=DateType(),
        type=TEXT,
    ),
    JOURNAL,
)

AUTHORSHIP = record(work_id=TEXT, pos=INT, author_id=TEXT)
DEPARTMENT_LOOKUP = record(
    department_name=TEXT, school_or_division=TEXT, is_joint=BOOLEAN
)
CLASSIFICATION = record(AUTHORSHIP, status=TEXT, departments=TEXT, schools=TEXT)
ASSIGNMENTS = record(
    CLASSIFICATION,
    departments=TEXT_ARRAY,
    schools=TEXT_ARRAY,
    publication_year=INT,
    has_text=BOOLEAN,
    sample_affiliation=TEXT,
)
OWN_EVIDENCE = record(
    status=TEXT,
    departments=TEXT_ARRAY,
    schools=TEXT_ARRAY,
    matches=record_array(department=TEXT, charted=TEXT_ARRAY, schools=TEXT_ARRAY),
)
ASSIGNED_AUTHORSHIPS = record(ASSIGNMENTS, own=OWN_EVIDENCE, owner=TEXT)
CREDITS = record(
    work_id=TEXT,
    unit_kind=TEXT,
    unit=TEXT,
    reasons=LONG,
    confident_reasons=LONG,
    credit=TEXT,
)
UNIT_CITATIONS = record(
    issn_l=TEXT, pending=BOOLEAN, unit_kind=TEXT, unit=TEXT, credit=TEXT, count=LONG
)
REVIEW_WORKLIST = record(
    author_id=TEXT,
    n_authorships=LONG,
    n_works=LONG,
    first_year=INT,
    last_year=INT,
    sample_affiliation=TEXT,
)
MULTI_DEPARTMENT_AUTHORS = record(
    author_id=TEXT, departments=TEXT, n_departments=INT, n_works=LONG, pattern=TEXT
)

CHANGE_LOG = record(
    refresh_no=INT, table_name=TEXT, row_key=TEXT, values_before=TEXT, values_after=TEXT
)

CURRENT_WORKS = record(WORKS, first_retrieved_at=TIMESTAMP)
CITATIONS_BY_CITING_YEAR = record(record(issn_l=TEXT, citing_year=INT), CITATION_COUNTS)
LOOKUP_QUEUE = record(cited_id=TEXT, already_known=BOOLEAN)
KNOWN_IDS = record(id=TEXT, already_known=BOOLEAN, already_cited=BOOLEAN)

"""Builders for small test inputs. All names, titles and IDs in the tests are synthetic."""

from __future__ import annotations

import json
import uuid
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from citeshelf.sources import schemas

UNIVERSITY, HEALTH_NETWORK, HOSPITAL = (
    f"https://catalog.example/I{number}" for number in (1, 2, 3)
)
SCHOOLS = ["medicine", "engineering", "humanities", "commerce", "management", "law"]
CHART_SCHEMA = schemas.record(**dict.fromkeys(SCHOOLS, schemas.TEXT))
CHART = [
    (" Surgery", "Robotics", "History", "Marketing", "Marketing\r", None),
    (
        "Plastic Surgery",
        "Bionics (joint with Medicine)",
        "Art History\t",
        "",
        "Operations (Applied)",
        " ",
    ),
    ("Bionics  (JOINT with Engineering) ", None, "Théâtre", None, None, None),
    (None, None, "History", "Trade, Tax & Tariffs", None, ""),
]
PATTERNS = [
    ("Medical School", "medicine"),
    ("Faculty of Law", "law"),
    ("Faculty of Law and Commerce", "commerce"),
    ("G.S.M.", "management"),
]


def day(offset: int) -> datetime:
    return datetime(2026, 1, 1, tzinfo=UTC) + timedelta(days=offset)


def work(id: str, **overrides: object) -> dict:
    return {
        "id": id,
        "type": "article",
        "publication_year": 2020,
        "retrieved_at": day(0),
    } | overrides


def make_authored_work(
    id: str, *authorships: tuple[str | None, str], **overrides: object
) -> dict:
    """Build a work with one home-institution authorship per (author, affiliation) pair."""
    entries = [
        {
            "author_id": author_id,
            "raw_affiliations": [affiliation],
            "institution_ids": [UNIVERSITY],
        }
        for author_id, affiliation in authorships
    ]
    return work(id, authorships_json=json.dumps(entries), **overrides)


def make_page(page_id: int, *records: dict, retrieved: int = 0) -> tuple:
    return page_id, json.dumps({"meta": {}, "results": records}), day(retrieved)


def make_arrow_table(schema: StructType, rows: list) -> pa.Table:
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row)) for row in rows
    ]
    return pa.Table.from_pylist(records, to_arrow_schema(schema))


def write_input_file(data_dir: Path, table_name: str, rows: list) -> Path:
    """Append one Parquet file to an input table."""
    path = data_dir / f"{table_name}.parquet" / f"{uuid.uuid4().hex}.parquet"
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        make_arrow_table(schemas.INPUT_SCHEMAS.get(table_name, CHART_SCHEMA), rows),
        path,
    )
    return path


def write_data_folder(data_dir: Path, **tables: list) -> Path:
    """Write all input tables to a data directory, leaving unspecified tables empty."""
    for table_name in [*schemas.INPUT_SCHEMAS, "org_chart"]:
        write_input_file(data_dir, table_name, tables.get(table_name, []))
    return data_dir

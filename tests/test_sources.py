"""Tests for input readers and table storage. The malformed files in these tests are synthetic."""

from __future__ import annotations

import csv
import itertools
import json
from pathlib import Path
from unittest.mock import Mock

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from citeshelf.operators.quality import optional_field_presence
from citeshelf.plans import departments
from citeshelf.sources import hand_kept, schemas
from citeshelf.sources.files import Location, MissingInputError
from citeshelf.sources.formats import read_csv, read_parquet
from citeshelf.sources.inputs import InputReader, read_work_files
from citeshelf.sources.scratch import materialize, create_scratch_dir
from citeshelf.sources.tables import CsvTable, ParquetTable
from tests.brute_force import read_target_entries
from tests.building import make_authored_work, write_input_file, work
from tests.comparing import in_order, rows_of

ID_SCHEMA = schemas.record(id=schemas.LONG)


def test_csv_round_trip_preserves_arbitrary_text(spark, frame, tmp_path):
    tokens = [
        "",
        "a",
        " ",
        ",",
        '"',
        "\\",
        "\n",
        "\r",
        "\t",
        "\0",
        "#",
        "\ufeff",
        "📚",
        "NA",
        "null",
    ]
    texts = [None, *{"".join(parts) for parts in itertools.product(tokens, repeat=3)}]
    table = CsvTable(Location(spark, str(tmp_path)), schemas.JOURNAL)
    table.replace(frame(schemas.JOURNAL, [(text, text) for text in texts]))
    assert rows_of(table.read()) == in_order((text, text) for text in texts)


def test_written_csv_is_readable_by_other_tools(spark, frame, tmp_path):
    row = ["0001-0002", ' a "b",\nc\\']
    CsvTable(Location(spark, str(tmp_path)), schemas.JOURNAL).replace(
        frame(schemas.JOURNAL, [row])
    )
    (part_file,) = tmp_path.glob("*/part-*.csv")
    with part_file.open(newline="") as lines:
        assert list(csv.reader(lines)) == [schemas.JOURNAL.names, row]


def test_csv_column_types_are_resolved_by_name(spark, tmp_path):
    (tmp_path / "old.csv").write_text("works_total,subject_area,issn_l\n3,7,00120034\n")
    assert rows_of(read_csv([Location(spark, str(tmp_path))], schemas.SUMMARY)) == [
        (3, "7", "00120034")
    ]


@pytest.mark.parametrize("declared", [schemas.WORKS, None])
def test_parquet_files_are_aligned_by_column_name(spark, tmp_path, declared):
    pq.write_table(
        pa.table({"id": ["old", "old"], "type": ["book", "book"]}),
        tmp_path / "page_1.parquet",
    )
    pq.write_table(
        pa.table({"funder_names": [["F"]], "type": ["review"], "id": ["new"]}),
        tmp_path / "page_2.parquet",
    )
    pq.write_table(pa.table({"id": ["ignored"]}), tmp_path / "backup.parquet")
    works_df = read_parquet(Location(spark, str(tmp_path)), declared, "page_*.parquet")
    assert rows_of(works_df, "id", "type", "funder_names") == [
        ("new", "review", ["F"]),
        *[("old", "book", None)] * 2,
    ]
    presence_df = optional_field_presence(
        read_work_files(Location(spark, str(tmp_path)))
    )
    assert rows_of(presence_df, "n_funders", "has_authorships") == [
        (None, False),
        (None, False),
        (1, False),
    ]


def test_directory_without_matching_files_raises(spark, tmp_path):
    (tmp_path / "works.parquet").mkdir()
    (tmp_path / "works.parquet" / "_SUCCESS").touch()
    with pytest.raises(MissingInputError, match="page_"):
        read_parquet(Location(spark, str(tmp_path)), schemas.WORKS, "page_*.parquet")
    for name in ("works", "referenced_works"):
        with pytest.raises(MissingInputError, match=name):
            InputReader(spark, tmp_path)[name]


def test_table_reads_latest_overwrite_and_subsequent_appends(spark, tmp_path):
    table = ParquetTable(Location(spark, str(tmp_path / "odd [name] 100%")), ID_SCHEMA)
    with pytest.raises(MissingInputError):
        table.read()
    table.append(spark.range(1, 3))
    snapshot_df = table.read()
    table.replace(snapshot_df.select((F.col("id") * 10).alias("id")))
    table.append(spark.range(5, 6))
    table.append_if_any(spark.range(0))
    assert rows_of(table.read()) == [(5,), (10,), (20,)]
    assert rows_of(snapshot_df) == [(1,), (2,)]
    assert len(table.history()) == 3


def test_failed_write_leaves_table_unchanged(spark, tmp_path):
    table = ParquetTable(Location(spark, str(tmp_path)), ID_SCHEMA)
    table.replace(spark.range(2))
    with pytest.raises(InterruptedError), table.new_version("full") as version_dir:
        spark.range(9).write.parquet(version_dir.path)
        raise InterruptedError
    assert rows_of(table.read()) == [(0,), (1,)]
    assert table.superseded() == []
    table.replace(spark.range(1))
    assert rows_of(table.read()) == [(0,)]
    assert [version.number for version in table.superseded()] == [1, 2]


def test_materialize_writes_to_checkpoint_dir(spark):
    file = materialize(spark.range(1)).inputFiles()[0]
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert checkpoint_dir.removeprefix("file:").lstrip("/") in file


def test_cluster_requires_checkpoint_dir():
    cluster_session = Mock(
        **{
            "conf.get.return_value": None,
            "sparkContext.getCheckpointDir.return_value": None,
        }
    )
    cluster_session.sparkContext.master = "yarn"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        create_scratch_dir(cluster_session)


def test_target_list_parser_tolerates_malformed_csv(frame):
    header = b'\xef\xbb\xbf title ,"issn_l",issn_l\r\n'
    files_df = frame(
        "target_lists",
        [
            (
                "a",
                header
                + b'"One, ""two""\nthree" , 1 ,x\r\n\r\n\x83tudes,2\r\nshort\r\n,2',
            ),
            ("b", b'issn_l,note,title\n3\n" 4 ",,5" disks\n'),
            ("long", b'issn_l,title\n5,"' + b'ab""' * 20_000 + b'"'),
            ("other", b"issn,title\n9,x\n"),
            ("blank first line", b"\nissn_l\n9\n"),
            ("empty", b""),
        ],
    )
    assert rows_of(hand_kept.target_entries(files_df)) == [
        ("a", "1", 'One, "two"\nthree'),
        ("a", "2", None),
        ("a", "2", "\ufffdtudes"),
        ("b", "3", None),
        ("b", "4", '5" disks'),
        ("long", "5", 'ab"' * 20_000),
    ]
    assert rows_of(hand_kept.files_without_column(files_df, "issn_l")) == [
        ("blank first line",),
        ("empty",),
        ("other",),
    ]


def write(path: Path, text: str) -> None:
    path.parent.mkdir(exist_ok=True)
    path.write_text(text, encoding="utf-8")


def test_lookup_tables_can_be_read_from_csv(spark, tmp_path):
    write_input_file(
        tmp_path,
        "works",
        [
            make_authored_work(
                "W1", ("A1", "Dept. of Knots"), ("A2", "College of Rope"), ("A3", "")
            )
        ],
    )
    write(
        tmp_path / "org_chart.csv", '\ufeffArts & Sci. (main),law\n"Knots",\n,Torts\n'
    )
    write(
        tmp_path / "school_patterns.csv",
        "school_or_division, pattern\nlaw, College of Rope\n",
    )
    classify = departments.apply_department_classification
    initial_rows = [("A1", "Arts & Sci. (main)"), ("A2", "law"), ("A3", None)]
    assert rows_of(classify(spark, tmp_path), "author_id", "schools") == initial_rows

    write(
        tmp_path / "author_overrides.csv", "author_id,department_or_school\nA3, Torts\n"
    )
    assert rows_of(classify(spark, tmp_path), "author_id", "schools") == [
        *initial_rows[:2],
        ("A3", "law"),
    ]


def test_lookup_reader_tolerates_malformed_csv_rows(spark, tmp_path):
    csv_bytes = b'\xef\xbb\xbf"title" ,note, issn_l\r\n "One, ""two""\nthree" ,, 1 ,x\r\n\r\n\x83tudes,,2\r\nshort\r\n'
    (tmp_path / "title_overrides.csv").write_bytes(
        csv_bytes + b',note only\r\n5" disks,,NA'
    )
    overrides_df = InputReader(spark, tmp_path)["title_overrides"]
    assert rows_of(overrides_df) == [
        (None, "short"),
        ("1", 'One, "two"\nthree'),
        ("2", "\ufffdtudes"),
        ("NA", '5" disks'),
    ]


def test_lookup_with_invalid_header_raises(spark, tmp_path):
    write(tmp_path / "title_overrides.csv", "issn,title\n1,x\n")
    write(tmp_path / "publisher_aliases.csv", "")
    with pytest.raises(ValueError, match="issn_l"):
        InputReader(spark, tmp_path)["title_overrides"]
    assert InputReader(spark, tmp_path)["publisher_aliases"].isEmpty()

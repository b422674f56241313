"""Expected contents of the incrementally maintained tables and their change log, computed from the report SQL."""

from __future__ import annotations

from pathlib import Path

from tests.building import write_data_folder
from tests.comparing import run_reference_sql

KEY_COLUMNS = {
    "works_by_journal_year": 2,
    "citation_matrix": 3,
    "apply_department_classification": 2,
    "unit_credits": 3,
}


def write_full_build_inputs(base_dir: Path, tables: dict[str, list]) -> Path:
    """Write the tables to a data directory, replacing `works` with the refreshed corpus computed from them."""
    works = run_reference_sql(
        write_data_folder(base_dir / "given", **tables), "refreshed_works"
    )
    return write_data_folder(base_dir / "refreshed", **tables | {"works": works})


def expected_change_log(
    refresh_no: int, before_dir: Path, after_dir: Path
) -> list[tuple]:
    def load_snapshot(data_dir: Path, name: str) -> dict[str, str]:
        rows = [
            ["" if value is None else str(value) for value in row.values()]
            for row in run_reference_sql(data_dir, name)
        ]
        return {
            "|".join(row[: KEY_COLUMNS[name]]): "|".join(row[KEY_COLUMNS[name] :])
            for row in rows
        }

    entries = []
    for name in KEY_COLUMNS:
        before, after = load_snapshot(before_dir, name), load_snapshot(after_dir, name)
        entries += [
            (refresh_no, name, key, before.get(key), after.get(key))
            for key in before | after
        ]
    return [entry for entry in entries if entry[3] != entry[4]]

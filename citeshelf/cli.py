"""Command-line interface."""

from __future__ import annotations

import argparse
import inspect
import json
import logging
import sys
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from citeshelf.jobs import comparisons
from citeshelf.jobs.refresh import ProgressLog, apply_changes, refresh
from citeshelf.jobs.workspace import Workspace
from citeshelf.plans.index import REPORTS
from citeshelf.session import session
from citeshelf.sources.files import Location, MissingInputError
from citeshelf.sources.formats import CSV_OPTIONS, JSON_OPTIONS
from citeshelf.sources.inputs import InputReader
from citeshelf.streaming.tables import FILES_PER_BATCH, LiveTables

WRITE_OPTIONS = {"parquet": {}, "csv": CSV_OPTIONS, "json": JSON_OPTIONS}
COMPARISONS = {
    "journals": comparisons.journal_news,
    "dashboards": comparisons.dashboard_changes,
    "rows": comparisons.row_changes,
}


def _get_report_parameters(report: str) -> list[str]:
    return list(inspect.signature(REPORTS[report]).parameters)[2:]


def _parse_key_value(text: str) -> tuple[str, object]:
    name, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"expected NAME=VALUE, got '{text}'")
    try:
        return name, json.loads(value)
    except json.JSONDecodeError:
        return name, value


def _describe(report: str) -> str:
    summary = inspect.getdoc(REPORTS[report]).splitlines()[0]
    return f"{report}({', '.join(_get_report_parameters(report))})\n    {summary}\n"


def _list_reports(_: argparse.Namespace) -> None:
    sys.stdout.write("".join(map(_describe, REPORTS)))


def _run_report(args: argparse.Namespace) -> None:
    if args.name not in REPORTS:
        raise ValueError(
            f"There is no report '{args.name}'. 'citeshelf list' shows them all."
        )
    parameters = dict(args.set) | ({"output_dir": args.out} if args.out else {})
    unknown = parameters.keys() - _get_report_parameters(args.name)
    if unknown:
        raise ValueError(f"{args.name} has no parameter {', '.join(sorted(unknown))}.")
    spark = session()
    if args.save and Location(spark, args.save).exists():
        raise ValueError(f"{args.save} already exists. Name a new folder.")
    result = REPORTS[args.name](spark, args.data, **parameters)
    if args.save:
        _save_report(result, args.save, args.format)
    else:
        result.show(args.rows, truncate=60)


def _save_report(result: DataFrame, output_dir: str, file_format: str) -> None:
    if file_format == "csv":
        array_columns = [
            name for name, data_type in result.dtypes if data_type.startswith("array")
        ]
        result = result.withColumns({name: F.to_json(name) for name in array_columns})
    result.write.format(file_format).options(**WRITE_OPTIONS[file_format]).save(
        output_dir
    )


def _refresh(args: argparse.Namespace) -> None:
    spark = session()
    job_args = Workspace(spark, args.out), InputReader(spark, args.data)
    steps_run = (
        apply_changes(*job_args, args.portions)
        if args.delta
        else refresh(*job_args, not args.no_units, args.portions)
    )
    print(f"Ran {', '.join(steps_run)}." if steps_run else "Everything is up to date.")


def _show_changes(args: argparse.Namespace) -> None:
    workspace = Workspace(session(), args.out)
    builds = ProgressLog(workspace).builds()
    if len(builds) < 2:
        raise MissingInputError(
            f"There are not yet two finished refreshes in {args.out} to compare."
        )
    COMPARISONS[args.name](workspace, *builds[-2:]).show(args.rows, truncate=60)


def _stream(args: argparse.Namespace) -> None:
    spark = session()
    tables = LiveTables(
        InputReader(spark, args.data),
        Workspace(spark, args.out).root,
        args.every,
        args.files_per_batch,
    )
    tables.start(args.name).awaitTermination()


def _show_status(args: argparse.Namespace) -> None:
    workspace = Workspace(session(), args.out)
    for output in workspace.outputs():
        for folder in (
            output.unused()
            if args.superseded
            else [version.folder for version in output.current()]
        ):
            print(output.location.name, folder, sep="\t")
    for table in (workspace.corpus, workspace.cited_works):
        if table.exists() and not args.superseded:
            print(table.location.name, f"retrieved at {table.retrieved_at()}", sep="\t")


def _build_parser() -> argparse.ArgumentParser:
    data_parser = argparse.ArgumentParser(add_help=False)
    out_parser = argparse.ArgumentParser(add_help=False)
    data_parser.add_argument(
        "--data",
        required=True,
        help="the data folder; for a report, also a refreshed workspace",
    )
    out_parser.add_argument(
        "--out", required=True, help="the workspace folder for stored outputs"
    )

    parser = argparse.ArgumentParser(
        "citeshelf", description="Where an institution publishes and what it cites."
    )
    commands = parser.add_subparsers(required=True, metavar="COMMAND")
    commands.add_parser("list", help="describe all reports").set_defaults(
        run=_list_reports
    )

    command = commands.add_parser(
        "status", parents=[out_parser], help="show where the current outputs lie"
    )
    command.add_argument(
        "--superseded",
        action="store_true",
        help="show the versions no longer in use instead",
    )
    command.set_defaults(run=_show_status)

    command = commands.add_parser(
        "refresh",
        parents=[data_parser, out_parser],
        help="run or resume the routine refresh",
    )
    scope_group = command.add_mutually_exclusive_group()
    scope_group.add_argument(
        "--no-units",
        action="store_true",
        help="skip the classification and the unit document",
    )
    scope_group.add_argument(
        "--delta",
        action="store_true",
        help="only update the stored tables and the change log",
    )
    command.add_argument(
        "--portions",
        type=int,
        help="in how many parts each load is published; by default by size",
    )
    command.set_defaults(run=_refresh)

    command = commands.add_parser(
        "changes", parents=[out_parser], help="show what the latest refresh changed"
    )
    command.add_argument("name", choices=COMPARISONS)
    command.add_argument("--rows", type=int, default=40, help="how many rows to show")
    command.set_defaults(run=_show_changes)

    command = commands.add_parser(
        "report", parents=[data_parser], help="show or save one report"
    )
    command.add_argument("name")
    command.add_argument(
        "--out", help="the workspace folder, for a report that stores tables"
    )
    command.add_argument(
        "--set",
        type=_parse_key_value,
        action="append",
        default=[],
        help="NAME=VALUE, as JSON or text",
    )
    command.add_argument("--save", help="a new folder to write all rows to")
    command.add_argument("--format", choices=WRITE_OPTIONS, default="parquet")
    command.add_argument(
        "--rows", type=int, default=40, help="how many rows to show without --save"
    )
    command.set_defaults(run=_run_report)

    command = commands.add_parser(
        "stream",
        parents=[data_parser, out_parser],
        help="keep a table current as files land",
    )
    command.add_argument("name", choices=LiveTables.STREAMS)
    command.add_argument(
        "--every", help="keep running and look for files this often, such as '1 minute'"
    )
    command.add_argument("--files-per-batch", type=int, default=FILES_PER_BATCH)
    command.set_defaults(run=_stream)
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("citeshelf").setLevel(logging.INFO)
    try:
        args.run(args)
    except (MissingInputError, ValueError) as error:
        print(f"citeshelf: {error}", file=sys.stderr)
        return 1
    return 0

"""Command-line interface for the corpus operators."""

from __future__ import annotations

import argparse
from collections.abc import Sequence

from citeshelf.llm import reports
from citeshelf.session import session

REPORTS = (
    reports.license_scan,
    reports.toxicity_scores,
    reports.secret_scan,
    reports.document_fingerprints,
    reports.shard_assignment,
    reports.language_model_scores,
    reports.repeated_line_removal,
    reports.piece_encoding,
    reports.benchmark_contamination,
    reports.simhash_groups,
    reports.spelling_variants,
    reports.formatted_conversations,
    reports.repaired_conversations,
)


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(
        "citeshelf.llm", description="Prepares a text corpus for model training."
    )
    subparsers = parser.add_subparsers(required=True, metavar="REPORT")
    for report in REPORTS:
        subparser = subparsers.add_parser(
            report.__name__, help=report.__doc__.splitlines()[0]
        )
        subparser.add_argument(
            "--data", required=True, help="the folder that holds the input tables"
        )
        subparser.add_argument(
            "--save",
            required=True,
            help="a new folder to write the result to, as Parquet",
        )
        subparser.set_defaults(report=report)
    args = parser.parse_args(argv)
    args.report(session(), args.data).write.parquet(args.save)


if __name__ == "__main__":
    main()

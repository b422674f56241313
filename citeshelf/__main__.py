"""CLI entry point for `python -m citeshelf` and `spark-submit`."""

from citeshelf.cli import main

raise SystemExit(main())

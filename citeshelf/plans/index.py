"""Registry of reports by name, used by the CLI."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from citeshelf.plans import (
    departments,
    explorer,
    journals,
    learning,
    loading,
    overview,
    quality,
    streams,
    subscriptions,
    units,
)

REPORT_MODULES = (
    loading,
    journals,
    overview,
    explorer,
    departments,
    units,
    subscriptions,
    quality,
    learning,
    streams,
)

REPORTS: dict[str, Callable[..., DataFrame]] = {
    name: report
    for module in REPORT_MODULES
    for name, report in vars(module).items()
    if inspect.isfunction(report)
    and report.__module__ == module.__name__
    and not name.startswith("_")
}

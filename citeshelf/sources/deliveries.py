"""File tracking for input tables, so that an incremental refresh reads only new files."""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame

from citeshelf.sources.inputs import InputReader
from citeshelf.sources.tables import Table


@dataclass(frozen=True)
class InputFileTracker:
    """Tracks an input table's files in `listing`, one version per state. `state` identifies the current file set."""

    inputs: InputReader
    name: str
    listing: Table
    state: str

    def take_stock(self) -> None:
        """Appends new files to the listing, or rebuilds it if a file was deleted or modified."""
        if [version.tag for version in self.listing.current()[-1:]] == [self.state]:
            return
        files = self.inputs.files(self.name)
        if self.listing.exists() and self.listing.read().subtract(files).isEmpty():
            self.listing.append(files.subtract(self.listing.read()), self.state)
        else:
            self.listing.replace(files, self.state)

    @cached_property
    def whole(self) -> DataFrame:
        return self.inputs[self.name]

    def rows_in(self, files: DataFrame) -> DataFrame:
        return self.inputs.rows_in(self.name, files)

    def since(self, state: str) -> DataFrame | None:
        """Returns the rows added since `state`, or None if that state is unknown or one of its files has changed."""
        matching_versions = [
            version.number for version in self.listing.history() if version.tag == state
        ]
        increments = (
            self.listing.increments_since(matching_versions[-1])
            if matching_versions
            else None
        )
        return (
            None if increments is None else self.rows_in(self.listing.read(increments))
        )

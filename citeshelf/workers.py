"""Shared utilities for NumPy code that runs inside Spark tasks."""

from __future__ import annotations

import io
import uuid
import zipfile
from pathlib import Path

import numpy as np
from pyspark.sql import SparkSession

from citeshelf.sources.scratch import create_scratch_dir

_applications_with_library: set[str] = set()


def ship_library(spark: SparkSession) -> None:
    """Distribute this package to the Python workers, in case it is not installed on the executors."""
    package_dir = Path(__file__).parents[1]
    if (
        spark.sparkContext.applicationId in _applications_with_library
        or not package_dir.is_dir()
    ):
        return
    zip_buffer = io.BytesIO()
    with zipfile.ZipFile(zip_buffer, "w", strict_timestamps=False) as archive:
        for module_path in package_dir.rglob("*.py"):
            archive.write(module_path, module_path.relative_to(package_dir.parent))
    zip_path = create_scratch_dir(spark) / f"{package_dir.name}-{uuid.uuid4().hex}.zip"
    zip_path.create(zip_buffer.getvalue())
    spark.sparkContext.addPyFile(zip_path.absolute_path())
    _applications_with_library.add(spark.sparkContext.applicationId)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert the lengths of consecutive segments to start offsets, followed by the total length."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])

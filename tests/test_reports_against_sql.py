"""Tests every report against its SQL definition on sample, edge-case and empty tables."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

import pytest

from citeshelf.plans.definitions import has_sql
from citeshelf.plans.index import REPORTS
from tests.comparing import assert_matches_sql

CASES = [
    (folder, name)
    for folder in ("odd_folder", "sample_folder", "empty_folder")
    for name in REPORTS
    if has_sql(name) or folder == "empty_folder"
]


def check(spark, folder, name):
    result = REPORTS[name](spark, str(folder))
    if has_sql(name):
        assert_matches_sql(result, folder, name)
    else:
        assert not any(value for row in result.collect() for value in row)


@pytest.fixture(scope="module")
def outcomes(request, spark):
    """Run the selected cases concurrently, since a single case is too small to use all cores."""
    selected_cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    pool = ThreadPoolExecutor(6)
    yield {
        (case["folder"], case["name"]): pool.submit(
            check, spark, request.getfixturevalue(case["folder"]), case["name"]
        )
        for case in selected_cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize(("folder", "name"), CASES)
def test_report(outcomes, folder, name):
    outcomes[folder, name].result()

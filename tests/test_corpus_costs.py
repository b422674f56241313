from __future__ import annotations

from citeshelf.operators.changes import merge_page_works
from citeshelf.sources import schemas
from tests.building import work
from tests.comparing import rows_of
from tests.costs import measured, make_wide_works


def test_initial_corpus_load_shuffles_once(spark, frame, workspace):
    rows, input_bytes = make_wide_works()
    page_works_df = frame(
        schemas.CORPUS, [work("W0", page_id=page_id, pos=0) for page_id in (2, 1)]
    )
    with measured(spark) as metrics:
        workspace.corpus.replace(merge_page_works(frame("works", rows), page_works_df))
    assert workspace.corpus.row_count() == len(rows)
    assert rows_of(workspace.corpus.read().filter("id = 'W0'"), "page_id") == [(2,)]
    assert metrics.bytes_shuffled < 1.5 * input_bytes

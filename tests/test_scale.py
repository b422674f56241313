"""Scalability tests: physical plans, partition balance under skew, and fallbacks when size limits are exceeded."""

from __future__ import annotations

import contextlib
import io
import random
import re
from itertools import accumulate, islice

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.classic.dataframe import DataFrame as ClassicDataFrame

from citeshelf.operators import joins, journal_graphs, phrases, ranking, works
from citeshelf.plans.index import REPORTS
from citeshelf.sources.scratch import materialize
from tests.comparing import assert_matches_sql, rows_of


@pytest.fixture
def as_if_large(configure):
    """Disable automatic broadcast joins and AQE partition coalescing to simulate large tables."""
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    configure("spark.sql.adaptive.coalescePartitions.enabled", False)


@pytest.fixture
def plan(spark, odd_folder, configure):
    configure("spark.sql.maxMetadataStringLength", 10_000)

    def explain(name: str, **parameters: object) -> str:
        with contextlib.redirect_stdout(io.StringIO()) as stdout:
            REPORTS[name](spark, odd_folder, **parameters).explain()
        return stdout.getvalue()

    return explain


@pytest.fixture
def all_plans(plan, monkeypatch):
    """Like `plan`, but prepend the plans of the report's intermediate writes and collects."""
    write = ClassicDataFrame.write.fget
    collect = ClassicDataFrame.collect
    monkeypatch.setattr(
        ClassicDataFrame, "write", property(lambda df: df.explain() or write(df))
    )
    monkeypatch.setattr(
        ClassicDataFrame, "collect", lambda df: df.explain() or collect(df)
    )
    return plan


def find_file_scans(plans: str, table: str) -> list[str]:
    return [
        line
        for line in plans.splitlines()
        if "FileScan" in line and f"/{table}.parquet" in line
    ]


def max_partition_fraction(df: DataFrame) -> float:
    sizes = [size for _, size in df.groupBy(F.spark_partition_id()).count().collect()]
    return max(sizes) / sum(sizes)


@pytest.mark.parametrize("payload", ["id", "0"], ids=["different rows", "exact copies"])
def test_lookup_join_spreads_hot_key_across_partitions(
    spark, as_if_large, configure, payload
):
    configure("spark.sql.shuffle.partitions", 32)
    skewed_df = spark.range(0, 90_000, 1, 32).selectExpr(
        "if(id % 3 = 0, 'hot', string(id)) AS key", f"{payload} AS payload"
    )
    lookup_df = materialize(skewed_df.select("key").distinct())
    assert max_partition_fraction(skewed_df.join(lookup_df, "key")) > 1 / 3
    joined_df = joins.lookup_join(skewed_df, lookup_df, "key")
    assert max_partition_fraction(joined_df) < 0.1
    assert joined_df.count() == 90_000


@pytest.mark.parametrize("how", ["inner", "left", "left_semi"])
def test_salted_join_matches_unsalted_join(frame, how):
    df = frame(
        "key string, n int",
        [
            (key, n % 5)
            for n in range(20)
            for key in ("hot", "cold", "unknown", "", None)
        ],
    )
    lookup_df = frame(
        "key string, value int",
        [("hot", 1), ("cold", 2), ("", 3), ("unused", 4), (None, 5)],
    )
    salted_df = joins.lookup_join(
        df, lookup_df, "key", how, hot={"hot": 7, "unknown": 3, "": 2, "unused": 2}
    )
    assert rows_of(salted_df) == rows_of(df.join(lookup_df, "key", how))


def test_prepartitioned_join_spreads_hot_key_and_ignores_salted_key_collisions(
    spark, as_if_large, configure
):
    configure("spark.sql.shuffle.partitions", 32)
    skewed_df = spark.range(0, 9000, 1, 32).selectExpr(
        "if(id % 3 = 0, 'hot', nullif(string(id), '1')) AS key", "id"
    )
    lookup_df = spark.range(-40, 8000).selectExpr(
        "if(id = 0, 'hot', if(id < 0, concat('hot#', -id), string(id))) AS key"
    )
    lookup_df = materialize(
        lookup_df.withColumn("value", F.when(F.col("key") != "2", F.hash("key")))
    )
    joined_df = joins.join_prepartitioned(
        skewed_df, lookup_df, "key", {"hot": 40, "8999": 2}
    )
    assert (
        rows_of(joined_df) == rows_of(skewed_df.join(lookup_df, "key"))
        and max_partition_fraction(joined_df) < 0.1
    )


@pytest.mark.parametrize(
    ("pushed", "broadcast"),
    [(10**6, 10**6), (0, 10**6), (0, 0)],
    ids=["pushed", "broadcast", "bloom filter"],
)
def test_prefilter_keeps_all_matches_with_few_false_positives(
    spark, monkeypatch, pushed, broadcast
):
    monkeypatch.setattr(joins, "MAX_PUSHED_KEYS", pushed)
    monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", broadcast)
    df = spark.range(100_000).selectExpr(
        r"concat(id, ' \' \\ ${x} ', string(X'FF')) AS key", "id"
    )
    filtered_df = joins.prefilter_by_keys(df, df.where("id % 200 = 0").select("key"))
    assert (
        filtered_df.where("id % 200 = 0").count() == 500 <= filtered_df.count() < 1000
    )
    assert joins.prefilter_by_keys(df, df.limit(0).select("id")).isEmpty()


def simulate_shuffle_output_loss(spark) -> int:
    """Remove one map output from each recent shuffle to simulate executor loss."""
    tracker = spark._jvm.org.apache.spark.SparkEnv.get().mapOutputTracker()
    shuffles = spark._jvm.scala.jdk.javaapi.CollectionConverters.asJava(
        tracker.shuffleStatuses()
    )
    shuffles_desc = spark._jvm.java.util.TreeMap(shuffles).descendingMap()
    removed_count = 0
    for shuffle_id in islice(shuffles_desc, 30):
        map_statuses = shuffles_desc[shuffle_id].mapStatuses()
        if len(map_statuses) and map_statuses[0]:
            # Going through the tracker would fail for a shuffle that Spark has just cleaned up.
            shuffles_desc[shuffle_id].removeMapOutput(0, map_statuses[0].location())
            removed_count += 1
    tracker.incrementEpoch()
    return removed_count


@pytest.mark.parametrize("name", ["citation_edges", "unit_core_journals"])
def test_results_are_unchanged_after_shuffle_output_loss(
    spark, odd_folder, as_if_large, salt_everything, name
):
    result_df = REPORTS[name](spark, odd_folder)
    expected = rows_of(result_df)
    assert simulate_shuffle_output_loss(spark) > 0
    assert rows_of(result_df) == expected


@pytest.fixture
def tied_rows():
    rng = random.Random(0)
    numbers = rng.sample(range(2000), 2000)
    return [
        (rng.choice("aaab" + "cdef"[n % 4]), rng.choice([1, 1, 1, 2, 9]), n)
        for n in numbers
    ]


def test_ranks_are_consecutive_across_partitions(frame, as_if_large, tied_rows):
    ranked_df = ranking.with_rank(
        frame("g string, v int, n int", tied_rows), [F.desc("v"), "n"]
    )
    expected = sorted(tied_rows, key=lambda row: (-row[1], row[2]))
    assert rows_of(ranked_df) == [
        (rank, *row) for rank, row in enumerate(expected, start=1)
    ]
    assert len(ranked_df.inputFiles()) == 8


def test_running_totals_accumulate_across_partitions(frame, as_if_large, tied_rows):
    totals_df = ranking.with_running_total(
        frame("g string, v int, n int", tied_rows), "v", [F.desc("v"), "n"], by=["g"]
    )
    expected = []
    for group in {row[0] for row in tied_rows}:
        group_rows = sorted(
            (row for row in tied_rows if row[0] == group),
            key=lambda row: (-row[1], row[2]),
        )
        sums = list(accumulate(row[1] for row in group_rows))
        expected += [
            (*row, i + 1, sums[i], sums[-1]) for i, row in enumerate(group_rows)
        ]
    assert rows_of(totals_df) == sorted(expected)


@pytest.mark.parametrize(
    "name",
    [
        "citation_edges",
        "categorize_works",
        "match_affiliations",
        "apply_department_classification",
        "unit_core_journals",
        "live_explorer_report",
        "stream_reference_queue",
        "journal_families",
        "audit_corrections",
        "cocited_journals",
        "journal_citing_authors",
        "propagation_backtest",
        "unmatched_affiliation_phrases",
    ],
)
def test_results_match_sql_when_size_limits_are_exceeded(
    spark, odd_folder, as_if_large, salt_everything, monkeypatch, name
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", 0)
    monkeypatch.setattr(joins, "MAX_HASHED_ROWS_PER_TASK", 0)
    monkeypatch.setattr(phrases, "MAX_INLINE_PHRASES", 0)
    monkeypatch.setattr(works, "MAX_INLINE_SOURCES", 0)
    monkeypatch.setattr(journal_graphs, "TILE", 2)
    assert_matches_sql(REPORTS[name](spark, odd_folder), odd_folder, name)


@pytest.mark.parametrize(
    "name", ["top_journals", "unit_stats", "browse_journals", "other_work_types"]
)
def test_plans_avoid_python_udfs_and_non_equi_joins(plan, name):
    assert not re.search("Python|Pandas|Cartesian|NestedLoop", plan(name))


@pytest.mark.parametrize(
    ("name", "columns"),
    [
        ("publication_trends", ["struct<publication_year:int>"]),
        (
            "live_oa_breakdown",
            ["struct<open_access:struct<is_oa:boolean,oa_status:string>>"],
        ),
        (
            "classify_authorships",
            ["struct<id:string,authorships_json:string,retrieved_at:timestamp>"],
        ),
    ],
)
def test_scans_read_only_required_columns(plan, name, columns):
    assert re.findall(r"ReadSchema: (\S+)", plan(name)) == columns


@pytest.mark.parametrize(
    ("limit", "strategy"), [(0, "SortMergeJoin"), (1000, "ShuffledHashJoin")]
)
def test_reference_lists_are_never_broadcast(plan, monkeypatch, limit, strategy):
    monkeypatch.setattr(joins, "MAX_HASHED_ROWS_PER_TASK", limit)
    assert re.findall(r"\w+Join", plan("citation_edges") + plan("citation_matrix")) == [
        strategy,
        strategy,
    ]


@pytest.mark.parametrize(
    ("name", "column"),
    [
        ("select_works_by_institution", "raw_affiliation_strings"),
        ("unit_top_publishers", "referenced_works"),
    ],
)
def test_unused_large_columns_are_pruned(plan, name, column):
    assert column not in plan(name)


def test_filters_are_pushed_down(plan):
    assert "Not(EqualTo(issn_l,))" in plan("works_by_journal_year")
    assert "GreaterThanOrEqual(publication_year,2016)" in plan(
        "forecast_journal_demand"
    )


@pytest.mark.parametrize("name", ["classify_authorships", "author_standing"])
def test_affiliations_are_parsed_and_matched_once_without_a_join(plan, name):
    plan_text = plan(name)
    assert (
        plan_text.count("from_json("),
        plan_text.count("regexp_extract_all("),
        plan_text.count("Join"),
    ) == (1, 1, 0)


@pytest.mark.parametrize(
    "name", ["stored_authorships", "top_subjects", "unit_top_cited_works"]
)
def test_window_group_limit_is_applied_before_shuffle(plan, name):
    plan_text = plan(name)
    assert (
        len(re.findall(r"WindowGroupLimit .*Partial", plan_text))
        == plan_text.count("Window [row_number")
        > 0
    )


@pytest.mark.parametrize(
    "name",
    ["fiscal_year_report", "select_works_by_institution", "live_explorer_report"],
)
def test_date_filters_are_pushed_down_despite_deduplication(all_plans, name):
    assert re.search(
        r"PushedFilters: \[[^]]*GreaterThanOrEqual\(publication_date,2024",
        all_plans(name),
    )


def test_overview_scans_works_four_times(all_plans):
    assert len(find_file_scans(all_plans("build_overview_bundle"), "works")) == 4


@pytest.mark.parametrize(
    ("name", "expansions"),
    [
        ("unit_stats", 1),
        ("unit_top_journals_cited", 2),
        ("unit_core_journals", 2),
        ("build_unit_bundle", 2),
    ],
)
def test_unit_reports_scan_catalog_once_and_never_materialize_reference_lists(
    all_plans, name, expansions
):
    plans = all_plans(name)
    assert len(find_file_scans(plans, "referenced_works")) == 1
    reference_scans = [
        line
        for line in plans.splitlines()
        if "FileScan" in line and "referenced_works:array" in line
    ]
    sample_scan_count = len(
        re.findall(r"Sample .*\n.*FileScan.*referenced_works:array", plans)
    )
    assert (
        reference_scans == find_file_scans("\n".join(reference_scans), "works")
        and len(reference_scans) - sample_scan_count == expansions
    )
    assert "max(retrieved_at" not in plans


@pytest.mark.parametrize("name", ["top_journals", "read_not_published_journals"])
def test_issns_are_aggregated_only_for_listed_titles(all_plans, name):
    (plan_text,) = [
        plan
        for plan in all_plans(name).split("== Physical Plan ==")
        if "collect_set(issn_l" in plan
    ]
    assert plan_text.rindex("collect_set(issn_l") < plan_text.index("Join")


def test_audit_avoids_collect_aggregates(all_plans):
    assert "collect_" not in all_plans("journal_table_audit")

"""Tests for sampling and ML results, evaluated against the full dataset or holdout labels."""

from __future__ import annotations

import logging
import math
import random
from collections import Counter, defaultdict

import pytest

from citeshelf.operators import classifier, identities, quality
from citeshelf.plans.corpus import Corpus
from citeshelf.plans.definitions import build_report_sql
from citeshelf.plans.index import REPORTS
from citeshelf.settings import YearRange
from citeshelf.sources import schemas
from tests.building import CHART, make_authored_work, work, write_data_folder
from tests.comparing import connect_duckdb, rows_of, run_reference_sql

EXAMPLES_SCHEMA = (
    "id int, label string, features array<struct<feature: string, weight: double>>"
)


def most_common_value(counts: Counter) -> str | None:
    return min(counts, key=lambda value: (-counts[value], value), default=None)


def test_predictions_match_leave_one_out_model(frame):
    rng = random.Random(0)
    labels = ["once", None, None, *rng.choices("abc", k=40)]
    examples = [
        (
            i,
            label,
            [
                ("any", 0.0),
                *[
                    (name, float(rng.randint(1, 3)))
                    for name in rng.sample("pqrstu", i % 4)
                ],
            ],
        )
        for i, label in enumerate(labels)
    ]
    examples_df = frame(EXAMPLES_SCHEMA, examples)
    predictions = rows_of(
        classifier.predict(examples_df.dropna(subset="label"), examples_df, floor=0.05)
    )
    assert len(predictions) == len(examples)

    for example_id, prediction, confidence in predictions:
        class_counts, feature_weights = Counter(), defaultdict(Counter)
        for other_id, label, features in examples:
            if other_id != example_id and label:
                class_counts[label] += 1
                feature_weights[label].update(dict(features))
        scores = {
            label: class_counts[label]
            * math.prod(
                (1 + weights[name] / (weights.total() or 1) / 0.05) ** weight
                for name, weight in examples[example_id][2]
            )
            for label, weights in feature_weights.items()
        }
        assert scores[prediction] == pytest.approx(max(scores.values()), rel=1e-4)
        assert confidence == pytest.approx(
            scores[prediction] / sum(scores.values()), rel=1e-4
        )


def test_department_suggestion_accuracy_meets_topic_baseline_within_tolerance(
    spark, any_folder, caplog
):
    caplog.set_level(logging.INFO, "citeshelf")
    works = {row["id"]: row for row in run_reference_sql(any_folder, "latest_works")}
    expected = {}
    counts_by_topic = defaultdict(Counter)
    for row in run_reference_sql(any_folder, "apply_department_classification"):
        year = works[row["work_id"]]["publication_year"]
        is_labelled = row["status"] == "department" and "; " not in row["departments"]
        if is_labelled and year is not None and year < 2024:
            counts_by_topic[works[row["work_id"]]["topic_field"]][
                row["departments"]
            ] += 1
        elif is_labelled or row["status"] == "needs_review":
            expected[row["work_id"], row["pos"]] = (
                "holdout" if is_labelled else "review",
                row["departments"],
            )

    result = REPORTS["suggest_departments"](spark, any_folder).collect()
    overall_counts = sum(counts_by_topic.values(), Counter())
    assert sorted((row[:2], row[2:4]) for row in result) == sorted(expected.items())
    assert all(
        row.suggested_department in overall_counts and 0 <= row.confidence <= 1
        for row in result
    )

    holdout = [row for row in result if row.role == "holdout"]
    baseline_preds = [
        most_common_value(
            counts_by_topic[works[row.work_id]["topic_field"]] or overall_counts
        )
        for row in holdout
    ]
    baseline = sum(
        pred == row.known_department for pred, row in zip(baseline_preds, holdout)
    ) / len(holdout)
    accuracy = sum(
        row.suggested_department == row.known_department for row in holdout
    ) / len(holdout)
    assert f"{accuracy:.3f} (baseline: {baseline:.3f})" in caplog.text
    assert len(holdout) < 200 or accuracy >= baseline - 0.05


def test_suggestions_are_null_without_training_data(spark, tmp_path):
    works = [
        make_authored_work("W", ("A1", "History"), ("A2", ""), publication_year=2025)
    ]
    suggestions = REPORTS["suggest_departments"](
        spark, write_data_folder(tmp_path, works=works, org_chart=CHART)
    )
    assert rows_of(suggestions) == [
        ("W", 0, "holdout", "History", None, None),
        ("W", 1, "review", None, None, None),
    ]


def test_inferred_subjects_outperform_citing_topic_baseline(
    spark, any_folder, caplog, configure
):
    caplog.set_level(logging.INFO, "citeshelf")
    citing_topic_counts = defaultdict(Counter)
    topics_sql = f"""SELECT issn_l, topic_field FROM (SELECT topic_field, unnest(referenced_works) AS id FROM works)
                 JOIN ({build_report_sql("latest_catalog")}) USING (id) WHERE topic_field IS NOT NULL"""
    for issn, topic in connect_duckdb(any_folder).sql(topics_sql).fetchall():
        citing_topic_counts[issn][topic] += 1
    known_subjects = {
        row["issn_l"]: row["subject_field"]
        for row in run_reference_sql(any_folder, "merge_journal_metadata")
    }

    result = rows_of(REPORTS["infer_journal_subjects"](spark, any_folder))
    assert [row[:2] for row in result] == sorted(known_subjects.items())
    assert all(
        field and field in known_subjects.values() and 0 <= confidence <= 1
        for _, _, field, confidence in result
    )
    labelled = [row for row in result if row[1]]
    baseline = sum(
        most_common_value(citing_topic_counts[issn]) == label
        for issn, label, _, _ in labelled
    ) / len(labelled)
    accuracy = sum(field == label for _, label, field, _ in labelled) / len(labelled)
    assert f"{accuracy:.3f} (baseline: {baseline:.3f})" in caplog.text
    assert len(labelled) < 200 or accuracy > baseline

    configure("spark.sql.adaptive.coalescePartitions.enabled", False)
    assert rows_of(REPORTS["infer_journal_subjects"](spark, any_folder)) == result


def test_splits_merged_authors_but_not_joint_appointments_or_department_moves(frame):
    works, assignments = [], []

    def add_work(author, department, cluster, year):
        work_id = f"{author} {department} {cluster} {year}"
        works.append(work(work_id, issn_l=cluster, referenced_works=[cluster, None]))
        classification = (
            {"status": "department", "departments": [department]}
            if department
            else {"status": "needs_review"}
        )
        assignments.append(
            {
                "work_id": work_id,
                "pos": 0,
                "author_id": author,
                "publication_year": year,
            }
            | classification
        )
        assignments.append(
            {
                "work_id": work_id,
                "pos": 1,
                "author_id": cluster,
                "status": "needs_review",
            }
        )

    for year in (2010, 2012, 2014):
        for author, second_cluster, year_offset in (
            ("merged", "bones", 1),
            ("joint", "maps", 1),
            ("moved", "bones", 9),
        ):
            add_work(author, "History", "maps", year)
            add_work(author, "Surgery", second_cluster, year + year_offset)
    for cluster in ("maps", "bones", None):
        add_work("merged", None, cluster, 2020)

    catalog = frame("referenced_works", [work("bones", issn_l="J")])
    result = identities.split_merged_authors(
        frame(schemas.ASSIGNMENTS, assignments), frame("works", works), catalog
    )
    by_person = result.filter("basis = 'affiliation'").groupBy(
        "author_id", "n_people", "person", "department"
    )
    assert rows_of(by_person.count()) == [
        ("joint", 1, 1, "History", 3),
        ("merged", 2, 1, "History", 3),
        ("merged", 2, 2, "Surgery", 3),
    ]
    assert rows_of(
        result.filter("work_id LIKE 'merged None%'"), "work_id", "person", "basis"
    ) == [
        ("merged None None 2020", 1, "default"),
        ("merged None bones 2020", 2, "evidence"),
        ("merged None maps 2020", 1, "evidence"),
    ]


def test_splits_most_synthetically_merged_authors(spark, sample_folder):
    author_standing = run_reference_sql(sample_folder, "author_standing")
    unit_counts = Counter(row["author_id"] for row in author_standing)
    dept_by_author = {
        row["author_id"]: row["unit"]
        for row in author_standing
        if row["unit_kind"] == "department"
        and unit_counts[row["author_id"]] == 1
        and row["n_works"] >= 4
    }
    ids = sorted(dept_by_author)
    merged_into = {
        src: dst
        for src, dst in zip(ids[::2], ids[1::2])
        if dept_by_author[src] != dept_by_author[dst]
    }
    ground_truth = {
        (
            merged_into.get(row["author_id"], row["author_id"]),
            row["work_id"],
        ): dept_by_author[row["author_id"]]
        for row in run_reference_sql(sample_folder, "stored_authorships")
        if row["author_id"] in (*merged_into, *merged_into.values())
    }

    corpus = Corpus(spark, sample_folder)
    merged_assignments = corpus.assignments.replace(merged_into, subset="author_id")
    result = identities.split_merged_authors(
        merged_assignments, corpus.current_works, corpus.catalog
    )
    split_rows = [
        row for row in result.collect() if row[:2] in ground_truth and row.n_people == 2
    ]
    is_correct = [
        row.department == ground_truth[row[:2]]
        for row in split_rows
        if row.basis == "evidence"
    ]
    assert len({row.author_id for row in split_rows}) > 0.6 * len(merged_into)
    assert sum(is_correct) > 0.75 * len(is_correct)


def test_each_work_of_suspected_merged_author_is_assigned_once(spark, any_folder):
    patterns = {
        row["author_id"]: row["pattern"]
        for row in run_reference_sql(any_folder, "multi_department_authors")
    }
    authorships = {
        (row["author_id"], row["work_id"])
        for row in run_reference_sql(any_folder, "stored_authorships")
    }
    result = REPORTS["split_merged_authors"](spark, any_folder).collect()
    expected = [
        (author, work_id)
        for author, work_id in authorships
        if patterns.get(author) == "interleaved"
    ]
    assert sorted(row[:2] for row in result) == sorted(expected)
    assert all(1 <= row.person <= row.n_people for row in result)


def test_full_sample_returns_exact_share(spark, any_folder):
    recent_years = range(2021, 2026)
    yearly_rows = [
        row
        for row in run_reference_sql(any_folder, "affiliation_granularity")
        if row["publication_year"] in recent_years
    ]
    authorship_count = sum(row["authorships"] for row in yearly_rows)
    share = (
        sum(row["with_department"] + row["school_only"] for row in yearly_rows)
        / authorship_count
    )
    recent_count = sum(
        row["publication_year"] in recent_years
        for row in run_reference_sql(any_folder, "latest_works")
    )
    estimate = REPORTS["sampled_affiliation_granularity"](spark, any_folder)
    assert rows_of(estimate) == [(recent_count, recent_count, authorship_count, share)]


def test_partial_sample_approximates_share_regardless_of_row_order(
    spark, sample_folder
):
    corpus = Corpus(spark, sample_folder)

    def estimate(works, sample_size):
        return quality.sampled_affiliation_granularity(
            works, corpus.org, YearRange(2016, 2025), sample_size
        ).first()

    sampled = estimate(corpus.works, 1_000)
    assert sampled == estimate(corpus.works.repartition(5), 1_000)
    assert sampled.recent_works > sampled.sampled_works == 1_000
    assert sampled.named_share == pytest.approx(
        estimate(corpus.works, 100_000).named_share, abs=0.04
    )

"""Assign organizational units to authorships using author history and manual overrides."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from citeshelf.functions.columns import let, named, struct_of
from citeshelf.functions.lists import format_list, sorted_union, string_array_literal
from citeshelf.functions.numbers import nullify_zero_year
from citeshelf.functions.text import has_text, non_empty, strip
from citeshelf.operators.joins import lookup_join, split_by_keys, union_tables
from citeshelf.operators.org_chart import OrgChart
from citeshelf.sources import schemas
from citeshelf.sources.formats import CODEC
from citeshelf.sources.scratch import materialize

SHARED_APPOINTMENT = "shared_appointment_unresolved"
NEEDS_REVIEW = "needs_review"
OUTCOMES = (
    "no_history",
    "several_units",
    "same_department",
    "parent_school",
    "wrong_unit",
)


def _department_unit(match: Column) -> Column:
    schools = F.array_intersect(match["charted"], "schools")
    return struct_of(
        unit_kind=F.lit("department"),
        unit=match["department"],
        schools=schools,
        parents=match["charted"],
    )


def _school_unit(name: Column) -> Column:
    return struct_of(
        unit_kind=F.lit("school"),
        unit=name,
        schools=F.array(name),
        parents=string_array_literal(),
    )


def _author_unit_mentions(classified: DataFrame) -> DataFrame:
    """Return one row per unit found in each authorship's own affiliation data."""
    departments = F.when(
        F.col("status") == "department", F.transform("matches", _department_unit)
    )
    units = departments.otherwise(F.transform("schools", _school_unit))
    return classified.filter(has_text("author_id")).select(
        "author_id", "work_id", F.inline(units)
    )


def author_standing(classified: DataFrame) -> DataFrame:
    """Return each author's units from their own affiliation data, with the number of supporting works.

    A school is dropped if one of the author's departments belongs to it, since both describe the same
    appointment at different levels of detail.
    """
    author_units = (
        _author_unit_mentions(classified)
        .groupBy("author_id", "unit_kind", "unit", "parents")
        .agg(
            sorted_union(F.collect_set("schools")).alias("schools"),
            F.count_distinct("work_id").alias("n_works"),
        )
    )
    parent_schools = F.flatten(
        F.collect_set("parents").over(Window.partitionBy("author_id"))
    )
    is_redundant = (F.col("unit_kind") == "school") & F.array_contains(
        parent_schools, F.col("unit")
    )
    return (
        author_units.withColumn("redundant", is_redundant)
        .filter("NOT redundant")
        .drop("parents", "redundant")
    )


def _assignment_struct(status: Column, departments: Column, schools: Column) -> Column:
    return struct_of(status=status, departments=departments, schools=schools)


def override_entries(author_overrides: DataFrame) -> DataFrame:
    """Trim whitespace from override entries and drop those without an author id."""
    stripped = {name: strip(name) for name in ("author_id", "department_or_school")}
    return author_overrides.select(*named(**stripped)).filter(has_text("author_id"))


def _override_assignments(author_overrides: DataFrame, org: OrgChart) -> DataFrame:
    """Return each author's `manual` assignment, using the first unit in sort order and ignoring unknown units."""
    entries = override_entries(author_overrides).toDF("author_id", "unit")
    joined = entries.join(org.departments, F.col("unit") == F.col("department"), "left")
    is_school = F.col("department").isNull()
    schools = (
        F.when(is_school, F.array("unit"))
        .when(F.col("settled"), F.col("schools"))
        .otherwise(string_array_literal())
    )
    assignment = _assignment_struct(
        F.lit("override"), F.array_compact(F.array("department")), schools
    )
    valid = joined.filter(~is_school | F.col("unit").isin(org.schools))
    return valid.groupBy("author_id").agg(F.min_by(assignment, "unit").alias("manual"))


def _infer_assignments_from_history(classified: DataFrame) -> DataFrame:
    """Infer each author's fallback assignment for unclassified authorships from their known units."""
    status = F.when(F.count("*") == 1, "propagated").otherwise(SHARED_APPOINTMENT)
    departments = F.sort_array(
        F.collect_list(F.when(F.col("unit_kind") == "department", F.col("unit")))
    )
    assignment = _assignment_struct(
        status, departments, sorted_union(F.collect_set("schools"))
    )
    return (
        author_standing(classified)
        .groupBy("author_id")
        .agg(assignment.alias("inherited"))
    )


def assign_units(
    classified: DataFrame,
    author_overrides: DataFrame,
    org: OrgChart,
    keep: Sequence[str] = (),
    wide: bool = False,
) -> DataFrame:
    """Assign units to each authorship by precedence: manual override, its own affiliation data, then author history.

    When falling back to history, a single unit is `propagated`, multiple units become a shared appointment, and
    an authorship with no history needs review. Set `wide` for wide rows, where it is worth scanning more than once
    to avoid shuffling the rows already resolved by their own data.
    """
    classified = materialize(
        classified.select(*schemas.ASSIGNMENTS.names, "matches", *keep), CODEC
    )
    authors = _infer_assignments_from_history(classified).join(
        _override_assignments(author_overrides, org), "author_id", "full"
    )
    is_classified = F.coalesce(F.col("status") != "unclassified", F.lit(False))
    unresolved, resolved_dfs = classified, []
    if wide:
        overridden, not_overridden = split_by_keys(
            classified.filter(is_classified),
            override_entries(author_overrides).select("author_id"),
        )
        unresolved, resolved_dfs = union_tables(
            [classified.filter(~is_classified), overridden]
        ), [not_overridden]
    keyed = unresolved.withColumn("_author", F.coalesce("author_id", F.lit("")))
    direct_assignment = F.when(
        is_classified, F.struct("status", "departments", "schools")
    )
    assignment = F.coalesce(
        "manual",
        direct_assignment,
        "inherited",
        _assignment_struct(
            F.lit(NEEDS_REVIEW), string_array_literal(), string_array_literal()
        ),
    )
    assigned = (
        lookup_join(
            keyed, authors.withColumnRenamed("author_id", "_author"), "_author", "left"
        )
        .withColumn("verdict", assignment)
        .withColumns(
            {
                name: F.col("verdict")[name]
                for name in ("status", "departments", "schools")
            }
        )
    )
    return union_tables(
        df.select(*schemas.ASSIGNMENTS.names, *keep) for df in (assigned, *resolved_dfs)
    )


def propagation_backtest(classified: DataFrame) -> DataFrame:
    """Run a leave-one-out backtest of unit propagation per department, using single-department authorships.

    Each authorship is compared with its author's history excluding that work. Excluding a work only removes units
    supported by that work alone, so one short list per author is enough and no pairwise join of works is needed.
    `error_rate` is the fraction of wrong units among the cases where history yields exactly one unit.
    """
    evidence = classified.filter(has_text("author_id")).select(
        "author_id", "work_id", *schemas.OWN_EVIDENCE.names
    )
    evidence = materialize(evidence)
    sole_work = F.when(F.min("work_id") == F.max("work_id"), F.min("work_id")).alias(
        "sole_work"
    )
    units = (
        _author_unit_mentions(evidence)
        .groupBy("author_id", "unit_kind", "unit", "parents")
        .agg(sole_work)
    )
    histories = units.groupBy("author_id").agg(
        F.collect_list(F.struct(*units.columns[1:])).alias("units")
    )

    def drop_redundant_schools(author_units: Column) -> Column:
        parent_schools = F.flatten(author_units["parents"])
        return F.filter(
            author_units,
            lambda unit: (unit["unit_kind"] != "school")
            | ~F.array_contains(parent_schools, unit["unit"]),
        )

    def classify_outcome(author_units: Column) -> Column:
        is_school = F.get(author_units, 0)["unit_kind"] == "school"
        name = F.get(author_units, 0)["unit"]
        return (
            F.when(F.size(author_units) == 0, "no_history")
            .when(F.size(author_units) > 1, "several_units")
            .when(~is_school & (name == F.col("department")), "same_department")
            .when(is_school & F.array_contains("charted", name), "parent_school")
            .otherwise("wrong_unit")
        )

    match = F.get("matches", 0)
    test_cases = evidence.filter(F.size("departments") == 1)
    test_cases = test_cases.select(
        "author_id",
        "work_id",
        *named(department=match["department"], charted=match["charted"]),
    )
    remaining_units = F.filter(
        "units", lambda unit: ~unit["sole_work"].eqNullSafe(F.col("work_id"))
    )
    evaluated = lookup_join(test_cases, histories, "author_id")
    evaluated = evaluated.withColumn(
        "outcome", let(let(remaining_units, drop_redundant_schools), classify_outcome)
    )
    counts = [F.count_if(F.col("outcome") == name).alias(name) for name in OUTCOMES]
    error_rate = F.try_divide(
        "wrong_unit", F.expr("same_department + parent_school + wrong_unit")
    )
    return (
        evaluated.groupBy("department")
        .agg(F.count("*").alias("tested"), *counts)
        .withColumn("error_rate", error_rate)
    )


def _year_span() -> list[Column]:
    year = nullify_zero_year("publication_year")
    return [F.min(year).alias("first_year"), F.max(year).alias("last_year")]


def review_worklist(assignments: DataFrame) -> DataFrame:
    """Return unclassified authors who need a manual override. Authors without an id are grouped into one row."""
    unclassified = assignments.filter(F.col("status") == NEEDS_REVIEW)
    return unclassified.groupBy(non_empty("author_id").alias("author_id")).agg(
        F.count("*").alias("n_authorships"),
        F.count_distinct("work_id").alias("n_works"),
        *_year_span(),
        F.min("sample_affiliation").alias("sample_affiliation"),
    )


def multi_department_authors(assignments: DataFrame) -> DataFrame:
    """Return authors whose own affiliations match multiple departments.

    `pattern` is `split` if the departments' year ranges are disjoint, as after a transfer, and `interleaved`
    if any overlap, which may indicate two people sharing one id.
    """
    department_assignments = assignments.filter(
        (F.col("status") == "department") & has_text("author_id")
    )
    per_work = department_assignments.groupBy(
        "author_id", "work_id", "publication_year"
    ).agg(sorted_union(F.collect_set("departments")).alias("departments"))
    # Count each work under its first department only, so the counts sum to the author's total.
    per_department = (
        per_work.select(
            "author_id",
            "publication_year",
            F.posexplode("departments").alias("nth", "department"),
        )
        .groupBy("author_id", "department")
        .agg(*_year_span(), F.count_if(F.col("nth") == 0).alias("n_works"))
    )
    span = F.when(F.col("first_year").isNotNull(), F.struct("first_year", "last_year"))
    per_author = per_department.groupBy("author_id").agg(
        format_list(F.sort_array(F.collect_list("department"))).alias("departments"),
        F.count("*").cast("int").alias("n_departments"),
        F.sum("n_works").alias("n_works"),
        F.sort_array(F.collect_list(span)).alias("spans"),
    )
    overlaps = F.filter(
        "spans",
        lambda current, i: F.get("spans", i + 1)["first_year"] <= current["last_year"],
    )
    pattern = F.when(F.size(overlaps) > 0, "interleaved").otherwise("split")
    return (
        per_author.filter("n_departments > 1")
        .withColumn("pattern", pattern)
        .drop("spans")
    )

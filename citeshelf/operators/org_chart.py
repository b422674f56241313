"""The institution's schools and departments."""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from citeshelf.functions.lists import string_array_literal
from citeshelf.functions.text import has_text, strip

JOINT_NOTE = r"(?i)\(joint with[^)]*\)"


@dataclass(frozen=True)
class OrgChart:
    """The institution's organizational units.

    `chart` has one column per school, with department names as values. `school_patterns` lists school keywords.
    Everything the library collects per author or per work is a set of these units, so the chart bounds its size.
    """

    chart: DataFrame
    school_patterns: DataFrame

    @property
    def schools(self) -> list[str]:
        return self.chart.columns

    @cached_property
    def departments(self) -> DataFrame:
        return departments(self.chart)

    def unit_names(self) -> DataFrame:
        """Return all department and school names in a single column."""
        schools = self.chart.sparkSession.range(1).select(
            F.explode(string_array_literal(self.schools))
        )
        return self.departments.select("department").union(schools)


def departments(chart: DataFrame) -> DataFrame:
    """Return one row per `department` with its sorted `schools`.

    `is_joint` is true if any of its cells notes a joint appointment. `settled` is true if the department name
    unambiguously determines its schools, and false for separate departments that share a name.
    """
    columns = [
        F.col("`" + school.replace("`", "``") + "`").cast("string").alias(school)
        for school in chart.columns
    ]
    return (
        chart.unpivot([], columns, "school", "cell")
        .withColumn("department", strip(F.regexp_replace("cell", JOINT_NOTE, "")))
        .filter(has_text("department"))
        .groupBy("department")
        .agg(
            F.sort_array(F.collect_set("school")).alias("schools"),
            F.bool_or(F.col("cell").rlike(JOINT_NOTE)).alias("is_joint"),
        )
        .withColumn("settled", F.col("is_joint") | (F.size("schools") == 1))
    )


def department_lookup(chart: DataFrame) -> DataFrame:
    """Return the chart in long format, with one row per department and school."""
    return departments(chart).select(
        F.col("department").alias("department_name"),
        F.explode("schools").alias("school_or_division"),
        "is_joint",
    )

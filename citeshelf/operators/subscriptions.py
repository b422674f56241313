"""Journal usage metrics that support subscription decisions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from citeshelf.functions.numbers import nullify_zero_year, ratio_half_even, total
from citeshelf.functions.text import has_text
from citeshelf.operators import journals
from citeshelf.operators.joins import hot_keys, lookup_join
from citeshelf.operators.ranking import with_rank, with_running_total
from citeshelf.operators.units import UNIT_KEY, sum_by_journal_title
from citeshelf.settings import YearRange
from citeshelf.sources.scratch import materialize

# Inclusive minimum and maximum age, in years, of each band of back issues.
AGE_BANDS = {
    "age_0_4": (0, 4),
    "age_5_9": (5, 9),
    "age_10_24": (10, 24),
    "age_25_up": (25, None),
}


def read_not_published(
    summary: DataFrame, min_citations: int = 20, min_citations_per_work: int = 50
) -> DataFrame:
    """Rank journals that are often cited but rarely published in, most cited first. `summary` is read twice."""
    citation_count = F.col("citations_total")
    highly_cited = journals.filter_journal_sources(
        journals.title_groups(summary)
    ).filter(
        (citation_count >= min_citations)
        & (citation_count >= min_citations_per_work * F.col("works_total"))
    )
    by_title = journals.consolidate_by_title(
        journals.title_group_members(highly_cited, summary)
    )
    report = by_title.select(
        "source_name", "issn_ls", "publishers", "works_total", "citations_total"
    )
    return with_rank(report, [citation_count.desc(), "issn_ls"])


def core_journals(
    issn_counts: DataFrame, summary: DataFrame, percent: int = 80
) -> DataFrame:
    """Return the smallest set of journals covering `percent` of each unit's counts, with their `cumulative_share`."""
    cumulative = with_running_total(
        sum_by_journal_title(issn_counts, summary),
        "count",
        journals.journal_order(),
        by=UNIT_KEY,
    )
    is_core = 100 * (F.col("running_total") - F.col("count")) < percent * F.col(
        "group_total"
    )
    share = (F.col("running_total") / F.col("group_total")).alias("cumulative_share")
    core = cumulative.filter(is_core).select(
        *UNIT_KEY, "rank", "title_key", "issn_ls", "name", "count", share
    )
    return journals.with_issn_lists(core, summary)


def cancellation_impact(cited_issns: DataFrame, targets: DataFrame) -> DataFrame:
    """Compute the citations each unit would lose if the journals on each target list were cancelled."""
    usage = materialize(cited_issns)
    units_by_issn = usage.groupBy("issn_l").agg(
        F.collect_list(F.struct(*UNIT_KEY, "count")).alias("units")
    )
    target_issns = targets.select("file_name", "issn_l")
    impact = (
        lookup_join(
            target_issns.distinct(),
            units_by_issn,
            "issn_l",
            hot=hot_keys(target_issns, "issn_l"),
        )
        .select("file_name", F.inline("units"))
        .groupBy("file_name", *UNIT_KEY)
        .agg(
            F.count("*").alias("journals_used"), F.sum("count").alias("citations_lost")
        )
    )
    # Safe to broadcast: one row per unit, so no larger than the org chart.
    totals = F.broadcast(
        usage.groupBy(*UNIT_KEY).agg(F.sum("count").alias("citations"))
    )
    return impact.join(totals, UNIT_KEY).select(
        *impact.columns, F.expr("citations_lost / citations").alias("share_lost")
    )


def _age_histogram(citations: DataFrame, group_col: str) -> DataFrame:
    """Count citations by group and cited work `age` (null if undated), with cumulative and total dated counts.

    Ages are whole years, so each group has few rows regardless of its citation count.
    """
    year_diff = nullify_zero_year("citing_year") - nullify_zero_year("cited_year")
    age = F.when(year_diff < 0, 0).otherwise(year_diff).alias("age")
    histogram = citations.groupBy(group_col, age).agg(
        F.sum("citations_total").alias("citations")
    )
    dated_count = F.sum(F.when(F.col("age").isNotNull(), F.col("citations")))
    group_window = Window.partitionBy(group_col)
    return histogram.withColumns(
        {
            "up_to_age": dated_count.over(group_window.orderBy("age")),
            "dated": dated_count.over(group_window),
        }
    )


def _age_percentile(percent: int) -> Column:
    return F.min(
        F.when(100 * F.col("up_to_age") >= percent * F.col("dated"), F.col("age"))
    )


def backfile_use(citations: DataFrame) -> DataFrame:
    """Summarize the age of cited volumes per journal. `citations` must hold counts by both citing and cited year."""
    age = F.col("age")
    band_counts = [
        total(
            "citations",
            age >= min_age if max_age is None else age.between(min_age, max_age),
        ).alias(name)
        for name, (min_age, max_age) in AGE_BANDS.items()
    ]
    return (
        _age_histogram(citations.filter(has_text("issn_l")), "issn_l")
        .groupBy("issn_l")
        .agg(
            F.sum("citations").alias("citations_total"),
            *band_counts,
            total("citations", age.isNull()).alias("undated"),
            _age_percentile(50).alias("median_age"),
        )
    )


def citation_ages(citations: DataFrame, group_col: str) -> DataFrame:
    """Compute the median and 90th-percentile citation age per group. A histogram is exact and as cheap as a sketch."""
    return (
        _age_histogram(citations, group_col)
        .dropna(subset="age")
        .groupBy(group_col)
        .agg(
            F.sum("citations").alias("n_citations"),
            _age_percentile(50).alias("p50_age"),
            _age_percentile(90).alias("p90_age"),
        )
    )


def cited_breadth(edges: DataFrame, precision_bits: int = 14) -> DataFrame:
    """Estimate distinct cited and citing works per journal, to distinguish broad use from one highly cited work.

    The HyperLogLog sketches start sparse, merge before the shuffle, and have about 0.8% relative error at 14 bits.
    """

    def approx_distinct(column: str) -> Column:
        return F.greatest(
            F.hll_sketch_estimate(F.hll_sketch_agg(F.xxhash64(column), precision_bits)),
            F.lit(1),
        )

    return (
        edges.filter(has_text("issn_l"))
        .groupBy("issn_l")
        .agg(
            F.count("*").alias("citations_total"),
            approx_distinct("cited_id").alias("distinct_cited"),
            approx_distinct("work_id").alias("distinct_citing"),
        )
    )


def forecast_demand(citations: DataFrame, year_range: YearRange) -> DataFrame:
    """Fit a least-squares citation trend per journal over `year_range` and forecast the following year.

    Years are evenly spaced, so the fit needs only two integer sums, and years without citations contribute zero.
    """
    n = len(year_range)
    centered_year = 2 * F.col("citing_year") - (year_range.first + year_range.last)
    citation_count = F.sum("citations_total")
    moment = F.sum(centered_year * F.col("citations_total"))
    forecast = ratio_half_even(
        (n - 1) * citation_count + 3 * moment, F.lit(n * (n - 1)), 4
    )
    return (
        citations.filter(has_text("issn_l") & year_range.hold_year("citing_year"))
        .groupBy("issn_l")
        .agg(
            citation_count.alias("citations_in_window"),
            ratio_half_even(6 * moment, F.lit(n * (n * n - 1)), 4).alias("slope"),
            F.greatest(forecast, F.lit(0.0)).alias(f"forecast_{year_range.last + 1}"),
        )
    )

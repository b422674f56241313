"""Data quality reports for maintaining the settings and manual corrections."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from citeshelf.functions.columns import named, struct_of
from citeshelf.functions.lists import or_empty
from citeshelf.functions.text import has_text, non_empty, strip
from citeshelf.operators import journals
from citeshelf.operators.joins import lookup_join
from citeshelf.operators.ranking import most_frequent, with_rank
from citeshelf.operators.versions import VERSION_KEY, latest
from citeshelf.sources.scratch import materialize

# The most common UTF-8 lead bytes as they appear when decoded as Mac OS Roman.
MOJIBAKE_MARKERS = ("√", "¬", "‚Ä")


def _is_garbled(title_col: str) -> Column:
    return F.col(title_col).rlike("|".join(MOJIBAKE_MARKERS))


def _title_problems(summary: DataFrame) -> DataFrame:
    reason = F.when(F.col("source_name").isNull(), "missing").when(
        _is_garbled("source_name"), "garbled"
    )
    flagged = summary.filter("NOT overridden").withColumns(
        {"reason": reason, "activity": journals.activity()}
    )
    return flagged.dropna(subset="reason").select(
        "issn_l", "source_name", "reason", "activity"
    )


def title_fix_worklist(summary: DataFrame) -> DataFrame:
    """Rank journals with a `missing` or `garbled` title and no override, by descending activity."""
    return with_rank(_title_problems(summary), [F.desc("activity"), "issn_l"])


def suggest_title_fixes(summary: DataFrame, observed_titles: DataFrame) -> DataFrame:
    """Suggest the most frequent valid `title` for each worklist journal that has been observed with one.

    `observed_titles` has an `issn_l` and a `title` for every record that names a journal.
    """
    title_counts = (
        observed_titles.select("issn_l", strip("title").alias("title"))
        .groupBy("issn_l", "title")
        .count()
    )
    valid_titles = title_counts.filter(has_text("title") & ~_is_garbled("title"))
    suggestions = valid_titles.groupBy("issn_l").agg(
        most_frequent("title", "count").alias("title"), F.max("count").alias("seen")
    )
    return _title_problems(summary).join(suggestions, "issn_l")


def ineffective_corrections(
    lookup: DataFrame, valid_keys: DataFrame, valid_values: DataFrame | None = None
) -> DataFrame:
    """Return the entries of a two-column lookup that have no effect, as `key`, `value`, `problem` and `n_rows`.

    `problem` is the first that applies: `blank` (an empty cell), `unknown_value` (not in `valid_values`, if given),
    `unknown_key` (not in `valid_keys`) or `outvoted` (a smaller value for the same key takes precedence).
    """
    cleaned_columns = [F.coalesce(strip(name), F.lit("")) for name in lookup.columns]
    entries = materialize(
        lookup.select(*cleaned_columns)
        .toDF("key", "value")
        .groupBy("key", "value")
        .count()
    )
    if valid_values is None:
        checked = entries.withColumn("known_value", F.lit(True))
    else:
        known_values = (
            valid_values.toDF("value").distinct().withColumn("known_value", F.lit(True))
        )
        checked = lookup_join(entries, known_values, "value", "left")
    effective_values = (
        checked.filter("known_value AND value != ''")
        .groupBy("key")
        .agg(F.min("value").alias("winner"))
    )
    problem = (
        F.when((F.col("key") == "") | (F.col("value") == ""), "blank")
        .when(F.col("known_value").isNull(), "unknown_value")
        .when(F.col("winner").isNull(), "unknown_key")
        .when(F.col("value") != F.col("winner"), "outvoted")
    )
    joined = lookup_join(
        checked,
        effective_values.join(valid_keys.toDF("key").distinct(), "key"),
        "key",
        "left",
    )
    report = joined.select(non_empty("key"), non_empty("value"), problem, "count")
    return report.toDF("key", "value", "problem", "n_rows").dropna(subset="problem")


def find_institution_ids(raw_works: DataFrame, name: str) -> DataFrame:
    """Find the institution ids on authorships whose affiliation text contains `name`.

    `name_share` is the fraction of an id's authorships that match. It is high for home institution ids and low for
    ids that only co-occur with the name through joint appointments.
    """
    if not name:
        raise ValueError("Give the name of the institution.")

    def extract_institutions(authorship: Column) -> Column:
        affiliations = authorship["raw_affiliation_strings"]
        institutions = or_empty(authorship["institutions"])
        matches_name = F.exists(
            affiliations, lambda text: F.lower(text).contains(F.lower(F.lit(name)))
        )

        def to_institution_struct(institution_id: Column) -> Column:
            rors = F.transform(
                institutions,
                lambda entry: F.when(
                    entry["id"] == institution_id, non_empty(entry["ror"])
                ),
            )
            return struct_of(
                institution_id=institution_id,
                ror=F.array_min(rors),
                matching=matches_name,
            )

        return F.transform(
            F.filter(F.array_distinct(institutions["id"]), has_text),
            to_institution_struct,
        )

    # Search and drop the affiliation text before the deduplication shuffle.
    latest_works = latest(
        raw_works.select(
            *VERSION_KEY,
            F.flatten(F.transform("authorships", extract_institutions)).alias("tags"),
        )
    )
    metrics = named(
        ror=F.min("ror"),
        n_authorships=F.count("*"),
        matching_authorships=F.count_if("matching"),
    )
    institution_stats = (
        latest_works.select(F.inline("tags")).groupBy("institution_id").agg(*metrics)
    )
    with_share = institution_stats.withColumn(
        "name_share", F.col("matching_authorships") / F.col("n_authorships")
    )
    return with_rank(
        with_share.filter("name_share > 0"),
        [F.desc("matching_authorships"), "institution_id"],
    )


def _split_phrases(texts_col: str) -> Column:
    """Split texts on commas and semicolons into distinct lowercase phrases with normalized whitespace."""
    phrases = F.flatten(
        F.transform(F.array_compact(texts_col), lambda text: F.split(text, "[,;]"))
    )
    normalized = F.transform(
        phrases,
        lambda phrase: F.btrim(
            F.regexp_replace(F.lower(phrase), r"[ \t\r\n]+", " "), F.lit(" .")
        ),
    )
    return F.array_remove(F.array_distinct(normalized), "")


def unmatched_phrases(classified: DataFrame, min_authors: int) -> DataFrame:
    """Return the phrases in unclassified authorships' `texts`, each with the most common school among its authors."""
    unmatched = F.when(
        F.col("status") == "unclassified", _split_phrases("texts")
    ).alias("phrases")
    authorships = materialize(
        classified.select(
            F.coalesce("author_id", F.lit("")).alias("author_id"), "schools", unmatched
        )
    )
    memberships = authorships.filter(has_text("author_id")).select(
        "author_id", F.explode("schools").alias("school")
    )
    author_schools = memberships.groupBy("author_id").agg(
        F.collect_set("school").alias("schools")
    )
    phrase_counts = materialize(
        authorships.withColumn("phrase", F.explode("phrases"))
        .groupBy("phrase", "author_id")
        .count()
    )

    # Authors get one row per school. Only the first counts towards a phrase's totals, to avoid double counting.
    exploded_schools = F.posexplode_outer("schools").alias("at", "school")
    phrase_schools = lookup_join(
        phrase_counts, author_schools, "author_id", "left"
    ).select("*", exploded_schools)
    is_first_row = F.coalesce("at", F.lit(0)) == 0
    totals = {
        "n_authorships": F.sum(F.when(is_first_row, F.col("count"))),
        "n_authors": F.count_if(is_first_row & has_text("author_id")),
        "n_placed": F.count_if(F.col("at") == 0),
    }
    per_school = phrase_schools.groupBy("phrase", "school").agg(
        *named(**totals, votes=F.count("school"))
    )
    per_phrase = per_school.groupBy("phrase").agg(
        *[F.sum(name).alias(name) for name in totals],
        most_frequent("school", "votes").alias("likely_school"),
        F.try_divide(F.max("votes"), F.sum("n_placed")).alias("school_share"),
    )
    return per_phrase.filter(F.col("n_authors") >= min_authors)

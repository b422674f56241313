"""Disambiguate people whom the catalog has merged under one author id.

Overlapping years in several departments may indicate a joint appointment or two people. The id is split if the
departments' works can be distinguished without their affiliations: by co-authors, journal, topic and
references. Works are compared with departments, never pairwise, so the cost is linear.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from citeshelf.functions.lists import sorted_union
from citeshelf.functions.text import has_text, non_empty
from citeshelf.operators.authors import multi_department_authors
from citeshelf.operators.citations import resolve_references
from citeshelf.operators.classifier import (
    hash_feature,
    concat_features,
    hash_features,
    predict,
)
from citeshelf.operators.joins import hot_keys, lookup_join
from citeshelf.sources.scratch import materialize

# How strongly a match on each feature type indicates the same person. A work has many references but one topic.
FEATURE_WEIGHTS = {
    "lead": 1.0,
    "team": 1.0,
    "topic": 1.0,
    "journal": 0.5,
    "reference": 0.2,
    "cited_journal": 0.1,
}
UNSEEN_SHARE = 0.01


def split_merged_authors(
    assignments: DataFrame, works: DataFrame, catalog: DataFrame
) -> DataFrame:
    """Assign a 1-based `person` index to each work of each author with interleaved departments.

    `n_people` is 1 if the id is not split. `department` is the assigned person's. `basis` records whether the work
    was assigned by its `affiliation`, by other `evidence` (with a `confidence` above 0.5), or by `default`
    to person 1.
    """
    examples = materialize(
        _build_candidate_examples(materialize(assignments), works, catalog)
    )
    predictions = predict(examples.dropna(subset="label"), examples, UNSEEN_SHARE)
    scored = materialize(
        examples.join(predictions, "id", "left").drop("id", "label", "features")
    )

    by_affiliation = F.get(F.array_intersect("people", "named"), 0)
    by_evidence = F.when(
        F.col("confidence") > 0.5, F.get(F.filter("people", _is_predicted), 0)
    )
    basis = F.when(by_affiliation.isNotNull(), "affiliation").when(
        by_evidence.isNotNull(), "evidence"
    )
    resolved = lookup_join(
        scored, _resolve_identities(scored), "author_id"
    ).withColumns(
        {
            "department": F.coalesce(by_affiliation, by_evidence, F.get("people", 0)),
            "basis": basis.otherwise("default"),
        }
    )
    return resolved.select(
        "author_id",
        "work_id",
        F.array_position("people", F.col("department")).cast("int").alias("person"),
        F.size("people").alias("n_people"),
        "department",
        "basis",
        F.when(F.col("basis") == "evidence", F.col("confidence")).alias("confidence"),
    )


def _label(department: Column) -> Column:
    """Build a department's class label. Labels and features include the author id, so each author has their own model."""
    return F.xxhash64("author_id", department)


def _is_predicted(department: Column) -> Column:
    return F.col("prediction") == _label(department)


def _work_authors(assignments: DataFrame) -> DataFrame:
    """Return one row per work and author, with their first `pos` and their listed departments in `named`."""
    own_departments = F.when(F.col("status") == "department", F.col("departments"))
    return (
        assignments.filter(has_text("author_id"))
        .repartition("work_id")
        .groupBy("work_id", "author_id")
        .agg(
            sorted_union(F.collect_set(own_departments)).alias("named"),
            F.min("pos").alias("pos"),
        )
    )


def _with_coauthor_features(work_authors: DataFrame) -> DataFrame:
    """Add co-author features: the first and last authors (`leads`) and all co-authors' departments (`team`).

    Unlike one row per co-author pair, this stays small for works with thousands of authors.
    """
    work_window = Window.partitionBy("work_id")
    leads = F.array(
        F.min_by("author_id", "pos").over(work_window),
        F.max_by("author_id", "pos").over(work_window),
    )
    has_colleague = F.count("*").over(Window.partitionBy("work_id", "named")) > 1
    enriched = work_authors.withColumns(
        {
            "leads": leads,
            "all_named": F.collect_set("named").over(work_window),
            "has_colleague": has_colleague,
        }
    )
    coauthor_departments = F.filter(
        "all_named",
        lambda departments: F.col("has_colleague") | (departments != F.col("named")),
    )
    return enriched.select(
        *work_authors.columns,
        F.array_remove("leads", F.col("author_id")).alias("leads"),
        F.flatten(coauthor_departments).alias("team"),
    )


def _build_candidate_examples(
    assignments: DataFrame, works: DataFrame, catalog: DataFrame
) -> DataFrame:
    """Build one classifier example per candidate author and work, labelled if `named` has exactly one department."""
    candidates = (
        multi_department_authors(assignments)
        .filter("pattern = 'interleaved'")
        .select("author_id")
    )
    hot_authors = hot_keys(assignments, "author_id")
    authorships = materialize(
        lookup_join(
            _with_coauthor_features(_work_authors(assignments)),
            candidates,
            "author_id",
            hot=hot_authors,
        )
    )

    work_metadata = works.select(
        F.col("id").alias("work_id"), "topic_field", "issn_l", "referenced_works"
    )
    work_metadata = materialize(
        work_metadata.join(authorships.select("work_id").distinct(), "work_id")
    )
    references = resolve_references(work_metadata, catalog, "work_id").filter(
        has_text("issn_l")
    )
    cited_journals = references.groupBy("work_id").agg(
        F.collect_set("issn_l").alias("cited_journals")
    )

    feature_columns = {
        "lead": "leads",
        "team": "team",
        "topic": F.array("topic_field"),
        "journal": F.array(non_empty("issn_l")),
        "reference": "referenced_works",
        "cited_journal": "cited_journals",
    }
    features = concat_features(
        *[
            hash_features(kind, feature_columns[kind], weight)
            for kind, weight in FEATURE_WEIGHTS.items()
        ]
    )
    enriched = authorships.join(work_metadata, "work_id").join(
        cited_journals, "work_id", "left"
    )
    return enriched.select(
        "author_id",
        "work_id",
        "named",
        F.monotonically_increasing_id().alias("id"),
        F.when(F.size("named") == 1, _label(F.get("named", 0))).alias("label"),
        F.transform(
            features,
            lambda entry: hash_feature(entry["weight"], "author_id", entry["feature"]),
        ).alias("features"),
    )


def _resolve_identities(scored: DataFrame) -> DataFrame:
    """Return a `people` array per author, with one department per distinct person, by descending work count.

    An additional department counts as a separate person if the classifier assigns most of its works to it rather
    than to the author's other departments, and if no authorship lists it together with another department.
    """
    exploded = scored.withColumn("name", F.explode("named"))
    department_stats = exploded.groupBy("author_id", "name").agg(
        F.count("*").alias("n_works"),
        F.count_if(_is_predicted(F.col("name"))).alias("recognised"),
        F.bool_or(F.size("named") > 1).alias("joint"),
    )
    rank = F.row_number().over(
        Window.partitionBy("author_id").orderBy(F.desc("n_works"), "name")
    )
    identities = department_stats.withColumn("place", rank).filter(
        "place = 1 OR (2 * recognised > n_works AND NOT joint)"
    )
    ranked_departments = F.sort_array(F.collect_list(F.struct("place", "name")))
    return identities.groupBy("author_id").agg(
        ranked_departments["name"].alias("people")
    )

from __future__ import annotations

import random
from collections import Counter
from itertools import pairwise

import pytest

from citeshelf.operators import graphs, joins
from citeshelf.plans import subscriptions
from citeshelf.plans.definitions import build_report_sql
from tests import brute_force
from tests.comparing import connect_duckdb, rows_of, run_reference_sql


def make_shuffled_names(prefix: str, count: int) -> list[str]:
    return random.Random(count).sample(
        [f"{prefix}{number}" for number in range(count)], count
    )


def test_connected_components_handles_long_chains_and_hubs(frame, salt_everything):
    rng = random.Random(0)
    edges = [
        *pairwise(make_shuffled_names("chain", 150)),
        *pairwise(sorted(make_shuffled_names("sorted", 70))),
        *[("spoke5", spoke) for spoke in make_shuffled_names("spoke", 300)],
        *[(f"r{rng.randrange(120)}", f"r{rng.randrange(120)}") for _ in range(70)],
        ("loop", "loop"),
    ]
    components_df = graphs.connected_components(
        frame("node string, other string", edges * 2)
    )
    assert rows_of(components_df) == sorted(
        brute_force.find_component_roots(edges).items()
    )


def make_cycle(prefix: str, length: int) -> dict[str, str]:
    names = make_shuffled_names(prefix, length)
    return dict(pairwise([*names, names[0]]))


@pytest.mark.parametrize(
    "links",
    [
        dict(pairwise(make_shuffled_names("chain", 40))),
        make_cycle("one", 1)
        | make_cycle("two", 2)
        | make_cycle("even", 16)
        | make_cycle("odd", 37),
        make_cycle("z", 3)
        | dict(pairwise([*sorted(make_shuffled_names("a", 30)), "z1"])),
    ],
    ids=["chain", "cycles", "smaller names leading into a cycle"],
)
def test_resolves_chains_to_terminal_nodes(frame, links):
    terminals_df = graphs.find_terminal_nodes(
        frame("node string, next string", list(links.items()))
    )
    assert rows_of(terminals_df) == sorted(
        (node, brute_force.resolve_chain(links, node)) for node in links
    )


@pytest.mark.parametrize("broadcast_limit", [0, 1000])
def test_page_rank_matches_direct_solution(
    frame, monkeypatch, salt_everything, broadcast_limit
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", broadcast_limit)
    rng = random.Random(1)
    nodes = make_shuffled_names("n", 30)
    weights = {
        (rng.choice(nodes[:15]), rng.choice(nodes[3:28])): rng.randint(1, 9)
        for _ in range(150)
    }
    edges_df = frame(
        "node string, target string, weight bigint",
        [(*pair, weight) for pair, weight in weights.items()],
    )
    scores_df = graphs.page_rank(
        frame("node string", [(node,) for node in nodes]), edges_df
    )
    assert dict(scores_df.collect()) == pytest.approx(
        brute_force.solve_page_rank(nodes, weights), rel=1e-7
    )


def test_journal_influence_matches_direct_solution(spark, any_folder):
    edges = connect_duckdb(any_folder).sql(
        f"""SELECT citing, issn_l FROM (SELECT issn_l AS citing, unnest(referenced_works) AS id FROM works)
            JOIN ({build_report_sql("latest_catalog")}) USING (id) WHERE citing <> '' AND issn_l NOT IN ('', citing)"""
    )
    nodes = [
        row["issn_l"]
        for row in run_reference_sql(any_folder, "aggregate_journal_counts")
    ]
    result = subscriptions.journal_influence(spark, any_folder).collect()
    expected = brute_force.solve_page_rank(nodes, Counter(edges.fetchall()))
    assert {row.issn_l: row.score for row in result} == pytest.approx(
        expected, rel=1e-7
    )
    assert Counter({row.issn_l: row.citations_in for row in result}) == Counter(
        cited for _, cited in edges.fetchall()
    )


def test_page_rank_does_not_broadcast_scores_between_iterations(
    frame, monkeypatch, capsys
):
    original_materialize = graphs.materialize

    def explain_and_materialize(df):
        if "mass" in df.columns:
            df.explain()
        return original_materialize(df)

    monkeypatch.setattr(graphs, "materialize", explain_and_materialize)
    edges_df = frame(
        "node string, target string, weight bigint", [("a", "b", 1), ("b", "a", 1)]
    )
    scores_df = graphs.page_rank(frame("node string", [("a",), ("b",)]), edges_df)
    assert dict(scores_df.collect()) == pytest.approx({"a": 0.5, "b": 0.5})
    plans = capsys.readouterr().out
    assert "Join" in plans and "Broadcast" not in plans

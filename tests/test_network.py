"""Validate network queries against pure-Python implementations and their defining equations."""

from collections import Counter, defaultdict
from datetime import datetime
from pathlib import Path

import pytest
from spanpanel.operators.graphs import (
    connected_components,
    earliest_arrivals,
    solve_linear,
)
from spanpanel.queries import network
from spanpanel.queries.definitions import render_definition
from spanpanel.sources.checkpoints import get_shared_folder
from tests.support.compare import run_sql, collect_sorted_tuples


def load_visits(folder):
    return run_sql(folder, render_definition("stay_visits")).to_pylist()


def moves_in(folder):
    return [visit for visit in load_visits(folder) if visit["origin"]]


def count_flows(folder):
    return Counter((move["origin"], move["facility"]) for move in moves_in(folder))


def components(groups):
    """Merge overlapping ``groups`` and map each node to its component's (minimum node, size)."""
    component_by_node = {}
    for group in groups:
        component = set(group).union(
            *(component_by_node.get(node, ()) for node in group)
        )
        component_by_node |= dict.fromkeys(component, component)
    return {
        node: (min(component), len(component))
        for node, component in component_by_node.items()
    }


@pytest.fixture(params=["sample", "messy"])
def folder(request):
    return request.getfixturevalue(request.param)


def test_transfer_rank_satisfies_pagerank_equation(spark, folder):
    flows = count_flows(folder)
    rows = collect_sorted_tuples(network.facility_transfer_rank(spark, folder))
    scores = {code: score for code, _, _, score in rows}
    outflow = Counter()
    inflow = Counter()
    incoming_rank = Counter()
    for (origin, destination), moves in flows.items():
        outflow[origin] += moves
        inflow[destination] += moves
    for (origin, destination), moves in flows.items():
        incoming_rank[destination] += scores[origin] * moves / outflow[origin]
    dangling_rank = sum(score for code, score in scores.items() if not outflow[code])
    base_rank = (0.15 + 0.85 * dangling_rank) / len(rows)
    assert rows == [
        (
            code,
            inflow[code],
            outflow[code],
            pytest.approx(base_rank + 0.85 * incoming_rank[code], 1e-9),
        )
        for code in sorted(outflow | inflow)
    ]


def test_expected_onward_moves_satisfy_markov_recurrence(spark, folder):
    visits = Counter(visit["facility"] for visit in load_visits(folder))
    rows = collect_sorted_tuples(network.expected_onward_moves(spark, folder))
    expected_moves = {code: moves for code, _, _, moves in rows}
    outflow, onward_moves = Counter(), Counter()
    for (origin, destination), moves in count_flows(folder).items():
        outflow[origin] += moves
        onward_moves[origin] += (
            moves / visits[origin] * (1 + expected_moves[destination])
        )
    assert rows == [
        (code, count, outflow[code], pytest.approx(onward_moves[code], 1e-9))
        for code, count in sorted(visits.items())
    ]


def solve(spark, constants, edges):
    return solve_linear(
        spark.createDataFrame(constants, "node string, constant double"),
        spark.createDataFrame(edges, "node string, source string, weight double"),
    )


def test_solve_linear_handles_near_singular_cycle(spark):
    solution_df = solve(
        spark, [("a", 1.0), ("b", 0.0)], [("a", "b", 0.999), ("b", "a", 1.0)]
    )
    assert collect_sorted_tuples(solution_df) == [
        ("a", pytest.approx(1000, 1e-7)),
        ("b", pytest.approx(1000, 1e-7)),
    ]


def test_earlier_arrival_via_longer_path_updates_downstream_hops(spark):
    edges = [("a", "c", 5), ("a", "b", 1), ("b", "c", 2), ("c", "d", 9), ("d", "e", 9)]
    arrivals_df = earliest_arrivals(
        spark.createDataFrame(edges, "source string, node string, time long"),
        spark.createDataFrame([("a", 0)], "node string, time long"),
    )
    expected = [("a", 0, None, 0), ("b", 1, "a", 1), ("c", 2, "b", 2), ("d", 9, "c", 3)]
    assert collect_sorted_tuples(arrivals_df) == expected


def test_feeder_systems_match_reference(spark, folder):
    flows, top_destinations = count_flows(folder), {}
    for origin, destination in sorted(flows, key=lambda edge: (-flows[edge], edge)):
        top_destinations.setdefault(origin, destination)
    systems = components(
        [*top_destinations.items(), *([destination] for _, destination in flows)]
    )
    expected = [
        (code, top_destinations.get(code), *systems[code]) for code in sorted(systems)
    ]
    assert collect_sorted_tuples(network.feeder_systems(spark, folder)) == expected


def test_travel_cohorts_match_reference(spark, messy):
    transports = defaultdict(set)
    for move in moves_in(messy):
        hour = move["book_in"].replace(minute=0)
        transports[move["origin"], move["facility"], hour].add(move["person"])
    cohorts = components(transports.values())
    expected = [(person, *cohorts[person]) for person in sorted(cohorts)]
    assert collect_sorted_tuples(network.travel_cohorts(spark, messy)) == expected


def test_connected_components_on_large_path_and_star_graphs(spark, setting):
    setting("spark.sql.autoBroadcastJoinThreshold", -1)
    checkpoint_dir = Path(get_shared_folder(spark).removeprefix("file:"))
    existing_paths = set(checkpoint_dir.iterdir())
    path_df = spark.range(1000, 3000).selectExpr(
        "concat('p', id)", "concat('p', id + 1)"
    )
    star_df = spark.range(1000).selectExpr("concat('s', id)", "'s999'")
    components_df = (
        connected_components(path_df.union(star_df))
        .groupBy("component", "size")
        .count()
    )
    assert collect_sorted_tuples(components_df) == [
        ("p1000", 2001, 2001),
        ("s0", 1000, 1000),
    ]
    assert len(set(checkpoint_dir.iterdir()) - existing_paths) == 1


def test_earliest_transfer_reach_matches_reference(spark, folder):
    busiest_facility_sql = f"""
        SELECT detention_facility_code FROM ({render_definition("prepared_stints")}) GROUP BY ALL
        ORDER BY count(DISTINCT stay_id || detention_id) DESC, 1 LIMIT 1"""
    reached = {
        run_sql(folder, busiest_facility_sql)[0][0].as_py(): (
            datetime(2024, 1, 1),
            None,
            0,
        )
    }
    for move in sorted(
        moves_in(folder), key=lambda move: (move["book_in"], move["origin"])
    ):
        reached_at, _, hops = reached.get(move["origin"], (datetime.max, None, 0))
        if reached_at < move["book_in"]:
            reached.setdefault(
                move["facility"], (move["book_in"], move["origin"], hops + 1)
            )
    expected = [(code, *reached[code]) for code in sorted(reached)]
    assert (
        collect_sorted_tuples(network.earliest_transfer_reach(spark, folder))
        == expected
    )

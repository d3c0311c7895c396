"""Tests that compare the graph algorithms with single-process reference implementations."""

import random
from collections import Counter
from itertools import filterfalse

import numpy as np
import pytest

from airtraffic.operators import airfields
from airtraffic.operators.graph import connected_components
from airtraffic.queries import airfields as queries
from tests.compare import assert_same_rows, records, run_sql, to_sorted_tuples
from tests.rows import timestamp_at, create_df

TRIP_SCHEMA = {
    "icao24": "string",
    "origin_box_id": "bigint",
    "destination_box_id": "bigint",
    "departed_at": "timestamp",
    "arrived_at": "timestamp",
}


def make_trip(
    origin: int, destination: int, departure_offset: int = 0, arrival_offset: int = 60
) -> dict:
    return dict(
        zip(
            TRIP_SCHEMA,
            (
                "a1",
                origin,
                destination,
                timestamp_at(departure_offset),
                timestamp_at(arrival_offset),
            ),
        )
    )


def ranks(trips: list[dict]) -> list[tuple]:
    nodes = sorted({trip[key] for trip in trips for key in airfields.ROUTE_KEYS})
    flight_counts = np.zeros((len(nodes), len(nodes)))
    for trip in trips:
        flight_counts[
            nodes.index(trip["origin_box_id"]), nodes.index(trip["destination_box_id"])
        ] += 1
    transition_matrix = np.array(
        [
            row / row.sum() if row.any() else np.full(len(nodes), 1 / len(nodes))
            for row in flight_counts
        ]
    )
    pagerank = np.full(len(nodes), 1 / len(nodes))
    for _ in range(20):
        pagerank = 0.15 / len(nodes) + 0.85 * pagerank @ transition_matrix
    departures, arrivals = (
        flight_counts.sum(axis).astype(int).tolist() for axis in (1, 0)
    )
    return list(zip(nodes, departures, arrivals, pagerank.tolist()))


def connections(trips: list[dict]) -> list[tuple]:
    """Find the earliest arrival and fewest legs from the busiest origin, using breadth-first search over trips."""
    departure_counts = Counter(trip["origin_box_id"] for trip in trips)
    source = min(
        departure_counts, key=lambda airfield: (-departure_counts[airfield], airfield)
    )
    frontier = [trip for trip in trips if trip["origin_box_id"] == source]
    unvisited = [trip for trip in trips if trip["origin_box_id"] != source]
    arrivals_by_airfield, leg_count = {}, 1

    def is_reachable(trip: dict) -> bool:
        origin_arrivals = arrivals_by_airfield.get(trip["origin_box_id"], [])
        return any(
            (trip["departed_at"] - arrived_at).total_seconds() >= 1800
            for arrived_at, _ in origin_arrivals
        )

    while frontier:
        for trip in frontier:
            arrivals_by_airfield.setdefault(trip["destination_box_id"], []).append(
                (trip["arrived_at"], leg_count)
            )
        frontier = list(filter(is_reachable, unvisited))
        unvisited = list(filterfalse(is_reachable, unvisited))
        leg_count += 1
    return [
        (airfield, source, *map(min, zip(*arrivals)))
        for airfield, arrivals in arrivals_by_airfield.items()
        if airfield != source
    ]


@pytest.mark.usefixtures("no_broadcasts")
def test_connected_components_of_long_chain_star_and_cycle(spark):
    node_ids = list(range(1000))
    random.Random(3).shuffle(node_ids)
    chain, star = node_ids[:300], node_ids[300:]
    edges = [
        *zip(chain, chain[1:]),
        *((leaf, star[0]) for leaf in star),
        (1000, 1001),
        (1001, 1000),
        (1002, 1002),
    ]
    edges_df = create_df(
        spark, {"a": "int", "b": "int"}, [{"a": a, "b": b} for a, b in edges]
    )
    nodes_by_component = {}
    for node, component in to_sorted_tuples(connected_components(edges_df)):
        nodes_by_component.setdefault(component, set()).add(node)
    assert sorted(nodes_by_component.values(), key=len) == [
        {1000, 1001},
        set(chain),
        set(star),
    ]


def test_plan_size_estimate_stays_bounded_across_iterations_on_long_chain(spark):
    components_df = connected_components(
        spark.range(500).selectExpr("id", "id + 1 AS next")
    )
    assert (
        components_df._jdf.queryExecution()
        .optimizedPlan()
        .stats()
        .sizeInBytes()
        .bit_length()
        < 2000
    )
    assert list(
        Counter(component for _, component in to_sorted_tuples(components_df)).values()
    ) == [501]


@pytest.mark.parametrize(
    "routes",
    [
        [(1, 2), (2, 3), (3, 1), (1, 3), (1, 3)],
        [(1, 2), (1, 3), (1, 3), (4, 1), (4, 5)],
    ],
    ids=["cycle", "dead ends"],
)
def test_pagerank_matches_reference_on_small_graph(spark, routes):
    trips = [make_trip(*route) for route in routes]
    assert_same_rows(
        airfields.rank_airfields(create_df(spark, TRIP_SCHEMA, trips)), ranks(trips)
    )


def test_earliest_arrival_and_fewest_legs_are_computed_independently(spark):
    trips = [
        make_trip(1, 2, 0, 100),
        make_trip(1, 3, 0, 90_000),
        make_trip(1, 3, 0, 95_000),
        make_trip(2, 3, 1900, 2000),
        make_trip(2, 9, 1899, 2000),
        make_trip(2, 1, 5000, 6000),
        make_trip(3, 4, 3800, 4000),
    ]
    expected = [
        (2, 1, timestamp_at(100), 1),
        (3, 1, timestamp_at(2000), 1),
        (4, 1, timestamp_at(4000), 3),
    ]
    assert sorted(connections(trips)) == expected
    assert_same_rows(
        airfields.find_earliest_connections(create_df(spark, TRIP_SCHEMA, trips)),
        expected,
    )


@pytest.mark.parametrize("folder", ["sample_dir", "awkward_dir"])
@pytest.mark.parametrize(
    ("query", "plain"),
    [(queries.airfield_rank, ranks), (queries.earliest_connections, connections)],
)
def test_graph_queries_match_reference_on_observed_trips(
    spark, request, query, plain, folder
):
    data_dir = request.getfixturevalue(folder)
    assert_same_rows(
        query(spark, data_dir),
        plain(records(run_sql(data_dir, queries.OBSERVED_TRIPS_SQL))),
    )

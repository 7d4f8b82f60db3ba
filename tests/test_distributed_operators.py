"""Tests that compare operators with custom partitioning against brute-force implementations."""

import random
from collections import defaultdict

import numpy as np
import pytest

from gaugehouse.operators.components import connected_components
from gaugehouse.operators.ids import add_sequential_ids
from gaugehouse.operators.incremental import (
    build_load_decisions,
    compute_prior_watermarks,
)
from gaugehouse.operators.neighbours import nearest_neighbours
from gaugehouse.operators.quantiles import compute_histogram_percentiles
from gaugehouse.operators.staging import count_values
from tests.support import (
    assert_rows_equal,
    jan_timestamp,
    create_df,
    jan_date,
    make_reading,
    readings,
)


@pytest.mark.parametrize("splits", [1, 13])
def test_ids_are_consecutive_and_ordered_regardless_of_partitioning(spark, splits):
    rng = random.Random(5)
    codes = [
        rng.choice(["same", None, "𠮷", "ｚ", str(rng.random())]) for _ in range(2000)
    ]
    codes_df = create_df(spark, [(code,) for code in codes], "code string").repartition(
        splits
    )
    sorted_codes = sorted(codes, key=lambda code: (code is None, code or ""))
    assert_rows_equal(
        add_sequential_ids(codes_df, ["code"], 1000),
        "id code",
        enumerate(sorted_codes, start=1001),
    )


def test_percentiles_are_exact(spark):
    rng = random.Random(6)
    groups = {
        size: [rng.randrange(-20, 20) / 10 for _ in range(size)]
        for size in (1, 2, 21, 500)
    }
    rows = [(size, value) for size in groups for value in [*groups[size], None]]
    requested_percentiles = {f"p{percent}": percent for percent in (0, 5, 50, 95, 100)}
    grouped = create_df(spark, [*rows, (0, None)], "g int, value double").groupBy(
        "g", "value"
    )
    actual = compute_histogram_percentiles(
        grouped.count(), ["g"], requested_percentiles
    ).collect()
    assert len(actual) == len(groups)
    for group, size, *percentiles in actual:
        assert size == group
        assert percentiles == pytest.approx(
            np.percentile(groups[group], list(requested_percentiles.values()))
        )


def test_histogram_normalizes_numbers_and_groups_invalid_values_as_null(spark):
    raw_values = ["1.5", " +01.50", *(f"note {i}" for i in range(50))]
    readings_df = readings(
        spark, *(make_reading(temperature_c=value) for value in raw_values)
    )
    histogram_df = count_values(readings_df, ["province_code"], ["temperature_c"])
    assert_rows_equal(histogram_df, "value count", [(1.5, 2), (None, 50)])


def test_connected_components_of_chain_star_and_cycle_graphs(spark):
    chain_edges = [(node, node + 1) for node in range(300)]
    star_edges = [(1000, node) for node in range(1001, 1500)]
    cycle_edges = [(2000, 2001), (2001, 2002), (2002, 2000), (2001, 2000)]
    edges_df = create_df(
        spark,
        [*chain_edges, *star_edges, *cycle_edges, (3000, 3000), (None, 1)],
        "a int, b int",
    )
    nodes_by_component = defaultdict(list)
    for node, component in sorted(connected_components(edges_df).collect()):
        nodes_by_component[component].append(node)
    expected = [range(301), range(1000, 1500), range(2000, 2003)]
    assert sorted(nodes_by_component.values()) == [list(nodes) for nodes in expected]


@pytest.mark.parametrize("count", [1, 3, 150, 900])
def test_nearest_neighbours_are_exact_within_single_cell(spark, count):
    rng = np.random.default_rng(7)
    vectors = np.round(rng.normal(size=(count, 5)) + 3 * rng.normal(size=(count, 1)), 1)
    vectors[: count // 3] = vectors[0]
    vectors[-1] += 500
    points_df = create_df(
        spark, list(enumerate(vectors.tolist())), "n int, v array<double>"
    )

    neighbours_by_point = defaultdict(list)
    for row in sorted(nearest_neighbours(points_df, ["n"], "v", 3).collect()):
        neighbours_by_point[row.n].append((row.other.n, row.distance))

    for point_id in range(count):
        distances = np.linalg.norm(vectors - vectors[point_id], axis=1)
        neighbour_ids = [
            neighbour_id for neighbour_id, _ in neighbours_by_point[point_id]
        ]
        assert len(set(neighbour_ids) - {point_id}) == min(3, count - 1)
        actual_distances = [distance for _, distance in neighbours_by_point[point_id]]
        assert actual_distances == pytest.approx(distances[neighbour_ids])
        assert actual_distances == pytest.approx(np.sort(distances)[1:4])


def test_tree_search_finds_approximate_neighbours_for_uncorrelated_vectors(spark):
    vectors = np.random.default_rng(7).normal(size=(8000, 10))
    points_df = create_df(
        spark, list(enumerate(vectors.tolist())), "n int, v array<double>"
    )
    neighbours = sorted(
        nearest_neighbours(points_df, ["n"], "v", 3, cell_size=256).collect()
    )
    assert len(neighbours) == 3 * len(vectors)
    within_tolerance = []
    for row in neighbours[:1500]:
        distances = np.linalg.norm(vectors - vectors[row.n], axis=1)
        assert row.distance == pytest.approx(distances[row.other.n])
        within_tolerance.append(row.distance <= 1.05 * np.sort(distances)[row.place])
    assert np.mean(within_tolerance) >= 0.9


def test_prior_watermarks_advance_within_and_across_days(spark):
    rng = random.Random(8)
    loads = [
        (
            jan_timestamp(rng.randrange(9), rng.randrange(4)),
            rng.choice([None, jan_date(rng.randrange(300))]),
        )
        for _ in range(60)
    ]
    expected = {
        (
            loaded_at,
            max(
                (
                    day
                    for other_loaded_at, day in loads
                    if day and other_loaded_at < loaded_at
                ),
                default=None,
            ),
        )
        for loaded_at, _ in loads
    }
    watermarks_df = compute_prior_watermarks(
        create_df(spark, loads, "loaded_at timestamp_ntz, input_date date")
    )
    assert_rows_equal(watermarks_df, "loaded_at high_mark", list(expected))


def test_load_decisions_use_only_loads_strictly_before_run_start(spark):
    requests = [
        (1, "weather", "scheduled", jan_timestamp(2), jan_timestamp(2)),
        (2, "weather", "backfill", jan_timestamp(2), jan_timestamp(2, minute=1)),
        (3, "weather", "manual", jan_timestamp(3), None),
        (4, "city", "scheduled", jan_timestamp(2), jan_timestamp(9)),
    ]
    assert_rows_equal(
        build_load_decisions(
            create_df(spark, requests, "run_requests"), readings(spark, make_reading(1))
        ),
        "run_id latest_loaded decision",
        [
            (1, None, "load"),
            (2, jan_date(1), "skip"),
            (3, jan_date(1), "load"),
            (4, None, "load"),
        ],
    )

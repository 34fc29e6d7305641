"""Test that nearest-neighbour search with known distance bounds is efficient and exact."""

import tracemalloc

import numpy as np
import pytest

from taxaforge.operators.neighbours import find_nearest_points


@pytest.mark.parametrize(
    ("scale", "shift"), [(1, 0), (0.1, 1e6), (1e-25, 0), (1e25, 0)]
)
def test_distance_bound_is_inclusive_and_ties_break_by_lowest_index(scale, shift):
    rng = np.random.default_rng(5)
    vectors = (
        rng.poisson(1, (1300, 9)) + 5000 * rng.integers(0, 2, (1300, 1))
    ) * float(scale)
    queries = vectors[:600] + shift
    points = vectors[600:] + shift
    squared_distances = ((queries[:, None] - points) ** 2).sum(axis=2)
    _, neighbour_indices, _ = find_nearest_points(
        queries, points, 5, np.sort(squared_distances)[:, 4]
    )
    assert np.array_equal(
        neighbour_indices, np.argsort(squared_distances, stable=True)[:, :5].ravel()
    )


def test_bounded_search_has_low_peak_memory():
    queries, points = np.random.default_rng(5).random((2, 3000, 8))
    tracemalloc.start()
    find_nearest_points(queries, points, 5, np.full(len(queries), 0.05))
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert peak_bytes < 5e6

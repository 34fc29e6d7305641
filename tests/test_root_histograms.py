"""Tests for the root node histograms computed at the start of a boosting stage."""

import tracemalloc

import numpy as np

from taxaforge.learning import boosting
from taxaforge.learning.scans import train_locally
from taxaforge.learning.trees import Forest, find_thresholds


def test_root_histograms_share_bin_indices_across_classes():
    values = np.random.default_rng(0).random((1000, 50))
    targets = np.arange(1000) % 10
    cache = boosting._init_cache(
        train_locally(find_thresholds(16), values, targets), 10, values, None
    )
    forest = Forest(50, 3, np.arange(10))
    tracemalloc.start()
    (root_histograms,) = boosting._compute_histograms(
        forest.routes, forest.roots, 10, values, targets, cache
    )
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    child_nodes = forest.split(
        forest.roots, np.zeros(10, int), np.ones(10), np.zeros(10)
    )
    (child_histograms,) = boosting._compute_histograms(
        forest.routes, child_nodes, 10, values, targets, cache
    )
    assert (
        np.array_equal(root_histograms, child_histograms)
        and peak_bytes < 10 * values.nbytes
    )

"""Bin packing over a histogram of item lengths, using the configuration linear program (LP).

A configuration is a multiset of lengths that fits in one bin. The LP minimises the number of bins
while covering the count of every length (Gilmore and Gomory, 1961). Its size depends only on the
bin capacity, not on the number of items.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np

Configuration = tuple[int, ...]

PRICING_PASSES = 12
UPDATES_PER_PASS = 60
# Stop pricing early once the bin count is within this relative gap of the total item volume.
TOLERANCE = 1e-4
# Initial usage (in bins) of a new configuration, and the usage below which one is dropped.
_ENTRY_USAGE_THRESHOLD = 0.05
_EXIT_USAGE_THRESHOLD = 0.002


def plan_bins(counts: np.ndarray) -> Counter[Configuration]:
    """Return bin counts per configuration that pack exactly ``counts[n]`` items of length ``n``.

    The bin capacity is ``len(counts) - 1``. The fractional solution is rounded down and the LP is
    re-solved on the remaining items, as long as each round at least halves their number. Leftover
    items that do not fill a whole configuration are packed with best-fit decreasing.
    """
    plan: Counter[Configuration] = Counter()
    remaining = counts.astype(np.int64)
    while n_before := remaining.sum():
        for configuration, usage in sorted(
            solve_lp_relaxation(remaining).items(), key=lambda entry: -entry[1]
        ):
            lengths, copies = np.unique(configuration, return_counts=True)
            if n_bins := min(
                int(usage + _ENTRY_USAGE_THRESHOLD),
                int((remaining[lengths] // copies).min()),
            ):
                plan[configuration] += n_bins
                remaining[lengths] -= n_bins * copies
        if remaining.sum() > n_before / 2:
            break
    return best_fit_decreasing(remaining, plan)


def solve_lp_relaxation(counts: np.ndarray) -> dict[Configuration, float]:
    """Approximate the LP relaxation by multiplicative weights, starting from a best-fit packing.

    Each length has a dual price, which is scaled according to its ratio of demand to coverage. Each
    configuration's usage is multiplied by its value at those prices, so it grows while that value
    exceeds the cost of one bin. Between rounds of updates, a column generation step solves a
    knapsack problem to add the highest-value configurations.
    """
    capacity = len(counts) - 1
    solution = {
        configuration: float(n)
        for configuration, n in best_fit_decreasing(counts, Counter()).items()
    }
    prices = np.arange(capacity + 1) / capacity
    volume = counts @ prices
    for _ in range(PRICING_PASSES):
        solution = (
            dict.fromkeys(
                _find_profitable_configurations(counts, prices), _ENTRY_USAGE_THRESHOLD
            )
            | solution
        )
        lengths = np.concatenate(list(solution))
        config_ids = np.repeat(
            np.arange(len(solution)), [len(configuration) for configuration in solution]
        )
        usage = np.array(list(solution.values()))
        for _ in range(UPDATES_PER_PASS):
            coverage = np.bincount(lengths, usage[config_ids], capacity + 1)
            demand_ratio = (counts + _EXIT_USAGE_THRESHOLD) / (
                coverage + _EXIT_USAGE_THRESHOLD
            )
            usage *= np.bincount(config_ids, (prices * demand_ratio)[lengths])
            prices = np.minimum(prices * demand_ratio**0.25, 1)
        solution = {
            configuration: n
            for configuration, n in zip(solution, usage)
            if n > _EXIT_USAGE_THRESHOLD
        }
        if usage.sum() <= volume * (1 + TOLERANCE) + 1:
            break
    return solution


def best_fit_decreasing(
    counts: np.ndarray, open_bins: Counter[Configuration]
) -> Counter[Configuration]:
    """Pack items longest first into the tightest-fitting bin, starting from ``open_bins``."""
    capacity = len(counts) - 1
    bins_by_slack: dict[int, list[tuple[Configuration, int]]] = defaultdict(list)
    n_groups_by_slack = np.zeros(capacity + 1, int)

    def add_bins(configuration: Configuration, n_bins: int) -> None:
        if n_bins:
            bins_by_slack[slack := capacity - sum(configuration)].append(
                (configuration, n_bins)
            )
            n_groups_by_slack[slack] += 1

    for entry in [((), int(counts.sum())), *open_bins.items()]:
        add_bins(*entry)
    for length in np.flatnonzero(counts)[::-1].tolist():
        n_remaining = int(counts[length])
        while n_remaining:
            slack = length + int(np.argmax(n_groups_by_slack[length:] > 0))
            configuration, n_bins = bins_by_slack[slack].pop()
            n_groups_by_slack[slack] -= 1
            copies = min(slack // length, n_remaining)
            n_filled = min(n_bins, n_remaining // copies)
            add_bins(configuration, n_bins - n_filled)
            add_bins(_to_configuration(configuration + (length,) * copies), n_filled)
            n_remaining -= n_filled * copies
    plan: Counter[Configuration] = Counter()
    for slack in range(capacity):
        for configuration, n_bins in bins_by_slack[slack]:
            plan[configuration] += n_bins
    return plan


def _find_profitable_configurations(
    counts: np.ndarray, prices: np.ndarray
) -> Iterator[Configuration]:
    """For each length, yield the highest-value configurations in which it is the longest item.

    Only configurations whose value covers the cost of one bin are yielded. Lengths are processed in
    ascending order, so a single bounded knapsack pass handles all of them. Copies of a length are
    grouped into bundles of 1, 2, 4 and so on (binary splitting).
    """
    capacity = len(counts) - 1
    best_value = np.zeros(capacity + 1)
    # For each bundle processed and each capacity, the last bundle in the best packing so far.
    backpointers = [np.full(capacity + 1, -1, np.int32)]
    bundles: list[Configuration] = []
    for length in np.flatnonzero(counts).tolist():
        n_remaining = min(int(counts[length]), capacity // length)
        copies = 1
        while n_remaining:
            copies = min(copies, n_remaining)
            size = copies * length
            price = copies * prices[length]
            if best_value[capacity - size] + price > 1 - 1e-9:
                packing = (length,) * copies
                slack = capacity - size
                bundle_idx = len(bundles)
                while (bundle_idx := backpointers[bundle_idx][slack]) >= 0:
                    packing = packing + bundles[bundle_idx]
                    slack = slack - sum(bundles[bundle_idx])
                yield packing
            with_bundle = np.concatenate(
                [best_value[:size], best_value[:-size] + price]
            )
            backpointers.append(
                np.where(
                    with_bundle > best_value, np.int32(len(bundles)), backpointers[-1]
                )
            )
            best_value = np.maximum(best_value, with_bundle)
            bundles.append((length,) * copies)
            n_remaining = n_remaining - copies
            copies = 2 * copies


def _to_configuration(lengths: Configuration) -> Configuration:
    return tuple(sorted(lengths, reverse=True))

"""Bin packing on a histogram of item lengths, using the configuration linear program (LP).

A configuration is a multiset of lengths that fit in one bin. The LP (Gilmore and Gomory, 1961)
chooses how often to use each configuration to meet the demand for every length with the fewest
bins. It is solved by multiplicative weights: each length has a dual price that rises while the
length is under-covered and falls while it is over-covered, and a configuration's usage grows
exponentially with the total price of its items. Column generation solves knapsack problems to find
the most valuable configurations at the current prices.

Time and memory depend on the bin capacity, not on the number of items.
"""

from bisect import bisect_left, insort
from collections import Counter
from collections.abc import Iterator
from itertools import batched, chain

import numpy as np

from playmart.llm.arrays import segment_offsets

Configuration = tuple[int, ...]

# Sensitivity of a configuration's usage to its total price. A high rate penalises any unused
# capacity; a low rate allows the large price changes needed when bins cannot be filled.
_LEARNING_RATES = (3000.0, 300.0)
_PRICING_ROUNDS = _UPDATES_PER_PRICING = 30
# A configuration's initial usage and pruning threshold, as fractions of its maximum usage.
_TRIAL_SHARE, _NEGLIGIBLE_SHARE = 1e-2, 1e-4
_LENGTHS_PER_TABLE = 64
_ROUNDING_PASSES = 3
_ROUND_UP_THRESHOLD = 0.05


def plan_bins(demand: np.ndarray) -> Counter[Configuration]:
    """Return bin counts per configuration that pack exactly ``demand[l]`` items of each length ``l``.

    The bin capacity is ``len(demand) - 1``. The lower learning rate is also tried if the higher one
    does not come within 0.1% (plus one bin) of the lower bound given by the total item volume.
    """
    plans = []
    lower_bound = demand @ np.linspace(0, 1, len(demand))
    for learning_rate in _LEARNING_RATES:
        plans.append(_solve_and_round(demand, learning_rate))
        if plans[-1].total() <= 1.001 * lower_bound + 1:
            break
    return min(plans, key=Counter.total)


def _solve_and_round(
    demand: np.ndarray, learning_rate: float
) -> Counter[Configuration]:
    """Solve the LP relaxation, round down, then round up the largest fractional remainders.

    The LP is solved again for the remaining demand, and leftover items are packed by best-fit decreasing.
    """
    remaining = demand.astype(np.int64)
    bins = Counter()
    for _ in range(_ROUNDING_PASSES):
        solution = solve_relaxation(remaining, learning_rate) if remaining.any() else {}
        rounded_down = [
            (configuration, int(usage))
            for configuration, usage in solution.items()
            if usage >= 1
        ]
        remainders = sorted(
            ((usage % 1, configuration) for configuration, usage in solution.items()),
            reverse=True,
        )
        rounded_up = [
            (configuration, 1)
            for remainder, configuration in remainders
            if remainder >= _ROUND_UP_THRESHOLD
        ]
        for configuration, target_bins in rounded_down + rounded_up:
            length_counts = Counter(configuration)
            if n_bins := int(
                min(
                    target_bins,
                    *(remaining[length] // n for length, n in length_counts.items()),
                )
            ):
                bins[configuration] += n_bins
                np.subtract.at(remaining, list(configuration), n_bins)
    return _pack_best_fit_decreasing(bins, remaining)


def solve_relaxation(
    demand: np.ndarray, learning_rate: float = _LEARNING_RATES[0]
) -> dict[Configuration, float]:
    """Approximately solve the LP relaxation and return the fractional bin count per configuration."""
    prices = np.linspace(0, 1, len(demand))
    solution = {
        (length,): float(demand[length]) for length in np.flatnonzero(demand).tolist()
    }
    rng = np.random.default_rng(0)
    for _ in range(_PRICING_ROUNDS):
        solution = (
            dict.fromkeys(_generate_candidates(prices, demand, rng), 0.0) | solution
        )
        sizes = np.array([len(configuration) for configuration in solution])
        configuration_ids = np.repeat(np.arange(len(solution)), sizes)
        lengths = np.fromiter(chain(*solution), np.int64)
        max_usage = np.minimum.reduceat(demand[lengths], segment_offsets(sizes))
        usage = np.array(list(solution.values()))
        usage = np.where(
            usage > 0,
            np.maximum(usage, _NEGLIGIBLE_SHARE * max_usage),
            _TRIAL_SHARE * max_usage,
        )
        usage *= np.exp(
            np.clip(
                learning_rate * (np.bincount(configuration_ids, prices[lengths]) - 1),
                -10,
                3,
            )
        )
        for _ in range(_UPDATES_PER_PRICING):
            coverage = np.bincount(lengths, usage[configuration_ids], len(demand))
            demand_ratio = np.divide(
                demand, coverage, out=np.ones(len(demand)), where=coverage > 0
            )
            new_prices = prices * demand_ratio ** (1 / learning_rate)
            usage *= np.exp(
                learning_rate
                * np.bincount(configuration_ids, (new_prices - prices)[lengths])
            )
            prices = new_prices
        # Never prune single-item configurations, so that every length can be covered.
        keep_mask = (usage > _NEGLIGIBLE_SHARE * max_usage) | (sizes == 1)
        solution = {
            configuration: amount
            for configuration, amount, keep in zip(solution, usage.tolist(), keep_mask)
            if keep
        }
    return solution


def solve_knapsacks(
    prices: np.ndarray, item_counts: np.ndarray, capacities: list[int]
) -> Iterator[list[int]]:
    """Solve a bounded knapsack for each capacity, yielding the lengths with the highest total price.

    Each solution uses at most ``item_counts[l]`` items of length ``l``.
    """
    max_capacity = len(item_counts) - 1
    lengths = np.flatnonzero(item_counts)
    # Binary splitting: bundles of 1, 2, 4, ... items, each used at most once, can form any allowed count.
    bundles = [
        (length, min(1 << bit, n - (1 << bit) + 1))
        for length, n in zip(
            lengths.tolist(),
            np.minimum(item_counts[lengths], max_capacity // lengths).tolist(),
        )
        for bit in range(n.bit_length())
    ]
    best_values = np.zeros(max_capacity + 1)
    # last_bundle[b, c] is the last bundle (1-based) in the best solution for capacity c using the first b bundles.
    last_bundle = np.zeros(
        (len(bundles) + 1, max_capacity + 1), np.min_scalar_type(len(bundles))
    )
    for bundle_no, (length, n) in enumerate(bundles, 1):
        size = length * n
        candidate_values = best_values[:-size] + n * prices[length]
        last_bundle[bundle_no] = last_bundle[bundle_no - 1]
        last_bundle[bundle_no, size:][candidate_values > best_values[size:]] = bundle_no
        np.maximum(best_values[size:], candidate_values, out=best_values[size:])
    for capacity in capacities:
        selected_lengths, bundle_no = [], len(bundles) + 1
        while bundle_no := last_bundle.item(bundle_no - 1, capacity):
            length, n = bundles[bundle_no - 1]
            selected_lengths += [length] * n
            capacity -= length * n
        yield selected_lengths


def _generate_candidates(
    prices: np.ndarray, demand: np.ndarray, rng: np.random.Generator
) -> Iterator[Configuration]:
    """Yield the highest-priced configuration containing each length, using a demand-weighted item sample.

    With a single shared knapsack table, every length would be paired with the same slightly overpriced items.
    """
    capacity = len(demand) - 1
    probabilities = demand / demand.sum()
    sample_size = max(48, int(8 * capacity / (probabilities @ np.arange(len(demand)))))
    for lengths in batched(
        rng.permutation(np.flatnonzero(demand)).tolist(), _LENGTHS_PER_TABLE
    ):
        item_counts = np.minimum(rng.multinomial(sample_size, probabilities), demand)
        for length, other_lengths in zip(
            lengths,
            solve_knapsacks(
                prices, item_counts, [capacity - length for length in lengths]
            ),
        ):
            if other_lengths.count(length) == demand[length]:
                other_lengths.remove(length)
            yield tuple(sorted([length, *other_lengths], reverse=True))


def _pack_best_fit_decreasing(
    bins: Counter[Configuration], remaining: np.ndarray
) -> Counter[Configuration]:
    """Pack the items left after rounding, longest first, into the best-fitting bins or new ones."""
    capacity = len(remaining) - 1
    open_bins = sorted(
        (capacity - sum(configuration), configuration, n)
        for configuration, n in bins.items()
    )
    open_bins.append((capacity, (), int(remaining.sum())))
    for length in np.flatnonzero(remaining)[::-1].tolist():
        n_unpacked = int(remaining[length])
        while n_unpacked:
            free_space, configuration, n_bins = open_bins.pop(
                bisect_left(open_bins, (length,))
            )
            items_per_bin = min(free_space // length, n_unpacked)
            n_filled = min(n_bins, n_unpacked // items_per_bin)
            insort(
                open_bins,
                (
                    free_space - items_per_bin * length,
                    configuration + (length,) * items_per_bin,
                    n_filled,
                ),
            )
            if n_filled < n_bins:
                insort(open_bins, (free_space, configuration, n_bins - n_filled))
            n_unpacked -= items_per_bin * n_filled
    packed_bins = Counter()
    for _, configuration, n_bins in open_bins:
        packed_bins[configuration] += n_bins
    del packed_bins[()]
    return packed_bins

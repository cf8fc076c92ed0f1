"""Plan sequence packing from a histogram of item lengths.

A *configuration* is a multiset of lengths that fits in one sequence. A cutting-stock linear program (LP)
chooses how often to use each configuration to meet the demand for every length with the fewest
sequences. Its size depends on the sequence capacity, not on the number of items.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections import Counter, defaultdict
from collections.abc import Mapping

import numpy as np

Configuration = tuple[int, ...]

# Each step covers this fraction of the remaining demand for the limiting length in its configuration.
_STEP_FRACTION = 0.5
# When a length's remaining demand shrinks by a factor, its weight shrinks by that factor raised to this power.
_WEIGHT_EXPONENT = 0.03
# Initial weights are slightly superlinear in length, which reserves short items for the gaps that need them.
_LENGTH_EXPONENT = 1.01
# The knapsack combines up to this many lengths with a high weight per token, plus one filler of any other length.
_CORE_LENGTHS = 12
# The LP treats a length as covered once its demand falls below this fraction. The rounding step packs the rest.
_TOLERANCE = 1e-3


def plan_sequences(
    histogram: Mapping[int, int], capacity: int
) -> dict[Configuration, int]:
    """Return the number of sequences per configuration, covering exactly the items in ``histogram``.

    The fractional LP solution is rounded down, and the remaining items are packed using
    best-fit decreasing.
    """
    if not all(length is not None and 1 <= length <= capacity for length in histogram):
        raise ValueError(f"every piece must have a length from 1 to {capacity}")
    plan = {
        config: int(count)
        for config, count in solve_lp_relaxation(histogram, capacity).items()
        if count >= 1
    }
    remaining = Counter(histogram)
    for config, count in plan.items():
        for length in config:
            remaining[length] -= count
    return pack_best_fit_decreasing(remaining, capacity, plan)


def solve_lp_relaxation(
    histogram: Mapping[int, int], capacity: int
) -> dict[Configuration, float]:
    """Approximate the LP solution using multiplicative weights, without exceeding the demand for any length.

    Each length has a weight that acts as its dual price. Each step increases the count of the
    highest-value configuration, then decays the weights of the lengths it covers.
    """
    demand = np.zeros(capacity + 1)
    demand[list(histogram)] = list(histogram.values())
    min_demand = np.maximum(demand * _TOLERANCE, 1)
    lengths = np.maximum(np.arange(capacity + 1), 1)
    weights = np.where(demand > 0, lengths**_LENGTH_EXPONENT, 0)
    solution: dict[Configuration, float] = defaultdict(float)
    while weights.any():
        unit_weights = weights / lengths
        best_length = int(unit_weights.argmax())
        config = _find_best_configuration(best_length, weights, unit_weights, demand)
        length_counts = Counter(config)
        step_size = max(
            _STEP_FRACTION
            * min(demand[length] / n for length, n in length_counts.items()),
            1.0,
        )
        solution[config] += step_size
        for length, n in length_counts.items():
            residual = demand[length] - step_size * n
            weights[length] *= (
                (residual / demand[length]) ** _WEIGHT_EXPONENT
                if residual >= min_demand[length]
                else 0
            )
            demand[length] = residual
    return solution


def _find_best_configuration(
    seed_length: int, weights: np.ndarray, unit_weights: np.ndarray, demand: np.ndarray
) -> Configuration:
    """Select a configuration containing ``seed_length`` by solving a bounded knapsack over the remaining capacity."""
    free_space = len(weights) - 1 - seed_length
    available = demand[: free_space + 1].astype(np.int64)
    if seed_length <= free_space:
        available[seed_length] -= 1
    candidates = np.flatnonzero((available > 0) & (weights[: free_space + 1] > 0))
    # If two or more items share the free space, each one except the filler takes at most half of it.
    core = candidates[: np.searchsorted(candidates, free_space // 2, "right")]
    if len(core) > _CORE_LENGTHS:
        buckets = np.resize(core, (_CORE_LENGTHS, -(-len(core) // _CORE_LENGTHS)))
        core = np.unique(
            buckets[np.arange(_CORE_LENGTHS), unit_weights[buckets].argmax(axis=1)]
        )

    # best_value[n] is the maximum total weight of items whose lengths sum to exactly n tokens.
    best_value = np.full(free_space + 1, -np.inf)
    best_value[candidates] = weights[candidates]
    best_value[core], best_value[0] = -np.inf, 0
    choices = []
    for length in core.tolist():
        for copies in _binary_split(min(int(available[length]), free_space // length)):
            size = copies * length
            candidate_value = best_value[:-size] + copies * weights[length]
            choices.append((length, copies, candidate_value > best_value[size:]))
            np.maximum(best_value[size:], candidate_value, out=best_value[size:])

    remaining = int(best_value.argmax())
    selected = [seed_length]
    for length, copies, is_selected in reversed(choices):
        if remaining >= copies * length and is_selected[remaining - copies * length]:
            remaining -= copies * length
            selected += [length] * copies
    return tuple(sorted(selected + [remaining] * (remaining > 0), reverse=True))


def _binary_split(total: int) -> list[int]:
    """Split ``total`` into powers of two plus a remainder, so every integer up to ``total`` is a subset sum."""
    powers = [1 << bit for bit in range((total + 1).bit_length() - 1)]
    return powers + [total - sum(powers)] * (total > sum(powers))


def pack_best_fit_decreasing(
    histogram: Mapping[int, int],
    capacity: int,
    plan: Mapping[Configuration, int] | None = None,
) -> dict[Configuration, int]:
    """Extend ``plan`` using best-fit decreasing bin packing. Identical sequences are processed as a group."""
    groups = sorted(
        (capacity - sum(config), config, count)
        for config, count in (plan or {}).items()
    )
    groups.append((capacity, (), sum(histogram.values())))
    for length, n_items in sorted(histogram.items(), reverse=True):
        while n_items:
            free_space, config, count = groups.pop(bisect_left(groups, (length,)))
            n_per_sequence = min(free_space // length, n_items)
            n_filled = min(count, n_items // n_per_sequence)
            insort(
                groups,
                (
                    free_space - n_per_sequence * length,
                    config + (length,) * n_per_sequence,
                    n_filled,
                ),
            )
            if n_filled < count:
                insort(groups, (free_space, config, count - n_filled))
            n_items -= n_filled * n_per_sequence
    result: Counter[Configuration] = Counter()
    for _, config, count in groups:
        if config:
            result[tuple(sorted(config, reverse=True))] += count
    return dict(result)

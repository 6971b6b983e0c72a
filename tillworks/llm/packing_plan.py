"""Plan sequence packing from a histogram of piece lengths (Krell et al., 2021).

The cost depends on the context window size, not on the number of pieces.
"""

import bisect
from collections import Counter, defaultdict
from collections.abc import Iterator, Mapping
from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class PackingPattern:
    """A layout of ``(length, piece count)`` runs shared by ``repeats`` sequences."""

    runs: tuple[tuple[int, int], ...]
    repeats: int

    @property
    def tokens(self) -> int:
        return sum(length * num_pieces for length, num_pieces in self.runs)


def plan_patterns(
    histogram: Mapping[int, int], window: int, depth: int, bins: int
) -> list[PackingPattern]:
    """Return patterns that pack exactly the pieces in ``histogram``. No piece may exceed ``window``.

    Lengths are rounded up into ``bins`` bins. Every combination of up to ``depth`` bins that fills
    the window gets a repeat count from a non-negative least squares fit to the histogram. The counts
    are rounded, and the remaining pieces are packed with best-fit decreasing.
    """
    bins = min(bins, window)
    remaining = Counter({length: count for length, count in histogram.items() if count})
    lengths_by_bin = defaultdict(list)
    bin_counts = np.zeros(bins + 1)
    for length in sorted(remaining):
        bin_index = -(-length * bins // window)
        lengths_by_bin[bin_index].append(length)
        bin_counts[bin_index] += remaining[length]
    combinations = np.array(list(_integer_partitions(bins, depth, bins)))
    patterns = []
    for index, repeats in solve_repeats(combinations, bin_counts).items():
        candidate_lengths = [
            lengths_by_bin[bin_index] for bin_index in combinations[index] if bin_index
        ]
        patterns.extend(
            _take_exact_lengths(candidate_lengths, round(repeats), remaining)
        )
    return _best_fit_decreasing(patterns, +remaining, window)


def solve_repeats(combinations: np.ndarray, bin_counts: np.ndarray) -> dict[int, float]:
    """Fit a repeat count per row of ``combinations`` to ``bin_counts``, weighted by tokens per bin.

    Uses the Lawson-Hanson active-set method. Its solution has no more combinations than there are
    bins, which keeps the rounding error small. Bin 0 represents an empty slot.
    """
    weights = np.arange(len(bin_counts)) / len(bin_counts)
    target = weights * bin_counts
    active = np.empty(0, int)
    repeats = np.empty(0)
    columns = np.empty((0, len(bin_counts)))
    bins_by_slot = np.ascontiguousarray(combinations.T)
    for _ in range(5 * len(bin_counts)):
        neg_gradient = (weights * (target - repeats @ columns))[bins_by_slot].sum(
            axis=0
        )
        neg_gradient[active] = 0
        best = neg_gradient.argmax()
        if neg_gradient[best] <= 1e-7 * max(target.max(), 1):
            break
        column = weights * np.bincount(combinations[best], minlength=len(bin_counts))
        active = np.append(active, best)
        repeats = np.append(repeats, 0.0)
        columns = np.vstack([columns, column])
        while True:
            gram = columns @ columns.T + 1e-12 * np.eye(len(active))
            unconstrained = np.linalg.solve(gram, columns @ target)
            negative = np.flatnonzero(unconstrained < 0)
            if not len(negative):
                repeats = unconstrained
                break
            # Step towards the unconstrained solution and drop the first count that reaches zero.
            step_sizes = repeats[negative] / (
                repeats[negative] - unconstrained[negative]
            )
            repeats = np.maximum(
                repeats + step_sizes.min() * (unconstrained - repeats), 0
            )
            keep_mask = np.arange(len(active)) != negative[step_sizes.argmin()]
            active = active[keep_mask]
            repeats = repeats[keep_mask]
            columns = columns[keep_mask]
    return dict(zip(active.tolist(), repeats.tolist(), strict=True))


def _integer_partitions(
    total: int, num_parts: int, max_part: int
) -> Iterator[tuple[int, ...]]:
    """Yield non-increasing tuples of ``num_parts`` integers in [0, max_part] summing to ``total``."""
    if num_parts == 1:
        yield (total,)
        return
    for first in range(min(total, max_part), -(-total // num_parts) - 1, -1):
        for rest in _integer_partitions(total - first, num_parts - 1, first):
            yield (first, *rest)


def _take_exact_lengths(
    candidate_lengths: list[list[int]], repeats: int, remaining: Counter
) -> Iterator[PackingPattern]:
    """Fill a bin combination up to ``repeats`` times, consuming pieces from ``remaining``."""
    while repeats:
        runs = Counter()
        for lengths in candidate_lengths:
            length = next(
                (size for size in reversed(lengths) if remaining[size] > runs[size]),
                None,
            )
            if length is None:
                return
            runs[length] += 1
        num_sequences = min(
            repeats,
            *(remaining[length] // num_pieces for length, num_pieces in runs.items())
        )
        remaining.subtract(
            {length: num_pieces * num_sequences for length, num_pieces in runs.items()}
        )
        repeats -= num_sequences
        yield PackingPattern(tuple(runs.items()), num_sequences)


def _best_fit_decreasing(
    patterns: list[PackingPattern], remaining: Counter, window: int
) -> list[PackingPattern]:
    """Pack pieces, longest first, into the fullest sequence with room, or into new sequences."""

    def free_space(pattern: PackingPattern) -> int:
        return window - pattern.tokens

    patterns = sorted(patterns, key=free_space)
    for length, count in sorted(remaining.items(), reverse=True):
        while count:
            index = bisect.bisect_left(patterns, length, key=free_space)
            best_fit = (
                patterns.pop(index)
                if index < len(patterns)
                else PackingPattern((), count)
            )
            num_pieces = min(free_space(best_fit) // length, count)
            num_sequences = min(best_fit.repeats, count // num_pieces)
            bisect.insort(
                patterns,
                PackingPattern((*best_fit.runs, (length, num_pieces)), num_sequences),
                key=free_space,
            )
            if best_fit.runs and num_sequences < best_fit.repeats:
                bisect.insort(
                    patterns,
                    PackingPattern(best_fit.runs, best_fit.repeats - num_sequences),
                    key=free_space,
                )
            count -= num_sequences * num_pieces
    return patterns

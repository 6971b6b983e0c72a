"""Exact order statistics and quantiles without sorting.

Spark's ``percentile`` collects every distinct value of a group in one task. This module instead
builds a coarse histogram to find the range containing each requested rank, then iteratively refines
only those ranges. Each scan narrows a range by a factor of thousands and shuffles only bin counts,
so two to four scans suffice for a table of any size. Heavily duplicated values speed up convergence.
"""

from collections import defaultdict
from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillworks.functions.numeric import array_literal, lookup_by_group
from tillworks.runtime import collect_summary

GroupKey = tuple
Number = int | float | Decimal

QUARTILES = (0.25, 0.5, 0.75)

_BINS_PER_LOG_UNIT = 64
_BINS_PER_SCAN = 1 << 16


@dataclass(frozen=True)
class _ValueRange:
    """A group's ``count`` values in ``[low, high]``; ``below`` is the number of smaller values."""

    group: GroupKey
    low: Number
    high: Number
    below: int
    count: int

    def holds(self, rank: int) -> bool:
        return self.below <= rank < self.below + self.count

    def value_at(self, rank: int) -> Number | None:
        """Return the value at a rank in this range, or None if the bounds do not determine it."""
        if rank == self.below or self.low == self.high:
            return self.low
        return self.high if rank == self.below + self.count - 1 else None


@dataclass(frozen=True)
class OrderStatistics:
    """The size of each non-empty group and the value at each requested ``(group, rank)``."""

    sizes: dict[GroupKey, int]
    values: dict[tuple[GroupKey, int], Number]


def compute_order_statistics(
    df: DataFrame,
    by: Sequence[str],
    wanted_ranks: Callable[[dict[GroupKey, int]], Mapping[GroupKey, Iterable[int]]],
) -> OrderStatistics:
    """Find the ``value`` at the given zero-based ranks in each of a small number of groups.

    ``wanted_ranks`` receives the group sizes and returns the ranks to find per group. Null and NaN
    are ignored.
    """
    value = F.col("value").cast("double")
    df = df.select(*by, "value").dropna(subset="value")
    log_bin = F.signum(value) * F.ceil(F.log1p(F.abs(value)) * _BINS_PER_LOG_UNIT)
    ranges = [
        value_range
        for group, bins in _compute_histograms(df, by, log_bin).items()
        for value_range in _bins_to_ranges(group, bins, below=0)
    ]
    sizes = {
        value_range.group: value_range.below + value_range.count
        for value_range in ranges
    }
    pending = {
        (group, rank) for group, ranks in wanted_ranks(sizes).items() for rank in ranks
    }
    resolved = {}
    while pending:
        unresolved_ranges = set()
        for group, rank in pending:
            value_range = next(r for r in ranges if r.group == group and r.holds(rank))
            if value_range.value_at(rank) is None:
                unresolved_ranges.add(value_range)
            else:
                resolved[group, rank] = value_range.value_at(rank)
        pending -= resolved.keys()
        ranges = (
            _refine_ranges(df, by, list(unresolved_ranges)) if unresolved_ranges else []
        )
    return OrderStatistics(sizes, resolved)


def compute_quantiles(
    df: DataFrame,
    columns: Sequence[str],
    probabilities: Sequence[float],
    by: Sequence[str] = (),
) -> dict[GroupKey, list[Number]]:
    """Compute exact quantiles of several columns, interpolating linearly at position p * (n - 1).

    The result is keyed by ``(column, *by)`` and omits groups with no values. Decimal and integer
    columns produce exact decimals.
    """

    def get_adjacent_ranks(sizes: dict[GroupKey, int]) -> dict[GroupKey, list[int]]:
        return {
            group: [
                rank
                for p in probabilities
                for rank in _get_interpolation_ranks(p, size)[:2]
            ]
            for group, size in sizes.items()
        }

    order_stats = compute_order_statistics(
        unpivot_measures(df, columns, by), ["measure", *by], get_adjacent_ranks
    )

    def interpolate(group: GroupKey, probability: float) -> Number:
        lower_rank, upper_rank, fraction = _get_interpolation_ranks(
            probability, order_stats.sizes[group]
        )
        low = order_stats.values[group, lower_rank]
        high = order_stats.values[group, upper_rank]
        return low + (high - low) * (
            float(fraction) if isinstance(low, float) else fraction
        )

    return {
        group: [interpolate(group, p) for p in probabilities]
        for group in order_stats.sizes
    }


def compute_quantile(df: DataFrame, column: str, probability: float) -> Number | None:
    """Compute a single exact quantile, or return None if the column has no values."""
    return compute_quantiles(df, [column], [probability]).get((column,), [None])[0]


def unpivot_measures(
    df: DataFrame, columns: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Unpivot columns into ``(*by, measure, value)`` rows, using their narrowest common type."""
    return df.unpivot(list(by), list(columns), "measure", "value")


def _get_interpolation_ranks(probability: float, size: int) -> tuple[int, int, Decimal]:
    """Return the lower and upper ranks of a quantile and the interpolation fraction."""
    lower_rank, fraction = divmod(Decimal(str(probability)) * (size - 1), 1)
    return int(lower_rank), int(lower_rank) + bool(fraction), fraction


def _compute_histograms(
    df: DataFrame, by: Sequence[str], bin_number: Column
) -> dict[GroupKey, list]:
    """Collect each group's ``(low, high, count)`` bins. Bin numbers must increase with the value."""
    bins = df.groupBy(*by, bin_number).agg(F.min("value"), F.max("value"), F.count("*"))
    histograms = defaultdict(list)
    for row in collect_summary(bins):
        histograms[row[: len(by)]].append(row[-3:])
    return histograms


def _bins_to_ranges(group: GroupKey, bins: list, below: int) -> Iterable[_ValueRange]:
    for low, high, count in sorted(bins):
        yield _ValueRange(group, low, high, below, count)
        below += count


def _refine_ranges(
    df: DataFrame, by: Sequence[str], ranges: list[_ValueRange]
) -> list[_ValueRange]:
    """Split every range into narrower subranges in a single scan."""
    value = F.col("value")
    num_bins = max(_BINS_PER_SCAN // len(ranges), 16)
    bounds_by_group = defaultdict(list)
    for index, value_range in enumerate(ranges):
        bounds_by_group[value_range.group].append(
            {"index": index, "low": value_range.low, "high": value_range.high}
        )
    value_type = dict(df.dtypes)["value"]
    bounds_schema = f"struct<index: int, low: {value_type}, high: {value_type}>"
    bounds_arrays = {
        group: array_literal(bounds, bounds_schema)
        for group, bounds in bounds_by_group.items()
    }
    exploded_df = df.select(value, F.inline(lookup_by_group(by, bounds_arrays)))
    in_range_df = exploded_df.where(value.between(F.col("low"), F.col("high")))
    bin_number = F.expr(f"floor(double(value - low) / double(high - low) * {num_bins})")
    return [
        subrange
        for (index,), bins in _compute_histograms(
            in_range_df, ["index"], bin_number
        ).items()
        for subrange in _bins_to_ranges(ranges[index].group, bins, ranges[index].below)
    ]

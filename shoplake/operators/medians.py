"""Exact medians without sorting or collecting the values.

Spark's built-in `median` holds every distinct value in one task. Here each pass builds a histogram
of bounded size, and the next pass searches only the bin that contains the median. Most columns
resolve in one or two passes, and each further pass narrows the range by a factor of 4,096.
"""

from bisect import bisect_right
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import array, floor, inline, lit, log1p, signum, struct, when

from shoplake.functions.values import finite

_LINEAR_BINS = 4_096
# The range is unknown on the first pass, so it uses log-scale bins; 46,000 cover all doubles.
_BINS_PER_LOG_UNIT = 32


@dataclass(frozen=True)
class _SearchRange:
    """An inclusive value range and the zero-based `ranks` of the two middle values within it."""

    low: float
    high: float
    ranks: tuple[int, int]


def exact_medians(rows: DataFrame, columns: Sequence[str]) -> dict[str, float | None]:
    """Return the median of each column's finite values, or None if it has none.

    For an even count, the median is the mean of the two middle values.
    """
    medians = dict.fromkeys(columns)
    pending_ranges: dict[str, _SearchRange | None] = dict.fromkeys(columns)
    while pending_ranges:
        current_ranges = pending_ranges
        pending_ranges = {}
        for name, bins in _compute_histograms(rows, current_ranges).items():
            result = _narrow_search_range(bins, current_ranges[name])
            if isinstance(result, _SearchRange):
                pending_ranges[name] = result
            else:
                medians[name] = result
    return medians


def _compute_histograms(
    rows: DataFrame, ranges: Mapping[str, _SearchRange | None]
) -> dict[str, list[Row]]:
    """Return the non-empty bins (`size`, `low`, `high`) of each column with values in its range."""
    binned_values = [
        struct(
            lit(name).alias("name"),
            _bin_index(finite(name), search_range).alias("bin"),
            finite(name).alias("value"),
        )
        for name, search_range in ranges.items()
    ]
    bins_df = (
        rows.select(inline(array(*binned_values)))
        .filter("bin IS NOT NULL")
        .groupBy("name", "bin")
        .agg(
            F.count("*").alias("size"),
            F.min("value").alias("low"),
            F.max("value").alias("high"),
        )
    )
    histograms = {}
    for bin_row in sorted(bins_df.collect()):
        histograms.setdefault(bin_row.name, []).append(bin_row)
    return histograms


def _bin_index(value: Column, search_range: _SearchRange | None) -> Column:
    """Return a bin index that is non-decreasing in `value`, or null outside the search range."""
    if search_range is None:
        return floor(signum(value) * log1p(F.abs(value)) * _BINS_PER_LOG_UNIT)
    normalized = (value - search_range.low) / (search_range.high - search_range.low)
    return when(
        value.between(search_range.low, search_range.high),
        floor(normalized * _LINEAR_BINS),
    )


def _narrow_search_range(
    bins: Sequence[Row], search_range: _SearchRange | None
) -> float | _SearchRange:
    """Return the median if the bins determine it, otherwise the range of the bin to search next."""
    offsets = [0, *accumulate(bin_row.size for bin_row in bins)]
    count = offsets[-1]
    lower_rank, upper_rank = (
        search_range.ranks if search_range else ((count - 1) // 2, count // 2)
    )
    lower_idx, upper_idx = (
        bisect_right(offsets, rank) - 1 for rank in (lower_rank, upper_rank)
    )
    if lower_idx != upper_idx:
        return bins[lower_idx].high / 2 + bins[upper_idx].low / 2
    median_bin = bins[lower_idx]
    offset = offsets[lower_idx]
    if median_bin.low == median_bin.high:
        return median_bin.low
    return _SearchRange(
        median_bin.low, median_bin.high, (lower_rank - offset, upper_rank - offset)
    )

"""Column functions for half-open intervals of word positions, [`start`, `end`)."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    get,
    lit,
    sort_array,
    struct,
    zip_with,
)

from shoplake.functions.values import let


def merge_spans(spans: Column) -> Column:
    """Merge adjacent or overlapping intervals and return them as a sorted array."""

    def merge(starts: Column, ends: Column) -> Column:
        # With starts and ends sorted independently, a gap occurs where an end precedes the next start.
        def has_gap_after(i: Column) -> Column:
            return coalesce(get(ends, i) < get(starts, i + 1), lit(True))

        return zip_with(
            F.filter(starts, lambda _, i: has_gap_after(i - 1)),
            F.filter(ends, lambda _, i: has_gap_after(i)),
            lambda start, end: struct(start.alias("start"), end.alias("end")),
        )

    return let(
        sort_array(spans["start"]),
        lambda starts: let(sort_array(spans["end"]), lambda ends: merge(starts, ends)),
    )


def covered_length(spans: Column) -> Column:
    """Return the total length of an array of non-overlapping intervals."""
    zero = lit(0).cast("long")
    return aggregate(
        spans, zero, lambda total, span: total + span["end"] - span["start"]
    )

"""Operators on time intervals."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, explode, expr, lit, sequence, try_add

from shoplake.functions.clock import period_number

_LEVELS = 38
OPEN_END = 1 << (_LEVELS - 1)


def sum_covering_spans(
    points_df: DataFrame, spans_df: DataFrame, measures: Sequence[str]
) -> DataFrame:
    """For each distinct `point`, sum the measures of the spans with `start` <= point < `stop`.

    All three columns are integers from 0 to `OPEN_END`, which exceeds any day number. Points
    that no span covers get null sums.

    Each span is split into dyadic intervals (aligned, with power-of-two lengths): 3 to 14 becomes
    3-4, 4-8, 8-12 and 12-14. A point joins to the one interval of each length that contains it.
    This avoids exploding spans into points and needs no subtraction, so an extreme value cannot
    cause precision loss in the sums after its span has ended.
    """
    sum_exprs = [F.sum(name).alias(name) for name in measures]
    level = explode(sequence(lit(0), lit(_LEVELS - 1)))
    # At each level, intervals `low` to `high - 1` lie inside the span. Only the first and last can
    # lack the sibling needed to form an interval at the next level.
    unpaired = expr(
        "array(if(low % 2 = 1, low, NULL), if(high % 2 = 1, high - 1, NULL))"
    )
    interval_sums_df = (
        spans_df.withColumn("level", level)
        .withColumn("low", expr("shiftright(start - 1, level) + 1"))
        .withColumn("high", expr("shiftright(stop, level)"))
        .filter("low < high")
        .withColumn("piece", explode(unpaired))
        .filter("piece IS NOT NULL")
        .groupBy("level", "piece")
        .agg(*sum_exprs)
    )
    return (
        points_df.withColumn("level", level)
        .withColumn("piece", expr("shiftright(point, level)"))
        .join(interval_sums_df, ["level", "piece"], "left")
        .groupBy("point")
        .agg(*sum_exprs)
    )


def merge_close_spans(
    spans_df: DataFrame, key: str, count_col: str, gap_ms: int
) -> DataFrame:
    """Merge each key's (first_ms, last_ms) spans at most `gap_ms` apart, summing `count_col`.

    Spans that start in the same `gap_ms` time bucket always merge, so they are pre-aggregated. The
    window then sees one row per bucket, however many spans a hot key has. Merged spans can safely
    be merged again, which lets a stream add late-arriving spans to earlier results.
    """
    merge_exprs = [
        F.min("first_ms").alias("first_ms"),
        F.max("last_ms").alias("last_ms"),
        F.sum(count_col).alias(count_col),
    ]
    key_window = Window.partitionBy(key).orderBy("first_ms")
    max_previous_end = F.max("last_ms").over(
        key_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        spans_df.groupBy(key, period_number("first_ms", gap_ms).alias("_slot"))
        .agg(*merge_exprs)
        .withColumn(
            "_after_gap", col("first_ms") > try_add(max_previous_end, lit(gap_ms))
        )
        .withColumn("_span_no", count_if("_after_gap").over(key_window))
        .groupBy(key, "_span_no")
        .agg(*merge_exprs)
        .drop("_span_no")
    )

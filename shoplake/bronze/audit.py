"""Bronze audit reports: line reconciliation, late arrivals and active customers."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    max_by,
    regexp_extract,
    sequence,
    try_add,
    when,
)

from shoplake.bronze.records import event_time, parent_folder, with_parsed_record
from shoplake.functions.casts import to_integer
from shoplake.functions.clock import (
    DAY_MS,
    HOUR_MS,
    parse_hour,
    period_number,
    period_start,
)
from shoplake.functions.values import is_blank
from shoplake.schemas import BronzeLines
from shoplake.sources.tables import replace_table

_LANDING_HOUR_PATTERN = r"\A[^/]++/(\d{4}/\d\d/\d\d/\d\d)/[^/]++\z"
_HLL_LG_CONFIG_K = 14
_WEEK_DAYS = 7


def line_accounting(bronze: BronzeLines) -> DataFrame:
    """Count the lines in each bronze folder that reach silver, and the dropped lines by reason.

    Grouping sets compute two aggregations in one pass: by folder, for line counts, and by silver
    key, to find the folder of the line that survives deduplication. The remaining usable lines are
    counted as superseded.
    """
    classified = _with_customer_id(bronze).select(
        "file_path",
        parent_folder("file_path").alias("folder"),
        when(col("customer_id").isNotNull(), "usable")
        .when(col("record").isNotNull(), "without_id")
        .when(is_blank("line_text"), "blank")
        .otherwise("malformed")
        .alias("kind"),
        "customer_id",
        "record.ts_ms",
    )
    folder_cols = ["folder", "kind"]
    key_cols = ["customer_id", "ts_ms"]
    line_counts = (
        classified.groupingSets([folder_cols, key_cols], *folder_cols, *key_cols)
        .agg(
            count("*").alias("lines"),
            max_by("folder", "file_path").alias("last_folder"),
        )
        .filter("kind IS NOT NULL OR customer_id IS NOT NULL")
    )
    return line_counts.groupBy(col("last_folder").alias("folder")).agg(
        expr("sum(if(kind IS NOT NULL, lines, 0)) AS total_lines"),
        expr("sum(if(kind = 'blank', lines, 0)) AS blank_lines"),
        expr("sum(if(kind = 'malformed', lines, 0)) AS malformed_lines"),
        expr("sum(if(kind = 'without_id', lines, 0)) AS lines_without_id"),
        expr(
            "sum(if(kind = 'usable', lines, 0)) - count(customer_id) AS superseded_lines"
        ),
        count("customer_id").alias("kept_lines"),
    )


def late_arrivals(bronze: BronzeLines) -> DataFrame:
    """Summarize the lag between event hour and landing hour, grouped by landing hour.

    The maximum lag gives the lookback window needed for reprocessing.
    """
    lags = (
        with_parsed_record(bronze, fields=())
        .filter("record IS NOT NULL")
        .groupBy(
            regexp_extract("file_path", _LANDING_HOUR_PATTERN, 1).alias("landing_hour"),
            period_number(event_time(), HOUR_MS).alias("event_hour"),
        )
        .agg(count("*").alias("lines"))
        .withColumn("hour_start_ms", parse_hour("landing_hour"))
        .filter("hour_start_ms IS NOT NULL")
        .withColumn("lag", period_number("hour_start_ms", HOUR_MS) - col("event_hour"))
    )
    return lags.groupBy("hour_start_ms").agg(
        F.sum("lines").alias("total_lines"),
        expr("sum(if(lag IS NULL, lines, 0)) AS undated_lines"),
        expr("sum(if(lag < 0, lines, 0)) AS early_lines"),
        expr("sum(if(lag = 0, lines, 0)) AS on_time_lines"),
        expr("sum(if(lag > 0, lines, 0)) AS late_lines"),
        F.max("lag").alias("max_lag_hours"),
    )


def daily_summaries(bronze: BronzeLines) -> DataFrame:
    """Return a `records` count and a HyperLogLog sketch of `customers` (8 KB) per event day."""
    return (
        _with_customer_id(bronze)
        .withColumn("day_start_ms", period_start(event_time(), DAY_MS))
        .filter("customer_id IS NOT NULL AND day_start_ms IS NOT NULL")
        .groupBy("day_start_ms")
        .agg(
            count("*").alias("records"),
            hll_sketch_agg("customer_id", _HLL_LG_CONFIG_K).alias("customers"),
        )
    )


def weekly_activity(summaries: DataFrame) -> DataFrame:
    """Estimate distinct customers per day and per trailing week from `daily_summaries` alone."""
    day_offset = explode(sequence(lit(0), lit(_WEEK_DAYS - 1)))
    is_same_day = col("days_later") == 0
    return (
        summaries.withColumn("days_later", day_offset)
        .groupBy(
            try_add("day_start_ms", col("days_later") * DAY_MS).alias("day_start_ms")
        )
        .agg(
            F.sum(when(is_same_day, col("records"))).alias("records"),
            F.max(when(is_same_day, hll_sketch_estimate("customers"))).alias(
                "customers_day"
            ),
            hll_sketch_estimate(hll_union_agg("customers")).alias("customers_week"),
        )
        .filter("records IS NOT NULL")
    )


def active_customers(bronze: BronzeLines, summaries_path: str) -> DataFrame:
    """Write the daily summaries and use them to estimate daily and weekly active customers."""
    return weekly_activity(replace_table(daily_summaries(bronze), summaries_path))


def _with_customer_id(bronze: DataFrame) -> DataFrame:
    customer_id = to_integer("record.data.customer_id", "bigint")
    return with_parsed_record(bronze, ["customer_id"]).withColumn(
        "customer_id", customer_id
    )

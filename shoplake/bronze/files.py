"""Bronze writers: message serialization, hourly backfills and small-file compaction."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    btrim,
    ceil,
    col,
    concat,
    concat_ws,
    count,
    count_distinct,
    least,
    lit,
    octet_length,
    pmod,
    regexp_extract,
    regexp_replace,
    sha2,
    substring_index,
    to_json,
    unhex,
    unix_millis,
    xxhash64,
)

from shoplake.functions.clock import HOUR_PARTS, hour_parts
from shoplake.functions.json_text import is_json_object, utf8_text
from shoplake.functions.values import is_blank
from shoplake.operators.joins import salted_join
from shoplake.schemas import LINE_POSITION, BronzeLines, Messages, string_ddl
from shoplake.session import get_shuffle_partitions
from shoplake.sources.literals import literal_df
from shoplake.sources.scratch import materialize
from shoplake.sources.storage import exists, list_names, reads_from

PARTITION_COLUMNS = ("topic", *HOUR_PARTS)


def is_valid_message() -> Column:
    """Return whether the message value is a single, complete UTF-8 JSON object. Never null."""
    return is_json_object(utf8_text("msg_value"))


def bronze_lines(messages: DataFrame, folder_time: Column) -> DataFrame:
    """Serialize each message as a `{topic, kafka_ts, data}` JSON line in `value`.

    Messages must pass `is_valid_message`. The other columns are partition columns: the topic and
    the UTC hour of `folder_time`. The raw payload is embedded to preserve unknown fields and JSON
    types. Line breaks can only be whitespace between tokens, so they are replaced with spaces.
    """
    line = concat(
        lit('{"topic":'),
        btrim(to_json(array("topic")), lit("[]")),
        lit(',"kafka_ts":'),
        unix_millis("msg_ts").cast("string"),
        lit(',"data":'),
        regexp_replace(col("msg_value").cast("string"), r"[\r\n]", " "),
        lit("}"),
    )
    with_partition_cols = messages.withColumns(hour_parts(unix_millis(folder_time)))
    return with_partition_cols.select(line.alias("value"), *PARTITION_COLUMNS)


def backfill_by_hour(messages: Messages, bronze_path: str) -> DataFrame:
    """Backfill a retained topic, partitioned by message hour, and return line counts per hour.

    Only the hours present in the input are overwritten, so a single hour can be reprocessed.
    Rebalancing writes one file for a low-volume hour and splits a high-volume hour across tasks.
    """
    lines = bronze_lines(messages.filter(is_valid_message()), col("msg_ts"))
    stored = _overwrite_partitions(
        lines.hint("rebalance", *PARTITION_COLUMNS), bronze_path, PARTITION_COLUMNS
    )
    kafka_ts = regexp_extract("value", r'"kafka_ts":(-?\d+)', 1).try_cast("bigint")
    return stored.groupBy(
        "topic", concat_ws("/", *HOUR_PARTS).alias("hour_prefix")
    ).agg(
        count("*").alias("line_count"),
        F.min(kafka_ts).alias("min_kafka_ts"),
        F.max(kafka_ts).alias("max_kafka_ts"),
    )


def compact(
    bronze: BronzeLines, target_path: str, file_bytes: int = 128 << 20
) -> DataFrame:
    """Compact each day's small files into files of up to about `file_bytes`; return daily stats.

    Blank lines are dropped and all others are written unchanged. A rerun overwrites the day
    partitions that it covers.
    """
    lines = bronze.withColumn("day_folder", substring_index("file_path", "/", 4))
    daily_sizes = lines.groupBy("day_folder").agg(
        count_distinct("file_path").alias("files_before"),
        F.sum(octet_length("line_text") + 1).alias("day_bytes"),
    )
    daily_sizes = materialize(daily_sizes, "days")
    repartitioned = _repartition_by_file_size(
        lines.filter(~is_blank("line_text")), daily_sizes, file_bytes
    )
    stored = _overwrite_partitions(repartitioned, target_path, ("day_folder",))
    return daily_sizes.drop("day_bytes").join(
        _compute_daily_stats(stored), "day_folder"
    )


def _repartition_by_file_size(
    lines: DataFrame, daily_sizes: DataFrame, file_bytes: int
) -> DataFrame:
    """Assign each of a day's output files to a separate task, so large days write in parallel.

    The target file size drops to as low as an eighth of `file_bytes` to avoid idle tasks.
    """
    total_bytes = daily_sizes.agg(F.sum("day_bytes")).first()[0] or 0
    num_tasks = max(
        get_shuffle_partitions(lines.sparkSession), math.ceil(total_bytes / file_bytes)
    )
    files_needed = ceil(col("day_bytes") / max(total_bytes / num_tasks, file_bytes / 8))
    file_index = pmod(xxhash64(*LINE_POSITION), least("files_before", files_needed))
    partition_id = pmod(F.hash("day_folder") + file_index, lit(num_tasks)).cast("int")
    large_days = daily_sizes.filter(
        col("day_bytes") * 4 * get_shuffle_partitions(lines.sparkSession) >= total_bytes
    )
    hot_keys = [day.day_folder for day in large_days.collect()]
    return (
        salted_join(
            lines,
            daily_sizes,
            "day_folder",
            hot_keys,
            spread_by="line_text",
            how="inner",
        )
        .select(
            col("line_text").alias("value"), "day_folder", partition_id.alias("task_no")
        )
        .repartitionById(num_tasks, "task_no")
        .drop("task_no")
    )


def _compute_daily_stats(stored: DataFrame) -> DataFrame:
    """Compute per-day stats, grouping lines by hash and length to avoid reshuffling their text."""
    digest = unhex(sha2("value", 256))
    size = octet_length("value").alias("size")
    line_stats = (
        stored.groupBy("day_folder", digest, size)
        .agg(count("*").alias("copies"))
        .groupBy("day_folder")
        .agg(
            F.sum("copies").alias("line_count"),
            count("*").alias("distinct_lines"),
            F.sum(col("copies") * col("size")).alias("text_bytes"),
        )
    )
    file_counts = stored.groupBy("day_folder").agg(
        count_distinct("file_name").alias("files_after")
    )
    return line_stats.join(file_counts, "day_folder")


def _overwrite_partitions(
    lines: DataFrame, path: str, partition_cols: tuple[str, ...]
) -> DataFrame:
    """Overwrite the partitions present in `lines`, and return all lines stored under `path`."""
    spark = lines.sparkSession
    if exists(spark, path) and reads_from(lines, path):
        raise ValueError(
            f"Cannot replace folders of {path} with lines that are read from it."
        )
    writer = lines.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    writer.partitionBy(*partition_cols).text(path)
    if not any(
        name.startswith(f"{partition_cols[0]}=") for name in list_names(spark, path)
    ):
        return literal_df(
            spark, [], string_ddl(("value", *partition_cols, "file_name"))
        )
    stored = spark.read.schema(string_ddl(("value", *partition_cols))).text(
        path, lineSep="\n"
    )
    # Spark writes an empty partition value to the default partition and reads it back as null.
    return stored.select("*", "_metadata.file_name").fillna("", list(partition_cols))

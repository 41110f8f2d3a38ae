"""Helpers to build and inspect Spark sessions. The jobs accept any Spark 4.1 session."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"

_DEFAULT_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    # Recording the Python call site of every column expression triples the time to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    app_name: str, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. Its master and resources come from `spark-submit` or `settings`."""
    builder = SparkSession.builder.appName(app_name)
    return builder.config(map={**_DEFAULT_SETTINGS, **(settings or {})}).getOrCreate()


def is_local(spark: SparkSession) -> bool:
    """Return whether the session runs in local (single-process) mode."""
    master = spark.sparkContext.master
    return master == "local" or master.startswith("local[")


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the partition count for shuffles that Spark cannot coalesce, such as in streaming.

    If unset in local mode, use one partition per core instead of Spark's default of 200.
    """
    if is_local(spark) and spark.conf.get(SHUFFLE_PARTITIONS_KEY, None) is None:
        return spark.sparkContext.defaultParallelism
    return int(spark.conf.get(SHUFFLE_PARTITIONS_KEY))


def object_store_settings(
    endpoint: str, access_key: str | None = None, secret_key: str | None = None
) -> dict[str, str]:
    """Return session settings that point `s3a://` paths to an S3-compatible store at `endpoint`.

    If keys are omitted, Hadoop uses its default credential chain, such as environment variables.
    """
    options = {
        "endpoint": endpoint,
        "path.style.access": "true",
        "connection.ssl.enabled": str(not endpoint.startswith("http://")).lower(),
        "access.key": access_key,
        "secret.key": secret_key,
    }
    return {
        f"spark.hadoop.fs.s3a.{name}": value for name, value in options.items() if value
    }

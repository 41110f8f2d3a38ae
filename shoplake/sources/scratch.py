"""Working folders in the shared location that the cluster names in `spark.checkpoint.dir`."""

import tempfile
import uuid
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from shoplake.session import SHUFFLE_PARTITIONS_KEY, is_local
from shoplake.sources.storage import OwnFolders, join_path, reads_from

_MAX_BUCKETS = "spark.sql.sources.bucketing.maxBuckets"

_open_scopes: list[OwnFolders] = []


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique scratch path accessible to all executors."""
    return join_path(
        _get_scratch_root(spark), "shoplake", f"{prefix}-{uuid.uuid4().hex}"
    )


def materialize(
    df: DataFrame, prefix: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Write the DataFrame to a shared scratch table and read it back, so it is computed once.

    This truncates the lineage, survives executor loss, and gives the optimizer an accurate size
    for planning broadcast joins. Filters on the `partition_by` columns use partition pruning.
    """
    path = new_scratch_path(df.sparkSession, prefix)
    if _open_scopes:
        _open_scopes[-1].claim(path)
    df.write.parquet(path, partitionBy=list(partition_by))
    return df.sparkSession.read.schema(df.schema).parquet(path)


def materialize_bucketed(df: DataFrame, prefix: str, key: str) -> DataFrame:
    """Like `materialize`, but bucket by `key` so grouping or joining on it avoids a shuffle.

    The table has one bucket per shuffle partition. Each task writes a file for every bucket it
    has rows for, so this is best suited to a small number of large rows.
    """
    spark = df.sparkSession
    path = new_scratch_path(spark, prefix)
    table_name = f"shoplake_{uuid.uuid4().hex}"
    if _open_scopes:
        _open_scopes[-1].claim(path)
    num_buckets = min(
        int(spark.conf.get(SHUFFLE_PARTITIONS_KEY)), int(spark.conf.get(_MAX_BUCKETS))
    )
    # Bucketing requires a catalog table. The DataFrame and files remain valid after it is dropped.
    try:
        df.write.bucketBy(num_buckets, key).saveAsTable(
            table_name, format="parquet", path=path
        )
        return spark.table(table_name)
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table_name}")


@contextmanager
def working_tables(spark: SparkSession) -> Iterator[None]:
    """Track the scratch tables that `materialize` writes in this context and delete them on exit.

    A job's result may still read from them, so write or show it before exiting.
    """
    _open_scopes.append(OwnFolders(spark))
    try:
        yield
    finally:
        _open_scopes.pop().remove_all()


def run_with_cleanup(spark: SparkSession, job: Callable[[], DataFrame]) -> DataFrame:
    """Run the job, then delete any of its scratch tables that the result does not depend on."""
    parent_scope = _open_scopes[-1] if _open_scopes else OwnFolders(spark)
    with working_tables(spark):
        result_df = job()
        _open_scopes[-1].hand_over(partial(reads_from, result_df), parent_scope)
    return result_df


def _get_scratch_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not is_local(spark):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors can reach."
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="shoplake-"))
    return sc.getCheckpointDir()

"""Helpers for working directories on the cluster's shared storage."""

import math
import tempfile
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tickerlake.functions.names import literal_path
from tickerlake.storage import configure_storage
from tickerlake.stores import STORE_SETTINGS_PATTERN

_SHARED_FOLDER_CONF_KEY = "spark.checkpoint.dir"
# In local mode, tasks beyond this limit (or the core count, if higher) only add startup overhead.
_LOCAL_TASKS = 16
# Cap the number of task waves, since Spark estimates a join's size as the product of its inputs.
_MAX_TASK_WAVES = 64
# Spark's default estimate for a source of unknown size is far above this threshold.
_UNKNOWN_BYTES = 1 << 50


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.split("[")[0] == "local"


def adopt_store_settings(spark: SparkSession):
    """Configure `storage` from the session's Hadoop configuration and return that configuration."""
    hadoop_conf = spark._jsparkSession.sessionState().newHadoopConf()
    store_settings = hadoop_conf.getValByRegex(STORE_SETTINGS_PATTERN)
    configure_storage(
        {key: store_settings[key] for key in store_settings.keySet().toArray()}
    )
    return hadoop_conf


def _hadoop_path(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(adopt_store_settings(spark)), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified `path` so that tasks resolve it the same way Spark does."""
    filesystem, hadoop_path = _hadoop_path(spark, str(path))
    return filesystem.makeQualified(hadoop_path).toString()


def shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint directory (`spark.checkpoint.dir`), optional only in local mode."""
    sc = spark.sparkContext
    folder = spark.conf.get(_SHARED_FOLDER_CONF_KEY, None) or sc.getCheckpointDir()
    if not folder:
        if not _is_local(spark):
            raise RuntimeError(
                f"Set {_SHARED_FOLDER_CONF_KEY} to a folder that all executors share"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="tickerlake-"))
        folder = sc.getCheckpointDir()
    return qualify_path(spark, folder)


def unique_name(prefix: str) -> str:
    """Generate a unique name that is valid for both tables and directories."""
    return f"{prefix}_{uuid.uuid4().hex[:12]}"


def unique_folder_path(spark: SparkSession, prefix: str) -> str:
    """Generate an unused path under the shared directory."""
    return f"{shared_folder(spark)}/{unique_name(prefix)}"


def scratch_folder(spark: SparkSession) -> str:
    """Create a directory for intermediate data that is deleted when the application exits."""
    folder = unique_folder_path(spark, "scratch")
    filesystem, hadoop_path = _hadoop_path(spark, folder)
    filesystem.mkdirs(hadoop_path)
    filesystem.deleteOnExit(hadoop_path)
    return folder


@contextmanager
def temporary_folder(spark: SparkSession) -> Iterator[str]:
    """Yield a new `scratch_folder` and delete it when the context exits."""
    folder = scratch_folder(spark)
    try:
        yield folder
    finally:
        filesystem, hadoop_path = _hadoop_path(spark, folder)
        filesystem.delete(hadoop_path, True)


def materialize(df: DataFrame) -> DataFrame:
    """Write `df` to shared storage and read it back.

    This truncates the lineage and survives executor loss. Downstream steps benefit from column
    pruning, and Spark plans their joins using the table's actual size.
    """
    return _materialize_to_folder(df, scratch_folder(df.sparkSession))


@contextmanager
def materialized(df: DataFrame) -> Iterator[DataFrame]:
    """Like `materialize`, but clean up on exit so that micro-batches do not accumulate files."""
    with temporary_folder(df.sparkSession) as folder:
        yield _materialize_to_folder(df, folder)


def _materialize_to_folder(df: DataFrame, folder: str) -> DataFrame:
    df.write.parquet(f"{folder}/rows")
    return df.sparkSession.read.schema(df.schema).parquet(f"{folder}/rows")


def scan_parquet(
    spark: SparkSession, paths: Sequence[str], schema: StructType | str
) -> DataFrame:
    """Read Parquet files or directories with an explicit schema and no glob expansion."""
    # Limit listing parallelism; by default Spark launches one task per path.
    settings = {
        "spark.sql.sources.parallelPartitionDiscovery.parallelism": str(
            task_count(spark)
        )
    }
    with default_settings(spark, settings):
        return spark.read.schema(schema).parquet(*map(literal_path, paths))


@contextmanager
def default_settings(spark: SparkSession, settings: dict[str, str]) -> Iterator[None]:
    """Temporarily apply any `settings` that the session has not already set."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    try:
        for key in unset_keys:
            spark.conf.set(key, settings[key])
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


def task_count(spark: SparkSession) -> int:
    """Return the parallelism for work whose size Spark cannot infer from its input rows."""
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    n_tasks = (
        min(shuffle_partitions, _LOCAL_TASKS)
        if _is_local(spark)
        else shuffle_partitions
    )
    return max(spark.sparkContext.defaultParallelism, n_tasks)


def estimated_bytes(df: DataFrame) -> int:
    """Return the optimizer's estimate of the stored size of `df`, which PySpark does not expose."""
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def task_count_for(df: DataFrame, bytes_per_task: int) -> int:
    """Return `task_count`, scaled up to target at most `bytes_per_task` of `estimated_bytes`."""
    min_tasks = task_count(df.sparkSession)
    size_bytes = estimated_bytes(df)
    if size_bytes >= _UNKNOWN_BYTES:
        return min_tasks
    return min(
        max(min_tasks, math.ceil(size_bytes / bytes_per_task)),
        min_tasks * _MAX_TASK_WAVES,
    )

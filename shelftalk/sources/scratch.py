"""Intermediate tables in the cluster's shared directory.

Results that are reused, or that feed the next iteration of a loop, are written as Parquet under
``spark.checkpoint.dir``. Unlike cached data, they survive executor loss, support column pruning and
give the planner accurate size statistics for choosing a join strategy.
"""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession

from shelftalk.session import configured, get_fixed_partition_count, is_local
from shelftalk.sources.filesystem import get_filesystem_and_path

SHARED_DIR_CONFIG_KEY = "spark.checkpoint.dir"

# Upstream shuffle files are no longer needed once a table is written.
_SHUFFLE_CLEANUP_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}

_materialized_dirs: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()
_scoped_dirs: ContextVar[list[str] | None] = ContextVar("made_in_scope", default=None)


def get_shared_dir(spark: SparkSession) -> str:
    """Return the directory shared by all executors. It may be left unset only in local mode."""
    shared_dir = (
        spark.conf.get(SHARED_DIR_CONFIG_KEY, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if shared_dir:
        return shared_dir.rstrip("/")
    if not is_local(spark):
        raise ValueError(
            f"set {SHARED_DIR_CONFIG_KEY} to a folder that all executors share"
        )
    spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="shelftalk-"))
    return spark.sparkContext.getCheckpointDir()


def make_unique_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared directory."""
    return f"{get_shared_dir(spark)}/{prefix}-{uuid.uuid4().hex}"


def create_scratch_dir(spark: SparkSession) -> str:
    """Create a directory that is deleted when its ``scratch_scope`` ends, or else at shutdown."""
    path = make_unique_path(spark, "scratch")
    fs, hadoop_path = get_filesystem_and_path(spark, path)
    fs.mkdirs(hadoop_path)
    created_dirs = _scoped_dirs.get()
    if created_dirs is None:
        fs.deleteOnExit(hadoop_path)
    else:
        created_dirs.append(path)
    return path


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete scratch directories created in the block on exit. Long-running streams need this."""
    created_dirs: list[str] = []
    token = _scoped_dirs.set(created_dirs)
    try:
        yield
    finally:
        _scoped_dirs.reset(token)
        for path in created_dirs:
            _delete_path(spark, path)


def materialize(df: DataFrame, spark: SparkSession | None = None) -> DataFrame:
    """Eagerly write a DataFrame to a scratch table and read it back, truncating its lineage.

    The table is read in the DataFrame's own session unless ``spark`` is given.
    """
    spark = spark or df.sparkSession
    path = create_scratch_dir(spark)
    with configured(df.sparkSession, _SHUFFLE_CLEANUP_SETTINGS):
        df.write.mode("append").parquet(path)
    materialized_df = spark.read.schema(df.schema).parquet(path)
    _materialized_dirs[materialized_df] = path
    return materialized_df


def materialize_bucketed(df: DataFrame, key: str) -> DataFrame:
    """Like ``materialize``, but bucket by ``key`` so grouping or joining on it avoids a shuffle."""
    spark = df.sparkSession
    path = create_scratch_dir(spark)
    table_name = f"scratch_{uuid.uuid4().hex}"
    max_buckets = int(spark.conf.get("spark.sql.sources.bucketing.maxBuckets"))
    num_buckets = min(get_fixed_partition_count(spark), max_buckets)
    with configured(spark, _SHUFFLE_CLEANUP_SETTINGS):
        df.write.bucketBy(num_buckets, key).saveAsTable(
            table_name, format="parquet", path=path
        )
    materialized_df = spark.table(table_name)
    # Safe to drop: the DataFrame is already resolved, and an external table keeps its files.
    spark.sql(f"DROP TABLE {table_name}")
    _materialized_dirs[materialized_df] = path
    return materialized_df


def drop_scratch_tables(*dfs: DataFrame) -> None:
    """Delete scratch tables that are no longer needed. Other DataFrames are ignored."""
    for df in dfs:
        if df in _materialized_dirs:
            _delete_path(df.sparkSession, _materialized_dirs.pop(df))


def _delete_path(spark: SparkSession, path: str) -> None:
    fs, hadoop_path = get_filesystem_and_path(spark, path)
    fs.delete(hadoop_path, True)

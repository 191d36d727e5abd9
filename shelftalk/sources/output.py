"""Write a job's tables, CSV exports and reports to its output directory."""

import json
import logging
from collections.abc import Mapping, Sequence
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count
from pyspark.sql.types import StructType

from shelftalk.operators.profiling import observe_metrics
from shelftalk.sources.csv_files import write_csv
from shelftalk.sources.filesystem import partition_dir_name, write_text_file
from shelftalk.sources.scratch import make_unique_path
from shelftalk.sources.stored_table import StoredTable
from shelftalk.sources.tables import table_path

log = logging.getLogger(__name__)


class Output:
    """A job's output directory, by default a new one under the cluster's shared directory.

    Tables follow the data directory layout, so one job's output can be another job's input.
    """

    def __init__(self, spark: SparkSession, output_dir: str | None, job: str) -> None:
        self.spark = spark
        self.folder = (
            str(output_dir).rstrip("/") if output_dir else make_unique_path(spark, job)
        )
        log.info("%s writes to %s", job, self.folder)

    def path(self, name: str) -> str:
        """Return the path of a file or subdirectory in the output directory."""
        return f"{self.folder}/{name}"

    def table_path(self, name: str) -> str:
        """Return the path of a Parquet table in the output directory."""
        return table_path(self.folder, name)

    def parquet(
        self, name: str, df: DataFrame, partition_by: Sequence[str] = ()
    ) -> DataFrame:
        """Overwrite a Parquet table and return a DataFrame that reads it back."""
        path = self.table_path(name)
        output_df = df.hint("rebalance", *partition_by) if partition_by else df
        output_df.write.mode("overwrite").partitionBy(*partition_by).parquet(path)
        return self.spark.read.schema(df.schema).parquet(path).select(*df.columns)

    def stored_table(
        self,
        name: str,
        schema: StructType,
        keys: Sequence[str],
        partition_by: Sequence[str],
    ) -> StoredTable:
        """Return a Parquet table that supports incremental merges across runs."""
        return StoredTable(
            self.spark, self.table_path(name), schema, keys, partition_by
        )

    def csv(self, name: str, df: DataFrame, partition_by: Sequence[str] = ()) -> int:
        """Write the ``<name>.csv`` directory with ``write_csv`` and return the row count."""
        df, observation = observe_metrics(df, rows=count("*"))
        write_csv(df, self.path(f"{name}.csv"), partition_by)
        return observation.get["rows"]

    def csv_per_group(self, name: str, df: DataFrame, groups_df: DataFrame) -> int:
        """Overwrite a partition of ``<name>.csv`` for each value in single-column ``groups_df``.

        Empty groups get a header-only file. Other groups' partitions are left unchanged.
        """
        (partition_column,) = groups_df.columns
        row_count = self.csv(name, df, [partition_column])
        empty_df = df.drop(partition_column).limit(0)
        for (group,) in groups_df.subtract(
            df.select(partition_column)
        ).toLocalIterator():
            partition_dir = partition_dir_name(self.spark, partition_column, group)
            write_csv(empty_df, self.path(f"{name}.csv/{partition_dir}"))
        return row_count

    def csv_if_nonempty(self, name: str, df: DataFrame) -> int:
        """Like ``csv``, but keep any previous export if the DataFrame is empty."""
        if df.isEmpty():
            log.warning("no rows for %s; any earlier export is kept", name)
            return 0
        return self.csv(name, df)

    def report(self, name: str, metrics: Mapping[str, Any]) -> None:
        """Log a fixed-size set of metrics and write them to ``reports/<name>.json``."""
        log.info("%s: %s", name, json.dumps(metrics))
        write_text_file(
            self.spark, self.path(f"reports/{name}.json"), json.dumps(metrics, indent=2)
        )

    def report_table(self, name: str, df: DataFrame) -> None:
        """Write a report that grows with the data to the ``reports/<name>.csv`` directory."""
        path = self.path(f"reports/{name}.csv")
        write_csv(df, path)
        log.info("%s: see %s", name, path)

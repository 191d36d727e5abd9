"""Crash-safe batch upserts into a partitioned Parquet table."""

from collections.abc import Callable, Sequence
from dataclasses import asdict, dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    collect_set,
    count,
    count_if,
    format_string,
    ifnull,
    lit,
    pmod,
    when,
    xxhash64,
)
from pyspark.sql.types import BooleanType, IntegralType, StructType

from shelftalk.operators.joins import lookup_join, build_key_filter
from shelftalk.operators.profiling import observe_metrics
from shelftalk.schemas import INT, extend_schema
from shelftalk.sources.filesystem import (
    exists,
    move_part_files,
    read_state,
    write_state,
)
from shelftalk.sources.scratch import materialize, drop_scratch_tables

# Compact once pending changes reach this fraction of the table's rows, or this many change sets.
COMPACT_SHARE, COMPACT_SETS = 0.25, 256

# The directory name that Spark uses for a null partition value.
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"

_CREATING = "creating"
_OVERWRITING = "overwriting"
_MOVING = "moving"


def hash_bucket(key: str, num_buckets: int) -> Column:
    """Return a key's hash bucket, for partitioning tables that have no time column."""
    return pmod(xxhash64(key), lit(num_buckets)).cast("int")


@dataclass(frozen=True)
class _TableState:
    """In-progress ``step``, row count, pending changes, and the last merge's ``mark`` and set ID."""

    step: str = ""
    rows: int = 0
    waiting_sets: int = 0
    waiting_rows: int = 0
    mark: int | str | None = None
    last_set: int | None = None


@dataclass(frozen=True)
class StoredTable:
    """A single-writer, merge-on-read Parquet table partitioned by integer columns.

    A merge writes only its change set (the old and new rows of each changed key) to
    ``<path>.journal``. ``read`` applies the pending change sets. ``compact`` writes them to the base
    table, making them visible to other tools. Each step is committed through the journal, so merges
    are atomic, and an interrupted compaction is completed the next time the table is opened.
    """

    spark: SparkSession
    path: str
    schema: StructType
    keys: Sequence[str]
    partition_by: Sequence[str]

    def __post_init__(self) -> None:
        partition_types = [self.schema[name].dataType for name in self.partition_by]
        if not partition_types or not all(
            isinstance(dtype, IntegralType) for dtype in partition_types
        ):
            raise ValueError(
                f"partition columns must be whole numbers, not {partition_types}"
            )

    def exists(self) -> bool:
        """Return whether the table exists and its initial write completed."""
        return self._open() is not None

    def create(
        self, rows: DataFrame, mark: int | str | None = None, *, balanced: bool = False
    ) -> None:
        """Create the table from ``rows``. Skip the shuffle if already ``balanced`` by partition."""
        self._record(_TableState(_CREATING))
        rows, observation = observe_metrics(
            self._laid_out(rows, balanced), rows=count("*")
        )
        self._write(rows, self.path, "static")
        self._record(_TableState(rows=observation.get["rows"], mark=mark))

    def read(self) -> DataFrame:
        """Return the current rows, valid until the next merge; empty if there is no table yet."""
        return self._rows(self._open(), lambda rows: rows)

    def matching(self, keys: DataFrame) -> DataFrame:
        """Return the stored rows that match a row of ``keys`` on all its columns, in one scan."""
        return self._rows(self._open(), build_key_filter(keys))

    def merge(
        self,
        batch_df: DataFrame,
        merge_fn: Callable[[DataFrame], DataFrame] | None = None,
        mark: int | str | None = None,
    ) -> DataFrame:
        """Upsert a batch, or replace its keys' stored rows with ``merge_fn`` applied to them.

        Returns the change set: the old and new rows of each changed key, flagged by ``is_new``.
        Nothing is written if nothing changes. ``mark`` is an idempotency token: if it matches the
        previous merge's, the call is treated as a replay and only returns that merge's change set.
        """
        state = self._open()
        if state is None:
            self.create(merge_fn(self._no_rows()) if merge_fn else batch_df, mark)
            return self._last_changes(_TableState())
        if mark is not None and mark == state.mark:
            return self._last_changes(state)

        old_df = self.matching(batch_df.select(*self.keys))
        if merge_fn:
            old_df = materialize(old_df)
            new_df = materialize(merge_fn(old_df).select(*self.schema.names))
        else:
            new_df = batch_df.select(*self.schema.names)
        metrics = {"rows": count("*"), "new": count_if("is_new")}
        changes_df, observation = observe_metrics(
            self._differing(old_df, new_df), **metrics
        )
        changes_df = materialize(changes_df)
        drop_scratch_tables(old_df, new_df)
        if change_count := observation.get["rows"]:
            set_id = state.waiting_sets
            changes_df.withColumn("set", lit(set_id)).write.parquet(
                self._set(set_id), "overwrite"
            )
            row_count = state.rows + 2 * observation.get["new"] - change_count
            state = _TableState(
                "",
                row_count,
                set_id + 1,
                state.waiting_rows + change_count,
                mark,
                set_id,
            )
            self._record(state)
            if (
                state.waiting_rows >= COMPACT_SHARE * row_count
                or state.waiting_sets >= COMPACT_SETS
            ):
                self.compact()
        return changes_df

    def forget_mark(self) -> None:
        """Clear the idempotency token so the next merge is not treated as a replay."""
        self._record(replace(self._open(), mark=None))

    def compact(self) -> None:
        """Apply pending changes to the affected partitions, writing each row once.

        Unchanged rows are written to a staging directory. The new rows then overwrite the
        partitions, and the staged files are moved in alongside them.
        """
        state = self._open()
        if state and state.waiting_sets:
            changes_df = self._sets(range(state.waiting_sets))
            partition_dirs = self._partitions_of(changes_df)
            affected_df = self._compacted().filter(
                self._partition().isin(partition_dirs)
            )
            self._write(
                self._laid_out(self._without(affected_df, changes_df)),
                self._staying,
                "static",
            )
            self._record(replace(state, step=_OVERWRITING))
            self._open(partition_dirs)

    def _open(self, partition_dirs: Sequence[str] = ()) -> _TableState | None:
        """Complete any unfinished compaction and return the state, or None if there is no table.

        The affected ``partition_dirs`` are derived from the pending changes unless provided.
        """
        state = _TableState(**read_state(self.spark, self._journal))
        if state.step == _CREATING or not exists(self.spark, self.path):
            return None
        if state.step == _OVERWRITING:
            changes_df = self._sets(range(state.waiting_sets))
            latest_df = self._laid_out(self._newest(changes_df, state.waiting_sets))
            latest_df, observation = observe_metrics(
                latest_df, written=collect_set(self._partition())
            )
            self._write(latest_df, self.path, "dynamic")
            empty_df = self._no_rows().drop(*self.partition_by)
            for partition_dir in set(
                partition_dirs or self._partitions_of(changes_df)
            ) - set(observation.get["written"]):
                empty_df.write.parquet(f"{self.path}/{partition_dir}", "overwrite")
            self._record(state := replace(state, step=_MOVING))
        if state.step == _MOVING:
            move_part_files(self.spark, self._staying, self.path)
            self._record(
                state := replace(state, step="", waiting_sets=0, waiting_rows=0)
            )
        return state

    def _rows(
        self, state: _TableState | None, filter_fn: Callable[[DataFrame], DataFrame]
    ) -> DataFrame:
        if state is None:
            return self._no_rows()
        base_df = filter_fn(self._compacted())
        if not state.waiting_sets:
            return base_df
        changes_df = filter_fn(self._sets(range(state.waiting_sets)))
        return self._without(base_df, changes_df).unionByName(
            self._newest(changes_df, state.waiting_sets)
        )

    def _differing(self, old: DataFrame, new: DataFrame) -> DataFrame:
        """Return the old and new rows of each changed key in one pass. Assumes few rows per key."""
        combined_df = old.withColumn("is_new", lit(False)).union(
            new.withColumn("is_new", lit(True))
        )
        key_window = Window.partitionBy(*self.keys)
        row_window = Window.partitionBy(*self.keys, *old.drop(*self.keys).columns)
        return (
            combined_df.repartition(*self.keys)
            .withColumn(
                "_balance", F.sum(when(col("is_new"), 1).otherwise(-1)).over(row_window)
            )
            .withColumn("_differs", bool_or(col("_balance") != 0).over(key_window))
            .filter("_differs")
            .select(*combined_df.columns)
        )

    def _newest(self, changes_df: DataFrame, num_sets: int) -> DataFrame:
        """Return the new rows from each key's latest change across ``num_sets`` change sets."""
        latest_df = changes_df.filter("is_new")
        if num_sets > 1:
            latest_sets_df = changes_df.groupBy(*self.keys).agg(
                F.max("set").alias("set")
            )
            latest_df = lookup_join(
                latest_df, latest_sets_df, latest_sets_df.columns, "left_semi"
            )
        return latest_df.drop("is_new", "set")

    def _without(self, rows: DataFrame, changes_df: DataFrame) -> DataFrame:
        return lookup_join(
            rows, changes_df.select(*self.keys).distinct(), self.keys, "left_anti"
        )

    def _last_changes(self, state: _TableState) -> DataFrame:
        if state.last_set is None:
            return self._compacted().withColumn("is_new", lit(True))
        return self._sets([state.last_set]).drop("set")

    def _compacted(self) -> DataFrame:
        return (
            self.spark.read.schema(self.schema)
            .parquet(self.path)
            .select(*self.schema.names)
        )

    def _sets(self, set_ids: Sequence[int]) -> DataFrame:
        schema = extend_schema(self.schema, is_new=BooleanType(), set=INT)
        return self.spark.read.schema(schema).parquet(*map(self._set, set_ids))

    def _no_rows(self) -> DataFrame:
        null_columns = (
            lit(None).cast(field.dataType).alias(field.name) for field in self.schema
        )
        return self.spark.range(1).select(*null_columns).limit(0)

    def _laid_out(self, rows: DataFrame, balanced: bool = False) -> DataFrame:
        """Rebalance if needed and sort by key, so small-batch lookups skip most Parquet pages."""
        rows = rows.select(*self.schema.names)
        if not balanced:
            rows = rows.hint("rebalance", *self.partition_by)
        return rows.sortWithinPartitions(*self.partition_by, *self.keys)

    def _write(self, rows: DataFrame, path: str, overwrite_mode: str) -> None:
        writer = rows.write.option("partitionOverwriteMode", overwrite_mode)
        writer.parquet(path, "overwrite", list(self.partition_by))

    def _partitions_of(self, rows: DataFrame) -> list[str]:
        return [name for (name,) in rows.select(self._partition()).distinct().collect()]

    def _partition(self) -> Column:
        """Return each row's partition directory, relative to the table path."""
        template = "/".join(f"{name}=%s" for name in self.partition_by)
        values = (col(name).cast("string") for name in self.partition_by)
        return format_string(
            template, *(ifnull(v, lit(_NULL_PARTITION)) for v in values)
        )

    def _record(self, state: _TableState) -> None:
        write_state(self.spark, self._journal, asdict(state))

    def _set(self, set_id: int) -> str:
        return f"{self._journal}/changes-{set_id}"

    @property
    def _staying(self) -> str:
        return f"{self._journal}/staying"

    @property
    def _journal(self) -> str:
        return f"{self.path}.journal"

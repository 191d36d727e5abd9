"""Single-pass data profiling: null counts, summary statistics, frequencies and type inference."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    avg,
    col,
    count,
    count_if,
    desc,
    inline,
    lit,
    stddev_samp,
    struct,
    when,
)
from pyspark.sql.types import StructType

from shelftalk.functions.numbers import decimal_number, finite, whole_number
from shelftalk.operators.ranking import number_rows


def observe_metrics(
    rows: DataFrame, /, **metrics: Column
) -> tuple[DataFrame, Observation]:
    """Attach an Observation that collects ``metrics`` during a write, avoiding a second pass."""
    observation = Observation()
    aggregates = [metric.alias(name) for name, metric in metrics.items()]
    return rows.observe(observation, *aggregates), observation


def null_counts(columns: Sequence[str]) -> dict[str, Column]:
    """Return a null-count aggregate per column. Empty strings and NaN do not count as null."""
    return {name: count_if(col(name).isNull()) for name in columns}


def _summary_statistics(value: Column) -> dict[str, Column]:
    return {
        "value_count": count(value),
        "mean": avg(value),
        "stddev": stddev_samp(value),
        "min_value": F.min(value),
        "max_value": F.max(value),
    }


def _aggregate_by_column(
    rows: DataFrame, metrics: Mapping[str, Mapping[str, Column]]
) -> DataFrame:
    """Aggregate once and return one row per column, with null for metrics that do not apply."""
    metric_names = dict.fromkeys(
        metric for exprs in metrics.values() for metric in exprs
    )
    entries = [
        struct(
            lit(name).alias("column_name"),
            *(exprs.get(metric, lit(None)).alias(metric) for metric in metric_names),
        )
        for name, exprs in metrics.items()
    ]
    return rows.agg(array(*entries).alias("entries")).select(inline("entries"))


def profile_columns(rows: DataFrame, numeric_cols: Sequence[str] = ()) -> DataFrame:
    """Compute row and null counts for all columns, plus summary statistics for ``numeric_cols``."""
    metrics = {
        name: {"row_count": count("*"), "null_count": null_count}
        for name, null_count in null_counts(rows.columns).items()
    }
    for name in numeric_cols:
        metrics[name] |= _summary_statistics(finite(col(name)))
    return _aggregate_by_column(rows, metrics)


def describe_numeric(rows: DataFrame, numeric_cols: Sequence[str]) -> DataFrame:
    """Compute count, mean, sample standard deviation and range of each column's finite values."""
    return _aggregate_by_column(
        rows, {name: _summary_statistics(finite(col(name))) for name in numeric_cols}
    )


def frequencies(rows: DataFrame, column: str, count_col: str) -> DataFrame:
    """Count rows per distinct value of ``column``, including null."""
    return rows.groupBy(column).agg(count("*").alias(count_col))


def frequency_order(column: str, count_col: str) -> list[Column]:
    """Return the sort order for a frequency table: count descending, then value with nulls last."""
    return [desc(count_col), asc_nulls_last(column)]


def sorted_frequencies(rows: DataFrame, column: str, count_col: str) -> DataFrame:
    """Return a frequency table sorted by descending count."""
    return frequencies(rows, column, count_col).orderBy(
        *frequency_order(column, count_col)
    )


def ranked_frequencies(rows: DataFrame, column: str, count_col: str) -> DataFrame:
    """Return a frequency table with each value's rank in ``position``."""
    ranked = number_rows(
        frequencies(rows, column, count_col), frequency_order(column, count_col)
    )
    return ranked.withColumn("position", col("position").cast("int"))


def infer_types(raw_df: DataFrame, schema: StructType) -> DataFrame:
    """Infer the narrowest type for each string column and flag drift from the declared schema."""
    metrics = {
        field.name: {
            "filled": count(field.name),
            "wholes": count(whole_number(col(field.name))),
            "decimals": count(decimal_number(col(field.name))),
            "declared_type": lit(field.dataType.simpleString()),
        }
        for field in schema
    }
    non_null_count = col("filled")
    declared_type = col("declared_type")
    inferred = (
        when(non_null_count == 0, "string")
        .when(col("wholes") == non_null_count, "bigint")
        .when(col("decimals") == non_null_count, "double")
        .otherwise("string")
    )
    is_compatible = (
        (declared_type == "string")
        | (inferred == "bigint")
        | (inferred == declared_type)
    )
    return _aggregate_by_column(raw_df, metrics).select(
        "column_name",
        non_null_count,
        inferred.alias("inferred_type"),
        declared_type,
        (~is_compatible).alias("drifted"),
    )

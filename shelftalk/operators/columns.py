"""Helpers for adding columns that are expensive to compute."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, explode


def with_column_once(df: DataFrame, name: str, value: Column) -> DataFrame:
    """Add a column like ``withColumn``, but evaluate it once per row regardless of downstream use.

    Predicate pushdown inlines a column's expression into each pushed filter, which would parse a
    document several times. Wrapping the expression in a generator prevents this inlining.
    """
    return df.withColumn(name, explode(array(value)))

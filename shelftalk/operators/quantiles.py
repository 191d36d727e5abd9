"""Exact ranks and quantiles from value counts, without collecting a group's values."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, floor, when

from shelftalk.operators.joins import lookup_join
from shelftalk.operators.ordered import with_window_columns, assign_range_blocks


def rank_values(histogram: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Rank each value of a histogram (keys, ``value``, ``count``) within its group.

    Adds ``below``, the count of smaller values in the group, and ``total``, the group size.
    """
    histogram = assign_range_blocks(histogram, keys, ["value"])
    ranked = with_window_columns(
        histogram, keys, ["value"], sums={"below": col("count")}
    ).drop("block")
    totals = histogram.groupBy(*keys).agg(F.sum("count").alias("total"))
    return lookup_join(
        ranked.withColumn("below", col("below") - col("count")), totals, keys
    )


def quantile(probability: float) -> Column:
    """Return an aggregate for the linearly interpolated quantile of a ``rank_values`` group."""
    rank = probability * (col("total") - 1)
    lower = F.max(when(col("below") <= floor(rank), col("value")))
    upper = F.max(when(col("below") <= ceil(rank), col("value")))
    weight = F.max(rank - floor(rank))
    interpolated = lower * (1 - weight) + upper * weight
    return when(lower == upper, lower.cast("double")).otherwise(interpolated)

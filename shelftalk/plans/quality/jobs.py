"""Validate reviews, detect conflicts and reposts, and impute missing catalog values."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_if

from shelftalk.operators import catalog, quality
from shelftalk.operators.profiling import observe_metrics
from shelftalk.plans.inputs import load_catalog, load_raw, load_reviews
from shelftalk.sources.output import Output
from shelftalk.sources.scratch import materialize
from shelftalk.sources.tables import read_table


def validate_reviews(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Validate raw reviews against the catalog; write the valid rows and quarantine the rest."""
    failure_counts = {
        check: count_if(col("problems").contains(check))
        for check in quality.QUALITY_CHECKS
    }
    df, observation = observe_metrics(
        quality.check_reviews(*load_raw(spark, data_dir)), **failure_counts
    )
    checked = materialize(df)

    output = Output(spark, output_dir, "validate_reviews")
    is_valid = col("problems") == ""
    output.parquet("reviews_valid", checked.filter(is_valid).drop("problems"))
    quarantined = output.parquet("reviews_quarantined", checked.filter(~is_valid))
    output.report("failed_checks", observation.get)
    return quarantined


def repairable_skus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find review SKUs that fail the product join only because of padding or a trailing '.0'."""
    return quality.find_repairable_skus(*load_raw(spark, data_dir))


def review_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find review ids with conflicting duplicates, where deduplication loses information."""
    return quality.find_review_conflicts(read_table(spark, data_dir, "reviews_raw"))


def catalog_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each product's catalog review statistics with the collected reviews."""
    reviews = load_reviews(spark, data_dir)
    return quality.reconcile_catalog(reviews, load_catalog(spark, data_dir))


def reposted_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find reviews reposted under a new id, which deduplication by id misses."""
    return quality.find_reposted_reviews(load_reviews(spark, data_dir))


def impute_product_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing prices (category median) and average ratings (category mean) instead of 0."""
    return catalog.impute_measures(load_catalog(spark, data_dir))

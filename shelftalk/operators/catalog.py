"""Deduplicate the product catalog by SKU and impute missing measures."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    avg,
    coalesce,
    col,
    count,
    desc,
    explode,
    isnull,
    lit,
    struct,
)

from shelftalk.functions.numbers import nan_to_null
from shelftalk.functions.products import main_category, is_valid_sku
from shelftalk.operators.joins import lookup_join
from shelftalk.operators.quantiles import quantile, rank_values
from shelftalk.operators.ranking import first_per_key
from shelftalk.schemas import PRODUCTS_RAW
from shelftalk.sources.scratch import materialize


def filter_valid_skus(products: DataFrame) -> DataFrame:
    """Keep rows with a valid SKU."""
    return products.filter(is_valid_sku(col("sku")))


def distinct_skus(products: DataFrame) -> DataFrame:
    """Return the distinct valid SKUs."""
    return filter_valid_skus(products).select("sku").distinct()


def deduplicate_products(products: DataFrame) -> DataFrame:
    """Return one row per valid SKU, with its main category and source row count.

    All values come from the raw row that sorts first (nulls last). NaN measures become null.
    """
    detail_columns = [name for name in PRODUCTS_RAW.names if name != "sku"]
    sort_key = struct(
        *(field for name in detail_columns for field in (isnull(name), col(name)))
    )
    deduplicated = (
        filter_valid_skus(products)
        .groupBy("sku")
        .agg(F.min(sort_key).alias("kept"), count("*").alias("source_rows"))
    )
    return deduplicated.select(
        "sku",
        *(f"kept.{name}" for name in detail_columns),
        main_category(col("kept.category_path")).alias("main_category"),
        "source_rows",
    ).withColumns(
        {
            name: nan_to_null(col(name))
            for name in ("customer_review_average", "regular_price")
        }
    )


def get_latest_products(listed_products: DataFrame) -> DataFrame:
    """Return the most recently ingested version of each product listed in a crawl."""
    newest_first = [desc("response_id"), desc("pos")]
    latest = first_per_key(filter_valid_skus(listed_products), ["sku"], newest_first)
    return latest.select(*PRODUCTS_RAW.names)


def impute_measures(catalog: DataFrame) -> DataFrame:
    """Impute missing prices with the category's exact median and review averages with its mean.

    If the category is unknown or has no values, fall back to the catalog-wide statistic, then to 0.
    """
    price = col("regular_price")
    average = col("customer_review_average")
    products = materialize(catalog.select("sku", "main_category", price, average))

    # Aggregate each product under its own category and under null, the catalog-wide rollup.
    group_keys = array_distinct(array("main_category", lit(None)))
    exploded = products.withColumn("main_category", explode(group_keys))
    price_counts = (
        exploded.filter(price.isNotNull())
        .groupBy("main_category", price.alias("value"))
        .count()
    )
    ranked_prices = rank_values(price_counts, ["main_category"]).groupBy(
        "main_category"
    )
    means = exploded.groupBy("main_category").agg(avg(average).alias("mean"))
    category_stats = materialize(
        lookup_join(
            means, ranked_prices.agg(quantile(0.5).alias("median")), ["main_category"]
        )
    )

    global_stats = category_stats.filter(col("main_category").isNull())
    return lookup_join(products, category_stats, ["main_category"]).select(
        "sku",
        "main_category",
        coalesce(
            price, "median", global_stats.select("median").scalar(), lit(0.0)
        ).alias("regular_price"),
        price.isNull().alias("price_imputed"),
        coalesce(average, "mean", global_stats.select("mean").scalar(), lit(0.0)).alias(
            "customer_review_average"
        ),
        average.isNull().alias("average_imputed"),
    )

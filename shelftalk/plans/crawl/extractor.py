"""Orchestration of a single extraction run and its outputs."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count_if

from shelftalk.operators import extraction, paging
from shelftalk.operators.profiling import observe_metrics
from shelftalk.plans.crawl import landed
from shelftalk.sources.output import Output
from shelftalk.sources.scratch import materialize, drop_scratch_tables


@dataclass(frozen=True)
class Extractor:
    """Exports crawled records as CSV, quarantines failed responses and reports the counts.

    If ``staged``, records are also written as Parquet for downstream stages, because Parquet
    distinguishes nulls from empty strings.
    """

    data_dir: str
    output: Output
    category_ids: list[str] | None
    product_cap: int | None
    staged: bool = False

    def products(self) -> DataFrame:
        """Extract the reviewed products in the target categories."""
        decoded, items = landed.load_target_products(
            self.output.spark, self.data_dir, self.category_ids
        )
        return self._save(
            landed.to_raw_products(items, self.product_cap), decoded, "products"
        )

    def reviews_and_products(self) -> tuple[DataFrame, DataFrame]:
        """Extract the products and then their reviews, returning ``(reviews, products)``."""
        products = self.products()
        decoded = landed.load_decoded(self.output.spark, self.data_dir, "reviews")
        return (
            self._save(
                extraction.extract_reviews(decoded, products), decoded, "reviews"
            ),
            products,
        )

    def _save(self, df: DataFrame, decoded: DataFrame, source: str) -> DataFrame:
        output, name = self.output, f"{source}_raw"
        quarantine(decoded, landed.RESPONSE_TABLES[source], output)
        stored = output.parquet(name, df) if self.staged else materialize(df)
        drop_scratch_tables(decoded)
        output.report(
            f"{source}_collected", {source: output.csv_if_nonempty(name, stored)}
        )
        return stored


def quarantine(decoded: DataFrame, name: str, output: Output) -> DataFrame:
    """Write failed responses to ``failed_<name>`` and report success and error class counts."""
    error_counts = {
        error: count_if(col("error_class") == error) for error in paging.ERROR_CLASSES
    }
    observed, observation = observe_metrics(
        decoded.drop("entries"), good=count_if(paging.is_successful()), **error_counts
    )
    stored = output.parquet(f"failed_{name}", paging.get_failed_responses(observed))
    output.report(name, observation.get)
    return stored

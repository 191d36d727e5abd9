"""Individual card extraction steps, each run over all landed pages."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length

from shelftalk.operators import cards
from shelftalk.plans.inputs import load_pages
from shelftalk.sources.tables import read_table


def scan_html_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the full HTML of every landed page, with its length in code points."""
    return read_table(spark, data_dir, "html_pages").withColumn(
        "length", length("html")
    )


def html_card_title(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each container's title, if present."""
    return cards.explode_containers(load_pages(spark, data_dir)).select(
        "page_id", "card_pos", "title"
    )


def html_card_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each container's price from its price span, falling back to its price div."""
    return cards.explode_containers(load_pages(spark, data_dir)).select(
        "page_id", "card_pos", "price"
    )


def html_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each container's extracted title and price text, one row per element."""
    containers = cards.explode_containers(load_pages(spark, data_dir))
    texts = containers.unpivot(
        ["page_id", "card_pos"], list(cards.CARD_FIELDS), "element", "text"
    )
    return texts.filter(col("text").isNotNull())


def filter_complete_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the containers that have both a title and a price, without saving them."""
    return cards.complete_cards(cards.explode_containers(load_pages(spark, data_dir)))

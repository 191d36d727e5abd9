"""Parse product cards and their prices from another shop's listing pages."""

from dataclasses import replace

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_size,
    arrow_udf,
    coalesce,
    col,
    count,
    desc,
    inline,
    length,
    lit,
    lower,
    max_by,
    min_by,
    posexplode,
    when,
)
from pyspark.sql.types import ArrayType

from shelftalk.functions.numbers import dollar_amount
from shelftalk.functions.text import text_preview, words
from shelftalk.operators import card_markup
from shelftalk.operators.card_markup import (
    CardMarkup,
    extract_class_texts,
    find_containers,
)
from shelftalk.operators.columns import with_column_once
from shelftalk.operators.joins import lookup_join
from shelftalk.operators.ordered import with_window_columns, assign_range_blocks
from shelftalk.operators.ranking import first_per_key
from shelftalk.schemas import TEXT, struct

CARD_FIELDS = ("title", "span_price", "div_price")

HTML_PREVIEW_LENGTH = 2000

cloudpickle.register_pickle_by_value(card_markup)


def parse_pages(
    pages: DataFrame,
    markup: CardMarkup = CardMarkup(),
    title_class: Column | None = None,
) -> DataFrame:
    """Add ``containers``: each page's candidate containers with the text of their ``CARD_FIELDS``.

    Listing pages are not well-formed XML, so they are parsed in Python, one Arrow batch at a time.
    ``title_class`` overrides the markup's title class per page.
    """
    arrow_type = pa.list_(pa.struct([(field, pa.string()) for field in CARD_FIELDS]))

    @arrow_udf(ArrayType(struct(**dict.fromkeys(CARD_FIELDS, TEXT))))
    def parse_containers(html: pa.Array, title_classes: pa.Array) -> pa.Array:
        markups = (
            replace(markup, title_class=name) for name in title_classes.to_pylist()
        )
        containers = [
            find_containers(page.as_py(), page_markup)
            for page, page_markup in zip(html, markups)
        ]
        return pa.array(containers, arrow_type)

    title_class = lit(markup.title_class) if title_class is None else title_class
    return with_column_once(pages, "containers", parse_containers("html", title_class))


def infer_title_classes(pages: DataFrame, titles: DataFrame) -> DataFrame:
    """Return each page's ``title_class`` with the most ``hits`` (divs matching a known title).

    ``titles`` must be distinct. Pages with no matching div are omitted.
    """
    max_length = titles.agg(F.max(length("title"))).first()[0] or 0
    arrow_type = pa.list_(
        pa.struct([("title_class", pa.string()), ("title", pa.string())])
    )

    @arrow_udf(ArrayType(struct(title_class=TEXT, title=TEXT)))
    def parse_divs(html: pa.Array) -> pa.Array:
        return pa.array(
            [extract_class_texts(page.as_py(), max_length) for page in html], arrow_type
        )

    divs = pages.select("page_id", inline(parse_divs("html")))
    hits = (
        lookup_join(divs, titles, ["title"], "left_semi")
        .groupBy("page_id", "title_class")
        .agg(count("*").alias("hits"))
    )
    return first_per_key(hits, ["page_id"], [desc("hits"), "title_class"])


def _price(container: Column) -> Column:
    return coalesce(container["span_price"], container["div_price"])


def _is_complete(container: Column) -> Column:
    return container["title"].isNotNull() & _price(container).isNotNull()


def explode_containers(pages: DataFrame) -> DataFrame:
    """Explode parsed pages into one row per candidate container.

    ``price`` is the text of the price span, falling back to the price div. A container is
    ``complete`` if it has both a title and a price element, even if they are empty.
    """
    page_columns = pages.drop("html", "containers").columns
    exploded = posexplode("containers").alias("offset", "container")
    return pages.select(*page_columns, exploded).select(
        *page_columns,
        (col("offset") + 1).alias("card_pos"),
        "container.*",
        _price(col("container")).alias("price"),
        _is_complete(col("container")).alias("complete"),
    )


def complete_cards(containers: DataFrame) -> DataFrame:
    """Return the title and price of containers that have both."""
    return containers.filter("complete").select("page_id", "card_pos", "title", "price")


def card_yield(pages: DataFrame) -> DataFrame:
    """Count containers and cards per parsed page, with an HTML preview if it has no containers."""
    container_count = array_size("containers").cast("long")
    card_count = array_size(F.filter("containers", _is_complete)).cast("long")
    outcome = (
        when(container_count == 0, "no_containers")
        .when(card_count == 0, "no_cards")
        .otherwise("ok")
    )
    preview = when(container_count == 0, text_preview(col("html"), HTML_PREVIEW_LENGTH))
    return pages.select(
        "page_id",
        "url",
        container_count.alias("containers"),
        card_count.alias("cards"),
        outcome.alias("outcome"),
        preview.alias("html_preview"),
    )


def extract_card_prices(pages: DataFrame) -> DataFrame:
    """Return the first parseable card price for each parsed page and title."""
    priced = explode_containers(pages).withColumn("amount", dollar_amount(col("price")))
    return (
        priced.filter((col("title") != "") & col("amount").isNotNull())
        .groupBy("page_id", "title", "url", "fetched_at")
        .agg(min_by("amount", "card_pos").alias("amount"))
    )


def build_price_history(prices: DataFrame) -> DataFrame:
    """Add each card's previous amount at the same URL and the direction of the price change."""
    window_spec = (["url", "title"], ["fetched_at", "page_id"])
    amount = col("amount")
    previous_amount = col("previous_amount")
    blocks = assign_range_blocks(prices, *window_spec)
    history = with_window_columns(
        blocks, *window_spec, previous={"previous_amount": amount}
    ).drop("block")
    movement = (
        when(previous_amount.isNull(), "first")
        .when(amount > previous_amount, "up")
        .when(amount < previous_amount, "down")
        .otherwise("same")
    )
    return history.withColumn("movement", movement)


def match_catalog(prices: DataFrame, catalog: DataFrame) -> DataFrame:
    """Join each card title's latest amount to the catalog product with the same normalized name."""

    def build_join_key(column_name: str) -> Column:
        return array_join(words(lower(column_name)), " ").alias("wording")

    offers = prices.groupBy("title").agg(
        max_by("amount", F.struct("fetched_at", "page_id")).alias("amount")
    )
    products = (
        catalog.select(build_join_key("name"), "sku", "regular_price")
        .filter(col("wording") != "")
        .groupBy("wording")
        .agg(
            count("*").alias("matches"),
            F.min("sku").alias("sku"),
            min_by("regular_price", "sku").alias("regular_price"),
        )
    )
    price = col("regular_price")
    return (
        lookup_join(offers.select("*", build_join_key("title")), products, ["wording"])
        .drop("wording")
        .fillna(0, ["matches"])
        .withColumn("price_ratio", when(price > 0, col("amount") / price))
    )

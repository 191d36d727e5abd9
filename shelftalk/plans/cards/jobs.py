"""Extract a competitor's product cards, track their prices and match them to the catalog.

Every job takes the competitor's ``markup``, whose fields are exposed as command-line options.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_size, col

from shelftalk.operators import cards
from shelftalk.operators.card_markup import CardMarkup
from shelftalk.operators.profiling import frequencies
from shelftalk.plans.inputs import load_catalog, load_pages
from shelftalk.sources.html_files import read_html_files
from shelftalk.sources.output import Output
from shelftalk.sources.scratch import materialize
from shelftalk.sources.tables import read_table


def extract_cards(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    markup: CardMarkup = CardMarkup(),
) -> DataFrame:
    """Save the title and price of every product card in the ``html_pages`` table as CSV."""
    pages = load_pages(spark, data_dir, markup)
    return _save_cards(pages, Output(spark, output_dir, "extract_cards"))


def extract_cards_from_files(
    spark: SparkSession,
    html_dir: str,
    output_dir: str | None = None,
    *,
    markup: CardMarkup = CardMarkup(),
) -> DataFrame:
    """Save the title and price of every product card in a directory of HTML files as CSV."""
    pages = cards.parse_pages(read_html_files(spark, html_dir), markup)
    return _save_cards(pages, Output(spark, output_dir, "extract_cards_from_files"))


def recover_lost_cards(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    markup: CardMarkup = CardMarkup(),
) -> DataFrame:
    """Reparse pages that yielded no cards with an inferred title class, and save the cards as CSV.

    The renamed CSS class is inferred by matching titles extracted from other pages. A page with no
    recovered cards still has one row in the result.
    """
    output = Output(spark, output_dir, "recover_lost_cards")
    extracted = cards.complete_cards(
        cards.explode_containers(load_pages(spark, data_dir, markup))
    )
    extracted = materialize(extracted.select("page_id", "title"))
    known_titles = extracted.select("title").filter(col("title") != "").distinct()
    pages = read_table(spark, data_dir, "html_pages")
    pages_without_cards = materialize(
        pages.join(extracted.select("page_id").distinct(), "page_id", "left_anti")
    )

    title_classes = materialize(
        cards.infer_title_classes(pages_without_cards, known_titles)
    )
    parsed = cards.parse_pages(
        pages_without_cards.join(title_classes, "page_id"), markup, col("title_class")
    )
    recovered = materialize(cards.complete_cards(cards.explode_containers(parsed)))
    saved_count = output.csv_if_nonempty("recovered_cards", recovered)
    output.report("recovered_cards", {"cards": saved_count})
    output.report_table(
        "title_classes", frequencies(title_classes, "title_class", "pages")
    )
    page_classes = (
        pages_without_cards.select("page_id", "url")
        .join(title_classes, "page_id", "left")
        .fillna(0, ["hits"])
    )
    return page_classes.join(recovered, "page_id", "left")


def html_containers(
    spark: SparkSession, data_dir: str, *, markup: CardMarkup = CardMarkup()
) -> DataFrame:
    """List every candidate container with its extracted fields, to debug missing cards."""
    containers = cards.explode_containers(load_pages(spark, data_dir, markup))
    return containers.select("page_id", "card_pos", *cards.CARD_FIELDS, "complete")


def card_yield(
    spark: SparkSession, data_dir: str, *, markup: CardMarkup = CardMarkup()
) -> DataFrame:
    """Compare container and card counts per page, to detect blocked pages and markup changes."""
    return cards.card_yield(load_pages(spark, data_dir, markup))


def card_price_history(
    spark: SparkSession, data_dir: str, *, markup: CardMarkup = CardMarkup()
) -> DataFrame:
    """Parse price strings and track each card's price across fetches of its page."""
    return cards.build_price_history(
        cards.extract_card_prices(load_pages(spark, data_dir, markup))
    )


def card_catalog_match(
    spark: SparkSession, data_dir: str, *, markup: CardMarkup = CardMarkup()
) -> DataFrame:
    """Match the competitor's cards to the catalog by name and compare the latest prices."""
    prices = cards.extract_card_prices(load_pages(spark, data_dir, markup))
    return cards.match_catalog(prices, load_catalog(spark, data_dir))


def _save_cards(pages: DataFrame, output: Output) -> DataFrame:
    parsed = materialize(pages.select("page_id", "url", "containers"))
    pages_without_containers = parsed.filter(array_size("containers") == 0).drop(
        "containers"
    )
    output.report_table("pages_without_containers", pages_without_containers)
    extracted = cards.complete_cards(cards.explode_containers(parsed))
    output.report("cards", {"cards": output.csv_if_nonempty("cards", extracted)})
    return extracted

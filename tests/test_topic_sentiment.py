"""Test sentiment counts per product and topic."""

from shelftalk.analytics.products import topic_sentiment
from shelftalk.sources.scratch import materialize, drop_scratch_tables
from tests.builders import create_df
from tests.comparison import assert_rows_equal

ENRICHED_SCHEMA = "product_sku string, topic int, topic_words string, sentiment string, review_rating int"


def test_counts_and_labels_every_topic_in_single_pass(spark):
    reviews = [
        ("1", 0, "bulb glow watt", "positive", 5),
        ("1", None, None, "negative", 1),
        (None, 1, "box parcel van", "negative", 1),
    ]
    enriched_df = materialize(create_df(spark, ENRICHED_SCHEMA, reviews))
    counts_df = topic_sentiment(enriched_df, 3)
    drop_scratch_tables(enriched_df)
    assert_rows_equal(
        counts_df,
        [
            ("1", 0, "bulb glow watt", 1, 1, 0, 1, 0, 1.0, 1),
            ("1", 1, "box parcel van", 0, 0, 0, 0, 0, None, 1),
            ("1", 2, None, 0, 0, 0, 0, 0, None, 1),
        ],
    )

"""Test the shuffle behavior of topic modeling and topic reports."""

from shelftalk.models import word_counts
from shelftalk.plans.learning.jobs import review_topics
from tests.builders import create_data_dir, review
from tests.comparison import assert_rows_equal, collect_rows


def test_iterations_shuffle_only_words_exceeding_broadcast_limit(
    spark, tmp_path, configure, shuffles, monkeypatch
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    topic_texts = ["bulb bulb glow glow watt", "box box parcel parcel van"]
    reviews = [
        review(i, review_comment=f"{topic_texts[i % 2]} rare{i}") for i in range(40)
    ]
    data_dir = create_data_dir(tmp_path, reviews_raw=reviews)
    baseline_rows = collect_rows(review_topics(spark, data_dir, count=2))
    review_shuffles = [columns for columns, _ in shuffles if "review_id" in columns]
    assert review_shuffles and not any(
        columns & {"word", "words"} for columns in review_shuffles
    )
    assert len(baseline_rows) == 40

    monkeypatch.setattr(word_counts, "BROADCAST_BYTES", 1000)
    assert_rows_equal(review_topics(spark, data_dir, count=2), baseline_rows)

"""Tests for ML models: held-out quality on the sample data and edge-case handling."""

import json
from collections import Counter, defaultdict
from random import Random

import numpy as np
import pytest
from pyspark.sql.functions import col, when

from shelftalk.models import insights, word_model
from shelftalk.plans.inputs import load_clean
from shelftalk.plans.learning import jobs
from tests.builders import (
    SimulatedCrash,
    add_table_file,
    create_data_dir,
    entry,
    post,
    product,
    report,
    review,
    comment_thread,
)
from tests.comparison import (
    assert_rows_equal,
    query_clean_reviews,
    tokenize_words,
    collect_rows,
)


def test_sentiment_model_is_trained_saved_and_applied_to_forum(
    spark, sample_dir, tmp_path, out
):
    scored = collect_rows(jobs.review_sentiment(spark, sample_dir, str(out)))
    assert len(scored) == sum(
        row["review_id"] is not None for row in query_clean_reviews(sample_dir)
    )
    assert all((p >= 0.5) == (sentiment == "positive") for *_, p, sentiment in scored)
    neg_scores, pos_scores = (
        np.array([row[3] for row in scored if row[1:3] == (True, y)]) for y in (0, 1)
    )
    auc = (np.sign(pos_scores[:, None] - neg_scores).mean() + 1) / 2
    assert auc >= 0.85
    assert report(out, "held_out_quality")["area_under_roc"] == pytest.approx(
        auc, abs=0.01
    )

    forum_dir = create_data_dir(
        tmp_path,
        posts_landed=[
            post("p", title="old"),
            post("p", hour=1, title="EXCELLENT and reliable"),
        ],
        threads=[
            comment_thread(
                "q", entry("c", 0, body="Awful, broken, poor"), entry("d", 1, body=None)
            )
        ],
    )
    forum_df = jobs.forum_sentiment(
        spark, forum_dir, model_dir=str(out / "sentiment_model")
    )
    assert forum_df.filter("p_positive BETWEEN 0 AND 1").count() == 3
    assert_rows_equal(
        forum_df.filter("text IS NOT NULL").select("kind", "subreddit", "sentiment"),
        [("post", "Lamps", "positive"), ("comment", None, "negative")],
    )


def test_sentiment_training_excludes_held_out_reviews(spark, tmp_path):
    def make_review(review_id, comment, rating):
        return review(
            review_id, review_title=None, review_comment=comment, review_rating=rating
        )

    train = [
        make_review(1, "fine", 5),
        make_review(2, "poor", 1),
        make_review(3, None, None),
        make_review(4, " FINE", 3),
    ]
    held_out = [make_review(5 * n, "fine", 1) for n in range(-10, 10)]
    scored_df = jobs.review_sentiment(
        spark, create_data_dir(tmp_path, reviews_raw=train + held_out)
    )
    probs = dict(collect_rows(scored_df, "review_id", "p_positive"))
    assert probs[-5] == probs[4] == probs[1] > 0.5 > probs[2] and 0 < probs[3] < 1


def test_topics_are_balanced_and_labeled_with_distinctive_terms(spark, sample_dir):
    tokens_by_id = {
        row["review_id"]: words
        for row in query_clean_reviews(sample_dir)
        if row["review_id"] is not None
        and (words := set(tokenize_words(row["review_comment"])))
    }
    members = defaultdict(set)
    for review_id, topic, label in collect_rows(jobs.review_topics(spark, sample_dir)):
        members[topic, label].add(review_id)
    assert sorted(topic for topic, _ in members) == list(range(8))
    assert sum(map(len, members.values())) == len(tokens_by_id)

    def compute_doc_freq(word, ids):
        return sum(word in tokens_by_id[review_id] for review_id in ids) / len(ids)

    for (_, label), ids in members.items():
        assert (
            0.01 <= len(ids) / len(tokens_by_id) <= 0.7
            and len(set(label.split(" "))) == 3
        )
        for word in label.split(" "):
            assert compute_doc_freq(word, ids) >= max(
                0.05, 2 * compute_doc_freq(word, tokens_by_id.keys() - ids)
            )


def test_synthetic_topics_are_recovered_despite_filler_phrases(spark, tmp_path):
    rng = Random(1)
    topic_terms = [
        ["bulb", "glow", "watt"],
        ["箱", "courier", "parcel"],
        ["écran", "pixel", "4k"],
    ]
    filler_phrases = ["to be honest", "after a week", "for the price", "so far"]
    reviews = [
        review(None),
        review(-1, review_comment="👍"),
        review(-2, review_comment=None),
    ]
    for review_id in range(300):
        parts = rng.choices(topic_terms[review_id % 3], k=4) + rng.sample(
            filler_phrases, 3
        )
        reviews.append(review(review_id, review_comment=", ".join(parts)))
    assignments = collect_rows(
        jobs.review_topics(
            spark, create_data_dir(tmp_path, reviews_raw=reviews), count=3
        )
    )
    assert len(assignments) == 300
    for review_id, _, label in assignments:
        assert sorted(label.split(" ")) == sorted(topic_terms[review_id % 3])


def test_topic_model_does_not_truncate_large_vocabulary(spark, tmp_path):
    rng, comments = Random(2), []
    for review_id in range(8000):
        rare = [f"t{review_id % 8}rare{rng.randrange(1000)}" for _ in range(2)]
        common = [f"t{review_id % 8}common{i}" for i in range(3)]
        comments.append(
            " ".join([*rare * 3, *common, *rng.sample(["so", "far", "it", "is"], 2)])
        )
    outliers = [f"stray{i}" for i in range(200)]
    reviews = [
        review(review_id, review_comment=text)
        for review_id, text in enumerate(comments + outliers)
    ]
    assignments = sorted(
        collect_rows(
            jobs.review_topics(spark, create_data_dir(tmp_path, reviews_raw=reviews))
        )
    )

    assert len(set(" ".join(comments).split())) > 5000
    for review_id, _, label in assignments[:8000]:
        assert label == " ".join(f"t{review_id % 8}common{i}" for i in range(3))
    assert max(Counter(topic for _, topic, _ in assignments[8000:]).values()) < 50


def test_topic_sentiment_aggregates_predictions_from_both_models(spark, odd_dir):
    topics = {
        row[0]: row[1:] for row in collect_rows(jobs.review_topics(spark, odd_dir))
    }
    sentiments = dict(
        collect_rows(jobs.review_sentiment(spark, odd_dir), "review_id", "sentiment")
    )
    reviews_by_sku = defaultdict(list)
    for row in query_clean_reviews(odd_dir):
        if row["review_id"] in topics and row["product_sku"] is not None:
            reviews_by_sku[row["product_sku"]].append(row)
    expected = []
    for sku, rows in reviews_by_sku.items():
        for topic in range(8):
            topic_rows = [row for row in rows if topics[row["review_id"]][0] == topic]
            num_positive = sum(
                sentiments[row["review_id"]] == "positive" for row in topic_rows
            )
            rating_counts = [
                sum(row["review_rating"] in bucket for row in topic_rows)
                for bucket in ((4, 5), (1, 2))
            ]
            net_sentiment = (
                (2 * num_positive - len(topic_rows)) / len(topic_rows)
                if topic_rows
                else None
            )
            counts = (
                len(topic_rows),
                num_positive,
                len(topic_rows) - num_positive,
                *rating_counts,
            )
            expected.append(
                (
                    sku,
                    topic,
                    dict(topics.values()).get(topic),
                    *counts,
                    net_sentiment,
                    len(rows),
                )
            )
    assert_rows_equal(jobs.topic_sentiment(spark, odd_dir), expected)


def test_categories_are_predicted_for_held_out_products(spark, sample_dir, out):
    rows = collect_rows(jobs.predict_main_category(spark, sample_dir, str(out)))
    is_correct = [
        label == predicted
        for _, held_out, label, predicted in rows
        if held_out and label
    ]
    assert np.mean(is_correct) >= 0.5
    assert report(out, "held_out_accuracy")["accuracy"] == pytest.approx(
        np.mean(is_correct)
    )


def test_categories_come_only_from_training_labels(spark, tmp_path):
    def make_product(sku, name, category=None):
        return product(
            sku, name=name, category_path=category and f"Shop, Home, {category}"
        )

    train = [
        make_product("1", "Red lamp", "Lamps"),
        make_product("2", "Big lamp", "Lamps"),
    ]
    others = [
        make_product("10", " RED LAMP ", "Kites"),
        make_product("3", "!"),
        make_product("4", ""),
        make_product("6", None),
    ]
    data_dir = create_data_dir(tmp_path, products_raw=others)

    def get_predictions():
        return dict(
            collect_rows(
                jobs.predict_main_category(spark, data_dir), "sku", "predicted_category"
            )
        )

    assert get_predictions() == {"10": None, "3": None}
    add_table_file(data_dir, "products_raw", train)
    assert get_predictions() == dict.fromkeys(["1", "2", "10", "3"], "Lamps")


def test_segments_are_compact_and_converged(spark, sample_dir):
    rows = np.array(
        [row[1:] for row in collect_rows(jobs.product_segments(spark, sample_dir))]
    )
    points = np.column_stack([np.log(rows[:, 0]), np.log(rows[:, 1]), rows[:, 2]])
    points, segments = (points - points.mean(0)) / points.std(0), rows[:, 3].astype(int)
    assert set(segments) == set(range(5))
    centroids = np.array([points[segments == i].mean(0) for i in range(5)])
    nearest = ((points[:, None] - centroids) ** 2).sum(2).argmin(1)
    assert (nearest == segments).mean() >= 0.95
    assert ((points - centroids[segments]) ** 2).sum() <= 0.55 * (points**2).sum()


def test_segments_separate_price_tiers_and_skip_invalid_rows(spark, tmp_path):
    prices = [5.0, 5.0, 6.0, 900.0, 950.0, 0.0, None, float("inf")]
    products = [
        product(str(sku), regular_price=price)
        for sku, price in enumerate(prices, start=1)
    ]
    reviews = [review(sku, str(sku)) for sku in range(1, 10)] + [
        review(99, review_rating=None)
    ]
    data_dir = create_data_dir(tmp_path, reviews_raw=reviews, products_raw=products)
    members = defaultdict(set)
    for sku, _, rating_count, _, segment in collect_rows(
        jobs.product_segments(spark, data_dir, count=2)
    ):
        members[segment, rating_count].add(sku)
    assert sorted(map(sorted, members.values())) == [["1", "2", "3"], ["4", "5"]]


def test_debiased_ratings_match_reference_implementation(spark, odd_dir):
    rows = [
        (r["product_sku"], r["reviewer_name"], r["review_rating"])
        for r in query_clean_reviews(odd_dir)
    ]
    rows = [row for row in rows if None not in row]
    global_mean = np.mean([rating for *_, rating in rows])

    def fit_biases(key_index, other_biases):
        residuals = defaultdict(list)
        for row in rows:
            residuals[row[key_index]].append(
                row[2] - global_mean - other_biases.get(row[1 - key_index], 0)
            )
        return {
            key: sum(values) / (len(values) + 5) for key, values in residuals.items()
        }

    reviewer_biases = {}
    for _ in range(10):
        product_biases = fit_biases(0, reviewer_biases)
        reviewer_biases = fit_biases(1, product_biases) | {"anonymous": 0}
    expected = []
    for sku, bias in product_biases.items():
        ratings = [rating for row_sku, _, rating in rows if row_sku == sku]
        expected.append((sku, len(ratings), np.mean(ratings), global_mean + bias))
    assert_rows_equal(jobs.debiased_product_ratings(spark, odd_dir), expected)


@pytest.mark.parametrize("folder", ["sample_dir", "odd_dir"])
def test_recommendations_fill_top_k_with_unseen_products_and_report_hit_rates(
    spark, request, out, folder
):
    data_dir = request.getfixturevalue(folder)
    interactions = [
        (r["submission_time"], r["product_sku"], r["reviewer_name"])
        for r in query_clean_reviews(data_dir)
    ]
    histories = defaultdict(list)
    for _, sku, name in sorted(
        row for row in interactions if None not in row and row[2] != "anonymous"
    ):
        if sku not in histories[name]:
            histories[name].append(sku)
    held_out = {name: skus.pop() for name, skus in histories.items() if len(skus) >= 3}
    popular = Counter(
        sorted(sku for skus in histories.values() for sku in skus)
    ).most_common()

    recommendations = defaultdict(dict)
    for name, position, held_out_sku, sku in collect_rows(
        jobs.recommend_products(spark, data_dir, str(out))
    ):
        assert held_out_sku == held_out[name]
        recommendations[name][sku] = position
    hits = Counter()
    for name, held_out_sku in held_out.items():
        eligible = [sku for sku, _ in popular if sku not in histories[name]]
        assert recommendations[name].keys() <= set(eligible)
        assert sorted(recommendations[name].values()) == list(
            range(1, min(10, len(eligible)) + 1)
        )
        hits.update(
            model=held_out_sku in recommendations[name],
            baseline=held_out_sku in eligible[:10],
        )

    assert report(out, "hit_rates") == {
        name: n / len(held_out) for name, n in hits.items()
    }
    if folder == "sample_dir":
        assert (
            hits["model"] > hits["baseline"]
            and len(set().union(*recommendations.values())) >= 50
        )


def test_recommendations_match_exhaustive_scoring_for_long_histories(spark, tmp_path):
    rng = Random(3)
    category_by_sku = {f"{i:04}": rng.choice("aaabbcd") for i in range(1500)}
    skus = list(category_by_sku)
    lengths = [1500, 1200, 300, *(rng.randint(3, 30) for _ in range(80))]
    histories = {
        f"r{i}": sorted(rng.sample(skus[: 9 * n], n)) for i, n in enumerate(lengths)
    }
    pairs = [(name, sku) for name, history in histories.items() for sku in history]
    data_dir = create_data_dir(
        tmp_path,
        reviews_raw=[
            review(i, sku, reviewer_name=name) for i, (name, sku) in enumerate(pairs)
        ],
        products_raw=[
            product(sku, category_path=f"x, y, {category}")
            for sku, category in category_by_sku.items()
        ],
    )
    popularity = Counter(sku for history in histories.values() for sku in history[:-1])
    category_counts = Counter(category_by_sku[sku] for sku in popularity.elements())
    expected = []
    for name, (*train_skus, held_out) in histories.items():
        affinity = Counter(map(category_by_sku.get, train_skus))
        lift = {
            category: 3 / popularity.total() + affinity[category] / count
            for category, count in category_counts.items()
        }
        candidates = sorted(popularity.keys() - train_skus)
        candidates.sort(
            key=lambda sku: (
                -popularity[sku] * lift[category_by_sku[sku]],
                -popularity[sku],
            )
        )
        expected += [
            (name, rank, held_out, sku)
            for rank, sku in enumerate(candidates[:10], start=1)
        ]
    assert_rows_equal(jobs.recommend_products(spark, data_dir), expected)


def make_stub_model(responses):
    """Return a stub language model factory with synthetic responses keyed by a review's last word."""
    return lambda: lambda prompts: [responses[prompt.split()[-1]] for prompt in prompts]


def test_rerun_prompts_only_for_new_texts_and_invalid_responses(
    spark, tmp_path, out, monkeypatch
):
    comments = ["nice", " NICE", "odd", "mute"]
    reviews = [review(i, review_comment=text) for i, text in enumerate(comments)]
    data_dir = create_data_dir(tmp_path, reviews_raw=reviews)

    def run_insights(responses):
        monkeypatch.setattr(jobs, "resolve_name", lambda _: make_stub_model(responses))
        enriched_df = jobs.generative_review_insights(
            spark, data_dir, str(out), model="a:b", batch_size=2
        )
        return collect_rows(enriched_df.orderBy("review_id"), "sentiment", "topics")

    verbose_response = 'Here you are:\n{"sentiment": "Positive", "topics": ["light", "price"]}\nAnything else?'
    first_run = run_insights(
        {
            "nice": verbose_response,
            "odd": '{"sentiment": "purple", "topics": []}',
            "mute": None,
        }
    )
    assert first_run == [("positive", "light, price")] * 2 + [(None, None)] * 2
    assert report(out, "insights") == {"model": "a:b", "reviews": 4, "answered": 2}

    add_table_file(data_dir, "reviews_raw", [review(9, review_comment="new")])
    mixed_response = json.dumps({"sentiment": "mixed", "topics": []})
    assert (
        run_insights(dict.fromkeys(["odd", "mute", "new"], mixed_response))
        == first_run[:2] + [("mixed", "")] * 3
    )


def test_response_cache_survives_crash_and_is_keyed_by_model_version(
    spark, tmp_path, out, monkeypatch
):
    comments = [f"text{i}" for i in range(40)]
    reviews = [review(i, review_comment=text) for i, text in enumerate(comments)]
    data_dir = create_data_dir(tmp_path, reviews_raw=reviews)
    calls = []
    original_generate = insights.generate

    def run_insights(sentiment, version):
        responses = dict.fromkeys(
            comments, json.dumps({"sentiment": sentiment, "topics": []})
        )
        monkeypatch.setattr(jobs, "resolve_name", lambda _: make_stub_model(responses))
        options = {"model": "a:b", "model_version": version, "prompts_per_commit": 25}
        enriched_df = jobs.generative_review_insights(
            spark, data_dir, str(out), **options
        )
        return {predicted for (predicted,) in collect_rows(enriched_df, "sentiment")}

    def crash_on_second_call(*args):
        calls.append(args)
        if len(calls) == 2:
            raise SimulatedCrash
        return original_generate(*args)

    monkeypatch.setattr(insights, "generate", crash_on_second_call)
    with pytest.raises(SimulatedCrash):
        run_insights("positive", "1")
    assert run_insights("negative", "1") == {"positive", "negative"}
    assert run_insights("mixed", "2") == {"mixed"}


def test_builtin_model_predictions_reflect_latest_fit(spark, tmp_path, out):
    def predict_first_review(rating):
        reviews = [
            review(i, review_comment="odd thing", review_rating=rating)
            for i in range(9)
        ]
        reviews += [review(i, review_rating=6 - rating) for i in range(9, 18)]
        data_dir = create_data_dir(tmp_path / str(rating), reviews_raw=reviews)
        enriched_df = jobs.generative_review_insights(spark, data_dir, str(out))
        return enriched_df.filter("review_id = 0").first().sentiment

    assert [predict_first_review(rating) for rating in (5, 1)] == [
        "positive",
        "negative",
    ]


def test_builtin_model_labels_unrated_reviews(spark, sample_dir):
    reviews_df = insights.with_prompts(load_clean(spark, sample_dir))
    train_rating = when(col("review_year") < 2024, col("review_rating"))
    masked_df = reviews_df.withColumn("review_rating", train_rating)
    labels_df = word_model.label_texts(masked_df, "prompt_key", insights.review_text())
    held_out_df = reviews_df.filter("review_year = 2024").join(labels_df, "prompt_key")
    rows = collect_rows(held_out_df, "review_rating", "sentiment", "topics")
    for rating, sentiment in [(1, "negative"), (5, "positive")]:
        predictions = [
            predicted for row_rating, predicted, _ in rows if row_rating == rating
        ]
        assert predictions.count(sentiment) >= 0.7 * len(predictions)
    assert "battery" in {topic for *_, topics in rows for topic in topics.split(", ")}


@pytest.mark.parametrize("reviews", [0, 1])
@pytest.mark.parametrize(
    "job",
    [
        jobs.review_sentiment,
        jobs.review_topics,
        jobs.product_segments,
        jobs.debiased_product_ratings,
        jobs.generative_review_insights,
    ],
)
def test_models_handle_empty_and_single_row_input(spark, tmp_path, job, reviews):
    data_dir = create_data_dir(
        tmp_path, reviews_raw=[review(1)] * reviews, products_raw=[product("1")]
    )
    rows = collect_rows(job(spark, data_dir))
    assert len(rows) == reviews and not any(None in row for row in rows)

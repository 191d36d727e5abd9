"""Enrich reviews, forum texts and products with model predictions."""

from pkgutil import resolve_name

from pyspark.ml.classification import LogisticRegressionModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    concat_ws,
    count_if,
    lit,
    substring,
    when,
)

from shelftalk.analytics import products as product_reports
from shelftalk.functions.ratings import rating_label
from shelftalk.models import (
    biases,
    categories,
    insights,
    recommender,
    segments,
    sentiment,
    topics,
    word_model,
)
from shelftalk.operators import cleaning, forum, merging
from shelftalk.operators.cleaning import REVIEW_TEXT_COLUMNS
from shelftalk.operators.joins import lookup_join, union_batches
from shelftalk.operators.profiling import observe_metrics
from shelftalk.operators.sizing import size_partitions_for_text
from shelftalk.plans.crawl.landed import load_extract
from shelftalk.plans.inputs import load_catalog, load_clean, load_posts, load_reviews
from shelftalk.schemas import DOUBLE, REVIEWS_CLEAN, TEXT, extend_schema
from shelftalk.sources.output import Output
from shelftalk.sources.scratch import materialize
from shelftalk.sources.tables import read_table

SCORING_ACTIONS = ("scored", "rescored", "reused")
BUILT_IN_MODEL = "built-in word model"

_SENTIMENT_MODEL = "sentiment_model"


def review_sentiment(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    model_dir: str | None = None,
) -> DataFrame:
    """Train a sentiment model on star ratings, score each review's text and write the results.

    Reviews whose id is divisible by 5 are held out for evaluation. The model is saved as
    ``sentiment_model``; pass that directory as ``model_dir`` to score without training.
    """
    output = Output(spark, output_dir, "review_sentiment")
    scored = _store_sentiment(load_clean(spark, data_dir), model_dir, output)
    return scored.select("review_id", "held_out", "label", "p_positive", "sentiment")


def enrich_new_crawl(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    model_dir: str | None = None,
) -> DataFrame:
    """Upsert the landed crawl into the enriched review table, scoring only new or changed text.

    The first run initializes the table from the raw tables and, unless ``model_dir`` is set, trains
    and saves the model. The model is never trained on a crawl. ``action`` indicates whether a
    review was scored for the first time, was rescored after an edit, or kept its existing score.
    """
    output = Output(spark, output_dir, "enrich_new_crawl")
    schema = extend_schema(REVIEWS_CLEAN, p_positive=DOUBLE, sentiment=TEXT)
    table = output.stored_table(
        "reviews_enriched", schema, ["review_id"], cleaning.MONTH_PARTITION_COLUMNS
    )
    if not table.exists():
        table.create(
            _with_sentiment(load_clean(spark, data_dir), model_dir, output),
            balanced=True,
        )
    model = LogisticRegressionModel.load(model_dir or output.path(_SENTIMENT_MODEL))

    def with_scores(batch: DataFrame, existing: DataFrame) -> DataFrame:
        join_keys = ["review_id", *REVIEW_TEXT_COLUMNS]
        joined = batch.join(
            existing.select(*join_keys, "p_positive", "sentiment"), join_keys, "left"
        )
        unscored = joined.filter(col("p_positive").isNull()).select(*batch.columns)
        reused = joined.filter(col("p_positive").isNotNull())
        return union_batches(reused, sentiment.score(model, _build_examples(unscored)))

    crawl = cleaning.clean_reviews(*load_extract(spark, data_dir)).dropna(
        subset=["review_id"]
    )
    with merging.upserting(crawl, table, with_scores) as changes:
        counts = {
            action: count_if(col("action") == action) for action in SCORING_ACTIONS
        }
        merged = table.read().join(changes, "review_id", "left")
        actions, observation = observe_metrics(
            _derive_scoring_actions(merged), **counts
        )
        actions = output.parquet("last_enrichment", actions)
        output.report("actions", observation.get)
        new_reviews = actions.filter(col("action") == "scored").dropna(subset=["label"])
        output.report("new_review_quality", sentiment.quality(new_reviews))
    return actions


def forum_sentiment(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    model_dir: str | None = None,
) -> DataFrame:
    """Score all current posts and comments with the review sentiment model and write the results.

    ``kind`` is 'post' or 'comment'. A post's text is its title and body and its ``position`` is 0.
    Comments with no matching post are retained with a null community.
    """
    output = Output(spark, output_dir, "forum_sentiment")
    if not model_dir:
        examples = _build_examples(load_reviews(spark, data_dir)).select(
            "held_out", "label", "features"
        )
        model_dir = _train_sentiment_model(
            materialize(_filter_training_examples(examples)), output
        )
    model = LogisticRegressionModel.load(model_dir)
    texts = forum.union_posts_and_comments(
        load_posts(spark, data_dir), read_table(spark, data_dir, "threads")
    )
    scored = sentiment.score(model, sentiment.with_features(texts, col("text")))
    return output.parquet("forum_sentiment", scored)


def review_topics(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, *, count: int = 8
) -> DataFrame:
    """Fit a topic model to the comments and write each review's topic and its three-word label."""
    clean = materialize(load_clean(spark, data_dir).dropna(subset=["review_id"]))
    output = Output(spark, output_dir, "review_topics")
    written = output.parquet("reviews_topics", topics.with_topics(clean, count))
    return written.select("review_id", "topic", "topic_words").dropna()


def topic_sentiment(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    count: int = 8,
    model_dir: str | None = None,
) -> DataFrame:
    """Aggregate review sentiment and write one row per product for every topic."""
    output = Output(spark, output_dir, "topic_sentiment")
    scored = _store_sentiment(load_clean(spark, data_dir), model_dir, output)
    enriched = topics.with_topics(scored, count)
    return output.parquet(
        "topic_sentiment", product_reports.topic_sentiment(enriched, count)
    )


def predict_main_category(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Predict each named product's main category, including those with missing or short paths.

    SKUs ending in 0 or 5 are held out of training to evaluate accuracy.
    """
    named_products = load_catalog(spark, data_dir).filter(col("name") != "")
    is_held_out = substring("sku", -1, 1).isin("0", "5").alias("held_out")
    products = materialize(
        named_products.select("sku", is_held_out, "main_category", "name")
    )
    rules = categories.learn_rules(products.filter(~col("held_out")).dropna())

    is_correct = when(
        col("held_out"), col("predicted_category") == col("main_category")
    )
    predictions, observation = observe_metrics(
        categories.predict(rules, products),
        products=F.count(is_correct),
        accuracy=avg(is_correct.cast("int")),
    )
    output = Output(spark, output_dir, "predict_main_category")
    written = output.parquet("predicted_categories", predictions)
    output.report("held_out_accuracy", observation.get)
    return written


def product_segments(
    spark: SparkSession, data_dir: str, *, count: int = 5
) -> DataFrame:
    """Cluster products into segments by price, review volume and rating."""
    return segments.segment_products(load_clean(spark, data_dir), count)


def debiased_product_ratings(
    spark: SparkSession, data_dir: str, *, iterations: int = 10, damping: int = 5
) -> DataFrame:
    """Adjust product ratings for reviewer bias."""
    return biases.compute_debiased_ratings(
        load_reviews(spark, data_dir), iterations, damping
    )


def recommend_products(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, *, top: int = 10
) -> DataFrame:
    """Generate ranked product recommendations for each active reviewer.

    Each reviewer's latest product is held out. The report compares the model's hit rate on those
    products with a popularity baseline.
    """
    output = Output(spark, output_dir, "recommend_products")
    model = recommender.Recommender(load_clean(spark, data_dir))
    recommendations = output.parquet("recommendations", model.recommend(top))
    hit_rates = {
        "model": model.hit_rate(recommendations),
        "baseline": model.baseline_hit_rate(top),
    }
    output.report("hit_rates", hit_rates)
    return recommendations


def generative_review_insights(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    model: str | None = None,
    model_version: str = "",
    batch_size: int = 32,
    prompts_per_commit: int = 1_000_000,
) -> DataFrame:
    """Write every clean review with sentiment and topics generated by a text model.

    ``model`` is the 'module:function' path of a loader that executors call to get an
    ``insights.TextModel``. No language model ships with the package: if none is given, the job
    falls back to a small word model trained on the reviews and notes this in the ``model`` column.

    Responses are cached by model name and ``model_version``, which must change whenever the weights
    do. Later runs only submit new texts and those whose response was invalid. Reviews without a
    valid response are retained with null insights. The word model's output is never cached.
    """
    output = Output(spark, output_dir, "generative_review_insights")
    clean = materialize(load_clean(spark, data_dir))
    reviews = insights.with_prompts(clean)
    if model:
        model_name = f"{model} {model_version}".strip()
        cache_path = output.table_path("model_answers")
        responses = insights.answer_prompts(
            reviews,
            resolve_name(model),
            model_name,
            cache_path,
            batch_size,
            prompts_per_commit,
        )
    else:
        model_name = BUILT_IN_MODEL
        responses = word_model.label_texts(
            reviews, "prompt_key", insights.review_text()
        )
    enriched, observation = observe_metrics(
        lookup_join(reviews, responses, ["prompt_key"]).select(
            *clean.columns, "sentiment", "topics", lit(model_name).alias("model")
        ),
        reviews=F.count("*"),
        answered=F.count("sentiment"),
    )
    with size_partitions_for_text(clean, insights.review_text()):
        written = output.parquet("reviews_insights", enriched)
    output.report("insights", {"model": model_name, **observation.get})
    return written


def _build_examples(clean: DataFrame) -> DataFrame:
    labelled = clean.dropna(subset=["review_id"]).withColumns(
        {
            "held_out": col("review_id") % 5 == 0,
            "label": rating_label(col("review_rating")),
        }
    )
    return sentiment.with_features(
        labelled, concat_ws("\n", "review_title", "review_comment")
    )


def _with_sentiment(
    clean: DataFrame, model_dir: str | None, output: Output
) -> DataFrame:
    """Return the reviews with sentiment scores, rebalanced by month.

    Cleaning leaves all of a popular product's reviews in one partition. Rebalancing removes that
    skew so that a single task does not have to tokenize them all.
    """
    reviews = materialize(
        _build_examples(clean.hint("rebalance", *cleaning.MONTH_PARTITION_COLUMNS))
    )
    model = LogisticRegressionModel.load(
        model_dir or _train_sentiment_model(reviews, output)
    )
    return sentiment.score(model, reviews)


def _store_sentiment(
    clean: DataFrame, model_dir: str | None, output: Output
) -> DataFrame:
    written = output.parquet(
        "reviews_sentiment", _with_sentiment(clean, model_dir, output)
    )
    held_out = written.filter("held_out").dropna(subset=["label"])
    output.report("held_out_quality", sentiment.quality(held_out))
    return written


def _derive_scoring_actions(merged: DataFrame) -> DataFrame:
    """Derive each review's scoring action from its ``change`` type and pre-merge ``stored`` row."""
    is_inserted, is_updated = (
        col("change") == change for change in ("inserted", "updated")
    )
    text_changed = array(*REVIEW_TEXT_COLUMNS) != array(
        *(f"stored.{name}" for name in REVIEW_TEXT_COLUMNS)
    )
    action = (
        when(is_inserted, "scored")
        .when(is_updated & text_changed, "rescored")
        .otherwise("reused")
    )
    previous_score = when(is_inserted | is_updated, col("stored.p_positive")).otherwise(
        col("p_positive")
    )
    return merged.select(
        "review_id",
        action.alias("action"),
        rating_label(col("review_rating")).alias("label"),
        previous_score.alias("previous_p_positive"),
        "p_positive",
        "sentiment",
    )


def _filter_training_examples(examples: DataFrame) -> DataFrame:
    return examples.filter(~col("held_out") & col("label").isNotNull())


def _train_sentiment_model(examples: DataFrame, output: Output) -> str:
    """Train and save a model and return its directory. Reloading it drops the training summary."""
    model_dir = output.path(_SENTIMENT_MODEL)
    sentiment.train(_filter_training_examples(examples)).write().overwrite().save(
        model_dir
    )
    return model_dir

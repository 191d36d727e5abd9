"""Sentiment classification using logistic regression trained on star ratings."""

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count_if,
    lit,
    lower,
    regexp_extract_all,
    when,
)

from shelftalk.functions.text import WORD_PATTERN
from shelftalk.operators.columns import with_column_once

# Terms are hashed into this many features, which fixes the model's size.
NUM_FEATURES = 2**16

# A negation and the word that follows it are tokenized as a single term.
NEGATIONS = ("not", "no", "never", "hardly", "barely", r"\p{L}+n['’]t")

_TERM_PATTERN = rf"(?:(?:{'|'.join(NEGATIONS)}) )?{WORD_PATTERN}"

_MAX_ITERATIONS = 20
_REG_PARAM = 0.001


def with_features(rows: DataFrame, text: Column) -> DataFrame:
    """Add ``features``, a binary vector of the hashed terms in the full text."""
    terms = regexp_extract_all(lower(coalesce(text, lit(""))), lit(_TERM_PATTERN), 0)
    hashing_tf = HashingTF(
        inputCol="_terms", outputCol="features", numFeatures=NUM_FEATURES, binary=True
    )
    return hashing_tf.transform(rows.withColumn("_terms", terms)).drop("_terms")


def train(training_df: DataFrame) -> LogisticRegressionModel:
    """Fit a logistic regression model on ``features`` and a binary (0 or 1) ``label``."""
    # One empty example of each class keeps the model defined when the data lacks a class.
    placeholders = with_features(
        training_df.sparkSession.range(2, numPartitions=1), lit("")
    )
    estimator = LogisticRegression(
        maxIter=_MAX_ITERATIONS, regParam=_REG_PARAM, standardization=False
    )
    return estimator.fit(training_df.select("label", "features").union(placeholders))


def score(model: LogisticRegressionModel, rows: DataFrame) -> DataFrame:
    """Replace ``features`` with ``p_positive`` (the probability of label 1) and ``sentiment``."""
    probability_only_params = {model.rawPredictionCol: "", model.predictionCol: ""}
    predictions = model.transform(rows, probability_only_params)
    scored = with_column_once(
        predictions, "p_positive", vector_to_array("probability")[1]
    )
    return scored.drop("features", "probability").withColumn(
        "sentiment", when(col("p_positive") >= 0.5, "positive").otherwise("negative")
    )


def quality(scored: DataFrame) -> dict[str, float | None]:
    """Compute class counts, accuracy and ROC AUC for scored rows with a ``label``."""
    is_correct = (col("sentiment") == "positive") == (col("label") == 1)
    metrics = scored.agg(
        count_if(col("label") == 1).alias("positive"),
        count_if(col("label") == 0).alias("negative"),
        avg(is_correct.cast("int")).alias("accuracy"),
    ).first()
    auc = None
    if metrics.positive and metrics.negative:
        auc = BinaryClassificationEvaluator(rawPredictionCol="p_positive").evaluate(
            scored
        )
    return {**metrics.asDict(), "area_under_roc": auc}

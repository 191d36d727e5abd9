"""Predict a product's main category from its name using a decision list (Yarowsky, 1994).

Each word defines a rule that predicts its most frequent category, and the most reliable matching
rule is applied. Rules are stored in a DataFrame, so there is no limit on words or categories.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_distinct,
    explode,
    lower,
    max_by,
    struct,
)

from shelftalk.functions.text import words
from shelftalk.operators.joins import lookup_join

# Error pseudo-count added to every rule, so a word seen once cannot outrank a well-supported one.
_CONFIDENCE_SMOOTHING = 2


def _explode_name_words(products: DataFrame) -> DataFrame:
    """Explode names into distinct words, plus an empty word for the majority-category fallback."""
    name_words = array_distinct(words(lower("name")))
    return products.withColumn("word", explode(array_append(name_words, "")))


def learn_rules(training_df: DataFrame) -> DataFrame:
    """Learn one ``rule`` per ``word`` from the ``name`` and ``main_category`` columns."""
    category_counts = (
        _explode_name_words(training_df).groupBy("word", "main_category").count()
    )
    reliability = F.max("count") / (F.sum("count") + _CONFIDENCE_SMOOTHING)
    category = max_by("main_category", struct("count", "main_category"))
    rule = struct(reliability.alias("reliability"), category.alias("category"))
    return category_counts.groupBy("word").agg(rule.alias("rule"))


def predict(rules: DataFrame, products: DataFrame) -> DataFrame:
    """Replace each distinct product's ``name`` with ``predicted_category`` (null if no rules)."""
    return (
        lookup_join(_explode_name_words(products), rules, ["word"])
        .groupBy(*products.drop("name").columns)
        .agg(F.max("rule")["category"].alias("predicted_category"))
    )

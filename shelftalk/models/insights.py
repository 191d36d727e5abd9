"""Batch LLM inference over reviews, run once per distinct text."""

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_join,
    arrow_udf,
    col,
    concat,
    concat_ws,
    from_json,
    lit,
    lower,
    pmod,
    regexp_extract,
    struct,
    when,
    xxhash64,
)

from shelftalk.functions.text import digest
from shelftalk.operators.columns import with_column_once
from shelftalk.operators.ranking import first_per_key
from shelftalk.sources.filesystem import exists
from shelftalk.sources.scratch import materialize, drop_scratch_tables

# Takes a list of prompts and returns one answer per prompt, or None for an unanswered prompt.
TextModel = Callable[[list[str]], list[str | None]]
ModelLoader = Callable[[], TextModel]

INSTRUCTION = (
    "Read the product review below. Answer with one JSON object and nothing else. Its field "
    '"sentiment" is "positive", "negative" or "mixed". Its field "topics" lists up to three '
    "things that the review is about, each in a word or two.\n\nReview:\n"
)

SENTIMENTS = ("positive", "negative", "mixed")

_STORED_ANSWER_SCHEMA = "prompt_key binary, answer string, model string"

_TURNS = 2**31


def review_text() -> Column:
    """Concatenate a cleaned review's title and comment into the model's input text."""
    return concat_ws("\n", "review_title", "review_comment")


def with_prompts(reviews: DataFrame) -> DataFrame:
    """Add a ``prompt`` containing the full review text, and its digest as ``prompt_key``."""
    prompt = concat(lit(INSTRUCTION), review_text())
    return reviews.withColumn("prompt", prompt).withColumn(
        "prompt_key", digest("prompt")
    )


def answer_prompts(
    prompts: DataFrame,
    load_model: ModelLoader,
    model_name: str,
    cache_path: str,
    batch_size: int,
    prompts_per_commit: int,
) -> DataFrame:
    """Return ``sentiment`` and ``topics`` for each ``prompt_key`` with a valid model answer.

    Raw answers are appended to the Parquet directory ``cache_path`` in chunks of about
    ``prompts_per_commit``, so an interrupted run loses at most one chunk. Prompts that already have
    a valid cached answer for the same ``model_name`` are skipped.
    """
    spark = prompts.sparkSession

    def read_valid_answers() -> DataFrame:
        cached_answers = spark.read.schema(_STORED_ANSWER_SCHEMA).parquet(cache_path)
        model_answers = cached_answers.filter(col("model") == model_name)
        parsed = with_column_once(
            model_answers, "insight", parse_answer(col("answer"))
        ).dropna()
        return first_per_key(parsed.select("prompt_key", "insight.*"), ["prompt_key"])

    pending = prompts.select("prompt_key", "prompt").dropDuplicates(["prompt_key"])
    if exists(spark, cache_path):
        pending = pending.join(read_valid_answers(), "prompt_key", "left_anti")
    # Sort by hash slot before writing so each chunk can be read without scanning the others.
    hash_slot = col("turn")
    pending = pending.withColumn("turn", pmod(xxhash64("prompt_key"), _TURNS))
    pending = materialize(pending.sortWithinPartitions(hash_slot))
    num_chunks = pending.count() // prompts_per_commit + 1
    for chunk in range(num_chunks):
        in_chunk = (hash_slot >= _TURNS * chunk // num_chunks) & (
            hash_slot < _TURNS * (chunk + 1) // num_chunks
        )
        answers = generate(
            pending.filter(in_chunk).drop(hash_slot), load_model, batch_size
        )
        answers.withColumn("model", lit(model_name)).write.mode("append").parquet(
            cache_path
        )
    drop_scratch_tables(pending)
    return read_valid_answers()


def generate(prompts: DataFrame, load_model: ModelLoader, batch_size: int) -> DataFrame:
    """Replace ``prompt`` with the model's ``answer``. Each task loads the model once."""

    @arrow_udf("string")
    def generate_answers(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        model = load_model()
        for batch in batches:
            texts = batch.to_pylist()
            minibatches = (
                texts[i : i + batch_size] for i in range(0, len(texts), batch_size)
            )
            yield pa.array(
                [answer for minibatch in minibatches for answer in model(minibatch)],
                pa.string(),
            )

    return with_column_once(prompts, "answer", generate_answers("prompt")).drop(
        "prompt"
    )


def parse_answer(answer: Column) -> Column:
    """Parse ``sentiment`` and ``topics`` from an answer, or return null if it is malformed.

    Text around the JSON object, such as a code fence, is ignored.
    """
    parsed = from_json(
        regexp_extract(answer, r"(?s)\{.*\}", 0),
        "sentiment string, topics array<string>",
    )
    sentiment = lower(parsed["sentiment"]).alias("sentiment")
    is_valid = sentiment.isin(*SENTIMENTS) & parsed["topics"].isNotNull()
    return when(
        is_valid, struct(sentiment, array_join(parsed["topics"], ", ").alias("topics"))
    )

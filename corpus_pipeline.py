"""From raw documents to batches for training: filter, de-duplicate three ways, and pack.

    spark-submit corpus_pipeline.py DATA_DIR OUTPUT_DIR

Each stage takes the Spark session, the previous stage's output, and the data directory. All stages
but the last preserve the input schema. Stages that remove text drop documents with no remaining
words and recompute ``n_chars``.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, struct

from shelftalk.llm import line_dedup, near_dedup, packing, quality, suffix_array_dedup
from shelftalk.llm.corpus import WORD_PATTERN, read_documents, read_labels
from shelftalk.session import build_session
from shelftalk.sources.output import Output
from shelftalk.sources.scratch import create_scratch_dir, scratch_scope


def reject_bad_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that fail the static quality rules or the rules learned from labels."""
    rules = quality.fit_rules(quality.measure(docs), read_labels(spark, sf_dir))
    return quality.drop_rejected(docs, rules)


def remove_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove boilerplate lines that appear across many sources."""
    return _drop_blank_documents(
        line_dedup.remove_boilerplate_lines(_nest_non_text_columns(docs, "source")),
        docs,
    )


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document from each cluster of near-duplicates."""
    return near_dedup.drop_near_duplicates(docs)


def remove_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove passages that also appear in a document with a lower ID."""
    return _drop_blank_documents(
        suffix_array_dedup.remove_repeated_bytes(_nest_non_text_columns(docs)), docs
    )


def pack_batches(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the words of all documents into batches, returning one row per sequence."""
    return packing.assign_bucketed_batches(docs)


STAGES = [
    ("quality_rules", reject_bad_documents),
    ("line_dedup", remove_boilerplate),
    ("near_dedup", drop_near_copies),
    ("suffix_array_dedup", remove_repeated_passages),
    ("packing", pack_batches),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on the documents in ``sf_dir`` and return the batches.

    Each stage's output is written to ``<stage>.parquet`` and read back by the next stage. Without
    ``output_dir``, these tables are temporary and last only for the lifetime of the application.
    """
    output = Output(spark, output_dir or create_scratch_dir(spark), "corpus_pipeline")
    docs = read_documents(spark, sf_dir)
    for name, stage in STAGES:
        with scratch_scope(spark):
            docs = output.parquet(name, stage(spark, docs, sf_dir))
    return docs


def _nest_non_text_columns(docs: DataFrame, *required_cols: str) -> DataFrame:
    """Nest all non-text columns in a struct so that output columns cannot overwrite them."""
    metadata = struct("*").dropFields("text").alias("others")
    return docs.select("doc_id", "text", *required_cols, metadata)


def _drop_blank_documents(deduplicated: DataFrame, docs: DataFrame) -> DataFrame:
    exprs = {name: col("others")[name] for name in docs.columns}
    exprs |= {"text": col("text"), "n_chars": length("text")}
    columns = [
        exprs[field.name].cast(field.dataType).alias(field.name)
        for field in docs.schema
    ]
    return deduplicated.filter(col("text").rlike(WORD_PATTERN)).select(columns)


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("data_dir")
    parser.add_argument("output_dir")
    arguments = parser.parse_args()
    run(build_session("corpus pipeline"), arguments.data_dir, arguments.output_dir)

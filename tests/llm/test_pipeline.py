"""End-to-end tests for the corpus pipeline."""

import random

import pyarrow.parquet as pq

import corpus_pipeline
from tests.comparison import assert_rows_equal
from tests.llm.corpora import (
    to_arrow_table,
    create_corpus_dir,
    replace_random_words,
    generate_text,
    words,
)


def read_stage_tables(output_dir) -> list:
    return [
        pq.read_table(output_dir / f"{name}.parquet")
        for name, _ in corpus_pipeline.STAGES[:-1]
    ]


def test_each_stage_processes_previous_stage_output(spark, tmp_path, out):
    rng = random.Random(0)
    clean_texts = {doc_id: generate_text(rng, 200) for doc_id in range(40)}
    unique_text = generate_text(rng, 200)
    # Add synthetic low-quality texts (one unlabelled), a near-duplicate, a copied passage and boilerplate.
    low_quality_texts = {
        doc_id: generate_text(rng, 200).replace(" ", "### ") for doc_id in range(40, 53)
    }
    texts = (
        clean_texts
        | low_quality_texts
        | {
            60: replace_random_words(rng, clean_texts[20], 1),
            61: f"{unique_text}#{clean_texts[21][:400]}",
        }
    )
    texts |= {doc_id: f"Accept cookies\n{clean_texts[doc_id]}" for doc_id in range(12)}
    texts |= {62: None, 63: "too short"}
    rows = [(doc_id, text, f"site{doc_id}") for doc_id, text in texts.items()]
    labels = [(doc_id, int(doc_id in clean_texts)) for doc_id in range(52)]

    batches_df = corpus_pipeline.run(
        spark, create_corpus_dir(tmp_path, rows + rows[:1], labels), out
    )

    tables = read_stage_tables(out)
    assert all(
        table.column_names == to_arrow_table([]).column_names for table in tables
    )
    assert set(tables[-1]["n_lines"].to_pylist()) == {"n_lines"}
    quality_filtered, line_deduped, near_deduped, substring_deduped = (
        {row["doc_id"]: row["text"] for row in table.to_pylist()} for table in tables
    )
    assert quality_filtered == {
        doc_id: texts[doc_id] for doc_id in (*clean_texts, 60, 61)
    }
    assert line_deduped == quality_filtered | clean_texts
    assert near_deduped == clean_texts | {61: texts[61]}
    assert substring_deduped == clean_texts | {61: f"{unique_text}#"}
    assert_rows_equal(
        batches_df.select("doc_id", "n_tokens"),
        [(doc_id, 200) for doc_id in substring_deduped],
    )


def test_pipeline_handles_edge_case_documents(spark, odd_corpus, out):
    batches = corpus_pipeline.run(spark, odd_corpus, out).toArrow()
    lengths = [
        len(words(text)) for text in read_stage_tables(out)[-1]["text"].to_pylist()
    ]
    assert min(lengths) > 0 and sum(lengths) == sum(batches["n_tokens"].to_pylist())


def test_empty_corpus_produces_no_batches(spark, empty_corpus):
    assert corpus_pipeline.run(spark, empty_corpus).collect() == []

"""Tests for CSV and JSON round trips, output directories and scratch storage."""

from pathlib import Path
from random import Random
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest

from shelftalk.plans.files import jobs, steps
from shelftalk.sources import scratch
from shelftalk.sources.csv_files import write_csv
from shelftalk.sources.tables import read_table
from tests.builders import at, read_csv_records, create_data_dir, post, review
from tests.comparison import assert_rows_equal, collect_rows

SPECIAL_STRINGS = [
    *"\"\\,\n\r\t #'\x00",
    chr(0xFEFF),
    chr(0x2028),
    "\r\n",
    '""',
    "null",
    "é",
    "👍",
    "a",
]


def generate_edge_case_texts(count):
    rng = Random(5)
    return SPECIAL_STRINGS + [
        "".join(rng.choices(SPECIAL_STRINGS, k=rng.randint(2, 5))) for _ in range(count)
    ]


def csv_files(dataset, *contents):
    return [
        {"file_id": i, "dataset": dataset, "content": text}
        for i, text in enumerate(contents)
    ]


def test_csv_round_trip_preserves_values(spark, tmp_path, out):
    texts = [*generate_edge_case_texts(1500), "long " * 20_000]
    ratings = [float("nan"), float("-inf"), 1e-7]
    reviews = [
        review(None, text, review_comment=text, submission_time=text) for text in texts
    ]
    reviews += [review(2**63 - 1, "007", review_rating=rating) for rating in ratings]
    data_dir = create_data_dir(tmp_path, reviews_raw=[*reviews, {}])
    exported_df = jobs.export_raw_csv(spark, data_dir, str(out))

    assert_rows_equal(
        exported_df, collect_rows(read_table(spark, data_dir, "reviews_raw"))
    )
    comments = [
        record["review_comment"] for record in read_csv_records(out / "reviews_raw.csv")
    ]
    assert comments[: len(texts)] == texts


@pytest.mark.parametrize(
    ("asked", "sizes"), [(0, [50_000, 100_000]), (60_000, [30_000, 60_000, 60_000])]
)
def test_large_partition_is_split_into_multiple_files(
    spark, out, configure, asked, sizes
):
    configure({"spark.sql.files.maxRecordsPerFile": str(asked)})
    write_csv(spark.range(150_000, numPartitions=1), str(out))
    assert (
        sorted(path.read_text().count("\n") - 1 for path in out.glob("part-*")) == sizes
    )
    assert [int(record["id"]) for record in read_csv_records(out)] == list(
        range(150_000)
    )


def test_empty_input_preserves_previous_export(spark, tmp_path, out):
    jobs.export_raw_csv(
        spark, create_data_dir(tmp_path / "full", reviews_raw=[review(1)]), str(out)
    )
    assert (
        jobs.export_raw_csv(
            spark, create_data_dir(tmp_path / "empty"), str(out)
        ).count()
        == 0
    )
    assert len(read_csv_records(out / "reviews_raw.csv")) == 1


def test_json_lines_round_trip_preserves_values(spark, tmp_path):
    posts = [
        post("p", title=text, fetched_at=at(microseconds=i), created_utc=i / 3)
        for i, text in enumerate([*generate_edge_case_texts(300), "", None])
    ]
    data_dir = create_data_dir(tmp_path, posts_landed=posts)
    columns = ["title", "created_utc", "fetched_at"]
    expected = collect_rows(read_table(spark, data_dir, "posts_landed"), *columns)
    assert_rows_equal(
        collect_rows(jobs.scan_posts(spark, data_dir), *columns), expected
    )


def test_malformed_records_are_flagged_and_kept(spark, tmp_path):
    # These synthetic records are intentionally malformed.
    content = "header\n1,a,,,5,,\n\n2,b\n3,c,,,,,,extra\n4.0,d,,,,,\n5,e,,,five,,"
    data_dir = create_data_dir(tmp_path, csv_files=csv_files("reviews", content))
    scanned_df = jobs.scan_review_csv(spark, data_dir)
    expected = [(1, False), (2, True), (3, True), (None, True), (5, True)]
    assert_rows_equal(scanned_df.select("review_id", "malformed"), expected)
    assert scanned_df.filter("malformed").count() == 4


def test_unclosed_quote_does_not_affect_other_files(spark, tmp_path):
    contents = [
        'header\n1,"cut off',
        'header\r\n2,"whole"\r\n',
        'header\n3,a"b\n4,"c ""d""\n\n',
    ]
    data_dir = create_data_dir(
        tmp_path, csv_files=csv_files("products", *contents * 10)
    )
    expected = [("1", "cut off"), ("2", "whole"), ("3", 'a"b'), ("4", 'c "d"\n\n')]
    assert_rows_equal(
        jobs.scan_product_csv(spark, data_dir).select("sku", "name"), expected * 10
    )


def test_large_file_is_read_without_truncation(spark, tmp_path):
    files = csv_files(
        "products", "header\n" + '1,"a ""name"""\n' * 80_000 + '2,"cut off'
    )
    scanned_df = jobs.scan_product_csv(
        spark, create_data_dir(tmp_path, csv_files=files)
    )
    assert_rows_equal(
        scanned_df.groupBy("name").count(), [('a "name"', 80_000), ("cut off", 1)]
    )


def test_schema_inference_uses_all_files(spark, tmp_path):
    files = csv_files(
        "products", 'sku,name,count\n1,"a,\nb",2\n', "sku,name,count\n2,,2.5\n"
    )
    scanned_df = steps.scan_csv_infer(spark, create_data_dir(tmp_path, csv_files=files))
    assert scanned_df.dtypes == [
        ("sku", "int"),
        ("name", "string"),
        ("count", "double"),
    ]
    assert_rows_equal(scanned_df, [(1, "a,\nb", 2.0), (2, None, 2.5)])


def test_scratch_tables_use_configured_dir_and_are_dropped_on_scope_exit(spark):
    def get_table_dir(df):
        return Path(urlparse(df.inputFiles()[0]).path).parent

    outer_dir = get_table_dir(scratch.materialize(spark.range(3)))
    with scratch.scratch_scope(spark):
        scoped_dir = get_table_dir(scratch.materialize(spark.range(3)))
    assert scoped_dir.parent == Path(urlparse(scratch.get_shared_dir(spark)).path)
    assert outer_dir.exists() and not scoped_dir.exists()

    bucketed_df = scratch.materialize_bucketed(spark.range(3), "id")
    bucketed_dir = get_table_dir(bucketed_df)
    scratch.drop_scratch_tables(bucketed_df, spark.read.parquet(str(outer_dir)))
    assert (
        outer_dir.exists()
        and not bucketed_dir.exists()
        and not spark.catalog.listTables()
    )


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_shared_checkpoint_dir(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        scratch.get_shared_dir(SimpleNamespace(conf={}, sparkContext=context))
    session = SimpleNamespace(
        conf={"spark.checkpoint.dir": "hdfs:///shared/"}, sparkContext=context
    )
    assert scratch.get_shared_dir(session) == "hdfs:///shared"

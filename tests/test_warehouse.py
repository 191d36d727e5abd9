"""Test stored table idempotency and crash recovery, and the star schema's key checks."""

from itertools import count

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import spark_partition_id
from pyspark.sql.types import StructType

from shelftalk.analytics.star_schema import count_key_violations
from shelftalk.models import sentiment
from shelftalk.operators.merging import upserting
from shelftalk.plans.learning.jobs import enrich_new_crawl
from shelftalk.plans.warehouse import jobs
from shelftalk.sources import stored_table
from shelftalk.sources.filesystem import read_state, write_state
from shelftalk.sources.stored_table import StoredTable
from tests.builders import (
    SimulatedCrash,
    at,
    create_data_dir,
    create_df,
    landed,
    page,
    product,
    product_item,
    report,
    review,
)
from tests.comparison import assert_rows_equal, collect_rows

ROW_SCHEMA = "id int, value string, month int"
INITIAL_ROWS = [
    (1, "old", 1),
    (2, "old", 2),
    (3, "old", 2),
    (4, "old", 4),
    (None, "old", None),
]
BATCH_ROWS = [(1, "moved", 2), (2, "new", 2), (5, "new", 5), (None, "moved", 5)]
MERGED_ROWS = [*BATCH_ROWS, (3, "old", 2), (4, "old", 4)]


@pytest.fixture
def stored(spark, tmp_path):
    return StoredTable(
        spark,
        str(tmp_path / "table"),
        StructType.fromDDL(ROW_SCHEMA),
        ["id"],
        ["month"],
    )


def crash_before_state_write(patch, call_number):
    call_counter = count(1)

    def write_or_crash(*args):
        if next(call_counter) == call_number:
            raise SimulatedCrash
        write_state(*args)

    patch.setattr(stored_table, "write_state", write_or_crash)


def get_file_mtimes(directory):
    return {
        path: path.stat().st_mtime_ns for path in directory.rglob("*") if path.is_file()
    }


def test_merge_moves_rows_and_rewrites_only_changed_partitions(spark, stored, tmp_path):
    stored.merge(create_df(spark, ROW_SCHEMA, INITIAL_ROWS))
    partition_mtimes = get_file_mtimes(tmp_path / "table/month=4")
    stored.merge(create_df(spark, ROW_SCHEMA, BATCH_ROWS))
    assert_rows_equal(spark.read.parquet(stored.path), MERGED_ROWS)
    assert get_file_mtimes(tmp_path / "table/month=4") == partition_mtimes

    all_mtimes = get_file_mtimes(tmp_path)
    for noop_batch in (BATCH_ROWS, []):
        assert stored.merge(create_df(spark, ROW_SCHEMA, noop_batch)).isEmpty()
    assert get_file_mtimes(tmp_path) == all_mtimes


def test_small_merges_write_only_deltas_and_compaction_writes_each_row_once(
    spark, stored, tmp_path, monkeypatch
):
    rows = {row_id: (row_id, "old", row_id % 4) for row_id in range(100)}
    stored.create(create_df(spark, ROW_SCHEMA, list(rows.values())))
    table_mtimes = get_file_mtimes(tmp_path / "table")
    written_counts = []
    original_write = StoredTable._write

    def spy_write(table, df, *args):
        written_counts.append(df.count())
        original_write(table, df, *args)

    monkeypatch.setattr(StoredTable, "_write", spy_write)
    stored.merge(
        create_df(spark, ROW_SCHEMA, [(0, "first", 1), (4, "gone", 0), (200, "new", 1)])
    )
    stored.merge(create_df(spark, ROW_SCHEMA, [(0, "second", 7)]))
    stored.merge(
        create_df(spark, "id int", [(4,)]), lambda existing_df: existing_df.limit(0)
    )
    expected = list((rows | {0: (0, "second", 7), 4: (200, "new", 1)}).values())
    assert_rows_equal(stored.read(), expected)
    assert get_file_mtimes(tmp_path / "table") == table_mtimes

    stored.compact()
    assert_rows_equal(spark.read.parquet(stored.path), expected)
    assert sum(written_counts) == sum(month in (0, 1, 7) for *_, month in expected)


def test_small_batch_keys_are_pushed_down_to_single_table_scan(spark, stored, capsys):
    stored.create(create_df(spark, ROW_SCHEMA, INITIAL_ROWS))
    matched_df = stored.matching(create_df(spark, "id int", [(4,), (9,), (None,)]))
    matched_df.explain("formatted")
    plan = capsys.readouterr().out
    assert plan.count("PushedFilters") == 1 and "In(id, " in plan
    assert_rows_equal(matched_df, [(4, "old", 4), (None, "old", None)])
    assert_rows_equal(
        stored.matching(spark.range(3, 2000)), [(3, "old", 2), (4, "old", 4)]
    )


def test_matching_finds_keys_after_heavily_duplicated_key(spark, stored):
    stored.create(create_df(spark, ROW_SCHEMA, INITIAL_ROWS))
    keys_df = create_df(spark, "id int", [(4,)] * 2000 + [(1,), (None,)])
    assert_rows_equal(
        stored.matching(keys_df), [(4, "old", 4), (1, "old", 1), (None, "old", None)]
    )


def test_upsert_scans_batch_and_changes_once_per_use(
    spark, stored, capsys, monkeypatch
):
    stored.create(create_df(spark, ROW_SCHEMA, INITIAL_ROWS))
    scan_counts, df_class = [], type(spark.range(0))
    get_writer = df_class.write.fget

    def spy_write(df):
        df.explain()
        scan_counts.append(capsys.readouterr().out.count("FileScan"))
        return get_writer(df)

    monkeypatch.setattr(df_class, "write", property(spy_write))
    with upserting(
        create_df(spark, ROW_SCHEMA, [*BATCH_ROWS, (4, "old", 4)]), stored
    ) as changes_df:
        changes_df.write.save(format="noop", mode="append")
        assert_rows_equal(
            changes_df.select("id", "change", "stored.value"),
            [
                *((key, "updated", "old") for key in (1, 2, None)),
                *((4, "unchanged", None), (5, "inserted", None)),
            ],
        )
    assert max(scan_counts) <= 2 and sum(scan_counts) <= 8
    assert_rows_equal(spark.read.parquet(stored.path), MERGED_ROWS)


def test_merge_changes_key_only_if_row_values_or_counts_differ(spark, tmp_path):
    schema = "id int, value double, month int"
    nan = float("nan")
    table = StoredTable(
        spark, str(tmp_path / "table"), StructType.fromDDL(schema), ["id"], ["month"]
    )
    unchanged_rows = [
        (1, nan, 1),
        (2, None, None),
        (None, 1.0, 1),
        (3, 1.0, 1),
        (3, 1.0, 1),
        (3, 2.0, 2),
    ]
    old_rows = [(4, 1.0, 1), (4, 1.0, 1), (5, 1.0, 1), (5, 2.0, 3), (6, None, 1)]
    new_rows = [
        (4, 1.0, 1),
        (5, 1.0, 1),
        (5, 3.0, 1),
        (6, nan, 1),
        (7, 1.0, 1),
        (7, 1.0, 1),
    ]
    table.create(create_df(spark, schema, [*unchanged_rows, *old_rows, (8, 0.0, 1)]))
    changes_df = table.merge(
        create_df(spark, schema, [*unchanged_rows, *new_rows, (8, -0.0, 1)])
    )
    assert_rows_equal(
        changes_df,
        [(*row, False) for row in old_rows] + [(*row, True) for row in new_rows],
    )
    assert_rows_equal(table.read(), [*unchanged_rows, *new_rows, (8, 0.0, 1)])


def test_merged_files_are_sorted_by_key(spark, stored, tmp_path, configure):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    stored.create(create_df(spark, ROW_SCHEMA, [(0, "old", 0)]))
    stored.merge(
        create_df(
            spark, ROW_SCHEMA, [(row_id, "new", row_id % 2) for row_id in range(200)]
        )
    )
    ids_per_file = [
        pq.read_table(path)["id"].to_pylist()
        for path in tmp_path.glob("table/*/*.parquet")
    ]
    assert sum(map(len, ids_per_file)) == 200 and all(
        ids == sorted(ids) for ids in ids_per_file
    )


def test_rejects_string_partition_column(spark, stored):
    with pytest.raises(ValueError, match="whole numbers"):
        StoredTable(spark, stored.path, stored.schema, ["id"], ["value"])


def test_table_is_empty_after_interrupted_first_write(spark, stored, monkeypatch):
    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        crash_before_state_write(patch, 2)
        stored.merge(create_df(spark, ROW_SCHEMA, INITIAL_ROWS))
    assert not stored.exists() and stored.read().count() == 0
    stored.merge(create_df(spark, ROW_SCHEMA, BATCH_ROWS))
    assert_rows_equal(stored.read(), BATCH_ROWS)


@pytest.mark.parametrize("step", [1, 2, 3, 4])
def test_interrupted_merge_is_atomic(spark, stored, monkeypatch, step):
    stored.create(create_df(spark, ROW_SCHEMA, INITIAL_ROWS))
    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        crash_before_state_write(patch, step)
        stored.merge(create_df(spark, ROW_SCHEMA, BATCH_ROWS))
    assert_rows_equal(stored.read(), INITIAL_ROWS if step == 1 else MERGED_ROWS)


def test_partition_lost_during_merge_is_restored(spark, stored, monkeypatch):
    original_write = StoredTable._write

    def truncate_partition_and_crash(table, df, path, mode):
        if path != stored.path:
            return original_write(table, df, path, mode)
        create_df(spark, "id int", []).write.mode("overwrite").parquet(
            f"{stored.path}/month=2"
        )
        raise SimulatedCrash

    stored.create(create_df(spark, ROW_SCHEMA, INITIAL_ROWS))
    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(StoredTable, "_write", truncate_partition_and_crash)
        stored.merge(create_df(spark, ROW_SCHEMA, BATCH_ROWS))
    assert_rows_equal(stored.read(), MERGED_ROWS)


def test_truncated_state_file_falls_back_to_previous_state(spark, tmp_path):
    for step in ("one", "two", "three"):
        write_state(spark, str(tmp_path), {"step": step})
    (tmp_path / "state-1.json").write_text("")
    assert read_state(spark, str(tmp_path)) == {"step": "two"}


@pytest.fixture
def newer_crawl(tmp_path):
    reviews = [
        {"id": 1, "sku": 1, "submissionTime": "2025-01-01"},
        {"id": 3},
        {"id": None},
    ]
    return create_data_dir(
        tmp_path,
        reviews_raw=[review(1), review(2, submission_time=None), review(None)],
        products_raw=[product("1"), product("2")],
        categories=[{"category": "Lamps", "category_id": "lamps"}],
        product_responses=landed(
            page("all", 1, products=[product_item(1), product_item(3)])
        ),
        review_responses=landed(page("1", 1, reviews=reviews)),
    )


def test_review_upsert_is_idempotent(spark, newer_crawl, out):
    first_run_rows = collect_rows(
        jobs.upsert_clean_reviews(spark, newer_crawl, str(out))
    )
    assert sorted(row[-1] for row in first_run_rows) == ["inserted", "kept", "updated"]
    assert report(out, "merge") == {"inserted": 1, "updated": 1, "unchanged": 0}
    assert (out / "reviews_current.parquet/review_year=2025/review_month=1").is_dir()

    rerun_df = jobs.upsert_clean_reviews(spark, newer_crawl, str(out))
    assert_rows_equal(rerun_df.drop("change"), [row[:-1] for row in first_run_rows])
    assert report(out, "merge") == {"inserted": 0, "updated": 0, "unchanged": 2}


def test_product_upsert_is_idempotent(spark, newer_crawl, out):
    first_run_rows = collect_rows(jobs.upsert_products(spark, newer_crawl, str(out)))
    assert {row[-2:] for row in first_run_rows} == {
        ("updated", 10.0),
        ("kept", 10.0),
        ("inserted", None),
    }

    rerun_df = jobs.upsert_products(spark, newer_crawl, str(out))
    assert_rows_equal(
        rerun_df.drop("change", "previous_price"), [row[:-2] for row in first_run_rows]
    )
    assert report(out, "merge") == {"inserted": 0, "updated": 0, "unchanged": 2}


@pytest.mark.parametrize("step", [4, 6, 7])
def test_retried_upsert_reports_same_changes_as_uninterrupted_run(
    spark, newer_crawl, out, monkeypatch, step
):
    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        crash_before_state_write(patch, step)
        jobs.upsert_products(spark, newer_crawl, str(out))
    merged_df = jobs.upsert_products(spark, newer_crawl, str(out))
    assert_rows_equal(
        merged_df.select("sku", "change", "previous_price"),
        [("1", "updated", 10.0), ("2", "kept", 10.0), ("3", "inserted", None)],
    )
    assert report(out, "merge") == {"inserted": 1, "updated": 1, "unchanged": 0}


def test_only_complete_listings_withdraw_reviews_even_after_crash(
    spark, tmp_path, out, monkeypatch
):
    skus = ["whole", "whole", "whole", "short", "empty", "drifting", None]
    data_dir = create_data_dir(
        tmp_path,
        reviews_raw=[
            review(None, "whole"),
            *(review(i, sku) for i, sku in enumerate(skus)),
        ],
        review_responses=landed(
            page("whole", 1, 2, total=2, reviews=[{"id": 0}, {"id": None}]),
            page("whole", 2, 2, total=2, reviews=[{"id": 0}, {"id": 50}]),
            page("empty", 1, reviews=[]),
            page("short", 1, total=2, reviews=[{"id": 2}]),
            page("drifting", 1, 2, total=2, reviews=[{"id": 60}]),
            page("drifting", 2, 2, total=1, reviews=[]),
        ),
    )
    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        crash_before_state_write(patch, 5)
        jobs.retire_withdrawn_reviews(spark, data_dir, str(out))
    statuses_df = jobs.retire_withdrawn_reviews(spark, data_dir, str(out))
    assert_rows_equal(
        statuses_df.select("review_id", "status", "withdrawn_at"),
        [
            *((1, "withdrawn", at(minutes=14)), (4, "withdrawn", at(minutes=21))),
            *((review_id, "listed", None) for review_id in (0, 2)),
            *((review_id, "unchecked", None) for review_id in (3, 5, 6)),
        ],
    )
    assert report(out, "statuses") == {"listed": 2, "withdrawn": 2, "unchecked": 3}
    assert spark.read.parquet(str(out / "reviews_current.parquet")).count() == 5


def test_enrichment_scores_only_new_or_changed_text(spark, tmp_path, out, monkeypatch):
    existing_comments = {1: "great", 2: "awful", 3: "great", 4: "awful"}
    crawled_comments = {1: " GREAT", 2: "great", 9: "awful"}
    reviews = [
        {"id": i, "sku": 1, "title": "Title", "comment": c}
        for i, c in crawled_comments.items()
    ]
    data_dir = create_data_dir(
        tmp_path,
        reviews_raw=[
            review(i, review_comment=text, review_rating=5 if text == "great" else 1)
            for i, text in existing_comments.items()
        ],
        categories=[{"category": "Lamps", "category_id": "lamps"}],
        product_responses=landed(page("all", 1, products=[product_item(1)])),
        review_responses=landed(page("1", 1, reviews=reviews)),
    )
    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        crash_before_state_write(patch, 6)
        enrich_new_crawl(spark, data_dir, str(out))
    first_run_rows = sorted(collect_rows(enrich_new_crawl(spark, data_dir, str(out))))
    high_score = first_run_rows[2][4]
    low_score = first_run_rows[3][4]
    assert first_run_rows == [
        (1, "reused", None, high_score, high_score, "positive"),
        (2, "rescored", None, low_score, high_score, "positive"),
        (3, "reused", 1, high_score, high_score, "positive"),
        (4, "reused", 0, low_score, low_score, "negative"),
        (9, "scored", None, None, low_score, "negative"),
    ]
    assert report(out, "actions") == {"scored": 1, "rescored": 1, "reused": 3}

    rerun_df = enrich_new_crawl(spark, data_dir, str(out)).select(
        "review_id", "action", "p_positive"
    )
    assert_rows_equal(rerun_df, [(row[0], "reused", row[4]) for row in first_run_rows])


def test_hot_product_text_is_tokenized_across_multiple_tasks(
    spark, tmp_path, configure, monkeypatch
):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        }
    )
    reviews = [
        review(i, submission_time=f"{1900 + i}-05-01T00:00:00") for i in range(120)
    ]
    partition_sizes = []

    def record_sizes_and_crash(df, text):
        partition_sizes.extend(
            size for _, size in df.groupBy(spark_partition_id()).count().collect()
        )
        raise SimulatedCrash

    monkeypatch.setattr(sentiment, "with_features", record_sizes_and_crash)
    data_dir = create_data_dir(
        tmp_path, reviews_raw=reviews, products_raw=[product("1")]
    )
    with pytest.raises(SimulatedCrash):
        enrich_new_crawl(spark, data_dir)
    assert sum(partition_sizes) == 120 and max(partition_sizes) < 60


def test_key_checks_detect_duplicate_and_missing_keys(spark):
    fact_df = create_df(spark, "a long, b int", [(1, 1), (2, 1), (None, 1)])
    dim_a_df = create_df(spark, "a long", [(1,), (1,)])
    dim_b_df = create_df(spark, "b int", [(1,), (2,)])
    assert count_key_violations(fact_df, {"a": dim_a_df, "b": dim_b_df}) == {
        "a": {"repeated": 1, "missing": 2},
        "b": {"repeated": 0, "missing": 0},
    }

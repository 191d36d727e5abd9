"""Tests for comment ordering, forum harvest limits and harvest outputs."""

import pytest

from shelftalk.operators.forum import COMMENT_COLUMNS, POST_COLUMNS
from shelftalk.plans.forum import jobs
from tests.builders import (
    add_table_file,
    read_csv_records,
    create_data_dir,
    entry,
    live_comment,
    post,
    report,
    comment_thread,
)
from tests.comparison import assert_rows_equal, collect_rows


@pytest.fixture
def forum(tmp_path):
    posts = [
        post("a", score=9),
        post("a", hour=1, score=5),
        post("b", score=5),
        post("c", score=5),
    ]
    posts += [
        post("s", subreddit="Sofas", num_comments=0),
        post("k", subreddit="Kites"),
    ]
    entries = [
        entry("x", 0),
        entry("xx", 0, 0),
        entry("stub", 1, kind="more"),
        entry("z", 10),
    ]
    entries += [entry("y", 2, author=None), entry("lost", 1, 0)]
    threads = [
        comment_thread("a", entry("old", 0)),
        comment_thread("a", *entries, hour=1),
    ]
    return create_data_dir(
        tmp_path,
        communities=[{"subreddit": "Lamps"}, {"subreddit": "Sofas"}],
        posts_landed=posts,
        threads=[*threads, comment_thread("s", entry("undeclared", 0))],
    )


def test_comments_are_flattened_breadth_first_without_placeholders(spark, forum):
    comments_df = (
        jobs.flatten_comments(spark, forum)
        .filter("submission_id = 'a'")
        .orderBy("position")
    )
    assert collect_rows(comments_df, "comment_id", "depth", "parent_id", "author") == [
        ("x", 1, None, "bo"),
        ("y", 1, None, "[deleted]"),
        ("z", 1, None, "bo"),
        ("xx", 2, "x", "bo"),
        ("lost", 2, None, "bo"),
    ]


def test_top_harvest_limits_and_writes_posts_and_comments(spark, forum, out):
    comments_df = jobs.forum_top_comments(spark, forum, str(out), posts=2, comments=2)

    assert_rows_equal(
        comments_df.select("comment_id", "position"), [("x", 1), ("y", 2)]
    )
    posts = read_csv_records(out / "top_posts.csv")
    assert sorted(record["id"] for record in posts) == ["a", "b", "s"]
    assert tuple(posts[0]) == POST_COLUMNS
    assert tuple(read_csv_records(out / "top_comments.csv")[0]) == (
        *COMMENT_COLUMNS,
        "subreddit",
    )
    assert report(out, "top_posts") | report(out, "top_comments") == {
        "posts": 3,
        "comments": 2,
    }
    post_counts = read_csv_records(out / "reports/posts_per_community.csv")
    assert {"subreddit": "Lamps", "posts": "2"} in post_counts


def test_new_harvest_partitions_output_by_community(spark, forum, out):
    jobs.forum_new_harvest(
        spark, forum, str(out), communities=["Lamps", "Kites"], posts=1
    )

    (kites_post,) = read_csv_records(out / "new_posts.csv/subreddit=Kites")
    assert list(kites_post) == [name for name in POST_COLUMNS if name != "subreddit"]
    comments = read_csv_records(out / "new_comments.csv/subreddit=Lamps")
    assert tuple(comments[0]) == COMMENT_COLUMNS
    assert report(out, "new_harvest") == {"posts": 2, "comments": 5}


def test_new_harvest_overwrites_only_requested_partitions(spark, forum, out):
    def run_harvest(*communities):
        jobs.forum_new_harvest(spark, forum, str(out), communities=list(communities))

    def read_lines(dataset, partition):
        files = (out / f"{dataset}.csv/subreddit={partition}").glob("*.csv")
        return [line for file in files for line in file.read_text().splitlines()]

    run_harvest("Lamps", "Kites")
    add_table_file(forum, "posts_landed", [post("k", hour=2, subreddit="Sofas")])
    run_harvest("Sofas", "Kites", "../None")

    assert (
        len(read_lines("new_posts", "Lamps")),
        len(read_lines("new_comments", "Lamps")),
    ) == (4, 6)
    assert len(read_lines("new_posts", "Sofas")) == 3
    assert read_lines("new_comments", "Sofas") == [",".join(COMMENT_COLUMNS)]
    assert (
        len(read_lines("new_posts", "Kites"))
        == len(read_lines("new_posts", "..%2FNone"))
        == 1
    )


def test_forum_texts_are_deduplicated_before_publishing(spark, tmp_path, out):
    entries = [
        entry("c", 0, 0, body="deep"),
        entry("c", 1, body=" First\u3000"),
        entry(None, 2),
    ]
    feed = [
        live_comment("c", "p", 0, body="live"),
        *[live_comment("d", "lost", 1.9)] * 2,
    ]
    data_dir = create_data_dir(
        tmp_path,
        posts_landed=[
            post("p"),
            post("p", 1, title=" ÉTÉ ", selftext="[Removed]", created_utc=-1),
        ],
        threads=[comment_thread("p", *entries), comment_thread("lost", entry("e", 0))],
        comment_feed=[row | {"subreddit": "Kites"} for row in feed],
    )
    clean_df = jobs.clean_forum_texts(spark, data_dir, str(out))
    assert_rows_equal(
        clean_df.drop(
            "submission_id", "score", "created_time", "created_year", "created_month"
        ),
        [
            ("post", "p", "Lamps", "[deleted]", "été", "", 0, None, None),
            ("comment", "c", "Lamps", "bo", "", "first", 5, None, None),
            ("comment", "d", "Kites", "[deleted]", "", "", 0, 6, 1),
            ("comment", "e", None, "bo", "", "e", 1, None, None),
        ],
    )
    assert len(read_csv_records(out / "forum_clean.csv")) == 4
    assert list(report(out, "deduplication").values()) == [2, 4, 3, 4, 5]
    assert report(out, "nulls_after_filling")["created_time"] == 3


def test_top_posts_are_limited_to_5000_per_community(spark, tmp_path):
    posts = [post(f"{i:04}", score=-(i // 7)) for i in range(5200)]
    data_dir = create_data_dir(
        tmp_path, posts_landed=posts, communities=[{"subreddit": "Lamps"}]
    )
    top_posts_df = jobs.forum_top_posts(spark, data_dir).select("id", "post_rank")
    assert_rows_equal(top_posts_df, [(f"{i:04}", i + 1) for i in range(5000)])
    assert_rows_equal(
        jobs.community_counts(spark, data_dir), [("Lamps", True, 5200, 5200, 5000)]
    )

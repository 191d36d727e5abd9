"""Tests for the command-line interface."""

import pytest

from shelftalk import cli
from shelftalk.registry import discover_jobs
from tests.builders import at, read_csv_records, create_data_dir, post, report
from tests.comparison import assert_rows_equal


def test_help_lists_every_job(capsys):
    with pytest.raises(SystemExit):
        cli.main(["--help"])
    assert set(discover_jobs()) <= set(capsys.readouterr().out.split())


def test_option_types_match_job_parameter_types():
    argv = "stream_comment_sessions data --follow --files-per-batch 3".split()
    args = cli.build_parser().parse_args(argv)
    assert (args.follow, args.files_per_batch, args.gap_seconds) == (True, 3, 1800)


def test_runs_job_with_paths_and_options(spark, tmp_path, out):
    data_dir = create_data_dir(
        tmp_path, posts_landed=[post("a"), post("b"), post("k", subreddit="Kites")]
    )
    path_args = [data_dir, "--output-dir", str(out), "--save", str(tmp_path / "result")]
    cli.main(
        [
            "forum_top_posts",
            *path_args,
            "--communities",
            "Lamps",
            "Kites",
            "--posts",
            "1",
        ]
    )
    assert report(out, "top_posts") == {"posts": 2}
    assert_rows_equal(
        spark.read.parquet(str(tmp_path / "result")).select("id"), [("a",), ("k",)]
    )


def test_card_selectors_are_configurable(spark, tmp_path, out):
    # Synthetic markup for a shop that uses different selectors.
    html = '<div class="tile"><div class="label">Lamp</div><span data-testid="cost">$5</span></div>'
    pages = [{"page_id": 1, "url": "shop.example", "html": html, "fetched_at": at()}]
    selector_args = (
        "--container-classes box tile --title-class label --price-test-id cost".split()
    )
    data_dir = create_data_dir(tmp_path, html_pages=pages)
    cli.main(["extract_cards", data_dir, "--output-dir", str(out), *selector_args])
    (card,) = read_csv_records(out / "cards.csv")
    assert (card["title"], card["price"]) == ("Lamp", "$5")


@pytest.mark.parametrize("mistake", [["--posts", "-1"], ["--save", "."]])
def test_rejects_invalid_arguments_before_writing_output(spark, tmp_path, out, mistake):
    with pytest.raises(SystemExit):
        cli.main(
            [
                "forum_top_posts",
                create_data_dir(tmp_path),
                "--output-dir",
                str(out),
                *mistake,
            ]
        )
    assert not out.exists()

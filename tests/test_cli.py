"""End-to-end CLI tests, from landing files to query results. All posts and comments are synthetic."""

import json

import pytest

from tests.building import (
    RUN_AT,
    format_iso,
    append_table_file,
    make_reddit_node,
    make_submission,
    make_video,
    make_youtube_thread,
)
from tests.comparing import as_tuples
from threadtone import cli
from threadtone.catalog import QUERIES
from threadtone.sources.tables import FEED_SCHEMAS


@pytest.fixture
def run(spark, tmp_path, monkeypatch):
    """Return a CLI runner that uses the test session and maps each keyword to an option with a path under ``tmp_path``."""
    monkeypatch.setattr(cli, "build_session", lambda master, settings: spark)
    append_table_file(tmp_path / "data", "comment_records", [{"body": "good"}])
    append_table_file(tmp_path / "data", "comment_labels", [{"lang": "en"}])
    append_table_file(
        tmp_path / "data", "sentiment_lexicon", [{"word": "good", "polarity": 1}]
    )

    def run_command(*args, **path_options):
        cli.main(
            [
                *args,
                *(
                    f"--{option}={tmp_path / name}"
                    for option, name in path_options.items()
                ),
            ]
        )

    return run_command


def test_list_prints_one_line_per_query(capsys):
    cli.main(["list"])
    assert [line.split()[0] for line in capsys.readouterr().out.splitlines()] == list(
        QUERIES
    )


def test_ingest_and_load_build_queryable_warehouse(spark, run, tmp_path):
    envelope = {
        "response_id": 1,
        "run_at": format_iso(RUN_AT),
        "fetched_at": format_iso(RUN_AT),
    }
    responses = {
        "reddit_search": {"run_kind": "daily", "items": [make_submission("p")]},
        "reddit_trees": {
            "post_id": "p",
            "comments": [
                make_reddit_node("a", body="so good"),
                make_reddit_node("b", body="+1"),
            ],
        },
    }
    for feed, payload in responses.items():
        (tmp_path / "landed" / feed).mkdir(parents=True)
        (tmp_path / "landed" / feed / "today.jsonl").write_text(
            json.dumps({**envelope, **payload})
        )
    run("ingest", landing="landed", data="data")
    run("train-language", data="data", detector="detector")
    run(
        "load",
        "reddit",
        "daily",
        data="data",
        warehouse="warehouse",
        detector="detector",
    )
    query = "SELECT language, sentiment_label FROM comment_dim JOIN sentiment_fact USING (comment_id)"
    run("sql", query, warehouse="warehouse", save="answer")
    assert as_tuples(spark.read.parquet(f"{tmp_path}/answer")) == [
        ("en", "positive"),
        ("unknown", "neutral"),
    ]


def test_query_and_stream_print_results(run, capsys):
    run("query", "daily_sentiment", data="data")
    assert "Wednesday" in capsys.readouterr().out
    run("stream", "hourly-sentiment", data="data", state="hourly")
    assert "hour_start" in capsys.readouterr().out


def test_load_applies_pagination_and_limit_options(spark, run, tmp_path):
    pages = [
        {"next_page_token": "more", "items": []},
        {"page_no": 1, "items": [make_video("v")]},
    ]
    append_table_file(
        tmp_path / "data",
        "youtube_search",
        [{"run_kind": "initial", **page} for page in pages],
    )
    append_table_file(
        tmp_path / "data",
        "youtube_threads",
        [{"items": [make_youtube_thread(name) for name in "abc"]}],
    )
    append_table_file(tmp_path / "data", "youtube_replies", [])
    run("train-language", data="data", detector="detector")
    load_args = [
        "load",
        "youtube",
        "initial",
        "--all-pages",
        "--comments-per-request=2",
        "--videos-per-page=all",
    ]
    run(*load_args, data="data", warehouse="warehouse", detector="detector")
    query = "SELECT post_id, comment_id FROM post_dim JOIN comment_dim USING (post_id)"
    run("sql", query, warehouse="warehouse", save="answer")
    assert as_tuples(spark.read.parquet(f"{tmp_path}/answer")) == [
        ("v", "a"),
        ("v", "b"),
    ]


def test_sql_includes_backfilled_labels_and_excludes_purged_comments(
    spark, run, tmp_path
):
    append_table_file(
        tmp_path / "data",
        "comment_records",
        [{"seq": 2, "comment_id": "gone", "body": "[deleted]"}],
    )
    append_table_file(tmp_path / "data", "post_records", [])
    for command in ("load-labelled", "backfill", "purge"):
        run(command, data="data", warehouse="warehouse")
    run(
        "sql",
        "SELECT body, sentiment_label FROM current_comments",
        warehouse="warehouse",
        save="answer",
    )
    assert as_tuples(spark.read.parquet(f"{tmp_path}/answer")) == [("good", "positive")]


@pytest.fixture
def one_discussion(tmp_path):
    responses = {
        "reddit_search": [
            {
                "items": [
                    make_submission("p", title="Battery life"),
                    make_submission("q", title="Camera"),
                ]
            }
        ],
        "reddit_trees": [
            {"comments_json": json.dumps([make_reddit_node("a", body="good")])}
        ],
    }
    for feed in FEED_SCHEMAS:
        append_table_file(tmp_path / "data", feed, responses.get(feed, []))


@pytest.mark.usefixtures("one_discussion")
def test_load_without_detector_populates_searchable_catalog_tables(
    spark, run, tmp_path
):
    run("create-catalog", "by_command", "--buckets=2", warehouse="warehouse")
    run("load-all", data="data", warehouse="warehouse")
    assert as_tuples(
        spark.table("by_command.comment_dim"), "comment_text", "language"
    ) == [("good", "unknown")]
    run("index-posts", warehouse="warehouse", index="index")
    run("search", "reddit", "battery drain", index="index", save="answer")
    assert as_tuples(
        spark.read.parquet(f"{tmp_path}/answer"), "result_rank", "title"
    ) == [(1, "Battery life")]

    append_table_file(
        tmp_path / "data", "post_records", [{"post_id": "p", "body": "[removed]"}]
    )
    run("purge", data="data", warehouse="warehouse", reindex="index")
    run("prune", warehouse="warehouse")
    run("search", "reddit", "battery camera", index="index", save="after_purge")
    assert as_tuples(spark.read.parquet(f"{tmp_path}/after_purge"), "title") == [
        ("Camera",)
    ]
    time_dim_ids, post_time_ids = (
        as_tuples(spark.table(f"by_command.{name}"), "time_id")
        for name in ("time_dim", "post_dim")
    )
    assert time_dim_ids == post_time_ids

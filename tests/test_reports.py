"""Test each report and audit on small inputs against hand-computed results. All test data is synthetic."""

import json
import math
from datetime import UTC, date, datetime

import pytest

from tests.building import (
    NOON,
    RUN_AT,
    append_table_file,
    add_duration,
    make_reddit_node,
    make_reply,
    make_submission,
    make_video,
    make_youtube_reply,
    make_youtube_thread,
)
from tests.comparing import as_tuples
from threadtone.catalog import QUERIES

# NOON is on Wednesday the 20th, in the week that starts on the 18th.
DAY = date(2024, 11, 20)
WEEK = date(2024, 11, 18)
NEXT_WEEK = date(2024, 11, 25)
END_OF_WEEK = datetime(2024, 11, 24, 23, 59, 59, tzinfo=UTC)
START_OF_NEXT_WEEK = datetime(2024, 11, 25, tzinfo=UTC)
NEXT_RUN_AT = add_duration(RUN_AT, days=1)

_SUBJECTS = [
    ("acme", "product", "Acme"),
    ("zenit", "product", "Zenit"),
    ("battery", "aspect", "battery"),
]
_SUBJECTS += [("akku", "aspect", "battery"), ("camera", "aspect", "camera")]


def negative_row(**columns):
    return {"model_label": "LABEL_0", **columns}


def neutral_row(**columns):
    return {"model_label": "LABEL_1", **columns}


def positive_row(**columns):
    return {"model_label": "LABEL_2", **columns}


@pytest.fixture
def check(spark, tmp_path):
    """Return a helper that checks a query's output for the given comments and tables. Labels come from `model_label`."""

    def assert_query_result(query_name, comments, expected, **tables):
        tables["comment_records"] = comments
        tables["comment_labels"] = [
            {"seq": seq, **row}
            for seq, row in enumerate(comments, 1)
            if "model_label" in row
        ]
        tables["sentiment_lexicon"] = [
            {"word": "good", "polarity": 1},
            {"word": "bad", "polarity": -1},
        ]
        tables["subject_words"] = [
            dict(zip(("word", "kind", "subject"), row)) for row in _SUBJECTS
        ]
        for table_name, rows in tables.items():
            append_table_file(tmp_path, table_name, rows)
        expected_approx = [
            tuple(
                pytest.approx(value) if isinstance(value, float) else value
                for value in row
            )
            for row in expected
        ]
        assert as_tuples(QUERIES[query_name](spark, str(tmp_path))) == expected_approx

    return assert_query_result


def test_daily_sentiment_deduplicates_comments_and_groups_by_utc_day(check):
    comments = [
        {"comment_id": "a", "body": "good", "run_at": NEXT_RUN_AT},
        {"comment_id": "a", "body": "bad"},
        make_reply(
            "b", "a", author=None, created_at=add_duration(hours=12, seconds=-1)
        ),
        {"platform_id": 7, "created_at": add_duration(hours=12)},
    ]
    expected = [
        (1, DAY, "negative", "Reddit", "Wednesday", 1, 0.5, 0.5),
        (1, DAY, "positive", "Reddit", "Wednesday", 1, 0.5, 0.5),
        (7, date(2024, 11, 21), "neutral", None, "Thursday", 1, 1.0, 0.5),
    ]
    check("daily_sentiment", comments, expected)


def test_sentiment_cube_includes_all_subtotals(check):
    german = (1, 0, 0, 1, 1.0)
    unlabelled = (1, 0, 0, 0, None)
    total = (2, 0, 0, 1, 1.0)
    cells = [
        (0, "Reddit", "de", german),
        (0, "other", "unknown", unlabelled),
        (2, "Reddit", "all", german),
    ]
    cells += [
        (2, "other", "all", unlabelled),
        (4, "all", "de", german),
        (4, "all", "unknown", unlabelled),
    ]
    expected = [
        (grouping_id + weekday_bit, platform, language, weekday, *counts)
        for grouping_id, platform, language, counts in [
            *cells,
            (6, "all", "all", total),
        ]
        for weekday_bit, weekday in enumerate(["Wednesday", "all"])
    ]
    check(
        "sentiment_cube",
        [positive_row(lang="de"), {"platform_id": 9}],
        sorted(expected, key=lambda row: row[:4]),
    )


def test_depths_without_labels_or_scores_have_null_ratios(check):
    comments = [
        negative_row(score=-5),
        positive_row(score=1),
        positive_row(),
        {"model_label": "label_2", "depth": 9},
    ]
    check(
        "sentiment_by_depth",
        comments,
        [(1, 0, 3, 1, 0, 2, 1 / 3, -2.0), (1, 9, 1, 0, 0, 0, None, None)],
    )


def test_trend_fills_missing_days_and_uses_seven_day_rolling_window(check):
    comments = [
        negative_row(),
        negative_row(),
        positive_row(created_at=add_duration(days=6)),
        neutral_row(created_at=add_duration(days=7)),
    ]
    gap_days = [(1, date(2024, 11, day), 0, None, 2, -1.0) for day in range(21, 26)]
    last_days = [
        (1, date(2024, 11, 26), 1, 1.0, 3, -1 / 3),
        (1, date(2024, 11, 27), 1, 0.0, 2, 0.5),
    ]
    check(
        "sentiment_trend",
        [*comments, {"created_at": add_duration(days=9)}],
        [(1, DAY, 2, -1.0, 2, -1.0), *gap_days, *last_days],
    )


def test_spike_threshold_is_three_standard_deviations_above_fourteen_day_baseline(
    check,
):
    comments = [
        negative_row(),
        positive_row(),
        *[negative_row(created_at=add_duration(days=14))] * 9,
        neutral_row(created_at=add_duration(days=15)),
    ]
    expected = [
        (1, DAY, 2, 1, None, None, False),
        (1, date(2024, 12, 4), 9, 9, 0.5, 3.0, True),
        (1, date(2024, 12, 5), 1, 0, 1.0, None, False),
    ]
    check("negative_spike_days", comments, expected)


def test_downvoted_and_unscored_comments_have_zero_weight(check):
    comments = [
        positive_row(score=3),
        negative_row(score=1),
        negative_row(score=-9),
        neutral_row(created_at=END_OF_WEEK),
    ]
    expected = [(1, WEEK, 4, -0.25, 4, 0.5), (1, NEXT_WEEK, 1, 1.0, 0, None)]
    check(
        "engagement_weighted_sentiment",
        [*comments, positive_row(created_at=START_OF_NEXT_WEEK)],
        expected,
    )


def test_accounts_have_equal_weight_regardless_of_comment_count(check):
    comments = [
        *[negative_row(author="bot")] * 3,
        positive_row(author=""),
        positive_row(author=None),
    ]
    check("account_weighted_sentiment", comments, [(1, DAY, 4, 2, 0.75, -0.5, 0.0)])


def test_later_run_restates_daily_sentiment(check):
    comments = [
        positive_row(comment_id="a", run_at=NEXT_RUN_AT),
        negative_row(comment_id="a"),
        neutral_row(run_at=NEXT_RUN_AT),
    ]
    check("sentiment_restatements", comments, [(1, DAY, RUN_AT, 1, -1.0, 2, 0.5, 1.5)])


def test_post_summary_includes_posts_without_comments_and_excludes_orphaned_comments(
    check,
):
    posts = [{"title": "first"}, {"title": "second"}, {"post_id": "silent"}]
    comments = [
        positive_row(author=""),
        {"author": None, "depth": 4, "created_at": add_duration(days=1)},
        negative_row(platform_id=2),
    ]
    expected = [
        (1, "p", "first", 2, 0, 0, 1, 1.0, 1, 4, add_duration(days=1)),
        (1, "silent", None, 0, 0, 0, 0, None, 0, None, None),
    ]
    check("post_sentiment_summary", comments, expected, post_records=posts)


def test_top_comments_break_ties_by_time_and_id_and_sort_null_scores_last(check):
    comments = [
        positive_row(comment_id="unscored"),
        positive_row(comment_id="a", score=-1),
        positive_row(comment_id="B", score=-1),
        positive_row(comment_id="early", score=-1, created_at=add_duration(seconds=-1)),
        {"score": 99},
    ]
    expected = [
        (1, "p", "positive", rank, comment_id, "ann", -1, None)
        for rank, comment_id in enumerate(["early", "B", "a"], 1)
    ]
    check("top_comments_per_post", comments, expected)


def test_post_is_counted_once_per_search_topic(check):
    terms = [
        ("keyword", "battery", "hardware"),
        ("keyword", "LIFE", "hardware"),
        ("keyword", "battery", None),
    ]
    terms = [
        dict(zip(("kind", "term", "topic"), row))
        for row in [*terms, ("query", "battery", "software")]
    ]
    posts = [
        {"title": "Battery life"},
        {"post_id": "silent", "body": "life"},
        {"post_id": "x", "title": "lifestyle"},
    ]
    expected = [(1, "hardware", 2, 2, 1, 0, 0, -1.0)]
    check(
        "search_topic_sentiment",
        [negative_row(), {}],
        expected,
        search_terms=terms,
        post_records=posts,
    )


def test_post_age_is_bucketed_by_whole_hours(check):
    comments = [
        *({"created_at": add_duration(seconds=age)} for age in (-1, 0, 3599, 3600)),
        {"post_id": "unknown"},
    ]
    check(
        "post_age_profile",
        comments,
        [(1, 0, 2, 1, 2 / 3), (1, 1, 1, 1, 1.0)],
        post_records=[{}],
    )


def test_comment_without_product_mention_inherits_post_products(check):
    comments = [
        negative_row(body="Battery, akku!"),
        positive_row(body="zenit battery"),
        {"body": "camera"},
        neutral_row(body="@camera"),
    ]
    expected = [
        ("Acme", "battery", 1, 1, 0, 0, -1.0),
        ("Zenit", "battery", 2, 1, 0, 1, 0.0),
    ]
    check(
        "aspect_sentiment",
        comments,
        expected,
        post_records=[{"title": "Acme or @Zenit?"}],
    )


def test_share_of_voice_counts_a_product_once_per_comment(check):
    comments = [
        positive_row(body="Acme acme"),
        {"body": "acme vs zenit"},
        negative_row(body="acmes"),
    ]
    check(
        "product_share_of_voice",
        comments,
        [(1, WEEK, "Acme", 2, 2 / 3, 1.0), (1, WEEK, "Zenit", 1, 1 / 3, None)],
    )


def test_platform_gap_statistic_is_null_when_variance_is_zero(check):
    comments = [
        negative_row(body="battery"),
        positive_row(body="akku", platform_id=2),
    ] * 2
    comments += [neutral_row(body="camera"), positive_row(body="camera", platform_id=2)]
    check(
        "platform_sentiment_gap",
        comments,
        [("battery", 2, 2, 1.0, 0.0, 2.0), ("camera", 1, 1, 0.0, 0.0, None)],
    )


def test_lift_total_includes_comments_without_a_subject(check):
    comments = [
        {"body": "zenit battery akku"},
        {"body": "battery"},
        {"body": "camera"},
        {},
        {},
    ]
    check("subject_cooccurrence", comments, [("Zenit", "battery", 1, 1, 2, 2.5)])


def test_distinctive_words_require_five_comments_and_break_ties_alphabetically(check):
    comments = [
        *[negative_row(body="slow slow hot the rare")] * 4,
        negative_row(body="slow hot the"),
        positive_row(body="the"),
    ]
    ranked_words = [
        (1, "hot", 5, 0, 6.0),
        (2, "slow", 5, 0, 6.0),
        (3, "the", 5, 1, 3.0),
    ]
    check(
        "distinctive_words",
        [*comments, positive_row(body="hot", lang="de")],
        [("unknown", "negative", *row) for row in ranked_words],
    )


def test_trending_words_compare_only_with_previous_week(check):
    comments = [
        {"body": "steady back", "created_at": END_OF_WEEK},
        {"body": "steady", "created_at": START_OF_NEXT_WEEK},
    ]
    comments.append({"body": "back", "created_at": add_duration(days=14)})
    expected = [
        (WEEK, 1, "back", 5, 0, 6.0),
        (WEEK, 2, "steady", 5, 0, 6.0),
        (date(2024, 12, 2), 1, "back", 5, 0, 6.0),
    ]
    check("trending_words", comments * 5, expected)


def test_post_keywords_ignore_discussions_without_words(check):
    comments = [
        {"body": "the lens"},
        {"body": "Lens"},
        {"platform_id": 2, "body": "the"},
        {"post_id": "mute", "body": "!"},
    ]
    expected = [
        (1, "p", 1, "lens", 2, 1, 2 * math.log(2)),
        (1, "p", 2, "the", 1, 2, 0.0),
        (2, "p", 1, "the", 1, 2, 0.0),
    ]
    check("post_keywords", comments, expected)


def test_links_are_grouped_by_normalized_host(check):
    multi_link_comment = negative_row(
        body="[a](https://WWW.Site.test/x) http://site.test. HTTP://loud.test http://..."
    )
    check(
        "linked_hosts",
        [multi_link_comment, {"body": "http://site.test", "author": None}],
        [(1, "site.test", 3, 2, 1, 1, 0)],
    )


def test_author_profiles_include_empty_author_and_exclude_null_author(check):
    comments = [
        negative_row(score=-2),
        {"post_id": "q", "depth": 1, "created_at": add_duration(hours=12)},
        {"author": ""},
    ]
    expected = [
        (1, "", 1, 0, 0, 0, None, 1, 0, 1, 0, NOON, NOON),
        (1, "ann", 2, 1, 0, 0, -1.0, 2, 1, 2, -2, NOON, add_duration(hours=12)),
    ]
    check("author_profiles", [*comments, {"author": None}], expected)


def test_cohorts_skip_weeks_without_activity(check):
    comments = [
        {},
        {"author": "Ann", "created_at": END_OF_WEEK},
        *[{"created_at": add_duration(days=14)}] * 2,
        {"author": None},
    ]
    expected = [
        (1, WEEK, 0, 2, 2, 1.0),
        (1, WEEK, 2, 1, 2, 0.5),
        (1, NEXT_WEEK, 0, 1, 1, 1.0),
    ]
    check(
        "author_retention",
        [*comments, {"author": "", "created_at": START_OF_NEXT_WEEK}],
        expected,
    )


def test_ten_minute_flood_window_has_inclusive_bounds(check):
    offsets_by_author = {
        "ann": (0, 0, 1, 2, 600, 601, 601),
        "slower": (0, 1, 2, 3, 601),
        None: (0,) * 5,
    }
    comments = [
        {
            "author": author,
            "created_at": add_duration(seconds=offset),
            "post_id": f"p{offset % 2}",
        }
        for author, offsets in offsets_by_author.items()
        for offset in offsets
    ]
    check("flooding_authors", comments, [(1, "ann", 5, add_duration(minutes=10), 2, 7)])


def test_transitions_require_both_sentiments_and_parent_with_smaller_depth(check):
    replies = [
        positive_row(**make_reply("b", "a", run_at=NEXT_RUN_AT)),
        negative_row(**make_reply("c", "a")),
        positive_row(**make_reply("d", "a", 5)),
    ]
    comments = [
        negative_row(comment_id="a"),
        *replies,
        make_reply("e", "a"),
        neutral_row(**make_reply("f", "b")),
    ]
    expected = [
        (1, "negative", "negative", 1, 1 / 3),
        (1, "negative", "positive", 2, 2 / 3),
    ]
    check("reply_sentiment_transitions", comments, expected)


def test_latency_uses_first_reply_that_does_not_predate_parent(check):
    reply_delays = [("a", -5), ("a", 100), ("a", 500), ("b", 0), ("c", -1)]
    replies = [
        make_reply(f"r{delay}", parent_id, created_at=add_duration(seconds=delay))
        for parent_id, delay in reply_delays
    ]
    expected = [(1, "negative", 3, 2, 50.0, 90.0), (1, "unknown", 5, 0, None, None)]
    check(
        "reply_latency",
        [*(negative_row(comment_id=comment_id) for comment_id in "abc"), *replies],
        expected,
    )


def test_reply_graph_excludes_self_loops_and_null_authors(check):
    comments = [
        make_reply("a", None, 0),
        make_reply("b", "a", author=""),
        make_reply("c", "b", 2),
        make_reply("d", "a", author=None),
    ]
    comments += [
        make_reply("e", "a"),
        make_reply("f", "a", author="Ann"),
        make_reply("g", "a", author="Ann", created_at=add_duration(days=1)),
    ]
    expected = [
        (1, "", "ann", 1, 1, NOON, True),
        (1, "Ann", "ann", 2, 1, add_duration(days=1), False),
    ]
    check("author_reply_graph", comments, [*expected, (1, "ann", "", 1, 1, NOON, True)])


def test_integrity_audit_reports_each_violation(check):
    comments = [
        neutral_row(comment_id="a"),
        make_reply("b", "a", 2, post_id="q", created_at=add_duration(seconds=-1)),
    ]
    comments += [
        neutral_row(**make_reply("c", None)),
        neutral_row(**make_reply("d", "d")),
        neutral_row(**make_reply("sound", "a")),
    ]
    violations = [
        "before_parent",
        "missing_label",
        "missing_post",
        "other_post",
        "wrong_depth",
    ]
    expected = [
        *((1, "b", violation, "q") for violation in violations),
        (1, "c", "missing_parent", "p"),
        (1, "d", "wrong_depth", "p"),
    ]
    check("warehouse_integrity_audit", comments, expected, post_records=[{}])


def test_run_profile_distinguishes_exact_duplicates_repeated_comments_and_late_records(
    check,
):
    duplicate_row = {
        "seq": 1,
        "comment_id": "a",
        "run_at": NEXT_RUN_AT,
        "author": "",
        "body": " ",
    }
    comments = [
        duplicate_row,
        duplicate_row,
        {"comment_id": "a", "author": None, "model_label": None},
        {"comment_id": "a", "body": ""},
    ]
    check(
        "run_quality_profile",
        comments,
        [(RUN_AT, 1, 2, 2, 1, 1, 1, 2, 1, 2), (NEXT_RUN_AT, 1, 2, 1, 1, 0, 0, 0, 0, 0)],
    )


def test_recollection_diff_compares_snapshots_in_run_order(check):
    second_run = [
        {"comment_id": comment_id, "run_at": NEXT_RUN_AT, "score": 5}
        for comment_id in ("same", "edited", "added")
    ]
    first_run = [
        {"comment_id": "same"},
        {"comment_id": "edited", "body": ""},
        {"comment_id": "gone"},
    ]
    check(
        "recollection_diff",
        second_run + first_run,
        [(1, "p", NEXT_RUN_AT, RUN_AT, 1, 1, 1, 1)],
    )


def test_schema_violations_treat_declared_ranges_as_inclusive(check):
    posts = [
        {"title": "", "body": "", "url": "", "score": 2**32 - 1},
        {"title": "", "body": "", "score": 2**32},
    ]
    comments = [
        {"body": "", "score": 0, "depth": 32767},
        {"body": "", "score": -1, "depth": 32768, "author": None},
    ]
    expected = [
        ("comment_dim", 2, "comment_depth", "out_of_range", 32768),
        ("comment_dim", 2, "engagement_score", "out_of_range", -1),
        ("comment_dim", 2, "user_id", "null", None),
        ("post_dim", 2, "engagement_score", "out_of_range", 2**32),
        ("post_dim", 2, "url", "null", None),
    ]
    check("declared_schema_violations", comments, expected, post_records=posts)


def test_search_grid_reports_failed_and_missing_searches(check):
    terms = [
        {"kind": "keyword", "term": term, "list_pos": position}
        for position, term in enumerate(["c", "a", "c", "b"])
    ]
    searches = [
        {"keyword": "c", "error_reason": "quota"},
        {"keyword": "c"},
        {"keyword": "a", "error_reason": "quota"},
    ]
    cells = [("a", 1, 1, "failed"), ("b", 2, 0, "missing"), ("c", 0, 2, "ok")]
    tables = {
        "search_terms": [*terms, {"kind": "subreddit", "term": "phones"}],
        "reddit_search": [*searches, {"keyword": "B"}],
    }
    check(
        "search_grid_coverage",
        [],
        [(RUN_AT, 1, "phones", *cell) for cell in cells],
        **tables,
    )


def test_search_term_exclusivity_is_computed_per_platform(check):
    response = {
        "response_id": 9,
        "items": [
            make_submission("p"),
            make_submission("p"),
            make_submission("q"),
            make_submission(None),
        ],
    }
    other_responses = [
        {"keyword": "lens", "items": [make_submission("q")]},
        {"keyword": "zoom", "error_reason": "quota"},
    ]
    expected = [
        (1, "battery", 1, 0, 3, 2, 1),
        (1, "lens", 1, 0, 1, 1, 0),
        (1, "zoom", 1, 1, 0, 0, 0),
        (2, "battery", 1, 0, 1, 1, 1),
    ]
    check(
        "search_term_yield",
        [],
        expected,
        reddit_search=[response, response, *other_responses],
        youtube_search=[{"items": [make_video("q")]}],
    )


def test_collection_gaps_count_unexpanded_comments_and_missing_replies(check):
    tables = {
        "reddit_trees": [
            {
                "comments_json": json.dumps(
                    [
                        make_reddit_node(
                            "a",
                            make_reddit_node(
                                "stub", make_reddit_node("hidden"), kind="more", count=7
                            ),
                        )
                    ]
                )
            }
        ],
        "youtube_threads": [
            {
                "items": [
                    make_youtube_thread("t", 3),
                    make_youtube_thread("none", 0),
                    make_youtube_thread("lost", 2),
                ]
            }
        ],
        "youtube_replies": [
            {"thread_id": thread_id, "items": [make_youtube_reply("r")]}
            for thread_id in ("t", "none")
        ],
    }
    check(
        "collection_gaps",
        [],
        [(1, RUN_AT, "p", 1, 7), (2, RUN_AT, "v", 4, 4)],
        **tables,
    )


def test_each_cleaning_rule_is_audited_on_output_of_previous_rules(check):
    counts_by_rule = {6: (2, 6, 1), 9: (1, 1, 0), 10: (1, 1, 0)}
    expected = [
        (1, rule, *counts_by_rule.get(rule, (0, 0, 0))) for rule in range(1, 11)
    ]
    check(
        "cleaning_rule_audit", [{"body": "@bo  so good"}, {"body": "@bo"}, {}], expected
    )


def test_context_flips_exclude_orphaned_replies(check):
    comments = [
        make_reply("a", None, 0, body="bad"),
        make_reply("b", "a"),
        make_reply("c", "b", 2),
        make_reply("d", "lost", body="good"),
    ]
    check(
        "context_label_flips",
        comments,
        [(1, "neutral", "negative", 1, 0.5), (1, "neutral", "neutral", 1, 0.5)],
    )


def test_kappa_corrects_for_chance_and_is_null_when_chance_agreement_is_one(check):
    comments = [
        positive_row(body="good"),
        positive_row(body="bad"),
        negative_row(body="bad"),
        negative_row(body="bad"),
        neutral_row(lang="de"),
    ]
    check(
        "lexicon_model_agreement",
        comments,
        [("de", 1, 1, 0, 1.0, 1.0, None), ("unknown", 4, 3, 1, 0.75, 0.5, 0.5)],
    )


def test_labels_are_compared_only_when_text_is_unchanged(check):
    versions = [
        negative_row(body="x", model_score=0.5),
        neutral_row(body="x", model_score=0.75),
        positive_row(body="y"),
    ]
    comments = [
        {**row, "comment_id": "a", "run_at": add_duration(RUN_AT, days=day)}
        for day, row in enumerate(versions)
    ]
    check("label_stability", comments, [(1, 1, 0, 1, 0.25)])

"""Test extraction of posts and comments from API responses. All test data is synthetic."""

import json

from tests.building import (
    table,
    make_video,
)
from tests.comparing import as_tuples
from threadtone.sources import search


def make_reddit_trees(spark, *json_payloads):
    return table(
        spark, "reddit_trees", [{"comments_json": payload} for payload in json_payloads]
    )


def test_search_terms_match_whole_words_in_any_order(spark):
    terms = ["acme battery", " BATTERY  acme", "acme batter", "café", "..."]
    posts = [
        {"post_id": "titled", "title": "Battery of the Acme"},
        {"post_id": "split", "title": "acme", "body": "the battery, at the cafe"},
        {"post_id": "video", "platform_id": 2, "title": "acme battery"},
    ]
    terms_df = table(
        spark, "search_terms", [{"kind": "keyword", "term": term} for term in terms]
    )
    matches_df = search.match_terms(terms_df, table(spark, "post_records", posts))
    assert as_tuples(matches_df, "term", "post_id", "in_title") == [
        (term, *match)
        for term in sorted(terms[:2])
        for match in (("split", False), ("titled", True))
    ]

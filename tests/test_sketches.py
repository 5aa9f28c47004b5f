"""Test sketch-based estimates against exact results."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.comparing import as_dicts, as_tuples, index_by_key, run_reference_query
from threadtone.reports import queries, sketches


def test_active_authors_are_within_five_percent(spark, data_dir):
    estimated = index_by_key(
        queries.approx_active_authors(spark, data_dir), "platform_id", "day"
    )
    exact = index_by_key(
        run_reference_query(data_dir, "exact_active_authors"), "platform_id", "day"
    )
    assert estimated.keys() == exact.keys()
    for key, row in exact.items():
        for column in ("authors_1d", "authors_7d", "authors_28d"):
            assert estimated[key][column] == pytest.approx(row[column], rel=0.05)


def test_score_quantiles_are_observed_values_within_rank_tolerance(spark, data_dir):
    scores_by_group = {}
    for comment in as_dicts(run_reference_query(data_dir, "labelled_comments")):
        if comment["score"] is not None:
            scores_by_group.setdefault(
                (comment["platform_id"], comment["sentiment_label"]), []
            ).append(comment["score"])
    estimated = index_by_key(
        queries.approx_score_quantiles(spark, data_dir),
        "platform_id",
        "sentiment_label",
    )
    assert estimated.keys() == scores_by_group.keys()
    for key, row in estimated.items():
        scores = np.array(scores_by_group[key])
        assert (row["comments"], row["min_score"], row["max_score"]) == (
            len(scores),
            scores.min(),
            scores.max(),
        )
        for column, quantile in {"p50": 0.5, "p90": 0.9, "p99": 0.99}.items():
            assert row[column] in scores
            assert (
                np.mean(scores < row[column]) - 0.002
                <= quantile
                <= np.mean(scores <= row[column]) + 0.002
            )


def test_frequent_phrases_are_reported_and_rare_phrases_are_excluded(spark, data_dir):
    estimated = index_by_key(
        queries.approx_frequent_phrases(spark, data_dir), "platform_id", "phrase"
    )
    exact = index_by_key(
        run_reference_query(data_dir, "exact_phrase_counts"), "platform_id", "phrase"
    )
    assert {
        key
        for key, row in exact.items()
        if row["occurrences"] >= 0.001 * row["total_phrases"]
    } <= estimated.keys()
    for key, row in estimated.items():
        assert row["total_phrases"] == exact[key]["total_phrases"]
        assert exact[key]["occurrences"] >= 0.0005 * row["total_phrases"]
        assert (
            abs(row["occurrences"] - exact[key]["occurrences"])
            <= 0.0005 * row["total_phrases"]
        )


def test_audience_overlap_error_is_within_five_percent_of_union_size(spark, data_dir):
    estimated = index_by_key(
        queries.approx_audience_overlap(spark, data_dir), "product_a", "product_b"
    )
    exact = index_by_key(
        run_reference_query(data_dir, "exact_audience_overlap"),
        "product_a",
        "product_b",
    )
    assert estimated.keys() == exact.keys()
    for key, row in exact.items():
        for column in ("either_authors", "both_authors"):
            assert estimated[key][column] == pytest.approx(
                row[column], abs=0.05 * row["either_authors"]
            )


def test_phrase_error_bounds_hold_when_sketch_exceeds_capacity(spark):
    body_expr = "CASE WHEN id % 1000 = 0 THEN 'just enough' WHEN id % 2100 = 1 THEN 'too few' ELSE concat('once ', id) END"
    comments_df = spark.range(400_000, numPartitions=6).selectExpr(
        "1 AS platform_id", f"{body_expr} AS body"
    )
    ((_, phrase, occurrences, total),) = as_tuples(
        sketches.frequent_phrases(comments_df)
    )
    assert (phrase, total) == ("just enough", 400_000) and abs(occurrences - 400) <= 100


def test_sketches_estimate_large_audiences_and_merge_across_loads(spark):
    comments_df = spark.range(300_000).select(
        F.lit(1).alias("platform_id"),
        F.col("id").cast("string").alias("author"),
        F.timestamp_seconds(F.col("id") % 2 * 86_400).alias("created_at"),
        F.expr(
            "array_compact(array(if(id < 200000, 'a', NULL), if(id >= 150000, 'b', NULL)))"
        ).alias("products"),
    )
    ((*_, union_size, intersection_size),) = as_tuples(
        sketches.audience_overlap(comments_df)
    )
    assert (union_size, intersection_size) == pytest.approx((300_000, 50_000), abs=9000)
    daily_sketches_df = sketches.daily_author_sketches(comments_df)
    _, (_, authors_1d, authors_7d) = as_tuples(
        sketches.active_authors(daily_sketches_df.union(daily_sketches_df)),
        "day",
        "authors_1d",
        "authors_7d",
    )
    assert (authors_1d, authors_7d) == pytest.approx((150_000, 300_000), rel=0.03)

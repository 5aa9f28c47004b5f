"""Tests for the trained models, evaluated on held-out data. The short comments are synthetic."""

import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.building import append_table_file, table
from tests.comparing import (
    as_dicts,
    as_tuples,
    assert_same_rows,
    index_by_key,
    run_reference_query,
)
from threadtone.learning import queries
from threadtone.learning.classifier import SentimentClassifier, evaluate
from threadtone.learning.engagement import EngagementModel
from threadtone.learning.holdout import HOLDOUT_START
from threadtone.learning.lexicon import learn_polarities
from threadtone.learning.segments import segment_accounts

FEATURE_COLUMNS = ("negative_share", "positive_share", "reply_share")


def make_examples(spark, labels_by_text):
    return spark.createDataFrame(
        labels_by_text.items(), "model_input STRING, sentiment_label STRING"
    ).coalesce(1)


def clustering_cost(points, segments):
    return sum(
        (
            (points[segments == segment] - points[segments == segment].mean(axis=0))
            ** 2
        ).sum()
        for segment in set(segments)
    )


def best_clustering_cost(points, num_restarts=200):
    rng, costs = np.random.default_rng(0), []
    for _ in range(num_restarts):
        centroids = rng.choice(np.unique(points, axis=0), 5, replace=False)
        for _ in range(20):
            segments = ((points[:, None] - centroids) ** 2).sum(axis=2).argmin(axis=1)
            centroids = np.array(
                [points[segments == segment].mean(axis=0) for segment in set(segments)]
            )
        costs.append(clustering_cost(points, segments))
    return min(costs)


def test_classifier_beats_majority_baseline_and_metrics_match_predictions(
    spark, sample_dir
):
    predictions = index_by_key(queries.sentiment_classifier(spark, sample_dir), "seq")
    assert (
        predictions.keys()
        == index_by_key(run_reference_query(sample_dir, "model_inputs"), "seq").keys()
    )
    assert all(1 / 3 <= row["sentiment_score"] <= 1 for row in predictions.values())
    holdout_results = [
        (
            label["language"],
            label["sentiment_label"],
            predictions[key]["sentiment_label"],
        )
        for key, label in index_by_key(
            run_reference_query(sample_dir, "named_labels"), "seq"
        ).items()
        if key in predictions
        and predictions[key]["held_out"]
        and label["sentiment_label"] != "unknown"
    ]
    majority_count = max(Counter(y_true for _, y_true, _ in holdout_results).values())
    assert sum(
        y_true == y_pred for _, y_true, y_pred in holdout_results
    ) > majority_count + 0.3 * len(holdout_results)

    report = index_by_key(
        queries.sentiment_model_evaluation(spark, sample_dir),
        "language",
        "sentiment_label",
    )
    assert len(report) == 3 * len({language for language, *_ in holdout_results})
    for (language, sentiment), row in report.items():
        support, predicted = (
            sum(
                (result[0], result[i]) == (language, sentiment)
                for result in holdout_results
            )
            for i in (1, 2)
        )
        correct = holdout_results.count((language, sentiment, sentiment))
        assert (row["support"], row["predicted"], row["correct"]) == (
            support,
            predicted,
            correct,
        )
        assert row["precision"] == (correct / predicted if predicted else None)
        assert row["recall"] == (correct / support if support else None)
        assert row["f1"] == (
            2 * correct / (support + predicted) if support + predicted else None
        )


def test_saved_classifier_handles_negation_and_uses_context_for_short_replies(
    spark, tmp_path
):
    labelled = {
        "it is good": "positive",
        "it is not bad": "positive",
        "same [CONTEXT: good]": "positive",
        "it is bad": "negative",
        "it is not good": "negative",
        "same [CONTEXT: bad]": "negative",
    }
    SentimentClassifier.train(
        make_examples(spark, {**labelled, "it is": "unknown"})
    ).save(spark, f"{tmp_path}/model")
    classifier = SentimentClassifier.load(spark, f"{tmp_path}/model")
    scored = classifier(make_examples(spark, labelled).select("model_input"))
    assert dict(as_tuples(scored, "model_input", "sentiment_label")) == labelled


@pytest.mark.parametrize(
    "labelled, outcome",
    [({}, ("neutral", 1 / 3)), ({"bad": "negative"}, ("negative", 1.0))],
)
def test_classifier_handles_empty_or_single_class_training_set(
    spark, labelled, outcome
):
    classifier = SentimentClassifier.train(make_examples(spark, labelled))
    assert as_tuples(
        classifier(make_examples(spark, {"": None})),
        "sentiment_label",
        "sentiment_score",
    ) == [outcome]


def test_evaluation_includes_absent_labels_with_null_metrics(spark):
    def always_negative(df):
        return df.withColumn("sentiment_label", F.lit("negative"))

    labelled = make_examples(
        spark, {"a": "negative", "": "positive", "c": "unknown"}
    ).withColumn("language", F.lit("en"))
    assert as_tuples(evaluate(labelled, always_negative).drop("language")) == [
        ("negative", 1, 2, 1, 0.5, 1.0, 2 / 3),
        ("neutral", 0, 0, 0, None, None, None),
        ("positive", 1, 0, 0, None, 0.0, 0.0),
    ]


def test_learned_polarities_follow_labels_when_lexicon_disagrees(spark):
    rows = (
        [("it's slick @dud", "positive")] * 6
        + [("it's a DUD dud", "negative")] * 18
        + [(None, "neutral")]
    )
    comments = spark.createDataFrame(
        [*rows, ("slick", "unknown")], "body STRING, sentiment_label STRING"
    ).coalesce(1)
    lexicon = table(spark, "sentiment_lexicon", [{"word": "slick", "polarity": -1}])
    learned = index_by_key(learn_polarities(comments, lexicon, min_comments=6), "word")
    slick_polarity, dud_polarity, it_polarity = (
        learned[word,]["learned_polarity"] for word in ("slick", "dud", "it")
    )
    assert dud_polarity < -abs(it_polarity) and slick_polarity > abs(it_polarity)
    assert (learned["slick",]["comments"], learned["slick",]["listed_polarity"]) == (
        6,
        -1,
    )


def test_segmentation_handles_fewer_distinct_points_than_clusters(spark):
    sentiment_by_author = {
        "fan": "positive",
        "Fan": "positive",
        "": "negative",
        None: "negative",
        "mute": "unknown",
    }
    rows = [
        (1, author, sentiment, 0) for author, sentiment in sentiment_by_author.items()
    ] * 3 + [(2, "fan", "neutral", 1)] * 2
    comments = spark.createDataFrame(
        rows, "platform_id INT, author STRING, sentiment_label STRING, depth INT"
    )
    segments = dict(
        as_tuples(segment_accounts(comments.coalesce(1)), "author", "segment")
    )
    assert (
        segments.keys() == {"fan", "Fan", ""}
        and segments["fan"] == segments["Fan"] != segments[""]
    )


def test_learned_polarity_signs_match_lexicon(spark, sample_dir):
    learned = queries.lexicon_expansion(spark, sample_dir)
    assert_same_rows(
        learned.drop("learned_polarity"),
        run_reference_query(sample_dir, "frequent_words"),
    )
    lexicon_rows = as_dicts(learned.where("listed_polarity <> 0"))
    sign_matches = [
        row["listed_polarity"] * row["learned_polarity"] > 0 for row in lexicon_rows
    ]
    assert len(sign_matches) > 20 and np.mean(sign_matches) > 0.95


def test_segments_are_near_optimal_and_deterministic(spark, sample_dir):
    segmented = queries.author_segments(spark, sample_dir)
    assert_same_rows(
        segmented.drop("segment"), run_reference_query(sample_dir, "author_traits")
    )
    assert_same_rows(segmented, queries.author_segments(spark, sample_dir))
    rows = np.array(as_tuples(segmented, *FEATURE_COLUMNS, "segment"))
    points, segments = rows[:, :3], rows[:, 3]
    assert set(segments) == {0, 1, 2, 3, 4} and len(np.unique(rows, axis=0)) == len(
        np.unique(points, axis=0)
    )
    assert clustering_cost(points, segments) <= 1.1 * best_clustering_cost(points)


def test_engagement_model_ranks_popular_holdout_comments_higher(spark, sample_dir):
    predictions = index_by_key(
        queries.engagement_prediction(spark, sample_dir), "platform_id", "comment_id"
    )
    assert {key: row["is_popular"] for key, row in predictions.items()} == {
        key: comment["score"] >= 10
        for key, comment in index_by_key(
            run_reference_query(sample_dir, "current_comments"),
            "platform_id",
            "comment_id",
        ).items()
        if comment["score"] is not None and comment["run_at"] >= HOLDOUT_START
    }
    popular_probs, unpopular_probs = (
        np.array(
            [
                row["probability"]
                for row in predictions.values()
                if row["is_popular"] == is_popular
            ]
        )
        for is_popular in (True, False)
    )
    assert np.mean(popular_probs[:, None] > unpopular_probs) > 0.75


@pytest.mark.parametrize(
    "scores", [(50, 0), (0, 0)], ids=["both outcomes", "one outcome"]
)
def test_saved_engagement_model_has_no_target_leakage(spark, tmp_path, scores):
    rows = [
        {"author": author, "score": score}
        for author, score in zip(("star", None), scores)
    ] * 10
    comments = table(spark, "comment_records", rows)
    posts = table(spark, "post_records", [])
    model = EngagementModel.train(comments, posts)
    model.save(f"{tmp_path}/model")
    masked_predictions = EngagementModel.load(spark, f"{tmp_path}/model").predict(
        comments.withColumn("score", F.lit(7)), posts
    )
    assert_same_rows(
        masked_predictions.select("seq", "probability"),
        model.predict(comments, posts).select("seq", "probability"),
    )
    assert masked_predictions.where("probability > 0 AND probability < 1").count() == 20


@pytest.mark.parametrize(
    "share_words", [True, False], ids=["shared theme words", "no shared word"]
)
def test_topics_recover_planted_themes_instead_of_languages(
    spark, tmp_path, share_words
):
    rng, themes = random.Random(0), [
        {"battery", "charging", "drain", "hours"},
        {"camera", "lens", "photo", "zoom"},
    ]
    themes += (
        themes
        if share_words
        else [
            {"akku", "laden", "leer", "stunden"},
            {"kamera", "linse", "foto", "blende"},
        ]
    )
    stop_words = [
        ["the", "is", "and", "about", "with", "really"],
        ["der", "ist", "und", "über", "mit", "wirklich"],
    ]

    def make_comment(post_index):
        words = rng.sample(stop_words[post_index // 2 % 2], 4) + rng.sample(
            sorted(themes[post_index % 4]), 2
        )
        return {"post_id": f"{post_index % 4}-{post_index}", "body": " ".join(words)}

    append_table_file(
        tmp_path,
        "comment_records",
        [*(make_comment(i) for i in range(80) for _ in range(6)), {"post_id": "mute"}],
    )
    mixtures = defaultdict(list)
    for row in as_dicts(queries.discussion_topics(spark, str(tmp_path))):
        mixtures[row["post_id"]].append((row["weight"], row["top_words"]))
    assert mixtures.pop("mute") == [(None, None)] and len(mixtures) == 80
    for post_id, mixture in mixtures.items():
        assert sum(weight for weight, _ in mixture) == pytest.approx(1)
        assert set(max(mixture)[1].split()[:4]) == themes[int(post_id[0])]


def test_parent_context_affects_score_of_long_reply(spark):
    reply_text = "I have been thinking exactly the same for many weeks now"
    labelled = {
        f"{reply_text} [CONTEXT: good]": "positive",
        f"{reply_text} [CONTEXT: bad]": "negative",
    }
    scored = SentimentClassifier.train(make_examples(spark, labelled))(
        make_examples(spark, labelled).select("model_input")
    )
    assert (
        dict(
            as_tuples(
                scored.where("sentiment_score > 0.5"), "model_input", "sentiment_label"
            )
        )
        == labelled
    )


@pytest.mark.parametrize(
    "query, model",
    [
        (queries.sentiment_classifier, SentimentClassifier),
        (queries.engagement_prediction, EngagementModel),
    ],
)
def test_training_queries_save_their_model(
    spark, odd_dir, tmp_path, monkeypatch, query, model
):
    monkeypatch.setattr(
        queries, "new_output_folder", lambda spark, purpose: f"{tmp_path}/saved"
    )
    query(spark, odd_dir)
    assert isinstance(model.load(spark, f"{tmp_path}/saved"), model)

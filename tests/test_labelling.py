"""Tests for parent context, sentiment scorers and language detection. All comments are synthetic."""

import pytest
from pyspark.sql import functions as F

from tests.building import RUN_AT, add_duration, make_reply, table
from tests.comparing import as_tuples, index_by_key
from threadtone.functions.text import clean_text
from threadtone.labelling import queries
from threadtone.labelling.context import build_model_inputs
from threadtone.labelling.sentiment import LexiconScorer, label_records, model_scorer


def detect_languages(spark, detector, texts):
    records = table(spark, "comment_records", [{"body": text} for text in texts])
    return [
        language
        for _, language in as_tuples(
            records.select("seq", detector.language_of(clean_text("body")))
        )
    ]


def test_context_uses_latest_parent_record_in_same_run(spark):
    records_by_expected_input = {
        "old": make_reply("a", None, 0, body="old"),
        "B [CONTEXT: new]": make_reply("b", "a", body="B"),
        "new": make_reply("a", None, 0, body="@bo new"),
        "C [CONTEXT: B]": make_reply("c", "b", 2, body="C"),
        "orphan": make_reply("e", "gone", body="orphan"),
        "": make_reply("f", None, 0, body=None),
        " [CONTEXT: ]": make_reply("g", "f", body=""),
        "top": make_reply("h", "a", 0, body="top"),
        "next run": make_reply(
            "i", "a", body="next run", run_at=add_duration(RUN_AT, days=1)
        ),
        "other site": make_reply("j", "a", body="other site", platform_id=2),
    }
    model_inputs = build_model_inputs(
        table(spark, "comment_records", list(records_by_expected_input.values()))
    )
    assert [text for _, text in as_tuples(model_inputs, "seq", "model_input")] == list(
        records_by_expected_input
    )


def test_truncation_affects_only_model_input_and_drops_context_first(spark):
    long_text = "meh " * 511 + "good bad bad"
    records = table(
        spark,
        "comment_records",
        [make_reply("a", None, 0, body="bad"), make_reply("b", "a", body=long_text)],
    )
    lexicon = table(
        spark,
        "sentiment_lexicon",
        [{"word": "good", "polarity": 1}, {"word": "bad", "polarity": -1}],
    )
    scored = index_by_key(label_records(records, LexiconScorer(lexicon)), "comment_id")[
        "b",
    ]
    assert (scored["truncated"], scored["net"], scored["sentiment_label"]) == (
        True,
        1,
        "positive",
    )
    assert scored["clean_body"] == scored["body"] == long_text


@pytest.mark.parametrize("batch_size", [1, 32])
def test_model_scorer_respects_batch_size_and_maps_raw_labels(spark, batch_size):
    def load_model():
        def predict(texts):
            if len(texts) > batch_size:
                raise ValueError("the batch is too large")
            return [f"LABEL_{len(text) % 4}" for text in texts], [
                len(text) / 100 for text in texts
            ]

        return predict

    records = table(
        spark, "comment_records", [{"body": "x" * length} for length in range(100)]
    )
    scored = label_records(records, model_scorer(load_model, batch_size))
    label_names = ["negative", "neutral", "positive", "unknown"]
    assert as_tuples(scored, "sentiment_score", "sentiment_label") == [
        (n / 100, label_names[n % 4]) for n in range(100)
    ]


def test_label_sentiment_accepts_custom_scorer(spark, odd_dir):
    def always_positive(df):
        return df.withColumns(
            {"sentiment_label": F.lit("positive"), "sentiment_score": F.lit(1.0)}
        )

    assert set(
        as_tuples(
            queries.label_sentiment(spark, odd_dir, always_positive), "sentiment_label"
        )
    ) == {("positive",)}

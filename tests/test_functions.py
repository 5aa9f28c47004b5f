"""Tests for the timestamp, label, identifier and JSON decoding functions."""

import json
import uuid
from datetime import date

import pytest
from hypothesis import strategies as st
from pyspark.sql import functions as F

from threadtone.functions import identifiers, labels, times

JSON_VALUES = st.recursive(
    st.none() | st.booleans() | st.integers() | st.text('a"\\[]{},'),
    lambda children: st.lists(children, max_size=3)
    | st.dictionaries(st.text('a"[}'), children, max_size=3),
)


def evaluate(spark, *columns):
    return list(spark.range(1).select(*columns).first())


def test_time_functions_use_utc(spark):
    timestamp = times.parse_iso_time(F.lit("2024-02-29T01:59:59Z"))
    day = times.utc_date(timestamp)
    assert evaluate(
        spark, *map(F.unix_seconds, (timestamp, times.day_start(timestamp)))
    ) == [1709171999, 1709164800]
    assert evaluate(spark, day, times.week_start(timestamp)) == [
        date(2024, 2, 29),
        date(2024, 2, 26),
    ]
    assert evaluate(spark, times.weekday_name(day)) == ["Thursday"]


def test_utc_date_floors_pre_epoch_timestamps(spark):
    assert evaluate(spark, times.utc_date(F.timestamp_micros(F.lit(-1)))) == [
        date(1969, 12, 31)
    ]


def test_parse_iso_time_returns_null_for_invalid_timestamps(spark):
    wrong_format = [
        "2024-11-20T12:34:56.123Z",
        "2024-11-20T12:34:56+07:00",
        "2024-11-20T12:34:56Z\n",
        "2024-11-20",
        "",
    ]
    out_of_range = [
        "2023-02-29T00:00:00Z",
        "2024-11-20T24:00:00Z",
        "2024-11-20T12:34:60Z",
        "0000-01-01T00:00:00Z",
    ]
    assert set(
        evaluate(
            spark,
            *(times.parse_iso_time(F.lit(text)) for text in wrong_format + out_of_range)
        )
    ) == {None}


def test_parse_epoch_time_truncates_fractions_and_validates_range(spark):
    cases = {
        1732106096.9: 1732106096,
        0.0: 0,
        -0.5: None,
        1732106096000.0: None,
        float("nan"): None,
    }
    parsed = (F.unix_seconds(times.parse_epoch_time(F.lit(value))) for value in cases)
    assert evaluate(spark, *parsed) == list(cases.values())


def test_raw_labels_map_to_sentiment_names(spark):
    cases = {
        "LABEL_0": "negative",
        "LABEL_1": "neutral",
        "LABEL_2": "positive",
        "label_2": "unknown",
        None: "unknown",
    }
    assert evaluate(
        spark, *(labels.sentiment_name(F.lit(raw_label)) for raw_label in cases)
    ) == list(cases.values())


def test_user_id_is_unique_per_platform_and_exact_name(spark):
    accounts = [(1, "ann"), (2, "ann"), (1, "Ann"), (1, "ann "), (1, ""), (1, None)]
    *ids, null_name_id = evaluate(
        spark,
        *(
            identifiers.user_id(F.lit(platform_id), F.lit(name))
            for platform_id, name in accounts
        )
    )
    assert len(set(ids)) == 5 and min(ids) >= 0 and null_name_id is None


def test_name_based_uuids_are_valid_and_avoid_concatenation_collisions(spark):
    keys = [(1, 23, "x"), (12, 3, "x"), (1, None, "23:x")]
    ids = evaluate(
        spark, *(identifiers.name_based_uuid(*map(F.lit, key)) for key in keys)
    )
    assert len(set(ids)) == 3
    assert all(
        str(uuid.UUID(text)) == text and uuid.UUID(text).version == 3 for text in ids
    )

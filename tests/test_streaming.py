"""Tests for the streaming jobs across multiple micro-batches, failures and restarts.

All comment data is synthetic.
"""

import time
from collections import Counter
from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.streaming import StreamingQuery

from tests.building import RUN_AT, append_table_file, add_duration, make_reply, table
from tests.comparing import as_tuples, assert_same_rows, run_reference_query
from tests.odd_tables import generate_edge_case_tables
from threadtone.labelling.sentiment import LexiconScorer
from threadtone.labelling.subjects import PRODUCT, Subjects
from threadtone.sources.tables import read_table, stream_table
from threadtone.storage import files
from threadtone.streaming.comments import (
    LabelJoin,
    CommentDeduplicator,
    ParentContextEnricher,
)
from threadtone.streaming.monitors import HourlySentiment, NegativeAlerts, PostTotals
from threadtone.streaming.sessions import DiscussionSessions

JOBS = {
    "stream_new_comments": (CommentDeduplicator,),
    "stream_parent_context": (ParentContextEnricher,),
    "stream_label_join": (LabelJoin, "labels"),
    "stream_hourly_sentiment": (HourlySentiment, "scorer"),
    "stream_negative_alerts": (NegativeAlerts, "scorer", "products"),
    "stream_post_tallies": (PostTotals, "scorer"),
    "stream_discussion_sessions": (DiscussionSessions,),
}


@pytest.fixture(scope="module")
def scorer(spark, odd_dir):
    return LexiconScorer(read_table(spark, odd_dir, "sentiment_lexicon"))


@pytest.fixture(scope="module")
def products(spark, odd_dir):
    return Subjects(read_table(spark, odd_dir, "subject_words"), PRODUCT)


@pytest.fixture
def deliver(spark, tmp_path):
    """Return a helper that appends comment records to the source, runs a job and returns its output."""

    def append_and_run(job, records, *inputs):
        append_table_file(tmp_path, "comment_records", records)
        job.run(stream_table(spark, str(tmp_path), "comment_records"), *inputs)
        return job.read()

    return append_and_run


@pytest.fixture
def stops(monkeypatch):
    """Inject a failure after each directory commit of a job's second batch, and count the commits per path."""
    original_rename = files.rename
    commit_counts = Counter()

    def rename_and_fail(spark, source, target):
        original_rename(spark, source, target)
        if target.endswith("batch-000000001"):
            commit_counts[target] += 1
            raise OSError("stopped for the test")

    monkeypatch.setattr(files, "rename", rename_and_fail)
    return commit_counts


@pytest.mark.parametrize("name", JOBS)
def test_output_is_independent_of_batching_and_restarts(
    spark, odd_dir, scorer, products, stops, tmp_path, name
):
    job_class, *input_names = JOBS[name]
    records, labels = (
        generate_edge_case_tables()[source]
        for source in ("comment_records", "comment_labels")
    )
    for batch_index, (start, end) in enumerate([(0, 301), (300, 520), (500, None)]):
        append_table_file(tmp_path, "comment_records", records[start:end])
        append_table_file(tmp_path, "comment_labels", labels[batch_index::3])

    def run_with_restarts():
        comment_stream = stream_table(
            spark, str(tmp_path), "comment_records", files_per_batch=1
        )
        label_stream = stream_table(
            spark, str(tmp_path), "comment_labels", files_per_batch=1
        )
        inputs = {"labels": label_stream, "scorer": scorer, "products": products}
        try:
            job_class(spark, f"{tmp_path}/job").run(
                comment_stream, *(inputs[key] for key in input_names)
            )
        except StreamingQueryException as error:
            assert "stopped for the test" in str(error) and len(stops) < 9
            run_with_restarts()

    run_with_restarts()
    assert set(stops.values()) == {1}
    expected = run_reference_query(odd_dir, name)
    assert len(expected) > 0
    assert_same_rows(job_class(spark, f"{tmp_path}/job").read(), expected)


def test_late_comment_merges_two_sessions(spark, deliver, tmp_path):
    job = DiscussionSessions(spark, f"{tmp_path}/job")
    assert (
        deliver(
            job,
            [{"created_at": add_duration(minutes=minute)} for minute in (0, 60, 91)],
        ).count()
        == 3
    )
    sessions_df = deliver(
        job,
        [
            {
                "seq": 9,
                "comment_id": "late",
                "created_at": add_duration(minutes=30),
                "depth": 1,
            }
        ],
    )
    actual = as_tuples(sessions_df, "last_at", "comments", "replies")
    assert actual == [
        (add_duration(minutes=60), 3, 1),
        (add_duration(minutes=91), 1, 0),
    ]


def test_reply_batch_reads_state_only_for_its_own_keys(
    spark, deliver, tmp_path, monkeypatch
):
    job = ParentContextEnricher(spark, f"{tmp_path}/job")
    original_stop = StreamingQuery.stop
    progress = []
    deliver(
        job,
        [
            {"body": f'"text" {i}', "run_at": add_duration(RUN_AT, microseconds=1)}
            for i in range(1, 301)
        ],
    )
    for path in tmp_path.glob("job/sightings/*/*.parquet"):
        path.write_text("Damaged for the test: opening this file fails the job.")
    monkeypatch.setattr(
        StreamingQuery,
        "stop",
        lambda query: progress.extend(query.recentProgress) or original_stop(query),
    )
    replies = [
        make_reply("r", parent_id, seq=2**60 + i)
        for i, parent_id in enumerate(["c3", "c297", "c3", "missing"])
    ]
    replies[0]["run_at"] = add_duration(RUN_AT, microseconds=1)
    enriched_rows = as_tuples(
        deliver(job, [*replies, {"seq": 2**60 + 9, "comment_id": "c3"}])
    )
    expected_parents = [
        ('"text" 3', False),
        ('"text" 297', True),
        ('"text" 3', True),
        (None, None),
    ]
    assert [row[-2:] for row in enriched_rows] == expected_parents
    assert (
        0
        < sum(
            op.customMetrics["rocksdbGetCount"]
            for batch in progress
            for op in batch.stateOperators
        )
        < 30
    )


def test_late_positive_comments_retract_alerts(
    spark, deliver, scorer, products, tmp_path
):
    job = NegativeAlerts(spark, f"{tmp_path}/job", min_comments=2)
    assert deliver(job, [{"body": "bad acme"}] * 2, scorer, products).count() == 6
    positive_records = [
        {
            "seq": n,
            "comment_id": f"c{n}",
            "body": "good acme",
            "created_at": add_duration(hours=1),
        }
        for n in (3, 4)
    ]
    assert as_tuples(
        deliver(job, positive_records, scorer, products), "window_end", "negative"
    ) == [(add_duration(hours=1), 2)]


def test_moved_comment_is_subtracted_from_previous_post_totals(
    spark, deliver, scorer, tmp_path
):
    job = PostTotals(spark, f"{tmp_path}/job")
    deliver(
        job,
        [
            {"score": 1},
            {"score": 5, "run_at": add_duration(RUN_AT, days=1)},
            {"post_id": "emptied"},
        ],
        scorer,
    )
    moved = [
        {
            "seq": 7 + n,
            "comment_id": f"c{n}",
            "post_id": "new",
            "run_at": add_duration(RUN_AT, days=2),
        }
        for n in (2, 3)
    ]
    stale = {
        "seq": 20,
        "comment_id": "c1",
        "score": 99,
        "run_at": add_duration(RUN_AT, days=-1),
    }
    assert as_tuples(
        deliver(job, [*moved, stale], scorer),
        "post_id",
        "comments",
        "total_score",
        "last_run_at",
    ) == [
        ("new", 2, 0, add_duration(RUN_AT, days=2)),
        ("p", 1, 1, RUN_AT),
    ]


def test_streaming_supports_lexicon_too_large_to_inline(spark, deliver, tmp_path):
    lexicon_df = table(
        spark,
        "sentiment_lexicon",
        [{"word": f"w{n}", "polarity": n} for n in range(1, 200)],
    )
    job = HourlySentiment(spark, f"{tmp_path}/job")
    counts_df = deliver(
        job, [{"body": "w7"}, {"body": None}], LexiconScorer(lexicon_df)
    )
    assert as_tuples(counts_df, "negative", "neutral", "positive") == [(0, 1, 1)]


def test_uses_rocksdb_state_store_without_changing_session_conf(
    spark, deliver, tmp_path
):
    original_conf = spark.conf.getAll
    deliver(CommentDeduplicator(spark, f"{tmp_path}/job"), [{}])
    assert (
        "RocksDBStateStoreProvider"
        in (tmp_path / "job/checkpoint/offsets/0").read_text()
    )
    assert spark.conf.getAll == original_conf


def test_job_with_trigger_interval_processes_new_files_until_stopped(spark, tmp_path):
    append_table_file(tmp_path, "comment_records", [])
    job = CommentDeduplicator(spark, f"{tmp_path}/job", every="200 milliseconds")
    deadline = time.monotonic() + 120
    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(
            job.run, stream_table(spark, str(tmp_path), "comment_records")
        )
        try:
            for seq in (1, 2):
                append_table_file(
                    tmp_path, "comment_records", [{"seq": seq, "comment_id": f"c{seq}"}]
                )
                while job.read().count() < seq:
                    assert not future.done() and time.monotonic() < deadline
        finally:
            for query in spark.streams.active:
                query.stop()

"""Tests that stages with one row per (word, post) are partitioned by text size rather than by core count."""

import pytest
from pyspark.sql import functions as F

from threadtone.catalog import QUERIES
from threadtone.operators import partitioning
from threadtone.storage import scratch


@pytest.mark.parametrize("name", ["post_keywords", "discussion_topics"])
def test_word_counts_are_spread_across_tasks(
    spark, configure, sample_dir, monkeypatch, name
):
    original_write = scratch._write_and_scan
    max_file_shares = []

    def write_and_measure(df, *args, **kwargs):
        stored_df = original_write(df, *args, **kwargs)
        if df.columns[:2] == ["word", "post_id"]:
            row_counts = [
                count
                for _, count in stored_df.groupBy(F.col("_metadata.file_path"))
                .count()
                .collect()
            ]
            max_file_shares.append(max(row_counts) / sum(row_counts))
        return stored_df

    configure(
        {
            "spark.sql.shuffle.partitions": "2",
            "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k",
        }
    )
    monkeypatch.setattr(partitioning, "_SMALL_TASK_BYTES", 128 << 10, raising=False)
    monkeypatch.setattr(scratch, "_write_and_scan", write_and_measure)
    conf_keys = [
        "shuffle.partitions",
        "files.maxPartitionBytes",
        "adaptive.advisoryPartitionSizeInBytes",
    ]
    original_values = [spark.conf.get(f"spark.sql.{key}") for key in conf_keys]
    assert not QUERIES[name](spark, sample_dir).isEmpty()
    assert max_file_shares and max(max_file_shares) < 0.3
    assert [spark.conf.get(f"spark.sql.{key}") for key in conf_keys] == original_values

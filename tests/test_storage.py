"""Test idempotent writes, merge tables and the shared scratch directory."""

import os
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from tests.comparing import as_tuples, get_file_mtimes
from threadtone.storage import files, scratch
from threadtone.storage.merge_table import MergeTable, add_by_key

SCHEMA = "key STRING, value BIGINT"


@pytest.fixture
def rows(spark):
    return lambda **values: spark.createDataFrame(values.items(), SCHEMA).coalesce(1)


def make_failing_df(spark):
    value = F.when(F.col("id") == 99, F.raise_error("the executor was lost")).otherwise(
        F.col("id")
    )
    return spark.range(100, numPartitions=4).select(
        F.lit("a").alias("key"), value.alias("value")
    )


def test_write_once_skips_empty_input_and_never_overwrites(spark, rows, tmp_path):
    output_dir = str(tmp_path / "out")
    assert not files.write_once(rows(), output_dir) and os.listdir(tmp_path) == []
    assert files.write_once(rows(a=1), output_dir) and files.write_once(
        rows(b=2), output_dir
    )
    assert as_tuples(spark.read.parquet(output_dir)) == [("a", 1)]


def test_rename_does_not_overwrite_existing_file(spark, tmp_path):
    files.write_text(spark, f"{tmp_path}/note", "first")
    with pytest.raises(OSError):
        files.write_text(spark, f"{tmp_path}/note", "second")
    assert files.read_text(spark, f"{tmp_path}/note") == "first"


def test_merge_upserts_rows_by_key(spark, rows, tmp_path):
    table = MergeTable(spark, str(tmp_path), SCHEMA, ["key"])
    assert as_tuples(table.read()) == []
    table.merge("first", rows(a=1, b=2))
    table.merge("second", rows(b=0, c=3))
    assert as_tuples(table.read()) == [("a", 1), ("b", 0), ("c", 3)]
    assert as_tuples(table.read(among=table.keys_changed_by("first"))) == [
        ("a", 1),
        ("b", 0),
    ]


def test_merge_is_idempotent_even_after_compaction(spark, rows, tmp_path):
    table = MergeTable(spark, str(tmp_path), SCHEMA, ["key"], add_by_key)
    for batch_id in range(4):
        table.merge(f"batch-{batch_id}", rows(a=1, b=batch_id))
    assert table.superseded_folders()
    mtimes_before = get_file_mtimes(tmp_path)
    table.merge("batch-1", rows(a=1, b=1))
    assert get_file_mtimes(tmp_path) == mtimes_before
    assert as_tuples(table.read()) == [("a", 4), ("b", 6)]


def test_small_increment_does_not_rewrite_large_table(spark, rows, tmp_path):
    table = MergeTable(spark, str(tmp_path), SCHEMA, ["key"])
    table.merge(
        "backlog", spark.range(5000).selectExpr("md5(string(id)) AS key", "id AS value")
    )
    table.merge("today", rows(a=1))
    assert table.superseded_folders() == [] and table.read().count() == 5001


def test_compacted_table_is_plain_sorted_parquet(spark, rows, tmp_path):
    table = MergeTable(spark, str(tmp_path), SCHEMA, ["key"])
    table.merge("first", rows(c=1, a=1))
    table.merge("second", rows(a=2))
    table.compact()
    assert pq.read_table(max(tmp_path.iterdir())).to_pydict() == {
        "key": ["a", "c"],
        "value": [2, 1],
    }


def test_failed_merge_leaves_table_readable_and_can_be_retried(spark, rows, tmp_path):
    table = MergeTable(spark, str(tmp_path), SCHEMA, ["key"], add_by_key)
    table.merge("first", rows(a=1))
    with pytest.raises(PySparkException):
        table.merge("second", make_failing_df(spark))
    assert as_tuples(table.read()) == [("a", 1)]
    table.merge("second", rows(a=5))
    assert as_tuples(table.read()) == [("a", 6)]


def test_materialize_writes_to_shared_dir(spark):
    materialized_df = scratch.materialize(spark.range(5))
    assert materialized_df.count() == 5
    assert all(
        scratch.get_shared_dir(spark).removeprefix("file:") in path
        for path in materialized_df.inputFiles()
    )


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_shared_dir_must_be_configured_on_cluster(master):
    session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master=master, getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.get_shared_dir(session)
    session.conf["spark.checkpoint.dir"] = "hdfs:///shared/"
    assert scratch.get_shared_dir(session) == "hdfs:///shared"


def test_workspace_deletes_its_tables_and_restores_session_conf(spark):
    original_conf = spark.conf.get(scratch._SHUFFLE_CLEANUP_CONF)
    with scratch.Workspace(spark) as workspace:
        first_df = workspace.store(spark.range(5))
        second_df = workspace.replace(first_df, first_df.where("id > 2"))
        assert not any(files.exists(spark, path) for path in first_df.inputFiles())
        result_df = scratch.materialize(second_df)
    assert not any(files.exists(spark, path) for path in second_df.inputFiles())
    assert (
        result_df.count() == 2
        and spark.conf.get(scratch._SHUFFLE_CLEANUP_CONF) == original_conf
    )


def test_key_lookup_scans_small_fraction_of_large_table(
    spark, rows, configure, tmp_path
):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.enabled": "false",
        }
    )
    table = MergeTable(spark, str(tmp_path), SCHEMA, ["key"])
    table.merge(
        "backlog",
        spark.range(1_000_000, numPartitions=2).selectExpr(
            "string(id) AS key", "id AS value"
        ),
    )
    table.compact()
    matched_df = table.read(among=rows(**{"17": 0, "654321": 0}).select("key"))
    assert sorted(row.value for row in matched_df.collect()) == [17, 654321]
    scan = matched_df._jdf.queryExecution().executedPlan().collectLeaves().head()
    assert 0 < scan.metrics().apply("numOutputRows").value() <= 50_000

"""Test the query plan properties that performance at scale depends on."""

import re

import pytest
from pyspark.sql import functions as F

from threadtone.catalog import QUERIES
from threadtone.operators.joins import lookup_join
from threadtone.operators.records import current_comments
from threadtone.operators.semi_joins import apply_bloom_filter, prune_by_keys
from threadtone.sources.tables import read_table
from threadtone.storage.scratch import materialize

MANY_TASKS_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.shuffle.partitions": "32",
}
# Lower the AQE thresholds so that kilobytes of test data trigger the skew handling normally applied to gigabytes.
SKEW_SPLIT_CONF = {
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
}


def get_query_plan(df, capsys, mode="simple"):
    capsys.readouterr()
    df.explain(mode)
    return capsys.readouterr().out


def make_skewed_join_inputs(spark, hot_key):
    """Return 60,000 rows, a third of them sharing the hot key, and a lookup table aggregated to one row per key."""
    columns = [
        "id",
        f"if(id % 3 = 0, {hot_key}, id) AS key",
        "md5(string(id)) AS payload",
    ]
    lookup_df = (
        spark.range(120_000).selectExpr("id % 60000 AS key").groupBy("key").count()
    )
    return spark.range(60_000, numPartitions=16).selectExpr(*columns), lookup_df


def largest_task_share(joined_df):
    partition_stats = (
        joined_df.groupBy(F.spark_partition_id())
        .agg(F.count("*"), F.max("payload"), F.max("count"))
        .collect()
    )
    assert sum(row[1] for row in partition_stats) == 60_000
    return max(row[1] for row in partition_stats) / 60_000


@pytest.mark.parametrize(
    "hot_key, how", [("0", "inner"), ("0", "left"), ("NULL", "left")]
)
def test_salting_distributes_hot_key_that_skews_plain_join(
    spark, configure, hot_key, how
):
    configure({**MANY_TASKS_CONF, "spark.sql.adaptive.skewJoin.enabled": "false"})
    skewed_df, lookup_df = make_skewed_join_inputs(spark, hot_key)
    assert largest_task_share(skewed_df.join(lookup_df, "key", how)) > 0.33
    assert (
        largest_task_share(
            lookup_join(skewed_df, lookup_df, ["key"], how, salt_by="id")
        )
        < 0.06
    )


def test_aqe_splits_skewed_partition_in_unsalted_lookup_join_but_not_plain_join(
    spark, configure
):
    configure({**MANY_TASKS_CONF, **SKEW_SPLIT_CONF})
    skewed_df, lookup_df = make_skewed_join_inputs(spark, "0")
    assert largest_task_share(skewed_df.join(lookup_df, "key", "left")) > 0.33
    assert largest_task_share(lookup_join(skewed_df, lookup_df, ["key"])) < 0.05


def test_hot_parent_sampling_is_pushed_down_to_scan_without_body_column(
    spark, configure, sample_dir, capsys
):
    configure(MANY_TASKS_CONF)
    plan = get_query_plan(QUERIES["model_inputs"](spark, sample_dir), capsys)
    scan_match = re.search(
        r"Filter .*pmod\(hash\(seq.*\n.*FileScan parquet \[(.*?)\]", plan
    )
    assert scan_match and "body" not in scan_match[1]


def test_current_comments_apply_window_group_limit_before_shuffle(
    spark, sample_dir, capsys
):
    plan = get_query_plan(
        current_comments(read_table(spark, sample_dir, "comment_records")), capsys
    )
    assert re.search(r"Exchange hashpartitioning.*\n.*WindowGroupLimit.*Partial", plan)


def test_top_comments_apply_window_group_limit_before_shuffle(
    spark, sample_dir, capsys
):
    plan = get_query_plan(QUERIES["top_comments_per_post"](spark, sample_dir), capsys)
    assert re.search(
        r"Exchange hashpartitioning\(post_id.*\n.*WindowGroupLimit.*3, Partial", plan
    )


@pytest.mark.parametrize(
    "name",
    ["sentiment_cube", "author_retention", "post_age_profile", "author_reply_graph"],
)
def test_non_text_reports_prune_body_column(spark, sample_dir, capsys, name):
    schemas = re.findall(
        r"ReadSchema: .*",
        get_query_plan(QUERIES[name](spark, sample_dir), capsys, "formatted"),
    )
    assert schemas and not any("body" in schema for schema in schemas)


@pytest.mark.parametrize(
    "name, cleanings",
    [
        ("daily_sentiment", 2),
        ("context_label_flips", 2),
        ("aspect_sentiment", 1),
        ("product_share_of_voice", 1),
    ],
)
def test_text_reports_avoid_python_udfs_and_clean_each_text_once(
    spark, sample_dir, capsys, name, cleanings
):
    plan = get_query_plan(QUERIES[name](spark, sample_dir), capsys)
    assert plan.count("u/[") == cleanings
    assert not re.search("EvalPython|CartesianProduct|NestedLoopJoin", plan)


def test_top_level_comments_skip_parent_join(spark, configure, sample_dir, capsys):
    configure(MANY_TASKS_CONF)
    _, _, top_level_plan = re.split(
        r"\n( *)\+- Union\n(?s:.*?)\n\1   \+- ",
        get_query_plan(QUERIES["model_inputs"](spark, sample_dir), capsys),
    )
    assert "Join" not in top_level_plan and re.search(
        r"Filter NOT coalesce\(\(depth.*\n.*FileScan", top_level_plan
    )


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    df = spark.range(400_000).selectExpr(
        "id", "string(id) AS key", "int(id % 2) AS platform_id"
    )
    filtered_df = apply_bloom_filter(df, df.where("id % 5 = 0"), ["key", "platform_id"])
    true_positives, false_positives = filtered_df.selectExpr(
        "count_if(id % 5 = 0)", "count_if(id % 5 != 0)"
    ).first()
    assert true_positives == 80_000 and false_positives < 0.01 * 320_000


def test_comments_without_replies_are_filtered_before_parent_shuffle(
    spark, configure, sample_dir, capsys
):
    configure(MANY_TASKS_CONF)
    plan = get_query_plan(QUERIES["model_inputs"](spark, sample_dir), capsys)
    scan_match = re.search(
        r"Join .*_block.*LeftSemi.*\n(?:.*(?:Filter|Project) .*\n)*.*FileScan parquet \[(.*?)\]",
        plan,
    )
    assert scan_match and "body" in scan_match[1]


def test_prune_by_keys_scans_only_matching_ranges_of_dimension(spark, configure):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.enabled": "false",
        }
    )
    dimension_df = materialize(spark.range(1_000_000, numPartitions=4).toDF("time_id"))
    pruned_df = prune_by_keys(
        dimension_df,
        spark.createDataFrame([[17], [18], [987_654]], "time_id BIGINT"),
        "time_id",
    )
    assert sorted(row.time_id for row in pruned_df.collect()) == [17, 18, 987_654]
    scan = pruned_df._jdf.queryExecution().executedPlan().collectLeaves().head()
    assert 0 < scan.metrics().apply("numOutputRows").value() <= 50_000

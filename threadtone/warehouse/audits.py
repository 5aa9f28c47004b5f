"""Audits for what the warehouse does not enforce: referential integrity and per-run data quality."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from threadtone.functions.text import or_empty
from threadtone.operators.joins import lookup_join
from threadtone.operators.partitioning import materialize_if_large
from threadtone.operators.records import (
    COMMENT_KEY,
    PARENT_KEY,
    POST_KEY,
    select_as_parents,
    current_comments,
    with_labels,
)
from threadtone.warehouse.ledger import RUN_KEY


def find_broken_references(
    records: DataFrame, labels: DataFrame, posts: DataFrame
) -> DataFrame:
    """Check each current comment's post, label and parent references, and return one row per ``problem`` found."""
    comments = current_comments(records)
    known_posts = posts.select(*POST_KEY).distinct().withColumn("has_post", F.lit(True))
    parents = select_as_parents(comments, "post_id", "depth", "created_at")
    is_reply = F.col("depth") >= 1
    with_parent_key = comments.withColumn(
        "parent_id", F.when(is_reply, F.col("parent_id"))
    )
    with_post = lookup_join(
        with_parent_key, known_posts, POST_KEY, salt_by="comment_id"
    )
    joined = with_labels(
        lookup_join(with_post, parents, PARENT_KEY, salt_by="comment_id"), labels
    )
    problem_conditions = {
        "missing_post": F.isnull("has_post"),
        "missing_label": ~F.col("is_labelled"),
        "missing_parent": is_reply & F.isnull("parent_depth"),
        "other_post": F.col("parent_post_id") != F.col("post_id"),
        "wrong_depth": F.col("parent_depth").cast("bigint") + 1 != F.col("depth"),
        "before_parent": F.col("parent_created_at") > F.col("created_at"),
    }
    problems = F.array_compact(
        F.array(
            *(
                F.when(condition, problem)
                for problem, condition in problem_conditions.items()
            )
        )
    )
    return joined.select(
        "platform_id", "comment_id", F.explode(problems).alias("problem"), "post_id"
    )


def _get_min_seq_of_later_runs(records: DataFrame) -> DataFrame:
    """For each run, return the lowest ``seq`` of any later run. The unpartitioned window has only one row per run."""
    later_runs_window = Window.orderBy(F.desc("run_at")).rowsBetween(
        Window.unboundedPreceding, -1
    )
    min_seq_per_run = records.groupBy("run_at").agg(F.min("seq").alias("first_seq"))
    return min_seq_per_run.select(
        "run_at", F.min("first_seq").over(later_runs_window).alias("overtaken_at")
    )


def profile_runs(records: DataFrame, labels: DataFrame) -> DataFrame:
    """Profile each run and platform: volume, duplicates, new comments, missing values, label coverage and late arrivals."""
    flags = [
        F.isnull("author").alias("no_author"),
        (or_empty("body") == "").alias("no_body"),
    ]
    delivery_counts = records.groupBy("seq", *RUN_KEY, *flags).agg(
        F.count("*").alias("copies")
    )
    record_metrics = (
        lookup_join(
            with_labels(delivery_counts, labels),
            materialize_if_large(_get_min_seq_of_later_runs(records)),
            ["run_at"],
            salt_by="seq",
        )
        .groupBy(*RUN_KEY)
        .agg(
            F.sum("copies").alias("delivered_rows"),
            F.count("*").alias("records"),
            F.count_if("no_author").alias("null_authors"),
            F.count_if("no_body").alias("empty_bodies"),
            F.count_if("is_labelled").alias("labelled_records"),
            F.count_if(F.col("seq") > F.col("overtaken_at")).alias("late_records"),
        )
    )
    first_run = F.min("run_at").over(Window.partitionBy(*COMMENT_KEY))
    comment_metrics = (
        records.select(*COMMENT_KEY, "run_at")
        .distinct()
        .withColumn("is_new", F.col("run_at") == first_run)
        .groupBy(*RUN_KEY)
        .agg(F.count("*").alias("comments"), F.count_if("is_new").alias("new_comments"))
    )
    volume_columns = ["delivered_rows", "records", "comments", "new_comments"]
    quality_columns = [
        "null_authors",
        "empty_bodies",
        "labelled_records",
        "late_records",
    ]
    return record_metrics.join(comment_metrics, RUN_KEY).select(
        *RUN_KEY, *volume_columns, *quality_columns
    )

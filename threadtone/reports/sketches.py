"""Approximate reports built on fixed-size sketches, for cases where exact results would shuffle every distinct value."""

import math
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from threadtone.functions.text import adjacent_pairs, clean_words
from threadtone.functions.times import utc_date
from threadtone.operators.arrays import explode_computed
from threadtone.operators.records import ACCOUNT_KEY
from threadtone.storage.append_tables import Table
from threadtone.storage.scratch import materialize

AUTHOR_SKETCHES = Table(
    "author_sketches", "platform_id INT, day DATE, sketch BINARY", "day"
)

# Sketches with 2 ** 14 entries have a standard error of 0.8%.
_SKETCH_LG_K = 14
_MERGE_BUCKETS = 256


def _build_group_sketches(
    df: DataFrame,
    keys: Sequence[str],
    sketch_agg: Column,
    merge_agg: Callable[[str], Column],
) -> DataFrame:
    """Return one ``sketch`` and ``row_count`` per group.

    Each map task builds a partial sketch per group. These are merged in two stages, first within buckets, so that no
    single task receives all of a group's partial sketches.
    """
    grouped_by_bucket = df.withColumn(
        "lane", F.spark_partition_id() % _MERGE_BUCKETS
    ).groupBy(*keys, "lane")
    partial_sketches = grouped_by_bucket.agg(
        sketch_agg.alias("sketch"), F.count("*").alias("row_count")
    )
    return partial_sketches.groupBy(*keys).agg(
        merge_agg("sketch").alias("sketch"), F.sum("row_count").alias("row_count")
    )


def _with_account_hash(comments: DataFrame) -> DataFrame:
    # Hash the account key because sketches ignore the empty string, which is a valid author name.
    return comments.where(F.isnotnull("author")).withColumn(
        "account", F.xxhash64(*ACCOUNT_KEY)
    )


def daily_author_sketches(records: DataFrame) -> DataFrame:
    """Build a HyperLogLog sketch of authors per platform and day. The input does not need to be deduplicated."""
    accounts = _with_account_hash(records).withColumn("day", utc_date("created_at"))
    return _build_group_sketches(
        accounts,
        ["platform_id", "day"],
        F.hll_sketch_agg("account", _SKETCH_LG_K),
        F.hll_union_agg,
    )


def active_authors(
    sketches: DataFrame, window_days: Sequence[int] = (1, 7, 28)
) -> DataFrame:
    """Estimate distinct authors over trailing ``window_days`` per active day. Sketches may come from multiple loads."""
    age = F.col("age")
    estimates = (
        F.hll_sketch_estimate(
            F.hll_union_agg(F.when(age < days, F.col("sketch")))
        ).alias(f"authors_{days}d")
        for days in window_days
    )
    return (
        sketches.withColumn(
            "age", F.explode(F.sequence(F.lit(0), F.lit(max(window_days) - 1)))
        )
        .groupBy("platform_id", F.date_add("day", age).alias("day"))
        .agg(F.bool_or(age == 0).alias("is_active"), *estimates)
        .where("is_active")
        .drop("is_active")
    )


def score_quantiles(comments: DataFrame, rank_error: float = 0.0005) -> DataFrame:
    """Compute the min, max and approximate p50, p90 and p99 of comment scores per platform and sentiment."""
    percentiles = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
    return (
        comments.where(F.isnotnull("score"))
        .groupBy("platform_id", "sentiment_label")
        .agg(
            F.count("*").alias("comments"),
            F.min("score").alias("min_score"),
            F.max("score").alias("max_score"),
            F.percentile_approx(
                "score", list(percentiles.values()), math.ceil(1 / rank_error)
            ).alias("quantiles"),
        )
        .withColumns(
            {name: F.col("quantiles")[index] for index, name in enumerate(percentiles)}
        )
        .drop("quantiles")
    )


def frequent_phrases(comments: DataFrame, min_share: float = 0.001) -> DataFrame:
    """Return frequent bigrams per platform: all with a share of at least ``min_share``, and none below half of it.

    A frequent-items sketch with m counters has an error of at most 3.5 / m of the total count. The sketch is sized to
    keep that error below ``min_share / 4``, and the reporting threshold is ``0.75 * min_share``.
    """
    num_counters = math.ceil(16 / min_share)
    max_candidates = math.ceil(2 / min_share)
    bigrams = adjacent_pairs(
        F.col("words"), lambda first, second: F.concat_ws(" ", first, second)
    )
    phrases = comments.withColumn("words", clean_words("body")).select(
        "platform_id", F.explode(bigrams).alias("phrase")
    )
    sketches = _build_group_sketches(
        phrases,
        ["platform_id"],
        F.expr(f"approx_top_k_accumulate(phrase, {num_counters})"),
        lambda sketch: F.expr(f"approx_top_k_combine({sketch}, {num_counters})"),
    )
    estimates = sketches.selectExpr(
        "platform_id",
        f"inline(approx_top_k_estimate(sketch, {max_candidates})) AS (phrase, occurrences)",
        "row_count AS total_phrases",
    )
    return estimates.where(
        F.col("occurrences") >= 0.75 * min_share * F.col("total_phrases")
    )


def audience_overlap(comments: DataFrame) -> DataFrame:
    """Estimate the accounts mentioning either and both of each pair of ``products``, from per-product theta sketches.

    Pairs are generated from product names only, so their number is bounded by the size of the catalogue.
    """
    product_sketches = materialize(
        _build_group_sketches(
            explode_computed(_with_account_hash(comments), "products", "product"),
            ["product"],
            F.theta_sketch_agg("account", _SKETCH_LG_K),
            lambda sketch: F.theta_union_agg(sketch, _SKETCH_LG_K),
        ).select("product", "sketch")
    )
    pairs = (
        product_sketches.agg(F.sort_array(F.collect_list("product")).alias("catalogue"))
        .select("catalogue", F.posexplode("catalogue").alias("position", "product_a"))
        .repartition("product_a")
        .withColumn(
            "product_b",
            F.explode(F.slice("catalogue", F.col("position") + 2, F.size("catalogue"))),
        )
        .join(product_sketches.toDF("product_a", "a"), "product_a")
        .join(product_sketches.toDF("product_b", "b"), "product_b")
    )
    union_size = F.theta_sketch_estimate(F.theta_union("a", "b", _SKETCH_LG_K))
    intersection_size = F.least(
        F.theta_sketch_estimate(F.theta_intersection("a", "b")), union_size
    )
    return pairs.select(
        "product_a",
        "product_b",
        union_size.alias("either_authors"),
        intersection_size.alias("both_authors"),
    )

"""Near-duplicate document detection by Jaccard similarity of word shingles."""

from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from threadtone.graphs.components import label_components
from threadtone.llm.documents import row_key, select_distinct_by_keys, sanitized_text
from threadtone.llm.metric_join import MetricJoin
from threadtone.llm.shingles import ShingleConfig, find_candidate_blocks, row_node_id
from threadtone.operators.joins import lookup_join
from threadtone.operators.partitioning import repartition_if_needed
from threadtone.operators.ranking import first_per_group
from threadtone.storage.scratch import Workspace, materialize


def _deduplicate_shingle_sets(
    texts: DataFrame, config: ShingleConfig, workspace: Workspace
) -> tuple[DataFrame, DataFrame]:
    """Return all rows with their set's ``node``, and one row per distinct non-empty set with its ``copies`` count."""
    sketches = config.with_sketches(repartition_if_needed(texts))
    sketches = workspace.store(
        sketches.withColumn("row", F.monotonically_increasing_id())
    )
    non_empty = sketches.where(F.isnotnull("digest"))
    copy_counts = non_empty.groupBy("digest").agg(F.count("*").alias("copies"))
    distinct_sets = first_per_group(non_empty, ["digest"], "row").join(
        copy_counts, "digest"
    )
    distinct_sets = workspace.store(distinct_sets.withColumn("node", row_node_id()))
    rows = lookup_join(
        sketches,
        distinct_sets.select("digest", "node", "copies"),
        ["digest"],
        salt_by="row",
    )
    rows = rows.select(
        "key", "n_shingles", F.coalesce("node", row_node_id()).alias("node"), "copies"
    )
    return workspace.replace(sketches, rows), distinct_sets


def _assign_components(
    docs: DataFrame, words: int, threshold: float, count_links: bool
) -> DataFrame:
    """Return each row's ``key``, ``n_shingles``, its component's ``first`` key and, optionally, ``n_links``."""
    if words < 1 or not 0 < threshold <= 1:
        raise ValueError(
            "a shingle needs at least one word, and the threshold must be above 0 and at most 1"
        )
    config = ShingleConfig(words, Fraction(threshold).limit_denominator(1_000_000))
    texts = docs.select(row_key(), sanitized_text())
    with Workspace(docs.sparkSession) as workspace:
        rows, distinct_sets = _deduplicate_shingle_sets(texts, config, workspace)
        candidates = distinct_sets.join(
            find_candidate_blocks(distinct_sets, config.threshold, workspace), "node"
        )
        candidates = workspace.replace(
            distinct_sets,
            candidates.selectExpr("key", "block AS region", "node", "copies"),
        )
        members = config.with_sets(
            first_per_group(texts, ["key"], "key").join(candidates, "key").drop("key")
        )
        edges = MetricJoin(config.threshold, count_links).connections(
            workspace.store(members), workspace
        )

        rows = lookup_join(
            rows,
            label_components(edges.where("source != target"), workspace),
            ["node"],
            salt_by="key",
        )
        if count_links:
            link_counts = edges.groupBy(F.col("source").alias("node")).agg(
                F.sum("links").alias("n_links")
            )
            rows = lookup_join(rows, link_counts, ["node"], salt_by="key")
            rows = rows.withColumn(
                "n_links", F.expr("coalesce(n_links, 0) + coalesce(copies, 1) - 1")
            )
        rows = workspace.store(
            rows.withColumn("group", F.coalesce("group", "node")).drop("node", "copies")
        )
        min_key = F.coalesce(
            F.min(F.when(F.isnotnull("key.doc_id"), F.col("key"))), F.min("key")
        )
        representatives = rows.groupBy("group").agg(min_key.alias("first"))
        return materialize(
            lookup_join(rows, representatives, ["group"], salt_by="key").drop("group")
        )


def group_near_duplicates(
    docs: DataFrame, words: int = 5, threshold: float = 0.8, count_links: bool = False
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_shingles`` and ``component_id`` (the smallest ``doc_id`` in its component).

    A document's shingles are its distinct n-grams of ``words`` words after ASCII lowercasing; a shorter text is a
    single shingle. Two documents are linked if the Jaccard similarity of their shingle sets is at least ``threshold``,
    with no false negatives. Null texts and texts without words are never linked. Duplicate rows are linked like any
    other copies and each get a result. ``component_id`` is null only if every ``doc_id`` in the component is null.
    Long texts are not truncated, and an empty input produces no rows.

    Identical sets are deduplicated before the join. Unrelated texts are all equidistant, so pivots cannot separate
    them; the metric join therefore starts from the blocks of :func:`find_candidate_blocks`. ``count_links`` adds
    ``n_links``, the number of other rows linked to each row, which takes time quadratic in a cluster's distinct sets.
    """
    components = _assign_components(docs, words, threshold, count_links)
    return components.selectExpr(
        "key.doc_id",
        "n_shingles",
        "first.doc_id AS component_id",
        *["n_links"] * count_links,
    )


def drop_near_duplicates(
    docs: DataFrame, words: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Keep the row with the smallest ``doc_id`` in each :func:`group_near_duplicates` component, with all columns."""
    return select_distinct_by_keys(
        docs,
        _assign_components(docs, words, threshold, False)
        .where("key = first")
        .select("key"),
    )

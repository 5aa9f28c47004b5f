"""SimHash fingerprinting (Charikar, 2002) and near-duplicate search (Manku, Jain and Das Sarma, 2007)."""

from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from threadtone.llm.documents import row_key, sanitized_text
from threadtone.operators.arrays import explode_computed
from threadtone.operators.joins import lookup_join
from threadtone.operators.partitioning import repartition_if_needed
from threadtone.storage.scratch import Workspace, materialize

FINGERPRINT_BITS = 64
_HALF_BITS = FINGERPRINT_BITS // 2
_TERM_SEPARATOR_PATTERN = r"[\s\p{Z}\p{P}]+"
_LENGTH_MASK = 15
_KEY_BLOCKS = 3


def simhash(df: DataFrame) -> DataFrame:
    """Compute the ``fingerprint`` of ``text``, grouped by all other columns, with each group's row count as ``copies``.

    Terms are lowercased words. Each term adds its weight, ``length * (1 + floor(log2(occurrences)))``, to the bits set
    in its hash and subtracts it from the others. Term length, capped at 15, is a proxy for inverse document frequency,
    so a fingerprint depends only on its text and stays valid as the corpus grows. Ties resolve to 0, so a text with
    no terms has fingerprint 0.
    """
    key_cols = df.drop("text").columns

    def hash_with_length(term: Column) -> Column:
        return (
            F.xxhash64(term)
            .bitwiseAND(~_LENGTH_MASK)
            .bitwiseOR(F.least(F.length(term), F.lit(_LENGTH_MASK)))
        )

    terms = F.sort_array(
        F.transform(F.split(F.lower("text"), _TERM_SEPARATOR_PATTERN), hash_with_length)
    )
    # Sorting makes equal terms adjacent, so term frequencies are run lengths and need no shuffle.
    boundaries_expr = "filter(sequence(0, size(terms)), i -> NOT get(terms, i) <=> get(terms, i - 1)) AS edges"
    starts_expr = "slice(edges, 1, size(edges) - 1)"
    ends_expr = "slice(edges, 2, size(edges) - 1)"
    runs_expr = f"zip_with({starts_expr}, {ends_expr}, (start, stop) -> (terms[start], stop - start, start = 0))"
    term_counts_df = df.select(*key_cols, terms.alias("terms")).selectExpr(
        "*", boundaries_expr
    )
    term_counts_df = term_counts_df.selectExpr(
        *key_cols, f"inline_outer({runs_expr}) AS (term, occurrences, is_first)"
    )
    weight_expr = (
        f"(term & {_LENGTH_MASK}) * (1 + floor(log2(occurrences + 0.5D))) AS weight"
    )
    weighted_terms_df = term_counts_df.selectExpr(
        *key_cols, "is_first", "xxhash64(term) AS hash", weight_expr
    )

    # Each 64-bit sum packs the 32-bit counters for two bits. A text's total weight never exceeds its length.
    bit_sums = (
        F.expr(
            f"sum((shiftrightunsigned(hash, {bit}) & {1 << _HALF_BITS | 1}L) * weight)"
        )
        for bit in range(_HALF_BITS)
    )
    aggs = [
        F.array(*bit_sums).alias("votes"),
        F.sum("weight").alias("weight"),
        F.count_if("is_first").alias("copies"),
    ]
    votes_expr = f"transform(votes, both -> both & {(1 << _HALF_BITS) - 1}L) || transform(votes, both -> both >> {_HALF_BITS})"
    bits_expr = f"transform({votes_expr}, (in_favour, bit) -> if(2 * in_favour > weight, 1L << bit, 0L))"
    fingerprint_expr = (
        f"aggregate({bits_expr}, 0L, (so_far, bit) -> so_far | bit) AS fingerprint"
    )
    return (
        weighted_terms_df.groupBy(*key_cols)
        .agg(*aggs)
        .selectExpr(*key_cols, fingerprint_expr, "copies")
    )


def fingerprint_documents(docs_df: DataFrame) -> DataFrame:
    """Return ``doc_id`` and ``fingerprint`` for each row, computed over the full text without truncation.

    Null texts are treated as empty, duplicate rows are preserved, and empty input returns no rows.
    """
    fingerprints_df = simhash(
        repartition_if_needed(docs_df.select(row_key(), sanitized_text()))
    )
    return fingerprints_df.select(
        "key.doc_id", "fingerprint", F.explode(F.sequence(F.lit(1), "copies"))
    ).drop("col")


def hamming_similarity(left: Column, right: Column) -> Column:
    """Return the fraction of matching bits in two fingerprints: 1 for identical texts, about 0.5 for unrelated ones."""
    return 1 - F.bit_count(left.bitwiseXOR(right)) / FINGERPRINT_BITS


def _table_masks(radius: int) -> list[int]:
    """Return the key bitmask of each hash table, one per combination of three out of ``radius + 3`` bit blocks.

    Fingerprints within the radius match in at least three blocks, so they share a key in at least one table. Grouping
    by masked bits yields the same candidates as sorting by permuted bits.
    """
    num_blocks = radius + _KEY_BLOCKS
    block_masks = [
        sum(
            1 << bit
            for bit in range(FINGERPRINT_BITS)
            if bit * num_blocks // FINGERPRINT_BITS == block
        )
        for block in range(num_blocks)
    ]
    return [
        int.from_bytes(sum(key_blocks).to_bytes(8), signed=True)
        for key_blocks in combinations(block_masks, _KEY_BLOCKS)
    ]


def _find_neighbour_lists(
    distinct_df: DataFrame, radius: int, slice_size: int, workspace: Workspace
) -> DataFrame:
    """Return rows of ``fingerprint`` and a partial neighbour list, ``close``. Each neighbour is in exactly one list."""
    masks = F.array(*(F.lit(mask).cast("long") for mask in _table_masks(radius)))
    fingerprint = F.col("fingerprint")
    bucket_cols = ["table", "prefix"]
    entries_df = distinct_df.select("*", F.posexplode(masks).alias("table", "prefix"))
    entries_df = entries_df.withColumn(
        "prefix", fingerprint.bitwiseAND(F.col("prefix"))
    )
    bucket_sizes_df = entries_df.groupBy(*bucket_cols).count().where(F.col("count") > 1)
    slice_counts_df = workspace.store(
        bucket_sizes_df.select(
            *bucket_cols, F.ceil(F.col("count") / slice_size).alias("slices")
        )
    )
    entries_df = workspace.replace(
        slice_counts_df,
        lookup_join(
            entries_df, slice_counts_df, bucket_cols, "inner", salt_by="fingerprint"
        ),
    )

    slices_df = entries_df.groupBy(
        *bucket_cols, F.pmod(F.xxhash64(fingerprint), "slices").alias("slice")
    )
    slices_df = slices_df.agg(
        F.collect_list(F.struct(*distinct_df.columns)).alias("others")
    )
    probes_df = entries_df.select(
        *bucket_cols,
        fingerprint,
        F.explode(F.sequence(F.lit(0), F.col("slices") - 1)).alias("slice"),
    )

    def is_new_neighbour(candidate: Column) -> Column:
        diff_bits = fingerprint.bitwiseXOR(candidate["fingerprint"])
        matches_earlier_table = F.exists(
            F.slice(masks, 1, F.col("table")),
            lambda mask: diff_bits.bitwiseAND(mask) == 0,
        )
        return F.bit_count(diff_bits).between(1, radius) & ~matches_earlier_table

    return lookup_join(probes_df, slices_df, [*bucket_cols, "slice"], "inner").select(
        fingerprint, F.filter("others", is_new_neighbour).alias("close")
    )


def find_near_pairs(
    fingerprints_df: DataFrame, radius: int = 3, slice_size: int = 256
) -> DataFrame:
    """Return all pairs of distinct ``fingerprint`` values within the Hamming radius, with the larger as ``other``.

    Null fingerprints never match, and empty input returns no pairs.
    """
    with Workspace(fingerprints_df.sparkSession) as workspace:
        neighbours_df = _find_neighbour_lists(
            workspace.store(fingerprints_df.select("fingerprint").distinct()),
            radius,
            slice_size,
            workspace,
        )
        pairs_df = explode_computed(neighbours_df, "close", "other").selectExpr(
            "fingerprint", "other.fingerprint AS other"
        )
        return materialize(pairs_df.where("fingerprint < other"))


def with_neighbours(
    fingerprints_df: DataFrame, radius: int = 3, slice_size: int = 256
) -> DataFrame:
    """Add ``n_near``, the number of other rows within the Hamming radius, and ``first_near_id``.

    ``first_near_id`` is the minimum ``doc_id`` over the row and its neighbours. ``fingerprints_df`` is read twice, so
    materialize it first. Fingerprints are deduplicated before the search, and oversized buckets are split into slices
    that are searched independently.
    """
    aggs = [F.sum("rows").alias("rows"), F.min("first_near_id").alias("first_near_id")]
    with Workspace(fingerprints_df.sparkSession) as workspace:
        row_stats_df = fingerprints_df.selectExpr(
            "fingerprint", "1L AS rows", "doc_id AS first_near_id"
        )
        distinct_df = workspace.store(row_stats_df.groupBy("fingerprint").agg(*aggs))
        partial_stats_df = _find_neighbour_lists(
            distinct_df, radius, slice_size, workspace
        ).selectExpr(
            "fingerprint",
            "aggregate(close.rows, 0L, (a, b) -> a + b)",
            "array_min(close.first_near_id)",
        )
        stats_df = distinct_df.union(partial_stats_df).groupBy("fingerprint").agg(*aggs)
        stats_df = materialize(
            stats_df.selectExpr("fingerprint", "rows - 1 AS n_near", "first_near_id")
        )
    base_df = fingerprints_df.drop("n_near", "first_near_id")
    return lookup_join(base_df, stats_df, ["fingerprint"], salt_by="doc_id").select(
        *base_df.columns, "n_near", "first_near_id"
    )

"""Collocation mining with the set-oriented SETM algorithm (Houtsma and Swami, 1995).

For each phrase length, the sorted occurrence relation is persisted, counted by group, and semi-joined with the frequent
groups. Merge-joining the remaining occurrences on text segment and adjacent position produces the next length. The
relation is stored in blocks that pre-aggregate their group counts, so even the most frequent word is shuffled only once
per block. Words and phrases are compared by exact ids, never by hashes.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from threadtone.llm import occurrences
from threadtone.llm.documents import Batches, map_slices, sanitized_text
from threadtone.llm.occurrences import Occurrences
from threadtone.operators.joins import lookup_join
from threadtone.operators.partitioning import repartition_if_needed
from threadtone.operators.ranking import top_n_per_group
from threadtone.storage.scratch import Workspace, materialize

UNDETERMINED_LANGUAGE = "und"
SCORE_SCALE = 1_000_000
BLOCK_BYTES = 4 << 20

_WORD_BLOCK_SCHEMA = (
    "occurrences BINARY, groups ARRAY<STRUCT<lang STRING, word STRING, count BIGINT>>"
)
_PHRASE_BLOCK_SCHEMA = "occurrences BINARY, groups ARRAY<STRUCT<prefix BIGINT, suffix BIGINT, count BIGINT>>"
# One row group per block limits tasks to one block in memory during reads and writes, regardless of file size.
_BLOCK_WRITE_OPTIONS = {"compression": "zstd", "parquet.block.row.count.limit": "1"}
# Pre-rank each language's phrases in this many hash buckets so that no single task has to sort them all.
_RANKING_SLICES = 1024


def _build_block_row(
    serialized_occurrences: bytes | None, groups: pa.StructArray
) -> pa.RecordBatch:
    columns = [
        pa.array([serialized_occurrences], pa.binary()),
        pa.ListArray.from_arrays([0, len(groups)], groups),
    ]
    return pa.record_batch(columns, ["occurrences", "groups"])


def _coalesce_batches(batches: Batches, target_bytes: int) -> Batches:
    pending = []
    for batch in batches:
        pending.append(batch)
        if sum(pending_batch.nbytes for pending_batch in pending) >= target_bytes:
            yield pa.concat_batches(pending)
            pending = []
    if pending:
        yield pa.concat_batches(pending)


def _build_word_blocks(batches: Batches, block_bytes: int) -> Batches:
    for block in _coalesce_batches(batches, block_bytes):
        word_occurrences, groups = occurrences.extract_word_occurrences(
            block["text"], block["lang"]
        )
        yield _build_block_row(word_occurrences.to_bytes(), groups)


def _extend_phrase_blocks(batches: Batches, is_last: bool) -> Batches:
    for batch in batches:
        for serialized, frequent in zip(batch["occurrences"], batch["frequent"]):
            codes, ids = (column.to_numpy() for column in frequent.values.flatten())
            extended, groups = occurrences.extend(
                Occurrences.from_bytes(serialized.as_buffer()), codes, ids
            )
            yield _build_block_row(None if is_last else extended.to_bytes(), groups)


def _explode_groups(blocks: DataFrame) -> DataFrame:
    return blocks.select(F.inline("groups"))


def _resolve_phrase_text(frequent: DataFrame, subphrases: DataFrame) -> DataFrame:
    """Add each frequent phrase's text and the left (``firsts``) and right (``rests``) counts at each split point."""
    for join_key in ("prefix", "suffix"):
        lookup = subphrases.select(
            F.col("id").alias(join_key), F.struct("*").alias(f"of_{join_key}")
        )
        frequent = lookup_join(frequent, lookup, [join_key], "inner", salt_by="id")
    return frequent.selectExpr(
        "id",
        "of_prefix.lang",
        "concat(of_prefix.phrase, ' ', substring_index(of_suffix.phrase, ' ', -1)) AS phrase",
        "count",
        "array_append(of_prefix.firsts, of_prefix.count) AS firsts",
        "array_prepend(of_suffix.rests, of_suffix.count) AS rests",
        "array(prefix, suffix) AS parts",
    )


@dataclass(frozen=True)
class _PhraseMiner:
    """Runs the SETM passes, storing intermediate tables in a workspace."""

    workspace: Workspace
    min_count: int

    def persist(self, blocks: DataFrame) -> DataFrame:
        """Write the relation to the workspace, which also makes each generated ``block`` id stable."""
        return self.workspace.store(
            blocks.withColumn("block", F.monotonically_increasing_id()),
            **_BLOCK_WRITE_OPTIONS,
        )

    def count(self, blocks: DataFrame) -> DataFrame:
        """Return the groups that reach ``min_count`` across all blocks, with their total ``count`` and a new ``id``."""
        groups = _explode_groups(blocks)
        group_counts = groups.groupBy(groups.drop("count").columns).agg(
            F.sum("count").alias("count")
        )
        frequent = group_counts.where(F.col("count") >= self.min_count)
        return self.workspace.store(
            frequent.withColumn("id", F.monotonically_increasing_id())
        )

    def semi_join(self, blocks: DataFrame, frequent: DataFrame) -> DataFrame:
        """Return each ``block`` that contains ``frequent`` groups, with their block-local codes and global ids."""
        join_keys = frequent.drop("count", "id").columns
        block_groups = blocks.select(
            "block", F.posexplode("groups").alias("code", "group")
        ).select("block", "code", "group.*")
        # Few groups are frequent, so use a shuffle hash join to avoid sorting all groups.
        per_block = block_groups.join(
            frequent.drop("count").hint("shuffle_hash"), join_keys
        ).groupBy("block")
        return self.workspace.store(
            per_block.agg(F.collect_list(F.struct("code", "id")).alias("frequent"))
        )

    def lengths(self, blocks: DataFrame, max_words: int) -> Iterator[DataFrame]:
        """Yield the frequent phrases of each length from 2 to ``max_words``, given the persisted word occurrences."""
        frequent = self.count(blocks)
        empty_split_counts = [
            f"CAST(array() AS ARRAY<BIGINT>) AS {name}" for name in ("firsts", "rests")
        ]
        phrases = frequent.selectExpr(
            "id", "lang", "word AS phrase", "count", *empty_split_counts
        )
        for phrase_length in range(2, max_words + 1):
            inputs = blocks, self.semi_join(blocks, frequent)
            extend_blocks = partial(
                _extend_phrase_blocks, is_last=phrase_length == max_words
            )
            pruned = DataFrame.join(*inputs, "block").select("occurrences", "frequent")
            blocks = self.persist(
                map_slices(pruned, extend_blocks, _PHRASE_BLOCK_SCHEMA, "occurrences")
            )
            self.workspace.release(*inputs)
            frequent = self.count(blocks)
            phrases = self.workspace.store(
                _resolve_phrase_text(frequent, phrases.drop("parts"))
            )
            yield phrases


def _drop_subsumed_phrases(
    phrases: DataFrame, longer_phrases: DataFrame, threshold_percent: int
) -> DataFrame:
    """Drop phrases contained in a longer phrase that occurs at least ``threshold_percent`` percent as often.

    Checking phrases that are one word longer is sufficient: if any longer phrase qualifies, one of those does too.
    """
    max_longer_counts = (
        longer_phrases.select(F.explode("parts").alias("id"), "count")
        .groupBy("id")
        .agg(F.max("count").alias("within"))
    )
    is_subsumed = 100 * F.col("within") >= threshold_percent * F.col("count")
    return (
        phrases.join(max_longer_counts, "id", "left")
        .where(F.isnull("within") | ~is_subsumed)
        .select(phrases.columns)
    )


def split_score(count: Column, first_count: Column, rest_count: Column) -> Column:
    """Return ``floor(SCORE_SCALE * count**2 / (first_count * rest_count))``, exact for counts of up to 15 digits."""
    count, first_count, rest_count = (
        column.cast("decimal(15, 0)") for column in (count, first_count, rest_count)
    )
    return F.call_function("div", count * count * SCORE_SCALE, first_count * rest_count)


def _score_phrases(phrases: DataFrame) -> DataFrame:
    def build_scored_split(first_count: Column, index: Column) -> Column:
        rest_count = F.get("rests", index)
        score = split_score(F.col("count"), first_count, rest_count)
        return F.struct(
            score.alias("score"),
            index.alias("number"),
            first_count.alias("first"),
            rest_count.alias("rest"),
        )

    return phrases.withColumn(
        "weakest", F.array_min(F.transform("firsts", build_scored_split))
    ).selectExpr(
        "lang",
        "phrase",
        "count",
        "weakest.first AS first_count",
        "weakest.rest AS rest_count",
        "weakest.score",
    )


def mine_phrases(
    docs: DataFrame,
    max_words: int = 3,
    min_count: int = 10,
    subsumed_percent: int = 50,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Return every ``phrase`` of 2 to ``max_words`` words with a ``count`` of at least ``min_count``, per ``lang``.

    Words are split on spaces and tabs, and ASCII letters are lowercased. Phrases never span a line break or any of
    ``.,;:!?``, and overlapping occurrences are all counted. ``score`` is the minimum :func:`split_score` over all
    two-way splits, with ties going to the earliest. The two sides of that split occur ``first_count`` and
    ``rest_count`` times among the language's ``n_words`` words. A phrase is dropped if a longer frequent phrase
    contains it and occurs at least ``subsumed_percent`` percent as often.

    A null or missing ``lang`` defaults to 'und'. Null and empty texts contribute no words, long texts are not
    truncated, and duplicate rows are counted separately. Other columns are ignored, and empty input returns no rows.
    ``block_bytes`` controls how much text a task holds in memory at once and does not affect the result.
    """
    if max_words < 2 or min_count < 1:
        raise ValueError("a phrase has at least two words and occurs at least once")
    lang = F.col("lang").cast("string") if "lang" in docs.columns else F.lit(None)
    texts = repartition_if_needed(
        docs.select(
            F.make_valid_utf8(F.coalesce(lang, F.lit(UNDETERMINED_LANGUAGE))).alias(
                "lang"
            ),
            sanitized_text(),
        )
    )
    with Workspace(docs.sparkSession) as workspace:
        miner = _PhraseMiner(workspace, min_count)
        build_blocks = partial(_build_word_blocks, block_bytes=block_bytes)
        blocks = miner.persist(
            map_slices(texts, build_blocks, _WORD_BLOCK_SCHEMA, size=block_bytes)
        )
        word_totals = workspace.store(
            _explode_groups(blocks).groupBy("lang").agg(F.sum("count").alias("n_words"))
        )
        phrases_by_length = list(miner.lengths(blocks, max_words))
        shorter_phrases = (
            _drop_subsumed_phrases(*pair, subsumed_percent)
            for pair in zip(phrases_by_length, phrases_by_length[1:])
        )
        scored = _score_phrases(
            reduce(DataFrame.unionByName, shorter_phrases, phrases_by_length[-1])
        )
        return materialize(
            lookup_join(scored, word_totals, ["lang"], "inner", salt_by="phrase")
        )


def top_phrases(phrases: DataFrame, limit: int) -> DataFrame:
    """Return the top ``limit`` phrases per language with a 1-based ``rank``.

    Phrases are ordered by score descending, then count descending, then byte order.
    """
    order = [F.desc("score"), F.desc("count"), "phrase"]
    bucketed = phrases.withColumn(
        "slice", F.pmod(F.xxhash64("phrase"), F.lit(_RANKING_SLICES))
    )
    candidates = top_n_per_group(
        bucketed, ["slice", "lang"], order, limit, "rank"
    ).select(phrases.columns)
    return top_n_per_group(candidates, ["lang"], order, limit, "rank")

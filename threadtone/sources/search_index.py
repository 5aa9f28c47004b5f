"""Rank stored posts with BM25 over a persisted inverted index, emulating the platforms' own relevance search."""

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from threadtone.functions.identifiers import REDDIT
from threadtone.functions.text import words
from threadtone.operators.arrays import explode_computed
from threadtone.operators.concurrency import run_concurrently
from threadtone.operators.joins import lookup_join
from threadtone.operators.ranking import top_n_per_group
from threadtone.operators.records import POST_KEY
from threadtone.operators.semi_joins import prune_by_keys
from threadtone.sources.reddit import POSTS_PER_SEARCH
from threadtone.sources.search import WORD_KEY, platform_terms
from threadtone.sources.youtube import VIDEOS_PER_PAGE
from threadtone.storage import files
from threadtone.storage.scratch import Workspace, materialize

# BM25 parameters: term frequency saturation (k1) and document length normalization (b).
SATURATION, LENGTH_WEIGHT = 1.2, 0.75
# Number of top weights stored per word. Searches with a larger limit are still exact, but cannot prune candidates.
LISTED_WEIGHTS = 50
# Relevance scores that are equal when rounded to this many decimal places are ties.
_DECIMALS = 9

_COLUMNS = {
    "posts": "post_id STRING, platform_id INT, title STRING",
    "postings": "word STRING, platform_id INT, post_id STRING, weight DOUBLE",
    "words": "word STRING, platform_id INT, best_weights ARRAY<DOUBLE>",
}
_QUERY_KEY = ["wanted", "platform_id"]
_VERSION_PREFIX = "edition-"


def _build_postings(posts: DataFrame, workspace: Workspace) -> DataFrame:
    """Return one posting per word and post, weighted by the word's contribution to the post's BM25 score."""
    length = F.size("words").alias("length")
    corpus_stats = posts.groupBy("platform_id").agg(
        F.count("*").alias("posts"), F.avg(length).alias("mean_length")
    )
    term_freqs = (
        explode_computed(posts, "words", "word")
        .groupBy("word", *POST_KEY, length)
        .count()
    )
    term_freqs = workspace.store(term_freqs)
    doc_freqs = term_freqs.groupBy(*WORD_KEY).agg(F.count("*").alias("holders"))
    idf = F.log(
        1 + (F.col("posts") - F.col("holders") + 0.5) / (F.col("holders") + 0.5)
    ).alias("rarity")
    word_stats = lookup_join(
        doc_freqs, workspace.store(corpus_stats), ["platform_id"]
    ).select(*WORD_KEY, idf, "mean_length")
    length_norm = SATURATION * (
        1 - LENGTH_WEIGHT + LENGTH_WEIGHT * F.col("length") / F.col("mean_length")
    )
    weight = (
        F.col("rarity")
        * (SATURATION + 1)
        * F.col("count")
        / (F.col("count") + length_norm)
    )
    joined = lookup_join(term_freqs, word_stats, WORD_KEY, "inner", salt_by="post_id")
    return joined.select(*WORD_KEY, "post_id", weight.alias("weight"))


@dataclass(frozen=True)
class SearchIndex:
    """An inverted index stored as three tables: ``posts``, weighted ``postings`` sorted by word, and ``words``.

    Each build adds a new version to the folder. An instance is pinned to the latest version as of its first search.
    """

    spark: SparkSession
    folder: str

    @classmethod
    def build(cls, posts: DataFrame, folder: str) -> "SearchIndex":
        """Index the titles and bodies of deduplicated posts, and publish the result atomically as a new version."""
        spark = posts.sparkSession
        versions = (
            int(path.rpartition(_VERSION_PREFIX)[2])
            for path in cls(spark, folder)._editions
        )
        version_dir = f"{folder}/{_VERSION_PREFIX}{max(versions, default=0) + 1:06d}"
        with Workspace(spark) as workspace, files.hidden_beside(
            spark, version_dir
        ) as staging_dir:
            all_words = F.concat(words("title"), words("body")).alias("words")
            posts = workspace.store(posts.select(*POST_KEY, "title", all_words))
            postings = workspace.store(_build_postings(posts, workspace))
            top_weights = top_n_per_group(
                postings, WORD_KEY, [F.desc("weight")], LISTED_WEIGHTS, "rank"
            ).groupBy(*WORD_KEY)
            top_weights = top_weights.agg(
                F.sort_array(F.collect_list("weight"), asc=False).alias("best_weights")
            )
            run_concurrently(
                spark,
                lambda: posts.drop("words")
                .orderBy(*POST_KEY)
                .write.parquet(f"{staging_dir}/posts"),
                lambda: postings.orderBy(*WORD_KEY, "post_id").write.parquet(
                    f"{staging_dir}/postings"
                ),
                lambda: top_weights.sortWithinPartitions("word").write.parquet(
                    f"{staging_dir}/words"
                ),
            )
            files.rename(spark, staging_dir, version_dir)
        return cls(spark, folder)

    def search(self, terms: DataFrame, limit: int) -> DataFrame:
        """Return the top ``limit`` posts per distinct ``term`` and ``platform_id``, matching any word of the term.

        Ties are broken by ascending ``post_id``. Terms with the same set of words are scored only once.

        A brand name may appear in most terms and most posts, so hits are pruned with MaxScore (Turtle and Flood,
        1995). At least ``limit`` posts score as high as the ``limit``-th weight of any single word, which gives a
        threshold. A post is a candidate only if its weight for some word, plus the maximum weights of all
        lower-weighted words, reaches that threshold.
        """
        tokenized_terms = terms.select("platform_id", "term").distinct()
        tokenized_terms = materialize(
            tokenized_terms.withColumn(
                "wanted", F.array_sort(F.array_distinct(words("term")))
            )
        )
        query_words = (
            tokenized_terms.select(_QUERY_KEY)
            .distinct()
            .withColumn("word", F.explode("wanted"))
        )
        postings = prune_by_keys(self._read("postings"), query_words, "word")

        candidates = self.candidates(query_words, postings, limit).withColumn(
            "word", F.explode("wanted")
        )
        grouped = candidates.join(postings, [*POST_KEY, "word"]).groupBy(
            "post_id", *_QUERY_KEY
        )
        relevance = F.aggregate(
            F.sort_array(F.collect_list("weight")), F.lit(0.0), lambda acc, x: acc + x
        )
        order = [F.round("relevance", _DECIMALS).desc(), "post_id"]
        top_posts = materialize(
            top_n_per_group(
                grouped.agg(relevance.alias("relevance")),
                _QUERY_KEY,
                order,
                limit,
                "result_rank",
            )
        )
        with_titles = lookup_join(
            top_posts,
            prune_by_keys(self._read("posts"), top_posts, "post_id"),
            POST_KEY,
            salt_by="wanted",
        )
        results = with_titles.join(tokenized_terms, _QUERY_KEY)
        return results.select(
            "platform_id", "term", "result_rank", "post_id", "title", "relevance"
        )

    def candidates(
        self, query_words: DataFrame, postings: DataFrame, limit: int
    ) -> DataFrame:
        """Return the posts that may rank in the top ``limit`` for each ``wanted`` word set, given a row per ``word``."""
        indexed_words = lookup_join(
            query_words, self._read("words"), WORD_KEY, "inner", salt_by="wanted"
        )
        query_window = Window.partitionBy(_QUERY_KEY)
        max_weight = F.col("best_weights")[0]
        preceding_sum = F.sum(max_weight).over(
            query_window.orderBy(max_weight, "word").rowsBetween(
                Window.unboundedPreceding, -1
            )
        )
        threshold = (
            F.max(F.get("best_weights", limit - 1)).over(query_window)
            - 2 * 10.0**-_DECIMALS
        )
        min_weights = indexed_words.select(
            "wanted",
            *WORD_KEY,
            (_zero_if_null(threshold) - _zero_if_null(preceding_sum)).alias("floor"),
            "best_weights",
        )
        essential_words = materialize(
            min_weights.where(max_weight >= F.col("floor")).drop("best_weights")
        )
        matches = lookup_join(
            postings, essential_words, WORD_KEY, "inner", salt_by="post_id"
        )
        return (
            matches.where(F.col("weight") >= F.col("floor"))
            .select("post_id", *_QUERY_KEY)
            .distinct()
        )

    def superseded_folders(self) -> list[str]:
        """Return the paths of older versions, which a retention job can delete once their readers have finished."""
        return self._editions[:-1]

    @cached_property
    def _editions(self) -> list[str]:
        names = files.list_names(self.spark, self.folder)
        return [
            f"{self.folder}/{name}"
            for name in names
            if name.startswith(_VERSION_PREFIX)
        ]

    def _read(self, name: str) -> DataFrame:
        if not self._editions:
            raise FileNotFoundError(f"{self.folder} holds no search index")
        return self.spark.read.schema(_COLUMNS[name]).parquet(
            f"{self._editions[-1]}/{name}"
        )


def _zero_if_null(column: Column) -> Column:
    return F.coalesce(column, F.lit(0.0))


def rank_posts_for_terms(index: SearchIndex, search_terms: DataFrame) -> DataFrame:
    """Return the top posts for each configured keyword and query, limited to its platform's search page size."""
    ranked = index.search(
        platform_terms(search_terms), max(POSTS_PER_SEARCH, VIDEOS_PER_PAGE)
    )
    page_size = F.when(F.col("platform_id") == REDDIT, POSTS_PER_SEARCH).otherwise(
        VIDEOS_PER_PAGE
    )
    return ranked.where(F.col("result_rank") <= page_size)

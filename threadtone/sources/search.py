"""Match search terms against stored posts, emulating the platforms' own keyword search."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from threadtone.functions.identifiers import REDDIT, YOUTUBE
from threadtone.functions.text import words
from threadtone.operators.joins import lookup_join
from threadtone.operators.ranking import first_per_group
from threadtone.operators.records import POST_KEY
from threadtone.storage.scratch import materialize

WORD_KEY = ("word", "platform_id")


def platform_terms(search_terms: DataFrame) -> DataFrame:
    """Filter search terms to keywords and queries, and add the ``platform_id`` that each one targets."""
    kind = F.col("kind")
    platform_id = F.when(kind == "keyword", REDDIT).when(kind == "query", YOUTUBE)
    return search_terms.withColumn("platform_id", platform_id).where(
        F.isnotnull("platform_id")
    )


def match_terms(search_terms: DataFrame, posts: DataFrame) -> DataFrame:
    """Return one row per term and same-platform post whose title and body together contain every word of the term.

    To avoid a cross join, each term is joined on its word with the lowest document frequency. This keeps a
    brand name that appears in most terms and most posts from exploding the number of candidate pairs.
    """
    terms = (
        platform_terms(search_terms)
        .select("term", "platform_id")
        .distinct()
        .withColumn("wanted", words("term"))
    )
    term_words = terms.withColumn("word", F.explode("wanted"))

    post_words = posts.select(
        *POST_KEY, "body", words("title").alias("title_words")
    ).select(
        *POST_KEY,
        "title_words",
        F.explode(F.array_union("title_words", words("body"))).alias("word")
    )
    flagged_words = post_words.select(
        *POST_KEY,
        "word",
        F.array_contains("title_words", F.col("word")).alias("in_title")
    )
    words_by_post = materialize(
        lookup_join(
            flagged_words,
            term_words.select(*WORD_KEY).distinct(),
            WORD_KEY,
            "left_semi",
            salt_by="post_id",
        )
        .groupBy(*POST_KEY)
        .agg(
            F.collect_list("word").alias("held"),
            F.collect_list(F.when(F.col("in_title"), F.col("word"))).alias(
                "held_in_title"
            ),
        )
    )
    postings = words_by_post.select(*POST_KEY, F.explode("held").alias("word"))

    with_frequency = lookup_join(
        term_words, postings.groupBy(*WORD_KEY).count(), WORD_KEY
    )
    rarest_words = materialize(
        first_per_group(
            with_frequency, ["term", "platform_id"], F.asc_nulls_first("count"), "word"
        )
    )
    candidate_pairs = lookup_join(
        postings, rarest_words, WORD_KEY, "inner", salt_by="post_id"
    )
    candidates = lookup_join(candidate_pairs, words_by_post, POST_KEY, "inner")
    return candidates.where(F.size(F.array_except("wanted", "held")) == 0).select(
        "platform_id",
        "term",
        "post_id",
        (F.size(F.array_except("wanted", "held_in_title")) == 0).alias("in_title"),
    )

"""Reports on comment text: distinctive words, trending words, TF-IDF keywords and linked hosts."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from threadtone.functions.labels import SENTIMENTS, has_sentiment, sentiment_counts
from threadtone.functions.text import clean_words
from threadtone.functions.times import week_start
from threadtone.operators.arrays import explode_computed
from threadtone.operators.joins import lookup_join
from threadtone.operators.partitioning import small_tasks, materialize_if_large
from threadtone.operators.ranking import top_n_per_group
from threadtone.operators.records import POST_KEY
from threadtone.storage.scratch import materialize


def _explode_distinct_words() -> Column:
    return F.explode(F.array_distinct(clean_words("body"))).alias("word")


def distinctive(
    comments: DataFrame, limit: int = 25, min_comments: int = 5
) -> DataFrame:
    """Return the top words per language and sentiment, ranked by comment count relative to the other sentiments."""
    counts = (
        comments.where(has_sentiment())
        .select("language", "sentiment_label", _explode_distinct_words())
        .groupBy("word", "language")
        .agg(*sentiment_counts())
        .unpivot(
            ["word", "language", "comments"],
            list(SENTIMENTS),
            "sentiment_label",
            "with_label",
        )
        .where(F.col("with_label") >= min_comments)
        .withColumn("with_other", F.col("comments") - F.col("with_label"))
        .withColumn("ratio", (F.col("with_label") + 1) / (F.col("with_other") + 1))
    )
    group_keys = ["language", "sentiment_label"]
    ranked = top_n_per_group(
        counts,
        group_keys,
        [F.desc("ratio"), F.desc("with_label"), "word"],
        limit,
        "word_rank",
    )
    return ranked.select(
        *group_keys, "word_rank", "word", "with_label", "with_other", "ratio"
    )


def trending(comments: DataFrame, limit: int = 20, min_comments: int = 5) -> DataFrame:
    """Return the top words per week, ranked by week-over-week growth in the number of comments containing them."""
    previous_week_window = (
        Window.partitionBy("word")
        .orderBy(F.unix_date("week_start"))
        .rangeBetween(-7, -7)
    )
    word_growth = (
        comments.select(week_start("created_at").alias("week_start"), "body")
        .select("week_start", _explode_distinct_words())
        .groupBy("word", "week_start")
        .agg(F.count("*").alias("comments"))
        .withColumn(
            "previous_comments",
            F.coalesce(F.sum("comments").over(previous_week_window), F.lit(0)),
        )
        .withColumn(
            "growth", (F.col("comments") + 1) / (F.col("previous_comments") + 1)
        )
        .where((F.col("comments") >= min_comments) & (F.col("growth") > 1))
    )
    ranked = top_n_per_group(
        word_growth,
        ["week_start"],
        [F.desc("growth"), F.desc("comments"), "word"],
        limit,
        "word_rank",
    )
    return ranked.select(
        "week_start", "word_rank", "word", "comments", "previous_comments", "growth"
    )


def tfidf_keywords(comments: DataFrame, limit: int = 5) -> DataFrame:
    """Return the top TF-IDF words per post. Words are counted without concatenating a post's comments into a document."""
    with small_tasks(comments):
        term_frequencies = materialize(
            comments.select(*POST_KEY, F.explode(clean_words("body")).alias("word"))
            .groupBy("word", *POST_KEY)
            .agg(F.count("*").alias("occurrences"))
        )
        num_documents = term_frequencies.agg(F.count_distinct(*POST_KEY)).scalar()
        document_frequencies = term_frequencies.groupBy("word").agg(
            F.count("*").alias("discussions")
        )
        tfidf = F.col("occurrences") * F.ln(num_documents / F.col("discussions"))
        weighted = lookup_join(
            term_frequencies,
            materialize_if_large(document_frequencies),
            ["word"],
            salt_by="post_id",
        ).withColumn("weight", tfidf)
        # Round so that weights differing only by floating-point error are treated as ties.
        ranked = top_n_per_group(
            weighted,
            POST_KEY,
            [F.round("weight", 9).desc(), "word"],
            limit,
            "word_rank",
        )
        columns = [
            "platform_id",
            "post_id",
            "word_rank",
            "word",
            "occurrences",
            "discussions",
            "weight",
        ]
        return materialize(ranked.select(columns))


def linked_sites(comments: DataFrame) -> DataFrame:
    """Aggregate link, comment, author and sentiment counts per platform and linked host.

    ``comments`` must have a ``hosts`` column, extracted from the raw text with :func:`threadtone.functions.text.link_hosts`.
    """
    per_comment = (
        explode_computed(comments, "hosts", "host")
        .groupBy("comment_id", "platform_id", "host", "author", "sentiment_label")
        .agg(F.count("*").alias("links"))
    )
    per_host = per_comment.groupBy("platform_id", "host").agg(
        F.sum("links").alias("links"),
        F.count_distinct("author").alias("authors"),
        *sentiment_counts()
    )
    return per_host.select(
        "platform_id", "host", "links", "comments", "authors", "negative", "positive"
    )

"""Report queries over the tables in a data directory. Sentiment labels come from the external model unless noted."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from threadtone.functions.text import clean_words, link_hosts, words
from threadtone.labelling.context import with_model_input
from threadtone.labelling.sentiment import LexiconScorer
from threadtone.labelling.subjects import ASPECT, PRODUCT, Subjects
from threadtone.operators.partitioning import repartition_if_needed
from threadtone.operators.records import (
    latest_comments_per_run,
    current_comments,
    with_labels,
)
from threadtone.reports import (
    authors,
    posts,
    replies,
    sentiment,
    sketches,
    subjects,
    vocabulary,
)
from threadtone.sources.current import read_comments, read_labelled_comments, read_posts
from threadtone.sources.tables import read_table, read_tables
from threadtone.warehouse.store import create_scratch_warehouse


def _load_subjects(
    spark: SparkSession, data_dir: str, kind: str | None = None
) -> Subjects:
    return Subjects(read_table(spark, data_dir, "subject_words"), kind)


def _read_tagged_comments(
    spark: SparkSession, data_dir: str, **tags: Subjects
) -> DataFrame:
    records = repartition_if_needed(
        read_table(spark, data_dir, "comment_records")
    ).withColumn("words", clean_words("body"))
    for column, catalogue in tags.items():
        records = catalogue.tag(records, F.col("words"), column)
    return current_comments(records)


def _read_tagged_labelled_comments(
    spark: SparkSession, data_dir: str, **tags: Subjects
) -> DataFrame:
    return with_labels(
        _read_tagged_comments(spark, data_dir, **tags),
        read_table(spark, data_dir, "comment_labels"),
    )


def daily_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score raw comment text with the lexicon and count comments per platform, day and sentiment."""
    records, lexicon = read_tables(
        spark, data_dir, "comment_records", "sentiment_lexicon"
    )
    model_inputs = with_model_input(
        current_comments(records), records, parents_repeat=True
    )
    return sentiment.daily_shares(LexiconScorer(lexicon)(model_inputs))


def sentiment_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count sentiments by platform, language and weekday, including all subtotals."""
    return sentiment.cube(read_labelled_comments(spark, data_dir))


def sentiment_by_depth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate sentiment and engagement by thread depth."""
    return sentiment.by_depth(read_labelled_comments(spark, data_dir))


def sentiment_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily and rolling seven-day net sentiment per platform."""
    return sentiment.trend(read_labelled_comments(spark, data_dir))


def negative_spike_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag days whose share of negative comments is far above the baseline of the previous two weeks."""
    return sentiment.negative_spikes(read_labelled_comments(spark, data_dir))


def engagement_weighted_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute weekly net sentiment, both unweighted and weighted by votes and likes."""
    return sentiment.weighted_by_engagement(read_labelled_comments(spark, data_dir))


def account_weighted_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare daily sentiment averaged per account with the per-comment average, which bots and flooding can skew."""
    return sentiment.one_voice_per_account(read_labelled_comments(spark, data_dir))


def sentiment_restatements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how much later runs revised the metrics first reported for each day."""
    records, labels = read_tables(spark, data_dir, "comment_records", "comment_labels")
    comments_per_run = with_labels(latest_comments_per_run(records), labels)
    return sentiment.restatements(
        comments_per_run, read_labelled_comments(spark, data_dir)
    )


def post_sentiment_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize comment count, authors, depth and sentiment per post."""
    return posts.summarize_posts(
        read_posts(spark, data_dir), read_labelled_comments(spark, data_dir)
    )


def top_comments_per_post(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three highest-scoring comments per post and sentiment, for use as example quotes."""
    return posts.top_comments(read_labelled_comments(spark, data_dir))


def search_topic_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate comment sentiment for the posts matching each topic's search terms."""
    terms = read_table(spark, data_dir, "search_terms")
    return posts.sentiment_by_search_topic(
        terms, read_posts(spark, data_dir), read_labelled_comments(spark, data_dir)
    )


def post_age_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the distribution of comments by post age, which shows how long posts are worth revisiting."""
    return posts.comments_by_post_age(
        read_posts(spark, data_dir), read_comments(spark, data_dir)
    )


def aspect_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate sentiment per product and aspect, such as battery, camera or price."""
    products = _load_subjects(spark, data_dir, PRODUCT)
    comments = _read_tagged_labelled_comments(
        spark,
        data_dir,
        products=products,
        aspects=_load_subjects(spark, data_dir, ASPECT),
    )
    return subjects.aspect_opinions(
        comments, products.tag(read_posts(spark, data_dir), words("title"), "products")
    )


def product_share_of_voice(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each product's weekly share of voice and net sentiment."""
    return subjects.share_of_voice(
        _read_tagged_labelled_comments(
            spark, data_dir, products=_load_subjects(spark, data_dir, PRODUCT)
        )
    )


def platform_sentiment_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test whether Reddit and YouTube differ in their share of negative comments for each aspect."""
    return subjects.platform_gap(
        _read_tagged_labelled_comments(
            spark, data_dir, aspects=_load_subjects(spark, data_dir, ASPECT)
        )
    )


def product_opinion_shifts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count accounts by the sentiment of their first and last comment on each product."""
    return subjects.opinion_shifts(
        _read_tagged_labelled_comments(
            spark, data_dir, products=_load_subjects(spark, data_dir, PRODUCT)
        )
    )


def subject_cooccurrence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute co-occurrence counts and lift for products and aspects mentioned together."""
    return subjects.cooccurrence(
        _read_tagged_comments(spark, data_dir, subjects=_load_subjects(spark, data_dir))
    )


def distinctive_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the words that best distinguish negative, neutral and positive comments in each language."""
    return vocabulary.distinctive(read_labelled_comments(spark, data_dir))


def trending_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the words with the highest week-over-week growth, to surface emerging issues."""
    return vocabulary.trending(read_comments(spark, data_dir))


def post_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five TF-IDF keywords from each post's comments."""
    return vocabulary.tfidf_keywords(read_comments(spark, data_dir))


def linked_hosts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate link counts and comment sentiment per linked host."""
    records, labels = read_tables(spark, data_dir, "comment_records", "comment_labels")
    comments = current_comments(records.withColumn("hosts", link_hosts("body")))
    return vocabulary.linked_sites(with_labels(comments, labels))


def author_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate activity and sentiment metrics per account."""
    return authors.profiles(read_labelled_comments(spark, data_dir))


def author_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute retention for weekly cohorts of new commenters."""
    return authors.cohort_retention(read_comments(spark, data_dir))


def flooding_authors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect accounts that comment in rapid bursts and could distort the sentiment counts."""
    return authors.detect_flooding(read_comments(spark, data_dir))


def reply_sentiment_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the distribution of reply sentiment for each parent comment sentiment."""
    return replies.sentiment_transitions(read_labelled_comments(spark, data_dir))


def reply_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the number of answered comments and the time to first reply for each sentiment."""
    return replies.first_reply_latency(read_labelled_comments(spark, data_dir))


def approx_active_authors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write daily author sketches and use them to estimate 1-, 7- and 28-day active authors."""
    warehouse = create_scratch_warehouse(spark)
    daily_sketches = sketches.daily_author_sketches(
        read_table(spark, data_dir, "comment_records")
    )
    warehouse.append(sketches.AUTHOR_SKETCHES, daily_sketches, "all")
    return sketches.active_authors(warehouse.read(sketches.AUTHOR_SKETCHES))


def approx_score_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate comment score quantiles per platform and sentiment."""
    return sketches.score_quantiles(read_labelled_comments(spark, data_dir))


def approx_frequent_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the most frequent bigrams per platform without counting every bigram exactly."""
    return sketches.frequent_phrases(read_comments(spark, data_dir))


def approx_audience_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate, for each pair of products, the number of accounts that mention both."""
    return sketches.audience_overlap(
        _read_tagged_comments(
            spark, data_dir, products=_load_subjects(spark, data_dir, PRODUCT)
        )
    )

"""Queries that apply each corpus operator to a full table in a data directory, reporting large outputs as digests."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from threadtone.llm import (
    bpe,
    licences,
    near_duplicates,
    packing,
    phrases,
    quality,
    repeats,
    secrets,
    sharding,
)
from threadtone.llm.documents import read_documents, read_trusted_ids, sanitized_text
from threadtone.llm.token_counts import count_tokens
from threadtone.llm.token_store import TokenStore
from threadtone.llm.vocabularies import (
    BYTE_LEVEL_JSON,
    BYTE_LEVEL_RANKS,
    PIECE_MODEL,
    WORD_END_JSON,
    load_vocabulary,
)
from threadtone.llm.whitening import Whitening, identity_error
from threadtone.sources.tables import table_path
from threadtone.storage.scratch import Workspace, materialize, new_output_folder

CONTEXT_LIMIT = 4096
PASSAGE_BYTES, PASSAGE_WORDS = 400, 51


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode every text with byte-level BPE and decode it again."""
    vocabulary = load_vocabulary(BYTE_LEVEL_RANKS)
    encoded = bpe.encode(read_documents(spark, data_dir), vocabulary)
    summary_columns = {
        "n_tokens": F.expr("length(packed_ids) DIV 4"),
        "ids_sha256": F.sha2("packed_ids", 256),
    }
    decoded = bpe.decode(encoded.withColumns(summary_columns), vocabulary)
    return decoded.withColumn("decoded_sha256", F.sha2("decoded", 256)).drop("decoded")


def assess_with_labelled_profile(docs: DataFrame, data_dir: str) -> DataFrame:
    """Apply the quality rules using a profile fitted on the documents labelled as clean in ``data_dir``."""
    metrics = quality.compute_quality_metrics(
        docs, *map(load_vocabulary, (BYTE_LEVEL_RANKS, PIECE_MODEL))
    )
    trusted_metrics = metrics.join(
        read_trusted_ids(docs.sparkSession, data_dir),
        F.expr("key.doc_id = doc_id"),
        "left_semi",
    )
    return quality.apply_quality_rules(
        metrics, quality.fit_language_profile(trusted_metrics)
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assess the quality of every text by length, repetition and tokenizer fertility."""
    results = assess_with_labelled_profile(read_documents(spark, data_dir), data_dir)
    leading_columns = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
    ]
    return results.select(
        "key.doc_id", *leading_columns, *results.drop("key", *leading_columns).columns
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove passages that occur more than once, using two length thresholds.

    The columns up to ``kept_sha256`` use passages of at least 400 bytes. Fifty short words can fall below that size,
    so ``n_passages``, ``n_passage_bytes`` and ``clean_text`` also include every passage of more than 50 words.
    """

    def sum_span_bytes(spans: Column) -> Column:
        return F.aggregate(
            spans,
            F.lit(0).cast("long"),
            lambda acc, span: acc + span["end"] - span["start"],
        )

    docs = read_documents(spark, data_dir).select("doc_id", sanitized_text())
    thresholds = {
        "by_bytes": repeats.PassageThreshold(PASSAGE_BYTES),
        "by_words": repeats.PassageThreshold(PASSAGE_BYTES, PASSAGE_WORDS),
    }
    spans, passages = map(F.col, thresholds)
    return repeats.with_repeats(docs, thresholds).select(
        "doc_id",
        F.octet_length("text").cast("long").alias("n_bytes"),
        sum_span_bytes(spans).alias("n_removed"),
        F.size(spans).cast("long").alias("n_spans"),
        F.sha2(repeats.remove_spans(spans)[0], 256).alias("kept_sha256"),
        F.size(passages).cast("long").alias("n_passages"),
        sum_span_bytes(passages).alias("n_passage_bytes"),
        repeats.remove_spans(passages)[1].alias("clean_text"),
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents that share at least 90% of their three-word shingles."""
    return near_duplicates.group_near_duplicates(
        read_documents(spark, data_dir), words=3, threshold=0.9
    )


def balanced_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents to 16 shards of roughly equal byte size, co-locating identical texts."""
    return sharding.assign_shards(read_documents(spark, data_dir), 16).selectExpr(
        "doc_id",
        "size",
        "text_crc32",
        "'bytes' AS law",
        "shard",
        "slot",
        "int(NULL) AS grown_shard",
    )


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into training sequences of up to 1,024 tokens."""
    return packing.pack(
        read_documents(spark, data_dir), load_vocabulary(BYTE_LEVEL_JSON)
    ).drop("packed_ids")


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the credentials detected in each text."""

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        return F.array_join(
            F.transform(
                spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
            ),
            ",",
        )

    return secrets.find_secrets(read_documents(spark, data_dir)).select(
        "doc_id",
        *(
            F.size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in secrets.SECRET_PATTERNS
        ),
        F.sha2(format_spans(filter_by_kind(*secrets.SECRET_PATTERNS)), 256).alias(
            "base_sha256"
        ),
        format_spans(F.col("secrets")).alias("spans"),
    )


def licence_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify each document's full-text licence match and the licences declared in its notices."""
    return licences.scan_licences(read_documents(spark, data_dir))


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count SentencePiece tokens per text and flag texts that exceed the 4,096-token context limit."""
    counts = count_tokens(read_documents(spark, data_dir), load_vocabulary(PIECE_MODEL))
    return counts.withColumn("over_limit", F.col("n_tokens") > CONTEXT_LIMIT)


def stored_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all token ids as one wavelet matrix per shard, and read each document back from the files."""
    docs = read_documents(spark, data_dir)
    output_dir = new_output_folder(spark, "tokens")
    stored_docs = TokenStore.write(
        docs, load_vocabulary(WORD_END_JSON), output_dir, end_id=2
    ).documents()
    return stored_docs.select(
        "doc_id", "start", "n_tokens", F.crc32("packed_ids").alias("ids_crc32")
    )


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quantise the embeddings to integers and whiten them along the top eight principal components.

    ``deviation`` is a vector's squared distance from the mean, multiplied by the squared vector count so that it is an
    exact integer. It is null on 64-bit overflow. An embedding value that overflows 64 bits is treated as infinite.
    """
    quantise_expr = "transform(embedding, c -> if(abs(c) < 9e15, floor(1024 * double(c)) + 100000, NULL)) AS x"
    embeddings = spark.read.parquet(table_path(data_dir, "embeddings"))
    with Workspace(spark) as workspace:
        vectors = workspace.store(embeddings.selectExpr("vec_id", quantise_expr))
        model = Whitening.fit(vectors, "x", components=8)
        whitened = materialize(model.transform(vectors, "x"))
    dimension_sums = (
        whitened.select(F.posexplode("x"))
        .groupBy("pos")
        .agg(F.try_sum("col").alias("total"))
        .orderBy("pos")
    )
    totals = F.lit([row.total for row in dimension_sums.collect()]).cast(
        "array<bigint>"
    )
    n = F.lit(model.rows).cast("long")
    scaled_diffs = F.zip_with(
        "x",
        totals,
        lambda value, total: F.try_subtract(F.try_multiply(n, value), total),
    )
    squared_diffs = F.transform(scaled_diffs, lambda diff: F.try_multiply(diff, diff))
    deviation = F.aggregate(
        squared_diffs, F.lit(0).cast("long"), lambda acc, x: F.try_add(acc, x)
    )
    exploded = whitened.withColumn("deviation", deviation).select(
        "vec_id", "deviation", F.posexplode("whitened")
    )
    return exploded.select(
        "vec_id",
        (F.col("pos") + 1).alias("component"),
        n.alias("n"),
        "deviation",
        F.col("col").alias("whitened"),
        F.get(F.lit(model.explained.tolist()).cast("array<double>"), "pos").alias(
            "explained"
        ),
        F.lit(identity_error(whitened, len(model.components))).alias("identity_error"),
    )


def collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 2,000 two- or three-word phrases per language by association score."""
    ranked_phrases = phrases.top_phrases(
        phrases.mine_phrases(read_documents(spark, data_dir)), 2000
    )
    count_columns = [
        "count AS a",
        "first_count AS l",
        "rest_count AS r",
        "n_words AS n",
    ]
    return ranked_phrases.selectExpr(
        "lang", "bigint(rank) AS rank", "phrase", *count_columns, "score"
    )

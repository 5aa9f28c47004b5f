"""Turn raw documents into packed training sequences: filter, deduplicate, redact and pack.

Each stage takes the Spark session, the output of the previous stage, and the data directory. All stages but the last
preserve their input columns, whatever their names, and recompute ``n_chars`` where the text changed. Every stage
processes very long texts without truncation and returns an empty DataFrame for empty input.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from threadtone.llm import near_duplicates, packing, quality, queries, repeats, secrets
from threadtone.llm.documents import read_documents, refresh_char_count
from threadtone.llm.vocabularies import BYTE_LEVEL_JSON, load_vocabulary
from threadtone.session import build_session
from threadtone.storage.scratch import Workspace, materialize


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules, including null and empty texts. Duplicate rows get the same verdict.

    If the data directory has a ``labels`` table, the documents labelled clean determine the per-language thresholds.
    """
    return quality.drop_rejected(
        docs, queries.assess_with_labelled_profile(docs, sf_dir)
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document of each near-duplicate group and deduplicate rows. Null and empty texts are kept."""
    return near_duplicates.drop_near_duplicates(docs, words=5, threshold=0.8)


def remove_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove repeated passages of over 50 words or at least 400 bytes, and drop documents left blank as a result.

    Duplicate rows count as repeats of each other, so all copies are dropped. Null and empty texts are unchanged.
    """
    return refresh_char_count(repeats.drop_repeats(docs, min_bytes=400, min_words=51))


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace credentials with a redaction marker. No rows are dropped, and null texts stay null."""
    return refresh_char_count(secrets.redact_secrets(docs))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize and pack every row into training sequence pieces; a null or empty text yields only the EOS token."""
    return packing.pack(docs, load_vocabulary(BYTE_LEVEL_JSON))


STAGES = [
    ("quality_rules", filter_quality),
    ("near_duplicates", drop_near_duplicates),
    ("repeated_passages", remove_repeated_passages),
    ("secret_redaction", redact_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each stage's output to shared storage."""
    first_stage, *middle_stages, last_stage = (stage for _, stage in STAGES)
    with Workspace(spark) as workspace:
        docs = workspace.store(
            first_stage(spark, read_documents(spark, sf_dir), sf_dir)
        )
        for stage in middle_stages:
            docs = workspace.replace(docs, stage(spark, docs, sf_dir))
        return materialize(last_stage(spark, docs, sf_dir))


def main() -> None:
    """Run the pipeline with the input and output directories given on the command line."""
    parser = argparse.ArgumentParser(
        description="Filter, de-duplicate, redact and pack a corpus."
    )
    parser.add_argument("data", help="folder that holds documents.parquet")
    parser.add_argument(
        "output", help="new folder for the pieces of the training sequences"
    )
    args = parser.parse_args()
    run(build_session(), args.data).write.parquet(args.output)


if __name__ == "__main__":
    main()

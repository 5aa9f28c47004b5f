"""Test that the corpus pipeline applies each stage in order, including on edge-case documents."""

import string
from collections import Counter

import corpus_pipeline
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    row_counter,
    documents,
    json_tokenizer,
    generate_text,
)
from threadtone.sources.tables import table_path
from threadtone.storage.scratch import materialize


def test_pipeline_applies_all_stages_end_to_end(spark, tmp_path):
    clean_texts = {seed: generate_text(seed, 200) for seed in range(20)}
    passage = generate_text(100, 90)
    dirty_texts = {
        30: "too short",
        31: generate_text(31, 200).replace(" ", "### "),
        32: clean_texts[0],
        33: f"{clean_texts[1]} with a remark",
        34: f"{generate_text(34, 150)},{passage}.",
        35: f"{generate_text(35, 150)};{passage}!",
        # This password is a dummy test value.
        36: f"{generate_text(36, 200)} password = made-up-and-useless thanks",
    }
    documents(spark, [*clean_texts.items(), *dirty_texts.items()], "en").write.parquet(
        table_path(tmp_path, "documents")
    )
    spark.range(20).selectExpr("id AS doc_id", "1 AS quality").write.parquet(
        table_path(tmp_path, "labels")
    )
    expected_texts = clean_texts | {
        34: f"{generate_text(34, 150)},.",
        35: f"{generate_text(35, 150)};!",
        36: f"{generate_text(36, 200)} [REDACTED] thanks",
    }
    token_ids_by_doc = {}
    for piece in corpus_pipeline.run(spark, str(tmp_path)).orderBy("start").collect():
        token_ids_by_doc.setdefault(piece.doc_id, []).extend(
            memoryview(piece.packed_ids).cast("I")
        )
    assert token_ids_by_doc == {
        doc_id: [*json_tokenizer().encode(text).ids, 0]
        for doc_id, text in expected_texts.items()
    }


def test_removes_repeated_passages_of_at_least_51_words_regardless_of_word_length(
    spark,
):
    def make_numbered_words(prefix, count):
        return " ".join(f"{prefix}{i}" for i in range(count))

    single_letters = " ".join(string.ascii_letters[:51])
    short_words = make_numbered_words("é", 51)
    fifty_words = make_numbered_words("f", 50)
    long_words = make_numbered_words("w" * 50, 9)
    first_passage = make_numbered_words("g", 30)
    second_passage = make_numbered_words("h", 30)
    expected_by_input = {
        f"one {single_letters}\ntwo": "one \ntwo",
        f"three\n{single_letters} four": "three\n four",
        f"five,{short_words}.": "five,.",
        f"{short_words}!six": "!six",
        f"({long_words})": "()",
        f"[{long_words}]": "[]",
    }
    # Neither partial matches in neighbouring words nor an adjacent repeat count towards a passage's length.
    unchanged_texts = [
        f"going {fifty_words} there",
        f"being {fifty_words} though",
        f"{first_passage} {second_passage}",
        f"{first_passage} x",
        f"y {second_passage}",
    ]
    docs = documents(spark, list(enumerate([*expected_by_input, *unchanged_texts])))
    result_df = corpus_pipeline.remove_repeated_passages(spark, docs, "")
    assert row_counter(result_df, "doc_id", "text") == Counter(
        enumerate([*expected_by_input.values(), *unchanged_texts])
    )


def test_stages_handle_edge_case_rows_and_preserve_schema(spark):
    docs = materialize(
        documents(spark, EDGE_CASE_ROWS).selectExpr(
            "*", "bigint(length(text)) AS n_chars"
        )
    )
    *cleaned_dfs, packed_df = (
        materialize(stage(spark, docs, "")) for _, stage in corpus_pipeline.STAGES
    )
    for df in cleaned_dfs:
        assert df.dtypes == docs.dtypes
        assert set(row_counter(df, "key", "repeats", "n_chars <=> length(text)")) == {
            ("extra", "extra", True)
        }
    duplicate_row_counts = [row_counter(df, "doc_id")[1 << 62,] for df in cleaned_dfs]
    assert duplicate_row_counts == [3, 1, 0, 3]
    assert row_counter(packed_df.where("start = 0"), "doc_id") == Counter(
        (doc_id,) for doc_id, _ in EDGE_CASE_ROWS
    )


def test_empty_input_produces_no_sequences(spark, tmp_path):
    documents(spark, []).write.parquet(table_path(tmp_path, "documents"))
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()

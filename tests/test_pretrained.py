"""Tests for inference and truncation with a pretrained model directory, using a synthetic toy model."""

import json
import random
import shutil
from types import SimpleNamespace

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer, decoders, models, pre_tokenizers, processors

from tests.building import append_table_file, make_reply
from tests.comparing import as_tuples, index_by_key
from tests.plain_model import ReferenceModel
from threadtone.labelling import pretrained, queries
from threadtone.sources.tables import table_path

TOKENS = ["<pad>", "<s>", "</s>", *sorted(pre_tokenizers.ByteLevel.alphabet()), "ok"]
TOKEN_LOGITS = np.random.default_rng(0).normal(size=(len(TOKENS), 3)).astype("<f4")


def encode(*fields):
    """Serialize (field number, value) pairs as a protobuf message. Values may be int, str or bytes."""
    buffer = bytearray()
    for field_number, value in fields:
        payload = (
            b""
            if isinstance(value, int)
            else value.encode() if isinstance(value, str) else value
        )
        for varint in (
            (field_number << 3, value)
            if isinstance(value, int)
            else (field_number << 3 | 2, len(payload))
        ):
            while varint > 127:
                buffer.append(varint & 127 | 128)
                varint >>= 7
            buffer.append(varint)
        buffer += payload
    return bytes(buffer)


def build_masked_sum_graph():
    """Build an ONNX model whose logits are the sum of ``TOKEN_LOGITS`` over the unmasked tokens."""
    float_type, int64_type = 1, 7
    io_specs = [
        (11, "input_ids", int64_type),
        (11, "attention_mask", int64_type),
        (12, "logits", float_type),
    ]
    cast_attr = encode((1, "to"), (3, float_type), (20, 2))
    einsum_attr = encode((1, "equation"), (4, "btc,bt->bc"), (20, 3))
    graph = encode(
        (1, encode((1, "table"), (1, "input_ids"), (2, "rows"), (4, "Gather"))),
        (1, encode((1, "attention_mask"), (2, "mask"), (4, "Cast"), (5, cast_attr))),
        (
            1,
            encode(
                (1, "rows"), (1, "mask"), (2, "logits"), (4, "Einsum"), (5, einsum_attr)
            ),
        ),
        (2, "toy"),
        (
            5,
            encode(
                (1, len(TOKENS)),
                (1, 3),
                (2, float_type),
                (8, "table"),
                (9, TOKEN_LOGITS.tobytes()),
            ),
        ),
        *(
            (field_number, encode((1, name), (2, encode((1, encode((1, elem_type)))))))
            for field_number, name, elem_type in io_specs
        ),
    )
    return encode((1, 8), (7, graph), (8, encode((2, 13))))


@pytest.fixture(scope="module")
def tokenizer():
    bpe_tokenizer = Tokenizer(
        models.BPE(
            {token: token_id for token_id, token in enumerate(TOKENS)}, [("o", "k")]
        )
    )
    bpe_tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=False)
    bpe_tokenizer.post_processor = processors.RobertaProcessing(("</s>", 2), ("<s>", 1))
    bpe_tokenizer.decoder = decoders.ByteLevel()
    bpe_tokenizer.add_special_tokens(TOKENS[:3])
    return bpe_tokenizer


@pytest.fixture
def model_dir(tokenizer, tmp_path):
    tokenizer.save(str(tmp_path / "tokenizer.json"))
    (tmp_path / "model.onnx").write_bytes(build_masked_sum_graph())
    return str(tmp_path)


def make_model_inputs(spark, texts):
    return spark.createDataFrame(
        enumerate(texts), "seq INT, model_input STRING"
    ).withColumn("truncated", F.lit(False))


@pytest.mark.parametrize("batch_size", [1, 32])
def test_scores_are_independent_of_batch_size(spark, tokenizer, model_dir, batch_size):
    texts = ["", "ok", "🙂 " * 30, *(f"comment {i} " * (i % 4) for i in range(60))]
    scorer = pretrained.pretrained_scorer(
        spark, pretrained.read_model(spark, model_dir), batch_size, max_tokens=20
    )
    scored = as_tuples(
        scorer(make_model_inputs(spark, texts).coalesce(2)),
        "seq",
        "sentiment_label",
        "sentiment_score",
    )
    for text, (_, label, score) in zip(texts, scored, strict=True):
        truncated_text = tokenizer.decode(tokenizer.encode(text).ids[:19])
        exp_logits = np.exp(
            TOKEN_LOGITS[
                [
                    1,
                    *tokenizer.encode(truncated_text, add_special_tokens=False).ids[
                        :18
                    ],
                    2,
                ]
            ].sum(axis=0)
        )
        assert label == ["negative", "neutral", "positive"][exp_logits.argmax()]
        assert score == pytest.approx(exp_logits.max() / exp_logits.sum(), abs=1e-5)


def test_scorer_uses_labels_from_model_config(spark, model_dir, tmp_path):
    (tmp_path / "config.json").write_text(
        json.dumps({"id2label": dict.fromkeys("012", "LABEL_9")})
    )
    scored = pretrained.pretrained_scorer(
        spark, pretrained.read_model(spark, model_dir)
    )(make_model_inputs(spark, ["ok"]))
    assert as_tuples(scored, "sentiment_label") == [("unknown",)]


def test_truncation_counts_special_tokens_and_replaces_partial_characters(
    spark, model_dir
):
    cases = {
        "": ("", 2),
        "ok" * 4: ("ok" * 4, 6),
        "ok" * 5: ("ok" * 4, 6),
        "a🙂": ("a\ufffd", 6),
        "éééé": ("éé", 6),
    }
    truncated_df = pretrained.truncate_to_subwords(
        make_model_inputs(spark, cases),
        pretrained.read_model(spark, model_dir),
        max_tokens=6,
    )
    assert as_tuples(truncated_df, "seq", "model_input", "tokens", "truncated") == [
        (seq, truncated_text, token_count, truncated_text != text)
        for seq, (text, (truncated_text, token_count)) in enumerate(cases.items())
    ]


def test_truncation_tokenizes_each_word_once_and_retokenizes_only_long_texts(
    spark, model_dir, tmp_path, monkeypatch
):
    log_path = tmp_path / "tokenized"

    class SpyTokenizer:
        def __init__(self, definition):
            self.inner = Tokenizer.from_buffer(definition)
            self.num_special_tokens_to_add, self.decode = (
                self.inner.num_special_tokens_to_add,
                self.inner.decode,
            )

        def encode(self, text, **kwargs):
            with log_path.open("a") as file:
                file.write(f"{text}\n")
            return self.inner.encode(text, **kwargs)

    monkeypatch.setattr(pretrained, "_open_tokenizer", SpyTokenizer)
    inputs_df = make_model_inputs(
        spark, [*["a b", "a c", "a c b"] * 20, "a b c b c b c"]
    )
    pretrained.truncate_to_subwords(
        inputs_df, pretrained.read_model(spark, model_dir), max_tokens=7
    ).collect()
    assert sorted(log_path.read_text().splitlines()) == [" b", " c", "a", "a b c b"]


@pytest.mark.parametrize(
    "change",
    [{}, {"normalizer": {"type": "Strip", "strip_left": True, "strip_right": True}}],
)
def test_per_word_token_counts_match_full_text_tokenization(spark, sample_dir, change):
    definition = (
        json.loads(
            pretrained.resolve_model(spark, sample_dir)[pretrained.TOKENIZER_FILE]
        )
        | change
    )
    reference_tokenizer = Tokenizer.from_str(json.dumps(definition))
    rng = random.Random(0)
    fragments = [
        *"   \n\t\xa0\u3000\x1c\x85'.1é🙂",
        "'s",
        "the",
        " battery",
        " phone",
        "<s>",
    ]
    texts = ["".join(rng.choices(fragments, k=i % 20)) for i in range(2_000)]
    truncated_df = pretrained.truncate_to_subwords(
        make_model_inputs(spark, texts),
        {pretrained.TOKENIZER_FILE: reference_tokenizer.to_str().encode()},
        14,
    )
    for text, (_, truncated_text, token_count) in zip(
        texts, as_tuples(truncated_df, "seq", "model_input", "tokens"), strict=True
    ):
        assert (truncated_text, token_count - 2) == pretrained._truncate_text(
            reference_tokenizer, text, 12
        )


def test_queries_process_comment_records_with_parent_context(
    spark, model_dir, tmp_path
):
    append_table_file(
        tmp_path,
        "comment_records",
        [
            make_reply("a", None, 0, body="x" * 600),
            make_reply("b", "a", body="@ann ok"),
        ],
    )
    actual = as_tuples(
        queries.subword_truncation(spark, str(tmp_path), model_dir),
        "seq",
        "truncated_text",
        "token_count",
    )
    assert actual == [(1, "x" * 510, 512), (2, "ok [CONTEXT: " + "x" * 498, 512)]
    assert (
        queries.pretrained_sentiment_inference(spark, str(tmp_path), model_dir)
        .dropna()
        .count()
        == 2
    )


def test_missing_model_error_names_config_key(spark, odd_dir):
    with pytest.raises(ValueError, match=pretrained.MODEL_DIR_SETTING):
        queries.pretrained_sentiment_inference(spark, odd_dir)


def test_model_files_can_be_loaded_from_table(spark, sample_dir):
    label_counts = (
        queries.pretrained_sentiment_inference(spark, sample_dir)
        .groupBy("sentiment_label")
        .count()
    )
    assert [label for label, _ in as_tuples(label_counts)] == [
        "negative",
        "neutral",
        "positive",
    ]
    assert (
        queries.subword_truncation(spark, sample_dir)
        .agg(F.max("token_count"))
        .first()[0]
        == 512
    )


def test_truncation_and_inference_match_reference_model(spark, sample_dir, tmp_path):
    multibyte_texts = ["x" * offset + "🙂é" * 200 for offset in range(6)]
    bodies = [
        None,
        "a <s> b </s><pad>",
        "<<s>s> good",
        "great " * 600,
        *multibyte_texts,
    ]
    append_table_file(
        tmp_path,
        "comment_records",
        [{"body": body} for body in bodies]
        + [make_reply("r", "c4", body="not for me")],
    )
    shutil.copy(table_path(sample_dir, "sentiment_model"), tmp_path)
    model = ReferenceModel(sample_dir)
    inputs = as_tuples(queries.model_inputs(spark, str(tmp_path)), "seq", "model_input")
    truncated_df = queries.subword_truncation(spark, str(tmp_path))
    assert (
        truncated_df.schema.simpleString()
        == "struct<seq:bigint,truncated_text:string,token_count:int,truncated:boolean>"
    )
    assert as_tuples(truncated_df) == [
        (seq, *model.truncate(text)) for seq, text in inputs
    ]
    scored = index_by_key(
        queries.pretrained_sentiment_inference(spark, str(tmp_path)), "seq"
    )
    for seq, text in inputs:
        assert list(scored[seq,])[3:] == [
            "model_label",
            "sentiment_label",
            "sentiment_score",
        ]
        model.assert_scored(text, scored[seq,])


def test_scoring_tokenizes_each_distinct_word_once(spark, model_dir, monkeypatch):
    model_files = pretrained.read_model(spark, model_dir)
    encode_calls = []

    class SpyTokenizer:
        def __init__(self, definition):
            self.inner = Tokenizer.from_buffer(definition)

        def __getattr__(self, name):
            return getattr(self.inner, name)

        def encode(self, text, **kwargs):
            encode_calls.append(text)
            return self.inner.encode(text, **kwargs)

    monkeypatch.setattr(pretrained, "_open_tokenizer", SpyTokenizer)
    monkeypatch.setattr(
        pretrained.TaskContext, "get", lambda: SimpleNamespace(cpus=lambda: 1)
    )
    predict = pretrained._load_onnx_model(
        model_files[pretrained.MODEL_FILE],
        model_files[pretrained.TOKENIZER_FILE],
        {},
        20,
    )
    encode_calls.clear()
    predict(["x y", "x z", "x z y", "x y y z"])
    assert sorted(encode_calls) == [" y", " z", "x"]


@pytest.mark.parametrize(
    "change", [{}, {"post_processor": None}, {"normalizer": {"type": "Lowercase"}}]
)
def test_per_word_encoding_matches_full_text_tokenization(
    spark, sample_dir, monkeypatch, change
):
    base_definition = pretrained.resolve_model(spark, sample_dir)[
        pretrained.TOKENIZER_FILE
    ]
    definition = json.dumps(json.loads(base_definition) | change)
    monkeypatch.setattr(pretrained, "_MAX_KNOWN_WORDS", 100)
    reference_tokenizer = Tokenizer.from_str(definition)
    encode_text = pretrained._load_encoder(definition.encode(), 24)
    reference_tokenizer.enable_truncation(24)
    fragments = [
        *"    \n\t\0\xa0\u3000\u180e\u200b\x1c\x85'.1é🙂",
        "'s",
        "The",
        " battery",
        " phone",
        "<s>",
        "x" * 40,
    ]
    rng = random.Random(0)
    for text in ("".join(rng.choices(fragments, k=i % 20)) for i in range(5_000)):
        assert (
            list(encode_text(text))
            == reference_tokenizer.encode(
                reference_tokenizer.decode(reference_tokenizer.encode(text).ids)
            ).ids
        )

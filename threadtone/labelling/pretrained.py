"""Batch inference with a pretrained transformer over a table of comments.

A model consists of ``model.onnx``, ``tokenizer.json`` and an optional ``config.json`` whose ``id2label`` names the
classes. It is stored in a directory on any file system that Spark reads, or in a table of files. ``onnxruntime`` and
``tokenizers`` are imported lazily, inside the tasks that use them.
"""

import json
import re
from array import array
from collections.abc import Callable, Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from threadtone.labelling.context import MAX_MODEL_TOKENS
from threadtone.labelling.sentiment import (
    MODEL_BATCH_SIZE,
    BatchModel,
    Scorer,
    model_scorer,
)
from threadtone.operators.joins import lookup_join
from threadtone.sources.tables import SCHEMAS, table_path
from threadtone.storage import files
from threadtone.storage.scratch import Workspace, materialize

MODEL_DIR_SETTING = "spark.threadtone.model.dir"
_MODEL_TABLE = "sentiment_model"
MODEL_FILE, TOKENIZER_FILE, CONFIG_FILE = _FILES = (
    "model.onnx",
    "tokenizer.json",
    "config.json",
)
MAX_MODEL_BYTES = 1 << 30
# A byte-level pre-token starts at the last space before a character that is not whitespace in any Unicode version.
_WORD_START_PATTERN = r"(?U)(?= [^\s\x1C-\x1F᠎])"
# Size limits for each worker's word-to-token cache.
_MAX_KNOWN_WORDS = 1 << 16
_MAX_KNOWN_WORD_LENGTH = 32

# Maps each model file name to its contents.
ModelFiles = Mapping[str, bytes]


def _validate_model_size(file_sizes: Mapping[str, int]) -> None:
    if not file_sizes.keys() >= {MODEL_FILE, TOKENIZER_FILE}:
        raise ValueError(
            f"a model needs {MODEL_FILE} and {TOKENIZER_FILE}; name its folder in {MODEL_DIR_SETTING}"
        )
    if sum(file_sizes.values()) > MAX_MODEL_BYTES:
        raise ValueError(
            "the model is too large to send to every executor; load it there with model_scorer instead"
        )


def read_model(spark: SparkSession, model_dir: str) -> ModelFiles:
    """Read the model files from a directory."""
    paths = {
        name: f"{model_dir}/{name}"
        for name in _FILES
        if files.exists(spark, f"{model_dir}/{name}")
    }
    _validate_model_size(
        {name: files.size_in_bytes(spark, path) for name, path in paths.items()}
    )
    return {name: files.read_bytes(spark, path) for name, path in paths.items()}


def resolve_model(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> ModelFiles:
    """Load the model from ``model_dir``, falling back to the configured directory, then the ``sentiment_model`` table."""
    if model_dir := model_dir or spark.conf.get(MODEL_DIR_SETTING, None):
        return read_model(spark, model_dir)
    path = table_path(data_dir, _MODEL_TABLE)
    files_df = files.read_parquet(
        spark, SCHEMAS[_MODEL_TABLE], [path] if files.exists(spark, path) else []
    )
    files_df = files_df.where(F.col("file_name").isin(*_FILES))
    _validate_model_size(
        dict(files_df.groupBy("file_name").agg(F.sum(F.length("content"))).collect())
    )
    return dict(files_df.collect())


def _open_tokenizer(tokenizer_json: bytes):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_buffer(tokenizer_json)
    tokenizer.no_padding()
    tokenizer.no_truncation()
    return tokenizer


def _truncate_text(tokenizer, text: str, token_limit: int) -> tuple[str, int]:
    """Return the first ``token_limit`` tokens of a text, decoded without special tokens, and the token count."""
    token_ids = tokenizer.encode(text, add_special_tokens=False).ids[:token_limit]
    return tokenizer.decode(token_ids), len(token_ids)


def _slow_path_pattern(tokenizer_config: dict) -> str:
    """Build a regex matching texts whose tokens may span word boundaries or fail to round-trip through decoding.

    For a byte-level tokenizer that does not alter its input, only texts containing an added token match.
    """
    pre_tokenizer, decoder = (
        tokenizer_config.get(step) or {} for step in ("pre_tokenizer", "decoder")
    )
    is_byte_level = pre_tokenizer.get("type") == decoder.get(
        "type"
    ) == "ByteLevel" and pre_tokenizer.get("use_regex", True)
    if (
        not is_byte_level
        or tokenizer_config.get("normalizer")
        or pre_tokenizer.get("add_prefix_space")
    ):
        return "^"
    return (
        "|".join(
            re.escape(token["content"])
            for token in tokenizer_config.get("added_tokens", ())
        )
        or "(?!)"
    )


def truncate_to_subwords(
    df: DataFrame, model: ModelFiles, max_tokens: int = MAX_MODEL_TOKENS
) -> DataFrame:
    """Truncate ``model_input`` to ``max_tokens`` tokens of the model's tokenizer, including special tokens.

    ``model_input`` is replaced by the decoded tokens. Special tokens are dropped, even if they appear literally in the
    text, and a character split mid-encoding becomes U+FFFD. Adds ``tokens`` (the token count) and ``truncated``.

    Each distinct word is tokenized once, and the counts are joined back and summed cumulatively per text. Only texts
    that decoding may change are tokenized again, up to the word that exceeds the limit.
    """
    tokenizer_bc = df.sparkSession.sparkContext.broadcast(model[TOKENIZER_FILE])

    @F.arrow_udf("own INT, special INT")
    def count_tokens(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        tokenizer = _open_tokenizer(tokenizer_bc.value)
        num_special = tokenizer.num_special_tokens_to_add(is_pair=False)
        if max_tokens <= num_special:
            raise ValueError(
                f"{max_tokens} tokens leave no room for text beside {num_special} special tokens"
            )
        for batch in batches:
            counts = [
                (len(tokenizer.encode(word, add_special_tokens=False)), num_special)
                for word in batch.to_pylist()
            ]
            yield pa.array(
                counts, pa.struct({"own": pa.int32(), "special": pa.int32()})
            )

    @F.arrow_udf("text STRING, tokens INT")
    def truncate_texts(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        tokenizer = _open_tokenizer(tokenizer_bc.value)
        num_special = tokenizer.num_special_tokens_to_add(is_pair=False)
        result_type = pa.struct({"text": pa.string(), "tokens": pa.int32()})
        for batch in batches:
            results = (
                _truncate_text(tokenizer, text, max_tokens - num_special)
                for text in batch.to_pylist()
            )
            yield pa.array(
                [(text, num_tokens + num_special) for text, num_tokens in results],
                result_type,
            )

    is_fast_path = ~F.col("model_input").rlike(
        _slow_path_pattern(json.loads(model[TOKENIZER_FILE]))
    )
    word_array = F.when(
        is_fast_path, F.split("model_input", _WORD_START_PATTERN)
    ).otherwise(F.array("model_input"))
    running_total = F.sum("count.own").over(
        Window.partitionBy("_row").orderBy("position")
    ) + F.col("count.special")
    output_cols = {"model_input": F.col("_cut.text"), "tokens": F.col("_cut.tokens")}
    with Workspace(df.sparkSession) as workspace:
        indexed = workspace.store(
            df.withColumn("_row", F.monotonically_increasing_id())
        )
        words = indexed.select(
            "_row", F.posexplode_outer(word_array).alias("position", "word")
        )
        token_counts = workspace.store(
            words.select("word").distinct().withColumn("count", count_tokens("word"))
        )
        cumulative = lookup_join(words, token_counts, ["word"], salt_by="_row").select(
            "_row", running_total.alias("so_far")
        )
        totals = cumulative.groupBy("_row").agg(
            F.max("so_far").alias("_total"),
            F.count_if(F.col("so_far") <= max_tokens).cast("int").alias("_fitting"),
        )
        with_totals = indexed.join(workspace.store(totals), "_row").withColumn(
            "truncated", F.col("_total") > max_tokens
        )
        is_unchanged = is_fast_path & ~F.col("truncated")
        unchanged = with_totals.where(is_unchanged).withColumn(
            "tokens", F.col("_total").cast("int")
        )
        prefix = F.array_join(F.slice(word_array, 1, F.col("_fitting") + 1), "")
        retokenized = (
            with_totals.where(~is_unchanged)
            .withColumn("_cut", truncate_texts(prefix))
            .withColumns(output_cols)
            .drop("_cut")
        )
        return materialize(
            unchanged.unionByName(retokenized).drop("_row", "_total", "_fitting")
        )


class _WordTokenCache(dict):
    """Lazily populated cache of packed token IDs per word. Words that do not round-trip through decoding map to None."""

    def __init__(self, tokenizer):
        self._tokenizer = tokenizer

    def __missing__(self, word: str) -> bytes | None:
        ids = self._tokenizer.encode(word, add_special_tokens=False).ids
        packed = (
            array("i", ids).tobytes() if self._tokenizer.decode(ids) == word else None
        )
        if len(self) >= _MAX_KNOWN_WORDS:
            self.clear()
        if len(word) <= _MAX_KNOWN_WORD_LENGTH:
            self[word] = packed
        return packed


def _load_encoder(tokenizer_json: bytes, max_tokens: int) -> Callable[[str], array]:
    """Return a function that truncates a text as :func:`truncate_to_subwords` does and encodes the result.

    The truncated text may tokenize differently and be truncated again. Fast-path texts within the limit are
    assembled from per-word token IDs, most of which are already cached.
    """
    tokenizer = _open_tokenizer(tokenizer_json)
    # Encode a sample to find the special tokens that surround every text.
    sample = tokenizer.encode("a")
    is_single_token = sample.special_tokens_mask.count(0) == 1
    text_index = sample.special_tokens_mask.index(0) if is_single_token else 0
    prefix_ids = array("i", sample.ids[:text_index])
    suffix_ids = array("i", sample.ids[text_index + 1 :])
    slow_path_re = re.compile(
        _slow_path_pattern(json.loads(tokenizer_json)) if is_single_token else "^"
    )
    word_start_re = re.compile(_WORD_START_PATTERN.removeprefix("(?U)"))
    cache = _WordTokenCache(tokenizer)
    tokenizer.enable_truncation(max_tokens)

    def encode(text: str) -> array:
        if not slow_path_re.search(text) and all(
            packed_ids := [cache[word] for word in word_start_re.split(text) if word]
        ):
            if (
                len(
                    tokens := prefix_ids + array("i", b"".join(packed_ids)) + suffix_ids
                )
                <= max_tokens
            ):
                return tokens
        ids = tokenizer.encode(text).ids
        return array(
            "i",
            (
                ids
                if (decoded := tokenizer.decode(ids)) == text
                else tokenizer.encode(decoded).ids
            ),
        )

    return encode


def _load_onnx_model(
    onnx_bytes: bytes, tokenizer_json: bytes, config: dict, max_tokens: int
) -> BatchModel:
    import onnxruntime

    encode = _load_encoder(tokenizer_json, max_tokens)
    options = onnxruntime.SessionOptions()
    options.intra_op_num_threads = TaskContext.get().cpus()
    session = onnxruntime.InferenceSession(onnx_bytes, options)
    input_names = [model_input.name for model_input in session.get_inputs()]
    class_names = config.get("id2label", {})

    def predict(texts: list[str]) -> tuple[list[str], np.ndarray]:
        encoded = list(map(encode, texts))
        lengths = np.array([len(ids) for ids in encoded])
        attention_mask = np.arange(max(lengths.max(), 1)) < lengths[:, None]
        input_ids = np.full(
            attention_mask.shape, config.get("pad_token_id") or 0, dtype=np.int64
        )
        input_ids[attention_mask] = np.frombuffer(b"".join(encoded), np.intc)
        inputs = {
            "input_ids": input_ids,
            "attention_mask": attention_mask.astype(np.int64),
            "token_type_ids": np.zeros_like(input_ids),
        }
        logits = session.run(None, {name: inputs[name] for name in input_names})[0]
        confidences = 1 / np.exp(logits - logits.max(axis=1, keepdims=True)).sum(axis=1)
        return [
            class_names.get(str(class_id), f"LABEL_{class_id}")
            for class_id in logits.argmax(axis=1)
        ], confidences

    return predict


def pretrained_scorer(
    spark: SparkSession,
    model: ModelFiles,
    batch_size: int = MODEL_BATCH_SIZE,
    max_tokens: int = MAX_MODEL_TOKENS,
) -> Scorer:
    """Create a scorer that runs the model on the executors in batches of ``batch_size`` texts."""
    onnx_bc, tokenizer_bc = (
        spark.sparkContext.broadcast(model[name])
        for name in (MODEL_FILE, TOKENIZER_FILE)
    )
    config = json.loads(model.get(CONFIG_FILE, "{}"))
    return model_scorer(
        lambda: _load_onnx_model(onnx_bc.value, tokenizer_bc.value, config, max_tokens),
        batch_size,
    )

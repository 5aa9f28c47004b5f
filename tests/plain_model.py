"""Reference implementation that runs the sample sentiment model on one text at a time, without Spark."""

import json

import numpy as np
import onnxruntime
import pyarrow.parquet as pq
from tokenizers import Tokenizer

from threadtone.sources.tables import table_path

_SENTIMENT_BY_LABEL = {
    "LABEL_0": "negative",
    "LABEL_1": "neutral",
    "LABEL_2": "positive",
}


class ReferenceModel:
    def __init__(self, data_dir: str):
        table = pq.read_table(table_path(data_dir, "sentiment_model")).to_pydict()
        model_files = dict(zip(table["file_name"], table["content"]))
        options = onnxruntime.SessionOptions()
        options.intra_op_num_threads = 1
        self._tokenizer = Tokenizer.from_buffer(model_files["tokenizer.json"])
        self._session = onnxruntime.InferenceSession(model_files["model.onnx"], options)
        self._names = [
            _SENTIMENT_BY_LABEL[raw_label]
            for _, raw_label in sorted(
                json.loads(model_files["config.json"])["id2label"].items()
            )
        ]

    def _kept(self, text: str) -> list[int]:
        *token_ids, eos_id = self._tokenizer.encode(text).ids
        return [*token_ids[:511], eos_id]

    def truncate(self, text: str) -> tuple[str, int, bool]:
        """Return the text truncated to 512 tokens, its token count, and whether any tokens were dropped."""
        token_ids = self._kept(text)
        return (
            self._tokenizer.decode(token_ids),
            len(token_ids),
            len(self._tokenizer.encode(text)) > 512,
        )

    def assert_scored(self, text: str, row: dict) -> None:
        """Assert that the row's sentiment label and score match the model's prediction for the text."""
        input_ids = np.array([self._kept(self.truncate(text)[0])])
        ((logits,),) = self._session.run(
            None, {"input_ids": input_ids, "attention_mask": np.ones_like(input_ids)}
        )
        exp_logits = np.exp(logits - logits.max())
        label_prob = (
            exp_logits[self._names.index(row["sentiment_label"])] / exp_logits.sum()
        )
        assert (
            label_prob >= exp_logits.max() / exp_logits.sum() - 1e-5
            and abs(label_prob - row["sentiment_score"]) < 1e-5
        ), (text, row)

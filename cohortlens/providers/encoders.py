"""A pretrained sentence encoder, run with ONNX Runtime."""

from collections.abc import Sequence
from functools import cached_property
from pathlib import Path
from typing import Any

import numpy as np


class OnnxSentenceEncoder:
    """Mean-pools the token vectors of a transformer exported as ``model.onnx`` with its ``tokenizer.json``.

    ``model_dir`` must exist on every executor, for instance through ``spark-submit --archives``. A text longer
    than ``window`` tokens is encoded window by window, and all of its tokens enter the mean.
    Needs the packages ``onnxruntime`` and ``tokenizers``.
    """

    def __init__(self, model_dir: str, window: int = 256):
        self.model_dir = model_dir
        self.window = window

    def __call__(self, texts: Sequence[str]) -> np.ndarray:
        encodings = self._tokenizer.encode_batch(list(texts))
        windows = [
            (i, chunk.ids)
            for i, encoding in enumerate(encodings)
            for chunk in (encoding, *encoding.overflowing)
        ]
        text_indices, token_ids = zip(*windows)
        batch_starts = range(0, len(windows), len(texts))
        window_sums = np.vstack(
            [
                self._sum_tokens(token_ids[start : start + len(texts)])
                for start in batch_starts
            ]
        )

        sums = np.zeros((len(texts), window_sums.shape[1]))
        np.add.at(sums, list(text_indices), window_sums)
        return (
            sums
            / np.maximum(
                np.bincount(text_indices, weights=list(map(len, token_ids))), 1
            )[:, None]
        )

    def __getstate__(self) -> dict[str, Any]:
        return {"model_dir": self.model_dir, "window": self.window}

    def _sum_tokens(self, windows: Sequence[list[int]]) -> np.ndarray:
        lengths = np.array(list(map(len, windows)))
        mask = np.arange(max(lengths.max(), 1)) < lengths[:, None]
        ids = np.zeros(mask.shape, dtype=np.int64)
        ids[mask] = np.concatenate(windows)
        inputs = {
            "input_ids": ids,
            "attention_mask": mask.astype(np.int64),
            "token_type_ids": np.zeros_like(ids),
        }
        embeddings = self._session.run(
            None, {spec.name: inputs[spec.name] for spec in self._session.get_inputs()}
        )[0]
        return (embeddings * mask[:, :, None]).sum(axis=1)

    @cached_property
    def _tokenizer(self) -> Any:
        from tokenizers import Tokenizer

        tokenizer = Tokenizer.from_file(str(Path(self.model_dir, "tokenizer.json")))
        tokenizer.no_padding()
        tokenizer.enable_truncation(self.window)
        return tokenizer

    @cached_property
    def _session(self) -> Any:
        import onnxruntime

        options = onnxruntime.SessionOptions()
        # Spark already runs one task per core.
        options.intra_op_num_threads = 1
        return onnxruntime.InferenceSession(
            str(Path(self.model_dir, "model.onnx")), options
        )

"""Pretrained transformer models, loaded from an ONNX file and a ``tokenizer.json``.

Texts that exceed the maximum sequence length are split into windows rather than truncated. Executors require the
``onnxruntime`` and ``tokenizers`` packages.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator, Sequence
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession

from shelfrank.functions.vectors import normalize_rows
from shelfrank.operators.inference import NamedEncoder, ScorerLoader
from shelfrank.sources import filesystem

# Broadcast size limit. Larger models must be installed on the executors and referenced by path.
MAX_MODEL_BYTES = 900 << 20

_WINDOWS_PER_RUN = 32


class WindowedModel:
    """A tokenizer and ONNX model that run windowed inference on texts or text pairs of any length."""

    def __init__(
        self, model: bytes | str, tokenizer_json: str, max_tokens: int
    ) -> None:
        """Initialize from an ONNX model (bytes or local path) and the contents of a ``tokenizer.json``."""
        import onnxruntime
        import tokenizers

        # Use a single thread, since Spark already runs one task per core.
        options = onnxruntime.SessionOptions()
        options.intra_op_num_threads = 1
        self._session = onnxruntime.InferenceSession(
            model, options, providers=["CPUExecutionProvider"]
        )
        self._tokenizer = tokenizers.Tokenizer.from_str(tokenizer_json)
        self._padding_id = (self._tokenizer.padding or {}).get("pad_id", 0)
        self._tokenizer.no_padding()
        self._tokenizer.enable_truncation(max_tokens)

    def run(
        self, inputs: Sequence[str | tuple[str, str]]
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield the input indices, attention mask and first model output for each batch of windows."""
        encodings = enumerate(map(self._encode, inputs))
        windows = [
            (input_index, window)
            for input_index, encoding in encodings
            for window in (encoding, *encoding.overflowing)
        ]
        # Sort by length to minimize padding within each batch.
        windows.sort(key=lambda entry: len(entry[1]))
        for start in range(0, len(windows), _WINDOWS_PER_RUN):
            input_indices, batch = zip(
                *windows[start : start + _WINDOWS_PER_RUN], strict=True
            )
            for window in batch:
                window.pad(max(len(batch[-1]), 1), pad_id=self._padding_id)
            tensors = {
                "input_ids": np.array([window.ids for window in batch], np.int64),
                "attention_mask": np.array(
                    [window.attention_mask for window in batch], np.int64
                ),
                "token_type_ids": np.array(
                    [window.type_ids for window in batch], np.int64
                ),
            }
            outputs = self._session.run(
                None,
                {node.name: tensors[node.name] for node in self._session.get_inputs()},
            )
            yield np.array(input_indices), tensors["attention_mask"], outputs[0]

    def _encode(self, text_or_pair: str | tuple[str, str]):
        return (
            self._tokenizer.encode(text_or_pair)
            if isinstance(text_or_pair, str)
            else self._tokenizer.encode(*text_or_pair)
        )


class SentenceEncoder(WindowedModel):
    """A sentence embedding model whose first output is one embedding per token or per window."""

    def encode(self, texts: list[str]) -> np.ndarray:
        """Return an L2-normalized embedding for each text, mean-pooled over all its tokens."""
        text_sums = None
        for input_indices, attention_mask, output in self.run(texts):
            weights = attention_mask.astype(output.dtype)
            if output.ndim == 3:
                window_sums = np.einsum("wt,wtd->wd", weights, output)
            else:
                window_sums = output * weights.sum(axis=1)[:, None]
            text_sums = (
                np.zeros((len(texts), window_sums.shape[1]))
                if text_sums is None
                else text_sums
            )
            np.add.at(text_sums, input_indices, window_sums)
        return normalize_rows(text_sums)


class CrossEncoder(WindowedModel):
    """A query-passage model that returns the relevance logit as the last value of its first output."""

    def compute_score(self, pairs: list[tuple[str, str]]) -> np.ndarray:
        """Return the maximum logit across each pair's windows."""
        max_logits = np.full(len(pairs), -np.inf)
        for input_indices, _, output in self.run(pairs):
            np.maximum.at(
                max_logits, input_indices, output.reshape(len(input_indices), -1)[:, -1]
            )
        return max_logits


_ModelFilesLoader = Callable[[], tuple[bytes | str, str]]


def _make_files_loader(
    spark: SparkSession, model_file: str, tokenizer_file: str, on_executors: bool
) -> _ModelFilesLoader:
    """Return a function that tasks call to get the model (bytes or path) and the tokenizer JSON."""
    if on_executors:
        return lambda: (model_file, Path(tokenizer_file).read_bytes().decode())
    if (
        filesystem.get_size_bytes(spark, model_file)
        + filesystem.get_size_bytes(spark, tokenizer_file)
        > MAX_MODEL_BYTES
    ):
        raise ValueError(
            f"{model_file} is too large to broadcast; install it on the executors and set on_executors"
        )
    reader = spark.read.format("binaryFile")
    model_bytes, tokenizer_bytes = (
        reader.load(path).first().content for path in (model_file, tokenizer_file)
    )
    broadcast_files = spark.sparkContext.broadcast(
        (bytes(model_bytes), tokenizer_bytes.decode())
    )
    return lambda: broadcast_files.value


def _digest(spark: SparkSession, load_files: _ModelFilesLoader) -> str:
    """Compute the SHA-256 of the model and tokenizer in a Spark task, since the files may exist only on executors."""

    def compute_digest(_: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model, tokenizer_json = load_files()
        digest = hashlib.sha256(
            pa.memory_map(model).read_buffer() if isinstance(model, str) else model
        )
        digest.update(tokenizer_json.encode())
        yield pa.record_batch({"digest": [digest.hexdigest()]})

    return (
        spark.range(1, numPartitions=1)
        .mapInArrow(compute_digest, "digest string")
        .first()
        .digest
    )


def encoder_from_files(
    spark: SparkSession,
    model_file: str,
    tokenizer_file: str,
    max_tokens: int = 256,
    on_executors: bool = False,
) -> NamedEncoder:
    """Create a sentence encoder loader from model and tokenizer files, named by their content hash.

    Args:
        on_executors: If true, the paths are local to every executor. Otherwise Spark reads and broadcasts the files,
            up to a combined size of :data:`MAX_MODEL_BYTES`.
    """
    load_files = _make_files_loader(spark, model_file, tokenizer_file, on_executors)
    return NamedEncoder(
        f"sha256:{_digest(spark, load_files)}/{max_tokens}",
        lambda: SentenceEncoder(*load_files(), max_tokens),
    )


def scorer_from_files(
    spark: SparkSession,
    model_file: str,
    tokenizer_file: str,
    max_tokens: int = 512,
    on_executors: bool = False,
) -> ScorerLoader:
    """Create a cross-encoder loader from model and tokenizer files, resolved as in :func:`encoder_from_files`."""
    load_files = _make_files_loader(spark, model_file, tokenizer_file, on_executors)
    return lambda: CrossEncoder(*load_files(), max_tokens)

"""Store token ids as Arrow files of fixed-length sequences that a trainer can memory-map for random access.

A directory contains ``sequences/*.arrow`` and a Parquet ``manifest`` that lists them in order. Each file is an
uncompressed Arrow IPC file (a stream plus a footer that makes it seekable), with one row per sequence:

``input_ids``
    A fixed-size list of token ids, 16-bit if the vocabulary fits and 32-bit otherwise. Documents are concatenated in
    ascending ``doc_id`` order and may cross sequence boundaries.
``attention_mask``
    A fixed-size list that is false for padding. Only the last sequence of a file is padded.
``end_mask``
    A fixed-size list that is true for the last token of a document. The end id itself may also occur inside a text.
``doc_ids``
    The documents that end in this sequence.
"""

from __future__ import annotations

import math
import uuid
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfrank.llm.arrays import lengths_to_offsets
from shelfrank.llm.corpus import corpus_bytes, document_texts, slice_batches
from shelfrank.llm.grouping import prefix_scan, task_count
from shelfrank.llm.shared_files import open_for_reading, open_for_writing, qualify_path
from shelfrank.llm.texts import binary_array
from shelfrank.llm.tokenizing import ENCODE_BATCH_BYTES, Encoder, broadcast_tokenizer

SEQUENCES_PER_BATCH = 256

_MANIFEST_SCHEMA = (
    "part long, file string, n_documents long, n_tokens long, n_sequences long"
)
_FILES_PER_SEGMENT = 4096


def _build_sequence_batch(
    ids: np.ndarray, is_end: np.ndarray, doc_ids: np.ndarray, seq_len: int
) -> pa.RecordBatch:
    padding = (0, -len(ids) % seq_len)
    flat = {
        "input_ids": ids,
        "attention_mask": np.ones(len(ids), bool),
        "end_mask": is_end,
    }
    flat = {name: np.pad(values, padding) for name, values in flat.items()}
    columns = {
        name: pa.FixedSizeListArray.from_arrays(pa.array(values), seq_len)
        for name, values in flat.items()
    }
    doc_id_offsets = lengths_to_offsets(
        np.count_nonzero(flat["end_mask"].reshape(-1, seq_len), axis=1)
    )
    return pa.record_batch(
        columns | {"doc_ids": pa.ListArray.from_arrays(doc_id_offsets, doc_ids)}
    )


def _pack_sequences(
    texts: Iterator[pa.RecordBatch], encoder: Encoder, seq_len: int
) -> Iterator[pa.RecordBatch]:
    """Encode ``texts`` into batches of ``SEQUENCES_PER_BATCH`` sequences. Only the last batch may be shorter."""
    batch_tokens = seq_len * SEQUENCES_PER_BATCH
    ids = np.zeros(0, encoder.dtype)
    is_end = np.zeros(0, bool)
    doc_ids = np.zeros(0, np.int64)
    for batch in slice_batches(texts, ENCODE_BATCH_BYTES):
        new_ids, doc_ends = encoder.encode(batch["text"])
        is_end = np.pad(is_end, (0, len(new_ids)))
        is_end[len(ids) + doc_ends - 1] = True
        ids = np.append(ids, new_ids)
        doc_ids = np.append(doc_ids, batch["doc_id"])
        while len(ids) >= batch_tokens:
            n_complete_docs = np.count_nonzero(is_end[:batch_tokens])
            yield _build_sequence_batch(
                ids[:batch_tokens],
                is_end[:batch_tokens],
                doc_ids[:n_complete_docs],
                seq_len,
            )
            ids = ids[batch_tokens:]
            is_end = is_end[batch_tokens:]
            doc_ids = doc_ids[n_complete_docs:]
    if len(ids):
        yield _build_sequence_batch(ids, is_end, doc_ids, seq_len)


def write_sequences(
    docs: DataFrame,
    directory: str,
    end_id: int,
    tokenizer_file: str | None = None,
    sequence_length: int = 2048,
    text_bytes_per_file: int = 128 << 20,
) -> None:
    """Tokenize every document, append ``end_id`` and write the ids to ``directory`` in ascending ``doc_id`` order.

    A null or empty text produces only the end id. Rows with a null id are dropped, duplicate ids keep the
    lexicographically greatest text, other columns are ignored, and empty input produces an empty manifest.

    Each task attempt writes a uniquely named file, and only the attempts that Spark commits appear in the manifest.
    A lost executor or a speculative task can therefore leave an orphan file, but never a corrupt or duplicate entry.
    The write fails if the directory already has a manifest.
    """
    spark = docs.sparkSession
    texts = document_texts(docs)
    directory, tokenizer = qualify_path(spark, directory), broadcast_tokenizer(
        spark, tokenizer_file
    )

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packed = _pack_sequences(
            batches, Encoder(tokenizer.value, end_id), sequence_length
        )
        if (first_batch := next(packed, None)) is None:
            return
        partition_id = TaskContext.get().partitionId()
        name = f"sequences/part-{partition_id:06d}-{uuid.uuid4().hex}.arrow"
        entry = {
            "part": partition_id,
            "file": name,
            "n_documents": 0,
            "n_tokens": 0,
            "n_sequences": 0,
        }
        with open_for_writing(f"{directory}/{name}") as sink, pa.ipc.new_file(
            sink, first_batch.schema
        ) as writer:
            for batch in chain([first_batch], packed):
                writer.write_batch(batch)
                entry["n_documents"] += len(batch["doc_ids"].values)
                entry["n_tokens"] += batch["attention_mask"].values.true_count
                entry["n_sequences"] += len(batch)
        yield pa.RecordBatch.from_pylist([entry])

    cores = spark.sparkContext.defaultParallelism
    n_files = cores * max(
        1, math.ceil(corpus_bytes(texts) / text_bytes_per_file / cores)
    )
    sorted_texts = texts.repartitionByRange(n_files, "doc_id").sortWithinPartitions(
        "doc_id"
    )
    sorted_texts.mapInArrow(write_partition, _MANIFEST_SCHEMA).hint(
        "rebalance"
    ).write.parquet(f"{directory}/manifest")


def read_manifest(spark: SparkSession, directory: str) -> DataFrame:
    """Return the ``path``, counts, and ``first_token`` and ``first_sequence`` offsets of each file in the manifest."""
    files = spark.read.schema(_MANIFEST_SCHEMA).parquet(f"{directory}/manifest")
    files = files.withColumn("segment", F.floor(F.col("part") / _FILES_PER_SEGMENT))
    prefix_sums = {
        "first_token": F.col("n_tokens"),
        "first_sequence": F.col("n_sequences"),
    }
    path = F.concat(F.lit(qualify_path(spark, directory) + "/"), "file")
    return (
        prefix_scan(files, [], "segment", ["part"], prefix_sums)
        .withColumn("path", path)
        .drop("segment", "file")
    )


class SequenceFile:
    """Random-access reader for one file. For local files, token ids are zero-copy views of the memory map."""

    def __init__(self, path: str) -> None:
        self._reader = pa.ipc.open_file(open_for_reading(path))

    def __len__(self) -> int:
        last_index = self._reader.num_record_batches - 1
        return last_index * SEQUENCES_PER_BATCH + len(
            self._reader.get_batch(last_index)
        )

    def __getitem__(self, index: int) -> dict[str, np.ndarray]:
        """Return the columns of the sequence at ``index``."""
        batch_index, row = divmod(range(len(self))[index], SEQUENCES_PER_BATCH)
        batch = self._reader.get_batch(batch_index)
        return {
            name: batch[name][row].values.to_numpy(zero_copy_only=False)
            for name in batch.schema.names
        }

    def documents(self, first_token: int = 0) -> Iterator[pa.RecordBatch]:
        """Yield batches of the file's documents in order, with the ``read_documents`` schema."""
        ids = np.zeros(0, "<u4")
        for batch_index in range(self._reader.num_record_batches):
            batch = self._reader.get_batch(batch_index)
            new_ids, is_token, is_end, doc_ids = (
                column.values.to_numpy(False) for column in batch.columns
            )
            bounds = np.append(0, len(ids) + np.flatnonzero(is_end) + 1)
            ids = np.append(ids, new_ids[is_token])
            id_bytes = binary_array(ids, bounds * ids.itemsize).cast(pa.binary())
            yield pa.record_batch(
                {
                    "doc_id": doc_ids,
                    "start": first_token + bounds[:-1],
                    "n_tokens": np.diff(bounds),
                    "ids": id_bytes,
                }
            )
            ids = ids[bounds[-1] :]
            first_token = first_token + bounds[-1]


def read_documents(spark: SparkSession, directory: str) -> DataFrame:
    """Read the sequence files in ``directory`` back as one row per document.

    Returns:
        ``doc_id``; ``start``, the number of tokens in all earlier documents; ``n_tokens``, including the end id; and
        ``ids``, as little-endian unsigned 32-bit integers.
    """

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for entry in batch.to_pylist():
                yield from SequenceFile(entry["path"]).documents(entry["first_token"])

    files = (
        read_manifest(spark, directory)
        .select("path", "first_token")
        .repartition(task_count(spark), "path")
    )
    return files.mapInArrow(
        read_partition, "doc_id long, start long, n_tokens long, ids binary"
    )

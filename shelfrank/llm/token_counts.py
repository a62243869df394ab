"""Per-document token counts for flat, unindexed token files.

Each file is a sequence of token ids with a separator id after each document. Files are split into blocks that are
scanned for separators independently, so even a single large file is parallelized across the cluster. A prefix scan then
gives each block the number of preceding documents and the end offset of the last one, which resolves documents that
cross block boundaries.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfrank.llm.grouping import prefix_scan, task_count
from shelfrank.llm.shared_files import open_for_reading
from shelfrank.workspace import materialize

_BLOCKS_PER_SEGMENT = 1024


def list_token_files(spark: SparkSession, path: str) -> DataFrame:
    """List the ``path`` and ``length`` of files in a directory or matching a glob, without reading their contents."""
    return spark.read.format("binaryFile").load(path).select("path", "length")


def count_tokens(
    files: DataFrame, separator: int, dtype: str = "<u2", block_tokens: int = 1 << 21
) -> DataFrame:
    """Find document boundaries in flat token files and count the tokens per document.

    Consecutive separators produce an empty document. Tokens after a file's last separator form a document with
    ``terminated`` set to false, and trailing bytes that don't form a complete id are ignored. Empty files produce no
    documents. Duplicate paths are read once, and rows with a null path or length are skipped.

    Args:
        files: ``path`` and ``length`` in bytes, as returned by ``list_token_files``. Other columns are ignored.
        dtype: NumPy dtype of the token ids.
        block_tokens: Number of tokens scanned per block. Does not affect the result.

    Returns:
        One row per document: ``path``; ``document``, its zero-based index in the file; ``start``, its token offset in
        the file; ``n_tokens``, excluding the separator; and ``terminated``.
    """
    bytes_per_token = np.dtype(dtype).itemsize
    if not 0 <= separator <= np.iinfo(dtype).max:
        raise ValueError(f"the separator {separator} is not an id of type {dtype}")

    def find_document_ends(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_index, block in enumerate(batch.to_pylist()):
                start = block["block"] * block_tokens
                stop = min(start + block_tokens, block["n_ids"])
                with open_for_reading(block["path"]) as file:
                    file.seek(start * bytes_per_token)
                    is_separator = (
                        np.frombuffer(
                            file.read_buffer((stop - start) * bytes_per_token), dtype
                        )
                        == separator
                    )
                ends = start + np.flatnonzero(is_separator) + 1
                if stop == block["n_ids"] and not is_separator[-1]:
                    ends = np.append(ends, stop + 1)
                yield batch[row_index : row_index + 1].append_column(
                    "ends", pa.array([ends], pa.list_(pa.int64()))
                )

    file_sizes = (
        files.select("path", F.expr(f"length DIV {bytes_per_token} AS n_ids"))
        .dropna()
        .groupBy("path")
    )
    file_sizes = file_sizes.agg(F.max("n_ids").alias("n_ids")).filter("n_ids > 0")
    blocks = file_sizes.withColumn(
        "block", F.expr(f"explode(sequence(0L, (n_ids - 1) DIV {block_tokens}))")
    )
    blocks = blocks.repartition(task_count(files.sparkSession), "path", "block")
    blocks_with_ends = materialize(
        blocks.mapInArrow(
            find_document_ends, "path string, n_ids long, block long, ends array<long>"
        )
    )

    blocks_with_offsets = prefix_scan(
        blocks_with_ends.withColumn(
            "segment", F.expr(f"block DIV {_BLOCKS_PER_SEGMENT}")
        ),
        within=["path"],
        segment="segment",
        order=["block"],
        sums={"documents_before": F.size("ends")},
        maxima={"open_since": F.array_max("ends")},
    )
    starts = F.expr("slice(array_prepend(ends, open_since), 1, size(ends))")
    spans = F.arrays_zip(starts.alias("start"), F.col("ends").alias("end"))
    return blocks_with_offsets.select(
        "path", "n_ids", "documents_before", F.posexplode(spans).alias("place", "span")
    ).selectExpr(
        "path",
        "documents_before + place AS document",
        "span.start AS start",
        "span.end - span.start - 1 AS n_tokens",
        "span.end <= n_ids AS terminated",
    )

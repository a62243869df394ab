"""Small test corpora and helpers for loading them. All texts are synthetic."""

from __future__ import annotations

import os
import random

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from tokenizers import Tokenizer

from tests.comparison import data_dir
from tests.llm.brute_force import Corpus

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "ONE",
    "no\xa0break space \x00 \x1f é É 漢字 🙂",
    "a" * 700,
    "ab " * 300,
    "\x00" * 250,
    "line\nline\n line\nline\r\n\n\n \n \nline",
]

# Output and intermediate column names used by the operators, plus one name that needs quoting.
CONFLICTING_COLUMN_NAMES = (
    "kept n_words spans start end key node group Size shard slot row segment item_id draw place cutoff _row a.b"
).split()


def random_text(rng: random.Random, n_words: int, vocabulary: int = 5_000) -> str:
    """Generate a text of random words, some containing non-ASCII letters."""
    return " ".join(
        f"{'wöW'[word_id % 3]}{word_id}"
        for word_id in rng.choices(range(vocabulary), k=n_words)
    )


def make_overlapping_corpus(
    seed: int, n_documents: int = 60, vocabulary: int = 5_000
) -> Corpus:
    """Build a corpus whose documents share passages of varying lengths.

    Each edge-case text is included twice. Document ids are shuffled and may be negative.
    """
    rng = random.Random(seed)
    passages = [
        random_text(rng, n_words, vocabulary) for n_words in (3, 12, 13, 14, 17, 30, 70)
    ]
    texts = [
        rng.choice([" ", "\n", "  "]).join(
            rng.choice(
                [rng.choice(passages), random_text(rng, rng.randrange(25), vocabulary)]
            )
            for _ in range(rng.randrange(7))
        )
        for _ in range(n_documents)
    ]
    texts += 2 * EDGE_CASE_TEXTS + texts[:5]
    return dict(zip(rng.sample(range(-50, 1_000), len(texts)), texts, strict=True))


def create_corpus_df(
    spark: SparkSession, corpus: Corpus, n_partitions: int = 3
) -> DataFrame:
    columns = {
        "doc_id": pa.array(corpus.keys(), pa.int64()),
        "text": pa.array(corpus.values(), pa.string()),
    }
    return spark.createDataFrame(pa.table(columns)).repartition(n_partitions, "doc_id")


def collect_by_doc_id(df: DataFrame, *columns) -> dict[int, tuple]:
    """Collect ``columns`` (default: all non-key columns) into a dict keyed by ``doc_id``, which must be unique."""
    rows = (df.select("doc_id", *columns) if columns else df).toArrow().to_pylist()
    rows_by_id = {row.pop("doc_id"): tuple(row.values()) for row in rows}
    assert len(rows_by_id) == len(rows)
    return rows_by_id


def read_sample_table(scale: str, name: str, *columns: str) -> list[tuple]:
    table = pq.read_table(f"{data_dir(scale)}/{name}.parquet", columns=list(columns))
    return [tuple(row.values()) for row in table.to_pylist()]


def read_sample_corpus(scale: str) -> Corpus:
    return dict(read_sample_table(scale, "documents", "doc_id", "text"))


def get_tokenizer_path(name: str = "byte_bpe_50k.json") -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def load_test_tokenizer(name: str = "byte_bpe_50k.json") -> Tokenizer:
    return Tokenizer.from_file(get_tokenizer_path(name))

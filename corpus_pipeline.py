"""Build training shards from raw documents: filter, deduplicate, decontaminate, mix and shard.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the directory containing the ``documents``, ``labels`` and
``benchmark`` tables. Every stage except the last returns a subset of the rows of ``docs`` with the same schema.

Every stage drops rows with a null ``doc_id`` and deduplicates on ``doc_id``, keeping the row with the greatest text.
Nulls in other columns and extra columns of any name pass through, and empty input produces empty output.

    spark-submit --conf spark.checkpoint.dir=SHARED_FOLDER corpus_pipeline.py TABLES SHARDS
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession

from shelfrank.llm.corpus import exclude_documents
from shelfrank.llm.decontamination import find_contamination
from shelfrank.llm.mixing import select_mixed_documents
from shelfrank.llm.near_duplicates import group_near_duplicates
from shelfrank.llm.quality import filter_by_quality
from shelfrank.llm.queries import N_SHARDS, train_line_model
from shelfrank.llm.sharding import shard_documents
from shelfrank.session import create_cluster_session
from shelfrank.sources.tables import read_table_parallel, read_table
from shelfrank.workspace import new_work_path


def keep_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are too short, repetitive or mostly boilerplate. Null and empty texts count as too short."""
    return filter_by_quality(docs, train_line_model(spark, sf_dir))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the smallest id in each group that shares 80% of its five-word shingles. Texts without words are all kept."""
    return exclude_documents(docs, group_near_duplicates(docs).filter("NOT kept"))


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with 5% or more of their words in benchmark passages. Texts without words are kept."""
    return exclude_documents(
        docs,
        find_contamination(docs, read_table(spark, sf_dir, "benchmark")).filter(
            "contaminated"
        ),
    )


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Select the largest mixture with temperature-scaled source weights. Null sources are treated as one source."""
    return select_mixed_documents(docs)


def shard(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add ``size``, ``shard`` and ``slot`` columns, overwriting any existing columns with those names."""
    return shard_documents(docs, N_SHARDS)


STAGES = [
    ("quality", keep_quality),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("mixing", mix),
    ("sharding", shard),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each stage's output as Parquet in the shared directory."""
    docs = read_table_parallel(spark, sf_dir, "documents")
    work_dir = new_work_path(spark, "corpus")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{work_dir}/{name}")
        docs = spark.read.parquet(f"{work_dir}/{name}")
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(
        description="Turn raw documents into training shards."
    )
    parser.add_argument(
        "tables",
        help="the folder with documents.parquet, labels.parquet and benchmark.parquet",
    )
    parser.add_argument(
        "shards", help="a new folder, which gets one subfolder per shard"
    )
    args = parser.parse_args()
    run(create_cluster_session("corpus pipeline"), args.tables).write.partitionBy(
        "shard"
    ).parquet(args.shards)


if __name__ == "__main__":
    main()

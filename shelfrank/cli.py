"""Command-line interface: ``python -m shelfrank <command>``."""

from __future__ import annotations

import argparse
import logging
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from shelfrank.indexes.text import open_document_store
from shelfrank.indexes.vectors import open_vector_store
from shelfrank.models.lexical import CoverageScorer, HashingEncoder
from shelfrank.models.pretrained import encoder_from_files, scorer_from_files
from shelfrank.operators.inference import EncoderLoader, ScorerLoader
from shelfrank.operators.query_strings import query_string_hits
from shelfrank.plans import indexing, search
from shelfrank.queries import catalog, hybrid, relevance, text, vectors
from shelfrank.schema import (
    DEFAULT_LOCALE,
    DEFAULT_TEXT_K,
    UPDATE_MESSAGE_SCHEMA,
    DEFAULT_VECTOR_K,
)
from shelfrank.session import create_cluster_session, create_local_session
from shelfrank.sources.store import Store
from shelfrank.sources.tables import load_english_stop_words, collect_stop_words
from shelfrank.sources.topics import read_parquet_stream, read_kafka_updates
from shelfrank.streaming import products

_JOB_GROUPS = {
    "catalog": catalog,
    "text": text,
    "vectors": vectors,
    "hybrid": hybrid,
    "relevance": relevance,
}
_METHODS = ("products", "rrf", "interleave", "rerank", "text", "query-string", "vector")
_MAX_DISPLAY_ROWS = 50


def _get_encoder_loader(spark: SparkSession, args: argparse.Namespace) -> EncoderLoader:
    return (
        encoder_from_files(spark, *args.encoder, on_executors=args.on_executors)
        if args.encoder
        else HashingEncoder
    )


def _get_scorer_loader(spark: SparkSession, args: argparse.Namespace) -> ScorerLoader:
    return (
        scorer_from_files(spark, *args.scorer, on_executors=args.on_executors)
        if args.scorer
        else CoverageScorer
    )


def _load_stop_words(spark: SparkSession, args: argparse.Namespace) -> frozenset[str]:
    return (
        collect_stop_words(spark.read.parquet(args.stop_words))
        if args.stop_words
        else load_english_stop_words()
    )


def _write_or_show(
    df: DataFrame, output_path: str | None, order_by: Sequence[str] = ()
) -> None:
    if output_path:
        df.write.parquet(output_path)
    else:
        (df.orderBy(*order_by) if order_by else df).show(_MAX_DISPLAY_ROWS, truncate=40)


def _build_indexes(spark: SparkSession, args: argparse.Namespace) -> None:
    """Build a text index and a vector index from listing files."""
    options = {"replace": args.replace, "limit": args.limit, "recall": args.recall}
    report = indexing.build_indexes(
        spark,
        args.source,
        args.target,
        args.locale,
        _get_encoder_loader(spark, args),
        **options,
    )
    print(
        f"Rejected {report.rejected} lines, prepared {report.prepared} products and indexed {report.indexed}."
    )


def _build_card_index(spark: SparkSession, args: argparse.Namespace) -> None:
    """Embed each listing's product card and load it into a vector index."""
    count = indexing.build_card_index(
        spark, args.source, args.target, args.locale, _get_encoder_loader(spark, args)
    )
    print(f"Made {count} product cards.")


def _batch_index(spark: SparkSession, args: argparse.Namespace) -> None:
    """Upsert listing files into a store, with stop words removed."""
    indexing.batch_index(
        spark, args.source, args.target, _load_stop_words(spark, args), args.locale
    )


def _run_queries(
    spark: SparkSession, args: argparse.Namespace, queries: DataFrame
) -> DataFrame:
    indexes = indexing.Indexes(spark, args.indexes)
    if args.method == "text":
        return search.text_search(indexes.text.open(), queries, args.text_hits)
    if args.method == "query-string":
        return query_string_hits(indexes.text.open(), queries, args.text_hits)
    if "embedding" not in queries.columns:
        queries = search.encode_queries(
            indexes.vectors, queries, _get_encoder_loader(spark, args)
        )
    if args.method == "vector":
        return search.vector_search(indexes.vectors, queries, k=args.vector_hits).hits
    hybrid_args = (
        indexes.text.open(),
        indexes.vectors.open(),
        queries,
        args.vector_hits,
        args.text_hits,
    )
    if args.method == "products":
        return search.product_search(*hybrid_args).hits
    if args.method == "rerank":
        return search.hybrid_rerank(*hybrid_args, _get_scorer_loader(spark, args))
    return (
        search.hybrid_rrf(*hybrid_args)
        if args.method == "rrf"
        else search.hybrid_interleave(*hybrid_args)
    )


def _search(spark: SparkSession, args: argparse.Namespace) -> None:
    """Answer queries from the indexes that build-indexes wrote."""
    if args.queries:
        queries = spark.read.parquet(args.queries)
    else:
        queries = spark.createDataFrame(
            list(enumerate(args.query, 1)), "query_id bigint, query_text string"
        )
    _write_or_show(
        _run_queries(spark, args, queries), args.output, ["query_id", "rank"]
    )


def _stream_updates(spark: SparkSession, args: argparse.Namespace) -> None:
    """Apply streaming updates to a product store or a text index."""
    messages = (
        read_kafka_updates(spark, *args.kafka)
        if args.kafka
        else read_parquet_stream(spark, args.folder, UPDATE_MESSAGE_SCHEMA)
    )
    options = {
        "progress": args.progress,
        "stop_words": _load_stop_words(spark, args),
        "interval": args.interval,
    }
    if args.load:
        stream = products.index_and_stream_updates(
            args.load, messages, args.store, locale=args.locale, **options
        )
    elif args.vectors:
        stores = open_document_store(spark, args.store), open_vector_store(
            spark, args.vectors
        )
        stream = products.stream_updates_with_vectors(
            messages, *stores, load_encoder=_get_encoder_loader(spark, args), **options
        )
    else:
        stream = products.follow_updates(
            messages, open_document_store(spark, args.store), **options
        )
    stream.awaitTermination()


def _compact(spark: SparkSession, args: argparse.Namespace) -> None:
    """Compact a store's accumulated changes to restore read performance."""
    Store(spark, args.store).compact()


def _run_job(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a built-in job on a directory of catalog tables."""
    _write_or_show(args.job(spark, args.data_dir, *args.files), args.output)


def _resolve_job(name: str) -> Callable[[SparkSession, str], DataFrame]:
    group, _, function_name = name.partition(".")
    job = getattr(_JOB_GROUPS.get(group), function_name, None)
    if not callable(job):
        raise argparse.ArgumentTypeError(
            f"there is no job {name}; the groups are {', '.join(_JOB_GROUPS)}"
        )
    return job


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="shelfrank", description="Hybrid product search as Spark jobs."
    )
    parser.add_argument(
        "--local",
        type=int,
        metavar="CORES",
        help="run on this machine, not through spark-submit",
    )
    parser.add_argument(
        "--on-executors",
        action="store_true",
        help="model paths are local to every executor",
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    model_file_options = {"nargs": 2, "metavar": ("ONNX", "TOKENIZER")}
    shared_arguments = {
        "source": {"help": "a folder or a pattern of JSON Lines files"},
        "target": {"help": "the folder to write to"},
        "store": {"help": "the folder of a store"},
        "--locale": {"default": DEFAULT_LOCALE},
        "--encoder": {
            **model_file_options,
            "help": "a sentence model; by default terms are hashed",
        },
        "--scorer": {
            **model_file_options,
            "help": "a query-passage model; by default term coverage",
        },
        "--stop-words": {
            "help": "a Parquet table with a column 'word'; by default Spark's English list"
        },
        "--output": {"help": "write Parquet here in place of showing the first rows"},
    }

    def add_command(
        name: str, handler: Callable, *arguments: str
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for argument in arguments:
            subparser.add_argument(argument, **shared_arguments[argument])
        return subparser

    index_parser = add_command(
        "build-indexes", _build_indexes, "source", "target", "--locale", "--encoder"
    )
    index_parser.add_argument(
        "--replace", action="store_true", help="replace an existing text index"
    )
    index_parser.add_argument(
        "--limit", type=int, help="index only the first so many products, as a trial"
    )
    index_parser.add_argument(
        "--recall",
        type=float,
        help="index vectors approximately, to find this share of the true hits",
    )
    add_command(
        "build-card-index",
        _build_card_index,
        "source",
        "target",
        "--locale",
        "--encoder",
    )
    add_command(
        "batch-index", _batch_index, "source", "target", "--locale", "--stop-words"
    )

    search_parser = add_command("search", _search, "--encoder", "--scorer", "--output")
    search_parser.add_argument("indexes", help="the target of build-indexes")
    query_group = search_parser.add_mutually_exclusive_group(required=True)
    query_group.add_argument(
        "--query", action="append", help="a query text; may be repeated"
    )
    query_group.add_argument(
        "--queries",
        help="a Parquet table of query_id, query_text and, if known, embedding",
    )
    search_parser.add_argument("--method", choices=_METHODS, default=_METHODS[0])
    search_parser.add_argument("--vector-hits", type=int, default=DEFAULT_VECTOR_K)
    search_parser.add_argument("--text-hits", type=int, default=DEFAULT_TEXT_K)

    stream_parser = add_command(
        "follow-updates",
        _stream_updates,
        "store",
        "--locale",
        "--encoder",
        "--stop-words",
    )
    stream_parser.add_argument(
        "progress", help="the folder in which the stream saves its progress"
    )
    source_group = stream_parser.add_mutually_exclusive_group(required=True)
    source_group.add_argument("--kafka", nargs=2, metavar=("SERVERS", "TOPIC"))
    source_group.add_argument(
        "--folder", help="a folder in which Parquet files of messages arrive"
    )
    mode_group = stream_parser.add_mutually_exclusive_group()
    mode_group.add_argument(
        "--load",
        metavar="PATTERN",
        help="first load these listing files, unless the store exists",
    )
    mode_group.add_argument("--vectors", help="also keep this vector index current")
    stream_parser.add_argument(
        "--interval",
        help="keep running, with a batch at this interval, such as '1 minute'",
    )

    add_command("compact", _compact, "store")
    job_parser = add_command("job", _run_job, "--output")
    job_parser.add_argument(
        "job",
        type=_resolve_job,
        help="a function of shelfrank.queries, such as text.term_stats",
    )
    job_parser.add_argument("data_dir", help="the folder of the catalog tables")
    job_parser.add_argument(
        "files",
        nargs="*",
        help="for a job that runs a pretrained model: its ONNX file and tokenizer",
    )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run the selected command."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(message)s")
    args.run(
        create_local_session(args.local) if args.local else create_cluster_session(),
        args,
    )

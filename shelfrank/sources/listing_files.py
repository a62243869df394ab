"""Read listing feeds from JSON Lines files, usually gzipped."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from shelfrank.functions.json_objects import object_entries, parse_object
from shelfrank.functions.text import strip
from shelfrank.schema import LISTING_SCHEMA
from shelfrank.sources.store import Table
from shelfrank.workspace import materialize

# Columns that define the load order. Deduplication keeps the last listing for each id.
LOAD_ORDER = ("file_name", "position")

# Dead-letter table for lines rejected during a load. A reloaded file's rejected lines replace its previous ones.
REJECTED_LINES = Table("rejected_lines", key=("file_name",))

# Captures the file name, plus the part file name if the file was written as a directory of part files.
_FILE_AND_PART_PATTERN = r"/([^/]*(?=/part-[^/]*$)|[^/]*$)/?(.*)"


def read_lines(spark: SparkSession, source: str) -> DataFrame:
    """Read the lines of a directory or glob pattern as ``(file_name, position, json_line)``.

    ``position`` orders the lines within a file. Gzip files are not splittable, so the lines are rebalanced
    right after reading. A very large file may also be supplied as a Spark-style directory of ``part-*``
    files with the same name; the parts are read in parallel and treated as a single file.
    """
    raw_df = spark.read.text(source, lineSep="\n", recursiveFileLookup=True)
    path = F.url_decode(
        F.replace(F.col("_metadata.file_path"), F.lit("+"), F.lit("%2B"))
    )
    path_suffix = F.concat(F.lit("/"), F.substring_index(path, "/", -2))
    position = F.struct(
        F.regexp_extract(path_suffix, _FILE_AND_PART_PATTERN, 2).alias("part"),
        F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("row"),
    )
    lines = raw_df.select(
        F.regexp_extract(path_suffix, _FILE_AND_PART_PATTERN, 1).alias("file_name"),
        position.alias("position"),
        F.col("value").alias("json_line"),
    )
    return lines.hint("rebalance")


def parse_lines(lines: DataFrame, require_id: bool = True) -> DataFrame:
    """Parse each line into the listing columns and add a rejection ``reason``, which is null for valid lines."""
    parsed = lines.withColumn("listing", parse_object("json_line", LISTING_SCHEMA))
    parse_error = (
        F.when(strip("json_line") == "", "blank")
        .when(object_entries("json_line").isNull(), "not_a_json_object")
        .otherwise("wrong_schema")
    )
    reason = F.when(F.col("listing").isNull(), parse_error)
    if require_id:
        reason = reason.when(F.col("listing.item_id").isNull(), "no_item_id")
    return parsed.select(*lines.columns, "listing.*", reason.alias("reason"))


@dataclass(frozen=True)
class ListingBatch:
    """A batch of input lines, split into typed ``listings`` and ``rejected`` lines with their rejection reason."""

    listings: DataFrame
    rejected: DataFrame
    n_listings: int
    n_rejected: int


def read_listing_batch(
    spark: SparkSession,
    source: str,
    transform: Callable[[DataFrame], DataFrame] = lambda df: df,
    require_id: bool = True,
) -> ListingBatch:
    """Read and parse a directory or glob pattern in a single pass. Invalid lines never fail the load.

    Args:
        transform: Prunes the parsed lines to what the load needs before they are checkpointed. It must preserve
            rejected lines. After this step, only rejected lines retain their ``json_line``.
    """
    is_valid = F.isnull("reason")
    observation = Observation()
    lines = transform(parse_lines(read_lines(spark, source), require_id))
    lines = lines.withColumn("json_line", F.when(~is_valid, F.col("json_line")))
    lines = materialize(
        lines.observe(
            observation,
            F.count_if(is_valid).alias("good"),
            F.count("reason").alias("bad"),
        )
    )
    return ListingBatch(
        listings=lines.filter(is_valid).drop("reason", "json_line"),
        rejected=lines.filter(~is_valid).select("file_name", "json_line", "reason"),
        n_listings=observation.get["good"],
        n_rejected=observation.get["bad"],
    )

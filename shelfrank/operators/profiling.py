"""Data profiling for a batch of input files: JSON key types, locale coverage and per-file load outcomes."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfrank.functions.json_objects import key_types
from shelfrank.functions.text import null_to_empty, strip
from shelfrank.operators.catalog import flatten, with_missing_fields
from shelfrank.schema import ATTRIBUTES, DEFAULT_LOCALE
from shelfrank.workspace import materialize


def key_type_counts(lines: DataFrame) -> DataFrame:
    """Count lines and files per top-level key and JSON type, flagging keys with conflicting non-null types."""
    observed_types = lines.select("file_name", F.inline(key_types("json_line")))
    counts = observed_types.groupBy("json_key", "json_type").agg(
        F.count("*").alias("n_lines"), F.count_distinct("file_name").alias("n_files")
    )
    n_types = F.count_if(F.col("json_type") != "null").over(
        Window.partitionBy("json_key")
    )
    return counts.withColumn("has_conflict", n_types > 1)


def line_counts(parsed_lines: DataFrame, locale: str = DEFAULT_LOCALE) -> DataFrame:
    """Count the rejected, incomplete, prepared and indexed lines per file for an index load."""
    state = (
        F.when(F.col("reason").isNotNull(), "rejected")
        .when(F.size("missing") > 0, "incomplete")
        .otherwise("prepared")
    )
    validated = with_missing_fields(flatten(parsed_lines, locale))
    lines = materialize(validated.select("file_name", "item_id", state.alias("state")))
    counts = lines.groupBy("file_name").agg(
        F.count("*").alias("n_lines"),
        *(
            F.count_if(F.col("state") == name).alias(f"n_{name}")
            for name in ("rejected", "incomplete", "prepared")
        ),
    )
    # Files load in name order, so each product is indexed from the last file with a prepared line for it.
    source_files = (
        lines.filter(F.col("state") == "prepared")
        .groupBy("item_id")
        .agg(F.max("file_name").alias("file_name"))
    )
    indexed_counts = source_files.groupBy("file_name").agg(
        F.count("*").alias("n_indexed")
    )
    return counts.join(indexed_counts, "file_name", "left").fillna({"n_indexed": 0})


def locale_coverage(
    listings: DataFrame, attributes: Sequence[str] = ATTRIBUTES
) -> DataFrame:
    """Count values, blanks, listings and distinct items per locale and attribute. Missing language tags map to ''."""
    unpivoted = listings.unpivot("item_id", list(attributes), "attribute", "entries")
    non_null_entries = unpivoted.withColumn(
        "entries", F.filter("entries", lambda entry: entry["value"].isNotNull())
    )

    def count_values(locale: Column) -> Column:
        values = F.filter(
            "entries", lambda entry: null_to_empty(entry["language_tag"]) == locale
        )["value"]
        blanks = F.filter(values, lambda value: strip(value) == "")
        return F.struct(
            locale.alias("locale"),
            F.size(values).alias("n_values"),
            F.size(blanks).alias("n_blank"),
        )

    locales = F.array_distinct(
        F.transform("entries", lambda entry: null_to_empty(entry["language_tag"]))
    )
    per_listing = non_null_entries.select(
        "item_id", "attribute", F.inline(F.transform(locales, count_values))
    )
    coverage = per_listing.groupBy("locale", "attribute").agg(
        F.sum("n_values").alias("n_values"),
        F.sum("n_blank").alias("n_blank"),
        F.count("*").alias("n_listings"),
        F.count_distinct("item_id").alias("n_items"),
    )
    return coverage.withColumn(
        "listing_share", F.col("n_listings") / listings.select(F.count("*")).scalar()
    )

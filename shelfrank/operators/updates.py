"""Keyed partial updates: parse messages, compact them into patches and apply the patches.

For each product and field, the value with the highest ``(msg_partition, msg_offset)`` wins. That position is
stored as the field's *version*, so late, duplicate and replayed messages can't overwrite a newer value.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfrank.functions.json_objects import parse_object
from shelfrank.operators.partitioning import skew_aware_join
from shelfrank.schema import UPDATABLE_FIELDS, UPDATE_KEY, UPDATE_PAYLOAD_SCHEMA

MESSAGE_KEY = ("msg_partition", "msg_offset")
VERSION_COLUMNS = {field: f"{field}_version" for field in UPDATABLE_FIELDS}

_VERSION_TYPE = "struct<msg_partition: int, msg_offset: bigint>"


def parse_messages(messages: DataFrame) -> DataFrame:
    """Parse ``item_id`` and the updatable fields; set ``is_malformed`` unless the payload is one UTF-8 JSON object."""
    payload_text = F.try_validate_utf8(F.col("payload").cast("string"))
    return messages.withColumn(
        "update", parse_object(payload_text, UPDATE_PAYLOAD_SCHEMA)
    ).select(
        *messages.columns,
        F.col("update")[UPDATE_KEY].alias("item_id"),
        *(F.col("update")[field].alias(field) for field in UPDATABLE_FIELDS),
        F.col("update").isNull().alias("is_malformed"),
    )


def with_reject_reason(parsed: DataFrame, products: DataFrame) -> DataFrame:
    """Add a rejection ``reason`` column, which is null for messages that can be applied to ``products``."""
    known_ids = products.select("item_id", F.lit(True).alias("is_known"))
    reason = (
        F.when(F.col("is_malformed"), "malformed")
        .when(F.isnull("item_id"), "no_key")
        .when(F.isnull("is_known"), "unknown_key")
    )
    return (
        skew_aware_join(parsed, known_ids, ["item_id"], "left")
        .withColumn("reason", reason)
        .drop("is_known")
    )


def rejected_messages(parsed: DataFrame, products: DataFrame) -> DataFrame:
    """Return the distinct messages that can't be applied to ``products``, with their reason and original payload."""
    validated = with_reject_reason(
        parsed.select(*MESSAGE_KEY, "item_id", "is_malformed", "payload"), products
    )
    return (
        validated.filter(F.isnotnull("reason"))
        .select(*MESSAGE_KEY, "reason", "item_id", "payload")
        .distinct()
    )


def _latest_values() -> list[Column]:
    agg_exprs = []
    for field, version in VERSION_COLUMNS.items():
        position = f"if({field} IS NULL, NULL, struct({', '.join(MESSAGE_KEY)}))"
        agg_exprs += [
            F.expr(f"max_by({field}, {position}) AS {field}"),
            F.expr(f"max({position}) AS {version}"),
        ]
    return agg_exprs


def latest_patches(parsed: DataFrame) -> DataFrame:
    """Return one row per ``item_id`` with each field's latest value and version, or nulls if no message set it.

    Map-side partial aggregation means a hot key shuffles only one row per task.
    """
    return (
        parsed.filter(F.isnotnull("item_id")).groupBy("item_id").agg(*_latest_values())
    )


def compact_log(messages: DataFrame) -> DataFrame:
    """Compact a full log into its :func:`latest_patches`, with a count of distinct messages per product."""
    parsed = parse_messages(messages.select(*MESSAGE_KEY, "payload").distinct())
    by_product = parsed.filter(F.isnotnull("item_id")).groupBy("item_id")
    return by_product.agg(*_latest_values(), F.count("*").alias("n_messages"))


def with_versions(products: DataFrame) -> DataFrame:
    """Add any missing version columns to ``products``. A version is null until a message sets its field."""
    missing_columns = [
        version
        for version in VERSION_COLUMNS.values()
        if version not in products.columns
    ]
    return products.select(
        "*",
        *(
            F.lit(None).cast(_VERSION_TYPE).alias(version)
            for version in missing_columns
        ),
    )


def was_updated() -> Column:
    """Return a predicate that is true if a message has set any field of a product. Requires the version columns."""
    return reduce(or_, (F.isnotnull(version) for version in VERSION_COLUMNS.values()))


def apply_patches(products: DataFrame, patches: DataFrame) -> DataFrame:
    """Apply newer field values from ``patches`` and return only the updated products. No rows are inserted.

    The ``earlier`` struct holds the previous values of the updatable fields.
    """
    versioned = with_versions(products)
    updates = patches.select(
        "item_id",
        F.struct(*VERSION_COLUMNS.keys(), *VERSION_COLUMNS.values()).alias("patch"),
    )

    is_newer = {}
    column_exprs = {"earlier": F.struct(*UPDATABLE_FIELDS)}
    for field, version in VERSION_COLUMNS.items():
        is_newer[field] = (
            f"coalesce(patch.{version} > {version}, patch.{version} IS NOT NULL)"
        )
        column_exprs |= {
            column: F.expr(f"if({is_newer[field]}, patch.{column}, {column})")
            for column in (field, version)
        }
    patched = (
        versioned.join(updates, "item_id")
        .filter(" OR ".join(is_newer.values()))
        .withColumns(column_exprs)
    )
    return patched.select(*versioned.columns, "earlier")

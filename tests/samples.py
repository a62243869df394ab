"""Small synthetic catalogs, vectors and messages for tests."""

from __future__ import annotations

import gzip
import json
import math
import random
from collections.abc import Iterable, Sequence
from datetime import UTC, datetime, timedelta
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from shelfrank.schema import LISTING_SCHEMA, SEARCH_FIELDS

PRODUCT_SCHEMA = ", ".join(f"{field} string" for field in SEARCH_FIELDS)
QUERY_SCHEMA = "query_id bigint, query_text string"

FURNITURE_PRODUCTS = [
    (
        "B1",
        "Acme",
        "Oak Kitchen Table",
        "table dining",
        "Seats four Solid oak",
        "A table for the kitchen.",
    ),
    ("B2", "Acme", "Kitchen Stool Bar Stool", "stool", "Fits under a table", None),
    ("B3", "Lumo", "Table Lamp", "lamp light", "Warm light", ""),
]

STOP_WORDS = frozenset(["a", "and", "for", "is", "it", "of", "the"])
START_TIME = datetime(2025, 3, 1, tzinfo=UTC)

_VOCABULARY = "the a oak table lamp and kitchen stool café tall 10 100 20 pine lamps cable tablet уют sofa soap".split()


def table(
    spark: SparkSession, rows: Iterable[Sequence | dict], schema: str | StructType
) -> DataFrame:
    """Create a DataFrame from tuples or dicts."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row, strict=True))
        for row in rows
    ]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def collect_sorted_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as tuples, sorted with nulls last."""
    rows = [tuple(row) for row in (df.select(*columns) if columns else df).collect()]
    return sorted(rows, key=lambda row: [(value is None, value) for value in row])


def create_query_df(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Create a query DataFrame with sequential IDs starting at 0."""
    return table(spark, enumerate(texts), QUERY_SCHEMA)


def random_products(count: int, seed: int = 0) -> list[tuple]:
    """Generate products from a small vocabulary. A third are duplicates; some texts are null, blank or very long."""
    rng = random.Random(seed)

    def generate_text() -> str | None:
        words = rng.choices(
            _VOCABULARY,
            [1 / rank for rank in range(1, len(_VOCABULARY) + 1)],
            k=rng.randint(1, 8),
        )
        return rng.choice(
            [" ".join(words)] * 5 + [", ".join(words).upper(), None, "", " ?! "]
        )

    duplicate_fields = ("Acme", "oak table", "table", "the table and the lamp", None)
    rows = [
        (
            f"P{i:04d}",
            *(
                duplicate_fields
                if i % 3 == 0
                else [generate_text() for _ in duplicate_fields]
            ),
        )
        for i in range(count)
    ]
    return [
        *rows,
        ("long", None, None, None, None, "the oak " * 5000 + "needle"),
        ("", None, None, "sofa", None, None),
    ]


def clustered_vectors(count: int, dimension: int = 16, seed: int = 0) -> np.ndarray:
    """Generate vectors clustered around eight fixed centroids."""
    centroids = np.random.default_rng(99).normal(size=(8, dimension))
    rng = np.random.default_rng(seed)
    return (
        centroids[rng.integers(8, size=count)]
        + rng.normal(scale=0.35, size=(count, dimension))
    ).astype(np.float32)


def invalid_vectors(dimension: int) -> dict[str, list | None]:
    """Return one example of each kind of invalid vector, keyed by case name."""
    prefix = [1.0] * (dimension - 1)
    invalid_values = {"nan": math.nan, "inf": math.inf, "-inf": -math.inf, "hole": None}
    return {"null": None, "empty": [], "short": prefix, "zero": [0.0] * dimension} | {
        name: [*prefix, value] for name, value in invalid_values.items()
    }


def localized_values(*values: str | None, tag: str | None = "en_US") -> list[dict]:
    """Build localized attribute entries with the given language tag."""
    return [{"language_tag": tag, "value": value} for value in values]


def listing(item_id: str | None, name: str, **overrides: object) -> dict:
    """Build a listing with all required attributes, then apply ``overrides``."""
    defaults = {
        "brand": "Acme",
        "item_name": name,
        "item_keywords": "the furniture",
        "bullet_point": "Solid",
    }
    return {
        "item_id": item_id,
        **{attribute: localized_values(text) for attribute, text in defaults.items()},
        **overrides,
    }


def create_listing_df(spark: SparkSession, listings: Sequence[dict]) -> DataFrame:
    """Create a listing DataFrame with ``load_no`` 10, 20, etc., and rows in reverse order."""
    rows = [{**row, "load_no": 10 * i} for i, row in enumerate(listings, 1)]
    return table(
        spark, reversed(rows), StructType([*LISTING_SCHEMA]).add("load_no", "long")
    )


def write_gzipped_jsonl(path: Path, lines: Iterable[dict | str]) -> None:
    """Write a gzipped JSON Lines file."""
    path.parent.mkdir(parents=True, exist_ok=True)
    with gzip.open(path, "wt", encoding="utf-8") as file:
        file.writelines(
            (line if isinstance(line, str) else json.dumps(line)) + "\n"
            for line in lines
        )


def message(
    offset: int, payload: dict | bytes | None, partition: int = 0, minute: int = 0
) -> tuple:
    """Build a message row for the update topic."""
    payload_bytes = (
        json.dumps(payload).encode() if isinstance(payload, dict) else payload
    )
    return (
        offset,
        partition,
        None,
        payload_bytes,
        START_TIME + timedelta(minutes=minute),
    )

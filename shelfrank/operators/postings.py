"""Build inverted index postings and statistics from documents.

Postings are computed within each document's row, so building them needs no shuffle, and a term that occurs in
every product does not cause skew.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfrank.functions.text import terms
from shelfrank.schema import SEARCH_FIELDS

# Sentinel term for field-level totals. Real terms are never empty, so it cannot collide with one.
_FIELD_TOTAL_TERM = ""

# 2^14 HyperLogLog registers give a standard error of 0.8%.
_SKETCH_BITS = 14


def field_texts(
    documents: DataFrame,
    fields: Sequence[str] = SEARCH_FIELDS,
    extra_cols: Sequence[str] = (),
) -> DataFrame:
    """Unpivot ``fields`` into one ``(item_id, field, text)`` row per non-null value."""
    pairs = [f"'{field}', `{field}`" for field in fields] or ["'', string(NULL)"]
    texts = documents.selectExpr(
        *extra_cols,
        "item_id",
        f"stack({len(pairs)}, {', '.join(pairs)}) AS (field, text)",
    )
    return texts.filter("text IS NOT NULL")


def analyze(
    documents: DataFrame,
    fields: Sequence[str] = SEARCH_FIELDS,
    extra_cols: Sequence[str] = (),
) -> DataFrame:
    """Tokenize each field into ``terms`` with token count ``dl``, dropping fields that have no terms."""
    # Exploding a single-element array prevents Catalyst from tokenizing again for the filter.
    tokenized = F.explode(F.array(terms("text"))).alias("terms")
    analyzed = field_texts(documents, fields, extra_cols).select(
        *extra_cols, "item_id", "field", tokenized
    )
    return analyzed.selectExpr("*", "size(terms) AS dl").filter("dl > 0")


def build_postings(analyzed: DataFrame, term_filter: str = "true") -> DataFrame:
    """Explode each row's ``terms`` into one row per distinct ``term``, with its frequency ``tf`` and ``positions``.

    Terms are sorted so that each run of equal terms becomes one posting. Positions are only computed if they are
    selected.

    Args:
        term_filter: A SQL predicate on ``term``. Non-matching terms are dropped before sorting.
    """
    passthrough_cols = [column for column in analyzed.columns if column != "terms"]
    term_positions = f"transform(terms, (term, place) -> if({term_filter}, named_struct('term', term, 'place', place), NULL))"
    sorted_terms = analyzed.selectExpr(
        *passthrough_cols,
        f"sort_array(filter(terms, term -> {term_filter})) AS terms",
        f"sort_array(array_compact({term_positions})).place AS places",
    )
    run_bounds = sorted_terms.selectExpr(
        "*",
        "filter(sequence(0, size(terms)), at -> NOT (get(terms, at) <=> get(terms, at - 1))) AS bounds",
    )
    runs = run_bounds.selectExpr(
        "*", "posexplode(slice(bounds, 2, size(bounds))) AS (run, stop)"
    )
    return runs.selectExpr(
        *passthrough_cols,
        "terms[stop - 1] AS term",
        "stop - bounds[run] AS tf",
        "slice(places, bounds[run] + 1, stop - bounds[run]) AS positions",
    )


def count_terms(
    analyzed: DataFrame, scope: Sequence[str] = (), weight: str = "1"
) -> DataFrame:
    """Compute the counts for :func:`term_stats` and :func:`field_stats` in a single pass.

    Args:
        weight: A SQL expression for each text's weight. Use -1 for replaced texts to compute an index delta.
    """
    # For each text, emit all term occurrences, then the distinct terms, then the field-total sentinel.
    terms_expr = f"posexplode(concat(terms, array_distinct(terms), array('{_FIELD_TOTAL_TERM}'))) AS (place, term)"
    exploded = analyzed.selectExpr(
        *scope,
        "field",
        "dl",
        f"{weight} AS weight",
        "size(terms) AS n_occurrences",
        terms_expr,
    )
    return exploded.groupBy(*scope, "field", "term").agg(
        F.expr("sum(if(place < n_occurrences, 0, weight)) AS df"),
        F.expr(
            f"sum(weight * if(term = '{_FIELD_TOTAL_TERM}', dl, int(place < n_occurrences))) AS total_tf"
        ),
    )


def count_document_frequencies(
    analyzed: DataFrame, scope: Sequence[str] = (), term_filter: str = "true"
) -> DataFrame:
    """Compute the :func:`count_terms` subset used for scoring: terms matching ``term_filter``, without their ``total_tf``."""
    terms_expr = (
        f"explode(array_append(array_distinct(terms), '{_FIELD_TOTAL_TERM}')) AS term"
    )
    exploded = analyzed.selectExpr(*scope, "field", "dl", terms_expr).filter(
        f"term = '{_FIELD_TOTAL_TERM}' OR {term_filter}"
    )
    return exploded.groupBy(*scope, "field", "term").agg(
        F.count("*").alias("df"),
        F.expr(f"sum(if(term = '{_FIELD_TOTAL_TERM}', dl, NULL)) AS total_tf"),
    )


def term_stats(counts: DataFrame) -> DataFrame:
    """Extract document frequency ``df`` and total frequency ``total_tf`` per field and term from :func:`count_terms`."""
    return counts.filter(f"term != '{_FIELD_TOTAL_TERM}'")


def field_stats(counts: DataFrame) -> DataFrame:
    """Extract each field's non-empty document count ``n`` and ``total_terms`` from :func:`count_terms`."""
    field_totals = counts.filter(f"term = '{_FIELD_TOTAL_TERM}'").drop("term")
    return field_totals.withColumnsRenamed({"df": "n", "total_tf": "total_terms"})


def field_profile(
    documents: DataFrame, fields: Sequence[str] = SEARCH_FIELDS
) -> DataFrame:
    """Return one row per field with populated and empty document counts and length statistics."""

    def summarize_field(field: str) -> Column:
        dl = F.when(F.col(field) > 0, F.col(field))
        return F.struct(
            F.lit(field).alias("field"),
            F.count(dl).alias("n"),
            (F.count("*") - F.count(dl)).alias("n_empty"),
            F.coalesce(F.sum(dl), F.lit(0)).alias("total_terms"),
            F.avg(dl).alias("avgdl"),
            F.max(dl).alias("max_dl"),
        )

    lengths = documents.select(
        *(F.array_size(terms(field)).alias(field) for field in fields)
    )
    return lengths.agg(
        F.array(*map(summarize_field, fields)).alias("summaries")
    ).select(F.inline("summaries"))


def estimate_size(
    documents: DataFrame, fields: Sequence[str] = SEARCH_FIELDS
) -> DataFrame:
    """Estimate an index's ``vocabulary`` size and ``postings`` count, per field and in total (field ``all``).

    Postings are counted exactly within each document. Vocabulary size uses HyperLogLog to avoid shuffling terms.
    """
    field_terms = analyze(documents, fields).select(
        "field", F.explode(F.array_distinct("terms")).alias("term")
    )
    per_field = field_terms.groupBy("field").agg(
        F.hll_sketch_agg("term", _SKETCH_BITS).alias("sketch"),
        F.count("*").alias("postings"),
    )
    with_total = per_field.withColumn(
        "field", F.explode(F.array("field", F.lit("all")))
    )
    sizes = with_total.groupBy("field").agg(
        F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("vocabulary"),
        F.sum("postings").alias("postings"),
    )
    all_fields = documents.sparkSession.range(1).select(
        F.explode(F.lit([*fields, "all"])).alias("field")
    )
    return all_fields.join(sizes, "field", "left").fillna(0)

"""Term expansion for pattern, range and fuzzy queries.

Each lookup equi-joins the vocabulary to the clauses on a substring that every matching term must contain, then
applies the exact predicate to the full term. Each clause specifies a ``field``; matches are returned as
``(clause_id, field, term)`` rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfrank.operators.partitioning import skew_aware_join
from shelfrank.operators.ranking import top_k_per_group
from shelfrank.workspace import materialize

PATTERN_KINDS = ("prefix", "wildcard", "regex")

_ANCHOR_LENGTH = 3
_UNANCHORED = ""

# Above this edit distance, a word's segments are too short to be selective.
_MAX_PIECEWISE_EDITS = 3


def _term_anchors() -> Column:
    """Return a term's anchors (join keys): its 1-3 character prefixes and suffixes, plus the empty anchor."""
    lengths = [F.lit(length) for length in range(1, _ANCHOR_LENGTH + 1)]
    prefixes = (F.concat(F.lit("^"), F.left("term", length)) for length in lengths)
    suffixes = (F.concat(F.right("term", length), F.lit("$")) for length in lengths)
    return F.array_distinct(F.array(F.lit(_UNANCHORED), *prefixes, *suffixes))


def _clause_anchor(prefix: Column, suffix: Column) -> Column:
    """Return the most selective anchor for a clause whose matches all have the given ``prefix`` and ``suffix``."""
    prefix = F.left(prefix, F.lit(_ANCHOR_LENGTH))
    suffix = F.right(suffix, F.lit(_ANCHOR_LENGTH))
    return (
        F.when(F.length(suffix) > F.length(prefix), F.concat(suffix, F.lit("$")))
        .when(F.length(prefix) > 0, F.concat(F.lit("^"), prefix))
        .otherwise(_UNANCHORED)
    )


def _match_terms_by_anchor(
    vocabulary: DataFrame, clauses: DataFrame, predicate: Column
) -> DataFrame:
    anchored = vocabulary.select(
        "field", "term", F.explode(_term_anchors()).alias("anchor")
    )
    return (
        skew_aware_join(anchored, clauses, ["field", "anchor"])
        .filter(predicate)
        .select("clause_id", "field", "term")
    )


def _is_valid_regex(pattern: Column) -> Column:
    return F.try_reflect(
        F.lit("java.util.regex.Pattern"), F.lit("compile"), pattern
    ).isNotNull()


def pattern_terms(vocabulary: DataFrame, clauses: DataFrame) -> DataFrame:
    """Return terms matching ``prefix``, ``wildcard`` and ``regex`` clauses. Empty or invalid patterns match nothing."""
    kind = F.col("kind")
    raw_text = F.col("clause_text")
    lower_text = F.lower("clause_text")
    escaped = F.regexp_replace(lower_text, r"[\p{Punct}&&[^*?]]", r"\\$0")
    wildcard_regex = F.replace(
        F.regexp_replace(escaped, r"\*+", ".*"), F.lit("?"), F.lit(".")
    )
    regex = (
        F.when(
            kind == "prefix",
            F.concat(F.regexp_replace(lower_text, r"\p{Punct}", r"\\$0"), F.lit(".*")),
        )
        .when(kind == "wildcard", wildcard_regex)
        .when(kind == "regex", raw_text)
    )
    full_match_regex = F.concat(F.lit("^(?:"), regex, F.lit(")$"))

    # Leading literals form a required prefix unless a quantifier follows or the pattern uses alternation.
    prefix = F.when(regex.contains("|"), "").otherwise(
        F.regexp_extract(regex, r"^[\p{L}\p{N}]*(?![*?{])", 0)
    )
    suffix = F.when(
        kind == "wildcard", F.regexp_extract(lower_text, r"[^*?]*$", 0)
    ).otherwise("")
    patterns = clauses.filter(raw_text != "").select(
        "clause_id",
        "field",
        _clause_anchor(prefix, suffix).alias("anchor"),
        F.when(
            _is_valid_regex(regex) & _is_valid_regex(full_match_regex), full_match_regex
        ).alias("expression"),
    )
    return _match_terms_by_anchor(
        vocabulary, patterns.dropna(), F.regexp_like("term", F.col("expression"))
    )


def range_terms(vocabulary: DataFrame, clauses: DataFrame) -> DataFrame:
    """Return terms from ``clause_text`` to ``upper_text`` inclusive, compared by code point. Null means unbounded."""
    low, high = F.col("low"), F.col("high")
    common_prefix = F.lit("")
    for length in map(F.lit, range(1, _ANCHOR_LENGTH + 1)):
        common_prefix = F.when(
            F.left(low, length) == F.left(high, length), F.left(low, length)
        ).otherwise(common_prefix)

    ranges = clauses.selectExpr(
        "clause_id", "field", "lower(clause_text) AS low", "lower(upper_text) AS high"
    )
    ranges = ranges.filter(F.coalesce(low <= high, F.lit(True))).withColumn(
        "anchor", _clause_anchor(common_prefix, F.lit(""))
    )
    in_range = (low.isNull() | (F.col("term") >= low)) & (
        high.isNull() | (F.col("term") <= high)
    )
    return _match_terms_by_anchor(vocabulary, ranges, in_range)


def fuzzy_terms(
    vocabulary: DataFrame, clauses: DataFrame, default_edits: int = 2
) -> DataFrame:
    """Return terms within Levenshtein ``distance`` of the lower-cased ``clause_text``.

    A word that allows k edits is split into k + 1 segments, so at least one is unchanged and near its original position
    (Li et al. 2011). A word too short to split is compared with every term in its field.
    """
    word = F.col("word")
    max_edits = F.col("edits")
    word_length = F.length("word")
    words = clauses.select(
        "clause_id",
        "field",
        F.lower("clause_text").alias("word"),
        F.coalesce("distance", F.lit(default_edits)).alias("edits"),
    ).filter((word != "") & (max_edits >= 0))
    is_splittable = (word_length > max_edits) & (max_edits <= _MAX_PIECEWISE_EDITS)
    is_match = F.call_function("levenshtein", F.col("term"), word, max_edits) >= 0

    def segment_offset(segment_index: Column) -> Column:
        return F.floor(segment_index * word_length / (max_edits + 1)).cast("int")

    segment_start = segment_offset(F.col("piece_no"))
    segment_end = segment_offset(F.col("piece_no") + 1)
    segments = (
        words.filter(is_splittable)
        .withColumn("piece_no", F.explode(F.sequence(F.lit(0), max_edits)))
        .withColumn(
            "piece", F.substr(word, segment_start + 1, segment_end - segment_start)
        )
        .withColumn(
            "length",
            F.explode(F.sequence(word_length - max_edits, word_length + max_edits)),
        )
        .withColumn(
            "start",
            F.explode(F.sequence(segment_start - max_edits, segment_start + max_edits)),
        )
    )
    # Edits before a segment shift its position; edits after it account for the remaining length difference.
    shift = F.col("start") - segment_start
    width = F.length("piece")
    within_edit_budget = (
        F.abs(shift) + F.abs(F.col("length") - word_length - shift) <= max_edits
    )
    segments = materialize(
        segments.filter(
            within_edit_budget & F.col("start").between(0, F.col("length") - width)
        )
    )

    spans = segments.select("field", "length", "start", width.alias("width")).distinct()
    term_lengths = vocabulary.select("field", "term", F.length("term").alias("length"))
    term_segments = skew_aware_join(
        term_lengths, spans, ["field", "length"]
    ).withColumn("piece", F.expr("substr(term, start + 1, width)"))
    segment_matches = skew_aware_join(
        term_segments, segments, ["field", "length", "start", "piece"]
    ).filter(is_match)

    full_scan_matches = _match_terms_by_anchor(
        vocabulary,
        words.filter(~is_splittable).withColumn("anchor", F.lit(_UNANCHORED)),
        is_match,
    )
    return (
        segment_matches.select(*full_scan_matches.columns)
        .distinct()
        .union(full_scan_matches)
    )


def _deletion_keys(word_col: str) -> Column:
    """Emit hashes of a word and its single-character deletions. Words one edit apart share at least one hash."""

    def hash_deletion(position: Column) -> Column:
        return F.xxhash64(F.overlay(word_col, F.lit(""), position, 1))

    return F.explode(
        F.array_distinct(
            F.transform(F.sequence(F.lit(1), F.length(word_col) + 1), hash_deletion)
        )
    )


def suggest_spellings(words: DataFrame, term_counts: DataFrame) -> DataFrame:
    """For each ``word``, return the ``term`` at edit distance 1 with the highest document frequency ``df``, if any."""
    word_keys = words.select("word", _deletion_keys("word").alias("key"))
    term_keys = term_counts.select("term", "df", _deletion_keys("term").alias("key"))
    candidates = skew_aware_join(term_keys, word_keys, ["key"]).filter(
        F.levenshtein("word", "term", 1) == 1
    )
    return top_k_per_group(candidates, ["word"], [F.desc("df"), "term"], 1).select(
        "word", "term"
    )

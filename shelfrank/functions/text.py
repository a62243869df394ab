"""Tokenization, stop-word removal and model input formatting."""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import Column
from pyspark.sql import functions as F

from shelfrank.schema import EMBEDDED_FIELDS

# A search term is a sequence of Unicode letters and numbers. Listing a-z first avoids most category lookups.
TERM_PATTERN = r"[a-z\p{L}\p{N}]++"

# A token is a search term or any other single non-whitespace character.
TOKEN_PATTERN = rf"(?U){TERM_PATTERN}|\S"

# The characters with the Unicode property White_Space.
_WHITESPACE_CODE_POINTS = [
    *range(0x09, 0x0E),
    0x20,
    0x85,
    0xA0,
    0x1680,
    *range(0x2000, 0x200B),
    0x2028,
    0x2029,
    0x202F,
    0x205F,
    0x3000,
]
WHITE_SPACE = "".join(map(chr, _WHITESPACE_CODE_POINTS))

# Line labels for product cards and passages.
NAME_LABEL = "Product Name: "
BULLETS_LABEL = "- bullet points: "
DESCRIPTION_LABEL = "- description: "

# Spark applies ${name} variable substitution even inside string literals, so the dollar sign needs escaping too.
_SQL_ESCAPES = str.maketrans({"\\": r"\\", "'": r"\'", "$": r"\u0024"})


def strip(text: Column | str) -> Column:
    """Trim leading and trailing Unicode whitespace from ``text``."""
    return F.btrim(text, F.lit(WHITE_SPACE))


def null_to_empty(text: Column | str) -> Column:
    """Replace null with an empty string."""
    return F.coalesce(text, F.lit(""))


def terms(text: Column | str) -> Column:
    """Extract lowercase search terms, preserving order and duplicates. No stemming or filtering is applied."""
    return F.regexp_extract_all(F.lower(text), F.lit(TERM_PATTERN), 0)


def has_terms(text: Column | str) -> Column:
    """Check whether ``text`` contains a search term. Stops at the first match, so it is far cheaper than :func:`terms`."""
    return F.regexp_like(text, F.lit(TERM_PATTERN))


def word_tokens(text: Column | str) -> Column:
    """Tokenize ``text`` into words and punctuation marks, preserving order and case."""
    return F.regexp_extract_all(text, F.lit(TOKEN_PATTERN), 0)


def build_in_predicate(value_expr: str, words: Collection[str]) -> str:
    """Build a SQL ``IN`` predicate for ``value_expr``. One SQL string is much faster to build than many literal columns."""
    quoted = (f"'{word.translate(_SQL_ESCAPES)}'" for word in sorted(words))
    return f"{value_expr} IN ({', '.join(quoted)})" if words else "false"


def remove_stop_words(text_col: str, stop_words: Collection[str]) -> Column:
    """Drop tokens whose lowercase form is a stop word and join the rest with single spaces."""
    tokens_expr = f"regexp_extract_all({text_col}, r'{TOKEN_PATTERN}', 0)"
    return F.expr(
        f"array_join(filter({tokens_expr}, token -> NOT {build_in_predicate('lower(token)', stop_words)}), ' ')"
    )


def embedding_text() -> Column:
    """The sentence that stands for a flat product in the vector index: name, bullet points and description."""
    return strip(F.concat_ws(" ", *(null_to_empty(field) for field in EMBEDDED_FIELDS)))


def format_labelled_lines(name: Column, bullets: Column, description: Column) -> Column:
    """Format each non-null field as a labelled line. Return an empty string if the name is null or empty."""
    parts = {NAME_LABEL: name, BULLETS_LABEL: bullets, DESCRIPTION_LABEL: description}
    lines = F.concat_ws(
        "\n", *(F.concat(F.lit(label), part) for label, part in parts.items())
    )
    return F.when(name != "", lines).otherwise("")


def passage() -> Column:
    """Format a flattened product as a reranker passage, omitting empty fields."""
    return format_labelled_lines(
        *(F.nullif(F.col(field), F.lit("")) for field in EMBEDDED_FIELDS)
    )

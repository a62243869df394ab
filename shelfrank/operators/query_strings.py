"""Parse and execute user-entered query strings with search operators.

A small parser converts each string into clause table rows. Matching is delegated to
:mod:`shelfrank.operators.clauses`, with one extra aggregation per nesting level.

Supported syntax: ``a AND b``, ``a OR b``, ``NOT a``, ``+a``, ``-a``, ``(a b)``, ``field:a``, ``field:(a b)``,
``"a b"~2``, ``a~1``, ``ta*``, ``t?ble``, ``/regex/``, ``[a TO b]``, ``{a TO *}``, ``_exists_:field`` and ``a^2``.
Parsing is lenient: dangling operators and unmatched quotes or brackets are skipped, so no input raises an error.
Callers can use :func:`syntax_error` to detect and reject malformed strings. Plain terms are scored together in
their best-matching field, as in a keyword search.
"""

from __future__ import annotations

import math
import re
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import asdict, dataclass, replace

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfrank.operators.bm25 import look_up_queries
from shelfrank.operators.clauses import clause_matches, combine_clause_matches
from shelfrank.operators.keyword_search import top_hits
from shelfrank.operators.ranking import top_k
from shelfrank.operators.text_index import TextIndex
from shelfrank.schema import DEFAULT_TEXT_K
from shelfrank.workspace import materialize

_TERM_CHAR = r"""(?:\\.|[^\s()\[\]"/:^~\\])"""
_OPERATOR = rf"(?:AND|OR|NOT|&&|\|\|)(?!{_TERM_CHAR})"
_WORD = rf"(?![-+]|{_OPERATOR}){_TERM_CHAR}++"
_TOKEN = re.compile(
    rf"""(?P<operator>{_OPERATOR})
      | (?: (?P<close>\))
          | (?P<sign>[-+!])? (?:(?P<field>{_WORD}):\s*)?
            (?: (?P<open>\()
              | "(?P<phrase>[^"]*)"
              | /(?P<regex>(?:\\.|[^/\\])+)/
              | (?P<above>[\[{{]) \s* (?P<low>{_TERM_CHAR}+) \s+TO\s+ (?P<high>{_TERM_CHAR}+?) \s* (?P<below>[\]}}])
              | (?P<word>{_WORD}|[-+](?=\s)) ) )
        (?:~(?P<distance>[0-9]*))? (?:\^(?P<boost>[0-9]+(?:\.[0-9]+)?))?""",
    re.VERBOSE,
)
_MAX_DISTANCE = 10**9
_OCCUR_BY_SIGN = {"+": "must", "-": "must_not", "!": "must_not"}
_ALPHANUMERIC = re.compile(r"[^\W_]")
_MAX_UNICODE_CHAR = chr(0x10FFFF)

_CLAUSES_SCHEMA = """array<struct<node: int, parent: int, depth: int, kind: string, occur: string, field_name: string,
                           clause_text: string, upper_text: string, distance: int, boost: double>>"""


@dataclass
class Clause:
    """A single query string operand. A parenthesized ``group`` is the ``parent`` of the operands it contains."""

    node: int
    parent: int
    depth: int
    kind: str = "group"
    occur: str = "should"
    field_name: str | None = None
    clause_text: str | None = None
    upper_text: str | None = None
    distance: int | None = None
    boost: float | None = None


def _parse_range_bounds(token: re.Match) -> tuple[str | None, str | None]:
    """Return inclusive range bounds. Exclusive bounds are shifted just inward, to a value no term can equal."""
    low = token["low"].lower()
    high = token["high"].lower()
    lower_bound = low + " " if token["above"] == "{" else low
    upper_bound = (
        high[:-1] + chr(max(ord(high[-1]) - 1, 0)) + _MAX_UNICODE_CHAR
        if token["below"] == "}"
        else high
    )
    return None if low == "*" else lower_bound, None if high == "*" else upper_bound


def _populate_clause(clause: Clause, token: re.Match) -> None:
    """Set the clause's kind and search parameters from its token, in place."""
    word = token["word"]
    clause.distance = (
        int(min(float(token["distance"]), _MAX_DISTANCE)) if token["distance"] else None
    )
    if token["field"] == "_exists_" and word:
        clause.kind, clause.field_name = "exists", word
    elif token["phrase"] is not None:
        clause.kind, clause.clause_text = "phrase", token["phrase"]
    elif token["regex"]:
        clause.kind, clause.clause_text = "regex", token["regex"]
    elif token["low"]:
        clause.kind, (clause.clause_text, clause.upper_text) = (
            "range",
            _parse_range_bounds(token),
        )
    elif word:
        has_wildcard = re.search(r"(?<!\\)[*?]", word)
        clause.kind = (
            "wildcard"
            if has_wildcard
            else "term" if token["distance"] is None else "fuzzy"
        )
        clause.clause_text = re.sub(r"\\(.)", r"\1", word)


def _parse_operands(text: str) -> list[Clause]:
    clauses: list[Clause] = []
    open_groups = [Clause(node=0, parent=0, depth=-1)]
    previous, operators = None, set()
    for token in _TOKEN.finditer(text):
        boost = float(token["boost"]) if token["boost"] else None
        if token["operator"]:
            operators.add(token["operator"])
        elif token["close"]:
            if len(open_groups) > 1:
                previous, operators = open_groups.pop(), set()
                previous.boost = boost
        else:
            group = open_groups[-1]
            is_conjunction = bool(operators & {"AND", "&&"})
            clause = Clause(len(clauses) + 1, group.node, group.depth + 1, boost=boost)
            clause.field_name = token["field"] or group.field_name
            default_occur = "must" if is_conjunction else "should"
            clause.occur = (
                "must_not"
                if "NOT" in operators
                else _OCCUR_BY_SIGN.get(token["sign"], default_occur)
            )
            _populate_clause(clause, token)
            if clause.kind in ("term", "phrase") and not _ALPHANUMERIC.search(
                clause.clause_text
            ):
                continue
            if is_conjunction and previous and previous.occur == "should":
                previous.occur = "must"
            clauses.append(clause)
            previous = None if token["open"] else clause
            operators = set()
            if token["open"]:
                open_groups.append(clause)
    return clauses


def _find_token_error(token: re.Match) -> str | None:
    """Return the error code for a malformed operand or bracket token, or ``None`` if it is valid."""
    is_plain_term = (
        token["word"]
        and not re.search(r"[*?]", token["word"])
        and token["field"] != "_exists_"
    )
    if token["distance"] is not None and not (
        is_plain_term or token["phrase"] is not None
    ):
        return "misplaced_distance"
    if token["open"] and token["boost"]:
        return "misplaced_boost"
    return (
        "no_field_name" if token["field"] == "_exists_" and not token["word"] else None
    )


def find_problem(text: str | None) -> str | None:
    """Return the syntax error code for a query string, or ``None`` if it is valid or blank."""
    text = text or ""
    depth = 0
    offset = 0
    previous_token = "start"
    for token in _TOKEN.finditer(text):
        if text[offset : token.start()].strip():
            break
        if error := _find_token_error(token):
            return error
        needs_left_operand = token["close"] or token["operator"] not in (None, "NOT")
        has_unary_operator = token["sign"] or token["operator"] == "NOT"
        if (
            needs_left_operand
            and previous_token != "operand"
            or has_unary_operator
            and previous_token == "NOT"
        ):
            return "missing_operand"
        depth += bool(token["open"]) - bool(token["close"])
        if depth < 0:
            return "unbalanced_brackets"
        offset = token.end()
        previous_token = token["operator"] or token["open"] or "operand"
    if text[offset:].strip():
        return "stray_character"
    if depth:
        return "unbalanced_brackets"
    return None if previous_token in ("start", "operand") else "missing_operand"


def syntax_error(text: Column | str) -> Column:
    """Apply :func:`find_problem` to a column of query strings."""

    @F.pandas_udf("string")
    def check_syntax(texts: pd.Series) -> pd.Series:
        return texts.map(find_problem)

    return check_syntax(text)


def _flatten_singleton_groups(clauses: list[Clause]) -> list[Clause]:
    """Replace each single-child group with its child, since every nesting level costs an aggregation."""
    children = defaultdict(list)
    for clause in clauses:
        children[clause.parent].append(clause)
    flattened = []
    stack = [(clause, 0) for clause in children[0]]
    while stack:
        clause, depth = stack.pop()
        while len(children[clause.node]) == 1:
            (only_child,) = children[clause.node]
            boosts = [
                boost for boost in (clause.boost, only_child.boost) if boost is not None
            ]
            boost = math.prod(boosts) if boosts else None
            clause = replace(
                only_child, parent=clause.parent, occur=clause.occur, boost=boost
            )
        flattened.append(replace(clause, depth=depth))
        stack += [(child, depth + 1) for child in children[clause.node]]
    return flattened


def parse_clauses(text: str | None) -> list[Clause]:
    """Parse a query string into clauses. Node 0 is the root and represents the whole query."""
    clauses: list[Clause] = []
    plain_term_clauses: dict[tuple[int, str | None], Clause] = {}
    for clause in _parse_operands(text or ""):
        is_plain = (clause.kind, clause.occur, clause.boost) == ("term", "should", None)
        merge_target = (
            plain_term_clauses.setdefault((clause.parent, clause.field_name), clause)
            if is_plain
            else clause
        )
        if merge_target is clause:
            clauses.append(clause)
        else:
            merge_target.clause_text += " " + clause.clause_text

    # A group with only must_not clauses needs a match-all clause to exclude documents from.
    positive_groups = {
        clause.parent for clause in clauses if clause.occur != "must_not"
    }
    negative_group_depths = {
        clause.parent: clause.depth
        for clause in clauses
        if clause.parent not in positive_groups
    }
    match_all_clauses = [
        Clause(-1 - group, group, depth, "exists", "must", boost=0.0)
        for group, depth in negative_group_depths.items()
    ]
    return _flatten_singleton_groups(clauses + match_all_clauses)


def clause_table(queries: DataFrame) -> DataFrame:
    """Parse ``(query_id, query_text)`` rows into clauses. A group's ``clause_id`` is its children's ``search_id``."""

    @F.pandas_udf(_CLAUSES_SCHEMA)
    def parse_queries(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield texts.map(
                lambda text: [asdict(clause) for clause in parse_clauses(text)]
            )

    id_columns = {
        "clause_id": F.concat_ws("/", "query_id", "node"),
        "search_id": F.concat_ws("/", "query_id", "parent"),
    }
    return (
        queries.select("query_id", F.inline(parse_queries("query_text")))
        .withColumns(id_columns)
        .drop("node", "parent")
    )


def _nested_hits(
    index: TextIndex, clauses: DataFrame, max_depth: int, k: int
) -> DataFrame:
    leaf_matches = materialize(clause_matches(index, clauses))

    # Evaluate groups bottom-up: each level's results become clause matches for its parent level.
    matches = leaf_matches
    for depth in range(max_depth, 0, -1):
        group_matches = combine_clause_matches(
            matches, clauses.where(F.col("depth") == depth)
        )
        matches = leaf_matches.union(
            materialize(group_matches.select("search_id", "item_id", "score"))
        )

    top_level_clauses = clauses.where(F.col("depth") == 0).withColumn(
        "search_id", F.col("query_id")
    )
    hits = top_k(combine_clause_matches(matches, top_level_clauses), ["search_id"], k)
    return hits.selectExpr("search_id AS query_id", "item_id", "rank", "score")


def query_string_hits(
    index: TextIndex, queries: DataFrame, k: int = DEFAULT_TEXT_K
) -> DataFrame:
    """Return the top ``k`` documents for each query string as ``(query_id, item_id, rank, score)``.

    Most queries contain only plain terms and use the much faster keyword search path.
    """
    plain_term_predicate = (
        "kind = 'term' AND occur = 'should' AND field_name IS NULL AND boost IS NULL"
    )
    is_plain = F.expr(
        f"{plain_term_predicate} AND count(*) OVER (PARTITION BY query_id) = 1"
    )
    clauses = materialize(clause_table(queries).withColumn("is_plain", is_plain))
    plain_clauses = clauses.where("is_plain")
    complex_clauses = clauses.where("NOT is_plain")

    hits = top_hits(
        look_up_queries(
            index, plain_clauses.selectExpr("query_id", "clause_text AS query_text")
        ),
        k,
    )
    max_depth = complex_clauses.agg(F.max("depth")).first()[0]
    return (
        hits
        if max_depth is None
        else hits.union(_nested_hits(index, complex_clauses, max_depth, k))
    )

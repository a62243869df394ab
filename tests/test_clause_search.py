"""Test structured searches and query strings against a brute-force matcher."""

import fnmatch
import math
import re
from itertools import combinations

import pytest

from shelfrank.indexes.text import TextIndexStore
from shelfrank.operators import clauses
from shelfrank.operators.query_strings import (
    find_problem,
    query_string_hits,
    parse_clauses,
)
from tests.brute_force import ReferenceBM25, assert_top_k_hits, edits, terms
from tests.samples import (
    FURNITURE_PRODUCTS,
    PRODUCT_SCHEMA,
    create_query_df,
    random_products,
    table,
    collect_sorted_tuples,
)

CLAUSE_SCHEMA = """clause_id bigint, search_id bigint, occur string, field_name string, kind string, clause_text string,
            upper_text string, distance int, boost double"""

PRODUCTS = [product for product in random_products(60) if product[0] != "long"]
REFERENCE_BM25 = ReferenceBM25(PRODUCTS)


def make_clause(kind, text=None, field=None, **overrides):
    return {
        "kind": kind,
        "clause_text": text,
        "field_name": field,
        "occur": "should",
        **overrides,
    }


def matches_term(clause, term):
    """Return whether a term matches a multi-term clause, such as a range, fuzzy or wildcard clause."""
    kind = clause["kind"]
    text = clause["clause_text"]
    upper = clause.get("upper_text")
    if kind in ("exists", "range"):
        return (text is None or text.lower() <= term) and (
            upper is None or term <= upper.lower()
        )
    if not text:
        return False
    if kind == "fuzzy":
        return edits(term, text.lower()) <= clause.get("distance", 2)
    patterns = {
        "prefix": re.escape(text.lower()) + ".*",
        "wildcard": fnmatch.translate(text.lower()),
        "regex": text,
    }
    try:
        return kind in patterns and re.fullmatch(patterns[kind], term) is not None
    except re.error:
        return False


def field_score(clause, item_id, field):
    """Return the clause's score for one product field, or None if it doesn't match."""
    field_terms = REFERENCE_BM25.texts[item_id, field]
    query_terms = terms(clause["clause_text"])
    total = sum(REFERENCE_BM25.weight(item_id, field, term) for term in query_terms)
    if clause["kind"] == "term":
        return total or None
    if clause["kind"] == "phrase":
        candidates = (
            combinations(range(len(field_terms)), len(query_terms))
            if query_terms
            else []
        )
        spans = (
            positions[-1] - positions[0] + 1
            for positions in candidates
            if [field_terms[position] for position in positions] == query_terms
        )
        return (
            total
            if any(
                span - len(query_terms) <= max(clause.get("distance", 0), 0)
                for span in spans
            )
            else None
        )
    matching_terms = (term for term in field_terms if matches_term(clause, term))
    weights = (
        (
            REFERENCE_BM25.weight(item_id, field, term)
            if clause["kind"] == "fuzzy"
            else 1.0
        )
        for term in matching_terms
    )
    return max(weights, default=None)


def matches(clause):
    """Return scores by item ID for products matching a clause or a group of ``members``."""
    if "members" in clause:
        return qualifying(clause["members"])
    best_scores = {}
    for item_id, field in REFERENCE_BM25.texts:
        if (
            clause["field_name"] in (None, field)
            and (score := field_score(clause, item_id, field)) is not None
        ):
            best_scores[item_id] = max(best_scores.get(item_id, 0), score)
    return best_scores


def qualifying(search):
    """Return scores by item ID for products satisfying a list of boolean clauses."""
    scores, excluded, required = {}, set(), []
    for clause in search:
        clause_scores = matches(clause)
        boost = clause.get("boost", 1)
        if clause["occur"] == "must_not":
            excluded |= set(clause_scores)
        elif clause["occur"] in ("must", "should"):
            required += [clause_scores] * (clause["occur"] == "must")
            for item_id, score in clause_scores.items():
                scores[item_id] = scores.get(item_id, 0) + score * (
                    boost if 0 <= boost < math.inf else 1
                )
    return {
        item_id: scores[item_id]
        for item_id in set(scores).intersection(*required) - excluded
    }


def create_clause_df(spark, searches):
    rows = [
        {**clause, "search_id": search_id}
        for search_id, search in enumerate(searches)
        for clause in search
    ]
    return table(
        spark,
        [{**row, "clause_id": clause_id} for clause_id, row in enumerate(rows)],
        CLAUSE_SCHEMA,
    )


@pytest.fixture(scope="module")
def index(spark, tmp_path_factory):
    store = TextIndexStore(spark, str(tmp_path_factory.mktemp("index")))
    store.create(table(spark, PRODUCTS, PRODUCT_SCHEMA))
    return store.open()


def test_all_clause_types_match_brute_force(spark, index, any_size):
    query_clauses = [
        *(make_clause("term", text) for text in ("oak OAK lamp", "--", None)),
        *(
            make_clause("phrase", text)
            for text in ("oak table", "table oak", "the the", "Lamp", "--", None)
        ),
        *(
            make_clause("phrase", "the and lamp", distance=distance)
            for distance in (-1, 1, 2)
        ),
        *(
            make_clause("prefix", text)
            for text in ("TAB", "table", "t.", "у", "", None)
        ),
        *(
            make_clause("wildcard", text)
            for text in ("?able", "*A*", "caf?", "so*a", "*ps", "o.k", "*", "")
        ),
        *(
            make_clause("regex", text)
            for text in (
                "lamps?",
                "[b-d]able|oak",
                "10*",
                "ta{1}ll",
                "OAK",
                "(oak",
                "a)|(b",
                "",
            )
        ),
        *(make_clause("fuzzy", text) for text in ("Tabel", "a", "oak table", "", None)),
        *(
            make_clause("fuzzy", text, distance=max_edits)
            for text in ("cafe", "soaf", "lamp")
            for max_edits in (-1, 0, 1, 3, 5)
        ),
        *(
            make_clause("range", low, upper_text=high)
            for low, high in [("10", "20"), ("T", None), (None, "b"), ("t", "b")]
        ),
        *(
            make_clause("range", low, upper_text=high)
            for low, high in [("tab", "TABLE"), ("", "10"), (None, None)]
        ),
        *(make_clause("exists", field=field) for field in ("brand", "colour", None)),
        *(
            make_clause(kind, "table", "brand")
            for kind in ("term", "phrase", "prefix", "fuzzy")
        ),
        *(
            make_clause(kind, "table", "colour")
            for kind in ("term", "phrase", "prefix", "fuzzy")
        ),
        make_clause("sounds_like", "table"),
        make_clause(None, "table"),
    ]
    actual = clauses.clause_matches(
        index, create_clause_df(spark, [query_clauses])
    ).collect()
    expected = {
        (clause_id, item_id): score
        for clause_id, clause in enumerate(query_clauses)
        for item_id, score in matches(clause).items()
    }
    assert len(actual) == len(expected)
    assert {(row.clause_id, row.item_id): row.score for row in actual} == pytest.approx(
        expected
    )


def test_boolean_clause_combinations_match_brute_force(spark, index, any_size):
    searches = [
        [
            make_clause("term", "oak"),
            make_clause("term", "oak"),
            make_clause("term", "lamp", boost=3.0),
        ],
        [
            make_clause("term", "oak", occur="must"),
            make_clause("term", "pine", occur="must"),
            make_clause("term", "stool"),
        ],
        [
            make_clause("term", "table", occur="must", boost=0.0),
            make_clause("term", "kitchen", occur="must_not"),
        ],
        [
            make_clause("term", "tall", boost=boost)
            for boost in (-2.0, math.nan, math.inf)
        ],
        [make_clause("term", "oak", occur="must_not")],
        [make_clause("term", "oak"), make_clause("term", "?", occur="must")],
        [
            make_clause("term", "sofa"),
            make_clause("term", "oak", occur="maybe"),
            make_clause("term", "oak", occur=None),
        ],
    ]
    hits_df = clauses.clause_search(index, create_clause_df(spark, searches))
    expected = dict(enumerate(map(qualifying, searches)))
    assert_top_k_hits(hits_df, expected, by="search_id")
    expected_counts = {
        search_id: len(scores) for search_id, scores in expected.items() if scores
    }
    assert (
        dict(collect_sorted_tuples(hits_df, "search_id", "n_matches"))
        == expected_counts
    )


def test_phrase_search_requires_positions(spark, tmp_path):
    store = TextIndexStore(spark, str(tmp_path))
    store.create(table(spark, FURNITURE_PRODUCTS, PRODUCT_SCHEMA), positions=False)
    with pytest.raises(ValueError, match="positions"):
        clauses.phrase_matches(
            store.open(),
            create_clause_df(spark, [[make_clause("phrase", "oak table")]]),
        )


def test_query_strings_match_equivalent_clauses(spark, index):
    def make_must_clause(text):
        return make_clause("term", text, occur="must")

    nested_group = {
        "occur": "should",
        "members": [
            make_must_clause("stool"),
            make_clause("term", "tall", occur="must_not"),
        ],
    }
    clauses_by_query = {
        "oak OR lamp": [make_clause("term", "oak lamp")],
        'Oak & "lamp (': [make_clause("term", "oak lamp")],
        "oak AND pine": [make_must_clause("oak"), make_must_clause("pine")],
        "+oak -pine lamp": [
            make_must_clause("oak"),
            make_clause("term", "pine", occur="must_not"),
            make_clause("term", "lamp"),
        ],
        "NOT oak": [
            make_clause("exists", occur="must", boost=0),
            make_clause("term", "oak", occur="must_not"),
        ],
        'item_name:oak^2 "the lamp"~1': [
            make_clause("term", "oak", "item_name", boost=2),
            make_clause("phrase", "the lamp", distance=1),
        ],
        "lam* /so.a/ tble~1": [
            make_clause("prefix", "lam"),
            make_clause("regex", "so.a"),
            make_clause("fuzzy", "tble", distance=1),
        ],
        "brand:{10 TO 20}": [make_clause("range", "100", "brand", upper_text="100")],
        "brand:[t TO *] AND _exists_:item_name": [
            make_clause("range", "t", "brand", occur="must"),
            make_clause("exists", field="item_name", occur="must"),
        ],
        "oak AND (pine OR (+stool -tall))^3": [
            make_must_clause("oak"),
            {
                "occur": "must",
                "boost": 3,
                "members": [make_clause("term", "pine"), nested_group],
            },
        ],
        "((oak)^2)^3 (lamp)": [
            make_clause("term", "oak", boost=6),
            make_clause("term", "lamp"),
        ],
        "oak (lamp)": [make_clause("term", "oak"), make_clause("term", "lamp")],
        "AND ) (": [],
        None: [],
    }
    hits_df = query_string_hits(index, create_query_df(spark, clauses_by_query))
    assert_top_k_hits(
        hits_df, dict(enumerate(map(qualifying, clauses_by_query.values())))
    )


@pytest.mark.parametrize(
    "text",
    ["((((", '"', "a:", "^2", "~", "[a TO", "\\", "NOT", "- +", "/", "a~99999999999"],
)
def test_parser_tolerates_malformed_query_strings(text):
    parsed_clauses = parse_clauses(text)
    assert len({clause.node for clause in parsed_clauses}) == len(parsed_clauses)


def test_redundant_parentheses_do_not_increase_depth():
    (clause,) = parse_clauses("((((((((((((oak pillow))))))))))))")
    assert (clause.depth, clause.parent, clause.clause_text) == (0, 0, "oak pillow")


@pytest.mark.parametrize(
    ("problem", "texts"),
    [
        (
            None,
            [
                None,
                " ",
                "a AND(b)",
                "a - b",
                "a and",
                "f: a",
                "NOT f:a~^2",
                '"a AND (b"~2',
                "a AND NOT b",
                "a-b",
            ],
        ),
        (
            None,
            [
                "f:[* TO b]^0.5",
                "-_exists_:f",
                "/(a|b)/",
                "a\xa0OR\u3000b",
                "+f:(a -b)^0",
                "ANDES NOTE",
                "größe:a",
            ],
        ),
        (
            "stray_character",
            [
                '"a',
                "f:",
                "1/2",
                "a^x",
                "a ^2",
                "f:[a b]",
                "f:g:a",
                "--a",
                "+NOT a",
                "a -",
            ],
        ),
        ("unbalanced_brackets", ["(a", "a) b"]),
        (
            "missing_operand",
            [
                "()",
                "OR a",
                "a AND",
                "a AND OR b",
                "NOT",
                "NOT -a",
                "NOT NOT a",
                "(a OR) b",
            ],
        ),
        ("misplaced_distance", ["a*~1", "(a)~1", "/a/~"]),
        ("misplaced_boost", ["(^2 a)"]),
        ("no_field_name", ['_exists_:"a"']),
    ],
)
def test_find_problem_classifies_query_syntax_errors(problem, texts):
    assert {text: find_problem(text) for text in texts} == dict.fromkeys(texts, problem)

"""Brute-force reference implementations of the exact operators, over a dict of doc_id to text."""

from __future__ import annotations

import hashlib
import re
import string
import struct
import zlib
from collections import Counter, defaultdict

from tokenizers import Tokenizer

Corpus = dict[int, str | None]

_ASCII_LOWERCASE_TABLE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def sha256(content: str | bytes) -> str:
    return hashlib.sha256(
        content.encode() if isinstance(content, str) else content
    ).hexdigest()


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def sliding_windows(sequence, width: int) -> list:
    sequence = sequence if isinstance(sequence, bytes) else tuple(sequence)
    return [
        sequence[start : start + width] for start in range(len(sequence) - width + 1)
    ]


def _covered_positions(starts, width: int) -> set[int]:
    return {position for start in starts for position in range(start, start + width)}


def compute_base_quality(corpus: Corpus) -> dict[int, tuple]:
    results = {}
    for doc_id, text in corpus.items():
        words, lines = split_words(text), [
            line for line in (text or "").split("\n") if split_words(line)
        ]
        counts = Counter(sliding_windows(words, 8))
        n_repeats = len(
            _covered_positions(
                [
                    i
                    for i, window in enumerate(sliding_windows(words, 8))
                    if counts[window] > 1
                ],
                8,
            )
        )
        n_symbols = len(re.findall(r"[#*$%&|<>]", text or ""))
        failed = len(words) < 20 or 100 * n_repeats > 30 * len(words)
        results[doc_id] = (
            len(words),
            len("".join(words)),
            n_symbols,
            len(lines) - len(set(lines)),
            n_repeats,
            failed,
        )
    return results


def compute_token_positions(corpus: Corpus, tokenizer: Tokenizer) -> dict[int, tuple]:
    results, start = {}, 0
    for doc_id in sorted(corpus):
        token_ids = [
            *tokenizer.encode(corpus[doc_id] or "", add_special_tokens=False).ids,
            0,
        ]
        results[doc_id] = (
            start,
            len(token_ids),
            zlib.crc32(struct.pack(f"<{len(token_ids)}I", *token_ids)),
        )
        start += len(token_ids)
    return results


def compute_contamination(
    corpus: Corpus, items: list[tuple], window: int = 13
) -> dict[int, tuple]:
    def tokenize(text: str | None) -> list[str]:
        return re.findall(
            r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+",
            (text or "").translate(_ASCII_LOWERCASE_TABLE),
        )

    item_ids_by_ngram = defaultdict(set)
    for item_id, text in items:
        for ngram in (
            sliding_windows(tokenize(text), min(window, len(tokenize(text))))
            if tokenize(text)
            else []
        ):
            item_ids_by_ngram[ngram].add("" if item_id is None else str(item_id))
    results = {}
    widths = set(map(len, item_ids_by_ngram))
    for doc_id, text in corpus.items():
        words = tokenize(text)
        hits = set()
        item_ids = set()
        for width in widths:
            for start, ngram in enumerate(sliding_windows(words, width)):
                if ngram in item_ids_by_ngram:
                    hits |= set(range(start, start + width))
                    item_ids |= item_ids_by_ngram[ngram]
        results[doc_id] = (
            len(words),
            len(hits),
            bool(hits) and 20 * len(hits) >= len(words),
            sorted(item_ids),
        )
    return results


def components(nodes, edges) -> dict[int, int]:
    parent = {node: node for node in nodes}

    def find_root(node: int) -> int:
        while parent[node] != node:
            node = parent[node]
        return node

    for edge in edges:
        low, high = sorted(map(find_root, edge))
        parent[high] = low
    return {node: find_root(node) for node in parent}


def near_duplicates(corpus: Corpus, shingle_words: int) -> dict[int, tuple]:
    shingles = {}
    for doc_id, text in corpus.items():
        words = split_words((text or "").translate(_ASCII_LOWERCASE_TABLE))
        shingles[doc_id] = (
            set(sliding_windows(words, min(shingle_words, len(words))))
            if words
            else set()
        )
    ids_by_size = sorted(
        (doc_id for doc_id in shingles if shingles[doc_id]),
        key=lambda doc_id: len(shingles[doc_id]),
    )
    edges = []
    for i, left_id in enumerate(ids_by_size):
        for right_id in ids_by_size[i + 1 :]:
            if 100 * len(shingles[left_id]) < 80 * len(shingles[right_id]):
                break
            n_shared = len(shingles[left_id] & shingles[right_id])
            if 100 * n_shared >= 80 * (
                len(shingles[left_id]) + len(shingles[right_id]) - n_shared
            ):
                edges.append((left_id, right_id))
    return {
        doc_id: (len(shingles[doc_id]), root, root == doc_id)
        for doc_id, root in components(shingles, edges).items()
    }


def find_secrets_by_pattern(text: str | None) -> list[tuple[str, int, int]]:
    assignment_pattern = r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    spans = [
        ("assign", *m.span())
        for m in re.finditer(assignment_pattern, text or "", re.I | re.A)
        if len(m[2]) >= 12
    ]
    spans += [
        ("access", *m.span())
        for m in re.finditer(r"AKIA[A-Z0-9]+", text or "")
        if len(m[0]) >= 18
    ]
    spans += [
        ("hex", *m.span())
        for m in re.finditer(r"[0-9a-f]+", text or "")
        if len(m[0]) >= 16
    ]
    return sorted(spans, key=lambda span: span[1])


def deduplicate_passages(corpus: Corpus, window: int = 13) -> dict[int, tuple]:
    results, seen = {}, set()
    for doc_id in sorted(corpus):
        words = split_words(corpus[doc_id])
        removed = _covered_positions(
            [
                start
                for start, ngram in enumerate(sliding_windows(words, window))
                if ngram in seen
            ],
            window,
        )
        seen.update(sliding_windows(words, window))
        results[doc_id] = (
            len(words),
            len(removed),
            " ".join(w for i, w in enumerate(words) if i not in removed),
        )
    return results


def deduplicate_byte_spans(corpus: Corpus, length: int = 100) -> dict[int, tuple]:
    results, seen = {}, set()
    for doc_id in sorted(corpus):
        data = (corpus[doc_id] or "").encode()
        removed_mask = bytearray(len(data))
        for start, window in enumerate(sliding_windows(data, length)):
            if window in seen:
                removed_mask[start : start + length] = b"\1" * length
            seen.add(window)
        kept_bytes = bytes(
            byte
            for byte, is_removed in zip(data, removed_mask, strict=True)
            if not is_removed
        )
        results[doc_id] = (
            len(data),
            sum(removed_mask),
            len(re.findall(b"\1+", removed_mask)),
            kept_bytes,
        )
    return results

"""Infer a credential format as a probabilistic automaton using ALERGIA (Carrasco and Oncina 1994)."""

from __future__ import annotations

import math
import string
from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass, field

import numpy as np

# Valid credential characters. Any other byte terminates a credential and maps to the ``END`` symbol.
ALPHABET = string.digits + string.ascii_letters + "+/_-"
END = len(ALPHABET)
SYMBOL_OF = bytes(ALPHABET.find(chr(byte)) % (END + 1) for byte in range(256))

# Character classes that the random parts of a credential are drawn from.
_CHAR_CLASSES = (
    string.digits,
    "abcdef",
    string.ascii_lowercase[6:],
    "ABCDEF",
    string.ascii_uppercase[6:],
    "+/_-",
)
_SYMBOL_TO_CLASS = [
    next(i for i, char_class in enumerate(_CHAR_CLASSES) if char in char_class)
    for char in ALPHABET
] + [len(_CHAR_CLASSES)]
_SAME_CLASS_MATRIX = np.equal.outer(_SYMBOL_TO_CLASS, _SYMBOL_TO_CLASS).astype(float)

_WILDCARD = -1
_MIN_LITERAL_COUNT = 4
_MIN_LITERAL_SHARE = 1 / 3
_PRIOR_WEIGHT = 2.0
_FEW_SPANS = 32


@dataclass(eq=False)
class _State:
    """A state's outgoing symbol counts and transitions. Symbols without their own edge follow ``_WILDCARD``."""

    counts: np.ndarray = field(default_factory=lambda: np.zeros(END + 1))
    edges: dict[int, _State] = field(default_factory=dict)
    total: float = 0.0
    shares: np.ndarray | None = None

    def add(self, counts: np.ndarray) -> None:
        """Add symbol counts and recompute ``shares``, the relative frequency of each symbol and of its class."""
        self.counts += counts
        self.total = self.counts.sum()
        self.shares = (
            np.append(self.counts, self.counts @ _SAME_CLASS_MATRIX) / self.total
        )


def _build_prefix_tree(examples: Sequence[bytes]) -> _State:
    """Build a prefix tree where infrequent symbols share a wildcard edge, so counts for random parts stay pooled."""
    root = _State()
    stack = [
        (root, 0, [example.translate(SYMBOL_OF) + bytes([END]) for example in examples])
    ]
    while stack:
        state, depth, sequences = stack.pop()
        state.add(
            np.bincount([symbols[depth] for symbols in sequences], minlength=END + 1)
        )
        is_literal = (
            state.counts >= max(_MIN_LITERAL_COUNT, _MIN_LITERAL_SHARE * len(sequences))
        ).tolist()
        branches = defaultdict(list)
        for symbols in sequences:
            if symbols[depth] != END:
                branches[
                    symbols[depth] if is_literal[symbols[depth]] else _WILDCARD
                ].append(symbols)
        for edge in sorted(branches):
            state.edges[edge] = _State()
            stack.append((state.edges[edge], depth + 1, branches[edge]))
    return root


def _are_compatible(target: _State, subtree: _State, significance: float) -> bool:
    """Return whether two states, and all their corresponding successors, pass the Hoeffding compatibility test."""
    stack = [(target, subtree)]
    scale = math.sqrt(math.log(2 / significance) / 2)
    while stack:
        left, right = stack.pop()
        if np.abs(left.shares - right.shares).max() > scale * (
            left.total**-0.5 + right.total**-0.5
        ):
            return False
        stack += [
            (left.edges[edge], child)
            for edge, child in right.edges.items()
            if edge in left.edges
        ]
    return True


def _merge_subtree(target: _State, subtree: _State) -> None:
    stack = [(target, subtree)]
    while stack:
        target_state, source_state = stack.pop()
        target_state.add(source_state.counts)
        for edge, child in source_state.edges.items():
            if target_state.edges.setdefault(edge, child) is not child:
                stack.append((target_state.edges[edge], child))


def _merge_states(root: _State, significance: float) -> dict[_State, int]:
    """Merge each state, highest count first, into the first compatible one. Return the remaining states with ids."""
    state_ids = {root: 0}
    while frontier := [
        (state, edge)
        for state in state_ids
        for edge, child in state.edges.items()
        if child not in state_ids
    ]:
        parent, edge = max(
            frontier, key=lambda transition: transition[0].edges[transition[1]].total
        )
        subtree = parent.edges[edge]
        merge_target = next(
            (
                state
                for state in state_ids
                if _are_compatible(state, subtree, significance)
            ),
            None,
        )
        if merge_target is None:
            state_ids[subtree] = len(state_ids)
        else:
            parent.edges[edge] = merge_target
            _merge_subtree(merge_target, subtree)
    return state_ids


@dataclass(frozen=True)
class Automaton:
    """Transition and log2 probability tables by state and symbol. The start state is 0; -1 means no transition."""

    next_state: np.ndarray
    log_probability: np.ndarray

    @classmethod
    def infer(cls, examples: Sequence[bytes], significance: float = 0.05) -> Automaton:
        """Infer an automaton from ``examples`` over ``ALPHABET``. A lower ``significance`` merges more states."""
        state_ids = _merge_states(_build_prefix_tree(examples), significance)
        next_state = np.full((len(state_ids), END + 1), -1)
        counts = np.array([state.counts for state in state_ids])
        for state, state_id in state_ids.items():
            for edge in sorted(state.edges):
                next_state[state_id, slice(END) if edge == _WILDCARD else edge] = (
                    state_ids[state.edges[edge]]
                )
        # Smooth the counts so an unseen symbol backs off to the frequency of its character class in that state.
        prior = (counts + 0.01) @ _SAME_CLASS_MATRIX / _SAME_CLASS_MATRIX.sum(axis=0)
        n_distinct = np.count_nonzero(counts, axis=1, keepdims=True)
        return cls(
            next_state,
            _log_probabilities(
                counts
                + _PRIOR_WEIGHT * n_distinct * prior / prior.sum(axis=1, keepdims=True)
            ),
        )

    @classmethod
    def of_bigrams(cls, counts: np.ndarray) -> Automaton:
        """Build a Markov chain from a square matrix of bigram counts, with ``END`` also used as the start symbol.

        After a rare symbol, the chain backs off to unigram frequencies.
        """
        next_state = np.tile(np.arange(1, END + 2), (END + 1, 1))
        unigram_counts = counts.sum(axis=0) + 1.0
        return cls(
            next_state,
            _log_probabilities(
                np.roll(counts, 1, axis=0) + unigram_counts / unigram_counts.mean()
            ),
        )

    def log_likelihood(
        self, symbols: np.ndarray, starts: np.ndarray, ends: np.ndarray
    ) -> np.ndarray:
        """Return the log2 probability of each span of ``symbols``.

        Scoring is vectorized across spans until only a few long ones remain, which are faster to score individually.
        """
        scores = np.full(len(starts), -np.inf)
        spans = np.arange(len(starts))
        states = np.zeros(len(starts), np.int64)
        totals = np.zeros(len(starts))
        positions = starts
        while len(spans) > _FEW_SPANS:
            has_ended = positions == ends[spans]
            current_symbols = np.where(has_ended, END, symbols[positions - has_ended])
            totals = totals + self.log_probability[states, current_symbols]
            scores[spans[has_ended]] = totals[has_ended]
            states = self.next_state[states, current_symbols]
            is_active = ~has_ended & (states >= 0)
            spans = spans[is_active]
            states = states[is_active]
            totals = totals[is_active]
            positions = positions[is_active] + 1
        for span, state, total, position in zip(
            spans, states, totals, positions, strict=True
        ):
            scores[span] = total + self._walk(
                state, symbols[position : ends[span]].tobytes()
            )
        return scores

    def _walk(self, state: int, symbols: bytes) -> float:
        total = 0.0
        for symbol in symbols:
            total += self.log_probability.item(state, symbol)
            if (state := self.next_state.item(state, symbol)) < 0:
                return -np.inf
        return total + self.log_probability.item(state, END)


def _log_probabilities(counts: np.ndarray) -> np.ndarray:
    return np.log2(counts / counts.sum(axis=1, keepdims=True))

"""Compilation of multiple regular expressions into one minimal deterministic finite automaton (DFA) over bytes.

Patterns are ASCII and may use literals, escapes, classes, groups, `|`, `?`, `*` and `+`. Each must end in a repeated
character class, its *tail*. Once in its tail, a pattern consumes as many bytes as possible without starting another
match, so its matches are greedy and never overlap. Different patterns match independently.
"""

import re
from collections import deque
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

# This byte never occurs in UTF-8 and no pattern matches it, so it can delimit concatenated texts.
BOUNDARY = b"\xff"
LANE_BYTES = 250

TOKEN = re.compile(r"\[\^?\]?(?:\\.|[^\]\\])*\]|\\x[0-9A-Fa-f]{2}|\\.|.", re.DOTALL)
REGEX_OPERATORS = frozenset("()|?*+")
UNSUPPORTED_TOKENS = frozenset(("{", "}", "^", "$", r"\b", r"\B", r"\A", r"\Z"))


class Automaton(NamedTuple):
    """A DFA. `transitions[state, byte]` is the next state; bit i of `accepts[state]` means pattern i is in its tail."""

    transitions: np.ndarray
    accepts: np.ndarray
    start: int

    def scan(self, data: bytes) -> np.ndarray:
        """Scan the data in one pass and return the bitmask of accepting patterns after each byte.

        The data is split into lanes that are scanned in lockstep, each speculatively from the start state. A lane
        that should have begun in another state is then rescanned until the states converge, usually in a byte or two.
        """
        padded = np.frombuffer(
            data + BOUNDARY * (LANE_BYTES - len(data) % LANE_BYTES), np.uint8
        )
        columns = np.ascontiguousarray(padded.reshape(-1, LANE_BYTES).T)
        table = self.transitions.ravel()
        lane_states = np.empty(columns.shape, table.dtype)
        current_states = np.full(columns.shape[1], self.start)
        for column, next_states in zip(columns, lane_states):
            current_states = table.take(
                current_states.astype(np.intp) * 256 + column, out=next_states
            )
        states = lane_states.T.ravel()
        for pos in range(LANE_BYTES, len(data), LANE_BYTES):
            while pos < len(data) and states[pos] != (
                state := self.transitions[states[pos - 1], data[pos]]
            ):
                states[pos] = state
                pos += 1
        return self.accepts.take(states[: len(data)])


def compile_patterns(patterns: Sequence[tuple[str, bool]]) -> Automaton:
    """Compile up to 64 `(pattern, ignore_case)` pairs into a single search automaton."""
    if not 0 < len(patterns) <= 64:
        raise ValueError("an automaton takes from 1 to 64 patterns")
    nfa = _GlushkovNFA()
    for pattern, ignore_case in patterns:
        nfa.add(pattern, ignore_case)
    return _minimise(_determinise(nfa))


def fixed_width(pattern: str) -> int:
    """Return the number of bytes matched by a pattern with no groups or quantifiers."""
    tokens = TOKEN.findall(pattern)
    if REGEX_OPERATORS.intersection(tokens):
        raise ValueError(
            f"{pattern!r} must be a plain sequence of characters and classes"
        )
    return len(tokens)


class _Fragment(NamedTuple):
    optional: bool
    first: frozenset[int] = frozenset()
    last: frozenset[int] = frozenset()


class _GlushkovNFA:
    """A Glushkov nondeterministic automaton, with one state per literal or character class in the patterns."""

    def __init__(self):
        self.matches: list[frozenset[int]] = []
        self.follows: list[set[int]] = []
        self.pattern_of: list[int] = []
        self.first: set[int] = set()
        self.tails: list[int] = []

    def add(self, pattern: str, ignore_case: bool) -> None:
        tokens = deque(TOKEN.findall(pattern))
        if len(tokens) < 2 or tokens[-1] != "+" or tokens[-2] in REGEX_OPERATORS:
            raise ValueError(f"{pattern!r} must end in a repeated class")
        fragment = self._choice(tokens, re.IGNORECASE if ignore_case else re.NOFLAG)
        if tokens or len(fragment.last) != 1:
            raise ValueError(
                f"{pattern!r} has a stray parenthesis, or a choice outside parentheses"
            )
        self.first |= fragment.first
        self.tails += fragment.last

    def _choice(self, tokens: deque, flags: int) -> _Fragment:
        sequence = _Fragment(optional=True)
        while tokens and tokens[0] not in ("|", ")"):
            fragment = self._repeated(tokens, flags)
            self._link(sequence.last, fragment.first)
            sequence = _Fragment(
                sequence.optional and fragment.optional,
                (
                    sequence.first | fragment.first
                    if sequence.optional
                    else sequence.first
                ),
                sequence.last | fragment.last if fragment.optional else fragment.last,
            )
        if _consume_token(tokens, "|"):
            branch = self._choice(tokens, flags)
            return _Fragment(
                sequence.optional or branch.optional,
                sequence.first | branch.first,
                sequence.last | branch.last,
            )
        return sequence

    def _repeated(self, tokens: deque, flags: int) -> _Fragment:
        if _consume_token(tokens, "("):
            fragment = self._choice(tokens, flags)
            if not _consume_token(tokens, ")"):
                raise ValueError("a parenthesis is not closed")
        else:
            fragment = self._position(tokens.popleft(), flags)
        quantifier = _consume_token(tokens, "?", "*", "+")
        if quantifier in ("*", "+"):
            self._link(fragment.last, fragment.first)
        return fragment._replace(optional=fragment.optional or quantifier in ("?", "*"))

    def _position(self, token: str, flags: int) -> _Fragment:
        if token in REGEX_OPERATORS | UNSUPPORTED_TOKENS or not token.isascii():
            raise ValueError(f"{token!r} is not supported at this place in a pattern")
        atom = re.compile(token.encode(), flags)
        positions = frozenset([len(self.matches)])
        self.matches.append(
            frozenset(
                byte for byte in range(BOUNDARY[0]) if atom.fullmatch(bytes([byte]))
            )
        )
        self.follows.append(set())
        self.pattern_of.append(len(self.tails))
        return _Fragment(False, positions, positions)

    def _link(self, sources: frozenset[int], targets: frozenset[int]) -> None:
        for source in sources:
            self.follows[source] |= targets


def _consume_token(tokens: deque, *expected: str) -> str | None:
    return tokens.popleft() if tokens and tokens[0] in expected else None


def _determinise(nfa: _GlushkovNFA) -> Automaton:
    """Build a DFA by subset construction. A match may start at any byte, so initial positions are always reachable."""
    positions_by_byte = [
        {pos for pos, accepted in enumerate(nfa.matches) if byte in accepted}
        for byte in range(256)
    ]
    tail_by_pos = [nfa.tails[pattern] for pattern in nfa.pattern_of]
    subsets = [frozenset()]
    state_ids = {frozenset(): 0}
    transitions = []
    for subset in subsets:
        reachable = nfa.first.union(*(nfa.follows[pos] for pos in subset))
        for byte in range(256):
            matched = reachable & positions_by_byte[byte]
            target = frozenset(
                pos
                for pos in matched
                if pos == tail_by_pos[pos] or tail_by_pos[pos] not in matched
            )
            if target not in state_ids:
                state_ids[target] = len(subsets)
                subsets.append(target)
            transitions.append(state_ids[target])
    accepts = [
        sum(1 << bit for bit, tail in enumerate(nfa.tails) if tail in subset)
        for subset in subsets
    ]
    mask_type = np.min_scalar_type(2 ** len(nfa.tails) - 1)
    return Automaton(
        np.reshape(transitions, (-1, 256)), np.array(accepts, mask_type), 0
    )


def _minimise(automaton: Automaton) -> Automaton:
    """Minimise a DFA with Moore's algorithm: partition states by accept mask, then refine by transitions until stable."""
    _, representatives, classes = np.unique(
        automaton.accepts, return_index=True, return_inverse=True
    )
    num_classes = 0
    while num_classes < len(representatives):
        num_classes = len(representatives)
        signatures = np.column_stack((classes, classes[automaton.transitions]))
        _, representatives, classes = np.unique(
            signatures, axis=0, return_index=True, return_inverse=True
        )
    transitions = classes[automaton.transitions[representatives]].astype(
        np.min_scalar_type(num_classes)
    )
    return Automaton(
        transitions, automaton.accepts[representatives], int(classes[automaton.start])
    )

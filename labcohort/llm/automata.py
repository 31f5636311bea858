"""Compile regular expressions into a single minimal byte-level DFA.

Patterns are ASCII and may use literals, classes, groups, alternation, greedy repetition and
``(?i)``. Anchors, lookaround, backreferences and lazy repetition raise ``ValueError``.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from re import _compiler, _parser

import numpy as np

MAX_PATTERNS = 64
MAX_STATES = 1 << 16
_LANE_BYTES = 256


@dataclass(frozen=True)
class Automaton:
    """A table-driven DFA. State 0 is the start state; bit i of ``accepts`` marks pattern i."""

    transitions: np.ndarray
    accepts: np.ndarray
    dead: int | None

    def states(self, data: np.ndarray) -> np.ndarray:
        """Return the DFA state after each input byte.

        The input is split into lanes that run in lockstep, each speculatively beginning in the
        start state. A mispredicted lane is rerun until its states converge with the previous run.
        """
        lanes = (
            np.pad(data, (0, -len(data) % _LANE_BYTES))
            .reshape(-1, _LANE_BYTES)
            .T.copy()
        )
        table = self.transitions.ravel()
        states = np.empty(lanes.shape, table.dtype)
        start_states = state = np.zeros(lanes.shape[1], table.dtype)
        for step, column in enumerate(lanes):
            states[step] = state = table.take((state << 8) + column)
        while len(
            mispredicted := np.flatnonzero(start_states[1:] != states[-1, :-1]) + 1
        ):
            start_states[mispredicted] = state = states[-1, mispredicted - 1]
            for step, column in enumerate(lanes):
                state = table.take((state << 8) + column[mispredicted])
                changed = state != states[step, mispredicted]
                mispredicted = mispredicted[changed]
                state = state[changed]
                if not len(mispredicted):
                    break
                states[step, mispredicted] = state
        return states.T.ravel()[: len(data)]

    def longest_match(self, data: bytes, start: int) -> int | None:
        """Return the end offset of the longest match at ``start``, or None if there is no match."""
        next_state = self.transitions.item
        accepts = self.accepts.item
        state, end = 0, start if accepts(0) else None
        for position in range(start, len(data)):
            state = next_state(state, data[position])
            if state == self.dead:
                break
            if accepts(state):
                end = position + 1
        return end


def build_match_automaton(pattern: str) -> Automaton:
    """Build a DFA that accepts exactly the strings that fully match the pattern."""
    return _minimize(
        *_determinize(_PositionNFA([pattern], backward=False), anywhere=False)
    )


def build_reverse_automaton(patterns: Sequence[str]) -> Automaton:
    """Build a DFA that scans text backward and accepts at the start of every pattern match."""
    if len(patterns) > MAX_PATTERNS:
        raise ValueError(f"one automaton holds at most {MAX_PATTERNS} patterns")
    return _minimize(
        *_determinize(_PositionNFA(patterns, backward=True), anywhere=True)
    )


class _PositionNFA:
    """A position (Glushkov) NFA: a start state plus one state per byte test in the patterns."""

    def __init__(self, patterns: Sequence[str], backward: bool):
        self._direction = -1 if backward else 1
        self.tests = [[False] * 256]
        self.follows: list[set[int]] = [set()]
        self.finals = []
        for pattern in patterns:
            tree = _parser.parse(pattern.encode("ascii"))
            self.finals.append(self._sequence(tree, {0}, tree.state.flags))

    def _sequence(self, items: Sequence, ends: set[int], flags: int) -> set[int]:
        """Append items after the positions in ``ends`` and return the new end positions."""
        for item in list(items)[:: self._direction]:
            ends = self._item(item, ends, flags)
        return ends

    def _item(self, item: tuple, ends: set[int], flags: int) -> set[int]:
        match item:
            case (_parser.LITERAL | _parser.NOT_LITERAL | _parser.IN | _parser.ANY, _):
                matcher = _compiler.compile(
                    _parser.SubPattern(_parser.State(), [item]), flags
                )
                position = self._add(
                    [bool(matcher.match(bytes([byte]))) for byte in range(256)]
                )
                self._link(ends, {position})
                return {position}
            case (_parser.SUBPATTERN, (_, add_flags, del_flags, body)):
                return self._sequence(body, ends, (flags | add_flags) & ~del_flags)
            case (_parser.BRANCH, (_, branches)):
                return set().union(
                    *(self._sequence(branch, ends, flags) for branch in branches)
                )
            case (_parser.MAX_REPEAT, (min_count, _parser.MAXREPEAT, body)):
                for _ in range(min_count - 1):
                    ends = self._sequence(body, ends, flags)
                loop_entry = self._add([False] * 256)
                exits = self._sequence(body, {loop_entry}, flags)
                self._link(ends | exits, set(self.follows[loop_entry]))
                return exits | ends if min_count == 0 or loop_entry in exits else exits
            case (_parser.MAX_REPEAT, (min_count, max_count, body)):
                exits = set()
                for count in range(max_count):
                    if count >= min_count:
                        exits |= ends
                    ends = self._sequence(body, ends, flags)
                return exits | ends
        raise ValueError(f"{item[0]} has no place in a finite automaton")

    def _add(self, byte_mask: list[bool]) -> int:
        self.tests.append(byte_mask)
        self.follows.append(set())
        return len(self.tests) - 1

    def _link(self, sources: set[int], targets: set[int]) -> None:
        for source in sources:
            self.follows[source] |= targets


def _determinize(
    nfa: _PositionNFA, anywhere: bool
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Convert the NFA to a DFA by subset construction over byte equivalence classes."""
    class_masks, byte_class = np.unique(
        np.array(nfa.tests).T, axis=0, return_inverse=True
    )
    class_positions = [frozenset(np.flatnonzero(mask).tolist()) for mask in class_masks]
    restart = frozenset([0] if anywhere else [])
    subsets = [frozenset([0])]
    state_ids, table = {subsets[0]: 0}, []
    for subset in subsets:
        reachable = frozenset().union(*(nfa.follows[position] for position in subset))
        targets = [reachable & positions | restart for positions in class_positions]
        for target in targets:
            if state_ids.setdefault(target, len(subsets)) == len(subsets):
                subsets.append(target)
        if len(subsets) > MAX_STATES:
            raise ValueError(
                "the patterns need too many states; use fewer counted repetitions"
            )
        table.append([state_ids[target] for target in targets])
    accepts = [
        sum(1 << index for index, final in enumerate(nfa.finals) if subset & final)
        for subset in subsets
    ]
    return np.array(table), np.array(accepts, np.uint64), byte_class.ravel()


def _minimize(
    table: np.ndarray, accepts: np.ndarray, byte_class: np.ndarray
) -> Automaton:
    """Minimize the DFA with Moore's algorithm, refining blocks until they hold equivalent states."""
    block_ids, representatives = _factorize_rows(accepts[:, None])
    while True:
        n_blocks = len(representatives)
        block_ids, representatives = _factorize_rows(
            np.column_stack([block_ids, block_ids[table]])
        )
        if len(representatives) == n_blocks:
            break
    table = block_ids[table[representatives]]
    accepts = accepts[representatives]
    dead_states = np.flatnonzero(
        (table.T == np.arange(n_blocks)).all(axis=0) & (accepts == 0)
    )
    transitions = np.ascontiguousarray(table[:, byte_class], np.int32)
    return Automaton(
        transitions, accepts, int(dead_states[0]) if len(dead_states) else None
    )


def _factorize_rows(rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each row's code, assigned in order of appearance, and each code's first row index."""
    code_by_row: dict[bytes, int] = {}
    codes = np.array(
        [code_by_row.setdefault(row.tobytes(), len(code_by_row)) for row in rows]
    )
    return codes, np.unique(codes, return_index=True)[1]

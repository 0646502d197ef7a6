"""A suffix automaton that accepts the substrings of a text, packed for vectorised NumPy lookups."""

from dataclasses import dataclass

import numpy as np

_UNKNOWN = 0


@dataclass(frozen=True)
class SuffixAutomaton:
    """A suffix automaton with the transitions of all states interleaved in two arrays.

    A symbol is a code point's 1-based index in ``alphabet``, or 0 if it is unknown. A state is an
    offset into the arrays, with 0 as the initial state. A transition exists if
    ``symbols[state + symbol] == symbol``, and ``targets[state + symbol]`` is then the next state.
    The array size is linear in the text length, regardless of the alphabet size.
    """

    alphabet: np.ndarray
    symbols: np.ndarray
    targets: np.ndarray

    @classmethod
    def of_text(cls, code_points: np.ndarray) -> "SuffixAutomaton":
        """Build the automaton from a non-empty array of code points."""
        alphabet, alphabet_idx = np.unique(code_points, return_inverse=True)
        transitions, last_state = _build_transitions((alphabet_idx + 1).tolist())
        offsets = _pack_transitions(transitions)
        size = max(offsets) + len(alphabet) + 1
        # An unknown symbol leads to the state of the full text, which has no outgoing transitions.
        symbols = [-1] * size
        targets = [offsets[last_state]] * size
        for offset, edges in zip(offsets, transitions):
            for symbol, target in edges.items():
                symbols[offset + symbol], targets[offset + symbol] = (
                    symbol,
                    offsets[target],
                )
        return cls(
            *(
                np.array(values, dtype=np.int32)
                for values in (alphabet, symbols, targets)
            )
        )

    def parse(self, sequences: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Greedily parse each column of code points into the longest substrings of the text.

        Returns the phrase count and the unknown code point count for each column. Each unknown
        code point is a phrase by itself. All columns advance together from the top, one row per
        step.
        """
        symbol_map = np.full(
            max(sequences.max(), self.alphabet[-1]) + 1, _UNKNOWN, dtype=np.int32
        )
        symbol_map[self.alphabet] = np.arange(1, len(self.alphabet) + 1)
        step_count, sequence_count = sequences.shape
        states = np.full(sequence_count, self.targets[_UNKNOWN])
        extension_counts, unknown_counts = np.zeros((2, sequence_count), dtype=np.int32)
        for code_points in sequences:
            symbols = symbol_map.take(code_points)
            has_transition = self.symbols.take(states + symbols) == symbols
            states = self.targets.take(states * has_transition + symbols)
            extension_counts += has_transition
            unknown_counts += symbols == _UNKNOWN
        return step_count - extension_counts, unknown_counts


def _build_transitions(text: list[int]) -> tuple[list[dict[int, int]], int]:
    """Return each state's transitions and the state of the full text (Blumer et al., 1985)."""
    transitions: list[dict[int, int]] = [{}]
    suffix_link, max_length, last_state = [-1], [0], 0
    for symbol in text:
        state, last_state = last_state, len(transitions)
        transitions.append({})
        suffix_link.append(0)
        max_length.append(max_length[state] + 1)
        while state >= 0 and symbol not in transitions[state]:
            transitions[state][symbol] = last_state
            state = suffix_link[state]
        if state < 0:
            continue
        target = transitions[state][symbol]
        if max_length[target] == max_length[state] + 1:
            suffix_link[last_state] = target
            continue
        clone = len(transitions)
        transitions.append(transitions[target].copy())
        suffix_link.append(suffix_link[target])
        max_length.append(max_length[state] + 1)
        suffix_link[target] = suffix_link[last_state] = clone
        while state >= 0 and transitions[state].get(symbol) == target:
            transitions[state][symbol] = clone
            state = suffix_link[state]
    return transitions, last_state


def _pack_transitions(transitions: list[dict[int, int]]) -> list[int]:
    """Assign increasing offsets to the states so that no two transitions collide."""
    occupied_slots: set[int] = set()
    offsets, offset = [], 0
    for edges in transitions:
        while any(offset + symbol in occupied_slots for symbol in edges):
            offset += 1
        occupied_slots.update(offset + symbol for symbol in edges)
        offsets.append(offset)
        offset += 1
    return offsets

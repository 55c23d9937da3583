"""Cross-parse texts against a reference text (Ziv and Merhav, 1993) using the reference's suffix automaton."""

from array import array

import numpy as np

# Pads sequences to a common length. This byte never occurs in valid UTF-8.
PADDING = 0xFF


def build_suffix_automaton(text: bytes, alphabet_size: int) -> np.ndarray:
    """Build the transition table, indexed by state and symbol, with 0 for no transition (Blumer et al., 1985).

    Symbols must be below ``alphabet_size``. From state 0, the automaton accepts exactly the substrings of ``text``.
    """
    table = np.zeros((2 * len(text) + 1, alphabet_size), np.int32)
    transitions = memoryview(table)
    suffix_links = array("i", [-1])
    max_lengths = array("i", [0])
    last = 0
    for symbol in text:
        state, last = last, len(suffix_links)
        suffix_links.append(0)
        max_lengths.append(max_lengths[state] + 1)
        while state >= 0 and not transitions[state, symbol]:
            transitions[state, symbol] = last
            state = suffix_links[state]
        if state < 0:
            continue
        suffix_links[last] = target = transitions[state, symbol]
        if max_lengths[target] > max_lengths[state] + 1:
            clone = len(suffix_links)
            table[clone] = table[target]
            suffix_links.append(suffix_links[target])
            max_lengths.append(max_lengths[state] + 1)
            suffix_links[target] = suffix_links[last] = clone
            while state >= 0 and transitions[state, symbol] == target:
                transitions[state, symbol] = clone
                state = suffix_links[state]
    return table[: len(suffix_links)]


class CrossParser:
    """Greedily splits texts into their longest matches in a reference and counts the resulting phrases.

    When the automaton has no transition, the next phrase starts from the root.
    """

    def __init__(self, reference: bytes) -> None:
        alphabet = sorted(set(reference))
        byte_to_column = np.full(256, len(alphabet), np.uint8)
        byte_to_column[alphabet] = range(len(alphabet))
        self._columns = byte_to_column.tobytes()
        self._width = len(alphabet) + 1
        self._next = build_suffix_automaton(
            reference.translate(self._columns), self._width
        ).ravel()

    def count_phrases(self, sequences: np.ndarray) -> np.ndarray:
        """Count the phrases in each column of an end-padded byte matrix. A byte not in the reference is one phrase."""
        symbols = np.frombuffer(
            sequences.tobytes().translate(self._columns), np.uint8
        ).reshape(sequences.shape)
        states, phrase_counts = np.zeros((2, sequences.shape[1]), np.int32)
        for symbol_row in symbols:
            next_states = self._next.take(states * self._width + symbol_row) * (
                states > 0
            )
            is_boundary = next_states == 0
            states = next_states + self._next.take(symbol_row) * is_boundary
            phrase_counts += is_boundary
        return phrase_counts - np.count_nonzero(sequences == PADDING, axis=0)

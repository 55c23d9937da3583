"""A byte-level BPE tokenizer implemented as two chained deterministic transducers.

The *splitter* reads character classes and emits word boundaries. It has nine states, so a chunk of
text can be represented by a state map from entry state to exit state. Map composition is associative,
so a prefix scan gives the state at every character without a sequential pass.

The *merger* reads a word's bytes. Each transition stores the number of tokens it emits.
See Berglund, Martens and van der Merwe, "Constructing a BPE Tokenization DFA" (2024).
"""

from collections.abc import Iterable
from itertools import product

import numpy as np

# Character classes. Letters in the contractions 's 'd 'm 't 're 've 'll get dedicated classes; END terminates each text.
LETTER, S_D_M_T, R_V, L, E, DIGIT, SYMBOL, APOSTROPHE, SPACE, OTHER_WHITE, END = (
    _CLASSES
) = range(11)
CONTRACTION_CLASSES = {
    "sdmt": S_D_M_T,
    "rv": R_V,
    "l": L,
    "e": E,
    "'": APOSTROPHE,
    " ": SPACE,
}

_START, _LETTERS, _DIGITS, _SYMBOLS, _QUOTE, _QUOTE_R_V, _QUOTE_L, _SPACED, _WHITE = (
    _STATES
) = range(9)
_CLASS_TO_RUN_STATE = {
    DIGIT: _DIGITS,
    SYMBOL: _SYMBOLS,
    APOSTROPHE: _SYMBOLS,
    SPACE: _SPACED,
    OTHER_WHITE: _WHITE,
    END: _START,
}
_CUT_HERE, _CUT_BEFORE = 1, 2


def _splitter_transition(state: int, char_class: int) -> tuple[int, int]:
    """Return the splitter's next state and flags marking a word start at this character, the previous one, or both."""
    run_state = _CLASS_TO_RUN_STATE.get(char_class, _LETTERS)
    new_word_state = _QUOTE if char_class == APOSTROPHE else run_state
    if state in (_SPACED, _WHITE) and char_class != END:
        if run_state in (_SPACED, _WHITE):
            return run_state, 0
        # Split off the last whitespace character: a space prefixes the next word, any other becomes its own word.
        return (
            (run_state, _CUT_BEFORE)
            if state == _SPACED
            else (new_word_state, _CUT_BEFORE | _CUT_HERE)
        )
    if state in (_QUOTE_R_V, _QUOTE_L):
        if char_class == (E if state == _QUOTE_R_V else L):
            return _START, 0
        return new_word_state, _CUT_BEFORE | (0 if run_state == _LETTERS else _CUT_HERE)
    if state == _QUOTE and char_class in (S_D_M_T, R_V, L):
        return {S_D_M_T: _START, R_V: _QUOTE_R_V, L: _QUOTE_L}[char_class], 0
    if char_class != END and run_state == (_SYMBOLS if state == _QUOTE else state):
        return run_state, 0
    return new_word_state, _CUT_HERE


class WordSplitter:
    """Finds word boundaries. All reachable state maps are enumerated up front, so composing two is a table lookup."""

    def __init__(self) -> None:
        transitions = np.array(
            [
                [_splitter_transition(state, char_class) for state in _STATES]
                for char_class in _CLASSES
            ]
        )
        class_maps = [tuple(row) for row in transitions[:, :, 0].tolist()]
        state_maps = [tuple(_STATES)]
        for state_map in state_maps:
            state_maps.extend(
                {
                    _compose_state_maps(state_map, class_map)
                    for class_map in class_maps
                }.difference(state_maps)
            )
        map_to_id = {state_map: index for index, state_map in enumerate(state_maps)}

        self._map_of_class = np.array(
            [map_to_id[class_map] for class_map in class_maps], np.uint8
        )
        self._composed = np.zeros((256, 256), np.uint8)
        for first, second in product(state_maps, repeat=2):
            self._composed[map_to_id[first], map_to_id[second]] = map_to_id[
                _compose_state_maps(first, second)
            ]
        self._cuts = np.zeros((256, 256), np.uint8)
        self._cuts[: len(state_maps), : len(_CLASSES)] = transitions[
            :, [state_map[_START] for state_map in state_maps], 1
        ].T

    def word_starts(self, classes: np.ndarray) -> np.ndarray:
        """Return a boolean mask of the characters that start a word."""
        boundary_flags = _look_up(
            self._cuts, self._scan(self._map_of_class.take(classes)), classes
        )
        is_word_start = (boundary_flags & _CUT_HERE).astype(bool)
        is_word_start[:-1] |= boundary_flags[1:] >= _CUT_BEFORE
        return is_word_start

    def _scan(self, map_ids: np.ndarray) -> np.ndarray:
        """Compute an exclusive prefix scan of the state maps by recursively composing adjacent pairs."""
        prefixes = np.zeros_like(map_ids)
        if len(map_ids) > 1:
            left, right = map_ids[:-1:2], map_ids[1::2]
            pairs = np.append(
                _look_up(self._composed, left, right), map_ids[2 * len(right) :]
            )
            prefixes[::2] = self._scan(pairs)
            prefixes[1::2] = _look_up(self._composed, prefixes[:-1:2], left)
        return prefixes


def _compose_state_maps(first: tuple, second: tuple) -> tuple:
    return tuple(second[state] for state in first)


def _look_up(table: np.ndarray, rows: np.ndarray, columns: np.ndarray) -> np.ndarray:
    return table.take(rows.astype(np.uint16) << 8 | columns)


class BpeMerger(dict):
    """Counts the BPE tokens in a word by mapping ``state + byte`` to ``next state + tokens emitted``.

    A state is a multiple of 2^16 and represents the pending bytes whose tokenization later input can still change.
    The full automaton is too large to build, so transitions are compiled lazily from the merge rules and cached.
    The cache is cleared when it exceeds ``max_transitions``, which affects performance but not results.
    """

    _WORD_END, _EMITTED = 256, (1 << 16) - 1
    _FEWEST_LANES = 32

    def __init__(
        self, merges: Iterable[tuple[bytes, bytes]], max_transitions: int = 1_000_000
    ) -> None:
        self._most_transitions = max_transitions
        # Token ids are assigned in merge rule order.
        self._token = {bytes([byte]): byte for byte in range(256)}
        self._halves: list[tuple[int, int]] = [(byte, byte) for byte in range(256)]
        self._merged: dict[tuple[int, int], int] = {}
        for left, right in merges:
            pair = self._token.get(left), self._token.get(right)
            if (
                None in pair
                or left + right in self._token
                or not self._stay_apart(*pair)
            ):
                raise ValueError(
                    f"The rule that merges {left!r} and {right!r} does not follow from earlier rules."
                )
            self._token[left + right] = self._merged[pair] = len(self._halves)
            self._halves.append(pair)
        self._unfinished = {
            token[:length] for token in self._token for length in range(1, len(token))
        }
        self._forget()

    def count(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the number of tokens in each word. Vectorised across words; the few longest finish in a scalar loop."""
        counts = np.zeros(len(offsets) - 1, np.int64)
        symbols = np.insert(data.astype(np.int64), offsets[1:], self._WORD_END)
        word_indices = np.arange(len(counts))
        positions, states = offsets[:-1] + word_indices, np.zeros_like(counts)
        while len(word_indices) >= self._FEWEST_LANES:
            keys, key_indices = np.unique(
                self._within_memory(states) + symbols[positions], return_inverse=True
            )
            transitions = np.fromiter(
                map(self.__getitem__, keys.tolist()), np.int64, len(keys)
            )[key_indices]
            counts[word_indices] += transitions & self._EMITTED
            is_active = symbols[positions] != self._WORD_END
            word_indices, positions, states = (
                word_indices[is_active],
                positions[is_active] + 1,
                transitions[is_active] & ~self._EMITTED,
            )
        pending = [self._pending[state >> 16] for state in states.tolist()]
        for word_index, start, pending_bytes in zip(word_indices, positions, pending):
            counts[word_index] += self._walk(
                [
                    *pending_bytes,
                    *symbols[start : offsets[word_index + 1] + word_index + 1].tolist(),
                ]
            )
        return counts

    def _walk(self, symbols: list[int]) -> int:
        state = count = 0
        for symbol in symbols:
            if len(self) > self._most_transitions:
                state = int(self._within_memory(np.array([state]))[0])
            transition = self[state + symbol]
            state = transition & ~self._EMITTED
            count = count + (transition & self._EMITTED)
        return count

    def __missing__(self, key: int) -> int:
        # ``sizes[i]`` encodes the length of the last token if the word ended at pending byte ``i``.
        pending = self._pending[key >> 16]
        sizes = self._sizes[key >> 16]
        symbol = key & self._EMITTED
        if symbol == self._WORD_END:
            stable_length = len(pending)
        else:
            pending += bytes([symbol])
            sizes += chr(self._last_token_size(pending, sizes))
            stable_length = self._settled_bytes(pending, sizes)
        num_emitted, end = 0, stable_length
        while end:
            num_emitted = num_emitted + 1
            end = end - ord(sizes[end - 1])
        self[key] = transition = (
            self._state(pending[stable_length:], sizes[stable_length:]) + num_emitted
        )
        return transition

    def _last_token_size(self, word: bytes, sizes: str) -> int:
        """Return the length of the word's last token: the only suffix token compatible with the token before it."""
        for start in range(len(word) - 1):
            token = self._token.get(word[start:])
            if token is None:
                continue
            if not start or self._stay_apart(
                self._token[word[start - ord(sizes[start - 1]) : start]], token
            ):
                return len(word) - start
        return 1

    def _stay_apart(self, left: int, right: int) -> bool:
        """Check that no higher-priority rule merges across the two tokens' boundary, undoing their merges in reverse order."""
        pair_to_token = self._merged
        token_to_pair = self._halves
        rank_limit = len(token_to_pair)
        while pair_to_token.get((left, right), rank_limit) >= rank_limit:
            if left < 256 > right:
                return True
            if left > right:
                rank_limit, left = left, token_to_pair[left][1]
            else:
                rank_limit = right + 1
                right = token_to_pair[right][0]
        return False

    def _settled_bytes(self, word: bytes, sizes: str) -> int:
        """Return the offset of the last token boundary that further input cannot change."""
        stable_length = len(word)
        for start in range(len(word)):
            if word[start:] in self._unfinished:
                while start != stable_length:
                    if start > stable_length:
                        start -= ord(sizes[start - 1])
                    else:
                        stable_length -= ord(sizes[stable_length - 1])
                if not stable_length:
                    break
        return stable_length

    def _state(self, pending: bytes, sizes: str) -> int:
        state = self._number.setdefault(pending, len(self._pending) << 16)
        if state >> 16 == len(self._pending):
            self._pending.append(pending)
            self._sizes.append(sizes)
        return state

    def _within_memory(self, states: np.ndarray) -> np.ndarray:
        """Clear the transition cache if it exceeds the limit, and return ``states``, renumbered if it was cleared."""
        if len(self) <= self._most_transitions:
            return states
        saved_states = [
            (self._pending[state >> 16], self._sizes[state >> 16])
            for state in states.tolist()
        ]
        self._forget()
        return np.array([self._state(*state) for state in saved_states], np.int64)

    def _forget(self) -> None:
        self.clear()
        self._number, self._pending, self._sizes = {b"": 0}, [b""], [""]

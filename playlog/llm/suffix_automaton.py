"""A suffix automaton for greedily parsing texts into substrings of a reference text."""

from collections.abc import Callable, Iterable, Sequence

import numpy as np

BLOCK_BYTES = 256

_PADDING = 0
_WARMUP_BYTES = 32


class TextBlocks:
    """Texts split into fixed-size blocks for vectorized parsing. Texts must not contain NUL bytes.

    ``columns`` holds one block per column, ``owners`` maps each block to the index of its text,
    and ``follows`` flags blocks that belong to the same text as the previous block.
    """

    def __init__(self, texts: Sequence[bytes], block_bytes: int = BLOCK_BYTES):
        padded = b"".join(
            text + bytes([_PADDING]) * (-len(text) % block_bytes) for text in texts
        )
        self.sizes = np.array([len(text) for text in texts], np.int64)
        self.columns = np.frombuffer(padded, np.uint8).reshape(-1, block_bytes).T.copy()
        self.owners = np.repeat(np.arange(len(texts)), -(-self.sizes // block_bytes))
        self.follows = np.diff(self.owners, prepend=-1) == 0


class SuffixAutomaton:
    """Accepts the substrings of a NUL-free reference, using at most three transitions per byte."""

    def __init__(self, reference: bytes):
        self.size = len(reference)
        alphabet = sorted(set(reference))
        # Symbol 0 is padding; symbol 1 is any byte that is not in the reference.
        self._symbols = np.ones(256, np.int32)
        self._symbols[_PADDING] = 0
        self._symbols[alphabet] = np.arange(2, len(alphabet) + 2)
        transitions = _build_transitions(reference)
        self._shape = len(transitions), len(alphabet) + 2
        edges = [
            (state, *edge)
            for state, outgoing in enumerate(transitions)
            for edge in outgoing.items()
        ]
        self._edges = np.array(edges, np.int32).reshape(-1, 3).T

    def count_phrases(self, blocks: TextBlocks) -> np.ndarray:
        """Count the greedy longest-match phrases in each text. An unknown byte counts as one.

        All blocks advance in lockstep, with one table lookup per byte. Parses that start at
        different offsets synchronize quickly, so a short warm-up predicts each block's start state.
        Mispredictions are then corrected, so the count does not depend on the block size.
        """
        table = self._table()
        columns = blocks.columns
        is_continuation = blocks.follows

        def parse_blocks(rows: np.ndarray, states: np.ndarray | int) -> tuple:
            return _advance(table.take, map(self._symbols.take, rows), states)

        def find_mispredicted_blocks() -> np.ndarray:
            return np.flatnonzero(
                is_continuation & (start_states != np.roll(end_states, 1))
            )

        predicted_states, _ = parse_blocks(columns[-_WARMUP_BYTES:], 0)
        start_states = np.roll(predicted_states, 1) * is_continuation
        end_states, counts = parse_blocks(columns, start_states)
        to_retry = find_mispredicted_blocks()
        start_states[to_retry] = end_states[to_retry - 1]
        end_states[to_retry], counts[to_retry] = parse_blocks(
            columns[:, to_retry], start_states[to_retry]
        )

        # Parses of a periodic text never synchronize, so fall back to a sequential scan.
        for column in find_mispredicted_blocks():
            while (
                column < len(end_states)
                and is_continuation[column]
                and start_states[column] != end_states[column - 1]
            ):
                start_states[column] = state = end_states.item(column - 1)
                symbols = self._symbols[columns[:, column]].tolist()
                end_states[column], counts[column] = _advance(
                    table.item, symbols, state
                )
                column += 1
        return np.bincount(blocks.owners, counts, len(blocks.sizes)).astype(np.int64)

    def _table(self) -> np.ndarray:
        """Build the dense transition table, indexed by state and symbol.

        Each entry packs the next state's row offset with a new-phrase bit. The table is ten times
        the size of the edge list, so it is only kept in memory during a parse.
        """
        states, edge_bytes, targets = self._edges
        symbols = self._symbols[edge_bytes]
        entries = targets * self._shape[1] << 1
        restart_row = np.ones(self._shape[1], np.int32)
        restart_row[0] = 0
        restart_row[symbols[states == 0]] = entries[states == 0] | 1
        table = np.tile(restart_row, (self._shape[0], 1))
        table[states, symbols] = entries | (states == 0)
        return table.ravel()


def _advance(get_entry: Callable, symbols: Iterable, state: np.ndarray | int) -> tuple:
    """Return the end state and number of phrases started, for a scalar or array ``state``."""
    phrase_count = 0
    for symbol in symbols:
        entry = get_entry(state + symbol)
        state = entry >> 1
        phrase_count += entry & 1
    return state, phrase_count


def _build_transitions(reference: bytes) -> list[dict[int, int]]:
    """Build the automaton byte by byte (Blumer et al., 1985). State 0 is the initial state."""
    transitions = [{}]
    suffix_links = [-1]
    lengths = [0]
    last = 0

    def add_state(outgoing: dict[int, int], suffix_link: int, length: int) -> int:
        transitions.append(outgoing)
        suffix_links.append(suffix_link)
        lengths.append(length)
        return len(transitions) - 1

    for byte in reference:
        state = last
        last = add_state({}, 0, lengths[last] + 1)
        while state >= 0 and byte not in transitions[state]:
            transitions[state][byte] = last
            state = suffix_links[state]
        if state < 0:
            continue
        suffix_links[last] = target = transitions[state][byte]
        if lengths[target] > lengths[state] + 1:
            clone = add_state(
                dict(transitions[target]), suffix_links[target], lengths[state] + 1
            )
            suffix_links[last] = suffix_links[target] = clone
            while state >= 0 and transitions[state].get(byte) == target:
                transitions[state][byte] = clone
                state = suffix_links[state]
    return transitions

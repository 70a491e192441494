"""A generalised suffix automaton over word IDs (Blumer et al., 1987).

It accepts every substring of its input sequences. State 0 represents the empty string. Each state
represents the substrings with the same set of end positions; `length` is the length of the longest,
and `link` is the suffix link to the state of the longest suffix with additional end positions.
"""

from bisect import bisect_left
from collections.abc import Iterable, Iterator, Sequence

import numpy as np

from tickerlake.llm.arrays import bounds_of


class _AutomatonBuilder:
    def __init__(self) -> None:
        self.edges: list[dict[int, int]] = [{}]
        self.length, self.link = [0], [-1]

    def extend(self, last: int, word: int) -> int:
        """Append a word to the sequence ending in state `last` and return the new end state."""
        if word in self.edges[last]:
            return self._exact_target(last, word)
        state = self._add_state({}, self.length[last] + 1, 0)
        while last >= 0 and word not in self.edges[last]:
            self.edges[last][word] = state
            last = self.link[last]
        if last >= 0:
            self.link[state] = self._exact_target(last, word)
        return state

    def window_states(self, sequence: Sequence[int], size: int) -> Iterator[int]:
        """Yield the state of each `size`-word window. Call only after adding all sequences."""
        state = 0
        for n_read, word in enumerate(sequence, start=1):
            state = self.edges[state][word]
            while self.length[self.link[state]] >= size:
                state = self.link[state]
            if n_read >= size:
                yield state

    def _exact_target(self, source: int, word: int) -> int:
        """Return an edge's target state, cloning it if it also represents longer substrings."""
        target = self.edges[source][word]
        if self.length[target] == self.length[source] + 1:
            return target
        edges = dict(self.edges[target])
        length = self.length[source] + 1
        clone = self.link[target] = self._add_state(edges, length, self.link[target])
        while source >= 0 and self.edges[source].get(word) == target:
            self.edges[source][word] = clone
            source = self.link[source]
        return clone

    def _add_state(self, edges: dict[int, int], length: int, link: int) -> int:
        self.edges.append(edges)
        self.length.append(length)
        self.link.append(link)
        return len(self.edges) - 1


def build_automaton(
    sequences: Sequence[Sequence[int]], window_sizes: Sequence[int]
) -> dict[str, np.ndarray]:
    """Build the automaton as flat arrays, marking the states that match each sequence's windows."""
    builder = _AutomatonBuilder()
    for sequence in sequences:
        state = 0
        for word in sequence:
            state = builder.extend(state, word)
    marks = {
        (state, size, sequence_index)
        for sequence_index, (sequence, size) in enumerate(zip(sequences, window_sizes))
        for state in builder.window_states(sequence, size)
    }
    mark_state, mark_size, mark_sequence = (
        np.array(sorted(marks), np.int64).reshape(-1, 3).T
    )
    n_marks = np.bincount(mark_state, minlength=len(builder.edges))
    nearest_marked = [0] * len(builder.edges)
    for state in np.argsort(builder.length)[1:].tolist():
        nearest_marked[state] = (
            state if n_marks[state] else nearest_marked[builder.link[state]]
        )
    tables = {
        "length": builder.length,
        "link": builder.link,
        "first_edge": bounds_of([len(edges) for edges in builder.edges]),
        "edge_word": [word for edges in builder.edges for word in sorted(edges)],
        "edge_target": [
            edges[word] for edges in builder.edges for word in sorted(edges)
        ],
        "nearest_marked": nearest_marked,
        "first_mark": bounds_of(n_marks),
        "mark_size": mark_size,
        "mark_sequence": mark_sequence,
    }
    return {name: np.array(table, np.int32) for name, table in tables.items()}


class AutomatonMatcher:
    """Matches a stream of word IDs against the arrays returned by `build_automaton`."""

    def __init__(self, tables: dict[str, np.ndarray]):
        vars(self).update({name: memoryview(table) for name, table in tables.items()})

    def stream(self, words: Iterable[int]) -> Iterator[tuple[int, int]]:
        """Yield the state and length of the longest match ending at each word."""
        state = match_length = 0
        for word in words:
            while not (target := self._follow(state, word)) and state:
                state = self.link[state]
                match_length = self.length[state]
            state, match_length = (target, match_length + 1) if target else (0, 0)
            yield state, match_length

    def windows(self, state: int, match_length: int) -> Iterator[tuple[int, int]]:
        """Yield the size and sequence index of each window that is a suffix of the current match."""
        while state := self.nearest_marked[state]:
            for mark in range(self.first_mark[state], self.first_mark[state + 1]):
                if self.mark_size[mark] <= match_length:
                    yield self.mark_size[mark], self.mark_sequence[mark]
            state = self.link[state]

    def _follow(self, state: int, word: int) -> int:
        end = self.first_edge[state + 1]
        edge = bisect_left(self.edge_word, word, self.first_edge[state], end)
        return (
            self.edge_target[edge] if edge < end and self.edge_word[edge] == word else 0
        )

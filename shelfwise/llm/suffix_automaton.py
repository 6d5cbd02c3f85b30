"""A generalised suffix automaton over word sequences, with chaining of the matches it finds."""

import re
from bisect import bisect_left
from collections.abc import Iterable, Iterator, Sequence
from typing import NamedTuple


class Match(NamedTuple):
    """An exact match between text words ``[start, stop)`` and a sequence at ``offset``."""

    start: int
    stop: int
    offset: int


class Chain(NamedTuple):
    """Ordered matches that span text words ``[start, stop)`` and match ``covered`` words."""

    start: int
    stop: int
    covered: int


class SuffixAutomaton:
    """Recognises every contiguous subsequence of the inputs (Blumer et al., 1985 and 1987).

    It has fewer than two states per word and scans a text in one pass, regardless of the inputs.
    """

    def __init__(self, sequences: Sequence[Sequence[bytes]]):
        # Per state: transitions, suffix link, longest substring length, and end positions.
        self._next: list[dict[bytes, int]] = [{}]
        self._link, self._longest = [-1], [0]
        prefixes = []
        for seq_idx, sequence in enumerate(sequences):
            state = 0
            for stop, word in enumerate(sequence, 1):
                state = self._extend(state, word)
                prefixes.append((state, seq_idx, stop))
        self._ends: list[list[tuple[int, int]]] = [[] for _ in self._next]
        for state, seq_idx, stop in prefixes:
            while state > 0:
                self._ends[state].append((seq_idx, stop))
                state = self._link[state]

    def matching_statistics(self, words: Iterable[bytes]) -> Iterator[tuple[int, int]]:
        """Yield the length and state of the longest match ending at each word."""
        state = length = 0
        for word in words:
            while state and word not in self._next[state]:
                state = self._link[state]
                length = self._longest[state]
            state = self._next[state].get(word, 0)
            length = length + 1 if state else 0
            yield length, state

    def matches(self, words: Sequence[bytes], min_words: int) -> dict[int, list[Match]]:
        """Return all maximal matches of at least ``min_words`` words, keyed by sequence index."""
        stops = {}
        # An unknown word resets the automaton, so only long runs of known words need scanning.
        is_known = bytes(map(self._next[0].__contains__, words))
        for run in re.finditer(b"\x01{%d,}" % min_words, is_known):
            statistics = self.matching_statistics(words[run.start() : run.end()])
            for stop, (length, state) in enumerate(statistics, run.start() + 1):
                if length >= min_words:
                    for (seq_idx, end), n in self._lengths(
                        state, length, min_words
                    ).items():
                        stops[seq_idx, stop - n, end - n] = stop
        matches_by_seq: dict[int, list[Match]] = {}
        for (seq_idx, start, offset), stop in stops.items():
            matches_by_seq.setdefault(seq_idx, []).append(Match(start, stop, offset))
        return matches_by_seq

    def _lengths(
        self, state: int, length: int, min_words: int
    ) -> dict[tuple[int, int], int]:
        """Map each (sequence index, end position) to the length of the suffix matched there."""
        lengths: dict[tuple[int, int], int] = {}
        while length >= min_words:
            for end_position in self._ends[state]:
                lengths.setdefault(end_position, length)
            state = self._link[state]
            length = self._longest[state]
        return lengths

    def _extend(self, last: int, word: bytes) -> int:
        if word in self._next[last]:
            return self._exact_successor(last, word)
        new_state = self._add_state({}, 0, self._longest[last] + 1)
        state = last
        while state >= 0 and word not in self._next[state]:
            self._next[state][word] = new_state
            state = self._link[state]
        if state >= 0:
            self._link[new_state] = self._exact_successor(state, word)
        return new_state

    def _exact_successor(self, state: int, word: bytes) -> int:
        """Return the successor exactly one word longer than ``state``, cloning it if needed."""
        successor = self._next[state][word]
        length = self._longest[state] + 1
        if self._longest[successor] == length:
            return successor
        clone = self._add_state(
            dict(self._next[successor]), self._link[successor], length
        )
        self._link[successor] = clone
        while state >= 0 and self._next[state].get(word) == successor:
            self._next[state][word] = clone
            state = self._link[state]
        return clone

    def _add_state(
        self, transitions: dict[bytes, int], link: int, max_length: int
    ) -> int:
        self._next.append(transitions)
        self._link.append(link)
        self._longest.append(max_length)
        return len(self._next) - 1


def chain_matches(matches: Iterable[Match], max_gap: int) -> list[Chain]:
    """Return the highest-coverage chain ending at each match against a single sequence.

    A chain advances in both the text and the sequence, with gaps of at most ``max_gap`` words in
    the text. Words in overlapping matches are counted once.
    """
    matches = sorted(matches, key=lambda match: match.stop)
    stops = [match.stop for match in matches]
    chains = []
    for i, (start, stop, offset) in enumerate(matches):
        best = Chain(start, stop, stop - start)
        for j in range(bisect_left(stops, start - max_gap), i):
            prev = matches[j]
            prev_seq_stop = prev.offset + prev.stop - prev.start
            gain = stop - start - max(prev.stop - start, prev_seq_stop - offset, 0)
            if gain > 0 and chains[j].covered + gain > best.covered:
                best = Chain(chains[j].start, stop, chains[j].covered + gain)
        chains.append(best)
    return chains

"""Suffix automaton for matching substrings of a set of token sequences.

See Blumer et al., "The Smallest Automaton Recognizing the Subwords of a Text" (1985).
"""

from collections.abc import Iterable, Iterator

ROOT = 0


class SuffixAutomaton:
    """Generalized suffix automaton over token ids.

    Each state represents the substrings that share the same end positions, so a (state, length)
    pair identifies a single substring.
    """

    def __init__(self, sequences: Iterable[Iterable[int]]):
        self._next: list[dict[int, int]] = [{}]
        self._link, self._longest = [-1], [0]
        for sequence in sequences:
            state = ROOT
            for token in sequence:
                state = self._extend(state, token)

    def matches(self, tokens: Iterable[int], longest: int) -> Iterator[tuple[int, int]]:
        """Yield (state, length) of the longest match ending at each token, capped at `longest`."""
        transitions = self._next
        suffix_links = self._link
        max_lengths = self._longest
        state = length = ROOT
        for token in tokens:
            while state != ROOT and token not in transitions[state]:
                state = suffix_links[state]
                length = max_lengths[state]
            if token in transitions[state]:
                state = transitions[state][token]
                length = length + 1
            if length > longest:
                state = self.shortened(state, longest)
                length = longest
            yield state, length

    def shortened(self, state: int, length: int) -> int:
        """Return the state for the last `length` tokens (at least 1) of a match in `state`."""
        while self._longest[self._link[state]] >= length:
            state = self._link[state]
        return state

    def _extend(self, last: int, token: int) -> int:
        if token in self._next[last]:
            return self._exact_successor(last, token)
        new_state = self._add({}, ROOT, self._longest[last] + 1)
        state = last
        while state >= ROOT and token not in self._next[state]:
            self._next[state][token] = new_state
            state = self._link[state]
        if state >= ROOT:
            self._link[new_state] = self._exact_successor(state, token)
        return new_state

    def _exact_successor(self, state: int, token: int) -> int:
        """Return the successor on `token`, cloning it if it also represents longer substrings."""
        successor = self._next[state][token]
        length = self._longest[state] + 1
        if self._longest[successor] == length:
            return successor
        clone = self._add(dict(self._next[successor]), self._link[successor], length)
        self._link[successor] = clone
        while state >= ROOT and self._next[state].get(token) == successor:
            self._next[state][token] = clone
            state = self._link[state]
        return clone

    def _add(self, transitions: dict[int, int], suffix_link: int, longest: int) -> int:
        self._next.append(transitions)
        self._link.append(suffix_link)
        self._longest.append(longest)
        return len(self._next) - 1

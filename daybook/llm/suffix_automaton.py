"""A generalised suffix automaton over the words of test items.

See Blumer et al., "Complete Inverted Files for Efficient Text Retrieval and Analysis", JACM 1987.
Each state represents the phrases that share the same end positions in the items. Streaming a text
through the automaton gives, at every word, the longest phrase ending there that any item contains.
"""

from collections.abc import Iterable, Iterator, Sequence
from typing import NamedTuple

_ROOT, _NONE = 0, -1


class Overlap(NamedTuple):
    """Matches between a text and the items; ``spans`` are word ranges, which may overlap."""

    spans: list[tuple[int, int]]
    item_ids: set[str]
    longest_match: int


class SuffixAutomaton:
    """Index of item windows: ``window`` consecutive words, or the whole item if it is shorter."""

    def __init__(
        self, items: Iterable[tuple[str, Sequence[bytes]]], window: int
    ) -> None:
        items = [(item_id, words) for item_id, words in items if words]
        self._edges: list[dict[bytes, int]] = [{}]
        self._link = [_NONE]
        self._longest = [0]
        for _, words in items:
            state = _ROOT
            for word in words:
                state = self._extend(state, word)
        self._shortest_window = min([window, *(len(words) for _, words in items)])
        self._windows: dict[int, dict[int, set[str]]] = {}
        for item_id, words in items:
            self._mark_windows(item_id, words, min(window, len(words)))
        self._nearest_marked = self._find_nearest_marked()

    def overlap(self, words: Sequence[bytes]) -> Overlap:
        """Find the item windows in ``words`` and the length of the longest match ending in one."""
        spans = []
        matched_windows = set()
        longest_match = 0
        for stop, state, length in self._matches(words):
            max_width = 0
            marked_state = self._nearest_marked[state]
            while marked_state != _ROOT:
                for width in self._windows[marked_state]:
                    if width <= length:
                        matched_windows.add((marked_state, width))
                        max_width = max(max_width, width)
                marked_state = self._nearest_marked[self._link[marked_state]]
            if max_width:
                spans.append((stop - max_width, stop))
                longest_match = max(longest_match, length)
        item_ids = set().union(
            *(self._windows[state][width] for state, width in matched_windows)
        )
        return Overlap(spans, item_ids, longest_match)

    def _matches(self, words: Sequence[bytes]) -> Iterator[tuple[int, int, int]]:
        """Yield ``(stop, state, length)`` for each longest match long enough to hold a window."""
        edges = self._edges
        suffix_links = self._link
        max_lengths = self._longest
        known_words = edges[_ROOT]
        min_width = self._shortest_window
        state = length = 0
        for stop, word in enumerate(words, 1):
            if word not in known_words:
                state = length = 0
                continue
            while word not in edges[state]:
                state = suffix_links[state]
                length = max_lengths[state]
            state = edges[state][word]
            length += 1
            if length >= min_width:
                yield stop, state, length

    def _extend(self, last_state: int, word: bytes) -> int:
        """Return the state for ``last_state``'s phrase plus ``word``, creating it if needed."""
        if word in self._edges[last_state]:
            return self._exact_target(last_state, word)
        state = self._add_state(self._longest[last_state] + 1, _ROOT, {})
        while last_state != _NONE and word not in self._edges[last_state]:
            self._edges[last_state][word] = state
            last_state = self._link[last_state]
        if last_state != _NONE:
            self._link[state] = self._exact_target(last_state, word)
        return state

    def _exact_target(self, source: int, word: bytes) -> int:
        """Follow a transition, cloning the target state if it also represents longer phrases."""
        target = self._edges[source][word]
        length = self._longest[source] + 1
        if self._longest[target] == length:
            return target
        clone = self._add_state(length, self._link[target], dict(self._edges[target]))
        self._link[target] = clone
        while source != _NONE and self._edges[source].get(word) == target:
            self._edges[source][word] = clone
            source = self._link[source]
        return clone

    def _add_state(
        self, max_length: int, suffix_link: int, edges: dict[bytes, int]
    ) -> int:
        self._longest.append(max_length)
        self._link.append(suffix_link)
        self._edges.append(edges)
        return len(self._edges) - 1

    def _mark_windows(self, item_id: str, words: Sequence[bytes], width: int) -> None:
        """Record the item at each of its windows' states; state and width identify one phrase."""
        state = _ROOT
        for stop, word in enumerate(words, 1):
            state = self._edges[state][word]
            while self._longest[self._link[state]] >= width:
                state = self._link[state]
            if stop >= width:
                self._windows.setdefault(state, {}).setdefault(width, set()).add(
                    item_id
                )

    def _find_nearest_marked(self) -> list[int]:
        """Map each state to the first state with windows on its suffix link path, or the root."""
        nearest = [_ROOT] * len(self._edges)
        for state in sorted(range(1, len(nearest)), key=self._longest.__getitem__):
            nearest[state] = (
                state if state in self._windows else nearest[self._link[state]]
            )
        return nearest

"""A suffix automaton over words, which grows string by string and tells how long a match is."""

from __future__ import annotations

from collections.abc import Hashable, Iterable, Iterator, Sequence


class SuffixAutomaton:
    """Recognises every run of words that occurs inside one of the added sequences."""

    def __init__(self) -> None:
        self.steps: list[dict[Hashable, int]] = [{}]
        self.links = [-1]
        self.lengths = [0]

    def _state(self, steps: dict[Hashable, int], link: int, length: int) -> int:
        self.steps.append(steps)
        self.links.append(link)
        self.lengths.append(length)
        return len(self.lengths) - 1

    def _split(self, state: int, word: Hashable, target: int) -> int:
        """Give the shorter strings of ``target`` that end a step from ``state`` a state of their own."""
        copy = self._state(dict(self.steps[target]), self.links[target], self.lengths[state] + 1)
        self.links[target] = copy
        while state >= 0 and self.steps[state].get(word) == target:
            self.steps[state][word] = copy
            state = self.links[state]
        return copy

    def add(self, words: Iterable[Hashable]) -> None:
        steps, links, lengths = self.steps, self.links, self.lengths
        last = 0
        for word in words:
            target = steps[last].get(word)
            if target is not None:
                last = target if lengths[target] == lengths[last] + 1 else self._split(last, word, target)
                continue
            new = self._state({}, 0, lengths[last] + 1)
            state = last
            while state >= 0 and word not in steps[state]:
                steps[state][word] = new
                state = links[state]
            if state >= 0:
                target = steps[state][word]
                links[new] = target if lengths[target] == lengths[state] + 1 else self._split(state, word, target)
            last = new

    def matches(self, words: Sequence[Hashable]) -> Iterator[int]:
        """For each word, the length of the longest known run that ends with it."""
        steps, links, lengths = self.steps, self.links, self.lengths
        state = length = 0
        for word in words:
            target = steps[state].get(word)
            while target is None and state:
                state = links[state]
                length = lengths[state]
                target = steps[state].get(word)
            if target is None:
                length = 0
            else:
                state = target
                length += 1
            yield length

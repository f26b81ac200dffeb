"""A word-level suffix automaton (Blumer et al., 1985) that tracks where each phrase's first occurrence ends."""

from collections.abc import Iterable, Iterator

_SEPARATOR = b""


class SuffixAutomaton:
    """Recognizes every contiguous word sequence in the given ``(start position, words)`` passages.

    Passages must be sorted by ascending position. The automaton has fewer than two states per word.
    """

    def __init__(self, passages: Iterable[tuple[int, list[bytes]]]):
        self._moves: list[dict[bytes, int]] = [{}]
        self._link = [-1]
        self._length = [0]
        self._first_end = [-1]
        vocabulary, last_state = {}, 0
        for start, words in passages:
            for position, word in enumerate([*words, _SEPARATOR], start):
                last_state = self._extend(
                    last_state, vocabulary.setdefault(word, word), position
                )

    def matching_statistics(self, start: int, words: list[bytes]) -> Iterator[int]:
        """Yield, for each word, the length of the longest sequence ending there that occurs earlier in the passages."""
        transitions = self._moves
        link = self._link
        length = self._length
        first_end = self._first_end
        state = match_length = 0
        for position, word in enumerate(words, start):
            while True:
                target = transitions[state].get(word)
                if target and first_end[target] < position:
                    state, match_length = target, match_length + 1
                    break
                if not state:
                    break
                state = link[state]
                match_length = length[state]
            yield match_length

    def _extend(self, last_state: int, word: bytes, position: int) -> int:
        transitions = self._moves
        link = self._link
        length = self._length
        new_state = self._add_state({}, 0, length[last_state] + 1, position)
        state = last_state
        while state >= 0 and word not in transitions[state]:
            transitions[state][word] = new_state
            state = link[state]
        if state >= 0:
            link[new_state] = target = transitions[state][word]
            if length[target] > length[state] + 1:
                clone = self._add_state(
                    dict(transitions[target]),
                    link[target],
                    length[state] + 1,
                    self._first_end[target],
                )
                link[target] = link[new_state] = clone
                while state >= 0 and transitions[state].get(word) == target:
                    transitions[state][word] = clone
                    state = link[state]
        return new_state

    def _add_state(
        self, transitions: dict[bytes, int], link: int, length: int, first_end: int
    ) -> int:
        self._moves.append(transitions)
        self._link.append(link)
        self._length.append(length)
        self._first_end.append(first_end)
        return len(self._moves) - 1

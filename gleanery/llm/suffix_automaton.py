"""The generalised suffix automaton: the smallest automaton that accepts every substring of several sequences."""

from collections.abc import Iterable, Iterator

ROOT = 0


class SuffixAutomaton:
    """A suffix automaton built online in linear time (Blumer et al., 1985), with at most two states per token.

    Each state represents the substrings that share the same end positions. The longest has ``length[state]`` tokens,
    and the others are its suffixes that are longer than any substring of the suffix link, ``link[state]``.
    """

    def __init__(self, sequences: Iterable[Iterable[int]]) -> None:
        self._moves = [{}]
        self.link = [None]
        self.length = [0]
        for sequence in sequences:
            state = ROOT
            for token in sequence:
                state = self._extend(state, token)

    def _add_state(self, length: int, link: int, transitions: dict[int, int]) -> int:
        self._moves.append(transitions)
        self.link.append(link)
        self.length.append(length)
        return len(self.length) - 1

    def _exact_successor(self, state: int, token: int) -> int:
        """Return the state whose longest substring is that of ``state`` plus ``token``, cloning a state if needed."""
        target = self._moves[state][token]
        if self.length[target] == self.length[state] + 1:
            return target
        clone = self._add_state(
            self.length[state] + 1, self.link[target], dict(self._moves[target])
        )
        self.link[target] = clone
        while state is not None and self._moves[state].get(token) == target:
            self._moves[state][token] = clone
            state = self.link[state]
        return clone

    def _extend(self, state: int, token: int) -> int:
        if token in self._moves[state]:
            return self._exact_successor(state, token)
        new_state = self._add_state(self.length[state] + 1, ROOT, {})
        while state is not None and token not in self._moves[state]:
            self._moves[state][token] = new_state
            state = self.link[state]
        if state is not None:
            self.link[new_state] = self._exact_successor(state, token)
        return new_state

    def stream(self, tokens: Iterable[int]) -> Iterator[tuple[int, int]]:
        """Yield the state and length of the longest match ending at each token."""
        transitions = self._moves
        link = self.link
        length = self.length
        state = match_length = ROOT
        for token in tokens:
            while state and token not in transitions[state]:
                state = link[state]
                match_length = length[state]
            state = transitions[state].get(token, ROOT)
            match_length = match_length + 1 if state else 0
            yield state, match_length

    def window_states(self, sequence: Iterable[int], width: int) -> Iterator[int]:
        """Yield the state of each window of ``width`` tokens. The sequence must be one the automaton was built from."""
        state = ROOT
        for n_tokens, token in enumerate(sequence, 1):
            state = self._moves[state][token]
            while self.length[self.link[state]] >= width:
                state = self.link[state]
            if n_tokens >= width:
                yield state

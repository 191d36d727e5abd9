"""Suffix automaton over multiple documents (Blumer et al., 1985)."""

from collections.abc import Sequence

_ROOT, _NONE = 0, -1


class SuffixAutomaton:
    """Index of all substrings of the added passages and the first document containing each.

    Symbols are non-negative integers. Passages must be added in ascending document id order.
    """

    def __init__(self) -> None:
        self._moves: list[dict[int, int]] = [{}]
        self._link = [_NONE]
        self._longest = [0]
        self._first_doc = [None]
        self._last = _ROOT

    def add(self, symbols: Sequence[int], doc_id: int) -> None:
        """Append a passage and a unique separator, so that matches cannot cross passages."""
        transitions = self._moves
        suffix_link = self._link
        max_length = self._longest
        first_doc = self._first_doc
        last = self._last
        for symbol in (*symbols, -len(transitions)):
            state, last = last, len(transitions)
            transitions.append({})
            suffix_link.append(_ROOT)
            max_length.append(max_length[state] + 1)
            first_doc.append(doc_id)
            while state != _NONE and symbol not in transitions[state]:
                transitions[state][symbol] = last
                state = suffix_link[state]
            if state != _NONE:
                target = transitions[state][symbol]
                is_continuous = max_length[target] == max_length[state] + 1
                suffix_link[last] = (
                    target if is_continuous else self._split(state, symbol, target)
                )
        self._last = last

    def matching_statistics(self, symbols: Sequence[int], doc_id: int) -> list[int]:
        """Return the longest match length ending at each position, against documents before ``doc_id``."""
        transitions = self._moves
        suffix_link = self._link
        max_length = self._longest
        first_doc = self._first_doc
        state, length, match_lengths = _ROOT, 0, []
        for symbol in symbols:
            while True:
                target = transitions[state].get(symbol)
                if target and first_doc[target] < doc_id:
                    state, length = target, length + 1
                    break
                if state == _ROOT:
                    break
                state = suffix_link[state]
                length = max_length[state]
            match_lengths.append(length)
        return match_lengths

    def _split(self, state: int, symbol: int, target: int) -> int:
        """Clone ``target`` so that its shorter substrings, which just recurred, get their own state."""
        transitions = self._moves
        suffix_link = self._link
        clone = len(self._moves)
        transitions.append(transitions[target].copy())
        suffix_link.append(suffix_link[target])
        self._longest.append(self._longest[state] + 1)
        self._first_doc.append(self._first_doc[target])
        suffix_link[target] = clone
        while state != _NONE and transitions[state][symbol] == target:
            transitions[state][symbol] = clone
            state = suffix_link[state]
        return clone

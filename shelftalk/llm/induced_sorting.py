"""SA-IS suffix arrays (Nong, Zhang and Chan, 2009) and longest common prefix (LCP) arrays."""

import numpy as np

from shelftalk.llm.arrays import find_run_starts, lengths_to_offsets, concat_ranges

_COMPARISON_BATCH_SIZE = 4096


def build_suffix_array(text: np.ndarray) -> np.ndarray:
    """Return the start positions of a byte sequence's suffixes in sorted order, in linear time."""
    padded = np.zeros(len(text) + 1, np.int32)
    padded[:-1] = text
    padded[:-1] += 1
    return _sort_suffixes(padded)[1:]


def build_plcp_array(text: np.ndarray, suffix_array: np.ndarray) -> np.ndarray:
    """Return the LCP length of each suffix and its suffix array predecessor, in text order.

    If both suffixes are preceded by the same symbol, the length is one less than at the previous
    position (Karkkainen, Manzini and Puglisi, 2009). Only the other, irreducible pairs are compared.
    """
    positions = np.arange(len(text))
    predecessors = np.empty_like(positions)
    predecessors[suffix_array] = np.append(len(text), suffix_array)[:-1]
    padded = np.append(text.astype(np.int16), np.int16(-1))

    match_ends = np.zeros_like(positions)
    pending = np.flatnonzero(padded[positions - 1] != padded[predecessors - 1])
    left, right = pending, predecessors[pending]
    while len(pending):
        step = max(1, _COMPARISON_BATCH_SIZE // len(pending))
        offsets = np.arange(step)[:, None]
        matches = padded.take(left + offsets, mode="clip") == padded.take(
            right + offsets, mode="clip"
        )
        if step > 1:
            matches = np.logical_and.accumulate(matches)
        match_ends[pending] = left + matches.sum(axis=0)
        is_active = matches[-1]
        pending = pending[is_active]
        left = left[is_active] + step
        right = right[is_active] + step
    return np.maximum.accumulate(match_ends) - positions


def _sort_suffixes(text: np.ndarray) -> np.ndarray:
    """Build the suffix array of a text terminated by a unique 0 sentinel."""
    if len(text) == 1:
        return np.zeros(1, np.int32)
    is_s_type = _classify_suffix_types(text)
    is_lms = np.append(False, is_s_type[1:] & ~is_s_type[:-1])
    lms_starts = np.flatnonzero(is_lms)

    induced = _induced_sort(text, is_s_type, lms_starts)
    order = (np.cumsum(is_lms) - 1)[induced[is_lms[induced]]]
    ranks = _rank_lms_substrings(text, lms_starts, order)
    if ranks.max() < len(ranks) - 1:
        order = _sort_suffixes(ranks)
    return _induced_sort(text, is_s_type, lms_starts[order])


def _classify_suffix_types(text: np.ndarray) -> np.ndarray:
    """Flag S-type suffixes (smaller than the next suffix). A run of one symbol shares a type."""
    run_starts = find_run_starts(text)
    is_s_type_run = np.append(np.diff(text[run_starts]) > 0, True)
    return np.repeat(is_s_type_run, np.diff(run_starts, append=len(text)))


def _rank_lms_substrings(
    text: np.ndarray, lms_starts: np.ndarray, order: np.ndarray
) -> np.ndarray:
    """Return the dense rank of each leftmost S-type (LMS) substring."""
    starts = lms_starts[order]
    lengths = (np.diff(lms_starts, append=lms_starts[-1]) + 1)[order]
    differs = np.diff(lengths, prepend=0) != 0
    ties = np.flatnonzero(~differs)
    curr, prev = (
        text[concat_ranges(starts[ties - lag], lengths[ties])] for lag in (0, 1)
    )
    differs[ties] = np.logical_or.reduceat(
        curr != prev, lengths_to_offsets(lengths[ties])[:-1]
    )
    ranks = np.empty(len(order), np.int32)
    ranks[order] = np.cumsum(differs) - 1
    return ranks


def _induced_sort(
    text: np.ndarray, is_s_type: np.ndarray, lms_starts: np.ndarray
) -> np.ndarray:
    """Place LMS suffixes at their bucket tails, then induce the L-type and S-type suffixes.

    A 0 marks either an empty slot or the suffix at position 0. Neither induces another suffix.
    """
    bounds = lengths_to_offsets(np.bincount(text))
    suffix_array = np.zeros(len(text), np.int32)
    slots = memoryview(suffix_array)

    next_free = (bounds[1:] - 1).tolist()
    for start, symbol in zip(
        lms_starts[::-1].tolist(), text[lms_starts[::-1]].tolist()
    ):
        slots[next_free[symbol]] = start
        next_free[symbol] -= 1

    for mask, first_free, step in (
        (~is_s_type, bounds[:-1], 1),
        (is_s_type, bounds[1:] - 1, -1),
    ):
        prev_symbols = memoryview(np.roll(text * mask, 1))
        next_free = first_free.tolist()
        for start in slots[::step]:
            if symbol := prev_symbols[start]:
                slot = next_free[symbol]
                slots[slot] = start - 1
                next_free[symbol] = slot + step
    return suffix_array

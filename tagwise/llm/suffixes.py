"""Suffix arrays of small collections of byte strings."""

from __future__ import annotations

import numpy as np

# Bytes that one integer holds, nine bits each, so that an end sorts before any byte.
FIRST = 7


def ranked_suffixes(text: bytes, longest: int) -> tuple[np.ndarray, np.ndarray]:
    """Starts of all suffixes of ``text`` in order of their first ``longest``
    bytes, and each suffix's rank; those that agree in these bytes share a rank
    and stand in order of their starts.

    Prefix doubling: suffixes sorted by their first bytes are sorted by twice as
    many with the rank of the suffix that follows these bytes. Suffixes that no
    other one equals so far are in place and are left out.
    """
    size = len(text)
    letters = np.zeros(size + FIRST, np.int64)
    letters[:size] = np.frombuffer(text, np.uint8)
    letters[:size] += 1
    head = np.zeros(size, np.int64)
    for at in range(min(FIRST, longest)):
        head = (head << 9) | letters[at : at + size]
    order = np.argsort(head, kind="stable")
    head = head[order]
    begins = np.r_[True, head[1:] != head[:-1]][:size]
    rank = np.zeros(size + 1, np.int64)  # the empty suffix ranks first
    rank[order] = 1 + np.maximum.accumulate(np.where(begins, np.arange(size), 0))
    width = FIRST
    while width < longest:
        tied = np.flatnonzero(~(begins & np.r_[begins[1:], True]))
        if not len(tied):
            break
        own, step = order[tied], min(width, longest - width)
        pair = (rank[own] << 32) | rank[np.minimum(own + step, size)]
        sort = np.argsort(pair, kind="stable")
        own, pair = own[sort], pair[sort]
        order[tied], begins[tied] = own, np.r_[True, pair[1:] != pair[:-1]]
        rank[own] = 1 + np.maximum.accumulate(np.where(begins[tied], tied, 0))
        width += step
    return order, rank[:size]


def suffix_array(text: bytes, longest: int) -> list[int]:
    """Starts of all suffixes of ``text`` in order of their first ``longest`` bytes."""
    return ranked_suffixes(text, longest)[0].tolist()

"""Suffix arrays by induced sorting, with numpy working on many suffixes at a time.

A suffix is rising when it is smaller than the one a place further on, else falling.
The rising ones right after a falling one are the seeds. Sorting the pieces between
seeds names them, the names sort the seeds, and one pass up and one down over the first
characters then put all other suffixes in place: each goes next to its successor's
order. Suffixes of one first character that are known together are placed together.

A text is an array of small numbers that ends in its only 0.
"""

from __future__ import annotations

import numpy as np


def _rising(s: np.ndarray) -> np.ndarray:
    differs = np.flatnonzero(s[:-1] != s[1:])
    return np.append(np.repeat(s[differs] < s[differs + 1], np.diff(differs, prepend=-1)), True)


def _shared(s: np.ndarray, a: np.ndarray, b: np.ndarray, most: np.ndarray | None = None) -> np.ndarray:
    """How many characters the suffixes at a and b share, counted up to `most`."""
    length, open_, k = np.zeros(len(a), np.int64), np.arange(len(a)), 0
    while len(open_):
        open_ = open_[s[a[open_] + k] == s[b[open_] + k]]
        k += 1
        length[open_] = k
        if most is not None:
            open_ = open_[most[open_] > k]
    return length


def _induce(s: np.ndarray, rising: np.ndarray, seeds: np.ndarray) -> np.ndarray:
    """All suffixes in order, given the seeds in order."""
    count = np.bincount(s)
    first = np.concatenate(([0], np.cumsum(count)))
    found = np.zeros(len(s), np.int32)
    found[0] = len(s) - 1

    def place(known: np.ndarray, free: np.ndarray, up: bool) -> None:
        """Put the predecessors of sorted suffixes on the next free places."""
        before = known[known > 0] - 1
        before = before[rising[before] != up]
        if not len(before):
            return
        chars = s[before]
        order = np.argsort(chars, kind="stable")
        chars, new = chars[order], np.bincount(chars, minlength=len(count))
        rank = np.arange(len(chars)) - (np.cumsum(new) - new)[chars]
        step = 1 if up else -1
        found[free[chars] + step * rank] = before[order]
        free += step * new

    used = np.flatnonzero(count).tolist()
    cut = np.searchsorted(s[seeds], np.arange(len(count) + 1))
    heads = first[:-1].copy()
    for c in used:
        done = first[c]
        while done < heads[c]:
            known, done = found[done:heads[c]], int(heads[c])
            place(known, heads, True)
        place(seeds[cut[c]:cut[c + 1]], heads, True)
    tails = first[1:] - 1
    for c in used[:0:-1]:
        done = first[c + 1] - 1
        while done > tails[c]:
            known, done = found[tails[c] + 1:done + 1][::-1], int(tails[c])
            place(known, tails, False)
        place(found[first[c]:heads[c]][::-1], tails, False)
    return found


def suffix_array(s: np.ndarray, depth: int) -> np.ndarray:
    """Starts of all suffixes, sorted by their first `depth` characters at least."""
    if len(s) < 2:
        return np.arange(len(s))
    rising = _rising(s)
    seeds = np.flatnonzero(rising[1:] & ~rising[:-1]) + 1
    m = len(seeds)

    # Pieces reach from seed to seed. Seeds in any order are enough to sort them.
    number = np.full(len(s), -1)
    number[seeds] = np.arange(m)
    order = number[_induce(s, rising, seeds[np.argsort(s[seeds], kind="stable")])]
    order = order[order >= 0]
    size = np.append(np.diff(seeds) + 1, 1)
    new = np.ones(m, bool)
    alike = np.flatnonzero(size[order[1:]] == size[order[:-1]])
    a, b = order[alike], order[alike + 1]
    new[alike + 1] = _shared(s, seeds[a], seeds[b], size[a]) < size[a]
    name = np.empty(m, np.int64)
    name[order] = np.cumsum(new)

    # Names of ever longer runs of pieces; a piece adds two characters or more.
    reach = 1
    while name.max() < m and 2 * reach < depth:
        after = np.zeros(m, np.int64)
        after[:max(m - reach, 0)] = name[reach:]
        key = name * (m + 1) + after
        order = np.argsort(key)
        key = key[order]
        name[order] = np.cumsum(np.concatenate(([True], key[1:] != key[:-1])))
        reach *= 2
    # Ties stay in text order, which leaves fewer prefixes to compare.
    return _induce(s, rising, seeds[np.argsort(name, kind="stable")])


def common_prefixes(s: np.ndarray, order: np.ndarray) -> np.ndarray:
    """For every start, in text order, what its suffix shares with the one sorted before it.

    Where both neighbours just move on by a character, they share one less; only the
    other suffixes are compared.
    """
    n = len(s)
    before = np.full(n, n - 1)
    before[order[1:]] = order[:-1]
    moves_on = (before[1:] == before[:-1] + 1) & (s[:-1] == s[before[:-1]])
    compared = np.flatnonzero(np.concatenate(([True], ~moves_on)))
    shared = np.append(_shared(s, compared[:-1], before[compared[:-1]]), 0)
    return np.repeat(shared + compared, np.diff(compared, append=n)) - np.arange(n)

"""Suffix arrays by induced sorting, with permuted common prefixes, in numpy.

A suffix is S-type if it is smaller than the next one, else L-type; an S-type one
after an L-type one is leftmost-smaller (LMS).  Once the LMS suffixes are sorted,
two passes over the buckets of first symbols induce the order of all others.  The
passes go bucket by bucket, so each step is an array operation.
"""

from __future__ import annotations

import numpy as np

_BASE = np.uint64(0xD6E8FEB86659FD93)
_INVERSE = np.uint64(pow(int(_BASE), -1, 1 << 64))


def _starts(values: np.ndarray) -> np.ndarray:
    """Indexes at which a new run of equal values begins."""
    return np.flatnonzero(np.concatenate([[True], values[1:] != values[:-1]])) if len(values) else np.empty(0, np.int64)


def _induce(s: np.ndarray, small: np.ndarray, lms: np.ndarray) -> np.ndarray:
    """All suffixes in order, from LMS suffixes that are sorted (at least by symbol)."""
    ends = np.bincount(s).cumsum()
    heads = np.concatenate([[0], ends[:-1]])
    order = np.empty(len(s), np.int64)
    used = np.flatnonzero(ends > heads)

    def put(suffixes: np.ndarray, fill: np.ndarray, step: int) -> None:
        symbols = s[suffixes]
        by_symbol = np.argsort(symbols, kind="stable")
        symbols = symbols[by_symbol].astype(np.int64)
        first = _starts(symbols)
        count = np.diff(np.append(first, len(symbols)))
        place = np.arange(len(symbols)) - np.repeat(first, count)
        order[fill[symbols] + step * place - (step < 0)] = suffixes[by_symbol]
        fill[symbols[first]] += step * count

    fill = heads.copy()
    edges = np.searchsorted(s[lms], np.append(used, len(ends)))
    for k, c in enumerate(used):
        at = heads[c]
        while at < fill[c]:
            before = order[at : fill[c]] - 1
            at = fill[c]
            before = before[before >= 0]
            put(before[~small[before]], fill, 1)
        before = lms[edges[k] : edges[k + 1]] - 1
        put(before[before >= 0], fill, 1)

    left = ends.copy()
    order[0], left[s[-1]] = len(s) - 1, 0  # the end mark stands alone in the first bucket
    for c in used[:0:-1]:
        at = ends[c]
        while at > left[c]:
            before = order[left[c] : at][::-1] - 1
            at = left[c]
            before = before[before >= 0]
            put(before[small[before]], left, -1)
        before = order[heads[c] : fill[c]][::-1] - 1
        before = before[before >= 0]
        put(before[small[before]], left, -1)
    return order


def _by_doubling(ranks: np.ndarray) -> np.ndarray:
    """Suffixes in order, comparing twice as many symbols in each round."""
    size, reach = len(ranks), 1
    while True:
        key = ranks * (size + 1)
        key[:-reach] += ranks[reach:] + 1
        order = np.argsort(key, kind="stable")
        key = key[order]
        named = np.concatenate([[0], np.cumsum(key[1:] != key[:-1])])
        ranks = np.empty(size, np.int64)
        ranks[order] = named
        reach *= 2
        if named[-1] == size - 1 or reach >= size:
            return order


def suffix_array(s: np.ndarray) -> np.ndarray:
    """Start positions of the suffixes of ``s`` in ascending order.

    ``s`` holds non-negative integers; its last one must be smaller than all others.
    """
    size = len(s)
    if size < 3:
        return np.argsort(s, kind="stable")
    rise = np.append(np.sign(np.diff(s.astype(np.int64))), 1)
    decided = np.where(rise != 0, np.arange(size), size - 1)
    small = rise[np.minimum.accumulate(decided[::-1])[::-1]] > 0
    lms = np.flatnonzero(small[1:] & ~small[:-1]) + 1

    rough = _induce(s, small, lms[np.argsort(s[lms], kind="stable")])
    index = np.full(size, -1)
    index[lms] = np.arange(len(lms))
    found = index[rough]
    found = found[found >= 0]  # LMS substrings in order, as indexes into lms

    # Names: equal substrings, up to and with the next LMS symbol, share one.
    upto = np.zeros(size + 1, np.uint64)
    np.cumsum((s.astype(np.uint64) + np.uint64(1)) * np.cumprod(np.full(size, _BASE)), out=upto[1:])
    stop = np.append(lms[1:], size - 1) + 1
    value = (upto[stop] - upto[lms]) * np.cumprod(np.full(size, _INVERSE))[lms]
    length = stop - lms
    new = (value[found[1:]] != value[found[:-1]]) | (length[found[1:]] != length[found[:-1]])
    names = np.empty(len(lms), np.int64)
    names[found] = np.concatenate([[0], np.cumsum(new)])
    distinct = int(new.sum()) + 1
    if distinct < len(lms):
        # A pass has a step for each symbol: with few repeats for each, ties are cheaper to sort by doubling.
        found = suffix_array(names) if 64 * distinct < len(lms) else _by_doubling(names)
    return _induce(s, small, lms[found])


def common_prefixes(s: np.ndarray, order: np.ndarray, stride: int = 512) -> np.ndarray:
    """For each position, how far its suffix agrees with the one before it in order.

    Where the symbols before both suffixes are equal, the value is one less than
    that of the position before; only the others are compared, ``stride`` symbols
    at a time and then by halves.
    """
    size = len(s)
    ahead = np.full(size, -1)
    ahead[order[1:]] = order[:-1]
    own = np.arange(size)
    follows = (own > 0) & (ahead > 0)
    follows[follows] = s[own[follows] - 1] == s[ahead[follows] - 1]
    start = np.flatnonzero(~follows & (ahead >= 0))

    steps, hashes = [1], [s.astype(np.uint64) + np.uint64(1)]
    while steps[-1] < stride:
        n, h = steps[-1], hashes[-1]
        longer = h * np.uint64(pow(int(_BASE), n, 1 << 64))
        longer[:-n] += h[n:]
        steps.append(2 * n)
        hashes.append(longer)
    agreed = np.zeros(len(start), np.int64)
    other = ahead[start]
    for n, h in zip(reversed(steps), reversed(hashes), strict=True):
        going = np.arange(len(start))
        while len(going):
            a, b = start[going] + agreed[going], other[going] + agreed[going]
            inside = np.maximum(a, b) + n <= size
            going, a, b = going[inside], a[inside], b[inside]
            going = going[h[a] == h[b]]
            agreed[going] += n
            if n < stride:
                break
    shared = np.zeros(size, np.int64)
    shared[start] = agreed
    latest = np.maximum.accumulate(np.where(follows, 0, own))
    return np.maximum(shared[latest] - (own - latest), 0)


def repeated_starts(texts: list[bytes], size: int) -> list[np.ndarray]:
    """For each text the positions at which ``size`` bytes start that also start
    elsewhere in these texts.  A match never reaches over the end of a text."""
    s = np.concatenate([x for text in texts for x in (np.frombuffer(text, np.uint8).astype(np.uint16) + 2, np.ones(1, np.uint16))] + [np.zeros(1, np.uint16)])
    order = suffix_array(s)
    shared = common_prefixes(s, order)
    in_order = shared[order]
    best = np.maximum(in_order, np.append(in_order[1:], 0))
    again = np.zeros(len(s), bool)
    again[order[best >= size]] = True
    found, at = [], 0
    for text in texts:
        found.append(np.flatnonzero(again[at : at + max(0, len(text) - size + 1)]))
        at += len(text) + 1
    return found

"""Suffix arrays by induced sorting, and permuted common prefixes, as array operations.

The sorted order of the leftmost-smaller suffixes induces that of all others:
scanning the buckets of first characters upwards places every larger-type
suffix behind the suffix that follows it, scanning downwards the rest.  A
bucket is handled as a whole instead of suffix by suffix.
"""

from __future__ import annotations

import numpy as np


def _smaller_type(text: np.ndarray) -> np.ndarray:
    """Whether each suffix is smaller than the next one; the last, the end mark, counts as such."""
    n = len(text)
    rises = np.empty(n, np.int8)
    rises[:-1] = np.sign(text[1:].astype(np.int32) - text[:-1])
    rises[-1] = 1
    # Equal characters take the type of the next different one.
    at = np.where(rises != 0, np.arange(n), n)
    return rises[np.minimum.accumulate(at[::-1])[::-1]] > 0


def _induce(text: np.ndarray, smaller: np.ndarray, leftmost: np.ndarray) -> np.ndarray:
    """All suffixes in order, given the leftmost-smaller ones in order."""
    symbols = int(text.max()) + 1
    sizes = np.bincount(text, minlength=symbols)
    begins = np.cumsum(sizes) - sizes
    order = np.full(len(text), -1, np.int32)

    def place(found: np.ndarray, heads: np.ndarray, step: int) -> None:
        """Append suffixes to their buckets, upwards or downwards, keeping their order."""
        letters = text[found]
        by = np.argsort(letters, kind="stable")
        letters = letters[by]
        counts = np.bincount(letters, minlength=symbols)
        rank = np.arange(len(by)) - np.repeat(np.cumsum(counts) - counts, counts)
        order[heads[letters] + step * rank] = found[by]
        heads += step * counts

    seeds = np.split(leftmost, np.cumsum(np.bincount(text[leftmost], minlength=symbols))[:-1])
    heads = begins.copy()
    for c in np.flatnonzero(sizes):
        done = begins[c]
        while done < heads[c]:
            chunk, done = order[done : heads[c]], heads[c]
            before = chunk[chunk > 0] - 1
            place(before[~smaller[before]], heads, 1)
        before = seeds[c][seeds[c] > 0] - 1
        place(before[~smaller[before]], heads, 1)
    larger_ends = heads
    tails = begins + sizes - 1
    # The end mark is the smallest suffix and has no bucket mate.
    for c in np.flatnonzero(sizes)[::-1]:
        done = begins[c] + sizes[c] - 1
        while done > tails[c]:
            chunk, done = order[tails[c] + 1 : done + 1][::-1], tails[c]
            before = chunk[chunk > 0] - 1
            place(before[smaller[before]], tails, -1)
        chunk = order[begins[c] : larger_ends[c]][::-1]
        before = chunk[chunk > 0] - 1
        place(before[smaller[before]], tails, -1)
    order[0] = len(text) - 1
    return order


def _order_names(names: np.ndarray) -> np.ndarray:
    """Order of the suffixes of a string of names, by doubling the compared length where ties remain."""
    n = len(names)
    by = np.argsort(names, kind="stable")
    ordered = names[by]
    group = np.maximum.accumulate(np.where(np.diff(ordered, prepend=-1) != 0, np.arange(n), 0))
    rank = np.empty(n + 1, np.int64)
    rank[by], rank[n] = group, -1
    width = 1
    sizes = np.bincount(group, minlength=n)
    open_ = by[sizes[group] > 1]
    while len(open_):
        first, second = rank[open_], rank[np.minimum(open_ + width, n)]
        by = np.argsort(first * (n + 1) + second + 1, kind="stable")
        open_, first, second = open_[by], first[by], second[by]
        place = np.arange(len(open_))
        starts = np.diff(first, prepend=-1) != 0
        parts = starts | (np.diff(second, prepend=-2) != 0)
        base = np.maximum.accumulate(np.where(starts, place, 0))
        part = np.maximum.accumulate(np.where(parts, place, 0))
        rank[open_] = first + part - base
        open_ = open_[np.bincount(part, minlength=len(part))[part] > 1]
        width *= 2
    order = np.empty(n, np.int64)
    order[rank[:n]] = np.arange(n)
    return order


def suffix_array(data: np.ndarray) -> np.ndarray:
    """The order of all suffixes of ``data``, an array of bytes."""
    text = np.zeros(len(data) + 1, np.int16)
    text[:-1] = data
    text[:-1] += 1
    smaller = _smaller_type(text)
    leftmost = np.flatnonzero(smaller[1:] & ~smaller[:-1]) + 1
    # Leftmost-smaller substrings, sorted by inducing from their unsorted beginnings.
    unsorted = leftmost[np.argsort(text[leftmost], kind="stable")]
    order = _induce(text, smaller, unsorted)
    is_leftmost = np.zeros(len(text), bool)
    is_leftmost[leftmost] = True
    substrings = order[is_leftmost[order]]
    # Equal neighbours get equal names: compare them character by character up to the next leftmost one.
    number = np.zeros(len(text), np.int64)
    number[leftmost] = np.arange(len(leftmost))
    lengths = np.append(np.diff(leftmost), 0) + 1
    left, right = substrings[:-1], substrings[1:]
    size = lengths[number[left]]
    same = size == lengths[number[right]]
    at = np.flatnonzero(same)
    step = 0
    while len(at):
        equal = text[left[at] + step] == text[right[at] + step]
        same[at[~equal]] = False
        step += 1
        at = at[equal]
        at = at[size[at] > step]
    names = np.empty(len(leftmost), np.int64)
    names[number[substrings]] = np.concatenate(([0], np.cumsum(~same)))
    return _induce(text, smaller, leftmost[_order_names(names)])[1:]


def common_prefixes(data: np.ndarray, order: np.ndarray) -> np.ndarray:
    """For each place in ``order``, the length of the prefix shared with the suffix before it.

    Prefix lengths are computed in text order.  Where the characters before
    both suffixes agree, the length is one less than that of the suffix one
    place earlier; only the others are compared.
    """
    n = len(data)
    before = np.empty(n, np.int64)
    before[order[1:]], before[order[0]] = order[:-1], -1
    here = np.arange(n)
    follows = (here > 0) & (before > 0)
    follows[follows] = data[here[follows] - 1] == data[before[follows] - 1]
    start = np.flatnonzero(~follows)
    shared = np.zeros(n, np.int64)
    at = start[before[start] >= 0]
    length = 0
    while len(at):
        inside = np.maximum(at, before[at]) + length < n
        at = at[inside]
        at = at[data[at + length] == data[before[at] + length]]
        length += 1
        shared[at] = length
    origin = np.maximum.accumulate(np.where(follows, 0, here))
    return (shared[origin] - (here - origin))[order]

"""Splits texts into pre-tokens, the stretches that byte-pair merges never cross.

The rule is that of the widely used pattern::

    's|'t|'re|'ve|'m|'ll|'d| ?\\p{L}+| ?\\p{N}+| ?[^\\s\\p{L}\\p{N}]+|\\s+(?!\\S)|\\s+

applied to all texts of a block at once instead of match by match.
"""

from __future__ import annotations

import sys
import unicodedata
from functools import lru_cache

import numpy as np

from shopfloor.llm.textbytes import Block

SPACE, LETTER, NUMBER, OTHER = 0, 1, 2, 3
WHITE_SPACE = [*range(9, 14), 0x20, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000]


@lru_cache(maxsize=1)
def _classes() -> np.ndarray:
    """The class of every code point."""
    kinds = {"L": LETTER, "N": NUMBER}
    table = np.fromiter((kinds.get(unicodedata.category(chr(c))[0], OTHER) for c in range(sys.maxunicode + 1)), np.int8)
    table[WHITE_SPACE] = SPACE
    return table


def _code_points(data: np.ndarray, at: np.ndarray) -> np.ndarray:
    """The code points of the UTF-8 characters that begin at ``at``."""
    points = data[at].astype(np.int32)
    for size, low, mask in ((2, 0xC0, 0x1F), (3, 0xE0, 0x0F), (4, 0xF0, 0x07)):
        here = np.flatnonzero((points >= low) & (points < (low | (mask + 1 if size < 4 else 8))) & (data[at] >= 0xC0))
        value = data[at[here]].astype(np.int32) & mask
        for k in range(1, size):
            value = (value << 6) | (data[at[here] + k] & 0x3F)
        points[here] = -1 - value  # negative until all sizes are done
    return np.where(points < 0, -1 - points, points)


def pretoken_starts(block: Block) -> np.ndarray:
    """Byte positions at which the pre-tokens of the block's texts begin; each ends where the next begins."""
    data = block.data
    at = np.flatnonzero((data & 0xC0) != 0x80)
    if not len(at):
        return at
    char = _code_points(data, at)
    kind = _classes()[char]
    edge = np.zeros(len(data) + 1, bool)
    edge[block.offsets] = True
    first = edge[at]
    last = np.append(first[1:], True)
    before = np.where(first, -1, np.concatenate(([-1], kind[:-1])))
    after = np.where(last, -1, np.append(kind[1:], -1))
    blank_before = ~first & np.concatenate(([False], char[:-1] == 32))
    start = np.where(
        kind == SPACE,
        # White space is one pre-token, but its last character before a word stands apart: a blank joins the word.
        (after > SPACE) | (before != SPACE),
        (kind != before) & ~blank_before,
    )
    # An apostrophe that begins a pre-token takes the letters of a contraction with it.
    quote = np.flatnonzero((char == 39) & start & (after == LETTER))
    if len(quote):
        padded = np.concatenate((char, [0, 0, 0]))
        one, two = padded[quote + 1], padded[quote + 2]
        two = np.where(last[quote + 1], 0, two)
        pair = ((one == ord("r")) | (one == ord("v"))) & (two == ord("e")) | (one == ord("l")) & (two == ord("l"))
        size = np.where(np.isin(one, [ord(c) for c in "stmd"]), 1, np.where(pair, 2, 0))
        quote, size = quote[size > 0], size[size > 0]
        start[quote + 1] = False
        rest = quote + 1 + size
        rest = rest[(rest < len(char))]
        rest = rest[(kind[rest] == LETTER) & ~first[rest]]
        start[rest] = True
    return at[start]

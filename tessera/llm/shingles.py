"""Word shingles of whole texts as hash arrays, many documents at a time."""

from __future__ import annotations

import re

import numpy as np

# Words are runs of letters, digits and underscores, compared in lower case.
_BETWEEN_WORDS = re.compile(r"\W+")
_BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 2**64))


def word_line(text: str | None) -> str:
    """The words of ``text`` in lower case, separated by single spaces."""
    return _BETWEEN_WORDS.sub(" ", (text or "").lower()).strip()


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values (the finaliser of splitmix64)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _powers(base: np.uint64, n: int) -> np.ndarray:
    out = np.full(n, base, dtype=np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


def shingle_hashes(lines: list[str], words: int) -> tuple[np.ndarray, np.ndarray]:
    """``(document number, hash)`` of every run of ``words`` words in the word
    lines, repeats included, ordered by document.

    A line of fewer words has one shingle, the whole line; an empty line has
    none.  The hash is a polynomial over the bytes from the first word's start
    to the last word's end, taken from running sums, then scrambled.
    """
    data = np.frombuffer(("\n".join(lines) + "\n").encode("utf-8", "surrogatepass"), dtype=np.uint8)
    up, down = _powers(_BASE, len(data)), _powers(_INVERSE, len(data))
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum((data.astype(np.uint64) + np.uint64(1)) * up)])
    ends = np.flatnonzero((data == 32) | (data == 10))
    starts = np.concatenate([[0], ends[:-1] + 1])
    line_of = np.cumsum(data[ends] == 10) - (data[ends] == 10)
    filled = ends > starts
    starts, ends, line_of = starts[filled], ends[filled], line_of[filled]
    count = np.bincount(line_of, minlength=len(lines))
    first = np.cumsum(count) - count
    place = np.arange(len(starts)) - first[line_of]
    reach = np.minimum(words, count[line_of])
    keep = place + reach <= count[line_of]
    head = np.flatnonzero(keep)
    tail = head + reach[head] - 1
    value = (sums[ends[tail]] - sums[starts[head]]) * down[starts[head]]
    return line_of[head], mix(value ^ (ends[tail] - starts[head]).astype(np.uint64))

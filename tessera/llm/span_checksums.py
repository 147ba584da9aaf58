"""CRC-32 of very many short spans of a buffer at once.

A checksum is linear over XOR: a byte's contribution depends on the byte and on
its distance from the end of the span only, and the span's length adds a
constant.  So each byte is looked up in a table by (distance, byte) and the
contributions are XORed span by span.
"""

from __future__ import annotations

import zlib

import numpy as np

# Distances in the table.  A longer span is cut into blocks of this length.
REACH = 64


def _tables() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``(distance, byte)`` contributions, the constant of each length up to
    ``REACH``, and what each byte of a checksum becomes ``REACH`` bytes on."""
    blank = [zlib.crc32(bytes(n)) for n in range(REACH + 1)]
    contributions = np.array(
        [[zlib.crc32(bytes([b]) + bytes(distance)) ^ blank[distance + 1] for b in range(256)] for distance in range(REACH)],
        dtype=np.uint32,
    )
    # a checksum acts on what follows it like four bytes XORed into the text
    onward = contributions[REACH - 1 : REACH - 5 : -1]
    return contributions, np.array(blank, dtype=np.uint32), onward


_CONTRIBUTIONS, _BLANK, _ONWARD = _tables()


def _advance(values: np.ndarray) -> np.ndarray:
    """The contributions ``values``, with ``REACH`` more bytes after them."""
    out = _ONWARD[0][values & np.uint32(255)]
    for place in (1, 2, 3):
        out = out ^ _ONWARD[place][(values >> np.uint32(8 * place)) & np.uint32(255)]
    return out


def _ranges(starts: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All positions of the ranges, one range after the other, and where each
    range begins among them."""
    first = np.cumsum(lengths) - lengths
    return np.repeat(starts - first, lengths) + np.arange(lengths.sum()), first


def span_crc32(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """``zlib.crc32`` of each span ``data[start : start + length]``, as uint32.
    Spans may overlap; none is empty."""
    if not len(starts):
        return np.zeros(0, np.uint32)
    # blocks from the end of a span: all are full but for its first bytes
    blocks = -(-lengths // REACH)
    of_span = np.repeat(np.arange(len(starts)), blocks)
    number, first_block = _ranges(np.zeros(len(starts), np.int64), blocks)
    ends = (starts + lengths)[of_span] - REACH * (blocks[of_span] - 1 - number)
    sizes = np.minimum(REACH, ends - starts[of_span])
    places, first = _ranges(ends - sizes, sizes)
    distance = np.repeat(ends, sizes) - places - 1
    parts = np.bitwise_xor.reduceat(_CONTRIBUTIONS.ravel()[(distance << 8) + data[places]], first)

    sums = parts[first_block]
    constants = _BLANK[sizes[first_block]]
    long = np.flatnonzero(blocks > 1)
    turn = 1
    while len(long):
        # a blank text's checksum goes on through further blank blocks
        sums[long] = _advance(sums[long]) ^ parts[first_block[long] + turn]
        constants[long] = _advance(constants[long]) ^ _BLANK[REACH]
        turn += 1
        long = long[blocks[long] > turn]
    return sums ^ constants

"""Directly addressable codes: a compact sequence of token ids with random access.

Each id is cut into 8-bit chunks, lowest first.  Level k holds chunk k of every
id that has one, with a bitmap that says which of them go on at level k + 1 and
a rank directory that counts the set bits before each block of 512.  Reading
the id at any position follows one chunk a level and decodes nothing else.

Layout, little-endian: number of levels (u32); then for each level its length
(u32), the chunks, the bitmap, and one u32 for each started block.
"""

from __future__ import annotations

import numpy as np

BLOCK = 512
_POPCOUNT = np.array([bin(i).count("1") for i in range(256)], np.uint32)


def pack(ids: np.ndarray) -> bytes:
    """Encode non-negative ids below 2**32."""
    rest, levels = ids.astype(np.uint32), []
    while len(rest) or not levels:
        more = rest > 0xFF
        bits = np.packbits(more, bitorder="little")
        ones = np.zeros(-(-len(rest) // BLOCK) * (BLOCK // 8), np.uint32)
        ones[:len(bits)] = _POPCOUNT[bits]
        per_block = ones.reshape(-1, BLOCK // 8).sum(axis=1, dtype=np.uint32)
        before = (np.cumsum(per_block, dtype=np.uint32) - per_block).astype("<u4")
        levels.append(np.uint32(len(rest)).tobytes() + (rest & 0xFF).astype(np.uint8).tobytes()
                      + bits.tobytes() + before.tobytes())
        rest = rest[more] >> np.uint32(8)
    return np.uint32(len(levels)).tobytes() + b"".join(levels)


class Codes:
    """Reads packed ids; ``codes[i]`` costs a few steps, ``all()`` gives every id."""

    def __init__(self, data: bytes):
        self.levels, at = [], 4
        for _ in range(int(np.frombuffer(data, "<u4", 1)[0])):
            n = int(np.frombuffer(data, "<u4", 1, at)[0])
            chunks = np.frombuffer(data, np.uint8, n, at + 4)
            bits = np.frombuffer(data, np.uint8, -(-n // 8), at + 4 + n)
            before = np.frombuffer(data, "<u4", -(-n // BLOCK), at + 4 + n + len(bits))
            self.levels.append((chunks, bits, before))
            at += 4 + n + len(bits) + 4 * len(before)

    def __len__(self) -> int:
        return len(self.levels[0][0])

    def __getitem__(self, i: int) -> int:
        if not 0 <= i < len(self):
            raise IndexError(i)
        value = 0
        for k, (chunks, bits, before) in enumerate(self.levels):
            value |= int(chunks[i]) << 8 * k
            if not bits[i >> 3] >> (i & 7) & 1:
                break
            block = i // BLOCK
            whole = bits[block * BLOCK // 8:i >> 3]
            i = int(before[block] + _POPCOUNT[whole].sum()
                    + _POPCOUNT[bits[i >> 3] & ((1 << (i & 7)) - 1)])
        return value

    def all(self) -> np.ndarray:
        values = np.zeros(len(self), np.uint32)
        where = np.arange(len(self))
        for k, (chunks, bits, _) in enumerate(self.levels):
            values[where] |= chunks.astype(np.uint32) << np.uint32(8 * k)
            where = where[np.unpackbits(bits, count=len(chunks), bitorder="little").astype(bool)]
        return values

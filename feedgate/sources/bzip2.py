"""Reading a part of a bzip2 file: its blocks are found by their mark and decompressed one by one.

A bzip2 file is a row of blocks that need nothing from one another, but they start at any
bit, not only at whole bytes.  A block is found by its 48-bit mark, moved to a whole byte and
given a header and an end of its own, which makes it a small file that the decompressor takes.
"""

from __future__ import annotations

import bz2
from collections.abc import Iterator

import numpy as np

BLOCK, END = 0x314159265359, 0x177245385090
MARK_BYTES = 6
#: The most that a compressed block can take: 900,000 bytes, a little more where they cannot be compressed.
BLOCK_BYTES = 1 << 20


def _marks(data: bytes, mark: int) -> list[int]:
    """The bit positions of ``mark`` in ``data``."""
    found = []
    octets = np.frombuffer(data + b"\0", np.uint8)
    for shift in range(8):
        moved = data if not shift else ((octets[:-1] << shift) | (octets[1:] >> (8 - shift))).astype(np.uint8).tobytes()
        at = moved.find(mark.to_bytes(MARK_BYTES))
        while at >= 0:
            if 8 * at + shift + 8 * MARK_BYTES <= 8 * len(data):
                found.append(8 * at + shift)
            at = moved.find(mark.to_bytes(MARK_BYTES), at + 1)
    return sorted(found)


def _alone(data: bytes, start: int, end: int) -> bytes:
    """The text of the block in bits ``start`` to ``end``."""
    bits = int.from_bytes(data[start // 8 : -(-end // 8)]) >> (-end % 8) & ((1 << (end - start)) - 1)
    checksum = bits >> (end - start - 80) & 0xFFFFFFFF
    size = end - start + 80
    stream = (bits << 80 | END << 32 | checksum) << (-size % 8)
    return bz2.decompress(b"BZh9" + stream.to_bytes(-(-size // 8)))


def blocks(file, start: int, size: int) -> Iterator[tuple[int, bytes]]:
    """(byte position, text) of every block of ``file`` whose mark begins at ``start`` or later."""
    data, at, ended = b"", start, False
    while not ended:
        file.seek(at + len(data))
        more = file.read(4 * BLOCK_BYTES)
        data += more
        ended = at + len(data) >= size or not more
        begins = _marks(data, BLOCK)
        ends = sorted(begins + _marks(data, END))
        done = 0
        for begin in begins:
            following = next((e for e in ends if e > begin), None)
            if following is None:
                if ended:
                    raise EOFError("the file ends within a block")
                break
            yield at + begin // 8, _alone(data, begin, following)
            done = following // 8
        # The rest begins with an unfinished block, or may hold the first bytes of a mark.
        keep = max(done, min(len(data) - MARK_BYTES, begins[-1] // 8 if begins and done <= begins[-1] // 8 else len(data)))
        at, data = at + keep, data[keep:]

"""Unsigned integers in a fixed number of bits, packed and unpacked with numpy.

Value ``i`` occupies bits ``i * width`` to ``(i + 1) * width - 1``, the most
significant bit first. Eight values fill ``width`` whole bytes, so any value
can be found without reading those before it.
"""

from __future__ import annotations

import numpy as np


def bits_needed(vocabulary_size: int) -> int:
    return max(1, (vocabulary_size - 1).bit_length())


def _overlaps(width: int):
    """(value, byte, shift) for every value of a group of eight and every byte it touches."""
    for value in range(8):
        for byte in range(value * width // 8, ((value + 1) * width - 1) // 8 + 1):
            yield value, byte, (value + 1) * width - 8 * (byte + 1)


def pack(values: np.ndarray, width: int) -> bytes:
    if len(values) and int(values.max()) >> width:
        raise ValueError(f"a value does not fit in {width} bits")
    groups = np.zeros((-(-len(values) // 8), 8), dtype=np.uint64)
    groups.reshape(-1)[: len(values)] = values
    packed = np.zeros((len(groups), width), dtype=np.uint8)
    for value, byte, shift in _overlaps(width):
        part = groups[:, value] >> np.uint64(shift) if shift >= 0 else groups[:, value] << np.uint64(-shift)
        packed[:, byte] |= part.astype(np.uint8)
    return packed.tobytes()[: -(-len(values) * width // 8)]


def unpack(packed: bytes, width: int, start: int, count: int) -> np.ndarray:
    """``count`` values from position ``start`` on, as unsigned 32-bit integers."""
    first, last = start // 8, -(-(start + count) // 8)
    part = packed[first * width : last * width]
    groups = np.zeros((last - first, width), dtype=np.uint8)
    groups.reshape(-1)[: len(part)] = np.frombuffer(part, dtype=np.uint8)
    values = np.zeros((last - first, 8), dtype=np.uint64)
    for value, byte, shift in _overlaps(width):
        part = groups[:, byte].astype(np.uint64)
        values[:, value] |= part << np.uint64(shift) if shift >= 0 else part >> np.uint64(-shift)
    values &= np.uint64((1 << width) - 1)
    return values.reshape(-1)[start - first * 8 :][:count].astype(np.uint32)

"""Fixed-width bit packing of unsigned integers, least significant bit first.

Eight values of ``bit_width`` bits occupy exactly ``bit_width`` bytes, so packing and unpacking both use
vectorized column operations on a matrix with one row per group of eight values.
"""

from collections.abc import Iterator

import numpy as np

from riskloom.llm.batches import TOKEN_DTYPE

GROUP_SIZE = 8


def required_bits(vocabulary_size: int) -> int:
    """Return the minimum bit width that can represent every id below ``vocabulary_size``."""
    return max(1, (vocabulary_size - 1).bit_length())


def pack_bits(values: np.ndarray, bit_width: int) -> bytes:
    """Bit-pack the values, zero-padding to a multiple of eight values."""
    if len(values) and int(values.max()) >> bit_width:
        raise ValueError(f"{values.max()} does not fit into {bit_width} bits")
    groups = np.pad(
        values.astype(TOKEN_DTYPE, copy=False), (0, -len(values) % GROUP_SIZE)
    ).reshape(-1, GROUP_SIZE)
    packed = np.zeros((len(groups), bit_width), np.uint8)
    for value_idx, byte_idx, shift in _iter_byte_overlaps(bit_width):
        column = groups[:, value_idx]
        packed[:, byte_idx] |= (
            column >> shift if shift >= 0 else column << -shift
        ).astype(np.uint8)
    return packed.tobytes()


def unpack_bits(data: bytes, bit_width: int) -> np.ndarray:
    """Unpack the output of ``pack_bits``, including any padding."""
    packed = np.frombuffer(data, np.uint8).reshape(-1, bit_width)
    groups = np.zeros((len(packed), GROUP_SIZE), TOKEN_DTYPE)
    for value_idx, byte_idx, shift in _iter_byte_overlaps(bit_width):
        column = packed[:, byte_idx].astype(TOKEN_DTYPE)
        groups[:, value_idx] |= column << shift if shift >= 0 else column >> -shift
    return groups.ravel() & (1 << bit_width) - 1


def _iter_byte_overlaps(bit_width: int) -> Iterator[tuple[int, int, int]]:
    """Yield (value index, byte index, byte's bit offset from the value) for each value/byte overlap in a group."""
    for value_idx in range(GROUP_SIZE):
        start_bit = value_idx * bit_width
        for byte_idx in range(start_bit // 8, (start_bit + bit_width - 1) // 8 + 1):
            yield value_idx, byte_idx, 8 * byte_idx - start_bit

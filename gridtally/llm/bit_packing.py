"""Bit packing for fixed-width unsigned integers, least significant bit first.

Eight values occupy exactly `bits` bytes, so packing and unpacking both operate on an eight-column
matrix, and the offset of any value can be computed directly.
"""

from collections.abc import Iterator

import numpy as np

_GROUP_SIZE = 8


def bits_for(n_values: int) -> int:
    """Return the minimum bit width needed to represent the values 0 to `n_values` - 1."""
    return max(n_values - 1, 1).bit_length()


def pack(values: np.ndarray, bits: int) -> bytes:
    """Pack each value into `bits` bits (at most 32). Only the last byte is padded."""
    if len(values) and not 0 <= values.min() <= values.max() < 2**bits:
        raise ValueError(f"a value does not fit into {bits} bits")
    groups = np.pad(values.astype(np.uint32), (0, -len(values) % _GROUP_SIZE)).reshape(
        -1, _GROUP_SIZE
    )
    packed = np.zeros((len(groups), bits), np.uint8)
    for lane, byte, shift in _byte_overlaps(bits):
        packed[:, byte] |= _shift_bits(groups[:, lane], -shift).astype(np.uint8)
    return packed.tobytes()[: (len(values) * bits + 7) // 8]


def unpack(packed: bytes, bits: int, start: int, stop: int) -> np.ndarray:
    """Unpack the values at indices [`start`, `stop`), reading only the groups that contain them."""
    start_group = start // _GROUP_SIZE
    stop_group = -(-stop // _GROUP_SIZE)
    group_bytes = np.frombuffer(packed, np.uint8)[
        start_group * bits : stop_group * bits
    ]
    group_bytes = np.pad(group_bytes, (0, -len(group_bytes) % bits)).reshape(-1, bits)
    groups = np.zeros((len(group_bytes), _GROUP_SIZE), "<u4")
    for lane, byte, shift in _byte_overlaps(bits):
        groups[:, lane] |= _shift_bits(group_bytes[:, byte].astype(np.uint32), shift)
    groups &= np.uint32(2**bits - 1)
    return groups.ravel()[
        start - start_group * _GROUP_SIZE : stop - start_group * _GROUP_SIZE
    ]


def _byte_overlaps(bits: int) -> Iterator[tuple[int, int, int]]:
    """Yield (value index, byte index, byte's bit offset in the value) for each overlap in a group."""
    for lane in range(_GROUP_SIZE):
        for byte in range(lane * bits // 8, ((lane + 1) * bits + 7) // 8):
            yield lane, byte, 8 * byte - lane * bits


def _shift_bits(values: np.ndarray, shift: int) -> np.ndarray:
    return values << np.uint32(shift) if shift >= 0 else values >> np.uint32(-shift)

"""Golomb-Rice coding (power-of-two divisor) for sorted, uniformly distributed integers.

Each delta is encoded as a unary quotient and a binary remainder, which takes about 1.5 bits more than
log2 of the mean delta. All remainders are stored before all quotients, so that both can be decoded with
vectorized operations.
"""

import math
import struct

import numpy as np

_HEADER = struct.Struct("<IB")


def golomb_encode(values: np.ndarray) -> bytes:
    """Encode a non-empty, ascending array of non-negative 64-bit integers."""
    deltas = np.diff(values, prepend=0)
    bit_width = max(round(math.log2(max(values[-1] / len(values) * math.log(2), 1))), 0)
    remainders = [(deltas >> bit & 1).astype(np.uint8) for bit in range(bit_width)]
    stop_positions = np.cumsum((deltas >> bit_width) + 1) - 1
    quotients = np.zeros(stop_positions[-1] + 1, np.uint8)
    quotients[stop_positions] = 1
    return (
        _HEADER.pack(len(values), bit_width)
        + np.packbits(np.concatenate([*remainders, quotients])).tobytes()
    )


def golomb_decode(encoded: bytes) -> np.ndarray:
    """Decode the output of :func:`golomb_encode` back into the original integers."""
    count, bit_width = _HEADER.unpack_from(encoded)
    bits = np.unpackbits(np.frombuffer(encoded, np.uint8, offset=_HEADER.size))
    deltas = (
        np.diff(np.flatnonzero(bits[count * bit_width :]), prepend=-1) - 1 << bit_width
    )
    for bit, bit_plane in enumerate(
        bits[: count * bit_width].reshape(bit_width, count)
    ):
        deltas |= bit_plane.astype(np.int64) << bit
    return np.cumsum(deltas)

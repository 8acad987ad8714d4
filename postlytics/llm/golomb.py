"""Golomb-Rice coding (Golomb coding with a power-of-two divisor) of sorted integers."""

import math
import struct

import numpy as np

_HEADER_FORMAT = "<IB"


def encode_sorted(values: np.ndarray) -> bytes:
    """Delta-encode ascending non-negative integers in about log2(mean delta) + 1.5 bits each.

    The layout is a header (count, remainder bit width), all remainders, then all unary quotients.
    """
    if not len(values):
        return struct.pack(_HEADER_FORMAT, 0, 0)
    deltas = np.diff(values, prepend=0)
    width = round(math.log2(max(1.0, math.log(2) * int(values[-1]) / len(values))))
    remainders = np.unpackbits(
        deltas.astype("<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little"
    )[:, :width]
    stop_positions = np.cumsum((deltas >> width) + 1) - 1
    quotients = np.zeros(stop_positions[-1] + 1, np.uint8)
    quotients[stop_positions] = 1
    bits = np.concatenate([remainders.ravel(), quotients])
    return struct.pack(_HEADER_FORMAT, len(values), width) + np.packbits(bits).tobytes()


def decode_sorted(encoded: bytes) -> np.ndarray:
    """Decode the output of ``encode_sorted`` back to the original integers."""
    count, width = struct.unpack_from(_HEADER_FORMAT, encoded)
    bits = np.unpackbits(
        np.frombuffer(encoded, np.uint8)[struct.calcsize(_HEADER_FORMAT) :]
    )
    remainder_bits = np.zeros((count, 64), np.uint8)
    remainder_bits[:, :width] = bits[: count * width].reshape(count, width)
    remainders = np.packbits(remainder_bits, bitorder="little").view("<i8")
    quotients = np.diff(np.flatnonzero(bits[count * width :]), prepend=-1) - 1
    return np.cumsum(quotients << width | remainders)

"""Golomb-Rice coding (power-of-two divisor) of sorted, uniformly distributed integers (Rice, 1979).

Delta-encoding ``count`` values from a range of ``range_size`` takes about ``log2(range_size / count) + 1.5`` bits
per value. All remainders are written first, followed by all unary quotients, so that decoding can be vectorized.
"""

import numpy as np

from jobmart.runtime import register_pickle_by_value

register_pickle_by_value(__name__)


def _remainder_bits(count: int, range_size: int) -> int:
    return max((range_size // max(count, 1)).bit_length() - 1, 0)


def encode(values: np.ndarray, range_size: int) -> bytes:
    """Encode ascending integers less than ``range_size``. Duplicates are allowed."""
    bit_width = _remainder_bits(len(values), range_size)
    deltas = np.diff(values, prepend=0).astype("<i8")
    remainders = np.unpackbits(
        deltas.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little"
    )[:, :bit_width]
    stop_bit_positions = np.cumsum((deltas >> bit_width) + 1) - 1
    quotients = np.zeros(stop_bit_positions.max(initial=-1) + 1, np.uint8)
    quotients[stop_bit_positions] = 1
    return np.packbits(np.concatenate([remainders.ravel(), quotients])).tobytes()


def decode(encoded: bytes, count: int, range_size: int) -> np.ndarray:
    """Decode ``count`` values from the output of ``encode``, which must have used the same ``range_size``."""
    bit_width = _remainder_bits(count, range_size)
    bits = np.unpackbits(np.frombuffer(encoded, np.uint8))
    remainders = np.zeros((count, 64), np.uint8)
    remainders[:, :bit_width] = bits[: count * bit_width].reshape(count, bit_width)
    quotients = np.diff(np.flatnonzero(bits[count * bit_width :]), prepend=-1) - 1
    return np.cumsum(
        quotients << bit_width | np.packbits(remainders, bitorder="little").view("<i8")
    )

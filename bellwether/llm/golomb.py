"""Golomb-Rice coding (Golomb coding with a power-of-two divisor) for the deltas between sorted integers."""

import numpy as np


def encode(values: np.ndarray) -> bytes:
    """Encode sorted, non-negative integers as the remainder bit width, all remainders, then all quotients in unary.

    Uniformly distributed values take about log2(mean delta) + 1.5 bits each.
    """
    deltas = np.diff(values, prepend=0)
    width = max(int(deltas.mean()).bit_length() - 1, 0) if len(deltas) else 0
    remainders = np.unpackbits(
        deltas.astype("<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little"
    )[:, :width]
    lengths = (deltas >> width) + 1
    quotients = np.zeros(lengths.sum(), np.uint8)
    quotients[np.cumsum(lengths) - 1] = 1
    return (
        bytes([width])
        + np.packbits(np.concatenate([remainders.ravel(), quotients])).tobytes()
    )


def decode(encoded: bytes, count: int) -> np.ndarray:
    width = encoded[0]
    bits = np.unpackbits(np.frombuffer(encoded, np.uint8)[1:])
    remainders = np.zeros((count, 64), np.uint8)
    remainders[:, :width] = bits[: count * width].reshape(count, width)
    quotients = np.diff(np.flatnonzero(bits[count * width :]), prepend=-1) - 1
    return np.cumsum(
        (quotients << width) + np.packbits(remainders, bitorder="little").view("<i8")
    )

"""Bit-sliced arithmetic (Rinfret, O'Neil and O'Neil, 2001) on bitmaps with 64 rows per word.

An integer column is stored as an array of slices: slice ``i`` holds bit ``i`` of every row's value
in two's complement. The last axis indexes bitmap words; any intermediate axes index multiple
columns.
"""

import numpy as np


def to_bitmaps(flags: np.ndarray) -> np.ndarray:
    """Pack the last axis of a Boolean array into 64-bit words."""
    padded = np.pad(flags, [(0, 0)] * (flags.ndim - 1) + [(0, -flags.shape[-1] % 64)])
    return np.ascontiguousarray(np.packbits(padded, axis=-1, bitorder="little")).view(
        "<u8"
    )


def to_flags(bitmaps: np.ndarray) -> np.ndarray:
    """Unpack the output of :func:`to_bitmaps` into a Boolean array, including padding."""
    return np.unpackbits(bitmaps.view(np.uint8), axis=-1, bitorder="little").view(bool)


def to_bit_slices(values: np.ndarray) -> np.ndarray:
    """Encode integers with just enough slices for magnitude and sign. Rows are the last axis."""
    depth = int(np.abs(values).max(initial=0)).bit_length() + 1
    return np.stack([to_bitmaps((values >> bit) & 1 == 1) for bit in range(depth)])


def resize_bit_depth(slices: np.ndarray, depth: int) -> np.ndarray:
    """Truncate or sign-extend to ``depth`` slices, preserving values modulo ``2 ** depth``."""
    return slices[np.minimum(np.arange(depth), len(slices) - 1)]


def add(
    total: np.ndarray, addend: np.ndarray, carry: np.ndarray | np.uint64 = np.uint64(0)
) -> None:
    """Add to ``total`` in place with a ripple-carry adder, wrapping on overflow."""
    for total_slice, addend_slice in zip(total, addend):
        carry_out = total_slice & addend_slice
        total_slice ^= addend_slice
        carry_out |= total_slice & carry
        total_slice ^= carry
        carry = carry_out


def multiply_by_factors(slices: np.ndarray, factors: np.ndarray) -> np.ndarray:
    """Multiply a column by each factor using shift-and-add, reusing shared partial products."""
    unique_factors, inverse_indices = np.unique(factors, return_inverse=True)
    odd_mask = (-(unique_factors & 1)).view(np.uint64)[:, None]
    products = np.zeros((len(slices), len(unique_factors), slices.shape[-1]), np.uint64)
    if unique_factors[0] >= -1 and unique_factors[-1] <= 0:
        add(products, ~slices[:, None] & odd_mask, carry=odd_mask)
    else:
        products[1:] = multiply_by_factors(slices, unique_factors >> 1)[:-1]
        add(products, slices[:, None] & odd_mask)
    return products.take(inverse_indices, axis=1)


def top_k_rows(
    slices: np.ndarray, eligible: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the (column, row) indices of each column's ``k`` largest eligible values.

    Starting at the sign bit, each slice partitions the rows that are still tied. The upper group
    is selected if it fits within ``k``; otherwise the search narrows to that group. Rows still tied
    after the last slice equal the boundary value and fill the remaining slots in row order.
    """
    selected, tied = np.zeros_like(eligible), eligible
    for high_mask in [~slices[-1], *slices[-2::-1]]:
        candidates = selected | (tied & high_mask)
        within_k = _popcount(candidates) <= k
        selected = np.where(within_k, candidates, selected)
        tied = tied & np.where(within_k, ~high_mask, high_mask)
    boundary = to_flags(tied)
    boundary &= np.cumsum(boundary, axis=-1, dtype=np.int32) <= k - _popcount(selected)
    return np.nonzero(to_flags(selected) | boundary)


def read(slices: np.ndarray, columns: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Decode the values at the given indices, as Python integers if there are over 64 slices."""
    bits = (slices[:, columns, rows // 64].view(np.int64) >> rows % 64) & 1
    bits[-1] *= -1
    if len(slices) > 64:
        bits = bits.astype(object)
    return (bits << np.arange(len(slices))[:, None]).sum(axis=0)


def _popcount(bitmaps: np.ndarray) -> np.ndarray:
    return np.bitwise_count(bitmaps).sum(axis=-1, keepdims=True, dtype=np.int32)

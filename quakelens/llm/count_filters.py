"""Exact counts of packed n-grams in compact, mergeable quotient filters.

A key is a tuple of word ids with ``bits`` bits each.  Its first id is mixed with a hash of
the others, which spreads even keys that start with the same word evenly over all numbers;
mixing twice gives the first id back, so nothing is lost.  A filter holds keys in sorted
order.  The leading bits of the mixed id, the quotient, are not stored: a table says how
many keys each quotient has.  The rest of the key is stored in full, so that counts are
exact, followed by one byte for the count (more where it does not fit).

Sorted filters of the same quotients merge by adding up the counts of equal keys.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

from quakelens.llm.word_shingles import mixed

Keys = list[np.ndarray]

_ODD = np.uint64(0x9E3779B97F4A7C15)
_LARGE = 255


def spread(keys: Keys, bits: int) -> Keys:
    """Mix the first id with the others; the same step undoes it."""
    rest = np.zeros_like(keys[0])
    for column in keys[1:]:
        rest = mixed(rest * _ODD + column + _ODD)
    return [keys[0] ^ (rest >> np.uint64(64 - bits)), *keys[1:]]


def tally(keys: Keys, counts: np.ndarray | None = None) -> tuple[Keys, np.ndarray]:
    """Sorted distinct keys and the sum of their counts (of 1 each, unless given)."""
    if not len(keys[0]):
        return keys, np.zeros(0, dtype=np.int64)
    order = np.argsort(keys[0], kind="stable")

    def in_order() -> tuple[Keys, np.ndarray, np.ndarray]:
        columns = [column[order] for column in keys]
        same_first = columns[0][1:] == columns[0][:-1]
        same = same_first.copy()
        for column in columns[1:]:
            same &= column[1:] == column[:-1]
        return columns, same, same_first

    columns, same, same_first = in_order()
    if (same != same_first).any():  # different keys that agree in the mixed id may lie interleaved
        order = np.lexsort(keys[::-1])
        columns, same, _ = in_order()
    starts = np.flatnonzero(np.append(True, ~same))
    if counts is None:
        totals = np.diff(np.append(starts, len(order)))
    else:
        totals = np.add.reduceat(counts[order], starts)
    return [column[starts] for column in columns], totals


def _low_bytes(column: np.ndarray, size: int) -> bytes:
    return column.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :size].tobytes()


def _from_low_bytes(data: np.ndarray, size: int) -> np.ndarray:
    full = np.zeros((len(data) // size, 8), dtype=np.uint8)
    full[:, :size] = data.reshape(-1, size)
    return full.view("<u8")[:, 0]


def _stored(bits: int) -> int:
    return -(-bits // 8)


def filters(keys: Keys, counts: np.ndarray, bits: int, slice_bits: int) -> Iterator[tuple[int, bytes]]:
    """One filter per slice of sorted spread keys; a slice is named by their leading ``slice_bits`` bits."""
    slices = keys[0] >> np.uint64(bits - slice_bits) if slice_bits else np.zeros_like(keys[0])
    starts = np.flatnonzero(np.append(True, slices[1:] != slices[:-1])) if len(slices) else []
    for start, end in zip(starts, [*starts[1:], len(slices)]):
        part = slice(start, end)
        table_bits = min(int(end - start).bit_length() - 1, bits - slice_bits - 1)
        left = bits - slice_bits - table_bits
        quotients = (keys[0][part] >> np.uint64(left)) & np.uint64((1 << table_bits) - 1)
        runs = np.bincount(quotients.astype(np.int64), minlength=1 << table_bits)
        wide = runs.max() > 255
        large = counts[part][counts[part] >= _LARGE]
        header = np.array([end - start, table_bits, wide, len(large)], dtype="<i8")
        remainder = keys[0][part] & np.uint64((1 << left) - 1)
        yield int(slices[start]), b"".join([
            header.tobytes(), runs.astype("<i4" if wide else np.uint8).tobytes(), _low_bytes(remainder, _stored(left)),
            *(_low_bytes(column[part], _stored(bits)) for column in keys[1:]),
            np.minimum(counts[part], _LARGE).astype(np.uint8).tobytes(), large.astype("<i8").tobytes()])


def read_filter(data: bytes, name: int, ids: int, bits: int, slice_bits: int) -> tuple[Keys, np.ndarray]:
    """Spread keys of ``ids`` ids and their counts from the filter of the slice called ``name``."""
    size, table_bits, wide, large = np.frombuffer(data, dtype="<i8", count=4).tolist()
    raw, at = np.frombuffer(data, dtype=np.uint8), 32

    def take(length: int) -> np.ndarray:
        nonlocal at
        at += length
        return raw[at - length : at]

    runs = take((4 if wide else 1) << table_bits)
    left = bits - slice_bits - table_bits
    leading = np.repeat(np.arange(1 << table_bits, dtype=np.uint64), runs.view("<i4") if wide else runs)
    leading |= np.uint64(name << table_bits)
    keys = [(leading << np.uint64(left)) | _from_low_bytes(take(size * _stored(left)), _stored(left))]
    keys += [_from_low_bytes(take(size * _stored(bits)), _stored(bits)) for _ in range(ids - 1)]
    counts = take(size).astype(np.int64)
    counts[counts == _LARGE] = take(large * 8).view("<i8") if large else []
    return keys, counts

"""Read the groups of a sorted partition one after the other."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa


def groups(batches: Iterable[pa.RecordBatch], keys: int) -> Iterator[pa.RecordBatch]:
    """One batch for each run of rows that are equal in the first ``keys`` columns (numbers, never null).

    Only one group is held at a time, so groups should be of bounded size.
    """
    held: list[pa.RecordBatch] = []
    last = None
    for batch in batches:
        if not batch.num_rows:
            continue
        columns = [batch.column(k).to_numpy(zero_copy_only=False) for k in range(keys)]
        changes = np.flatnonzero(np.any([c[1:] != c[:-1] for c in columns], axis=0)) + 1
        for start, end in zip([0, *changes], [*changes, batch.num_rows]):
            key = tuple(c[start] for c in columns)
            if held and key != last:
                yield _joined(held)
                held = []
            held.append(batch.slice(start, end - start))
            last = key
    if held:
        yield _joined(held)


def _joined(parts: list[pa.RecordBatch]) -> pa.RecordBatch:
    return parts[0] if len(parts) == 1 else pa.concat_batches(parts)

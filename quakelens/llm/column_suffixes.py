"""Sort the suffixes of many short strings at once, one column at a time.

The strings are aligned, and symbols are inserted from the last column to the first, one
per string and round.  A round needs only the order of the round before: suffixes that
begin with the new symbols sort by the symbol first and by the old order second, which is
the step that extends a collection's Burrows-Wheeler transform.  The length of the common
prefix of neighbours grows by one where their symbols agree, and is otherwise the smallest
between them.  Every round reads and writes its arrays in order, and nothing but the last
round's arrays is kept.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np


def sorted_columns(symbols: np.ndarray, groups: np.ndarray) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For each column, last to first: its number, the strings' order, and common prefixes.

    ``symbols`` has one row per string; only strings of the same group are compared.  The
    order is by group and then by the suffix that starts in the column.  The common prefix at
    place i is that of the strings at i - 1 and i, or -1 at the start of a group.
    """
    order = np.argsort(groups, kind="stable")
    starts = np.append(True, groups[order][1:] != groups[order][:-1]) if len(order) else np.empty(0, bool)
    prefixes = np.where(starts, -1, 0).astype(np.int16)
    rank = np.cumsum(starts)
    for column in range(symbols.shape[1] - 1, -1, -1):
        symbol = symbols[order, column]
        longer = np.empty_like(prefixes)
        for value in np.unique(symbol):
            places = np.flatnonzero(symbol == value)
            # The smallest prefix between each string and the one before it with this symbol.
            least = np.minimum.reduceat(prefixes[: places[-1] + 1], np.append(0, places[:-1] + 1))
            longer[places] = np.where(least < 0, 0, least + 1)
            longer[places[0]] = 0
        moved = np.lexsort((symbol, rank))
        order, prefixes = order[moved], longer[moved]
        prefixes[starts] = -1
        yield column, order, prefixes

"""Group the spelling variants of a vocabulary: words that differ by one character.

Two words at one edit from each other agree before the edit and after it.  Every word is
therefore filed under what it keeps when one window, its first or its second half, is
taken out, and only words filed together are compared.  Within such a group the windows
form a sorted list, and one scan of it serves all its words: a banded row of the edit
matrix is computed once for each prefix that neighbours in the list share, used for all of
them, and a range of the list is skipped as soon as its shared prefix is more than one
edit away.

Groups with many words have their window halved, as often as it takes.  A window of one
character holds at most one word per character, so no group grows with the vocabulary.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quakelens.llm.saved_tables import saved

#: Words have at least so many characters and occurrences.
MIN_CHARS = 5
MIN_COUNT = 3
#: How much more frequent a word must be to count as the form of another.
FORM_RATIO = 2

#: Words in a group before its window is halved.
GROUP_WORDS = 4000
#: Ranges of sorted lists that one step of a scan looks at.
STEP_RANGES = 1 << 20

LETTER_RUN = r"([A-Za-zÀ-ÿ]+)"
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"

_FRAME = ["chars", "start", "end", "before", "after"]
_NEAR = "word string, near string, near_n long"
#: More than any distance that counts.
_FAR = 9


def document_words(docs: DataFrame) -> DataFrame:
    """``doc_id, word`` for every run of Latin letters in the texts, with A-Z lower-cased."""
    runs = F.regexp_extract_all(F.translate(F.col("text").cast("string"), _UPPER, _LOWER), F.lit(LETTER_RUN), 1)
    return docs.select("doc_id", F.explode(runs).alias("word"))


def _framed(word: Column, chars: Column, start: Column, end: Column) -> Column:
    """A word among those of ``chars`` characters and one less, without its characters from ``start`` to ``end``."""
    length = F.char_length(word)
    stop = end - (chars - length)
    return F.struct(chars.alias("chars"), start.alias("start"), end.alias("end"),
                    F.substring(word, F.lit(1), start).alias("before"),
                    F.substring(word, stop + 1, length).alias("after"),
                    F.substring(word, start + 1, stop - start).alias("window"))


def _spread(rows: DataFrame, frames: list[Column]) -> DataFrame:
    return rows.select("word", "n", F.inline(F.array(*frames)))


def _halves(words: DataFrame) -> DataFrame:
    """Each word under both halves, among words of its own length and among those one longer."""
    word, own = F.col("word"), F.char_length("word")
    frames = []
    for chars in (own, own + 1):
        middle = F.floor(chars / 2).cast("int")
        frames += [_framed(word, chars, F.lit(0), middle), _framed(word, chars, middle, chars)]
    return _spread(words, frames)


def _filed(words: DataFrame, most: int) -> DataFrame:
    """Words under what they keep without a window, in groups of at most ``most`` words."""
    rows, settled = _halves(words), None
    while True:
        crowded = saved(rows.groupBy(*_FRAME).count().where((F.col("count") > most) & (F.col("end") - F.col("start") > 1))
                        .select(*_FRAME))
        if crowded.isEmpty():
            return rows if settled is None else settled.unionByName(rows)
        calm = rows.join(crowded, _FRAME, "left_anti").select(rows.columns)
        settled = calm if settled is None else settled.unionByName(calm)
        middle = F.floor((F.col("start") + F.col("end")) / 2).cast("int")
        rows = _spread(rows.join(crowded, _FRAME, "left_semi").select("word", "n", "chars", "start", "end"),
                       [_framed(F.col("word"), F.col("chars"), F.col("start"), middle),
                        _framed(F.col("word"), F.col("chars"), middle, F.col("end"))])


def _letters(strings: pa.Array, width: int) -> np.ndarray:
    """Code points, one row per string, filled up with zeros."""
    return np.array(strings.to_pylist(), dtype=f"U{width}").view(np.uint32).reshape(len(strings), width)


def near_pairs(letters: np.ndarray, group: np.ndarray, most: int = STEP_RANGES) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of rows of one group that are one edit apart; rows are sorted and distinct within their group.

    A range is a stretch of the sorted rows that share their first ``depth`` letters.  It
    carries the row it is compared with and three cells of the edit matrix: the distances
    of that shared prefix from the first ``depth - 1``, ``depth`` and ``depth + 1`` letters.
    """
    rows, width = letters.shape
    padded = np.pad(letters, ((0, 0), (1, 2)))
    length = (letters != 0).sum(axis=1)
    differs = letters[1:] != letters[:-1]
    shared = np.append(-1, np.where(group[1:] == group[:-1], differs.argmax(axis=1), -1))
    last = np.searchsorted(group, group, side="right")
    first = np.arange(rows)
    first = first[first + 1 < last]
    cells = np.tile(np.array([_FAR, 0, 1], dtype=np.int8), (len(first), 1))
    found = []
    waiting = [(0, first, first + 1, last[first], cells)]
    while waiting:
        depth, word, start, end, cells = waiting.pop()
        opens = np.flatnonzero(shared <= depth)
        skip = np.searchsorted(opens, start, side="right")
        parts = np.searchsorted(opens, end, side="left") - skip + 1
        if parts.sum() > most and len(word) > 1:
            half = len(word) // 2
            for s in (slice(None, half), slice(half, None)):
                waiting.append((depth, word[s], start[s], end[s], cells[s]))
            continue
        # Split every range by its next letter.
        of = np.repeat(np.arange(len(word)), parts)
        nth = np.arange(len(of)) - np.repeat(np.cumsum(parts) - parts, parts)
        split = np.where(nth == 0, start[of], opens[np.minimum(skip[of] + nth - 1, len(opens) - 1)])
        until = np.append(split[1:], 0)
        ends = np.append(nth[1:] == 0, True)
        until[ends] = end[of[ends]]
        letter = letters[split, depth] if depth < width else np.zeros(len(split), dtype=np.uint32)
        word, cells = word[of], cells[of]
        # A row without a next letter is complete: its distance is the cell at the word's own length.
        full = np.flatnonzero(letter == 0)
        cell = length[word[full]] - depth + 1
        inside = (cell >= 0) & (cell <= 2)
        full, cell = full[inside], cell[inside]
        near = full[cells[full, cell] == 1]
        found.append((word[near], split[near]))
        go = np.flatnonzero(letter)
        word, letter, old = word[go], letter[go], cells[go]
        new = np.empty_like(old)
        other = [(padded[word, depth + k] != letter).astype(np.int8) for k in range(3)]
        new[:, 0] = np.minimum(old[:, 0] + other[0], old[:, 1] + 1)
        new[:, 1] = np.minimum(np.minimum(old[:, 1] + other[1], old[:, 2] + 1), new[:, 0] + 1)
        new[:, 2] = np.minimum(old[:, 2] + other[2], new[:, 1] + 1)
        alive = np.flatnonzero(new.min(axis=1) <= 1)
        if len(alive):
            at = go[alive]
            waiting.append((depth + 1, word[alive], split[at], until[at], np.minimum(new[alive], _FAR)))
    return tuple(np.concatenate(side) for side in zip(*found)) if found else (first[:0], first[:0])


def _near_words(rows: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Near words in complete groups, each pair both ways."""
    columns = [rows.column(c) for c in _FRAME]
    changes = np.zeros(rows.num_rows, dtype=bool)
    for column in columns:
        changes[1:] |= pc.not_equal(column[1:], column[:-1]).to_numpy(zero_copy_only=False)
    group = np.cumsum(changes)
    company = np.flatnonzero(np.bincount(group)[group] > 1)
    chars, start, end = (c.to_numpy() for c in columns[:3])
    width = end - start
    for size in np.unique(width[company]):
        at = company[width[company] == size]
        part = rows.take(pa.array(at))
        letters = _letters(part.column("window"), int(size))
        a, b = near_pairs(letters, group[at])
        words, n = part.column("word"), part.column("n")
        short = pc.utf8_length(words).to_numpy() < chars[at]
        keep = ~(short[a] & short[b])
        # An edit that the letters leave open, as in a run of equal ones, counts where the words first differ.
        uneven = np.flatnonzero(short[a] != short[b])
        longer = np.where(short[a[uneven]], b[uneven], a[uneven])
        ends = (letters[a[uneven], : size - 1] == letters[b[uneven], : size - 1]).all(axis=1)
        following = _letters(pc.utf8_slice_codeunits(part.column("after").take(pa.array(longer)), 0, 1), 1)[:, 0]
        keep[uneven[ends & (following == letters[longer, size - 1])]] = False
        a, b = a[keep], b[keep]
        one, two = pa.array(np.concatenate((a, b))), pa.array(np.concatenate((b, a)))
        yield pa.RecordBatch.from_arrays([words.take(one), words.take(two), n.take(two)], names=["word", "near", "near_n"])


def _scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    held: pa.RecordBatch | None = None
    for batch in batches:
        rows = batch if held is None else pa.concat_batches([held, batch])
        if not rows.num_rows:
            continue
        # The last group may go on in the next batch.
        same = np.ones(rows.num_rows, dtype=bool)
        for c in _FRAME:
            same &= pc.equal(rows.column(c), rows.column(c)[-1]).to_numpy(zero_copy_only=False)
        cut = rows.num_rows - int(same[::-1].argmin() if not same.all() else rows.num_rows)
        if cut:
            yield from _near_words(rows.slice(0, cut))
        held = rows.slice(cut)
    if held is not None:
        yield from _near_words(held)


def near_words(words: DataFrame, most: int = GROUP_WORDS) -> DataFrame:
    """``word, near, near_n`` for all pairs of distinct words (``word, n``) one edit apart, both ways."""
    filed = _filed(words, most)
    return filed.repartition(*_FRAME).sortWithinPartitions(*_FRAME, "window").mapInArrow(_scan, _NEAR)


def _roots(forms: DataFrame) -> DataFrame:
    """``word, root``: where following ``word, form`` ends.  Every round doubles the steps taken."""
    roots = forms.select("word", F.col("form").alias("root"))
    while True:
        roots = saved(roots)
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("_next"))
        if roots.join(further, "root", "left_semi").isEmpty():
            return roots
        roots = roots.join(further, "root", "left").select("word", F.coalesce("_next", "root").alias("root"))


def spelling_variants(words: DataFrame, min_chars: int = MIN_CHARS, min_count: int = MIN_COUNT,
                      ratio: float = FORM_RATIO) -> DataFrame:
    """The vocabulary of a table of word occurrences, with each word's likely proper form.

    Returns ``word, form, root, n, n_near, form_n`` for every distinct ``word`` with at least
    ``min_chars`` characters and ``min_count`` rows (``n``).  Near words differ by one
    inserted, deleted or replaced character.  A word's ``form`` is the most frequent of its
    near words (the first in code-point order among equals) if that has at least ``ratio``
    times its occurrences, else null.  ``root`` is where the forms lead in the end, the word
    itself if it has none.  Null words are ignored, other columns are not read, and an empty
    table gives an empty result.
    """
    counted = words.where("word is not null").groupBy("word").agg(F.count(F.lit(1)).alias("n"))
    counted = saved(counted.where((F.char_length("word") >= min_chars) & (F.col("n") >= min_count)))
    best = F.min(F.struct((-F.col("near_n")).alias("rank"), F.col("near").alias("form")))
    near = near_words(counted).groupBy("word").agg(F.count(F.lit(1)).alias("n_near"), best.alias("best"))
    found = counted.join(near, "word", "left")
    is_form = -F.col("best.rank") >= ratio * F.col("n")
    found = saved(found.select("word", F.when(is_form, F.col("best.form")).alias("form"), "n",
                               F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
                               F.when(is_form, -F.col("best.rank")).alias("form_n")))
    roots = _roots(found.where("form is not null"))
    return found.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"),
                                                    "n", "n_near", "form_n")

"""Find phrases whose words stand together far more often than chance would have it.

Words get numeric ids: hashes that are checked to differ for all words of the vocabulary,
so that no task needs a dictionary.  Every task counts the pairs and triples of ids in its
texts in quotient filters (see ``count_filters``), cut into slices by the leading bits of
the mixed ids.  Filters of the same slice meet in one task, which merges them and keeps the
frequent phrases.  Even a pair of words that makes up a third of all text costs one entry
per filter, and slices are equally full whatever the words.  Where the corpus needs more
slices than one shuffle should deal out, filters are merged and cut again in further rounds.

Only frequent phrases are given their words again and scored.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quakelens.llm.count_filters import Keys, filters, read_filter, spread, tally
from quakelens.llm.saved_tables import saved
from quakelens.llm.word_shingles import mixed
from quakelens.session import read_table

MIN_COUNT = 10
#: A phrase goes if so many percent of its occurrences lie inside one longer phrase.
ABSORBED_PERCENT = 50
PHRASES_PER_LANGUAGE = 2000
NO_LANGUAGE = "und"

#: Word occurrences that one task counts at a time, and that one slice stands for.
LOT_WORDS = 1 << 21
#: Texts are hashed in stretches of about so many bytes.
STRETCH_BYTES = 1 << 22
#: Leading bits by which one shuffle deals out filters.
ROUND_BITS = 11

_SIZES = (2, 3)
_WORDS = "lang string, word string, hash long, n long"
_FILTERS = "size int, slice long, filter binary"
_PHRASES = "w1 long, w2 long, w3 long, a long"

_GAP, _BREAK = 32, 10
#: A-Z in lower case; what ends a piece of text becomes a line feed, what parts words a space.
_FOLD = bytes(_BREAK if b in b".,;:!?\n\v\f\r" else _GAP if b in b" \t" else b + 32 if 65 <= b <= 90 else b
              for b in range(256))
_ODD = np.uint64(0x9E3779B97F4A7C15)
#: Parts of a language's rows that are ranked on their own first.
_RANKING_PARTS = 64


class _Words:
    """The words of a few texts: hashes, languages, places in the text and where a piece goes on."""

    def __init__(self, langs: pa.Array, texts: pa.Array, seed: int):
        named = langs.fill_null(NO_LANGUAGE).dictionary_encode()
        self.languages = named.dictionary.to_pylist()
        encoded = [(t.as_py() or "").encode("utf-8", "surrogatepass") for t in texts]
        self.data = data = np.frombuffer(b"\n".join(encoded).translate(_FOLD), dtype=np.uint8)
        inside = (data != _GAP) & (data != _BREAK)
        edges = np.flatnonzero(np.diff(np.concatenate(([False], inside, [False])).astype(np.int8)))
        self.starts, self.ends = edges[::2], edges[1::2]
        text_starts = np.cumsum([0, *(len(e) + 1 for e in encoded[:-1])])
        text = np.searchsorted(text_starts, self.starts, side="right") - 1
        self.language = named.indices.to_numpy()[text]
        breaks = np.flatnonzero(data == _BREAK)
        piece = np.searchsorted(breaks, self.starts)
        self.goes_on = np.append(False, piece[1:] == piece[:-1])[: len(piece)]
        self.hashes = self._hashed(seed)

    def _hashed(self, seed: int) -> np.ndarray:
        lengths = self.ends - self.starts
        if not len(lengths):
            return np.zeros(0, dtype=np.uint64)
        key = np.random.default_rng(seed).integers(0, 2**64, 256, dtype=np.uint64)
        place_key = mixed(np.arange(lengths.max(), dtype=np.uint64) * _ODD + np.uint64(seed + 1))
        sums = np.empty(len(lengths), dtype=np.uint64)
        cuts = np.unique(np.searchsorted(self.starts, np.arange(0, len(self.data), STRETCH_BYTES)))
        for first, last in zip(cuts, [*cuts[1:], len(lengths)]):
            start, end = self.starts[first], self.ends[last - 1]
            starts, stretch = self.starts[first:last] - start, self.data[start:end]
            place = np.arange(len(stretch)) - np.repeat(starts, np.diff(np.append(starts, len(stretch))))
            inside = (stretch != _GAP) & (stretch != _BREAK)
            products = key[stretch]
            products *= place_key[np.where(inside, place, 0)]
            products[~inside] = 0
            sums[first:last] = np.add.reduceat(products, starts)
        tongue = np.array([int.from_bytes(hashlib.blake2b(name.encode(), digest_size=8).digest(), "little")
                           for name in self.languages], dtype=np.uint64)
        return mixed(mixed(sums + lengths.astype(np.uint64) * _ODD) ^ tongue[self.language])

    def strings(self) -> pa.Array:
        letters = self.data[(self.data != _GAP) & (self.data != _BREAK)]
        offsets = np.append(0, np.cumsum(self.ends - self.starts))
        return pa.LargeStringArray.from_buffers(len(self.starts), pa.py_buffer(offsets.astype(np.int64)),
                                                pa.py_buffer(letters)).cast(pa.string())


def _lots(batches: Iterator[pa.RecordBatch], seed: int) -> Iterator[_Words]:
    """The words of ``lang, text`` rows, of a few megabytes of text or one long text at a time."""
    for batch in batches:
        sizes = np.cumsum([len(t) if (t := value.as_py()) else 0 for value in batch.column(1)])
        first = 0
        while first < batch.num_rows:
            base = sizes[first - 1] if first else 0
            last = max(first + 1, int(np.searchsorted(sizes, base + STRETCH_BYTES)))
            yield _Words(batch.column(0)[first:last], batch.column(1)[first:last], seed)
            first = last


def _texts(docs: DataFrame) -> DataFrame:
    return docs.select(F.col("lang").cast("string"), F.col("text").cast("string"))


def word_counts(docs: DataFrame, seed: int = 0) -> DataFrame:
    """``lang, word, hash, n`` for every distinct word of every language."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for words in _lots(batches, seed):
            table = pa.table({"language": words.language, "word": words.strings(), "hash": words.hashes.view(np.int64)})
            found = table.group_by(["language", "word"]).aggregate([("hash", "min"), ([], "count_all")]).combine_chunks()
            if not found.num_rows:
                continue
            lang = pa.array(words.languages, pa.string()).take(found["language"].chunk(0))
            yield pa.RecordBatch.from_arrays(
                [lang, found["word"].chunk(0), found["hash_min"].chunk(0), found["count_all"].chunk(0)],
                names=["lang", "word", "hash", "n"])

    return _texts(docs).mapInArrow(count, _WORDS).groupBy("lang", "word").agg(F.min("hash").alias("hash"), F.sum("n").alias("n"))


def _id(bits: int) -> Column:
    return F.shiftrightunsigned("hash", 64 - bits)


def _vocabulary(docs: DataFrame) -> tuple[DataFrame, int, int]:
    """Word counts with an ``id`` of their own for every word, its bits and the seed of the hash."""
    seed = 0
    while True:
        words = saved(word_counts(docs, seed))
        total = words.count()
        # Two of n random ids are likely to be equal from about 2 log2 n bits down.
        least = 2 * math.log2(total + 1)
        for bits in (b for b in (32, 40, 48, 56, 64) if b >= least or b == 64):
            if words.groupBy(_id(bits)).count().where("count > 1").isEmpty():
                return words.withColumn("id", _id(bits)), bits, seed
        seed += 1


def _count_phrases(docs: DataFrame, bits: int, seed: int, slice_bits: int) -> DataFrame:
    """Filters of all pairs and triples of neighbouring words, by slice."""

    def emit(ids: list[np.ndarray], goes_on: list[np.ndarray]) -> Iterator[pa.RecordBatch]:
        word, joined = np.concatenate(ids), np.concatenate(goes_on)
        for size in _SIZES:
            whole = np.ones(max(len(word) - size + 1, 0), dtype=bool)
            for k in range(1, size):
                whole &= joined[k : k + len(whole)]
            at = np.flatnonzero(whole)
            keys, counts = tally(spread([word[at + k] for k in range(size)], bits))
            yield from _filter_rows(size, filters(keys, counts, bits, slice_bits))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, goes_on, held = [], [], 0
        for words in _lots(batches, seed):
            ids.append(words.hashes >> np.uint64(64 - bits))
            goes_on.append(words.goes_on)
            held += len(words.hashes)
            if held >= LOT_WORDS:
                yield from emit(ids, goes_on)
                ids, goes_on, held = [], [], 0
        if held:
            yield from emit(ids, goes_on)

    return _texts(docs).mapInArrow(count, _FILTERS)


def _filter_rows(size: int, made: Iterator[tuple[int, bytes]]) -> Iterator[pa.RecordBatch]:
    for name, data in made:
        yield pa.RecordBatch.from_arrays([pa.array([size], pa.int32()), pa.array([name], pa.int64()), pa.array([data], pa.binary())],
                                         names=["size", "slice", "filter"])


def _merged(rows: DataFrame, bits: int, slice_bits: int, next_bits: int | None, min_count: int) -> DataFrame:
    """Merge the filters of every slice.

    With ``next_bits`` the result is filters of smaller slices, merged as far as they fit in
    memory; without, the phrases that occur at least ``min_count`` times.
    """

    def finish(size: int, parts: list[tuple[Keys, np.ndarray]]) -> Iterator[pa.RecordBatch]:
        keys, counts = tally([np.concatenate(column) for column in zip(*(keys for keys, _ in parts))],
                             np.concatenate([counts for _, counts in parts]))
        if next_bits is not None:
            yield from _filter_rows(size, filters(keys, counts, bits, next_bits))
            return
        often = np.flatnonzero(counts >= min_count)
        columns = [pa.array(c.view(np.int64)) for c in spread([column[often] for column in keys], bits)]
        columns += [pa.nulls(len(often), pa.int64())] * (3 - size)
        yield pa.RecordBatch.from_arrays([*columns, pa.array(counts[often])], names=["w1", "w2", "w3", "a"])

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, parts, held = None, [], 0
        for batch in batches:
            for size, name, data in zip(*(column.to_pylist() for column in batch.columns)):
                full = next_bits is not None and held >= LOT_WORDS
                if parts and ((size, name) != current or full):
                    yield from finish(current[0], parts)
                    parts, held = [], 0
                current = size, name
                parts.append(read_filter(data, name, size, bits, slice_bits))
                held += len(parts[-1][1])
        if parts:
            yield from finish(current[0], parts)

    return (rows.repartition("size", "slice").sortWithinPartitions("size", "slice")
            .mapInArrow(merge, _PHRASES if next_bits is None else _FILTERS))


def frequent_phrases(docs: DataFrame, bits: int, seed: int, words: int, min_count: int) -> DataFrame:
    """``w1, w2, w3, a``: the ids and count of every pair (``w3`` null) and triple found ``min_count`` times."""
    total_bits = max(words // LOT_WORDS, 1).bit_length()
    done = min(ROUND_BITS, total_bits)
    rows = _count_phrases(docs, bits, seed, done)
    while done < total_bits:
        further = min(done + ROUND_BITS, total_bits)
        rows, done = _merged(rows, bits, done, further, min_count), further
    return _merged(rows, bits, done, None, min_count)


def _score(a: str, left: Column, right: Column) -> Column:
    """The whole part of 1,000,000 a a / (left right), exactly."""
    big = F.col(a).cast("decimal(16,0)")
    product = left.cast("decimal(16,0)") * right.cast("decimal(16,0)")
    return F.call_function("div", big * big * F.lit(1_000_000).cast("decimal(7,0)"), product)


def _worst_cut(*cuts: tuple[Column, Column]) -> Column:
    scored = [F.struct(_score("a", left, right).alias("score"), F.lit(k).alias("k"), left.alias("l"), right.alias("r"))
              for k, (left, right) in enumerate(cuts)]
    return F.least(*scored) if len(scored) > 1 else scored[0]


def collocations(docs: DataFrame, min_count: int = MIN_COUNT, absorbed_percent: int = ABSORBED_PERCENT,
                 most: int = PHRASES_PER_LANGUAGE) -> DataFrame:
    """The ``most`` strongest phrases of two or three words in every language.

    ``docs`` has ``lang`` and ``text``.  Texts are lower-cased (A-Z), and phrases never cross
    punctuation (``. , ; : ! ?``), line ends or documents.  A phrase that occurs ``a >=
    min_count`` times is scored at the cut into two parts that suits it least, by ``floor(10^6
    a^2 / (l r))`` with the parts' own counts ``l`` and ``r``.  Phrases that mostly occur inside
    a longer frequent phrase (``absorbed_percent`` of the time or more) are left out.

    Returns ``lang, rank, phrase, a, l, r, n, score``, where ``n`` counts the language's words.
    A null language is ``und``; null and empty texts hold no words; repeated rows count as
    often as they occur; an empty table gives an empty result.
    """
    vocabulary, bits, seed = _vocabulary(docs)
    totals = vocabulary.groupBy("lang").agg(F.sum("n").alias("total"))
    words = vocabulary.agg(F.sum("n")).first()[0] or 0
    phrases = saved(frequent_phrases(docs, bits, seed, words, min_count))
    # The words of a frequent phrase are at least as frequent.
    common = saved(vocabulary.where(F.col("n") >= min_count).select("id", "lang", "word", "n"))

    def word(k: int) -> DataFrame:
        lang = ["lang"] if k == 1 else []
        return common.select(F.col("id").alias(f"w{k}"), *lang, F.col("word").alias(f"word{k}"), F.col("n").alias(f"n{k}"))

    pairs, triples = phrases.where("w3 is null").drop("w3"), phrases.where("w3 is not null")
    inner = triples.select("w1", "w2", "a").union(triples.select("w2", "w3", "a"))
    inner = inner.groupBy("w1", "w2").agg((F.max("a") * 100).alias("inner"))
    kept = pairs.join(inner, ["w1", "w2"], "left").where(F.coalesce("inner", F.lit(-1)) < absorbed_percent * F.col("a"))
    two = kept.join(word(1), "w1").join(word(2), "w2").select(
        "lang", F.concat_ws(" ", "word1", "word2").alias("phrase"), "a", _worst_cut((F.col("n1"), F.col("n2"))).alias("cut"))
    three = (triples.join(pairs.select("w1", "w2", F.col("a").alias("front")), ["w1", "w2"])
             .join(pairs.select(F.col("w1").alias("w2"), F.col("w2").alias("w3"), F.col("a").alias("back")), ["w2", "w3"])
             .join(word(1), "w1").join(word(2), "w2").join(word(3), "w3")
             .select("lang", F.concat_ws(" ", "word1", "word2", "word3").alias("phrase"), "a",
                     _worst_cut((F.col("n1"), F.col("back")), (F.col("front"), F.col("n3"))).alias("cut")))
    found = two.unionByName(three).select("lang", "phrase", "a", "cut.l", "cut.r", "cut.score")
    best = _strongest(found, most).join(totals, "lang")
    return best.select("lang", F.col("rank").cast("long"), "phrase", "a", "l", "r", F.col("total").alias("n"), "score")


def _strongest(found: DataFrame, most: int) -> DataFrame:
    """Rank the phrases of each language, in parts first so that no task ranks all of a large one."""
    order = [F.desc("score"), F.desc("a"), F.asc("phrase")]
    part = F.pmod(F.xxhash64("phrase"), F.lit(_RANKING_PARTS))
    few = (found.withColumn("_part", part)
           .withColumn("rank", F.row_number().over(Window.partitionBy("lang", "_part").orderBy(*order)))
           .where(F.col("rank") <= most).drop("_part", "rank"))
    return few.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order))).where(F.col("rank") <= most)


def corpus_collocations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The strongest phrases of every language in the whole ``documents`` table."""
    return collocations(read_table(spark, tables_dir, "documents"))

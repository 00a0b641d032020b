"""Remove every stretch of text that already stood earlier in the corpus.

A byte is repeated if it lies in a string of 100 bytes that also starts earlier: in a
document with a smaller id, or earlier in the same document.  Matches are exact.

Comparing all suffixes of a corpus would move every position through a shuffle.  Instead,
each string of 100 bytes is represented by an anchor, the 32-byte string in it with the
smallest hash.  Equal strings have equal anchors at the same place, and neighbouring
strings mostly share theirs, so about one position in 35 is an anchor.

1. All occurrences of an anchor meet in one bucket.  Those in the same surroundings are
   repeated as a whole, but for the first; most are settled in the task that reads them.
   Anchors that a sample finds in very many documents are spread over all buckets.
2. Where surroundings differ (at the edges of a repeated passage), one copy of each is
   fetched and cut out of its text.  The suffixes of these segments are sorted column by
   column, and strings with a common prefix of 100 bytes are the same.
3. An anchor with very many different surroundings is not sorted in one task: its strings
   are compared by digest, with partial aggregation.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quakelens.llm.arrow_groups import groups
from quakelens.llm.column_suffixes import sorted_columns
from quakelens.llm.saved_tables import one_row_per_id, saved
from quakelens.llm.word_shingles import mixed
from quakelens.session import read_table

LENGTH = 100
ANCHOR = 32
WINDOWS = LENGTH - ANCHOR + 1  # places of an anchor within a string
MOST_SEGMENTS = 2000  # different surroundings of one anchor that are sorted together
SORTED_SEGMENTS = 20_000  # segments sorted at once, of many anchors
BUCKET_CHARACTERS = 16_000_000  # text whose anchors one bucket holds, about
SAMPLED_DOCUMENTS = 5000  # for finding very frequent anchors
FREQUENT_SHARE = 0.01  # of the sampled documents; at most 100 times a document's anchors reach it

_KEYS = np.random.default_rng(23).integers(0, 2**64, 256, dtype=np.uint64)
_FACTORS = [np.uint64(f) for f in (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0xD6E8FEB86659FD93, 0xA0761D6478BD642F)]
_LOW = np.uint64(2**32 - 1)


def anchors(data: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Anchor hashes and places, and the first and last string that each stands for."""
    if len(data) < LENGTH:
        return (np.empty(0, np.int64),) * 4
    h = _KEYS[data]
    for k, factor in enumerate(_FACTORS):  # strings of 2, 4, ... 32 bytes
        h = h[: -(1 << k)] * factor + h[1 << k :]
    h = mixed(h)
    # The hash above the place: the smallest is the first of the lowest hashes.
    lowest = (h & ~_LOW) | np.arange(len(h), dtype=np.uint64)
    size = 1
    while 2 * size <= WINDOWS:
        lowest = np.minimum(lowest[:-size], lowest[size:])
        size *= 2
    lowest = np.minimum(lowest[: len(data) - LENGTH + 1], lowest[WINDOWS - size :])
    place = (lowest & _LOW).astype(np.int64)
    first = np.flatnonzero(np.append(True, place[1:] != place[:-1]))
    return h[place[first]].view(np.int64), place[first], first, np.append(first[1:], len(place)) - 1


def _bytes(text: str | None) -> bytes:
    return (text or "").encode("utf-8", "surrogatepass")


class Occurrences(NamedTuple):
    """Anchors in texts: hash, digest of all strings that it stands for, document, first string, and two short distances.

    ``reach`` is 128 times the number of further strings, plus the anchor's distance from the first.
    """

    anchor: np.ndarray
    around: np.ndarray
    doc_id: np.ndarray
    first: np.ndarray
    reach: np.ndarray

    def only(self, rows: np.ndarray) -> Occurrences:
        return Occurrences(*(c[rows] for c in self))

    def spans(self) -> pa.RecordBatch:
        return _spans(self.doc_id, self.first, self.first + (self.reach >> 7) + LENGTH)

    def oldest_first(self) -> tuple[Occurrences, np.ndarray]:
        """Sorted by anchor, surroundings and age; the second result marks the first of each surroundings."""
        rows = self.only(np.lexsort((self.first, self.doc_id, self.around, self.anchor)))
        changes = (rows.anchor[1:] != rows.anchor[:-1]) | (rows.around[1:] != rows.around[:-1])
        return rows, np.append(True, changes)[: len(rows.anchor)]


def occurrences(ids: pa.Array, texts: pa.Array) -> Occurrences:
    parts: list[tuple] = [(np.empty(0, np.int64),) * 5]
    for doc_id, text in zip(ids.to_pylist(), texts):
        data = _bytes(text.as_py())
        hashes, places, first, last = anchors(np.frombuffer(data, dtype=np.uint8))
        digests = [xxhash.xxh3_64_intdigest(data[a : b + LENGTH]) for a, b in zip(first.tolist(), last.tolist())]
        parts.append((hashes, np.array(digests, np.uint64).view(np.int64), np.full(len(first), doc_id, np.int64), first,
                      (last - first) * 128 + places - first))
    return Occurrences(*(np.concatenate(p) for p in zip(*parts)))


def frequent_anchors(docs: DataFrame, count: int) -> np.ndarray:
    """Anchors that at least FREQUENT_SHARE of a sample of documents hold, sorted."""
    share = min(1.0, SAMPLED_DOCUMENTS / max(count, 1))
    sample = docs.where(F.pmod(F.xxhash64(F.lit("sample"), "doc_id"), F.lit(1_000_000)) < int(share * 1_000_000))

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = occurrences(batch.column(0), batch.column(1))
            pairs = np.unique(np.stack((found.anchor, found.doc_id)), axis=1)
            yield pa.RecordBatch.from_arrays([pa.array(pairs[0])], names=["anchor"])

    least = max(20, int(FREQUENT_SHARE * share * count))
    rows = sample.mapInArrow(find, "anchor long").groupBy("anchor").count().where(F.col("count") >= least).collect()
    return np.array(sorted(r["anchor"] for r in rows), dtype=np.int64)


SPANS = "doc_id long, start long, end long"
FOUND = f"{SPANS}, anchor long, place long, many boolean"


def _spans(doc_ids: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(x.astype(np.int64)) for x in (doc_ids, starts, ends)], names=["doc_id", "start", "end"])


def _found(spans: pa.RecordBatch, anchor=None, place=None, many=None) -> pa.RecordBatch:
    more = [(anchor, pa.int64()), (place, pa.int64()), (many, pa.bool_())]
    columns = [pa.nulls(spans.num_rows, kind) if values is None else pa.array(values, kind) for values, kind in more]
    return pa.RecordBatch.from_arrays([*spans.columns, *columns], names=[*spans.schema.names, "anchor", "place", "many"])


def dealt(bucket: np.ndarray, buckets: int, columns: Sequence[np.ndarray], names: Sequence[str]) -> pa.RecordBatch:
    """One row per bucket, with the values that belong there as lists."""
    order = np.argsort(bucket, kind="stable")
    edges = np.searchsorted(bucket[order], np.arange(buckets + 1))
    filled = np.flatnonzero(np.diff(edges))
    offsets = pa.array(np.append(edges[filled], edges[-1]), pa.int32())
    lists = [pa.ListArray.from_arrays(offsets, pa.array(c[order])) for c in columns]
    return pa.RecordBatch.from_arrays([pa.array(filled, pa.int64()), *lists], names=["bucket", *names])


def compared_anchors(docs: DataFrame) -> DataFrame:
    """``doc_id, start, end``: repeated stretches where ``anchor`` is null, else one of several surroundings of an anchor."""
    total = docs.agg(F.count(F.lit(1)), F.sum(F.length("text"))).first()
    buckets = max(1, int((total[1] or 0) // BUCKET_CHARACTERS) + 1)
    frequent = frequent_anchors(docs, total[0])
    names = ["bucket", *Occurrences._fields]

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, firsts = occurrences(batch.column(0), batch.column(1)).oldest_first()
            repeated = rows.only(~firsts)
            # Repeats within the batch travel with the rest, as occurrences without an anchor's hash and digest.
            rows = rows.only(firsts)
            rows = rows.only(np.lexsort((rows.first, rows.doc_id)))
            spread = np.where(np.isin(rows.anchor, frequent), rows.around, rows.anchor)
            bucket = (mixed(spread.view(np.uint64)) % np.uint64(buckets)).astype(np.int64)
            yield dealt(bucket, buckets, rows, Occurrences._fields)
            if len(repeated.anchor):
                one = pa.array([0, len(repeated.anchor)], pa.int32())
                home = int(repeated.doc_id[0]) % buckets - buckets
                yield pa.RecordBatch.from_arrays([pa.array([home], pa.int64()), *(
                    pa.ListArray.from_arrays(one if k > 1 else pa.array([0, 0], pa.int32()), pa.array(c)) for k, c in enumerate(repeated))], names=names)

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in groups(batches, 1):
            columns = [group.column(k).flatten().to_numpy() for k in range(1, 6)]
            if group.column(0)[0].as_py() < 0:
                yield _found(Occurrences(*columns).spans())
                continue
            rows, firsts = Occurrences(*columns).oldest_first()
            yield _found(rows.only(~firsts).spans())
            rows = rows.only(firsts)
            _, place, counts = np.unique(rows.anchor, return_inverse=True, return_counts=True)
            known = np.isin(rows.anchor, frequent)
            many = known | (counts[place] > MOST_SEGMENTS)
            several = known | (counts[place] > 1)
            rows = rows.only(several)
            yield _found(rows.spans(), rows.anchor, rows.first + (rows.reach & 127), many[several])

    lists = ", ".join(f"{n} array<long>" for n in Occurrences._fields)
    return (docs.mapInArrow(deal, f"bucket long, {lists}").repartition(buckets, "bucket").sortWithinPartitions("bucket")
            .mapInArrow(compare, FOUND))


def cut_segments(wanted: DataFrame, docs: DataFrame) -> DataFrame:
    """Add the text of each wanted stretch, as ``segment``."""
    fields = ["anchor", "start", "end", "place", "many"]
    per_doc = wanted.groupBy("doc_id").agg(F.collect_list(F.struct(*fields)).alias("found"))  # one document's anchors

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k, doc_id in enumerate(batch.column(0).to_pylist()):
                data, found = _bytes(batch.column(1)[k].as_py()), batch.column(2)[k].values
                stretches = zip(found.field("start").to_pylist(), found.field("end").to_pylist())
                yield pa.RecordBatch.from_arrays(
                    [*(found.field(f) for f in fields), pa.array(np.full(len(found), doc_id)),
                     pa.array([data[a:b] for a, b in stretches], pa.binary())], names=[*fields, "doc_id", "segment"])

    return docs.join(per_doc, "doc_id").select("doc_id", "text", "found").mapInArrow(
        cut, "anchor long, start long, end long, place long, many boolean, doc_id long, segment binary")


def repeated_in_segments(rows: pa.RecordBatch) -> pa.RecordBatch:
    """Spans of the strings in these segments that also start earlier in a segment of the same anchor."""
    anchor, first, end, place, doc_id = (rows.column(c).to_numpy() for c in ("anchor", "start", "end", "place", "doc_id"))
    last = end - LENGTH
    before = WINDOWS - 1  # columns left of the anchor
    symbols = np.full((len(anchor), before + LENGTH), 256, dtype=np.int16)
    for k, segment in enumerate(rows.column("segment").to_pylist()):
        at = before - (place[k] - first[k])
        symbols[k, at : at + len(segment)] = np.frombuffer(segment, np.uint8)
    age = np.empty(len(anchor), dtype=np.int64)
    age[np.lexsort((place, doc_id))] = np.arange(len(anchor))
    again = np.zeros((len(anchor), before + 3), dtype=np.int8)  # by string, with a margin on both sides
    for column, order, prefixes in sorted_columns(symbols, anchor):
        if column <= before:
            runs = np.flatnonzero(prefixes < LENGTH)
            oldest = np.repeat(np.minimum.reduceat(age[order], runs), np.diff(np.append(runs, len(order))))
            start = place[order] + column - before
            later = (age[order] != oldest) & (start >= first[order]) & (start <= last[order])
            again[order[later], column + 1] = 1
    steps = np.diff(again, axis=1)
    row, begin = np.nonzero(steps == 1)
    after = np.nonzero(steps == -1)[1]
    return _spans(doc_id[row], place[row] + begin - before, place[row] + after - 1 - before + LENGTH)


def repeated_among(segments: DataFrame) -> DataFrame:
    """Spans repeated between different surroundings of the same anchor."""

    def sort(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for group in groups(batches, 1):
            held.append(group)
            size += group.num_rows
            if size >= SORTED_SEGMENTS:
                yield repeated_in_segments(pa.concat_batches(held))
                held, size = [], 0
        if held:
            yield repeated_in_segments(pa.concat_batches(held))

    return (segments.where(~F.col("many")).repartition("anchor").sortWithinPartitions("anchor").mapInArrow(sort, SPANS))


def _settled(doc_id: np.ndarray, start: np.ndarray, high: np.ndarray, low: np.ndarray) -> tuple[np.ndarray, pa.RecordBatch]:
    """Where the first string of each digest stands, and the stretches that the others cover."""
    order = np.lexsort((start, doc_id, low, high))
    new = np.append(True, (np.diff(high[order]) != 0) | (np.diff(low[order]) != 0))[: len(order)]
    again = order[~new]
    again = again[np.lexsort((start[again], doc_id[again]))]
    begins = np.flatnonzero(np.append(True, (np.diff(start[again]) > 1) | (np.diff(doc_id[again]) != 0))[: len(again)])
    ends = np.append(begins[1:], len(again))[: len(begins)] - 1
    return order[new], _spans(doc_id[again[begins]], start[again[begins]], start[again[ends]] + LENGTH)


def repeated_by_digest(segments: DataFrame) -> DataFrame:
    """The same for anchors with too many surroundings to sort together.

    What repeats within a batch of segments is settled there, so that a passage found in
    very many documents meets the others only once per batch.
    """
    buckets = int(segments.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    names = ["doc_id", "start", "high", "low"]

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            texts = batch.column(2).to_pylist()
            counts = [len(t) - LENGTH + 1 for t in texts]
            digests = b"".join(xxhash.xxh3_128_digest(t[k : k + LENGTH]) for t, n in zip(texts, counts) for k in range(n))
            high, low = np.frombuffer(digests, np.int64).reshape(-1, 2).T
            doc_id = np.repeat(batch.column(0).to_numpy(), counts)
            start = np.concatenate([first + np.arange(n) for first, n in zip(batch.column(1).to_pylist(), counts)])
            firsts, again = _settled(doc_id, start, high, low)
            bucket = (high[firsts].view(np.uint64) % np.uint64(buckets)).astype(np.int64)
            yield dealt(bucket, buckets, [c[firsts] for c in (doc_id, start, high, low)], names)
            if again.num_rows:  # settled stretches travel without a digest, their length in its place
                lengths = again.column(2).to_numpy() - again.column(1).to_numpy()
                yield dealt(np.zeros(again.num_rows, np.int64), 1, [again.column(0).to_numpy(), again.column(1).to_numpy(), lengths], names[:3]
                            ).append_column("low", pa.nulls(1, pa.list_(pa.int64())))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in groups(batches, 1):
            settled = group.column(4).is_null()
            done, rest = group.filter(settled), group.filter(pc.invert(settled))
            doc_id, start, length = (done.column(k).flatten().to_numpy() for k in (1, 2, 3))
            yield _spans(doc_id, start, start + length)
            yield _settled(*(rest.column(k).flatten().to_numpy() for k in range(1, 5)))[1]

    lists = ", ".join(f"{n} array<long>" for n in names)
    return (segments.where("many").select("doc_id", "start", "segment").mapInArrow(digest, f"bucket long, {lists}")
            .repartition("bucket").sortWithinPartitions("bucket").mapInArrow(compare, SPANS))


def repeated_spans(docs: DataFrame) -> DataFrame:
    """``doc_id, start, end`` of repeated strings of at least 100 bytes; spans of one document may overlap.

    ``docs`` has a unique, non-null ``doc_id`` and a ``text``.
    """
    found = saved(compared_anchors(docs))
    segments = saved(cut_segments(found.where("anchor is not null"), docs))
    return (found.where("anchor is null").select("doc_id", "start", "end")
            .union(repeated_among(segments)).union(repeated_by_digest(segments)))


def merged(spans: list[dict]) -> list[tuple[int, int]]:
    """Maximal runs of the bytes that the spans cover."""
    runs: list[list[int]] = []
    for start, end in sorted((s["start"], s["end"]) for s in spans):
        if runs and start <= runs[-1][1]:
            runs[-1][1] = max(runs[-1][1], end)
        else:
            runs.append([start, end])
    return [(a, b) for a, b in runs]


def without(data: bytes, runs: list[tuple[int, int]]) -> bytes:
    at, kept = 0, []
    for start, end in runs:
        kept.append(data[at:start])
        at = end
    return b"".join([*kept, data[at:]])


def whole_characters(data: bytes, runs: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """The runs, less the bytes of characters that they cover in part."""
    inside = lambda at: at < len(data) and 0x80 <= data[at] < 0xC0
    found = []
    for start, end in runs:
        while start < end and inside(start):
            start += 1
        while end > start and inside(end):
            end -= 1
        if start < end:
            found.append((start, end))
    return found


def _with_spans(docs: DataFrame) -> DataFrame:
    """The documents with the ``_spans`` they repeat; a document that was delivered twice does not repeat itself.

    Of several texts under one id only one is compared, and the others repeat nothing.
    """
    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).where("doc_id is not null and text is not null")
    compared = one_row_per_id(texts)
    per_doc = (repeated_spans(compared).distinct().groupBy(F.col("doc_id").alias("_of"))
               .agg(F.collect_list(F.struct("start", "end")).alias("_spans")))
    same = F.col("doc_id").cast("long") == F.col("_of")
    if compared is not texts:
        hashes = compared.select(F.col("doc_id").alias("_of"), F.xxhash64("text").alias("_hash"))
        per_doc = per_doc.join(hashes, "_of")
        same &= F.xxhash64(F.col("text").cast("string")) == F.col("_hash")
    return docs.join(per_doc, same, "left").select(*docs.columns, "_spans")


def remove_repeats(docs: DataFrame) -> DataFrame:
    """The documents with their repeated text taken out; all other columns stay as they are.

    Characters of several bytes go only as a whole.  Null texts and rows without an id stay
    as they are.  A text that stood earlier as a whole becomes empty.
    """
    place = docs.columns.index("text")

    def clean(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = []
            for text, spans in zip(batch.column(place), batch.column(batch.num_columns - 1)):
                text = text.as_py()
                if text and spans.is_valid:
                    data = _bytes(text)
                    text = without(data, whole_characters(data, merged(spans.as_py()))).decode("utf-8", "surrogatepass")
                texts.append(text)
            columns = batch.columns[:-1]
            columns[place] = pa.array(texts, pa.string())
            yield pa.RecordBatch.from_arrays(columns, names=batch.schema.names[:-1])

    return _with_spans(docs).mapInArrow(clean, docs.schema)


def describe_repeats(docs: DataFrame) -> DataFrame:
    """``doc_id, n_bytes, n_removed, n_spans, kept_sha256, spans`` of every document; null texts count as empty."""

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out: list[tuple] = []
            for text, spans in zip(batch.column(1), batch.column(2)):
                data, runs = _bytes(text.as_py()), merged(spans.as_py() or [])
                kept = without(data, runs)
                out.append((len(data), len(data) - len(kept), len(runs), hashlib.sha256(kept).hexdigest(),
                            [{"start": a, "end": b} for a, b in runs]))
            kinds = (pa.int64(), pa.int64(), pa.int64(), pa.string(), pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())])))
            yield pa.RecordBatch.from_arrays([batch.column(0), *(pa.array([r[k] for r in out], kind) for k, kind in enumerate(kinds))],
                                             names=["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256", "spans"])

    rows = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return _with_spans(rows).mapInArrow(describe, "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string, "
                                                  "spans array<struct<start:long,end:long>>")


def repeats_removed_from_corpus(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What exact repeats of 100 bytes or more take from each text of the whole ``documents`` table."""
    return describe_repeats(read_table(spark, tables_dir, "documents"))

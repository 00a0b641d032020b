"""Find passages that repeat anywhere in a corpus, by content-defined chunks.

A gear hash rolls over the bytes of each text, and a chunk ends where the hash is the
smallest within a distance on both sides.  Boundaries thus depend on the nearby bytes
alone: text inserted before a passage shifts its chunks but does not change them.  Chunks
are compared by digest.  All but the first occurrence count as repeated, and a run of
neighbouring repeated chunks is reported once it is long enough not to be chance.  Texts
shorter than that are also compared as a whole, so that their exact copies are found.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quakelens.session import read_table

DISTANCE = 20  # a boundary's hash is the smallest among so many on either side
LONGEST = 4096  # bytes; longer chunks (texts that repeat one character) are cut there
SHORTEST_RUN = 80  # bytes of neighbouring repeated chunks that are reported
WHOLE_TEXT = 1  # seed of the digests of whole texts; chunks have seed 0

_GEAR = np.random.default_rng(3).integers(0, 2**32, 256, dtype=np.uint32)


def gear_hashes(data: np.ndarray) -> np.ndarray:
    """At each byte, the gear hash of the 32 bytes that end there."""
    h = _GEAR[data]
    for shift in (1, 2, 4, 8, 16):
        longer = h.copy()
        longer[shift:] += h[:-shift] << np.uint32(shift)
        h = longer
    return h


def chunk_starts(data: np.ndarray) -> np.ndarray:
    """Where the chunks of a text begin (none for an empty one)."""
    if not len(data):
        return np.empty(0, dtype=np.int64)
    pad = np.full(DISTANCE, 2**32 - 1, dtype=np.uint32)
    h = np.concatenate((pad, gear_hashes(data), pad))
    # Smallest of DISTANCE neighbours, from two overlapping windows of a power of two.
    size, lowest = 1, h
    while 2 * size <= DISTANCE:
        lowest = np.minimum(lowest[:-size], lowest[size:])
        size *= 2
    lowest = np.minimum(lowest[: len(lowest) - (DISTANCE - size)], lowest[DISTANCE - size :])
    own = h[DISTANCE:-DISTANCE]
    ends = np.flatnonzero((own < lowest[: len(own)]) & (own <= lowest[DISTANCE + 1 :][: len(own)])) + 1
    edges = np.concatenate(([0], ends[ends < len(data)], [len(data)]))
    if np.diff(edges).max() > LONGEST:
        edges = reduce(np.append, (np.arange(a, b, LONGEST) for a, b in zip(edges, edges[1:])), edges[:0])
        return edges
    return edges[:-1]


def chunks(docs: DataFrame, shortest: int = SHORTEST_RUN) -> DataFrame:
    """``high, low, doc_id, start, length`` of every chunk; the first two are its 128-bit digest.

    A text of under ``shortest`` bytes has one more row for the whole of it, with start -1 and
    a digest that no chunk has.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first in range(0, batch.num_rows, 500):
                ids, starts, lengths, digests = [], [], [], []
                for doc_id, text in zip(batch.column(0)[first : first + 500].to_pylist(), batch.column(1)[first : first + 500]):
                    data = (text.as_py() or "").encode("utf-8", "surrogatepass")
                    begins = chunk_starts(np.frombuffer(data, dtype=np.uint8))
                    edges = [*begins.tolist(), len(data)]
                    digests += [xxhash.xxh3_128_digest(data[a:b]) for a, b in zip(edges, edges[1:])]
                    ids.append(np.full(len(begins), -1 if doc_id is None else doc_id, dtype=np.int64))
                    starts.append(begins)
                    lengths.append(np.diff(edges))
                    if 0 < len(data) < shortest:
                        digests.append(xxhash.xxh3_128_digest(data, seed=WHOLE_TEXT))
                        ids.append(ids[-1][:1])
                        starts.append(np.array([-1]))
                        lengths.append(np.array([len(data)]))
                halves = np.frombuffer(b"".join(digests), dtype=np.int64).reshape(-1, 2)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(halves[:, 0]), pa.array(halves[:, 1]), pa.array(np.concatenate(ids)),
                     pa.array(np.concatenate(starts).astype(np.int64)), pa.array(np.concatenate(lengths).astype(np.int32))],
                    names=["high", "low", "doc_id", "start", "length"])

    return (docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
            .mapInArrow(cut, "high long, low long, doc_id long, start long, length int"))


def repeated_passages(docs: DataFrame, shortest: int = SHORTEST_RUN) -> DataFrame:
    """What every document repeats from earlier ones (smaller ``doc_id``) or from itself.

    Returns ``doc_id, n_bytes, n_removed, n_spans, spans, copied_from``: the bytes of the UTF-8
    text, those in repeated runs of at least ``shortest`` bytes, the runs' starts and ends, and
    the documents that had their chunks first.  A shorter text is one run if an earlier
    document has the same whole text, and copied from the first that has.  Null texts count as empty, and rows without an
    id as one document -1.
    """
    found = chunks(docs, shortest)
    first = (found.groupBy("high", "low")
             .agg(F.min(F.struct("doc_id", "start")).alias("first"), F.count(F.lit(1)).alias("n")).where("n > 1").drop("n"))
    again = (found.join(first, ["high", "low"])
             .where(F.struct("doc_id", "start") != F.col("first"))
             .groupBy("doc_id").agg(F.array_sort(F.collect_set(  # no more entries than the document has chunks
                 F.struct("start", (F.col("start") + F.col("length")).alias("end"), F.col("first.doc_id").alias("of")))).alias("chunks")))

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        spans_type = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
        for batch in batches:
            spans, sources = [], []
            for items in batch.column(1).to_pylist():
                runs: list[list] = []
                whole = [c for c in items if c["start"] < 0]
                for c in items[len(whole):]:
                    if runs and runs[-1][1] == c["start"]:
                        runs[-1][1] = c["end"]
                        runs[-1][2].add(c["of"])
                    else:
                        runs.append([c["start"], c["end"], {c["of"]}])
                runs = [[0, c["end"] - c["start"], {c["of"]}] for c in whole] + [r for r in runs if r[1] - r[0] >= shortest]
                spans.append([{"start": a, "end": b} for a, b, _ in runs])
                sources.append(sorted(set().union(*(r[2] for r in runs))))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(spans, spans_type), pa.array(sources, pa.list_(pa.int64()))],
                                             names=["doc_id", "spans", "copied_from"])

    runs = again.mapInArrow(merge, "doc_id long, spans array<struct<start:long,end:long>>, copied_from array<long>")
    sizes = docs.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(-1)).alias("doc_id"),
                        F.coalesce(F.octet_length(F.col("text").cast("string")), F.lit(0)).cast("long").alias("n_bytes"))
    spans = F.coalesce("spans", F.array().cast("array<struct<start:long,end:long>>"))
    return (sizes.join(runs, "doc_id", "left").withColumn("spans", spans)
            .select("doc_id", "n_bytes",
                    F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"]).alias("n_removed"),
                    F.size("spans").cast("long").alias("n_spans"), "spans",
                    F.coalesce("copied_from", F.array().cast("array<long>")).alias("copied_from")))


def repeats_in_corpus(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Repeated passages of the whole ``documents`` table."""
    return repeated_passages(read_table(spark, tables_dir, "documents"))

"""Fingerprint texts so that fingerprints agree as often as the texts' weighted words do.

Words are weighted by how often they occur.  Consistent weighted sampling draws, for each
of 128 places of the fingerprint, two gamma values and one uniform value per word; the
word that minimises a function of these and its weight is the sample.  Two texts get the
same sample with a probability equal to their generalised Jaccard similarity: the sum of
the smaller weights over the sum of the larger ones.  The share of equal places therefore
estimates that similarity, with a standard error of 0.045 at most.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from quakelens.llm.word_shingles import mixed, word_hashes
from quakelens.session import read_table

SAMPLES = 128
WORD_CLASSES = 2**15  # words are hashed into this many classes, which share their random values
ROWS_PER_RANGE = 5000  # documents that one range of ids holds, about

COMPARED = ("doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, "
            "near_edited double, near_next double")


@lru_cache(maxsize=1)
def _draws() -> tuple[np.ndarray, ...]:
    """Per word class and sample: r, beta, ln(c) - r, and the value to minimise at weight 1."""
    random = np.random.default_rng(17)
    shape = (WORD_CLASSES, SAMPLES)
    r = random.gamma(2, 1, shape).astype(np.float32)
    beta = random.random(shape, dtype=np.float32)
    base = np.log(random.gamma(2, 1, shape)).astype(np.float32) - r
    return r, beta, base, base + r * beta


def fingerprint(text: str | None) -> np.ndarray:
    """128 numbers of 16 bits; none for a text without words (a null or empty one, for instance)."""
    weights = np.bincount((word_hashes(text) >> np.uint64(40)).astype(np.int64) % WORD_CLASSES)
    words = np.flatnonzero(weights)
    if not len(words):
        return np.empty(0, dtype=np.uint16)
    r, beta, base, single = _draws()
    values = single[words]
    steps = np.zeros(values.shape, dtype=np.float32)
    often = np.flatnonzero(weights[words] > 1)
    if len(often):
        w = words[often]
        steps[often] = np.floor(np.log(weights[w]).astype(np.float32)[:, None] / r[w] + beta[w])
        values[often] = base[w] - r[w] * (steps[often] - beta[w])
    best = values.argmin(axis=0)
    sample = words[best].astype(np.uint64) << np.uint64(20)
    return (mixed(sample + steps[best, np.arange(SAMPLES)].astype(np.uint64)) & np.uint64(0xFFFF)).astype(np.uint16)


def as_text(found: np.ndarray) -> str:
    return found.astype(">u2").tobytes().hex()


def likeness(a: np.ndarray, b: np.ndarray) -> float:
    """Share of equal places; 1 for two texts without words, 0 if only one has none."""
    if len(a) != len(b):
        return 0.0
    return float((a == b).mean()) if len(a) else 1.0


def with_fingerprints(docs: DataFrame, column: str = "fingerprint") -> DataFrame:
    """Add each text's fingerprint in hexadecimal; all other columns stay as they are."""
    place = docs.columns.index("text")

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [as_text(fingerprint(t.as_py())) for t in batch.column(place)]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(found, pa.string())],
                                             names=[*batch.schema.names, column])

    return docs.mapInArrow(add, StructType([*docs.schema.fields, StructField(column, StringType())]))


def followed(docs: DataFrame) -> DataFrame:
    """The documents in ranges of descending ids, each range closed by the document that follows it.

    Returns ``range, closing, doc_id, text``, ranges whole within a partition and in order.
    The closing rows let every range be read on its own; the last is closed by the very
    first document.  Documents without an id come last.
    """
    rows = docs.select(F.col("doc_id").cast("long"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    count = rows.count()
    ranges = max(1, -(-count // ROWS_PER_RANGE))
    shares = [k / ranges for k in range(1, ranges)]
    bounds = np.array(sorted(set(rows.approxQuantile("doc_id", shares, 0.2 / ranges) if shares and count else [])))

    @F.pandas_udf("long")
    def range_of(ids):  # a lookup among the bounds, one per range
        place = len(bounds) - np.searchsorted(bounds, ids.fillna(-np.inf).to_numpy(dtype=float))
        return ids.isna().astype("int64") * (len(bounds) + 1) + place * ids.notna()

    ranged = rows.withColumn("range", range_of("doc_id"))
    heads = (ranged.groupBy("range").agg(F.max("doc_id").alias("doc_id")).orderBy("range").collect())  # one per range
    closing = [(h["doc_id"], heads[k - 1]["range"]) for k, h in enumerate(heads)]
    closing = docs.sparkSession.createDataFrame(closing, "head long, before long")
    closing = (rows.join(F.broadcast(closing), F.col("doc_id").eqNullSafe(F.col("head")))
               .select("doc_id", "text", F.col("before").alias("range"), F.lit(True).alias("closing")))
    return (ranged.withColumn("closing", F.lit(False)).unionByName(closing)
            .repartition(ranges, "range")
            .sortWithinPartitions("range", "closing", F.desc_nulls_last("doc_id"), F.xxhash64("text"))
            .select("range", "closing", "doc_id", "text"))


def compare_with_edits(docs: DataFrame) -> DataFrame:
    """Fingerprint each document and an edit of it, and compare both and the next document.

    The edit replaces the last third of the text by the beginning of the next document in
    descending order of ids; after the last comes the first.  Null texts count as empty.
    """

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None  # range, id, text and fingerprint of the row that waits for its next
        for batch in batches:
            out: list[tuple] = []
            for part, closing, doc_id, text in zip(*(c.to_pylist() for c in batch.columns[:3]), batch.column(3)):
                if closing and (held is None or held[0] != part):
                    continue  # a second copy of the closing row
                text = text.as_py()
                found = fingerprint(text)
                if held is not None:
                    _, last_id, last, own = held
                    third = len(last) // 3
                    edited = last[: len(last) - third] + text[:third]
                    changed = fingerprint(edited)
                    out.append((last_id, len(last), hashlib.sha256(edited.encode("utf-8")).hexdigest(), as_text(own),
                                as_text(changed), likeness(own, changed), likeness(own, found)))
                held = None if closing else (part, doc_id, text, found)
            kinds = (pa.int64(), pa.int64(), *[pa.string()] * 3, pa.float64(), pa.float64())
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*out) if out else [()] * 7, kinds)],
                                             names=[f.split()[0] for f in COMPARED.split(", ")])

    return followed(docs).mapInArrow(compare, COMPARED)


def fingerprint_corpus(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How fingerprints of the ``documents`` table react to an edit of a third of each text."""
    return compare_with_edits(read_table(spark, tables_dir, "documents"))

"""Find near-duplicate documents by the Jaccard similarity of their word shingles.

Candidates come from MinHash tables whose keys are tensored: two collections of short
MinHash keys are computed per document, and every table key is a pair, one from each.
Twelve keys of two values in each collection give 144 tables for 48 MinHash values
instead of 576.

The work, all of it in shuffles that Spark can split:

1. Documents with equal shingle sets are reduced to the one with the smallest id.
2. A pair of keys can only match where both halves do, so only halves that at least two
   documents share are combined into table keys.
3. In each table slot, every document is compared with the slot's smallest id, on the full
   shingle sets.  Links found this way are merged into components.
4. Slots may still hold several components, of documents that are alike but not enough or
   that are linked only through others.  So that no link between two groups is lost,
   documents that such slots tie together are compared with each other in blocks of bounded
   size, which return no more links than they have documents.  The components are merged again.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quakelens.llm import arrow_groups
from quakelens.llm.components import connected_components
from quakelens.llm.word_shingles import mixed, shared, shingle_set
from quakelens.session import cut_lineage, read_table

WORDS = 5
SIMILARITY_PERCENT = 75
KEYS = 12  # in each of the two collections
VALUES = 2  # MinHash values in a key
BLOCK = 2048  # documents that are compared with another block at once, about
BLOCK_SHINGLES = 2_000_000  # and their shingles
COLUMNS = 8192  # shingles that are counted at once

_MASKS = np.random.default_rng(5).integers(0, 2**64, (2 * KEYS * VALUES, 1), dtype=np.uint64)
_FACTORS = np.random.default_rng(6).integers(0, 2**63, (2 * KEYS * VALUES, 1), dtype=np.uint64) * np.uint64(2) + np.uint64(1)
SIGNATURES = "doc_id long, n_shingles long, digest binary, halves array<long>"


def half_keys(shingles: np.ndarray) -> np.ndarray:
    """The keys of both collections, first those of one, then those of the other."""
    lowest = np.full((len(_MASKS), 1), np.uint64(2**64 - 1))
    for at in range(0, len(shingles), 4096):
        part = ((shingles[at : at + 4096] ^ _MASKS) * _FACTORS).min(axis=1, keepdims=True)
        lowest = np.minimum(lowest, part)
    keys = np.arange(2 * KEYS, dtype=np.uint64)
    for value in lowest.reshape(2 * KEYS, VALUES).T:
        keys = mixed(keys + value)
    return keys.view(np.int64)


def signatures(docs: DataFrame, words: int = WORDS) -> DataFrame:
    """Size and digest of each document's shingle set, and its keys (none for an empty set)."""

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [shingle_set(t.as_py(), words) for t in batch.column(1)]
            yield pa.RecordBatch.from_arrays([
                batch.column(0),
                pa.array([len(s) for s in sets], pa.int64()),
                pa.array([hashlib.blake2b(s.tobytes(), digest_size=16).digest() if len(s) else None for s in sets],
                         pa.binary()),
                pa.array([half_keys(s) if len(s) else None for s in sets], pa.list_(pa.int64())),
            ], names=["doc_id", "n_shingles", "digest", "halves"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(sign, SIGNATURES)


def table_slots(distinct: DataFrame) -> DataFrame:
    """``doc_id, slot`` for the table slots that may hold more than one of these documents."""
    halves = distinct.select("doc_id", F.posexplode("halves").alias("place", "half"))
    common = halves.groupBy("half").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("half")
    both = (halves.join(common, "half")
            .groupBy("doc_id").agg(F.collect_list(F.struct("place", "half")).alias("found")))  # 24 at most
    side = lambda test: F.transform(F.filter("found", test), lambda x: x["half"])
    return (both.select("doc_id", F.explode(side(lambda x: x["place"] < KEYS)).alias("one"),
                        side(lambda x: x["place"] >= KEYS).alias("others"))
            .select("doc_id", "one", F.explode("others").alias("other"))
            .select("doc_id", F.xxhash64("one", "other").alias("slot")))


def confirmed(pairs: DataFrame, docs: DataFrame, words: int = WORDS, percent: int = SIMILARITY_PERCENT) -> DataFrame:
    """The ``a, b`` pairs whose full shingle sets are similar enough."""
    texts = docs.select(F.col("doc_id").cast("long").alias("a"), F.col("text").cast("string").alias("text_a"))
    first = pairs.distinct().join(texts, "a")
    both = first.join(texts.toDF("b", "text_b"), "b").select("a", "b", "text_a", "text_b")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, known = None, None
        for batch in batches:
            keep = []
            for b, text_a, text_b in zip(batch.column(1).to_pylist(), batch.column(2), batch.column(3)):
                if b != last:
                    last, known = b, shingle_set(text_b.as_py(), words)
                other = shingle_set(text_a.as_py(), words)
                both = shared(known, other)
                keep.append(both > 0 and 100 * both >= percent * (len(known) + len(other) - both))
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1)], names=["a", "b"]).filter(pa.array(keep))

    return both.mapInArrow(compare, "a long, b long")


def open_slots(slots: DataFrame, groups: DataFrame) -> DataFrame:
    """``slot, doc_id, component`` for slots whose documents lie in several components."""
    named = (slots.join(groups, slots["doc_id"] == groups["node"], "left")
             .withColumn("component", F.coalesce("component", "doc_id")).drop("node"))
    several = (named.groupBy("slot").agg(F.min("component").alias("low"), F.max("component").alias("high"))
               .where("low < high").select("slot"))
    return named.join(several, "slot")


def common_counts(one: list[np.ndarray], two: list[np.ndarray]) -> np.ndarray:
    """How many shingles each set of ``one`` has in common with each of ``two``."""
    sets = [*one, *two]
    owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    _, shingle, holders = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    several = holders[shingle] > 1
    _, shingle = np.unique(shingle[several], return_inverse=True)
    owner = owner[several]
    order = np.argsort(shingle, kind="stable")
    owner, shingle = owner[order], shingle[order]
    counts = np.zeros((len(one), len(two)), dtype=np.float32)
    edges = np.searchsorted(shingle, np.arange(0, (shingle[-1] if len(shingle) else -1) + 1 + COLUMNS, COLUMNS))
    for column, (a, b) in enumerate(zip(edges, edges[1:])):
        held = np.zeros((len(sets), COLUMNS), dtype=np.float32)
        held[owner[a:b], shingle[a:b] - column * COLUMNS] = 1
        counts += held[: len(one)] @ held[len(one) :].T
    return counts


def spanning_links(close: np.ndarray, component: np.ndarray) -> list[tuple[int, int]]:
    """Of the pairs in ``close``, those that join two components not joined by an earlier one."""
    joined: dict[int, int] = {}

    def root(c: int) -> int:
        while c in joined:
            c = joined[c]
        return c

    links = []
    for a, b in zip(*np.nonzero(close)):
        one, two = root(component[a]), root(component[b])
        if one != two:
            joined[one] = two
            links.append((a, b))
    return links


def links_across(slots: DataFrame, groups: DataFrame, sizes: DataFrame, docs: DataFrame, words: int = WORDS,
                 percent: int = SIMILARITY_PERCENT) -> DataFrame:
    """``a, b`` links that join all components between which there is any link."""
    left = cut_lineage(open_slots(slots, groups))
    least = left.groupBy("slot").agg(F.min("doc_id").alias("low"))
    tied = connected_components(left.join(least, "slot").select("doc_id", "low"), "doc_id", "low")
    members = left.select("doc_id", "component").distinct().join(tied.toDF("doc_id", "tied"), "doc_id")
    most = F.greatest(F.count(F.lit(1)) / BLOCK, F.sum("n_shingles") / BLOCK_SHINGLES)
    blocks = members.join(sizes, "doc_id").groupBy("tied").agg(F.ceil(most).alias("blocks"))
    members = cut_lineage(members.join(blocks, "tied"))

    def as_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [shingle_set(t.as_py(), words).tobytes() for t in batch.column(4)]
            yield pa.RecordBatch.from_arrays([*batch.columns[:4], pa.array(sets, pa.binary())],
                                             names=["doc_id", "component", "tied", "blocks", "shingles"])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in arrow_groups.groups(batches, 3):
            own, doc_id, component = (group.column(k).to_numpy() for k in (3, 4, 5))
            sets = [np.frombuffer(s, np.uint64) for s in group.column(6).to_pylist()]
            first = np.flatnonzero(own == group.column(1)[0].as_py())
            second = first if len(first) == len(own) else np.setdiff1d(np.arange(len(own)), first)
            if len(np.unique(component)) == 1:
                continue
            sizes = np.array([len(s) for s in sets])
            common = common_counts([sets[k] for k in first], [sets[k] for k in second]).astype(np.int32)
            close = (100 + percent) * common >= percent * (sizes[first][:, None] + sizes[second])
            close &= component[first][:, None] != component[second]
            place = np.concatenate((component[first], component[second]))
            links = spanning_links(np.pad(close, ((0, len(second)), (len(first), 0))), place)
            a, b = (np.array(x, dtype=np.int64) for x in (zip(*links) if links else ((), ())))
            yield pa.RecordBatch.from_arrays([pa.array(doc_id[first[a]]), pa.array(doc_id[second[b - len(first)]])], names=["a", "b"])

    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    own = F.pmod(F.xxhash64("doc_id"), "blocks")
    rows = (members.join(texts, "doc_id").select("doc_id", "component", "tied", "blocks", "text")
            .mapInArrow(as_sets, "doc_id long, component long, tied long, blocks long, shingles binary")
            .withColumn("own", own).withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
            .select("tied", F.least("own", "other").alias("one"), F.greatest("own", "other").alias("two"), "own", "doc_id",
                    "component", "shingles"))
    return (rows.repartition("tied", "one", "two").sortWithinPartitions("tied", "one", "two")
            .mapInArrow(compare, "a long, b long"))


def near_duplicate_groups(docs: DataFrame, words: int = WORDS, percent: int = SIMILARITY_PERCENT) -> DataFrame:
    """``doc_id, n_shingles, component_id, kept`` for every document.

    ``component_id`` is the smallest id that links of at least ``percent`` similarity reach,
    and ``kept`` marks the document that bears it.  Texts without words (null and empty ones
    too) have no shingles and no links.  Rows that repeat an id are expected to be copies.
    Rows without an id stay, linked with nothing.
    """
    signed = cut_lineage(signatures(docs, words))
    classes = (signed.where("digest is not null and doc_id is not null")
               .groupBy("digest").agg(F.min_by(F.struct("doc_id", "halves"), "doc_id").alias("first")))
    classes = cut_lineage(classes.select("digest", "first.*"))
    slots = cut_lineage(table_slots(classes))

    lowest = slots.groupBy("slot").agg(F.min("doc_id").alias("b"), F.count(F.lit(1)).alias("n")).where("n > 1")
    stars = slots.join(lowest, "slot").where("doc_id > b").select(F.col("doc_id").alias("a"), "b")
    links = cut_lineage(confirmed(stars, docs, words, percent))
    groups = connected_components(links)

    sizes = signed.select("doc_id", "n_shingles").dropDuplicates(["doc_id"])
    groups = connected_components(links.union(links_across(slots, groups, sizes, docs, words, percent)))

    members = (classes.join(groups, classes["doc_id"] == groups["node"], "left")
               .select("digest", F.coalesce("component", "doc_id").alias("component_id")))
    return (signed.join(members, "digest", "left")
            .withColumn("component_id", F.coalesce("component_id", "doc_id"))
            .select("doc_id", "n_shingles", "component_id",
                    F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)).alias("kept")))


def group_corpus(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate groups of the whole ``documents`` table."""
    return near_duplicate_groups(read_table(spark, tables_dir, "documents"))

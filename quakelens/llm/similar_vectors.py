"""Link near-duplicate vectors by cosine similarity.

Each vector gets a sketch of 128 random sign hashes.  In every pass the hashes are put
together in another random order, and the vectors are sorted by the resulting bit string:
similar vectors tend to stand close to each other.  Each is compared with a bounded window
of neighbours, first by the sketches, then, where those agree well enough, by the cosine
itself in double precision.  The more vectors there are, the more passes are made, as others
come between similar ones more often.  The confirmed pairs of all passes together give components.

Where many vectors resemble each other, a window ends before the similar ones do.  Vectors
in such crowds are compared once more among themselves: less the mean of their crowd, they
point in quite different directions, so that fresh sketches of what is left part them again.

How many links a vector has is counted by comparing all members of a component.  Large
components are split into blocks that are compared pair by pair, so that no task needs
more than two blocks; the comparison also adds links that no window held.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from math import ceil, comb, log2

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quakelens.llm.arrow_groups import groups
from quakelens.llm.components import connected_components
from quakelens.session import cut_lineage, read_table, saved_table

COSINE = 0.95
PASSES = 24  # at least
MISSED = 0.005  # chance that no pass brings two evenly spread vectors at the cosine together
NEIGHBOURS = 16  # rows before each row that it is compared with
BITS = 128
BLOCK = 1024  # members of a component that are compared with another block at once
SEEDS = 2000  # crowded vectors that crowds form around at a time, until each vector is in one
MEMBER = 0.5  # cosine at which a vector belongs to a crowd
CROWD_NEIGHBOURS = 64  # rows before each row that it is compared with inside a crowd


def most_different_bits(cosine: float) -> int:
    """Sketches of vectors this similar differ in more bits with a probability under one in a million."""
    share = np.arccos(cosine) / np.pi
    return int(np.ceil(BITS * share + 5 * np.sqrt(BITS * share * (1 - share))))


def enough_passes(rows: int, cosine: float = COSINE, neighbours: int = NEIGHBOURS) -> int:
    """How many passes find a pair at this cosine among so many evenly spread vectors.

    A pass finds it if the first bits agree, as many as leave no more rows than a window has.
    """
    first = min(BITS, max(0, ceil(log2(max(rows, 1) / neighbours))))
    share = np.arccos(cosine) / np.pi
    chances = np.array([comb(BITS, d) * share**d * (1 - share) ** (BITS - d) for d in range(BITS + 1)])
    found = np.array([comb(BITS - d, first) / comb(BITS, first) for d in range(BITS + 1)])
    passes = PASSES
    while chances @ (1 - found) ** passes > MISSED:
        passes += 1
    return passes


def vector_of(values) -> np.ndarray | None:
    """The vector scaled to length 1; None if it is null, zero or has a null or non-finite component."""
    if values is None or not len(values):
        return None
    x = np.array(values, dtype=np.float64)  # null components become NaN
    if not np.isfinite(x).all() or not (top := np.abs(x).max()):
        return None
    x = x / top
    return x / np.sqrt(x @ x)


def sketches(vectors: DataFrame) -> DataFrame:
    """``vec_id, digest, unit, sketch`` of the vectors that can be compared; equal vectors have equal digests."""

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        planes: dict[int, np.ndarray] = {}
        for batch in batches:
            out: tuple[list, ...] = ([], [], [], [])
            for vec_id, values in zip(batch.column(0).to_pylist(), batch.column(1)):
                unit = vector_of(values.as_py())
                if unit is None or vec_id is None:
                    continue
                if len(unit) not in planes:
                    planes[len(unit)] = np.random.default_rng(len(unit)).normal(size=(len(unit), BITS))
                bits = np.packbits(unit @ planes[len(unit)] > 0).tobytes()
                data = unit.tobytes()
                for column, value in zip(out, (vec_id, hashlib.blake2b(data, digest_size=16).digest(), data, bits)):
                    column.append(value)
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(out, (pa.int64(), *[pa.binary()] * 3))],
                                             names=["vec_id", "digest", "unit", "sketch"])

    rows = vectors.select(F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>"))
    return rows.mapInArrow(sketch, "vec_id long, digest binary, unit binary, sketch binary")


def candidates(sketched: DataFrame, cosine: float = COSINE, passes: int | None = None,
               neighbours: int = NEIGHBOURS) -> DataFrame:
    """``a, b`` pairs (a > b) that stood close in some pass and whose sketches agree well enough."""
    most = most_different_bits(cosine)
    passes = passes or enough_passes(sketched.count(), cosine, neighbours)

    def reorder(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        orders = [np.random.default_rng(k).permutation(BITS) for k in range(passes)]
        for batch in batches:
            if not batch.num_rows:
                continue
            bits = np.unpackbits(np.frombuffer(b"".join(batch.column(1).to_pylist()), np.uint8).reshape(-1, BITS // 8), axis=1)
            for k, order in enumerate(orders):
                strings = np.packbits(bits[:, order], axis=1)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(batch.num_rows, k, np.int32)), pa.array([s.tobytes() for s in strings], pa.binary()),
                     batch.column(0)], names=["pass", "bits", "vec_id"])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tail = None
        for batch in batches:
            if not batch.num_rows:
                continue
            passes_ = batch.column(0).to_numpy()
            ids = batch.column(2).to_numpy()
            bits = np.frombuffer(b"".join(batch.column(1).to_pylist()), np.uint64).reshape(-1, BITS // 64)
            if tail is not None:
                passes_, ids, bits = (np.concatenate(x) for x in zip(tail, (passes_, ids, bits)))
            found = []
            for back in range(1, min(neighbours, len(ids) - 1) + 1):
                different = np.bitwise_count(bits[back:] ^ bits[:-back]).sum(axis=1)
                near = np.flatnonzero((different <= most) & (passes_[back:] == passes_[:-back]))
                found.append((ids[near + back], ids[near]))
            tail = passes_[-neighbours:], ids[-neighbours:], bits[-neighbours:]
            if found:
                one, two = (np.concatenate(x) for x in zip(*found))
                yield pa.RecordBatch.from_arrays([pa.array(np.maximum(one, two)), pa.array(np.minimum(one, two))],
                                                 names=["a", "b"])

    strings = sketched.select("vec_id", "sketch").mapInArrow(reorder, "pass int, bits binary, vec_id long")
    return (strings.repartitionByRange("pass", "bits", "vec_id").sortWithinPartitions("pass", "bits", "vec_id")
            .mapInArrow(compare, "a long, b long").where("a > b").distinct())


def crowded(sketched: DataFrame, cosine: float = COSINE, neighbours: int = NEIGHBOURS) -> DataFrame:
    """The vectors whose window ends among similar ones, in an order by their sketches."""
    most = most_different_bits(cosine)

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tail = None
        for batch in batches:
            if not batch.num_rows:
                continue
            ids = batch.column(0).to_numpy()
            bits = np.frombuffer(b"".join(batch.column(1).to_pylist()), np.uint64).reshape(-1, BITS // 64)
            if tail is not None:
                ids, bits = np.concatenate((tail[0], ids)), np.concatenate((tail[1], bits))
            tail = ids[-neighbours:], bits[-neighbours:]
            near = np.flatnonzero(np.bitwise_count(bits[neighbours:] ^ bits[:-neighbours]).sum(axis=1) <= most)
            yield pa.RecordBatch.from_arrays([pa.array(np.unique(np.concatenate((ids[near], ids[near + neighbours]))))], names=["vec_id"])

    return (sketched.select("vec_id", "sketch").repartitionByRange("sketch", "vec_id").sortWithinPartitions("sketch", "vec_id")
            .mapInArrow(find, "vec_id long").distinct())


def middles(units: list[np.ndarray]) -> list[np.ndarray]:
    """Directions of the groups of similar vectors among a few unit vectors, the largest group first."""
    found = []
    for length in sorted({len(u) for u in units}):
        left = np.array([u for u in units if len(u) == length])
        close = left @ left.T >= MEMBER
        while len(left):
            members = close[close.sum(axis=1).argmax()]
            mean = left[members].mean(axis=0)
            found.append(mean / np.sqrt(mean @ mean))
            left, close = left[~members], close[np.ix_(~members, ~members)]
    return found


def in_crowds(vectors: DataFrame, seeds: int = SEEDS) -> DataFrame:
    """``vec_id, unit, crowd``: every vector with the number of the crowd it belongs to.

    Crowds form around some vectors at a time; those that belong to none wait for the next.
    """
    placed, left, first = None, vectors.select("vec_id", "unit"), 0
    while some := left.orderBy(F.xxhash64("vec_id"), "vec_id").limit(seeds).toArrow().column("unit").to_pylist():
        found = middles([np.frombuffer(u) for u in some])

        def join(batches: Iterator[pa.RecordBatch], found: list[np.ndarray] = found, first: int = first) -> Iterator[pa.RecordBatch]:
            by_length = {n: [j for j, m in enumerate(found) if len(m) == n] for n in {len(m) for m in found}}
            directions = {n: np.array([found[j] for j in own]) for n, own in by_length.items()}
            for batch in batches:
                crowds: list[int | None] = []
                for data in batch.column(1).to_pylist():
                    unit = np.frombuffer(data)
                    cosines = directions[len(unit)] @ unit if len(unit) in directions else np.zeros(1)
                    best = int(cosines.argmax())
                    crowds.append(first + by_length[len(unit)][best] if cosines[best] >= MEMBER else None)
                yield pa.RecordBatch.from_arrays([*batch.columns[:2], pa.array(crowds, pa.int64())], names=["vec_id", "unit", "crowd"])

        marked = cut_lineage(left.mapInArrow(join, "vec_id long, unit binary, crowd long"))
        members = marked.where("crowd IS NOT NULL")
        placed = members if placed is None else placed.union(members)
        left, first = marked.where("crowd IS NULL").select("vec_id", "unit"), first + len(found)
    return placed if placed is not None else vectors.select("vec_id", "unit", F.lit(0).cast("long").alias("crowd"))


def crowd_means(placed: DataFrame) -> DataFrame:
    """``crowd, members, mean, tightness``: the mean of all members of each crowd and its squared length."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, tuple[int, np.ndarray]] = {}
        for batch in batches:
            for crowd, data in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                rows, total = sums.get(crowd, (0, 0.0))
                sums[crowd] = rows + 1, total + np.frombuffer(data)
        yield pa.RecordBatch.from_arrays(
            [pa.array(list(sums), pa.int64()), pa.array([rows for rows, _ in sums.values()], pa.int64()),
             pa.array([total.tobytes() for _, total in sums.values()], pa.binary())], names=["crowd", "rows", "total"])

    def merge(parts: pa.Table) -> pa.Table:  # a row per task
        members = sum(parts.column("rows").to_pylist())
        mean = sum(np.frombuffer(t) for t in parts.column("total").to_pylist()) / members
        return pa.table({"crowd": parts.column("crowd")[:1], "members": [members], "mean": pa.array([mean.tobytes()], pa.binary()),
                         "tightness": [float(mean @ mean)]})

    sums = placed.select("crowd", "unit").mapInArrow(add, "crowd long, rows long, total binary")
    return sums.groupBy("crowd").applyInArrow(merge, "crowd long, members long, mean binary, tightness double")


def crowd_candidates(classes: DataFrame, cosine: float = COSINE) -> DataFrame:
    """``a, b`` pairs (a > b) of vectors in crowds, found by what is left of them without the mean of their crowd."""
    crowd = cut_lineage(classes.select("vec_id", "unit").join(crowded(classes, cosine), "vec_id"))
    rows = crowd.count()
    if not rows:
        return classes.select(F.col("vec_id").alias("a"), F.col("vec_id").alias("b")).where("false")
    placed = in_crowds(crowd)
    # The members of a small crowd fit into one window, and less a mean of so few they would point apart: they stay whole.
    # Saved, the means are broadcast unless there are very many, so that a large crowd stays spread out.
    means = saved_table(crowd_means(placed).where(F.col("members") > CROWD_NEIGHBOURS))
    # Two vectors at the cosine, less a mean of length m, are at (cosine - m^2) / (1 - m^2) to each other.
    tightness = min(means.agg(F.max("tightness")).first()[0] or 0.0, 0.9 * cosine)
    rest = (cosine - tightness) / (1 - tightness)

    def less_mean(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            left = [(np.frombuffer(unit) - (0.0 if mean is None else np.frombuffer(mean))).tolist()
                    for unit, mean in zip(batch.column(1).to_pylist(), batch.column(2).to_pylist())]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(left, pa.list_(pa.float64()))], names=["vec_id", "embedding"])

    without = placed.join(means, "crowd", "left").select("vec_id", "unit", "mean").mapInArrow(less_mean, "vec_id long, embedding array<double>")
    parted = cut_lineage(sketches(without))
    return candidates(parted, rest, enough_passes(rows, rest, CROWD_NEIGHBOURS), CROWD_NEIGHBOURS)


def confirmed(pairs: DataFrame, sketched: DataFrame, cosine: float = COSINE) -> DataFrame:
    """The pairs whose cosine is high enough."""
    units = sketched.select(F.col("vec_id").alias("a"), F.col("unit").alias("unit_a"))
    both = pairs.join(units, "a").join(units.toDF("b", "unit_b"), "b").select("a", "b", "unit_a", "unit_b")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = [len(x) == len(y) and float(np.frombuffer(x) @ np.frombuffer(y)) >= cosine
                    for x, y in zip(batch.column(2).to_pylist(), batch.column(3).to_pylist())]
            yield pa.RecordBatch.from_arrays(batch.columns[:2], names=["a", "b"]).filter(pa.array(keep, pa.bool_()))

    return both.mapInArrow(compare, "a long, b long")


def count_links(members: DataFrame, cosine: float = COSINE, block: int = BLOCK) -> DataFrame:
    """``vec_id, linked``: how many vectors of the same component are similar enough to each.

    ``members`` has ``component, vec_id, unit, copies``; a vector that stands for several
    copies counts as so many for others, and its own copies are not counted here.
    """
    sizes = members.groupBy("component").agg(F.ceil(F.count(F.lit(1)) / block).alias("blocks"))
    own = F.pmod(F.xxhash64("vec_id"), "blocks")
    spread = (members.join(sizes, "component").withColumn("own", own)
              .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
              .select("component", F.least("own", "other").alias("one"), F.greatest("own", "other").alias("two"),
                      "own", "vec_id", "copies", "unit"))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in groups(batches, 3):
            units = np.frombuffer(b"".join(group.column(6).to_pylist())).reshape(group.num_rows, -1)
            own, copies = group.column(3).to_numpy(), group.column(5).to_numpy()
            first = own == group.column(1)[0].as_py()
            if first.all():
                close = (units @ units.T >= cosine).astype(np.int64)
                np.fill_diagonal(close, 0)
                linked = close @ copies
            else:
                close = (units[first] @ units[~first].T >= cosine).astype(np.int64)
                linked = np.empty(len(own), np.int64)
                linked[first], linked[~first] = close @ copies[~first], close.T @ copies[first]
            yield pa.RecordBatch.from_arrays([group.column(4), pa.array(linked)], names=["vec_id", "linked"])

    return (spread.repartition("component", "one", "two").sortWithinPartitions("component", "one", "two")
            .mapInArrow(compare, "vec_id long, linked long")
            .groupBy("vec_id").agg(F.sum("linked").alias("linked")))


def linked_vectors(vectors: DataFrame, cosine: float = COSINE) -> DataFrame:
    """``vec_id, n_links, component_id, kept`` for every vector.

    Vectors that are null, empty or zero, or hold a null or non-finite component, and rows
    without an id, link with nothing.  Vectors of different lengths never link.
    """
    sketched = cut_lineage(sketches(vectors))
    classes = cut_lineage(sketched.groupBy("digest").agg(
        F.min("vec_id").alias("vec_id"), F.count(F.lit(1)).alias("copies"), F.first("unit").alias("unit"),
        F.first("sketch").alias("sketch")))
    pairs = candidates(classes, cosine).union(crowd_candidates(classes, cosine)).distinct()
    components = connected_components(confirmed(pairs, classes, cosine))
    members = classes.join(components, classes["vec_id"] == components["node"]).select("component", "vec_id", "unit", "copies")
    linked = count_links(members, cosine)
    per_class = (classes.select("digest", "vec_id", "copies")
                 .join(components.withColumnRenamed("node", "vec_id"), "vec_id", "left").join(linked, "vec_id", "left")
                 .select("digest", F.coalesce("component", "vec_id").alias("component_id"),
                         (F.col("copies") - 1 + F.coalesce("linked", F.lit(0))).alias("n_links")))
    compared = sketched.select("vec_id", "digest").join(per_class, "digest").select("vec_id", "n_links", "component_id")
    rows = vectors.select(F.col("vec_id").cast("long"))
    return (rows.join(compared, "vec_id", "left")
            .select("vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
                    F.coalesce("component_id", "vec_id").alias("component_id"))
            .withColumn("kept", F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(True))))


def link_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate links within the whole ``embeddings`` table."""
    return linked_vectors(read_table(spark, tables_dir, "embeddings"))

"""Pack tokenised documents into training sequences of a fixed length.

Every document becomes its token ids plus one closing id.  Only documents longer than a
sequence are cut, from the end, so that all pieces but the first fill a whole sequence.
The pieces are dealt into groups of bounded size, and each group is packed by online
best fit in bounded space: a fixed number of sequences is open at a time, and a bitset
with one bit per amount of free space finds the open sequence that a piece fills best.
When one more has to be opened than allowed, the fullest is closed.  Longer pieces come
first within a group, which leaves the short ones to fill the gaps.

Only piece records of a few dozen bytes are shuffled; texts and ids stay in the task
that reads them.
"""

from __future__ import annotations

import base64
import json
import os
import zlib
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quakelens.session import read_table

SEQUENCE_TOKENS = 1024
CLOSING_ID = 2
#: Sequences that are open at a time within one group.
OPEN_SEQUENCES = 8192
#: Documents whose pieces are packed together.
GROUP_DOCUMENTS = 10_000

#: How byte-level BPE vocabularies of this family split a text before merging.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long"
PLACED = f"{PIECES}, sequence_id long, offset long"


def _full_vocabulary(vocabulary: str) -> str:
    return vocabulary.removesuffix(".tiktoken") + ".json"


@lru_cache(maxsize=2)
def _encoding(vocabulary: str):
    """The vocabulary's encoder; a ``.json`` file beside the ranks names its special tokens."""
    import tiktoken

    with open(vocabulary, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    special = {}
    full = _full_vocabulary(vocabulary)
    if os.path.exists(full):
        with open(full, encoding="utf-8") as f:
            special = {t["content"]: t["id"] for t in json.load(f).get("added_tokens", [])}
    return tiktoken.Encoding(os.path.basename(vocabulary), pat_str=SPLIT_PATTERN, mergeable_ranks=ranks,
                             special_tokens=special)


@lru_cache(maxsize=2)
def _patient_encoding(vocabulary: str):
    from tokenizers import Tokenizer

    return Tokenizer.from_file(_full_vocabulary(vocabulary))


def text_encoder(vocabulary: str) -> Callable[[str], np.ndarray]:
    """A function from a text to its ids; special tokens inside the text count as such.

    The fast encoder refuses runs of about a million blanks; such texts go to a slower one,
    which needs the ``.json`` file.
    """
    encoding = _encoding(vocabulary)

    def encode(text: str) -> np.ndarray:
        try:
            return encoding.encode_to_numpy(text, allowed_special="all")
        except ValueError:
            return np.asarray(_patient_encoding(vocabulary).encode(text, add_special_tokens=False).ids, dtype=np.uint32)

    return encode


def default_vocabulary() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def token_pieces(docs: DataFrame, vocabulary: str, tokens: int = SEQUENCE_TOKENS,
                 closing_id: int = CLOSING_ID) -> DataFrame:
    """One row per piece of every document: ``doc_id, piece, start, length, ids_crc32``.

    A null or empty text is the closing id alone.  Repeated rows are documents of their own.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        text_ids = text_encoder(vocabulary)
        for batch in batches:
            out: tuple[list, ...] = ([], [], [], [], [])
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                ids = np.append(text_ids(text.as_py() or ""), closing_id).astype("<u4")
                start, end = 0, len(ids) % tokens or tokens
                for piece in range(-(-len(ids) // tokens)):
                    row = (doc_id, piece, start, end - start, zlib.crc32(ids[start:end]))
                    for column, value in zip(out, row):
                        column.append(value)
                    start, end = end, end + tokens
            kinds = (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64())
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(out, kinds)],
                                             names=["doc_id", "piece", "start", "length", "ids_crc32"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(encode, PIECES)


class OpenSequences:
    """Best fit over a fixed number of open sequences, keyed by their free space."""

    def __init__(self, tokens: int, most: int):
        self.tokens, self.most = tokens, most
        self.by_free: list[list[int]] = [[] for _ in range(tokens + 1)]
        self.free_bits = self.open = self.opened = 0

    def _take(self, free: int) -> int:
        sequence = self.by_free[free].pop()
        if not self.by_free[free]:
            self.free_bits &= ~(1 << free)
        self.open -= 1
        return sequence

    def place(self, length: int) -> tuple[int, int]:
        """The sequence for a piece of this length, and its offset there."""
        fits = self.free_bits >> length
        if fits:
            free = length + (fits & -fits).bit_length() - 1
            sequence = self._take(free)
        else:
            free, sequence = self.tokens, self.opened
            self.opened += 1
        left = free - length
        if left:
            if self.open == self.most:
                self._take((self.free_bits & -self.free_bits).bit_length() - 1)
            self.by_free[left].append(sequence)
            self.free_bits |= 1 << left
            self.open += 1
        return sequence, self.tokens - free


def pack(pieces: DataFrame, groups: int, tokens: int = SEQUENCE_TOKENS,
         open_sequences: int = OPEN_SEQUENCES) -> DataFrame:
    """Give every piece a ``sequence_id`` and its ``offset`` in that sequence."""

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, bins = None, None
        for batch in batches:
            sequences, offsets = [], []
            for group, length in zip(batch.column("group").to_pylist(), batch.column("length").to_pylist()):
                if group != current:
                    current, bins = group, OpenSequences(tokens, open_sequences)
                sequence, offset = bins.place(length)
                sequences.append((group << 32) + sequence)
                offsets.append(offset)
            kept = [batch.column(c) for c in ("doc_id", "piece", "start", "length", "ids_crc32")]
            yield pa.RecordBatch.from_arrays(
                [*kept, pa.array(sequences, pa.int64()), pa.array(offsets, pa.int64())],
                names=["doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset"])

    group = F.pmod(F.xxhash64("doc_id", "piece", "ids_crc32"), F.lit(groups))
    return (pieces.withColumn("group", group)
            .repartition(groups, "group")
            .sortWithinPartitions("group", F.desc("length"), "doc_id", "piece", "ids_crc32")
            .mapInArrow(place, PLACED))


def packed_documents(docs: DataFrame, vocabulary: str | None = None, tokens: int = SEQUENCE_TOKENS) -> DataFrame:
    """Tokenise and pack all documents; see the module's description.

    An empty table gives an empty result.  Columns other than ``doc_id`` and ``text`` are not read.
    """
    groups = max(1, -(-docs.count() // GROUP_DOCUMENTS))
    return pack(token_pieces(docs, vocabulary or default_vocabulary(), tokens), groups, tokens)


def pack_corpus(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Training sequences of 1024 tokens from the whole ``documents`` table."""
    return packed_documents(read_table(spark, tables_dir, "documents"))

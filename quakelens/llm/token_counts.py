"""Count the tokens of every document without keeping any.

An Arrow function encodes texts in batches and hands back only their lengths.  Texts are
cut into stretches of about ``STRETCH_CHARS`` characters and the stretches are encoded in
lots of about the same size, so that one huge document costs no more memory at a time than
many small ones.  A cut is made only where no token can span it: at a single space between
two ASCII letters.  A text without such a place stays whole.

The kind of a vocabulary follows from its file name: ``.json`` for ``tokenizers``,
``.model`` for ``sentencepiece``, ``.tiktoken`` for ``tiktoken``.
"""

from __future__ import annotations

import os
import re
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quakelens.llm.packing import SEQUENCE_TOKENS, default_vocabulary, text_encoder
from quakelens.session import read_table

STRETCH_CHARS = 1 << 16
#: Characters that are encoded together.
LOT_CHARS = 1 << 20

_SAFE_SPACE = re.compile(r"(?<=[A-Za-z]) (?=[A-Za-z])")


@lru_cache(maxsize=2)
def _lengths(vocabulary: str) -> Callable[[list[str]], list[int]]:
    """A function from texts to their numbers of tokens."""
    if vocabulary.endswith(".json"):
        from tokenizers import Tokenizer

        # Spark runs one task per core: no threads of the library's own.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        tokenizer = Tokenizer.from_file(vocabulary)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return lambda texts: [len(e) for e in tokenizer.encode_batch(texts, add_special_tokens=False)]
    if vocabulary.endswith(".model"):
        from sentencepiece import SentencePieceProcessor

        processor = SentencePieceProcessor(model_file=vocabulary)
        return lambda texts: [len(ids) for ids in processor.encode(texts, num_threads=1)]
    if vocabulary.endswith(".tiktoken"):
        encode = text_encoder(vocabulary)
        return lambda texts: [len(encode(text)) for text in texts]
    raise ValueError(f"cannot tell the kind of the vocabulary {vocabulary!r} from its name")


def stretches(text: str, size: int = STRETCH_CHARS, keep_space: bool = True) -> Iterator[str]:
    """Cut a text into stretches of ``size`` characters or a little more.

    The space at a cut opens the next stretch, or is dropped where the library puts one in
    front of every text itself.
    """
    start = 0
    while len(text) - start > size:
        cut = _SAFE_SPACE.search(text, start + size)
        if cut is None:
            break
        yield text[start : cut.start()]
        start = cut.start() if keep_space else cut.end()
    yield text[start:]


def token_count(text: str | Column, vocabulary: str) -> Column:
    """The number of tokens in ``text``, without special tokens around it; 0 for null."""
    keep_space = not vocabulary.endswith(".model")

    @F.arrow_udf("long")
    def count(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        lengths = _lengths(vocabulary)
        for column in columns:
            totals = np.zeros(len(column), dtype=np.int64)
            lot: list[str] = []
            rows: list[int] = []
            held = 0
            for row, value in enumerate(column):
                for stretch in stretches(value.as_py() or "", keep_space=keep_space):
                    lot.append(stretch)
                    rows.append(row)
                    held += len(stretch)
                    if held >= LOT_CHARS:
                        np.add.at(totals, rows, lengths(lot))
                        lot, rows, held = [], [], 0
            if lot:
                np.add.at(totals, rows, lengths(lot))
            yield pa.array(totals)

    return count(text)


def count_tokens(docs: DataFrame, vocabulary: str, limit: int = SEQUENCE_TOKENS) -> DataFrame:
    """``doc_id, n_bytes, n_tokens, over_limit`` for every document.

    ``n_bytes`` counts UTF-8 bytes; ``over_limit`` says whether a text has more than ``limit``
    tokens.  Null and empty texts have none of either.  Repeated rows each give a row, an
    empty table gives none, and other columns are not read.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    counted = docs.select("doc_id", F.octet_length(text).cast("long").alias("n_bytes"),
                          token_count(text, vocabulary).alias("n_tokens"))
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)


def count_corpus_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token counts of the whole ``documents`` table under the byte-level vocabulary."""
    return count_tokens(read_table(spark, tables_dir, "documents"), default_vocabulary())

"""Turn a table of raw documents into training sequences.

Each stage takes the documents that the one before kept and returns those it keeps; the
last returns packed token sequences.  ``run`` writes every stage's result to the shared
working folder and reads it again, so that a lost executor costs one stage's work at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quakelens.llm import near_duplicates, packing, quality_net, repeated_strings, soft_mixing
from quakelens.llm.saved_tables import one_row_per_id
from quakelens.session import job_folder, read_table

#: Shares of the tokens after mixing, the toxic one at most; documents are left out to reach them, never repeated.
MIX = {"clean": 0.98, "toxic": 0.02}


def _less(docs: DataFrame, dropped: DataFrame) -> DataFrame:
    """The documents without those whose id is among ``dropped``."""
    return docs.join(dropped.select("doc_id"), "doc_id", "left_anti").select(docs.columns)


def drop_poor_quality(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep documents that the quality network, fitted on the ``labels`` table, accepts."""
    net = quality_net.fit_on_labels(docs, read_table(spark, tables_dir, "labels"))
    accepted = F.col("_quality") >= quality_net.ACCEPTED_SCORE
    return quality_net.with_quality(docs, net, "_quality").where(accepted).drop("_quality")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates, the one with the smallest id, and one row of it."""
    docs = one_row_per_id(docs)
    return _less(docs, near_duplicates.near_duplicate_groups(docs).where("not kept"))


def cut_repeated_text(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Cut text that already stood earlier in the corpus; documents that lose all of theirs go."""
    shorter = repeated_strings.remove_repeats(docs)
    if "n_chars" in docs.columns:
        shorter = shorter.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return shorter.where("text is null or text <> ''")


def mix_domains(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Leave out toxic documents until they hold no more than their share of the tokens."""
    domain = F.when(F.col("toxic") == 1, "toxic").when(F.col("toxic") == 0, "clean")
    labelled = read_table(spark, tables_dir, "labels").select("doc_id", domain.alias("domain"))
    rates = soft_mixing.mixing_rates(docs, labelled, MIX, most=1.0, at_most=["toxic"])
    return _less(docs, rates.where("copies = 0"))


def pack_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Tokenise the documents and pack them into sequences of 1024 tokens."""
    return packing.packed_documents(docs)


STAGES = [
    ("quality classifier", drop_poor_quality),
    ("near duplicates", drop_near_duplicates),
    ("repeated text", cut_repeated_text),
    ("domain mixing", mix_domains),
    ("sequence packing", pack_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the ``documents`` table."""
    docs = read_table(spark, tables_dir, "documents")
    folder = job_folder(spark, "corpus-pipeline", fresh=True)
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/stage-{number}"
        stage(spark, docs, tables_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs

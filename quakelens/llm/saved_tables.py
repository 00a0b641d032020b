"""Save intermediate tables in the shared working folder, and keep one row per document."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quakelens.session import job_folder


def saved(df: DataFrame) -> DataFrame:
    """Write the rows as Parquet and return them as read from there.

    Does for large tables what a checkpoint does for small ones: later steps and lost
    executors start from the files.  Columns are compressed, so it takes far less space.
    """
    path = job_folder(df.sparkSession, "corpus", fresh=True)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def one_row_per_id(docs: DataFrame) -> DataFrame:
    """The documents without further rows of the same ``doc_id``; rows without an id all stay.

    Of several texts under one id, the one with the smallest hash stays.  Only ids are
    shuffled unless some occur more than once, and then only the rows of those.
    """
    again = saved(docs.groupBy("doc_id").agg(F.count(F.lit(1)).alias("_n")).where("_n > 1 and doc_id is not null").select("doc_id"))
    if again.isEmpty():
        return docs
    columns = [F.col(c) for c in docs.columns]
    row = F.struct(F.xxhash64("text").alias("hash"), F.struct(*columns).alias("row"))
    chosen = docs.join(again, "doc_id", "left_semi").groupBy("doc_id").agg(F.min_by(row, row["hash"]).alias("_best"))
    return docs.join(again, "doc_id", "left_anti").select(*docs.columns).union(chosen.select("_best.row.*"))

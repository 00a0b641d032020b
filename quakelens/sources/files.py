"""File sinks and CSV products.

CSV cannot hold arrays or vectors, so array columns are written as
space-separated text (``flatten_arrays``) or spread into one column per item
(the archive's waveform product layout).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from quakelens.schema import KEY


def read_csv(spark: SparkSession, path: str, header: bool = False, schema: str | None = None) -> DataFrame:
    """CSV files, with or without a header row.

    With ``schema`` the columns are typed as given and no pass is spent on
    inference; without it types are inferred (one extra pass) and headerless
    columns are named ``_c0``, ``_c1``, ...
    """
    reader = spark.read.option("header", header)
    reader = reader.schema(schema) if schema else reader.option("inferSchema", True)
    return reader.csv(path)


def flatten_arrays(df: DataFrame, sep: str = " ") -> DataFrame:
    """Array columns as delimited text, so the frame can be written as CSV."""
    return df.select(*[
        F.array_join(F.col(f.name).cast("array<string>"), sep, "").alias(f.name)
        if isinstance(f.dataType, ArrayType) else F.col(f.name)
        for f in df.schema.fields
    ])


def write_csv(df: DataFrame, path: str, mode: str = "errorifexists", header: bool = True) -> None:
    """Headed CSV; by default fails when the target exists."""
    flatten_arrays(df).write.mode(mode).option("header", header).csv(path)


def write_partitioned_csv(df: DataFrame, path: str, partition_by: Sequence[str]) -> None:
    """Headed CSV, one folder per partition value.

    A rerun replaces only the partitions it writes and leaves the others.
    """
    (flatten_arrays(df).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .option("header", True).partitionBy(*partition_by).csv(path))


def write_json(df: DataFrame, path: str, mode: str = "overwrite") -> None:
    df.write.mode(mode).json(path)


def write_waveform_products(records: DataFrame, path: str, samples: int = 51) -> None:
    """The archive's headerless CSV layout, one folder per product.

    Each line holds the record number, decimal sol, acquisition sol, hour,
    minute and second, then the readings one per field.
    """
    cols = [KEY, "seismic_sol", "data_acquisition_sol", "data_acquisition_hour", "data_acquisition_minute",
            "data_acquisition_second"]
    readings = [F.col("samples")[i].alias(f"s{i}") for i in range(samples)]
    (records.select("product", *cols, *readings)
     .write.mode("errorifexists").option("header", False).partitionBy("product").csv(path))


def read_waveform_products(spark: SparkSession, path: str, samples: int = 51) -> DataFrame:
    """Read the headerless product CSV back, inferring types, readings packed in order."""
    raw = read_csv(spark, path)
    names = [KEY, "seismic_sol", "data_acquisition_sol", "data_acquisition_hour", "data_acquisition_minute",
             "data_acquisition_second"]
    c = raw.columns
    return raw.select(
        F.col(c[0]).cast("bigint").alias(names[0]),
        F.col("product"),
        F.col(c[1]).cast("double").alias(names[1]),
        *[F.col(c[i]).cast("int").alias(names[i]) for i in range(2, 6)],
        F.array(*[F.col(c[6 + i]) for i in range(samples)]).cast("array<int>").alias("samples"),
    )

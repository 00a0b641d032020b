"""Linking records across tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def attach_keys(summary_keys: DataFrame, products: DataFrame, key: str, product: str) -> DataFrame:
    """Every key found on either side, whether it has a summary, and its products.

    One union and one grouped aggregate on the key: no join, and repeated rows
    on either side change nothing.
    """
    s = summary_keys.select(key, F.lit(True).alias("_in"), F.lit(None).cast("string").alias("_product"))
    w = products.select(key, F.lit(False).alias("_in"), F.col(product).alias("_product"))
    return s.unionByName(w).groupBy(key).agg(
        F.max("_in").alias("in_summary"),
        F.count_distinct("_product").cast("int").alias("products"),
    )

"""Helpers for exploding computed array columns."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def explode_computed(df: DataFrame, array_col: str, output_col: str) -> DataFrame:
    """Explode an array column that is expensive to compute and contains no nulls.

    For a plain ``explode``, Catalyst infers a non-empty filter and pushes it down to the scan, which duplicates
    the computation. It does not do this for ``explode_outer``.
    """
    return df.withColumn(output_col, F.explode_outer(array_col)).where(
        F.isnotnull(output_col)
    )

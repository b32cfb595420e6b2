"""Dense surrogate keys, numbered by many tasks at once."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.operators.ranking import number_by_range


def dense_keys(df: DataFrame, key: str, out: str, start: int = 1) -> DataFrame:
    """Number rows ``start..start+N-1`` in ascending binary order of the text ``key``.

    Keys must be unique and not NULL.
    """
    return number_by_range(df, [F.col(key).asc()], out, start=start)

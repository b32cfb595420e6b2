"""Vectors in Arrow batches as numpy matrices."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def usable(vector: str) -> Column:
    """Whether a vector is not null, has only finite components and is not all zeros."""
    bad = F.exists(F.col(vector), lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return F.coalesce(~bad & F.exists(F.col(vector), lambda x: x != 0), F.lit(False))


def equally_long(vectors: DataFrame, column: str) -> DataFrame:
    """``vectors`` with all shorter ones of ``column`` filled up with zeros; reads the column once."""
    width = vectors.agg(F.max(F.size(column))).first()[0] or 0
    zeros = F.array_repeat(F.lit(0).cast(vectors.schema[column].dataType.elementType), F.lit(width) - F.size(column))
    return vectors.withColumn(column, F.when(F.size(column) < width, F.concat(column, zeros)).otherwise(F.col(column)))


def matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Rows of equally long vectors, in double precision."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)


def padded(column: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    """Rows of up to ``width`` components in double precision; shorter ones are filled up with zeros."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    sizes = column.value_lengths().to_numpy(zero_copy_only=False)
    out = np.zeros((len(column), width))
    out[np.arange(width) < sizes[:, None]] = column.flatten().to_numpy(zero_copy_only=False)
    return out


def sample(vectors: DataFrame, column: str, key: str, rows: int) -> np.ndarray:
    """At most ``rows`` vectors, drawn by a hash of their key, so that reruns draw the same."""
    drawn = vectors.orderBy(F.xxhash64(key), key).limit(rows).select(column).toArrow()
    return matrix(drawn.column(0)) if len(drawn) else np.zeros((0, 1))

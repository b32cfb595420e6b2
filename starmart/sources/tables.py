"""Scans and sinks.

Raw tables are read as text by column name, so dirty values survive and no
schema is inferred.  Sinks replace the previous version of a table.  All
paths are Hadoop URIs, so local folders, HDFS and object stores work alike.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starmart.schemas import LANDING_COLUMNS
from starmart.sources.workspace import materialize


def read_raw(spark: SparkSession, path: str, columns: Sequence[str],
             landing: Sequence[str] = LANDING_COLUMNS) -> DataFrame:
    """Read a raw Parquet table, every business column as text, selected by name."""
    df = spark.read.parquet(path)
    present = set(df.columns)
    cols = [F.col(c).cast("string").alias(c) for c in columns]
    cols += [F.col(c) for c in landing if c in present]
    return df.select(*cols)


def file_states(spark: SparkSession, path: str) -> list[tuple[str, int, int]]:
    """(path, length, modification time) of every file at or below ``path``, in order; none if it is missing."""
    root = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(root):
        return []
    files, found = fs.listFiles(root, True), []
    while files.hasNext():
        f = files.next()
        found.append((f.getPath().toString(), f.getLen(), f.getModificationTime()))
    return sorted(found)


def read_table(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path)


def write_table(df: DataFrame, path: str, compression: str = "snappy") -> DataFrame:
    """Replace the Parquet table at ``path`` and return a reader over what was written."""
    df.write.mode("overwrite").option("compression", compression).parquet(path)
    return df.sparkSession.read.parquet(path)


def write_partitioned(df: DataFrame, path: str, columns: Sequence[str],
                      rows_per_file: int = 5_000_000) -> DataFrame:
    """Write one folder per value of ``columns`` so that filters on them skip whole folders.

    Each folder is cut into ``ceil(rows / rows_per_file)`` buckets: rows are
    counted per folder first (one small aggregate, with a row per folder),
    then put into one of its buckets by a hash of the whole row.  The
    buckets of all folders are numbered through and each is written by a
    task of its own, so no task holds more than about ``rows_per_file``
    rows.  A busy value, such as a peak month, is written by
    about as many tasks as its size needs, and a quiet one is not split
    into tiny files.  A rewrite replaces every earlier folder, including
    values that no longer occur.
    """
    cols = list(columns)
    counts = df.groupBy(*cols).agg(F.count(F.lit(1)).alias("_rows"))
    files = counts.select(*[F.col(c).alias(f"_p_{c}") for c in cols],
                          F.greatest(F.lit(1), F.ceil(F.col("_rows") / F.lit(rows_per_file))).alias("_files"))
    before = Window.orderBy(*[f"_p_{c}" for c in cols]).rowsBetween(Window.unboundedPreceding, -1)
    files = materialize(files.withColumn("_first", F.coalesce(F.sum("_files").over(before), F.lit(0))), "files")
    match = None
    for c in cols:
        term = F.col(c).eqNullSafe(F.col(f"_p_{c}"))
        match = term if match is None else match & term
    sized = df.join(files, match, "left").drop(*[f"_p_{c}" for c in cols])
    bucket = F.col("_first") + F.pmod(F.xxhash64(*[F.col(f"`{c}`") for c in df.columns]), F.col("_files"))
    total = int(files.agg(F.sum("_files")).first()[0] or 1)
    (sized.repartitionById(total, bucket.cast("int")).drop("_files", "_first").write.mode("overwrite")
          .option("partitionOverwriteMode", "static").partitionBy(*cols)
          .option("compression", "snappy").parquet(path))
    return df.sparkSession.read.parquet(path)


# Landing times keep their microseconds in text formats.
TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"

# CSV options that keep text exactly: no trimming, quotes doubled as in RFC 4180.
CSV_WRITE_OPTIONS = {
    # Values may hold line breaks, so each file is read by one task.
    "maxRecordsPerFile": "1000000",
    "header": "true",
    "escape": '"',
    "quoteAll": "false",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "nullValue": "",
    "emptyValue": "",
    "timestampFormat": TIMESTAMP_FORMAT,
}
CSV_READ_OPTIONS = {
    "header": "true",
    "escape": '"',
    "inferSchema": "false",
    # A file whose header differs from the first one's fails instead of swapping columns.
    "enforceSchema": "false",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "multiLine": "true",
    "mode": "PERMISSIVE",
    "timestampFormat": TIMESTAMP_FORMAT,
}


# Landed text is several times as large as the same rows in Parquet unless it is compressed.
LANDED_TEXT_OPTIONS = {
    "compression": "gzip",
    # A compressed file is read by one task.
    "maxRecordsPerFile": "1000000",
}


def write_csv(df: DataFrame, path: str, **options: str) -> None:
    df.write.mode("overwrite").options(**CSV_WRITE_OPTIONS | options).csv(path)


def land_csv(df: DataFrame, path: str) -> None:
    """Land a raw table unchanged as gzipped CSV with a header."""
    write_csv(_as_text(df), path, **LANDED_TEXT_OPTIONS)


def land_parquet(df: DataFrame, path: str) -> None:
    """Land a raw table as Parquet, every column but the landing time as text."""
    _as_text(df).write.mode("overwrite").parquet(path)


def land_jsonl(df: DataFrame, path: str) -> None:
    """Land a raw table as gzipped JSON Lines, keeping NULL fields."""
    (_as_text(df).write.mode("overwrite").options(**LANDED_TEXT_OPTIONS).option("ignoreNullFields", "false")
       .option("timestampFormat", TIMESTAMP_FORMAT).json(path))


def read_landed_csv(spark: SparkSession, path: str, columns: Iterable[str],
                    timestamps: Iterable[str] = ("_ingested_at",)) -> DataFrame:
    """Read landed CSV by header name: every column as text, bar ``timestamps``; no inference."""
    df = spark.read.options(**CSV_READ_OPTIONS).csv(path)
    stamps = set(timestamps)
    return df.select(*[F.col(f"`{c}`").cast("timestamp" if c in stamps else "string").alias(c)
                       for c in columns])


def read_csv(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read CSV written by ``write_csv`` with a declared schema."""
    return spark.read.options(**CSV_READ_OPTIONS).schema(schema).csv(path)


def text_schema(df: DataFrame) -> T.StructType:
    """``df``'s schema with every column text, except timestamps, which stay timestamps."""
    return T.StructType([T.StructField(f.name, f.dataType if isinstance(f.dataType, T.TimestampType)
                                       else T.StringType()) for f in df.schema.fields])


def _as_text(df: DataFrame) -> DataFrame:
    """Every column as text, except timestamps, which keep their type."""
    return df.select(*[F.col(f"`{f.name}`") if isinstance(f.dataType, T.TimestampType)
                       else F.col(f"`{f.name}`").cast("string").alias(f.name) for f in df.schema.fields])

"""A table kept as numbered, immutable versions in one folder.

Each commit writes a whole new version folder ``v=<n>`` and marks it
complete with Spark's ``_SUCCESS`` file; readers take the highest complete
version.  A job that stops partway leaves an incomplete folder that readers
ignore and the next commit of that number overwrites, so the previous
version stays readable and unchanged throughout.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

_PREFIX = "v="


class VersionedTable:
    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")

    def _fs(self):
        jvm = self.spark.sparkContext._jvm
        conf = self.spark.sparkContext._jsc.hadoopConfiguration()
        root = jvm.org.apache.hadoop.fs.Path(self.path)
        return jvm, root.getFileSystem(conf), root

    def versions(self) -> list[int]:
        """Complete versions, ascending."""
        jvm, fs, root = self._fs()
        if not fs.exists(root):
            return []
        out = []
        for status in fs.listStatus(root):
            name = status.getPath().getName()
            if status.isDirectory() and name.startswith(_PREFIX) and name[len(_PREFIX):].isdigit():
                if fs.exists(jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")):
                    out.append(int(name[len(_PREFIX):]))
        return sorted(out)

    def version_path(self, version: int) -> str:
        return f"{self.path}/{_PREFIX}{version:012d}"

    def latest_version(self) -> int | None:
        v = self.versions()
        return v[-1] if v else None

    def latest(self) -> DataFrame | None:
        v = self.latest_version()
        return None if v is None else self.spark.read.parquet(self.version_path(v))

    def commit(self, df: DataFrame, version: int | None = None) -> DataFrame:
        """Write ``df`` as ``version`` (default: one above the latest) and return a reader over it."""
        if version is None:
            last = self.latest_version()
            version = 0 if last is None else last + 1
        path = self.version_path(version)
        df.write.mode("overwrite").parquet(path)
        return self.spark.read.parquet(path)


class VersionedGroup:
    """Tables that belong together, published as one.

    A version is a folder ``v=<n>`` with a folder for each table.  It counts
    once its marker is written, after all of its tables, so readers see all
    tables of one version and never a mix of two.  What a stopped job has
    left behind is overwritten by the next version of that number.
    """

    MARKER = "_PUBLISHED"

    def __init__(self, spark: SparkSession, path: str):
        self._folders = VersionedTable(spark, path)
        self.spark = spark

    def table_path(self, version: int, name: str) -> str:
        return f"{self._folders.version_path(version)}/{name}"

    def latest_version(self) -> int | None:
        """The highest published version."""
        jvm, fs, root = self._folders._fs()
        if not fs.exists(root):
            return None
        names = [s.getPath().getName() for s in fs.listStatus(root) if s.isDirectory()]
        versions = [int(n[len(_PREFIX):]) for n in names if n.startswith(_PREFIX) and n[len(_PREFIX):].isdigit()]
        return next((v for v in sorted(versions, reverse=True)
                     if fs.exists(jvm.org.apache.hadoop.fs.Path(self.table_path(v, self.MARKER)))), None)

    def next_version(self) -> int:
        last = self.latest_version()
        return 0 if last is None else last + 1

    def write(self, version: int, name: str, df: DataFrame) -> DataFrame:
        """Write one table of an unpublished version and return a reader over it."""
        df.write.mode("overwrite").parquet(self.table_path(version, name))
        return self.read(name, version)

    def publish(self, version: int) -> None:
        jvm, fs, _ = self._folders._fs()
        fs.create(jvm.org.apache.hadoop.fs.Path(self.table_path(version, self.MARKER)), True).close()

    def read(self, name: str, version: int | None = None) -> DataFrame:
        """A table of the given version, by default the latest published one."""
        if version is None:
            version = self.latest_version()
            if version is None:
                raise FileNotFoundError(f"{name} has no published version under {self._folders.path}")
        return self.spark.read.parquet(self.table_path(version, name))

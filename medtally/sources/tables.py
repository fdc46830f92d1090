"""Source tables addressed by name under one root folder.

A table named ``visits`` lives at ``<root>/visits.parquet`` (one file or a
folder of part files) or at ``<root>/visits``.  Reads are lazy, so filters and
column choices made later reach the Parquet scan.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.utils import AnalysisException


def _hadoop_status(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(hpath):
        return None
    return fs.getFileStatus(hpath)



class SourceTables:
    """Named Parquet tables under ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._cache: dict[str, DataFrame] = {}

    def path(self, name: str) -> str | None:
        for candidate in (f"{self.root}/{name}.parquet", f"{self.root}/{name}"):
            if _hadoop_status(self.spark, candidate) is not None:
                return candidate
        return None

    def exists(self, name: str) -> bool:
        return self.path(name) is not None

    def read(self, name: str) -> DataFrame:
        """The table as a DataFrame; raises ``KeyError`` when it is absent."""
        if name not in self._cache:
            path = self.path(name)
            if path is None:
                raise KeyError(f"no table {name!r} under {self.root}")
            try:
                self._cache[name] = self.spark.read.parquet(path)
            except AnalysisException as exc:
                raise KeyError(f"table {name!r} cannot be read: {exc}") from exc
        return self._cache[name]

    def __getitem__(self, name: str) -> DataFrame:
        return self.read(name)

    def stream(self, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
        """The table as a stream of appended files.

        A folder is streamed as is.  A table stored as a single file is
        addressed through a glob that matches only that file, because the
        file source lists folders or patterns, not single files.
        """
        path = self.path(name)
        if path is None:
            raise KeyError(f"no table {name!r} under {self.root}")
        status = _hadoop_status(self.spark, path)
        if status is not None and status.isFile():
            path = path[:-1] + "[" + path[-1] + "]"
        reader = self.spark.readStream.schema(self.read(name).schema)
        if max_files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
        return reader.parquet(path)

    @cached_property
    def facilities(self) -> DataFrame:
        return self.read("facilities")


def write_by_month(df: DataFrame, path: str, ts: str = "entry_ts", mode: str = "overwrite") -> None:
    """Lay a table out in one folder per month of ``ts`` (column ``<ts>_month``).

    Reports then list and read only the months their window needs; within a
    month, rows are sorted by ``ts`` so Parquet row-group statistics skip the
    rest.  Rows without a time go to the null partition.  A month too large for
    one task is split over several.
    """
    from pyspark.sql import functions as F

    part = f"{ts}_month"
    laid_out = df.withColumn(part, F.trunc(F.to_date(F.col(ts)), "month"))
    (
        laid_out.hint("rebalance", part)
        .sortWithinPartitions(part, ts)
        .write.mode(mode)
        .partitionBy(part)
        .parquet(path)
    )


class CatalogTables:
    """Named tables of the session catalog (a metastore database or temporary views).

    The same interface as :class:`SourceTables`, for deployments whose source
    tables are registered by name rather than addressed by folder.
    """

    def __init__(self, spark: SparkSession, database: str | None = None):
        self.spark = spark
        self.database = database

    def _name(self, name: str) -> str:
        return f"{self.database}.{name}" if self.database else name

    def exists(self, name: str) -> bool:
        return self.spark.catalog.tableExists(self._name(name))

    def read(self, name: str) -> DataFrame:
        if not self.exists(name):
            raise KeyError(f"no table {self._name(name)!r} in the catalog")
        return self.spark.table(self._name(name))

    def __getitem__(self, name: str) -> DataFrame:
        return self.read(name)

    def stream(self, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
        """The table as a stream, for tables whose format supports streaming reads."""
        reader = self.spark.readStream
        if max_files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
        return reader.table(self._name(name))

    @property
    def facilities(self) -> DataFrame:
        return self.read("facilities")

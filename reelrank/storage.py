"""Versioned Parquet tables.

A table is a folder of immutable versions, ``<root>/<name>/v=<n>/``.  Each
write creates the next version and never touches earlier ones, so readers
always see a complete snapshot, a failed write leaves the previous version
current, and replaying a write for a version that already committed is a
no-op.  A version counts as committed once Spark's ``_SUCCESS`` marker is in
place.  Only the small folder listing runs on the driver; all data moves
through Spark.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reelrank.session import new_work_dir

_PREFIX = "v="


def _folders(spark: SparkSession, root: str, prefix: str) -> list[tuple[int, str, bool]]:
    """``number, path, committed`` of the folders ``<prefix><number>`` in ``root``, in order.

    Listed through Spark's own file system, so any path that Spark writes to works.
    """
    path = spark._jvm.org.apache.hadoop.fs.Path
    fs = path(root).getFileSystem(spark._jsparkSession.sessionState().newHadoopConf())
    if not fs.exists(path(root)):
        return []
    names = [status.getPath().getName() for status in fs.listStatus(path(root)) if status.isDirectory()]
    return sorted((int(name[len(prefix):]), f"{root}/{name}", fs.exists(path(f"{root}/{name}/_SUCCESS")))
                  for name in names if name.startswith(prefix))


class TableStore:
    """A folder of named, versioned Parquet tables."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def _version_path(self, name: str, version: int) -> str:
        return f"{self.root}/{name}/{_PREFIX}{version:08d}"

    def versions(self, name: str) -> list[int]:
        """Committed versions of ``name``, oldest first."""
        return [version for version, _, committed in _folders(self.spark, self.path(name), _PREFIX) if committed]

    def latest_version(self, name: str) -> int | None:
        versions = self.versions(name)
        return versions[-1] if versions else None

    def exists(self, name: str) -> bool:
        return self.latest_version(name) is not None

    def read(self, name: str, version: int | None = None) -> DataFrame:
        """The latest (or the given) committed version of ``name``."""
        if version is None:
            version = self.latest_version(name)
        if version is None:
            raise FileNotFoundError(f"table {name!r} has no committed version in {self.root}")
        return self.spark.read.parquet(self._version_path(name, version))

    def write(self, name: str, df: DataFrame, version: int | None = None,
              partition_by: list[str] | None = None) -> int:
        """Commit ``df`` as a new version of ``name`` and return its number.

        With an explicit ``version`` the write is idempotent: when that
        version already committed, nothing is written again, and what a write
        that broke off has left of it is overwritten.
        """
        if version is None:
            # Skip past folders of writes that never committed.
            found = _folders(self.spark, self.path(name), _PREFIX)
            version = found[-1][0] + 1 if found else 0
        elif version in self.versions(name):
            return version
        writer = df.write.mode("overwrite")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(self._version_path(name, version))
        return version


class AppendLog:
    """An append-only table written one batch folder at a time.

    ``<root>/<name>/batch=<id>/`` holds the rows of one micro-batch.  A
    replayed batch whose folder already committed is skipped, which makes a
    ``foreachBatch`` sink exactly-once; readers only see committed batches.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def _committed(self, name: str) -> list[tuple[int, str]]:
        return [(batch, path) for batch, path, committed in _folders(self.spark, f"{self.root}/{name}", "batch=")
                if committed]

    def batches(self, name: str) -> list[int]:
        return [batch for batch, _ in self._committed(name)]

    def append(self, name: str, batch_id: int, df: DataFrame) -> bool:
        """Write ``df`` as batch ``batch_id``; False when that batch already committed.

        Leftovers of a write that broke off are overwritten.
        """
        if batch_id in self.batches(name):
            return False
        df.write.mode("overwrite").parquet(f"{self.root}/{name}/batch={batch_id:010d}")
        return True

    def read(self, name: str, schema: str) -> DataFrame:
        """All committed batches of ``name`` (an empty frame of ``schema`` when none)."""
        paths = [path for _, path in self._committed(name)]
        if not paths:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(*paths)


def written_once(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to a new folder under the shared work folder and read back.

    For small tables that a plan needs several times: they are computed once,
    and a lost executor loses none of it.
    """
    path = f"{new_work_dir(df.sparkSession, name)}/rows"
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)

"""Lake tables on plain files, Parquet by default: one folder per version of a table.

A write goes to a draft folder, which is then renamed to the next version number. The rename is the commit: readers use
the folder with the highest number, so a write that fails or is cut off leaves the table as it was, and of two writers
that started from one version the later one fails. Versions share no files; a vacuum drops whole folders.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakeforge.functions.columns import utc
from lakeforge.sources.storage import Storage

DRAFT = "draft-"
_TIME = "_committed_at"


class ConflictError(RuntimeError):
    """Another writer committed to the table since this one read it."""


class LakeTable:
    """A versioned table at ``path``; merges match rows by ``key``. ``sql_name``, if set, names it in SQL.

    ``format`` is any file format that Spark reads and writes with its schema, such as ``parquet`` or ``orc``.
    """

    def __init__(self, spark: SparkSession, path: str, key: str | None = None, sql_name: str | None = None,
                 format: str = "parquet"):
        self.spark, self.path, self.key, self.sql_name, self.format = spark, path.rstrip("/"), key, sql_name, format
        self.storage = Storage(spark, self.path)
        self._written: set[int] = set()
        self._name()

    # -- versions -----------------------------------------------------------------------------------
    def folder(self, version: int) -> str:
        return f"{self.path}/{version:08d}"

    def numbers(self) -> list[int]:
        """Numbers of the versions that exist, in order."""
        return [int(name) for name in self.storage.list_names(self.path, dirs_only=True) if name.isdigit()]

    def version(self) -> int:
        """The current version, -1 before the first write."""
        return max(self.numbers(), default=-1)

    def versions(self) -> dict[int, dt.datetime]:
        """Commit time of each version that exists."""
        read = lambda number: dt.datetime.fromisoformat(self.storage.read_text(f"{self.folder(number)}/{_TIME}"))
        return {number: read(number) for number in self.numbers()}

    def exists(self) -> bool:
        return self.version() >= 0

    def read(self, version: int | None = None) -> DataFrame:
        """Rows of the current (or given) version."""
        version = self.version() if version is None else version
        if version < 0:
            raise FileNotFoundError(f"no table at {self.path}")
        return self.spark.read.format(self.format).load(self.folder(version))

    def count_rows(self) -> DataFrame:
        """Number of rows of the current version (column ``rows``), summed up from the file footers alone.

        Spark does so only in its second file reader, which this count turns on in a session of its own.
        """
        session = self.spark.newSession()
        session.conf.set("spark.sql.sources.useV1SourceList", "")
        session.conf.set(f"spark.sql.{self.format}.aggregatePushdown", "true")
        rows = session.read.format(self.format).load(self.folder(self.version()))
        # Footers of an empty table add up to null, which greatest() ignores.
        return rows.agg(F.count(F.lit(1)).alias("rows")).select(F.greatest("rows", F.lit(0)).cast("long").alias("rows"))

    # -- writes -------------------------------------------------------------------------------------
    def create_if_absent(self, schema: T.StructType, committed_at: dt.datetime | None = None) -> bool:
        """Create an empty table with ``schema``; an existing table is left alone. Returns True if created."""
        if self.exists():
            return False
        self.overwrite(self.spark.createDataFrame([], schema), committed_at, base=-1)
        return True

    def overwrite(self, df: DataFrame, committed_at: dt.datetime | None = None, base: int | None = None) -> int:
        """Replace every row with ``df`` as a new version and return its number.

        With ``base``, the version that ``df`` was computed from, a commit of another writer since then makes this
        fail with :class:`ConflictError`.
        """
        base = self.version() if base is None else base
        draft = f"{self.path}/{DRAFT}{uuid.uuid4().hex}"
        df.write.format(self.format).save(draft)
        return self.publish(draft, committed_at, base)

    def publish(self, folder: str, committed_at: dt.datetime | None = None, base: int | None = None) -> int:
        """Make an already written ``folder`` of files the next version; it moves into the table."""
        version = (self.version() if base is None else base) + 1
        self.storage.write_text(f"{folder}/{_TIME}", utc(committed_at or dt.datetime.now(dt.timezone.utc)).isoformat())
        self.storage.mkdirs(self.path)
        if not self.storage.move(folder, self.folder(version)):
            raise ConflictError(f"{self.path} moved past version {version - 1} since it was read")
        self._written.add(version)
        self._name()
        return version

    def _name(self) -> None:
        if self.sql_name and self.exists():
            self.read().createOrReplaceTempView(self.sql_name)

    # -- maintenance --------------------------------------------------------------------------------
    def superseded(self) -> dict[int, dt.datetime | None]:
        """When each version ceased to be the current one; None for the current one."""
        times = self.versions()
        return dict(zip(times, [*list(times.values())[1:], None]))

    def due(self, as_of: dt.datetime, retain_hours: float = 168) -> dict[int, dt.datetime]:
        """Versions superseded more than ``retain_hours`` before ``as_of``, and when that was."""
        horizon = utc(as_of) - dt.timedelta(hours=retain_hours)
        return {version: at for version, at in self.superseded().items() if at is not None and at < horizon}

    def due_files(self, as_of: dt.datetime, retain_hours: float = 168) -> DataFrame:
        """What a vacuum would delete: per version ``superseded_at``, ``age_hours``, ``files`` and their ``file_rows``.

        Files of writes that never became a version are due once unchanged for as long; their ``version`` is null and
        the last change counts as the time. Spark lists the files and counts their rows; nothing is deleted.
        """
        due = self.due(as_of, retain_hours)
        drafts = [name for name in self.storage.list_names(self.path, dirs_only=True) if name.startswith(DRAFT)]
        schema = "version long, superseded_at timestamp, age_hours long, files array<string>, file_rows long"
        folders = [*map(self.folder, due), *(f"{self.path}/{name}" for name in drafts)]
        if not folders:
            return self.spark.createDataFrame([], schema)
        folder = lambda path: F.element_at(F.split(path, "/"), -2)
        files = (self.spark.read.format("binaryFile").option("pathGlobFilter", f"*.{self.format}").option("recursiveFileLookup", "true")
                 .load(folders).select("path", "modificationTime", folder(F.col("path")).alias("folder")))
        times = self.spark.createDataFrame([(f"{v:08d}", v, at) for v, at in due.items()],
                                           "folder string, version long, superseded_at timestamp")
        rows = times.limit(0).select("folder", F.lit(0).cast("long").alias("file_rows"))
        if due:
            rows = (self.spark.read.format(self.format).load([*map(self.folder, due)]).select(folder(F.col("_metadata.file_path")).alias("folder"))
                    .groupBy("folder").agg(F.count("*").alias("file_rows")))
        listed = files.groupBy("folder").agg(F.array_sort(F.collect_set("path")).alias("files"),
                                             F.max("modificationTime").alias("changed"))
        at = F.coalesce("superseded_at", "changed")
        age = F.floor((F.unix_micros(F.lit(utc(as_of))) - F.unix_micros(at)) / 3_600_000_000)
        return (listed.join(times, "folder", "left").join(rows, "folder", "left")
                .where(at < F.lit(utc(as_of) - dt.timedelta(hours=retain_hours)))
                .select("version", at.alias("superseded_at"), age.alias("age_hours"), "files",
                        F.coalesce("file_rows", F.when(F.col("version").isNotNull(), 0)).alias("file_rows")))

    def vacuum(self, as_of: dt.datetime, retain_hours: float = 168) -> dict[int, bool]:
        """Delete the files of due versions and return for each version whether that happened.

        Only versions that this object wrote are deleted. Those of earlier runs stay in ``due_files``, for whoever owns
        the storage to clear.
        """
        due = self.due(as_of, retain_hours)
        return {version: version in due and version in self._written and self.storage.delete(self.folder(version))
                for version in self.numbers()}


class Lake:
    """A root folder that holds named lake tables, all in one ``format``."""

    def __init__(self, spark: SparkSession, root: str, format: str = "parquet"):
        self.spark, self.root, self.format = spark, root.rstrip("/"), format

    def table(self, name: str, key: str | None = None, sql_name: str | None = None) -> LakeTable:
        return LakeTable(self.spark, f"{self.root}/{name}", key, sql_name, self.format)

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    @staticmethod
    def for_run(spark: SparkSession, job: str, format: str = "parquet") -> "Lake":
        """A fresh lake under the session's checkpoint folder for one run of ``job``."""
        from lakeforge.session import checkpoint_root

        stamp = dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S")
        return Lake(spark, f"{checkpoint_root(spark).rstrip('/')}/lakeforge/{job}-{stamp}-{uuid.uuid4().hex[:8]}", format)

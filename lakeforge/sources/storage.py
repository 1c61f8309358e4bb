"""Small file-system calls through Hadoop's FileSystem, so the same code runs on local disk, HDFS or object stores."""

from __future__ import annotations

import uuid

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession


class Storage:
    """Metadata operations on one file system: listing, small text files and deletion of whole folders."""

    def __init__(self, spark: SparkSession, any_path: str):
        self._jvm, self._gateway = spark._jvm, spark.sparkContext._gateway
        self._conf = spark._jsc.hadoopConfiguration()
        self._fs = self._path(any_path).getFileSystem(self._conf)

    def _path(self, p: str):
        return self._jvm.org.apache.hadoop.fs.Path(p)

    def exists(self, p: str) -> bool:
        return bool(self._fs.exists(self._path(p)))

    def is_dir(self, p: str) -> bool:
        return self.exists(p) and bool(self._fs.getFileStatus(self._path(p)).isDirectory())

    def mkdirs(self, p: str) -> None:
        self._fs.mkdirs(self._path(p))

    def list_names(self, p: str, dirs_only: bool = False) -> list[str]:
        if not self.exists(p):
            return []
        out = []
        for status in self._fs.listStatus(self._path(p)):
            if dirs_only and not status.isDirectory():
                continue
            out.append(status.getPath().getName())
        return sorted(out)

    def matching(self, pattern: str) -> list[str]:
        """Paths that match a glob pattern, sorted."""
        return sorted(status.getPath().toString() for status in self._fs.globStatus(self._path(pattern)) or [])

    def move(self, source: str, target: str) -> bool:
        """Rename a file or folder; False, and nothing moved, if ``target`` exists. Atomic where the file system's rename is."""
        options = self._jvm.org.apache.hadoop.fs
        none = self._gateway.new_array(getattr(options, "Options$Rename"), 1)
        none[0] = getattr(options, "Options$Rename").NONE
        target = self._fs.makeQualified(self._path(target))
        try:
            options.FileContext.getFileContext(target.toUri(), self._conf).rename(
                self._fs.makeQualified(self._path(source)), target, none)
        except Py4JJavaError as error:
            if "FileAlreadyExistsException" in error.java_exception.getClass().getName():
                return False
            raise
        return True

    def write_text(self, p: str, text: str) -> None:
        """Create a small file. It appears whole or not at all; an existing one is an error."""
        draft = f"{p}.{uuid.uuid4().hex}"
        stream = self._fs.create(self._path(draft), False)
        try:
            stream.write(bytearray(text.encode("utf-8")))
        finally:
            stream.close()
        if not self.move(draft, p):
            self.delete(draft)
            raise FileExistsError(p)

    def read_text(self, p: str) -> str:
        stream = self._fs.open(self._path(p))
        try:
            return self._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
        finally:
            stream.close()

    def delete(self, p: str, recursive: bool = True) -> bool:
        return bool(self._fs.delete(self._path(p), recursive))

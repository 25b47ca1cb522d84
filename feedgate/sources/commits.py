"""Ordered commits of tables in shared storage, safe when several jobs write at the same time.

A job first writes its table to a folder of its own, then adds one small entry with the next
number that names the folder.  An entry comes into being whole or not at all, and only one
job can make each number: the others find it taken, look at what was committed and try again.
A job that stops earlier leaves a folder that no entry names, which changes nothing.
"""

from __future__ import annotations

import os
import uuid
from urllib.parse import unquote, urlparse

from pyspark.sql import SparkSession

ENTRY = "entry-"


class CommitLog:
    """The entries below ``path``, numbered from 1."""

    def __init__(self, spark: SparkSession, path: str):
        self._jvm, self._gateway = spark.sparkContext._jvm, spark.sparkContext._gateway
        self._conf = spark.sparkContext._jsc.hadoopConfiguration()
        self.path = path.rstrip("/")

    def _at(self, name: str = ""):
        path = self._jvm.org.apache.hadoop.fs.Path(f"{self.path}/{name}".rstrip("/"))
        return path, path.getFileSystem(self._conf)

    def entries(self) -> list[str]:
        """The folders committed so far, in order."""
        path, files = self._at()
        if not files.exists(path):
            return []
        names = sorted(s.getPath().getName() for s in files.listStatus(path))
        return [self._read(name) for name in names if name.startswith(ENTRY)]

    def latest(self) -> tuple[int, str | None]:
        """The number of the last entry and its folder; 0 and None before the first."""
        path, files = self._at()
        names = [s.getPath().getName() for s in files.listStatus(path)] if files.exists(path) else []
        last = max((name for name in names if name.startswith(ENTRY)), default=None)
        return (0, None) if last is None else (int(last.removeprefix(ENTRY)), self._read(last))

    def _read(self, name: str) -> str:
        path, files = self._at(name)
        stream = files.open(path)
        try:
            return self._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
        finally:
            stream.close()

    def commit(self, number: int, folder: str) -> bool:
        """Makes entry ``number`` name ``folder``; False if another job made that entry."""
        name, waiting = f"{ENTRY}{number:012d}", f"waiting-{uuid.uuid4().hex}"
        path, files = self._at(waiting)
        stream = files.create(path)
        stream.write(folder.encode())
        stream.close()
        if files.getUri().getScheme() == "file":
            # Here only a link is refused when its name exists; a rename would replace the entry.
            local = unquote(urlparse(path.toUri().toString()).path)
            try:
                os.link(local, os.path.join(os.path.dirname(local), name))
                return True
            except FileExistsError:
                return False
            finally:
                os.unlink(local)
        context = self._jvm.org.apache.hadoop.fs.FileContext.getFileContext(files.getUri(), self._conf)
        no_options = self._gateway.new_array(getattr(self._jvm.org.apache.hadoop.fs, "Options$Rename"), 0)
        try:
            context.rename(path, self._at(name)[0], no_options)
            return True
        except Exception as error:
            files.delete(path, False)
            if "FileAlreadyExistsException" in str(error):
                return False
            raise

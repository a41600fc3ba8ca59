"""Stored tables and models in versions that never change once they are complete.

Every save goes to a new folder. A mark of the same name, created when all files are
written, makes it the current version. So whoever reads an earlier version goes on
reading it, and a save that stops half-way leaves the current version as it was.
Old versions stay until a retention policy removes them.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import SparkSession


class Versions:
    """The versions of one table or model, in folders below ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root.rstrip("/")

    def _place(self, path: str):
        place = self.spark._jvm.org.apache.hadoop.fs.Path(path)
        return place.getFileSystem(self.spark._jsc.hadoopConfiguration()), place

    def new(self) -> str:
        """The path of a folder for a new version, which nobody reads before ``publish``."""
        return f"{self.root}/{uuid.uuid4().hex}"

    def publish(self, path: str) -> str:
        """Make the complete version at ``path`` the current one."""
        fs, mark = self._place(f"{self.root}/_complete/{time.time_ns():020d}-{path.rsplit('/', 1)[1]}")
        fs.create(mark, False).close()
        return path

    def all(self) -> list[str]:
        """Paths of the complete versions, the latest last."""
        fs, marks = self._place(f"{self.root}/_complete")
        names = sorted(s.getPath().getName() for s in fs.listStatus(marks)) if fs.exists(marks) else []
        return [f"{self.root}/{n.partition('-')[2]}" for n in names]

    def current(self) -> str | None:
        """The path of the latest complete version, if there is one."""
        return (self.all() or [None])[-1]

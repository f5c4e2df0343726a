"""Directory and marker file utilities built on the Hadoop FileSystem API."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator
from dataclasses import dataclass

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession

READY_MARKER = "_READY"
APPLIED_MARKER = "_APPLIED"


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def list_children(spark: SparkSession, path: str) -> Iterator[str]:
    """Yield the names of a directory's immediate children, if it exists, skipping those hidden from Spark readers."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    if fs.exists(hadoop_path):
        statuses = fs.listStatusIterator(hadoop_path)
        while statuses.hasNext():
            name = statuses.next().getPath().getName()
            if not name.startswith(("_", ".")):
                yield name


def mkdirs(spark: SparkSession, path: str) -> None:
    """Create a directory if it does not exist."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    fs.mkdirs(hadoop_path)


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty file."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    fs.createNewFile(hadoop_path)


@dataclass(frozen=True)
class StagingArea:
    """A directory of staged changes. A change is pending when it is fully staged but not yet fully applied."""

    spark: SparkSession
    path: str

    def run(self, stage: Callable[[str], None], apply: Callable[[str], None]) -> None:
        """Stage a change in a new directory, apply it, then delete the directory. On failure, the directory is kept."""
        staging_dir = f"{self.path}/{uuid.uuid4().hex}"
        fs, hadoop_path = _resolve_hadoop_path(self.spark, staging_dir)
        _, marker_path = _resolve_hadoop_path(
            self.spark, f"{staging_dir}/{READY_MARKER}"
        )
        fs.mkdirs(hadoop_path)
        stage(staging_dir)
        fs.createNewFile(marker_path)
        apply(staging_dir)
        # Delete the marker first so a partially deleted directory is never mistaken for a fully staged change.
        fs.delete(marker_path, False)
        fs.delete(hadoop_path, True)

    def pending(self) -> str | None:
        """Return the directory of a fully staged change that has not been fully applied, if any."""
        for name in list_children(self.spark, self.path):
            path = f"{self.path}/{name}"
            if exists(self.spark, f"{path}/{READY_MARKER}") and not exists(
                self.spark, f"{path}/{APPLIED_MARKER}"
            ):
                return path
        return None

    def finish(self, apply: Callable[[str], None]) -> None:
        """Apply the pending change, if any, and mark it applied. Its directory is kept, as an earlier run owns it."""
        staging_dir = self.pending()
        if staging_dir is not None:
            apply(staging_dir)
            touch(self.spark, f"{staging_dir}/{APPLIED_MARKER}")


def _resolve_hadoop_path(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path

"""A file-based table with a fixed schema and partition layout, readable by any Spark reader.

Only one writer at a time is supported. Plain files are not transactional, so a change that replaces existing
rows is first written in full to a staging directory; a failure during staging leaves the table unchanged. If
the job fails while applying the staged copy, reads use that copy and the next write completes the change, so
no rows are lost or duplicated.
"""

from __future__ import annotations

import logging
import uuid
from collections.abc import Callable, Iterable, Sequence
from contextlib import AbstractContextManager, nullcontext
from dataclasses import dataclass, replace
from datetime import date

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from quoteflow.schemas import Schema, to_ddl
from quoteflow.session import checkpoint_rows, checkpoint_with_metrics, defaulting
from quoteflow.sources import folders

log = logging.getLogger(__name__)

# A date or an epoch hour.
PartitionValue = date | int

FILE_FORMATS = ("parquet", "orc", "json")
LISTING_TASKS_SETTING = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
TIMESTAMP_TYPE_SETTING = "spark.sql.parquet.outputTimestampType"

_ESCAPE_SUFFIX = "~"
# Marks a staged change as a full table overwrite rather than an overwrite of only the staged partitions.
_WHOLE = "_WHOLE"
_WRITE_OPTIONS = {
    "mapreduce.fileoutputcommitter.marksuccessfuljobs": "true",
    # Avoid the .crc sidecar files that Hadoop writes on local file systems. Parquet has its own checksums.
    "fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    "fs.file.impl.disable.cache": "true",
}


@dataclass(frozen=True)
class Table:
    """A table stored as files under ``path``, optionally partitioned by ``part_column``.

    ``subfolder_column`` subpartitions by a string column, and ``sort_by`` sorts rows within each file to enable
    data skipping. Spark's default Parquet timestamp encoding has no statistics; ``time_statistics`` selects one
    that does, unless an encoding is already configured on the session.
    """

    spark: SparkSession
    path: str
    schema: Schema
    part_column: str | None = None
    subfolder_column: str | None = None
    sort_by: Sequence[str] = ()
    file_format: str = "parquet"
    time_statistics: bool = False

    def __post_init__(self) -> None:
        if self.file_format not in FILE_FORMATS:
            raise ValueError(
                f"A table is plain files in one of {FILE_FORMATS}, not {self.file_format}."
            )

    def exists(self) -> bool:
        """Return whether the table directory or a pending staged change exists."""
        return folders.exists(self.spark, self.path) or self._unfinished() is not None

    def parts(self) -> set[PartitionValue]:
        """Return the partition values from directory names alone, including emptied and pending partitions."""
        staged = self._unfinished()
        return self._parts() | staged._parts() if staged else self._parts()

    def is_complete(self) -> bool:
        """Return whether the table's initial write completed."""
        return (
            folders.exists(self.spark, f"{self.path}/_SUCCESS")
            or self._unfinished() is not None
        )

    def read(self, parts: Iterable[PartitionValue] | None = None) -> DataFrame:
        """Read the table with its declared schema. If given, ``parts`` limits file listing to those partitions."""
        staged = self._unfinished()
        if staged is None or staged._is_whole():
            return (staged or self)._stored(parts)
        partitions = self.parts() if parts is None else set(parts)
        return staged._stored(partitions).unionByName(
            self._stored(partitions - staged._parts())
        )

    def read_or_empty(self, parts: Iterable[PartitionValue] | None = None) -> DataFrame:
        """Like :meth:`read`, but return an empty DataFrame if the table does not exist."""
        return self.read(parts) if self.exists() else self._no_rows()

    def read_stream(self, max_files: int | None = None) -> DataFrame:
        """Read an append-only table as a stream, with at most ``max_files`` new files per micro-batch."""
        reader = self.spark.readStream.format(self.file_format).schema(
            to_ddl(self.schema)
        )
        if max_files:
            reader = reader.option("maxFilesPerTrigger", max_files)
        return self._restored(reader.load(self.path))

    def files(self) -> DataFrame:
        """List a partitioned table's data files (partition, ``file_path``, ``file_size``) without opening them."""
        listing = self.spark.read.format("binaryFile").load(self.path)
        partition = F.regexp_extract("path", f".*/{self.part_column}=([^/]+)/", 1).cast(
            self.schema[self.part_column]
        )
        return listing.select(partition, "path", "length").toDF(
            self.part_column, "file_path", "file_size"
        )

    def parts_of(self, df: DataFrame) -> list[PartitionValue] | None:
        """Return the sorted, distinct partition values in ``df``, or ``None`` for an unpartitioned table."""
        if self.part_column is None:
            return None
        return sorted(
            partition
            for (partition,) in df.select(self.part_column).distinct().collect()
        )

    def checkpoint_with_parts(
        self, df: DataFrame
    ) -> tuple[DataFrame, list[PartitionValue] | None]:
        """Checkpoint ``df`` and collect its partition values (see :meth:`parts_of`) in the same pass."""
        if self.part_column is None:
            return checkpoint_rows(df), None
        df, metrics = checkpoint_with_metrics(df, parts=F.collect_set(self.part_column))
        return df, sorted(metrics["parts"])

    def append(self, df: DataFrame, *, spread: bool = True) -> None:
        """Append ``df`` as new files. Disable ``spread`` to avoid a shuffle if it is already clustered by partition."""
        self._before_partial_write()
        self._write(self._spread(df, spread), "append")

    def overwrite(self, df: DataFrame, *, spread: bool = True) -> int:
        """Overwrite the entire table, regardless of its existing layout, and return the number of rows written."""
        self.finish_staged_change()
        observation = Observation()
        df = self._spread(df, spread).observe(observation, F.count("*").alias("rows"))

        def stage(staging_dir: str) -> None:
            try:
                replace(self, path=staging_dir)._write(df, "append")
            except Exception:
                log.error("Replacing %s failed; it keeps its old rows", self.path)
                raise
            folders.touch(self.spark, f"{staging_dir}/{_WHOLE}")

        if self.is_complete():
            self._staging.run(stage, self._apply)
        else:
            self._write(df, "overwrite")
        return observation.get["rows"]

    def rewrite(
        self,
        df: DataFrame,
        parts: Sequence[PartitionValue] | None = None,
        *,
        spread: bool = True,
        verify: Callable[[DataFrame], None] | None = None,
    ) -> None:
        """Overwrite the given partitions, or an entire unpartitioned table. ``df`` may read from the table itself.

        Partitions outside ``parts`` are untouched, and those in ``parts`` with no rows in ``df`` are truncated. With
        ``spread`` disabled, the partitioning of ``df`` determines the output files. If ``verify`` raises on the staged
        rows, the change is aborted; if it raises on the applied rows, the staged copy remains authoritative.
        """
        if (parts is None) != (self.part_column is None):
            raise ValueError(
                "Name the parts to rewrite if, and only if, the table has a part column."
            )
        self._before_partial_write()
        if parts is not None and not parts:
            return

        def stage(staging_dir: str) -> None:
            staged = replace(self, path=staging_dir)
            staged._write(self._spread(df, spread), "append")
            written_partitions = staged._parts()
            if not written_partitions <= set(parts or ()):
                raise ValueError(
                    f"Some rows for {self.path} lie outside the parts to rewrite."
                )
            for partition in set(parts or ()) - written_partitions:
                folders.mkdirs(self.spark, staged._part_folder(partition))
            if verify:
                verify(staged._stored())

        def apply(staging_dir: str) -> None:
            self._apply(staging_dir)
            if verify:
                verify(self._stored(parts))

        self._staging.run(stage, apply)

    def upsert(self, df: DataFrame, keys: Sequence[str]) -> None:
        """Upsert ``df``, replacing all existing rows that match on ``keys``. A key must not move between partitions."""
        df, partitions = self.checkpoint_with_parts(df.select(*self.schema))
        unmatched = self.read_or_empty(partitions).join(df, list(keys), "left_anti")
        self.rewrite(unmatched.unionByName(df), partitions)

    def finish_staged_change(self) -> None:
        """Complete a change that an earlier run staged but did not finish."""
        self._staging.finish(self._apply)

    @property
    def _folder_columns(self) -> list[str]:
        return [name for name in (self.part_column, self.subfolder_column) if name]

    @property
    def _compression(self) -> dict[str, str]:
        """Use zstd for Parquet unless the session sets a codec. Skip subpartitions: small files gain little."""
        if self.file_format != "parquet" or self.subfolder_column:
            return {}
        return {
            "compression": self.spark.conf.get(
                "spark.sql.parquet.compression.codec", "zstd"
            )
        }

    @property
    def _staging(self) -> folders.StagingArea:
        return folders.StagingArea(self.spark, f"{self.path.rstrip('/')}.staged")

    def _time_encoding(self, spark: SparkSession) -> AbstractContextManager[None]:
        return (
            defaulting(spark, TIMESTAMP_TYPE_SETTING, "TIMESTAMP_MICROS")
            if self.time_statistics
            else nullcontext()
        )

    def _part_folder(self, partition: PartitionValue) -> str:
        return f"{self.path}/{self.part_column}={partition}"

    def _parts(self) -> set[PartitionValue]:
        if self.part_column is None:
            return set()
        prefix = f"{self.part_column}="
        parse = date.fromisoformat if self.schema[self.part_column] == "date" else int
        names = folders.list_children(self.spark, self.path)
        return {
            parse(name.removeprefix(prefix))
            for name in names
            if name.startswith(prefix)
        }

    def _no_rows(self) -> DataFrame:
        columns = [
            f"CAST(NULL AS {dtype}) AS `{name}`" for name, dtype in self.schema.items()
        ]
        return self.spark.range(1).selectExpr(*columns).limit(0)

    def _unfinished(self) -> Table | None:
        staging_dir = self._staging.pending()
        return None if staging_dir is None else replace(self, path=staging_dir)

    def _is_whole(self) -> bool:
        return self.part_column is None or folders.exists(
            self.spark, f"{self.path}/{_WHOLE}"
        )

    def _apply(self, staging_dir: str) -> None:
        """Apply a staged change to the table. This operation is idempotent."""
        staged = replace(self, path=staging_dir)
        if staged._is_whole():
            self._write(staged._stored(), "overwrite")
            return
        for partition in staged._parts() & self._parts():
            # Dynamic partition overwrite only replaces the leaf partitions that receive rows.
            if self.subfolder_column or not any(
                folders.list_children(self.spark, staged._part_folder(partition))
            ):
                self._empty_part(partition)
        self._write(staged._stored(), "overwrite", only_given_parts=True)

    def _before_partial_write(self) -> None:
        """Complete any pending change and reject mixed partition layouts, which would make the table unreadable."""
        self.finish_staged_change()
        entries = (
            name
            for p in self._parts()
            for name in folders.list_children(self.spark, self._part_folder(p))
        )
        entry = next(entries, None)
        if entry and ("=" in entry) != bool(self.subfolder_column):
            raise ValueError(
                f"{self.path} is stored in another layout; open it in that one, or overwrite it."
            )

    def _empty_part(self, partition: PartitionValue) -> None:
        schema = {
            name: dtype
            for name, dtype in self.schema.items()
            if name != self.part_column
        }
        partition_table = replace(
            self, path=self._part_folder(partition), schema=schema, part_column=None
        )
        partition_table._write(partition_table._no_rows(), "overwrite")

    def _stored(self, parts: Iterable[PartitionValue] | None = None) -> DataFrame:
        reader = self.spark.read.format(self.file_format).schema(to_ddl(self.schema))
        # Cap listing parallelism; Spark would otherwise launch one task per directory.
        with defaulting(
            self.spark,
            LISTING_TASKS_SETTING,
            self.spark.sparkContext.defaultParallelism,
        ):
            if parts is None:
                return self._restored(reader.load(self.path))
            paths = [
                self._part_folder(partition)
                for partition in sorted(self._parts().intersection(parts))
            ]
            return (
                self._restored(reader.load(paths, basePath=self.path))
                if paths
                else self._no_rows()
            )

    def _restored(self, df: DataFrame) -> DataFrame:
        if self.subfolder_column:
            df = df.withColumn(
                self.subfolder_column,
                _unescape_partition_value(F.col(self.subfolder_column)),
            )
        return df.select(*self.schema)

    def _spread(self, df: DataFrame, enabled: bool) -> DataFrame:
        """Rebalance by partition columns to avoid small files, while still splitting large partitions across tasks."""
        return (
            df.select(*self.schema).hint("rebalance", *self._folder_columns)
            if enabled
            else df
        )

    def _write(self, df: DataFrame, mode: str, only_given_parts: bool = False) -> None:
        df = df.selectExpr(
            *(
                f"CAST(`{name}` AS {dtype}) AS `{name}`"
                for name, dtype in self.schema.items()
            )
        )
        if self.subfolder_column:
            df = df.withColumn(
                self.subfolder_column,
                _escape_partition_value(F.col(self.subfolder_column)),
            )
        if self.sort_by:
            df = df.sortWithinPartitions(
                *dict.fromkeys([*self._folder_columns, *self.sort_by])
            )
        writer = (
            df.write.format(self.file_format)
            .mode(mode)
            .partitionBy(*self._folder_columns)
            .option(
                "partitionOverwriteMode", "dynamic" if only_given_parts else "static"
            )
            .options(**_WRITE_OPTIONS, **self._compression)
            # With the default attempt ID, a commit would also publish files left behind by a killed job.
            .option("mapreduce.job.application.attempt.id", uuid.uuid4().int % 2**31)
        )
        with self._time_encoding(df.sparkSession):
            writer.save(self.path)


def _escape_partition_value(col: Column) -> Column:
    """Append an escape suffix to partition values that Spark would read back as null or skip entirely."""
    is_unsafe = (
        col.isin("", "__HIVE_DEFAULT_PARTITION__")
        | col.endswith("._COPYING_")
        | col.endswith(_ESCAPE_SUFFIX)
    )
    return F.when(is_unsafe, F.concat(col, F.lit(_ESCAPE_SUFFIX))).otherwise(col)


def _unescape_partition_value(col: Column) -> Column:
    return F.when(
        col.endswith(_ESCAPE_SUFFIX), F.left(col, F.length(col) - 1)
    ).otherwise(col)

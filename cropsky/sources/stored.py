"""Tables with atomic appends and overwrites on a plain file system.

Overwriting a folder in place loses data if the job fails midway. Instead, every write goes to a
new numbered subfolder and is committed once Spark writes its ``_SUCCESS`` marker, so readers never
see a partial write. Concurrent writers are not supported.
"""

import re
from collections.abc import Iterable, Mapping, Sequence
from itertools import repeat
from operator import attrgetter
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.functions import col, inline, lit, pmod, xxhash64

from cropsky.folders import (
    SUCCESS_MARKER_OPTIONS,
    SUCCESS_MARKER,
    ManagedFolder,
    list_paths,
    read_text_file,
    write_note,
)

APPEND = "append"
REPLACE = "replace"
REPLACE_PARTITIONS = "partitions"
REPLACE_PERIODS = "periods"
SPATIAL_BUCKETS_SETTING = "spark.cropsky.placeBuckets"
CORES_PER_SPATIAL_BUCKET = 8

_WRITE_DIR_PATTERN = re.compile(r"/write=(\d+)-([a-z]+)-([\w.-]*)$")
_LIVE_PARTS = "_live_parts"


class WriteLogEntry(NamedTuple):
    """A single write to a table, stored in its own subfolder."""

    number: int
    mode: str
    label: str
    path: str


class SpatialBucketSpec(NamedTuple):
    """Hash bucketing within each partition, so that a localized update rewrites little data.

    Rows with the same ``key`` share a bucket. The bucket count is fixed on the table's first
    write. It comes from ``SPATIAL_BUCKETS_SETTING`` if set, and otherwise scales with the cluster
    size, with a minimum of ``fewest``.
    """

    key: Column
    fewest: int


class _PartitionSegment(NamedTuple):
    """The data that one write added to one partition."""

    write: WriteLogEntry
    partition: str

    @property
    def path(self) -> str:
        return self.write.path + self.partition

    @property
    def period(self) -> str:
        return self.partition.split("/place=")[0]


class WriteLog:
    """Commit log of a table, with one numbered subfolder per write."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder
        self.own_folders: dict[int, ManagedFolder] = {}

    def finished(self) -> list[WriteLogEntry]:
        """Return the committed writes, oldest first."""
        return self._list(f"/{SUCCESS_MARKER}")

    def labels(self) -> list[str]:
        """Return the labels of the committed writes, oldest first."""
        return [write.label for write in self.finished()]

    def has(self, label: str) -> bool:
        """Return whether a write with this label was committed, so a restarted job can skip it."""
        return label in self.labels()

    def latest_path(self) -> str:
        """Return the path of the latest committed write."""
        writes = self.finished()
        if not writes:
            raise FileNotFoundError(f"{self.folder} holds no finished write")
        return writes[-1].path

    def save(self, writer: DataFrameWriter, mode: str, label: str = "rows") -> None:
        """Save the output of ``writer`` to the next numbered subfolder."""
        version = max((write.number for write in self._list("")), default=0) + 1
        subfolder = f"/write={version:06d}-{mode}-{label}"
        if not _WRITE_DIR_PATTERN.match(subfolder):
            raise ValueError(f"{label!r} cannot be part of a folder name")
        self.own_folders[version] = ManagedFolder(self.spark, self.folder + subfolder)
        writer.options(**SUCCESS_MARKER_OPTIONS).save(self.folder + subfolder)

    def _list(self, suffix: str) -> list[WriteLogEntry]:
        paths = list_paths(self.spark, f"{self.folder}/write=*{suffix}")
        matches = (
            _WRITE_DIR_PATTERN.search(path.removesuffix(suffix)) for path in paths
        )
        return sorted(
            WriteLogEntry(int(m[1]), m[2], m[3], m.string) for m in matches if m
        )


class StoredTable:
    """A Parquet table backed by a ``WriteLog``.

    Args:
        schema: The table schema as a DDL string.
        partitions: Maps each partition column to the expression that derives it. Partition values
            must be non-null integers or strings without special characters.
        places: Optional spatial bucketing within each partition. Rows are then rebalanced before
            writing, so that tasks do not each write a small file to every bucket. Pass
            ``gathered=True`` to a write to skip that shuffle when each task already holds only a
            few table partitions.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        schema: str,
        partitions: Mapping[str, Column] | None = None,
        places: SpatialBucketSpec | None = None,
    ):
        self.log = WriteLog(spark, folder)
        self._spark = spark
        self.partitions = dict(partitions or {})
        self._buckets_note = f"{folder}/_place_buckets"
        self._buckets = places and self._place_buckets(places.fewest)
        if places:
            self.partitions["place"] = pmod(xxhash64(places.key), self._buckets)
        self._empty = create_empty_df(spark, schema)
        self._layout = self._empty.withColumns(self.partitions).schema
        self._replaced: list[_PartitionSegment] = []

    def read(self) -> DataFrame:
        """Read the current snapshot of the table."""
        return self._read(self._live_parts())

    def read_write(self, label: str) -> DataFrame:
        """Read the current rows that were written with this label."""
        return self._read(
            [segment for segment in self._live_parts() if segment.write.label == label]
        )

    def read_last_write(self) -> DataFrame:
        """Read the rows of the latest non-empty write."""
        segments = self._live_parts()
        return self._read(
            [segment for segment in segments if segment.write == segments[-1].write]
        )

    def read_partitions_of(self, rows: DataFrame) -> DataFrame:
        """Read only the partitions that ``rows`` would be written to."""
        segments = self._live_parts()
        if not segments:
            return self._empty
        # Collects only one row per partition to the driver, regardless of the input size.
        partition_values = rows.select(*self.partitions.values()).distinct().collect()
        affected_partitions = {self._partition_path(row) for row in partition_values}
        return self._read(
            [
                segment
                for segment in segments
                if segment.partition in affected_partitions
            ]
        )

    def read_appended_partitions(self) -> DataFrame:
        """Read the partitions that have been appended to since they were last overwritten."""
        segments = self._live_parts()
        appended_partitions = {
            segment.partition for segment in segments if segment.write.mode == APPEND
        }
        return self._read(
            [
                segment
                for segment in segments
                if segment.partition in appended_partitions
            ]
        )

    def append(
        self, rows: DataFrame, label: str = "rows", gathered: bool = False
    ) -> None:
        """Append rows, matching columns by name."""
        self._save(rows, APPEND, label, gathered)

    def replace(
        self, rows: DataFrame, label: str = "rows", gathered: bool = False
    ) -> None:
        """Overwrite the table with ``rows``. Use ``replace(read())`` to compact small writes."""
        self._save(rows, REPLACE, label, gathered)

    def replace_partitions(
        self, rows: DataFrame, label: str = "rows", gathered: bool = False
    ) -> None:
        """Overwrite only the partitions present in ``rows`` (dynamic partition overwrite)."""
        self._save(rows, REPLACE_PARTITIONS, label, gathered)

    def replace_periods(self, rows: DataFrame, label: str = "rows") -> None:
        """Like ``replace_partitions``, but also replace spatial buckets absent from ``rows``."""
        self._save(rows, REPLACE_PERIODS, label)

    def expire(self) -> None:
        """Delete the partition folders that this instance wrote and later replaced.

        DataFrames that were read before the replacement can no longer be evaluated afterwards.
        """
        for segment in self._replaced:
            if segment.partition and segment.write.number in self.log.own_folders:
                self.log.own_folders[segment.write.number].remove(segment.partition)
        self._replaced = []

    def obsolete_folders(self) -> list[str]:
        """Return the folders of superseded Parquet files, for the table's owner to clean up."""
        live_segments = set(self._live_parts())
        segments = (
            segment
            for write in self.log.finished()
            for segment in self._parts_of(write)
        )
        return [segment.path for segment in segments if segment not in live_segments]

    def _place_buckets(self, min_buckets: int) -> int:
        stored_count = read_text_file(self._spark, self._buckets_note)
        if not stored_count and self.log.finished():
            raise ValueError(
                f"{self.log.folder} holds a table that is not split by place"
            )
        default_count = (
            self._spark.sparkContext.defaultParallelism // CORES_PER_SPATIAL_BUCKET
        )
        return int(
            stored_count
            or self._spark.conf.get(SPATIAL_BUCKETS_SETTING, None)
            or max(min_buckets, default_count)
        )

    def _save(
        self, rows: DataFrame, mode: str, label: str, gathered: bool = False
    ) -> None:
        columns = (col(field.name).cast(field.dataType) for field in self._empty.schema)
        rows = rows.select(*columns).withColumns(self.partitions)
        if self._buckets:
            rows = rows if gathered else rows.hint("rebalance", *self.partitions)
            if not read_text_file(self._spark, self._buckets_note):
                write_note(self._spark, self._buckets_note, str(self._buckets))
        previous_segments = self._live_parts()
        self.log.save(
            rows.write.format("parquet").partitionBy(*self.partitions), mode, label
        )
        write = self.log.finished()[-1]
        live_segments = self._after(previous_segments, write)
        self._replaced += set(previous_segments).difference(live_segments)
        manifest = "".join(
            f"{segment.write.number} {segment.partition}\n" for segment in live_segments
        )
        write_note(self._spark, f"{write.path}/{_LIVE_PARTS}", manifest)

    def _partition_path(self, values: Iterable[object]) -> str:
        return "".join(
            f"/{name}={value}" for name, value in zip(self.partitions, values)
        )

    def _parts_of(self, write: WriteLogEntry) -> list[_PartitionSegment]:
        paths = list_paths(self._spark, write.path + self._partition_path(repeat("*")))
        return [
            _PartitionSegment(write, path.removeprefix(write.path)) for path in paths
        ]

    def _after(
        self, live_segments: Sequence[_PartitionSegment], write: WriteLogEntry
    ) -> list[_PartitionSegment]:
        """Return the live segments after applying ``write``, oldest first."""
        new_segments = self._parts_of(write)
        if write.mode == REPLACE:
            return new_segments
        overwrite_key = attrgetter(
            "period" if write.mode == REPLACE_PERIODS else "partition"
        )
        replaced_keys = (
            set() if write.mode == APPEND else set(map(overwrite_key, new_segments))
        )
        return [
            segment
            for segment in live_segments
            if overwrite_key(segment) not in replaced_keys
        ] + new_segments

    def _live_parts(self) -> list[_PartitionSegment]:
        return self._live_after(self.log.finished())

    def _live_after(self, writes: Sequence[WriteLogEntry]) -> list[_PartitionSegment]:
        """Read the live segments from the last write's manifest, or replay the log if it has none.

        The manifest is only missing if the job was interrupted after committing the write.
        """
        if not writes:
            return []
        manifest = read_text_file(self._spark, f"{writes[-1].path}/{_LIVE_PARTS}")
        if manifest is None:
            return self._after(self._live_after(writes[:-1]), writes[-1])
        writes_by_version = {str(write.number): write for write in writes}
        entries = (line.split(" ") for line in manifest.splitlines())
        return [
            _PartitionSegment(writes_by_version[version], partition)
            for version, partition in entries
        ]

    def _read(self, segments: list[_PartitionSegment]) -> DataFrame:
        if not segments:
            return self._empty
        reader = self._spark.read.schema(self._layout).option(
            "basePath", self.log.folder
        )
        return reader.parquet(*(segment.path for segment in segments)).select(
            *self._empty.columns
        )


def create_empty_df(spark: SparkSession, schema: str) -> DataFrame:
    """Create an empty DataFrame that the optimizer can prune from unions and joins."""
    return (
        spark.range(0)
        .select(inline(lit(None).cast(f"array<struct<{schema}>>")))
        .limit(0)
    )


def publish(
    rows: DataFrame, folder: str, partition_by: tuple[str, ...] = ()
) -> DataFrame:
    """Write ``rows`` as a new version of a result table, and return that version read back."""
    log = WriteLog(rows.sparkSession, folder)
    log.save(rows.write.format("parquet").partitionBy(*partition_by), REPLACE)
    published_df = rows.sparkSession.read.schema(rows.schema).parquet(log.latest_path())
    return published_df.select(*rows.columns)


def read_published(spark: SparkSession, folder: str) -> DataFrame:
    """Read the latest version that ``publish`` wrote to a folder."""
    return spark.read.parquet(WriteLog(spark, folder).latest_path())

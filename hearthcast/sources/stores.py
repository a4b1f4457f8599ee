"""Parquet tables that jobs write to across multiple runs or batches."""

import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from hearthcast.frames import from_records
from hearthcast.sources.storage import make_folder, glob_paths, write_table, write_text

COMPLETION_MARKER = "_COMPLETE"
PARTS_PER_BUNDLE = 100


@dataclass(frozen=True)
class OverwriteTable:
    """A table that is fully overwritten on every write."""

    spark: SparkSession
    folder: str

    def read(self) -> DataFrame:
        return self.spark.read.parquet(self.folder)

    def replace(self, rows: DataFrame) -> None:
        write_table(rows, self.folder)


@dataclass(frozen=True)
class PartitionedTable:
    """A table partitioned by ``key`` and written with dynamic partition overwrite."""

    spark: SparkSession
    folder: str
    schema: str
    key: tuple[str, ...]

    @property
    def _columns(self) -> list[str]:
        return StructType.fromDDL(self.schema).names

    def read(self) -> DataFrame:
        make_folder(self.spark, self.folder)
        return (
            self.spark.read.schema(self.schema)
            .parquet(self.folder)
            .select(*self._columns)
        )

    def replace(self, rows: DataFrame) -> None:
        """Overwrite the partitions present in ``rows``, leaving all others untouched."""
        num_partitions = self.spark.sparkContext.defaultParallelism
        (
            rows.select(*self._columns)
            .repartition(num_partitions, *self.key)
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .parquet(self.folder, partitionBy=list(self.key))
        )


@dataclass(frozen=True)
class AppendTable:
    """An append-only table of immutable parts. A part is committed once its completion marker is written.

    Every attempt writes to a new folder, so partial output from an interrupted attempt is ignored.
    There must be only one writer at a time, and it must append parts in ascending order.

    Every hundred parts are compacted into one bundle, which is read instead, so scans don't accumulate a
    stream's many small files. Compacted parts are no longer needed and can safely be deleted.
    """

    spark: SparkSession
    folder: str
    schema: str

    def _complete(self, kind: str) -> dict[int, str]:
        """Return the folders of committed parts or bundles by number. A bundle takes the number of its last part."""
        markers = glob_paths(self.spark, f"{self.folder}/{kind}-*/{COMPLETION_MARKER}")
        return {
            int(marker.rsplit("-", 2)[1]): marker.removesuffix(f"/{COMPLETION_MARKER}")
            for marker in markers
        }

    def _contents(self) -> tuple[dict[int, str], dict[int, str]]:
        """Return the bundles and the parts that have not been compacted yet."""
        bundles = self._complete("bundle")
        last_compacted_no = max(bundles, default=-1)
        return bundles, {
            part_no: path
            for part_no, path in self._complete("part").items()
            if part_no > last_compacted_no
        }

    def _write(self, kind: str, part_no: int, rows: DataFrame) -> str:
        folder = f"{self.folder}/{kind}-{part_no:08d}-{uuid.uuid4().hex[:8]}"
        rows.write.parquet(folder)
        write_text(self.spark, f"{folder}/{COMPLETION_MARKER}", "")
        return folder

    def last_part(self) -> int | None:
        bundles, uncompacted_parts = self._contents()
        return max(bundles | uncompacted_parts, default=None)

    def append(self, part_no: int, rows: DataFrame) -> None:
        """Append ``rows`` as part ``part_no``. Idempotent, so a replayed batch adds no duplicates."""
        bundles, uncompacted_parts = self._contents()
        if part_no > max(bundles | uncompacted_parts, default=-1):
            uncompacted_parts[part_no] = self._write("part", part_no, rows)
        if len(uncompacted_parts) >= PARTS_PER_BUNDLE:
            self._write(
                "bundle",
                max(uncompacted_parts),
                self.spark.read.parquet(*uncompacted_parts.values()).hint("rebalance"),
            )

    def read(self) -> DataFrame:
        bundles, uncompacted_parts = self._contents()
        if not bundles | uncompacted_parts:
            return from_records(self.spark, [], self.schema)
        return self.spark.read.schema(self.schema).parquet(
            *(bundles | uncompacted_parts).values()
        )

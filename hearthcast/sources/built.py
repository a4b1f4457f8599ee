"""Persisted lookup tables maintained by the build jobs and streaming queries."""

from collections.abc import Iterator
from contextlib import AbstractContextManager, contextmanager, nullcontext
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from hearthcast.functions.climate import WEATHER_FEATURES
from hearthcast.sources.storage import exists, read_text, write_text
from hearthcast.sources.stores import AppendTable, PartitionedTable, OverwriteTable

# Config key for the build jobs' output folder. Built tables are read instead of the raw ones only when it is set.
BUILT_DIR_SETTING = "spark.hearthcast.builtDir"

# The state file holds the row count of a complete table, or else the operation in progress.
_STATE_FILE = "_STATE"
_BUILDING = "building"
_UPDATING = "updating"

Table = AppendTable | PartitionedTable | OverwriteTable

_CLIMATE = "state_code string, county string, hours bigint, " + ", ".join(
    f"{name} double" for name in WEATHER_FEATURES
)


class IncompleteTable(RuntimeError):
    """Raised when a built table may be missing rows, which would silently produce incorrect results."""


def _read_build_state(table: Table) -> str:
    path = f"{table.folder}/{_STATE_FILE}"
    return read_text(table.spark, path) if exists(table.spark, path) else _BUILDING


@contextmanager
def building(table: Table, state: str = _BUILDING) -> Iterator[None]:
    """Mark a table as incomplete while the block runs, and record its row count on success."""
    write_text(table.spark, f"{table.folder}/{_STATE_FILE}", state)
    yield
    write_text(table.spark, f"{table.folder}/{_STATE_FILE}", str(table.read().count()))


def updating(table: Table) -> AbstractContextManager:
    """Like ``building``, but for incremental updates. Never marks an unfinished build as complete."""
    return (
        nullcontext()
        if _read_build_state(table) == _BUILDING
        else building(table, _UPDATING)
    )


def read_complete_table(table: Table) -> DataFrame:
    """Read a table, validating that its build completed and that it still has the recorded row count."""
    state = _read_build_state(table)
    if not state.isdigit():
        raise IncompleteTable(
            f"{table.folder} has not finished {state}; run its job to the end"
        )
    df = table.read()
    if (row_count := df.count()) != int(state):
        raise IncompleteTable(
            f"{table.folder} was built with {state} rows but has {row_count}; build it again"
        )
    return df


@dataclass(frozen=True)
class BuiltTables:
    spark: SparkSession
    folder: str

    @property
    def current_climate(self) -> AppendTable:
        """Current climate per county, with the number of the run that added it."""
        return AppendTable(
            self.spark,
            f"{self.folder}/current_climate",
            f"gisjoin string, run_no int, {_CLIMATE}",
        )

    @property
    def live_climate(self) -> PartitionedTable:
        """Current climate per county, maintained by the readings stream. It is never complete, so no job reads it."""
        schema = f"gisjoin string, {_CLIMATE}"
        return PartitionedTable(
            self.spark, f"{self.folder}/live_climate", schema, ("state_code", "gisjoin")
        )

    @property
    def future_climate(self) -> PartitionedTable:
        """Climate from the latest file for each county and period.

        The latest file is stored even if it has no valid hours, so that an older file cannot overwrite it later.
        """
        schema = f"gisjoin string, year_range string, delivered_at timestamp, file_path string, {_CLIMATE}"
        return PartitionedTable(
            self.spark,
            f"{self.folder}/future_climate",
            schema,
            ("state_code", "gisjoin", "year_range"),
        )

    @property
    def utility_rates(self) -> OverwriteTable:
        return OverwriteTable(self.spark, f"{self.folder}/utility_rates.parquet")

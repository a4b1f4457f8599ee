"""Verify that streaming jobs match batch results regardless of micro-batch boundaries or mid-run crashes."""

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from hearthcast.plans import weather_sql
from hearthcast.sources.stores import AppendTable, PartitionedTable
from hearthcast.streaming.runner import StreamOptions
from hearthcast.streaming.weather import follow_current_weather, follow_future_weather
from tests.helpers import assert_same_rows, write_round_robin_files


@pytest.fixture
def run_with_a_crash(spark, odd_dir, tmp_path, monkeypatch):
    def run(job, table: str, sink_class: type, write_method: str):
        """Run the job three times: process one batch, crash between the second batch's write and commit, then resume."""
        rows = pq.read_table(f"{odd_dir}/{table}.parquet")
        original_write = getattr(sink_class, write_method)

        def process_shards(*shard_ids: int):
            write_round_robin_files(rows, tmp_path / "in", shard_ids, of=3)
            options = StreamOptions(files_per_batch=1, state_partitions=2)
            return job(
                spark, odd_dir, str(tmp_path / "in"), str(tmp_path / "out"), options
            )

        def write_and_crash(*args) -> None:
            original_write(*args)
            raise RuntimeError("made-up crash")

        process_shards(0)
        with monkeypatch.context() as patch, pytest.raises(
            StreamingQueryException, match="made-up crash"
        ):
            patch.setattr(sink_class, write_method, write_and_crash)
            process_shards(1)
        return process_shards(2)

    return run


def test_current_weather(run_with_a_crash, odd_db):
    climate_df = run_with_a_crash(
        follow_current_weather, "weather_hours", PartitionedTable, "replace"
    )
    assert_same_rows(climate_df, odd_db.table(weather_sql.CURRENT_CLIMATE))


def test_future_weather(run_with_a_crash, odd_db):
    climate_df = run_with_a_crash(
        follow_future_weather, "epw_lines", PartitionedTable, "replace"
    )
    assert_same_rows(climate_df, odd_db.table(weather_sql.FUTURE_CLIMATE_BY_FILE))

"""Encoded training data, materialized once and reused by every fit in a hyperparameter search."""

import math
import threading
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass
from itertools import accumulate
from typing import Any

from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, pmod, unwrap_udt, xxhash64

from hearthcast.features.encoding import FeatureEncoder
from hearthcast.operators.sizing import collect_settings
from hearthcast.sources.storage import new_scratch_path, write_table

ROWS_PER_FILE = 100_000


@dataclass(frozen=True)
class Trial:
    """A single fit on the rows of ``group`` with the given hyperparameters, excluding fold ``held_out`` if set."""

    group: int
    settings: Mapping[str, Any]
    held_out: int | None = None

    def learns_from(self) -> Column:
        return ~col("fold").eqNullSafe(lit(self.held_out))


@dataclass(frozen=True)
class LabelStats:
    """Count, minimum, maximum, mean and variance of the labels."""

    n: int
    low: float
    high: float
    mean: float
    variance: float


def assign_random_folds(n_folds: int, seed: int) -> Column:
    return pmod(xxhash64(lit(seed), lit("fold"), "bldg_id"), lit(n_folds))


class TrainingDataset:
    """Labelled training data for one or more models (groups), identified by the ``model_no`` column.

    Rows are partitioned by group in shared storage, so each fit reads only its own files and executor loss is safe.
    File assignment and row order depend only on building IDs, which makes the estimators' row sampling reproducible.
    """

    def __init__(
        self,
        train_df: DataFrame,
        encoder: FeatureEncoder,
        n_folds: int,
        seed: int,
        fold: Column | None = None,
    ):
        self.spark = train_df.sparkSession
        self.n_folds = n_folds
        self.seed = seed
        self.widths = [len(steps.features) for steps in encoder.steps]
        file_counts = [
            math.ceil(steps.n_train / ROWS_PER_FILE) for steps in encoder.steps
        ]
        self._first_files = [0, *accumulate(file_counts)]
        self._folds = []
        self._users = [0] * len(file_counts)
        self._locks = [threading.Lock() for _ in file_counts]
        if not any(file_counts):
            return

        keyed_df = (
            train_df
            if "model_no" in train_df.columns
            else train_df.withColumn("model_no", lit(0))
        )
        group = col("model_no")
        fold = assign_random_folds(n_folds, seed) if fold is None else fold
        encoded_df = (
            encoder.with_codes(keyed_df, model_no="model_no")
            .withColumn(
                "file_no",
                lit(self._first_files)[group]
                + pmod(xxhash64("bldg_id"), lit(file_counts)[group]),
            )
            .repartitionById(sum(file_counts), col("file_no").cast("int"))
            .withColumns(
                {
                    "fold": fold.cast("int"),
                    "scaled": encoder.scaled(fill_nulls=True, model_no="model_no"),
                }
            )
            .select("file_no", "model_no", "bldg_id", "scaled", "label_kwh", "fold")
            .sortWithinPartitions("file_no", "bldg_id")
        )
        self._stored = write_table(
            encoded_df, new_scratch_path(self.spark, "training-rows"), ("file_no",)
        )
        label = col("label_kwh")
        aggs = (
            count(label),
            F.min(label),
            F.max(label),
            F.sum(label),
            F.sum(label * label),
        )
        self._folds = sorted(
            collect_settings(
                self._stored.groupBy(group, "fold").agg(*aggs), "the list of folds"
            )
        )

    def leave_cores_idle(self) -> bool:
        """Return whether fitting every group, with one task per file, would use at most a third of the cores."""
        return 3 * self._first_files[-1] <= self.spark.sparkContext.defaultParallelism

    def _files_of(self, group: int) -> DataFrame:
        start, stop = self._first_files[group : group + 2]
        return self._stored.filter(f"file_no >= {start} AND file_no < {stop}")

    def of(self, group: int) -> DataFrame:
        """Return a group's rows with the ``scaled`` feature array, ``label_kwh`` and ``fold``."""
        return self._files_of(group).select("scaled", "label_kwh", "fold")

    def _decoded(self, group: int) -> DataFrame:
        return self._files_of(group).select(
            "bldg_id", array_to_vector("scaled").alias("features"), "label_kwh", "fold"
        )

    def vectors_of(self, group: int) -> DataFrame:
        """Like ``of``, plus ``bldg_id`` and the ``features`` vector. Reads from the cache inside a ``cached`` block."""
        return self._decoded(group).withColumn(
            "scaled", unwrap_udt("features")["values"]
        )

    @contextmanager
    def cached(self, group: int) -> Iterator[None]:
        """Cache a group's decoded rows once for all concurrent fits, since each fit scans them several times."""
        decoded_df = self._decoded(group)
        try:
            with self._locks[group]:
                self._users[group] += 1
                if self._users[group] == 1:
                    decoded_df.persist().count()
            yield
        finally:
            with self._locks[group]:
                self._users[group] -= 1
                if not self._users[group]:
                    decoded_df.unpersist()

    def fitted_by(self, trial: Trial) -> DataFrame:
        return self.vectors_of(trial.group).filter(trial.learns_from())

    def labels(self, trial: Trial) -> LabelStats | None:
        """Return label statistics for a trial's training rows, or None if it has none."""
        fold_stats = [
            stats
            for group, fold, *stats in self._folds
            if group == trial.group and fold != trial.held_out
        ]
        if not fold_stats:
            return None
        counts, minima, maxima, sums, sum_squares = zip(*fold_stats)
        n, mean = sum(counts), sum(sums) / sum(counts)
        return LabelStats(
            n,
            min(minima),
            max(maxima),
            mean,
            max(sum(sum_squares) / n - mean * mean, 0.0),
        )

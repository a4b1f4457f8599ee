"""Find cliques of near-duplicates without all-pairs comparison.

Jaccard and angular distances satisfy the triangle inequality, so any two items within half the distance threshold of
the same *pivot* are linked. Each item in a large bucket is compared with only one pivot, and the link count within
the resulting *clique* is derived from its size. A million near-duplicates therefore take a million comparisons.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, explode, struct

from hearthcast.llm.arrays import slice_by_size
from hearthcast.llm.frames import SLICE_BYTES, map_batches, store, materialize_lookup

# For buckets up to this size, pairwise comparison is cheaper than clique detection.
LARGE_BUCKET_ITEMS = 64

# Prevents rounding error from linking two members whose similarity is just below the threshold.
_TOLERANCE = 1e-9

Similarity = Callable[[np.ndarray, np.ndarray], np.ndarray]


def find_cliques(
    items: DataFrame,
    home_buckets: Column,
    build_similarity: Callable[[pa.Array], Similarity],
    closeness: float,
) -> DataFrame:
    """Return clique members: ``id``, ``clique`` (its minimum id) and ``links`` (total copies of the other members).

    ``items`` must be materialized, with ``id``, ``copies``, ``bytes`` and ``content``. ``home_buckets`` is each item's
    bucket array. An item joins only its pivot's clique, and only if their similarity exceeds ``closeness``.
    """
    memberships = items.select("id", explode(home_buckets).alias("bucket"))
    large_buckets = materialize_lookup(
        memberships.groupBy("bucket").count().filter(col("count") > LARGE_BUCKET_ITEMS),
        "crowds",
    )
    if large_buckets.isEmpty():
        return items.select("id", "id", "copies").toDF("id", "clique", "links").limit(0)

    def filter_by_similarity(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            for row_slice in slice_by_size(batch["bytes"].to_numpy(), SLICE_BYTES):
                rows = batch[row_slice]
                _, first_indices, pivot_indices = np.unique(
                    rows["pivot"].to_numpy(), return_index=True, return_inverse=True
                )
                similarity = build_similarity(
                    pa.concat_arrays(
                        [rows["content"], rows["pivot_content"].take(first_indices)]
                    )
                )
                is_similar = (
                    similarity(len(rows) + pivot_indices, np.arange(len(rows)))
                    >= closeness + _TOLERANCE
                )
                yield rows.select(["id", "copies", "pivot"]).filter(is_similar)

    pivot_assignments = materialize_lookup(
        _choose_pivots(memberships.join(large_buckets, "bucket")), "pivot-choices"
    )
    pivots = items.select("id", "content").toDF("pivot", "pivot_content")
    pivots = pivots.join(
        materialize_lookup(pivot_assignments.select("pivot").distinct(), "pivot-ids"),
        "pivot",
    )
    candidates = items.select("id", "copies", "bytes", "content").join(
        pivot_assignments, "id"
    )
    candidates = candidates.join(materialize_lookup(pivots, "pivots"), "pivot")
    members = store(
        map_batches(
            candidates, filter_by_similarity, "id long, copies long, pivot long"
        ),
        "clique-members",
    )
    clique_sizes = members.groupBy("pivot").agg(
        F.min("id").alias("clique"), F.sum("copies").alias("total")
    )
    cliques = members.join(
        materialize_lookup(clique_sizes, "clique-sizes"), "pivot"
    ).select("id", "clique", (col("total") - col("copies")).alias("links"))
    return materialize_lookup(cliques.filter(col("links") > 0), "cliques")


def _choose_pivots(memberships: DataFrame) -> DataFrame:
    """For each ``id``, select the most central item sharing a bucket with it, ranked by total bucket size."""
    weighted_items = memberships.groupBy("id").agg(
        F.sum("count").alias("weight"), collect_list("bucket").alias("buckets")
    )
    memberships = store(weighted_items, "crowd-members").withColumn(
        "bucket", explode("buckets")
    )
    bucket_pivots = memberships.groupBy("bucket").agg(
        F.max(struct("weight", "id")).alias("centre")
    )
    return (
        memberships.join(materialize_lookup(bucket_pivots, "centres"), "bucket")
        .groupBy("id")
        .agg(F.max("centre").id.alias("pivot"))
    )

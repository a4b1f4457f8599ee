"""Self-join documents on the Jaccard similarity of their word shingles, using a MinHash LSH forest.

Each tree (Bawa et al., 2005) assigns a document a *path* of MinHash digits, packed into one integer with the first
digit most significant. Sorted paths are the leaves of a prefix trie, and a node is a right-shifted path. The join
starts at the leaves and computes exact similarities for the documents that collide there. Those similarities give
an estimate of recall; while it is below target, the prefixes are shortened and the new candidates are verified.
"""

from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    explode,
    expr,
    floor,
    greatest,
    lit,
    octet_length,
)

from hearthcast.llm.arrays import (
    GOLDEN_GAMMA,
    matrix_to_list_array,
    factorize,
    distinct_pairs,
    mix64,
    lengths_to_offsets,
    parent_indices,
    ranges,
    run_offsets,
)
from hearthcast.llm.cliques import Similarity, find_cliques
from hearthcast.llm.frames import (
    column,
    fingerprint,
    alias_columns,
    store,
    materialize_lookup,
    make_text_udf,
)
from hearthcast.llm.links import (
    BLOCK_ITEMS,
    Verifier,
    group_by_fingerprint,
    assign_duplicate_groups,
)
from hearthcast.llm.words import Words

_SIMILARITY_STEPS = 200


@dataclass(frozen=True)
class LSHForest:
    """A forest of ``trees`` tries, each ``depth`` digits deep. Digits share 64 bits, so low thresholds need less depth."""

    trees: int = 32
    depth: int = 8
    seed: int = 0

    @property
    def digit_bits(self) -> int:
        return 64 // self.depth

    def paths(self, texts: pa.Array, shingle_words: int) -> pa.Array:
        """Compute each text's MinHash path in each tree. Every text must contain at least one word."""
        hashes, offsets = hash_shingles(texts, shingle_words)
        hashes32 = (hashes >> np.uint64(32)).astype(np.uint32)
        rng = np.random.default_rng(self.seed)
        multipliers = rng.integers(
            0, 1 << 32, self.depth * self.trees, np.uint32
        ) | np.uint32(1)
        minhashes = np.array(
            [
                np.minimum.reduceat(hashes32 * multiplier, offsets[:-1])
                for multiplier in multipliers
            ]
        )
        bits = np.uint64(self.digit_bits)
        paths = np.zeros((self.trees, len(texts)), np.uint64)
        for digits in mix64(minhashes.astype(np.uint64)).reshape(
            self.depth, self.trees, -1
        ):
            paths = (paths << bits) | (digits >> (np.uint64(64) - bits))
        return matrix_to_list_array(paths.T.view(np.int64))

    def nodes(self, prefix_len: int) -> Column:
        """Return one node key per tree, hashed from the first ``prefix_len`` digits of each entry in ``paths``."""
        shift = self.digit_bits * (self.depth - prefix_len)
        prefix_exprs = (
            f"shiftrightunsigned(paths[{tree}], {shift})" for tree in range(self.trees)
        )
        node_exprs = (
            f"xxhash64({prefix_len}, {tree}, {digits})"
            for tree, digits in enumerate(prefix_exprs)
        )
        return expr(f"array({', '.join(node_exprs)})")

    def chance(self, similarity: np.ndarray, prefix_len: int) -> np.ndarray:
        """Return the probability that two documents share a prefix of this length in at least one tree."""
        return 1 - (1 - similarity**prefix_len) ** self.trees

    def longest_prefix(
        self, similarities: np.ndarray, link_counts: np.ndarray, target_recall: float
    ) -> int:
        """Return the longest prefix length meeting ``target_recall`` for these link counts, or 1 if none does."""
        recalls = {
            n: np.average(self.chance(similarities, n), weights=link_counts)
            for n in range(1, self.depth + 1)
        }
        return max(
            (
                prefix_len
                for prefix_len, recall in recalls.items()
                if recall >= target_recall
            ),
            default=1,
        )


def cluster_by_jaccard(
    docs: DataFrame,
    threshold: float = 0.8,
    shingle_words: int = 5,
    target_recall: float = 0.9999,
    forest: LSHForest = LSHForest(),
    id_col: str = "doc_id",
    text_col: str = "text",
    block_items: int = BLOCK_ITEMS,
) -> DataFrame:
    """Cluster documents, linking only pairs whose shingle sets have a Jaccard similarity of at least ``threshold``.

    Adds ``n_links`` (number of directly linked documents, including exact duplicates), ``class_id`` (minimum id in
    the connected component) and ``kept`` (whether the document has that id). Words are split on ASCII whitespace
    and compared without normalisation; a text shorter than ``shingle_words`` forms a single shingle.

    All rows are returned. Rows with a null id, a null text or no words have no links and are kept. Rows that share
    an id are treated as one document and get the same result.
    """
    if not 0 < threshold <= 1 or shingle_words < 1:
        raise ValueError(
            "threshold must be above 0 and at most 1, and shingle_words at least 1"
        )
    text = column(text_col)
    texts_df = docs.filter(text.rlike(r"[^\x20\x09-\x0D]")).select(
        column(id_col).cast("long").alias("id"),
        *alias_columns(fingerprint(text)),
        text.alias("content"),
    )
    paths_udf = make_text_udf(
        docs.sparkSession,
        partial(forest.paths, shingle_words=shingle_words),
        "array<long>",
    )
    rows_df, items_df = group_by_fingerprint(
        texts_df.withColumn("paths", paths_udf("content")).drop("content")
    )
    items_df = store(items_df, "forest")

    # The worst case, with all links at the threshold, bounds every round's prefix length, so texts are fetched once.
    min_prefix_len = forest.longest_prefix(
        np.array([threshold]), np.ones(1), target_recall
    )
    nodes_df = items_df.select(
        "id", explode(forest.nodes(min_prefix_len)).alias("node")
    )
    shared_nodes_df = materialize_lookup(
        nodes_df.groupBy("node").count().filter(col("count") > 1).select("node"),
        "shared-nodes",
    )
    join_keys = ["id", "print_a", "print_b"]
    candidate_keys_df = items_df.join(
        nodes_df.join(shared_nodes_df, "node").select("id").distinct(), "id"
    ).select(join_keys)
    candidates_df = store(
        texts_df.join(materialize_lookup(candidate_keys_df, "crowded"), join_keys)
        .dropDuplicates(join_keys)
        .join(items_df, join_keys)
        .select(
            "id", "copies", "paths", "content", octet_length("content").alias("bytes")
        ),
        "crowded-texts",
    )

    verifier = Verifier(
        partial(jaccard_of, shingle_words=shingle_words),
        threshold,
        block_items=block_items,
    )
    cliques_df = find_cliques(
        candidates_df,
        forest.nodes(min_prefix_len),
        verifier.prepare,
        closeness=(1 + threshold) / 2,
    )
    prefix_lens, round_dfs = [forest.depth], []
    while True:
        keys = concat(*map(forest.nodes, prefix_lens[-2:]))
        round_dfs.append(
            verifier.verify(
                candidates_df.withColumn("keys", keys),
                cliques_df,
                forest.trees if round_dfs else 0,
            )
        )
        links_df = reduce(DataFrame.union, round_dfs)
        next_prefix_len = forest.longest_prefix(
            *_estimate_link_counts(links_df, forest, prefix_lens[-1], threshold),
            target_recall,
        )
        if next_prefix_len >= prefix_lens[-1]:
            return assign_duplicate_groups(
                docs, id_col, "class_id", rows_df, items_df, cliques_df, links_df
            )
        prefix_lens.append(next_prefix_len)


def _estimate_link_counts(
    links_df: DataFrame, forest: LSHForest, prefix_len: int, threshold: float
) -> tuple[np.ndarray, ...]:
    """Return similarity bins and their estimated total link counts, weighting by inverse collision probability.

    To be conservative, a document's links all count at its lowest similarity, and one is assumed at the threshold.
    """
    similarity_bin = greatest(
        floor(col("weakest") * _SIMILARITY_STEPS) / _SIMILARITY_STEPS, lit(threshold)
    )
    similarities, observed_counts = np.array(
        [
            (threshold, 1),
            *links_df.groupBy(similarity_bin).agg(F.sum("pairs")).collect(),
        ],
        float,
    ).T
    return similarities, observed_counts / forest.chance(similarities, prefix_len)


def hash_shingles(texts: pa.Array, shingle_words: int) -> tuple[np.ndarray, np.ndarray]:
    """Return a flat array of all shingle hashes in order, and each text's offset into it."""
    words = Words.split(texts)
    shingle_counts = np.maximum(words.counts - shingle_words + 1, words.counts > 0)
    # Zero padding between texts completes the single shingle of a short text.
    starts = words.offsets[:-1] + shingle_words * np.arange(len(texts))
    padded = np.zeros(len(words.starts) + shingle_words * (len(texts) + 1), np.uint64)
    padded[ranges(starts, words.counts)] = words.hashes()
    hashes = np.zeros(len(padded) - shingle_words, np.uint64)
    for shift in range(shingle_words):
        hashes *= GOLDEN_GAMMA
        hashes += padded[shift : shift + len(hashes)]
    return mix64(hashes[ranges(starts, shingle_counts)]), lengths_to_offsets(
        shingle_counts
    )


def jaccard_of(texts: pa.Array, shingle_words: int) -> Similarity:
    """Return a function that computes the exact Jaccard similarity for pairs of indices into ``texts``."""
    hashes, offsets = hash_shingles(texts, shingle_words)
    codes, vocabulary = factorize(hashes)
    text_idx, shingles = distinct_pairs(parent_indices(np.diff(offsets)), codes)
    sizes = np.bincount(text_idx, minlength=len(texts))
    offsets, left_mask = lengths_to_offsets(sizes), np.zeros(len(vocabulary), np.int32)

    def compute_similarity(left: np.ndarray, right: np.ndarray) -> np.ndarray:
        intersection_sizes = np.empty(len(left), np.int64)
        run_bounds = run_offsets(left).tolist()
        for start, stop in zip(run_bounds, run_bounds[1:]):
            left_shingles = shingles[offsets[left[start]] : offsets[left[start] + 1]]
            right_idx = right[start:stop]
            left_mask[left_shingles] = 1
            matches = left_mask[shingles[ranges(offsets[right_idx], sizes[right_idx])]]
            intersection_sizes[start:stop] = np.add.reduceat(
                matches, lengths_to_offsets(sizes[right_idx])[:-1]
            )
            left_mask[left_shingles] = 0
        return intersection_sizes / (sizes[left] + sizes[right] - intersection_sizes)

    return compute_similarity

"""Select labelled training examples for text classifiers."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import avg, broadcast, coalesce, col, crc32, lit, xxhash64

from hearthcast.llm.frames import column, text_or_empty


def is_held_out(doc_id: Column) -> Column:
    """Return whether a document is in the deterministic 20% holdout set used for classifier evaluation."""
    return coalesce(crc32(doc_id.cast("string")) % 5 == 0, lit(False))


def clean_labels(labels: DataFrame, label_col: str, id_col: str) -> DataFrame:
    """Return one ``doc_id`` and ``label`` per document, dropping null ids and non-binary or conflicting labels."""
    parsed_df = labels.select(
        column(id_col).alias("doc_id"),
        column(label_col).try_cast("double").alias("label"),
    )
    return (
        parsed_df.filter(col("doc_id").isNotNull() & col("label").isin(0, 1))
        .groupBy("doc_id")
        .agg(avg("label").alias("label"))
        .filter(col("label").isin(0, 1))
    )


def sample_labels(labels: DataFrame, max_examples: int, seed: int) -> DataFrame:
    """Return a reproducible random sample of ``max_examples`` labels, or all labels if there are fewer."""
    sample_hash = xxhash64("doc_id", lit(seed))
    # Pre-filter so that the final sort processes about twice the sample size, regardless of the label count.
    fraction = (2 * max_examples + 100) / max(labels.count(), 1)
    return (
        labels.filter(sample_hash / 2.0**64 + 0.5 <= fraction)
        .orderBy(sample_hash, "doc_id")
        .limit(max_examples)
    )


def join_labelled_texts(
    docs: DataFrame, sampled_labels: DataFrame, id_col: str, text_col: str
) -> DataFrame:
    """Return sampled ``doc_id``, ``text`` and ``label``. The bounded sample is broadcast to avoid shuffling text."""
    texts = docs.select(
        column(id_col).alias("doc_id"), text_or_empty(text_col).alias("text")
    )
    return texts.join(broadcast(sampled_labels), "doc_id")

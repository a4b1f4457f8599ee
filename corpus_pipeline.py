"""Pipeline from raw documents to packed training sequences: quality filtering, three deduplication stages, packing.

Each stage consumes the previous stage's output. All stages except the last preserve the input columns.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, struct, when

from hearthcast.llm.frames import column, store, unique_column_name
from hearthcast.llm.jaccard_join import cluster_by_jaccard
from hearthcast.llm.line_dedup import remove_duplicate_lines
from hearthcast.llm.quality import fit_quality_model
from hearthcast.llm.queries import (
    QUALITY_THRESHOLD,
    build_packing_plan,
    read_table,
    load_training_labels,
)
from hearthcast.llm.substring_dedup import remove_duplicate_passages


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter documents with a quality classifier trained on the labels in ``sf_dir``. Without labels, keep all."""
    score_col = unique_column_name(docs, "score")
    scored_df = fit_quality_model(docs, load_training_labels(spark, sf_dir)).score(
        docs, score_col=score_col
    )
    return scored_df.filter(col(score_col) >= QUALITY_THRESHOLD).drop(score_col)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate lines, keeping the first occurrence, and drop documents left empty as a result."""
    return _apply_cleaned_text(remove_duplicate_lines(_wrap_in_struct(docs)), docs)


def keep_one_per_class(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest ID in each near-duplicate cluster. Documents without words are all kept."""
    return cluster_by_jaccard(_wrap_in_struct(docs)).filter("kept").select("row.*")


def drop_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove passages of 50+ words that occur in an earlier document, and drop documents left empty as a result."""
    return _apply_cleaned_text(remove_duplicate_passages(_wrap_in_struct(docs)), docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into training sequences, splitting oversized ones into chunks. Null text is treated as empty."""
    return build_packing_plan(docs)


STAGES = [
    ("quality", keep_good_documents),
    ("line_dedup", drop_repeated_lines),
    ("near_duplicates", keep_one_per_class),
    ("substring_dedup", drop_repeated_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each stage's output as Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = store(stage(spark, docs, sf_dir), name)
    return docs


def _wrap_in_struct(docs: DataFrame) -> DataFrame:
    """Copy the input columns into a ``row`` struct so that operator output columns can't overwrite them."""
    return docs.select("doc_id", "text", struct("*").alias("row"))


def _apply_cleaned_text(cleaned_df: DataFrame, docs: DataFrame) -> DataFrame:
    """Update text and length, dropping emptied documents. Unmodified documents are kept, even if null or empty."""
    is_unchanged = col("n_removed") == 0
    columns = {name: col("row")[name] for name in docs.columns} | {
        "text": column("text")
    }
    if "n_chars" in columns:
        columns["n_chars"] = when(is_unchanged, columns["n_chars"]).otherwise(
            length("text")
        )
    return (
        cleaned_df.filter(is_unchanged | col("text").rlike(r"\S"))
        .select(*columns.values())
        .toDF(*columns)
    )

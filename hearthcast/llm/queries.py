"""Queries that run each operator on its full table in a data directory, with production parameters."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    col,
    crc32,
    floor,
    length,
    regexp_replace,
    sha2,
    size,
    transform,
    trim,
)

from hearthcast.llm.bpe import encode_texts
from hearthcast.llm.embedding_dedup import find_near_duplicate_vectors
from hearthcast.llm.examples import is_held_out
from hearthcast.llm.frames import text_or_empty
from hearthcast.llm.html_extraction import extract_main_text, learn_weights
from hearthcast.llm.jaccard_join import cluster_by_jaccard
from hearthcast.llm.line_dedup import remove_duplicate_lines
from hearthcast.llm.packing import tokenize_and_split, pack_pieces
from hearthcast.llm.quality import fit_quality_model
from hearthcast.llm.substring_dedup import remove_duplicate_passages
from hearthcast.llm.top_k import top_inner_products
from hearthcast.llm.toxicity import fit_toxicity_model
from hearthcast.llm.vectors import is_valid_vector
from hearthcast.llm.vocabulary import resolve_tokenizer_path
from hearthcast.operators.sizing import spread
from hearthcast.sources.tables import Tables

QUALITY_THRESHOLD = 0.3
TOXICITY_THRESHOLD = 0.5

PACKING_TOKENIZER = "byte_bpe_50k.json"
ROUND_TRIP_TOKENIZER = "word_bpe_49k.json"
SEQUENCE_TOKENS = 1024
END_OF_DOCUMENT_ID = 2


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    return spread(Tables(spark, data_dir)[table_name])


def load_training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the labels of all documents outside the holdout set."""
    return Tables(spark, data_dir)["labels"].filter(~is_held_out(col("doc_id")))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's probability of being high quality and whether it meets the threshold."""
    docs = read_table(spark, data_dir, "documents")
    return _select_predictions(
        fit_quality_model(docs, load_training_labels(spark, data_dir)).score(docs),
        QUALITY_THRESHOLD,
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's probability of being toxic and whether it is flagged."""
    docs = read_table(spark, data_dir, "documents")
    return _select_predictions(
        fit_toxicity_model(docs, load_training_labels(spark, data_dir)).score(docs),
        TOXICITY_THRESHOLD,
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines within edit distance 1 of an earlier line in the corpus."""
    docs = Tables(spark, data_dir)["documents"]
    return remove_duplicate_lines(docs).select("doc_id", "text", "n_lines", "n_removed")


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents using a Jaccard similarity threshold of 0.8 on five-word shingles."""
    return cluster_by_jaccard(read_table(spark, data_dir, "documents")).select(
        "doc_id", "class_id", "n_links", "kept"
    )


def best_inner_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five neighbours by inner product for every 50th embedding, after quantising to 1/256."""
    vectors = (
        Tables(spark, data_dir)["embeddings"]
        .filter(is_valid_vector(col("embedding")))
        .select(
            "vec_id",
            transform("embedding", lambda x: floor(256 * x.cast("double"))).alias(
                "embedding"
            ),
        )
    )
    return top_inner_products(vectors.filter(col("vec_id") % 50 == 0), vectors, k=5)


def main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each web page's main text, using weights learned from pages that mark up their main content."""
    pages = read_table(spark, data_dir, "pages")
    return extract_main_text(pages, learn_weights(pages)).select(
        "page_id", "url", "text", length("text").cast("long").alias("n_chars")
    )


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return the training sequence and offset of each document piece, with a checksum of its token ids."""
    return build_packing_plan(read_table(spark, data_dir, "documents"), tokenizer_dir)


def build_packing_plan(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    pieces = tokenize_and_split(
        docs,
        resolve_tokenizer_path(PACKING_TOKENIZER, tokenizer_dir),
        SEQUENCE_TOKENS,
        END_OF_DOCUMENT_ID,
    )
    return pack_pieces(
        pieces.withColumn("ids_crc32", crc32("tokens")).drop("tokens"), SEQUENCE_TOKENS
    )


def deduplicated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 50-word passages found in earlier documents and return word counts and a digest of the remaining text."""
    normalized_text = trim(
        regexp_replace(text_or_empty("text"), r"[\x20\x09-\x0D]+", " ")
    )
    return remove_duplicate_passages(read_table(spark, data_dir, "documents")).select(
        "doc_id", "n_words", "n_removed", _sha256(normalized_text).alias("kept_sha256")
    )


def token_round_trips(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's token count and digests of its token ids and decoded text."""
    tokenizer_path = resolve_tokenizer_path(ROUND_TRIP_TOKENIZER, tokenizer_dir)
    return encode_texts(
        read_table(spark, data_dir, "documents"), tokenizer_path, decoded_col="decoded"
    ).select(
        "doc_id",
        size("ids").cast("long").alias("n_tokens"),
        _sha256(array_join(col("ids").cast("array<string>"), " ")).alias("ids_sha256"),
        _sha256(col("decoded")).alias("decoded_sha256"),
    )


def near_duplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate embeddings using a cosine similarity threshold of 0.95."""
    vectors = Tables(spark, data_dir)["embeddings"]
    return find_near_duplicate_vectors(vectors).select(
        "vec_id", "n_links", "component_id", "kept"
    )


def _select_predictions(scored_docs: DataFrame, threshold: float) -> DataFrame:
    predicted = (col("score") >= threshold).cast("int").alias("predicted")
    return scored_docs.select(
        "doc_id", is_held_out(col("doc_id")).alias("held_out"), "score", predicted
    )


def _sha256(text: Column) -> Column:
    return sha2(text, 256)

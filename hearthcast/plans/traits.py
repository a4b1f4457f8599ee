"""Catalogue the home trait probability tables and sample from them for the entire housing stock."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_join

from hearthcast.domain import DEFAULT_SEED
from hearthcast.operators import draws, traits
from hearthcast.operators.traits import FILE_KEY, LINE_KEY
from hearthcast.sources.raw_files import read_trait_files
from hearthcast.sources.storage import resolve_output_folder, write_table
from hearthcast.sources.tables import Tables
from hearthcast.sources.text_files import (
    json_object,
    read_csv,
    write_csv,
    write_json_document,
)


def build_trait_catalog(
    spark: SparkSession,
    traits_dir: str,
    output_dir: str | None = None,
    names: str = "*.tsv",
) -> DataFrame:
    """Catalogue each release's probability tables, writing one CSV per release and a trait-to-field JSON mapping."""
    output_path = resolve_output_folder(spark, output_dir)
    catalog = traits.trait_catalog(read_trait_files(spark, traits_dir, names))
    write_csv(
        catalog.repartition("release_code"),
        f"{output_path}/trait_catalog",
        partition_by=["release_code"],
    )
    stored_catalog = read_csv(
        spark, f"{output_path}/trait_catalog", catalog.schema
    ).select(*catalog.columns)
    trait_fields = stored_catalog.select("trait", "field").distinct()
    write_json_document(
        trait_fields, json_object("trait", "field"), f"{output_path}/trait_fields.json"
    )
    return stored_catalog


def ingest_trait_tables(
    spark: SparkSession,
    traits_dir: str,
    output_dir: str | None = None,
    names: str = "*.tsv",
) -> DataFrame:
    """Convert the probability tables to Parquet, partitioned by release and trait.

    Values are kept as strings and comment lines are dropped.
    """
    partition_cols = ("release_code", "trait")
    trait_rows = traits.parse_trait_rows(read_trait_files(spark, traits_dir, names))
    stored_rows = write_table(
        trait_rows,
        f"{resolve_output_folder(spark, output_dir)}/trait_tables",
        partition_cols,
    )
    return stored_rows.select(
        *FILE_KEY,
        "line_no",
        "parent_values",
        array_join("weight_texts", "|").alias("weights"),
    )


def trait_probabilities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot the wide probability tables into one long table of normalised and cumulative probabilities."""
    probabilities = traits.compute_trait_probabilities(
        Tables(spark, data_dir)["trait_lines"]
    )
    return probabilities.select(
        *LINE_KEY, "option_no", "option_text", "probability", "cumulative"
    )


def trait_dependency_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each trait a topological level, parents first, and flag cycles and missing tables."""
    return traits.compute_dependency_levels(Tables(spark, data_dir)["trait_lines"])


def parent_combination_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count baseline homes per trait and parent combination, and flag combinations with no probabilities."""
    tables = Tables(spark, data_dir)
    return draws.parent_combinations(
        tables.baseline_by_release(), tables["trait_lines"]
    )


def draw_root_traits(
    spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Sample all root traits (those without parents), including location, for each baseline home."""
    tables = Tables(spark, data_dir)
    return draws.draw_roots(tables.baseline_by_release(), tables["trait_lines"], seed)


def draw_conditional_trait(
    spark: SparkSession,
    data_dir: str,
    file_name: str = "Infiltration.tsv",
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Sample one trait for each baseline home, conditioned on the home's parent trait values."""
    tables = Tables(spark, data_dir)
    return draws.draw_given_parents(
        tables.baseline_by_release(), tables["trait_lines"], file_name, seed
    )

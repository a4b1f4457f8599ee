"""Ingest upgrade rules and evaluate their applicability to baseline homes."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, inline, posexplode, size

from hearthcast.domain import RELEASES
from hearthcast.frames import union_releases
from hearthcast.operators import applicability
from hearthcast.operators.rules import options_with_logic, extract_rule_traits
from hearthcast.plans.inputs import Inputs
from hearthcast.session import map_concurrently
from hearthcast.sources.rule_files import list_options, read_rule_files
from hearthcast.sources.storage import materialize, resolve_output_folder, write_table


def ingest_rule_files(
    spark: SparkSession,
    rules_dir: str,
    output_dir: str | None = None,
    names: str = "*.{yml,yaml}",
) -> DataFrame:
    """Load a directory of YAML rule files into the ``upgrade_rules`` table and return each block's options.

    Invalid files are quarantined in ``unusable_rule_files`` with the rejection reason.
    """
    output_path = resolve_output_folder(spark, output_dir)
    rule_files = materialize(read_rule_files(spark, rules_dir, names), "rule-files")
    write_table(
        rule_files.dropna(subset="reason").drop("blocks"),
        f"{output_path}/unusable_rule_files",
    )
    blocks = rule_files.select(
        "measure_info_file", posexplode("blocks").alias("place", "block")
    ).select(
        "measure_info_file",
        (col("place") + 1).cast("bigint").alias("block_no"),
        "block.*",
    )
    return list_options(write_table(blocks, f"{output_path}/upgrade_rules.parquet"))


def measure_rule_catalog(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Join each measure to its rule block and write the block's logic, costs and lifetimes."""
    path = f"{resolve_output_folder(spark, output_dir)}/measure_rules"
    return write_table(
        Inputs(spark, data_dir).blocks, path, ("release_code", "measure_id")
    ).select(
        "measure_id",
        "release_code",
        "measure_code",
        "block_no",
        size("options").alias("n_options"),
        size(options_with_logic()).alias("n_logic_options"),
        col("package_logic").isNotNull().alias("has_package_logic"),
    )


def rule_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the traits, fields and values referenced by each measure's rule predicates."""
    return extract_rule_traits(Inputs(spark, data_dir).blocks)


def required_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the synthetic home fields required by the models or the rules, per release."""
    return Inputs(spark, data_dir).required_fields


def measure_applicability(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Evaluate each measure's applicability for every baseline home in the same release.

    Writes each release's homes with one flag column per measure, and returns one row per home and measure.
    """
    inputs = Inputs(spark, data_dir)
    output_path = resolve_output_folder(spark, output_dir)
    rules = inputs.rules

    def write_flags(release: str) -> DataFrame:
        df = write_table(
            rules.with_flags(inputs.baseline(release), release),
            f"{output_path}/applicability_{release}",
        )
        return df.select("bldg_id", inline(rules.flag_pairs(release)))

    return union_releases(map_concurrently(spark, RELEASES, write_flags))


def applicability_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the fraction of homes that each upgrade applies to, per state."""
    inputs = Inputs(spark, data_dir)
    return applicability.compute_applicability_by_state(
        inputs.baseline_by_release(), inputs.rules
    )


def rule_option_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the homes for which each option is true, false, unknown due to missing traits, or the only match."""
    inputs = Inputs(spark, data_dir)
    return applicability.count_option_outcomes(
        inputs.baseline_by_release(), inputs.rules
    )


def rule_full_reading_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare applicable home counts when evaluating all listed conditions versus only the first."""
    inputs = Inputs(spark, data_dir)
    return applicability.compare_rule_interpretations(
        inputs.baseline_by_release(), inputs.rules
    )

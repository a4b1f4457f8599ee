"""Jobs that publish, prepare, label and split the simulated homes."""

from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, max_by, struct

from hearthcast.domain import (
    DEFAULT_SEED,
    NEW_RELEASE,
    OLD_RELEASE,
    RELEASES,
    baseline_code,
)
from hearthcast.frames import input_columns, result_columns, union_releases, union_all
from hearthcast.functions.numbers import clip_at_zero
from hearthcast.operators import homes
from hearthcast.operators.homes import HOME_KEY
from hearthcast.operators.sizing import collect_settings
from hearthcast.plans.inputs import Inputs
from hearthcast.session import map_concurrently, run_concurrently
from hearthcast.sources import lake
from hearthcast.sources.results import get_excluded_columns, read_result_records
from hearthcast.sources.storage import materialize, resolve_output_folder, write_table
from hearthcast.sources.tables import HOME_TABLES

HOMES_VIEW = "hearthcast_homes"

# The row_no filter lets each task keep only its local top N homes per county before the shuffle.
COUNTY_PREVIEW = f"""
    SELECT * FROM (
        SELECT bldg_id, in_state, in_county,
               row_number() OVER (PARTITION BY in_state, in_county ORDER BY bldg_id) AS row_no,
               in_geometry_building_type, in_heating_fuel, out_site_energy_kwh
        FROM {HOMES_VIEW}
        WHERE measure_code = '{baseline_code(NEW_RELEASE)}' AND in_county IS NOT NULL
    )
    WHERE row_no <= :homes_per_county
"""

LAKE_CONTENTS = """
    SELECT release_code, in_state, measure_code,
           count(*) AS n_homes, count(DISTINCT in_county) AS n_counties,
           sum(out_electricity_kwh) AS electricity_kwh, sum(out_site_energy_kwh) AS site_energy_kwh
    FROM {lake}
    GROUP BY release_code, in_state, measure_code
"""


def ingest_simulation_results(
    spark: SparkSession, delivery_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest a delivery's ``results/<release>/<measure>/`` files into each release's homes table.

    Only the partitions of delivered measures are overwritten. Homes are deduplicated by keeping the last record
    in file and line order. Invalid lines are quarantined with a rejection reason. Returns the full contents of
    the delivered releases' tables after the write.
    """
    output = resolve_output_folder(spark, output_dir)
    records = materialize(read_result_records(spark, delivery_dir), "result-records")
    rejected = records.dropna(subset="reason").select(
        "origin.file_path", "line_text", "reason"
    )
    write_table(rejected, f"{output}/rejected_results")
    valid = records.filter(col("reason").isNull())
    results = valid.drop("origin", "reason", "line_text")
    schema = results.drop("release_code").schema

    def ingest_release(release: str) -> DataFrame:
        path = f"{output}/{HOME_TABLES.get(release, f'homes_{quote(release)}')}.parquet"
        home = max_by(
            struct(
                *results.drop(
                    "release_code", *HOME_KEY, *get_excluded_columns(release)
                ).columns
            ),
            "origin",
        )
        latest = (
            valid.filter(col("release_code") == release)
            .groupBy(*HOME_KEY)
            .agg(home.alias("home"))
        )
        writer = (
            latest.select(*HOME_KEY, "home.*")
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
        )
        writer.parquet(path, partitionBy="measure_code")
        return spark.read.schema(schema).parquet(path).select(*schema.names)

    releases = collect_settings(
        results.select("release_code").distinct(), "the list of releases"
    )
    return (
        union_releases(
            map_concurrently(
                spark, (row.release_code for row in releases), ingest_release
            )
        )
        if releases
        else results
    )


def homes_by_state_publish(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    state: str | None = None,
) -> DataFrame:
    """Publish both releases to the data lake, optionally for one state only, and return a summary of the lake."""
    lake_dir = f"{resolve_output_folder(spark, output_dir)}/homes_by_state"
    lake.publish_homes(Inputs(spark, data_dir).homes_by_release(), lake_dir, state)
    return spark.sql(LAKE_CONTENTS, lake=lake.read_lake(spark, lake_dir))


def lake_county_preview(
    spark: SparkSession, data_dir: str, homes_per_county: int = 10
) -> DataFrame:
    """Register the homes as a temporary view and query the first baseline homes in each county."""
    Inputs(spark, data_dir).homes().createOrReplaceTempView(HOMES_VIEW)
    return spark.sql(COUNTY_PREVIEW, args={"homes_per_county": homes_per_county})


def homes_fixture_extract(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, rows: int = 500
) -> DataFrame:
    """Write the first rows of each release as a small, deterministic fixture table for testing jobs."""
    inputs = Inputs(spark, data_dir)
    output = resolve_output_folder(spark, output_dir)

    def write_fixture(release: str) -> DataFrame:
        first_rows = inputs.homes(release).orderBy(*HOME_KEY).limit(rows)
        fixture = write_table(
            first_rows, f"{output}/extract/{HOME_TABLES[release]}.parquet"
        )
        return fixture.select(*HOME_KEY, "in_county", "out_site_energy_kwh")

    return union_releases(map_concurrently(spark, RELEASES, write_fixture))


def homes_harmonise(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert the older release's appliance, usage and duct columns to the newer release's schema."""
    harmonised = homes.harmonise_old_release(Inputs(spark, data_dir).homes(OLD_RELEASE))
    return harmonised.select(
        *HOME_KEY, *sorted(input_columns(harmonised)), *result_columns(harmonised)
    )


def homes_prepare(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select input columns according to the column plan and split compound strings into separate model inputs."""
    inputs = Inputs(spark, data_dir)
    return homes.prepare(inputs.homes(), inputs.plan)


def load_labelled_homes(inputs: Inputs) -> DataFrame:
    """Load the homes of both releases, expanded to one row per fuel with a non-null label."""
    return union_all(
        homes.with_targets(inputs.homes(release), release, inputs.listed_measures)
        for release in RELEASES
    )


def training_targets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive each listed measure's electricity and other-fuel labels from the simulation results."""
    targets = load_labelled_homes(Inputs(spark, data_dir))
    clipped = clip_at_zero("target_kwh").alias("clipped_kwh")
    return targets.select("measure_code", "bldg_id", "fuel", "target_kwh", clipped)


def train_test_split(
    spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Assign all simulated homes to a reproducible 75/25 train/test split using a seeded hash."""
    key_cols = ("release_code", *HOME_KEY)
    all_homes = union_releases(Inputs(spark, data_dir).homes_by_release())
    return all_homes.select(
        *key_cols, homes.split_by_hash(seed, key_cols).alias("subset")
    )


def load_study_homes(inputs: Inputs) -> DataFrame:
    """Load the extrapolation study's baseline homes, with site energy as ``label_kwh`` and a ``subset`` column."""
    labelled, hot_counties = run_concurrently(
        inputs.spark,
        lambda: homes.with_label(
            inputs.baseline(), "out_site_energy_kwh", clipped=True
        ),
        lambda: inputs.hot_counties,
    )
    return homes.hold_out_counties(labelled, hot_counties)


def hot_cold_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the baseline homes into training, test and hot-county holdout sets for the extrapolation study."""
    return load_study_homes(Inputs(spark, data_dir)).select(
        "bldg_id", "in_county", "subset", "label_kwh"
    )

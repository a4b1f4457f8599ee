"""Lookups for the counties, states and public use microdata areas (PUMAs) referenced by requests."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    col,
    collect_set,
    concat,
    count,
    get,
    lit,
    max_by,
    min_by,
    posexplode,
    replace,
    row_number,
    size,
    split,
    struct,
    substr,
    substring,
)

from hearthcast.domain import NEW_RELEASE, UNSUPPORTED_STATES
from hearthcast.functions.text import concat_sorted_distinct
from hearthcast.operators.traits import OPTION_PREFIX

LOCATION_FILE = "County and PUMA.tsv"


def is_served() -> Column:
    return ~col("state_code").isin(*UNSUPPORTED_STATES)


def counties(tracts: DataFrame) -> DataFrame:
    """Return one row per county (``gisjoin``, ``state_code``, ``county``), using the tract with the lowest ID."""
    return (
        tracts.groupBy(col("county_gisjoin").alias("gisjoin"))
        .agg(
            min_by(struct("state_code", "county_name"), "tract_gisjoin").alias("first")
        )
        .select(
            "gisjoin",
            "first.state_code",
            get(split("first.county_name", ", "), 1).alias("county"),
        )
    )


def get_served_counties(tracts: DataFrame) -> DataFrame:
    """Return the counties covered by the weather jobs."""
    return counties(tracts).filter(is_served())


def geoid_lookup(trait_lines: DataFrame) -> DataFrame:
    """Map each geoid (state and PUMA number) to its county, using the options of the location trait.

    A PUMA that spans several counties maps to the last one listed; ``n_cells`` is the number of candidates.
    """
    is_header = (
        (col("release_code") == NEW_RELEASE)
        & (col("file_name") == LOCATION_FILE)
        & (col("line_no") == 1)
    )
    parts = split("county_and_puma", ", ")
    puma = get(parts, 1)
    return (
        trait_lines.filter(is_header)
        .select(posexplode(split("line_text", "\t")).alias("position", "cell"))
        .filter(col("cell").startswith(OPTION_PREFIX))
        .withColumn("county_and_puma", substr("cell", lit(len(OPTION_PREFIX) + 1)))
        .filter(size(parts) == 2)
        .groupBy(concat(substring(puma, 2, 2), substr(puma, lit(5))).alias("geoid"))
        .agg(
            max_by("county_and_puma", "position").alias("county_and_puma"),
            count("*").alias("n_cells"),
        )
        .select(
            "geoid",
            "county_and_puma",
            get(parts, 0).alias("gisjoin"),
            col("n_cells").cast("int"),
        )
    )


def list_pumas_by_state(tracts: DataFrame) -> DataFrame:
    """Return the served states, numbered in name order, with their PUMA names formatted for a location picker."""
    area_name = replace("puma_name", lit(" PUMA"), lit(""))
    areas = (
        tracts.filter(is_served())
        .select("state_name", "puma_gisjoin", area_name.alias("area_name"))
        .distinct()
    )
    states = areas.groupBy("state_name").agg(
        size(collect_set("puma_gisjoin")).cast("bigint").alias("n_areas"),
        size(collect_set("area_name")).cast("bigint").alias("n_names"),
        concat_sorted_distinct("area_name").alias("area_names"),
    )
    state_no = row_number().over(Window.orderBy("state_name"))
    return states.select(
        "state_name", state_no.alias("state_no"), "n_areas", "n_names", "area_names"
    )

"""Jobs that build the geography and utility rate lookup tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    posexplode,
    sort_array,
    struct,
    transform,
)

from hearthcast.operators import geography, rates
from hearthcast.sources.built import BuiltTables, building
from hearthcast.sources.raw_files import read_price_csv, read_tract_csv
from hearthcast.sources.storage import resolve_output_folder, write_table
from hearthcast.sources.tables import Tables
from hearthcast.sources.text_files import (
    json_object,
    read_json_object,
    write_csv,
    write_json_document,
)


def ingest_tract_list(
    spark: SparkSession, tracts_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest the census tract list from a CSV file or directory into the ``tract_lookup`` table.

    Tracts are deduplicated by ``tract_gisjoin``, with the source row count recorded in ``n_copies``.
    """
    tracts = read_tract_csv(spark, tracts_dir)
    attributes = F.min(struct(*tracts.drop("tract_gisjoin").columns)).alias("tract")
    deduplicated = tracts.groupBy("tract_gisjoin").agg(
        attributes, count("*").alias("n_copies")
    )
    path = f"{resolve_output_folder(spark, output_dir)}/tract_lookup.parquet"
    return write_table(
        deduplicated.select("tract_gisjoin", "tract.*", "n_copies"), path
    )


def county_lookup_build(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish a JSON object mapping each state to its counties, then read it back as one row per county."""
    path = f"{resolve_output_folder(spark, output_dir)}/county_lookup.json"
    sorted_counties = sort_array(collect_list(struct("gisjoin", "county")))
    entries = transform(
        sorted_counties,
        lambda row: struct(row.county.alias("name"), row.gisjoin.alias("gisjoin")),
    )
    counties = geography.counties(Tables(spark, data_dir)["tract_lookup"])
    by_state = counties.groupBy("state_code").agg(entries.alias("counties"))
    write_json_document(by_state, json_object("state_code", "counties"), path)
    return (
        read_json_object(spark, path, "array<struct<name: string, gisjoin: string>>")
        .select("key", posexplode("value").alias("position", "county"))
        .select("county.gisjoin", "key", "county.name", col("position") + 1)
        .toDF("gisjoin", "state_code", "county", "county_no")
    )


def geoid_lookup_build(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish a JSON object mapping each request geoid to its county and PUMA, then read it back."""
    path = f"{resolve_output_folder(spark, output_dir)}/geoid_lookup.json"
    lookup = geography.geoid_lookup(Tables(spark, data_dir)["trait_lines"])
    write_json_document(lookup, json_object("geoid", "county_and_puma"), path)
    published = read_json_object(spark, path, "string").toDF("geoid", "county_and_puma")
    return published.join(lookup.drop("county_and_puma"), "geoid")


def state_area_lists(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """List the served states with their PUMAs and publish the state names as a JSON array."""
    states = geography.list_pumas_by_state(Tables(spark, data_dir)["tract_lookup"])
    state_names = sort_array(collect_list("state_name"))
    write_json_document(
        states, state_names, f"{resolve_output_folder(spark, output_dir)}/states.json"
    )
    return states


def build_utility_rates(
    spark: SparkSession, prices_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build per-state utility rates from the four fuels' price files and report prices with no matching state."""
    output = resolve_output_folder(spark, output_dir)
    prices = read_price_csv(spark, prices_dir)
    unmatched_prices = (
        rates.with_state_code(prices)
        .filter(col("state_code").isNull())
        .drop("state_code")
    )
    write_csv(unmatched_prices, f"{output}/prices_without_state.csv")
    table = BuiltTables(spark, output).utility_rates
    with building(table):
        table.replace(rates.utility_rates(prices))
    return table.read()

"""Validate estimate requests and expand them into one row per requested home."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    coalesce,
    col,
    count,
    create_map,
    date_from_unix_date,
    exists,
    explode,
    floor,
    least,
    lit,
    map_concat,
    map_entries,
    map_filter,
    nullif,
    sequence,
    transform_values,
    try_element_at,
    unix_seconds,
    when,
)

from hearthcast.domain import LOCATION_FIELD, NEW_RELEASE_FIELDS, OLD_RELEASE, PERIODS
from hearthcast.frames import string_array
from hearthcast.functions.json_text import object_entries, parse_tagged
from hearthcast.operators.column_plan import ColumnPlan
from hearthcast.operators.sizing import parallelism, estimate_num_partitions

OK = "ok"
DEFAULT_SAMPLES = 100
CONTROL_KEYS = ("geoid", "year_range", "num_samples")
HOMES_PER_CHUNK = 1_000

# Fact values to remap for the older release, which supports only ducted heat pumps.
OLD_RELEASE_VALUE_MAP = {
    ("in.hvac_heating_type", "Non-Ducted Heat Pump"): "Ducted Heat Pump"
}


def validate_requests(
    requests: DataFrame, geoids: DataFrame, plan: ColumnPlan
) -> DataFrame:
    """Deduplicate by ``request_id`` and add ``status``: the first validation error, or ``ok``.

    Accepted requests also get ``year_range``, ``num_samples``, ``county_and_puma``, ``gisjoin`` and
    the ``facts`` map. Supports streaming input, where retries are deduplicated across micro-batches.
    """
    detail_cols = ("year_range", "num_samples", "county_and_puma", "gisjoin", "facts")
    return (
        _parse_request_bodies(requests.dropDuplicates(["request_id"]))
        .join(geoids.select("geoid", "county_and_puma", "gisjoin"), "geoid", "left")
        .withColumn("status", _validation_status(get_allowed_fields(plan)))
        .select(
            *requests.columns,
            "status",
            *(when(is_accepted(), col(name)).alias(name) for name in detail_cols),
        )
    )


def get_allowed_fields(plan: ColumnPlan) -> list[str]:
    """Return the fields a request may specify: those retained by the plan and present in both releases."""
    return [name for name in plan.names if name not in NEW_RELEASE_FIELDS]


def _parse_request_bodies(requests: DataFrame) -> DataFrame:
    entries = col("entries")
    num_samples = entries["num_samples"]
    facts = map_filter(entries, lambda key, _: ~key.isin(*CONTROL_KEYS))
    return (
        requests.withColumn(
            "entries",
            parse_tagged(coalesce(nullif("request_json", lit("")), lit("{}"))),
        )
        .withColumn("entries", object_entries(entries))
        .select(
            *requests.columns,
            entries.isNotNull().alias("readable"),
            entries["year_range"].text.alias("year_range"),
            when(num_samples.isNull(), DEFAULT_SAMPLES)
            .when(
                num_samples.literal.rlike(r"\A[1-9][0-9]*\z"),
                num_samples.literal.try_cast("int"),
            )
            .alias("num_samples"),
            entries["geoid"].isNotNull().alias("has_geoid"),
            entries["geoid"].text.alias("geoid"),
            transform_values(facts, lambda _, value: value.text).alias("facts"),
        )
    )


def _validation_status(allowed_fields: list[str]) -> Column:
    allowed = string_array(allowed_fields)
    has_invalid_fact = exists(
        map_entries("facts"),
        lambda x: x.value.isNull() | ~array_contains(allowed, x.key),
    )
    return (
        when(~col("readable"), "bad_json")
        .when(
            col("year_range").isNull() | ~col("year_range").isin(*PERIODS), "bad_period"
        )
        .when(col("num_samples").isNull(), "bad_samples")
        .when(~col("has_geoid"), "no_geoid")
        .when(col("county_and_puma").isNull(), "unknown_geoid")
        .when(has_invalid_fact, "bad_fact")
        .otherwise(OK)
    )


def is_accepted() -> Column:
    return col("status") == OK


def filter_accepted(validated: DataFrame) -> DataFrame:
    return validated.filter(is_accepted())


def filter_rejected(validated: DataFrame) -> DataFrame:
    """Return rejected requests with their raw payload and rejection reason, for quarantine."""
    return validated.filter(~is_accepted()).select(
        "request_id", "sent_at", "request_json", "status"
    )


def known_traits(release: str) -> Column:
    """Return a map of an accepted request's facts and location, with values normalised for the release."""

    def remap_value(field: Column, value: Column) -> Column:
        mapped_value = value
        for (match_field, match_value), replacement in OLD_RELEASE_VALUE_MAP.items():
            mapped_value = when(
                (field == match_field) & (value == match_value), replacement
            ).otherwise(mapped_value)
        return mapped_value

    facts = map_filter("facts", lambda field, _: field != LOCATION_FIELD)
    if release == OLD_RELEASE:
        facts = transform_values(facts, remap_value)
    return map_concat(facts, create_map(lit(LOCATION_FIELD), "county_and_puma"))


@dataclass(frozen=True)
class WorkloadEstimate:
    """The home count of the largest request and the number of partitions needed for all requested homes."""

    largest: int
    partitions: int


def estimate_workload(requests: DataFrame) -> WorkloadEstimate:
    max_homes, total = requests.agg(F.max("num_samples"), F.sum("num_samples")).first()
    return WorkloadEstimate(
        max_homes or 0,
        estimate_num_partitions(requests.sparkSession, total or 0, 4_000, 250_000),
    )


def explode_requests_to_homes(
    requests: DataFrame, num_partitions: int | None = None
) -> DataFrame:
    """Explode each request into ``num_samples`` rows with a zero-based ``bldg_id``.

    Requests are first split into chunks and repartitioned, so a large request is expanded by many
    tasks. Only the chunks are shuffled, never the exploded rows.
    """
    num_partitions = num_partitions or parallelism(requests.sparkSession.sparkContext)
    max_id = col("num_samples").cast("bigint") - 1
    start_id = col("first_home")
    return (
        requests.withColumn(
            "first_home", explode(sequence(lit(0), max_id, lit(HOMES_PER_CHUNK)))
        )
        .repartition(num_partitions, "request_id", "first_home")
        .withColumn(
            "bldg_id",
            explode(
                sequence(start_id, least(start_id + (HOMES_PER_CHUNK - 1), max_id))
            ),
        )
        .drop("first_home")
    )


def entered_cost(measure_code: Column) -> Column:
    """Return the request's last non-null dollar cost for a measure, or null if there is none."""
    costs = F.filter(
        "measure_costs",
        lambda cost: (cost.measure_code == measure_code) & cost.dollars.isNotNull(),
    )
    return try_element_at(costs, lit(-1)).dollars


def count_daily_requests(validated: DataFrame) -> DataFrame:
    """Count requests and requested homes by UTC day and status."""
    utc_day = date_from_unix_date(floor(unix_seconds("sent_at") / 86_400).cast("int"))
    return validated.groupBy(utc_day.alias("sent_day"), "status").agg(
        count("*").alias("n_requests"),
        coalesce(F.sum("num_samples"), lit(0)).alias("n_homes"),
    )

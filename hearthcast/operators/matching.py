"""Match requests to simulated homes by county and facts.

Joining requests to homes on county would produce a Cartesian product within each hot county. Instead, identical
requests are deduplicated into one *profile*, and homes that agree on every requested field are aggregated into one
*group*. Each county's groups are hash-partitioned into *blocks* of bounded size. A task builds an inverted index on
one block's trait values and evaluates a bounded number of profiles against it, starting with each profile's most
selective value and filtering by the rest. Each profile therefore produces one row per block, and its individual
matches are never materialized as rows.
"""

from collections.abc import Callable, Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    least,
    lit,
    map_keys,
    pmod,
    sequence,
    struct,
    try_divide,
    xxhash64,
)

from hearthcast.domain import column_of
from hearthcast.frames import array_of
from hearthcast.functions.randomness import permute_index
from hearthcast.functions.text import quoted, sql_text
from hearthcast.operators.ranking import with_row_number
from hearthcast.operators.requests import explode_requests_to_homes
from hearthcast.operators.sizing import broadcast_if_small, collect_settings
from hearthcast.session import distribute_package
from hearthcast.sources.storage import materialize

MEAN_USAGE_COLUMNS = {
    "mean_electricity_kwh": "out_electricity_kwh",
    "mean_site_energy_kwh": "out_site_energy_kwh",
}
BLOCK_ROWS = 100_000
_BLOCK_KEY = ["gisjoin", "block"]
_PARTIAL_AGG_COLUMNS = [
    "n_matching",
    *(f"{agg}_{name}" for name in MEAN_USAGE_COLUMNS.values() for agg in ("sum", "n")),
]


class HomeMatcher:
    """Matches accepted requests to the homes in their counties, which are grouped and partitioned into blocks.

    Both sides have a ``traits`` array with one entry per requested field; null means unspecified or unknown.
    """

    def __init__(
        self, requests: DataFrame, homes: DataFrame, block_rows: int = BLOCK_ROWS
    ):
        requests = materialize(
            requests.select("request_id", "gisjoin", "num_samples", "facts"), "requests"
        )
        requested_fields = requests.select(explode(map_keys("facts"))).distinct()
        fields = sorted(
            row[0]
            for row in collect_settings(requested_fields, "the list of stated fields")
        )
        request_traits = array_of(
            (f"facts[{sql_text(field)}]" for field in fields), "string"
        )
        columns = (
            quoted(name) if name in homes.columns else "NULL"
            for name in map(column_of, fields)
        )
        home_traits = array_of(columns, "string")

        self._block_rows = block_rows
        self._requests = requests.withColumn("traits", request_traits).drop("facts")
        self._homes = homes.select(
            "bldg_id",
            col("in_county").alias("gisjoin"),
            home_traits.alias("traits"),
            *MEAN_USAGE_COLUMNS.values(),
        ).join(
            broadcast_if_small(requests.select("gisjoin").distinct(), "asked-counties"),
            "gisjoin",
        )

        aggs = (
            agg
            for name in MEAN_USAGE_COLUMNS.values()
            for agg in (coalesce(F.sum(name), lit(0.0)), count(name))
        )
        groups = self._homes.groupBy("gisjoin", "traits").agg(
            F.min("bldg_id"), count("*"), *aggs
        )
        groups = materialize(
            groups.toDF("gisjoin", "traits", "first_id", *_PARTIAL_AGG_COLUMNS),
            "like-homes",
        )
        block_counts = broadcast_if_small(
            groups.groupBy("gisjoin").agg(
                ceil(count("*") / block_rows).alias("blocks")
            ),
            "blocks",
        )
        n_blocks = col("blocks")
        self._groups = groups.join(block_counts, "gisjoin").withColumn(
            "block", pmod(xxhash64("first_id"), n_blocks)
        )
        self._profiles = (
            self._requests.select("gisjoin", "traits")
            .distinct()
            .join(block_counts, "gisjoin")
            .select(
                "gisjoin",
                "traits",
                explode(sequence(lit(0), n_blocks - 1)).alias("block"),
            )
        )

    def mean_use(self) -> DataFrame:
        """Return the number of matching homes and their mean energy use for each request."""
        means = (
            try_divide(F.sum(f"sum_{name}"), F.sum(f"n_{name}")).alias(alias)
            for alias, name in MEAN_USAGE_COLUMNS.items()
        )
        by_profile = self._sums_by_block().groupBy("gisjoin", "traits")
        summary = by_profile.agg(F.sum("n_matching").alias("n_matching"), *means)
        by_request = self._requests.join(
            broadcast_if_small(summary, "profile-use"), ["gisjoin", "traits"], "left"
        )
        return by_request.fillna({"n_matching": 0}).select(
            "request_id", "gisjoin", "n_matching", *MEAN_USAGE_COLUMNS
        )

    def sample(self, seed: int) -> DataFrame:
        """Sample ``num_samples`` matching homes per request without replacement, or all of them if there are fewer.

        Each request takes the first indices of its own random permutation of its matches. Cumulative counts resolve
        each index to a block, then a group, then a home, so the cost per request scales with its sample size.
        """
        profile_window = Window.partitionBy("gisjoin", "traits")
        n_matching = col("n_matching")
        block_offsets = self._sums_by_block().select(
            "traits",
            *_BLOCK_KEY,
            F.sum(n_matching).over(profile_window).alias("n_matching"),
            (
                F.sum(n_matching).over(profile_window.orderBy("block")) - n_matching
            ).alias("start"),
        )
        profiles = block_offsets.filter(n_matching > 0).groupBy(
            "gisjoin", "traits", "n_matching"
        )
        profiles = broadcast_if_small(
            profiles.agg(collect_list(struct("start", "block")).alias("stretches")),
            "profiles",
        )

        matched_requests = self._requests.join(profiles, ["gisjoin", "traits"])
        match_index = permute_index(
            matched_requests.sparkSession,
            "bldg_id",
            n_matching,
            xxhash64(lit(seed), "request_id"),
        )
        draws = (
            explode_requests_to_homes(
                matched_requests.withColumn(
                    "num_samples", least("num_samples", n_matching)
                )
            )
            .withColumns(
                {"place": match_index, "draw_no": (col("bldg_id") + 1).cast("int")}
            )
            .withColumn(
                "own",
                array_max(
                    F.filter("stretches", lambda block: block.start <= col("place"))
                ),
            )
            .withColumns(
                {"block": col("own.block"), "place": col("place") - col("own.start")}
            )
            .select(
                "request_id", "draw_no", "n_matching", *_BLOCK_KEY, "traits", "place"
            )
        )
        resolved_draws = self._ask(
            materialize(draws, "draws"), _resolve_draws_to_groups, draws.schema.toDDL()
        )
        max_group_size = self._groups.agg(F.max(n_matching)).first()[0] or 0
        indexed_homes = with_row_number(
            self._homes, ["gisjoin", "traits"], "bldg_id", "place", max_group_size
        )
        sampled_homes = resolved_draws.join(
            indexed_homes, ["gisjoin", "traits", "place"]
        )
        return sampled_homes.select("request_id", "draw_no", "n_matching", "bldg_id")

    def _sums_by_block(self) -> DataFrame:
        schemas = (
            df.schema.toDDL()
            for df in (self._profiles, self._groups.select(*_PARTIAL_AGG_COLUMNS))
        )
        return self._ask(self._profiles, _add_partial_aggregates, ", ".join(schemas))

    def _ask(
        self,
        queries: DataFrame,
        func: Callable[[pa.Table, pa.Table], pa.Table],
        schema: str,
    ) -> DataFrame:
        """Cogroup each block with its queries and apply ``func``. Hot blocks are salted to spread their queries."""
        distribute_package(queries.sparkSession)
        columns, n_salts = queries.columns, col("lanes")
        required_salts = ceil(count("*") / self._block_rows).alias("lanes")
        salt_counts = broadcast_if_small(
            queries.groupBy(*_BLOCK_KEY).agg(required_salts), "lanes"
        )
        salted_queries = queries.join(salt_counts, _BLOCK_KEY).withColumn(
            "lane", pmod(xxhash64(*columns), n_salts)
        )
        groups = self._groups.join(salt_counts, _BLOCK_KEY).withColumn(
            "lane", explode(sequence(lit(0), n_salts - 1))
        )
        # Both sides share lineage, so re-alias their columns to avoid ambiguous references.
        salted_queries, groups = (
            df.toDF(*df.columns).groupBy(*_BLOCK_KEY, "lane")
            for df in (salted_queries, groups)
        )
        cogrouped = salted_queries.cogroup(groups)
        nullable_schema = schema.replace(" NOT NULL", "")
        return cogrouped.applyInArrow(
            lambda batch, block: func(batch.select(columns), block.sort_by("first_id")),
            nullable_schema,
        )


def _iter_profile_matches(
    queries: pa.Table, groups: pa.Table
) -> Iterator[tuple[list[int], np.ndarray]]:
    """Yield each distinct profile's row indices in ``queries`` and the sorted indices of its matching groups."""
    rows_by_profile: dict[tuple, list[int]] = {}
    for row, traits in enumerate(queries["traits"].to_pylist()):
        rows_by_profile.setdefault(tuple(traits), []).append(row)

    @cache
    def find_groups(field_index: int, value: str) -> np.ndarray:
        return (
            pc.indices_nonzero(
                pc.equal(pc.list_element(groups["traits"], field_index), value)
            )
            .to_numpy()
            .astype(np.int32)
        )

    for traits, rows in rows_by_profile.items():
        posting_lists = (
            find_groups(field_index, value)
            for field_index, value in enumerate(traits)
            if value is not None
        )
        matches, *remaining = sorted(posting_lists, key=len) or [np.arange(len(groups))]
        for postings in remaining:
            matches = matches[
                postings.take(np.searchsorted(postings, matches), mode="clip")
                == matches
            ]
        yield rows, matches


def _add_partial_aggregates(profiles: pa.Table, groups: pa.Table) -> pa.Table:
    values = np.column_stack([groups[name].to_numpy() for name in _PARTIAL_AGG_COLUMNS])
    sums = np.zeros((len(profiles), len(_PARTIAL_AGG_COLUMNS)))
    for rows, matches in _iter_profile_matches(profiles, groups):
        sums[rows] = values[matches].sum(axis=0)
    for name, column in zip(_PARTIAL_AGG_COLUMNS, sums.T):
        profiles = profiles.append_column(
            name, pa.array(column).cast(groups[name].type)
        )
    return profiles


def _resolve_draws_to_groups(draws: pa.Table, groups: pa.Table) -> pa.Table:
    """Replace each draw's profile and offset into the block's matches with its group's traits and in-group offset."""
    sizes = groups["n_matching"].to_numpy()
    offsets = draws["place"].to_numpy().copy()
    group_indices = np.zeros(len(draws), np.int64)
    for rows, matches in _iter_profile_matches(draws, groups):
        starts = np.cumsum(sizes[matches]) - sizes[matches]
        selected = np.searchsorted(starts, offsets[rows], "right") - 1
        group_indices[rows], offsets[rows] = (
            matches[selected],
            offsets[rows] - starts[selected],
        )
    passthrough = draws.drop_columns(["traits", "place"])
    return passthrough.append_column(
        "traits", groups["traits"].take(group_indices)
    ).append_column("place", pa.array(offsets))

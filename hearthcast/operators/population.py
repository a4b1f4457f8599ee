"""Generate synthetic homes consistent with a request's facts by sampling traits in dependency order."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_intersect,
    array_join,
    arrow_udf,
    coalesce,
    col,
    count,
    explode,
    expr,
    lit,
    map_keys,
    sort_array,
    struct,
)
from pyspark.sql.types import StringType, StructField, StructType

from hearthcast.domain import (
    COUNTY_FIELD,
    LOCATION_FIELD,
    NEW_RELEASE_FIELDS,
    OLD_DUCTS_FIELD,
    OLD_RELEASE,
    RELEASES,
    column_of,
    field_of,
)
from hearthcast.frames import (
    array_of,
    from_records,
    input_columns,
    string_array,
    union_all,
)
from hearthcast.functions.randomness import uniform_sql
from hearthcast.functions.text import before, quoted, sql_text
from hearthcast.operators.column_plan import is_model_field
from hearthcast.operators.draws import parent_values, pick_options, slot_count, slotted
from hearthcast.operators.requests import known_traits, explode_requests_to_homes
from hearthcast.operators.sizing import (
    MAX_BROADCAST_BYTES,
    collect_settings,
    materialize_with_size,
)
from hearthcast.operators.trait_graph import Trait, TraitGraph, read_traits
from hearthcast.operators.traits import FILE_KEY, compute_trait_probabilities
from hearthcast.session import map_concurrently, distribute_package, run_concurrently
from hearthcast.sources.storage import materialize

JOINS_PER_STAGE = 6


def required_fields(column_plan: DataFrame, rule_traits: DataFrame) -> DataFrame:
    """Return the fields required by the models (``in_plan``) or the rules (``in_rules``) for each release."""
    release = col("release_code")
    field = col("field")
    model_fields = column_plan.filter(is_model_field()).select(
        explode(string_array(RELEASES)).alias("release_code"),
        col("field_name").alias("field"),
        lit(True).alias("in_plan"),
    )
    rule_fields = rule_traits.filter(release.isin(*RELEASES)).select(
        release, field, lit(True).alias("in_rules")
    )
    mandatory_pairs = [
        (OLD_RELEASE, OLD_DUCTS_FIELD),
        *((code, LOCATION_FIELD) for code in RELEASES),
    ]
    records = ({"release_code": code, "field": name} for code, name in mandatory_pairs)
    mandatory_fields = from_records(
        column_plan.sparkSession, records, "release_code string, field string"
    )
    return (
        union_all([model_fields, rule_fields, mandatory_fields])
        .filter(~((release == OLD_RELEASE) & field.isin(*NEW_RELEASE_FIELDS)))
        .groupBy(release, field)
        .agg(
            (count("in_plan") > 0).alias("in_plan"),
            (count("in_rules") > 0).alias("in_rules"),
        )
    )


def read_trait_graphs(
    trait_lines: DataFrame, required: DataFrame
) -> dict[str, TraitGraph]:
    """Build each release's trait graph, given the output of ``required_fields``."""
    traits, fields = run_concurrently(
        trait_lines.sparkSession,
        lambda: read_traits(trait_lines),
        lambda: collect_settings(required, "the list of required fields"),
    )
    return {
        release: TraitGraph.build(
            traits[release],
            [row.field for row in fields if row.release_code == release],
        )
        for release in RELEASES
    }


def with_draw_plan(requests: DataFrame, graph: TraitGraph) -> DataFrame:
    """Add ``plan``, an array of ``struct(trait, draw_level)`` listing the traits to sample for each accepted request."""
    distribute_package(requests.sparkSession)
    step_type = pa.struct([("trait", pa.string()), ("draw_level", pa.int32())])

    @arrow_udf("array<struct<trait: string, draw_level: int>>")
    def build_plans(known_fields: pa.Array) -> pa.Array:
        field_sets = pc.unique(known_fields)
        level_maps = [
            graph.draw_levels({LOCATION_FIELD, *fields.split("\t")})
            for fields in field_sets.to_pylist()
        ]
        plans = pa.array(
            [list(levels.items()) for levels in level_maps], pa.list_(step_type)
        )
        return plans.take(pc.index_in(known_fields, field_sets))

    return requests.withColumn(
        "plan", build_plans(array_join(sort_array(map_keys("facts")), "\t"))
    )


@dataclass(frozen=True)
class OddsTable:
    """One trait's cumulative probabilities for vectorised sampling: parent combination ``i`` covers [i, i + 1)."""

    lines: dict[str, int]
    starts: np.ndarray
    options: pa.Array

    @classmethod
    def of(cls, probabilities: pa.Table) -> "OddsTable":
        probabilities = probabilities.sort_by(
            [("parent_values", "ascending"), ("option_no", "ascending")]
        )
        parent_keys = (
            probabilities["parent_values"].combine_chunks().dictionary_encode()
        )
        starts = parent_keys.indices.to_numpy() + probabilities["lower"].to_numpy()
        index_by_key = {
            key: index for index, key in enumerate(parent_keys.dictionary.to_pylist())
        }
        return cls(index_by_key, starts, probabilities["option_text"].combine_chunks())

    def draw(self, parents: list[pa.Array], uniforms: np.ndarray) -> pa.Array:
        """Sample one option per home; return null where a parent is null or the parent values have no distribution."""
        keys = (
            pc.binary_join_element_wise(*parents, "|")
            if parents
            else pa.repeat("", len(uniforms))
        )
        keys = keys.dictionary_encode(null_encoding="encode")
        offsets = np.array(
            [self.lines.get(key, -1) for key in keys.dictionary.to_pylist()]
        )[keys.indices.to_numpy()]
        points = np.minimum(offsets + uniforms, np.nextafter(offsets + 1.0, -1.0))
        return self.options.take(
            pa.array(
                np.searchsorted(self.starts, points, side="right") - 1, mask=offsets < 0
            )
        )


class MaterializedProbabilities:
    """Probabilities for all traits, computed once. ``tables`` is their broadcast variable, or None if too large."""

    def __init__(
        self, trait_lines: DataFrame, max_broadcast_bytes: int = MAX_BROADCAST_BYTES
    ):
        self.frame, size_bytes = materialize_with_size(
            compute_trait_probabilities(trait_lines).drop("probability"), "odds"
        )
        sc = trait_lines.sparkSession.sparkContext
        self.tables = (
            sc.broadcast(_group_probabilities_by_file(self.frame.toArrow()))
            if size_bytes <= max_broadcast_bytes
            else None
        )


def _group_probabilities_by_file(
    probabilities: pa.Table,
) -> dict[tuple[str, str], OddsTable]:
    indexed = probabilities.append_column(
        "row", pa.array(np.arange(len(probabilities)))
    )
    files = indexed.group_by(FILE_KEY).aggregate([("row", "list")])
    return {
        (release.as_py(), file_name.as_py()): OddsTable.of(
            probabilities.take(rows.values)
        )
        for release, file_name, rows in zip(
            files["release_code"], files["file_name"], files["row_list"]
        )
    }


class PopulationSampler:
    """Samples homes for accepted requests. One instance can be reused across batches.

    The size of the probability tables is independent of the number of homes. If they are small enough to
    broadcast, all traits are sampled in one vectorised pass without a shuffle. Otherwise they stay distributed
    and each trait is sampled with a join. Both strategies use the same random numbers and produce the same homes.
    """

    def __init__(
        self,
        probabilities: MaterializedProbabilities,
        graphs: Mapping[str, TraitGraph],
        seed: int,
    ):
        self._odds = probabilities
        self._graphs = graphs
        self._seed = seed
        self._orders = {
            release: graph.draw_order([LOCATION_FIELD])
            for release, graph in graphs.items()
        }

    def draw(
        self, requests: DataFrame, n_partitions: int, releases: Sequence[str] = RELEASES
    ) -> dict[str, DataFrame]:
        """Sample and materialize each release's homes.

        The output has ``request_id``, ``year_range``, ``bldg_id``, ``lost`` and the ``in_`` columns.
        ``lost`` is true if a trait that the home needs could not be sampled.
        """
        return map_concurrently(
            requests.sparkSession,
            releases,
            lambda release: materialize(
                self._draw_release(requests, release, n_partitions), "drawn-homes"
            ),
        )

    def _draw_release(
        self, requests: DataFrame, release: str, n_partitions: int
    ) -> DataFrame:
        graph = self._graphs[release]
        traits = [graph.traits[name] for name in graph.draw_levels([LOCATION_FIELD])]
        fields = sorted(
            {COUNTY_FIELD, *graph.required, *(trait.field for trait in traits)}
        )

        # A trait that is needed only as a parent is set to null for homes whose facts make it unnecessary.
        optional_traits = [
            trait
            for trait in traits
            if not (trait.file_name and trait.field in graph.required)
        ]
        planned_traits = col("plan.trait") if optional_traits else string_array([])
        planned_requests = with_draw_plan(requests, graph).select(
            "request_id",
            "year_range",
            "num_samples",
            known_traits(release).alias("facts"),
            array_intersect(
                planned_traits, string_array(trait.name for trait in optional_traits)
            ).alias("also_needed"),
        )
        # All homes of a request share its facts, so flatten them into columns before exploding the request.
        flattened = planned_requests.selectExpr(
            "*",
            *(
                f"facts[{sql_text(field)}] AS {_quoted_column(field)}"
                for field in fields
            ),
        )
        homes = explode_requests_to_homes(
            flattened.drop("facts"), n_partitions
        ).selectExpr(
            "request_id",
            "year_range",
            "bldg_id",
            "also_needed",
            f"xxhash64({sql_text(release)}, request_id, bldg_id) AS home_key",
            *map(_quoted_column, fields),
        )
        draw = (
            self._draw_by_joins if self._odds.tables is None else self._draw_in_one_pass
        )
        sampled_homes = draw(homes, release)

        def is_needed_sql(trait: Trait) -> str:
            return (
                f"array_contains(also_needed, {sql_text(trait.name)})"
                if trait in optional_traits
                else "true"
            )

        null_checks = ", ".join(
            [
                "false",
                *(
                    f"{is_needed_sql(trait)} AND {_quoted_column(trait.field)} IS NULL"
                    for trait in traits
                ),
            ]
        )
        parent_only = (
            trait for trait in optional_traits if trait.field not in graph.required
        )
        return sampled_homes.withColumns(
            {
                "lost": expr(f"array_contains(array({null_checks}), true)"),
                **{
                    column_of(t.field): expr(
                        f"if({is_needed_sql(t)}, {_quoted_column(t.field)}, NULL)"
                    )
                    for t in parent_only
                },
                column_of(COUNTY_FIELD): before(column_of(LOCATION_FIELD), ", "),
            }
        ).drop("also_needed", "home_key")

    def _chance(self, trait: Trait) -> str:
        return uniform_sql(self._seed, "home_key", sql_text(trait.name))

    def _draw_in_one_pass(self, homes: DataFrame, release: str) -> DataFrame:
        distribute_package(homes.sparkSession)
        columns = input_columns(homes)
        draw_order = self._orders[release]
        tables = self._odds.tables
        unique_traits = list(dict.fromkeys(draw_order))

        @arrow_udf(StructType([StructField(name, StringType()) for name in columns]))
        def sample_traits(known_values: pa.Array, uniforms: pa.Array) -> pa.Array:
            values = {
                field_of(name): known_values.field(name).cast(pa.string())
                for name in columns
            }
            uniforms_by_trait = dict(
                zip(
                    unique_traits,
                    uniforms.flatten()
                    .to_numpy()
                    .reshape(len(uniforms), len(unique_traits))
                    .T,
                )
            )
            for trait in draw_order:
                table = tables.value.get((release, trait.file_name))
                if table and values[trait.field].null_count:
                    options = table.draw(
                        [values[field] for field in trait.parent_fields],
                        uniforms_by_trait[trait],
                    )
                    values[trait.field] = pc.coalesce(
                        values[trait.field], options.cast(pa.string())
                    )
            return pa.StructArray.from_arrays(list(values.values()), columns)

        uniforms = array_of(map(self._chance, unique_traits), "double")
        sampled_homes = homes.withColumn(
            "drawn", sample_traits(struct(*map(quoted, columns)), uniforms)
        )
        return sampled_homes.drop(*columns).select("*", "drawn.*").drop("drawn")

    def _draw_by_joins(self, homes: DataFrame, release: str) -> DataFrame:
        slots = slotted(self._odds.frame.filter(col("release_code") == release))
        for n_joins, trait in enumerate(self._orders[release], start=1):
            lookup_columns = {
                "release_code": lit(release),
                "file_name": lit(trait.file_name),
                "parent_values": parent_values(trait),
                "n_slots": lit(slot_count(trait)),
                "chance": expr(self._chance(trait)),
            }
            homes = (
                pick_options(
                    homes.withColumns(lookup_columns),
                    slots.filter(col("file_name") == trait.file_name),
                    "left",
                )
                .withColumn(
                    column_of(trait.field),
                    coalesce(_quoted_column(trait.field), "option_text"),
                )
                .drop("option_text", *lookup_columns)
            )
            if n_joins % JOINS_PER_STAGE == 0:
                homes = materialize(homes, "partly-drawn")
        return homes


def model_columns(graph: TraitGraph) -> list[str]:
    """Return a population's output columns: the required fields, excluding the PUMA."""
    return [
        _quoted_column(field) for field in sorted(graph.required - {LOCATION_FIELD})
    ]


def _quoted_column(field: str) -> str:
    return quoted(column_of(field))


def drop_failed_draws(homes: DataFrame) -> DataFrame:
    return homes.filter(~col("lost")).drop("lost")


def serialize_traits(homes: DataFrame) -> Column:
    """Serialize a sampled home's non-null traits as ``field=value`` pairs joined with ``|``, sorted by field."""
    pairs = (
        f"{sql_text(field + '=')} || {_quoted_column(field)}"
        for field in sorted(map(field_of, input_columns(homes)))
    )
    return expr(f"concat_ws('|', {', '.join(pairs)})")

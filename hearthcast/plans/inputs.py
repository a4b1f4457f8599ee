"""Input tables and derived lookups shared by most jobs."""

from pyspark.sql import DataFrame, Row

from hearthcast.operators import geography, population, rates, weather
from hearthcast.operators.column_plan import ColumnPlan
from hearthcast.operators.requests import validate_requests
from hearthcast.operators.rules import (
    Rulebook,
    join_measure_blocks,
    extract_rule_traits,
)
from hearthcast.operators.sizing import broadcast_if_small, collect_settings
from hearthcast.operators.trait_graph import TraitGraph
from hearthcast.session import computed_once, run_concurrently
from hearthcast.sources.built import BUILT_DIR_SETTING, BuiltTables, read_complete_table
from hearthcast.sources.tables import Tables


class Inputs(Tables):
    """Input tables and their derived lookups, each computed lazily and at most once per job.

    If the session config sets a directory of prebuilt tables, climates and rates are read from it instead of being
    recomputed. A missing or incomplete table in that directory raises an error.
    """

    @property
    def _built(self) -> BuiltTables | None:
        built_dir = self.spark.conf.get(BUILT_DIR_SETTING, None)
        return BuiltTables(self.spark, built_dir.rstrip("/")) if built_dir else None

    @computed_once
    def plan(self) -> ColumnPlan:
        return ColumnPlan.read(self["column_plan"])

    @computed_once
    def listed_measures(self) -> list[Row]:
        measures = self["measure_list"].select(
            "release_code", "measure_code", "measure_name"
        )
        return collect_settings(measures, "the measure list")

    @computed_once
    def blocks(self) -> DataFrame:
        return join_measure_blocks(self["measure_list"], self["upgrade_rules"])

    @computed_once
    def rules(self) -> Rulebook:
        return Rulebook.read(self.blocks)

    @computed_once
    def required_fields(self) -> DataFrame:
        return population.required_fields(
            self["column_plan"], extract_rule_traits(self.blocks)
        )

    @computed_once
    def graphs(self) -> dict[str, TraitGraph]:
        return population.read_trait_graphs(self["trait_lines"], self.required_fields)

    @computed_once
    def counties(self) -> DataFrame:
        return geography.get_served_counties(self["tract_lookup"])

    @computed_once
    def geoids(self) -> DataFrame:
        return broadcast_if_small(geography.geoid_lookup(self["trait_lines"]), "geoids")

    @computed_once
    def rates(self) -> DataFrame:
        if self._built:
            return broadcast_if_small(
                read_complete_table(self._built.utility_rates), "rates"
            )
        return broadcast_if_small(rates.utility_rates(self["fuel_prices"]), "rates")

    @computed_once
    def current_climate(self) -> DataFrame:
        if self._built:
            return read_complete_table(self._built.current_climate)
        return weather.current_climate(self["weather_hours"], self.counties)

    @computed_once
    def future_climate(self) -> DataFrame:
        if self._built:
            return read_complete_table(self._built.future_climate).filter(
                weather.has_hours()
            )
        return weather.future_climate(self["epw_lines"], self.counties)

    @computed_once
    def current_lookup(self) -> DataFrame:
        return weather.build_climate_lookup(self.current_climate)

    @computed_once
    def future_lookup(self) -> DataFrame:
        return weather.build_climate_lookup(self.future_climate)

    @computed_once
    def hot_counties(self) -> DataFrame:
        return weather.rank_hottest_counties(self.current_lookup, "in_county")

    @computed_once
    def requests(self) -> DataFrame:
        """All estimate requests with their validation results."""
        geoids, plan = run_concurrently(
            self.spark, lambda: self.geoids, lambda: self.plan
        )
        return validate_requests(self["estimate_requests"], geoids, plan)

"""The input tables and their declared schemas."""

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from hearthcast.domain import NEW_RELEASE, OLD_RELEASE, RELEASES, baseline_code
from hearthcast.sources.storage import exists
from hearthcast.sources.text_files import read_csv

SCHEMAS = {
    "weather_hours": (
        "gisjoin string, state_code string, date_time timestamp, dry_bulb_c double, humidity_pct double, "
        "wind_speed_ms double, wind_direction_deg double, ghr_wm2 double, dnr_wm2 double, dhr_wm2 double"
    ),
    "epw_lines": "file_path string, state_code string, delivered_at timestamp, line_no bigint, line_text string",
    "estimate_requests": (
        "request_id bigint, sent_at timestamp, request_json string, "
        "measure_costs array<struct<measure_code: string, dollars: double>>"
    ),
    "trait_lines": "file_name string, release_code string, line_no bigint, line_text string",
    "tract_lookup": (
        "tract_gisjoin string, state_code string, state_name string, county_name string, "
        "county_gisjoin string, puma_gisjoin string, puma_name string"
    ),
    "fuel_prices": "fuel string, state_name string, sourcekey string, series_title string, price double",
    "column_plan": (
        "field_name string, keep_for_model string, encoder string, label_encoder_dict string, "
        "listed_enumerations string"
    ),
    "measure_list": (
        "measure_id bigint, measure_name string, description string, measure_code string, "
        "release_code string, upgrade_name string, measure_info_file string"
    ),
    "upgrade_rules": "measure_info_file string, block_no bigint, upgrade_name string, block_json string",
}
CSV_TABLES = ("column_plan", "measure_list")

# The home tables' columns differ by release, so their schemas are inferred from the files.
HOME_TABLES = {OLD_RELEASE: "homes_2022", NEW_RELEASE: "homes_2024"}


@dataclass(frozen=True)
class Tables:
    """Reader for the input tables, each stored as a ``<name>.parquet`` file or directory in ``folder``.

    Manually maintained tables may instead be stored as ``<name>.csv`` with a header row.
    """

    spark: SparkSession
    folder: str
    _homes: dict[str, DataFrame] = field(
        default_factory=dict, init=False, repr=False, compare=False
    )

    def path(self, name: str) -> str:
        stem = f"{str(self.folder).rstrip('/')}/{name}"
        return (
            f"{stem}.csv"
            if name in CSV_TABLES and exists(self.spark, f"{stem}.csv")
            else f"{stem}.parquet"
        )

    def __getitem__(self, name: str) -> DataFrame:
        path = self.path(name)
        if path.endswith(".csv"):
            typed_columns = (
                col(column.name).cast(column.dataType)
                for column in StructType.fromDDL(SCHEMAS[name])
            )
            return read_csv(self.spark, path).select(*typed_columns)
        reader = (
            self.spark.read.schema(SCHEMAS[name])
            if name in SCHEMAS
            else self.spark.read
        )
        return reader.parquet(path)

    def homes(self, release: str = NEW_RELEASE) -> DataFrame:
        """Return a release's simulation results, with one row per home and measure."""
        if release not in self._homes:
            self._homes[release] = self[HOME_TABLES[release]]
        return self._homes[release]

    def baseline(self, release: str = NEW_RELEASE) -> DataFrame:
        """Return a release's baseline homes, before any upgrade is applied."""
        return self.homes(release).filter(col("measure_code") == baseline_code(release))

    def homes_by_release(self) -> dict[str, DataFrame]:
        return {release: self.homes(release) for release in RELEASES}

    def baseline_by_release(self) -> dict[str, DataFrame]:
        return {release: self.baseline(release) for release in RELEASES}

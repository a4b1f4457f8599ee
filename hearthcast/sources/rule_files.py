"""Readers for YAML rule files. Each file is parsed with ``yaml.safe_load`` on an executor."""

import json
from itertools import accumulate

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, inline_outer, udf

from hearthcast.frames import from_records
from hearthcast.session import distribute_package
from hearthcast.sources.raw_files import relative_file_path, read_whole_text_files

# Nested YAML aliases can expand a few lines into gigabytes ("billion laughs").
MAX_EXPANDED_CHARS = 16_000_000

_COMPACT_JSON_ENCODER = json.JSONEncoder(
    ensure_ascii=False, separators=(",", ":"), default=str
)
_OPTIONS_SCHEMA = (
    "array<struct<option_no int, package_json string, option_text string, logic_json string, lifetime double, "
    "n_costs int>>"
)


def read_rule_files(spark: SparkSession, folder: str, pattern: str) -> DataFrame:
    """Recursively read matching files, returning each one's ``blocks`` (aliases resolved) or its rejection ``reason``."""
    distribute_package(spark)
    parse_udf = udf(
        _parse_rule_file,
        "blocks array<struct<upgrade_name string, block_json string>>, reason string",
        useArrow=True,
    )
    file_contents = read_whole_text_files(spark, folder, pattern)
    # The scan skips empty files, so recover them from the file listing to quarantine them too.
    file_listing = from_records(
        spark, ({"uri": uri} for uri in file_contents.inputFiles()), "uri string"
    )
    files = file_listing.select(
        relative_file_path(spark, folder, "uri").alias("file_path")
    ).join(file_contents, "file_path", "left")
    parsed = files.select(
        col("file_path").alias("measure_info_file"), parse_udf("text").alias("parsed")
    )
    return parsed.select("measure_info_file", "parsed.*")


def list_options(upgrade_rules: DataFrame) -> DataFrame:
    """Explode each block into one row per option, with logic as JSON. ``option_no`` is 0 if a block has no options."""
    distribute_package(upgrade_rules.sparkSession)
    options = udf(_parse_options, _OPTIONS_SCHEMA, useArrow=True)("block_json")
    exploded = upgrade_rules.select(
        "measure_info_file", "block_no", "upgrade_name", inline_outer(options)
    )
    key_columns = ["measure_info_file", "block_no", "option_no"]
    return exploded.select(*key_columns, *exploded.drop(*key_columns).columns)


def _parse_rule_file(text: str | None) -> tuple[list[tuple] | None, str | None]:
    try:
        import yaml
    except ImportError as error:
        raise RuntimeError(
            "reading rule files needs PyYAML on the executors"
        ) from error
    try:
        upgrades = _dict_or_empty(yaml.safe_load(text or "")).get("upgrades")
        if not isinstance(upgrades, list):
            return None, "no list of upgrades"
        if any(
            size > MAX_EXPANDED_CHARS
            for size in accumulate(map(len, _COMPACT_JSON_ENCODER.iterencode(upgrades)))
        ):
            return None, f"expands to more than {MAX_EXPANDED_CHARS} characters"
        return [
            (
                _to_text(_dict_or_empty(block).get("upgrade_name")),
                _COMPACT_JSON_ENCODER.encode(block),
            )
            for block in upgrades
        ], None
    except (yaml.YAMLError, RecursionError, TypeError, ValueError) as error:
        return None, f"not valid: {error}"


def _parse_options(block_json: str) -> list[tuple]:
    block = _dict_or_empty(json.loads(block_json))
    numbered_options = list(
        enumerate(map(_dict_or_empty, _list_or_empty(block.get("options"))), start=1)
    ) or [(0, {})]
    return [
        (
            option_no,
            _to_json(block.get("package_apply_logic")),
            _to_text(option.get("option")),
            _to_json(option.get("apply_logic")),
            (
                float(option["lifetime"])
                if type(option.get("lifetime")) in (int, float)
                else None
            ),
            len(_list_or_empty(option.get("costs"))),
        )
        for option_no, option in numbered_options
    ]


def _dict_or_empty(value: object) -> dict:
    return value if isinstance(value, dict) else {}


def _list_or_empty(value: object) -> list:
    return value if isinstance(value, list) else []


def _to_json(value: object) -> str | None:
    return None if value is None else _COMPACT_JSON_ENCODER.encode(value)


def _to_text(value: object) -> str | None:
    return value if isinstance(value, str) else _to_json(value)

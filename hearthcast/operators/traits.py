"""Parse home trait probability tables into a catalogue, data rows and option probabilities.

Each table is a TSV file with its own schema. All tables are processed as a single DataFrame of lines
(``release_code``, ``file_name``, ``line_no``, ``line_text``), so no step loops over files.
"""

from pyspark.sql import Column, DataFrame, Observation, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_join,
    bool_or,
    coalesce,
    col,
    count,
    explode,
    get,
    lit,
    posexplode_outer,
    size,
    split,
    substr,
    transform,
    try_divide,
    when,
)

from hearthcast.functions.text import (
    before,
    decimal_number,
    field_name,
    concat_sorted_distinct,
)
from hearthcast.sources.storage import materialize

PARENT_PREFIX = "Dependency="
OPTION_PREFIX = "Option="
FILE_KEY = ["release_code", "file_name"]
LINE_KEY = [*FILE_KEY, "parent_values"]
INFINITE_DEPTH = float("inf")


def _extract_prefixed_names(header: Column, prefix: str) -> Column:
    prefixed_cells = F.filter(header, lambda cell: cell.startswith(prefix))
    return transform(prefixed_cells, lambda cell: substr(cell, lit(len(prefix) + 1)))


def _find_prefix_positions(header: Column, prefix: str) -> Column:
    return array_compact(
        transform(
            header, lambda cell, position: when(cell.startswith(prefix), position)
        )
    )


def parse_trait_headers(trait_lines: DataFrame) -> DataFrame:
    """Parse each file's header into ``trait``, ``parents`` and ``options``, with their column positions."""
    header = split("line_text", "\t")
    return trait_lines.filter(col("line_no") == 1).select(
        *FILE_KEY,
        before("file_name", ".").alias("trait"),
        _extract_prefixed_names(header, PARENT_PREFIX).alias("parents"),
        _extract_prefixed_names(header, OPTION_PREFIX).alias("options"),
        _find_prefix_positions(header, PARENT_PREFIX).alias("parent_cells"),
        _find_prefix_positions(header, OPTION_PREFIX).alias("option_cells"),
    )


def trait_catalog(trait_lines: DataFrame) -> DataFrame:
    """Return one row per file with its trait, field, and pipe-delimited parents and options."""

    def to_delimited(column: str) -> Column:
        return when(size(column) > 0, array_join(column, "|"))

    return parse_trait_headers(trait_lines).select(
        *FILE_KEY,
        "trait",
        field_name(col("trait")).alias("field"),
        to_delimited("parents").alias("dependencies"),
        to_delimited("options").alias("option_list"),
    )


def parse_trait_rows(trait_lines: DataFrame) -> DataFrame:
    """Parse data lines into pipe-delimited ``parent_values`` and a ``weight_texts`` array.

    Cells are kept as raw strings. Missing trailing cells become empty strings.
    """

    def get_cells(positions_col: str) -> Column:
        return transform(
            positions_col, lambda position: coalesce(get("cells", position), lit(""))
        )

    text = col("line_text")
    return (
        trait_lines.filter((col("line_no") > 1) & (text != "") & ~text.startswith("#"))
        .select(*FILE_KEY, "line_no", split(text, "\t").alias("cells"))
        .join(parse_trait_headers(trait_lines), FILE_KEY)
        .select(
            *FILE_KEY,
            "trait",
            "line_no",
            array_join(get_cells("parent_cells"), "|").alias("parent_values"),
            get_cells("option_cells").alias("weight_texts"),
        )
    )


def compute_trait_probabilities(trait_lines: DataFrame) -> DataFrame:
    """Return one row per parent combination and non-zero option, with its probability interval in [0, 1).

    The interval runs from ``lower`` up to ``cumulative``. Only the first line of each parent combination
    is used, and only if its weights are numeric, non-negative and not all zero.
    """
    parent_window = Window.partitionBy(*LINE_KEY)
    ordered_window = parent_window.orderBy("position")
    unbounded_window = ordered_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    options = parse_trait_headers(trait_lines).select(
        *FILE_KEY,
        size("options").alias("n_options"),
        posexplode_outer("options").alias("position", "option_text"),
    )
    return (
        parse_trait_rows(trait_lines)
        .withColumn("first_line", F.min("line_no").over(parent_window))
        .filter(col("line_no") == col("first_line"))
        .select(
            *LINE_KEY, posexplode_outer("weight_texts").alias("position", "weight_text")
        )
        .filter(col("weight_text") != "0")
        .select(
            *LINE_KEY,
            "position",
            coalesce(decimal_number(col("weight_text")), lit(-1.0)).alias("weight"),
        )
        .withColumns(
            {
                "least": F.min("weight").over(unbounded_window),
                "total": F.sum("weight").over(unbounded_window),
                "before": F.sum("weight").over(
                    ordered_window.rowsBetween(Window.unboundedPreceding, -1)
                ),
            }
        )
        .filter(
            (col("least") >= 0) & (col("weight") > 0) & (col("total") < float("inf"))
        )
        .fillna({"before": 0.0})
        .join(options, [*FILE_KEY, "position"])
        .select(
            *LINE_KEY,
            "n_options",
            (col("position") + 1).alias("option_no"),
            "option_text",
            try_divide("weight", "total").alias("probability"),
            try_divide("before", "total").alias("lower"),
            try_divide(col("before") + col("weight"), "total").alias("cumulative"),
        )
    )


def compute_dependency_levels(trait_lines: DataFrame) -> DataFrame:
    """Return each file's ``ancestors``, ``status`` (ok, cycle or blocked) and, if ok, ``draw_level``."""
    headers = parse_trait_headers(trait_lines)
    edges = headers.select(
        "release_code",
        "trait",
        explode("parents").alias("ancestor"),
        lit(1.0).alias("steps"),
    )
    defined_traits = headers.select(
        "release_code", col("trait").alias("ancestor"), lit(True).alias("has_file")
    )
    ancestor_summary = (
        _compute_transitive_closure(edges)
        .join(defined_traits, ["release_code", "ancestor"], "left")
        .groupBy("release_code", "trait")
        .agg(
            concat_sorted_distinct("ancestor").alias("ancestors"),
            F.max("steps").alias("steps"),
            bool_or(col("ancestor") == col("trait")).alias("on_cycle"),
            bool_or(col("has_file").isNull() | (col("steps") == INFINITE_DEPTH)).alias(
                "blocked"
            ),
        )
    )
    status = (
        when(col("on_cycle"), "cycle").when(col("blocked"), "blocked").otherwise("ok")
    )
    return headers.join(ancestor_summary, ["release_code", "trait"], "left").select(
        *FILE_KEY,
        "trait",
        status.alias("status"),
        when(status == "ok", coalesce("steps", lit(0))).cast("int").alias("draw_level"),
        "ancestors",
    )


def _compute_transitive_closure(edges: DataFrame) -> DataFrame:
    """Return all trait-ancestor pairs with ``steps``, the longest path length (infinite through a cycle).

    Each self-join doubles the path length covered, so a chain of n traits takes about log2(n) iterations.
    """
    paths, previous_metrics = edges, None
    while True:
        ancestor_paths = paths.toDF("release_code", "ancestor", "further", "more_steps")
        extended_paths = paths.join(
            ancestor_paths, ["release_code", "ancestor"]
        ).select("release_code", "trait", "further", col("steps") + col("more_steps"))
        steps = when(col("trait") == col("ancestor"), INFINITE_DEPTH).otherwise(
            F.max("steps")
        )
        finite_steps = when(col("steps") < INFINITE_DEPTH, col("steps"))
        observation = Observation()
        paths = materialize(
            paths.union(extended_paths)
            .groupBy("release_code", "trait", "ancestor")
            .agg(steps.alias("steps"))
            .observe(observation, count("*"), count(finite_steps), F.sum(finite_steps)),
            "ancestors",
        )
        if observation.get == previous_metrics:
            return paths
        previous_metrics = observation.get

"""Data profiling and audits for home tables.

Nearly all of them build on ``value_counts``, which covers all columns in one scan and one small shuffle.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    avg,
    bool_or,
    coalesce,
    col,
    collect_list,
    count_if,
    explode,
    expr,
    lit,
    nullif,
    posexplode,
    regexp_replace,
    sort_array,
    stddev_samp,
    struct,
    when,
)

from hearthcast.domain import (
    COUNTY_FIELD,
    NEW_RELEASE,
    OLD_RELEASE,
    STATE_FIELD,
    field_of,
)
from hearthcast.frames import (
    cells,
    from_records,
    input_columns,
    map_positions_to_names,
    numeric_columns,
    union_releases,
    string_array,
    union_all,
    value_counts,
)
from hearthcast.functions.text import (
    concat_sorted_distinct,
    split_pipe_list,
    quoted,
    remap_sql,
)
from hearthcast.operators.column_plan import is_model_field
from hearthcast.operators.quartiles import QUARTILES, quartiles
from hearthcast.operators.ranking import with_row_number
from hearthcast.operators.sizing import (
    MAX_INLINE_VALUES,
    collect_settings,
    get_max_group_size,
)
from hearthcast.sources.storage import materialize

NUMBER_TYPE, TEXT_TYPE = "int", "category"
NOT_OBSERVED = "Not observed"


def _has_value() -> Column:
    return col("value_text").isNotNull()


def _most_frequent() -> Column:
    """Aggregate value counts to the non-null mode, breaking ties by the smallest value."""
    return F.min(when(_has_value(), struct(-col("n_homes"), "value_text"))).value_text


def _column_types(homes: DataFrame) -> DataFrame:
    numeric_names = numeric_columns(homes)
    types = (
        {
            "column_name": name,
            "column_type": NUMBER_TYPE if name in numeric_names else TEXT_TYPE,
        }
        for name in input_columns(homes)
    )
    return from_records(
        homes.sparkSession, types, "column_name string, column_type string"
    )


def data_dictionary(prepared: DataFrame) -> DataFrame:
    """Return each input column's type, its sorted distinct ``values`` and whether it contains nulls."""
    observed = (
        value_counts(prepared, input_columns(prepared))
        .groupBy("column_name")
        .agg(
            sort_array(collect_list("value_text")).alias("values"),
            bool_or(~_has_value()).alias("has_null"),
        )
    )
    return (
        _column_types(prepared)
        .join(observed, "column_name", "left")
        .withColumn("values", coalesce("values", string_array([])))
        .fillna({"has_null": False})
    )


def typical_home(prepared: DataFrame) -> DataFrame:
    """Return each input column's type, with its mode if categorical or its mean if numeric."""
    numeric_value = col("value_text").try_cast("double")
    mean = F.sum(numeric_value * col("n_homes")) / F.sum(
        when(numeric_value.isNotNull(), col("n_homes"))
    )
    summary = (
        value_counts(prepared, input_columns(prepared))
        .groupBy("column_name")
        .agg(_most_frequent().alias("mode_value"), mean.alias("mean_value"))
    )
    is_numeric = col("column_type") == NUMBER_TYPE
    return (
        _column_types(prepared)
        .join(summary, "column_name", "left")
        .withColumn("mode_value", when(~is_numeric, col("mode_value")))
        .withColumn("mean_value", when(is_numeric, col("mean_value")))
    )


def profile_columns(
    homes: DataFrame, columns: Sequence[str], group_key: str
) -> DataFrame:
    """Profile each column per group: counts and mode if categorical, summary stats and exact quartiles if numeric."""
    numeric_names = [name for name in columns if name in numeric_columns(homes)]
    categorical_names = [name for name in columns if name not in numeric_names]
    non_null_count = when(_has_value(), col("n_homes"))
    categorical_stats = (
        value_counts(homes, categorical_names, [group_key])
        .groupBy(group_key, "column_name")
        .agg(
            coalesce(F.sum(non_null_count), lit(0)).alias("n_values"),
            nullif(F.count("value_text"), lit(0)).alias("n_distinct"),
            _most_frequent().alias("top_value"),
            F.max(non_null_count).alias("top_count"),
        )
    )
    aggs = [
        F.count("value").alias("n_values"),
        avg("value").alias("mean_value"),
        stddev_samp("value").alias("std_value"),
        F.min("value").alias("min_value"),
        F.max("value").alias("max_value"),
    ]
    values = homes.select(group_key, cells(numeric_names, "double", "value"))
    numeric_stats = quartiles(
        values,
        [group_key, "position"],
        "value",
        aggs,
        get_max_group_size(homes, [group_key]),
    )
    stats = union_all(
        [categorical_stats, map_positions_to_names(numeric_stats, numeric_names)]
    )
    return stats.select(
        *categorical_stats.columns,
        "mean_value",
        "std_value",
        "min_value",
        *QUARTILES,
        "max_value",
    )


def count_nulls(df: DataFrame, columns: Sequence[str], group_key: str) -> DataFrame:
    """Return the columns that contain nulls in each group, with ``n_null`` and the group's ``n_homes``."""
    null_counts = expr(
        f"array({', '.join(f'count(*) - count({quoted(name)})' for name in columns)})"
    )
    by_group = df.groupBy(group_key).agg(
        null_counts.alias("nulls"), F.count("*").alias("n_homes")
    )
    by_column = by_group.select(
        group_key, posexplode("nulls").alias("position", "n_null"), "n_homes"
    )
    return map_positions_to_names(by_column, columns).filter(col("n_null") > 0)


def code_book(homes: DataFrame) -> DataFrame:
    """Assign zero-based codes to each categorical input's distinct values, in code point order."""
    categorical_names = [
        name for name in input_columns(homes) if name not in numeric_columns(homes)
    ]
    counts = materialize(
        value_counts(homes, categorical_names).filter(_has_value()), "value-counts"
    )
    indexed = with_row_number(counts, ["column_name"], "value_text", "code")
    return indexed.select(
        "column_name", "value_text", col("code").cast("int"), "n_homes"
    )


def apply_code_book(homes: DataFrame, codes: DataFrame) -> DataFrame:
    """Label-encode categorical inputs using a materialized code book; null and unknown values become -1.

    Low-cardinality columns use map literals to avoid shuffling the homes. High-cardinality columns use a join.
    """
    categorical_names = [
        name for name in input_columns(homes) if name not in numeric_columns(homes)
    ]
    mappings = {name: {} for name in categorical_names}
    inline_candidates = codes.filter(
        col("column_name").isin(categorical_names) & (col("code") <= MAX_INLINE_VALUES)
    )
    for row in collect_settings(
        inline_candidates,
        "the code book",
        len(categorical_names) * (MAX_INLINE_VALUES + 1),
    ):
        mappings[row.column_name][row.value_text] = row.code

    code_exprs, joined = {}, homes
    for name, mapping in mappings.items():
        if len(mapping) > MAX_INLINE_VALUES:
            lookup = (
                codes.filter(col("column_name") == name)
                .select("value_text", "code")
                .toDF(name, f"code_{name}")
            )
            joined = joined.join(lookup, name, "left")
            code = quoted(f"code_{name}")
        else:
            code = remap_sql(quoted(name), mapping)
        code_exprs[name] = f"coalesce({code}, -1) AS {quoted(name)}"
    return joined.selectExpr(
        *(code_exprs.get(name, quoted(name)) for name in homes.columns)
    )


def count_observed_values(homes: DataFrame) -> DataFrame:
    """Count homes (``n_homes``) by ``field`` and non-null ``value_text``."""
    field = regexp_replace("column_name", "^in_", "in.").alias("field")
    return (
        value_counts(homes, input_columns(homes))
        .filter(_has_value())
        .select(field, "value_text", "n_homes")
    )


def _join_listed_and_observed(
    column_plan: DataFrame, observed_values: DataFrame
) -> DataFrame:
    """Return one row per field and value that is listed in the plan (``listed``) or observed in homes (``n_homes``)."""
    listed_values = column_plan.select(
        col("field_name").alias("field"),
        explode(split_pipe_list("listed_enumerations")).alias("value_text"),
        lit(True).alias("listed"),
    )
    return (
        union_all([listed_values, observed_values])
        .groupBy("field", "value_text")
        .agg(
            (F.count("listed") > 0).alias("listed"),
            coalesce(F.sum("n_homes"), lit(0)).alias("n_homes"),
        )
    )


def refresh_plan(column_plan: DataFrame, homes: DataFrame) -> DataFrame:
    """Update the column plan with the observed values and the number added or removed relative to its lists."""
    is_observed = col("n_homes") > 0
    counts = {
        "num_enumerations": count_if(is_observed),
        "n_added": count_if(is_observed & ~col("listed")),
        "n_removed": count_if(~is_observed),
    }
    field_stats = (
        _join_listed_and_observed(column_plan, count_observed_values(homes))
        .groupBy(col("field").alias("field_name"))
        .agg(
            concat_sorted_distinct(when(is_observed, col("value_text"))).alias(
                "actual_enumerations"
            ),
            *(count.alias(name) for name, count in counts.items()),
        )
    )
    in_schema = array_contains(
        string_array(map(field_of, input_columns(homes))), col("field_name")
    )
    actual = when(in_schema, coalesce("actual_enumerations", lit(""))).otherwise(
        NOT_OBSERVED
    )
    return (
        column_plan.drop("actual_enumerations", *counts)
        .join(field_stats, "field_name", "left")
        .withColumns(
            {"actual_enumerations": actual}
            | {n: when(in_schema, coalesce(n, lit(0))) for n in counts}
        )
    )


def audit_values(column_plan: DataFrame, observed_values: DataFrame) -> DataFrame:
    """Classify each model field's values as "match", "unlisted" (observed only) or "unseen" (listed only).

    ``observed_values`` is the output of ``count_observed_values``. A population covers only a few locations,
    so counties and states are never reported as unseen.
    """
    model_fields = column_plan.filter(is_model_field())
    is_observed = col("n_homes") > 0
    status = (
        when(~is_observed, "unseen").when(col("listed"), "match").otherwise("unlisted")
    )
    return (
        _join_listed_and_observed(model_fields, observed_values)
        .join(
            model_fields.select(col("field_name").alias("field")), "field", "left_semi"
        )
        .filter(is_observed | ~col("field").isin(COUNTY_FIELD, STATE_FIELD))
        .select("field", "value_text", "n_homes", status.alias("verdict"))
    )


def _join_model_fields(column_plan: DataFrame, fields: DataFrame) -> DataFrame:
    """Full outer join ``fields`` with the plan's model fields, flagging the latter as ``kept``."""
    model_fields = column_plan.filter(is_model_field()).select(
        col("field_name").alias("field"), lit(True).alias("kept")
    )
    return model_fields.join(fields, "field", "full").fillna({"kept": False})


def audit_fields(column_plan: DataFrame, observed_values: DataFrame) -> DataFrame:
    """Report model fields absent from ``count_observed_values`` ("missing") and observed non-model fields ("extra")."""
    fields = _join_model_fields(
        column_plan, observed_values.select("field", lit(True).alias("held")).distinct()
    )
    mismatch = when(col("held").isNull(), "missing").when(~col("kept"), "extra")
    return fields.select("field", mismatch.alias("gap")).dropna(subset="gap")


def compare_columns(
    column_plan: DataFrame, old: DataFrame, new: DataFrame
) -> DataFrame:
    """Report which releases contain each model field and input column. Only the releases' schemas are read."""
    in_old, in_new = (
        array_contains(string_array(map(field_of, input_columns(df))), col("field"))
        for df in (old, new)
    )
    presence = (
        when(in_old & in_new, "both")
        .when(in_old, "only_2022")
        .when(in_new, "only_2024")
        .otherwise("neither")
    )
    columns = _column_types(union_all([old, new])).select(
        regexp_replace("column_name", "^in_", "in.").alias("field")
    )
    return _join_model_fields(column_plan, columns).withColumn("presence", presence)


def compare_releases(old: DataFrame, new: DataFrame) -> DataFrame:
    """Compare each input column's distinct values across two prepared releases and report the differences."""
    homes_by_release = {OLD_RELEASE: old, NEW_RELEASE: new}
    values = (
        union_releases(
            {
                release: value_counts(df, input_columns(df))
                for release, df in homes_by_release.items()
            }
        )
        .filter(_has_value())
        .groupBy("column_name", "value_text")
        .agg(when(F.count("*") == 1, F.min("release_code")).alias("only_in"))
    )

    def concat_values_only_in(release: str) -> Column:
        value = when(col("only_in") == release, col("value_text"))
        return when(F.count(value) > 0, concat_sorted_distinct(value))

    differences = values.groupBy("column_name").agg(
        count_if(col("only_in").isNull()).alias("n_shared"),
        concat_values_only_in(OLD_RELEASE).alias("only_2022"),
        concat_values_only_in(NEW_RELEASE).alias("only_2024"),
    )
    in_both = array_contains(
        string_array(sorted(set(old.columns) & set(new.columns))), col("column_name")
    )
    status = (
        when(~in_both, "MISSING")
        .when(coalesce("only_2022", "only_2024").isNull(), "PASS")
        .otherwise("FAIL")
    )
    return (
        _column_types(union_all([old, new]))
        .join(differences, "column_name", "left")
        .fillna({"n_shared": 0})
        .select(
            "column_name", status.alias("verdict"), "n_shared", "only_2022", "only_2024"
        )
    )

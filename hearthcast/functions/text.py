"""String expressions for splitting, concatenation, number parsing and field name normalization."""

import re
import string
from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    collect_set,
    concat,
    concat_ws,
    expr,
    lit,
    lower,
    map_entries,
    regexp_replace,
    replace,
    sort_array,
    split,
    substring_index,
    transform,
    translate,
    when,
)

DECIMAL_NUMBER = r"[+-]?[0-9]+(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?"
WORD_BOUNDARY = r"(?<=[a-z0-9])(?=[A-Z])|(?<=[A-Z])(?=[A-Z][a-z])|[- ]"


def quoted(name: str) -> str:
    """Backtick-quote a column name so that Spark treats characters such as dots and slashes literally."""
    return "`" + name.replace("`", "``") + "`"


def sql_text(text: str | None) -> str:
    """Return ``text`` as a Spark SQL string literal, escaped to prevent variable substitution."""
    if text is None:
        return "CAST(NULL AS string)"
    return (
        "'"
        + text.replace("\\", "\\\\").replace("'", "\\'").replace("$", "\\u0024")
        + "'"
    )


def before(text: Column | str, separator: str) -> Column:
    """Return the substring before the first separator, or the whole string if there is no separator."""
    return substring_index(text, separator, 1)


def split_pipe_list(text: Column | str) -> Column:
    """Split a ``|``-delimited string into an array. Null input returns an empty array."""
    return coalesce(split(text, r"\|"), array().cast("array<string>"))


def concat_sorted_distinct(value: Column | str) -> Column:
    """Aggregate distinct non-null values into a ``|``-delimited string, sorted by code point."""
    return array_join(sort_array(collect_set(value)), "|")


def decimal_number(text: Column) -> Column:
    """Parse a decimal string as a double. Return null for other input, including whitespace-padded numbers."""
    return when(text.rlike(rf"\A{DECIMAL_NUMBER}\z"), text.try_cast("double"))


def whole_number(text: Column) -> Column:
    """Parse a string of one to nine digits as an integer. Return null for other input."""
    return when(text.rlike(r"\A[0-9]{1,9}\z"), text.try_cast("int"))


def remap_sql(text: str, mapping: Mapping[str, str | int]) -> str:
    """Return SQL that looks up an expression in a small mapping. Missing keys evaluate to null."""
    literals = (
        sql_text(value) if isinstance(value, str) else str(value)
        for value in mapping.values()
    )
    pairs = (f"{sql_text(key)}, {literal}" for key, literal in zip(mapping, literals))
    return f"map({', '.join(pairs)})[{text}]" if mapping else "NULL"


def remap(column: str, mapping: Mapping[str, str | int]) -> Column:
    """Apply ``remap_sql`` to the named column."""
    return expr(remap_sql(quoted(column), mapping))


def field_name(trait: Column) -> Column:
    """The field of a trait: ``EVCharger-Level2Ready`` has the field ``in.ev_charger_level2_ready``."""
    underscored = regexp_replace(
        replace(trait, lit("::"), lit("/")), WORD_BOUNDARY, "_"
    )
    # Avoid lower() for ASCII names: its first call takes seconds to load Unicode tables.
    ascii_lower = translate(underscored, string.ascii_uppercase, string.ascii_lowercase)
    return concat(
        lit("in."),
        when(trait.rlike(r"\P{ASCII}"), lower(underscored)).otherwise(ascii_lower),
    )


def field_of_trait(trait: str) -> str:
    """Apply the ``field_name`` conversion in Python, for a trait known when the query is built."""
    return "in." + re.sub(WORD_BOUNDARY, "_", trait.replace("::", "/")).lower()


def format_key_value_pairs(map_col: Column) -> Column:
    """Format a map as ``|``-delimited ``key=value`` pairs, sorted by key."""
    entries = sort_array(map_entries(map_col))
    return array_join(
        transform(entries, lambda entry: concat_ws("=", entry.key, entry.value)), "|"
    )

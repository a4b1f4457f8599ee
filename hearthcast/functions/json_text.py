"""Strict parsing of flat JSON objects.

``from_json`` ignores trailing content after the first value and doesn't distinguish ``10`` from ``"10"``.
Request validation needs to detect both, so every string is prefixed with a tag before parsing, and an
untagged sentinel is appended that directly follows the first value only if there is no trailing content.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    concat,
    from_json,
    get,
    lit,
    map_entries,
    map_from_entries,
    regexp_extract_all,
    regexp_replace,
    sort_array,
    struct,
    substr,
    transform,
    when,
)

STRING_BODY_PATTERN = r'(?:[^"\\]++|\\.)*+'
_STRING_TAG = "s"
_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def parse_tagged(text: Column) -> Column:
    """Parse ``text`` into the tagged representation expected by ``object_entries``."""
    tagged = regexp_replace(text, f'"({STRING_BODY_PATTERN})"', f'"{_STRING_TAG}$1"')
    wrapped = concat(lit("["), tagged, lit(',{"end":"end"}]'))
    return from_json(wrapped, "array<map<string,string>>", _STRICT_JSON_OPTIONS)


def is_single_object(parsed: Column) -> Column:
    """Check whether the input to ``parse_tagged`` was exactly one JSON object."""
    return get(parsed, 0).isNotNull() & get(parsed, 1)["end"].isNotNull()


def object_entries(parsed: Column) -> Column:
    """Return a map from each key to ``struct(text, literal)``, or null if the input was not a single JSON object.

    ``text`` holds string values and ``literal`` holds any other value as written. For duplicate keys, the
    last value is kept.
    """
    entries = map_entries(get(parsed, 0))
    indexed = transform(
        entries,
        lambda entry, index: struct(entry.key, index.alias("place"), entry.value),
    )
    # Wrap in a single-element array so that the sort runs once rather than once per entry.
    deduplicated = transform(array(sort_array(indexed)), _keep_last_per_key)[0]
    return when(
        is_single_object(parsed),
        map_from_entries(transform(deduplicated, _untag_entry)),
    )


def _keep_last_per_key(ordered: Column) -> Column:
    return F.filter(
        ordered, lambda entry, index: ~get(ordered, index + 1).key.eqNullSafe(entry.key)
    )


def _untag_entry(entry: Column) -> Column:
    is_string = entry.value.startswith(_STRING_TAG)
    value = struct(
        when(is_string, substr(entry.value, lit(2))).alias("text"),
        when(~is_string, entry.value).alias("literal"),
    )
    return struct(substr(entry.key, lit(2)).alias("key"), value.alias("value"))


def string_values(compact_json: Column) -> Column:
    """Extract all string values at any depth from minified JSON, excluding object keys."""
    tokens = regexp_extract_all(compact_json, lit(f'"{STRING_BODY_PATTERN}":?'), 0)
    values = array_join(F.filter(tokens, lambda token: ~token.endswith(":")), ",")
    return from_json(concat(lit("["), values, lit("]")), "array<string>")

"""Removing lines that repeat an earlier line, exactly or but for one character. Built-in functions only.

Two lines are one edit apart exactly if deleting the character at some position from one or both of them leaves
the same variant. Lines that share a variant and its position are all within one edit of each other, so each is
compared only with the earliest of them, and no pairs are listed.

A line of n characters has n variants, far too many to shuffle. But lines can only share a variant if they are equal
outside any span that holds its position. So keys are first made with half of the line deleted, then with a block
of about sqrt(n) characters, and every variant is emitted inside the blocks whose key another line has. The
variants left out have no partner.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    array_size,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    first,
    least,
    left,
    length,
    levenshtein,
    lit,
    posexplode_outer,
    right,
    sequence,
    shiftright,
    split,
    sqrt,
    struct,
    substr,
    transform,
    when,
    xxhash64,
)

from hearthcast.llm.frames import (
    column,
    fingerprint,
    alias_columns,
    row_keys,
    store,
    materialize_lookup,
    join_results,
)


def remove_duplicate_lines(
    docs: DataFrame,
    max_edits: int = 1,
    min_edit_chars: int = 10,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Drop each line that is within ``max_edits`` (0 or 1) of an earlier input line; add ``n_lines`` and ``n_removed``.

    Lines end at a line feed and are ordered by document id, then by their place. An edit inserts, deletes or
    replaces a character, and counts only between lines of at least ``min_edit_chars``; shorter ones must be equal.
    Blank lines stay. Every row is returned: a null text stays null and has no lines, a row without an id takes no
    part, and copies of a whole row all get the result that one of them would get.
    """
    if max_edits not in (0, 1):
        raise ValueError("max_edits must be 0 or 1")
    keys = row_keys(id_col, text_col)
    lines = (
        docs.select(*alias_columns(keys), split(column(text_col), "\n").alias("lines"))
        .filter(col("doc_id").isNotNull())
        .select(*keys, posexplode_outer("lines").alias("line_no", "line"))
        .filter(col("line").rlike(r"\S"))
        .select(struct(*keys, "line_no").alias("place"), "line")
    )
    line = col("line")
    prints = fingerprint(col("line"))
    halves = when(
        lit(max_edits > 0) & (col("chars") >= min_edit_chars),
        _half_deletion_keys(line, col("chars")),
    )
    occurrences = store(
        lines.withColumn("chars", length(line)).select(
            "place", *alias_columns(prints), halves.alias("halves")
        ),
        "lines",
    )
    distinct = store(
        occurrences.groupBy(*prints).agg(
            F.min("place").alias("earliest"),
            count("*").alias("copies"),
            first("halves").alias("halves"),
        ),
        "distinct-lines",
    )
    repeats = (
        occurrences.join(distinct.filter(col("copies") > 1), list(prints))
        .filter(col("place") > col("earliest"))
        .select("place")
    )
    if max_edits:
        half_keys = distinct.select(
            col("earliest").alias("place"), explode("halves").alias("key")
        )
        suspects = materialize_lookup(
            _filter_shared_keys(half_keys).select("place").distinct(), "suspects"
        )
        repeats = repeats.union(
            _find_near_duplicate_lines(
                store(lines.join(suspects, "place").distinct(), "suspect-lines")
            )
        )

    removed = (
        repeats.select("place.*")
        .groupBy(*keys)
        .agg(collect_set("line_no").alias("line_numbers"))
    )
    removed = materialize_lookup(removed, "removed-lines")
    return join_results(
        docs,
        keys,
        removed,
        lambda found: _line_removal_columns(text_col, found["line_numbers"]),
    )


def _outside_span(
    line: Column, size: Column, start: Column, stop: Column
) -> list[Column]:
    """What a line's variants of ``size`` characters have before ``start`` and from ``stop`` on."""
    return [left(line, start), right(line, size - stop)]


def _inside_span(line: Column, size: Column, start: Column, stop: Column) -> Column:
    """The part of the line that ``_outside`` leaves out."""
    return substr(line, start + 1, length(line) - (size - stop) - start)


def _span_key(line: Column, size: Column, start: Column, stop: Column) -> Column:
    return xxhash64(size, start, *_outside_span(line, size, start, stop))


def _half_deletion_keys(line: Column, chars: Column) -> Column:
    """Keys with either half deleted, for the line itself and for its variants that are one character shorter."""
    middles = [(size, shiftright(size, 1)) for size in (chars, chars - 1)]
    spans = [
        span
        for size, middle in middles
        for span in ((size, lit(0), middle), (size, middle, size))
    ]
    return array(*(_span_key(line, *span) for span in spans))


def _filter_shared_keys(rows: DataFrame) -> DataFrame:
    """The rows whose ``key`` another row has. Tasks count first, and a hot key's join partition can be split."""
    shared = store(
        rows.groupBy("key").count().filter(col("count") > 1).select("key"),
        "shared-keys",
    )
    return rows.join(shared, "key")


def _find_near_duplicate_lines(lines: DataFrame) -> DataFrame:
    """The places of those distinct lines that are one edit away from an earlier one."""
    line, size, start, stop = map(col, ("line", "size", "start", "stop"))
    width = sqrt(size).cast("int") + 16
    blocks = (
        lines.withColumn("size", explode(array(length(line), length(line) - 1)))
        .withColumn("start", explode(sequence(lit(0), size, width)))
        .withColumn("stop", least(start + width, size))
        .select(
            "place",
            struct(size, start, stop).alias("span"),
            _span_key(line, size, start, stop).alias("key"),
            _inside_span(line, size, start, stop).alias("excerpt"),
        )
    )
    kept = col("span.stop") - col("span.start")
    gap = col("gap")
    variants = store(
        _filter_shared_keys(store(blocks, "blocks"))
        .withColumn("gap", explode(sequence(lit(0), kept)))
        .select(
            "place",
            "span",
            xxhash64("key", _span_key(col("excerpt"), kept, gap, gap)).alias("variant"),
        ),
        "variants",
    )
    groups = variants.groupBy("variant").agg(
        F.min("place").alias("earliest"), count("*").alias("members")
    )
    candidates = (
        variants.join(
            store(groups.filter(col("members") > 1), "variant-groups"), "variant"
        )
        .filter(col("place") > col("earliest"))
        .groupBy("place", "earliest")
        .agg(F.min("span").alias("span"))
        .select("place", "earliest", "span.*")
    )
    pairs = candidates.join(lines, "place").join(
        lines.toDF("earliest", "other"), "earliest"
    )
    # The distance takes quadratic time, so it is measured on the block once the rest is known to be equal.
    outsides = [
        array(*_outside_span(text, size, start, stop)) for text in (line, col("other"))
    ]
    insides = [_inside_span(text, size, start, stop) for text in (line, col("other"))]
    return pairs.filter(
        (outsides[0] == outsides[1]) & (levenshtein(*insides) <= 1)
    ).select("place")


def _line_removal_columns(text_col: str, line_numbers: Column) -> dict[str, Column]:
    text = column(text_col)

    def kept(lines: Column) -> Column:
        numbers = array_except(sequence(lit(0), F.size(lines) - 1), line_numbers)
        return array_join(transform(numbers, lambda number: lines[number]), "\n")

    # Going through a one-element array splits the text once, not once per line.
    rebuilt = transform(array(split(text, "\n")), kept)[0]
    return {
        "n_lines": when(text != "", F.size(split(text, "\n")))
        .otherwise(0)
        .cast("long"),
        "n_removed": coalesce(array_size(line_numbers), lit(0)).cast("long"),
        text_col: when(line_numbers.isNull(), text).otherwise(rebuilt),
    }

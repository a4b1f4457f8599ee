import random

import pytest

from hearthcast.llm import queries, queries_sql
from hearthcast.llm.line_dedup import remove_duplicate_lines
from tests.helpers import assert_same_rows
from tests.llm.helpers import run_duckdb_query, sort_rows, prose, collect_results, table

COLUMNS = ("doc_id", "text", "n_lines", "n_removed")


def edit_distance(source: str, target: str) -> int:
    row = list(range(len(target) + 1))
    for i, source_char in enumerate(source, start=1):
        previous_row, row = row, [i]
        for j, target_char in enumerate(target):
            row.append(
                min(
                    previous_row[j] + (source_char != target_char),
                    previous_row[j + 1] + 1,
                    row[-1] + 1,
                )
            )
    return row[-1]


def reference_line_dedup(
    docs: list[tuple[int, str]], max_edits: int, min_edit_chars: int
) -> list[tuple]:
    def is_duplicate(line: str, other: str) -> bool:
        is_fuzzy_candidate = (
            min(len(line), len(other)) >= min_edit_chars
            and abs(len(line) - len(other)) <= max_edits
        )
        return line == other or (
            is_fuzzy_candidate and edit_distance(line, other) <= max_edits
        )

    seen_lines, rows = set(), []
    for doc_id, text in docs:
        lines, retained_lines = text.split("\n"), []
        for line in lines:
            if not line.strip() or not any(
                is_duplicate(line, other) for other in seen_lines
            ):
                retained_lines.append(line)
            if line.strip():
                seen_lines.add(line)
        rows.append(
            (
                doc_id,
                "\n".join(retained_lines),
                len(lines),
                len(lines) - len(retained_lines),
            )
        )
    return rows


def apply_random_edits(rng: random.Random, line: str) -> str:
    for _ in range(rng.choice([0, 1, 1, 1, 2])):
        position = rng.choice([0, len(line) // 2, len(line), rng.randint(0, len(line))])
        line = (
            line[:position]
            + rng.choice(["", "a", "é", "😀"])
            + line[position + rng.randint(0, 1) :]
        )
    return line


@pytest.mark.parametrize("max_edits, min_edit_chars", [(1, 1), (1, 10), (0, 1)])
def test_removes_only_lines_within_edit_distance_of_an_earlier_line(
    spark, max_edits, min_edit_chars
):
    rng = random.Random(3)
    original_lines = [
        "",
        " ",
        "a",
        "ab",
        "ba",
        "a" * 40,
        *(prose(rng, n_words) for n_words in range(1, 24)),
    ]
    docs = [
        (
            doc_id,
            "\n".join(
                apply_random_edits(rng, line)
                for line in rng.choices(original_lines, k=5)
            ),
        )
        for doc_id in range(45)
    ]
    actual = collect_results(
        remove_duplicate_lines(table(spark, docs), max_edits, min_edit_chars), *COLUMNS
    )
    assert actual == reference_line_dedup(docs, max_edits, min_edit_chars)


def test_handles_edge_case_rows(spark):
    line = "a line that several rows share"
    long_line = prose(random.Random(1), 60_000)
    edited_line = long_line[:123_456] + "#" + long_line[123_457:]
    docs = [
        (None, line),
        (1, None),
        (2, ""),
        (3, f"{line}\n\n{line}"),
        (4, long_line),
        (5, f"own\n{edited_line}"),
    ]
    docs += [(6, "twice"), (6, "twice"), (7, f"{line}!\nfirst"), (7, "second\nthird")]
    expected = [
        (None, line, 1, 0),
        (1, None, 0, 0),
        (2, "", 0, 0),
        (3, f"{line}\n", 3, 1),
        (4, long_line, 1, 0),
    ]
    expected += [(5, "own", 2, 1), (6, "twice", 1, 0), (6, "twice", 1, 0)]
    expected += [(7, "first", 2, 1), (7, "second\nthird", 2, 0)]
    assert collect_results(
        remove_duplicate_lines(table(spark, docs)), *COLUMNS
    ) == sort_rows(expected)


def test_handles_empty_input(spark):
    assert collect_results(remove_duplicate_lines(table(spark, [])), *COLUMNS) == []


def test_query_matches_reference_sql(spark, small_dir):
    assert_same_rows(
        queries.deduplicated_lines(spark, small_dir),
        run_duckdb_query(small_dir, queries_sql.DEDUPLICATED_LINES),
    )

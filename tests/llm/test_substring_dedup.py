import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from hearthcast.llm import queries, queries_sql
from hearthcast.llm.arrays import mix64
from hearthcast.llm.recompression import RangeHasher, compute_anchors
from hearthcast.llm.substring_dedup import remove_duplicate_passages
from tests.helpers import assert_same_rows
from tests.llm.helpers import (
    run_duckdb_query,
    sort_rows,
    prose,
    collect_results,
    table,
    split_words,
)


def anchors_of(words: list[int], window: int) -> np.ndarray:
    hashes = mix64(np.array(words, np.uint64) + np.uint64(1))
    return compute_anchors(
        hashes, RangeHasher(hashes), np.arange(len(words) - window + 1), window
    )


def reference_substring_dedup(docs: list[tuple[int, str]], window: int) -> list[tuple]:
    seen, rows = set(), []
    for doc_id, text in docs:
        words = split_words(text)
        windows = [
            tuple(words[start : start + window])
            for start in range(len(words) - window + 1)
        ]
        removed = {
            start + offset
            for start, ngram in enumerate(windows)
            if ngram in seen
            for offset in range(window)
        }
        seen.update(windows)
        rows.append(
            (
                doc_id,
                [word for pos, word in enumerate(words) if pos not in removed],
                len(words),
                removed,
            )
        )
    return rows


@settings(max_examples=200, deadline=None, database=None, derandomize=True)
@given(
    st.sampled_from([1, 2, 5, 1_000]),
    st.integers(1, 120),
    st.randoms(use_true_random=True),
)
def test_window_anchor_is_independent_of_context(vocab_size, window, rng):
    prefix, ngram, suffix = (
        rng.choices(range(vocab_size), k=size)
        for size in (rng.randint(0, 80), window, 80)
    )
    assert (
        anchors_of(prefix + ngram + suffix, window)[len(prefix)]
        == anchors_of(ngram, window)[0]
    )


def test_most_adjacent_windows_share_an_anchor():
    assert (
        len(set(anchors_of(random.Random(1).choices(range(5_000), k=50_000), 50)))
        < 50_000 / 12
    )


@pytest.mark.parametrize("window", [3, 50])
def test_removes_exactly_the_windows_seen_in_earlier_documents(spark, window):
    rng = random.Random(window)
    sources = [
        *(prose(rng, 200).split() for _ in range(5)),
        ["la"] * 200,
        ["tick", "tock"] * 100,
    ]
    sources.append(rng.choices(["0", "1"], k=200))

    def sample_passage() -> str:
        start = rng.randrange(100)
        size = rng.choice([window - 1, window, window + 1, 100])
        return rng.choice([" ", "\n", "\t "]).join(
            rng.choice(sources)[start : start + size]
        )

    docs = [
        (
            n,
            " ".join(
                f"{sample_passage()} {prose(rng, rng.randint(0, 9))}"
                for _ in range(n % 4)
            ),
        )
        for n in range(80)
    ]
    deduped_df = remove_duplicate_passages(table(spark, docs), window)
    rows = collect_results(
        deduped_df, "doc_id", "text", "n_words", "n_removed", "removed"
    )
    for (doc_id, text, n_words, n_removed, removed), expected in zip(
        rows, reference_substring_dedup(docs, window), strict=True
    ):
        positions = [
            pos for span in removed for pos in range(span["start"], span["stop"])
        ]
        assert (
            doc_id,
            split_words(text),
            n_words,
            set(positions),
        ) == expected and n_removed == len(positions) == len(set(positions))


def test_deduplicates_edge_case_rows(spark):
    shared_text, other_text, long_text = (
        prose(random.Random(size), size) for size in (60, 70, 300_000)
    )
    docs = [
        (None, shared_text),
        (1, None),
        (2, ""),
        (3, f"{shared_text}  {shared_text}"),
        (4, f" a\u00a0b\n{shared_text}\n\nend "),
    ]
    docs += [
        (5, other_text),
        (5, other_text),
        (6, f"x {other_text}"),
        (6, "y z"),
        (7, long_text),
        (8, f"first {long_text} last"),
    ]
    expected = [
        (None, shared_text, 60, 0),
        (1, None, 0, 0),
        (2, "", 0, 0),
        (3, f"{shared_text}  {shared_text}", 120, 0),
    ]
    expected += [
        (4, " a\u00a0b\nend ", 62, 60),
        (5, other_text, 70, 0),
        (5, other_text, 70, 0),
        (6, "x ", 71, 70),
        (6, "y z", 2, 0),
    ]
    expected += [(7, long_text, 300_000, 0), (8, "first last", 300_002, 300_000)]
    actual = collect_results(
        remove_duplicate_passages(table(spark, docs)),
        "doc_id",
        "text",
        "n_words",
        "n_removed",
    )
    assert actual == sort_rows(expected)


def test_empty_input_returns_no_rows(spark):
    assert collect_results(remove_duplicate_passages(table(spark, [])), "doc_id") == []


def test_query_matches_reference_sql(spark, small_dir):
    expected = run_duckdb_query(small_dir, queries_sql.DEDUPLICATED_PASSAGES)
    assert_same_rows(queries.deduplicated_passages(spark, small_dir), expected)

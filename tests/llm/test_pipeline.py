import random

import pytest

import corpus_pipeline
from tests.llm.helpers import run_duckdb_query, prose, collect_results, table

DOCUMENTS = "doc_id long, text string, n_chars long, score string, kept string, n_removed string"


def run_pipeline_stages(
    spark, docs: list[tuple], labels: list[tuple], work_dir
) -> list:
    """Run the pipeline and return a ``{doc_id: text}`` dict per cleaning stage, followed by the set of packed IDs."""
    table(spark, labels, "doc_id long, quality int").write.parquet(
        str(work_dir / "labels.parquet")
    )
    df, stage_outputs = (
        table(
            spark, ((*doc, len(doc[1] or ""), "a", "b", "c") for doc in docs), DOCUMENTS
        ),
        [],
    )
    for name, stage in corpus_pipeline.STAGES[:-1]:
        stage(spark, df, str(work_dir)).write.parquet(str(work_dir / name))
        previous_df, df = df, spark.read.parquet(str(work_dir / name))
        rows = collect_results(df, *previous_df.columns[:6])
        assert df.dtypes == previous_df.dtypes and all(
            row[2:] == (len(row[1] or ""), "a", "b", "c") for row in rows
        )
        stage_outputs.append({row[0]: row[1] for row in rows})
    return [
        *stage_outputs,
        {
            row.doc_id
            for row in corpus_pipeline.pack_sequences(
                spark, df, str(work_dir)
            ).collect()
        },
    ]


def test_each_stage_removes_only_targeted_content(spark, tmp_path):
    rng = random.Random(1)
    clean_docs = {
        doc_id: "\n".join(
            prose(rng, rng.randint(60, 120)) for _ in range(1 + doc_id % 3)
        )
        for doc_id in range(120)
    }
    low_quality_docs = {
        doc_id: prose(rng, 150).upper().replace(" ", "!! ")
        for doc_id in range(120, 160)
    }
    unique_text = prose(rng, 100)
    duplicate_passage = " ".join(clean_docs[3].split()[:55])
    duplicate_docs = {
        200: clean_docs[0],
        201: f"{unique_text}\n{clean_docs[6][:-1]}",
        202: " ".join(clean_docs[2].split()[1:]),
        203: f"{duplicate_passage} {unique_text[::-1]}",
    }
    labels = [(doc_id, int(doc_id in clean_docs)) for doc_id in range(10, 150)]
    stage_outputs = run_pipeline_stages(
        spark,
        list((clean_docs | low_quality_docs | duplicate_docs).items()),
        labels,
        tmp_path,
    )
    assert stage_outputs == [
        clean_docs | duplicate_docs,
        clean_docs
        | {201: unique_text, 202: duplicate_docs[202], 203: duplicate_docs[203]},
        clean_docs | {201: unique_text, 203: duplicate_docs[203]},
        clean_docs | {201: unique_text, 203: unique_text[::-1]},
        {*clean_docs, 201, 203},
    ]


@pytest.mark.parametrize(
    "docs",
    [
        [],
        [
            (None, "no id"),
            (1, None),
            (2, ""),
            (3, "twice"),
            (3, "twice"),
            (4, prose(random.Random(2), 200_000)),
        ],
    ],
    ids=["empty", "odd"],
)
def test_edge_case_rows_pass_all_stages_without_labels(spark, tmp_path, docs):
    assert run_pipeline_stages(spark, docs, [], tmp_path) == [dict(docs)] * 4 + [
        set(dict(docs))
    ]


def test_full_pipeline_drops_low_quality_and_duplicate_docs(spark, medium_dir):
    packed_ids = {
        row.doc_id for row in corpus_pipeline.run(spark, medium_dir).collect()
    }
    sql = """
        SELECT doc_id, quality, doc_id > min(doc_id) OVER (PARTITION BY text) AS is_copy
        FROM documents LEFT JOIN labels USING (doc_id)
    """
    docs = run_duckdb_query(medium_dir, sql).to_pylist()
    expected_ids = {
        doc["doc_id"] for doc in docs if doc["quality"] == 1 and not doc["is_copy"]
    }
    assert packed_ids.isdisjoint(
        doc["doc_id"] for doc in docs if doc["quality"] == 0 or doc["is_copy"]
    )
    assert len(packed_ids & expected_ids) >= 0.9 * len(expected_ids)

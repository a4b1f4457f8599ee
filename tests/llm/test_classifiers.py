import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import avg, col, count, when

from hearthcast.llm import queries
from hearthcast.llm.examples import clean_labels, sample_labels
from hearthcast.llm.gru import AttentiveGru
from hearthcast.llm.quality import FourierFeatures, fit_quality_model
from hearthcast.llm.text_statistics import STATISTICS, compute_text_statistics
from hearthcast.llm.toxicity import Windows, fit_toxicity_model
from tests.llm.helpers import run_duckdb_query, prose, collect_results, table

LABELS = "doc_id long, quality int, toxic int"

# Made-up words used as placeholders for insults.
TOXIC_WORDS = ["zorkle", "gribbux", "vexmuck"]


def insulting(chance: random.Random, n_words: int) -> str:
    return " ".join(
        chance.sample(
            [*prose(chance, n_words).split(), *chance.sample(TOXIC_WORDS, 2)],
            n_words + 2,
        )
    )


def score_texts(spark, model, texts: list[str | None]) -> list[float]:
    return [
        score
        for _, score in collect_results(
            model.score(table(spark, enumerate(texts))), "doc_id", "score"
        )
    ]


def test_text_statistics_match_hand_computed_values():
    null_stats, actual, empty_stats = compute_text_statistics(
        pa.array([None, "Go go go!\nab ab\nab ab\n#12", ""])
    )
    char_ratios = np.array([13, 1, 2, 0, 1, 1]) / 25
    expected = [
        *char_ratios,
        np.log(9),
        np.log(1 + 18 / 8),
        1,
        7 / 8,
        6 / 8,
        5 / 8,
        3 / 8,
        3 / 8,
        np.log(3),
        3 / 4,
    ]
    assert dict(zip(STATISTICS, actual)) == pytest.approx(
        dict(zip(STATISTICS, expected))
    )
    assert not null_stats.any() and not empty_stats.any()


def test_fourier_features_approximate_gaussian_kernel():
    scales = np.array([1.0, 10.0])
    points = np.random.default_rng(1).standard_normal((20, 2))
    features = FourierFeatures.draw(scales, 20_000, bandwidth=1.5, seed=0)(
        points * scales
    )[:, :-1]
    kernel = np.exp(-((points[:, None] - points) ** 2).sum(axis=2) / (2 * 1.5**2))
    np.testing.assert_allclose(features @ features.T, kernel, atol=0.04)


def test_gru_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    shapes = [values.shape for values in AttentiveGru.initial(3, 2, rng).parameters]
    network = AttentiveGru(*map(rng.standard_normal, shapes))
    inputs = rng.standard_normal((5, 4, 3))
    weights = rng.standard_normal(4)
    mask = np.arange(5)[:, None] < [5, 5, 3, 1]
    gradients, d_inputs = network.run(inputs, mask, remember=True).gradients(weights)
    for values, gradient in zip([*network.parameters, inputs], [*gradients, d_inputs]):
        for index in np.ndindex(values.shape):
            outputs = []
            for delta in (1e-6, -2e-6, 1e-6):
                values[index] += delta
                outputs.append(network.run(inputs, mask).logits @ weights)
            assert gradient[index] == pytest.approx(
                (outputs[0] - outputs[1]) / 2e-6, abs=1e-6
            )


@pytest.mark.parametrize("n_words", [1, 32, 33, 56, 57, 1_000])
def test_windows_overlap_and_cover_every_word(n_words):
    windows = Windows.of(
        pa.array([" ".join(map(str, range(n_words)))]), np.empty(0, np.uint64)
    )
    covered_words = [set(words) - {n_words} for words in windows.words.T.tolist()]
    assert set.union(*covered_words) == set(range(n_words))
    assert all(
        len(first & second) >= 8
        for first, second in zip(covered_words, covered_words[1:])
    )


def test_drops_invalid_or_conflicting_labels_and_caps_sample_size(spark):
    raw_labels = [(None, 1), (1, None), (2, 7), (3, 0), (3, 1), (4, 1), (4, 1), (5, 0)]
    assert sorted(
        clean_labels(table(spark, raw_labels, LABELS), "quality", "doc_id").collect()
    ) == [(4, 1), (5, 0)]
    labels_df = clean_labels(
        table(spark, ((doc_id, 1) for doc_id in range(5_000)), LABELS),
        "quality",
        "doc_id",
    )
    sample, repartitioned_sample = (
        sample_labels(df, 40, seed=1).collect()
        for df in (labels_df, labels_df.repartition(5))
    )
    assert len(sample) == 40 and sample == repartitioned_sample


def test_quality_model_classifies_held_out_texts_and_scores_edge_cases(spark):
    rng = random.Random(1)
    transforms = [
        str,
        str,
        str,
        str.upper,
        lambda text: text.replace(" ", " ### "),
        lambda text: "spam " * len(text),
    ]
    docs = [
        (doc_id, transforms[doc_id % 6](prose(rng, rng.randint(20, 400))))
        for doc_id in range(360)
    ]
    labels_df = table(
        spark, ((doc_id, int(doc_id % 6 < 3)) for doc_id in [*range(300), 999]), LABELS
    )
    model = fit_quality_model(
        table(spark, [*docs, (None, "no id"), (5, None), docs[0]]), labels_df
    )
    held_out_scores = score_texts(spark, model, [text for _, text in docs[300:]])
    assert [score > 0.5 for score in held_out_scores] == [
        doc_id % 6 < 3 for doc_id in range(60)
    ]
    null_score, empty_score, *other_scores = score_texts(
        spark, model, [None, "", " ", "😀", prose(rng, 400_000)]
    )
    assert null_score == empty_score and all(
        0 <= score <= 1 for score in [empty_score, *other_scores]
    )
    assert (np.diff(model.probabilities) >= 0).all()


def test_toxicity_model_detects_insults_at_any_position_and_scores_edge_cases(spark):
    rng = random.Random(2)
    docs = [
        (doc_id, (prose if doc_id % 4 else insulting)(rng, rng.randint(3, 300)))
        for doc_id in range(400)
    ]
    labels_df = table(
        spark, ((doc_id, None, int(doc_id % 4 == 0)) for doc_id in range(450)), LABELS
    )
    model = fit_toxicity_model(
        table(spark, [*docs, (None, "no id"), (401, None), docs[0]]),
        labels_df,
        steps=100,
    )
    long_text = prose(rng, 200_000)
    toxic_passage = insulting(rng, 10)
    clean_scores = score_texts(
        spark, model, [None, "", "?!", prose(rng, 50), long_text]
    )
    toxic_scores = score_texts(
        spark,
        model,
        [
            toxic_passage,
            f"{toxic_passage} {long_text}",
            f"{long_text} {toxic_passage}",
            "ZORKLES, and Gribbuxes!",
        ],
    )
    assert (
        clean_scores[0] == clean_scores[1]
        and 0 <= min(clean_scores)
        and max(clean_scores) < 0.5 < min(toxic_scores)
        and max(toxic_scores) <= 1
    )


@pytest.mark.parametrize(
    "fit, marks, expected",
    [
        (fit_quality_model, [], 0.5),
        (fit_quality_model, [0], 0),
        (fit_quality_model, [1, 1], 1),
        (fit_toxicity_model, [], 0),
        (fit_toxicity_model, [1], 1),
    ],
)
def test_scores_are_constant_when_a_class_is_missing(spark, fit, marks, expected):
    docs_df = table(spark, enumerate(["one text", "another"][: len(marks)]))
    model = fit(
        docs_df,
        table(
            spark,
            ((doc_id, label, label) for doc_id, label in enumerate(marks)),
            LABELS,
        ),
    )
    assert score_texts(spark, model, ["any text", None]) == pytest.approx(
        [expected] * 2
    )
    assert score_texts(spark, model, []) == []


@pytest.mark.parametrize(
    "query, label",
    [(queries.quality_scores, "quality"), (queries.toxicity_scores, "toxic")],
)
def test_queries_predict_held_out_labels(spark, medium_dir, query, label):
    scored_df = query(spark, medium_dir).join(
        spark.read.parquet(f"{medium_dir}/labels.parquet"), "doc_id", "left"
    )
    is_correct = when(col("held_out"), (col("predicted") == col(label)).cast("int"))
    n_scored, accuracy = scored_df.agg(count("score"), avg(is_correct)).first()
    assert (
        n_scored == len(run_duckdb_query(medium_dir, "SELECT doc_id FROM documents"))
        and accuracy >= 0.95
    )

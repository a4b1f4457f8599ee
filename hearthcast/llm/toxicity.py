"""A toxicity classifier: a bidirectional GRU with attention over the words of overlapping windows.

A word enters the network as its own embedding next to the summed embeddings of its character n-grams, so unseen
spellings of a known word still count. Windows cover the whole text, and a text's odds are the sum of its windows'
odds: one toxic passage is enough, wherever it lies. Training needs only labels of whole documents.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, octet_length, xxhash64

from hearthcast.llm.arrays import (
    slice_by_size,
    lengths_to_offsets,
    parent_indices,
    ranges,
)
from hearthcast.llm.examples import clean_labels, join_labelled_texts, sample_labels
from hearthcast.llm.frames import store, make_text_udf, text_or_empty
from hearthcast.llm.gru import AttentiveGru, sigmoid
from hearthcast.llm.lexicon import Terms, build_lexicon, lookup_term_indices

WINDOW_WORDS, STRIDE_WORDS = 32, 24
EMBEDDING_SIZE, HIDDEN_SIZE = 8, 12

_WINDOWS_PER_RUN = 512

# A training step takes so many documents, and learns from the highest-scoring windows of each.
_BATCH_DOCS, _BATCH_WINDOWS = 32, 8
_NETWORK_RATE = 0.01
_EMBEDDING_RATE = 0.0002
_DROPOUT = 0.05


@dataclass(frozen=True)
class Windows:
    """Texts as ``per_text`` windows each. ``words`` is step by window and numbers the distinct words, then padding.

    ``word_rows`` and ``gram_rows`` are the embedding rows of the distinct words and of their n-grams.
    """

    word_rows: np.ndarray
    gram_rows: np.ndarray
    gram_counts: np.ndarray
    words: np.ndarray
    per_text: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, lexicon: np.ndarray) -> "Windows":
        terms = Terms.of(texts)
        # The last window is moved back to end with the text, so only texts shorter than one window are padded.
        last_start = np.maximum(terms.counts - WINDOW_WORDS, 0)
        per_text = -(-last_start // STRIDE_WORDS) + 1
        text = parent_indices(per_text)
        padding = np.int32(len(terms.gram_counts))
        place = (
            np.minimum(ranges(0, per_text) * STRIDE_WORDS, last_start[text])
            + np.arange(WINDOW_WORDS)[:, None]
        )
        place = np.where(
            place < terms.counts[text],
            place + lengths_to_offsets(terms.counts)[text],
            len(terms.codes),
        )
        rows = np.split(lookup_term_indices(lexicon, terms.keys), [padding])
        return cls(
            *rows, terms.gram_counts, np.append(terms.codes, padding)[place], per_text
        )

    def present(self, chosen: slice | np.ndarray) -> np.ndarray:
        """Which steps of the chosen windows hold a word. The first always counts, so that empty texts get a score."""
        return (self.words[:, chosen] < len(self.word_rows)) | (
            np.arange(WINDOW_WORDS) == 0
        )[:, None]


@dataclass(frozen=True)
class ToxicityModel:
    """``embeddings`` has a row for each term of the lexicon, and a last one of zeros for all others."""

    lexicon: np.ndarray
    embeddings: np.ndarray
    network: AttentiveGru

    @classmethod
    def untrained(
        cls, lexicon: np.ndarray, chances: np.ndarray, logit: float, seed: int
    ) -> "ToxicityModel":
        """A term's embedding starts as long as its chance of marking a text, which few labels couldn't teach it."""
        network = AttentiveGru.initial(
            2 * EMBEDDING_SIZE, HIDDEN_SIZE, np.random.default_rng(seed)
        )
        network.bias[:] = logit
        return cls(
            lexicon,
            np.outer(np.append(chances, 0), np.ones(EMBEDDING_SIZE)).astype(np.float32),
            network,
        )

    def embed(self, windows: Windows) -> np.ndarray:
        """The input vector of each distinct word, followed by zeros for padding."""
        grams = np.add.reduceat(
            self.embeddings.take(windows.gram_rows, axis=0),
            lengths_to_offsets(windows.gram_counts)[:-1],
        )
        return np.pad(
            np.hstack([self.embeddings.take(windows.word_rows, axis=0), grams]),
            ((0, 1), (0, 0)),
        )

    def window_logits(self, windows: Windows, inputs: np.ndarray) -> np.ndarray:
        runs = slice_by_size(np.ones(windows.words.shape[1], int), _WINDOWS_PER_RUN)
        return np.concatenate(
            [
                self.network.run(
                    inputs.take(windows.words[:, run], axis=0), windows.present(run)
                ).logits
                for run in runs
            ]
        )

    def predict(self, texts: pa.Array) -> pa.Array:
        windows = Windows.of(texts, self.lexicon)
        return pa.array(
            sigmoid(
                _pool_window_logits(
                    self.window_logits(windows, self.embed(windows)), windows.per_text
                )
            )
        )

    def score(
        self, docs: DataFrame, text_col: str = "text", score_col: str = "score"
    ) -> DataFrame:
        """Add to every row the probability that its whole text is toxic, in one pass without a shuffle.

        A null text is scored as the empty text, and equal texts get equal scores. The model's size is fixed.
        """
        shared = docs.sparkSession.sparkContext.broadcast(self)
        predict = make_text_udf(
            docs.sparkSession, lambda texts: shared.value.predict(texts), "double"
        )
        return docs.withColumn(score_col, predict(text_or_empty(text_col)))


def fit_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str = "toxic",
    id_col: str = "doc_id",
    text_col: str = "text",
    max_examples: int = 8_000,
    max_sample_bytes: int = 32 << 20,
    steps: int = 200,
    seed: int = 0,
) -> ToxicityModel:
    """Learn from a random sample of the documents that ``labels`` marks 1 (toxic) or 0.

    The sample is all that leaves the cluster. It has at most ``max_examples`` whole texts and ``max_sample_bytes``,
    half of each for either class. Labels that are null, contradict each other or belong to no document are ignored,
    and copies of a text count once. Without toxic examples every text scores 0; with only toxic ones, 1.
    """
    known = store(clean_labels(labels, label_col, id_col).hint("rebalance"), "labels")
    clean, toxic = (
        sample_labels(known.filter(col("label") == label), max_examples // 2, seed)
        for label in (0, 1)
    )
    examples = (
        join_labelled_texts(docs, clean.union(toxic), id_col, text_col)
        .select("text", "label")
        .distinct()
    )
    examples = store(
        examples.withColumn("draw", xxhash64("text", "label", lit(seed))),
        "toxicity-examples",
    )
    clean, toxic = (
        _collect_texts_within_budget(
            examples.filter(col("label") == label), max_sample_bytes // 2
        )
        for label in (0, 1)
    )
    return train(clean, toxic, steps, seed)


def train(clean: pa.Array, toxic: pa.Array, steps: int, seed: int) -> ToxicityModel:
    """Minimise the cross-entropy of whole texts: Adam for the network, plain steps for the sparse embeddings."""
    random = np.random.default_rng(seed)
    if not len(clean) or not len(toxic):
        return ToxicityModel.untrained(
            np.empty(0, np.uint64), np.empty(0), 100 if len(toxic) else -100, seed
        )

    model = ToxicityModel.untrained(*build_lexicon(clean, toxic), -3, seed)
    texts = pa.concat_arrays([clean, toxic])
    means, squares = (
        [np.zeros_like(values) for values in model.network.parameters] for _ in range(2)
    )
    labels = np.arange(_BATCH_DOCS) < _BATCH_DOCS // 3
    for step in range(1, steps + 1):
        rows = random.integers(
            np.where(labels, len(clean), 0), np.where(labels, len(texts), len(clean))
        )
        decay = min(1.0, 2 * (1 - (step - 1) / steps))
        windows = Windows.of(texts.take(rows), model.lexicon)
        gradients = _train_on_batch(
            model, windows, labels, _EMBEDDING_RATE * decay, random
        )
        for values, gradient, mean, square in zip(
            model.network.parameters, gradients, means, squares
        ):
            mean += 0.1 * (gradient - mean)
            square += 0.01 * (gradient * gradient - square)
            values -= (
                _NETWORK_RATE
                * decay
                * mean
                / (1 - 0.9**step)
                / (np.sqrt(square / (1 - 0.99**step)) + 1e-6)
            )
    return model


def _train_on_batch(
    model: ToxicityModel,
    windows: Windows,
    labels: np.ndarray,
    rate: float,
    random: np.random.Generator,
) -> list[np.ndarray]:
    """Move the embeddings of one batch's words, and return the gradients of the network."""
    kept = np.repeat(
        random.random((len(windows.word_rows) + 1, 2)) >= _DROPOUT,
        EMBEDDING_SIZE,
        axis=1,
    )
    inputs = model.embed(windows) * kept
    text = parent_indices(windows.per_text)
    window_logits = model.window_logits(windows, inputs)
    errors = sigmoid(_pool_window_logits(window_logits, windows.per_text)) - labels

    # Windows are drawn in proportion to their odds, and share the text's error as if there were no others.
    ranking = np.lexsort((-window_logits - random.gumbel(size=len(text)), text))
    chosen = ranking[ranges(0, windows.per_text) < _BATCH_WINDOWS]
    run = model.network.run(
        inputs.take(windows.words[:, chosen], axis=0),
        windows.present(chosen),
        remember=True,
    )
    shares = np.exp(
        run.logits
        - _pool_window_logits(run.logits, np.minimum(windows.per_text, _BATCH_WINDOWS))[
            text[chosen]
        ]
    )
    d_logits = errors[text[chosen]] * shares
    gradients, d_steps = run.gradients(d_logits.astype(np.float32))

    d_inputs = np.zeros_like(inputs)
    _scatter_add_rows(d_inputs, windows.words[:, chosen].ravel(), d_steps)
    change = (-rate * d_inputs * kept)[:-1]
    _scatter_add_rows(model.embeddings, windows.word_rows, change[:, :EMBEDDING_SIZE])
    _scatter_add_rows(
        model.embeddings,
        windows.gram_rows,
        np.repeat(change[:, EMBEDDING_SIZE:], windows.gram_counts, axis=0),
    )
    model.embeddings[-1] = 0
    return gradients


def _scatter_add_rows(table: np.ndarray, rows: np.ndarray, values: np.ndarray) -> None:
    width = table.shape[1]
    np.add.at(
        table.reshape(-1),
        (rows[:, None] * width + np.arange(width)).ravel(),
        values.ravel(),
    )


def _pool_window_logits(window_logits: np.ndarray, per_text: np.ndarray) -> np.ndarray:
    return np.logaddexp.reduceat(
        window_logits.astype(float), lengths_to_offsets(per_text)[:-1]
    )


def _collect_texts_within_budget(examples: DataFrame, max_bytes: int) -> pa.Array:
    """The texts in the order of their draw, leaving out each that would no longer fit."""
    left_out = []
    for draw, size in sorted(examples.select("draw", octet_length("text")).collect()):
        if size <= max_bytes:
            max_bytes -= size
        else:
            left_out.append(draw)
    return (
        examples.filter(~col("draw").isin(left_out))
        .toArrow()
        .sort_by("draw")["text"]
        .combine_chunks()
    )

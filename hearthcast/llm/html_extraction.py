"""Extract the main text of web pages as the maximum-scoring token subsequence (Pasternack and Roth, 2009).

Words have positive scores and tags negative ones, so the best contiguous region has a high text-to-markup ratio.
Token weights are learned from labelled pages: tags that rarely occur inside the content are heavily penalised, and
words in elements that rarely hold content score close to zero.
"""

import math
from collections import Counter
from collections.abc import Iterable
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import desc, lit

from hearthcast.llm.frames import column, map_texts, make_text_udf, text_or_empty
from hearthcast.llm.markup import INLINE_ELEMENTS, Page, Token, extract_text_blocks

# A word that is certainly content scores 1. These bounds keep word scores positive and tag scores negative.
LEAST_WORD_SCORE, LEAST_TAG_COST = 0.02, 0.002

# Fallback weights for token kinds not seen in the labelled pages. The listed tags are common in body text.
UNSEEN_LINK_SCORE, UNSEEN_TAG_COST = 0.1, 3.0
_PROSE_ELEMENTS = INLINE_ELEMENTS | set(
    "blockquote dd dl dt figcaption figure h1 h2 h3 h4 h5 h6 hr li ol p pre table tbody td th thead tr ul".split()
)


@dataclass(frozen=True)
class TokenWeights:
    """Per-word and per-tag weights, keyed by feature."""

    learned: dict[str, float] = field(default_factory=dict)

    def score(self, token: Token) -> float:
        weight = (
            self.learned.get(token.detail)
            or self.learned.get(token.kind)
            or _default_weight(token)
        )
        return weight if weight < 0 else weight * token.words

    def main_text(self, html: str) -> str:
        tokens = Page.parse(html).tokens
        return "\n\n".join(
            text
            for text, _ in extract_text_blocks(
                tokens[find_max_subarray(map(self.score, tokens))]
            )
        )


def find_max_subarray(scores: Iterable[float]) -> slice:
    """Return the first maximum-sum slice (Kadane's algorithm), or an empty slice if no score is positive."""
    best_slice = slice(0, 0)
    best_sum = 0.0
    start = 0
    running_sum = 0.0
    for index, score in enumerate(scores):
        if running_sum <= 0:
            start, running_sum = index, 0.0
        running_sum += score
        if running_sum > best_sum:
            best_slice = slice(start, index + 1)
            best_sum = running_sum
    return best_slice


def learn_weights(
    pages: DataFrame,
    html_col: str = "html",
    content_col: str | None = None,
    max_features: int = 50_000,
) -> TokenWeights:
    """Learn weights for the most frequent features from how often each occurs inside the labelled content.

    ``content_col`` holds each page's main text, as blocks separated by blank lines. If it is omitted or null, the
    page's ``article`` or ``main`` element is used as the label. Pages with neither are skipped.
    """
    content = column(content_col) if content_col else lit(None).cast("string")
    labelled_df = pages.select(
        text_or_empty(html_col).alias("text"), content.alias("content")
    )
    counts_df = (
        map_texts(
            labelled_df, _count_features, "feature string, inside long, seen long"
        )
        .groupBy("feature")
        .agg(F.sum("inside").alias("inside"), F.sum("seen").alias("seen"))
        .orderBy(desc("seen"), "feature")
        .limit(max_features)
    )
    return TokenWeights(
        {
            feature: _compute_weight(feature, n_content, n_total)
            for feature, n_content, n_total in counts_df.collect()
        }
    )


def extract_main_text(
    pages: DataFrame,
    weights: TokenWeights,
    html_col: str = "html",
    text_col: str = "text",
) -> DataFrame:
    """Add each page's main text as ``text_col``, in a single pass without a shuffle.

    Character references are decoded, whitespace within a block is collapsed, and blocks are joined by a blank line.
    Null, empty and boilerplate-only pages yield an empty string. Ties between regions resolve to the first one, and
    duplicate rows are preserved.
    """

    def extract_batch(batch: pa.Array) -> pa.Array:
        return pa.array(
            [weights.main_text(html) for html in batch.to_pylist()], pa.string()
        )

    return pages.withColumn(
        text_col,
        make_text_udf(pages.sparkSession, extract_batch, "string")(
            text_or_empty(html_col)
        ),
    )


def _is_tag(feature: str) -> bool:
    return feature.startswith("<")


def _default_weight(token: Token) -> float:
    if not _is_tag(token.kind):
        return UNSEEN_LINK_SCORE if token.kind == "link" else 1.0
    is_prose_tag = (
        token.kind.strip("</>") in _PROSE_ELEMENTS or " in article" in token.detail
    )
    return -LEAST_TAG_COST if is_prose_tag else -UNSEEN_TAG_COST


def _compute_weight(feature: str, n_content: int, n_total: int) -> float:
    content_prob = (n_content + 0.5) / (n_total + 1)
    if _is_tag(feature):
        return min(math.log(content_prob / (1 - content_prob)), -LEAST_TAG_COST)
    return max(2 * content_prob - 1, LEAST_WORD_SCORE)


def _find_labelled_region(page: Page, content: str | None) -> slice | None:
    if content is None:
        return page.marked
    label_blocks = {" ".join(block.split()) for block in content.split("\n\n")}
    blocks = extract_text_blocks(page.tokens)
    matched = blocks[
        find_max_subarray(
            len(text) if text in label_blocks else -len(text) for text, _ in blocks
        )
    ]
    return slice(matched[0][1].start, matched[-1][1].stop) if matched else slice(0, 0)


def _count_features(pages: pa.RecordBatch) -> pa.RecordBatch:
    content_counts = Counter()
    total_counts = Counter()
    for html, content in zip(pages["text"].to_pylist(), pages["content"].to_pylist()):
        page = Page.parse(html)
        if region := _find_labelled_region(page, content):
            for counts, tokens in (
                (total_counts, page.tokens),
                (content_counts, page.tokens[region]),
            ):
                for kind, detail, _, n_words, _ in tokens:
                    counts[kind, detail] += n_words or _is_tag(kind)
    rows = [
        (feature, content_counts[pair], count)
        for pair, count in total_counts.items()
        if count
        for feature in pair
    ]
    schema = pa.struct(
        {"feature": pa.string(), "inside": pa.int64(), "seen": pa.int64()}
    )
    return pa.RecordBatch.from_struct_array(pa.array(rows, schema))

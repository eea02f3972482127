"""Extract the main text of web pages as a maximum-scoring subsequence (Pasternack and Roth, 2009).

A page is a sequence of words and tags. From labelled pages we learn, for each token context, the
probability ``p`` that the token lies in the content region. A word then scores ``-log(1 - p)``,
which is positive, and a tag ``log(p)``, which is negative. One linear scan finds the contiguous
region with the highest sum. Boilerplate inside that region, such as an ad between two paragraphs,
is excluded from the text.
"""

import math
from collections import Counter
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field
from functools import cache

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from codeassay.llm.batches import (
    map_chunks,
    repartition_small_input,
    with_computed_columns,
)
from codeassay.llm.html_tokens import (
    HEADING_TAGS,
    INLINE_TAGS,
    LIST_TAGS,
    PROSE_TAGS,
    TokenContext,
    Token,
    read_page,
)
from codeassay.operators.partitioning import bounded_sample

MAX_LABELLED_PAGES = 5_000

# Prior probability that a word is content, by element kind.
_WORD_PRIORS = {"prose": 0.9, "heading": 0.9, "list": 0.6, "bare": 0.4, "link": 0.1}
_PERIPHERY_FACTOR = 0.2
_TEXT_TAGS = INLINE_TAGS | HEADING_TAGS | PROSE_TAGS | {"br"}
_PRIOR_TOKENS = 20
_MAX_PROBABILITY = 0.99
_LABEL_WORDS = 4
_COUNTS_SCHEMA = """zone string, is_central boolean, is_tag boolean, name string, is_furniture boolean,
    content bigint, seen bigint"""


@dataclass(frozen=True)
class TokenWeights:
    """The (content, total) token counts for each context in the labelled pages.

    Context features come from fixed sets, so there are fewer than two thousand contexts.
    """

    counts: dict[TokenContext, tuple[int, int]] = field(default_factory=dict)

    def weight(self, context: TokenContext) -> float:
        """Return the score of one word or tag. Unseen contexts fall back to their prior."""
        content_count, total_count = self.counts.get(context, (0, 0))
        probability = (content_count + _PRIOR_TOKENS * _prior(context)) / (
            total_count + _PRIOR_TOKENS
        )
        probability = min(max(probability, 1 - _MAX_PROBABILITY), _MAX_PROBABILITY)
        return math.log(probability) if context.is_tag else -math.log1p(-probability)


def learn_token_weights(
    pages: DataFrame, label_col: str | None = None, max_pages: int = MAX_LABELLED_PAGES
) -> TokenWeights:
    """Learn token weights from a deterministic sample of at most ``max_pages`` distinct pages.

    ``label_col`` names the column with the ground-truth main text; rows where it is null are
    ignored. If omitted, labels come from each page's ``article`` or ``main`` landmark, and pages
    without one are skipped. Each page is also counted in the ``unmarked`` zone, so the weights
    generalize to pages without landmarks.
    """
    ground_truth = F.col(label_col) if label_col else F.lit(None).cast("string")
    examples = pages.select(
        "html",
        ground_truth.alias("truth"),
        F.xxhash64("html", ground_truth).alias("page"),
    )
    examples = examples.dropna(subset=["html", "truth"] if label_col else ["html"])
    sampled_keys = bounded_sample(
        examples.select("page").distinct(), F.col("page"), max_pages
    )
    examples = examples.join(F.broadcast(sampled_keys), "page").dropDuplicates(["page"])

    def count_partition(chunks: Iterator[tuple]) -> Iterator[dict]:
        content_counts = Counter()
        total_counts = Counter()
        for htmls, ground_truths in chunks:
            for html, ground_truth in zip(htmls.to_pylist(), ground_truths.to_pylist()):
                for context, size, is_content in _label_tokens(
                    read_page(html), ground_truth
                ):
                    for variant in {context, context._replace(zone="unmarked")}:
                        total_counts[variant] += size
                        content_counts[variant] += size * is_content
        context_columns = {
            name: [getattr(key, name) for key in total_counts]
            for name in TokenContext._fields
        }
        yield {
            **context_columns,
            "content": [content_counts[key] for key in total_counts],
            "seen": [*total_counts.values()],
        }

    num_partitions = pages.sparkSession.sparkContext.defaultParallelism
    partial_counts = map_chunks(
        examples.select("html", "truth").repartition(num_partitions),
        count_partition,
        _COUNTS_SCHEMA,
    )
    rows = (
        partial_counts.groupBy(*TokenContext._fields).sum("content", "seen").collect()
    )
    return TokenWeights({TokenContext(*row[:-2]): tuple(row[-2:]) for row in rows})


def extract_main_text(
    pages: DataFrame, weights: TokenWeights = TokenWeights()
) -> DataFrame:
    """Add ``text``, the main text of the full ``html``, and ``n_chars``, its length in code points.

    Whitespace within a block is collapsed to one space, and blocks are joined by newlines. Null,
    empty and boilerplate-only pages produce an empty string. Ties between regions go to the first
    one.
    """

    def extract(htmls: pa.Array) -> dict:
        get_weight, texts = cache(weights.weight), []
        for tokens in map(read_page, htmls.to_pylist()):
            region = find_max_sum_region(
                [get_weight(token.context) * token.size for token in tokens]
            )
            texts.append(_render_text(tokens[region]))
        return {"text": texts, "n_chars": [len(text) for text in texts]}

    return with_computed_columns(
        repartition_small_input(pages), extract, "text string, n_chars bigint", "html"
    )


def find_max_sum_region(scores: Sequence[float]) -> slice:
    """Return the maximum-sum slice (Kadane's algorithm), or an empty one if no sum is positive."""
    best_region = slice(0, 0)
    max_sum = 0.0
    start = 0
    running_sum = 0.0
    for index, score in enumerate(scores):
        if running_sum <= 0:
            start, running_sum = index, 0.0
        running_sum += score
        if running_sum > max_sum:
            best_region = slice(start, index + 1)
            max_sum = running_sum
    return best_region


def _prior(context: TokenContext) -> float:
    if context.zone == "inside" and (context.is_tag or not context.is_furniture):
        return _MAX_PROBABILITY
    if context.zone == "outside" or context.is_furniture:
        return (
            0.5
            if context.is_tag and context.zone == "unmarked"
            else 1 - _MAX_PROBABILITY
        )
    if not context.is_tag:
        return _WORD_PRIORS[context.name] * (
            1 if context.is_central else _PERIPHERY_FACTOR
        )
    return (
        0.9 if context.name in _TEXT_TAGS else 0.7 if context.name in LIST_TAGS else 0.1
    )


def _label_tokens(
    tokens: list[Token], ground_truth: str | None
) -> Iterator[tuple[TokenContext, int, bool]]:
    """Yield (context, size, is_content) for each token."""
    if ground_truth is not None:
        region = range(len(tokens))[
            find_max_sum_region(list(_agreement(tokens, ground_truth.split())))
        ]
    else:
        region = {
            index
            for index, token in enumerate(tokens)
            if token.context.zone == "inside"
        }
        if not region:
            return
    for index, (context, size, _) in enumerate(tokens):
        yield context, size, index in region and (
            context.is_tag or not context.is_furniture
        )


def _agreement(tokens: list[Token], ground_truth_words: list[str]) -> Iterator[int]:
    """Yield alignment scores: +size if a text run's prefix is in the ground truth, else -size.

    Tags and boilerplate score 0.
    """
    ngrams = {
        tuple(ground_truth_words[start : start + length])
        for start in range(len(ground_truth_words))
        for length in range(1, _LABEL_WORDS + 1)
    }
    for context, size, text in tokens:
        if context.is_tag or context.is_furniture:
            yield 0
        else:
            yield size if tuple(text.split()[:_LABEL_WORDS]) in ngrams else -size


def _render_text(tokens: list[Token]) -> str:
    blocks: list[list[str]] = [[]]
    for context, _, text in tokens:
        if context.is_tag and context.name not in INLINE_TAGS:
            blocks.append([])
        elif not context.is_furniture:
            blocks[-1].append(text)
    return "\n".join(
        filter(None, (" ".join("".join(block).split()) for block in blocks))
    )

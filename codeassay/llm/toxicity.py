"""Detect toxic passages as high-scoring segments of word log-odds, and use them to score documents.

1. Estimate each word's log-odds of toxic versus clean text under an informative Dirichlet prior
   (Monroe, Colaresi and Quinn, 2008). Words not significantly associated with toxic text share one
   slightly negative score.
2. Find every maximal scoring segment of a text with a linear scan.
3. Assign each segment a length-adjusted p-value. In a clean text of ``n`` words, the highest
   segment score follows an extreme value distribution (Karlin and Altschul, 1990).
4. Combine the p-values of a text's passages and map the result to a probability.

Steps 3 and 4 are fitted on out-of-fold scores: each text is scored by a lexicon built without it.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass, replace
from itertools import repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from codeassay.llm.batches import (
    map_chunks,
    broadcast_model,
    repartition_small_input,
    with_computed_columns,
)
from codeassay.llm.documents import (
    filter_by_computed,
    sample_labelled_texts,
    materialize_step,
)
from codeassay.llm.lookup import HashTable
from codeassay.llm.segments import Segment, segments_by_text
from codeassay.llm.words import NOT_LOWER_ALPHANUMERIC, Words, chain

_PASSAGES_TYPE = "array<struct<start: int, end: int, score: double, p_value: double>>"
_NUM_FOLDS = 4
_STEM_BYTES = 6
# The upper 32 bits of a word's key hold the hash of its stem and also serve as the stem's key.
_STEM_MASK = -(1 << 32)


@dataclass(frozen=True)
class ToxicitySettings:
    """Settings for fitting and applying the toxicity model.

    At most ``max_labelled_rows`` labelled documents are used for fitting. ``prior_words`` is the
    weight of the Dirichlet prior as a fraction of the labelled words. A word is added to the
    lexicon if its log-odds exceed ``min_log_odds`` by ``min_z`` standard errors. It must also make
    up ``min_share`` of the words in toxic texts, which caps the lexicon size at ``2 / min_share``.
    A passage is significant if its p-value is at most ``significance``, and a text is toxic if its
    score is at least ``threshold``.
    """

    max_labelled_rows: int = 30_000
    prior_words: float = 0.1
    min_log_odds: float = 1.0
    min_z: float = 3.5
    min_share: float = 2e-6
    significance: float = 0.05
    threshold: float = 0.3


@dataclass(frozen=True)
class Lexicon:
    """Word log-odds, falling back to the stem (for rare inflections) and then to ``ordinary``."""

    log_odds: HashTable
    ordinary: float

    def scores(self, keys: np.ndarray) -> np.ndarray:
        """Look up the score for each word key."""
        return self.log_odds.get(
            keys, self.log_odds.get(keys & _STEM_MASK, self.ordinary)
        )


@dataclass(frozen=True)
class ExtremeValueDistribution:
    """Null distribution of segment scores.

    Clean text has ``rate * exp(-decay * s)`` segments per word that score at least ``s``.
    """

    rate: float
    decay: float

    def log_p_value(self, score: float, n_words: int) -> float:
        """Return the log probability that any segment in ``n_words`` clean words reaches ``score``."""
        log_expected = math.log(self.rate * n_words) - self.decay * score
        p_value = -math.expm1(-math.exp(log_expected))
        return math.log(p_value) if p_value > 1e-12 else log_expected

    def evidence(self, scores: list[float], n_words: int, significance: float) -> float:
        """Return the log-scaled Fisher sum over the best segment and all other significant ones."""
        min_log_p, *other_log_ps = sorted(
            self.log_p_value(score, n_words) for score in scores
        ) or [0.0]
        return math.log1p(
            -min_log_p
            - sum(log_p for log_p in other_log_ps if log_p <= math.log(significance))
        )


@dataclass(frozen=True)
class ToxicityModel:
    """A lexicon, the null distribution of its segment scores, and a logistic calibration.

    ``floor`` is the minimum score: the fraction of toxic texts among those with no lexicon match.
    """

    lexicon: Lexicon
    law: ExtremeValueDistribution
    floor: float
    intercept: float
    slope: float
    settings: ToxicitySettings

    def judge(self, segments: list[Segment], n_words: int) -> tuple[float, list[tuple]]:
        """Return a text's probability of being toxic and its significant passages."""
        significance = self.settings.significance
        evidence = self.law.evidence(
            [segment.score for segment in segments], n_words, significance
        )
        candidates = [
            (*segment, math.exp(self.law.log_p_value(segment.score, n_words)))
            for segment in segments
        ]
        passages = [passage for passage in candidates if passage[-1] <= significance]
        return (
            max(float(_logistic(self.intercept + self.slope * evidence)), self.floor),
            passages,
        )


def fit_toxicity(
    docs: DataFrame, labels: DataFrame, settings: ToxicitySettings = ToxicitySettings()
) -> ToxicityModel:
    """Fit on the texts of ``docs`` that have a non-null label in ``labels`` (doc_id, toxic).

    If either class has no examples, the lexicon is empty and every text scores 0.
    """
    examples = sample_labelled_texts(docs, labels, "toxic", settings.max_labelled_rows)
    # Assign folds by text hash so that duplicates can't leak across folds.
    fold = F.pmod(F.xxhash64("text"), F.lit(_NUM_FOLDS)).cast("int")
    examples = materialize_step(examples.withColumn("fold", fold), "toxicity-examples")
    keys, counts, totals = _count_words(examples, settings)
    lexicon = _build_lexicon(keys, counts.sum(axis=1), totals.sum(axis=0), settings)
    if not len(lexicon.log_odds):
        return ToxicityModel(
            lexicon, ExtremeValueDistribution(1.0, 1.0), 0.0, -math.inf, 0.0, settings
        )
    out_of_fold_lexicons = [
        _build_lexicon(
            keys,
            counts.sum(axis=1) - counts[:, fold],
            totals.sum(0) - totals[fold],
            settings,
        )
        for fold in range(_NUM_FOLDS)
    ]
    return ToxicityModel(
        lexicon, *_calibrate(examples, out_of_fold_lexicons, settings), settings
    )


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add ``score`` (0 to 1), ``is_toxic`` and ``passages``, computed from the text alone.

    Each passage has a half-open word index range, a score and a p-value. A null or empty text has
    no passages, and gets the same score as any text with no lexicon match.
    """
    model_broadcast = broadcast_model(docs.sparkSession, model)

    def score_batch(texts: pa.Array) -> dict:
        words, keys = _word_keys(texts)
        segments = segments_by_text(
            model_broadcast.value.lexicon.scores(keys), words.offsets
        )
        scores, passages = zip(
            *map(model_broadcast.value.judge, segments, words.counts.tolist())
        )
        return {"score": list(scores), "passages": list(passages)}

    scored = with_computed_columns(
        repartition_small_input(docs),
        score_batch,
        f"score double, passages {_PASSAGES_TYPE}",
    )
    return scored.withColumn("is_toxic", F.col("score") >= model.settings.threshold)


def drop_toxic(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Filter out the rows classified as toxic, leaving the others unchanged."""
    return filter_by_computed(
        docs, lambda df: score_toxicity(df, model), ~F.col("is_toxic")
    )


def _word_keys(texts: pa.Array) -> tuple[Words, np.ndarray]:
    words = Words.of(pc.utf8_lower(texts), NOT_LOWER_ALPHANUMERIC)
    stems = replace(words, ends=np.minimum(words.ends, words.starts + _STEM_BYTES))
    stem_hashes = stems.hashes().view(np.int64)
    word_hashes = words.hashes().view(np.int64)
    return words, (stem_hashes & _STEM_MASK) | (word_hashes & ~_STEM_MASK) | 1


def _count_words(examples: DataFrame, settings: ToxicitySettings) -> tuple:
    """Return candidate keys, their counts by [key, fold, label], and word totals by [fold, label].

    A word is counted once per distinct pair of neighbours, so duplicate toxic documents and
    repeated phrases don't inflate the toxicity of the harmless words they contain.
    """

    def extract_occurrences(chunks: Iterator[tuple]) -> Iterator[dict]:
        for texts, labels, folds in chunks:
            words, keys = _word_keys(texts)
            prev_keys = np.where(words.positions > 0, np.roll(keys, 1), 0)
            next_keys = np.where(words.remaining > 1, np.roll(keys, -1), 0)
            yield {
                "key": keys,
                "neighbours": chain(
                    prev_keys.view(np.uint64), next_keys.view(np.uint64)
                ).astype(np.int32),
                "label": labels.take(words.owners),
                "fold": folds.take(words.owners),
            }

    count_conditions = {
        f"fold_{fold}_{label}": (F.col("fold") == fold) & (F.col("label") == label)
        for fold in range(_NUM_FOLDS)
        for label in (False, True)
    }
    word_counts = (
        map_chunks(
            examples,
            extract_occurrences,
            "key bigint, neighbours int, label boolean, fold int",
        )
        .groupBy("key", "neighbours", "label")
        .agg(F.min("fold").alias("fold"))
        .groupBy("key")
        .agg(
            *(
                F.count_if(condition).alias(name)
                for name, condition in count_conditions.items()
            )
        )
    )
    word_counts = materialize_step(word_counts, "toxicity-words")
    sum_exprs = [
        F.coalesce(F.sum(name), F.lit(0)).alias(name) for name in count_conditions
    ]
    totals = np.array(word_counts.agg(*sum_exprs).first()).reshape(_NUM_FOLDS, 2)
    stem_counts = word_counts.groupBy(
        F.col("key").bitwiseAND(_STEM_MASK).alias("key")
    ).agg(*sum_exprs)
    toxic_count = sum(F.col(f"fold_{fold}_True") for fold in range(_NUM_FOLDS))
    min_count = float(settings.min_share * totals[:, 1].sum())
    keys, *counts = (
        word_counts.union(stem_counts).where(toxic_count > min_count).toArrow().columns
    )
    return keys.to_numpy(), np.column_stack(counts).reshape(-1, _NUM_FOLDS, 2), totals


def _build_lexicon(
    keys: np.ndarray, counts: np.ndarray, totals: np.ndarray, settings: ToxicitySettings
) -> Lexicon:
    """Build a lexicon of the keys that are significantly associated with toxic text.

    ``counts`` and ``totals`` are ordered (clean, toxic).
    """
    keys = keys[counts[:, 1] > 0]
    counts = counts[counts[:, 1] > 0]
    if not totals.all():
        return Lexicon(HashTable(keys[:0], np.zeros(0)), -1.0)
    # Each class gets pseudocounts in proportion to its size, based on the pooled distribution.
    prior = (
        settings.prior_words * counts.sum(axis=1, keepdims=True) * totals / totals.sum()
    )
    rates = (counts + prior) / (totals * (1 + settings.prior_words))
    log_odds = np.log(rates[:, 1] / rates[:, 0])
    # Score test against the null hypothesis that the log-odds equal ``min_log_odds``. The test
    # remains valid for rare words.
    null_odds = math.exp(settings.min_log_odds) * totals[1] / totals[0]
    is_significant = counts[:, 1] - null_odds * counts[:, 0] > settings.min_z * np.sqrt(
        null_odds * counts.sum(axis=1)
    )
    clean_rate, toxic_rate = rates[is_significant & (keys & ~_STEM_MASK != 0)].sum(
        axis=0
    )
    default_score = math.log1p(-toxic_rate) - math.log1p(-clean_rate)
    return Lexicon(
        HashTable(keys[is_significant], log_odds[is_significant]),
        min(default_score, -1e-3),
    )


def _calibrate(
    examples: DataFrame, lexicons: list[Lexicon], settings: ToxicitySettings
) -> tuple[ExtremeValueDistribution, float, float, float]:
    """Fit the null distribution on clean examples, and the logistic calibration on all examples."""
    lexicons_broadcast = broadcast_model(examples.sparkSession, lexicons)

    def score_segments(texts: pa.Array, folds: pa.Array) -> dict:
        words, keys = _word_keys(texts)
        scores = np.zeros(len(words))
        word_folds = folds.to_numpy()[words.owners]
        for fold, lexicon in enumerate(lexicons_broadcast.value):
            scores[word_folds == fold] = lexicon.scores(keys[word_folds == fold])
        text_segments = segments_by_text(scores, words.offsets)
        return {
            "n_words": words.counts,
            "scores": [[s.score for s in segments] for segments in text_segments],
        }

    scored = with_computed_columns(
        examples, score_segments, "n_words bigint, scores array<double>", "text", "fold"
    )
    scored = materialize_step(
        scored.select("label", "n_words", "scores"), "toxicity-segments"
    )
    distribution = _fit_extreme_value_distribution(scored.where("not label"))

    @F.arrow_udf("double")
    def compute_evidence(scores: pa.Array, n_words: pa.Array) -> pa.Array:
        columns = scores.to_pylist(), n_words.to_pylist()
        return pa.array(
            map(distribution.evidence, *columns, repeat(settings.significance)),
            pa.float64(),
        )

    calibration_data = scored.select(
        compute_evidence("scores", "n_words"), F.col("label").cast("double")
    ).toArrow()
    evidence, labels = (column.to_numpy() for column in calibration_data.columns)
    is_false_negative = (evidence == 0) & (labels == 1)
    floor = is_false_negative.sum() / (np.count_nonzero(evidence == 0) + 1)
    return (
        distribution,
        float(floor),
        *_fit_logistic(evidence[~is_false_negative], labels[~is_false_negative]),
    )


def _fit_extreme_value_distribution(
    clean_examples: DataFrame,
) -> ExtremeValueDistribution:
    """Fit the distribution of segment scores in clean text.

    The decay is estimated from the median score, which is robust to a few mislabelled texts. With
    no segments it defaults to 1, the theoretical value for true log-odds.
    """
    n_words = clean_examples.agg(F.sum("n_words")).first()[0]
    scores = clean_examples.select(F.explode("scores").alias("score"))
    n_segments, median = scores.agg(F.count("*"), F.median("score")).first()
    return ExtremeValueDistribution(
        (n_segments + 1) / n_words, math.log(2) / median if n_segments else 1.0
    )


def _fit_logistic(evidence: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Fit a logistic regression by Newton's method and return its intercept and slope.

    A small ridge penalty keeps the weights finite on separable data.
    """
    order = np.lexsort([labels, evidence])
    features = np.column_stack([np.ones(len(order)), evidence[order]])
    labels = labels[order]
    weights, ridge = np.zeros(2), 0.1
    for _ in range(50):
        predicted = _logistic(features @ weights)
        hessian = (
            features.T * predicted * (1 - predicted)
        ) @ features + ridge * np.eye(2)
        weights += np.linalg.solve(
            hessian, features.T @ (labels - predicted) - ridge * weights
        )
    return float(weights[0]), max(float(weights[1]), 0.0)


def _logistic(log_odds: np.ndarray | float) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(log_odds / 2)

"""Score texts with a probabilistic suffix tree over words (Ron, Singer and Tishby, 1996).

- The root is the add-one smoothed distribution over the whole vocabulary.
- The tree grows one level per pass over all training texts. A context is a candidate if some token
  follows it often enough to estimate, and is retained if its next-token distribution diverges
  enough from its suffix's.
- Distributions are smoothed by absolute discounting, and back off to the suffix for tokens that are
  rare or unseen after the context. Each sums to 1.
- A token is scored using the longest retained suffix of the preceding tokens as its context.

The tree is stored as an n-gram table, which grows with the corpus without bound. Each n-gram has a
*lift*: the change in its last token's log probability relative to the next shorter context, plus
its backoff penalty for the following token. A text's score is its score under the root plus the
lifts of all its n-grams. The most frequent n-grams are broadcast; the rest are looked up by shuffle.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from codeassay.llm.batches import (
    combine_batches,
    map_chunks,
    broadcast_model,
    repartition_small_input,
    with_computed_columns,
)
from codeassay.llm.blocks import (
    LOOKUP_BLOCK_SCHEMA,
    pack_partial_sums,
    lookup_and_sum,
    pack_lookup_requests,
)
from codeassay.llm.documents import materialize_step
from codeassay.llm.lookup import HashTable, KeyFilter
from codeassay.llm.ragged import parent_indices, sums
from codeassay.llm.runs import (
    SCAN_BYTES,
    bucket_count,
    count_tokens,
    find_frequent_ngrams,
    assign_pass,
    iter_ngram_keys,
    build_token_blocks,
    tokenize_texts,
    prepend_end_token,
)
from codeassay.sources.storage import scratch_folder

_SUM_COLUMNS = ("n_tokens", "n_known", "log_counts", "lift")

# Rough estimate, used only to size a shuffle before the texts are tokenized.
_BYTES_PER_TOKEN = 6

_union_by_name = partial(DataFrame.unionByName, allowMissingColumns=True)


@dataclass(frozen=True)
class TreeSettings:
    """Settings for fitting the suffix tree.

    Contexts have up to ``max_depth`` tokens. An n-gram is stored if it occurs at least
    ``min_count`` times, regardless of corpus size. A context is retained if its count times its
    divergence, in nats, reaches ``min_divergence``. Smoothing subtracts ``discount`` from each
    count and assigns that mass, plus ``concentration``, to the suffix distribution.

    At most ``broadcast_runs`` n-grams are broadcast, along with a filter of ``2 ** filter_bits``
    bits that avoids shuffling n-grams which can't be in the tree. Neither setting affects scores.
    """

    max_depth: int = 3
    min_count: int = 5
    min_divergence: float = 2.0
    discount: float = 0.9
    concentration: float = 10.0
    broadcast_runs: int = 1_000_000
    filter_bits: int = 27


@dataclass(frozen=True)
class BroadcastTree:
    """The broadcast part of a tree: its most frequent n-grams and a membership filter for the rest.

    ``is_whole`` is true if the broadcast contains every n-gram in the tree.
    """

    counts: HashTable
    lifts: HashTable
    frequent: KeyFilter
    depth: int
    is_whole: bool

    def scan(self, texts: pa.Array) -> tuple[dict, np.ndarray, np.ndarray]:
        """Return per-text sums over broadcast n-grams, and the keys and text indices to look up.

        An n-gram is never more frequent than its context or suffix, so most lookups can be skipped.
        """
        tokens, offsets = tokenize_texts(texts)
        text_indices = parent_indices(np.diff(offsets))
        counts = self.counts.get(tokens, 0)
        padded_tokens = prepend_end_token(tokens)
        lifts = self.lifts.get(padded_tokens, np.nan)
        in_broadcast, is_candidate = ~np.isnan(lifts), self.frequent.may_hold(
            padded_tokens
        )
        # Each n-gram is attributed to its start position, and each text starts at an end token.
        indices = np.flatnonzero(~in_broadcast[:-1])
        lifts[indices], pending_lookups = 0.0, [
            (padded_tokens[indices], text_indices[indices])
        ]
        for keys, within_text in islice(
            iter_ngram_keys(padded_tokens), 1, self.depth + 1
        ):
            in_broadcast, is_candidate = (
                within_text & mask[:-1] & mask[1:]
                for mask in (in_broadcast, is_candidate)
            )
            indices = np.flatnonzero(in_broadcast)
            ngram_lifts = self.lifts.get(keys[indices], np.nan)
            in_broadcast[indices] = is_hit = ~np.isnan(ngram_lifts)
            lifts[indices.compress(is_hit)] += ngram_lifts.compress(is_hit)
            indices = np.flatnonzero(is_candidate & ~in_broadcast)
            is_candidate[indices] = may_exist = self.frequent.may_hold(keys[indices])
            indices = indices.compress(may_exist)
            pending_lookups.append((keys[indices], text_indices[indices]))
        totals = {
            "n_tokens": np.diff(offsets),
            "n_known": sums(counts > 0, offsets),
            "log_counts": sums(np.log10(counts + 1), offsets, float),
            "lift": sums(lifts[:-1], offsets, float),
        }
        return totals, *map(np.concatenate, zip(*pending_lookups))


@dataclass(frozen=True)
class SuffixTree:
    """A fitted probabilistic suffix tree.

    ``runs`` is the materialized n-gram table (key, n, is_token, lift), in which each retained
    context has a second row for its backoff weight. ``contexts`` holds one materialized table of
    retained contexts per length. ``crown`` is the part of the tree that is broadcast.
    """

    runs: DataFrame
    contexts: list[DataFrame]
    train_tokens: int
    distinct_tokens: int
    crown: BroadcastTree

    def retained_contexts(self) -> list[int]:
        """Count the contexts that passed the divergence test, for each length starting at 1."""
        return [level.count() for level in self.contexts]


def fit_suffix_tree(
    docs: DataFrame, settings: TreeSettings = TreeSettings()
) -> SuffixTree:
    """Fit a suffix tree on the full ``text`` of every row, including duplicate rows."""
    with scratch_folder(docs.sparkSession, "tokens") as scratch_dir:
        blocks = build_token_blocks(repartition_small_input(docs.select("text")))
        return _build_tree(materialize_step(blocks, "blocks", scratch_dir), settings)


def _build_tree(tokens: DataFrame, settings: TreeSettings) -> SuffixTree:
    spark = tokens.sparkSession
    vocabulary = materialize_step(count_tokens(tokens), "vocabulary")
    vocab_size, n_tokens = vocabulary.agg(
        F.count("*"), F.zeroifnull(F.sum("n"))
    ).first()
    root_prob = (F.col("n") + 1) / (n_tokens + vocab_size + 1)
    level = vocabulary.where(F.col("n") >= settings.min_count).withColumn(
        "probability", root_prob
    )
    ngram_filter = KeyFilter.empty(settings.filter_bits).with_keys(level)

    levels, contexts = [], []
    for length in range(2, settings.max_depth + 2):
        filter_broadcast = broadcast_model(spark, ngram_filter)
        suffixes = level.select("key", "probability").toDF("suffix", "before")
        n_lower_order = level.agg(F.zeroifnull(F.sum("n"))).first()[0]
        with scratch_folder(spark, "runs") as scratch_dir:
            parts = find_frequent_ngrams(
                tokens,
                length,
                settings.min_count,
                filter_broadcast,
                n_lower_order,
                n_tokens,
            )
            parts = (part.join(suffixes, "suffix").drop("suffix") for part in parts)
            materialized = (
                materialize_step(part, str(index), scratch_dir)
                for index, part in enumerate(parts)
            )
            ngrams = reduce(_union_by_name, materialized)
            contexts.append(
                materialize_step(_prune_contexts(ngrams, level, settings), "contexts")
            )
            level = materialize_step(
                _smooth_probabilities(ngrams, contexts[-1], settings), "level"
            )
        filter_broadcast.destroy()
        levels.append(level)
        ngram_filter = ngram_filter.with_keys(level)

    parts = [part.select("key", "n", "lift") for part in (*levels, *contexts)]
    ngrams = reduce(
        _union_by_name, parts, vocabulary.withColumn("is_token", F.lit(True))
    )
    ngrams = ngrams.fillna({"is_token": False, "lift": 0.0})
    return SuffixTree(
        ngrams,
        contexts,
        n_tokens,
        vocab_size,
        _build_broadcast_tree(ngrams, ngram_filter, settings),
    )


def score_texts(docs: DataFrame, tree: SuffixTree) -> DataFrame:
    """Replace ``text`` with its log10 probability ``score`` and its per-token ``perplexity``.

    Also adds ``base_score`` (the score under the root alone), ``n_tokens`` and ``n_known`` (the
    number of tokens seen in training). A null or blank text is just the end token. All
    out-of-vocabulary words share one probability, so a tree fitted on no rows scores every text 0.
    """
    tree_broadcast = broadcast_model(docs.sparkSession, tree.crown)
    passthrough = F.struct("*").withField("text", F.lit(None).cast("string"))
    texts = repartition_small_input(docs).select(
        "text", F.xxhash64("text").alias("holder"), passthrough.alias("row")
    )
    if tree.crown.is_whole:
        schema = "n_tokens bigint, n_known bigint, log_counts double, lift double"
        scanned = with_computed_columns(
            texts,
            lambda texts: tree_broadcast.value.scan(texts)[0],
            schema,
            chunk_bytes=SCAN_BYTES,
        )
    else:
        scanned = _with_score_sums(texts, tree, tree_broadcast)
    log_total = math.log10(tree.train_tokens + tree.distinct_tokens + 1)
    base_score = F.col("log_counts") - F.col("n_tokens") * log_total
    score = base_score + F.col("lift")
    output_columns = {
        "n_tokens": F.col("n_tokens").cast("bigint"),
        "n_known": F.col("n_known").cast("bigint"),
        "base_score": base_score,
        "score": score,
        "perplexity": F.pow(F.lit(10.0), -score / F.col("n_tokens")),
    }
    row = F.col("row")
    for name, value in output_columns.items():
        row = row.withField(name, value)
    return scanned.select(row.alias("row")).select("row.*").drop("text")


def _with_score_sums(
    texts: DataFrame, tree: SuffixTree, tree_broadcast: Broadcast
) -> DataFrame:
    """Replace each text with its score sums over both broadcast and non-broadcast n-grams.

    Each text is keyed by its hash, ``holder``, and assigned to one pass, so it is tokenized once.
    Few tokens miss the broadcast, so with one pass per tree level, each pass shuffles at most about
    one n-gram per corpus token.
    """
    n_passes = max(tree.crown.depth, 1)
    rows = materialize_step(
        texts.select("holder", "row", F.octet_length("text").alias("size")), "rows"
    )
    n_tokens = rows.agg(F.zeroifnull(F.sum("size"))).first()[0] // _BYTES_PER_TOKEN
    n_buckets = bucket_count(
        texts.sparkSession, max(n_tokens, tree.train_tokens) // n_passes
    )

    def build_requests(chunks: Iterator[tuple]) -> Iterator[dict]:
        partial_sums = []

        def scan_chunk(texts: pa.Array, text_hashes: pa.Array) -> tuple:
            totals, keys, text_indices = tree_broadcast.value.scan(texts)
            # Copy the hashes, since a view would keep the whole batch's texts in memory.
            text_hashes = text_hashes.to_numpy().copy()
            partial_sums.append((text_hashes, *(totals[name] for name in _SUM_COLUMNS)))
            return keys, text_hashes[text_indices]

        def flush_partial_sums() -> Iterator[dict]:
            for text_hashes, *values in combine_batches(partial_sums):
                yield pack_partial_sums(text_hashes, values, n_buckets)
            partial_sums.clear()

        for keys, text_hashes in combine_batches(
            scan_chunk(*chunk) for chunk in chunks
        ):
            yield pack_lookup_requests(keys, text_hashes, n_buckets)
            yield from flush_partial_sums()
        yield from flush_partial_sums()

    is_token = F.col("is_token").cast("int")
    lookup_table = tree.runs.where("is_token or lift != 0").select(
        "key", F.lit(0), is_token, is_token * F.log10(F.col("n") + 1), "lift"
    )
    lookup_table = lookup_table.toDF("key", *_SUM_COLUMNS)
    parts = [rows.select("holder", F.lit(1).alias("copies"))]
    for pass_index in range(n_passes):
        pass_texts = texts.drop("row").where(
            assign_pass(F.col("holder"), n_passes) == pass_index
        )
        requests = map_chunks(
            pass_texts, build_requests, LOOKUP_BLOCK_SCHEMA, SCAN_BYTES
        )
        parts.append(
            materialize_step(
                lookup_and_sum(requests, lookup_table, n_buckets), "partial-sums"
            )
        )
    # Duplicate texts issue identical requests, so divide the sums by the number of copies.
    per_copy_sums = (
        (F.sum(name) / F.sum("copies")).alias(name) for name in _SUM_COLUMNS
    )
    totals = reduce(_union_by_name, parts).groupBy("holder").agg(*per_copy_sums)
    return rows.join(materialize_step(totals, "sums"), "holder")


def _prune_contexts(
    ngrams: DataFrame, lower_order: DataFrame, settings: TreeSettings
) -> DataFrame:
    """Return (key, n, freed, lift) for the contexts that pass the divergence test.

    An n-gram's ``before`` is the probability of its last token given the next shorter context.
    ``freed`` is the count mass that smoothing assigns to that context, and ``lift`` is the log of
    the backoff weight.
    """
    n, prior = F.col("n"), settings.concentration
    # Use leave-one-out estimates. Otherwise any context seen only a few times would appear to
    # diverge.
    context_stats = ngrams.groupBy(F.col("context").alias("key")).agg(
        (prior + settings.discount * F.count("*")).alias("freed"),
        F.sum(n).alias("listed"),
        F.sum(n * F.ln(prior + (n - 1) / F.col("before"))).alias("of_listed"),
        F.greatest(1 - F.sum("before"), F.lit(math.ulp(1.0))).alias("unlisted_before"),
    )
    n_unlisted = n - F.col("listed")
    unlisted_suffix_prob = F.col("unlisted_before")
    unlisted_term = n_unlisted * F.ln(
        prior + F.greatest(n_unlisted - 1, F.lit(0)) / unlisted_suffix_prob
    )
    divergence = F.col("of_listed") + unlisted_term - n * F.ln(prior + n - 1)
    backoff = (F.col("freed") + n_unlisted / unlisted_suffix_prob) / (prior + n)
    retained = context_stats.join(lower_order.select("key", "n"), "key").where(
        divergence >= settings.min_divergence
    )
    return retained.select("key", "n", "freed", F.log10(backoff).alias("lift"))


def _smooth_probabilities(
    ngrams: DataFrame, contexts: DataFrame, settings: TreeSettings
) -> DataFrame:
    """Smooth the n-gram probabilities and return (key, n, probability, lift).

    An n-gram whose context was pruned keeps its suffix's probability and has zero lift. A context
    has at most one n-gram per distinct word, and adaptive query execution handles any remaining
    skew in the join.
    """
    suffix_prob = F.col("before")
    normalizer = F.col("seen") + settings.concentration
    probability = (
        F.col("n") - settings.discount + F.col("freed") * suffix_prob
    ) / normalizer
    context_stats = contexts.toDF("context", "seen", "freed", "backoff")
    return ngrams.join(context_stats, "context", "left").select(
        "key",
        "n",
        F.coalesce(probability, suffix_prob).alias("probability"),
        F.zeroifnull(F.log10(probability / suffix_prob) - F.col("backoff")).alias(
            "lift"
        ),
    )


def _build_broadcast_tree(
    ngrams: DataFrame, ngram_filter: KeyFilter, settings: TreeSettings
) -> BroadcastTree:
    """Collect the most frequent n-grams, using a count cutoff that keeps at most ``broadcast_runs``."""
    count_bin = F.floor(4 * F.log2("n"))
    min_bin, cumulative_rows = math.inf, 0
    for bin_index, bin_size in sorted(
        ngrams.groupBy(count_bin).count().collect(), reverse=True
    ):
        if (cumulative_rows := cumulative_rows + bin_size) <= settings.broadcast_runs:
            min_bin = bin_index
    token_count = F.max(F.when(F.col("is_token"), F.col("n")).otherwise(0))
    top_ngrams = (
        ngrams.where(count_bin >= min_bin)
        .groupBy("key")
        .agg(token_count, F.sum("lift"))
    )
    keys, counts, lifts = (column.to_numpy() for column in top_ngrams.toArrow().columns)
    unigram_counts = HashTable(keys[counts > 0], counts[counts > 0])
    is_whole = cumulative_rows <= settings.broadcast_runs
    return BroadcastTree(
        unigram_counts,
        HashTable(keys, lifts),
        ngram_filter,
        settings.max_depth,
        is_whole,
    )

"""Tests for suffix tree context pruning and probability scoring."""

import math
import random
from collections import Counter, defaultdict
from functools import cache
from itertools import product

import pytest
from pyspark.sql import functions as F

from codeassay.llm import runs
from codeassay.llm.queries import UNIGRAM_SCORES_SQL, suffix_tree_scores
from codeassay.llm.suffix_tree import TreeSettings, fit_suffix_tree, score_texts
from tests.llm.support import (
    EDGE_CASE_DOCUMENTS,
    ascii_lower,
    assert_extra_columns_preserved,
    documents,
    query_duckdb,
    prose,
    with_colliding_columns,
    split_words,
)
from tests.support import assert_rows_equal, records, to_sorted_tuples


def source(seed):
    """Generate text of uniformly sampled letters, except that "a b" is always followed by "c"."""
    rng, words = random.Random(seed), []
    while len(words) < 2 or words[-2:] == ["a", "b"] or rng.random() > 0.01:
        words.append("c" if words[-2:] == ["a", "b"] else rng.choice("abcde"))
    return " ".join(words)


def compute_scores(spark, texts, tree):
    rows = to_sorted_tuples(
        score_texts(documents(spark, enumerate(texts)), tree), "doc_id", "score"
    )
    return [score for _, score in rows]


def test_retains_only_divergent_contexts_and_uses_longest_match(spark):
    docs_df = documents(spark, [(seed, source(seed)) for seed in range(400)])
    tree = fit_suffix_tree(docs_df, TreeSettings(min_divergence=8.0))
    # Every one-token context changes the probability of "c". A second token of context matters
    # only before "b", and a third never does.
    assert tree.retained_contexts() == [5, 5, 0]
    abc_score, abd_score, ebc_score, ebd_score = compute_scores(
        spark, ["a b c", "a b d", "e b c", "e b d"], tree
    )
    assert abc_score - abd_score > 2
    assert ebc_score == pytest.approx(ebd_score, abs=0.1)


def test_text_probabilities_sum_to_one(spark):
    # "?" represents any unseen word. Texts up to this length cover nearly all probability mass.
    train = ["a", "a b", "a b a", "b", "", "b a"] * 200 + ["b b b", "a a"]
    tree = fit_suffix_tree(
        documents(spark, enumerate(train)), TreeSettings(min_count=4)
    )
    assert all(tree.retained_contexts()[:2])
    texts = [
        " ".join(words)
        for length in range(10)
        for words in product("ab?", repeat=length)
    ]
    assert (
        1 - 1e-5
        < math.fsum(10**score for score in compute_scores(spark, texts, tree))
        <= 1
    )


def brute_force_scores(train, texts, settings):
    """Score texts with a dict-based reference model that backs off from the longest context."""
    concentration = settings.concentration
    discount = settings.discount

    def iter_transitions(text):
        tokens = (" end", *split_words(ascii_lower(text)), " end")
        for index in range(1, len(tokens)):
            yield tokens[max(index - settings.max_depth, 0) : index], tokens[index]

    next_counts = defaultdict(Counter)
    for context, token in (pair for text in train for pair in iter_transitions(text)):
        for start in range(len(context) + 1):
            next_counts[context[start:]][token] += 1
    smoothed_total = next_counts[()].total() + len(next_counts[()]) + 1

    @cache
    def compute_context_stats(context):
        total = next_counts[context].total()
        frequent = {
            token: n
            for token, n in next_counts[context].items()
            if n >= settings.min_count
        }
        bins = [
            (n, compute_probability(context[1:], token))
            for token, n in frequent.items()
        ]
        rare_bin = total - sum(frequent.values()), 1 - sum(
            backoff_prob for _, backoff_prob in bins
        )
        divergence = sum(
            n
            * math.log(
                (n - 1 + concentration * backoff_prob)
                / (total - 1 + concentration)
                / backoff_prob
            )
            for n, backoff_prob in [*bins, rare_bin]
            if n
        )
        return (
            divergence >= settings.min_divergence,
            total,
            frequent,
            rare_bin[0] / rare_bin[1],
        )

    def compute_probability(context, token):
        if not context:
            return (next_counts[()][token] + 1) / smoothed_total
        backoff_prob = compute_probability(context[1:], token)
        is_retained, total, frequent, rare_scale = compute_context_stats(context)
        adjusted_count = (
            frequent[token] - discount
            if token in frequent
            else rare_scale * backoff_prob
        )
        backoff_mass = concentration + discount * len(frequent)
        return (
            (adjusted_count + backoff_mass * backoff_prob) / (total + concentration)
            if is_retained
            else backoff_prob
        )

    return [
        sum(math.log10(compute_probability(*pair)) for pair in iter_transitions(text))
        for text in texts
    ]


@pytest.mark.parametrize(
    "settings",
    [TreeSettings(), TreeSettings(broadcast_runs=10, filter_bits=8)],
    ids=["all broadcast", "nearly all joined, with a full filter"],
)
def test_scores_match_brute_force_regardless_of_broadcast_limit(
    spark, settings, monkeypatch
):
    monkeypatch.setattr(runs, "BUCKET_TOKENS", 500)
    texts = [
        f"{prose(seed, 80)} {prose(seed % 9, 12)} {source(seed)}" for seed in range(150)
    ]
    texts = [None, "", "A"] * 6 + texts
    tree = fit_suffix_tree(documents(spark, enumerate(texts[:120])), settings)
    assert all(tree.retained_contexts())
    assert len(tree.crown.lifts) <= settings.broadcast_runs
    expected = brute_force_scores(texts[:120], texts, settings)
    assert compute_scores(spark, texts, tree) == pytest.approx(expected, abs=1e-9)


def test_learns_rare_phrase_in_large_corpus(spark):
    filler_df = spark.range(4_000).selectExpr(
        "id AS doc_id", "repeat('a b ', 1000) AS text"
    )
    tree = fit_suffix_tree(
        filler_df.union(documents(spark, enumerate(["seldom said"] * 5)))
    )
    assert tree.train_tokens > 8_000_000
    seen_score, unseen_score = compute_scores(
        spark, ["a seldom said a", "a said seldom a"], tree
    )
    assert seen_score - unseen_score > 4


def test_query_matches_duckdb_baseline_and_improves_held_out_scores(spark, data_dir):
    scores_df = suffix_tree_scores(spark, data_dir)
    assert_rows_equal(
        scores_df.drop("score", "perplexity"),
        query_duckdb(data_dir, UNIGRAM_SCORES_SQL),
    )
    gain = (
        scores_df.where("held_out")
        .selectExpr("sum(score - base_score) / sum(n_tokens)")
        .first()[0]
    )
    assert gain > 0.1


@pytest.mark.parametrize("broadcast_runs", [1_000_000, 0])
def test_handles_edge_case_documents(spark, broadcast_runs):
    def tokenize(text):
        return [*split_words(ascii_lower(text)), " end"]

    train = EDGE_CASE_DOCUMENTS[::2]
    counts = Counter(token for _, text in train for token in tokenize(text))
    settings = TreeSettings(broadcast_runs=broadcast_runs)
    tree = fit_suffix_tree(with_colliding_columns(documents(spark, train)), settings)
    actual = records(
        score_texts(with_colliding_columns(documents(spark, EDGE_CASE_DOCUMENTS)), tree)
    )
    smoothed_total = counts.total() + len(counts) + 1
    expected = [
        {
            "doc_id": doc_id,
            "n_tokens": len(tokens),
            "n_known": sum(token in counts for token in tokens),
        }
        | {
            "base_score": math.fsum(
                math.log10((counts[token] + 1) / smoothed_total) for token in tokens
            )
        }
        for doc_id, text in EDGE_CASE_DOCUMENTS
        for tokens in [tokenize(text)]
    ]
    assert_rows_equal(
        [{name: row[name] for name in expected[0]} for row in actual], expected
    )
    assert all(
        -math.inf < row["score"] < 0 < row["perplexity"] < math.inf for row in actual
    )
    assert_extra_columns_preserved(actual, "score")


def test_handles_empty_input(spark):
    tree = fit_suffix_tree(documents(spark, []))
    assert compute_scores(spark, [], tree) == []
    assert compute_scores(spark, ["a b", None], tree) == [0, 0]


def test_fit_reads_each_text_once_and_counts_ngrams_across_chunk_boundaries(
    spark, monkeypatch
):
    monkeypatch.setattr(runs, "_SCAN_TOKENS", 7)
    read_count = spark.sparkContext.accumulator(0)

    @F.udf("string")
    def count_reads(text):
        read_count.add(1)
        return text

    texts = [source(seed) for seed in range(60)] + ["", None, "a"] * 5
    tree = fit_suffix_tree(
        documents(spark, enumerate(texts)).withColumn("text", count_reads("text"))
    )
    assert read_count.value == len(texts)
    expected = brute_force_scores(texts, texts, TreeSettings())
    assert compute_scores(spark, texts, tree) == pytest.approx(expected, abs=1e-9)

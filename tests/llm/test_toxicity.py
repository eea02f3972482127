"""Tests for maximal segment detection and toxicity scoring.

Invented words such as "zorbish" stand in for real toxic terms.
"""

import random
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from codeassay.llm.queries import toxicity_scores
from codeassay.llm.segments import maximal_segments
from codeassay.llm.tables import is_held_out, read_text_table
from codeassay.llm.toxicity import drop_toxic, fit_toxicity, score_toxicity
from codeassay.sources.tables import create_local_df
from tests.llm.support import (
    LONG_TEXT,
    EDGE_CASE_DOCUMENTS,
    assert_extra_columns_preserved,
    documents,
    prose,
    with_colliding_columns,
)
from tests.support import records, to_sorted_tuples

INSULTS = ["zorbish", "quuxwit", "vrzy"]


def generate_toxic_text(seed):
    rng = random.Random(seed)
    words = prose(seed, 100).split()
    for index in rng.sample(range(100), 4):
        words[index] = rng.choice(INSULTS)
    return " ".join(words)


def labels(spark, rows):
    return create_local_df(spark, rows, "doc_id bigint, toxic int")


@pytest.fixture(scope="module")
def model(spark):
    """Fit a model where a third of the examples duplicate one toxic text with rare benign words."""
    examples = [
        (generate_toxic_text(i), 1) if i % 5 == 0 else (prose(i, 100), 0)
        for i in range(600)
    ]
    examples += [(f"{generate_toxic_text('copied')} rare yet harmless", 1)] * 300 + [
        (None, 1),
        ("a", None),
    ]
    docs_df = documents(spark, [(i, text) for i, (text, _) in enumerate(examples)])
    label_rows = [(i, label) for i, (_, label) in enumerate(examples)] + [
        (None, 1),
        (0, 1),
    ]
    return fit_toxicity(with_colliding_columns(docs_df), labels(spark, label_rows))


@settings(max_examples=500)
@given(st.lists(st.integers(-4, 4), max_size=14))
def test_maximal_segments_match_brute_force(scores):
    def exceeds_all_subsegments(start, end):
        subsegments = ((a, b) for a in range(start, end) for b in range(a, end + 1))
        total = sum(scores[start:end])
        return all(
            sum(scores[a:b]) < total for a, b in subsegments if b - a < end - start
        )

    spans = [
        (a, b)
        for b in range(len(scores) + 1)
        for a in range(b)
        if exceeds_all_subsegments(a, b)
    ]
    maximal_spans = [
        (a, b) for a, b in spans if sum(c <= a and b <= d for c, d in spans) == 1
    ]
    actual = maximal_segments(np.array(scores, float))
    assert actual == [(a, b, sum(scores[a:b])) for a, b in maximal_spans]


def test_locates_all_toxic_passages_in_long_text(spark, model):
    words = LONG_TEXT.split()
    for start in (0, 150_000, len(words) - 4):
        words[start : start + 4] = ["ZORBISH!", "quuxwits,", "vrzy", "zorbishly"]
    (row,) = records(score_toxicity(documents(spark, [(1, " ".join(words))]), model))
    assert [
        (passage["start"], passage["end"] - passage["start"])
        for passage in row["passages"]
    ] == [(start, 4) for start in (0, 150_000, len(words) - 4)]
    assert row["is_toxic"]


def test_single_toxic_word_scores_lower_in_longer_text(spark, model):
    texts = [f"vrzy {prose(1, 20)}", f"vrzy {LONG_TEXT}", "rare yet harmless"]
    rows = to_sorted_tuples(
        score_toxicity(documents(spark, enumerate(texts)), model), "doc_id", "score"
    )
    short_score, long_score, benign_score = (score for _, score in rows)
    assert short_score > 0.5 > 0.3 > long_score > benign_score


def test_handles_edge_case_documents(spark, model):
    docs_df = with_colliding_columns(
        documents(spark, [*EDGE_CASE_DOCUMENTS, (None, generate_toxic_text("new"))])
    )
    scored_rows = records(score_toxicity(docs_df, model))
    assert all(0 <= row["score"] <= 1 for row in scored_rows)
    flagged_texts = [
        row["text"] for row in scored_rows if row["is_toxic"] or row["passages"]
    ]
    assert flagged_texts == [generate_toxic_text("new")]
    assert_extra_columns_preserved(scored_rows, "score", "is_toxic")
    clean_rows = records(drop_toxic(docs_df, model))
    assert Counter((row["doc_id"], row["text"]) for row in clean_rows) == Counter(
        EDGE_CASE_DOCUMENTS
    )
    assert_extra_columns_preserved(clean_rows)


@pytest.mark.parametrize("known", [[], [(1, 1)]], ids=["no labels", "one class"])
def test_score_is_zero_unless_trained_on_both_classes(spark, known):
    docs_df = documents(spark, [(1, generate_toxic_text(1))])
    model = fit_toxicity(docs_df, labels(spark, known))
    assert to_sorted_tuples(score_toxicity(docs_df, model), "score") == [(0.0,)]
    assert score_toxicity(documents(spark, []), model).collect() == []


def test_held_out_labels_do_not_leak_into_predictions(spark, data_root, tmp_path):
    data_dir = f"{data_root}/sf0.1"
    labels_df = read_text_table(spark, data_dir, "labels")
    flipped_df = labels_df.withColumn(
        "toxic", (labels_df.toxic + is_held_out(4).cast("int")) % 2
    )
    flipped_df.write.parquet(f"{tmp_path}/labels.parquet")
    (tmp_path / "documents.parquet").symlink_to(f"{data_dir}/documents.parquet")
    scores_df = toxicity_scores(spark, str(tmp_path)).where("held_out")
    rows = to_sorted_tuples(scores_df.join(labels_df, "doc_id"), "toxic", "predicted")
    assert np.mean([predicted for toxic, predicted in rows if toxic]) > 0.9
    assert np.mean([predicted for toxic, predicted in rows if not toxic]) < 0.02

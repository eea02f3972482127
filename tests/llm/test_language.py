"""Test hashed n-gram language identification against plain naive Bayes on synthetic languages."""

import math
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from codeassay.llm.language import LanguageSettings, fit_languages, identify_languages
from codeassay.llm.queries import document_languages
from codeassay.llm.tables import is_held_out, read_text_table
from codeassay.sources.tables import create_local_df
from tests.llm.support import (
    EDGE_CASE_DOCUMENTS,
    assert_extra_columns_preserved,
    documents,
    prose,
    with_colliding_columns,
)
from tests.support import records, to_sorted_tuples


def examples(spark, rows):
    return create_local_df(spark, rows, "text string, lang string")


def grams(text):
    padded = re.sub(r"[\x00-\x60\x7b-\x7f]+", " ", f" {text.lower()} ")
    return [padded[i : i + n] for n in range(1, 5) for i in range(len(padded) - n + 1)]


def test_posteriors_match_unhashed_naive_bayes(spark):
    train_rows = [("Abba, ab!", "one"), ("bab éa", "one"), ("ÉBB 😀 ba", "two")]
    counts = {"one": Counter(), "two": Counter()}
    for text, lang in train_rows:
        counts[lang].update(grams(text))
    vocabulary = {*counts["one"], *counts["two"]}
    model = fit_languages(
        examples(spark, train_rows), LanguageSettings(bucket_bits=22, smoothing=5)
    )
    docs_df = documents(spark, enumerate(["ab", "é b", "z😀"]))
    for row in records(identify_languages(docs_df, model)):
        joint_probs = {
            lang: prior
            * math.prod(
                (counts[lang][ngram] + 5) / (counts[lang].total() + 5 * len(vocabulary))
                for ngram in grams(row["text"])
                if ngram in vocabulary
            )
            for lang, prior in (("one", 2 / 3), ("two", 1 / 3))
        }
        assert row["lang_pred"] == max(joint_probs, key=joint_probs.get)
        assert row["score"] == pytest.approx(
            max(joint_probs.values()) / sum(joint_probs.values()), abs=1e-5
        )


def test_model_respects_max_cells_with_many_languages(spark):
    def generate_text(language, seed):
        return prose(
            seed, 30, "".join(chr(0x4E00 + 4 * language + i) for i in range(4))
        )

    train_df = examples(
        spark,
        [(generate_text(language, 1), f"{language:03}") for language in range(200)],
    )
    model = fit_languages(train_df, LanguageSettings(max_cells=1 << 20))
    assert model.log_likelihoods.shape == (200, 4_096)
    predictions_df = identify_languages(
        documents(spark, [(n, generate_text(n, 2)) for n in range(200)]), model
    )
    assert to_sorted_tuples(predictions_df, "doc_id", "lang_pred") == [
        (n, f"{n:03}") for n in range(200)
    ]


def test_handles_edge_case_rows(spark):
    train_rows = [
        (prose(1, 500), "b"),
        (prose(1, 500), "a"),
        (prose(1, 500, "qrstuvw"), "c"),
    ]
    model = fit_languages(examples(spark, [*train_rows, (None, "d"), ("text", None)]))
    mixed_language_text = f"{prose(2, 50_000)} {prose(2, 200_000, 'qrstuvw')}"
    rows = [*EDGE_CASE_DOCUMENTS, (20, "12 + 3 = 😀"), (21, mixed_language_text)]
    actual = records(
        identify_languages(with_colliding_columns(documents(spark, rows)), model)
    )
    assert len(actual) == len(rows)
    predictions_by_id = {
        row["doc_id"]: (row["lang_pred"], row["score"]) for row in actual
    }
    assert [predictions_by_id[doc_id] for doc_id in (1, 2, 3, 20)] == [("und", 0)] * 4
    assert (predictions_by_id[11], predictions_by_id[21]) == (("a", 0.5), ("c", 1))
    assert_extra_columns_preserved(actual, "score")


def test_handles_empty_input(spark):
    model = fit_languages(examples(spark, []))
    assert identify_languages(documents(spark, []), model).collect() == []
    assert to_sorted_tuples(
        identify_languages(documents(spark, [(1, "a")]), model)
    ) == [(1, "a", "und", 0)]


def test_classifies_held_out_documents_without_label_leakage(spark, data_dir, tmp_path):
    docs_df = read_text_table(spark, data_dir, "documents")
    masked_df = docs_df.withColumn(
        "lang", F.when(is_held_out(4), "leaked").otherwise(docs_df.lang)
    )
    masked_df.write.parquet(f"{tmp_path}/documents.parquet")
    predictions_df = (
        document_languages(spark, str(tmp_path))
        .where("held_out")
        .join(docs_df, "doc_id")
    )
    assert (
        np.mean(
            [
                label == pred
                for label, pred in to_sorted_tuples(predictions_df, "lang", "lang_pred")
            ]
        )
        > 0.98
    )

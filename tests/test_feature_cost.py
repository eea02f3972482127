"""Test that the feature job's optimizations match the per-word and per-name implementations."""

from itertools import product

import pytest
from pyspark.sql import functions as F

from codeassay.operators import features, lint, scopes, term_batches, tfidf
from codeassay.operators.predefined import PREDEFINED_NAMES
from codeassay.operators.syntax import parse
from tests.support import (
    create_code_df,
    physical_plan,
    records,
    table,
    to_sorted_tuples,
)

# Synthetic inputs: unbalanced quotes, comments, non-ASCII text and files without words.
EDGE_CASE_TEXTS = [
    "",
    "# only a comment",
    "x = 1",
    'def getHTTPResponse2Go(my_url):\n """not this"""\n return my_url  # it\'s cut\nto = \'b\'',
    "left'''open \"quoted\" right",
    'aa"""bb""cc"dd\r#ee\rff\ngg',
    "größe = naïve_Äpfel + 変数name\x00after 9lives x9 \U0001f600 my url my url",
]

SCOPED_TEXTS = [
    "import os, re\n__all__ = ['re']\ndef f(a):\n b = c = 1\n return lambda: (b, gone, len)\n",
    "def f():\n global g, h\n g = h = 1\ndef k():\n return g\n",
    "def f():\n v = w = 1\n def g():\n  nonlocal v, w, z\n  v = w = z = 2\n return v\n",
    "class C:\n x = 1\n y = [x for _ in x]\n def m(self):\n  return y\n",
    "def f():\n return [(t := i) for i in u], t\nq = 1\nq += 1\n",
]


@pytest.fixture(params=[40, 1 << 20], ids=["many_chunks", "one_chunk"])
def files(spark, request, monkeypatch):
    monkeypatch.setattr(term_batches, "_CHUNK_BYTES", request.param)
    short_texts = [
        "".join(chars) for size in range(6) for chars in product("aB1_'", repeat=size)
    ]
    return create_code_df(
        spark, [*EDGE_CASE_TEXTS, *short_texts, *EDGE_CASE_TEXTS]
    ).coalesce(1)


def test_batched_term_counts_match_column_expression(files):
    expected = to_sorted_tuples(tfidf.term_counts(files).drop("words"))
    total_row = term_batches.ALL_FILES_TERM, files.count(), files.count()
    assert to_sorted_tuples(term_batches.count_terms(files)) == [total_row, *expected]


def test_batched_tfidf_matches_column_expression(files):
    vocabulary = tfidf.Vocabulary.fit(files)
    assert vocabulary == tfidf.Vocabulary.of(tfidf.vocabulary_table(files))
    assert "my url" in vocabulary.terms
    batched_df = tfidf.with_tfidf(files, vocabulary, in_batches=True)
    assert to_sorted_tuples(batched_df) == to_sorted_tuples(
        tfidf.with_tfidf(files, vocabulary)
    )


def test_batch_without_terms_still_counts_files(spark):
    files_df = create_code_df(spark, ["", "x = 1"])
    assert to_sorted_tuples(term_batches.count_terms(files_df)) == [
        (term_batches.ALL_FILES_TERM, 2, 2)
    ]
    tf_df = files_df.select(
        term_batches.term_frequencies(F.col("code"), ["aa"]).alias("tf")
    )
    assert to_sorted_tuples(tf_df) == [([0.0],), ([0.0],)]


def test_training_features_parse_once_and_avoid_per_word_regex(spark):
    labeled_df = table(
        spark, "labeled_files", [{"file_id": 1, "code": "aa", "quality_label": "good"}]
    )
    features_df = features.training_features(
        labeled_df, tfidf=tfidf.Vocabulary(("aa",), (1.0,))
    )
    plan = physical_plan(features_df)
    assert (plan.count("read_syntax"), plan.count("regexp_extract_all")) == (1, 0)
    assert to_sorted_tuples(features_df, "tfidf", "lint_errors") == [([1.0], 1)]


def test_core_rules_receive_only_unmatched_reads_and_bindings(spark):
    parsed_df = parse(create_code_df(spark, SCOPED_TEXTS), **lint.PARTS)
    resolved_df = scopes.resolve_names(parsed_df, "reads", "bindings", *lint.ROLES)
    for row in records(
        resolved_df.select("names.*", scopes.exported_variables().alias("exports"))
    ):
        reads, bindings = row["reads"], row["bindings"]
        defined = {*(binding["variable"] for binding in bindings), *PREDEFINED_NAMES}
        used = {*(read["variable"] for read in reads), *row["exports"]}
        assert row["unmatched"] == {
            "reads": [read for read in reads if read["variable"] not in defined],
            "bindings": [
                binding for binding in bindings if binding["variable"] not in used
            ],
        }

"""Test winnowing-based decontamination against a brute-force window search."""

import random
import re
from collections import defaultdict

import pyarrow as pa
import pytest

from codeassay.llm import decontamination
from codeassay.llm.decontamination import (
    MAX_BROADCAST_BYTES,
    drop_contaminated,
    find_contamination,
    find_shared_windows,
)
from codeassay.llm.queries import BENCHMARK_OVERLAP_SQL, benchmark_overlap
from codeassay.llm.winnowing import Winnowing, plain_words
from codeassay.sources.tables import create_local_df
from tests.llm.support import (
    LONG_TEXT,
    EDGE_CASE_DOCUMENTS,
    ascii_lower,
    assert_extra_columns_preserved,
    documents,
    query_duckdb,
    prose,
    with_colliding_columns,
)
from tests.support import assert_rows_equal, records, to_sorted_tuples

PARAMETRIZE_JOIN_STRATEGIES = pytest.mark.parametrize(
    "limit", [MAX_BROADCAST_BYTES, -1], ids=["broadcast", "shuffle"]
)


def benchmark(spark, items):
    return create_local_df(spark, items, "item_id bigint, text string")


def normalize_and_tokenize(text):
    return tuple(re.findall(r"[^\x00-\x2f\x3a-\x60\x7b-\x7f]+", ascii_lower(text)))


def assert_matches_brute_force(actual, rows, items):
    item_ids_by_window = defaultdict(set)
    for item_id, text in items:
        for start in range(
            max(
                len(normalize_and_tokenize(text)) - 9,
                bool(normalize_and_tokenize(text)),
            )
        ):
            item_ids_by_window[normalize_and_tokenize(text)[start : start + 10]].add(
                item_id
            )

    def find_matches(doc_id, words):
        hit_positions, matched_ids = set(), set()
        for length in set(map(len, item_ids_by_window)):
            for start in range(len(words) - length + 1):
                if item_ids := item_ids_by_window.get(words[start : start + length]):
                    hit_positions.update(range(start, start + length))
                    matched_ids |= item_ids
        return (
            str(doc_id),
            len(words),
            sorted(hit_positions),
            sorted(matched_ids - {None}),
        )

    def summarize_row(row):
        hit_positions = [
            i for span in row["hit_spans"] for i in range(span["start"], span["end"])
        ]
        assert (row["n_hit"], row["contaminated"]) == (
            len(hit_positions),
            bool(hit_positions),
        )
        return str(row["doc_id"]), row["n_words"], hit_positions, row["item_ids"]

    assert sorted(map(summarize_row, actual)) == sorted(
        find_matches(i, normalize_and_tokenize(text)) for i, text in rows
    )


@PARAMETRIZE_JOIN_STRATEGIES
def test_finds_dense_matches_of_varying_length(spark, limit):
    rng = random.Random(6)
    rows = [
        (i, " ".join(rng.choices(["a", "B,", "c"], k=rng.randrange(80))))
        for i in range(300)
    ]
    items = [(i, "-".join(rng.choices("abc", k=4 + i % 25))) for i in range(100)]
    result_df = find_contamination(
        documents(spark, rows), benchmark(spark, items), Winnowing(), limit
    )
    assert_matches_brute_force(records(result_df), rows, items)


@PARAMETRIZE_JOIN_STRATEGIES
def test_handles_edge_case_rows(spark, limit):
    # Synthetic items: blank, short, duplicated, repetitive, null ID, and the suffix of a long text.
    items = [(1, None), (2, "?!"), (3, "ONE."), (3, "ONE."), (3, "again " * 400)]
    items += [
        (None, prose(7, 12)),
        (4, LONG_TEXT[-200:]),
        (5, prose(6, 9) + " differs"),
    ]
    docs_df = with_colliding_columns(documents(spark, EDGE_CASE_DOCUMENTS))
    actual = records(
        find_contamination(docs_df, benchmark(spark, items), Winnowing(), limit)
    )
    assert_matches_brute_force(actual, EDGE_CASE_DOCUMENTS, items)
    assert_extra_columns_preserved(actual, "n_words", "contaminated")
    clean_rows = records(drop_contaminated(docs_df, benchmark(spark, items)))
    assert len(clean_rows) == sum(not row["contaminated"] for row in actual)
    assert_extra_columns_preserved(clean_rows)


@PARAMETRIZE_JOIN_STRATEGIES
def test_handles_empty_corpus_or_benchmark(spark, limit):
    for rows, items in (([], [(1, "a")]), ([(1, "a")], [])):
        input_dfs = documents(spark, rows), benchmark(spark, items)
        assert_matches_brute_force(
            records(find_contamination(*input_dfs, Winnowing(), limit)), rows, items
        )


def test_ignores_common_phrase_shorter_than_window(spark):
    phrase = prose("common", 9)
    rows = [(i, f"before{i} {phrase} after{i}") for i in range(2_000)]
    items = [(i, f"question{i} {phrase} answer{i}") for i in range(2_000)]
    items.append((-1, f"{phrase} after7"))
    result_df = find_shared_windows(
        documents(spark, rows), benchmark(spark, items), Winnowing()
    )
    assert to_sorted_tuples(result_df, "start", "end", "item_id") == [(1, 11, -1)]


def test_saturated_filter_does_not_change_results(spark, monkeypatch):
    monkeypatch.setattr(decontamination, "_FILTER_BITS", 2)
    rows = [(i, f"{prose(i, 40)} {prose(i % 7, 8 + i % 5)}") for i in range(10, 60)]
    items = [(i, prose(i, 30)) for i in range(5)]
    result_df = find_contamination(
        documents(spark, rows), benchmark(spark, items), Winnowing(), -1
    )
    assert_matches_brute_force(records(result_df), rows, items)


def test_fingerprint_density_is_two_sevenths():
    words = plain_words(pa.array([LONG_TEXT]))
    starts, _ = Winnowing().fingerprints(words, words.hashes(), 10)
    assert len(starts) / len(words) == pytest.approx(2 / 7, abs=0.01)


def test_benchmark_overlap_matches_duckdb(spark, data_dir):
    expected = query_duckdb(data_dir, BENCHMARK_OVERLAP_SQL)
    assert any(row["contaminated"] for row in expected)
    assert_rows_equal(benchmark_overlap(spark, data_dir), expected)

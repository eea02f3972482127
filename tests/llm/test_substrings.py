"""Test anchor-based substring deduplication against a brute-force index of all windows."""

import math
import random

import pytest

from codeassay.llm import substrings
from codeassay.llm.queries import REPEATED_PASSAGES_SQL, repeated_passages
from codeassay.llm.substrings import DifferenceCover, remove_repeated_passages
from tests.llm.support import (
    EDGE_CASE_DOCUMENTS,
    assert_extra_columns_preserved,
    documents,
    query_duckdb,
    prose,
    with_colliding_columns,
    split_words,
)
from tests.support import assert_rows_equal, records


def brute_force_deduplicate(rows, window):
    tokenized_docs = [
        (math.inf if doc_id is None else doc_id, split_words(text))
        for doc_id, text in rows
    ]
    min_rank_by_window = {}
    for rank, words in sorted(tokenized_docs, reverse=True):
        min_rank_by_window |= {
            " ".join(words[i : i + window]): rank
            for i in range(len(words) - window + 1)
        }
    for (doc_id, _), (rank, words) in zip(rows, tokenized_docs):
        starts = range(len(words) - window + 1)
        duplicate_starts = (
            i
            for i in starts
            if min_rank_by_window[" ".join(words[i : i + window])] < rank
        )
        removed_positions = {
            pos for start in duplicate_starts for pos in range(start, start + window)
        }
        remaining_words = [
            word for pos, word in enumerate(words) if pos not in removed_positions
        ]
        yield str(doc_id), len(words), sorted(removed_positions), remaining_words


def assert_matches_brute_force(actual, rows, window):
    def summarize_row(row):
        removed_positions = [
            i
            for span in row["removed_spans"]
            for i in range(span["start"], span["end"])
        ]
        assert row["n_removed"] == len(removed_positions)
        return (
            str(row["doc_id"]),
            row["n_words"],
            removed_positions,
            split_words(row["text"]),
        )

    assert sorted(map(summarize_row, actual)) == sorted(
        brute_force_deduplicate(rows, window)
    )


@pytest.mark.parametrize(
    ("window", "cover"),
    [(13, DifferenceCover()), (50, DifferenceCover(31, (0, 1, 3, 8, 12, 18)))],
)
def test_finds_minimum_length_match_at_every_offset_pair(spark, window, cover):
    rows = []
    for first_offset in range(cover.period):
        for second_offset in range(cover.period):
            for length in (window, window - 1):
                passage = [f"{len(rows)}-{pos}" for pos in range(length)]
                for offset in (first_offset, second_offset):
                    rows.append(
                        (len(rows), " ".join([f"own{len(rows)}"] * offset + passage))
                    )
    actual = records(remove_repeated_passages(documents(spark, rows), window, cover))
    assert sum(row["n_removed"] for row in actual) == window * cover.period**2
    assert_matches_brute_force(actual, rows, window)


def test_handles_overlapping_duplicates_and_skew(spark, monkeypatch):
    monkeypatch.setattr(substrings, "BUCKET_ROWS", 1_000)
    rng = random.Random(5)
    random_texts = (
        " ".join(rng.choices("ab", k=rng.randrange(60))) for _ in range(600)
    )
    texts = [
        f"{text} {prose('hot', 20) if i % 3 == 0 else ''}"
        for i, text in enumerate(random_texts)
    ]
    rows = list(zip(rng.sample(range(600), 600), texts))
    assert_matches_brute_force(
        records(remove_repeated_passages(documents(spark, rows))), rows, 13
    )


def test_handles_edge_case_rows(spark):
    rows = [*EDGE_CASE_DOCUMENTS, (30, f" First\tline\n{prose(6, 20)}\nlast  line\n")]
    actual = records(
        remove_repeated_passages(with_colliding_columns(documents(spark, rows)))
    )
    assert_matches_brute_force(actual, rows, 13)
    assert_extra_columns_preserved(actual, "n_words")
    texts = {row["doc_id"]: row["text"] for row in actual}
    assert [texts[doc_id] for doc_id in (1, 2, 3)] == [text for _, text in rows[:3]]
    assert texts[30] == " First\tline\nlast  line\n"


def test_repeated_passages_match_duckdb(spark, data_dir):
    assert_rows_equal(
        repeated_passages(spark, data_dir),
        query_duckdb(data_dir, REPEATED_PASSAGES_SQL),
    )


def test_handles_empty_input(spark):
    assert remove_repeated_passages(documents(spark, [])).collect() == []


def test_rejects_covers_that_could_miss_matches(spark):
    with pytest.raises(ValueError, match="no difference cover"):
        DifferenceCover(7, (0, 1, 2))
    with pytest.raises(ValueError, match="period"):
        remove_repeated_passages(documents(spark, []), window=6)

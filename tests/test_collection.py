"""Tests for repository selection, file selection and the collect-and-label job."""

import json

import pytest

from codeassay.operators import selection
from codeassay.plans.curation import collect_and_label
from codeassay.queries import collection
from codeassay.schemas import LABELED_COLUMNS, RAW_COLUMNS
from codeassay.settings import CollectionLimits
from tests import brute_force
from tests.support import (
    assert_rows_equal,
    read_parquet_records,
    table,
    to_sorted_tuples,
)


def search(search_no, **criteria):
    return {
        "search_no": search_no,
        "main_language": "python",
        "stars_above": 0,
        **criteria,
    }


def listing(listing_id, repo, stars, **overrides):
    return {
        "listing_id": listing_id,
        "repo": repo,
        "stars": stars,
        "main_language": "Python",
        **overrides,
    }


def entry(path, size=600, content=b"x = 1\n", repo="r", entry_type="file"):
    return {
        "repo": repo,
        "file_path": path,
        "entry_type": entry_type,
        "file_size": size,
        "file_bytes": content,
    }


def test_search_bounds_are_exclusive_and_nulls_do_not_match(spark):
    searches_df = table(
        spark, "repo_searches", [search(1, stars_above=5, size_below_kb=9, topic="Web")]
    )
    valid_fields = {"size_kb": 8, "topics": [None, "WEB", "web"]}
    listings = [
        listing(1, "match", 6, **valid_fields),
        listing(2, "on the star bound", 5, **valid_fields),
        listing(3, "no stars", None, **valid_fields),
        listing(4, "on the size bound", 6, **valid_fields | {"size_kb": 9}),
        listing(5, "no size", 6, **valid_fields | {"size_kb": None}),
        listing(6, "longer topic", 6, **valid_fields | {"topics": ["web ", "webs"]}),
        listing(7, "no topics", 6, **valid_fields | {"topics": None}),
        listing(8, "no language", 6, **valid_fields, main_language=None),
    ]
    matches_df = selection.matching_listings(
        searches_df, table(spark, "repo_listings", listings)
    )
    assert to_sorted_tuples(matches_df, "repo") == [("match",)]


def test_already_selected_repositories_do_not_count_toward_quota(spark):
    searches_df = table(spark, "repo_searches", [search(7), search(-1), search(9)])
    listings = [listing(i, f"r{i % 15:02}", 100 - i) for i in range(45)]
    selected_df = selection.select_repositories(
        searches_df, table(spark, "repo_listings", listings)
    )
    assert to_sorted_tuples(selected_df, "search_no", "repo_rank", "repo", "stars") == [
        (-1 if i < 10 else 7, i % 10 + 1, f"r{i:02}", 100 - i) for i in range(15)
    ]


@pytest.mark.parametrize(("search_count", "quota"), [(230, 10), (2, 1_200), (2, 10**6)])
def test_selection_matches_brute_force_for_many_searches_and_large_quotas(
    spark, search_count, quota
):
    searches = [
        search(3 * n, stars_above=(1 - n) % 7 * 40) for n in range(search_count)
    ]
    listings = [listing(i, f"r{i % 2_500}", i * 7_919 % 1_000) for i in range(3_000)]
    ranked_listings = sorted(listings, key=lambda row: (-row["stars"], row["repo"]))
    expected = {}
    for search_row in searches:
        matches = dict.fromkeys(
            r["repo"] for r in ranked_listings if r["stars"] > search_row["stars_above"]
        )
        available_repos = [repo for repo in matches if repo not in expected]
        expected |= {
            repo: (search_row["search_no"], rank)
            for rank, repo in enumerate(available_repos[:quota], 1)
        }
    selected_df = selection.select_repositories(
        table(spark, "repo_searches", searches),
        table(spark, "repo_listings", listings),
        CollectionLimits(repos_per_search=quota),
    )
    assert to_sorted_tuples(selected_df, "search_no", "repo_rank", "repo") == sorted(
        (*ranking, repo) for repo, ranking in expected.items()
    )


def test_filters_and_ranks_eligible_entries(spark):
    eligible_paths = ["_x.py", "z.py", "a/x.py", "a-b/x.py", "a/b/x.py"]
    entries = [entry(path) for path in eligible_paths * 2] + [
        entry("500.py", 500),
        entry("50000.py", 50_000, entry_type="symlink"),
        *(entry(f"{size}.py", size) for size in (499, 50_001, None)),
        *(entry(path) for path in ("a.PY", "a.pyi")),
        entry("folder.py", entry_type="dir"),
        entry("unreadable.py", content=None),
    ]
    entries_df = table(spark, "tree_entries", entries)
    limits = CollectionLimits(files_per_repo=6)
    assert to_sorted_tuples(
        selection.first_files(entries_df, limits), "file_rank", "file_path"
    ) == list(enumerate(["500.py", "50000.py", *eligible_paths[:4]], 1))
    assert to_sorted_tuples(selection.skip_reasons(entries_df, limits)) == [
        ("r", 14, 1, 2, 3, 1, 1, 6)
    ]


def get_eligible_files(data_dir):
    unique_entries = {
        (row["repo"], row["file_path"]): row
        for row in read_parquet_records(data_dir, "tree_entries")
    }
    return [
        {
            "repo": row["repo"],
            "file_path": row["file_path"],
            "file_size": row["file_size"],
            "code": row["file_bytes"].decode(errors="ignore"),
        }
        for row in unique_entries.values()
        if row["entry_type"] != "dir"
        and row["file_path"].endswith(".py")
        and 500 <= (row["file_size"] or 0) <= 50_000
        and row["file_bytes"] is not None
    ]


@pytest.fixture(scope="module")
def collected(data_dir):
    """Compute the expected collected files with a sequential reference implementation."""
    files = get_eligible_files(data_dir)
    selected_repos = set()
    rows = []
    files.sort(
        key=lambda file: (file["file_path"].count("/"), file["file_path"].split("/"))
    )
    listings = [
        row
        for row in read_parquet_records(data_dir, "repo_listings")
        if row["stars"] is not None
    ]
    listings.sort(key=lambda row: (-row["stars"], row["repo"], row["listing_id"]))
    for search_row in sorted(
        read_parquet_records(data_dir, "repo_searches"),
        key=lambda row: row["search_no"],
    ):
        rank = 0
        for row in listings:
            size_limit = search_row["size_below_kb"]
            topic = search_row["topic"]
            if (
                rank < 10
                and row["repo"] not in selected_repos
                and (row["main_language"] or "").lower() == search_row["main_language"]
                and row["stars"] > search_row["stars_above"]
                and (
                    size_limit is None
                    or (row["size_kb"] is not None and row["size_kb"] < size_limit)
                )
                and (topic is None or topic in [t.lower() for t in row["topics"] or []])
            ):
                rank += 1
                selected_repos.add(row["repo"])
                repo_metadata = {key: row[key] for key in ("repo_url", "stars")}
                ranking = {"search_no": search_row["search_no"], "repo_rank": rank}
                repo_files = [file for file in files if file["repo"] == row["repo"]][
                    :30
                ]
                rows += [
                    file | repo_metadata | ranking | {"file_rank": i}
                    for i, file in enumerate(repo_files, 1)
                ]
    return rows


def test_eligible_files_match_brute_force(spark, data_dir):
    assert_rows_equal(
        collection.eligible_source_files(spark, data_dir), get_eligible_files(data_dir)
    )


def test_job_deduplicates_by_code_keeping_first_and_writes_both_tables(
    spark, data_dir, collected, tmp_path
):
    first_row_by_code = {row["code"]: row for row in reversed(collected)}
    expected = [
        {key: row[key] for key in RAW_COLUMNS}
        | brute_force.metrics(code)
        | {"quality_label": brute_force.label(code)}
        for code, row in first_row_by_code.items()
        if brute_force.tree_of(code)
    ]
    labeled_df = collection.collect_and_label_corpus(spark, data_dir, str(tmp_path))
    assert labeled_df.columns == list(LABELED_COLUMNS)
    assert_rows_equal(labeled_df, expected)
    assert_rows_equal(read_parquet_records(tmp_path, "raw_files"), collected)
    report = json.loads((tmp_path / "curation_report.json").read_text())
    assert (report["collected"], report["deduplicated"]) == (
        len(collected),
        len(first_row_by_code),
    )
    assert (
        report["labeled"]
        == len(expected)
        == len(first_row_by_code) - report["unparseable"]
    )
    assert sum(report["label_share_pct"].values()) == pytest.approx(100)


def test_search_yield_accounts_for_all_collected_files(spark, data_dir, collected):
    first_row_by_code = {row["code"]: row for row in reversed(collected)}
    expected = []
    for search_no in sorted(
        row["search_no"] for row in read_parquet_records(data_dir, "repo_searches")
    ):
        search_files = [row for row in collected if row["search_no"] == search_no]
        outcomes = [
            (
                brute_force.label(r["code"])
                if first_row_by_code[r["code"]] is r
                else "copy"
            )
            for r in search_files
        ]
        counts = map(outcomes.count, ("copy", "error", "good", "medium", "bad"))
        expected.append(
            (
                search_no,
                len({row["repo"] for row in search_files}),
                len(search_files),
                *counts,
            )
        )
    assert to_sorted_tuples(collection.search_yield(spark, data_dir)) == expected


def test_writes_no_output_when_no_files_are_collected(spark, tmp_path, caplog):
    labeled_df = collect_and_label(
        table(spark, "repo_searches", [search(1)]),
        table(spark, "repo_listings", [listing(1, "no files", 5)]),
        table(spark, "tree_entries", [entry("a.py")]),
        str(tmp_path),
    )
    assert labeled_df.columns == ["file_id", *LABELED_COLUMNS]
    assert labeled_df.isEmpty()
    assert not list(tmp_path.iterdir())
    assert "no file was collected" in caplog.text

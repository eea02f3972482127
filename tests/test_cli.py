"""End-to-end CLI tests, including commands that read the previous command's output."""

import json
import re
import shutil

import pytest

from codeassay.cli import main
from codeassay.queries.collection import select_repositories
from codeassay.sources.checkouts import read_checkout_entries
from tests.support import read_parquet_records, to_sorted_tuples


@pytest.fixture
def run(spark):
    def run_command(*args):
        main([str(arg) for arg in args])

    return run_command


def report(output_dir, job_name):
    return json.loads((output_dir / f"{job_name}_report.json").read_text())


def test_pipeline_runs_from_collect_to_predict(run, data_dir, tiny_data_dir, tmp_path):
    collect_dir = tmp_path / "collected"
    train_dir = tmp_path / "trained"
    run(
        "collect",
        "--data",
        data_dir,
        "--output",
        collect_dir,
        "--files-per-repo",
        7,
        "--csv",
    )
    assert (
        max(row["file_rank"] for row in read_parquet_records(collect_dir, "raw_files"))
        == 7
    )

    run(
        "ingest",
        "--exports",
        collect_dir / "labeled_dataset.csv",
        "--output",
        train_dir,
    )
    texts = sorted(
        row["code"] for row in read_parquet_records(collect_dir, "labeled_files")
    )
    assert (
        sorted(row["code"] for row in read_parquet_records(train_dir, "ingested_files"))
        == texts
    )

    in_place_args = ("--data", train_dir, "--output", train_dir)
    run(
        "features",
        *in_place_args,
        "--table",
        "ingested_files",
        "--max-terms",
        5,
        "--test-share",
        "1/2",
        "--exclude",
        "loc",
    )
    assert report(train_dir, "features")["features"] == 25 + 5
    assert report(train_dir, "split")["n_train"] == len(texts) // 2

    run("train", *in_place_args, "--models", "forest")
    run("predict", "--model", train_dir, "--data", tiny_data_dir, "--output", train_dir)
    rows_with_code = [
        row
        for row in read_parquet_records(tiny_data_dir, "raw_code")
        if row["code"] is not None
    ]
    assert len(read_parquet_records(train_dir, "classified_files")) == len(
        rows_with_code
    )


def test_dashboard_reads_run_output(run, model_dir, tiny_data_dir, tmp_path, capsys):
    run("dashboard", "--data", tiny_data_dir, "--runs", tmp_path / "absent", model_dir)
    stdout = capsys.readouterr().out
    assert re.search(
        rf"total_files +\| {len(read_parquet_records(tiny_data_dir, 'labeled_files'))} ",
        stdout,
    )
    assert re.search(r"saved_model_name +\| compact_forest", stdout)
    assert "scaler.json" in stdout


def test_merge_is_idempotent(run, tiny_data_dir, tmp_path):
    run("merge", "--data", tiny_data_dir, "--output", tmp_path)
    first_report = report(tmp_path, "merge")
    assert first_report["inserted"] and first_report["kept"]
    run("merge", "--data", tiny_data_dir, "--output", tmp_path)
    assert report(tmp_path, "merge") == {
        "inserted": 0,
        "updated": 0,
        "kept": sum(first_report.values()),
    }


def test_assess_prints_verdicts_for_local_files(run, tmp_path, capsys):
    # Synthetic uploads; one has an invalid UTF-8 byte in a comment.
    contents = {"_a.py": b"x = 1  # \xff\n", "b.py": b"def (", "blank.py": b" \n"}
    for name, content in contents.items():
        (tmp_path / name).write_bytes(content)
    run("assess", *(tmp_path / name for name in contents))
    assert re.findall(r"verdict +\| (\w+)", capsys.readouterr().out) == ["good", "bad"]


def test_label_thresholds_are_configurable(run, tiny_data_dir, tmp_path):
    unreachable_threshold_args = (
        "--data",
        tiny_data_dir,
        "--mi-good",
        101,
        "--mi-bad",
        101,
    )
    run("curate", *unreachable_threshold_args, "--output", tmp_path / "curate")
    run(
        "run",
        *unreachable_threshold_args,
        "--output",
        tmp_path / "run",
        "--phase",
        "curate",
    )
    for subdir in ("curate", "run"):
        assert report(tmp_path / subdir, "curation")["label_share_pct"] == {"bad": 100}


def test_review_writes_verdicts_for_checkouts(run, tmp_path):
    repo_dir = tmp_path / "checkouts" / "owner" / "name"
    repo_dir.mkdir(parents=True)
    (repo_dir / "__init__.py").write_text("x = 1\n")
    (repo_dir / "broken.py").write_text("def (\n")
    (repo_dir / "large.py").write_text("x = 1\n" * 10_000)
    run("review", "--checkouts", tmp_path / "checkouts", "--output", tmp_path)
    verdicts = {
        row["file_path"]: row["verdict"]
        for row in read_parquet_records(tmp_path, "reviews")
    }
    assert verdicts == {"__init__.py": "good", "broken.py": "bad", "large.py": "good"}


def test_collect_reads_only_selected_checkouts(spark, run, data_dir, tmp_path):
    selected_df = select_repositories(spark, data_dir)
    selected_repo = selected_df.first().repo
    for repo in (selected_repo, "nobody/wanted"):
        (tmp_path / "checkouts" / repo).mkdir(parents=True)
        (tmp_path / "checkouts" / repo / "a.py").write_text("x = 1\n" * 100)
    entries_df = read_checkout_entries(
        spark, str(tmp_path / "checkouts"), repos=selected_df
    )
    assert to_sorted_tuples(entries_df, "repo") == [(selected_repo,)]
    run(
        "collect",
        "--data",
        data_dir,
        "--checkouts",
        tmp_path / "checkouts",
        "--output",
        tmp_path,
    )
    assert [row["repo"] for row in read_parquet_records(tmp_path, "labeled_files")] == [
        selected_repo
    ]


def test_follow_commands_process_landing_directories(run, tiny_data_dir, tmp_path):
    def prepare_landing_dir(table_name):
        (tmp_path / table_name).mkdir()
        shutil.copy(f"{tiny_data_dir}/{table_name}.parquet", tmp_path / table_name)
        return "--landing", tmp_path / table_name

    run(
        "follow-crawl",
        "daily-counts",
        *prepare_landing_dir("raw_code"),
        "--output",
        tmp_path / "a",
    )
    run(
        "follow-submissions",
        *prepare_landing_dir("submissions"),
        "--data",
        tiny_data_dir,
        "--output",
        tmp_path / "b",
    )
    assert list(tmp_path.glob("a/daily_label_counts/*/*.parquet"))
    assert list(tmp_path.glob("b/assessments/*/*.parquet"))


def test_queries_can_be_listed_printed_and_saved(run, tiny_data_dir, tmp_path, capsys):
    run("queries")
    assert "label_distribution" in capsys.readouterr().out
    run("query", "label_distribution", "--data", tiny_data_dir)
    assert "share_pct" in capsys.readouterr().out
    run("query", "label_distribution", "--data", tiny_data_dir, "--output", tmp_path)
    assert len(read_parquet_records(tmp_path, "label_distribution")) == 3
    with pytest.raises(SystemExit):
        run("query", "no_such_query", "--data", tiny_data_dir)

"""Tests for CSV files, exports, checkouts, saved state and incremental tables."""

import csv
import io
import json
import random
from types import SimpleNamespace

import pytest

from codeassay.plans.curation import ingest_exports
from codeassay.plans.dashboard import summarize
from codeassay.queries import artifacts as queries
from codeassay.queries.reports import dashboard_summary
from codeassay.schemas import LABELED_COLUMNS
from codeassay.sources import artifacts, checkouts
from codeassay.sources.csv_files import read_csv, write_csv
from codeassay.sources.exports import parse_exports, read_export_files
from codeassay.sources.increments import (
    MAX_UNCOMPACTED_FOLDERS,
    IncrementalTable,
    KeyedTable,
)
from codeassay.sources.storage import get_checkpoint_dir
from codeassay.sources.tables import create_local_df
from tests.support import (
    assert_rows_equal,
    physical_plan,
    read_parquet_records,
    table,
    to_sorted_tuples,
)


def test_csv_round_trip_preserves_special_characters(spark, tmp_path):
    # Synthetic strings built from characters that commonly break CSV parsers.
    fragments = [
        "a",
        " ",
        '"',
        ",",
        "\\",
        "\n",
        "\r",
        "\r\n",
        "\0",
        "\ufeff",
        "é",
        "\t",
        "#",
        "\u2028",
        "😀",
    ]
    rng = random.Random(3)
    texts = ["".join(rng.choices(fragments, k=rng.randrange(6))) for _ in range(20_000)]
    rows = [(text, i, texts[-i]) for i, text in enumerate([*texts[1:], None])]
    rows.append(("x", -1, 'a"\n' * 500_000))
    schema = {"first": "string", "id": "bigint", "last": "string"}
    path = str(tmp_path / "rows.csv")
    write_csv(
        create_local_df(
            spark, [("earlier", -2, "run")], "first string, id bigint, last string"
        ),
        path,
    )
    write_csv(
        create_local_df(spark, rows, "first string, id bigint, last string"), path
    )

    expected = {i: (first or None, last or None) for first, i, last in rows}
    assert {
        i: (first, last)
        for first, i, last in to_sorted_tuples(read_csv(spark, path, schema))
    } == expected
    csv.field_size_limit(10**8)
    python_csv_rows = {}
    for part_file in (tmp_path / "rows.csv").glob("*.csv"):
        with part_file.open(newline="", encoding="utf-8") as csv_file:
            for row in csv.DictReader(csv_file, strict=True):
                python_csv_rows[int(row["id"])] = (
                    row["first"] or None,
                    row["last"] or None,
                )
    assert python_csv_rows == expected


def parse_with_python_csv(export):
    reader = csv.reader(io.StringIO(export["body"], newline=""))
    header, *rows = [row for row in reader if row] or [[]]
    converters = {"string": str, "bigint": int, "double": float}
    for row in rows:
        values = dict.fromkeys(LABELED_COLUMNS)
        status = "wrong_field_count"
        if len(row) == len(header):
            raw_values = dict(zip(header, row))
            try:
                values = {
                    column: (
                        converters[dtype](raw_values[column])
                        if raw_values.get(column)
                        else None
                    )
                    for column, dtype in LABELED_COLUMNS.items()
                }
                status = (
                    "ok" if values["code"] and values["quality_label"] else "incomplete"
                )
            except ValueError:
                status = "bad_number"
        yield {"export_id": export["export_id"], "status": status, **values}


def test_export_parsing_matches_python_csv(spark, data_dir, tmp_path):
    # Synthetic exports with errors typical of hand-edited files.
    bodies = [
        "",
        "code,quality_label\r\n",
        '\n"code",extra,quality_label,stars\r\n\r\n"a,""b""\r\n\r\n\0 ",,good,-7\n'
        '"""",x,"",\n""\n,,,',
        "quality_label,code,stars,mi_score\nok,x,1.0,1\nok,x,1,1e2\nok,x,1,1d\nok,x,1,1,1\n ,😀,,.5",
        "Code,quality_label\nx,good\n",
        'code,quality_label\n"' + 'say ""hi""\n' * 100_000 + '",bad\n',
    ]
    csv.field_size_limit(10**8)
    exports = [
        *read_parquet_records(data_dir, "labeled_exports"),
        *({"export_id": -1 - i, "body": body} for i, body in enumerate(bodies)),
    ]
    expected = [row for export in exports for row in parse_with_python_csv(export)]
    assert_rows_equal(
        ingest_exports(table(spark, "labeled_exports", exports), str(tmp_path)),
        expected,
    )

    valid_count = sum(row["status"] == "ok" for row in expected)
    assert len(read_parquet_records(tmp_path, "ingested_files")) == valid_count
    assert "ok,x,1,1d" in [
        row["record"] for row in read_parquet_records(tmp_path, "quarantined_records")
    ]
    report = json.loads((tmp_path / "ingest_report.json").read_text())
    assert (report["kept"], report["dropped"]) == (
        valid_count,
        len(expected) - valid_count,
    )


def test_malformed_quoting_does_not_affect_other_files(spark, tmp_path):
    (tmp_path / "broken.csv").write_text(
        'code,quality_label\n"never closed,good\na"b,"\n'
    )
    (tmp_path / "sound.csv").write_text("code,quality_label\nx = 1,good\n")
    parsed_df = parse_exports(read_export_files(spark, str(tmp_path)))
    assert ("ok", "x = 1") in to_sorted_tuples(parsed_df, "status", "code")


def test_scan_checkouts_reads_eligible_files_with_unusual_paths(
    spark, tmp_path, monkeypatch
):
    root = tmp_path / "check outs"
    body = b"x = 1\n" * 100
    expected_paths = [
        "__init__.py",
        "_private/.hidden/a.py",
        "k=v/[1] é%41.py",
        "pkg.py/gz.py",
        "d/" * 12 + "x.py",
    ]
    files = {f"own/er+1/{path}": body for path in expected_paths} | {
        "own/sizes/500.py": b"\xff" + b"#" * 499,
        "own/sizes/499.py": b"#" * 499,
        "own/sizes/50001.py": b"#" * 50_001,
        "own/sizes/case.PY": body,
        "own/outside_any_repository.py": body,
    }
    for path, content in files.items():
        (root / path).parent.mkdir(parents=True, exist_ok=True)
        (root / path).write_bytes(content)
    (root / "own/sizes/loop").symlink_to(root)
    (root / "own/sizes/dangling.py").symlink_to(root / "nowhere")
    monkeypatch.setattr(checkouts, "_EXTRA_FOLDERS_PER_TASK", 5)

    expected = [
        ("own/er+1", path, 600, body.decode()) for path in sorted(expected_paths)
    ]
    assert to_sorted_tuples(checkouts.scan_checkouts(spark, str(root))) == [
        *expected,
        ("own/sizes", "500.py", 500, "#" * 499),
    ]
    assert checkouts.scan_checkouts(spark, str(tmp_path / "absent")).isEmpty()


def create_artifacts_df(spark, file_name, bodies):
    rows = [
        {"run_id": i, "file_name": file_name, "size_bytes": 1, "body": body}
        for i, body in enumerate(bodies)
    ]
    return table(spark, "run_artifacts", rows)


def test_corrupt_state_files_yield_no_rows(spark):
    # Synthetic files; only the first entry in each list is valid.
    encoders = [
        '{"1": 5, "0": " A", "1": "b"}',
        '{"x": "a"}',
        '{"0": 1}',
        '{"0": null}',
        '{"0": "a"} x',
        None,
    ]
    vocabularies = [
        '{"for in": 7}',
        '{"a": 1.0}',
        '{"a": "1"}',
        '{"a": 1',
        "",
        '[{"a": 1}]',
        "{'a': 1}",
        '{"a":1}]',
    ]
    scalers = [
        {
            "mean_": [1, 0.1],
            "scale_": [0, 2e-3],
            "feature_names": ["loc", "loc"],
            "extra": {},
        },
        {"mean_": [1], "scale_": [1, 2], "feature_names": ["a"]},
        {"mean_": ["1"], "scale_": [1], "feature_names": ["a"]},
        {"mean_": [None], "scale_": [1], "feature_names": ["a"]},
        {"mean_": [1], "scale_": [1]},
    ]
    artifacts_df = (
        create_artifacts_df(spark, "encoder.json", encoders)
        .union(create_artifacts_df(spark, "tfidf_vocab.json", vocabularies))
        .union(create_artifacts_df(spark, "scaler.json", map(json.dumps, scalers)))
        .union(create_artifacts_df(spark, "Encoder.json", encoders))
    )
    assert to_sorted_tuples(
        artifacts.state_entries(artifacts.parse_state_files(artifacts_df))
    ) == [
        (0, "encoder.json", 0, " A", None, None),
        (0, "encoder.json", 1, "b", None, None),
        (0, "scaler.json", 0, "loc", 1.0, 0.0),
        (0, "scaler.json", 1, "loc", 0.1, 0.002),
        (0, "tfidf_vocab.json", 7, "for in", None, None),
    ]
    labeled_df = table(
        spark, "labeled_files", [{"file_id": 1, "loc": 4}, {"file_id": 2}]
    )
    scaled_df = artifacts.get_latest_scaler(artifacts_df).scale_columns(
        labeled_df, ["mi_score", "loc"]
    )
    assert to_sorted_tuples(scaled_df) == [(1, "loc", 0, 3.0), (2, "loc", 0, -1.0)]
    empty_scaler = artifacts.get_latest_scaler(artifacts_df.where("run_id > 0"))
    assert empty_scaler.scale_columns(labeled_df, ["loc"]).isEmpty()


def test_saved_scalers_load_without_precision_loss(spark, data_dir, tmp_path):
    expected, corrupt_count = [], 0
    for row in read_parquet_records(data_dir, "run_artifacts"):
        if row["file_name"] == "scaler.json":
            try:
                scaler = json.loads(row["body"])
                entries = list(
                    zip(
                        scaler["feature_names"],
                        scaler["mean_"],
                        scaler["scale_"],
                        strict=True,
                    )
                )
            except ValueError:
                entries, corrupt_count = [], corrupt_count + 1
            expected += [(row["run_id"], i, *entry) for i, entry in enumerate(entries)]
    state_df = queries.load_saved_state(spark, data_dir, str(tmp_path))
    assert to_sorted_tuples(
        state_df.where("file_name = 'scaler.json'").drop("file_name")
    ) == sorted(expected)
    skipped_files = [
        row["file_name"]
        for row in read_parquet_records(tmp_path, "damaged_state_files")
    ]
    assert skipped_files.count("scaler.json") == corrupt_count > 0


def test_model_metadata_parsing_and_dashboard_summary(spark):
    bodies = [
        '{"model_name": "a", "f1": 0.1, "f1": 1, "accuracy": 0.5,'
        ' "n_features": 3, "labels": ["y", "x"]}',
        '{"model_name": "b", "f1": 1.0, "n_classes": 2.0, "labels": ["x", 1]}',
        '{"model_name": 7, "f1": "high", "accuracy": true, "labels": "x"}',
        '{"model_name": "cut',
        "[]",
    ]
    artifacts_df = create_artifacts_df(spark, "model_metadata.json", bodies).union(
        create_artifacts_df(spark, "scaler.json", ["{}"] * 6)
    )
    assert to_sorted_tuples(artifacts.model_metadata(artifacts_df)) == [
        (0, "ok", "a", 1.0, 0.5, 3, None, ["y", "x"]),
        (1, "ok", "b", 1.0, *[None] * 4),
        (2, "ok", *[None] * 6),
        (3, "unreadable", *[None] * 6),
        (4, "unreadable", *[None] * 6),
        (5, "missing", *[None] * 6),
    ]
    label_code_pairs = [
        ("good", "one two"),
        ("Good", "one two"),
        ("bad", "three"),
        ("bad", None),
        (None, "three"),
    ]
    labeled_df = table(
        spark,
        "labeled_files",
        [{"quality_label": label, "code": code} for label, code in label_code_pairs],
    )
    assert to_sorted_tuples(summarize(labeled_df, artifacts_df)) == [
        (5, 1, 0, 2, 26 + 3, "a", 1.0, None, 0.0)
    ]


def test_dashboard_handles_project_without_output(spark, tmp_path):
    assert to_sorted_tuples(dashboard_summary(spark, str(tmp_path))) == [
        (0, 0, 0, 0, 0, None, None, None, 0.0)
    ]


def test_builds_inventory_from_run_folders_on_disk(spark, tmp_path):
    sizes = {
        "encoder.json": 256,
        "x_test.csv": 768,
        "rf_results.png": 1,
        "X_train.csv": 9,
        "notes.txt": 9,
    }
    for name, size in sizes.items():
        (tmp_path / name).write_bytes(b" " * size)
    artifacts_df = artifacts.read_run_folders(
        spark, {4: str(tmp_path), 5: str(tmp_path / "absent")}
    )
    assert to_sorted_tuples(artifacts_df.where("body IS NOT NULL"), "file_name") == [
        ("encoder.json",)
    ]
    assert to_sorted_tuples(artifacts.build_run_inventory(artifacts_df)) == [
        (4, "encoder.json", "artifact", 6, 0.2),
        (4, "rf_results.png", "image", 5, 0.0),
        (4, "x_test.csv", "artifact", 3, 0.8),
    ]


def test_incremental_writes_are_idempotent_and_atomic(spark, tmp_path):
    def create_single_row_df(row_id):
        return spark.range(row_id, row_id + 1)

    incremental_table = IncrementalTable(spark, str(tmp_path), {"id": "bigint"})
    assert incremental_table.read().isEmpty()
    incremental_table.append(create_single_row_df(10), 0)
    incremental_table.append(create_single_row_df(11), 1)
    incremental_table.append(create_single_row_df(99), 1)
    create_single_row_df(98).write.parquet(str(tmp_path / "write-0000000002"))
    assert to_sorted_tuples(incremental_table.read()) == [(10,), (11,)]
    incremental_table.replace(create_single_row_df(12))
    incremental_table.append(create_single_row_df(13), 3)
    assert to_sorted_tuples(incremental_table.read()) == [(12,), (13,)]


def test_truncated_state_file_falls_back_to_previous_commit(spark, tmp_path):
    incremental_table = IncrementalTable(spark, str(tmp_path), {"id": "bigint"})
    incremental_table.append(spark.range(1))
    incremental_table.append(spark.range(1, 2))
    # Simulate corruption by truncating the second write's state file.
    (tmp_path / "._state-1.json.crc").unlink()
    (tmp_path / "_state-1.json").write_text("[1, 1, [")
    assert to_sorted_tuples(incremental_table.read()) == [(0,)]
    incremental_table.append(spark.range(5, 6), 1)
    assert to_sorted_tuples(incremental_table.read()) == [(0,), (5,)]


def test_compaction_bounds_folder_count_and_keeps_latest_rows(spark, tmp_path):
    schema = {"key": "bigint", "value": "bigint"}
    rng = random.Random(4)
    incremental_table = IncrementalTable(spark, f"{tmp_path}/log", schema)
    keyed_table = KeyedTable(spark, f"{tmp_path}/keyed", schema, ["key"])
    written_rows = []
    for batch_id in range(20):
        rows = [
            (key, batch_id) for key in rng.sample(range(300), 10 if batch_id else 250)
        ]
        written_rows += rows
        for target_table in (incremental_table, keyed_table):
            target_table.append(
                create_local_df(spark, rows, "key bigint, value bigint").coalesce(1),
                batch_id,
            )
            assert len(target_table.folders()) <= MAX_UNCOMPACTED_FOLDERS
    assert to_sorted_tuples(incremental_table.read()) == sorted(written_rows)
    latest_rows = sorted(dict(written_rows).items())
    assert to_sorted_tuples(keyed_table.read(), *schema) == latest_rows
    assert keyed_table.folders()[0].endswith("write-0000000000")
    matched_df = keyed_table.lookup(spark.range(50).toDF("key"))
    assert to_sorted_tuples(matched_df, *schema) == [
        row for row in latest_rows if row[0] < 50
    ]
    assert "In(key_prefix" in physical_plan(matched_df)
    assert " Exchange" not in physical_plan(keyed_table.read())


def test_json_body_must_be_single_object_but_allows_duplicate_nested_keys(spark):
    # Synthetic metadata and state files: one valid and one corrupt of each.
    scaler_json = (
        '{"mean_":[1],"scale_":[2],"feature_names":["loc"],"notes":{"a":1,"a":2}}'
    )
    rows = [
        (1, "model_metadata.json", '{"f1":0.5,"extra":{"a":1,"a":2}}'),
        (2, "model_metadata.json", '{"f1":0.5}, {}]'),
        (1, "scaler.json", scaler_json),
        (2, "encoder.json", '{"0":"bad"}, {}] junk'),
    ]
    artifacts_df = create_local_df(
        spark, rows, "run_id bigint, file_name string, body string"
    )
    metadata = to_sorted_tuples(
        artifacts.model_metadata(artifacts_df), "run_id", "status", "f1"
    )
    assert metadata == [(1, "ok", 0.5), (2, "unreadable", None)]
    entries_df = artifacts.state_entries(artifacts.parse_state_files(artifacts_df))
    assert to_sorted_tuples(entries_df) == [(1, "scaler.json", 0, "loc", 1.0, 2.0)]


def test_cluster_requires_explicit_checkpoint_dir(spark):
    assert get_checkpoint_dir(spark) == spark.conf.get("spark.checkpoint.dir")
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(cluster_session)

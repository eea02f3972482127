"""Tests for classifier training, reloading and serving, and for resuming the phased pipeline."""

import json
import math
import shutil
import threading
from collections import Counter
from dataclasses import replace
from itertools import product

import numpy as np
import pyarrow.parquet as pq
import pytest

from codeassay.models import neural
from codeassay.models.neural import learning_curves
from codeassay.models.store import load_model
from codeassay.models.trees import COMPACT_FOREST
from codeassay.plans import modelling, phases
from codeassay.plans.leakage import measure_leakage
from codeassay.plans.phases import RUN_ARTIFACTS, CorpusToModelPipeline
from codeassay.plans.prediction import Predictor
from codeassay.plans.training_set import TrainingSet
from codeassay.queries import models as queries
from codeassay.queries.models import serving_model_report
from codeassay.session import run_concurrently
from codeassay.sources.artifacts import build_folder_inventory
from codeassay.sources.fitted_state import SavedStateError
from codeassay.sources.tables import read_table
from tests import brute_force
from tests.support import (
    create_code_df,
    records,
    read_parquet_records,
    table,
    to_sorted_tuples,
)

MIN_ACCURACY = {"forest": 0.85, "boosting": 0.88}


@pytest.fixture(scope="module")
def data(spark, model_dir):
    return TrainingSet.load(spark, model_dir)


@pytest.fixture(scope="module")
def comparison(data, tmp_path_factory):
    """Train all three classifiers with full settings; return the output directory and summaries."""
    output_dir = tmp_path_factory.mktemp("comparison")
    rows = records(modelling.train_and_compare(data, str(output_dir), save="neural"))
    return output_dir, {row["model_name"]: row for row in rows}


def majority_share(labels):
    return Counter(labels).most_common(1)[0][1] / len(labels)


@pytest.mark.parametrize("name", modelling.DEFAULT_LEARNERS)
def test_held_out_accuracy(comparison, name):
    output_dir, summary = comparison
    predictions = [
        row
        for row in read_parquet_records(output_dir, "test_predictions")
        if row["model_name"] == name
    ]
    accuracy = np.mean(
        [row["predicted_label"] == row["quality_label"] for row in predictions]
    )
    assert (
        accuracy >= majority_share([row["quality_label"] for row in predictions]) + 0.1
    )
    assert accuracy >= MIN_ACCURACY.get(name, 0)
    assert summary[name]["accuracy"] == pytest.approx(accuracy)
    assert summary[name]["n_test"] == len(predictions)
    assert len(predictions) == math.ceil(
        (len(predictions) + summary[name]["n_train"]) / 5
    )
    for row in predictions:
        assert sum(row["probabilities"]) == pytest.approx(1)
        assert min(row["probabilities"]) >= 0
        assert (
            row["predicted_label"]
            == ("bad", "good", "medium")[np.argmax(row["probabilities"])]
        )


def test_comparison_writes_evaluation_artifacts(comparison):
    output_dir, summary = comparison
    best_f1 = max(row["weighted_f1"] for row in summary.values())
    assert all(
        row["is_best"] == (row["weighted_f1"] == best_f1) for row in summary.values()
    )
    assert [name for name, row in summary.items() if row["is_saved"]] == ["neural"]
    assert len(read_parquet_records(output_dir, "confusion_matrices")) == 3 * 9
    assert len(read_parquet_records(output_dir, "class_reports")) == 3 * 6
    importances = read_parquet_records(output_dir, "feature_importances")
    for name in ("forest", "boosting"):
        model_importances = [row for row in importances if row["model_name"] == name]
        assert len(model_importances) == 20
        assert 0 < sum(row["importance"] for row in model_importances) <= 1 + 1e-9
        assert "mi_score" in [
            row["feature"] for row in model_importances if row["feature_rank"] <= 5
        ]
    metadata = json.loads((output_dir / "model_metadata.json").read_text())
    assert (metadata["model_name"], metadata["f1"]) == (
        "neural",
        summary["neural"]["weighted_f1"],
    )
    assert (metadata["n_features"], metadata["labels"]) == (
        226,
        ["bad", "good", "medium"],
    )


def test_reloaded_network_reproduces_predictions(spark, data, comparison):
    output_dir, _ = comparison
    predictions_df = load_model(spark, str(output_dir)).model.predict(
        data.rows.where("split = 'test'"), data.state.labels
    )
    expected = [
        row
        for row in read_parquet_records(output_dir, "test_predictions")
        if row["model_name"] == "neural"
    ]
    assert to_sorted_tuples(predictions_df, "file_id", "probabilities") == sorted(
        (r["file_id"], r["probabilities"]) for r in expected
    )


def test_training_applies_learning_rate_decay_and_early_stopping(comparison):
    output_dir, summary = comparison
    epochs = sorted(
        read_parquet_records(output_dir, "neural_learning_curves"),
        key=lambda row: row["epoch"],
    )
    n_train = summary["neural"]["n_train"]
    best_epoch = epochs[0]
    epochs_since_best = -1
    learning_rate = epochs[0]["learning_rate"]
    for epoch_number, epoch in enumerate(epochs, 1):
        assert epochs_since_best < 10
        assert (epoch["epoch"], epoch["learning_rate"]) == (epoch_number, learning_rate)
        assert (epoch["n_validation"], epoch["n_fit"]) == (
            math.ceil(n_train / 5),
            n_train * 4 // 5,
        )
        best_epoch, epochs_since_best = (
            (epoch, 0)
            if epoch["val_loss"] < best_epoch["val_loss"]
            else (best_epoch, epochs_since_best + 1)
        )
        learning_rate /= 2 if epochs_since_best == 5 else 1
    assert epochs_since_best == 10 or len(epochs) == 100
    assert [epoch for epoch in epochs if epoch["is_best"]] == [best_epoch] != epochs[:1]


def test_prediction_queries_match_comparison(spark, data_dir, data, comparison):
    output_dir, _ = comparison
    queries_by_model = {
        "forest": queries.forest_predictions,
        "boosting": queries.boosting_predictions,
        "neural": queries.neural_predictions,
    }
    results = run_concurrently(
        spark, lambda query: query(spark, data_dir), queries_by_model.values()
    )
    for name, predictions_df in zip(queries_by_model, results):
        passthrough_columns = "file_id", "quality_label", "split"
        assert to_sorted_tuples(
            predictions_df, *passthrough_columns
        ) == to_sorted_tuples(data.rows, *passthrough_columns)
        expected = [
            row
            for row in read_parquet_records(output_dir, "test_predictions")
            if row["model_name"] == name
        ]
        assert to_sorted_tuples(
            predictions_df.where("split = 'test'").drop("quality_label", "split")
        ) == [
            (
                row["file_id"],
                row["predicted_label"],
                pytest.approx(row["probabilities"], abs=1e-4),
            )
            for row in sorted(expected, key=lambda row: row["file_id"])
        ]


def create_toy_df(spark, num_rows):
    return spark.range(num_rows).selectExpr(
        "id AS file_id", "id % 2 AS y", "array(id % 2 - 0.5D, sin(id)) AS features"
    )


def save_and_read_nodes(spark, model, output_dir):
    model.write(spark, str(output_dir))
    tables = (pq.read_table(path) for path in output_dir.glob("*/data"))
    return [
        node for node_table in tables for node in node_table["nodeData"].to_pylist()
    ]


def test_predicts_all_files_when_training_rows_are_capped(data, tmp_path):
    class RowCountCheckingLearner:
        def fit(self, train):
            assert train.rows.count() == 50
            return COMPACT_FOREST.fit(train)

    predictions_df = modelling.train_and_predict(
        data, str(tmp_path), "few", RowCountCheckingLearner(), max_fit_rows=50
    )
    assert to_sorted_tuples(predictions_df.dropna(), "file_id") == to_sorted_tuples(
        data.rows, "file_id"
    )


def test_predictions_on_new_files_agree_with_label_rule(spark, data_dir, model_dir):
    sources = [row["code"] for row in read_parquet_records(data_dir, "raw_code")]
    predictions = records(
        Predictor.load(spark, model_dir).classify(create_code_df(spark, sources))
    )
    assert len(predictions) == len(sources) - sources.count(None)
    label_matches = []
    for row in predictions:
        label = brute_force.label(sources[row["file_id"]])
        if label == "error":
            assert row["parse_ok"] is False
            assert (row["predicted_label"], row["probability"]) == (None, None)
        else:
            assert row["parse_ok"]
            assert 0 < row["probability"] <= 1
            label_matches.append(row["predicted_label"] == label)
    assert np.mean(label_matches) >= 0.9


def test_compare_with_review_counts_prediction_verdict_pairs(
    spark, data_dir, model_dir
):
    sources = [row["code"] for row in read_parquet_records(data_dir, "raw_code")] + [
        None,
        "",
        " \n",
        "def (",
    ]
    predictor = Predictor.load(spark, model_dir)
    files_df = create_code_df(spark, sources)
    expected = Counter(
        (row["predicted_label"], brute_force.review(sources[row["file_id"]])["verdict"])
        for row in records(predictor.classify(files_df))
        if row["parse_ok"] and sources[row["file_id"]].strip()
    )
    assert to_sorted_tuples(predictor.compare_with_review(files_df)) == [
        (*pair, expected[pair]) for pair in product(("bad", "good", "medium"), repeat=2)
    ]


def test_reloaded_serving_model_reproduces_saved_metrics(spark, data_dir, tmp_path):
    report = {
        r["row_kind"]: r
        for r in records(serving_model_report(spark, data_dir, tmp_path))
    }
    metadata = json.loads((tmp_path / "model_metadata.json").read_text())
    assert report["weighted"]["f1"] == pytest.approx(metadata["f1"])
    assert report["accuracy"]["f1"] == pytest.approx(metadata["accuracy"])
    assert metadata["accuracy"] >= 0.9


def test_load_rejects_incompatible_or_corrupt_state(spark, model_dir, tmp_path):
    shutil.copytree(
        model_dir,
        tmp_path / "copy",
        ignore=shutil.ignore_patterns("*.crc", "*.parquet.*"),
    )
    scaler_path = tmp_path / "copy" / "scaler.json"
    scaler_path.write_text(
        json.dumps(
            {
                key: values[1:]
                for key, values in json.loads(scaler_path.read_text()).items()
            }
        )
    )
    with pytest.raises(SavedStateError, match="225 features"):
        Predictor.load(spark, str(tmp_path / "copy"))
    scaler_path.write_text(scaler_path.read_text()[:100])
    with pytest.raises(SavedStateError, match="damaged"):
        Predictor.load(spark, str(tmp_path / "copy"))


def test_blind_model_excludes_features_that_leak_the_label(spark, data_dir, tmp_path):
    labeled_df = read_table(spark, data_dir, "labeled_files")
    baseline_predictions_df = measure_leakage(labeled_df, str(tmp_path / "honest"))
    perturbed_df = labeled_df.selectExpr(
        "* EXCEPT (mi_score, avg_cc)", "sin(file_id) AS mi_score", "1D AS avg_cc"
    )
    perturbed_predictions_df = measure_leakage(
        perturbed_df, str(tmp_path / "scrambled")
    )
    assert to_sorted_tuples(
        baseline_predictions_df, "file_id", "predicted_blind"
    ) == to_sorted_tuples(perturbed_predictions_df, "file_id", "predicted_blind")
    scores = json.loads((tmp_path / "honest" / "scores_report.json").read_text())
    min_accuracy = (
        majority_share(
            to_sorted_tuples(
                baseline_predictions_df.where("split = 'test'"), "quality_label"
            )
        )
        + 0.1
    )
    assert scores["full"]["accuracy"] > scores["blind"]["accuracy"] >= min_accuracy


def test_interrupted_pipeline_resumes_from_incomplete_phase(
    spark, data_dir, tmp_path, monkeypatch
):
    pipeline = CorpusToModelPipeline(
        spark, read_table(spark, data_dir, "raw_code"), str(tmp_path)
    )
    with pytest.raises(RuntimeError, match="before"):
        pipeline.run_phase("model")

    def raise_interrupted(*args):
        raise InterruptedError

    with monkeypatch.context() as patch:
        patch.setattr(phases, "build_training_set", raise_interrupted)
        with pytest.raises(InterruptedError):
            pipeline.run()
    monkeypatch.setattr(phases, "curate", raise_interrupted)
    summary = pipeline.run().first()

    sources = [
        row["code"]
        for row in read_parquet_records(data_dir, "raw_code")
        if row["code"] is not None
    ]
    labels = [
        brute_force.label(code) for code in set(sources) if brute_force.tree_of(code)
    ]
    n_test = math.ceil(len(labels) / 5)
    assert summary[:7] == (
        len(sources),
        len(set(sources)),
        len(labels),
        226,
        3,
        len(labels) - n_test,
        n_test,
    )
    assert summary.accuracy >= majority_share(labels) + 0.1

    monkeypatch.setattr(phases, "train_and_save", raise_interrupted)
    assert pipeline.run().first() == summary
    with pytest.raises(InterruptedError):
        replace(pipeline, learner=replace(COMPACT_FOREST, trees=2)).run()
    with pytest.raises(InterruptedError):
        pipeline.run()


def test_pipeline_detects_changed_input_and_inventory_lists_output(
    spark, data_dir, tiny_data_dir, tmp_path
):
    input_path = tmp_path / "raw_code.parquet"
    output_dir = tmp_path / "run"
    assert build_folder_inventory(spark, str(output_dir), RUN_ARTIFACTS).isEmpty()
    for source_dir in (tiny_data_dir, data_dir):
        shutil.copyfile(f"{source_dir}/raw_code.parquet", input_path)
        summary = queries.corpus_to_model_run(
            spark, str(tmp_path), str(output_dir)
        ).first()
        rows_with_code = [
            row
            for row in read_parquet_records(source_dir, "raw_code")
            if row["code"] is not None
        ]
        assert summary.raw_files == len(rows_with_code)

    phase_markers = [
        path.read_text() for path in sorted(output_dir.glob("_phases/*.json"))
    ]
    inventory = records(
        queries.run_output_inventory(spark, str(tmp_path), str(output_dir))
    )
    assert [
        path.read_text() for path in sorted(output_dir.glob("_phases/*.json"))
    ] == phase_markers
    assert sorted(row["list_no"] for row in inventory) == list(range(1, 11))
    for row in inventory:
        artifact_path = output_dir / row["location"]
        files = (
            [artifact_path]
            if artifact_path.is_file()
            else [p for p in artifact_path.rglob("[!._]*") if p.is_file()]
        )
        size_bytes = sum(path.stat().st_size for path in files)
        assert (row["data_files"], row["size_bytes"]) == (len(files), size_bytes)
        assert row["size_kb"] == round(size_bytes / 1024, 1)


def test_pipeline_handles_empty_corpus(spark, tmp_path):
    summary_df = CorpusToModelPipeline(
        spark, table(spark, "raw_code", []), str(tmp_path)
    ).run()
    assert to_sorted_tuples(summary_df) == [
        (0, 0, 0, 26, 0, 0, 0, "compact_forest", None, None)
    ]
    predictor = Predictor.load(spark, str(tmp_path))
    assert to_sorted_tuples(predictor.classify(create_code_df(spark, ["x = 1"]))) == [
        (0, True, None, None)
    ]
    assert learning_curves(spark, predictor.model).isEmpty()

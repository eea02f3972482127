"""Train classifiers on a training set, compare them on its test split, and save one."""

from collections.abc import Mapping, Sequence
from functools import partial, reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from codeassay.models.base import MAX_FIT_ROWS, Learner, Model, examples, fit
from codeassay.models.neural import Network, NetworkSettings, learning_curves
from codeassay.models.store import save_model
from codeassay.models.trees import COMPACT_FOREST, BoostingSettings, ForestSettings
from codeassay.operators.evaluation import (
    class_report,
    confusion_matrix,
    leaderboard,
    count_label_pairs,
)
from codeassay.plans.reporting import publish_report
from codeassay.plans.training_set import TrainingSet, filter_by_split
from codeassay.session import run_concurrently
from codeassay.sources.storage import write_table
from codeassay.sources.tables import create_local_df, table_path

DEFAULT_LEARNERS: Mapping[str, Learner] = {
    "forest": ForestSettings(),
    "boosting": BoostingSettings(),
    "neural": NetworkSettings(),
}

_BY_MODEL = ["model_name"]

_COMPARISON_SCHEMA = """model_name string, n_train bigint, n_test bigint, n_features bigint,
    n_classes bigint, accuracy double, weighted_f1 double, is_best boolean, is_saved boolean"""


class Scores(NamedTuple):
    """A model's evaluation metrics on the test split. Metrics are None if the split is empty."""

    accuracy: float | None = None
    weighted_f1: float | None = None
    is_best: bool = False


def train_models(
    data: TrainingSet, learners: Mapping[str, Learner], max_fit_rows: int = MAX_FIT_ROWS
) -> dict[str, Model]:
    """Fit the learners concurrently on the same training rows, capped at ``max_fit_rows``."""
    train_df = filter_by_split(data.rows, "train")
    train_examples = examples(
        train_df, len(data.state.labels), len(data.state.scaler.names), max_fit_rows
    )
    models = run_concurrently(
        train_df.sparkSession, partial(fit, train=train_examples), learners.values()
    )
    return dict(zip(learners, models))


def top_importances(
    spark: SparkSession,
    models: Mapping[str, Model],
    feature_names: Sequence[str],
    k: int = 20,
) -> DataFrame:
    """Return the top ``k`` features by importance for each tree model."""
    rows = []
    for model_name, model in models.items():
        importances = zip(feature_names, model.importances(spark) or ())
        ranked = sorted(importances, key=lambda pair: (-pair[1], pair[0]))[:k]
        rows += [(model_name, rank, *pair) for rank, pair in enumerate(ranked, 1)]
    schema = "model_name string, feature_rank bigint, feature string, importance double"
    return create_local_df(spark, rows, schema)


def report_scores(predictions: DataFrame, output_dir: str) -> dict[str, Scores]:
    """Score (model_name, quality_label, predicted_label) rows by model, and report the result."""
    pair_counts = count_label_pairs(
        predictions, "quality_label", "predicted_label", _BY_MODEL
    )
    leaderboard_df = leaderboard(pair_counts, "model_name").select(
        "model_name", *Scores._fields
    )
    scores = {
        name: Scores(*metrics) for name, *metrics in sorted(leaderboard_df.collect())
    }
    report = {name: metrics._asdict() for name, metrics in scores.items()}
    publish_report(predictions.sparkSession, output_dir, "scores", report)
    return scores


def _test_predictions(data: TrainingSet, models: Mapping[str, Model]) -> DataFrame:
    test_df = filter_by_split(data.rows, "test")
    model_predictions = (
        model.predict(test_df, data.state.labels).withColumn("model_name", F.lit(name))
        for name, model in models.items()
    )
    return reduce(DataFrame.unionByName, model_predictions).drop("features")


def _save_model_artifacts(
    data: TrainingSet, output_dir: str, name: str, model: Model, scores: Scores
) -> None:
    """Save a model with its feature state, so that the folder is self-contained for inference."""
    spark = data.rows.sparkSession
    labels = data.state.labels
    data.state.save(spark, output_dir)
    save_model(
        spark, output_dir, model, name, labels, scores.accuracy, scores.weighted_f1
    )


def train_and_predict(
    data: TrainingSet,
    output_dir: str,
    name: str,
    learner: Learner,
    save: bool = False,
    max_fit_rows: int = MAX_FIT_ROWS,
) -> DataFrame:
    """Train one model, store its prediction for every row, and report its test scores."""
    model = train_models(data, {name: learner}, max_fit_rows)[name]
    predictions = write_table(
        model.predict(data.rows, data.state.labels).select(
            "file_id", "quality_label", "split", "predicted_label", "probabilities"
        ),
        table_path(output_dir, "predictions"),
    )
    test_predictions = filter_by_split(predictions, "test").withColumn(
        "model_name", F.lit(name)
    )
    scores = report_scores(test_predictions, output_dir).get(name, Scores())
    if save:
        _save_model_artifacts(data, output_dir, name, model, scores)
    return predictions


def train_and_save(
    data: TrainingSet,
    output_dir: str,
    name: str = "compact_forest",
    learner: Learner = COMPACT_FOREST,
) -> Scores:
    """Train one model for serving, save it with its test scores, and return the scores."""
    models = train_models(data, {name: learner})
    scores = report_scores(_test_predictions(data, models), output_dir).get(
        name, Scores()
    )
    _save_model_artifacts(data, output_dir, name, models[name], scores)
    return scores


def _build_comparison_tables(
    data: TrainingSet, models: Mapping[str, Model], predictions: DataFrame
) -> dict[str, DataFrame]:
    """Build the evaluation tables for a model comparison, keyed by table name."""
    spark = predictions.sparkSession
    pair_counts = count_label_pairs(
        predictions, "quality_label", "predicted_label", _BY_MODEL
    )
    curves = {
        f"{name}_learning_curves": learning_curves(spark, model)
        for name, model in models.items()
        if isinstance(model, Network)
    }
    return {
        "confusion_matrices": confusion_matrix(
            pair_counts, data.state.labels, _BY_MODEL
        ),
        "class_reports": class_report(pair_counts, _BY_MODEL),
        "feature_importances": top_importances(spark, models, data.state.scaler.names),
        **curves,
    }


def train_and_compare(
    data: TrainingSet,
    output_dir: str,
    learners: Mapping[str, Learner] = DEFAULT_LEARNERS,
    save: str | None = None,
    max_fit_rows: int = MAX_FIT_ROWS,
) -> DataFrame:
    """Train every learner, evaluate all on the same test split, and save one model.

    Saves the model named by ``save``, or the best by default. Writes the test predictions, class
    reports, confusion matrices, feature importances and learning curves. Returns one row per model.
    """
    if save is not None and save not in learners:
        raise ValueError(f"there is no model named {save!r} to save")
    models = train_models(data, learners, max_fit_rows)
    test_predictions = write_table(
        _test_predictions(data, models), table_path(output_dir, "test_predictions")
    )
    for table_name, df in _build_comparison_tables(
        data, models, test_predictions
    ).items():
        write_table(df, table_path(output_dir, table_name))

    scores = dict.fromkeys(models, Scores()) | report_scores(
        test_predictions, output_dir
    )
    saved_name = save or max(scores, key=lambda name: scores[name].is_best)
    _save_model_artifacts(
        data, output_dir, saved_name, models[saved_name], scores[saved_name]
    )

    dataset_stats = (
        *data.split_sizes(),
        len(data.state.scaler.names),
        len(data.state.labels),
    )
    summary = [
        (name, *dataset_stats, *scores[name], name == saved_name) for name in models
    ]
    comparison = create_local_df(
        test_predictions.sparkSession, summary, _COMPARISON_SCHEMA
    )
    return write_table(comparison, table_path(output_dir, "model_comparison"))

"""Queries for classifier training, comparison and inference, and for rule-based baselines."""

from pyspark.sql import DataFrame, SparkSession

from codeassay.models.neural import NetworkSettings, learning_curves
from codeassay.models.store import load_model
from codeassay.models.trees import BoostingSettings, ForestSettings
from codeassay.operators import features, reports
from codeassay.operators.evaluation import class_report, count_label_pairs
from codeassay.operators.labeling import has_label_metrics, label_rule
from codeassay.plans import modelling
from codeassay.plans.leakage import measure_leakage
from codeassay.plans.phases import RUN_ARTIFACTS, CorpusToModelPipeline
from codeassay.plans.prediction import Predictor, save_serving_model
from codeassay.plans.training_set import (
    TrainingSet,
    build_training_set,
    filter_by_split,
)
from codeassay.settings import STRICT_THRESHOLDS
from codeassay.sources.artifacts import build_folder_inventory
from codeassay.sources.storage import new_temp_path
from codeassay.sources.tables import read_table


def _labeled(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "labeled_files")


def _build_and_load_training_set(
    spark: SparkSession, data_dir: str, output_dir: str | None
) -> tuple[TrainingSet, str]:
    """Run the feature job and load its output as a downstream job would."""
    output_dir = output_dir or new_temp_path(spark, "model")
    build_training_set(_labeled(spark, data_dir), output_dir)
    return TrainingSet.load(spark, output_dir), output_dir


def _train_and_save_serving_model(
    spark: SparkSession, data_dir: str, output_dir: str | None
) -> str:
    output_dir = output_dir or new_temp_path(spark, "model")
    save_serving_model(_labeled(spark, data_dir), output_dir)
    return output_dir


def forest_predictions(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train a class-balanced random forest and return its train and test predictions."""
    dataset, output_dir = _build_and_load_training_set(spark, data_dir, output_dir)
    return modelling.train_and_predict(dataset, output_dir, "forest", ForestSettings())


def boosting_predictions(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train gradient-boosted trees and return their train and test predictions."""
    dataset, output_dir = _build_and_load_training_set(spark, data_dir, output_dir)
    predictions = modelling.train_and_predict(
        dataset, output_dir, "boosting", BoostingSettings()
    )
    return predictions.withColumnRenamed("probabilities", "scores")


def neural_predictions(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train and save the neural classifier, and return its train and test predictions."""
    dataset, output_dir = _build_and_load_training_set(spark, data_dir, output_dir)
    return modelling.train_and_predict(
        dataset, output_dir, "neural", NetworkSettings(), save=True
    )


def neural_training_history(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return the neural classifier's loss, accuracy and learning rate per epoch."""
    dataset, _ = _build_and_load_training_set(spark, data_dir, output_dir)
    models = modelling.train_models(dataset, {"neural": NetworkSettings()})
    return learning_curves(spark, models["neural"])


def tree_feature_importances(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return the top 20 features by importance for each of the forest and boosting models."""
    dataset, _ = _build_and_load_training_set(spark, data_dir, output_dir)
    model_settings = {"forest": ForestSettings(), "boosting": BoostingSettings()}
    models = modelling.train_models(dataset, model_settings)
    return modelling.top_importances(spark, models, dataset.state.scaler.names)


def train_and_compare_models(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Evaluate all three classifiers on the same test set, and save the neural model."""
    dataset, output_dir = _build_and_load_training_set(spark, data_dir, output_dir)
    return modelling.train_and_compare(dataset, output_dir, save="neural")


def leakage_free_predictions(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return predictions with and without the two metrics that the label is derived from."""
    output_dir = output_dir or new_temp_path(spark, "leakage")
    return measure_leakage(_labeled(spark, data_dir), output_dir)


def predict_new_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train and save a model, then classify the raw files using only the saved artifacts."""
    predictor = Predictor.load(
        spark, _train_and_save_serving_model(spark, data_dir, output_dir)
    )
    return predictor.classify(read_table(spark, data_dir, "raw_code"))


def serving_model_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Report per-class precision, recall and F1 for the reloaded serving model on the test set."""
    output_dir = _train_and_save_serving_model(spark, data_dir, output_dir)
    dataset = TrainingSet.load(spark, output_dir)
    model = load_model(spark, output_dir).model
    predictions = model.predict(
        filter_by_split(dataset.rows, "test"), dataset.state.labels
    )
    return class_report(
        count_label_pairs(predictions, "quality_label", "predicted_label")
    )


def model_verdict_agreement(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compare rule-based review verdicts with model predictions for the raw files."""
    predictor = Predictor.load(
        spark, _train_and_save_serving_model(spark, data_dir, output_dir)
    )
    return predictor.compare_with_review(read_table(spark, data_dir, "raw_code"))


def corpus_to_model_run(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run the pipeline from raw files to a saved model. Reuse an ``output_dir`` to resume a run."""
    raw_df = read_table(spark, data_dir, "raw_code")
    return CorpusToModelPipeline(
        spark, raw_df, output_dir or new_temp_path(spark, "run")
    ).run()


def run_output_inventory(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run the pipeline from raw files to a saved model, and list its output artifacts."""
    output_dir = output_dir or new_temp_path(spark, "run")
    corpus_to_model_run(spark, data_dir, output_dir)
    return build_folder_inventory(spark, output_dir, RUN_ARTIFACTS)


def rule_classification_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the strict-threshold rule against the recorded labels, per class."""
    labeled_df = (
        _labeled(spark, data_dir)
        .dropna(subset="quality_label")
        .where(has_label_metrics())
    )
    return class_report(
        count_label_pairs(labeled_df, "quality_label", label_rule(STRICT_THRESHOLDS))
    )


def rule_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rule-based baseline scores that a trained model should beat."""
    return reports.baseline_leaderboard(
        features.training_features(_labeled(spark, data_dir))
    )


STRICT_RULE_REPORT_SQL = """
WITH judged AS (
    SELECT quality_label AS truth, CASE
        WHEN mi_score >= 70 AND avg_cc <= 4 THEN 'good'
        WHEN mi_score < 45 OR avg_cc > 8 THEN 'bad'
        ELSE 'medium' END AS predicted
    FROM labeled_files WHERE truth IS NOT NULL AND NOT isnan(mi_score) AND NOT isnan(avg_cc)
),
classes AS (
    SELECT class_label, count(*) FILTER (truth = class_label) AS support,
        count(*) FILTER (truth = class_label AND predicted = class_label) AS hits,
        coalesce(hits / nullif(count(*) FILTER (predicted = class_label), 0), 0) AS p,
        coalesce(hits / nullif(support, 0), 0) AS r,
        coalesce(2 * p * r / nullif(p + r, 0), 0) AS f
    FROM (SELECT truth AS class_label FROM judged UNION SELECT predicted FROM judged), judged
    GROUP BY class_label
)
SELECT 'class' AS row_kind, class_label, p AS precision_value, r AS recall_value, f AS f1, support
FROM classes
UNION ALL
SELECT 'macro', '', avg(p), avg(r), avg(f), sum(support)::BIGINT FROM classes HAVING count(*) > 0
UNION ALL
SELECT 'weighted', '', weighted_avg(p, support), weighted_avg(r, support), weighted_avg(f, support),
    sum(support)::BIGINT
FROM classes HAVING count(*) > 0
UNION ALL
SELECT 'accuracy', '', share, share, share, files
FROM (SELECT avg((truth = predicted)::INT) AS share, count(*) AS files FROM judged) WHERE files > 0
"""

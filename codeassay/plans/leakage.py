"""Measure how much of a model's accuracy comes from target leakage."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from codeassay.models.base import Learner, Model, examples, fit
from codeassay.models.trees import COMPACT_FOREST
from codeassay.operators import features
from codeassay.operators.tfidf import Vocabulary, vocabulary_table
from codeassay.plans.modelling import report_scores
from codeassay.plans.training_set import (
    FeatureSettings,
    fit_split,
    filter_by_split,
    train_vocabulary,
)
from codeassay.session import run_concurrently
from codeassay.sources.storage import materialize, write_table
from codeassay.sources.tables import table_path

# The metrics that the label is computed from.
LABEL_INPUTS = ("mi_score", "avg_cc")


def measure_leakage(
    labeled: DataFrame,
    output_dir: str,
    learner: Learner = COMPACT_FOREST,
    settings: FeatureSettings = FeatureSettings(),
) -> DataFrame:
    """Train the same learner twice on the same rows, with and without data leakage.

    The ``blind`` variant excludes both metrics that define the label and fits its vocabulary on
    training rows only. Code is parsed once for both. Features aren't scaled, so use a tree model.
    """
    split, _ = fit_split(labeled, settings.split)
    labels = list(split.per_class())
    corpus = features.filter_trainable(labeled)
    file_count = split.n_train + split.n_test
    vocabularies = {
        "full": Vocabulary.of(
            vocabulary_table(corpus, settings.vocabulary, file_count)
        ),
        "blind": train_vocabulary(labeled, split, settings.vocabulary),
    }
    feature_df = materialize(
        split.apply(features.training_features(labeled, **vocabularies)), "features"
    )
    named_cols = features.get_named_feature_columns(feature_df)
    feature_sets = {
        "full": named_cols,
        "blind": [name for name in named_cols if name not in LABEL_INPUTS],
    }

    def with_feature_vector(variant: str, df: DataFrame) -> DataFrame:
        return df.withColumn(
            "features", features.feature_vector(feature_sets[variant], weights=variant)
        )

    def train_variant(variant: str) -> Model:
        n_features = len(feature_sets[variant]) + len(vocabularies[variant].terms)
        train_df = with_feature_vector(variant, filter_by_split(feature_df, "train"))
        return fit(learner, examples(train_df, len(labels), n_features))

    predictions = feature_df
    prediction_cols = [f"predicted_{variant}" for variant in feature_sets]
    models = run_concurrently(labeled.sparkSession, train_variant, feature_sets)
    for variant, model, column in zip(feature_sets, models, prediction_cols):
        predictions = model.predict(with_feature_vector(variant, predictions), labels)
        predictions = predictions.drop("probabilities").withColumnRenamed(
            "predicted_label", column
        )
    stored = write_table(
        predictions.select("file_id", "quality_label", "split", *prediction_cols),
        table_path(output_dir, "predictions"),
    )

    prediction_by_variant = F.map_from_arrays(
        F.lit(list(feature_sets)), F.array(*prediction_cols)
    )
    test_predictions = filter_by_split(stored, "test").select(
        "quality_label",
        F.explode(prediction_by_variant).alias("model_name", "predicted_label"),
    )
    report_scores(test_predictions, output_dir)
    return stored

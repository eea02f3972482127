"""Classify unseen files with a saved model and saved feature state, without refitting."""

from dataclasses import dataclass
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from codeassay.functions.text import has_content
from codeassay.models.base import Model
from codeassay.models.store import load_model
from codeassay.operators.evaluation import confusion_matrix, count_label_pairs
from codeassay.operators.features import with_named_features
from codeassay.operators.review import verdict_rule
from codeassay.operators.tfidf import with_tfidf
from codeassay.plans.modelling import train_and_save
from codeassay.plans.training_set import build_training_set
from codeassay.schemas import QUALITY_LABELS
from codeassay.sources.fitted_state import FeatureState, SavedStateError


def save_serving_model(labeled: DataFrame, output_dir: str) -> None:
    """Train the compact forest on a labelled dataset, and save the artifacts for ``Predictor``."""
    train_and_save(build_training_set(labeled, output_dir), output_dir)


@dataclass(frozen=True)
class Predictor:
    """A model together with the vocabulary, scaler and label map that it was trained with."""

    state: FeatureState
    model: Model
    model_id: str

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> Self:
        """Load a modelling job's output, validating that the model and feature state match."""
        state = FeatureState.load(spark, folder)
        saved = load_model(spark, folder)
        if len(state.scaler.names) != saved.model.n_features:
            raise SavedStateError(
                f"the state in {folder} makes {len(state.scaler.names)} features, "
                f"but its model takes {saved.model.n_features}"
            )
        if state.labels != saved.labels:
            raise SavedStateError(
                f"the label map and the model in {folder} name different classes"
            )
        return cls(state, saved.model, saved.model_id)

    def classify(self, files: DataFrame) -> DataFrame:
        """Return the predicted label and its probability for each file that has code.

        Both are null if the code doesn't parse. Each row is classified independently.
        """
        feature_df = with_named_features(files.select("file_id", "code"))
        parse_ok = F.col("parse_ok")
        return self._predict(feature_df, "file_id", "parse_ok").select(
            "file_id",
            parse_ok,
            F.when(parse_ok, F.col("predicted_label")).alias("predicted_label"),
            F.when(parse_ok, F.array_max("probabilities")).alias("probability"),
        )

    def compare_with_review(self, files: DataFrame) -> DataFrame:
        """Count parseable, non-blank files by predicted label and rule-based verdict.

        Code is parsed once for both, and every pair of quality classes gets a row.
        """
        feature_df = with_named_features(
            files.select("code").where(has_content(F.col("code")))
        )
        reviewed = feature_df.where("parse_ok").withColumn("verdict", verdict_rule())
        pair_counts = count_label_pairs(
            self._predict(reviewed, "verdict"), "predicted_label", "verdict"
        )
        return confusion_matrix(pair_counts, QUALITY_LABELS).toDF(
            "predicted_label", "verdict", "files"
        )

    def _predict(self, feature_df: DataFrame, *passthrough_cols: str) -> DataFrame:
        features = self.state.standardized_vector().alias("features")
        inputs = with_tfidf(feature_df, self.state.vocabulary).select(
            *passthrough_cols, features
        )
        return self.model.predict(inputs, self.state.labels)

"""Build model input from the labelled dataset: features, split, scaling and fitted state."""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple, Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from codeassay.operators import features
from codeassay.operators.classes import StratifiedSplit
from codeassay.operators.scaling import Scaler
from codeassay.operators.tfidf import Vocabulary, vocabulary_table
from codeassay.plans.reporting import publish_report
from codeassay.settings import SplitSettings, VocabularySettings
from codeassay.sources.csv_files import write_csv
from codeassay.sources.fitted_state import FeatureState
from codeassay.sources.storage import materialize, observe_metrics, write_table
from codeassay.sources.tables import table_path

FEATURES_TABLE = "features"
EXAMPLES_TABLE = "examples"

_EXAMPLES_SCHEMA = "file_id bigint, quality_label string, y bigint, features array<double>, split string"


@dataclass(frozen=True)
class FeatureSettings:
    """Settings for building the training set.

    The label is derived from ``mi_score`` and ``avg_cc``, and by default the vocabulary is fitted
    on test rows too. To avoid both leaks, exclude those columns and set ``vocabulary_from_train``.
    """

    vocabulary: VocabularySettings = VocabularySettings()
    split: SplitSettings = SplitSettings()
    excluded: tuple[str, ...] = ()
    vocabulary_from_train: bool = False
    csv: bool = False


class TrainingSet(NamedTuple):
    """Stored rows (file_id, quality_label, y, features, split) and their fitted feature state."""

    rows: DataFrame
    state: FeatureState

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> Self:
        """Load a training set saved by ``build_training_set``."""
        examples = spark.read.schema(_EXAMPLES_SCHEMA).parquet(
            table_path(folder, EXAMPLES_TABLE)
        )
        return cls(examples, FeatureState.load(spark, folder))

    def split_sizes(self) -> tuple[int, int]:
        """Return the row counts of the train and test splits."""
        sizes = dict(self.rows.groupBy("split").count().collect())
        return sizes.get("train", 0), sizes.get("test", 0)


def filter_by_split(df: DataFrame, split_name: str) -> DataFrame:
    """Return the rows in the given split, ``train`` or ``test``."""
    return df.where(F.col("split") == split_name)


def fit_split(
    labeled: DataFrame, settings: SplitSettings
) -> tuple[StratifiedSplit, DataFrame]:
    """Fit the split of the trainable rows, and return it with their (file_id, quality_label).

    Filtering to trainable rows scans all the code, so their keys are materialised for later passes.
    """
    keys = materialize(
        features.filter_trainable(labeled).select("file_id", "quality_label"), "keys"
    )
    return StratifiedSplit.fit(keys, settings), keys


def train_vocabulary(
    labeled: DataFrame, split: StratifiedSplit, settings: VocabularySettings
) -> Vocabulary:
    """Fit a vocabulary on the training split only."""
    train_df = filter_by_split(split.apply(features.filter_trainable(labeled)), "train")
    return Vocabulary.of(vocabulary_table(train_df, settings, split.n_train))


def build_features(
    labeled: DataFrame, output_dir: str, settings: FeatureSettings = FeatureSettings()
) -> tuple[DataFrame, Vocabulary]:
    """Fit the vocabulary, and write the unscaled features of every trainable row with its label."""
    if settings.vocabulary_from_train:
        split, _ = fit_split(labeled, settings.split)
        vocabulary = train_vocabulary(labeled, split, settings.vocabulary)
    else:
        vocabulary = Vocabulary.fit(
            features.filter_trainable(labeled), settings.vocabulary
        )
    df = features.training_features(labeled, tfidf=vocabulary).drop(*settings.excluded)
    df, observation = observe_metrics(
        df.withColumn("values_missing", features.count_missing_values(df)),
        rows_kept=F.count("*"),
        values_filled=F.zeroifnull(F.sum("values_filled")),
        values_still_missing=F.zeroifnull(F.sum("values_missing")),
    )
    df = df.drop("values_filled", "values_missing")
    feature_df = write_table(df, table_path(output_dir, FEATURES_TABLE))
    if settings.csv:
        flat_df = features.expand_array_columns(
            feature_df, {"tfidf": features.feature_names((), vocabulary)}
        )
        write_csv(flat_df, f"{output_dir}/features_dataset.csv")
    metrics = {"rows_read": labeled.count(), **observation.get}
    metrics["rows_dropped"] = metrics["rows_read"] - metrics["rows_kept"]
    metrics["features"] = len(features.get_named_feature_columns(feature_df)) + len(
        vocabulary.terms
    )
    publish_report(labeled.sparkSession, output_dir, "features", metrics)
    return feature_df, vocabulary


def _export_csv(
    examples: DataFrame, feature_names: Sequence[str], output_dir: str
) -> None:
    for split_name in ("train", "test"):
        df = filter_by_split(examples, split_name)
        x = features.expand_array_columns(
            df.select("file_id", "features"), {"features": feature_names}
        )
        write_csv(x, f"{output_dir}/x_{split_name}.csv")
        write_csv(df.select("file_id", "y"), f"{output_dir}/y_{split_name}.csv")


def build_training_set(
    labeled: DataFrame, output_dir: str, settings: FeatureSettings = FeatureSettings()
) -> TrainingSet:
    """Build and split the features, standardise with training statistics, and save data and state.

    Code is read once for the vocabulary and once for the features. Everything after that is a
    narrow pass over the stored features, with no shuffle of rows.
    """
    feature_df, vocabulary = build_features(labeled, output_dir, settings)
    split = StratifiedSplit.fit(feature_df, settings.split)
    split_df = split.apply(feature_df)
    named_cols = features.get_named_feature_columns(feature_df)
    feature_names = features.feature_names(named_cols, vocabulary)
    scaler = Scaler.fit(
        filter_by_split(split_df, "train"),
        features.feature_vector(named_cols),
        feature_names,
    )
    class_counts = split.per_class()
    state = FeatureState(vocabulary, scaler, tuple(class_counts))
    scaled_features = state.standardized_vector().alias("features")
    examples = write_table(
        split_df.select("file_id", "quality_label", "y", scaled_features, "split"),
        table_path(output_dir, EXAMPLES_TABLE),
        partition_by=["split"],
    )
    state.save(labeled.sparkSession, output_dir)
    if settings.csv:
        _export_csv(examples, feature_names, output_dir)
    metrics = {
        "n_train": split.n_train,
        "n_test": split.n_test,
        "class_files": {label: n_files for label, (n_files, _) in class_counts.items()},
        "class_test_files": {
            label: n_test for label, (_, n_test) in class_counts.items()
        },
    }
    publish_report(labeled.sparkSession, output_dir, "split", metrics)
    return TrainingSet(examples, state)

"""Save and load the feature job's fitted state (vocabulary, label map and scaler) as plain JSON."""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Any, Self

from pyspark.sql import Column, SparkSession

from codeassay.operators.features import feature_names, feature_vector
from codeassay.operators.scaling import Scaler
from codeassay.operators.tfidf import Vocabulary
from codeassay.schemas import NAMED_FEATURES
from codeassay.sources.artifacts import ENCODER_FILE, SCALER_FILE, VOCABULARY_FILE
from codeassay.sources.storage import read_json, write_json

IDF_FILE = "tfidf_idf.json"


class SavedStateError(ValueError):
    """Raised when saved state files are missing, corrupt or inconsistent with each other."""


def require_json(spark: SparkSession, path: str) -> Any:
    """Load a required JSON file, raising ``SavedStateError`` if it is missing or corrupt."""
    value = read_json(spark, path)
    if value is None:
        raise SavedStateError(f"{path} is absent or damaged")
    return value


def save_vocabulary(spark: SparkSession, folder: str, vocabulary: Vocabulary) -> None:
    """Write the term-to-index and term-to-IDF mappings as separate files."""
    indices = {term: index for index, term in enumerate(vocabulary.terms)}
    write_json(spark, f"{folder}/{VOCABULARY_FILE}", indices)
    write_json(
        spark, f"{folder}/{IDF_FILE}", dict(zip(vocabulary.terms, vocabulary.idf))
    )


def load_vocabulary(spark: SparkSession, folder: str) -> Vocabulary:
    """Load a vocabulary written by ``save_vocabulary``."""
    indices = require_json(spark, f"{folder}/{VOCABULARY_FILE}")
    idf = require_json(spark, f"{folder}/{IDF_FILE}")
    if indices.keys() != idf.keys():
        raise SavedStateError(
            f"the vocabulary and the idf values in {folder} name different terms"
        )
    terms = tuple(sorted(indices, key=indices.get))
    return Vocabulary(terms, tuple(idf[term] for term in terms))


def save_labels(spark: SparkSession, folder: str, labels: Sequence[str]) -> None:
    """Write the map from class index to label."""
    write_json(spark, f"{folder}/{ENCODER_FILE}", dict(enumerate(labels)))


def load_labels(spark: SparkSession, folder: str) -> tuple[str, ...]:
    """Load the labels, ordered by class index."""
    label_map = require_json(spark, f"{folder}/{ENCODER_FILE}")
    if label_map.keys() != {str(index) for index in range(len(label_map))}:
        raise SavedStateError(
            f"the label map in {folder} doesn't number its classes from 0"
        )
    return tuple(label_map[str(index)] for index in range(len(label_map)))


def save_scaler(spark: SparkSession, folder: str, scaler: Scaler) -> None:
    """Write the means, scales and feature names as three lists."""
    params = {
        "mean_": scaler.means,
        "scale_": scaler.scales,
        "feature_names": scaler.names,
    }
    write_json(spark, f"{folder}/{SCALER_FILE}", params)


def load_scaler(spark: SparkSession, folder: str) -> Scaler:
    """Load a scaler written by ``save_scaler``."""
    params = require_json(spark, f"{folder}/{SCALER_FILE}")
    names, means, scales = (
        tuple(params.get(k, ())) for k in ("feature_names", "mean_", "scale_")
    )
    if not len(names) == len(means) == len(scales):
        raise SavedStateError(f"the scaler in {folder} has lists of unequal length")
    return Scaler(names, means, scales)


@dataclass(frozen=True)
class FeatureState:
    """Fitted state needed to featurize new files and map class indices to labels."""

    vocabulary: Vocabulary
    scaler: Scaler
    labels: tuple[str, ...]

    def standardized_vector(self) -> Column:
        """Build the standardized feature vector from the named feature columns and ``tfidf``."""
        named_features = self.scaler.names[
            : len(self.scaler.names) - len(self.vocabulary.terms)
        ]
        return self.scaler.standardized(feature_vector(named_features))

    def save(self, spark: SparkSession, folder: str) -> None:
        """Write the state to a folder, overwriting any existing state."""
        save_vocabulary(spark, folder, self.vocabulary)
        save_labels(spark, folder, self.labels)
        save_scaler(spark, folder, self.scaler)

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> Self:
        """Load the state, validating that the scaler was fitted with the saved vocabulary."""
        vocabulary = load_vocabulary(spark, folder)
        scaler = load_scaler(spark, folder)
        named_features = [name for name in scaler.names if name in NAMED_FEATURES]
        if list(scaler.names) != feature_names(named_features, vocabulary):
            raise SavedStateError(
                f"the scaler and the vocabulary in {folder} don't match"
            )
        return cls(vocabulary, scaler, load_labels(spark, folder))

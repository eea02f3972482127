"""Save and load models with their metadata."""

import uuid
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import SparkSession

from codeassay.models.base import Model, Uninformed
from codeassay.models.neural import Network
from codeassay.models.trees import Boosting, Forest
from codeassay.sources.artifacts import METADATA_FILE
from codeassay.sources.fitted_state import SavedStateError, require_json
from codeassay.sources.storage import write_json

_MODEL_CLASSES = {
    model_cls.kind: model_cls for model_cls in (Forest, Boosting, Network, Uninformed)
}


class SavedModel(NamedTuple):
    """A model loaded from storage. ``model_id`` is unique to each save."""

    model: Model
    model_id: str
    labels: tuple[str, ...]


def save_model(
    spark: SparkSession,
    path: str,
    model: Model,
    name: str,
    labels: Sequence[str],
    accuracy: float | None,
    weighted_f1: float | None,
) -> None:
    """Write the model under a new ID, and update the metadata only after that write succeeds."""
    model_id = uuid.uuid4().hex
    model.write(spark, f"{path}/model/{model_id}")
    metadata = {
        "model_name": name,
        "f1": weighted_f1,
        "accuracy": accuracy,
        "n_features": model.n_features,
        "n_classes": model.n_classes,
        "labels": list(labels),
        "model_kind": model.kind,
        "model_id": model_id,
    }
    write_json(spark, f"{path}/{METADATA_FILE}", metadata)


def load_model(spark: SparkSession, path: str) -> SavedModel:
    """Load the model referenced by the metadata file under ``path``."""
    metadata = require_json(spark, f"{path}/{METADATA_FILE}")
    if metadata.get("model_kind") not in _MODEL_CLASSES:
        raise SavedStateError(f"{path} holds no model of a known kind")
    model_cls = _MODEL_CLASSES[metadata["model_kind"]]
    model_id = metadata["model_id"]
    shape = metadata["n_features"], metadata["n_classes"]
    model = model_cls.read(spark, f"{path}/model/{model_id}", *shape)
    return SavedModel(model, model_id, tuple(metadata["labels"]))

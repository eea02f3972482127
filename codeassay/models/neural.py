"""A neural softmax classifier: MLlib's multilayer perceptron, trained with early stopping.

Each epoch is one full-batch gradient descent step, warm-started from the previous epoch's weights.
The losses used for early stopping and learning rate decay are computed concurrently with the next
step, unless they could affect that step.
"""

from dataclasses import dataclass
from fractions import Fraction
from functools import partial
from operator import call
from typing import NamedTuple

import numpy as np
from pyspark.ml.classification import (
    MultilayerPerceptronClassificationModel,
    MultilayerPerceptronClassifier,
)
from pyspark.ml.linalg import Vectors
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from codeassay.models.base import Examples, Model, likeliest_class
from codeassay.models.mllib import (
    COLUMN_PARAMS,
    as_label,
    normalize_scores,
    with_scores,
    with_vector,
)
from codeassay.operators.classes import StratifiedSplit
from codeassay.operators.partitioning import cached
from codeassay.session import run_concurrently
from codeassay.settings import SplitSettings
from codeassay.sources.fitted_state import require_json
from codeassay.sources.storage import write_json
from codeassay.sources.tables import create_local_df

_MIN_PROBABILITY = 1e-300

_HISTORY_SCHEMA = """epoch bigint, n_fit bigint, n_validation bigint, learning_rate double,
    train_loss double, train_accuracy double, val_loss double, val_accuracy double,
    is_best boolean"""


class EpochMetrics(NamedTuple):
    """Training and validation metrics at the end of an epoch."""

    epoch: int
    n_fit: int
    n_validation: int
    learning_rate: float
    train_loss: float
    train_accuracy: float
    val_loss: float
    val_accuracy: float


@dataclass(frozen=True)
class Network(Model):
    """A fitted network: the best epoch's perceptron and the training history."""

    kind = "neural"

    perceptron: MultilayerPerceptronClassificationModel
    epochs: tuple[EpochMetrics, ...] = ()

    def with_probabilities(self, rows: DataFrame) -> DataFrame:
        scored_df = with_scores(self.perceptron, with_vector(rows), "outputs")
        probabilities = normalize_scores(F.slice("outputs", 1, self.n_classes))
        return scored_df.select(*rows.columns, probabilities.alias("probabilities"))

    def write(self, spark: SparkSession, path: str) -> None:
        self.perceptron.write().overwrite().save(f"{path}/perceptron")
        write_json(spark, f"{path}/epochs.json", self.epochs)

    @classmethod
    def read(
        cls, spark: SparkSession, path: str, n_features: int, n_classes: int
    ) -> Model:
        perceptron = MultilayerPerceptronClassificationModel.load(f"{path}/perceptron")
        epochs = tuple(
            EpochMetrics(*epoch) for epoch in require_json(spark, f"{path}/epochs.json")
        )
        return cls(perceptron.numFeatures, n_classes, perceptron, epochs)


def learning_curves(spark: SparkSession, model: Model) -> DataFrame:
    """Return one row of metrics per training epoch; ``is_best`` flags the selected epoch."""
    epochs = model.epochs if isinstance(model, Network) else ()
    best = min(epochs, key=lambda epoch: epoch.val_loss, default=None)
    return create_local_df(
        spark, [(*epoch, epoch is best) for epoch in epochs], _HISTORY_SCHEMA
    )


@dataclass(frozen=True)
class NetworkSettings:
    """Hyperparameters for the hidden layers, learning rate decay and early stopping.

    An epoch improves if its validation loss is the lowest so far. The learning rate halves after
    every ``halve_after`` consecutive epochs without improvement, and training stops after
    ``stop_after`` such epochs.
    """

    hidden: tuple[int, ...] = (128, 64)
    learning_rate: float = 1.0
    max_epochs: int = 100
    halve_after: int = 5
    stop_after: int = 10
    validation_share: Fraction = Fraction(1, 5)
    seed: int = 42

    def fit(self, train: Examples) -> Network:
        split_settings = SplitSettings(self.validation_share, self.seed + 1)
        split_df = StratifiedSplit.fit(train.rows, split_settings, by="y").mark(
            train.rows
        )
        label = as_label(F.col("y"), train.n_classes)
        rows = with_vector(split_df).select("vector", label, "held_out").checkpoint()
        with cached(rows):
            return self._fit_epochs(train, rows)

    def _fit_epochs(self, train: Examples, rows: DataFrame) -> Network:
        estimator = MultilayerPerceptronClassifier(
            **COLUMN_PARAMS,
            layers=[train.n_features, *self.hidden, max(train.n_classes, 2)],
            solver="gd",
            maxIter=1,
            seed=self.seed,
        )
        train_df = rows.where(~F.col("held_out"))
        history = []
        best_model = None
        bad_epochs = 0
        rate = self.learning_rate
        next_model = None
        while len(history) < self.max_epochs and bad_epochs < self.stop_after:
            perceptron = next_model or estimator.setStepSize(rate).fit(train_df)
            # Round to float32 to remove floating-point noise caused by task completion order.
            weights = perceptron.weights.toArray().astype(np.float32)
            estimator.setInitialWeights(Vectors.dense(weights))
            evaluate = partial(
                _evaluate_epoch, perceptron, rows, len(history) + 1, rate
            )
            if self._goes_on_at_same_rate(len(history) + 1, bad_epochs + 1):
                jobs = evaluate, partial(estimator.fit, train_df)
                metrics, next_model = run_concurrently(rows.sparkSession, call, jobs)
            else:
                metrics, next_model = evaluate(), None
            if all(metrics.val_loss < previous.val_loss for previous in history):
                best_model, bad_epochs = perceptron, 0
            elif (bad_epochs := bad_epochs + 1) % self.halve_after == 0:
                rate /= 2
            history.append(metrics)
        best_model.clear(best_model.initialWeights)
        return Network(train.n_features, train.n_classes, best_model, tuple(history))

    def _goes_on_at_same_rate(self, n_epochs: int, bad_epochs: int) -> bool:
        return (
            n_epochs < self.max_epochs
            and bad_epochs < self.stop_after
            and bad_epochs % self.halve_after > 0
        )


def _evaluate_epoch(
    perceptron: MultilayerPerceptronClassificationModel,
    rows: DataFrame,
    number: int,
    rate: float,
) -> EpochMetrics:
    label = F.col("label").cast("int")
    loss = -F.ln(F.greatest(F.col("probabilities")[label], F.lit(_MIN_PROBABILITY)))
    metrics_df = (
        with_scores(perceptron, rows, "probabilities")
        .groupBy("held_out")
        .agg(
            F.count("*"),
            F.avg(loss),
            F.avg((likeliest_class() == label).cast("double")),
        )
    )
    by_split = {held_out: metrics for held_out, *metrics in metrics_df.collect()}
    (n_fit, *fit_metrics), (n_val, *val_metrics) = (
        by_split.get(split, (0, 0.0, 0.0)) for split in (False, True)
    )
    return EpochMetrics(number, n_fit, n_val, rate, *fit_metrics, *val_metrics)

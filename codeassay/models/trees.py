"""Random forest and gradient-boosted tree classifiers built on MLlib."""

import math
from dataclasses import dataclass

from pyspark.ml.classification import (
    GBTClassificationModel,
    GBTClassifier,
    RandomForestClassificationModel,
    RandomForestClassifier,
)
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from codeassay.functions.literals import double_array
from codeassay.models.base import Examples, Model
from codeassay.models.mllib import (
    COLUMN_PARAMS,
    as_label,
    normalize_scores,
    with_scores,
    with_vector,
)
from codeassay.session import run_concurrently
from codeassay.sources.storage import scratch_folder


@dataclass(frozen=True)
class Forest(Model):
    """A fitted random forest."""

    kind = "forest"

    trees: RandomForestClassificationModel

    def with_probabilities(self, rows: DataFrame) -> DataFrame:
        scored_df = with_scores(self.trees, with_vector(rows), "votes")
        probabilities = F.slice("votes", 1, self.n_classes)
        return scored_df.select(*rows.columns, probabilities.alias("probabilities"))

    def importances(self, spark: SparkSession) -> list[float]:
        return self.trees.featureImportances.toArray().tolist()

    def write(self, spark: SparkSession, path: str) -> None:
        self.trees.write().overwrite().save(f"{path}/trees")

    @classmethod
    def read(
        cls, spark: SparkSession, path: str, n_features: int, n_classes: int
    ) -> Model:
        trees = RandomForestClassificationModel.load(f"{path}/trees")
        return cls(trees.numFeatures, n_classes, trees)


@dataclass(frozen=True)
class ForestSettings:
    """Hyperparameters for a random forest with balanced class weights. MLlib limits depth to 30."""

    trees: int = 300
    max_depth: int = 30
    min_leaf_rows: int = 2
    features_per_split: str = "sqrt"
    bins: int = 32
    seed: int = 42

    def fit(self, train: Examples) -> Forest:
        # Each partition shuffles a full histogram per node, even if few of its rows reach the node.
        if self.trees * 2**self.max_depth > sum(train.class_sizes):
            train = train.in_large_shards()
        train_df = with_vector(train.rows).select(
            "vector",
            as_label(F.col("y"), train.n_classes),
            double_array(train.balanced_weights())[F.col("y")].alias("weight"),
        )
        estimator = RandomForestClassifier(
            **COLUMN_PARAMS,
            weightCol="weight",
            numTrees=self.trees,
            maxDepth=self.max_depth,
            minInstancesPerNode=self.min_leaf_rows,
            featureSubsetStrategy=self.features_per_split,
            maxBins=self.bins,
            seed=self.seed,
            cacheNodeIds=True,
        )
        return Forest(train.n_features, train.n_classes, estimator.fit(train_df))


# A small forest that trains in a few passes and is cheap to deploy, for serving and comparisons.
COMPACT_FOREST = ForestSettings(
    trees=20, max_depth=6, features_per_split="0.5", bins=64
)


@dataclass(frozen=True)
class Boosting(Model):
    """A fitted one-vs-rest classifier with one gradient-boosted ensemble per class."""

    kind = "boosting"

    ensembles: tuple[GBTClassificationModel, ...]

    def with_probabilities(self, rows: DataFrame) -> DataFrame:
        scored_df = with_vector(rows)
        for y, ensemble in enumerate(self.ensembles):
            scored_df = with_scores(ensemble, scored_df, f"odds_{y}")
        scores = F.array(*(F.col(f"odds_{y}")[1] for y in range(self.n_classes)))
        return scored_df.select(
            *rows.columns, normalize_scores(scores).alias("probabilities")
        )

    def importances(self, spark: SparkSession) -> list[float]:
        """Sum split gains across ensembles, as MLlib's importances would weight classes equally."""
        with scratch_folder(spark, "trees") as path:
            self.write(spark, path)
            nodes_df = spark.read.parquet(
                *(f"{path}/class-{y}/data" for y in range(self.n_classes))
            )
            splits_df = nodes_df.select("nodeData.*").where(F.col("leftChild") >= 0)
            weighted_gain = F.sum(F.col("gain") * F.col("rawCount"))
            gains = dict(
                splits_df.groupBy("split.featureIndex").agg(weighted_gain).collect()
            )
        total_gain = math.fsum(gains.values()) or 1.0
        return [
            gains.get(feature, 0.0) / total_gain for feature in range(self.n_features)
        ]

    def write(self, spark: SparkSession, path: str) -> None:
        for y, ensemble in enumerate(self.ensembles):
            ensemble.write().overwrite().save(f"{path}/class-{y}")

    @classmethod
    def read(
        cls, spark: SparkSession, path: str, n_features: int, n_classes: int
    ) -> Model:
        ensembles = [
            GBTClassificationModel.load(f"{path}/class-{y}") for y in range(n_classes)
        ]
        return cls(ensembles[0].numFeatures, n_classes, tuple(ensembles))


@dataclass(frozen=True)
class BoostingSettings:
    """Hyperparameters for gradient-boosted trees.

    MLlib's GBT supports only binary classification. Its ``OneVsRest`` scores row by row in Python
    and returns no probabilities, so the per-class models are fitted concurrently here and scored
    in the JVM.
    """

    iterations: int = 200
    learning_rate: float = 0.1
    max_depth: int = 4
    row_share: float = 0.8
    bins: int = 64
    seed: int = 42

    def fit(self, train: Examples) -> Boosting:
        # Every level of every tree is a Spark job, with two tasks per partition.
        train_df = with_vector(train.in_large_shards().rows)

        def fit_class(y: int) -> GBTClassificationModel:
            estimator = GBTClassifier(
                **COLUMN_PARAMS,
                maxIter=self.iterations,
                stepSize=self.learning_rate,
                maxDepth=self.max_depth,
                subsamplingRate=self.row_share,
                maxBins=self.bins,
                seed=self.seed,
            )
            binary_label = as_label(F.col("y") == y, 2)
            return estimator.fit(train_df.select("vector", binary_label))

        ensembles = tuple(
            run_concurrently(train.rows.sparkSession, fit_class, range(train.n_classes))
        )
        return Boosting(train.n_features, train.n_classes, ensembles)

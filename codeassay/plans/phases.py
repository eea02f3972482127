"""Run curation, feature engineering and modelling as one resumable job in one output folder."""

import uuid
from dataclasses import dataclass
from functools import cached_property
from typing import Any

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from codeassay.models.base import Learner
from codeassay.models.trees import COMPACT_FOREST
from codeassay.plans.curation import LABELED_TABLE, curate
from codeassay.plans.modelling import train_and_save
from codeassay.plans.reporting import log
from codeassay.plans.training_set import (
    EXAMPLES_TABLE,
    FEATURES_TABLE,
    FeatureSettings,
    TrainingSet,
    build_training_set,
)
from codeassay.schemas import to_ddl
from codeassay.settings import Thresholds
from codeassay.sources.artifacts import (
    ENCODER_FILE,
    METADATA_FILE,
    SCALER_FILE,
    VOCABULARY_FILE,
)
from codeassay.sources.fitted_state import IDF_FILE
from codeassay.sources.storage import read_json, write_json
from codeassay.sources.tables import partition_path, read_table, create_local_df

PHASES = ("curate", "features", "model")

# Expected artifact paths, relative to a run's folder. The chart is left to a plotting tool.
RUN_ARTIFACTS = {
    "labeled_table": partition_path("curated", LABELED_TABLE),
    "feature_table": f"{FEATURES_TABLE}.parquet",
    "train_set": f"{EXAMPLES_TABLE}.parquet/split=train",
    "test_set": f"{EXAMPLES_TABLE}.parquet/split=test",
    "label_map": ENCODER_FILE,
    "scaler": SCALER_FILE,
    "vocabulary": VOCABULARY_FILE,
    "idf_values": IDF_FILE,
    "model": "model",
    "model_metadata": METADATA_FILE,
    "label_chart": "label_distribution.png",
}

_SUMMARY_COLUMN_TYPES = {
    "raw_files": "bigint",
    "distinct_files": "bigint",
    "curated_files": "bigint",
    "n_features": "bigint",
    "n_classes": "bigint",
    "n_train": "bigint",
    "n_test": "bigint",
    "model_name": "string",
    "accuracy": "double",
    "weighted_f1": "double",
}


def _fingerprint(raw: DataFrame) -> str:
    """Fingerprint the input by row ids and source file path, size and modification time.

    The code column is only read if file metadata is unavailable, when all columns are hashed.
    """
    try:
        metadata = raw.metadataColumn("_metadata")
        hash_cols = [
            "file_id",
            metadata["file_path"],
            metadata["file_size"],
            metadata["file_modification_time"],
        ]
    except AnalysisException:
        hash_cols = raw.columns
    row_hash = F.xxhash64(*hash_cols).cast("decimal(20, 0)")
    n_rows, digest = raw.select(F.count("*"), F.sum(row_hash)).first()
    return f"{n_rows} rows, {digest}"


@dataclass(frozen=True)
class CorpusToModelPipeline:
    """A pipeline of three phases that share data only through their stored output.

    Each phase has a completion marker, which is reset before the phase writes anything and set
    after all writes succeed. The marker records the settings and the input: a fingerprint of the
    raw files, or the upstream phase's attempt id. This ensures that partial or stale output is
    never treated as complete.
    """

    spark: SparkSession
    raw: DataFrame
    output_dir: str
    thresholds: Thresholds = Thresholds()
    features: FeatureSettings = FeatureSettings()
    model_name: str = "compact_forest"
    learner: Learner = COMPACT_FOREST

    def run(self) -> DataFrame:
        """Run the phases that aren't finished, and return the one-row summary."""
        for phase in PHASES:
            if self._finished(phase):
                log.info("phase %s is already finished", phase)
            else:
                self.run_phase(phase)
        metrics = {
            k: v
            for phase in PHASES
            for k, v in self._finished(phase)["figures"].items()
        }
        return create_local_df(
            self.spark,
            [[metrics[name] for name in _SUMMARY_COLUMN_TYPES]],
            to_ddl(_SUMMARY_COLUMN_TYPES),
        )

    def run_phase(self, phase: str) -> None:
        """Run one phase, even if it already finished. Its upstream phase must be finished."""
        lineage = self._basis(phase)
        if lineage is None:
            raise RuntimeError(f"phase {phase} can't run before the phases ahead of it")
        write_json(self.spark, self._marker_path(phase), {"started": True})
        handler = {
            "curate": self._curate,
            "features": self._features,
            "model": self._model,
        }[phase]
        marker = {"basis": lineage, "attempt": uuid.uuid4().hex, "figures": handler()}
        write_json(self.spark, self._marker_path(phase), marker)

    @cached_property
    def _input(self) -> str:
        return _fingerprint(self.raw)

    def _marker_path(self, phase: str) -> str:
        return f"{self.output_dir}/_phases/{phase}.json"

    def _basis(self, phase: str) -> str | None:
        """Return a phase's lineage (settings and input), or None if upstream is unfinished."""
        index = PHASES.index(phase)
        settings = (self.thresholds, self.features, (self.model_name, self.learner))[
            index
        ]
        if index == 0:
            return f"{settings!r} on {self._input}"
        upstream_marker = self._finished(PHASES[index - 1])
        return upstream_marker and f"{settings!r} after {upstream_marker['attempt']}"

    def _finished(self, phase: str) -> dict[str, Any] | None:
        marker = read_json(self.spark, self._marker_path(phase), {})
        return (
            marker
            if "basis" in marker and marker["basis"] == self._basis(phase)
            else None
        )

    def _curate(self) -> dict[str, Any]:
        report = curate(self.raw, self.output_dir, self.thresholds).report
        return {
            "raw_files": report["collected"],
            "distinct_files": report["deduplicated"],
            "curated_files": report["labeled"],
        }

    def _features(self) -> dict[str, Any]:
        labeled = read_table(self.spark, self.output_dir, LABELED_TABLE)
        data = build_training_set(labeled, self.output_dir, self.features)
        n_train, n_test = data.split_sizes()
        return {
            "n_features": len(data.state.scaler.names),
            "n_classes": len(data.state.labels),
            "n_train": n_train,
            "n_test": n_test,
        }

    def _model(self) -> dict[str, Any]:
        data = TrainingSet.load(self.spark, self.output_dir)
        scores = train_and_save(data, self.output_dir, self.model_name, self.learner)
        return {"model_name": self.model_name, **scores._asdict()}

"""Streaming jobs that process each submission exactly once."""

from abc import abstractmethod
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from codeassay.operators.partitioning import cached
from codeassay.operators.submissions import assess, resolve
from codeassay.plans.prediction import Predictor
from codeassay.sources.fitted_state import SavedStateError
from codeassay.sources.storage import read_json, write_json
from codeassay.streaming.base import StreamJob, lookup_stored_rows


class SubmissionJob(StreamJob):
    """Append one result per submission, skipping those already in the output table.

    The table is the only deduplication state, so a redelivery is detected however late it arrives.
    Duplicates of a hot submission key are reduced to one row per task before the shuffle.
    """

    def __init__(
        self,
        spark: SparkSession,
        output_dir: str,
        samples: DataFrame,
        table: str,
        columns: Mapping[str, str],
    ):
        super().__init__(spark, output_dir)
        self._samples = samples
        self._results = self._table(table, {"submission_id": "bigint", **columns})

    @abstractmethod
    def handle(self, resolved_df: DataFrame) -> DataFrame:
        """Return results for resolved submissions that have not been processed yet."""

    def store(self, batch: DataFrame, batch_id: int) -> None:
        processed_ids_df = self._results.read().select("submission_id")
        with cached(resolve(batch, self._samples)) as resolved_df:
            duplicate_ids_df = lookup_stored_rows(
                resolved_df, processed_ids_df, "submission_id"
            )
            unprocessed_df = resolved_df.join(duplicate_ids_df, "submission_id", "anti")
            self._results.append(self.handle(unprocessed_df), batch_id)

    def result(self) -> DataFrame:
        return self._results.read()


class AssessSubmissions(SubmissionJob):
    """Assign each submission a status and, if it is accepted, a rule-based review."""

    def __init__(self, spark: SparkSession, output_dir: str, samples: DataFrame):
        columns = {
            "submitted_at": "timestamp",
            "status": "string",
            "verdict": "string",
            "confidence": "double",
            "quality_score": "double",
            "reasons": "array<string>",
        }
        super().__init__(spark, output_dir, samples, "assessments", columns)

    def handle(self, resolved_df: DataFrame) -> DataFrame:
        return assess(resolved_df)


class ClassifySubmissions(SubmissionJob):
    """Classify each accepted submission with a saved model.

    The model is loaded before the stream starts. Its ID is pinned in the output directory and any
    other model is rejected, so a table never mixes predictions from different models.
    """

    def __init__(
        self, spark: SparkSession, output_dir: str, samples: DataFrame, model_dir: str
    ):
        columns = {
            "parse_ok": "boolean",
            "predicted_label": "string",
            "probability": "double",
        }
        super().__init__(spark, output_dir, samples, "predictions", columns)
        self._predictor = Predictor.load(spark, model_dir)
        model_id_path = f"{output_dir}/model_id.json"
        model_id = self._predictor.model_id
        pinned_model_id = read_json(spark, model_id_path)
        if pinned_model_id is None:
            write_json(spark, model_id_path, model_id)
        elif pinned_model_id != model_id:
            raise SavedStateError(
                f"{output_dir} holds the predictions of another model"
            )

    def handle(self, resolved_df: DataFrame) -> DataFrame:
        files_df = resolved_df.select(F.col("submission_id").alias("file_id"), "code")
        return self._predictor.classify(files_df).withColumnRenamed(
            "file_id", "submission_id"
        )

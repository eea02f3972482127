"""Queries over the artifacts saved by earlier experiment runs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from codeassay.operators.partitioning import cached
from codeassay.plans.reporting import log
from codeassay.schemas import METRIC_COLUMNS
from codeassay.sources import artifacts
from codeassay.sources.storage import new_temp_path, write_table
from codeassay.sources.tables import read_table, table_path


def _read_artifacts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "run_artifacts")


def load_saved_state(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load all saved label maps, vocabularies and scalers into one table.

    Corrupt files are skipped and listed in the ``damaged_state_files`` table.
    """
    output_dir = output_dir or new_temp_path(spark, "state")
    with cached(artifacts.parse_state_files(_read_artifacts(spark, data_dir))) as files:
        path = table_path(output_dir, "damaged_state_files")
        corrupt_files = write_table(
            files.where(F.isnull("entries")).drop("entries"), path
        )
        log.info(
            "passed over %d damaged state files, listed in %s",
            corrupt_files.count(),
            path,
        )
        return write_table(
            artifacts.state_entries(files), table_path(output_dir, "state_entries")
        )


def load_model_metadata(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the metadata of each run's saved model, including its scores and labels."""
    return artifacts.model_metadata(_read_artifacts(spark, data_dir))


def apply_saved_scaler(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardise the stored metrics for model input, using the latest valid scaler."""
    scaler = artifacts.get_latest_scaler(_read_artifacts(spark, data_dir))
    return scaler.scale_columns(
        read_table(spark, data_dir, "labeled_files"), list(METRIC_COLUMNS)
    )


def artifact_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the presence and size of each expected artifact for every run."""
    return artifacts.build_run_inventory(_read_artifacts(spark, data_dir))

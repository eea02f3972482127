"""Incrementally upsert new crawls into a stored labelled dataset."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from codeassay.functions.text import content_key
from codeassay.operators.labeling import with_labels
from codeassay.operators.partitioning import broadcast_if_small, first_per_group
from codeassay.operators.versions import detect_upserts, get_latest_parseable_versions
from codeassay.plans.reporting import publish_report
from codeassay.schemas import PATH_KEY, TABLES
from codeassay.settings import Thresholds
from codeassay.sources.increments import KeyedTable
from codeassay.sources.storage import materialize, materialize_with_metrics

_COLUMNS = TABLES["labeled_files"]


@dataclass(frozen=True)
class LabeledDataset:
    """One row per path, with all labelled columns and the ``outcome`` of the latest merge.

    A merge compares content hashes, then labels and writes only the changed rows. Writes are
    append-only, so existing data files are untouched and remain readable if the merge fails.
    """

    spark: SparkSession
    folder: str

    @property
    def _table(self) -> KeyedTable:
        columns = {**_COLUMNS, "content_key": "binary", "outcome": "string"}
        return KeyedTable(
            self.spark, f"{self.folder}/labeled_dataset", columns, PATH_KEY
        )

    def read(self) -> DataFrame:
        """Return the current snapshot of the dataset."""
        is_latest = F.col("write_no") == self._table.last_write()
        outcome = F.when(is_latest, F.col("outcome")).otherwise("kept")
        return self._table.read().select(*_COLUMNS, outcome.alias("outcome"))

    def load(self, labeled: DataFrame) -> None:
        """Overwrite the dataset with labelled files, keeping the highest ``file_id`` per path."""
        latest = first_per_group(labeled, PATH_KEY, [F.desc("file_id")])
        self._table.replace(
            _with_content_key(latest).withColumn("outcome", F.lit("inserted"))
        )

    def merge(
        self, fetches: DataFrame, thresholds: Thresholds = Thresholds()
    ) -> DataFrame:
        """Upsert the latest parseable fetch of each path, and return the updated dataset.

        New paths are inserted, and those whose code changed are updated. Nothing is deleted.
        """
        latest_versions = materialize(get_latest_parseable_versions(fetches), "crawled")
        changes, metrics = materialize_with_metrics(
            detect_upserts(self._table.lookup(latest_versions), latest_versions),
            "changes",
            **{
                name: F.count_if(F.col("outcome") == name)
                for name in ("inserted", "updated")
            },
        )
        n_changed = sum(metrics.values())
        changed_files = fetches.join(
            broadcast_if_small(changes, row_bound=n_changed), "file_id"
        )
        self._table.append(_with_content_key(with_labels(changed_files, thresholds)))
        snapshot = self.read()
        metrics["kept"] = snapshot.count() - n_changed
        publish_report(self.spark, self.folder, "merge", metrics)
        return snapshot


def _with_content_key(files: DataFrame) -> DataFrame:
    return files.withColumn("content_key", content_key(F.col("code")))

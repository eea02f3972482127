"""Streaming jobs that process fetched files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from codeassay.operators.dedupe import deduplicate_by_content, with_content_key
from codeassay.operators.labeling import with_labels
from codeassay.operators.partitioning import cached
from codeassay.operators.versions import FETCH_ORDER
from codeassay.schemas import LABELED_COLUMNS, PATH_KEY, RAW_COLUMNS
from codeassay.settings import Thresholds
from codeassay.streaming.base import StreamJob

_CONTENT_KEY_COLUMNS = {
    "content_key": "binary",
    "content_hash": "string",
    "file_id": "bigint",
}

_ROCKSDB_STATE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


class CrawlJob(StreamJob):
    """Base class for streaming jobs that label fetched files."""

    def __init__(
        self,
        spark: SparkSession,
        output_dir: str,
        thresholds: Thresholds = Thresholds(),
    ):
        super().__init__(spark, output_dir)
        self.thresholds = thresholds


class CurateFiles(CrawlJob):
    """Incrementally update the labeled dataset to match a batch run over all files so far.

    The output tables serve as the deduplication state. Each micro-batch labels and writes only
    content that is new or has a lower ``file_id`` than the stored record.
    """

    def __init__(
        self,
        spark: SparkSession,
        output_dir: str,
        thresholds: Thresholds = Thresholds(),
    ):
        super().__init__(spark, output_dir, thresholds)
        labeled_schema = {**_CONTENT_KEY_COLUMNS, **LABELED_COLUMNS}
        rejected_schema = {
            **_CONTENT_KEY_COLUMNS,
            **RAW_COLUMNS,
            "error_message": "string",
        }
        self._labeled = self._keyed_table(
            "labeled_files", labeled_schema, ["content_key"]
        )
        self._rejects = self._keyed_table(
            "rejected_files", rejected_schema, ["content_key"]
        )

    def store(self, batch: DataFrame, batch_id: int) -> None:
        deduped_df = deduplicate_by_content(
            with_content_key(batch.select("file_id", *RAW_COLUMNS))
        )
        with cached(deduped_df):
            upserts_df = self._not_yet_stored(deduped_df).withColumn(
                "content_hash", F.md5("code")
            )
            with cached(with_labels(upserts_df, self.thresholds)) as labeled_df:
                self._labeled.append(labeled_df.where("parse_ok"), batch_id)
                self._rejects.append(labeled_df.where(~F.col("parse_ok")), batch_id)

    def result(self) -> DataFrame:
        return self._labeled.read().select(*self._labeled.columns).drop("content_key")

    def rejects(self) -> DataFrame:
        """Return the deduplicated files that failed to parse, with their error messages."""
        return self._rejects.read().select(*self._rejects.columns).drop("content_key")

    def _not_yet_stored(self, df: DataFrame) -> DataFrame:
        """Return rows whose content is not already stored with an equal or lower ``file_id``."""
        labeled_df, rejected_df = (
            table.lookup(df).select("content_key", "file_id")
            for table in (self._labeled, self._rejects)
        )
        existing_df = labeled_df.unionByName(rejected_df).toDF("known_key", "known_id")
        keys_match = F.col("known_key") == F.col("content_key")
        return df.join(
            existing_df, keys_match & (F.col("known_id") <= F.col("file_id")), "anti"
        )


class DailyLabelCounts(CrawlJob):
    """Aggregate file count and mean maintainability by UTC fetch date and label.

    Parse failures are included. The state is only four rows per day, so it is never evicted and
    late-arriving files update the day they were fetched.
    """

    output_mode = "complete"

    _COLUMNS = {
        "fetch_day": "date",
        "quality_label": "string",
        "files": "bigint",
        "mean_mi": "double",
    }

    def prepare(self, stream: DataFrame) -> DataFrame:
        utc_day = F.date_from_unix_date(
            F.floor(F.unix_seconds("fetched_at") / 86_400).cast("int")
        )
        dated_df = stream.dropna(subset="fetched_at").select(
            utc_day.alias("fetch_day"), "code"
        )
        # Scores have two decimal places, so a decimal sum is exact regardless of arrival order.
        total_mi = F.sum(F.col("mi_score").cast("decimal(8, 2)")).cast("double")
        return (
            with_labels(dated_df, self.thresholds)
            .groupBy("fetch_day", "quality_label")
            .agg(
                F.count("*").alias("files"), (total_mi / F.count("*")).alias("mean_mi")
            )
        )

    def store(self, batch: DataFrame, batch_id: int) -> None:
        self._table("daily_label_counts", self._COLUMNS).replace(batch, batch_id)

    def result(self) -> DataFrame:
        return self._table("daily_label_counts", self._COLUMNS).read()


class LatestVersions(CrawlJob):
    """Track the latest version, its label and the fetch count for each path.

    The state holds a content hash and a label per path, never source code. It grows with the number
    of paths, so it uses RocksDB unless the session configures a state store provider. Each
    micro-batch writes only the paths it updated.
    """

    output_mode = "update"

    _COLUMNS = {
        "repo": "string",
        "file_path": "string",
        "file_id": "bigint",
        "fetched_at": "timestamp",
        "content_hash": "string",
        "quality_label": "string",
        "fetches": "bigint",
    }

    def state_settings(self) -> dict[str, str]:
        conf = self.spark.conf
        return {
            key: conf.get(key, None) or value
            for key, value in _ROCKSDB_STATE_CONF.items()
        }

    def prepare(self, stream: DataFrame) -> DataFrame:
        labeled_df = with_labels(
            stream.select(*PATH_KEY, *FETCH_ORDER, "code"), self.thresholds
        )
        version = F.struct(
            *FETCH_ORDER, F.md5("code").alias("content_hash"), "quality_label"
        )
        return (
            labeled_df.select(*PATH_KEY, version.alias("version"))
            .groupBy(*PATH_KEY)
            .agg(F.max("version").alias("newest"), F.count("*").alias("fetches"))
            .select(*PATH_KEY, "newest.*", "fetches")
        )

    def store(self, batch: DataFrame, batch_id: int) -> None:
        self._keyed_table("latest_versions", self._COLUMNS, PATH_KEY).append(
            batch, batch_id
        )

    def result(self) -> DataFrame:
        latest_df = self._keyed_table("latest_versions", self._COLUMNS, PATH_KEY).read()
        return latest_df.select(*self._COLUMNS)

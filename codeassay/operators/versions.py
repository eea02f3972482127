"""Latest versions, change detection and upserts for files that were fetched more than once."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from codeassay.operators.dedupe import with_content_key
from codeassay.operators.labeling import with_labels
from codeassay.operators.partitioning import first_per_group, with_previous_row
from codeassay.operators.syntax import parse
from codeassay.schemas import PATH_KEY
from codeassay.settings import Thresholds

# Oldest first; a fetch with a null timestamp sorts before all others.
FETCH_ORDER = ["fetched_at", "file_id"]


def get_latest_versions(fetches: DataFrame) -> DataFrame:
    """Return the latest fetch for each path."""
    return first_per_group(
        fetches, PATH_KEY, [F.desc_nulls_last(c) for c in FETCH_ORDER]
    )


def _changed_versions(fetches: DataFrame) -> DataFrame:
    """Return the fetches before and after each content change, with their ``change_ids``.

    A change is identified by the ``file_id`` of its newer fetch. A fetch can belong to two changes.
    """
    history = with_content_key(fetches).select(*PATH_KEY, *FETCH_ORDER, "content_key")
    changed_file_ids = F.explode(F.array("file_id", "previous.file_id"))
    return (
        with_previous_row(history, PATH_KEY, FETCH_ORDER)
        .where(F.col("previous.content_key") != F.col("content_key"))
        .select(F.col("file_id").alias("change_id"), changed_file_ids.alias("file_id"))
        .groupBy("file_id")
        .agg(F.collect_list("change_id").alias("change_ids"))
        .join(fetches.select("file_id", *PATH_KEY, "code"), "file_id")
    )


def quality_changes(
    fetches: DataFrame, thresholds: Thresholds = Thresholds()
) -> DataFrame:
    """Return old and new scores and labels for each code change between a path's fetches.

    Changes are detected by content hash, and only the versions involved in a change are scored.
    """
    version = F.struct("file_id", "mi_score", "quality_label")
    is_new = F.col("file_id") == F.col("change_id")
    old, new = (F.max(F.when(condition, version)) for condition in (~is_new, is_new))
    return (
        with_labels(_changed_versions(fetches), thresholds)
        .withColumn("change_id", F.explode("change_ids"))
        .groupBy("change_id", *PATH_KEY)
        .agg(old.alias("old"), new.alias("new"))
        .select(
            F.col("change_id").alias("file_id"),
            F.col("old.file_id").alias("previous_file_id"),
            *PATH_KEY,
            F.col("old.mi_score").alias("old_mi"),
            F.col("new.mi_score").alias("new_mi"),
            F.col("old.quality_label").alias("old_label"),
            F.col("new.quality_label").alias("new_label"),
        )
    )


def get_latest_parseable_versions(fetches: DataFrame) -> DataFrame:
    """Return the path, ``file_id`` and ``content_key`` of each path's latest parseable fetch.

    No metrics are computed, and the ``code`` column is not shuffled.
    """
    parseable_df = parse(fetches.select(*PATH_KEY, *FETCH_ORDER, "code")).where(
        "parse_ok"
    )
    keys_df = with_content_key(parseable_df).select(
        *PATH_KEY, *FETCH_ORDER, "content_key"
    )
    return get_latest_versions(keys_df).drop("fetched_at")


def detect_upserts(existing_df: DataFrame, incoming_df: DataFrame) -> DataFrame:
    """Return (file_id, outcome) for incoming versions with a new path or changed content."""
    existing_keys = existing_df.select(*PATH_KEY, F.struct("content_key").alias("old"))
    outcome = F.when(F.col("old").isNull(), "inserted").otherwise("updated")
    return (
        incoming_df.join(existing_keys, PATH_KEY, "left")
        .where(~F.col("content_key").eqNullSafe(F.col("old.content_key")))
        .select("file_id", outcome.alias("outcome"))
    )

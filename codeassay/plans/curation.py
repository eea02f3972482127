"""Build the labelled dataset from raw files: collect, deduplicate, measure, label and save."""

from typing import Any, NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from codeassay.operators.dedupe import count_duplicates, drop_copies
from codeassay.operators.labeling import with_labels
from codeassay.operators.partitioning import cached
from codeassay.operators.selection import collect_files, with_search_order
from codeassay.plans.reporting import log, publish_report
from codeassay.schemas import LABELED_COLUMNS, QUALITY_LABELS, RAW_COLUMNS, TABLES
from codeassay.settings import CollectionLimits, Thresholds
from codeassay.sources.csv_files import write_csv
from codeassay.sources.exports import ERROR_STATUSES, parse_exports
from codeassay.sources.storage import observe_metrics, write_table
from codeassay.sources.tables import (
    TABLE_GROUPS,
    create_empty_df,
    table_path,
    write_table_group,
)

RAW_TABLE = "raw_files"
LABELED_TABLE, REJECTS_TABLE = TABLE_GROUPS["curated"]
INGESTED_TABLE, QUARANTINE_TABLE = TABLE_GROUPS["ingested"]


class CurationResult(NamedTuple):
    """The output tables and metrics report of a curation run."""

    labeled: DataFrame
    rejects: DataFrame
    report: dict[str, Any]


def curate(
    raw: DataFrame,
    output_dir: str,
    thresholds: Thresholds = Thresholds(),
    csv: bool = False,
) -> CurationResult:
    """Deduplicate files by content, writing parseable ones with labels and the rest as rejects.

    Among duplicates, the lowest ``file_id`` is kept. Deduplication is the job's only shuffle and
    runs before parsing. A single pass writes both tables and counts their rows. With ``csv``, the
    labelled table is also exported as CSV.
    """
    measured = with_labels(drop_copies(raw.select("file_id", *RAW_COLUMNS)), thresholds)
    measured, observation = observe_metrics(
        measured,
        collected=F.zeroifnull(F.sum("copies")),
        unparseable=F.count_if(~F.col("parse_ok")),
        **{
            label: F.count_if(F.col("quality_label") == label)
            for label in QUALITY_LABELS
        },
    )
    target = F.when(F.col("error_message").isNull(), LABELED_TABLE).otherwise(
        REJECTS_TABLE
    )
    output_df = measured.select("file_id", *LABELED_COLUMNS, "error_message")
    labeled, rejects = write_table_group(output_df, output_dir, "curated", target)
    labeled = labeled.drop("error_message")
    rejects = rejects.select("file_id", *RAW_COLUMNS, "error_message")
    if csv:
        write_csv(labeled.drop("file_id"), f"{output_dir}/labeled_dataset.csv")

    metrics = observation.get
    counts = {label: metrics[label] for label in QUALITY_LABELS if metrics[label]}
    n_labeled = sum(counts.values())
    report = {
        "fetched": raw.count(),
        "collected": metrics["collected"],
        "deduplicated": n_labeled + metrics["unparseable"],
        "unparseable": metrics["unparseable"],
        "labeled": n_labeled,
        "label_files": dict(sorted(counts.items())),
        "label_share_pct": {
            label: 100 * counts[label] / n_labeled for label in sorted(counts)
        },
    }
    publish_report(raw.sparkSession, output_dir, "curation", report)
    return CurationResult(labeled, rejects, report)


def write_raw_table(files: DataFrame, output_dir: str) -> DataFrame | None:
    """Write collected files as the raw table; if there are none, leave earlier output untouched."""
    with cached(files):
        if files.count():
            return write_table(files, table_path(output_dir, RAW_TABLE))
    log.error(
        "no file was collected, so nothing was written; check the searches and the limits"
    )
    return None


def _assign_file_ids(
    collected: DataFrame, searches: DataFrame, limits: CollectionLimits
) -> DataFrame:
    """Add a ``file_id`` that follows the collection order, without sorting the files."""
    repo_index = F.col("turn") * limits.repos_per_search + F.col("repo_rank") - 1
    joined = collected.join(
        with_search_order(searches).select("search_no", "turn"), "search_no"
    )
    return joined.withColumn(
        "file_id", repo_index * limits.files_per_repo + F.col("file_rank")
    )


def collect_and_label(
    searches: DataFrame,
    listings: DataFrame,
    entries: DataFrame,
    output_dir: str,
    limits: CollectionLimits = CollectionLimits(),
    thresholds: Thresholds = Thresholds(),
    csv: bool = False,
) -> DataFrame:
    """Collect the files for each search, save them including duplicates, and curate them.

    Among duplicates, the first file collected is kept. Returns the stored labelled table, or an
    empty DataFrame if nothing was collected.
    """
    raw = write_raw_table(
        collect_files(searches, listings, entries, limits), output_dir
    )
    if raw is None:
        return create_empty_df(entries.sparkSession, TABLES["labeled_files"])
    if csv:
        write_csv(raw.select(*RAW_COLUMNS), f"{output_dir}/raw_code.csv")
    return curate(
        _assign_file_ids(raw, searches, limits), output_dir, thresholds, csv
    ).labeled


def write_distinct_texts(raw: DataFrame, output_dir: str) -> DataFrame:
    """Write one row per distinct text, without the code, and report the duplicate count."""
    deduplicated = write_table(
        count_duplicates(raw), table_path(output_dir, "distinct_texts")
    )
    n_before, n_after = deduplicated.select(
        F.zeroifnull(F.sum("copies")), F.count("*")
    ).first()
    metrics = {"before": n_before, "after": n_after, "removed": n_before - n_after}
    publish_report(raw.sparkSession, output_dir, "dedupe", metrics)
    return deduplicated


def ingest_exports(exports: DataFrame, output_dir: str) -> DataFrame:
    """Write valid records from CSV exports to a typed table, and quarantine invalid ones.

    Valid records get a ``file_id``, so that the feature job can read their table. Quarantined ones
    keep their status and their original text. Returns all stored records.
    """
    is_valid = F.col("status") == "ok"
    records, observation = observe_metrics(
        parse_exports(exports),
        kept=F.count_if(is_valid),
        dropped=F.count_if(~is_valid),
        **{status: F.count_if(F.col("status") == status) for status in ERROR_STATUSES},
    )
    output_df = records.withColumns(
        {
            "record": F.when(~is_valid, F.col("record")),
            "file_id": F.monotonically_increasing_id(),
        }
    )
    target = F.when(is_valid, INGESTED_TABLE).otherwise(QUARANTINE_TABLE)
    accepted, quarantined = write_table_group(output_df, output_dir, "ingested", target)
    publish_report(exports.sparkSession, output_dir, "ingest", observation.get)
    return quarantined.unionByName(accepted).drop("record", "file_id")

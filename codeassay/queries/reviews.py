"""Rule-based reviews of raw files and submissions."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from codeassay.operators import review, submissions
from codeassay.operators.dedupe import drop_copies
from codeassay.operators.evaluation import confusion_matrix, count_label_pairs
from codeassay.operators.labeling import label_rule
from codeassay.schemas import LINT_COLUMNS, QUALITY_LABELS
from codeassay.sources.tables import read_table


def _files(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "raw_code").select("file_id", "code")


def review_signals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each file's 18 review signals, one row per signal."""
    return review.signal_rows(review.with_signals(_files(spark, data_dir)))


def review_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each file's verdict, confidence and score."""
    reviews = review.review(_files(spark, data_dir))
    return reviews.select("file_id", *review.VERDICT_COLUMNS)


def review_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ordered reasons for each file's review result."""
    return review.reason_rows(review.review(_files(spark, data_dir)))


def review_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serialise each file's full review as a JSON document, for download or web display."""
    documents = review.review_documents(review.review(_files(spark, data_dir)))
    return documents.select(
        "file_id", "verdict", F.to_json(F.struct("*")).alias("document")
    )


def full_lint_review(spark: SparkSession, data_dir: str) -> DataFrame:
    """Review raw and draft files with all lint rules enabled, and include the core-rule verdict."""
    raw_df, draft_df = (
        read_table(spark, data_dir, table_name)
        .select("file_id", "code")
        .withColumn("source_table", F.lit(table_name))
        for table_name in ("raw_code", "draft_code")
    )
    return review.review(raw_df.union(draft_df), all_lint_rules=True).select(
        "source_table",
        "file_id",
        *LINT_COLUMNS,
        "verdict",
        "confidence",
        "quality_score",
        F.col("explanation.reason").alias("reasons"),
        "core_verdict",
    )


def verdict_confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a confusion matrix of training labels vs. verdicts for distinct, parseable files."""
    signals = review.with_signals(drop_copies(_files(spark, data_dir))).where(
        "parse_ok"
    )
    matrix_df = confusion_matrix(
        count_label_pairs(signals, label_rule(), review.verdict_rule()), QUALITY_LABELS
    )
    return matrix_df.toDF("quality_label", "verdict", "files")


def _read_resolved_submissions(spark: SparkSession, data_dir: str) -> DataFrame:
    return submissions.resolve(
        read_table(spark, data_dir, "submissions"),
        read_table(spark, data_dir, "sample_snippets"),
    )


def resolve_submissions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each upload, paste or sample name to its code, or report why it has none."""
    return _read_resolved_submissions(spark, data_dir).drop("submitted_at")


def assess_submissions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Review each submission, or reject it if its code is blank or missing."""
    return submissions.assess(_read_resolved_submissions(spark, data_dir)).drop(
        "submitted_at", "input_mode"
    )


def explain_submissions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each accepted submission's verdict, human-readable reasons and 18 signals."""
    return submissions.explain(_read_resolved_submissions(spark, data_dir))

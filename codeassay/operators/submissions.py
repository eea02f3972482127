"""Process code submitted for review: uploads, pasted text and named samples."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from codeassay.functions.text import decode_replacing, has_content
from codeassay.operators.partitioning import broadcast_if_small
from codeassay.operators.review import VERDICT_COLUMNS, review, signal_table

DEFAULT_DISPLAY_NAME = "Pasted code"

ASSESSMENT_COLUMNS = (
    *VERDICT_COLUMNS,
    "reasons",
    "mi_score",
    "avg_cc",
    "lint_errors",
    "lint_warnings",
    "ast_max_depth",
    "ast_functions",
    "ast_classes",
)

_MAX_BROADCAST_SAMPLES = 1_000


def resolve(submissions: DataFrame, samples: DataFrame) -> DataFrame:
    """Return one row per submission, with its ``code`` and a ``status`` of ok, blank or missing.

    Only the field matching the submission's input mode is used. Redelivered submissions are
    deduplicated, and ``code`` is null unless the status is ok.
    """
    mode = F.col("input_mode")
    file_name = F.col("file_name")
    text = F.col("text")
    sample_lookup = samples.select("sample_name", F.col("code").alias("sample_code"))
    submitted_text = (
        F.when(mode == "upload", decode_replacing(F.col("upload_bytes")))
        .when(mode == "paste", F.col("pasted_text"))
        .when(mode == "sample", F.col("sample_code"))
    )
    display_name = F.when((mode == "upload") & (file_name != ""), file_name).otherwise(
        DEFAULT_DISPLAY_NAME
    )
    status = (
        F.when(text.isNull(), "missing")
        .when(has_content(text), "ok")
        .otherwise("blank")
    )
    return (
        submissions.dropDuplicates(["submission_id"])
        .join(
            broadcast_if_small(sample_lookup, _MAX_BROADCAST_SAMPLES),
            "sample_name",
            "left",
        )
        .withColumn("text", submitted_text)
        .select(
            "submission_id",
            "submitted_at",
            "input_mode",
            display_name.alias("display_name"),
            status.alias("status"),
            F.when(has_content(text), text).alias("code"),
        )
    )


def assess(resolved_df: DataFrame) -> DataFrame:
    """Review each resolved submission and replace its code with the ``ASSESSMENT_COLUMNS``.

    Rejected submissions are not analysed and have nulls in those columns.
    """
    rejected_df = resolved_df.where(F.col("status") != "ok").drop("code")
    return (
        review(resolved_df)
        .withColumn("reasons", F.col("explanation.reason"))
        .select(*rejected_df.columns, *ASSESSMENT_COLUMNS)
        .unionByName(rejected_df, allowMissingColumns=True)
    )


def explain(resolved_df: DataFrame) -> DataFrame:
    """Return the result page fields for each accepted submission, dropping rejected ones."""
    return review(resolved_df.select("submission_id", "display_name", "code")).select(
        "submission_id",
        "display_name",
        "verdict",
        "confidence",
        "quality_score",
        F.col("explanation.reason").alias("reasons"),
        F.col("explanation.message").alias("messages"),
        signal_table().alias("signals"),
    )

"""Summary metrics for a project's dataset, features and models."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from codeassay.operators.features import is_trainable, filter_trainable
from codeassay.operators.reports import label_counts
from codeassay.operators.tfidf import vocabulary_table
from codeassay.schemas import NAMED_FEATURES
from codeassay.settings import VocabularySettings
from codeassay.sources.artifacts import model_metadata


def _dataset_stats(labeled: DataFrame, settings: VocabularySettings) -> dict[str, int]:
    counts = labeled.select(
        F.count("*").alias("total_files"),
        *label_counts(),
        F.count_if(is_trainable()).alias("trainable_files"),
    )
    stats = counts.first().asDict() | {"feature_count": 0}
    if n_trainable := stats.pop("trainable_files"):
        n_terms = vocabulary_table(
            filter_trainable(labeled), settings, n_trainable
        ).count()
        stats["feature_count"] = len(NAMED_FEATURES) + n_terms
    return stats


def summarize(
    labeled: DataFrame,
    artifacts: DataFrame,
    settings: VocabularySettings = VocabularySettings(),
) -> DataFrame:
    """Return one row with file and feature counts and the best and latest models.

    Empty input still yields a row. The best model has the highest F1; ties go to the earliest run.
    """
    stats = _dataset_stats(labeled, settings)
    ranking_key = F.when(F.isnotnull("f1"), F.struct("f1", F.bitwise_not("run_id")))
    models = model_metadata(artifacts).where(F.col("status") == "ok")
    return models.select(
        *(F.lit(count).cast("bigint").alias(name) for name, count in stats.items()),
        F.max_by("model_name", ranking_key).alias("best_model_name"),
        F.max("f1").alias("best_f1"),
        F.max_by("model_name", "run_id").alias("saved_model_name"),
        F.zeroifnull(F.max_by("accuracy", "run_id")).alias("saved_accuracy"),
    )

"""Filter documents using two fixed thresholds and rules learned from quality labels."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from codeassay.llm.batches import repartition_small_input
from codeassay.llm.decision_list import Rule, first_matching_rule, learn_rules
from codeassay.llm.documents import sample_labelled_texts
from codeassay.llm.text_statistics import RATIOS, with_text_statistics


@dataclass(frozen=True)
class QualitySettings:
    """Fixed quality thresholds and the maximum number of labelled documents used to learn rules."""

    min_words: int = 50
    max_repeat_percent: int = 50
    max_labelled_rows: int = 100_000

    def base_failed(self) -> Column:
        """Return whether a text is too short or too repetitive, regardless of the learned rules."""
        is_repetitive = 100 * F.col("n_repeat_words") > self.max_repeat_percent * F.col(
            "n_words"
        )
        return (F.col("n_words") < self.min_words) | is_repetitive


def learn_quality_rules(
    docs: DataFrame, labels: DataFrame, settings: QualitySettings = QualitySettings()
) -> list[Rule]:
    """Learn ordered rules that reject documents with quality 0 in ``labels`` (doc_id, quality).

    Training uses only texts that pass the fixed thresholds, since the rest are rejected anyway.
    Null labels are ignored. No rules are learned unless there are both good and bad examples.
    """
    examples = sample_labelled_texts(
        docs, labels, "quality", settings.max_labelled_rows
    )
    eligible_examples = with_text_statistics(examples).where(~settings.base_failed())
    table = eligible_examples.select("label", *RATIOS).toArrow()
    is_low_quality = ~table["label"].to_numpy()
    return learn_rules(
        {name: table[name].to_numpy() for name in RATIOS}, is_low_quality
    )


def apply_quality_rules(
    docs: DataFrame, rules: list[Rule], settings: QualitySettings = QualitySettings()
) -> DataFrame:
    """Add the text statistics, ``base_failed``, the first ``failed_rule``, and ``kept``.

    ``kept`` is true if a row passes the fixed thresholds and every rule. Null or empty texts count
    as too short.
    """
    flagged_docs = with_text_statistics(repartition_small_input(docs)).withColumns(
        {
            "base_failed": settings.base_failed(),
            "failed_rule": first_matching_rule(rules),
        }
    )
    return flagged_docs.withColumn(
        "kept", ~F.col("base_failed") & F.col("failed_rule").isNull()
    )

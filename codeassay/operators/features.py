"""Assemble the feature table: nine metrics, structure, lint and TF-IDF weights, in that order."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from codeassay.functions.arrays import count_where
from codeassay.functions.numbers import nan_to_null, or_zero
from codeassay.operators import lint, lint_catalogue, metrics, scopes, structure
from codeassay.operators.syntax import parse
from codeassay.operators.tfidf import Vocabulary, with_tfidf
from codeassay.schemas import NAMED_FEATURES

TERM_PREFIX = "tfidf_"


def is_trainable() -> Column:
    """Return whether a row has both code and a label."""
    return F.col("code").isNotNull() & F.col("quality_label").isNotNull()


def filter_trainable(labeled: DataFrame) -> DataFrame:
    """Keep the rows that have both code and a label."""
    return labeled.where(is_trainable())


def get_named_feature_columns(df: DataFrame) -> list[str]:
    """Return the subset of the 26 named features present in ``df``, in feature order."""
    available_cols = set(df.columns)
    return [name for name in NAMED_FEATURES if name in available_cols]


def _to_double_array(columns: Sequence[str]) -> Column:
    return F.array(*columns).cast("array<double>")


def count_missing_values(df: DataFrame) -> Column:
    """Count the null or NaN values among a row's named features."""
    return count_where(
        _to_double_array(get_named_feature_columns(df)),
        lambda value: nan_to_null(value).isNull(),
    )


def with_named_features(files: DataFrame, all_lint_rules: bool = False) -> DataFrame:
    """Add ``parse_ok`` and the 26 named features to each row that has code, parsing it once.

    The nine metrics are null if the code fails to parse. With ``all_lint_rules``, the lint features
    also count the extended catalogue, and the ``core_lint`` struct holds the core-only values.
    """
    catalogue_parts = lint_catalogue.PARTS if all_lint_rules else {}
    features_df = (
        parse(files, **(metrics.PARTS | structure.PARTS | lint.PARTS | catalogue_parts))
        .transform(metrics.add_metrics)
        .transform(structure.add_structure)
        .transform(scopes.resolve_names, *lint.ROLES)
        .transform(lint.add_lint_counts, is_resolved=True)
    )
    if all_lint_rules:
        features_df = lint_catalogue.add_to_lint_counts(features_df)
    return features_df.drop("syntax", "names")


def _with_recorded_metrics(labeled: DataFrame) -> DataFrame:
    metric_cols = [
        *get_named_feature_columns(labeled),
        count_missing_values(labeled).alias("values_filled"),
    ]
    return (
        filter_trainable(labeled)
        .select("file_id", "quality_label", "code", *metric_cols)
        .fillna(0)
    )


def _recorded_line_count(labeled: DataFrame) -> Column:
    return F.col("loc") if "loc" in labeled.columns else F.lit(1)


def lint_features(labeled: DataFrame) -> DataFrame:
    """Add the four lint features to trainable rows. Cheaper than computing all features."""
    parsed = parse(_with_recorded_metrics(labeled), **lint.PARTS)
    return lint.add_lint_counts(parsed, _recorded_line_count(labeled)).drop(
        "code", "syntax"
    )


def training_features(labeled: DataFrame, **vocabularies: Vocabulary) -> DataFrame:
    """Return the features and label of each trainable row, using a single parse and no joins.

    The nine metrics are read from ``labeled``. Missing values are filled with 0 and counted in
    ``values_filled``; metric columns absent from the table are omitted. Each entry in
    ``vocabularies`` adds an array column of TF-IDF weights, named after its keyword.
    """
    features_df = (
        parse(_with_recorded_metrics(labeled), **structure.PARTS, **lint.PARTS)
        .transform(structure.add_structure)
        .transform(lint.add_lint_counts, _recorded_line_count(labeled))
    )
    for column, vocabulary in vocabularies.items():
        features_df = with_tfidf(features_df, vocabulary, column, in_batches=True)
    feature_cols = get_named_feature_columns(features_df)
    return features_df.select(
        "file_id", *feature_cols, *vocabularies, "quality_label", "values_filled"
    )


def feature_names(feature_cols: Sequence[str], vocabulary: Vocabulary) -> list[str]:
    """Return the feature names in feature vector order."""
    return [*feature_cols, *(TERM_PREFIX + term for term in vocabulary.terms)]


def feature_vector(feature_cols: Sequence[str], weights: str = "tfidf") -> Column:
    """Concatenate the named features (0 if missing) and term weights into an ``array<double>``."""
    return F.concat(F.transform(_to_double_array(feature_cols), or_zero), weights)


def expand_array_columns(
    df: DataFrame, element_names: Mapping[str, Sequence[str]]
) -> DataFrame:
    """Expand array columns into one named column per element, for tools that need a flat table."""
    select_exprs = {}
    for column in df.columns:
        if column in element_names:
            select_exprs |= {
                name: f"{column}[{i}]" for i, name in enumerate(element_names[column])
            }
        else:
            select_exprs[column] = column
    return df.selectExpr(*select_exprs.values()).toDF(*select_exprs)

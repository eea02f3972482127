"""Descriptive statistics for numeric columns: profiles, quartiles and correlations."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from codeassay.functions.literals import string_array
from codeassay.functions.numbers import nan_to_null, round_quotient
from codeassay.operators.partitioning import broadcast_if_small, with_running_total
from codeassay.sources.storage import materialize_with_metrics
from codeassay.sources.tables import create_local_df

QUARTILES = {"p25": 0.25, "p50": 0.5, "p75": 0.75}

# Accuracy for percentile_approx: the maximum relative rank error is 1 / accuracy.
_QUARTILE_ACCURACY = 1_000


def profile_columns(df: DataFrame) -> DataFrame:
    """Profile each column's type and missing and non-missing counts in a single scan.

    NaN counts as missing.
    """
    dtypes = dict(df.dtypes)
    non_missing_counts = (
        F.count(nan_to_null(F.col(name)) if data_type in ("double", "float") else name)
        for name, data_type in dtypes.items()
    )
    index = F.col("place")
    missing_count = F.col("all_rows") - F.col("non_missing")
    return (
        df.select(
            F.count("*").alias("all_rows"), F.array(*non_missing_counts).alias("filled")
        )
        .select("all_rows", F.posexplode("filled").alias("place", "non_missing"))
        .select(
            string_array(dtypes)[index].alias("column_name"),
            (index + 1).cast("bigint").alias("column_no"),
            string_array(dtypes.values())[index].alias("data_type"),
            "non_missing",
            missing_count.alias("missing"),
            round_quotient(100 * missing_count, F.col("all_rows"), 1).alias(
                "missing_pct"
            ),
        )
    )


def _unpivot_features(
    df: DataFrame, columns: Sequence[str], by: Sequence[str]
) -> DataFrame:
    """Unpivot the columns into (feature, value) rows, converting NaN to null."""
    unpivoted_df = df.unpivot(list(by), list(columns), "feature", "value")
    return unpivoted_df.withColumn("value", nan_to_null(F.col("value").cast("double")))


def _ranked_histogram(
    df: DataFrame, columns: Sequence[str], by: Sequence[str]
) -> DataFrame:
    """Return each distinct value's frequency, with its group's count, mean and exact quartiles.

    Values are counted first, then the distinct values are ranked by range partition, so no task
    holds an entire group even when all its values are unique.
    """
    keys = [*by, "feature"]
    value = F.col("value")
    file_count = F.col("files")

    def get_value_at(rank: Column) -> Column:
        return F.min(F.when(F.col("running_total") > rank, value))

    def interpolate_quantile(quantile: float) -> Column:
        rank = quantile * (file_count - 1)
        low = get_value_at(F.floor(rank))
        high = get_value_at(F.ceil(rank))
        return low + (high - low) * (rank - F.floor(rank))

    histogram = (
        _unpivot_features(df, columns, by)
        .where(value.isNotNull())
        .groupBy(*keys, "value")
        .agg(F.count("*").alias("frequency"))
        .transform(with_running_total, keys, ["value"], "frequency")
        .withColumns({"group": F.struct(*keys), "files": F.col("group_total")})
    )
    stats_df = histogram.groupBy("group", "files").agg(
        (F.sum(value * F.col("frequency")) / file_count).alias("mean"),
        *(
            interpolate_quantile(quantile).alias(name)
            for name, quantile in QUARTILES.items()
        ),
    )
    stats_df, metrics = materialize_with_metrics(
        stats_df, "quartiles", groups=F.count("*")
    )
    stats_df = broadcast_if_small(stats_df, row_bound=metrics["groups"])
    return histogram.select("group", *keys, "value", "frequency").join(
        stats_df, "group"
    )


def describe(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute the count, mean, sample standard deviation, min, max and exact quartiles.

    Always returns one row per column, even if the column has no values.
    """
    value = F.col("value")
    frequency = F.col("frequency")
    file_count = F.max("files")
    sum_of_squares = F.sum(frequency * (value - F.col("mean")) ** 2)
    all_features = create_local_df(
        df.sparkSession, [(c,) for c in columns], "feature string"
    )
    return (
        _ranked_histogram(df, columns, by=())
        .unionByName(all_features, allowMissingColumns=True)
        .groupBy("feature")
        .agg(
            F.zeroifnull(file_count).alias("files"),
            F.max("mean").alias("mean_value"),
            F.sqrt(F.try_divide(sum_of_squares, file_count - 1)).alias("std_value"),
            F.min(value).alias("min_value"),
            *(F.max(name).alias(name) for name in QUARTILES),
            F.max(value).alias("max_value"),
        )
    )


def box_statistics(
    df: DataFrame, columns: Sequence[str], by: Sequence[str]
) -> DataFrame:
    """Compute box plot quartiles, whiskers (furthest values within 1.5 IQR) and outlier counts."""
    value = F.col("value")
    q1 = F.col("p25")
    q3 = F.col("p75")
    margin = 1.5 * (q3 - q1)
    is_inlier = value.between(q1 - margin, q3 + margin)
    return (
        _ranked_histogram(df, columns, by)
        .groupBy(*by, "feature", "files", *QUARTILES)
        .agg(
            F.least(F.min(F.when(is_inlier, value)), q1).alias("whisker_low"),
            F.greatest(F.max(F.when(is_inlier, value)), q3).alias("whisker_high"),
            F.sum(F.when(is_inlier, 0).otherwise(F.col("frequency"))).alias("outliers"),
        )
    )


def estimate_quartiles(
    df: DataFrame, columns: Sequence[str], by: Sequence[str]
) -> DataFrame:
    """Approximate quartiles (0.1% rank error) in bounded memory, with exact count, min and max."""
    quartiles = F.percentile_approx(
        "value", list(QUARTILES.values()), _QUARTILE_ACCURACY
    )
    return (
        _unpivot_features(df, columns, by)
        .groupBy(*by, "feature")
        .agg(
            F.count("value").alias("files"),
            F.min("value").alias("min_value"),
            *(quartiles[i].alias(name) for i, name in enumerate(QUARTILES)),
            F.max("value").alias("max_value"),
        )
    )


def correlations(
    df: DataFrame, columns: Sequence[str], other_columns: Sequence[str]
) -> DataFrame:
    """Compute Pearson correlations between ``columns`` and ``other_columns`` in a single scan.

    Returns one row per pair. The coefficient is null if either column is constant. This is detected
    by comparing min and max, because a variance merged from many tasks is rarely exactly 0.
    """
    all_columns = list(dict.fromkeys([*columns, *other_columns]))
    stats_df = (
        df.select(
            *other_columns, F.posexplode(F.array(*all_columns)).alias("place", "x")
        )
        .groupBy("place")
        .agg(
            F.when(F.min("x") < F.max("x"), F.stddev_pop("x")).alias("deviation"),
            F.array(*(F.covar_pop("x", other) for other in other_columns)).alias(
                "covariances"
            ),
        )
    )
    column_stats = {all_columns[row.place]: row for row in stats_df.collect()}

    def compute_correlation(a: str, b: str) -> float | None:
        if not (
            column_stats and column_stats[a].deviation and column_stats[b].deviation
        ):
            return None
        if a in other_columns and b in columns:
            a, b = sorted((a, b))
        covariance = column_stats[a].covariances[other_columns.index(b)]
        correlation = covariance / (
            column_stats[a].deviation * column_stats[b].deviation
        )
        return 1.0 if a == b else max(-1.0, min(1.0, correlation))

    return create_local_df(
        df.sparkSession,
        [(a, b, compute_correlation(a, b)) for a in columns for b in other_columns],
        "feature_a string, feature_b string, correlation double",
    )


def rank_by_correlation(
    df: DataFrame, columns: Sequence[str], target: str
) -> DataFrame:
    """Rank columns by absolute correlation with the target, with constant columns last."""
    abs_correlation = F.abs("correlation")
    rank_window = Window.orderBy(
        F.round(abs_correlation, 9).desc_nulls_last(), "feature_a"
    )
    return correlations(df, columns, [target]).select(
        F.col("feature_a").alias("feature"),
        F.row_number().over(rank_window).cast("bigint").alias("feature_rank"),
        abs_correlation.alias("abs_correlation"),
    )
